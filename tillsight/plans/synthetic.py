"""Jobs that generate load-test data the size of a real dataset and inject fraud to evaluate detectors."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.draws import DEFAULT_SEED
from tillsight.operators import synthetic
from tillsight.plans.inputs import Inputs
from tillsight.plans.store import dataset_summary
from tillsight.sources.store import publish_store
from tillsight.sources.workspace import resolve_output_folder, stage


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic customers as there are real ones."""
    return synthetic.generate_customers(
        spark, Inputs(spark, data_dir).customers.count()
    )


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic products as there are real ones, using real category and merchant names."""
    products = Inputs(spark, data_dir).products
    return synthetic.generate_products(
        spark, products.count(), categories=products, merchants=products
    )


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic payments as there are real ones, using real customers and products."""
    inputs = Inputs(spark, data_dir)
    return synthetic.generate_transactions(
        inputs.customers, inputs.products, inputs.payments.count()
    )


def inject_value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments with labelled high-value fraud injected into 1.5% of rows."""
    return synthetic.inject_value_spikes(Inputs(spark, data_dir).payments)


def inject_repeat_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments with up to 20 customers' full history moved to one day, as unlabelled fraud."""
    return synthetic.inject_repeat_bursts(Inputs(spark, data_dir).payments)


def publish_load_test_store(
    customers: DataFrame,
    products: DataFrame,
    payment_count: int,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate payments, inject value spikes and repeat bursts, publish the store and return its summary."""
    payments = stage(
        synthetic.generate_transactions(customers, products, payment_count, seed=seed)
    )
    injected_df = synthetic.inject_repeat_bursts(
        synthetic.inject_value_spikes(payments, seed=seed), seed=seed
    )
    # Generated payments span few enough months for each task to write to all partitions at once.
    publish_store(injected_df, customers, products, output_dir, regroup=False)
    return dataset_summary(customers.sparkSession, output_dir)


def generate_load_test_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a synthetic store the size of the real one, with injected fraud, and return its summary."""
    return publish_load_test_store(
        generate_customers(spark, data_dir),
        generate_products(spark, data_dir),
        Inputs(spark, data_dir).payments.count(),
        resolve_output_folder(spark, data_dir, output_dir, "load-test-store"),
    )

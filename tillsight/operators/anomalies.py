"""Payment fraud detection: feature engineering, model fitting, anomaly flagging and evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.draws import DEFAULT_SEED
from tillsight.functions.money import amount_mean, amount_total, percent
from tillsight.operators.forest import NODE_SCHEMA, ForestScorer, fit_isolation_forest
from tillsight.operators.joins import lookup_join
from tillsight.operators.ordering import exact_quantiles
from tillsight.operators.sizing import repartition_if_small, stage_if_large
from tillsight.sources import files
from tillsight.sources.tables import load_table, replace_table
from tillsight.sources.workspace import stage

# Maps the five model features to their standardised column names. The label is never used as a feature.
SCALED_NAMES = {
    "total_amount": "amount_z",
    "quantity": "quantity_z",
    "customer_avg_amount": "customer_avg_z",
    "customer_txn_count": "customer_count_z",
    "amount_vs_customer_avg": "ratio_z",
}
FEATURES = tuple(SCALED_NAMES)

SCORE = "anomaly_raw_score"

# Fraction of payments flagged for fraud review.
CONTAMINATION = 0.03

_BASELINE_SCHEMA = "customer_id string, customer_avg_amount double, customer_txn_count long, customer_total_spend double"


def customer_baselines(completed_payments: DataFrame) -> DataFrame:
    """Compute the mean amount, payment count and total spend per non-null ``customer_id``."""
    return (
        completed_payments.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            amount_mean().alias("customer_avg_amount"),
            F.count("*").alias("customer_txn_count"),
            amount_total().alias("customer_total_spend"),
        )
    )


def baselines_from_segments(segments: DataFrame) -> DataFrame:
    """Derive customer baselines from the segmentation output, keeping ``segment`` and ``recency``.

    This lets a job that runs both models aggregate and shuffle the payments only once.
    """
    return segments.select(
        "customer_id",
        F.col("avg_order").alias("customer_avg_amount"),
        F.col("frequency").alias("customer_txn_count"),
        F.col("monetary").alias("customer_total_spend"),
        "segment",
        "recency",
    )


def anomaly_features(
    payments: DataFrame, baselines: DataFrame | None = None
) -> DataFrame:
    """Join payments to customer baselines and add the ratio of each amount to the customer's mean.

    If ``baselines`` is omitted, it is computed from ``payments``. Undefined values stay null.
    """
    baselines = (
        stage_if_large(customer_baselines(payments)) if baselines is None else baselines
    )
    ratio = F.try_divide("total_amount", "customer_avg_amount")
    return lookup_join(payments, baselines, "customer_id", wide=True).withColumn(
        "amount_vs_customer_avg", ratio
    )


def flag_below_cutoff(scored: DataFrame, cutoff: float | None) -> DataFrame:
    """Add a ``cutoff`` column and flag scores strictly below it with ``is_anomaly`` = 1 and ``anomaly_score`` = -1."""
    cutoff_col = F.lit(cutoff).cast("double")
    is_anomaly = F.when(F.col(SCORE) < cutoff_col, 1).otherwise(0)
    return scored.withColumns(
        {
            "cutoff": cutoff_col,
            "is_anomaly": is_anomaly,
            "anomaly_score": 1 - 2 * is_anomaly,
        }
    )


def flag_anomalies(
    scored: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Flag the lowest-scoring ``contamination`` fraction of rows. Ties at the cutoff are not flagged."""
    return flag_below_cutoff(scored, exact_quantiles(scored, SCORE, [contamination])[0])


@dataclass(frozen=True)
class Detector:
    """Fitted model state for scoring new payments consistently with the training data."""

    scorer: ForestScorer
    baselines: DataFrame
    cutoff: float | None = None

    def score(self, payments: DataFrame) -> DataFrame:
        """Add features and ``anomaly_raw_score``. Each payment is scored independently."""
        return anomaly_features(
            repartition_if_small(payments), self.baselines
        ).withColumn(SCORE, self.scorer.score())

    def flag(self, payments: DataFrame) -> DataFrame:
        """Score payments and flag those below the training cutoff."""
        return flag_below_cutoff(self.score(payments), self.cutoff)

    def save(self, path: str) -> None:
        """Save the detector as two tables and JSON metadata. The metadata is written last as a completion marker."""
        spark = self.baselines.sparkSession
        files.write_json_metadata(spark, f"{path}/cutoff.json", {})
        replace_table(
            spark.createDataFrame(self.scorer.nodes).coalesce(1), path, "forest"
        )
        replace_table(self.baselines, path, "baselines")
        files.write_json_metadata(spark, f"{path}/cutoff.json", {"cutoff": self.cutoff})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        metadata = files.read_json_metadata(spark, f"{path}/cutoff.json")
        if not metadata:
            raise FileNotFoundError(f"there is no complete detector at {path}")
        scorer = ForestScorer(load_table(spark, path, "forest", NODE_SCHEMA), FEATURES)
        return cls(
            scorer,
            load_table(spark, path, "baselines", _BASELINE_SCHEMA),
            metadata["cutoff"],
        )

    @classmethod
    def load_or_fit(cls, completed_payments: DataFrame, path: str) -> "Detector":
        """Load the saved detector. If none exists, first fit one on ``completed_payments`` and save it."""
        if not files.read_json_metadata(
            completed_payments.sparkSession, f"{path}/cutoff.json"
        ):
            fit_detector(completed_payments, keep=())[0].save(path)
        return cls.load(completed_payments.sparkSession, path)


def fit_and_score(
    completed_payments: DataFrame,
    seed: int = DEFAULT_SEED,
    baselines: DataFrame | None = None,
) -> tuple[Detector, DataFrame]:
    """Fit a detector without a cutoff and return it with the scored payments.

    Pass precomputed ``baselines`` for these payments if available. Features are not
    standardised because split points are sampled uniformly, making the forest scale-invariant.
    """
    baselines = (
        stage(customer_baselines(completed_payments))
        if baselines is None
        else baselines
    )
    features = anomaly_features(repartition_if_small(completed_payments), baselines)
    forest = fit_isolation_forest(
        features,
        "transaction_id",
        FEATURES,
        seed=seed,
        row_count=completed_payments.count(),
    )
    scorer = ForestScorer(forest, FEATURES)
    return Detector(scorer, baselines), features.withColumn(SCORE, scorer.score())


def fit_detector(
    completed_payments: DataFrame,
    contamination: float = CONTAMINATION,
    seed: int = DEFAULT_SEED,
    keep: Sequence[str] | None = None,
    baselines: DataFrame | None = None,
) -> tuple[Detector, DataFrame]:
    """Fit a detector and return it with the scored and flagged payments.

    The scored rows are staged to avoid rescoring them when computing the cutoff. ``keep``
    selects which payment and feature columns to retain; by default all are kept.
    """
    detector, scored = fit_and_score(completed_payments, seed, baselines)
    scored = stage(scored if keep is None else scored.select(*keep, SCORE))
    (cutoff,) = exact_quantiles(scored, SCORE, [contamination])
    return replace(detector, cutoff=cutoff), flag_below_cutoff(scored, cutoff)


def train_test_split_by_year(
    completed_payments: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split payments into a training set (earlier years) and a test set (the latest year), dropping null dates."""
    txn_date = F.col("transaction_date")
    split_date = F.lit(
        completed_payments.agg(F.trunc(F.max(txn_date), "year")).first()[0]
    )
    return completed_payments.filter(txn_date < split_date), completed_payments.filter(
        txn_date >= split_date
    )


def detection_summary(flagged: DataFrame) -> DataFrame:
    """Return one row with scored, flagged, injected and true positive counts, plus recall and precision."""
    is_flagged = F.col("is_anomaly") == 1
    is_injected = F.col("anomaly_injected") == 1
    true_positives = F.count_if(is_flagged & is_injected)
    return flagged.agg(
        F.count("*").alias("scored"),
        F.count_if(is_flagged).alias("flagged"),
        F.count_if(is_injected).alias("injected"),
        true_positives.alias("detected"),
        percent(true_positives, F.count_if(is_injected)).alias("recall_pct"),
        percent(true_positives, F.count_if(is_flagged)).alias("precision_pct"),
    )

"""Model-based fraud detection: feature engineering, isolation forest scoring, reporting and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import anomalies, anomaly_views, exports, forest, profiles
from tillsight.operators.anomalies import SCORE, Detector, fit_detector
from tillsight.operators.classifier import fit_spike_classifier
from tillsight.operators.drift import population_stability
from tillsight.operators.prepare import (
    filter_status,
    price_transactions,
    purchases_to_payments,
)
from tillsight.operators.scaling import standardize
from tillsight.operators.synthetic import inject_value_spikes
from tillsight.plans.inputs import Inputs
from tillsight.sources.csv_files import write_csv
from tillsight.sources.tables import replace_table
from tillsight.sources.workspace import resolve_output_folder, publish_summary, stage


def _detect_anomalies(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return fit_detector(Inputs(spark, data_dir).completed, keep=columns)[1]


def report_detection(flagged: DataFrame, folder: str) -> None:
    """Log and save the number of flagged payments and detected known spikes."""
    metrics = anomalies.detection_summary(flagged).first().asDict()
    publish_summary(flagged.sparkSession, folder, "detection_summary", metrics)


def publish_anomaly_results(flagged: DataFrame, folder: str) -> DataFrame:
    """Write the anomaly export and its summary, and return the exported rows."""
    results = exports.anomaly_results(flagged)
    write_csv(results, f"{folder}/anomaly_results")
    report_detection(flagged, folder)
    return results


def customer_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean amount, payment count and total spend for fraud scoring."""
    return anomalies.customer_baselines(Inputs(spark, data_dir).completed)


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five unscaled model features for each completed payment."""
    features = anomalies.anomaly_features(Inputs(spark, data_dir).completed)
    return features.select("transaction_id", "customer_id", *anomalies.FEATURES)


def scaled_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five standardised model features for each completed payment."""
    features = anomaly_features(spark, data_dir)
    return standardize(features, anomalies.SCALED_NAMES).select(
        "transaction_id", *anomalies.SCALED_NAMES.values()
    )


def prior_baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each completed payment with its customer's baseline from prior days only, to avoid data leakage."""
    return profiles.prior_baseline_features(Inputs(spark, data_dir).completed)


def fit_isolation_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the isolation forest and save it as a node table that downstream jobs can use for scoring."""
    completed = Inputs(spark, data_dir).completed
    features = anomalies.anomaly_features(completed)
    nodes = forest.fit_isolation_forest(
        features, "transaction_id", anomalies.FEATURES, row_count=completed.count()
    )
    return replace_table(
        nodes, resolve_output_folder(spark, data_dir, output_dir, "forest"), "forest"
    )


def score_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each completed payment with the isolation forest. Lower scores are more anomalous."""
    _, scored = anomalies.fit_and_score(Inputs(spark, data_dir).completed)
    return scored.select("transaction_id", "anomaly_injected", SCORE)


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed payment's score and anomaly flag, with the cutoff for the lowest 3% of scores."""
    return anomalies.flag_anomalies(stage(score_isolation_forest(spark, data_dir)))


def detect_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score completed payments, flag the most anomalous 3%, and export all scored rows as CSV."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "anomalies")
    return publish_anomaly_results(
        _detect_anomalies(spark, data_dir, *exports.ANOMALY_INPUTS), folder
    )


def score_new_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new purchases with the detector saved in the output folder, fitting one first if none exists."""
    inputs = Inputs(spark, data_dir)
    detector = Detector.load_or_fit(
        inputs.completed, resolve_output_folder(spark, data_dir, output_dir, "detector")
    )
    flagged = detector.flag(purchases_to_payments(inputs.purchases, inputs.products))
    return flagged.select(
        "transaction_id", "total_amount", SCORE, "cutoff", "is_anomaly"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift (PSI) of completed purchases from the training data, to show when to retrain."""
    inputs = Inputs(spark, data_dir)
    baselines = stage(anomalies.customer_baselines(inputs.completed))
    purchases = filter_status(inputs.purchases)
    utc_month = F.trunc(
        F.date_from_unix_date(
            F.floor(F.unix_seconds("received_at") / 86_400).cast("int")
        ),
        "month",
    )
    with_month = purchases.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        utc_month.alias("month_start"),
    )
    priced = stage(
        price_transactions(with_month.distinct(), inputs.products, probe=purchases)
    )
    train_features, new_features = (
        anomalies.anomaly_features(df, baselines) for df in (inputs.completed, priced)
    )
    return population_stability(
        train_features, new_features, anomalies.FEATURES, "month_start"
    )


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how many known spikes the isolation forest detects."""
    return anomalies.detection_summary(
        _detect_anomalies(spark, data_dir, "anomaly_injected")
    ).drop("precision_pct")


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review workload with detected fraud at contamination rates of 1, 2, 3, 5 and 10%."""
    return anomaly_views.contamination_sweep(
        stage(score_isolation_forest(spark, data_dir).drop("transaction_id"))
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 60-bin histogram of anomaly scores for flagged and normal payments."""
    return anomaly_views.score_histogram(_detect_anomalies(spark, data_dir))


def anomaly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount, quantity and anomaly flag for a scatter plot limited to the 99th percentile of amounts."""
    return anomaly_views.anomaly_map(
        _detect_anomalies(spark, data_dir, "transaction_id", "total_amount", "quantity")
    )


def anomaly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which merchants and categories have the most flagged payments."""
    return anomaly_views.anomaly_heatmap(
        _detect_anomalies(spark, data_dir, "merchant", "category")
    )


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each flagged payment's five features by their contribution to its anomaly score."""
    detector, flagged = fit_detector(
        Inputs(spark, data_dir).completed, keep=["transaction_id", *anomalies.FEATURES]
    )
    return anomaly_views.anomaly_reasons(flagged, detector.scorer)


def combined_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single review queue of payments flagged by the z-score rule or the isolation forest."""
    return anomaly_views.combined_review_queue(
        _detect_anomalies(spark, data_dir, "transaction_id", "total_amount")
    )


def planted_spike_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate detector recall end to end by injecting synthetic spikes into unlabelled payments."""
    unlabelled = Inputs(spark, data_dir).payments.filter(F.col("anomaly_injected") == 0)
    output_columns = ["transaction_id", "total_amount", "quantity", "anomaly_injected"]
    _, flagged = fit_detector(
        filter_status(inject_value_spikes(unlabelled)), keep=output_columns
    )
    report_detection(
        flagged, resolve_output_folder(spark, data_dir, output_dir, "planted-spikes")
    )
    return flagged.select(*output_columns, SCORE, "is_anomaly").withColumnRenamed(
        "anomaly_injected", "planted"
    )


def holdout_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the isolation forest on the latest year after fitting it on earlier years only.

    Returns no rows if the training set has fewer than two payments.
    """
    train_df, test_df = anomalies.train_test_split_by_year(
        Inputs(spark, data_dir).completed
    )
    detector, train_predictions = fit_detector(train_df, keep=())
    flagged = detector.flag(test_df.filter(F.lit(train_predictions.count() > 1)))
    predictions = stage(
        flagged.select(
            "transaction_id", "anomaly_injected", SCORE, "cutoff", "is_anomaly"
        )
    )
    report_detection(
        predictions, resolve_output_folder(spark, data_dir, output_dir, "backtest")
    )
    return predictions


def spike_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on earlier years and predict the spike probability of each payment in the latest year.

    Returns no rows unless the training set contains both labelled spikes and normal payments.
    """
    train_df, test_df = anomalies.train_test_split_by_year(
        Inputs(spark, data_dir).completed
    )
    baselines = stage(anomalies.customer_baselines(train_df))
    probability = fit_spike_classifier(anomalies.anomaly_features(train_df, baselines))
    test_features = anomalies.anomaly_features(
        test_df.filter(F.lit(probability is not None)), baselines
    )
    spike_probability = F.lit(probability).cast("double").alias("spike_probability")
    return test_features.select("transaction_id", "anomaly_injected", spike_probability)

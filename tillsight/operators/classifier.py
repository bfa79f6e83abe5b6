"""Logistic regression as a column expression, and a supervised spike classifier built on it."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.anomalies import FEATURES
from tillsight.sources.workspace import stage

# Just enough regularization to keep the weights finite when the classes are perfectly separable.
_REGULARIZATION = 1e-5


def _feature_columns() -> list[Column]:
    """Return log-scaled feature magnitudes (spikes are multiplicative) and missing-value indicators."""
    magnitudes = {name: F.abs(F.zeroifnull(name)) for name in FEATURES}
    missing_indicators = [
        (magnitudes[name] == 0).cast("double")
        for name in ("total_amount", "quantity", "customer_txn_count")
    ]
    return [
        F.log1p(magnitude) for magnitude in magnitudes.values()
    ] + missing_indicators


def fit_spike_classifier(features_df: DataFrame) -> Column | None:
    """Fit on ``anomaly_injected`` and return a spike probability expression, or None if either class is absent."""
    return fit_logistic(
        features_df, _feature_columns(), "anomaly_injected", _REGULARIZATION
    )


def fit_logistic(
    df: DataFrame, feature_cols: list[Column], label_col: str, regularization: float
) -> Column | None:
    """Fit a logistic regression on a 0/1 label, or return None if either class is absent.

    The model is returned as an expression for the positive-class probability, usable on any DataFrame with the features.
    """
    training_df = stage(
        df.select(
            F.array(*feature_cols).alias("inputs"), F.col(label_col).alias("label")
        )
    )
    if training_df.select("label").distinct().count() < 2:
        return None
    estimator = LogisticRegression(regParam=regularization, tol=1e-4)
    model = estimator.fit(training_df.withColumn("features", array_to_vector("inputs")))
    # Round the weights because their last digits depend on task completion order.
    intercept, *weights = (
        float(f"{weight:.6g}") for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (feature * weight for feature, weight in zip(feature_cols, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the exact ROC AUC of the labelled rows, or None if either class is absent."""
    labelled = df.select(score_col, label_col).dropna()
    if labelled.select(label_col).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, numBins=0
    ).evaluate(labelled)

"""Target encoding and logistic regression, with a base-rate fallback for empty or single-class training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    exp,
    explode,
    lit,
    log,
    sequence,
)

from tillhouse.functions.numbers import zero_if_null, sum_where, sum_columns
from tillhouse.functions.values import alias_columns
from tillhouse.operators.skew import lookup

_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-3

# Training rows use folds 0 to NUM_FOLDS - 1. Rows to be scored use fold NUM_FOLDS.
NUM_FOLDS = 5
# Smoothing strength: the number of pseudo-observations at the base rate added to each category value.
_PRIOR_WEIGHT = 5


class NotConverged(RuntimeError):
    """Raised when training does not converge within the iteration limit."""


def with_predicted_probability(
    rows: DataFrame, name: str, training_df: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Fit a model on ``training_df`` and add the positive-class probability to ``rows`` as column ``name``.

    Regularization has the weight of one example, so it stabilizes small training sets and is negligible in large ones.
    If the training data lacks either class, every row gets the smoothed base rate. The fitted model is applied
    as a column expression. Raises ``NotConverged`` if training does not converge.

    Args:
        training_df: Materialized rows with a boolean ``label`` and a ``weight`` (the count of identical examples).
        features: Non-null numeric expressions that are valid on both ``training_df`` and ``rows``.
    """
    total_weight, positive_weight = _weighted_label_totals(training_df)
    if positive_weight in (0, total_weight):
        return rows.withColumn(name, lit((positive_weight + 1) / (total_weight + 2)))

    feature_vector = array_to_vector(array(*features).cast("array<double>"))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / total_weight,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(
        training_df.select(
            "weight",
            *alias_columns(features=feature_vector, label=col("label").cast("double")),
        )
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise NotConverged(
            f"The model of {name} did not converge in {_MAX_ITERATIONS} iterations"
        )
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients.toArray())
    )
    return rows.withColumn(name, 1 / (1 + exp(-sum(terms, lit(model.intercept)))))


def fit_target_encoding(training_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute the smoothed log ``odds`` of the label per ``category`` and ``value``, minus the overall log odds.

    ``categories`` must name non-null string columns. Encodings are out-of-fold: the row for each ``fold`` is computed
    from all other folds, which prevents target leakage and overfitting to values seen only once. All values are encoded.
    """
    total_weight, positive_weight = _weighted_label_totals(training_df)
    base_rate = (positive_weight + 1) / (total_weight + 2)
    counts_df = (
        training_df.unpivot(
            ["fold", "label", "weight"], list(categories), "category", "value"
        )
        .groupBy("category", "value", col("fold").alias("own_fold"))
        .agg(
            *alias_columns(
                true=zero_if_null(sum_where("label", "weight")),
                false=zero_if_null(sum_where(~col("label"), "weight")),
            )
        )
        .withColumn(
            "fold",
            explode(array_remove(sequence(lit(0), lit(NUM_FOLDS)), col("own_fold"))),
        )
        .groupBy("category", "value", "fold")
        .agg(*sum_columns("true", "false"))
    )
    odds_ratio = (col("true") / base_rate + _PRIOR_WEIGHT) / (
        col("false") / (1 - base_rate) + _PRIOR_WEIGHT
    )
    return counts_df.select("category", "value", "fold", log(odds_ratio).alias("odds"))


def apply_target_encoding(
    rows: DataFrame, encoding_df: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Encode categorical columns using the output of ``fit_target_encoding``. Unseen values get the baseline, 0."""
    encoded_df = rows
    for name in categories:
        mapping_df = encoding_df.filter(col("category") == name).select(
            col("value").alias(name), "fold", "odds"
        )
        encoded_df = (
            lookup(encoded_df, mapping_df, [name, "fold"], like=rows)
            .withColumn(name, zero_if_null("odds"))
            .drop("odds")
        )
    return encoded_df


def _weighted_label_totals(training_df: DataFrame) -> tuple[int, int]:
    return training_df.agg(
        zero_if_null(F.sum("weight")), zero_if_null(sum_where("label", "weight"))
    ).first()

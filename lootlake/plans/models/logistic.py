"""Logistic regression on pre-aggregated examples, so solver cost does not grow with row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit, rint

from lootlake.session import materialize


def bin_value(value: Column, width: float, limit: float) -> Column:
    """Clamp `value` to `[-limit, limit]` and round it to the nearest multiple of `width`."""
    return rint(least(greatest(value, lit(-limit)), lit(limit)) / width) * width


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a binary classifier and return its predicted probability as a column expression.

    Features must have low cardinality, like day counts or `bin_value` output. The examples are
    aggregated in one pass into counts per combination, and the solver iterates only over those.
    """
    columns = [col(name).cast("double") for name in (*feature_cols, label_col)]
    counts = examples.select(*columns).groupBy(*feature_cols, label_col).count()
    # One pseudo-observation per class keeps the fit finite on empty or single-class data.
    prior = examples.sparkSession.range(2).select(
        *(lit(0.0) for _ in feature_cols), "id", lit(1)
    )
    # Sort the few aggregated rows in one partition so the fit is bit-for-bit reproducible.
    sorted_counts = materialize(
        counts.union(prior).repartition(1).sortWithinPartitions(*counts.columns)
    )
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(sorted_counts)
    model = LogisticRegression(
        labelCol=label_col, weightCol="count", regParam=1e-3
    ).fit(vectors)

    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

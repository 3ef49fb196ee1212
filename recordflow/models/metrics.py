"""Evaluation metrics for binary classification probabilities."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, try_divide

_PROBABILITY_BINS = 10_000


class ProbabilityMetrics(NamedTuple):
    """Calibration and ranking metrics; a metric is ``None`` if it is undefined for the data."""

    cases: int
    positive_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def evaluate_probabilities(
    predictions: DataFrame, label_col: str, probability_col: str
) -> ProbabilityMetrics:
    """Evaluate ``probability_col`` against the boolean ``label_col`` in a single pass.

    Rows are aggregated into narrow probability bins, so only the bins need sorting. Rows in the
    same bin are treated as ties.
    """
    bins = predictions.groupBy(
        floor(col(probability_col) * _PROBABILITY_BINS).alias("band")
    ).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("band")) - negatives / 2
    row_count = coalesce(F.sum(positives + negatives), lit(0))
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    metrics_df = bins.withColumn("outranked", negatives_below).agg(
        row_count,
        try_divide(F.sum(positives), row_count),
        try_divide(F.sum("expected"), row_count),
        try_divide(F.sum(positives * col("outranked")), pair_count),
    )
    return ProbabilityMetrics(*metrics_df.first())

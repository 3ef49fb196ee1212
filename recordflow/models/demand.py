"""Forecast quarterly loan demand per title."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, floor, lit, when

from recordflow.functions.dates import month_number
from recordflow.operators.cleaning import drop_null_keys
from recordflow.operators.keys import total
from recordflow.workspace import materialize

# Candidate weights for a quarter relative to the next; a backtest selects the best one.
DECAY_FACTORS = (1.0, 0.85, 0.7, 0.5, 0.3)


def title_demand_forecast(loans: DataFrame, quarter_start: date) -> DataFrame:
    """Forecast each known title's loans in the three months from ``quarter_start``.

    Most titles have too few loans to fit individual trends. The library's total is instead forecast
    from the last quarter and last year's change between the same quarters, then allocated by each
    title's recency-weighted share. Only earlier loans are used; ``actual_loans`` is reported for
    comparison.
    """
    if quarter_start.day != 1:
        raise ValueError("a quarter starts on the first day of a month")
    months_before = month_number(lit(quarter_start)) - month_number(
        "book_checkout_date"
    )
    counts = (
        drop_null_keys(loans, "title", "book_checkout_date")
        .groupBy("title", ceil(months_before / 3).alias("quarters_ago"))
        .count()
    )
    counts = materialize(counts, "title-quarters")
    history = counts.filter("quarters_ago > 0")
    totals = dict(history.groupBy("quarters_ago").sum("count").collect())
    forecast = _forecast(totals, _select_best_decay(history, totals), target=0)
    return (
        counts.groupBy("title")
        .agg(
            _loans_in_quarter(1).alias("previous_loans"),
            _loans_in_quarter(0).alias("actual_loans"),
            forecast.alias("forecast_loans"),
            F.max("quarters_ago").alias("oldest"),
        )
        .filter("oldest > 0")
        .drop("oldest")
    )


def _loans_in_quarter(quarters_ago: int) -> Column:
    return total(when(col("quarters_ago") == quarters_ago, col("count")))


def _forecast(totals: Mapping[int, int], decay: float, target: int) -> Column:
    """Build a per-title aggregate that forecasts the ``target`` quarter from earlier quarters."""
    lag_1, lag_4, lag_5 = (totals.get(target + lag, 0) for lag in (1, 4, 5))
    expected_total = lag_1 * (lag_4 / lag_5 if lag_4 and lag_5 else 1)
    weighted_total = sum(
        n * decay ** (age - target) for age, n in totals.items() if age > target
    )
    age = col("quarters_ago") - target
    weighted = coalesce(
        F.sum(when(age > 0, col("count") * F.pow(decay, age))), lit(0.0)
    )
    mean = weighted * (expected_total / weighted_total if weighted_total else 0.0)
    # Approximate the Poisson median, which minimises the expected absolute error.
    return floor(mean + 1 / 3).cast("double")


def _select_best_decay(history: DataFrame, totals: Mapping[int, int]) -> float:
    """Return the decay factor with the lowest backtest error on the last quarter of the history."""
    abs_errors = (
        F.abs(_forecast(totals, decay, target=1) - _loans_in_quarter(1))
        for decay in DECAY_FACTORS
    )
    per_title = history.groupBy("title").agg(array(*abs_errors).alias("misses"))
    errors = per_title.agg(
        *(total(col("misses")[i]) for i in range(len(DECAY_FACTORS)))
    ).first()
    return min(zip(errors, DECAY_FACTORS), key=lambda trial: trial[0])[1]

"""Habit features: smoothed target encodings of loan duration by customer, title and loan period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    log1p,
    when,
    xxhash64,
)

from recordflow.functions.text import fold_text
from recordflow.operators.joins import lookup_join

MAX_LOAN_DAYS = 365
DEFAULT_ALLOWANCE_DAYS = 14

# Smoothing pseudo-counts: each encoding is shrunk toward the mean by this many average loans.
PRIOR_LOANS = {"customer": 3, "title": 10, "period": 5}
HABIT_COLUMNS = tuple(f"{factor}_habit" for factor in PRIOR_LOANS)
HABIT_KEYS = tuple(f"{factor}_key" for factor in PRIOR_LOANS)


def log_days(days: Column) -> Column:
    """Log-transform days so effects are additive, clipping outliers such as a mistyped year."""
    return log1p(least(greatest(days, lit(0)), lit(MAX_LOAN_DAYS)))


def log_allowance() -> Column:
    return log_days(coalesce("max_borrow_days", lit(DEFAULT_ALLOWANCE_DAYS)))


def log_duration_ratio() -> Column:
    """Return the log ratio of duration to allowance, or null if the duration is null or negative."""
    duration = F.col("borrow_duration")
    return when(duration >= 0, log_days(duration) - log_allowance())


def with_habit_keys(loans: DataFrame) -> DataFrame:
    """Add a hashed join key for customer, title and period, treating null as its own category."""
    factor_cols = [
        F.col("book_customer_fk"),
        F.col("title"),
        fold_text("maximum_days_to_borrow"),
    ]
    return loans.withColumns(
        {key: xxhash64(col) for key, col in zip(HABIT_KEYS, factor_cols)}
    )


def summarise_habits(loans: DataFrame, residual: Column) -> DataFrame:
    """Aggregate loan count (``loans``) and residual sum (``excess``) by ``factor`` and ``key``."""
    residuals_df = loans.select(*map(F.col, HABIT_KEYS), residual).toDF(
        *PRIOR_LOANS, "excess"
    )
    return (
        residuals_df.unpivot(["excess"], list(PRIOR_LOANS), "factor", "key")
        .groupBy("factor", "key")
        .agg(count("*").alias("loans"), F.sum("excess").alias("excess"))
    )


def with_habits(
    loans: DataFrame, habit_stats: DataFrame, row_residual: Column | None = None
) -> DataFrame:
    """Add the :data:`HABIT_COLUMNS` encodings to each loan, defaulting to zero for unseen keys.

    For loans that ``habit_stats`` was computed from, pass ``row_residual`` to exclude each loan's
    own contribution. This leave-one-out encoding prevents target leakage during training.
    """
    features_df = loans
    for (factor, prior_count), key, habit_col in zip(
        PRIOR_LOANS.items(), HABIT_KEYS, HABIT_COLUMNS
    ):
        factor_stats = (
            habit_stats.filter(F.col("factor") == factor)
            .drop("factor")
            .withColumnRenamed("key", key)
        )
        loan_count = F.col("loans")
        residual_sum = F.col("excess")
        if row_residual is not None:
            loan_count = loan_count - 1
            residual_sum = residual_sum - row_residual
        features_df = (
            lookup_join(features_df, factor_stats, key, probe=loans)
            .withColumn(
                habit_col, coalesce(residual_sum / (loan_count + prior_count), lit(0.0))
            )
            .drop("loans", "excess")
        )
    return features_df

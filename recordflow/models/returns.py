"""Models that predict overdue risk and loan duration at checkout.

Both models use the same habit features. Each is saved as two small tables, the habit statistics and
the fitted weights, so scoring is a join plus a column expression and scales to any number of loans.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from datetime import date
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expm1,
    greatest,
    least,
    lit,
    when,
)

from recordflow.models import habits
from recordflow.models.metrics import evaluate_probabilities
from recordflow.sinks.table_group import TableGroup
from recordflow.workspace import cached, materialize

log = logging.getLogger(__name__)

_LOAN_FIELDS = ("book_pk", "book_customer_fk", "book_checkout_date")
_OUTCOME_FIELDS = (
    "book_returned_date",
    "max_borrow_days",
    "borrow_duration",
    "returned_overdue",
)

# Habit features already share a scale. Standardising would amplify a low-variance feature, such as
# the encoding of a period nearly all loans share, until it leaked the left-out loan's target.
_FIT_OPTIONS = {"regParam": 1e-4, "standardization": False}


def _feature_columns() -> list[Column]:
    return [*map(col, habits.HABIT_COLUMNS), habits.log_allowance()]


class ReturnModel(ABC):
    """Base class for models persisted in ``model_dir``: train once, then score from any session."""

    prediction: ClassVar[str]
    actual: ClassVar[str]

    def __init__(self, spark: SparkSession, model_dir: str):
        self.spark = spark
        self.tables = TableGroup(spark, model_dir)

    def train(self, loans: DataFrame, cutoff: date) -> None:
        """Train on loans returned before ``cutoff`` and save the model."""
        self._train(self._stored_inputs(loans), cutoff)

    def score(self, loans: DataFrame) -> DataFrame:
        """Add a non-null prediction column, computed without using the loan's return data."""
        return self._score(habits.with_habit_keys(loans)).select(
            *loans.columns, self.prediction
        )

    def backtest(
        self, loans: DataFrame, cutoff: date
    ) -> tuple[DataFrame, dict[str, float | None]]:
        """Train up to ``cutoff``; return predictions and metrics for checkouts on or after it."""
        inputs = self._stored_inputs(loans)
        train_df = self._train(inputs, cutoff)
        test_df = inputs.filter(
            self._is_scored() & (col("book_checkout_date") >= cutoff)
        )
        predictions = self._score(test_df).select(
            *_LOAN_FIELDS, self.actual, self.prediction
        )
        predictions = materialize(predictions, "scored-loans")
        metrics = self._quality(predictions.dropna(subset=[self.actual]), train_df)
        log.info("%s on checkouts from %s: %s", type(self).__name__, cutoff, metrics)
        with self.tables.commit():
            metric_cols = (
                lit(value).cast("double").alias(name) for name, value in metrics.items()
            )
            self.tables.replace("quality", self._one_row(*metric_cols))
        return predictions, metrics

    def _stored_inputs(self, loans: DataFrame) -> DataFrame:
        inputs = habits.with_habit_keys(loans).select(
            *_LOAN_FIELDS, *_OUTCOME_FIELDS, *habits.HABIT_KEYS
        )
        return materialize(inputs, "model-inputs").withColumn(
            self.actual, self._outcome()
        )

    def _train(self, inputs: DataFrame, cutoff: date) -> DataFrame:
        train_df = inputs.dropna(subset=[self.actual]).filter(
            col("book_returned_date") < cutoff
        )
        (global_mean,) = train_df.agg(avg(habits.log_duration_ratio())).first()
        residual = habits.log_duration_ratio() - (global_mean or 0.0)
        with self.tables.commit():
            habit_stats = self.tables.replace(
                "habits", habits.summarise_habits(train_df, residual)
            )
            intercept, weights = 0.0, [0.0] * len(_feature_columns())
            if global_mean is not None:
                intercept, weights = self._fit(
                    habits.with_habits(train_df, habit_stats, residual)
                )
            self.tables.replace(
                "weights",
                self._one_row(
                    lit(intercept).alias("intercept"), lit(weights).alias("weights")
                ),
            )
        return train_df

    def _fit(self, features_df: DataFrame) -> tuple[float, list[float]]:
        examples = features_df.select(array(*_feature_columns()), self._label()).toDF(
            "values", "label"
        )
        # Cache the examples so the estimator does not recompute the joins on every pass.
        with cached(examples):
            vectors = examples.select(
                array_to_vector("values").alias("features"), "label"
            )
            model = self._estimator().fit(vectors)
        return model.intercept, model.coefficients.toArray().tolist()

    def _score(self, inputs: DataFrame) -> DataFrame:
        intercept, weights = self.tables.read("weights").first()
        margin = sum(
            (feature * weight for feature, weight in zip(_feature_columns(), weights)),
            intercept,
        )
        features_df = habits.with_habits(inputs, self.tables.read("habits"))
        return features_df.withColumn(self.prediction, self._from_margin(margin))

    def _one_row(self, *cols: Column) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(*cols)

    @abstractmethod
    def _outcome(self) -> Column:
        """Return the loan's observed outcome, or null if it is unknown."""

    @abstractmethod
    def _is_scored(self) -> Column:
        """Return the predicate that selects loans to score in a backtest."""

    @abstractmethod
    def _label(self) -> Column:
        """Return the outcome transformed into the estimator's training label."""

    @abstractmethod
    def _estimator(self) -> LinearRegression | LogisticRegression:
        """Create an unfitted linear estimator."""

    @abstractmethod
    def _from_margin(self, margin: Column) -> Column:
        """Convert the margin (the weighted sum of the features) to a prediction."""

    @abstractmethod
    def _quality(
        self, predictions: DataFrame, train_df: DataFrame
    ) -> dict[str, float | None]:
        """Compute evaluation metrics for scored loans with a known outcome."""


class OverdueRiskModel(ReturnModel):
    """Predicts the probability that a loan is returned overdue, for targeting reminders."""

    prediction = "overdue_probability"
    actual = "returned_overdue"

    def _outcome(self) -> Column:
        has_outcome = col("max_borrow_days").isNotNull() & (col("borrow_duration") >= 0)
        return when(has_outcome, col("returned_overdue"))

    def _is_scored(self) -> Column:
        return col(self.actual).isNotNull()

    def _label(self) -> Column:
        return col(self.actual).cast("double")

    def _estimator(self) -> LogisticRegression:
        return LogisticRegression(family="binomial", tol=1e-4, **_FIT_OPTIONS)

    def _from_margin(self, margin: Column) -> Column:
        return 1 / (1 + exp(-margin))

    def _quality(
        self, predictions: DataFrame, train_df: DataFrame
    ) -> dict[str, float | None]:
        metrics = evaluate_probabilities(predictions, self.actual, self.prediction)
        return {
            "held_out_loans": metrics.cases,
            "overdue_share": metrics.positive_share,
            "mean_probability": metrics.mean_probability,
            "area_under_roc": metrics.area_under_roc,
        }


class LoanDurationModel(ReturnModel):
    """Predicts loan duration in days, for loans that are open or have no valid return date."""

    prediction = "predicted_days"
    actual = "actual_days"

    def _outcome(self) -> Column:
        duration = col("borrow_duration")
        return when(duration.between(0, habits.MAX_LOAN_DAYS), duration)

    def _is_scored(self) -> Column:
        return lit(True)

    def _label(self) -> Column:
        return habits.log_duration_ratio()

    def _estimator(self) -> LinearRegression:
        return LinearRegression(solver="normal", **_FIT_OPTIONS)

    def _from_margin(self, margin: Column) -> Column:
        # The log-scale mean approximates the median in days, which minimises absolute error.
        days = expm1(habits.log_allowance() + margin)
        return least(greatest(days, lit(0.0)), lit(float(habits.MAX_LOAN_DAYS)))

    def _quality(
        self, predictions: DataFrame, train_df: DataFrame
    ) -> dict[str, float | None]:
        (median,) = train_df.agg(F.median(self.actual)).first()
        actual = col(self.actual)
        metrics_df = predictions.agg(
            count("*").alias("held_out_loans"),
            avg(F.abs(actual - col(self.prediction))).alias("mean_absolute_error"),
            avg(F.abs(actual - lit(median))).alias("error_of_median"),
        )
        return metrics_df.first().asDict()

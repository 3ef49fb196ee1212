"""Model queries over a directory of lending tables, evaluated on the extract's final months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recordflow.models import demand, segments
from recordflow.models.returns import LoanDurationModel, OverdueRiskModel
from recordflow.plans.inputs import read_loan_facts
from recordflow.sources.schemas import EXTRACT_DATE
from recordflow.workspace import new_scratch_folder

LAST_HALF_YEAR_START = date(EXTRACT_DATE.year, 7, 1)
LAST_QUARTER_START = date(EXTRACT_DATE.year, 10, 1)


def overdue_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Return the overdue probability and actual outcome for checkouts on or after ``cutoff``.

    The model is trained on loans returned before ``cutoff`` and saved, so new checkouts can be
    scored for reminders without retraining.
    """
    model = OverdueRiskModel(spark, new_scratch_folder(spark, "overdue-risk-model"))
    predictions, _ = model.backtest(read_loan_facts(spark, data_dir), cutoff)
    return predictions


def loan_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Predict loan duration in days for checkouts on or after ``cutoff``, including open loans.

    Use the predictions to estimate when open loans will be returned or to impute invalid return
    dates. The model is trained only on loans returned before ``cutoff``.
    """
    model = LoanDurationModel(spark, new_scratch_folder(spark, "loan-duration-model"))
    predictions, _ = model.backtest(read_loan_facts(spark, data_dir), cutoff)
    return predictions


def borrower_segments(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Cluster borrowers into five segments by loan count, overdue rate and recency.

    The segments distinguish, for example, regular, lapsed and frequently late borrowers. Segment
    IDs are arbitrary.
    """
    return segments.borrower_segments(read_loan_facts(spark, data_dir), today)


def title_demand_forecast(
    spark: SparkSession, data_dir: str, quarter_start: date = LAST_QUARTER_START
) -> DataFrame:
    """Forecast a quarter's loans per title, alongside the previous quarter's and actual counts.

    The forecast guides how many copies to stock and uses only checkouts before the quarter.
    """
    return demand.title_demand_forecast(read_loan_facts(spark, data_dir), quarter_start)

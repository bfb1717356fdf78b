"""Predefined model queries over a data directory. Models and error metrics are saved to shared scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1

from ticketlake.models.forecast import forecast_volume, record_errors
from ticketlake.models.outcomes import MissedDueDate, ResolutionTime
from ticketlake.models.segments import segment_postal_codes
from ticketlake.models.themes import assign_topics
from ticketlake.months import SNAPSHOT, LoadCalendar
from ticketlake.sources.inputs import Inputs
from ticketlake.sources.scratch import materialize, scratch_path
from ticketlake.sources.tables import Table

TRAINING_CUTOFF = date(2025, 1, 1)


def predict_resolution_hours(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict ticket resolution time from the features available at creation time.

    Trains on tickets created before `cutoff` and returns the rest with actual and predicted hours. The model is
    saved under `model_dir`, along with the model and baseline errors.
    """
    examples = ResolutionTime.examples(Inputs(spark, data_dir).tickets())
    scored = ResolutionTime.backtest(
        examples, cutoff, model_dir or scratch_path(spark, "resolution_time")
    )
    return scored.select(
        "ticket_id", "actual_hours", expm1("estimate").alias("predicted_hours")
    )


def predict_missed_due_date(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
    calendar: LoadCalendar = SNAPSHOT,
) -> DataFrame:
    """Score each ticket's risk of missing its due date, so that high-risk tickets can be prioritised.

    Trains on tickets created before `cutoff` and returns the rest with their outcome and risk. The model is saved
    under `model_dir`, along with the model and baseline errors.
    """
    examples = MissedDueDate.examples(Inputs(spark, data_dir).tickets(), calendar.today)
    scored = MissedDueDate.backtest(
        examples, cutoff, model_dir or scratch_path(spark, "missed_due_date")
    )
    return scored.select("ticket_id", "missed", col("estimate").alias("risk"))


def forecast_monthly_volume(
    spark: SparkSession,
    data_dir: str,
    year: int = TRAINING_CUTOFF.year,
    calendar: LoadCalendar = SNAPSHOT,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast a year of requests for staffing plans.

    Returns one row per agency and month of `year`, with the forecast based on earlier years and the actual count.
    The model and baseline errors are saved under `model_dir`.
    """
    forecasts = materialize(
        forecast_volume(Inputs(spark, data_dir).tickets(), calendar.first_year, year)
    )
    record_errors(
        forecasts,
        Table(spark, f"{model_dir or scratch_path(spark, 'volume_forecast')}/errors"),
    )
    return forecasts.drop("baseline_requests")


def zip_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes into four segments, so that similar neighbourhoods can be compared.

    Returns one row per postal code with its segment, based on the distribution of its requests across agencies.
    """
    return segment_postal_codes(Inputs(spark, data_dir).tickets())


def resolution_text_topics(
    spark: SparkSession, data_dir: str, themes: int = 10
) -> DataFrame:
    """Cluster free-text resolution descriptions into topics, so that outcomes can be counted.

    Returns one row per closed ticket, with the topic of its latest resolution and that topic's top terms.
    """
    return assign_topics(Inputs(spark, data_dir).tickets(), themes)

"""Forecast monthly volume per agency as the product of recent level, seasonal factor and citywide growth."""

import logging
from datetime import date
from itertools import groupby, pairwise
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    floor,
    least,
    lit,
    max_by,
    sqrt,
    when,
    zeroifnull,
)

from ticketlake.functions.times import midnight, month_number
from ticketlake.operators.expand import fill_slots
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import Table

log = logging.getLogger(__name__)

# Pseudo-count of requests that shrinks each month's seasonal factor toward 1.
SEASON_PRIOR_REQUESTS = 20

# Exponent that damps the historical yearly growth ratio, since only part of that growth is expected to continue.
GROWTH_DAMPING = 0.6

# Separating seasonality from level needs over two years of data. The model-to-baseline weight ratio is
# (observed months / EVEN_HISTORY_MONTHS) ** TRUST_POWER: about 1:1500 for one year and 250:1 for five.
EVEN_HISTORY_MONTHS = 30
TRUST_POWER = 8


def _estimate_yearly_growth(monthly_totals: dict[int, int]) -> float:
    """Return the damped median of the year-over-year ratios of median monthly volume."""
    months_by_year = groupby(sorted(monthly_totals), key=lambda month: month // 12)
    levels = [
        median(monthly_totals[month] for month in months)
        for _, months in months_by_year
    ]
    return (
        median([current / previous for previous, current in pairwise(levels)] or [1.0])
        ** GROWTH_DAMPING
    )


def forecast_volume(
    tickets: DataFrame, first_year: int, forecast_year: int
) -> DataFrame:
    """Return forecast, actual and seasonal naive baseline volumes per agency and month of `forecast_year`.

    The forecast uses earlier years only. A month with no rows for any agency is treated as missing, not as zero.
    The baseline is the latest observation for the same calendar month. The shorter the history, the more weight
    the baseline gets in the forecast.
    """
    start = date(first_year, 1, 1)
    history_months = 12 * (forecast_year - first_year)
    created = col("created_date")
    counts = materialize(
        tickets.dropna(subset="agency")
        .filter(
            (created >= midnight(start))
            & (created < midnight(date(forecast_year + 1, 1, 1)))
        )
        .groupBy(
            "agency", (month_number(created) - month_number(lit(start))).alias("month")
        )
        .agg(count("*").alias("requests"))
    )
    month = col("month")
    monthly_totals = dict(
        counts.filter(month < history_months).groupBy("month").sum("requests").collect()
    )
    observed_months = sorted(monthly_totals)

    by_agency = Window.partitionBy("agency")
    by_year = Window.partitionBy("agency", floor(month / 12))
    by_season = Window.partitionBy("agency", month % 12)
    observed = col("seen")
    expected = col("usual")
    is_recent = month.isin(observed_months[-12:])
    series = (
        fill_slots(counts, ["agency"], "month", 0, history_months + 11, ["requests"])
        .withColumn("seen", when(month.isin(observed_months), col("requests")))
        # Cap counts slightly above the expected value so that outliers (storms, mass duplicates) do not bias the fit.
        .withColumn("year_median", F.median(observed + 1).over(by_year))
        .withColumn(
            "usual",
            col("year_median")
            * F.median((observed + 1) / col("year_median")).over(by_season),
        )
        .withColumn(
            "calm",
            when(
                observed.isNotNull(),
                least(observed, 1.25 * expected + 3 * sqrt(expected)),
            ),
        )
        .withColumn("year_mean", when(observed.isNotNull(), avg("calm").over(by_year)))
    )
    capped_sum, mean_sum = (
        zeroifnull(F.sum(name).over(by_season)) for name in ("calm", "year_mean")
    )
    series = series.withColumn(
        "season",
        (capped_sum + SEASON_PRIOR_REQUESTS) / (mean_sum + SEASON_PRIOR_REQUESTS),
    )
    recent, recent_season = (
        F.sum(when(is_recent, col(name))).over(by_agency) for name in ("calm", "season")
    )

    model_forecast = (
        recent / recent_season * col("season") * _estimate_yearly_growth(monthly_totals)
    )
    baseline = zeroifnull(
        max_by(observed, when(observed.isNotNull(), month)).over(by_season)
    )
    baseline_weight = 1 / (
        1 + (len(observed_months) / EVEN_HISTORY_MONTHS) ** TRUST_POWER
    )
    forecasts = series.withColumns(
        {
            "forecast_requests": (1 - baseline_weight) * model_forecast
            + baseline_weight * baseline,
            "baseline_requests": baseline,
            "has_history": F.sum(observed).over(by_agency) > 0,
        }
    )
    return forecasts.filter(col("has_history") & (month >= history_months)).select(
        "agency",
        add_months(lit(start), month).alias("forecast_month"),
        col("requests").alias("actual_requests"),
        "forecast_requests",
        "baseline_requests",
    )


def record_errors(forecasts: DataFrame, errors_table: Table) -> None:
    """Store and log the total absolute errors of the forecast and the baseline."""
    actual = col("actual_requests")
    errors = forecasts.agg(
        F.sum(F.abs(col("forecast_requests") - actual)).alias("model_error"),
        F.sum(F.abs(col("baseline_requests") - actual)).alias("baseline_error"),
    )
    log.info("volume forecast: %s", errors_table.replace(errors).first().asDict())

"""Request volume by problem, location, channel and time.

All windows run over pre-aggregated counts, so their size depends on the date range and problem list, not ticket volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    hour,
    lag,
    lit,
    row_number,
    try_divide,
    unix_date,
    weekday,
    zeroifnull,
)

from ticketlake.functions.measures import percent, resolution_hours
from ticketlake.functions.times import (
    day_of,
    midnight,
    month_number,
    month_from_number,
    year_of,
)
from ticketlake.months import add_months
from ticketlake.operators.expand import fill_slots
from ticketlake.schema import INCIDENT_KEY

HOURS_PER_WEEK = 7 * 24


def compute_monthly_trends(
    tickets: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count incidents per problem and month, with MoM and YoY changes and a trailing 12-month total."""
    created = col("created_date")
    counts = (
        tickets.filter(
            (created >= midnight(first_month))
            & (created < midnight(add_months(last_month, 1)))
        )
        .select(*INCIDENT_KEY)
        .distinct()
        .groupBy("problem", month_number(created).alias("month"))
        .agg(F.count("*").alias("incidents"))
    )
    first_index = month_number(lit(first_month))
    last_index = month_number(lit(last_month))
    series = fill_slots(
        counts, ["problem"], "month", first_index, last_index, ["incidents"]
    )
    problem_window = Window.partitionBy("problem").orderBy("month")

    def pct_change(lag_months: int) -> Column:
        previous_count = lag("incidents", lag_months).over(problem_window)
        return percent(col("incidents") - previous_count, previous_count)

    return series.select(
        "problem",
        month_from_number("month").alias("report_month"),
        "incidents",
        pct_change(1).alias("month_change_pct"),
        pct_change(12).alias("year_change_pct"),
        F.sum("incidents")
        .over(problem_window.rowsBetween(-11, 0))
        .alias("trailing_year"),
    )


def get_top_problems(tickets: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most reported problems per year and borough, with their share of requests and prior-year rank."""
    counts = (
        tickets.dropna(subset=["created_date", "borough", "problem"])
        .groupBy(year_of("created_date").alias("report_year"), "borough", "problem")
        .agg(F.count("*").alias("request_count"))
    )
    group_window = Window.partitionBy("report_year", "borough")
    ranked = counts.select(
        "report_year",
        "borough",
        row_number()
        .over(group_window.orderBy(desc("request_count"), "problem"))
        .cast("long")
        .alias("rank_no"),
        "problem",
        "request_count",
        percent("request_count", F.sum("request_count").over(group_window)).alias(
            "share_pct"
        ),
    )
    prior_year_window = (
        Window.partitionBy("borough", "problem")
        .orderBy("report_year")
        .rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_rank_no", F.min("rank_no").over(prior_year_window)
    ).filter(col("rank_no") <= top_n)


def detect_daily_spikes(
    tickets: DataFrame, baseline_days: int = 28, factor: int = 4, min_requests: int = 3
) -> DataFrame:
    """Find days when a problem's request count exceeds `factor` times its mean over the previous `baseline_days`."""
    daily_counts = (
        tickets.dropna(subset=["problem", "created_date"])
        .groupBy("problem", day_of("created_date").alias("report_day"))
        .agg(
            F.count("*").alias("request_count"),
            count_distinct("incident_address").alias("address_count"),
        )
    )
    baseline_window = (
        Window.partitionBy("problem")
        .orderBy(unix_date("report_day"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_counts = daily_counts.withColumn(
        "recent", zeroifnull(F.sum("request_count").over(baseline_window))
    )

    count = col("request_count")
    baseline = col("recent") / baseline_days
    is_spike = (count >= min_requests) & (
        count * baseline_days > factor * col("recent")
    )
    return daily_counts.filter(is_spike).select(
        "problem",
        "report_day",
        "request_count",
        baseline.alias("baseline"),
        try_divide(count, baseline).alias("spike_ratio"),
        "address_count",
    )


def summarize_channels(tickets: DataFrame) -> DataFrame:
    """Count requests by channel per year and borough, with the percentage submitted online or by mobile app."""
    phone, online, mobile = (
        count_if(col("open_data_channel_type") == c)
        for c in ("PHONE", "ONLINE", "MOBILE")
    )
    total = F.count("*")
    return tickets.groupBy(year_of("created_date").alias("report_year"), "borough").agg(
        phone.alias("phone_rows"),
        online.alias("online_rows"),
        mobile.alias("mobile_rows"),
        (total - phone - online - mobile).alias("other_rows"),
        total.alias("request_count"),
        percent(online + mobile, total).alias("digital_pct"),
    )


def compute_hour_of_week_profile(tickets: DataFrame) -> DataFrame:
    """Compute request volume and mean resolution time per agency for all 168 hours of the week."""
    hour_of_week = weekday(day_of("created_date")) * 24 + hour("created_date")
    counts = (
        tickets.dropna(subset="created_date")
        .groupBy("agency", hour_of_week.cast("long").alias("hour"))
        .agg(
            F.count("*").alias("request_count"),
            avg(resolution_hours()).alias("avg_resolution_hours"),
        )
    )
    return fill_slots(
        counts, ["agency"], "hour", 0, HOURS_PER_WEEK - 1, ["request_count"]
    ).select(
        "agency",
        (floor(col("hour") / 24) + 1).alias("iso_weekday"),
        (col("hour") % 24).alias("hour_of_day"),
        "request_count",
        percent(
            "request_count", F.sum("request_count").over(Window.partitionBy("agency"))
        ).alias("share_pct"),
        "avg_resolution_hours",
    )

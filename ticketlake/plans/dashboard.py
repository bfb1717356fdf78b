"""Compute dashboard metrics for any number of filter selections at once.

A selection has a `selection_id`, a `report_level`, a list of `agencies` (empty or null for all) and a date range.
To avoid comparing every report row with every selection, the report is pre-aggregated per agency and across all
agencies, then equi-joined to the selections on that scope.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    grouping,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ticketlake.functions.times import month_of

log = logging.getLogger(__name__)

MONTHLY = "Monthly"
YEARLY = "Yearly"

_SCOPE = ["all_agencies", "scope_agency"]


def _explode_selection_scopes(selections: DataFrame, level: str) -> DataFrame:
    """Return one row per selection and distinct selected agency, or a single row if it selects all agencies."""
    selects_all = coalesce(array_size("agencies"), lit(0)) == 0
    agencies = when(selects_all, array(lit(""))).otherwise(array_distinct("agencies"))
    return selections.filter(col("report_level") == level).select(
        "selection_id",
        "start_date",
        "end_date",
        selects_all.alias("all_agencies"),
        explode(agencies).alias("scope_agency"),
    )


def _explode_row_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its own agency and once for the all-agencies scope."""
    exploded_df = df.withColumn("all_agencies", explode(lit([False, True])))
    return exploded_df.withColumn(
        "scope_agency", when(col("all_agencies"), "").otherwise(col("agency"))
    )


def _build_page(
    report: DataFrame, selections: DataFrame, level: str, period: str, in_range: Column
) -> DataFrame:
    if report.isEmpty():
        log.warning("the %s report is empty", level.lower())

    scope_totals = (
        _explode_row_scopes(report)
        .groupBy(*_SCOPE, period, "borough")
        .agg(
            F.sum("total_requests").alias("requests"),
            F.sum("avg_resolution_hours").alias("hours"),
            count("avg_resolution_hours").alias("means"),
        )
    )
    scopes = _explode_selection_scopes(selections, level)
    matched_df = scope_totals.join(scopes, _SCOPE).filter(in_range)
    # Add a placeholder row per selection so that it gets KPIs even if its filters match nothing.
    matched_df = matched_df.unionByName(
        scopes.select("selection_id"), allowMissingColumns=True
    )

    panel = (
        when(grouping(period) == 0, "over_time")
        .when(grouping("borough") == 0, "by_borough")
        .otherwise("kpi")
    )
    grouping_sets = [
        ["selection_id"],
        ["selection_id", period],
        ["selection_id", "borough"],
    ]
    panels = matched_df.groupingSets(
        grouping_sets, "selection_id", period, "borough"
    ).agg(
        panel.alias("panel"),
        zeroifnull(F.sum("requests")).alias("total_requests"),
        try_divide(F.sum("hours"), F.sum("means")).alias("mean_of_means"),
    )
    is_kpi = col("panel") == "kpi"
    panel_window = Window.partitionBy("selection_id", "panel").orderBy(
        period, desc("total_requests"), "borough"
    )
    return panels.filter(
        is_kpi | col(period).isNotNull() | col("borough").isNotNull()
    ).select(
        "selection_id",
        "panel",
        row_number().over(panel_window).cast("long").alias("sort_no"),
        period,
        "borough",
        "total_requests",
        when(is_kpi, col("mean_of_means")).alias("avg_resolution_hours"),
    )


def build_monthly_pages(monthly_report: DataFrame, selections: DataFrame) -> DataFrame:
    """Build three panels per monthly selection: summary metrics (`kpi`), requests `over_time` and ranking `by_borough`.

    The resolution time KPI is the mean of the report rows' means, not weighted by request count.
    """
    month = col("report_month")
    in_range = month.between(coalesce("start_date", month), coalesce("end_date", month))
    return _build_page(monthly_report, selections, MONTHLY, "report_month", in_range)


def build_yearly_pages(annual_report: DataFrame, selections: DataFrame) -> DataFrame:
    """Build the `kpi`, `over_time` and `by_borough` panels per yearly selection. No date filter is applied."""
    return _build_page(annual_report, selections, YEARLY, "report_year", lit(True))


def get_filter_options(
    df: DataFrame, selections: DataFrame, time_column: str
) -> DataFrame:
    """Return the sidebar options for each selection: all agencies, and the month range of its selected agencies.

    `df` may be the tickets or the monthly report, since both cover the same agencies and months.
    """
    date_ranges = df.groupBy("agency").agg(
        F.min(time_column).alias("first"), F.max(time_column).alias("last")
    )
    month_bounds = (
        _explode_row_scopes(date_ranges)
        .join(_explode_selection_scopes(selections, MONTHLY), _SCOPE)
        .groupBy("selection_id")
        .agg(
            month_of(F.min("first")).alias("first_month"),
            month_of(F.max("last")).alias("last_month"),
        )
    )
    sidebar = struct(
        (count("*") == 0).alias("report_empty"),
        sort_array(collect_list("agency")).alias("agency_options"),
    )
    return (
        selections.select(
            "selection_id", date_ranges.agg(sidebar).scalar().alias("sidebar")
        )
        .join(month_bounds, "selection_id", "left")
        .select("selection_id", "sidebar.*", "first_month", "last_month")
    )

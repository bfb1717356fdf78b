"""Agency performance metrics that supplement the monthly and annual reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    try_divide,
    when,
)

from ticketlake.functions.measures import (
    belongs_to_department,
    is_closed,
    is_resolved,
    percent,
    performance_measures,
    resolution_hours,
)
from ticketlake.functions.times import DAY, HOUR, elapsed, midnight, month_of, year_of
from ticketlake.operators.joins import join_lookup
from ticketlake.plans.lookups import PROGRAM
from ticketlake.schema import HOUSING_AGENCY, INCIDENT_KEY


def compute_subtotals(incidents: DataFrame) -> DataFrame:
    """Cube performance metrics by year, borough and agency. Grouping flags distinguish subtotals from null keys."""
    flag_to_column = {
        "all_years": "report_year",
        "all_boroughs": "borough",
        "all_agencies": "agency",
    }
    grouping_flags = (
        (grouping(column) == 1).alias(flag) for flag, column in flag_to_column.items()
    )
    incidents_with_year = incidents.withColumn("report_year", year_of("created_date"))
    cube = incidents_with_year.cube(*flag_to_column.values()).agg(
        *grouping_flags, *performance_measures()
    )
    return cube.select(
        *flag_to_column, *(name for name in cube.columns if name not in flag_to_column)
    )


def compute_closure_cohorts(tickets: DataFrame) -> DataFrame:
    """Compute same-month, 1-day, 7-day and 30-day incident closure rates per creation month and agency."""
    dated_tickets = tickets.dropna(subset="created_date")
    incidents = dated_tickets.groupBy(*INCIDENT_KEY).agg(
        F.max("closed_date").alias("closed_date")
    )
    resolution_time = col("closed_date") - col("created_date")

    def closure_pct(condition: Column) -> Column:
        return percent(count_if(is_resolved() & condition), count("*"))

    return incidents.groupBy(
        month_of("created_date").alias("report_month"), "agency"
    ).agg(
        count("*").alias("incidents"),
        closure_pct(month_of("closed_date") == month_of("created_date")).alias(
            "same_month_pct"
        ),
        closure_pct(resolution_time <= DAY).alias("day_pct"),
        closure_pct(resolution_time <= 7 * DAY).alias("week_pct"),
        closure_pct(resolution_time <= 30 * DAY).alias("thirty_day_pct"),
    )


def compute_deadline_compliance(tickets: DataFrame, today: date) -> DataFrame:
    """Count on-time, late and overdue tickets among those due before `today`, per due month, agency and borough."""
    closed = col("closed_date")
    due = col("due_date")
    is_late = (closed > due) & (closed < midnight(today))
    due_count = count("*")
    on_time_count = count_if(closed <= due)
    late_count = count_if(is_late)
    return (
        tickets.filter(due < midnight(today))
        .groupBy(month_of(due).alias("due_month"), "agency", "borough")
        .agg(
            due_count.alias("due_rows"),
            on_time_count.alias("on_time_rows"),
            late_count.alias("late_rows"),
            (due_count - on_time_count - late_count).alias("overdue_rows"),
            percent(on_time_count, due_count).alias("on_time_pct"),
            avg(when(is_late, elapsed(due, closed, HOUR))).alias("avg_hours_late"),
        )
    )


def compute_service_gaps(tickets: DataFrame) -> DataFrame:
    """Compare each agency's mean resolution hours per borough to its citywide mean for the same problem/year mix."""
    case_mix_key = ("agency", "problem", "report_year")
    totals = (
        tickets.filter(is_resolved())
        .withColumn("report_year", year_of("created_date"))
        .groupBy(*case_mix_key, "borough")
        .agg(count("*").alias("rows"), F.sum(resolution_hours()).alias("hours"))
    )
    window = Window.partitionBy(*case_mix_key)
    totals = totals.withColumn(
        "expected",
        col("rows") * (F.sum("hours").over(window) / F.sum("rows").over(window)),
    )
    return totals.groupBy("agency", "borough").agg(
        F.sum("rows").alias("closed_rows"),
        (F.sum("hours") / F.sum("rows")).alias("avg_hours"),
        (F.sum("expected") / F.sum("rows")).alias("expected_hours"),
        try_divide(F.sum("hours"), F.sum("expected")).alias("gap_ratio"),
    )


def summarize_housing_programs(
    tickets: DataFrame, housing_lookup: DataFrame, department: str = HOUSING_AGENCY
) -> DataFrame:
    """Aggregate housing tickets by year, borough and program. A ticket counts in every program listing its problem."""
    join_keys = ("problem", "problem_detail")
    programs = (
        housing_lookup.dropna(subset=PROGRAM).select(*join_keys, PROGRAM).distinct()
    )
    program_tickets = join_lookup(
        tickets.filter(belongs_to_department(department)), programs, join_keys
    )
    return program_tickets.groupBy(
        year_of("created_date").alias("report_year"), "borough", PROGRAM
    ).agg(
        count("*").alias("request_count"),
        count_if(is_closed()).alias("closed_requests"),
        count_distinct("bbl").alias("buildings"),
        avg(resolution_hours()).alias("avg_resolution_hours"),
    )

"""Cast raw source rows to the lake schema and quarantine those that would lose data in the cast."""

import operator
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, substring, when

from ticketlake.functions.cells import null_if_missing_sql, cast_field_sql
from ticketlake.months import add_months
from ticketlake.schema import LANDED_TYPES, TICKET_COLUMNS, TYPED_SCHEMA
from ticketlake.sources.tables import Table

# Columns that the warehouse data tests require to be non-null.
REQUIRED_COLUMNS = ("unique_key", "created_date")


class RowCountMismatch(RuntimeError):
    """Raised when the number of rows written differs from the number read."""


def type_rows(raw_df: DataFrame) -> DataFrame:
    """Cast the ticket columns by name, filling missing ones with null. Extra columns are appended unchanged."""
    columns = raw_df.columns
    cast_exprs = [
        f"CAST({cast_field_sql(field) if field.name in columns else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
        for field in TYPED_SCHEMA
    ]
    return raw_df.selectExpr(
        *cast_exprs, *(f"`{name}`" for name in columns if name not in TICKET_COLUMNS)
    )


def _month_prefix(month: date) -> str:
    return f"{month:%Y-%m-}"


def has_month_prefix(months: Collection[date]) -> Column:
    """Check whether the raw `created_date` starts with the `yyyy-MM-` of any given month, even if it is malformed."""
    if not months:
        return lit(False)
    # A half-open range on the raw string allows predicate pushdown; `isin` then excludes unwanted months in between.
    created = col("created_date")
    in_range = (created >= _month_prefix(min(months))) & (
        created < _month_prefix(add_months(max(months), 1))
    )
    return (
        created.isNotNull()
        & in_range
        & substring(created, 1, 8).isin(*map(_month_prefix, months))
    )


def fetch_months(source: DataFrame, months: Collection[date]) -> DataFrame:
    """Filter raw rows to the given months and add `file_month`."""
    month = substring("created_date", 1, 7).try_cast("date")
    return source.filter(has_month_prefix(months)).withColumn("file_month", month)


def _build_validation_checks() -> dict[str, Column]:
    """Return a predicate per column, sorted by name, that flags missing required values and failed casts."""

    def build_check(name: str) -> Column:
        expects_value = (
            "TRUE"
            if name in REQUIRED_COLUMNS
            else f"{null_if_missing_sql(name)} IS NOT NULL"
        )
        return expr(f"{expects_value} AND {cast_field_sql(TYPED_SCHEMA[name])} IS NULL")

    return {
        name: build_check(name) for name in sorted({*REQUIRED_COLUMNS, *LANDED_TYPES})
    }


@dataclass(frozen=True)
class LandingCounts:
    """Counts of accepted and quarantined source rows."""

    accepted_rows: int
    quarantined_rows: int


def land_with_quarantine(
    source: DataFrame, target: Table, quarantine: Table
) -> LandingCounts:
    """Cast and write valid rows; quarantine invalid rows raw with their `faults`. Publish only if counts reconcile."""
    checks = _build_validation_checks()
    is_invalid = reduce(operator.or_, checks.values())
    failed_columns = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    valid_draft = target.write(type_rows(source.filter(~is_invalid)))
    invalid_draft = quarantine.write(
        source.filter(is_invalid).withColumn("faults", failed_columns)
    )

    counts = LandingCounts(
        target.read_draft(valid_draft).count(),
        quarantine.read_draft(invalid_draft).count(),
    )
    if counts.accepted_rows + counts.quarantined_rows != (
        source_count := source.count()
    ):
        raise RowCountMismatch(f"{source_count} source rows became {counts}")
    quarantine.publish(invalid_draft)
    target.publish(valid_draft)
    return counts

"""Data quality tests for the staging table: `ticket_id` is unique and not null, and `created_date` is not null."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from ticketlake.sources.tables import Table

log = logging.getLogger(__name__)

UNIQUE_ID_TEST = "unique_ticket_id"
NOT_NULL_ID_TEST = "not_null_ticket_id"
NOT_NULL_CREATED_DATE_TEST = "not_null_created_date"


class StepResult(NamedTuple):
    """The result of one step, as recorded in the run log."""

    step: str
    row_count: int | None
    outcome: str


def find_failing_ids(tickets: DataFrame) -> DataFrame:
    """Return one row per test and failing ticket id, with its `failing_rows` count. All tests share one shuffle."""
    counts_by_id = tickets.groupBy("ticket_id").agg(
        F.count("*").alias("rows"),
        count_if(col("created_date").isNull()).alias("undated"),
    )
    has_id = col("ticket_id").isNotNull()
    row_count = col("rows")
    tests = [
        when(has_id & (row_count > 1), row_count).alias(UNIQUE_ID_TEST),
        when(~has_id, row_count).alias(NOT_NULL_ID_TEST),
        col("undated").alias(NOT_NULL_CREATED_DATE_TEST),
    ]
    results = counts_by_id.unpivot("ticket_id", tests, "test_name", "failing_rows")
    return results.filter(col("failing_rows") > 0).select(
        "test_name", "ticket_id", "failing_rows"
    )


def run_data_tests(tickets: DataFrame, failures: Table) -> list[StepResult]:
    """Store the failing ids and return each test's result, with its count of duplicated ids or rows with nulls."""
    failure_count = when(col("test_name") == UNIQUE_ID_TEST, 1).otherwise(
        col("failing_rows")
    )
    counts = dict(
        failures.replace(find_failing_ids(tickets))
        .groupBy("test_name")
        .agg(F.sum(failure_count))
        .collect()
    )
    results = [
        StepResult(test, counts.get(test, 0), "fail" if test in counts else "pass")
        for test in (UNIQUE_ID_TEST, NOT_NULL_ID_TEST, NOT_NULL_CREATED_DATE_TEST)
    ]
    for test, count, outcome in results:
        log.log(
            logging.WARNING if count else logging.INFO,
            "data test %s: %s (%d)",
            test,
            outcome,
            count,
        )
    return results

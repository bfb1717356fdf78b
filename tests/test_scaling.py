"""Scalability tests that inspect Spark's physical plans."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    isnull,
    md5,
    spark_partition_id,
    struct,
    when,
)

from tests.made_up import landed
from ticketlake.operators.joins import join_summary
from ticketlake.plans import queries
from ticketlake.plans.incidents import build_intermediate, deduplicate_tickets
from ticketlake.plans.landing import fetch_months
from ticketlake.plans.lookups import Lookups, enrich
from ticketlake.plans.merging import deduplicate_by_id
from ticketlake.plans.reports import annual_report
from ticketlake.plans.staging import stage
from ticketlake.settings import BROADCAST_BYTES, ROWS_PER_GROUP, session_settings
from ticketlake.sources.csv_files import RawArchive
from ticketlake.sources.inputs import Inputs
from ticketlake.sources.tables import MonthlyTable, PublishedTable, Table
from ticketlake.streaming.distinct import deduplicate_stream

# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
TINY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": 32,
}


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every table write and `collect()` call."""
    captured_plans = []

    def spy_on(cls: type, method_name: str, get_df) -> None:
        original = getattr(cls, method_name)

        def wrapper(*args):
            captured_plans.append(get_physical_plan(get_df(*args)))
            return original(*args)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "collect", lambda df: df)
    for table_cls in (PublishedTable, RawArchive):
        spy_on(table_cls, "_save", lambda table, writer, path: writer._df)
    return captured_plans


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows have a null key."""
    key = when(col("id") % 3 > 0, col("id") % 5000)
    text = md5(col("id").cast("string"))
    return spark.range(90_000, numPartitions=16).select(
        key.alias("key"), text.alias("text")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_summary_splits_skewed_key(spark, skewed, how):
    with session_settings(spark, TINY_PARTITIONS_CONF):
        joined_df = join_summary(skewed, skewed.groupBy("key").count(), ["key"], how)
        by_partition = joined_df.groupBy(spark_partition_id())
        partition_stats = by_partition.agg(
            F.count("*").alias("rows"), F.max(struct("*"))
        ).collect()
    assert sum(stats.rows for stats in partition_stats) == 90_000
    assert max(stats.rows for stats in partition_stats) < 9000


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    with session_settings(spark, TINY_PARTITIONS_CONF):
        Table(spark, str(tmp_path), partition_by="is_hot").replace(
            skewed.withColumn("is_hot", isnull("key"))
        )
    assert len(list(tmp_path.glob("data/*/is_hot=true/*.parquet"))) > 4


def test_deduplicate_stream_drops_most_duplicates_before_state_store(spark, tmp_path):
    spark.range(30_000).select(
        when(col("id") < 100, col("id")).alias("key")
    ).write.parquet(f"{tmp_path}/inbox")
    stream_df = deduplicate_stream(
        spark.readStream.schema("key long").parquet(f"{tmp_path}/inbox"), ["key"]
    )
    writer = stream_df.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsUpdated"] == 101
    assert state["customMetrics"]["numDroppedDuplicateRows"] < 300


def test_reports_deduplicate_before_shuffle_and_prune_long_text_column(spark, tiny_dir):
    plan = get_physical_plan(
        annual_report(deduplicate_tickets(Inputs(spark, tiny_dir).tickets()))
    )
    assert re.search(
        r"Exchange hashpartitioning\(created_date.*\n.*WindowGroupLimit .* Partial",
        plan,
    )
    assert plan.count("Exchange") == 2
    assert "resolution_description" not in plan


def test_intermediate_table_shuffles_tickets_once_after_partial_aggregation(
    spark, tiny_dir
):
    tables = Inputs(spark, tiny_dir)
    plan = get_physical_plan(
        build_intermediate(
            stage(tables.landed()),
            Lookups(tables.agency_lookup(), tables.housing_lookup()),
        )
    )
    ticket_plan = plan[: plan.index("BroadcastExchange")]
    assert ticket_plan.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(created_date.*\n.*partial_min", ticket_plan
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1_000_000, True), (100, False)])
def test_lookups_are_broadcast_only_below_threshold(
    spark, tiny_dir, limit, is_broadcast
):
    tables = Inputs(spark, tiny_dir)
    with session_settings(
        spark, {BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plan = get_physical_plan(
            enrich(
                tables.tickets(),
                Lookups(tables.agency_lookup(), tables.housing_lookup()),
            )
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_fetch_months_pushes_down_date_range_filter(spark, tiny_dir):
    plan = get_physical_plan(
        fetch_months(Inputs(spark, tiny_dir).source(), [date(2024, 12, 1)])
    )
    assert (
        "GreaterThanOrEqual(created_date,2024-12-), LessThan(created_date,2025-01-)"
        in plan
    )


def test_range_lookup_prunes_day_partitions(spark, inputs):
    timestamps = [
        "2024-12-31 23:59",
        "2025-01-01 00:00",
        "2025-12-31 23:59",
        "2026-01-01 00:00",
        None,
    ]
    rows = [
        landed(ts, ts, complaint_type="COLD FLAT", borough="CORVANE")
        for ts in timestamps
    ]
    result_df = queries.staging_range_lookup(spark, inputs(landed_requests=rows).folder)

    assert sorted(row.ticket_id for row in result_df.collect()) == timestamps[1:3]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2
    assert "EqualTo(borough,CORVANE)" in get_physical_plan(result_df)


def test_each_lake_rebuild_scans_raw_files_once_without_shuffle(spark, tiny_dir, plans):
    queries.rebuild_lake_from_raw(spark, tiny_dir)

    assert ["Exchange" in plan for plan in plans if "FileScan csv" in plan] == [
        False,
        False,
    ]
    assert sum("PushedAggregation: [COUNT(*)]" in plan for plan in plans) == 2


def test_id_deduplication_shuffles_full_rows_once_without_broadcast(
    spark, tiny_dir, plans
):
    queries.one_row_per_ticket(spark, tiny_dir)

    full_row_plan, pruned_plan = re.split(
        r"FileScan .*resolution_description.*", plans[-1]
    )
    assert full_row_plan.count("Exchange") == 1
    assert "agency" not in pruned_plan
    assert "Broadcast" not in plans[-1]


def test_id_deduplication_splits_large_month_and_preaggregates_hot_key(
    spark, inputs, tmp_path, plans
):
    rows = [landed(str(i) if i % 5 else "hot") for i in range(5000)]
    deduped_table = MonthlyTable(spark, f"{tmp_path}/repaired", "file_month")
    with session_settings(spark, TINY_PARTITIONS_CONF | {ROWS_PER_GROUP: 100}):
        deduplicate_by_id(
            inputs(landed_requests=rows).landed(),
            deduped_table,
            Table(spark, f"{tmp_path}/unidentified"),
        )

    assert re.search(
        r"Exchange hashpartitioning\(file_month#\d+, unique_key.*\n.*partial_min",
        plans[-1],
    )
    rows_per_file = [
        count
        for _, count in deduped_table.read()
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 4001 and max(rows_per_file) < 200
    assert deduped_table.read().filter("copies > 1").select(
        "unique_key", "copies"
    ).collect() == [("hot", 1000)]

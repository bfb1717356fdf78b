"""Tests for table publishing and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.comparing import assert_same_rows
from ticketlake.plans.loading import open_lake
from ticketlake.sources import files
from ticketlake.sources.literals import create_literal_df
from ticketlake.sources.scratch import materialize, scratch_path, temporary_scratch
from ticketlake.sources.tables import (
    MicroBatch,
    MonthlyTable,
    Table,
    list_unused_folders,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, "month date, value string")


@pytest.fixture
def monthly(spark, tmp_path):
    return MonthlyTable(spark, str(tmp_path / "table"), "month")


def test_staged_write_is_not_visible_until_published(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path))
    staged_write = table.write(frame((JANUARY, "a")))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(staged_write)
    assert_same_rows(table.read().collect(), [(JANUARY, "a")])


def test_failed_replace_leaves_table_unchanged(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path))
    table.replace(frame((JANUARY, "a")))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            frame((MARCH, "b")).withColumn(
                "value", raise_error("broken").cast("string")
            )
        )
    assert_same_rows(table.read().collect(), [(JANUARY, "a")])


def test_replace_preserves_existing_files_and_reader_snapshots(spark, tmp_path, frame):
    (tmp_path / "notes.txt").write_text("not the table's")
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(frame((JANUARY, "a")))
    table.replace(frame((MARCH, "b")))

    assert_same_rows(table.read().collect(), [(MARCH, "b")])
    assert_same_rows(snapshot_df.collect(), [(JANUARY, "a")])
    assert (tmp_path / "notes.txt").exists()
    (unused,) = list_unused_folders(spark, table.path)
    assert all(unused in path for path in snapshot_df.inputFiles())


def test_replace_overwrites_or_clears_only_specified_months(monthly, frame):
    monthly.replace(frame((JANUARY, "a"), (FEBRUARY, "b"), (MARCH, "c"), (None, "d")))
    monthly.replace(
        frame((JANUARY, "new"), (MARCH, "not asked for")), [JANUARY, FEBRUARY]
    )

    assert_same_rows(
        monthly.read().collect(), [(JANUARY, "new"), (MARCH, "c"), (None, "d")]
    )
    assert monthly.months() == {JANUARY: 2, MARCH: 1, None: 1}
    assert_same_rows(monthly.read([None, FEBRUARY]).collect(), [(None, "d")])
    assert monthly.read([]).collect() == []


def test_adopted_files_are_read_until_their_month_is_replaced(
    monthly, tmp_path, frame, spark
):
    existing_path = str(tmp_path / "existing")
    frame((JANUARY, "a"), (FEBRUARY, "b")).write.parquet(existing_path)
    monthly.adopt(existing_path)
    monthly.replace(frame((FEBRUARY, "new")), [FEBRUARY])

    assert_same_rows(monthly.read().collect(), [(JANUARY, "a"), (FEBRUARY, "new")])
    assert spark.read.parquet(existing_path).count() == 2
    with pytest.raises(FileExistsError):
        monthly.adopt(existing_path)


def test_adopt_rejects_files_without_month_column(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/existing")
    with pytest.raises(ValueError, match="no file_month"):
        open_lake(spark, f"{tmp_path}/lake").adopt(f"{tmp_path}/existing")


def test_unmanaged_folders_are_not_listed_as_unused(spark, tmp_path):
    (tmp_path / "data" / "downloads").mkdir(parents=True)
    assert list_unused_folders(spark, str(tmp_path)) == []


def test_append_batch_is_idempotent(monthly, frame):
    for stream_id, batch_id, value in [
        ("s", 0, "a"),
        ("s", 1, "b"),
        ("s", 1, "replayed"),
        ("other", 0, "c"),
    ]:
        monthly.append_batch(frame((JANUARY, value)), MicroBatch(stream_id, batch_id))
    assert sorted(row.value for row in monthly.read().collect()) == ["a", "b", "c"]


def test_compaction_rewrites_only_fragmented_months_and_preserves_batch_ids(
    monthly, frame
):
    monthly.append_batch(frame((JANUARY, "a"), (MARCH, "b")), MicroBatch("s", 0))
    monthly.append_batch(frame((JANUARY, "c")), MicroBatch("s", 1))
    march_files = monthly.read([MARCH]).inputFiles()

    assert monthly.compact() == [JANUARY]
    monthly.append_batch(frame((JANUARY, "replayed")), MicroBatch("s", 1))
    assert_same_rows(
        monthly.read().collect(), [(JANUARY, "a"), (MARCH, "b"), (JANUARY, "c")]
    )
    assert len(monthly.read([JANUARY]).inputFiles()) == 1
    assert monthly.read([MARCH]).inputFiles() == march_files
    unused = list_unused_folders(monthly.spark, monthly.path)
    assert len(unused) == 2 and not any(
        folder in path for folder in unused for path in monthly.read().inputFiles()
    )


def test_manifest_file_is_never_overwritten(spark, tmp_path):
    files.create_text_file(spark, str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, str(tmp_path), "1.json", "second")
    assert files.read_text(spark, str(tmp_path / "1.json")) == "first"


def _make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    assert scratch_path(
        _make_fake_session("yarn", "hdfs:///shared/"), "step"
    ).startswith("hdfs:///shared/ticketlake/step-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(_make_fake_session("yarn", None), "step")


def test_temporary_scratch_deletes_only_data_created_in_its_context(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark) as scratch_dir:
        assert all(
            scratch_dir.removeprefix("file:") in path
            for path in materialize(spark.range(3)).inputFiles()
        )
    assert not Path(scratch_dir.removeprefix("file:")).exists()
    assert outer_df.count() == 3

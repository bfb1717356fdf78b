"""Tests for the streaming sink tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from tests.comparing import assert_same_rows
from ticketlake.sources.literals import create_literal_df
from ticketlake.sources.tables import MicroBatch, list_unused_folders
from ticketlake.streaming.sinks import ChangeTable, KeyedTable


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, amount bigint")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def folders(rows) -> set[str]:
    return {path.rpartition("/")[0] for path in rows.inputFiles()}


def test_tiered_compaction_preserves_results(spark, tmp_path, frame, merging_often):
    table = ChangeTable(spark, str(tmp_path), add_up)
    folder_counts = []
    for batch_id in range(10):
        table.append_batch(frame(("a", 1), (None, batch_id)), MicroBatch("s", batch_id))
        folder_counts.append(len(folders(table.changes())))
    table.append_batch(frame(("replayed", 1)), MicroBatch("s", 9))

    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(table.read().collect(), [("a", 10), (None, 45)])
    assert table.read(isnull("key")).collect() == [(None, 45)]

    unused = list_unused_folders(spark, str(tmp_path))
    assert len(unused) == 12 and not any(
        folder in path for folder in unused for path in table.changes().inputFiles()
    )


def test_failed_compaction_is_retried_on_batch_replay(
    spark, tmp_path, frame, merging_often
):
    def fail(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        for batch_id in range(3):
            ChangeTable(spark, str(tmp_path), fail).append_batch(
                frame(("a", 1)), MicroBatch("s", batch_id)
            )

    table = ChangeTable(spark, str(tmp_path), add_up)
    table.append_batch(frame(("a", 1)), MicroBatch("s", 2))
    assert table.changes().collect() == [("a", 3)]


def test_upsert_writes_only_changed_rows(spark, tmp_path, frame):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(frame(("stays", 1), ("changes", 1), (None, 1)), MicroBatch("s", 0))
    initial_folders = folders(table.stored.changes())
    table.upsert(frame(("changes", None)), MicroBatch("s", 1))

    assert_same_rows(
        table.read().collect(), [("stays", 1), ("changes", None), (None, 1)]
    )
    assert (
        initial_folders < folders(table.stored.changes())
        and table.stored.changes().count() == 4
    )


def test_deletes_survive_compaction_and_keys_can_be_reinserted(
    spark, tmp_path, frame, merging_often
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    initial_df = frame(("gone", 1), ("replaced", 1), ("returns", 1))
    batches = [
        (initial_df, None),
        (frame(), None),
        (frame(), None),
        (frame(("replaced", 2)), initial_df),
        (frame(), None),
    ]
    for batch_id, (rows, replaced_df) in enumerate(
        [*batches, (frame(("returns", 3)), None)]
    ):
        table.upsert(rows, MicroBatch("s", batch_id), replaced_df)
    assert_same_rows(table.read().collect(), [("replaced", 2), ("returns", 3)])

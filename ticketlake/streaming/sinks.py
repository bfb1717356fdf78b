"""Merge-on-read streaming sinks whose write cost scales with the micro-batch size rather than the table size.

Late updates affect nearly every month, so overwriting the affected partitions would rewrite the table on every
batch. Instead, each batch is appended as a separate folder, and the folders are merged at read time.
"""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticketlake.operators.ranking import get_top_row, greatest, smallest
from ticketlake.settings import folders_per_merge
from ticketlake.sources.tables import Draft, MicroBatch, PublishedTable


class ChangeTable(PublishedTable):
    """A table of appended micro-batches, reduced by `merge` on read. By default, all rows are kept.

    `merge` must give the same result however the rows are split and pre-merged, like a sum or a latest-row selection.
    Tiered compaction merges small folders into progressively larger ones, so both the folder count and write
    amplification grow only logarithmically. `partition_by` enables partition pruning and must be one of the columns
    that `merge` groups by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, partition_by)
        self.merge = merge

    def append_batch(self, merged_df: DataFrame, batch: MicroBatch) -> None:
        """Idempotently append a micro-batch. Its rows must already be reduced by `merge`."""
        if (written := self._write_batch(merged_df, batch)) is not None:
            self._add(*written)
        self._merge_full_tiers()

    def publish(self, draft: Draft) -> None:
        """Append a draft outside of a stream. Its rows must already be reduced by `merge`."""
        self._add(draft, self._release())
        self._merge_full_tiers()

    def changes(self) -> DataFrame:
        """Return the stored rows without merging them. Some may be superseded."""
        release = self._release()
        return self._read_folders(self._folders(release), self._schema(release))

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered by a predicate on the columns that `merge` groups by."""
        release = self._release()
        folders = self._folders(release)
        df = self._read_folders(folders, self._schema(release))
        if predicate is not None:
            df = df.filter(predicate)
        return df if len(folders) == 1 else self.merge(df)

    def _add(self, draft: Draft, release: dict) -> None:
        newest_tier, *older_tiers = release.get("tiers", [[]])
        self._publish(
            release, draft.schema, tiers=[[*newest_tier, draft.name], *older_tiers]
        )

    def _folders(self, release: dict) -> list[str]:
        return list(chain.from_iterable(release.get("tiers", [])))

    def _merge_full_tiers(self) -> None:
        threshold = folders_per_merge(self.spark)
        while True:
            release = self._release()
            tiers, schema = release["tiers"], self._schema(release)
            full_index = next(
                (
                    index
                    for index, folders in enumerate(tiers)
                    if len(folders) >= threshold
                ),
                None,
            )
            if full_index is None:
                return
            draft = self.write(
                self.merge(self._read_folders(tiers[full_index], schema))
            )
            next_tier, *older_tiers = tiers[full_index + 1 :] or [[]]
            self._publish(
                release,
                schema,
                tiers=[*tiers[:full_index], [], [*next_tier, draft.name], *older_tiers],
            )


class KeyedTable:
    """A table that exposes the most recently upserted row for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        self.keys = keys
        self.stored = ChangeTable(spark, path, self._last_put, partition_by)

    def exists(self) -> bool:
        """Return whether any micro-batch has been applied."""
        return self.stored.exists()

    def upsert(
        self, df: DataFrame, batch: MicroBatch, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df`, which must have unique keys. Keys that are in `replacing` but not in `df` are deleted."""
        version = lit(self.stored.release_number()).cast("long")
        changes = df.withColumns({"_version": version, "_removed": lit(False)})
        if replacing is not None:
            tombstones = replacing.select(*self.keys).withColumns(
                {"_version": version, "_removed": lit(True)}
            )
            changes = self._last_put(
                changes.unionByName(tombstones, allowMissingColumns=True)
            )
        self.stored.append_batch(changes, batch)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on the key columns."""
        return (
            self.stored.read(predicate)
            .filter(~col("_removed"))
            .drop("_version", "_removed")
        )

    def _last_put(self, changes: DataFrame) -> DataFrame:
        return get_top_row(
            changes, self.keys, [greatest("_version"), smallest("_removed")]
        )

"""Versioned Parquet tables that follow the write-audit-publish pattern.

    <table>/data/draft=<id>/...       immutable Parquet files
    <table>/releases/00000007.json    manifest of the data folders that make up release 7

Publishing creates one small manifest, so it is atomic: readers see either the old or the new release, and a failed
job exposes no partial output. No data is moved, which would require a copy on an object store. Nothing is deleted
either: `list_unused_folders` lists what a retention policy may expire. Concurrent writers are not supported.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ticketlake.functions.times import in_months
from ticketlake.settings import WIDE_ROW_SETTINGS, session_settings
from ticketlake.sources import files

Month = date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DRAFT_PREFIX = "draft=d"
_ADOPTED = "adopted"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Per-file overhead dominates a partitioned write, so even a few megabytes benefit from using all cores.
_WRITE_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# Spark can compute counts from Parquet footers, but only with the DataSource V2 reader, which is off by default.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _label(month: Month) -> str:
    return _NULL_PARTITION if month is None else month.isoformat()


def _parse_partition_month(label: str) -> Month:
    return None if label == _NULL_PARTITION else date.fromisoformat(label)


def distinct_months(df: DataFrame, column: str) -> set[Month]:
    """Return the distinct months in a column. Their cardinality is low, so they are safe to collect."""
    return {month for (month,) in df.select(column).distinct().collect()}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def get_current_release(spark: SparkSession, path: str) -> dict:
    """Return a table's latest release manifest (`number`, `schema`, data `folders`), or release 0 if unpublished."""
    name = files.get_max_name(spark, f"{path}/releases", "[0-9]*.json")
    return (
        json.loads(files.read_text(spark, f"{path}/releases/{name}"))
        if name
        else {"number": 0, "folders": []}
    )


def list_unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data folders that the current release does not reference: superseded data and unpublished drafts."""
    root = f"{path}/data"
    used = set(get_current_release(spark, path)["folders"])
    partly_used = {folder.partition("/")[0] for folder in used} - used
    folders = [
        name for name in files.list_names(spark, root) if name not in partly_used
    ]
    for draft in sorted(partly_used):
        folders += [
            f"{draft}/{name}" for name in files.list_names(spark, f"{root}/{draft}")
        ]
    return [
        f"{root}/{folder}"
        for folder in folders
        if folder.startswith(_DRAFT_PREFIX) and folder not in used
    ]


@dataclass(frozen=True)
class Draft:
    """Staged data that has been written but is not yet visible to the table's readers."""

    name: str
    schema: StructType


class MicroBatch(NamedTuple):
    """Identifies a streaming micro-batch. The batch number is unique only within the stream's checkpoint id."""

    stream: str
    number: int


class PublishedTable(ABC):
    """Base class for tables with staged drafts and numbered releases."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self._last_read: tuple[list[str], DataFrame] | None = None
        self._last_release: dict | None = None

    def release_number(self) -> int:
        """Return the current release number, or 0 if the table has never been published."""
        return self._release()["number"]

    def exists(self) -> bool:
        """Return whether the table has ever been published."""
        return self.release_number() > 0

    def write(self, df: DataFrame, arranged: bool = False) -> Draft:
        """Write `df` as a draft in the table's layout without publishing it.

        Set `arranged` to skip the shuffle if `df` is already partitioned, e.g. when read from a table with this layout.
        """
        draft = Draft(_DRAFT_PREFIX + uuid.uuid4().hex, df.schema)
        writer = df.write
        if self.partition_by:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            balanced_df = df if arranged else df.hint("rebalance", self.partition_by)
            writer = balanced_df.sortWithinPartitions(
                self.partition_by, *self.cluster_by
            ).write
            writer = writer.partitionBy(self.partition_by)
        with session_settings(df.sparkSession, _WRITE_SETTINGS):
            self._save(writer, f"{self.path}/data/{draft.name}")
        return draft

    def read_draft(self, draft: Draft) -> DataFrame:
        """Read a draft back from storage for validation before publishing."""
        return self._read_folders([draft.name], draft.schema)

    @abstractmethod
    def _folders(self, release: dict) -> list[str]:
        """Return the data folders that a release references."""

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.parquet(folder)

    def _load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.parquet(*folders)

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        # Data folders are immutable, so reuse the last DataFrame to avoid listing the same files again.
        if self._last_read is None or self._last_read[0] != folders:
            root = f"{self.path}/data"
            reader = self.spark.read.schema(schema).option("basePath", root)
            with session_settings(self.spark, self._listing_settings()):
                df = self._load(reader, [f"{root}/{folder}" for folder in folders])
            self._last_read = folders, df.select(*schema.names)
        return self._last_read[1]

    def _listing_settings(self) -> dict[str, int]:
        # By default Spark starts one listing task per folder, and a table partitioned by day has thousands.
        return {_LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism}

    def _release(self) -> dict:
        # Release numbers are consecutive, so checking for the next manifest avoids listing them all.
        cached = self._last_release
        if cached is None or files.is_file(
            self.spark, f"{self.path}/releases/{cached['number'] + 1:08d}.json"
        ):
            self._last_release = get_current_release(self.spark, self.path)
        return self._last_release

    def _schema(self, release: dict) -> StructType:
        if "schema" not in release:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return StructType.fromJson(release["schema"])

    def _publish(self, previous: dict, schema: StructType, **changes) -> None:
        number = previous["number"] + 1
        release = {
            **previous,
            **changes,
            "number": number,
            "schema": schema.jsonValue(),
        }
        release["folders"] = self._folders(release)
        files.create_text_file(
            self.spark,
            f"{self.path}/releases",
            f"{number:08d}.json",
            json.dumps(release),
        )
        self._last_release = release

    def _write_batch(
        self, df: DataFrame, batch: MicroBatch
    ) -> tuple[Draft, dict] | None:
        """Write a micro-batch and return its draft and the manifest with the batch recorded, or None for a replay."""
        release = self._release()
        committed = release.get("batches", {})
        if batch.stream in committed and batch.number <= committed[batch.stream]:
            # A stateful stream commits its state only when the batch is computed, so write it to the noop sink.
            df.write.format("noop").mode("append").save()
            return None
        return self.write(df), {
            **release,
            "batches": {**committed, batch.stream: batch.number},
        }


class Table(PublishedTable):
    """A table that is always overwritten in full."""

    def read(self) -> DataFrame:
        """Read a snapshot of the current release. Later releases do not affect the returned DataFrame."""
        release = self._release()
        schema = self._schema(release)
        return self._read_folders(self._folders(release), schema)

    def publish(self, draft: Draft) -> None:
        """Publish a draft, replacing the table's entire contents."""
        self._publish(self._release(), draft.schema, draft=draft.name)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write and publish `df`, and return it read back from storage."""
        draft = self.write(df)
        self.publish(draft)
        return self.read_draft(draft)

    def _folders(self, release: dict) -> list[str]:
        return [release["draft"]]


class MonthlyTable(PublishedTable):
    """A table partitioned by month, with per-partition overwrite and append. Null months get their own partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month_column: str,
        schema: StructType | None = None,
    ):
        super().__init__(spark, path, partition_by=month_column)
        self.month_column = month_column
        self.schema = schema

    def months(self) -> dict[Month, int]:
        """Map each non-empty month to the number of the release that last modified it."""
        return {
            _parse_partition_month(label): entry["release"]
            for label, entry in self._release().get("months", {}).items()
        }

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read a snapshot of the given months (default: all). Later releases do not affect the returned DataFrame."""
        release = self._release()
        schema = self.schema or self._schema(release)
        entries = release.get("months", {})
        if months is not None:
            entries = {
                label: entries[label]
                for label in entries.keys() & set(map(_label, months))
            }

        scans = []
        if folders := self._folders({"months": entries}):
            scans.append(self._read_folders(folders, schema))
        if adopted := [
            _parse_partition_month(label)
            for label, entry in entries.items()
            if _ADOPTED in entry["drafts"]
        ]:
            external_df = (
                self.spark.read.schema(schema)
                .parquet(release[_ADOPTED])
                .select(*schema.names)
            )
            scans.append(external_df.filter(in_months(self.month_column, adopted)))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, schema)
        )

    def count_draft(self, draft: Draft) -> dict[Month, int]:
        """Return a draft's stored row count for each month."""
        with session_settings(
            self.spark, {**_AGGREGATE_PUSHDOWN_SETTINGS, **self._listing_settings()}
        ):
            df = self._load(
                self.spark.read.schema(draft.schema), [f"{self.path}/data/{draft.name}"]
            )
            return dict(df.groupBy(self.month_column).count().collect())

    def adopt(self, path: str) -> None:
        """Initialize a new table from existing Parquet data, which is referenced in place and never modified."""
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a table")
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        external_df = reader.parquet(path)
        months = distinct_months(external_df, self.month_column)
        if months == {None}:
            raise ValueError(f"the files in {path} have no {self.month_column}")
        entries = {
            _label(month): {"release": 1, "drafts": [_ADOPTED]} for month in months
        }
        self._publish(
            {"number": 0, _ADOPTED: files.absolute(self.spark, path)},
            external_df.schema,
            months=entries,
        )

    def publish(self, draft: Draft, months: Iterable[Month] | None = None) -> None:
        """Overwrite the given months (default: all) with the draft. Any of them missing from the draft become empty."""
        release = self._release()
        entries, written = release.get("months", {}), self._draft_labels(draft)
        replaced = (
            entries.keys() | written if months is None else set(map(_label, months))
        )
        entries = {
            label: entry for label, entry in entries.items() if label not in replaced
        }
        entries |= {
            label: {"release": release["number"] + 1, "drafts": [draft.name]}
            for label in replaced & written
        }
        self._publish(release, draft.schema, months=entries)

    def replace(
        self,
        df: DataFrame,
        months: Iterable[Month] | None = None,
        arranged: bool = False,
    ) -> None:
        """Write and publish `df`, overwriting the given months (default: all)."""
        self.publish(self.write(df, arranged), months)

    def append_batch(self, df: DataFrame, batch: MicroBatch) -> None:
        """Append a micro-batch to its month partitions. The manifest records the batch, so replays are idempotent."""
        if (staged := self._write_batch(df, batch)) is None:
            return
        draft, release = staged
        entries = dict(release.get("months", {}))
        for label in self._draft_labels(draft):
            previous_entry = entries.get(label, {})
            entries[label] = {
                "release": release["number"] + 1,
                "drafts": [*previous_entry.get("drafts", []), draft.name],
                "tiers": [*previous_entry.get("tiers", []), 0],
            }
        self._publish(release, draft.schema, months=entries)

    def merge_appended(self, fan_in: int) -> None:
        """Run tiered compaction: merge a month's last `fan_in` appended folders whenever they are in the same tier.

        Older, larger folders are left untouched, which keeps write amplification logarithmic.
        """
        while True:
            release = self._release()
            entries = dict(release.get("months", {}))
            last_tiers = {
                label: entry.get("tiers", [])[-fan_in:]
                for label, entry in entries.items()
            }
            to_merge = [
                label
                for label, tiers in last_tiers.items()
                if len(tiers) == fan_in and len(set(tiers)) == 1
            ]
            if not to_merge:
                return
            merge_inputs = {
                label: {"drafts": entries[label]["drafts"][-fan_in:]}
                for label in to_merge
            }
            draft = self.write(
                self._read_folders(
                    self._folders({"months": merge_inputs}), self._schema(release)
                )
            )
            for label in to_merge:
                drafts, tiers = entries[label]["drafts"], entries[label]["tiers"]
                merged = {
                    "drafts": [*drafts[:-fan_in], draft.name],
                    "tiers": [*tiers[:-fan_in], tiers[-1] + 1],
                }
                entries[label] = entries[label] | merged
            self._publish(release, draft.schema, months=entries)

    def compact(self, max_folders: int = 1) -> list[Month]:
        """Compact the months that are fragmented across more than `max_folders` folders, and return those months."""
        entries = self._release().get("months", {})
        months = [
            _parse_partition_month(label)
            for label, entry in entries.items()
            if len(entry["drafts"]) > max_folders
        ]
        if months:
            self.replace(self.read(months), months)
        return months

    def _folders(self, release: dict) -> list[str]:
        return [
            f"{draft}/{self.month_column}={label}"
            for label, entry in sorted(release.get("months", {}).items())
            for draft in entry["drafts"]
            if draft != _ADOPTED
        ]

    def _draft_labels(self, draft: Draft) -> set[str]:
        return {
            name.partition("=")[2]
            for name in files.list_names(self.spark, f"{self.path}/data/{draft.name}")
        }

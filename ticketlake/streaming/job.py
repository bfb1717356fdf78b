"""Shared infrastructure for streaming jobs: the file source, query execution and sink handling.

Updates can arrive months late and none may be dropped, so no job sets a watermark. Spark replays an interrupted
micro-batch on restart, so every sink is idempotent.
"""

import json
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticketlake.settings import session_settings
from ticketlake.sources import files
from ticketlake.sources.scratch import materialize, temporary_scratch
from ticketlake.sources.tables import MicroBatch, create_empty_df

# Approximate micro-batch size when processing a backlog. Limits the work lost if a job is interrupted.
BATCH_BYTES = 8 * 1024**3

# State is never evicted, so store it on disk rather than on the heap. Session settings override these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file source expects a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


class StreamJob(ABC):
    """Base class for jobs that maintain the tables under `path`. Reusing a path resumes from its checkpoint."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.checkpoint = f"{path}/checkpoint"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Update the job's tables with one micro-batch of output from `prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last applied micro-batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at a `trigger_interval` such as `10 minutes`."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        state_conf = {
            key: self.spark.conf.get(key, None) or value
            for key, value in _STATE_DEFAULTS.items()
        }
        with session_settings(self.spark, state_conf):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .foreachBatch(self._apply_in_scratch)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        if not files.list_names(self.spark, f"{self.checkpoint}/commits"):
            self._apply_in_scratch(
                create_empty_df(self.spark, self.prepare(stream).schema), -1
            )
        return self.result()

    def hold(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch for reuse in the job's own session, where adaptive query execution is available."""
        return materialize(batch_df, self.spark)

    @cached_property
    def _stream_id(self) -> str:
        return json.loads(files.read_text(self.spark, f"{self.checkpoint}/metadata"))[
            "id"
        ]

    def _apply_in_scratch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            self.apply(batch_df, MicroBatch(self._stream_id, batch_id))

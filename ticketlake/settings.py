"""Spark configuration read by the library, and the SparkSession used by the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_GROUP = "spark.ticketlake.rowsPerGroup"
EDGES_PER_TASK = "spark.ticketlake.edgesPerTask"
BROADCAST_BYTES = "spark.ticketlake.broadcastBytes"
FOLDERS_PER_MERGE = "spark.ticketlake.foldersPerMerge"

# The JVM does not JIT-compile methods over 8000 bytes. The code generated for all ticket columns is about that size,
# which makes a stage several times slower. InSet lookups shrink the code, and stages that still exceed the limit fall
# back from whole-stage codegen.
WIDE_ROW_SETTINGS = {
    "spark.sql.optimizer.inSetConversionThreshold": 1,
    "spark.sql.codegen.hugeMethodLimit": 8000,
}

SESSION_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time it takes to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def rows_per_group(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(ROWS_PER_GROUP, "10000"))


def edges_per_task(spark: SparkSession) -> int:
    """Return the maximum edge count at which the remaining graph is resolved in a single task."""
    return int(spark.conf.get(EDGES_PER_TASK, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a lookup's measured size, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def folders_per_merge(spark: SparkSession) -> int:
    """Return the number of similarly sized directories that triggers compaction of a streaming table."""
    return max(2, int(spark.conf.get(FOLDERS_PER_MERGE, "10")))


def partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size, in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(app_name: str = "ticketlake") -> SparkSession:
    """A session for the command line. Master, memory and `spark.checkpoint.dir` come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )

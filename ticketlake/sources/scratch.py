"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results go there as Parquet, so that they outlive any executor that is lost.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ticketlake.sources import files

_active_scratch_folder: ContextVar[str | None] = ContextVar(
    "open_scratch_folder", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlake-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    root = (
        _active_scratch_folder.get() or f"{shared_root(spark).rstrip('/')}/ticketlake"
    )
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[str]:
    """Create a folder for all scratch paths allocated inside the block, and delete it on exit.

    Intended for jobs that publish their results inside the block. DataFrames backed by the folder are invalid afterwards.
    """
    folder = scratch_path(spark, "run")
    fs, hadoop_path = files.resolve_filesystem(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _active_scratch_folder.set(folder)
    try:
        yield folder
    finally:
        _active_scratch_folder.reset(token)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by writing `df` to scratch storage and reading it back, using `spark` if provided.

    Unlike a checkpoint, the output is compressed, supports column pruning and gives the planner size statistics.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def releases_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch data."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ).sparkSession
        path = scratch_path(spark, "result")
        with temporary_scratch(spark):
            result = job(*args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper

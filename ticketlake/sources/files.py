"""Directory listing and small text file I/O on any Hadoop file system (local, HDFS or object store)."""

import uuid

from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that later jobs resolve it to the same location."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_filesystem(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_max_name(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the greatest name in a directory matching a glob, or None. Only that name is fetched from the JVM."""
    fs, hadoop_path = resolve_filesystem(spark, f"{directory}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, target_path = resolve_filesystem(spark, f"{directory}/{name}")
    _, temp_path = resolve_filesystem(spark, f"{directory}/_{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{directory}/{name} was created by another writer")

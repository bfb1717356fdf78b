"""Utilities for running this package's code in executor Python workers on size-limited Arrow batches."""

import gc
import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ticketlake.sources import files
from ticketlake.sources.scratch import shared_root

# Keep batches small: JVM and Python buffers plus working arrays use many times the batch size, all off-heap.
SLICE_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)
Kernel = Callable[[pa.Array], pa.Array]

_contexts_with_package = weakref.WeakSet()
_worker_state: dict[str, object] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size, unless the session already sets one."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        # Spark closes a batch only after a row exceeds the limit, so leave headroom for that row.
        spark.conf.set(_BATCH_BYTES_KEY, SLICE_BYTES * 7 // 8)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per application. Skipped if it was shipped with `--py-files`."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = files.absolute(
        spark, f"{shared_root(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    )
    fs, target = files.resolve_filesystem(spark, path)
    stream = fs.create(target, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


class WorkerLocal:
    """A value that is lazily initialized in each Python worker and cached across tasks.

    Each worker caches only the most recently used value. Losing the cache is safe: a new worker rebuilds the value.
    """

    def __init__(self, build: Callable[[], object]):
        self._build = build
        self._key = uuid.uuid4().hex

    def get(self):
        if self._key not in _worker_state:
            _worker_state.clear()
            # Caches form reference cycles with their owners, so run GC to free the old value before building a new one.
            gc.collect()
            _worker_state[self._key] = self._build()
        return _worker_state[self._key]


def slice_batches(
    batches: Iterable[Batch], max_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Split batches into slices of at most `max_bytes`, preserving row order. A single row may exceed the limit."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slice_batches(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)],
                max_bytes,
            )
        elif len(batch):
            yield batch


def batch_udf(
    spark: SparkSession,
    get_kernel: Callable[[], Kernel],
    return_type: str,
    growth: int = 1,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `get_kernel` once per task and applies the kernel to each input slice.

    `growth` is the approximate ratio of output to input bytes; the slice size is reduced by that factor.
    """
    prepare_workers(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_kernel(), slice_batches(batches, SLICE_BYTES // growth))
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_offsets_and_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based value offsets, including the final end offset, and the concatenated bytes."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_offsets_and_bytes(
    offsets: np.ndarray, data: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from offsets and concatenated bytes; the inverse of `to_offsets_and_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

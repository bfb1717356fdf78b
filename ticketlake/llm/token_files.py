"""Store a corpus as one concatenated array of token ids, in binary shards with Elias-Fano document boundaries.

    <shard>.bin   token ids as little-endian unsigned integers: 16-bit if the vocabulary fits, otherwise 32-bit
    <shard>.idx   a header, followed by document boundaries and document ids as two Elias-Fano sequences
    manifest/     Parquet, one row per shard: `name`, `documents`, `tokens` and `start` (its global token offset)

Executors write shards directly, using unique file names for each task attempt. The manifest is written last and lists
only the attempts that Spark accepted, so a lost executor at worst leaves an orphan file that is never read.
"""

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from ticketlake.llm.columns import sanitize_text
from ticketlake.llm.elias_fano import EliasFano
from ticketlake.llm.pretokens import TextEncoder, Vocabulary
from ticketlake.llm.workers import (
    WorkerLocal,
    from_offsets_and_bytes,
    prepare_workers,
    slice_batches,
)
from ticketlake.operators.running import sum_before, with_running
from ticketlake.sources import files
from ticketlake.sources.scratch import materialize

# Index header: magic bytes, then the number of bytes per token id.
_HEADER = struct.Struct("<8sB")
_MAGIC_BYTES = b"TOKENEF1"

_SHARDS_SCHEMA = "part int, number int, name string, documents long, tokens long"

# Limits per read batch. The token limit is exceeded only when a single document is larger than it.
_READ_BATCH_DOCUMENTS = 4096
_READ_BATCH_TOKENS = 1 << 20

SHARD_TOKENS = 1 << 28


def _resolve_arrow_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop directory URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


@dataclass(frozen=True)
class TokenShard:
    """Random-access reader for one shard. Documents with a null id come last and are omitted from `doc_ids`."""

    system: FileSystem
    path: str
    id_bytes: int
    boundaries: EliasFano
    doc_ids: EliasFano

    @classmethod
    def open(cls, folder: str, name: str) -> "TokenShard":
        """Load the index of shard `name` from the directory URI `folder`."""
        fs, root = _resolve_arrow_filesystem(folder)
        with fs.open_input_stream(f"{root}/{name}.idx") as index:
            magic, id_bytes = _HEADER.unpack(index.read(_HEADER.size))
            if magic != _MAGIC_BYTES:
                raise ValueError(f"{folder}/{name}.idx is not a token index")
            return cls(
                fs,
                f"{root}/{name}.bin",
                id_bytes,
                EliasFano.read(index),
                EliasFano.read(index),
            )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard-relative offsets and concatenated token ids of the documents in [`start`, `stop`)."""
        offsets = self.boundaries.select(np.arange(start, stop + 1))
        num_tokens = int(offsets[-1] - offsets[0])
        with self.system.open_input_file(self.path) as token_file:
            content = token_file.read_at(
                num_tokens * self.id_bytes, int(offsets[0]) * self.id_bytes
            )
        return offsets, np.frombuffer(content, f"<u{self.id_bytes}", num_tokens)

    def runs(self) -> Iterator[tuple[int, int]]:
        """Yield document ranges that cover the shard, each small enough to read in one batch."""
        start = 0
        while start < len(self):
            offsets = self.boundaries.select(
                np.arange(start, min(start + _READ_BATCH_DOCUMENTS, len(self)) + 1)
            )
            stop = start + max(
                1,
                int(
                    np.searchsorted(
                        offsets, offsets[0] + _READ_BATCH_TOKENS, side="right"
                    )
                )
                - 1,
            )
            yield start, stop
            start = stop


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    encoder: WorkerLocal
    end_id: int
    id_bytes: int
    shard_tokens: int
    shard_documents: int

    def write_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        remaining = slice_batches(batches)
        for i, first_batch in enumerate(remaining):
            name = f"shard-{partition_id:06d}-{i:04d}-{attempt_id}"
            num_docs, num_tokens = self._write_shard(
                name, chain([first_batch], remaining)
            )
            columns = [
                pa.array([partition_id], pa.int32()),
                pa.array([i], pa.int32()),
                [name],
                [num_docs],
                [num_tokens],
            ]
            yield pa.record_batch(
                columns, names=["part", "number", "name", "documents", "tokens"]
            )

    def _write_shard(
        self, name: str, batches: Iterator[pa.RecordBatch]
    ) -> tuple[int, int]:
        """Stream batches into a shard until it is full, buffering only document lengths and document ids."""
        fs, root = _resolve_arrow_filesystem(self.folder)
        fs.create_dir(root)
        lengths = []
        doc_ids = []
        num_docs = 0
        num_tokens = 0
        with fs.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                offsets, token_ids = self.encoder.get().encode(batch["text"])
                out.write(
                    np.insert(
                        token_ids.astype(f"<u{self.id_bytes}"), offsets[1:], self.end_id
                    )
                )
                lengths.append(np.diff(offsets) + 1)
                doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
                num_docs, num_tokens = num_docs + len(batch), num_tokens + len(
                    token_ids
                ) + len(batch)
                if num_tokens >= self.shard_tokens or num_docs >= self.shard_documents:
                    break
        boundaries = np.cumulative_sum(np.concatenate(lengths), include_initial=True)
        with fs.open_output_stream(f"{root}/{name}.idx") as out:
            out.write(_HEADER.pack(_MAGIC_BYTES, self.id_bytes))
            out.write(EliasFano.encode(boundaries).to_bytes())
            out.write(EliasFano.encode(np.concatenate(doc_ids)).to_bytes())
        return num_docs, num_tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    shard_documents: int = 1 << 19,
) -> None:
    """Tokenize each full `text` with the tokenizer at `tokenizer_path`, append `end_id`, and write in `doc_id` order.

    `folder` must be new or empty, and accessible from all executors. Null or empty text produces only the EOS token
    `end_id`. Null document ids sort last, ties are broken by text hash, and duplicate rows are preserved. Other columns
    are not stored, and empty input gives an empty manifest. A shard is closed after the batch that brings it to
    `shard_tokens` tokens or `shard_documents` documents.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be from 0 to 2**31 - 1")
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    prepare_workers(spark)
    vocabulary = Vocabulary.load(tokenizer_path)
    id_bytes = 2 if max(vocabulary.size() - 1, end_id) < 2**16 else 4
    encoder = WorkerLocal(lambda: TextEncoder(*vocabulary.open()))
    writer = _ShardWriter(
        files.absolute(spark, folder),
        encoder,
        end_id,
        id_bytes,
        shard_tokens,
        shard_documents,
    )

    # Sort before tokenizing, because range partitioning evaluates its input an extra time to sample the boundaries.
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(
        sorted_texts.mapInArrow(writer.write_partition, _SHARDS_SCHEMA)
    )
    with_running(
        shards, [], ["part", "number"], start=sum_before(col("tokens"))
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a tokenized corpus, with one row per shard."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each stored document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` includes the EOS token. It is an array or, if `packed`, a binary value of little-endian uint32 token ids.
    """
    prepare_workers(spark)
    shards = read_manifest(spark, folder)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        (shards.agg(F.sum("tokens")).first()[0] or 0) // SHARD_TOKENS,
    )
    read_partition = partial(_read_shards, files.absolute(spark, folder), packed)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return (
        shards.select("name", "start")
        .repartition(num_tasks)
        .mapInArrow(read_partition, schema)
    )


def _read_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard.open(folder, manifest_row["name"])
        for start, stop in shard.runs():
            offsets, token_ids = shard.read(start, stop)
            doc_ids = pa.array(
                shard.doc_ids.select(np.arange(start, min(stop, shard.doc_ids.count)))
            )
            if packed:
                values = from_offsets_and_bytes(
                    4 * (offsets - offsets[0]), token_ids.astype("<u4")
                ).cast(pa.binary())
            else:
                values = pa.ListArray.from_arrays(
                    offsets - offsets[0], token_ids.astype(np.int32)
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(
                        [doc_ids, pa.nulls(stop - start - len(doc_ids), pa.int64())]
                    ),
                    "start": manifest_row["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": values,
                }
            )

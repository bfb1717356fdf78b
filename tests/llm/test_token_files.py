import io
import math
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    create_dataframe,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.tokenizing import library
from ticketlake.llm.elias_fano import EliasFano
from ticketlake.llm.pretokens import tokenizer_path
from ticketlake.llm.queries import token_file_digests
from ticketlake.llm.recipe import WORD_TOKENIZER
from ticketlake.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from ticketlake.settings import session_settings


@given(st.lists(st.integers(-(2**63), 2**63 - 1)) | st.lists(st.integers(0, 20)))
def test_elias_fano_round_trips_sorted_values_with_random_access(values):
    stream = io.BytesIO(EliasFano.encode(sorted(values)).to_bytes() + b"next")
    assert EliasFano.read(stream).select(
        np.arange(len(values))[::-1]
    ).tolist() == sorted(values, reverse=True)
    assert stream.read() == b"next"


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    lengths = np.random.default_rng(0).integers(1, 2000, 50_000)
    lengths[777] = 10**7
    encoded = EliasFano.encode(offsets := np.cumsum(lengths))
    assert (encoded.select(np.arange(len(offsets))) == offsets).all()
    assert 8 * len(encoded.to_bytes()) / len(offsets) < math.log2(lengths.mean()) + 2.2
    with pytest.raises(IndexError):
        encoded.select([len(offsets)])
    with pytest.raises(ValueError):
        EliasFano.encode(lengths)


def test_token_file_digests_matches_reference_tokenizer(spark, tiny_dir):
    expected, offset = [], 0
    for row in sorted(read_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"]):
        token_ids = np.array([*library(WORD_TOKENIZER)(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(token_file_digests(spark, tiny_dir).collect(), expected)


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_across_many_shards(
    spark, as_if_huge, tmp_path, end_id, id_type
):
    output_dir = tmp_path / "token files"
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "start", "ids", "name", "part"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        write_token_files(
            docs,
            str(output_dir),
            tokenizer_path(WORD_TOKENIZER),
            end_id,
            shard_documents=2,
        )
    # Simulate a lost executor by adding an orphan file that is not in the manifest.
    (output_dir / "shard-000000-0000-lost.bin").write_bytes(b"\xff" * 10)

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, [*library(WORD_TOKENIZER)(text or ""), end_id])
        for doc_id, text, _ in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda x: (x is None, x)
    )
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) for row in actual[:-1]), initial=0)
    )

    shard_names = [
        row.name
        for row in read_manifest(spark, str(output_dir)).orderBy("start").collect()
    ]
    concatenated_ids = np.concatenate(
        [np.fromfile(output_dir / f"{name}.bin", id_type) for name in shard_names]
    )
    assert len(shard_names) > 8 and concatenated_ids.tolist() == [
        token for row in actual for token in row.ids
    ]
    assert (
        TokenShard.open(f"file:{output_dir}", shard_names[0]).read(1, 2)[1].tolist()
        == actual[1].ids
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer_path(WORD_TOKENIZER), end_id)

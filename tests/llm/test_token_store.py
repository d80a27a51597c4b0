"""Check that token IDs read from a store exactly match the tokenizer library's output."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postsift.llm import jobs
from postsift.llm.planes import ID_DTYPE, PlaneCodec
from postsift.llm.token_store import TokenStore
from postsift.session import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, frame, get_physical_plan, read_records, rows

TEXTS = [*EDGE_CASE_TEXTS, *map(prose, range(100, 160))]


@pytest.fixture(scope="module")
def ids_of(library_tokenizer):
    def encode(text: str | None) -> bytes:
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 2], ID_DTYPE).tobytes()

    return encode


@pytest.fixture(scope="module", params=[1, 8], ids=["bit planes", "byte planes"])
def store(request, spark, tokenizer, tmp_path_factory):
    docs = documents(spark, TEXTS).repartition(4)
    codec = PlaneCodec(1001, request.param)
    path = str(tmp_path_factory.mktemp("ids") / "store")
    return TokenStore.write(docs, tokenizer, path, codec, chunk_bytes=5000)


def placed(doc_ids, encoded: list[bytes]) -> list[tuple]:
    lengths = [len(ids) // 4 for ids in encoded]
    return list(zip(doc_ids, accumulate(lengths, initial=0), lengths, encoded))


@given(st.lists(st.integers(0, 2**32 - 1) | st.just(0)), st.integers(1, 20), st.data())
def test_codec_round_trips_any_range(values, block_ids, data):
    codec = PlaneCodec(block_ids, data.draw(st.sampled_from([1, 8])))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    blocks = codec.compress(np.array(values, ID_DTYPE))
    assert codec.decompress(blocks, start, stop).tolist() == values[start:stop]


def test_each_plane_is_a_zstandard_frame_of_one_byte_or_bit_per_id():
    def get_raw_planes(codec: PlaneCodec, *ids: int) -> list[list[bytes]]:
        return [
            [*map(zstandard.decompress, block)]
            for block in codec.compress(np.array(ids))
        ]

    assert get_raw_planes(PlaneCodec(2), 0x0102, 0x0304, 5) == [
        [b"\2\4", b"\1\3"],
        [b"\5"],
    ]
    assert get_raw_planes(PlaneCodec(8, 1), 1, 2, 3) == [
        [bytes([0b10100000]), bytes([0b01100000])]
    ]


def test_decompress_raises_on_corrupted_plane():
    [[plane]] = PlaneCodec().compress(np.arange(200))
    # Simulate corruption by flipping one bit of the payload.
    corrupted = plane[:50] + bytes([plane[50] ^ 1]) + plane[51:]
    with pytest.raises(zstandard.ZstdError):
        PlaneCodec().decompress([[corrupted]], 0, 200)


def test_documents_are_read_with_correct_offsets_without_shuffle(spark, store, ids_of):
    stored_docs = TokenStore(spark, store.path).documents()
    assert "Exchange hashpartitioning" not in get_physical_plan(stored_docs)
    assert_same_rows(stored_docs, placed(range(len(TEXTS)), [*map(ids_of, TEXTS)]))


def test_chunks_are_sorted_by_doc_id_and_fully_indexed(store, ids_of):
    files = sorted(Path(store.path, "chunks").glob("*.parquet"))
    chunks = [
        (file.name, chunk)
        for file in files
        for chunk in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and len(chunks) > 2 * len(files)
    assert [doc_id for _, chunk in chunks for doc_id in chunk["doc_ids"]] == list(
        range(len(TEXTS))
    )
    assert all(
        len(chunk["blocks"]) == -(-chunk["n_ids"] // 1001) for _, chunk in chunks
    )
    starts = accumulate((chunk["n_ids"] for _, chunk in chunks), initial=0)
    expected = [
        (start, name, chunk["doc_ids"][0])
        for start, (name, chunk) in zip(starts, chunks)
    ]
    assert rows(store.index().select("start", "file", "first_doc_id")) == expected


def test_id_range_returns_requested_tokens_and_prunes_files(store, ids_of):
    stream = b"".join(map(ids_of, TEXTS))
    for start, stop in [(-5, 10**12), (7, 8), (1000, 90_000), (9, 9), (10**9, 10**10)]:
        segments = rows(store.id_range(start, stop))
        assert (
            b"".join(ids for _, ids in segments) == stream[4 * max(start, 0) : 4 * stop]
        )
    assert (
        len([name for name in store.id_range(7, 8).inputFiles() if "/chunks/" in name])
        == 1
    )


def test_fetch_returns_requested_documents_and_prunes_files(either, store, ids_of):
    def fetch_documents(*doc_ids):
        requested_df = frame(
            either,
            "doc_id int, places string",
            [(doc_id, "mine") for doc_id in doc_ids],
        )
        return TokenStore(either, store.path).fetch(requested_df)

    all_rows = placed(range(len(TEXTS)), [*map(ids_of, TEXTS)])
    last_id = len(TEXTS) - 1
    selected_ids = {*range(0, last_id, 3), 1, last_id}
    assert_same_rows(
        fetch_documents(*selected_ids, 1, None, -9),
        [all_rows[doc_id] for doc_id in selected_ids],
    )
    assert (
        len(
            [
                name
                for name in fetch_documents(last_id).inputFiles()
                if "/chunks/" in name
            ]
        )
        == 1
    )
    assert fetch_documents().isEmpty()


def test_null_ids_sort_last_and_duplicates_are_distributed_across_shards(
    spark, tokenizer, ids_of, out
):
    duplicates = spark.range(600, numPartitions=6).selectExpr(
        "7L AS doc_id", "'a copy' AS text"
    )
    conflicting_columns = (
        F.lit("mine").alias(name)
        for name in ("origin", "shard", "offset", "ids", "a.b")
    )
    docs = documents(spark, [(None, "last"), (9, None), (-1, "first")]).union(
        duplicates
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        store = TokenStore.write(docs.select("*", *conflicting_columns), tokenizer, out)
    encoded = [*map(ids_of, ["first", *["a copy"] * 600, None, "last"])]
    assert_same_rows(store.documents(), placed([-1, *[7] * 600, 9, None], encoded))
    assert max(rows(store.index().select("n_documents"))) <= (210,)
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs, tokenizer, out)


def test_store_token_ids_matches_tokenizer_library(either, tables, ids_of):
    docs = sorted(read_records(tables, "documents"), key=lambda doc: doc["doc_id"])
    expected = placed(
        [doc["doc_id"] for doc in docs], [ids_of(doc["text"]) for doc in docs]
    )
    expected_with_checksums = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert_same_rows(jobs.store_token_ids(either, tables), expected_with_checksums)


@pytest.mark.parametrize("length", [1, 64, 1001, 3000, 10**9])
def test_token_stream_is_split_into_fixed_length_sequences(store, ids_of, length):
    stream = b"".join(map(ids_of, TEXTS))
    sequence_bytes = length * ID_DTYPE.itemsize
    expected = [
        stream[offset : offset + sequence_bytes]
        for offset in range(0, len(stream), sequence_bytes)
    ]
    sequences = jobs.read_token_sequences(store.spark, store.path, length)
    assert rows(sequences) == [*enumerate(expected)]


def test_empty_store_has_no_sequences(spark, tokenizer, out):
    empty_store = TokenStore.write(documents(spark, []), tokenizer, out)
    assert empty_store.sequences(8).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        empty_store.sequences(0)

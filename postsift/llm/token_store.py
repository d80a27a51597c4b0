"""Store a corpus as a single compressed stream of token ids, ordered by ``doc_id``.

A store is a directory with two tables. Both are Parquet, so Spark can write them to any file
system and safely retry failed tasks:

- ``chunks``: each chunk holds consecutive documents. Their ids are concatenated and split into
  fixed-size blocks, whose planes are compressed separately (see ``planes``). Each file is one shard
  of chunks.
- ``index``: the location of each chunk in the stream and on disk. It is written last, so a
  directory without it is incomplete.

Writing sorts the texts once and encodes them in a streaming pass. Reading does not shuffle ids
unless there are too many shards to broadcast their start offsets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.arrays import (
    to_binary_array,
    flatten_lists,
    lengths_to_offsets,
    to_list_array,
)
from postsift.llm.byte_bpe import ByteBpe
from postsift.llm.columns import slice_batches, sanitize_text
from postsift.llm.planes import ID_DTYPE, PlaneCodec
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.ranking import number_rows
from postsift.session import large_row_parquet_options, get_shuffle_partitions

END_ID = 2
CHUNK_BYTES = 2**21

# A chunk's ``offset`` is the number of ids that precede it in its shard.
_CHUNKS_SCHEMA = """offset bigint, n_ids bigint, block_ids bigint, plane_bits bigint, n_bytes bigint,
    doc_ids array<bigint>, lengths array<bigint>, blocks array<array<binary>>"""
_INDEX_SCHEMA = """shard int, offset bigint, start bigint, n_ids bigint, n_bytes bigint, n_documents int,
    first_doc_id bigint, last_doc_id bigint, file string"""
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_PIECES_SCHEMA = "start bigint, ids binary"
_SEQUENCES_SCHEMA = "sequence_id bigint, ids binary"
_CHUNK_KEY = ["shard", "offset"]


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. All ``ids`` are returned as the raw bytes of ``ID_DTYPE`` arrays."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer: ByteBpe,
        path: str,
        codec: PlaneCodec = PlaneCodec(),
        end_id: int = END_ID,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> "TokenStore":
        """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new store.

        ``path`` must not already contain a store. A chunk covers about ``chunk_bytes`` of text, or
        a single longer document. A null or empty text is stored as just the end id. Rows with a
        null ``doc_id`` sort last; rows with a duplicate ``doc_id`` are all stored, ordered by the
        hash of their text. Other columns are ignored, and empty input yields an empty store.
        """
        spark = docs.sparkSession
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        chunks = (
            # Break ties by input partition id, so heavily duplicated rows can span several shards.
            texts.withColumn("origin", F.spark_partition_id())
            .repartitionByRange(get_shuffle_partitions(spark), *sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                lambda batches: _encode_chunks(
                    batches, tokenizer, codec, end_id, chunk_bytes
                ),
                _CHUNKS_SCHEMA,
            )
            .withColumn("shard", F.spark_partition_id())
        )
        writer = chunks.write.options(**large_row_parquet_options(per_group=8))
        writer.parquet(f"{path}/chunks", compression="uncompressed")
        store = cls(spark, path)
        store._derived_index().write.parquet(f"{path}/index")
        return store

    def index(self) -> DataFrame:
        """Return one row per chunk: its ``start`` in the stream, size, documents and ``file``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for every document, including its end id."""
        return self._placed_chunks().mapInArrow(_decode_documents, _DOCUMENTS_SCHEMA)

    def sequences(self, length: int) -> DataFrame:
        """Return ``sequence_id, ids``: the stream split into training sequences of ``length`` ids.

        Sequences are numbered from 0 and cross document boundaries. Only the last may be shorter,
        and an empty store has none. Sequences contained in one chunk need no shuffle; only those
        that span a chunk boundary are shuffled and reassembled.
        """
        if length < 1:
            raise ValueError(f"length must be at least 1, not {length}")
        chunks = self._placed_chunks().drop("doc_ids", "lengths")
        within_chunk = chunks.mapInArrow(
            lambda batches: _decode_full_sequences(batches, length), _SEQUENCES_SCHEMA
        )
        sorted_pieces = F.sort_array(F.collect_list(F.struct("start", "ids")))["ids"]
        cross_chunk = (
            chunks.mapInArrow(
                lambda batches: _decode_boundary_pieces(batches, length), _PIECES_SCHEMA
            )
            .groupBy(F.expr(f"start DIV {length:d}").alias("sequence_id"))
            .agg(
                F.aggregate(
                    sorted_pieces, F.lit(b""), lambda acc, x: F.concat(acc, x)
                ).alias("ids")
            )
        )
        return within_chunk.union(cross_chunk)

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Return the ``documents`` rows whose ``doc_id`` is in ``doc_ids``, a table of any size.

        Only the chunks' document id lists are fully scanned; blocks are read only from files that
        contain a requested document. Null and unknown ids match nothing, duplicate ids count once,
        other columns are ignored, and empty input yields no rows.
        """
        requested_ids = doc_ids.select(F.col("doc_id").cast("bigint")).distinct()
        exploded_ids = F.posexplode("doc_ids").alias("place", "doc_id")
        stored_ids = self._read_chunks().select(*_CHUNK_KEY, exploded_ids)
        matched = lookup_join(stored_ids, requested_ids, "doc_id", "left_semi")
        positions = matched.groupBy(*_CHUNK_KEY).agg(
            F.collect_list("place").alias("places")
        )
        entries = self.index().join(positions, _CHUNK_KEY)
        return self._chunks_of(entries, "places").mapInArrow(
            _fetch_documents, _DOCUMENTS_SCHEMA
        )

    def id_range(self, start: int, stop: int) -> DataFrame:
        """Return ``start, ids`` for the stream range ``[start, stop)``, one piece per chunk.

        The index is used to prune files, and only blocks that overlap the range are decompressed.
        The range is clipped to the bounds of the stream.
        """
        overlaps = F.expr(
            f"greatest(start, {start:d}) < least(start + n_ids, {stop:d})"
        )
        chunks = self._chunks_of(self.index().filter(overlaps))
        return chunks.mapInArrow(
            lambda batches: _decode_pieces(batches, start, stop), _PIECES_SCHEMA
        )

    def _placed_chunks(self) -> DataFrame:
        """Read all chunks and add ``shard_start``, the stream offset of each chunk's shard."""
        shard_starts = (
            self.index()
            .filter("offset = 0")
            .selectExpr("shard", "start AS shard_start")
        )
        return lookup_join(self._read_chunks(), shard_starts, "shard")

    def _chunks_of(self, entries: DataFrame, *extra_cols: str) -> DataFrame:
        """Read the chunks for the given index entries, adding ``start`` and ``extra_cols``."""
        lookup = checkpoint_and_measure(
            entries.select(*_CHUNK_KEY, "start", "file", *extra_cols)
        )
        file_names = [
            row.file for row in lookup.frame.select("file").distinct().collect()
        ]
        return lookup_join(self._read_chunks(file_names), lookup, _CHUNK_KEY)

    def _read_chunks(self, file_names: Iterable[str] = ("",)) -> DataFrame:
        paths = [f"{self.path}/chunks/{name}" for name in file_names]
        return self.spark.read.schema(f"{_CHUNKS_SCHEMA}, shard int").parquet(*paths)

    def _derived_index(self) -> DataFrame:
        """Build the index from the chunks' metadata columns, without reading their blocks."""
        entries = self._read_chunks().selectExpr(
            *("shard", "offset", "n_ids", "n_bytes", "size(doc_ids) AS n_documents"),
            "array_min(doc_ids) AS first_doc_id",
            "array_max(doc_ids) AS last_doc_id",
            "_metadata.file_name AS file",
        )
        shard_sizes = entries.groupBy("shard").agg(F.sum("n_ids").alias("size"))
        running_totals = number_rows(shard_sizes, ["shard"], accumulate="size")
        shard_starts = running_totals.selectExpr(
            "shard", "running_total - size AS before"
        )
        joined = lookup_join(entries, shard_starts, "shard")
        return joined.withColumn("start", F.col("before") + F.col("offset")).drop(
            "before"
        )


def _encode_chunks(
    batches: Iterable[pa.RecordBatch],
    tokenizer: ByteBpe,
    codec: PlaneCodec,
    end_id: int,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Encode one shard's documents into chunks. The input must already be sorted."""
    offset = 0
    for docs in slice_batches(batches, "text", chunk_bytes):
        ids, lengths = flatten_lists(tokenizer.encode(docs["text"]))
        ids = np.insert(ids.astype(ID_DTYPE), np.cumsum(lengths), end_id)
        blocks, list_offsets = codec.compress(ids), np.array([0, len(docs)])
        yield pa.record_batch(
            {
                "offset": [offset],
                "n_ids": [len(ids)],
                "block_ids": [codec.block_ids],
                "plane_bits": [codec.plane_bits],
                "n_bytes": [sum(len(plane) for planes in blocks for plane in planes)],
                "doc_ids": to_list_array(docs["doc_id"], list_offsets),
                "lengths": to_list_array(lengths.astype(np.int64) + 1, list_offsets),
                "blocks": pa.array([blocks], pa.list_(pa.list_(pa.binary()))),
            }
        )
        offset += len(ids)


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_rows(batches):
        ids = _decompress_ids(chunk, 0, chunk["n_ids"])
        offsets = lengths_to_offsets(chunk["lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "start": chunk["shard_start"] + chunk["offset"] + offsets[:-1],
                "n_tokens": chunk["lengths"],
                "ids": to_binary_array(ids, ids.itemsize * offsets).cast(pa.binary()),
            }
        )


def _fetch_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the documents at each chunk's ``places``, decompressing only the range they span."""
    for chunk in _iter_rows(batches):
        positions = np.sort(chunk["places"])
        offsets = lengths_to_offsets(chunk["lengths"]).astype(np.int64)
        base_offset = offsets[positions[0]]
        starts, stops = (
            offsets[positions] - base_offset,
            offsets[positions + 1] - base_offset,
        )
        ids = _decompress_ids(chunk, base_offset, base_offset + stops[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()).take(positions),
                "start": chunk["start"] + base_offset + starts,
                "n_tokens": stops - starts,
                "ids": [
                    ids[start:stop].tobytes() for start, stop in zip(starts, stops)
                ],
            }
        )


def _decode_pieces(
    batches: Iterable[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_rows(batches):
        local_start = max(start - chunk["start"], 0)
        local_stop = min(stop - chunk["start"], chunk["n_ids"])
        ids = _decompress_ids(chunk, local_start, local_stop).tobytes()
        yield pa.record_batch({"start": [chunk["start"] + local_start], "ids": [ids]})


def _decode_full_sequences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_rows(batches):
        chunk_start, start, stop = _sequence_bounds(chunk, length)
        if start < stop:
            ids = _decompress_ids(chunk, start, stop)
            offsets = np.arange(0, stop - start + 1, length)
            yield pa.record_batch(
                {
                    "sequence_id": (chunk_start + start + offsets[:-1]) // length,
                    "ids": to_binary_array(ids, ids.itemsize * offsets).cast(
                        pa.binary()
                    ),
                }
            )


def _decode_boundary_pieces(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partial sequences at both ends of each chunk, decompressing only their blocks."""
    for chunk in _iter_rows(batches):
        chunk_start, start, stop = _sequence_bounds(chunk, length)
        for piece_start, piece_stop in ((0, start), (stop, chunk["n_ids"])):
            if piece_start < piece_stop:
                ids = _decompress_ids(chunk, piece_start, piece_stop).tobytes()
                yield pa.record_batch(
                    {"start": [chunk_start + piece_start], "ids": [ids]}
                )


def _sequence_bounds(chunk: dict, length: int) -> tuple[int, int, int]:
    """Return a chunk's stream offset and the chunk-relative start and stop of its full sequences."""
    chunk_start = chunk["shard_start"] + chunk["offset"]
    start = min(-chunk_start % length, chunk["n_ids"])
    return chunk_start, start, chunk["n_ids"] - (chunk["n_ids"] - start) % length


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _decompress_ids(chunk: dict, start: int, stop: int) -> np.ndarray:
    codec = PlaneCodec(chunk["block_ids"], chunk["plane_bits"])
    return codec.decompress(chunk["blocks"], start, stop)

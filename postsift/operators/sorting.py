"""Globally sort large numbers of narrow rows, with a shuffle no larger than the output files.

In a row-based shuffle, narrow rows take several times their Parquet size. Each task therefore
shuffles the rows of a range as compressed columnar blocks, which are sorted on the reduce side.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from postsift.operators.joins import Measured, checkpoint_and_measure
from postsift.session import get_shuffle_partitions

# Approximate maximum number of rows per sort task, and therefore per output file.
ROWS_PER_RANGE = 2_000_000

# Sampling fraction and minimum number of source rows used to estimate the range bounds.
_SAMPLED_SHARE, _LEAST_SAMPLED = 0.002, 5000
_SAMPLES_PER_RANGE = 100

# Number of bytes that a task buffers before partitioning the rows into blocks.
_CHUNK_BYTES = 32 * 2**20

# Marks a delta-encoded int64 column. Spark has no unsigned types, so this is unambiguous.
_DELTA_TYPE = pa.uint64()


def sorted_in_ranges(
    source: DataFrame,
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    merge_small: bool = False,
) -> DataFrame:
    """Sort ``derive(source)`` by one or two non-null keys into range partitions of bounded size.

    ``source`` must be cheap to count (e.g. a saved table) and ``derive`` must process each row
    independently. Range bounds come from a sample, so the full source is transformed only once.
    With ``merge_small``, data that fits in one range uses Spark's own range partitioning, which
    may produce a single file.
    """
    rows = derive(source)
    fraction = max(_SAMPLED_SHARE, _sample_fraction(_LEAST_SAMPLED, source.count()))
    sample = checkpoint_and_measure(
        derive(source.sample(fraction, seed=0)).select(*keys)
    )
    num_ranges = math.ceil(sample.rows / fraction / ROWS_PER_RANGE)
    if merge_small and num_ranges <= 1:
        return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    num_ranges = max(num_ranges, get_shuffle_partitions(source.sparkSession))
    bounds = _compute_range_bounds(sample, num_ranges)
    schema = rows.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def decompress_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            yield from _decompress_block(block.as_buffer()).cast(
                arrow_schema
            ).to_batches()

    return (
        rows.mapInArrow(
            lambda batches: _partition_into_blocks(batches, bounds),
            "range int, block binary",
        )
        .repartitionById(num_ranges, "range")
        .mapInArrow(decompress_blocks, schema)
        .sortWithinPartitions(*keys)
    )


def _sample_fraction(sample_size: int, count: int) -> float:
    return sample_size / max(sample_size, count)


def _compute_range_bounds(sample: Measured, num_ranges: int) -> pa.Table:
    """Return the lower bound of every range except the first."""
    subsample = sample.frame.sample(
        _sample_fraction(_SAMPLES_PER_RANGE * num_ranges, sample.rows), seed=0
    ).toArrow()
    sorted_keys = subsample.sort_by(
        [(key, "ascending") for key in subsample.column_names]
    )
    return (
        sorted_keys.take(np.arange(1, num_ranges) * len(subsample) // num_ranges)
        if len(subsample)
        else subsample
    )


def _partition_into_blocks(
    batches: Iterable[pa.RecordBatch], bounds: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Group a task's rows by range and yield them compressed, as ``range, block`` batches."""
    for chunk in _iter_chunks(batches):
        range_ids = _assign_ranges(chunk, bounds)
        order = np.argsort(range_ids, kind="stable")
        unique_ids, *spans = np.unique(
            range_ids[order], return_index=True, return_counts=True
        )
        chunk = chunk.take(order)
        blocks = [
            _compress_block(chunk.slice(*span), bounds.column_names)
            for span in zip(*spans)
        ]
        yield pa.record_batch({"range": unique_ids.astype(np.int32), "block": blocks})


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_ranges(rows: pa.Table, bounds: pa.Table) -> np.ndarray:
    """Return each row's range ID: the number of bounds less than or equal to its key.

    Relies on Arrow and Spark sorting strings in the same order.
    """
    sort_keys = np.zeros(len(bounds) + len(rows), np.int64)
    for key in bounds.column_names:
        encoded = pa.concat_arrays(
            [*bounds[key].chunks, *rows[key].chunks]
        ).dictionary_encode()
        ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64)
        sort_keys = sort_keys * len(ranks) + ranks[encoded.indices.to_numpy()]
    return sort_keys[: len(bounds)].searchsorted(sort_keys[len(bounds) :], side="right")


def _compress_block(rows: pa.Table, keys: Sequence[str]) -> bytes:
    """Serialize rows to Parquet. They are in source order, so adjacent values are similar."""
    encodings, dictionary_columns = {}, []
    for i, (name, dtype) in enumerate(zip(rows.column_names, rows.schema.types)):
        path = f"{name}.list.element" if pa.types.is_list(dtype) else name
        if dtype == pa.int64() and name in keys:
            encodings[path] = "DELTA_BINARY_PACKED"
        elif dtype == pa.string() and name in keys[1:]:
            encodings[path] = "DELTA_BYTE_ARRAY"
        elif pa.types.is_integer(
            dtype.value_type if pa.types.is_list(dtype) else dtype
        ):
            # Grouping bytes by significance compresses better than bit-packed dictionary indices.
            encodings[path] = "BYTE_STREAM_SPLIT"
            if dtype == pa.int64() and not rows[name].null_count:
                rows = rows.set_column(i, name, _delta_encode(rows[name]))
        else:
            dictionary_columns.append(path)
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        column_encoding=encodings,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _decompress_block(block: pa.Buffer) -> pa.Table:
    """Deserialize a block written by ``_compress_block``."""
    rows = pq.ParquetFile(block).read(use_threads=False)
    for i, field in enumerate(rows.schema):
        if field.type == _DELTA_TYPE:
            values = rows[i].fill_null(0).to_numpy().cumsum().view(np.int64)
            rows = rows.set_column(i, field.name, pa.array(values))
    return rows


def _delta_encode(numbers: pa.ChunkedArray) -> pa.Array:
    """Delta-encode values modulo 2**64. Zero deltas are stored as nulls, which take one bit."""
    deltas = np.diff(numbers.to_numpy(), prepend=0).view(np.uint64)
    return pa.array(deltas, _DELTA_TYPE, mask=deltas == 0)

"""Split JSON array files into segments of elements that tasks can parse independently.

A task that starts mid-file cannot tell a structural bracket from one inside a string. Files are
therefore processed in three steps, none of which holds more than one block of a file in memory:

1. Scan each block twice: assuming it starts outside a string, and assuming it starts inside one.
2. Use prefix sums over the scan results to compute the actual parser state (quote parity and
   nesting depth) at each block. This locates the end of each block's first and last element.
3. Split the file at those offsets. Elements within a block stay in their partition; only those
   that span a block boundary are shuffled.

Each split closes the array on its left and opens a new one on its right, which preserves the
grammar: a file is a valid JSON array if and only if all its segments are, and the first syntax
error stays in the same place.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.session import large_row_parquet_options, written

# Spark config key for the block size: the number of bytes of a file parsed at a time.
BLOCK_BYTES_KEY = "spark.postsift.archiveBlockBytes"
DEFAULT_BLOCK_BYTES = 2**20

# A file is corrupt if no object or array element ends within this many bytes, for example after a
# missing quote.
MAX_RECORD_BYTES = 2**25

# Files are read as fragments delimited by this character, so a block never ends inside an escape
# sequence.
_SEPARATOR = "{"
# The parser rejects deeper nesting.
_MAX_DEPTH = 1000

# A block's net depth change, and the offsets of the first and last closing brackets at each depth.
_CLOSING_BRACKETS_TYPE = pa.struct(
    {"depth": pa.int64(), "first": pa.int64(), "last": pa.int64()}
)
_BRACKET_SCAN_TYPE = pa.struct(
    {"rise": pa.int64(), "closings": pa.list_(_CLOSING_BRACKETS_TYPE)}
)
_BLOCK_TYPE = pa.struct(
    {
        "data": pa.binary(),
        "length": pa.int64(),
        "quotes": pa.int64(),
        "readings": pa.list_(_BRACKET_SCAN_TYPE),
    }
)
_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[[*b"[{]}"]] = 1, 1, -1, -1


class ArraySegments(NamedTuple):
    """File segments. ``rows`` has the file's labels, a numeric ``file`` ID, ``run`` and ``body``.

    ``run`` is the segment's starting byte offset, or null for a single-block file. Every segment
    except the first starts with a placeholder element that represents the preceding elements.
    """

    rows: DataFrame
    any_cut: bool


def read_fragments(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files under ``paths`` recursively, split by byte range regardless of newlines."""
    read_options = {"mapreduce.input.linerecordreader.line.maxlength": MAX_RECORD_BYTES}
    return spark.read.options(**read_options).text(
        paths, lineSep=_SEPARATOR, recursiveFileLookup=True
    )


def split_files(scan: DataFrame, scratch_dir: str) -> ArraySegments:
    """Split the files in a ``read_fragments`` scan into segments labelled with their ``path``."""
    labels = F.struct(F.input_file_name().alias("path")).alias("labels")
    fragments = scan.select(
        labels, "_metadata.file_size", "_metadata.file_block_start", "value"
    )
    return _build_segments(fragments, scratch_dir)


def split_bodies(bodies: DataFrame, scratch_dir: str) -> ArraySegments:
    """Split each row's ``body`` into segments labelled with the row's other columns."""
    fragments = bodies.select(
        F.struct(*(name for name in bodies.columns if name != "body")).alias("labels"),
        F.octet_length("body").alias("file_size"),
        F.lit(0).alias("file_block_start"),
        F.split("body", rf"\{_SEPARATOR}").alias("value"),
    )
    return _build_segments(
        fragments.withColumn("value", F.explode("value")), scratch_dir
    )


def _build_segments(fragments: DataFrame, scratch_dir: str) -> ArraySegments:
    block_size = int(
        fragments.sparkSession.conf.get(BLOCK_BYTES_KEY, str(DEFAULT_BLOCK_BYTES))
    )
    keyed = fragments.withColumns(
        {"file": F.xxhash64("labels"), "value": F.col("value").cast("binary")}
    )
    schema = StructType([*keyed.drop("value").schema, *from_arrow_type(_BLOCK_TYPE)])
    scanned_blocks = keyed.mapInArrow(
        lambda batches: _build_blocks(batches, block_size), schema
    )
    # Materialize the blocks: a second scan could split the files differently or see changed data.
    blocks_with_ids = scanned_blocks.withColumn(
        "block", F.monotonically_increasing_id()
    )
    options = large_row_parquet_options(per_group=max(2**24 // block_size, 1))
    blocks = written(blocks_with_ids, scratch_dir, compression="zstd", **options)
    splits = checkpoint_and_measure(
        _find_split_points(blocks.where(F.isnotnull("quotes")))
    )
    if splits.rows:
        joined = lookup_join(blocks, splits, "block", "left")
        segments = _intra_block_segments(joined).unionByName(
            _cross_block_segments(joined)
        )
    else:
        segments = blocks.withColumn("run", F.lit(None).cast("bigint"))
    prefix = F.when(F.col("run") > 0, "[[]").otherwise("")
    # A file may end in the middle of a multi-byte character.
    body = F.concat(prefix, F.make_valid_utf8(F.col("data").cast("string")))
    return ArraySegments(
        segments.select("labels.*", "file", "run", body.alias("body")), splits.rows > 0
    )


def _find_split_points(blocks: DataFrame) -> DataFrame:
    """Return each block's byte range (``start``, ``stop``) and ``first`` and ``last`` split points.

    Both ends of a file count as split points. ``previous`` is the last one in any preceding block.
    """
    file_window = Window.partitionBy("file")
    preceding = file_window.orderBy("file_block_start", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def prefix_sum(col_name: str) -> Column:
        return F.zeroifnull(F.sum(col_name).over(preceding))

    # Keep the trailing separator only if it fits within the file size. If bytes were skipped as
    # non-JSON or oversized, the separator remains and the file is treated as corrupt.
    total_length = F.sum("length").over(file_window)
    file_end = total_length - (total_length > F.col("file_size")).cast("bigint")
    bracket_scan = F.get("readings", (prefix_sum("quotes") % 2).cast("int"))
    return (
        blocks.withColumns(
            {"start": prefix_sum("length"), "end": file_end, "reading": bracket_scan}
        )
        .withColumn("depth", prefix_sum("reading.rise"))
        .withColumn("stop", F.expr("least(start + length, end)"))
        .selectExpr(
            "*", "get(filter(reading.closings, c -> depth + c.depth = 1), 0) AS ends"
        )
        .selectExpr(
            *("file", "file_block_start", "block", "start", "stop", "end"),
            "IF(start = 0, 0, coalesce(start + ends.first, IF(stop = end, end, NULL))) AS first",
            "IF(stop = end, end, coalesce(start + ends.last, IF(start = 0, 0, NULL))) AS last",
        )
        .withColumn("previous", F.max("last").over(preceding))
        .drop("file", "file_block_start")
    )


def _intra_block_segments(blocks_with_splits: DataFrame) -> DataFrame:
    """Return single-block files, and the data between other blocks' first and last split points."""
    data = F.coalesce(_close_array(_slice_bytes("first", "last"), "last"), "data")
    intra_block = blocks_with_splits.where("start IS NULL OR first < last")
    return intra_block.select(
        "labels", "file", F.col("first").alias("run"), data.alias("data")
    )


def _cross_block_segments(blocks_with_splits: DataFrame) -> DataFrame:
    """Reassemble the data between one block's last split point and a later block's first."""
    head = _close_array(_slice_bytes("start", "coalesce(first, stop)"), "first")
    head_and_tail = F.array(
        F.struct(F.col("previous").alias("run"), head.alias("data")),
        F.struct(
            F.nullif("last", "end").alias("run"),
            _slice_bytes("last", "stop").alias("data"),
        ),
    )
    sorted_data = F.sort_array(F.collect_list(F.struct("start", "data")))["data"]
    return (
        blocks_with_splits.select("labels", "file", "start", F.inline(head_and_tail))
        .where(F.col("start") - F.col("run") <= MAX_RECORD_BYTES)
        .groupBy("labels", "file", "run")
        .agg(
            F.array_join(sorted_data.cast("array<string>"), "")
            .cast("binary")
            .alias("data")
        )
    )


def _slice_bytes(low: str, high: str) -> Column:
    return F.expr(f"substring(data, int({low} - start) + 1, int({high} - {low}))")


def _close_array(data: Column, cut: str) -> Column:
    return F.when(F.col(cut) < F.col("end"), F.concat(data, F.lit(b"]"))).otherwise(
        data
    )


def _build_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive fragments of each input split into blocks of about ``size`` bytes."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["value"]).to_numpy().astype(np.int64) + 1
        split_keys = np.stack(
            [batch[name].to_numpy() for name in ("file", "file_block_start")]
        )
        is_split_start = np.concatenate([[True], np.diff(split_keys).any(axis=0)])
        offsets = lengths.cumsum() - lengths
        block_indices = (
            offsets - np.maximum.accumulate(offsets * is_split_start)
        ) // size
        block_starts = np.flatnonzero(
            is_split_start | (np.diff(block_indices, prepend=0) != 0)
        )
        blocks = [
            _block(
                batch["value"][start:stop].to_pylist(),
                batch["file_size"][start].as_py(),
            )
            for start, stop in pairwise([*block_starts, len(batch)])
        ]
        metadata = batch.drop_columns("value").take(block_starts)
        columns = [*metadata.columns, *pa.array(blocks, _BLOCK_TYPE).flatten()]
        yield pa.record_batch(columns, [*metadata.column_names, *_BLOCK_TYPE.names])


def _block(fragments: list[bytes], file_size: int) -> dict:
    """Build a block and, unless it is a whole file, scan it from outside and inside a string."""
    data = _SEPARATOR.encode().join([*fragments, b""])
    if len(data) - file_size in (0, 1):
        return {"data": data[:file_size]}
    # A backslash outside a string is a syntax error that makes the rest irrelevant, so escape
    # sequences can be masked without knowing the parser state.
    masked = np.frombuffer(
        data.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )
    quotes = np.flatnonzero(masked == ord('"'))
    brackets = np.flatnonzero(_DEPTH_DELTAS[masked])
    parity = quotes.searchsorted(brackets) % 2
    bracket_scans = [
        _scan_brackets(masked, brackets[parity == in_string]) for in_string in (0, 1)
    ]
    return {
        "data": data,
        "length": len(data),
        "quotes": len(quotes),
        "readings": bracket_scans,
    }


def _scan_brackets(data: np.ndarray, bracket_offsets: np.ndarray) -> dict:
    deltas = _DEPTH_DELTAS[data[bracket_offsets]]
    depths = deltas.cumsum()
    may_end_element = (deltas < 0) & (depths <= 1) & (depths >= -_MAX_DEPTH)
    depths = depths[may_end_element]
    ends = bracket_offsets[may_end_element] + 1
    unique_depths, first_idx = np.unique(depths, return_index=True)
    last_idx = -1 - np.unique(depths[::-1], return_index=True)[1]
    return {
        "rise": deltas.sum(),
        "closings": list(zip(unique_depths, ends[first_idx], ends[last_idx])),
    }

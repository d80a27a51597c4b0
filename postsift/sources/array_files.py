"""Writer for post archives: pretty-printed JSON array files of a target size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions import json_values
from postsift.functions.binding import with_pushdown_barrier
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.ranking import number_rows
from postsift.session import apply_required_settings, scratch_folder, written
from postsift.sources.folder import Commit
from postsift.sources.post_store import STORED_KEYS

ARCHIVES_TABLE = "archives"
DEFAULT_FILE_BYTES = 512 * 2**20

_ARCHIVE_WRITE_OPTIONS = {"format": "text", "partitionBy": "file_id"}


def save_archives(
    commit: Commit, posts: DataFrame, file_bytes: int = DEFAULT_FILE_BYTES
) -> str:
    """Overwrite the archives table with one record per post, and return its directory.

    Records get consecutive byte ranges in arbitrary order, and each goes to the file that contains
    its start offset, so every file but the last is within one record of ``file_bytes``. Records are
    shuffled once and streamed through the task that writes their file. Empty input produces a
    single empty array.
    """
    if file_bytes < 1:
        raise ValueError(f"file_bytes must be at least 1, not {file_bytes}")
    apply_required_settings(commit.spark)
    with scratch_folder(commit.spark) as scratch_dir:
        with_offsets, total_bytes = _assign_byte_offsets(
            posts.select(with_pushdown_barrier(record=_serialize_record())), scratch_dir
        )
        partitioned_lines = (
            _build_output_lines(with_offsets, total_bytes, file_bytes)
            .repartitionById(max(math.ceil(total_bytes / file_bytes), 1), "file_id")
            .sortWithinPartitions("file_id", "start")
        )
        commit.replace(
            ARCHIVES_TABLE, partitioned_lines.drop("start"), _ARCHIVE_WRITE_OPTIONS
        )
    return commit.paths(ARCHIVES_TABLE)[0]


def _build_output_lines(records: DataFrame, total: int, file_bytes: int) -> DataFrame:
    """Return ``file_id, start, line`` rows for the records and their array brackets and commas."""

    def make_line(file_id: Column, start: Column, text: Column) -> Column:
        return F.struct(
            file_id.alias("file_id"), start.alias("start"), text.alias("line")
        )

    if total == 0:
        return records.sparkSession.sql(
            "VALUES (0, 0L, '[]') AS lines (file_id, start, line)"
        )
    current_file, next_file = (
        F.expr(f"int({offset_col} DIV {file_bytes})")
        for offset_col in ("start", "stop")
    )
    is_last_record = F.col("stop") == total
    header_offset = F.expr("-1L")
    suffix = F.when((current_file < next_file) | is_last_record, "\n]").otherwise(",")
    # The record that reaches a file boundary closes that file's array and opens the next file's.
    lines = F.array(
        make_line(current_file, header_offset, F.when(F.col("start") == 0, "[")),
        make_line(current_file, F.col("start"), F.concat("record", suffix)),
        make_line(
            next_file,
            header_offset,
            F.when((current_file < next_file) & ~is_last_record, "["),
        ),
    )
    return records.select(F.inline(lines)).filter(F.isnotnull("line"))


def _serialize_record() -> Column:
    """Serialize a post as an indented JSON array element. A non-object place becomes ``[]``."""
    place = F.col("place")
    new_line = json_values.new_line
    is_object = (
        place.rlike(r"^\s*\{") & json_values.parse_json_strict(place).isNotNull()
    )
    tags = F.transform(
        "hashtags", lambda tag: F.concat(new_line(3), json_values.to_json_text(tag))
    )
    tags_json = F.concat(F.lit("["), F.array_join(tags, ","), new_line(2), F.lit("]"))
    values = {key: json_values.to_json_text(F.col(key.lower())) for key in STORED_KEYS}
    values["Hashtags"] = F.when(F.array_size("hashtags") > 0, tags_json).otherwise(
        values["Hashtags"]
    )
    values["place"] = F.when(
        is_object, json_values.pretty_print_json(place, 2)
    ).otherwise("[]")
    members = (
        F.concat(new_line(2), F.lit(f'"{key}": '), value)
        for key, value in values.items()
    )
    open_brace = F.lit(json_values.INDENT + "{")
    return F.concat(open_brace, F.concat_ws(",", *members), new_line(1), F.lit("}"))


def _assign_byte_offsets(records: DataFrame, scratch_dir: str) -> tuple[DataFrame, int]:
    """Add ``start`` and ``stop`` byte offsets without shuffling the records; return total bytes too."""

    def running_total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for sizes in batches:
            totals = offset + np.cumsum(sizes.to_numpy(), dtype=np.int64)
            offset = totals.max(initial=offset)
            yield pa.array(totals)

    record_bytes = F.octet_length("record") + len(",\n")
    local_offset = F.arrow_udf(running_total, "bigint").asNondeterministic()(
        record_bytes
    )
    with_local_offsets = records.withColumns(
        {"within": local_offset, "task": F.spark_partition_id()}
    )
    with_local_offsets = written(with_local_offsets, scratch_dir, compression="zstd")
    partition_sizes = with_local_offsets.groupBy("task").agg(
        F.max("within").alias("size")
    )
    partition_sizes = checkpoint_and_measure(
        number_rows(partition_sizes, ["task"], accumulate="size"), total="sum(size)"
    )
    stop = F.col("running_total") - F.col("size") + F.col("within")
    with_offsets = lookup_join(with_local_offsets, partition_sizes, "task").withColumns(
        {"start": stop - record_bytes, "stop": stop}
    )
    return with_offsets, partition_sizes.totals["total"] or 0

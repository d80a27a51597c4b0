"""Reader for post archives: files that each contain one JSON array of posts, unless corrupt.

Spark's JSON reader silently accepts the first of two concatenated arrays, or a number in a string
field, and it parses a whole array in one task. Instead, files of any size are first split into runs
of consecutive elements (``array_splits``). Each run is parsed strictly and validated against the
record schema, and the per-run results then determine which records a file yields.

Also reads the JSON Lines stores written by the collector and the repair job.
"""

import json
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType, VariantType
from pyspark.sql.pandas.types import from_arrow_type

from postsift.functions import json_values
from postsift.functions.binding import with_pushdown_barrier, let
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.session import (
    checkpoint,
    limit_listing_parallelism,
    apply_required_settings,
    scratch_folder,
)
from postsift.sources import array_splits, files
from postsift.sources.folder import TableFolder
from postsift.sources.post_store import POSTS_TABLE

RECORD_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("created_at", StringType())
    .add("author_id", LongType())
    .add("text", StringType())
    .add("Hashtags", ArrayType(StringType()))
    .add("place", VariantType())
)
_PLACE_SCHEMA = StructType().add("place_id", StringType())

POST_COLUMNS = (
    "id",
    "created_at",
    "author_id",
    "text",
    "hashtags",
    "place",
    "place_id",
)
DOCUMENT_COLUMNS = ("id", "created_at", "author_id", "text", "hashtags", "place_id")

# JSON Lines file names, as a glob and as a regular expression.
_JSONL_GLOB = "{*.jsonl,part-*-c[0-9]*.json}"
_JSONL_NAME_PATTERN = r"^(.*\.jsonl|part-.*-c[0-9].*\.json)$"

# Delimiters allowed before the first element of a file, between elements, and after the last.
_WHITESPACE = r"[ \t\r\n]*"
_ARRAY_OPEN_PATTERN = (
    rf"(?:{_WHITESPACE}\[{_WHITESPACE}\])*+{_WHITESPACE}\[{_WHITESPACE}"
)
_ARRAY_START_RE = re.compile(_ARRAY_OPEN_PATTERN)
_ELEMENT_SEPARATOR_RE = re.compile(
    rf"{_WHITESPACE}(?:,{_WHITESPACE}|\]{_ARRAY_OPEN_PATTERN})"
)
_ARRAY_END_RE = re.compile(
    rf"{_WHITESPACE}\](?:{_WHITESPACE}\[{_WHITESPACE}\])*+{_WHITESPACE}\Z"
)

_SALVAGE_RESULT_TYPE = pa.struct(
    {"elements": pa.list_(pa.string()), "intact": pa.bool_()}
)


@dataclass(frozen=True)
class Archives:
    """Parsed files: one row per array element, or one with a null ``pos`` if a file has none."""

    elements: DataFrame

    @classmethod
    def parse(cls, bodies: DataFrame, salvage: bool = False) -> "Archives":
        """Parse ``bodies(file_id, body)`` once and checkpoint the result.

        With ``salvage``, a corrupt file yields the complete elements before its first syntax error.
        """
        with scratch_folder(bodies.sparkSession) as scratch_dir:
            runs = array_splits.split_bodies(bodies, scratch_dir)
            elements = _validate_elements(_parse_array_elements(runs.rows, salvage))
        return cls(
            _resolve_file_positions(elements, ["file_id"], runs.any_cut, salvage)
        )

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, salvage: bool = False
    ) -> "Archives":
        """Parse all files under ``folder`` recursively, or only its current files if it is a store.

        A file's id is the number after ``file_id=`` in its path, or else a hash of the path.
        """
        store = TableFolder(spark, folder)
        paths = store.paths(POSTS_TABLE) if store.has(POSTS_TABLE) else [folder]
        with limit_listing_parallelism(spark):
            all_fragments = array_splits.read_fragments(spark, paths)
            lines = spark.read.text(
                paths, pathGlobFilter=_JSONL_GLOB, recursiveFileLookup=True
            )
        array_fragments = all_fragments.where(
            ~F.col("_metadata.file_name").rlike(_JSONL_NAME_PATTERN)
        )
        metadata_columns = _file_metadata_columns(F.input_file_name())
        line_elements = _parse_line_elements(
            lines.select(*metadata_columns, F.make_valid_utf8("value").alias("line"))
        )
        with scratch_folder(spark) as scratch_dir:
            runs = array_splits.split_files(array_fragments, scratch_dir)
            runs_with_metadata = runs.rows.select(
                *_file_metadata_columns(F.col("path")), "file", "run", "body"
            )
            array_elements = _parse_array_elements(runs_with_metadata, salvage)
            elements = _validate_elements(
                array_elements.unionByName(line_elements, allowMissingColumns=True)
            )
        # Spark lists zero-byte files but returns no rows for them, so report them explicitly.
        empty_files = (
            files.get_input_files(all_fragments)
            .where(~F.substring_index("path", "/", -1).rlike(_JSONL_NAME_PATTERN))
            .join(elements.where("pos IS NULL OR pos = 0"), "path", "left_anti")
            .select(
                *_file_metadata_columns(F.col("path")),
                F.lit("empty file").alias("damage"),
            )
        )
        resolved = _resolve_file_positions(
            elements, ["file_id", "path"], runs.any_cut, salvage
        )
        return cls(resolved.unionByName(empty_files, allowMissingColumns=True))

    def posts(self) -> DataFrame:
        """Return valid records: ``file_id, pos``, the post columns and a ``repaired`` file flag."""
        valid = self.elements.where("pos IS NOT NULL AND flaw IS NULL")
        return valid.select(
            "file_id", "pos", *POST_COLUMNS, F.isnotnull("damage").alias("repaired")
        )

    def documents(self) -> DataFrame:
        """Return valid records with only the columns that an index stores."""
        return self.posts().select(*DOCUMENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return rejected files and records with a ``reason``; records include their raw JSON."""
        rejected = self.elements.where(
            "flaw IS NOT NULL OR (pos IS NULL AND damage IS NOT NULL)"
        )
        with_reason = rejected.withColumn("reason", F.coalesce("flaw", "damage"))
        return with_reason.drop("flaw", "damage", *POST_COLUMNS)

    def damage_report(self) -> DataFrame:
        """Return ``file_id, reason, n_salvaged`` for each corrupt file."""
        corrupt = self.elements.where(F.isnotnull("damage"))
        return corrupt.groupBy("file_id", F.col("damage").alias("reason")).agg(
            F.count_if(F.isnotnull("pos") & F.isnull("flaw")).alias("n_salvaged")
        )


def _file_metadata_columns(path: Column) -> list[Column]:
    id_from_path = F.regexp_extract(path, r"/file_id=(-?\d+)", 1).try_cast("bigint")
    return [
        F.coalesce(id_from_path, F.xxhash64(path)).alias("file_id"),
        path.alias("path"),
    ]


def _parse_array_elements(runs: DataFrame, salvage: bool) -> DataFrame:
    """Explode each run into elements, with its ``damage`` and ``intact`` (parsed to the end)."""
    strict_array = json_values.parse_json_array_strict(F.col("body"))
    parsed = runs.select("*", with_pushdown_barrier(whole=strict_array))
    elements = F.col("whole")
    is_intact = F.isnotnull("whole")
    if salvage:
        salvaged = F.arrow_udf(
            _salvage_elements, from_arrow_type(_SALVAGE_RESULT_TYPE)
        )(F.when(~is_intact, F.col("body")))
        parsed = parsed.withColumn("salvaged", salvaged)
        elements = F.expr(
            "coalesce(whole, transform(salvaged.elements, e -> try_parse_json(e)))"
        )
        is_intact |= F.col("salvaged.intact")
    run_elements = F.when(F.col("run") > 0, F.slice(elements, 2, 2**30)).otherwise(
        elements
    )
    error_reason = F.when(F.col("body").rlike(r"\S"), "not one JSON array").otherwise(
        "empty file"
    )
    metadata_columns = [name for name in runs.columns if name != "body"]
    parse_result = with_pushdown_barrier(
        damage=F.when(F.isnull("whole"), error_reason),
        intact=is_intact,
        elements=run_elements,
    )
    exploded = parsed.select(*metadata_columns, parse_result).select(
        *metadata_columns,
        "damage",
        "intact",
        F.posexplode_outer("elements").alias("pos", "element"),
    )
    return exploded.withColumn("line", F.lit(None).cast("string"))


def _resolve_file_positions(
    elements: DataFrame, file_keys: list[str], any_split: bool, salvage: bool
) -> DataFrame:
    """Convert each element's run-level ``pos`` and ``damage`` to file-level values.

    A parse error drops all of a file's runs or, with ``salvage``, only those after the first error.
    """
    output_columns = [
        name for name in elements.columns if name not in ("file", "run", "intact")
    ]
    if not any_split:
        return elements.select(*output_columns)
    file_window = Window.partitionBy("file")
    preceding_runs = file_window.orderBy("run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_error = F.max("damage").over(file_window)
    keep_run = (
        F.count_if(~F.col("intact")).over(preceding_runs) == 0
        if salvage
        else file_error.isNull()
    )
    run_stats = checkpoint_and_measure(
        elements.where(F.isnotnull("run"))
        .groupBy(*file_keys, "file", "run", "damage", "intact")
        .agg(F.count("pos").alias("n"))
        .withColumns(
            {
                "verdict": file_error,
                "counts": keep_run,
                "before": F.sum("n").over(preceding_runs),
            }
        )
        .withColumn(
            "yields", F.bool_or(F.col("counts") & (F.col("n") > 0)).over(file_window)
        )
    )
    run_lookup = run_stats.narrowed(
        lambda df: df.drop(*file_keys, "damage", "intact", "n", "yields")
    )
    file_pos = (F.col("pos") + F.zeroifnull("before")).cast("int")
    retained_elements = (
        lookup_join(elements, run_lookup, ["file", "run"], "left")
        .where("run IS NULL OR (counts AND pos IS NOT NULL)")
        .withColumns({"pos": file_pos, "damage": F.coalesce("verdict", "damage")})
    )
    files_without_elements = run_stats.frame.where("run = 0 AND NOT yields").selectExpr(
        *file_keys, "verdict AS damage"
    )
    return retained_elements.select(*output_columns).unionByName(
        files_without_elements, allowMissingColumns=True
    )


def _parse_line_elements(lines: DataFrame) -> DataFrame:
    """Parse non-blank JSON lines. Files are read in splits, so ``pos`` is unknown and set to -1."""
    element = json_values.parse_json_strict(F.col("line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumns(
        {"damage": F.lit(None).cast("string"), "pos": F.lit(-1), "element": element}
    )


def _validate_elements(elements: DataFrame) -> DataFrame:
    """Parse elements into post columns, set ``flaw`` and ``raw`` if invalid, and checkpoint."""
    apply_required_settings(elements.sparkSession)
    record = _parse_record(F.col("element"), F.isnotnull("line"))
    validation_error = (
        F.when(F.isnull("pos"), None)
        .when(F.isnull("record.id"), "no integer id")
        .when(F.isnull("record.text"), "no text")
        .when(F.isnull("record.hashtags"), "no list of hashtags")
    )
    raw_json = F.when(
        validation_error.isNotNull(), F.coalesce("line", F.to_json("element"))
    )
    metadata_columns = [
        name for name in elements.columns if name not in ("element", "line")
    ]
    records = elements.select("*", with_pushdown_barrier(record=record))
    return checkpoint(
        records.select(
            *metadata_columns,
            validation_error.alias("flaw"),
            raw_json.alias("raw"),
            "record.*",
        )
    )


def _parse_record(element: Column, is_line: Column) -> Column:
    def to_post(record: Column) -> Column:
        # ``place`` is a JSON-encoded string in a store, but a nested JSON value in an archive.
        place_text = F.when(
            is_line, json_values.cast_variant_strict(record["place"], StringType())
        )
        parsed_place = F.when(
            place_text.contains("{"), json_values.parse_json_strict(place_text)
        )
        place = F.coalesce(
            place_text, F.nullif(F.to_json(record["place"]), F.lit("null")), F.lit("[]")
        )
        place_id = json_values.cast_variant_strict(
            F.coalesce(parsed_place, record["place"]), _PLACE_SCHEMA
        )["place_id"]
        return F.struct(
            *(
                record[key].alias(key.lower())
                for key in RECORD_SCHEMA.names
                if key != "place"
            ),
            place.alias("place"),
            place_id.alias("place_id"),
        )

    return let(json_values.cast_variant_strict(element, RECORD_SCHEMA), to_post)


def _salvage_elements(bodies: pa.Array) -> pa.Array:
    return pa.array(
        (parse_complete_elements(body or "") for body in bodies.to_pylist()),
        _SALVAGE_RESULT_TYPE,
    )


def parse_complete_elements(body: str) -> tuple[list[str], bool]:
    """Extract the JSON text of each element of concatenated arrays, up to the first syntax error.

    Return the elements and a flag that is true if there was at least one element and no error.
    """
    # Keep numbers as strings; int() rejects NaN and Infinity, which Python accepts by default.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    elements = []
    end = None
    delimiter = _ARRAY_START_RE.match(body)
    while delimiter:
        try:
            _, end = decoder.raw_decode(body, delimiter.end())
        except (ValueError, RecursionError):
            break
        elements.append(body[delimiter.end() : end])
        delimiter = _ELEMENT_SEPARATOR_RE.match(body, end)
    return elements, bool(elements and _ARRAY_END_RE.match(body, end))

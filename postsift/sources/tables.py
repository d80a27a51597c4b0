"""Schemas and readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from postsift.sources import files

SCHEMAS = {
    "posts": """id bigint, created_at string, author_id bigint, text string,
        hashtags array<string>, place string""",
    "feed_posts": """delivery_id bigint, received_at timestamp, id bigint, created_at timestamp,
        author_id bigint, text_bytes binary, geo string""",
    "archive_files": "file_id bigint, body string",
    "authors": "author_id bigint, screen_name string",
    "post_vectors": "id bigint, embedding array<float>",
    "encoder_states": "id bigint, hidden array<array<float>>, mask array<int>",
    "search_requests": """request_id bigint, requested_at timestamp, query_text string, top_k int,
        engine string""",
    "saved_queries": "query_id bigint, query_text string, embedding array<float>",
    "query_clauses": """clause_id bigint, search_id bigint, parent_id bigint, occur string,
        kind string, field string, operand string, boost double, slop int, max_edits int,
        upper_bound string, include_lower boolean, include_upper boolean""",
    "term_synonyms": "term string, synonym string",
    "token_vectors": "token string, embedding array<float>",
    "stop_words": "word string",
}

_SPLIT_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` for jobs with expensive per-row work. It repartitions a table of a few small
    files across all cores, and has no effect on tables already large enough to use them all.
    """
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name], spread)


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read Parquet from any path with the given schema. See ``read_table`` for ``spread``."""
    df = spark.read.schema(schema).parquet(path)
    if spread:
        cores, (file_count, total_bytes) = (
            spark.sparkContext.defaultParallelism,
            files.get_file_count_and_size(spark, path),
        )
        if file_count < cores and total_bytes < cores * _SPLIT_BYTES:
            return df.repartition(cores)
    return df


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, picking up new files as they land in its directory."""
    path = table_path(data_dir, name)
    if not files.is_directory(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    read_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**read_options).parquet(path)

"""Jobs that process the JSON archives written by earlier collector runs.

Each job reads the directory ``input_dir``, falling back to the files in the ``archive_files``
table. The directory may also be a store written by the collector or ``repair_post_archives``.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import format_hashtags
from postsift.operators import keyword_search
from postsift.operators.saved_index import save_index
from postsift.session import run_concurrently
from postsift.sources.archives import Archives
from postsift.sources.folder import TableFolder
from postsift.sources.post_store import create_store
from postsift.sources.tables import read_table

QUARANTINE_TABLE = "archive_quarantine"


def load_post_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load valid records from well-formed files into a table, and quarantine everything else."""
    archives = _read_archives(spark, data_dir, input_dir)
    posts = archives.posts().drop("pos", "place", "repaired")
    with TableFolder(spark, out_dir).commit() as commit:
        commit.replace_all(
            {"archived_posts": posts, QUARANTINE_TABLE: archives.quarantine()}
        )
        return commit.read("archived_posts")


def repair_post_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge all files into one valid JSON store, salvaging truncated or concatenated files."""
    archives = _read_archives(spark, data_dir, input_dir, salvage=True)
    posts = archives.posts()
    with TableFolder(spark, out_dir).commit() as commit:
        run_concurrently(
            spark,
            lambda: create_store(commit, posts),
            lambda: commit.replace("damaged_files", archives.damage_report()),
            lambda: commit.replace(QUARANTINE_TABLE, archives.quarantine()),
        )
    return posts.select("file_id", "pos", "id", "text", "hashtags", "repaired")


def index_and_search_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    query: str = "remote job",
    k: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the index of archived posts and return the top ``k`` hits for ``query``.

    Also writes the quarantine table and a CSV recording when each document was indexed.
    """
    start_time = time.time()
    archives = _read_archives(spark, data_dir, input_dir)
    query_df = (
        spark.range(1, numPartitions=1)
        .toDF("query_id")
        .withColumn("query_text", F.lit(query))
    )
    terms = keyword_search.query_terms(query_df)
    formatted_hashtags = format_hashtags("hashtags")
    with TableFolder(spark, out_dir).commit() as commit:
        index = save_index(commit, archives.documents(), started=start_time)
        hits, _ = run_concurrently(
            spark,
            lambda: keyword_search.search_with_stored_columns(
                index,
                terms,
                k,
                stored=["text", "hashtags"],
                ties=["text", formatted_hashtags],
            ),
            lambda: commit.replace(QUARANTINE_TABLE, archives.quarantine()),
        )
    return hits.select(
        "rank", "id", "score", formatted_hashtags.alias("hashtags"), "text"
    )


def _read_archives(
    spark: SparkSession, data_dir: str, input_dir: str | None, salvage: bool = False
) -> Archives:
    if input_dir is None:
        return Archives.parse(
            read_table(spark, data_dir, "archive_files", spread=True), salvage
        )
    return Archives.read(spark, input_dir, salvage)

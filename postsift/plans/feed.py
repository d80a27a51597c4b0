"""Batch jobs that process deliveries from the live feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text
from postsift.operators import feed
from postsift.operators.feed import CHUNK_SIZE, DEFAULT_RULES
from postsift.operators.progress import save_progress
from postsift.operators.ranking import number_rows
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table


def validate_feed_text(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return each delivery's validation status and quarantine missing or non-UTF-8 text."""
    deliveries = read_table(spark, data_dir, "feed_posts")
    TableFolder(spark, out_dir).replace(
        feed.REJECTED_TABLE, feed.rejected_deliveries(deliveries)
    )
    with_status = feed.with_text_status(deliveries)
    return with_status.select(
        "delivery_id", "id", "status", "text", F.length("text").alias("n_chars")
    )


def normalize_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid deliveries to typed posts with extracted hashtags and a parsed place."""
    valid_deliveries = feed.valid_deliveries(read_table(spark, data_dir, "feed_posts"))
    hashtags = text.extract_hashtags("text").alias("hashtags")
    posts = valid_deliveries.select(
        "delivery_id", "id", "created_at", "author_id", "text", hashtags, "geo"
    )
    return feed.with_parsed_place(posts, "geo")


def match_feed_rules(
    spark: SparkSession, data_dir: str, *, rules: Sequence[str] = DEFAULT_RULES
) -> DataFrame:
    """Return the deliveries that match any keyword rule, with the matching rule IDs."""
    deliveries = read_table(spark, data_dir, "feed_posts", spread=True)
    return feed.accepted_deliveries(deliveries, rules).select(
        "delivery_id", "id", "rule_ids"
    )


def rule_yield(
    spark: SparkSession, data_dir: str, *, rules: Sequence[str] = DEFAULT_RULES
) -> DataFrame:
    """Compute match counts per rule; a rule whose ``n_only`` is 0 is covered by the others."""
    return feed.compute_rule_stats(
        read_table(spark, data_dir, "feed_posts", spread=True), rules
    )


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence in the feed, in original and lowercase form."""
    valid_deliveries = feed.valid_deliveries(read_table(spark, data_dir, "feed_posts"))
    occurrences = valid_deliveries.select(
        "*", F.posexplode(text.extract_hashtags("text")).alias("pos", "hashtag")
    )
    return occurrences.select(
        "delivery_id", "pos", "id", "hashtag", F.lower("hashtag").alias("tag")
    )


def assign_chunks(
    spark: SparkSession, data_dir: str, *, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Number the valid deliveries in arrival order and assign them to fixed-size chunks."""
    valid_deliveries = feed.valid_deliveries(read_table(spark, data_dir, "feed_posts"))
    numbered = number_rows(valid_deliveries.select("delivery_id"), ["delivery_id"])
    chunk = feed.chunk_number(chunk_size)
    posts_in_chunk = F.least(
        F.lit(chunk_size), F.col("n_rows") - chunk * chunk_size
    ).cast("int")
    return numbered.withColumns({"chunk": chunk, "chunk_posts": posts_in_chunk}).drop(
        "n_rows"
    )


def progress_curve(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a CSV of the cumulative delivery count (``x``) against elapsed seconds (``y``)."""
    deliveries = read_table(spark, data_dir, "feed_posts")
    with TableFolder(spark, out_dir).commit() as commit:
        return save_progress(
            commit, deliveries.select(F.col("received_at").alias("at"))
        )

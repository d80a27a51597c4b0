"""Streaming consumers that maintain incremental aggregates of the feed.

Counts are stored in tables rather than in streaming state, so there is no watermark: arbitrarily
late data still updates its hour or day, and executors hold no historical state in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.text import extract_hashtags
from postsift.functions.times import utc_date
from postsift.operators import feed
from postsift.operators.word_clouds import compute_cloud_weights, count_spellings
from postsift.sources.folder import Commit
from postsift.sources.keyed_table import KeyedTable

HASHTAG_COUNTS = KeyedTable(
    "hashtag_counts", ["hour_start", "tag"], ["n_uses", "n_deliveries"]
)
DAILY_SPELLINGS = KeyedTable("daily_spellings", ["post_date", "word"], sums=["n"])
DAILY_WORD_CLOUDS_TABLE = "daily_clouds"


def count_hashtags(commit: Commit, deliveries: DataFrame) -> None:
    """Update each hashtag's occurrence and delivery counts per ``created_at`` hour."""
    timestamped = feed.valid_deliveries(deliveries).filter(F.isnotnull("created_at"))
    tags = F.sort_array(F.transform(extract_hashtags("text"), lambda tag: F.lower(tag)))
    hour_start = F.window("created_at", "1 hour")["start"].alias("hour_start")
    tagged = timestamped.select(hour_start, "text").select(
        "hour_start", with_pushdown_barrier(tags=tags)
    )
    increments = tagged.select(
        "*", F.posexplode("tags").alias("pos", "tag")
    ).selectExpr(
        "hour_start",
        "tag",
        "1 AS n_uses",
        "IF(tag = get(tags, pos - 1), 0, 1) AS n_deliveries",
    )
    commit.merge(HASHTAG_COUNTS, increments)


def update_daily_clouds(
    commit: Commit, deliveries: DataFrame, rules: Sequence[str], stop_words: DataFrame
) -> None:
    """Update the daily word counts and recompute word cloud weights for affected dates only."""
    accepted = feed.accepted_deliveries(
        deliveries.filter(F.isnotnull("created_at")), rules
    )
    texts = accepted.select(utc_date("created_at").alias("post_date"), "text")
    batch_counts = commit.merge(
        DAILY_SPELLINGS, count_spellings(texts, stop_words, ["post_date"])
    )
    is_affected_date = F.col("post_date").isin(
        batch_counts.agg(F.collect_set("post_date")).first()[0]
    )
    clouds = compute_cloud_weights(
        commit.read(DAILY_SPELLINGS.name).filter(is_affected_date), ["post_date"]
    )
    if commit.has(DAILY_WORD_CLOUDS_TABLE):
        clouds = clouds.unionByName(
            commit.read(DAILY_WORD_CLOUDS_TABLE).filter(~is_affected_date)
        )
    commit.replace(DAILY_WORD_CLOUDS_TABLE, clouds)

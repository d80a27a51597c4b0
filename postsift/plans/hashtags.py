"""Jobs for hashtag facets, co-occurrence, clustering and suggestions, used to refine searches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import normalize_hashtags
from postsift.operators import hashtags, tag_model
from postsift.session import checkpoint
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table

log = logging.getLogger(__name__)


def hashtag_facets(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent tags across all matches of each saved query."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return hashtags.compute_facets(
        posts, read_table(spark, data_dir, "saved_queries"), k
    )


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag pairs that co-occur in at least two posts, for use as related searches."""
    return hashtags.count_tag_pairs(
        hashtags.count_tag_sets(read_table(spark, data_dir, "posts"))
    )


def hashtag_groups(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.1
) -> DataFrame:
    """Cluster tags into topics using connected components of the co-occurrence graph."""
    return hashtags.cluster_tags(
        hashtags.count_tag_sets(read_table(spark, data_dir, "posts")), min_jaccard
    )


def suggest_hashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    num_labels: int = 50,
    num_suggestions: int = 3,
    smoothing: float = tag_model.DEFAULT_SMOOTHING,
) -> DataFrame:
    """Train a text classifier on the most frequent tags and suggest tags for every post.

    Posts whose ID is divisible by 5 are held out of training. The saved ``tag_report`` compares the
    model's hit rate on those posts with a baseline that always suggests the most frequent tags.
    """
    unique_posts = (
        read_table(spark, data_dir, "posts").select("id", "text", "hashtags").distinct()
    )
    is_held_out = (F.col("id") % 5 == 0).alias("held_out")
    posts = checkpoint(
        unique_posts.select(
            "id", is_held_out, "text", normalize_hashtags("hashtags").alias("tags")
        )
    )
    with TableFolder(spark, out_dir).commit() as commit:
        tag_model.train(commit, posts.filter("NOT held_out"), num_labels, smoothing)
        predictions = tag_model.suggest_tags(commit, posts, num_suggestions).drop(
            "text"
        )
        suggestions = commit.replace("tag_suggestions", predictions)
        hit_rates = tag_model.compute_hit_rates(
            commit, suggestions.filter("held_out"), num_suggestions
        )
        log.info(
            "held-out posts: %s",
            commit.replace("tag_report", hit_rates).first().asDict(),
        )
    return suggestions.select("id", "held_out", "suggested")

"""Suggest hashtags from a post's text with a naive Bayes classifier.

Training only aggregates counts. The model is a table with one row per token, holding the token's
log-likelihood ratio for each label, so it scales to any vocabulary size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.text import blank_hashtags, standard_tokens
from postsift.operators.encoders import TokenMeanEncoder
from postsift.operators.ranking import top_k
from postsift.session import checkpoint
from postsift.sources.folder import Commit, Snapshot

LABELS_TABLE = "tag_labels"
EVIDENCE_TABLE = "tag_evidence"

DEFAULT_SMOOTHING = 200.0


def words_seen(text: Column | str) -> Column:
    """Extract a post's features: its distinct tokens, excluding hashtags."""
    return F.array_distinct(standard_tokens(blank_hashtags(text)))


def train(
    commit: Commit,
    posts: DataFrame,
    num_labels: int,
    smoothing: float = DEFAULT_SMOOTHING,
) -> None:
    """Train and save a model for the ``num_labels`` most frequent tags of ``posts(text, tags)``.

    Each token gets ``smoothing`` pseudo-counts, split by the overall label distribution, so that
    rare tokens carry little weight. The vocabulary is not pruned.
    """
    tag_counts = (
        posts.select(F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("n"))
    )
    commit.replace(
        LABELS_TABLE, top_k(tag_counts, [], [F.desc("n"), "tag"], num_labels)
    )
    labels, _ = _load_labels(commit)
    label_array = F.lit(labels).cast("array<string>")
    labelled = posts.select(
        "text", with_pushdown_barrier(labels=F.array_intersect("tags", label_array))
    )
    pairs = (
        labelled.filter(F.size("labels") > 0)
        .select("labels", F.explode(words_seen("text")).alias("token"))
        .select("token", F.explode("labels").alias("tag"))
    )
    counts = checkpoint(pairs.groupBy("token", "tag").agg(F.count("*").alias("n")))
    # Safe to collect: one row per label.
    totals = dict(counts.groupBy("tag").sum("n").collect())
    label_shares = [
        (totals.get(label, 0) + 1) / (sum(totals.values()) + len(labels))
        for label in labels
    ]
    token_counts = counts.groupBy("token").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias("seen"),
        F.sum("n").alias("total"),
    )
    log_ratios = F.zip_with(
        label_array,
        F.lit(label_shares).cast("array<double>"),
        lambda tag, share: F.ln(
            (F.zeroifnull(F.col("seen")[tag]) / share + smoothing)
            / (F.col("total") + smoothing)
        ),
    )
    model = token_counts.withColumn("evidence", log_ratios)
    commit.replace(
        EVIDENCE_TABLE, model.selectExpr("token", "evidence::array<float> AS embedding")
    )


def suggest_tags(tables: Snapshot, posts: DataFrame, k: int) -> DataFrame:
    """Add ``suggested``, the ``k`` most likely labels for each post's ``text``, best first."""
    labels, post_counts = _load_labels(tables)
    if not labels:
        return posts.withColumn("suggested", F.array().cast("array<string>"))
    encoder = TokenMeanEncoder(
        tables.read(EVIDENCE_TABLE), len(labels), None, analyzer=words_seen
    )
    log_priors = F.lit([math.log(count) for count in post_counts])
    label_array = F.lit(labels)
    negated_scores = F.transform(
        "embedding",
        lambda mean, i: F.struct(
            -log_priors[i] - mean * F.col("n_tokens"), label_array[i].alias("tag")
        ),
    )
    top_tags = F.slice(F.sort_array(negated_scores), 1, k)["tag"]
    return encoder.encode(posts, "text").select(
        *posts.columns, top_tags.alias("suggested")
    )


def compute_hit_rates(tables: Snapshot, suggestions: DataFrame, k: int) -> DataFrame:
    """Compute the hit rate on labelled posts for the model and a most-frequent-tags baseline."""
    labels, _ = _load_labels(tables)

    def has_any(tags: Column) -> Column:
        return F.arrays_overlap("tags", tags.cast("array<string>"))

    return suggestions.filter(has_any(F.lit(labels))).agg(
        F.count("*").alias("n_posts"),
        F.avg(has_any(F.col("suggested")).cast("int")).alias("success_rate"),
        F.avg(has_any(F.lit(labels[:k])).cast("int")).alias("baseline_rate"),
    )


def _load_labels(tables: Snapshot) -> tuple[list[str], list[int]]:
    """Collect the labels and their post counts, most frequent first. Bounded by ``num_labels``."""
    rows = sorted(tables.read(LABELS_TABLE).collect(), key=lambda row: row["rank"])
    return [row["tag"] for row in rows], [row["n"] for row in rows]

"""Jobs that tokenize posts and build and maintain the keyword index."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text
from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.literals import build_in_predicate
from postsift.functions.scoring import idf, one_byte_length, tfidf
from postsift.functions.times import parse_created_at, utc_date
from postsift.operators import analysis, feed, saved_index, sketches
from postsift.operators.authors import posts_without_known_author
from postsift.operators.index import TERM_KEY, TransientIndex
from postsift.operators.joins import partial_broadcast_join, checkpoint_and_measure
from postsift.plans import inputs
from postsift.session import checkpoint
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table

log = logging.getLogger(__name__)


def index_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's two searchable fields as text, formatted as in search results."""
    return analysis.stored_field_text(read_table(spark, data_dir, "posts"))


def standard_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens and positions that the index's standard analyzer emits for both fields."""
    tokenized = analysis.tokenize_fields(
        read_table(spark, data_dir, "posts", spread=True), "id"
    )
    return tokenized.select("id", "field", F.posexplode("tokens").alias("pos", "term"))


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens and positions that the whitespace analyzer emits for each post's text."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return posts.select(
        "id", F.posexplode(text.whitespace_tokens("text")).alias("pos", "term")
    )


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document frequency, collection frequency and IDF per field and term."""
    dictionary = TransientIndex(
        read_table(spark, data_dir, "posts", spread=True)
    ).dictionary()
    return dictionary.select(
        *TERM_KEY, "df", "cf", idf(F.col("df"), F.col("n")).alias("idf")
    )


def field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's field lengths, exact and quantized to one byte, with field statistics."""
    tokenized = analysis.tokenize_fields(
        read_table(spark, data_dir, "posts", spread=True), "id"
    )
    token_counts = tokenized.select(
        "id", "field", F.size("tokens").cast("bigint").alias("len")
    )
    lengths = checkpoint(token_counts.filter(F.col("len") > 0))
    field_stats = lengths.groupBy("field").agg(
        F.count("*").alias("n"), F.avg("len").alias("avg_len")
    )
    stored_len = one_byte_length(F.col("len")).alias("stored_len")
    # Safe to broadcast: the statistics have one row per field.
    lengths_with_stats = lengths.distinct().join(F.broadcast(field_stats), "field")
    return lengths_with_stats.select("id", "field", "len", stored_len, "n", "avg_len")


def build_lexical_index(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the positional index, replacing any existing one, and return its postings."""
    index = inputs.load_or_build_post_index(
        TableFolder(spark, out_dir), data_dir, rebuild=True
    )
    dictionary = index.dictionary().select(*TERM_KEY, "df", "n")
    term_postings = index.postings.filter(F.col("term") != analysis.WHOLE_FIELD_TERM)
    postings = partial_broadcast_join(term_postings, dictionary, TERM_KEY, count="df")
    return postings.selectExpr(
        *TERM_KEY,
        "id",
        "bigint(tf) AS tf",
        "positions",
        "bigint(len) AS len",
        "df",
        "n",
    )


def update_lexical_index(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append new accepted deliveries to the saved index and return its term dictionary.

    If the index does not exist, it is first built from ``posts``. ``df_added`` counts the documents
    added since the initial build.
    """
    store = TableFolder(spark, out_dir)
    join_keys = ["delivery_id", "id"]
    indexed = inputs.load_or_build_post_index(store, data_dir).documents.filter(
        F.isnotnull("delivery_id")
    )
    accepted = feed.accepted_deliveries(
        read_table(spark, data_dir, "feed_posts", spread=True)
    )
    unindexed = accepted.join(indexed.select(*join_keys), join_keys, "left_anti")
    new_posts = checkpoint_and_measure(
        feed.to_stored_posts(unindexed, "delivery_id").drop("place")
    )
    if new_posts.rows:
        with store.commit() as commit:
            saved_index.add_to_index(commit, new_posts.frame)
    added_counts = saved_index.added_term_counts(store).select(
        *TERM_KEY, F.col("df").alias("df_added")
    )
    dictionary = (
        saved_index.load_index(store).dictionary().join(added_counts, TERM_KEY, "left")
    )
    return dictionary.select(*TERM_KEY, "df", "cf", "n", "df_added").fillna(
        {"df_added": 0}
    )


def arrange_lexical_index(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compact the saved index, including appended documents, so that searches read few files.

    If the index does not exist, it is first built from ``posts``. Returns one row per field and
    term with its ``df``, its maximum TF-IDF score over all posts, and whether phrase queries look
    it up through word pairs (``is_paired``).
    """
    store = TableFolder(spark, out_dir)
    inputs.load_or_build_post_index(store, data_dir, arranged_next=True)
    with store.commit() as commit:
        index = saved_index.optimize_index(commit)
    is_paired = F.expr(build_in_predicate("term", index.common_words)).alias(
        "is_paired"
    )
    return index.dictionary().select(
        *TERM_KEY, "df", tfidf().ceiling.alias("max_score"), is_paired
    )


def purge_lexical_index(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Remove posts with unknown authors from the index and return the updated term dictionary.

    If the index does not exist, it is first built from ``posts``. The library never deletes files,
    so superseded parts that still contain the removed posts are listed in table ``stale_paths``.
    """
    store = TableFolder(spark, out_dir)
    documents = inputs.load_or_build_post_index(store, data_dir).documents.select(
        "doc", "author_id"
    )
    orphaned_docs = posts_without_known_author(
        documents, read_table(spark, data_dir, "authors")
    )
    with store.commit() as commit:
        removed_count = saved_index.remove_from_index(commit, orphaned_docs)
    if stale_paths := store.stale_paths():
        store.replace("stale_paths", spark.tvf.explode(F.lit(stale_paths)).toDF("path"))
        log.warning(
            "removed %d posts; %d replaced parts remain on disk",
            removed_count,
            len(stale_paths),
        )
    return saved_index.load_index(store).dictionary().select(*TERM_KEY, "df", "cf", "n")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily vocabulary growth for index capacity planning."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    post_date = utc_date(parse_created_at(F.col("created_at")))
    dated_posts = posts.select("*", with_pushdown_barrier(post_date=post_date)).filter(
        F.isnotnull("post_date")
    )
    return sketches.estimate_vocabulary_growth(dated_posts, "post_date")


def approx_top_terms(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find each field's heavy-hitter terms, which are stop word candidates and cause data skew."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "posts", spread=True), share
    )

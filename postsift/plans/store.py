"""Jobs that maintain and profile the post store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.times import parse_created_at, utc_date
from postsift.functions.vectors import is_valid_vector
from postsift.operators import feed
from postsift.operators.authors import with_screen_names
from postsift.operators.ranking import top_k
from postsift.operators.vector_search import MODEL_WIDTH
from postsift.sources import post_store
from postsift.sources.folder import PARQUET, BatchId, TableFolder
from postsift.sources.keyed_table import KeyedTable
from postsift.sources.tables import read_table

CURRENT_POSTS = KeyedTable("current_posts", keys=["id"], latest="last_delivery_id")


def append_feed_to_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batch_name: str | None = None,
) -> DataFrame:
    """Append the accepted deliveries to the JSON store and return its full contents.

    If the store does not exist, it is first created from ``posts``. Passing ``batch_name`` makes
    the append idempotent: a named batch is written only once across reruns.
    """
    store = TableFolder(spark, out_dir)
    batch_id = BatchId(f"feed/{batch_name}") if batch_name else None
    if not (batch_id and store.holds(batch_id)):
        accepted = feed.accepted_deliveries(
            read_table(spark, data_dir, "feed_posts", spread=True)
        )
        with store.commit(batch_id) as commit:
            if not commit.has(post_store.POSTS_TABLE):
                post_store.create_store(
                    commit, read_table(spark, data_dir, "posts", spread=True)
                )
            post_store.append_to_store(commit, feed.to_stored_posts(accepted))
    return post_store.read_store(store)


def upsert_feed_into_store(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the accepted deliveries into the store, keeping the latest delivery for each post.

    The feed is split into ``batches`` ranges of ``delivery_id``, each committed separately.
    Replayed or out-of-order deliveries do not change the result.
    """
    store = TableFolder(spark, out_dir)
    if not store.has(CURRENT_POSTS.name):
        posts = read_table(spark, data_dir, "posts").distinct()
        initial_posts = posts.selectExpr("*", "bigint(NULL) AS last_delivery_id")
        store.replace(CURRENT_POSTS.name, initial_posts)
    deliveries = read_table(spark, data_dir, "feed_posts", spread=True)
    min_id, max_id = deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if min_id is not None:
        step = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, step):
            in_batch = F.col("delivery_id").between(
                start, min(start + step - 1, max_id)
            )
            accepted = feed.accepted_deliveries(deliveries.filter(in_batch))
            updates = feed.to_stored_posts(
                accepted, F.col("delivery_id").alias("last_delivery_id")
            )
            with store.commit() as commit:
                commit.merge(CURRENT_POSTS, updates)
    return store.read(CURRENT_POSTS.name)


def parse_stored_posts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse timestamps and places, write the posts partitioned by date, and read them back."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    timestamped = posts.withColumn("created_at", parse_created_at(F.col("created_at")))
    parsed = feed.with_parsed_place(
        timestamped.withColumn("post_date", utc_date("created_at")), "place"
    )
    # Rebalance to write few files per date while still splitting dates too large for one task.
    rebalanced = parsed.hint("rebalance", "post_date")
    write_options = {**PARQUET, "partitionBy": "post_date"}
    saved = TableFolder(spark, out_dir).replace(
        "typed_posts", rebalanced, write_options
    )
    leading_columns = ["id", "created_at", "post_date"]
    return saved.select(
        *leading_columns,
        *(name for name in parsed.columns if name not in leading_columns),
    )


def attach_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to its author's screen name, dropping posts with no match."""
    posts, authors = (
        read_table(spark, data_dir, name) for name in ("posts", "authors")
    )
    return with_screen_names(posts, authors).select(
        "id", "author_id", "screen_name", "text"
    )


def first_posts(spark: SparkSession, data_dir: str, *, count: int = 101) -> DataFrame:
    """Return the earliest ``count`` posts for a trial index. Unparseable timestamps sort last."""
    posts = read_table(spark, data_dir, "posts").select("id", "created_at", "text")
    timestamped = posts.withColumn("instant", parse_created_at(F.col("created_at")))
    earliest = top_k(timestamped, [], [F.asc_nulls_last("instant"), "id"], count)
    return earliest.select(F.col("rank").alias("ordinal"), *posts.columns)


def corpus_counts(
    spark: SparkSession, data_dir: str, *, width: int = MODEL_WIDTH
) -> DataFrame:
    """Count posts, vectors, posts without a valid vector, and orphaned vectors."""
    posts = read_table(spark, data_dir, "posts").selectExpr("id", "'post' AS kind")
    vector_kind = F.when(
        is_valid_vector(F.col("embedding"), width), "usable"
    ).otherwise("unusable")
    vectors = read_table(spark, data_dir, "post_vectors").select(
        "id", vector_kind.alias("kind")
    )
    count_exprs = (
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("post", "usable", "unusable")
    )
    counts_by_id = posts.unionByName(vectors).groupBy("id").agg(*count_exprs)
    return counts_by_id.selectExpr(
        "coalesce(sum(post), 0) AS n_posts",
        "count_if(post > 0) AS n_post_ids",
        "coalesce(sum(usable + unusable), 0) AS n_vectors",
        "coalesce(sum(usable), 0) AS n_usable",
        "count_if(post > 0 AND usable = 0) AS n_unembedded",
        "count_if(post = 0) AS n_orphans",
    )

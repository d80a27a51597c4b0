"""Jobs that compute text embeddings.

Jobs with an ``encoder`` parameter default to mean pooling the vectors in ``token_vectors``.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.vectors import can_pool, count_mask_tokens, mean_pool
from postsift.operators import feed, vector_updates
from postsift.operators.encoders import MAX_TOKENS, Encoder
from postsift.operators.index import fetch_by_id
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.progress import VECTOR_PROGRESS_TABLE, save_build_progress
from postsift.operators.transformer import TransformerEncoder
from postsift.operators.vector_search import MODEL_WIDTH, nearest
from postsift.plans import inputs
from postsift.plans.inputs import TOKEN_WIDTH
from postsift.session import run_concurrently
from postsift.sources.folder import Commit, TableFolder
from postsift.sources.tables import read_table
from postsift.sources.vector_table import save_vectors


def build_dense_index(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
    width: int = TOKEN_WIDTH,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Encode every post, overwrite the vector table, and return the saved vectors.

    ``width`` and ``max_tokens`` apply only to the default encoder. Also writes a progress CSV of
    posts encoded over time.
    """
    start_time = time.time()
    encoder = encoder or inputs.load_token_encoder(spark, data_dir, width, max_tokens)
    with TableFolder(spark, out_dir).commit() as commit:
        vectors = _encode_posts(commit, data_dir, encoder)
        save_build_progress(commit, VECTOR_PROGRESS_TABLE, vectors, start_time)
    return vectors


def embed_posts_transformer(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    out_dir: str | None = None,
    width: int = MODEL_WIDTH,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Build the vector table with the ONNX sentence model in ``model_dir``."""
    encoder = TransformerEncoder(spark, model_dir, width, max_tokens)
    return build_dense_index(spark, data_dir, out_dir=out_dir, encoder=encoder)


def embed_queries(
    spark: SparkSession, data_dir: str, *, encoder: Encoder | None = None
) -> DataFrame:
    """Embed the query text of each search request, encoding each distinct text only once."""
    encoder = encoder or inputs.load_token_encoder(spark, data_dir)
    requests = read_table(spark, data_dir, "search_requests").filter(
        F.isnotnull("query_text")
    )
    query_vectors = encoder.encode(
        requests.select("query_text").distinct(), "query_text"
    )
    request_vectors = lookup_join(requests, query_vectors, "query_text")
    return request_vectors.select("request_id", "n_tokens", "embedding")


def embed_and_search(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
    k: int = 5,
) -> DataFrame:
    """Save the post embeddings, then return the top ``k`` per saved query by inner product."""
    start_time = time.time()
    encoder = encoder or inputs.load_token_encoder(spark, data_dir)
    query_texts = inputs.saved_query_texts(spark, data_dir)
    with TableFolder(spark, out_dir).commit() as commit:
        post_vectors, query_vectors = run_concurrently(
            spark,
            lambda: _encode_posts(commit, data_dir, encoder),
            lambda: checkpoint_and_measure(encoder.encode(query_texts, "query_text")),
        )
        hits, _ = run_concurrently(
            spark,
            lambda: checkpoint_and_measure(
                nearest(post_vectors.select("id", "embedding"), query_vectors, k)
            ),
            lambda: save_build_progress(
                commit, VECTOR_PROGRESS_TABLE, post_vectors, start_time
            ),
        )
    results = fetch_by_id(hits, read_table(spark, data_dir, "posts"), "text")
    return results.select("query_id", "rank", "id", "score", "text")


def update_dense_index(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Upsert embeddings of the feed's latest texts into the vector table (one row per post).

    If the table does not exist, it is first built from ``posts``. Only new and changed texts are
    encoded. ``status`` is ``added``, ``changed`` or ``kept``, relative to the initial build.
    """
    encoder = encoder or inputs.load_token_encoder(spark, data_dir)
    store = TableFolder(spark, out_dir)
    table_name = vector_updates.CURRENT_VECTORS_TABLE.name
    if not store.has(table_name):
        initial_posts = (
            read_table(spark, data_dir, "posts").select("id", "text").distinct()
        )
        with store.commit() as commit:
            vector_updates.create_vectors(commit, initial_posts, encoder)
    valid_deliveries = feed.valid_deliveries(read_table(spark, data_dir, "feed_posts"))
    latest_texts = valid_deliveries.groupBy("id").agg(
        F.max_by("text", "delivery_id").alias("text")
    )
    with store.commit() as commit:
        vector_updates.upsert_vectors(commit, latest_texts, encoder)
    status = F.when(F.col("added_in") > 0, "added").when(
        F.col("encoded_in") > 0, "changed"
    )
    return store.read(table_name).select(
        "id", status.otherwise("kept").alias("status"), "embedding"
    )


def mean_pool_states(
    spark: SparkSession, data_dir: str, *, width: int = 32
) -> DataFrame:
    """Mean-pool encoder hidden states into one vector per post; malformed rows yield nulls."""
    hidden, mask = F.col("hidden"), F.col("mask")
    pooled = F.struct(
        count_mask_tokens(mask).alias("n_tokens"),
        mean_pool(hidden, mask, width).alias("embedding"),
    )
    states = read_table(spark, data_dir, "encoder_states", spread=True)
    return states.select(
        "id", F.inline(F.array(F.when(can_pool(hidden, mask, width), pooled)))
    )


def _encode_posts(commit: Commit, data_dir: str, encoder: Encoder) -> DataFrame:
    posts = read_table(commit.spark, data_dir, "posts", spread=True).select(
        "id", "text"
    )
    return save_vectors(
        commit, encoder.encode(posts, "text").drop("text"), encoder.width
    )

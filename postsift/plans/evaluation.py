"""Job that compares the ranking quality of the search engines."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.scoring import bm25
from postsift.functions.text import blank_hashtags, standard_tokens
from postsift.operators.encoders import Encoder
from postsift.operators.evaluation import compute_ranking_metrics
from postsift.operators.joins import lookup_join
from postsift.operators.keyword_search import query_terms, search
from postsift.operators.saved_index import save_index
from postsift.operators.vector_search import nearest
from postsift.operators.word_matching import match_any_word
from postsift.plans import inputs
from postsift.session import get_shuffle_partitions, run_concurrently
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table

# Approximate limit on the distinct posts one task holds during deduplication.
POSTS_PER_TASK = 2**18


def evaluate_search_quality(
    spark: SparkSession, data_dir: str, *, k: int = 10, encoder: Encoder | None = None
) -> DataFrame:
    """Compute ranking metrics for TF-IDF, BM25 and dense search on each saved query.

    A post is relevant to a query if its hashtags contain a query term. Posts are deduplicated, and
    the engines search only the text, with hashtags blanked to prevent label leakage.
    Queries with no relevant posts are excluded.
    """
    encoder = encoder or inputs.load_token_encoder(spark, data_dir)
    queries = inputs.saved_query_texts(spark, data_dir)
    unique_posts = _deduplicate_posts(
        read_table(spark, data_dir, "posts"), "id", "text", "hashtags"
    )
    labeled_posts = unique_posts.select(
        "id",
        blank_hashtags(F.coalesce("text", F.lit(""))).alias("text"),
        standard_tokens(F.array_join("hashtags", " ")).alias("tokens"),
    )
    with TableFolder(spark).commit() as commit:
        index = save_index(commit, labeled_posts, {"text": standard_tokens("text")})
    terms = query_terms(queries)
    field_weights = {"text": 1.0}
    encoded_docs = encoder.encode(index.documents.drop("tokens"), "text")
    vectors = encoded_docs.select("doc", "id", "embedding")
    engines = {
        "tfidf": lambda: search(index, terms, k, field_weights),
        "bm25": lambda: search(index, terms, k, field_weights, bm25()),
        "dense": lambda: nearest(vectors, encoder.encode(queries, "query_text"), k),
    }
    rankings = (
        hits.select("query_id", F.lit(engine).alias("engine"), "rank", "doc")
        for engine, hits in zip(engines, run_concurrently(spark, *engines.values()))
    )
    hits = index.fetch(reduce(DataFrame.union, rankings), "tokens")
    is_relevant = F.arrays_overlap("tokens", standard_tokens("query_text"))
    relevant_hits = lookup_join(hits, queries, "query_id").filter(is_relevant)

    relevant_docs = match_any_word(index.documents.select("tokens"), queries)
    relevant_counts = relevant_docs.groupBy("query_id").agg(
        F.count("*").alias("n_relevant")
    )
    query_engine_pairs = relevant_counts.withColumn(
        "engine", F.explode(F.lit(list(engines)))
    )
    return compute_ranking_metrics(
        query_engine_pairs, relevant_hits, ["query_id", "engine"], k
    )


def _deduplicate_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows of ``columns``, scaling the partition count with the input size."""
    projected = posts.select(*columns)
    num_partitions = math.ceil(posts.count() / POSTS_PER_TASK)
    if num_partitions > get_shuffle_partitions(posts.sparkSession):
        projected = projected.repartition(num_partitions, *columns)
    return projected.distinct()

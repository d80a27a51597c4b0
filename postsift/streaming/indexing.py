"""Streaming consumers for incremental indexing, embedding, alerting and search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from postsift.functions.text import standard_tokens
from postsift.operators import feed
from postsift.operators.encoders import Encoder
from postsift.operators.joins import Measured
from postsift.operators.ranking import ranking_order, top_k
from postsift.operators.saved_index import add_to_index
from postsift.operators.serving import SearchService, summarise_answers
from postsift.operators.vector_search import nearest, usable
from postsift.operators.word_matching import match_all_words
from postsift.sources.folder import Commit
from postsift.sources.keyed_table import KeyedTable
from postsift.sources.vector_table import (
    VECTORS_TABLE,
    append_vectors,
    require_same_encoder,
)

ANSWERS_TABLE = "answers"
TOP_HITS_TABLE = "best_hits"
ALERTS = KeyedTable("alerts", keys=["query_id", "id"], earliest="delivery_id")


def index_posts(commit: Commit, deliveries: DataFrame, rules: Sequence[str]) -> None:
    """Add accepted deliveries to the index, updating postings and statistics atomically."""
    accepted = feed.accepted_deliveries(deliveries, rules)
    add_to_index(commit, feed.to_stored_posts(accepted, "delivery_id"))


def embed_posts(
    commit: Commit, deliveries: DataFrame, rules: Sequence[str], encoder: Encoder
) -> None:
    """Append an embedding for each accepted delivery."""
    require_same_encoder(commit, VECTORS_TABLE, encoder.fingerprint)
    accepted = feed.accepted_deliveries(deliveries, rules).select(
        "delivery_id", "id", "text"
    )
    encoded = encoder.encode(accepted, "text").select("delivery_id", "id", "embedding")
    append_vectors(commit, encoded, encoder.width)


def raise_alerts(commit: Commit, deliveries: DataFrame, queries: DataFrame) -> None:
    """Upsert one alert per query and post, for the first delivery containing all query terms."""
    tokens = standard_tokens("text").alias("tokens")
    posts = feed.valid_deliveries(deliveries).select("id", "delivery_id", tokens)
    commit.merge(ALERTS, match_all_words(posts, queries))


def answer_requests(
    commit: Commit, requests: DataFrame, service: SearchService
) -> None:
    """Append one response per search request, including invalid requests."""
    commit.append(ANSWERS_TABLE, summarise_answers(requests, service.pages(requests)))


def keep_best_hits(
    commit: Commit, vectors: DataFrame, queries: Measured, k: int, width: int
) -> None:
    """Merge the batch's nearest neighbours into the running top ``k`` hits for each query."""
    hits = nearest(usable(vectors, width), queries, k)
    if commit.has(TOP_HITS_TABLE):
        candidates = hits.unionByName(commit.read(TOP_HITS_TABLE)).drop("rank")
        hits = top_k(candidates, ["query_id"], ranking_order(), k)
    commit.replace(TOP_HITS_TABLE, hits.select("query_id", "rank", "id", "score"))

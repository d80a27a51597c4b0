"""Serve search requests, each with its own engine and result limit.

A request has ``request_id, query_text, top_k, engine``. Most requests are duplicates, so each query
runs once per engine and each distinct result page is computed once. Only the final pages are
joined back to the requests.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.query_syntax import is_plain_query, parse_query
from postsift.operators.clause_trees import score_searches
from postsift.operators.encoders import Encoder
from postsift.operators.index import Index
from postsift.operators.joins import Measured, lookup_join, checkpoint_and_measure
from postsift.operators.keyword_search import query_terms, score_documents
from postsift.operators.ranking import ranking_order, top_k
from postsift.operators.typed_queries import read_full_syntax
from postsift.operators.vector_search import nearest
from postsift.session import run_concurrently

# Deduplication key: requests that match on these columns share a result page.
PAGE_KEY = ["query_text", "engine", "top_k"]

ENGINES = ("lexical", "dense")

# Execution paths: plain keyword search, clause tree evaluation or vector search.
_ROUTES = ("words", "clauses", "vector")


def rejection_reason() -> Column:
    """Return the validation error for a request, or null if it is valid."""
    return (
        F.when(F.isnull("query_text"), "no query text")
        .when(F.isnull("engine"), "no engine")
        .when(F.isnull("top_k"), "no top_k")
        .when(F.col("top_k") < 1, "top_k below 1")
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with the ``reason``."""
    return requests.withColumn("reason", rejection_reason()).filter(
        F.isnotnull("reason")
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests, mapping any ``engine`` other than ``lexical`` to ``dense``."""
    engine = F.when(F.col("engine") == "lexical", "lexical").otherwise("dense")
    return requests.filter(rejection_reason().isNull()).withColumn("engine", engine)


def malformed_requests(requests: DataFrame) -> DataFrame:
    """Return the valid lexical requests whose query fails to parse, with the ``reason``."""
    lexical = valid_requests(requests).filter(F.col("engine") == "lexical")
    parsed = (
        lexical.select("query_text")
        .distinct()
        .withColumn("read", parse_query("query_text"))
    )
    errors = parsed.selectExpr("query_text", "read.error AS reason").filter(
        F.isnotnull("reason")
    )
    return lookup_join(lexical, errors, "query_text").select(
        *requests.columns, "reason"
    )


def join_pages_to_requests(
    requests: DataFrame, pages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-page rows to every valid request for that page.

    Requests for the same page are contiguous within each partition, so repeated strings compress
    well on write, even when their cardinality is too high for Parquet dictionary encoding.
    """
    request_keys = valid_requests(requests).select("request_id", *PAGE_KEY)
    pages = checkpoint_and_measure(pages)
    if pages.is_small:
        # Unlike a sort-merge join, a broadcast join does not sort its input. The generator stops
        # Spark from optimizing this explicit sort away.
        request_id = with_pushdown_barrier(request_id=F.col("request_id"))
        request_keys = request_keys.sortWithinPartitions(*PAGE_KEY).select(
            request_id, *PAGE_KEY
        )
    return lookup_join(request_keys, pages, PAGE_KEY, how)


@dataclass(frozen=True)
class SearchService:
    """Lexical and dense search over one collection; ``vectors`` uses the index's ``doc`` IDs.

    With ``syntax`` enabled, the lexical engine evaluates operators and rejects malformed queries.
    Otherwise, or if a query has no operators, it is treated as a bag of words and pruned using
    per-term score upper bounds. Lexical requests need neither vectors nor an encoder.
    """

    index: Index
    vectors: DataFrame | None = None
    encoder: Encoder | None = None
    syntax: bool = False

    def refused(self, requests: DataFrame) -> DataFrame:
        """Return the requests that this service rejects, with the ``reason``."""
        invalid = invalid_requests(requests)
        return (
            invalid.unionByName(malformed_requests(requests))
            if self.syntax
            else invalid
        )

    def pages(self, requests: DataFrame) -> DataFrame:
        """Return the hits of each distinct valid request as ``PAGE_KEY, rank, doc, id, score``.

        A request with a very large ``top_k`` does not increase the depth of the other searches.
        """
        page_keys = valid_requests(requests).select(*PAGE_KEY).distinct()
        searches = checkpoint_and_measure(
            page_keys.groupBy("query_text", "engine")
            .agg(F.collect_list("top_k").alias("sizes"), F.max("top_k").alias("depth"))
            .withColumns(
                {"query_id": F.monotonically_increasing_id(), "route": self._route()}
            ),
            **{route: f"max(IF(route = '{route}', depth, 0))" for route in _ROUTES},
        )
        routes = [route for route in _ROUTES if searches.totals[route]] or ["words"]
        jobs = (partial(self._search, searches, route) for route in routes)
        results = run_concurrently(requests.sparkSession, *jobs)
        query_pages = searches.frame.withColumn("top_k", F.explode("sizes")).select(
            "query_id", *PAGE_KEY
        )
        hits = lookup_join(
            reduce(DataFrame.unionByName, results), query_pages, "query_id"
        )
        return hits.filter("rank <= top_k").select(
            *PAGE_KEY, "rank", "doc", "id", "score"
        )

    def _route(self) -> Column:
        lexical_route = F.when(
            F.lit(self.syntax) & ~is_plain_query("query_text"), "clauses"
        ).otherwise("words")
        return F.when(F.col("engine") == "dense", "vector").otherwise(lexical_route)

    def _search(self, searches: Measured, route: str) -> DataFrame:
        queries = searches.frame.filter(F.col("route") == route)
        max_depth = searches.totals[route] or 1
        if route == "vector":
            encoded = self.encoder.encode(queries, "query_text")
            query_vectors = encoded.select("query_id", "embedding", "depth")
            return nearest(self.vectors, query_vectors, max_depth, own_k="depth")
        if route == "clauses":
            clauses, _ = read_full_syntax(
                queries.withColumnRenamed("query_id", "search_id")
            )
            scores = score_searches(self.index, clauses).withColumnRenamed(
                "search_id", "query_id"
            )
        else:
            scores = score_documents(self.index, query_terms(queries), depth=max_depth)
        depths = searches.narrowed(lambda df: df.select("query_id", "depth"))
        scores = lookup_join(
            scores.select("query_id", "doc", "id", "score"), depths, "query_id"
        )
        return top_k(scores, ["query_id"], ranking_order(), max_depth, "depth").drop(
            "depth"
        )


def summarise_answers(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return exactly one row per request: ``request_id, status, hit_ids, top_score``."""
    page_summaries = pages.groupBy(*PAGE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("rank", "id")))["id"].alias("hit_ids"),
        F.min_by("score", "rank").alias("top_score"),
    )
    status = F.when(F.isnull("hit_ids"), "no_results").otherwise("ok")
    answered = join_pages_to_requests(requests, page_summaries, "left").withColumn(
        "status", status
    )
    rejected = invalid_requests(requests).select(
        "request_id", F.lit("invalid").alias("status")
    )
    return answered.unionByName(rejected, allowMissingColumns=True).select(
        "request_id",
        "status",
        F.coalesce("hit_ids", F.array()).alias("hit_ids"),
        "top_score",
    )

"""Structured search jobs: field, phrase, pattern, fuzzy and boolean queries.

Each job uses the index saved in ``index_dir``, or indexes ``posts`` on the fly if none is given.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.clause_trees import top_k_matches, score_searches
from postsift.operators.clauses import match_clauses, deduplicate_post_scores
from postsift.operators.index import Index
from postsift.operators.ranking import with_row_key
from postsift.operators.typed_queries import read_full_syntax, read_operator_strings
from postsift.plans import inputs
from postsift.session import run_concurrently
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table


def match_field_terms(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Score the posts that match each term clause, applying its optional field and boost."""
    return _match_clauses_of_kind(spark, data_dir, index_dir, "term")


def match_prefix(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Find the posts with a token that starts with each prefix clause."""
    return _match_clauses_of_kind(spark, data_dir, index_dir, "prefix")


def match_wildcard(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Find the posts with a token that matches each wildcard pattern (``?`` and ``*``)."""
    return _match_clauses_of_kind(spark, data_dir, index_dir, "wildcard")


def match_regex(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Find the posts with a token that fully matches each regular expression."""
    return _match_clauses_of_kind(spark, data_dir, index_dir, "regex")


def match_range(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Find the posts with a token in each lexicographic range."""
    return _match_clauses_of_kind(spark, data_dir, index_dir, "range")


def match_all_posts(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Assign the constant score of each match-all clause to every post, including empty ones."""
    return _match_clauses_of_kind(spark, data_dir, index_dir, "all")


def match_phrase(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Score the posts that contain each exact phrase."""
    return _match_clauses_of_kind(spark, data_dir, index_dir, "phrase")


def match_near(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Score the posts that contain the terms of each proximity clause within its slop."""
    return _match_clauses_of_kind(spark, data_dir, index_dir, "near")


def match_fuzzy(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Score the posts with a token within an edit distance of one or two of each term."""
    return _match_clauses_of_kind(spark, data_dir, index_dir, "fuzzy")


def match_boolean(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Return all matches for flat boolean searches, which combine terms with OR, AND and NOT."""
    clauses = read_table(spark, data_dir, "query_clauses")
    complex_search_ids = clauses.filter(
        "kind != 'term' OR parent_id IS NOT NULL"
    ).select("search_id")
    flat_clauses = clauses.join(complex_search_ids, "search_id", "left_anti")
    scores = score_searches(
        inputs.get_post_index(spark, data_dir, index_dir), flat_clauses
    )
    return deduplicate_post_scores(scores, "search_id")


def search_clause_trees(
    spark: SparkSession, data_dir: str, *, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` posts for searches with nested clauses of any kind."""
    clauses = read_table(spark, data_dir, "query_clauses")
    hits = top_k_matches(inputs.get_post_index(spark, data_dir, index_dir), clauses, k)
    return hits.select("search_id", "rank", "id", "score")


def search_operator_strings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    index_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run text queries with +/-, quotes, fields, prefixes and boosts; quarantine the rest."""
    index = inputs.get_post_index(spark, data_dir, index_dir)
    return _run_text_queries(
        TableFolder(spark, out_dir), data_dir, index, read_operator_strings, k
    )


def search_query_syntax(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    index_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run text queries in the full syntax, including parentheses; quarantine malformed ones."""
    index = inputs.get_post_index(spark, data_dir, index_dir)
    return _run_text_queries(
        TableFolder(spark, out_dir), data_dir, index, read_full_syntax, k
    )


def _match_clauses_of_kind(
    spark: SparkSession, data_dir: str, index_dir: str | None, kind: str
) -> DataFrame:
    clauses = read_table(spark, data_dir, "query_clauses").filter(F.col("kind") == kind)
    return match_clauses(inputs.get_post_index(spark, data_dir, index_dir), clauses)


def _run_text_queries(
    folder: TableFolder,
    data_dir: str,
    index: Index,
    parse_queries: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    k: int,
) -> DataFrame:
    query_texts = read_table(folder.spark, data_dir, "search_requests").select(
        "query_text"
    )
    searches = with_row_key(query_texts.dropna().distinct(), "search_id")
    clauses, rejected = parse_queries(searches)
    hits, _ = run_concurrently(
        folder.spark,
        lambda: top_k_matches(index, clauses, k),
        lambda: folder.replace("rejected_queries", rejected.drop("search_id")),
    )
    return hits.join(searches, "search_id").select("query_text", "rank", "id", "score")

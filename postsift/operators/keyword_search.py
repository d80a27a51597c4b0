"""Batch ranking of posts for a table of plain keyword queries."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.scoring import Similarity, tfidf
from postsift.functions.text import standard_tokens
from postsift.operators import pruning
from postsift.operators.analysis import WHOLE_FIELD_TERM
from postsift.operators.index import Index
from postsift.operators.joins import point_lookup
from postsift.operators.ranking import SHORT_LIST_LIMIT, ranking_order, top_k

Weights = Mapping[str, float]

# Score multiplier for a match in each field.
FIELD_WEIGHTS: Weights = MappingProxyType({"hashtags": 2.0, "text": 1.0})
SCREEN_NAME_WEIGHT = 2.5


def get_field_weight(field_column: str, weights: Weights) -> Column:
    """Look up the weight for the field name in ``field_column``."""
    pairs = ((F.lit(name), F.lit(float(weight))) for name, weight in weights.items())
    return F.create_map(*chain.from_iterable(pairs))[F.col(field_column)]


def query_terms(
    queries: DataFrame, analyzer: Callable[[Column], Column] = standard_tokens
) -> DataFrame:
    """Tokenize ``query_text`` into one ``query_id, term, weight`` row per token, with weight 1."""
    terms = F.explode(analyzer(F.col("query_text"))).alias("term")
    return queries.select("query_id", terms, F.lit(1.0).alias("weight"))


def score_documents(
    index: Index,
    terms: DataFrame,
    weights: Weights = FIELD_WEIGHTS,
    similarity: Similarity | None = None,
    depth: int | None = None,
) -> DataFrame:
    """Score each document that contains any term of a query, using TF-IDF by default.

    The columns are ``query_id, doc, id``, an unweighted ``<field>_score`` per field, and ``score``.
    If ``depth`` is set, documents that cannot reach or tie with a query's top ``depth`` results
    may be omitted or have an underestimated score.
    """
    similarity, pruner = similarity or tfidf(), None
    if depth and depth <= SHORT_LIST_LIMIT and similarity.ceiling is not None:
        factor = F.col("weight") * get_field_weight("field", weights)
        pruner = partial(
            pruning.of_contenders, k=depth, similarity=similarity, factor=factor
        )
    probes = terms.filter(F.col("term") != WHOLE_FIELD_TERM).select(
        "query_id", "term", "weight", F.explode(F.lit(list(weights))).alias("field")
    )
    term_score = F.col("weight") * similarity.score
    field_scores = (
        F.sum(F.when(F.col("field") == name, term_score).otherwise(0.0)).alias(
            f"{name}_score"
        )
        for name in weights
    )
    total_score = sum(
        weight * F.col(f"{name}_score") for name, weight in weights.items()
    )
    scores = (
        index.matches(probes, pruner)
        .rows.groupBy("query_id", "doc", "id")
        .agg(*field_scores)
    )
    return scores.withColumn("score", total_score)


def search(
    index: Index,
    terms: DataFrame,
    k: int,
    weights: Weights = FIELD_WEIGHTS,
    similarity: Similarity | None = None,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id, doc, id, score, rank``."""
    scores = score_documents(index, terms, weights, similarity, k)
    return top_k(
        scores.select("query_id", "doc", "id", "score"),
        ["query_id"],
        ranking_order(),
        k,
    )


def search_with_stored_columns(
    index: Index,
    terms: DataFrame,
    k: int,
    stored: Sequence[str],
    ties: Sequence[Column | str],
) -> DataFrame:
    """Run ``search`` and attach the ``stored`` columns, allowing different texts to share an id.

    Documents with equal score and id are ordered by ``ties``. An initial ranking selects the top
    ids, so that only their documents have to be rescored and fetched.
    """
    scores = score_documents(index, terms, depth=k).select(
        "query_id", "doc", "id", "score"
    )
    top_ids = top_k(scores, ["query_id"], ranking_order(), k).select("id")
    documents = point_lookup(index.documents, top_ids, "id", "left_semi")
    # At most k duplicates of the same text can appear in the results.
    capped_documents = top_k(documents, ["id", *stored], ["doc"], k).select(
        "doc", *stored
    )
    candidates = point_lookup(scores, capped_documents, "doc")
    return top_k(candidates, ["query_id"], ranking_order("id", *ties), k)

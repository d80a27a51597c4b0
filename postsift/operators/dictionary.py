"""Candidate term lookup in the term dictionary for pattern and range queries.

Both lookups return each row of ``clauses`` once per candidate ``term`` in the row's ``field``.
They use equi-joins, so all patterns share a single scan of the dictionary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions import patterns
from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.literals import bisect_right
from postsift.operators.joins import lookup_join, checkpoint_and_measure, point_lookup
from postsift.operators.ranking import top_k
from postsift.session import checkpoint

# The dictionary is split at up to this many range bounds, plus as many of its own quantiles.
MAX_SPLIT_POINTS = 1024
_SPLIT_POINT_LENGTH = 64


def build_ngram_index(terms: DataFrame) -> DataFrame:
    """Build an n-gram index of the dictionary, with columns ``gram, field, term``."""
    return terms.select(
        F.explode(patterns.grams(F.col("term"))).alias("gram"), "field", "term"
    )


def find_ngram_candidates(
    ngram_index: DataFrame, clauses: DataFrame, alternatives: Column
) -> DataFrame:
    """Find the terms that contain the rarest n-gram of any of a pattern's ``alternatives``.

    ``clauses`` has one row per ``clause_id`` and field. Each alternative is a list of literals, and
    one without literals matches every term. A term is returned once per selected n-gram it contains.
    """
    join_keys = ["field", "gram"]
    exploded = clauses.select(
        "*", F.posexplode(alternatives).alias("choice", "literals")
    )
    ngram = F.explode(patterns.required_ngrams(F.col("literals")))
    required_ngrams = checkpoint_and_measure(
        exploded.withColumn("gram", ngram).drop("literals")
    )
    postings = checkpoint(
        point_lookup(ngram_index, required_ngrams, "gram", "left_semi")
    )
    term_counts = postings.groupBy(*join_keys).agg(F.count("*").alias("holders"))
    # An n-gram that occurs in no term sorts first, so its alternative yields no candidates.
    order = [F.asc_nulls_first("holders"), "gram"]
    pattern_keys = ["clause_id", "field"]
    with_counts = required_ngrams.frame.join(
        term_counts, join_keys, "left"
    ).repartition(*pattern_keys)
    rarest = top_k(with_counts, [*pattern_keys, "choice"], order, 1).dropDuplicates(
        [*pattern_keys, "gram"]
    )
    return lookup_join(postings, rarest, join_keys, count="holders").select(
        *clauses.columns, "term"
    )


def find_range_candidates(
    terms: DataFrame, clauses: DataFrame, low: Column, high: Column
) -> DataFrame:
    """Find a superset of the terms from ``low`` to ``high`` inclusive; a null bound is unbounded.

    The dictionary is split into buckets, and each range is joined to the buckets it overlaps. Up to
    ``MAX_SPLIT_POINTS`` distinct bounds serve as the split points themselves, which avoids false
    positives. With more, each bound adds about ``1 / MAX_SPLIT_POINTS`` of the dictionary.
    """
    exclusive_high = F.concat(high, F.lit("\0"))
    split_points = _sample_split_points(
        clauses.select(F.explode(F.array(low, exclusive_high))).dropna().distinct()
    )
    if len(split_points) == MAX_SPLIT_POINTS:
        split_points += _sample_split_points(terms.select("term"))
    split_points = sorted(set(split_points))
    last_bucket = F.when(high.isNull(), len(split_points)).otherwise(
        bisect_right(split_points, high)
    )
    bucket_ranges = clauses.select(
        "*",
        with_pushdown_barrier(first=bisect_right(split_points, low), last=last_bucket),
    )
    clause_buckets = bucket_ranges.filter("first <= last").withColumn(
        "cell", F.explode(F.sequence("first", "last"))
    )
    term_buckets = terms.select(
        "field",
        "term",
        with_pushdown_barrier(cell=bisect_right(split_points, F.col("term"))),
    )
    return lookup_join(term_buckets, clause_buckets, ["field", "cell"]).select(
        *clauses.columns, "term"
    )


def _sample_split_points(df: DataFrame) -> list[str]:
    """Uniformly sample up to ``MAX_SPLIT_POINTS`` string prefixes from a single-column DataFrame."""
    sample = df.toDF("text").orderBy(F.xxhash64("text")).limit(MAX_SPLIT_POINTS)
    return [
        prefix
        for prefix, in sample.select(
            F.substring("text", 1, _SPLIT_POINT_LENGTH)
        ).collect()
    ]

"""Relevance scoring for a single term in a single document field.

Scores are Column expressions over a matched posting, with term frequency ``tf``, field length
``len`` in tokens, document frequency ``df``, the number ``n`` of documents that have the field, and
average field length ``avg_len``.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# A one-byte length is quantized to this offset plus the most significant bits of the remainder.
_LENGTH_OFFSET = 24
_LENGTH_BITS = 4


class Similarity(NamedTuple):
    """A per-posting ``score`` and its optional per-term upper bound, ``ceiling``.

    The upper bound is a Column over the term's statistics, including ``max_tf`` (maximum ``tf``)
    and ``max_share`` (maximum ``tf / len``). It may only be set for non-negative scores, and
    searches cannot be pruned without it.
    """

    score: Column
    ceiling: Column | None = None


def idf(df: Column, n: Column) -> Column:
    """Return the inverse document frequency (at least 1) of a term in ``df`` of ``n`` documents."""
    return 1 + F.ln((n + 1) / (df + 1))


def one_byte_length(length: Column) -> Column:
    """Quantize a field length to one-byte precision: exact up to 40, then increasingly coarse."""
    remainder = (length - _LENGTH_OFFSET).cast("bigint")
    step = F.pow(2, F.length(F.bin(remainder)) - _LENGTH_BITS).cast("bigint")
    return F.when(remainder < 2**_LENGTH_BITS, length).otherwise(
        length - remainder % step
    )


def tfidf(quantize: bool = False) -> Similarity:
    """Build a classic TF-IDF similarity, optionally with field lengths quantized to one byte."""
    length = one_byte_length(F.col("len")) if quantize else F.col("len")
    min_length_ratio = 1 - 2 / 2**_LENGTH_BITS if quantize else 1
    term_idf = idf(F.col("df"), F.col("n"))
    upper_bound = F.sqrt(F.col("max_share") / min_length_ratio) * term_idf
    return Similarity(F.sqrt(F.col("tf") / length) * term_idf, upper_bound)


def bm25(k1: float = 1.4, b: float = 0.4) -> Similarity:
    """Build a BM25 similarity (Robertson and Zaragoza, 2009) with a strictly positive IDF."""
    term_idf = F.ln(1 + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5))

    def score(tf: Column, length: Column) -> Column:
        return term_idf * tf / (tf + k1 * (1 - b + b * length / F.col("avg_len")))

    # For k1 and b in their standard ranges, the score is monotonic in both tf and tf / len.
    upper_bound = score(F.col("max_tf"), F.col("max_tf") / F.col("max_share"))
    is_monotonic = k1 >= 0 and 0 <= b <= 1
    return Similarity(
        score(F.col("tf"), F.col("len")), upper_bound if is_monotonic else None
    )

"""Fuzzy matching of words against dictionary terms by edit distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.edits import MAX_EDITS, blocking_keys, edit_distance
from postsift.operators.joins import lookup_join, checkpoint_and_measure


def find_fuzzy_matches(
    dictionary: DataFrame, words: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join ``words(word, max_edits, ...)`` to each ``term`` within ``max_edits``, adding ``edits``.

    The result is exact. Only pairs that share a blocking key are compared, and pairs that share
    several keys are deduplicated by keeping the match on the smallest key.
    """
    keyed_terms = dictionary.select(
        "*", with_pushdown_barrier(_term_keys=blocking_keys(F.col("term")))
    )
    keyed_words = words.select(
        "*", with_pushdown_barrier(_word_keys=blocking_keys(F.col("word")))
    )
    pairs = lookup_join(
        keyed_terms.withColumn("_key", F.explode("_term_keys")),
        keyed_words.withColumn("_key", F.explode("_word_keys")),
        [*on, "_key"],
    )
    return (
        pairs.filter(F.abs(F.length("term") - F.length("word")) <= F.col("max_edits"))
        .filter(
            F.col("_key") == F.array_min(F.array_intersect("_term_keys", "_word_keys"))
        )
        .drop("_key", "_term_keys", "_word_keys")
        .select(
            "*",
            with_pushdown_barrier(edits=edit_distance(F.col("word"), F.col("term"))),
        )
        .filter(F.col("edits") <= F.col("max_edits"))
    )


def suggest_spellings(dictionary: DataFrame, words: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``df`` and the closest term with a higher ``df``."""
    distinct_words = checkpoint_and_measure(words.select("word").distinct())
    terms = dictionary.select("term", "df")
    known_words = lookup_join(
        terms.toDF("word", "own_df"), distinct_words, "word", "left_semi"
    )
    word_freqs = checkpoint_and_measure(
        lookup_join(distinct_words.frame, known_words, "word", "left").fillna(
            {"own_df": 0}
        )
    ).frame
    candidates = find_fuzzy_matches(
        terms, word_freqs.withColumn("max_edits", F.lit(MAX_EDITS))
    )
    best_matches = (
        candidates.filter(F.col("df") > F.col("own_df"))
        .groupBy("word")
        .agg(F.min(F.struct("edits", -F.col("df"), "term", "df")).alias("best"))
    )
    return word_freqs.join(best_matches, "word", "left").select(
        "word",
        F.col("own_df").alias("df"),
        F.col("best.term").alias("suggestion"),
        "best.edits",
        F.col("best.df").alias("suggestion_df"),
    )

"""Boolean matching of posts against queries, without scoring.

Both operators take posts with a ``tokens`` array and return one row per matching post and query,
with the ``query_id``. Query words are joined directly to the posts, so no shuffle or deduplication
is needed as long as the queries are small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.text import standard_tokens
from postsift.operators.joins import lookup_join


def text_and_hashtag_tokens() -> Column:
    """Tokenize a post's ``text`` and ``hashtags`` into a single array."""
    return standard_tokens(F.concat_ws(" ", "text", "hashtags"))


def match_any_word(posts: DataFrame, queries: DataFrame) -> DataFrame:
    """Match posts containing any query word. Only the first matching word emits a row."""
    query_tokens = _words(queries).select(
        "*", F.posexplode("_words").alias("_place", "_token")
    )
    matches = lookup_join(_explode_tokens(posts), query_tokens, "_token")
    preceding_words = F.slice("_words", 1, F.col("_place"))
    is_first_match = (F.col("_place") == 0) | ~F.arrays_overlap(
        preceding_words, "_tokens"
    )
    return matches.filter(is_first_match).select(
        "query_id", *_passthrough_columns(posts)
    )


def match_all_words(posts: DataFrame, queries: DataFrame) -> DataFrame:
    """Match posts containing every query word.

    Joins on the query's longest word, likely its most selective, and then checks the other words.
    """
    words_with_length = F.transform(
        "_words", lambda word: F.struct(F.length(word), word.alias("word"))
    )
    keyed_queries = _words(queries).withColumn(
        "_token", F.array_max(words_with_length)["word"]
    )
    candidates = lookup_join(_explode_tokens(posts), keyed_queries, "_token")
    has_all_words = F.size(F.array_except("_words", "_tokens")) == 0
    return candidates.filter(has_all_words).select(
        "query_id", *_passthrough_columns(posts)
    )


def _words(queries: DataFrame) -> DataFrame:
    words = F.array_distinct(standard_tokens("query_text"))
    return queries.select("query_id", words.alias("_words"))


def _explode_tokens(posts: DataFrame) -> DataFrame:
    with_distinct_tokens = posts.select(
        *_passthrough_columns(posts),
        with_pushdown_barrier(_tokens=F.array_distinct("tokens"))
    )
    return with_distinct_tokens.withColumn("_token", F.explode("_tokens"))


def _passthrough_columns(posts: DataFrame) -> list[str]:
    return [name for name in posts.columns if name != "tokens"]

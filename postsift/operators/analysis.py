"""Tokenize posts and build postings, without shuffling the posts."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.literals import (
    MAX_FILTER_KEYS,
    build_in_predicate,
    string_array_literal,
)
from postsift.functions.text import format_hashtags, standard_tokens

# Maps each searchable field to the expression that tokenizes it.
Fields = Mapping[str, Column]

# Tokens are never empty, so the empty term is a sentinel for a whole field. Every document has one
# such posting per field, with tf equal to the field length. This makes field totals ordinary term
# counts, and a match-all query an ordinary term lookup.
WHOLE_FIELD_TERM = ""

# No analyzer emits this character in a token, so it can join two adjacent words into a bigram term.
PAIR_SEPARATOR = "\x1f"

# A token's neighbours are packed into one integer: previous word index * base + next word index.
NEIGHBOUR_BASE = 256

_FIELD_COLUMNS = ("field", "doc", "id", "size(tokens) AS len")


def post_fields(
    analyzer: Callable[[Column], Column] = standard_tokens,
) -> dict[str, Column]:
    """Return the two searchable fields of a post. ``analyzer`` maps text to a token array."""
    return {
        "text": analyzer(F.col("text")),
        "hashtags": analyzer(F.array_join("hashtags", " ")),
    }


def stored_field_text(posts: DataFrame) -> DataFrame:
    """Return ``id, field, field_text``: both fields of each post, formatted for search results."""
    field_texts = F.create_map(
        F.lit("text"), "text", F.lit("hashtags"), format_hashtags("hashtags")
    )
    return posts.select("id", F.explode(field_texts).alias("field", "field_text"))


def tokenize_fields(
    posts: DataFrame, *keep_cols: Column | str, fields: Fields | None = None
) -> DataFrame:
    """Return ``keep_cols, field, tokens`` for each post and field; a null field has no tokens."""
    empty_tokens = F.array().cast("array<string>")
    field_structs = (
        F.struct(
            F.lit(name).alias("field"), F.coalesce(tokens, empty_tokens).alias("tokens")
        )
        for name, tokens in (fields or post_fields()).items()
    )
    return posts.select(*keep_cols, F.inline(F.array(*field_structs)))


def build_postings(
    documents: DataFrame,
    fields: Fields | None = None,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Return ``field, term, doc, id, tf, len, positions`` for documents with a unique ``doc``.

    Each field's tokens are sorted within their row and split into runs of equal terms, so no
    ``groupBy`` is needed. ``only`` restricts the terms; lengths and positions count all tokens.
    """
    tokens = tokenize_fields(documents, "doc", "id", fields=fields).selectExpr(
        *_FIELD_COLUMNS,
        f"concat(array('{WHOLE_FIELD_TERM}'), tokens) AS term",
        "sequence(-1, size(tokens) - 1) AS pos",
    )
    if only is None:
        return _invert_tokens(tokens)
    return _invert_tokens(
        tokens,
        build_in_predicate("token.term", [WHOLE_FIELD_TERM, *only], MAX_FILTER_KEYS),
    )


def build_phrase_postings(
    documents: DataFrame, common_words: Sequence[str], fields: Fields | None = None
) -> DataFrame:
    """Like ``build_postings``, but lets phrase queries skip the postings of common words.

    Two consecutive common words get a bigram posting at the first word's position, which is far
    rarer than either word (Williams et al., 2004). For any other word, ``neighbours`` records the
    common words adjacent to each of its positions, or is null if there are none.
    """
    word_indices = F.transform(
        "tokens", lambda word: common_word_index(common_words, word)
    )
    prev_index, next_index = (
        f"ifnull(get(numbers, at {offset}), 0)" for offset in ("- 1", "+ 1")
    )
    bigram = f"concat(tokens[at], '{PAIR_SEPARATOR}', get(tokens, at + 1))"
    bigrams = f"transform(numbers, (own, at) -> IF(own > 0 AND {next_index} > 0, {bigram}, NULL))"
    neighbour_code = f"IF(own > 0, 0, {prev_index} * {NEIGHBOUR_BASE} + {next_index})"
    tokens = (
        tokenize_fields(documents, "doc", "id", fields=fields)
        .select("*", with_pushdown_barrier(numbers=word_indices))
        .selectExpr(
            *_FIELD_COLUMNS,
            f"concat(array('{WHOLE_FIELD_TERM}'), tokens, {bigrams}) AS term",
            "concat(sequence(-1, size(tokens) - 1), sequence(0, size(tokens))) AS pos",
            f"concat(array(0), transform(numbers, (own, at) -> {neighbour_code})) AS neighbours",
        )
    )
    postings = _invert_tokens(tokens, "token.term IS NOT NULL", ["neighbours"])
    neighbours_or_null = F.when(F.array_max("neighbours") > 0, F.col("neighbours"))
    return postings.withColumn("neighbours", neighbours_or_null)


def common_word_index(common_words: Sequence[str], word: Column) -> Column:
    """Return the 1-based index of ``word`` in ``common_words``, or 0 if it is absent.

    There must be fewer than ``NEIGHBOUR_BASE`` common words.
    """
    return F.array_position(string_array_literal(common_words), word).cast("int")


def compute_term_stats(postings: DataFrame) -> DataFrame:
    """Return ``field, term, df, cf``: each term's document and collection frequency.

    ``max_tf`` and ``max_share``, the largest ``tf`` and ``tf / len``, bound the term's score.
    """
    return postings.groupBy("field", "term").agg(
        F.count_if(F.col("tf") > 0).alias("df"),
        F.sum("tf").alias("cf"),
        F.max("tf").alias("max_tf"),
        F.max(F.try_divide("tf", "len")).alias("max_share"),
    )


def compute_document_frequencies(
    documents: DataFrame, fields: Fields | None = None
) -> DataFrame:
    """Return ``field, term, df`` directly from the tokens, far cheaper than building postings."""
    tokens = tokenize_fields(documents, fields=fields)
    doc_terms = tokens.selectExpr("field", "explode(array_distinct(tokens)) AS term")
    return doc_terms.groupBy("field", "term").agg(F.count("*").alias("df"))


def _invert_tokens(
    tokens: DataFrame, predicate: str | None = None, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build postings from the ``term`` and ``pos`` arrays.

    ``predicate`` is an optional SQL filter on each ``token``. ``extra_cols`` names additional
    arrays with one entry per token, which are sliced the same way as the positions.
    """
    array_cols = ", ".join(["term", "pos", *extra_cols])
    zipped = f"arrays_zip({array_cols})"
    if predicate:
        zipped = f"filter({zipped}, token -> {predicate})"
    return (
        tokens.selectExpr(f"* EXCEPT ({array_cols})", f"sort_array({zipped}) AS sorted")
        .selectExpr(
            "* EXCEPT (sorted)",
            "sorted.term AS terms",
            "sorted.pos AS places",
            *(f"sorted.{name} AS {name}" for name in extra_cols),
            """filter(sequence(0, size(sorted)),
                      i -> NOT get(sorted, i).term <=> get(sorted, i - 1).term) AS cuts""",
        )
        .selectExpr("*", "posexplode(slice(cuts, 2, size(cuts))) AS (run, stop)")
        .selectExpr(
            "field",
            "terms[stop - 1] AS term",
            "doc",
            "id",
            "IF(run = 0, len, stop - cuts[run]) AS tf",
            "len",
            "IF(run = 0, NULL, slice(places, cuts[run] + 1, stop - cuts[run])) AS positions",
            *(
                f"slice({name}, cuts[run] + 1, stop - cuts[run]) AS {name}"
                for name in extra_cols
            ),
        )
    )

"""Match and score individual search clauses.

A clause is a row of ``clause_id, parent_id, kind, field, operand, boost``. A ``near`` clause adds
``slop``, a ``fuzzy`` clause ``max_edits``, and a ``range`` its upper bound and inclusivity flags.

Every clause is first rewritten into probes, the dictionary terms it expands to. Patterns are thus
evaluated once per distinct term, not once per occurrence, and all clauses share one scan of the
postings.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions import patterns
from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.edits import MAX_EDITS
from postsift.functions.proximity import phrase_frequency, sloppy_frequency
from postsift.functions.scoring import idf, tfidf
from postsift.functions.text import standard_tokens
from postsift.operators import dictionary, pruning
from postsift.operators.analysis import (
    NEIGHBOUR_BASE,
    PAIR_SEPARATOR,
    WHOLE_FIELD_TERM,
    common_word_index,
)
from postsift.operators.index import Index, Pruner, by_document
from postsift.operators.joins import Measured, checkpoint_and_measure
from postsift.operators.keyword_search import FIELD_WEIGHTS, Weights, get_field_weight
from postsift.operators.ranking import top_k
from postsift.operators.spelling import find_fuzzy_matches
from postsift.session import run_concurrently

SCORED_KINDS = {"term", "fuzzy"}
POSITIONAL_KINDS = {"phrase", "near"}
RANGE_KINDS = {"prefix", "range"}
PATTERN_KINDS = {"wildcard", "regex"}
LEAF_KINDS = SCORED_KINDS | POSITIONAL_KINDS | RANGE_KINDS | PATTERN_KINDS | {"all"}

# A fuzzy clause expands to at most this many of its closest terms in each field.
MAX_FUZZY_EXPANSIONS = 50

_MAX_CODE_POINT = "\U0010ffff"

_LEAF_COLUMNS = ["clause_id", "nested", "kind", "pinned", "field", "boost"]
_MATCH_COLUMNS = ["doc", "id", "clause_id", "nested", "pinned", "field"]


def match_clauses(
    index: Index, clauses: DataFrame, weights: Weights = FIELD_WEIGHTS
) -> DataFrame:
    """Return ``clause_id, id, score`` for all posts that each clause matches on its own.

    A search runs once per default field, so a clause with an explicit field is weighted by the sum
    of all field weights.
    """
    weight = F.when(F.col("pinned"), sum(weights.values())).otherwise(
        get_field_weight("field", weights)
    )
    grouped = score_leaves(index, clauses, weights, _prune_per_clause).groupBy(
        "clause_id", "doc", "id"
    )
    return deduplicate_post_scores(
        grouped.agg(F.sum(weight * F.col("score")).alias("score")), "clause_id"
    )


def deduplicate_post_scores(scores: DataFrame, group_col: str) -> DataFrame:
    """Reduce per-document scores to one row per post id; duplicates of a post score the same."""
    value_cols = [
        name for name in scores.columns if name not in (group_col, "doc", "id")
    ]
    return scores.groupBy(group_col, "id").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def score_leaves(
    index: Index,
    clauses: DataFrame,
    weights: Weights = FIELD_WEIGHTS,
    prune: Pruner | None = None,
) -> DataFrame:
    """Return ``clause_id, nested, pinned, field, doc, id, score`` for each field matching a clause.

    The score includes the clause's boost but not the field weight. ``pinned`` clauses have an
    explicit field, and ``nested`` clauses belong to a group.
    """
    expanded = _expand_clause_fields(_filter_by_kind(clauses, LEAF_KINDS), weights)
    leaves = checkpoint_and_measure(expanded, kinds="concat_ws(' ', collect_set(kind))")
    # Only the kinds in use get a branch in the query plan.
    kinds = set(leaves.totals["kinds"].split()) or {"term"}
    matches, partitions = index.matches(
        _build_probes(index, leaves.frame, kinds), prune
    )
    # Most clauses are a single term, whose postings need no aggregation.
    is_single_term = F.expr("kind = 'term' AND words <=> 1")
    score_dfs = []
    if "term" in kinds:
        score_dfs.append(_word_scores(matches.filter(is_single_term)))
    if kinds - POSITIONAL_KINDS:
        score_dfs.append(
            _term_scores(
                _filter_by_kind(
                    matches.filter(~is_single_term), kinds - POSITIONAL_KINDS
                )
            )
        )
    if kinds & POSITIONAL_KINDS:
        word_matches = _filter_by_kind(matches, POSITIONAL_KINDS)
        if index.common_words:
            word_matches = _resolve_word_positions(word_matches)
        phrase_scores = _phrase_scores(word_matches, "near" in kinds)
        # Spark loses the partitioning after a Python UDF, and would shuffle all other matches.
        score_dfs.append(
            by_document(phrase_scores, partitions) if "near" in kinds else phrase_scores
        )
    return reduce(DataFrame.unionByName, score_dfs)


def _prune_per_clause(postings: DataFrame, probes: Measured) -> DataFrame:
    """Prune the postings, treating each clause as a separate search."""
    search_exprs = ["clause_id", "clause_id AS search_id", "0 AS cover"]
    searches = probes.narrowed(lambda df: df.selectExpr(*search_exprs).distinct())
    return pruning.of_possible_matches(postings, probes, searches)


def _filter_by_kind(df: DataFrame, kinds: set[str]) -> DataFrame:
    return df.filter(F.col("kind").isin(sorted(kinds)))


def _expand_clause_fields(clauses: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per clause and field: its explicit field, if that exists, or all fields."""
    all_fields = F.lit(list(weights))
    pinned = F.expr("field IS NOT NULL AND kind != 'all'")
    fields = F.when(
        F.col("pinned"), F.array_intersect(all_fields, F.array("field"))
    ).otherwise(all_fields)
    flagged = clauses.withColumns(
        {
            "pinned": pinned,
            "nested": F.isnotnull("parent_id"),
            "boost": F.expr("ifnull(boost, 1)"),
        }
    )
    return flagged.withColumn("field", F.explode(fields))


def _build_probes(index: Index, leaves: DataFrame, kinds: set[str]) -> DataFrame:
    """Build the probes of all leaves. Range, pattern and fuzzy lookups run concurrently."""

    def lowercase_leaves(selected_kinds: set[str]) -> DataFrame:
        lowercase_cols = {name: F.lower(name) for name in ("operand", "upper_bound")}
        return _filter_by_kind(leaves, selected_kinds).withColumns(lowercase_cols)

    token_leaves = _filter_by_kind(leaves, {"term", "all"} | POSITIONAL_KINDS)
    tasks = [partial(_token_probes, token_leaves, index.common_words)]
    if kinds & RANGE_KINDS:
        tasks.append(
            partial(_range_probes, index.vocabulary(), lowercase_leaves(RANGE_KINDS))
        )
    if kinds & PATTERN_KINDS:
        tasks.append(
            partial(
                _pattern_probes, index.grams(), lowercase_leaves(PATTERN_KINDS), kinds
            )
        )
    if "fuzzy" in kinds:
        tasks.append(
            partial(_fuzzy_probes, index.vocabulary(), lowercase_leaves({"fuzzy"}))
        )
    probe_dfs = run_concurrently(leaves.sparkSession, *tasks)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), probe_dfs
    )


def _token_probes(leaves: DataFrame, common_words: Sequence[str]) -> DataFrame:
    """Return one probe per operand token; ``word`` is its index and ``words`` the token count."""
    match_all = F.array(F.lit(WHOLE_FIELD_TERM))
    tokens = F.when(F.col("kind") == "all", match_all).otherwise(
        standard_tokens("operand")
    )
    slop = F.when(F.col("kind") == "near", F.greatest("slop", F.lit(0))).otherwise(0)
    probes = leaves.select("*", with_pushdown_barrier(tokens=tokens)).select(
        *_LEAF_COLUMNS,
        "tokens",
        F.posexplode("tokens").alias("word", "term"),
        F.size("tokens").alias("words"),
        slop.alias("slop"),
        F.col("kind").isin(sorted(POSITIONAL_KINDS)).alias("positional"),
        F.lit(1.0).alias("weight"),
        F.lit(None).cast("bigint").alias("shared_df"),
    )
    return (_add_bigrams(probes, common_words) if common_words else probes).drop(
        "tokens"
    )


def _add_bigrams(probes: DataFrame, common_words: Sequence[str]) -> DataFrame:
    """Pair each common word of an exact phrase with an adjacent word, preferably a rare one.

    ``pair`` is the term to look up. For a rare adjacent word this is the word itself, whose
    postings record the common word as their ``neighbour``.
    """

    def is_common(word: Column) -> Column:
        return common_word_index(common_words, word) > 0

    prev_term, term, next_term = (
        F.get("tokens", F.col("word") + offset) for offset in (-1, 0, 1)
    )
    is_paired = F.expr("positional AND slop = 0 AND words > 1") & is_common(term)
    use_prev = next_term.isNull() | (prev_term.isNotNull() & is_common(next_term))
    bigram = F.when(use_prev, F.array(prev_term, term)).otherwise(
        F.array(term, next_term)
    )
    adjacent = F.when(use_prev, prev_term).otherwise(next_term)
    pair = F.when(is_common(adjacent), F.array_join(bigram, PAIR_SEPARATOR)).otherwise(
        adjacent
    )
    return probes.withColumns(
        {
            "pair": F.when(is_paired, pair),
            "ends_pair": is_paired & use_prev,
            "neighbour": F.when(
                is_paired & ~is_common(adjacent), common_word_index(common_words, term)
            ),
        }
    )


def _resolve_word_positions(word_matches: DataFrame) -> DataFrame:
    """Convert the positions of phrase words matched through a pair to the words' own positions."""
    next_and_prev = f"get(neighbours, n) % {NEIGHBOUR_BASE}, get(neighbours, n) DIV {NEIGHBOUR_BASE}"
    adjacent_positions = (
        f"filter(positions, (at, n) -> IF(ends_pair, {next_and_prev}) = neighbour)"
    )
    word_positions = f"""CASE WHEN neighbour > 0 THEN transform({adjacent_positions}, at -> at + IF(ends_pair, 1, -1))
                   WHEN ends_pair THEN transform(positions, at -> at + 1)
                   ELSE positions END"""
    # Spark can push this filter below the shuffle, unlike a filter on the computed positions.
    with_positions = word_matches.filter(F.isnotnull("positions"))
    return with_positions.withColumn("positions", F.expr(word_positions)).filter(
        "size(positions) > 0"
    )


def _range_probes(vocabulary: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the terms in each range. A prefix clause is treated as a range."""
    term = F.col("term")
    operand = F.col("operand")
    upper = F.col("upper_bound")
    is_prefix = F.col("kind") == "prefix"
    high = F.when(is_prefix, F.concat(operand, F.lit(_MAX_CODE_POINT))).otherwise(upper)
    valid_leaves = leaves.filter(~is_prefix | operand.isNotNull())
    in_range = _satisfies_bound(term, operand, "include_lower") & _satisfies_bound(
        upper, term, "include_upper"
    )
    is_match = F.when(is_prefix, term.startswith(operand)).otherwise(in_range)
    candidates = dictionary.find_range_candidates(
        vocabulary, valid_leaves, operand, high
    )
    return candidates.filter(is_match).select(*_LEAF_COLUMNS, "term")


def _pattern_probes(grams: DataFrame, leaves: DataFrame, kinds: set[str]) -> DataFrame:
    """Return the terms matching each pattern, prefiltered by each alternative's rarest n-gram."""
    term = F.col("term")
    operand = F.col("operand")
    is_regex = F.col("kind") == "regex"
    wildcard_literals = F.array(patterns.wildcard_literals(operand))
    alternatives = F.when(
        is_regex, patterns.regex_literal_alternatives(operand)
    ).otherwise(wildcard_literals)
    pattern_leaves = leaves.withColumn(
        "wildcard", F.when(~is_regex, patterns.wildcard_to_regex(operand))
    )
    candidates = dictionary.find_ngram_candidates(grams, pattern_leaves, alternatives)
    probes = candidates.filter(F.regexp_like(term, "wildcard")).select(
        *_LEAF_COLUMNS, "term"
    )
    if "regex" in kinds:
        regex_matches = candidates.filter(is_regex).filter(
            patterns.fits_regex(term, operand)
        )
        probes = probes.union(regex_matches.select(*_LEAF_COLUMNS, "term").distinct())
    return probes


def _satisfies_bound(high: Column, low: Column, inclusive_col: str) -> Column:
    """Check one bound of a range. A null bound is unbounded; bounds are inclusive by default."""
    on_inclusive_bound = (high == low) & F.coalesce(inclusive_col, F.lit(True))
    return high.isNull() | low.isNull() | (high > low) | on_inclusive_bound


def _fuzzy_probes(vocabulary: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the closest terms. They share a ``df``, so a rare typo cannot outrank the word."""
    max_edits = F.greatest(F.least("max_edits", F.lit(MAX_EDITS)), F.lit(0))
    words = leaves.filter(F.col("operand") != "").select(
        *_LEAF_COLUMNS, F.col("operand").alias("word"), max_edits.alias("max_edits")
    )
    weight = 1 - F.col("edits") / F.least(F.length("word"), F.length("term"))
    variants = find_fuzzy_matches(vocabulary, words, on=["field"]).withColumn(
        "weight", weight
    )
    group_cols = ["clause_id", "field"]
    order_by = [F.desc("weight"), "term"]
    expansions = top_k(
        variants.filter(F.col("weight") > 0), group_cols, order_by, MAX_FUZZY_EXPANSIONS
    )
    shared_doc_freq = F.max("df").over(Window.partitionBy(*group_cols))
    return expansions.select(
        *_LEAF_COLUMNS, "term", "weight", shared_doc_freq.alias("shared_df")
    )


def _word_scores(matches: DataFrame) -> DataFrame:
    return matches.select(
        *_MATCH_COLUMNS, (F.col("boost") * tfidf().score).alias("score")
    )


def _term_scores(matches: DataFrame) -> DataFrame:
    """Sum the scores of a clause's terms; a pattern scores a constant however many terms match."""
    term_score = F.when(
        F.col("kind").isin(sorted(SCORED_KINDS)), F.col("weight") * tfidf().score
    )
    score = F.coalesce(F.sum(term_score), F.lit(1.0)) * F.max("boost")
    with_doc_freq = matches.withColumn("df", F.coalesce("shared_df", "df"))
    return with_doc_freq.groupBy(*_MATCH_COLUMNS).agg(score.alias("score"))


def _phrase_scores(matches: DataFrame, has_slop: bool) -> DataFrame:
    """Score phrases from one position list per word, in the fields that contain every word."""
    ordered_window = Window.partitionBy(*_MATCH_COLUMNS).orderBy("word")
    phrase_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = matches.filter(F.isnotnull("positions")).withColumn(
        "found", F.count("*").over(phrase_window)
    )
    candidates = with_counts.filter("found = words").withColumns(
        {
            "positions": F.collect_list("positions").over(phrase_window),
            "idf": F.sum(idf(F.col("df"), F.col("n"))).over(phrase_window),
        }
    )
    positions = F.col("positions")
    slop = F.col("slop")
    tf = F.when(slop == 0, phrase_frequency(positions))
    if has_slop:
        tf = tf.otherwise(sloppy_frequency(F.when(slop > 0, positions), slop))
    return (
        candidates.filter("word = 0")
        .select(*_MATCH_COLUMNS, "boost", "len", "idf", with_pushdown_barrier(tf=tf))
        .filter(F.col("tf") > 0)
        .selectExpr(*_MATCH_COLUMNS, "boost * sqrt(tf / len) * idf AS score")
    )

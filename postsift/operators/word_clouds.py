"""Compute the weighted words and bigrams of word clouds.

Every public function takes ``by``, the grouping columns that identify a cloud, such as author, day
or query. Leave it empty for one cloud over the whole collection. No step collects all of a cloud's
rows in one task: shuffles are keyed by cloud and word, so an author with a third of all posts does
not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.text import cloud_words
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.ranking import top_k
from postsift.session import checkpoint

MAX_WORDS = 200
COLLOCATION_THRESHOLD = 30.0
HITS_PER_BAND = 2**14


def count_spellings(
    texts: DataFrame, stop_words: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, word, n``: case-sensitive word and bigram counts, excluding stop words.

    A bigram is two adjacent words joined by a space. Counts are additive across texts, so they can
    be maintained incrementally.
    """
    tokenized = texts.select(*by, with_pushdown_barrier(words=cloud_words("text")))
    return _count_words_and_bigrams(tokenized, F.lit(None), stop_words, by)


def count_hit_spellings(
    hits: DataFrame,
    stop_words: DataFrame,
    by: Sequence[str],
    hits_per_band: int = HITS_PER_BAND,
) -> DataFrame:
    """Like ``count_spellings``, but treat each hit list as one text, concatenated by ``rank``.

    Hits are partitioned into rank bands so that no task receives all of a long list. Each band's
    first word is copied to the previous band to preserve the bigram that spans the boundary.
    """
    tokenized = (
        hits.select(*by, "rank", with_pushdown_barrier(words=cloud_words("text")))
        .filter(F.size("words") > 0)
        .selectExpr("*", "words[0] AS opening", f"rank DIV {hits_per_band} AS band")
    )
    boundary_rows = (
        tokenized.groupBy(*by, "band")
        .agg(F.min("rank").alias("rank"), F.min_by("opening", "rank").alias("opening"))
        .withColumn("band", F.lag("band").over(Window.partitionBy(*by).orderBy("rank")))
        .filter(F.isnotnull("band"))
    )
    next_first_word = F.lead("opening").over(
        Window.partitionBy(*by, "band").orderBy("rank")
    )
    linked_hits = tokenized.unionByName(
        boundary_rows, allowMissingColumns=True
    ).withColumn("next_hit", next_first_word)
    return _count_words_and_bigrams(linked_hits, F.col("next_hit"), stop_words, by)


def _count_words_and_bigrams(
    tokenized: DataFrame,
    next_first_word: Column,
    stop_words: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    stop_forms = checkpoint_and_measure(
        stop_words.selectExpr("lower(word) AS form", "true AS stop").distinct()
    )
    adjacent_words = tokenized.select(
        "*", F.posexplode("words").alias("pos", "word")
    ).select(
        *by,
        "word",
        F.coalesce(F.get("words", F.col("pos") + 1), next_first_word).alias("next"),
    )
    filtered = lookup_join(
        adjacent_words.withColumn("form", F.lower("word")),
        stop_forms,
        "form",
        "left_anti",
    )
    flagged = lookup_join(
        filtered.withColumn("form", F.lower("next")), stop_forms, "form", "left"
    )
    bigram = F.when(F.isnull("stop"), F.concat("word", F.lit(" "), "next"))
    ngrams = flagged.select(*by, F.explode(F.array("word", bigram)).alias("word"))
    return (
        ngrams.filter(F.isnotnull("word"))
        .groupBy(*by, "word")
        .agg(F.count("*").alias("n"))
    )


def merge_spelling_variants(spellings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge case and plural variants of each word, returning ``by, stem, term, word, freq``.

    A plural is normalized to its singular only if the singular also occurs. ``stem`` is always the
    singular, ``term`` is the form to display, and ``word`` is its most frequent spelling.
    """
    forms = spellings.withColumn("form", F.lower("word")).withColumn(
        "stem", _stem(F.col("form"))
    )
    group_keys = ["stem", *by]
    word = F.col("word")
    is_singular = F.col("form") == F.col("stem")
    variants = forms.select(
        *group_keys,
        F.when(is_singular, word).otherwise(_drop_last_char(word)).alias("base"),
        F.when(~is_singular, word.endswith("S")).alias("capital_s"),
        "n",
    )
    base_counts = (
        variants.repartition(*group_keys)
        .groupBy(*group_keys, "base")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(IF(capital_s, n, 0)) AS capitals"),
            F.expr("bool_or(capital_s IS NULL) AS has_singular"),
        )
    )
    plural_sql = """struct(-greatest(capitals, n - capitals) AS rarity,
        concat(base, IF(2 * capitals >= n, 'S', 's')) AS word)"""
    # Spark uses a sort-based aggregate here. A leading hash key avoids most string comparisons.
    entries = base_counts.groupBy(F.xxhash64(*group_keys), *group_keys).agg(
        F.expr("bool_or(has_singular) AS folds"),
        F.expr("min(struct(-n, base)).base AS singular"),
        F.expr(f"min(IF(has_singular, NULL, {plural_sql})).word AS plural"),
        F.sum("n").alias("freq"),
    )
    display_exprs = (
        "IF(folds, stem, concat(stem, 's')) AS term",
        "IF(folds, singular, plural) AS word",
    )
    return entries.selectExpr(*group_keys, *display_exprs, "freq")


def word_frequencies(spellings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``by, term, word, freq`` for single words."""
    words = spellings.filter(~F.col("word").contains(" "))
    return merge_spelling_variants(words, by).select(*by, "term", "word", "freq")


def find_collocations(
    spellings: DataFrame,
    by: Sequence[str] = (),
    threshold: float = COLLOCATION_THRESHOLD,
) -> DataFrame:
    """Return ``by, term, word, freq, score`` for bigrams with a likelihood ratio above ``threshold``."""
    collocations = _significant_pairs(
        checkpoint(merge_spelling_variants(spellings, by)), by, threshold
    )
    return collocations.select(*by, "term", "word", "freq", "score")


def compute_cloud_weights(
    spellings: DataFrame,
    by: Sequence[str] = (),
    max_words: int = MAX_WORDS,
    threshold: float = COLLOCATION_THRESHOLD,
) -> DataFrame:
    """Return ``by, term, word, freq, weight`` for the top ``max_words`` entries of each cloud.

    Each collocation becomes a separate entry, and its count is subtracted from both of its words.
    """
    entries = checkpoint(merge_spelling_variants(spellings, by))
    collocations = checkpoint_and_measure(_significant_pairs(entries, by, threshold))
    deductions = collocations.narrowed(
        lambda df: df.selectExpr(*by, "explode(array(first, second)) AS stem", "freq")
        .groupBy(*by, "stem")
        .agg(F.sum("freq").alias("taken"))
    )
    words = lookup_join(
        entries.filter(~F.col("term").contains(" ")), deductions, [*by, "stem"], "left"
    )
    adjusted_entries = (
        words.selectExpr(*by, "term", "word", "freq - zeroifnull(taken) AS freq")
        .filter(F.col("freq") > 0)
        .unionByName(collocations.frame.select(*by, "term", "word", "freq"))
    )
    top_entries = top_k(adjusted_entries, by, [F.desc("freq"), "term"], max_words)
    max_freq = F.max("freq")
    cloud_max_freq = (
        max_freq.over(Window.partitionBy(*by))
        if by
        else adjusted_entries.agg(max_freq).scalar()
    )
    return top_entries.select(
        *by, "term", "word", "freq", (F.col("freq") / cloud_max_freq).alias("weight")
    )


def rank_cloud_entries(clouds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a 1-based ``rank`` to the final entries of each cloud, by descending frequency."""
    rank_window = Window.partitionBy(*by).orderBy(F.desc("freq"), "term")
    return clouds.withColumn("rank", F.row_number().over(rank_window))


def _significant_pairs(
    entries: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    is_bigram = F.col("term").contains(" ")
    words = entries.filter(~is_bigram).select(*by, "stem", "freq")
    cloud_stats = words.groupBy(*by).agg(
        F.sum("freq").alias("total"), F.max("freq").alias("most")
    )
    # Nearly all bigrams are singletons, which score highest when both words have the minimum or
    # both the maximum frequency. In a small cloud even that is below the threshold, so singletons
    # are pruned before the joins.
    upper_bounds_sql = ", ".join(
        _likelihood_ratio_sql("1", count, count) for count in ("1", "most")
    )
    can_prune_sql = f"IF(2 * most < total, greatest({upper_bounds_sql}) < {threshold - 1e-3}, false)"
    cloud_stats = cloud_stats.selectExpr(
        *by, "total", f"IF({can_prune_sql}, 2, 1) AS needed"
    )
    # A word is at least as frequent as its bigrams, so the same minimum also prunes most words.
    if by:
        cloud_stats = checkpoint_and_measure(cloud_stats)
        unpruned_clouds = cloud_stats.narrowed(lambda df: df.filter("needed = 1"))
        with_min_freq = lookup_join(entries, unpruned_clouds, by, "left", count="total")
        candidates = checkpoint(
            with_min_freq.filter("freq >= ifnull(needed, 2)").select(*entries.columns)
        )
        bigrams = lookup_join(
            candidates.filter(is_bigram), cloud_stats, by, count="total"
        )
    else:
        with_min_freq = entries.withColumn(
            "cloud", cloud_stats.select(F.struct("total", "needed")).scalar()
        )
        candidates = with_min_freq.filter("freq >= cloud.needed").select(
            "*", "cloud.total"
        )
        bigrams = candidates.filter(is_bigram)
    word_counts = checkpoint_and_measure(
        candidates.filter(~is_bigram).select(*words.columns)
    )
    for join_key, position in (("first", 1), ("second", -1)):
        keyed = bigrams.withColumn(
            join_key, _stem(F.substring_index("term", " ", position))
        )
        freq_col = f"{join_key}_freq"
        bigrams = lookup_join(
            keyed,
            word_counts.renamed(*by, join_key, freq_col),
            [*by, join_key],
            count=freq_col,
        )
    score_sql = _likelihood_ratio_sql("freq", "first_freq", "second_freq")
    scored = bigrams.selectExpr(
        *by, "term", "word", "freq", "first", "second", f"{score_sql} AS score"
    )
    return scored.filter(F.col("score") > threshold)


def _likelihood_ratio_sql(bigram_freq: str, first_freq: str, second_freq: str) -> str:
    """Build SQL for a bigram's log-likelihood ratio against independence (Dunning, 1993)."""

    def log_likelihood(successes: str, trials: str, rate: str) -> str:
        return (
            f"({successes} * ln(greatest({rate}, 1e-10))"
            f" + ({trials} - {successes}) * ln(greatest(1 - {rate}, 1e-10)))"
        )

    second_only = f"({second_freq} - {bigram_freq})"
    not_first = f"(total - {first_freq})"
    base_rate = f"{second_freq} / total"
    return f"""IF(total IN ({first_freq}, {second_freq}), 0, 2 * (
        {log_likelihood(bigram_freq, first_freq, f"{bigram_freq} / {first_freq}")}
        + {log_likelihood(second_only, not_first, f"{second_only} / {not_first}")}
        - {log_likelihood(bigram_freq, first_freq, base_rate)}
        - {log_likelihood(second_only, not_first, base_rate)}))"""


def _stem(form: Column) -> Column:
    # The word "s" is not a plural, whether it stands alone or ends a bigram.
    is_plural = (
        form.endswith("s") & ~form.endswith("ss") & ~form.endswith(" s") & (form != "s")
    )
    return F.when(is_plural, _drop_last_char(form)).otherwise(form)


def _drop_last_char(text: Column) -> Column:
    return F.left(text, F.length(text) - 1)

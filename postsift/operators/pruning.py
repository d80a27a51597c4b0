"""Pre-shuffle pruning of postings that cannot affect search results.

Most of a search's postings belong to its most frequent terms, and most of those are in documents
that cannot be returned. Both pruning strategies find a small set of candidate documents guaranteed
to contain all results. A Bloom filter then drops other documents' postings as they are read. In a
batch, the terms of any unprunable search keep all their postings, and other searches still benefit.

A small enough candidate set is pushed down as a scan filter instead. A clustered index sorts each
term's postings by document, so Parquet skips the pages between the candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.literals import (
    KEYS_PER_LIST,
    MAX_FILTER_KEYS,
    build_in_predicate,
)
from postsift.functions.scoring import Similarity
from postsift.operators.bloom import bloom_semi_join
from postsift.operators.index import STATS_COLUMNS, TERM_KEY
from postsift.operators.joins import Measured, lookup_join, checkpoint_and_measure
from postsift.operators.ranking import SCORE_SCALE

# Rows per Parquet page. A long filter is only worthwhile if there are more pages than candidates.
_PAGE_ROWS = 20_000


def of_contenders(
    postings: DataFrame,
    probes: Measured,
    k: int,
    similarity: Similarity,
    factor: Column,
) -> DataFrame:
    """Prune postings to the documents that can rank in the top ``k`` for a ``query_id``.

    A document's score is the sum of ``factor`` times ``similarity`` over its probes. The k-th best
    posting of a rare term gives a threshold that every hit must reach. The threshold is allocated
    across the query's terms, most frequent first, with each share capped at the term's score upper
    bound. A hit must then exceed the share of at least one term (after Turtle and Flood, 1995).
    """
    by_term = probes.frame.groupBy("query_id", *TERM_KEY, *STATS_COLUMNS)
    term_factors = by_term.agg(F.sum(factor).alias("factor"))
    query_terms = checkpoint_and_measure(
        term_factors.withColumn("ceiling", F.col("factor") * similarity.ceiling)
    ).frame
    with_kth_scores = lookup_join(
        query_terms,
        _kth_best_scores(postings, query_terms, k, similarity.score),
        TERM_KEY,
        "left",
    )
    terms = checkpoint_and_measure(
        _with_threshold_shares(with_kth_scores)
        .groupBy(*TERM_KEY, *STATS_COLUMNS)
        .agg(
            F.expr(
                "min(IF(narrowed AND share < ceiling, share / factor, NULL)) AS cutoff"
            ),
            F.expr("bool_or(NOT narrowed) AS is_whole"),
        ),
        narrowed="count_if(NOT is_whole)",
    )
    if not terms.totals["narrowed"]:
        return postings
    with_cutoffs = lookup_join(postings, terms, TERM_KEY)
    candidates = checkpoint_and_measure(
        with_cutoffs.filter(similarity.score >= F.col("cutoff")).select("doc")
    )
    return _fetch_document_postings(
        postings, probes, terms, candidates.frame, candidates.rows
    )


def of_possible_matches(
    postings: DataFrame, probes: Measured, clauses: Measured
) -> DataFrame:
    """Prune postings to the documents that can match a search's most selective required part.

    ``clauses`` maps each ``clause_id`` of the probes to its ``search_id``, and to a ``cover`` if it
    belongs to a group of clauses of which every match of the search must satisfy at least one.
    """
    clause_probes = lookup_join(probes.frame, clauses, "clause_id")
    anchors = _select_anchor_probes(clause_probes.filter(F.isnotnull("cover")))
    cover_key = ["search_id", "cover"]
    # A cover with no anchor in the index has zero cost, and proves that the search has no matches.
    costs = anchors.select(*cover_key, "df").union(
        clauses.frame.select(*cover_key, F.lit(0)).dropna()
    )
    cheapest_covers = (
        costs.groupBy(*cover_key)
        .agg(F.sum("df").alias("cost"))
        .groupBy("search_id")
        .agg(F.min(F.struct("cost", "cover")).alias("best"))
    )
    totals = clause_probes.groupBy("search_id").agg(F.sum("df").alias("total"))
    search_costs = totals.join(cheapest_covers, "search_id", "left")
    prunable = search_costs.filter("2 * ifnull(best.cost, 0) < total")
    pruned_searches = checkpoint_and_measure(
        prunable.select("search_id", "best.*", "total"), cost="sum(cost)"
    )
    if pruned_searches.rows == 0:
        return postings
    flagged_probes = lookup_join(
        clause_probes.drop("cover"), pruned_searches, "search_id", "left"
    )
    terms = checkpoint_and_measure(
        flagged_probes.groupBy(*TERM_KEY).agg(
            F.bool_or(F.isnull("total")).alias("is_whole")
        )
    )
    anchor_terms = lookup_join(anchors, pruned_searches, cover_key, "left_semi").select(
        *TERM_KEY
    )
    candidates = lookup_join(postings, anchor_terms, TERM_KEY, "left_semi")
    return _fetch_document_postings(
        postings, probes, terms, candidates, pruned_searches.totals["cost"] or 0
    )


def _kth_best_scores(
    postings: DataFrame, query_terms: DataFrame, k: int, score: Column
) -> DataFrame:
    """Return ``field, term, kth`` for each query's rarest and highest-bound terms with ``df >= k``."""

    def is_first(order: Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("query_id").orderBy(order, *TERM_KEY)
            )
            == 1
        )

    is_seed = is_first(F.asc("df")) | is_first(F.desc("ceiling"))
    seeds = (
        query_terms.filter(F.col("df") >= k)
        .withColumn("is_seed", is_seed)
        .filter("is_seed")
    )
    seed_postings = lookup_join(
        postings, seeds.select(*TERM_KEY, *STATS_COLUMNS).distinct(), TERM_KEY
    )
    # Even a frequent term has few distinct scores, so count them instead of sorting the postings.
    score_counts = seed_postings.groupBy(*TERM_KEY, score.alias("kth")).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*TERM_KEY).orderBy(F.desc("kth"))
    )
    qualifying_scores = score_counts.withColumn("as_good", cumulative_count).filter(
        F.col("as_good") >= k
    )
    return qualifying_scores.groupBy(*TERM_KEY).agg(F.max("kth").alias("kth"))


def _with_threshold_shares(query_terms: DataFrame) -> DataFrame:
    """Add each term's ``share`` of its query's threshold, and a ``narrowed`` flag if it is prunable."""
    query_window = Window.partitionBy("query_id")
    allocation_window = query_window.orderBy(F.try_divide("ceiling", "df"), *TERM_KEY)
    allocated = F.sum("ceiling").over(
        allocation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Lower the threshold slightly to keep documents that tie with the k-th after score rounding.
    threshold = (
        F.max(F.col("factor") * F.col("kth")).over(query_window) * (1 - 1e-9)
        - 2 / SCORE_SCALE
    )
    share = F.greatest(threshold - F.zeroifnull(allocated), F.lit(0.0))
    is_bounded_nonnegative = F.expr(
        "ifnull(factor >= 0 AND ceiling < double('inf'), false)"
    )
    is_worthwhile = F.sum(F.expr("IF(share > 0, df, -df)")).over(query_window) > 0
    is_prunable = F.bool_and(is_bounded_nonnegative).over(query_window) & is_worthwhile
    return query_terms.withColumn("share", share).withColumn("narrowed", is_prunable)


def _select_anchor_probes(probes: DataFrame) -> DataFrame:
    """Select probes so that every match of a clause contains one. A phrase uses its rarest word."""
    columns = ["search_id", "cover", *TERM_KEY, "df"]
    # If a word is looked up through a neighbour's postings, its df does not give their count.
    has_own_postings = (
        F.isnull("neighbour") if "neighbour" in probes.columns else F.lit(True)
    )
    rarest = F.min(F.when(has_own_postings, F.struct("df", "term")))
    phrases = (
        probes.filter("positional")
        .groupBy("search_id", "cover", "clause_id", "field", "words")
        .agg(rarest.alias("rarest"), F.count("*").alias("known"))
        .filter("known = words")
        .select("*", "rarest.*")
    )
    return (
        probes.filter("positional IS NOT TRUE")
        .select(*columns)
        .union(phrases.select(*columns))
    )


def _fetch_document_postings(
    postings: DataFrame, probes: Measured, terms: Measured, docs: DataFrame, count: int
) -> DataFrame:
    """Return the postings of ``docs`` (at most ``count``), plus all those of ``is_whole`` terms."""
    is_sparse = count <= max(KEYS_PER_LIST, probes.totals["postings"] // _PAGE_ROWS)
    if is_sparse and terms.is_small and terms.rows + count <= MAX_FILTER_KEYS:
        return postings.filter(_scan_filter_sql(terms.frame.filter("is_whole"), docs))
    term_flags = terms.narrowed(lambda df: df.select(*TERM_KEY, "is_whole"))
    flagged_postings = lookup_join(postings, term_flags, TERM_KEY)
    return bloom_semi_join(
        flagged_postings, docs, "doc", count, F.col("is_whole")
    ).drop("is_whole")


def _scan_filter_sql(terms: DataFrame, docs: DataFrame) -> str:
    """Build a SQL predicate matching postings in a small set of documents or (field, term) pairs."""
    term_rows = terms.select(*TERM_KEY).collect()
    predicates = [
        build_in_predicate("doc", (doc for doc, in docs.select("doc").collect()))
    ]
    for field in sorted({row.field for row in term_rows}):
        field_terms = (row.term for row in term_rows if row.field == field)
        predicates.append(
            f"{build_in_predicate('field', [field])} AND {build_in_predicate('term', field_terms)}"
        )
    return " OR ".join(predicates)

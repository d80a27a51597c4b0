"""The search interface of the positional index, whether persisted or built on demand."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.literals import MAX_FILTER_KEYS, build_in_predicate
from postsift.operators import analysis
from postsift.operators.analysis import WHOLE_FIELD_TERM, Fields
from postsift.operators.dictionary import build_ngram_index
from postsift.operators.joins import (
    Measured,
    lookup_join,
    checkpoint_and_measure,
    point_lookup,
)
from postsift.session import checkpoint, get_shuffle_partitions, written

TERM_KEY = ["field", "term"]

# Term and field statistics attached to each match.
STATS_COLUMNS = ["df", "max_tf", "max_share", "n", "avg_len"]

# Session config key for the minimum number of postings at which pruning a search is worthwhile.
PRUNE_THRESHOLD_KEY = "spark.postsift.pruneFromPostings"
DEFAULT_PRUNE_THRESHOLD = 2_000_000

# Approximate maximum number of matches scored and ranked per task.
MATCHES_PER_TASK = 2_000_000

# Takes a search's postings and its probes with their statistics, and returns the postings it needs.
# The probes' ``totals["postings"]`` is the sum of their ``df``.
Pruner = Callable[[DataFrame, Measured], DataFrame]


class PostingsLookup(NamedTuple):
    """Reusable postings, term statistics covering them, and an upper bound on their row count."""

    postings: DataFrame
    counts: DataFrame
    at_most: int


class ProbeMatches(NamedTuple):
    """Postings joined with their probes and partitioned by document, with the partition count."""

    rows: DataFrame
    partitions: int


class Index(ABC):
    """A positional index over a document collection, made up of three tables.

    - ``documents``: the stored columns, with a unique ``doc``. Posts may share an ``id``.
    - ``postings``: ``field, term, doc, id, tf, len, positions``.
    - ``term_counts``: ``field, term, df, cf, max_tf, max_share``.

    An index also records where each of its ``common_words`` occurs adjacent to any other word.
    """

    documents: DataFrame
    postings: DataFrame
    term_counts: DataFrame
    common_words: Sequence[str] = ()

    def dictionary(self) -> DataFrame:
        """Return the statistics of every term, with its field's ``n`` and ``avg_len``."""
        return _with_field_totals(self.term_counts).filter(
            F.col("term") != WHOLE_FIELD_TERM
        )

    def vocabulary(self) -> DataFrame:
        """Return ``field, term, df`` for every term."""
        return self.term_counts.filter(F.col("term") != WHOLE_FIELD_TERM).select(
            *TERM_KEY, "df"
        )

    def grams(self) -> DataFrame:
        """Return ``gram, field, term`` for every term, possibly including deleted terms."""
        return build_ngram_index(self.vocabulary())

    def matches(self, probes: DataFrame, pruner: Pruner | None = None) -> ProbeMatches:
        """Join ``probes(field, term, ...)`` with their postings and ``STATS_COLUMNS``.

        The postings are repartitioned by document before the join. That key is never skewed, the
        shuffle does not grow with the number of queries that share a term, and grouping the result
        by any key that includes ``doc`` needs no further shuffle. If there are many postings,
        ``pruner`` filters them first, and the task count scales with their number.

        ``positions`` may be null unless the probe's boolean ``positional`` column is true. A probe
        whose ``pair`` names a word pair or another word gets that entry's postings, with the
        statistics of its own term. If there are ``common_words``, ``neighbours`` is returned along
        with the positions.
        """
        for name, default in (("positional", "false"), ("pair", "string(NULL)")):
            if name not in probes.columns:
                probes = probes.withColumn(name, F.expr(default))
        measured = checkpoint_and_measure(probes)
        use_filter = measured.is_small and measured.rows <= MAX_FILTER_KEYS
        lookup, probe_stats = (
            self._by_filter(measured) if use_filter else self._by_join(measured)
        )
        postings = lookup.postings
        spark = probes.sparkSession
        repartition = by_document
        partitions = get_shuffle_partitions(spark)
        prune_threshold = int(
            spark.conf.get(PRUNE_THRESHOLD_KEY, str(DEFAULT_PRUNE_THRESHOLD))
        )
        if (
            pruner and lookup.at_most >= prune_threshold
        ) or lookup.at_most >= MATCHES_PER_TASK:
            probe_stats = checkpoint_and_measure(
                probe_stats.frame, postings="ifnull(sum(df), 0)"
            )
            if (
                pruner
                and min(lookup.at_most, probe_stats.totals["postings"])
                >= prune_threshold
            ):
                postings = pruner(postings, probe_stats)
            num_tasks = math.ceil(probe_stats.totals["postings"] / MATCHES_PER_TASK)
            if num_tasks > partitions:
                partitions = num_tasks
                repartition = partial(by_document, partitions=num_tasks)
        if probe_stats.is_small:
            return ProbeMatches(
                lookup_join(repartition(postings), probe_stats, TERM_KEY), partitions
            )
        return ProbeMatches(
            repartition(lookup_join(postings, probe_stats, TERM_KEY)), partitions
        )

    def fetch(self, hits: DataFrame, *columns: str) -> DataFrame:
        """Add stored columns to hits. After the top-k, this reads few texts and shuffles none."""
        return point_lookup(self.documents.select("doc", *columns), hits, "doc")

    def _by_filter(self, probes: Measured) -> tuple[PostingsLookup, Measured]:
        """Look up a small set of probes by pushing their terms down as a scan filter."""
        probe_terms = probes.frame.select(
            F.col("term").alias("own"), "term", "pair", "positional"
        )
        probe_rows = _with_lookup_term(probe_terms).collect()
        terms = {row.term for row in probe_rows}
        positional = build_in_predicate(
            "term", (row.term for row in probe_rows if row.positional)
        )
        lookup = self._found(_keep_positions_if(self._postings_of(terms), positional))
        counts = lookup.counts.filter(
            build_in_predicate(
                "term", [WHOLE_FIELD_TERM, *(row.own for row in probe_rows)]
            )
        )
        # The counts are as small as the probes. Within each field, the whole-field row sorts first.
        term_stats = counts.coalesce(1).selectExpr(
            "* EXCEPT (cf)",
            "first(df) OVER (PARTITION BY field ORDER BY term) AS n",
            "first(try_divide(cf, df)) OVER (PARTITION BY field ORDER BY term) AS avg_len",
        )
        if WHOLE_FIELD_TERM not in terms:
            lookup = lookup._replace(
                postings=lookup.postings.filter(F.col("term") > WHOLE_FIELD_TERM)
            )
        return lookup, probes.narrowed(
            lambda df: _with_lookup_term(term_stats.join(F.broadcast(df), TERM_KEY))
        )

    def _by_join(self, probes: Measured) -> tuple[PostingsLookup, Measured]:
        """Look up any number of probes with a join."""

        def with_whole_field_term(rows: DataFrame) -> DataFrame:
            return rows.withColumn(
                "term", F.explode(F.array("term", F.lit(WHOLE_FIELD_TERM)))
            )

        lookup_terms = with_whole_field_term(_with_lookup_term(probes.frame))
        required_terms = checkpoint_and_measure(
            lookup_terms.groupBy("term").agg(F.max("positional").alias("placed"))
        )
        # Document numbers must be materialized before a shuffle, or a task retry could change them.
        all_postings = self._postings_of(None)
        all_postings = (
            all_postings
            if required_terms.is_small
            else self._found(all_postings).postings
        )
        matched_postings = _keep_positions_if(
            lookup_join(all_postings, required_terms, "term"), "placed"
        )
        lookup = self._found(matched_postings.drop("placed"))
        if self.common_words:
            required_terms = (
                with_whole_field_term(probes.frame).select("term").distinct()
            )
        counts = _with_field_totals(
            lookup_join(lookup.counts, required_terms, "term", "left_semi")
        )
        return lookup, checkpoint_and_measure(
            _with_lookup_term(lookup_join(probes.frame, counts, TERM_KEY))
        )

    @abstractmethod
    def _postings_of(self, terms: set[str] | None) -> DataFrame:
        """Return the postings of at least these words or pairs, or all postings if ``None``."""

    @abstractmethod
    def _found(self, postings: DataFrame) -> PostingsLookup:
        """Prepare the complete postings of a set of terms to be read multiple times."""


class TransientIndex(Index):
    """An index for a single job, which keeps only the queried terms in one pass over the posts.

    Rows with the same ``id`` must be exact duplicates.
    """

    def __init__(self, posts: DataFrame, fields: Fields | None = None):
        self.documents = posts.withColumn("doc", F.monotonically_increasing_id())
        self._posts = posts
        # The source rows for the postings, and the token expression for each field.
        self._source = (self.documents, fields or analysis.post_fields())

    @cached_property
    def postings(self) -> DataFrame:
        return analysis.build_postings(*self._source)

    @cached_property
    def term_counts(self) -> DataFrame:
        return checkpoint(analysis.compute_term_stats(self.postings))

    def vocabulary(self) -> DataFrame:
        return self._vocabulary

    def fetch(self, hits: DataFrame, *columns: str) -> DataFrame:
        # Document numbers are only stable within one pass, so look up posts by id.
        return fetch_by_id(hits, self._posts, *columns)

    @cached_property
    def _vocabulary(self) -> DataFrame:
        # The postings of some of these terms are read next, so materialize the tokens for reuse.
        rows, fields = self._source
        rows = written(
            rows.select("doc", "id", *(fields[name].alias(name) for name in fields))
        )
        fields = {name: F.col(name) for name in fields}
        self._source = (rows, fields)
        return checkpoint(analysis.compute_document_frequencies(rows, fields))

    def _postings_of(self, terms: set[str] | None) -> DataFrame:
        return analysis.build_postings(*self._source, only=terms)

    def _found(self, postings: DataFrame) -> PostingsLookup:
        measured = checkpoint_and_measure(postings)
        return PostingsLookup(
            measured.frame, analysis.compute_term_stats(measured.frame), measured.rows
        )


def fetch_by_id(
    hits: DataFrame | Measured, posts: DataFrame, *columns: str
) -> DataFrame:
    """Add columns of ``posts`` to hits, deduplicating the posts before the join."""
    measured_hits = checkpoint_and_measure(hits)
    matched_posts = point_lookup(
        posts.select("id", *columns), measured_hits, "id", "left_semi"
    )
    return lookup_join(matched_posts.distinct(), measured_hits, "id")


def _with_field_totals(counts: DataFrame) -> DataFrame:
    whole_field_counts = counts.filter(F.col("term") == WHOLE_FIELD_TERM)
    field_totals = whole_field_counts.selectExpr(
        "field", "df AS n", "try_divide(cf, df) AS avg_len"
    )
    return counts.join(F.broadcast(field_totals), "field")


def _with_lookup_term(probes: DataFrame) -> DataFrame:
    """Set each probe's ``term`` to the one under which its postings are indexed."""
    return probes.withColumn("term", F.coalesce("pair", "term")).drop("pair")


def _keep_positions_if(postings: DataFrame, condition: str) -> DataFrame:
    array_columns = (
        name for name in ("positions", "neighbours") if name in postings.columns
    )
    return postings.withColumns(
        {name: F.expr(f"IF({condition}, {name}, NULL)") for name in array_columns}
    )


def by_document(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition by ``doc``, the partitioning shared by all matches."""
    # An explicit count stops Spark from coalescing partitions that the join is about to expand.
    return rows.repartition(
        partitions or get_shuffle_partitions(rows.sparkSession), "doc"
    )

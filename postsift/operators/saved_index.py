"""Save an index, and add or remove documents incrementally.

A small index is partitioned by document: each postings file covers a subset of the documents and
is sorted by term. Writes and appends do not shuffle postings. A search opens every file and skips
the Parquet pages that do not contain its terms.

A large index is optimized for search, at the cost of one shuffle of its postings:

- Postings are globally sorted by term and document, and the ``posting_files`` table records each
  file's term range. A rare term is stored in one file, while a common term spans many.
  Each appended batch is sorted and recorded the same way, adding one file to read per rare term.
- For phrase queries, pairs of common words are indexed as bigrams, and the postings of all other
  words record which common words are adjacent to them.
- The ``term_grams`` table is an n-gram index over the terms, used for pattern queries.
"""

import logging
import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postsift.functions.literals import (
    build_in_predicate,
    bisect_right,
    string_array_literal,
)
from postsift.operators import analysis
from postsift.operators.analysis import (
    PAIR_SEPARATOR,
    WHOLE_FIELD_TERM,
    Fields,
    build_postings,
    compute_term_stats,
)
from postsift.operators.dictionary import build_ngram_index
from postsift.operators.index import TERM_KEY, PostingsLookup, Index
from postsift.operators.joins import Measured, lookup_join, checkpoint_and_measure
from postsift.operators.progress import current_time, save_progress
from postsift.operators.sorting import sorted_in_ranges
from postsift.session import (
    disable_file_packing,
    get_shuffle_partitions,
    run_concurrently,
)
from postsift.sources.folder import PARQUET, ZSTD_PARQUET, Commit, Snapshot
from postsift.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

DOCUMENTS_TABLE = "documents"
POSTINGS_TABLE = "postings"
TERM_COUNTS_TABLE = KeyedTable(
    "term_counts", TERM_KEY, ("df", "cf"), maxima=("max_tf", "max_share")
)
POSTING_FILES_TABLE = "posting_files"
TERM_GRAMS_TABLE = "term_grams"

# Session config key for the minimum document count at which a new index is optimized.
OPTIMIZE_THRESHOLD_KEY = "spark.postsift.arrangeFromDocuments"
DEFAULT_OPTIMIZE_THRESHOLD = 2_000_000

# Approximate maximum number of documents whose postings one task sorts in an unoptimized index.
DOCUMENTS_PER_SORT = 2**16

# Maximum number of common words indexed as bigrams, and the minimum fraction of documents that
# each must occur in.
COMMON_WORDS, COMMON_SHARE = 32, 0.05

# Metadata key for the common word list. Without it, phrases are matched from unigram postings.
_NUMBERED_WORDS_KEY = "numbered_words"

_POSTING_SCHEMA = "field string, term string, doc bigint, id bigint, tf int, len int, positions array<int>"
_POSTING_SORT_KEYS = ("term", "doc")

# Write options for the sorted tables of an optimized index. Document IDs rarely repeat within a
# term's page, so dictionary encoding is disabled for them.
_COMPACT_PARQUET_OPTIONS = {
    **ZSTD_PARQUET,
    "parquet.enable.dictionary#doc": "false",
    "parquet.enable.dictionary#id": "false",
}

# Terms rarely repeat within an n-gram either. They are sorted, so front coding is used instead.
_FRONT_CODED_PARQUET_OPTIONS = {
    **_COMPACT_PARQUET_OPTIONS,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#term": "false",
}


class SavedIndex(Index):
    """A snapshot of a saved index. Searches list and open only the files they need."""

    def __init__(self, tables: Snapshot):
        self._tables = tables.frozen()
        self.documents = tables.read(DOCUMENTS_TABLE)
        self.term_counts = tables.read(TERM_COUNTS_TABLE.name)
        self.is_arranged = tables.facts.get("is_arranged", False)
        self.common_words = tables.facts.get(_NUMBERED_WORDS_KEY, [])

    @cached_property
    def postings(self) -> DataFrame:
        all_postings = self._postings_of(None)
        return (
            _drop_bigrams(all_postings).drop("neighbours")
            if self.is_arranged
            else all_postings
        )

    def grams(self) -> DataFrame:
        if not self.is_arranged:
            return super().grams()
        term_grams = self._tables.read(TERM_GRAMS_TABLE)
        return (
            term_grams.distinct()
            if len(self._tables.paths(TERM_GRAMS_TABLE)) > 1
            else term_grams
        )

    def _postings_of(self, terms: set[str] | None) -> DataFrame:
        paths = self._tables.paths(POSTINGS_TABLE)
        if self.is_arranged and terms is not None:
            paths = self._files_holding(sorted(terms))
        schema = (
            f"{_POSTING_SCHEMA}, neighbours array<int>"
            if self.common_words
            else _POSTING_SCHEMA
        )
        postings = self._tables.spark.read.schema(schema).parquet(*paths)
        return (
            postings
            if terms is None
            else postings.filter(build_in_predicate("term", terms))
        )

    def _files_holding(self, terms: list[str]) -> list[str]:
        floor_term = F.get(
            string_array_literal(terms), bisect_right(terms, F.col("last")) - 1
        )
        part_paths = {
            path.rpartition("/")[2]: path for path in self._tables.paths(POSTINGS_TABLE)
        }
        # Skip stale entries for parts that have since been compacted.
        live_files = self._tables.read(POSTING_FILES_TABLE).filter(
            build_in_predicate("part", part_paths)
        )
        matching_files = live_files.filter(floor_term >= F.col("first")).select(
            "part", "file"
        )
        return [f"{part_paths[part]}/{file}" for part, file in matching_files.collect()]

    def _found(self, postings: DataFrame) -> PostingsLookup:
        return PostingsLookup(
            postings, self.term_counts, self._tables.count(POSTINGS_TABLE)
        )


def load_index(tables: Snapshot) -> SavedIndex:
    """Open a saved index lazily. No data is read until it is searched."""
    return SavedIndex(tables)


def save_index(
    commit: Commit,
    posts: DataFrame,
    fields: Fields | None = None,
    meanwhile: Callable[[Commit], object] | None = None,
    started: float | None = None,
    arranged_next: bool = False,
) -> SavedIndex:
    """Index every row of ``posts`` and store all its columns, overwriting any existing index.

    ``meanwhile`` runs concurrently with indexing and may derive tables from the saved documents.
    If ``started`` (a Unix timestamp) is set, a CSV records the seconds until each document was
    indexed. Set ``arranged_next`` if ``optimize_index`` is called next, to avoid sorting twice.
    """
    documents = _write_documents(commit.replace, commit, posts, first_doc=0)
    threshold = int(
        commit.spark.conf.get(OPTIMIZE_THRESHOLD_KEY, str(DEFAULT_OPTIMIZE_THRESHOLD))
    )
    should_optimize = commit.count(DOCUMENTS_TABLE) >= threshold and not arranged_next
    save = _save_optimized if should_optimize else _save_document_partitioned
    steps = [lambda: save(commit, documents, fields, started)]
    if meanwhile:
        steps.append(lambda: meanwhile(commit))
    run_concurrently(commit.spark, *steps)
    log.info("indexed %d documents", commit.count(DOCUMENTS_TABLE))
    return load_index(commit)


def optimize_index(commit: Commit, fields: Fields | None = None) -> SavedIndex:
    """Rewrite an index of any size, including all appended parts, in the optimized layout.

    Document IDs are preserved, so existing document vectors remain valid.
    """
    _save_optimized(commit, commit.read(DOCUMENTS_TABLE), fields, started=None)
    return load_index(commit)


def add_to_index(
    commit: Commit, posts: DataFrame, fields: Fields | None = None
) -> None:
    """Append posts to the index without reading the existing ones."""
    documents = _write_documents(
        commit.append, commit, posts, commit.facts.get("next_doc", 0)
    )
    is_optimized = commit.facts.get("is_arranged", False)
    invert = partial(
        _build_postings,
        fields=fields,
        common_words=commit.facts.get(_NUMBERED_WORDS_KEY, []),
    )
    if is_optimized:
        sort = partial(sorted_in_ranges, keys=_POSTING_SORT_KEYS, merge_small=True)
        saved = commit.append(
            POSTINGS_TABLE,
            sort(documents, derive=invert),
            _COMPACT_PARQUET_OPTIONS,
            tidy=sort,
        )
    else:
        saved = commit.append(
            POSTINGS_TABLE,
            _sort_by_term(invert(_rebalance_documents(documents))),
            tidy=_sort_by_term,
        )
    counts = commit.merge(TERM_COUNTS_TABLE, compute_term_stats(_drop_bigrams(saved)))
    if is_optimized:
        # The latest part is either this batch or the part that it was just compacted into.
        commit.append(
            POSTING_FILES_TABLE,
            _compute_file_ranges(commit.read_parts(POSTINGS_TABLE, slice(-1, None))),
        )
        grams = _build_term_grams(counts).sortWithinPartitions("gram")
        commit.append(
            TERM_GRAMS_TABLE,
            grams,
            _FRONT_CODED_PARQUET_OPTIONS,
            tidy=_deduplicate_and_sort_grams,
        )
    log.info("the index now holds %d documents", commit.count(DOCUMENTS_TABLE))


def remove_from_index(commit: Commit, documents: DataFrame) -> int:
    """Delete the given rows of the index's ``documents`` and return the number deleted."""
    # Use a bitmap with one bit per document so that even a large deletion can be broadcast.
    bits = F.expr("bit_or(shiftleft(1L, int(doc % 64))) AS bits")
    bitmap = documents.groupBy(F.expr("doc DIV 64 AS word")).agg(
        bits, F.count("*").alias("n")
    )
    deleted = checkpoint_and_measure(bitmap, documents="sum(n)")
    if deleted.rows == 0:
        return 0
    index = load_index(commit)
    deleted_stats = compute_term_stats(_filter_by_bitmap(index.postings, deleted, 1))
    deltas = deleted_stats.withColumns({"df": -F.col("df"), "cf": -F.col("cf")})
    # The maxima are not recomputed; they remain valid upper bounds for the remaining postings.
    counts = TERM_COUNTS_TABLE.combine(index.term_counts.unionByName(deltas))
    all_postings = commit.read(POSTINGS_TABLE).drop("at")
    # Files with non-overlapping ranges stay globally sorted if each is filtered separately.
    filter_per_file = (
        index.is_arranged
        and deleted.is_small
        and len(commit.paths(POSTINGS_TABLE)) == 1
    )
    if filter_per_file:
        remaining = _filter_by_bitmap(all_postings, deleted, 0)
    elif index.is_arranged:
        remaining = sorted_in_ranges(
            all_postings,
            _POSTING_SORT_KEYS,
            lambda rows: _filter_by_bitmap(rows, deleted, 0),
        )
    else:
        remaining = _sort_by_term(_filter_by_bitmap(all_postings, deleted, 0))
    other_tables = {
        DOCUMENTS_TABLE: _filter_by_bitmap(index.documents, deleted, 0),
        TERM_COUNTS_TABLE.name: counts.filter(
            (F.col("df") > 0) | (F.col("term") == WHOLE_FIELD_TERM)
        ),
    }
    with disable_file_packing(commit.spark) if filter_per_file else nullcontext():
        run_concurrently(
            commit.spark,
            lambda: commit.replace(
                POSTINGS_TABLE,
                remaining,
                _COMPACT_PARQUET_OPTIONS if index.is_arranged else PARQUET,
            ),
            lambda: commit.replace_all(other_tables),
        )
    if index.is_arranged:
        _save_lookup_tables(commit)
    return deleted.totals["documents"]


def added_term_counts(tables: Snapshot) -> DataFrame:
    """Return the term counts of the documents appended since the last full rewrite."""
    return TERM_COUNTS_TABLE.combine(
        tables.read_parts(TERM_COUNTS_TABLE.name, slice(1, None))
    )


def _filter_by_bitmap(rows: DataFrame, bitmap: Measured, bit: int) -> DataFrame:
    """Keep rows whose ``doc`` bit in ``bitmap(word, bits)`` equals ``bit``. Missing words are 0."""
    joined = lookup_join(
        rows.withColumn("_word", F.expr("doc DIV 64")),
        bitmap.renamed("_word", "_bits", "_n"),
        "_word",
        "left",
    )
    return joined.filter(f"getbit(ifnull(_bits, 0), int(doc % 64)) = {bit}").select(
        *rows.columns
    )


def _save_document_partitioned(
    commit: Commit, documents: DataFrame, fields: Fields | None, started: float | None
) -> None:
    postings = _build_postings(
        _rebalance_documents(documents), fields, is_timed=started is not None
    )
    _save_index_stats(
        commit,
        commit.replace(POSTINGS_TABLE, _sort_by_term(postings)),
        _sort_by_term,
        started,
    )
    commit.facts.update({"is_arranged": False, _NUMBERED_WORDS_KEY: []})


def _save_optimized(
    commit: Commit, documents: DataFrame, fields: Fields | None, started: float | None
) -> None:
    common_words = _find_common_words(
        analysis.compute_document_frequencies(documents, fields),
        commit.count(DOCUMENTS_TABLE),
    )
    is_timed = started is not None
    invert = partial(
        _build_postings, fields=fields, common_words=common_words, is_timed=is_timed
    )
    saved = commit.replace(
        POSTINGS_TABLE,
        sorted_in_ranges(documents, _POSTING_SORT_KEYS, invert),
        _COMPACT_PARQUET_OPTIONS,
    )
    _save_index_stats(
        commit,
        _drop_bigrams(saved),
        lambda counts: _range_partition_and_sort(counts, "term"),
        started,
    )
    _save_lookup_tables(commit)
    commit.facts.update({"is_arranged": True, _NUMBERED_WORDS_KEY: common_words})


def _build_postings(
    documents: DataFrame,
    fields: Fields | None,
    common_words: Sequence[str] = (),
    is_timed: bool = False,
) -> DataFrame:
    """Build the postings. If ``is_timed``, one posting per document gets an ``at`` timestamp."""
    fields = fields or analysis.post_fields()
    if common_words:
        postings = analysis.build_phrase_postings(documents, common_words, fields)
    else:
        postings = build_postings(documents, fields)
    is_marker = (F.col("term") == WHOLE_FIELD_TERM) & (F.col("field") == [*fields][-1])
    return (
        postings.withColumn("at", F.when(is_marker, current_time()))
        if is_timed
        else postings
    )


def _save_index_stats(
    commit: Commit,
    postings: DataFrame,
    sort: Callable[[DataFrame], DataFrame],
    started: float | None,
) -> None:
    steps = [
        lambda: commit.replace(
            TERM_COUNTS_TABLE.name, sort(compute_term_stats(postings))
        )
    ]
    if started is not None:
        steps.append(
            lambda: save_progress(commit, postings.select("at").dropna(), started)
        )
    run_concurrently(commit.spark, *steps)


def _find_common_words(counts: DataFrame, documents: int) -> list[str]:
    is_common = F.col("df") >= COMMON_SHARE * documents
    common = counts.filter(is_common & (F.col("term") != WHOLE_FIELD_TERM))
    return sorted(
        {row.term for row in common.orderBy(F.desc("df"), "term").take(COMMON_WORDS)}
    )


def _save_lookup_tables(commit: Commit) -> None:
    """Write the term-to-file and n-gram-to-term lookup tables."""
    grams = sorted_in_ranges(
        commit.read(TERM_COUNTS_TABLE.name), ["gram", "term"], _build_term_grams
    )
    run_concurrently(
        commit.spark,
        lambda: commit.replace(
            POSTING_FILES_TABLE, _compute_file_ranges(commit.read(POSTINGS_TABLE))
        ),
        lambda: commit.replace(TERM_GRAMS_TABLE, grams, _FRONT_CODED_PARQUET_OPTIONS),
    )


def _compute_file_ranges(postings: DataFrame) -> DataFrame:
    """Return the term range of each saved postings file as ``part, file, first, last``."""
    by_file = postings.groupBy(F.col("_metadata.file_path").alias("path"))
    # Including mode() makes Spark use hash aggregation. With only string min/max it would use
    # sort aggregation, sorting all of a task's postings along with their file paths.
    file_name = F.mode("_metadata.file_name").alias("file")
    ranges = by_file.agg(
        file_name, F.min("term").alias("first"), F.max("term").alias("last")
    )
    return ranges.selectExpr(
        "split_part(path, '/', -2) AS part", "file", "first", "last"
    )


def _build_term_grams(counts: DataFrame) -> DataFrame:
    return build_ngram_index(counts.filter(F.col("term") != WHOLE_FIELD_TERM))


def _write_documents(
    write, commit: Commit, posts: DataFrame, first_doc: int
) -> DataFrame:
    """Assign document IDs and save the posts. Postings use the saved rows, whose IDs are stable."""
    observation = Observation()
    with_ids = posts.withColumn("doc", F.monotonically_increasing_id() + first_doc)
    observed = with_ids.observe(observation, (F.max("doc") + 1).alias("next_doc"))
    saved = write(DOCUMENTS_TABLE, observed, ZSTD_PARQUET)
    commit.facts["next_doc"] = observation.get["next_doc"] or first_doc
    return saved


def _rebalance_documents(documents: DataFrame) -> DataFrame:
    """Split saved documents into even, bounded ranges, regardless of file count or skew."""
    num_partitions = math.ceil(documents.count() / DOCUMENTS_PER_SORT)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartitionByRange(max(num_partitions, parallelism), "doc")
        if num_partitions > 1
        else documents
    )


def _sort_by_term(postings: DataFrame) -> DataFrame:
    return postings.sortWithinPartitions("term")


def _deduplicate_and_sort_grams(grams: DataFrame) -> DataFrame:
    return grams.distinct().sortWithinPartitions("gram")


def _range_partition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort into evenly sized partitions. Secondary keys let a skewed first key span several."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)


def _drop_bigrams(postings: DataFrame) -> DataFrame:
    return postings.filter(~F.col("term").contains(PAIR_SEPARATOR))

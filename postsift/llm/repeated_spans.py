"""Substring deduplication over sliding windows of sentences, following Raffel et al. (2020).

Spans are hashed map-side, and only hashes and positions are shuffled. A partial aggregation finds
the first document for each hash, and a salted join identifies later occurrences, so even a passage
shared by a third of the corpus is never collected into one task. The texts are then joined once
with the spans to remove.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.arrays import lengths_to_offsets, replace_ranges
from postsift.llm.columns import (
    apply_per_row,
    unwrap_rows,
    sanitize_text,
    with_struct_fields,
)
from postsift.operators.joins import (
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from postsift.session import scratch_folder, written

# A sentence ends at a newline, a full-width terminator, or a terminator followed by whitespace.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*+\s+)""")
_WORD = re.compile(r"\S+")

# Maximum words per chunk of a run-on sentence, so any 51 words include 30 in complete chunks.
_PART_WORDS = 11

_SPANS_SCHEMA = (
    "spans array<struct<hash: binary, first: int, stop: int, is_repeat: boolean>>"
)
_RESULT_SCHEMA = """text string, n_sentences bigint, n_removed_sentences bigint, n_removed_chars bigint,
    removed array<struct<start: bigint, end: bigint>>"""
_MAX_ID = 2**63 - 1
_TEXT_KEY = ["doc", "version"]


@dataclass(frozen=True)
class SpanRule:
    """Minimum lengths for a repeated span of consecutive sentences to count as a duplicate.

    A span needs at least ``sentences`` sentences and ``min_words`` words, since "Yes. No. Maybe."
    can repeat by chance. A span with fewer sentences qualifies if it reaches ``sure_words`` words.

    Only whole sentences are removed, regardless of length. For unpunctuated text, such as
    transcripts, set ``run_on_words`` to split longer sentences into chunks that count as sentences.
    """

    sentences: int = 3
    min_words: int = 20
    sure_words: int = 30
    run_on_words: int | None = None

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.sure_words) < 1:
            raise ValueError(f"all lengths must be at least 1: {self}")

    def spans(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return the shortest qualifying spans that start or end at each sentence.

        Spans are ``first, stop`` pairs. Together they cover every sentence of any longer span.
        """
        count = len(word_counts)
        backward_spans = [
            (count - stop, count - first)
            for first, stop in self._ahead(word_counts[::-1])
        ]
        return sorted({*self._ahead(word_counts), *backward_spans})

    def _ahead(self, word_counts: list[int]) -> list[tuple[int, int]]:
        offsets = lengths_to_offsets(word_counts)
        min_stops, max_stops = (
            offsets.searchsorted(offsets + n) for n in (self.min_words, self.sure_words)
        )
        stops = np.minimum(
            np.maximum(np.arange(len(offsets)) + self.sentences, min_stops), max_stops
        )
        return list(enumerate(stops[stops < len(offsets)].tolist()))


def sentence_bounds(text: str, run_on_words: int | None = None) -> list[int]:
    """Return each sentence's start offset and the final end. Sentences keep trailing whitespace."""
    start = len(text) - len(text.lstrip())
    bounds = [start]
    for end in [
        *(match.end() for match in _SENTENCE_END.finditer(text, start)),
        len(text),
    ]:
        if run_on_words and len(text[start:end].split()) > max(
            run_on_words, _PART_WORDS
        ):
            bounds += _run_on_breaks(text, start, end)
        if end > start:
            bounds.append(start := end)
    return bounds


def _run_on_breaks(text: str, start: int, end: int) -> list[int]:
    """Return split offsets for a run-on sentence using winnowing (Schleimer et al., 2003).

    Splits fall before the minimum-hash word of each window. They depend only on nearby words, so a
    passage is split the same way wherever it appears.
    """
    word_starts = np.fromiter(
        (word.start() for word in _WORD.finditer(text, start, end)), np.int64
    )
    hashes = map(xxhash.xxh32_intdigest, map(str.encode, text[start:end].split()))
    windows = sliding_window_view(np.fromiter(hashes, np.uint32), _PART_WORDS)
    split_idx = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return word_starts[split_idx[split_idx > 0]].tolist()


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from ``text`` every sentence in a span that duplicates an earlier span.

    A span is earlier if it has a smaller ``doc_id`` or appears earlier in the same text. Spans are
    compared by a 128-bit hash of their words, ignoring whitespace differences. Adds
    ``n_sentences``, ``n_removed_sentences``, ``n_removed_chars`` and the ``removed`` ranges, as
    code point offsets into the original text. The rest of the text is unchanged.

    All rows are preserved, even if their text becomes empty. Null texts remain null, and long texts
    are never truncated. A null ``doc_id`` sorts last. Rows with the same id, including duplicate
    rows, are not deduplicated against each other. Existing output columns are overwritten, and
    other columns pass through. Empty input produces empty output.
    """
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64(sanitize_text()).alias("version"),
    )
    result_col = apply_per_row(
        partial(_remove_spans, rule),
        _RESULT_SCHEMA,
        F.make_valid_utf8("row.text"),
        F.col("cuts"),
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        cuts_df = written(_find_duplicate_spans(keyed_df, rule, scratch_dir))
    # Avoid broadcasting cuts_df: it grows with the corpus and is larger than its files suggest.
    # Duplicate rows and identical texts with null ids share a join key; salting handles the skew.
    joined_df = salted_join(
        keyed_df, cuts_df, _TEXT_KEY, find_hot_keys(keyed_df, _TEXT_KEY), "left"
    )
    return unwrap_rows(
        with_struct_fields(joined_df, result_col).drop(*_TEXT_KEY, "cuts")
    )


def _find_duplicate_spans(
    keyed_df: DataFrame, rule: SpanRule, scratch_dir: str
) -> DataFrame:
    """Return ``doc, version, cuts``, where ``cuts`` lists the spans that duplicate earlier ones."""
    spans_col = apply_per_row(
        lambda text: [_hash_spans(text, rule)], _SPANS_SCHEMA, sanitize_text("row.text")
    )
    exploded_df = with_struct_fields(keyed_df, spans_col).select(
        *_TEXT_KEY, F.inline("spans")
    )
    spans_df = written(exploded_df, scratch_dir)
    first_in_doc_df = spans_df.filter("NOT is_repeat")
    hash_counts_df = first_in_doc_df.groupBy("hash").agg(
        F.min("doc").alias("owner"), F.count("*").alias("n")
    )
    shared_hashes_df = written(hash_counts_df.filter("n > 1"), scratch_dir)
    hot_keys = find_hot_keys_from_counts(shared_hashes_df, ["hash"], "n")
    duplicates_df = salted_join(
        first_in_doc_df, shared_hashes_df, ["hash"], hot_keys
    ).filter("doc > owner")
    return (
        duplicates_df.select(*spans_df.columns)
        .union(spans_df.filter("is_repeat"))
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_set(F.array("first", "stop")).alias("cuts"))
    )


def _hash_spans(text: str, rule: SpanRule) -> list[tuple[bytes | None, int, int, bool]]:
    """Return each span's first occurrence in the text, then the merged ranges of its repeats."""
    bounds = sentence_bounds(text, rule.run_on_words)
    sentences = [text[start:end].split() for start, end in pairwise(bounds)]
    normalized = [" ".join(words).encode() for words in sentences]
    first_seen, repeats = {}, []
    for first, stop in rule.spans([len(words) for words in sentences]):
        digest = xxhash.xxh3_128_digest(b" ".join(normalized[first:stop]))
        if digest not in first_seen:
            first_seen[digest] = digest, first, stop, False
        elif repeats and first <= repeats[-1][1]:
            repeats[-1][1] = max(repeats[-1][1], stop)
        else:
            repeats.append([first, stop])
    return [
        *first_seen.values(),
        *((None, first, stop, True) for first, stop in repeats),
    ]


def _remove_spans(
    rule: SpanRule, text: str | None, cuts: list[list[int]] | None
) -> tuple:
    bounds = np.array(sentence_bounds(text or "", rule.run_on_words))
    drop_mask = np.zeros(len(bounds), bool)
    for first, stop in cuts or []:
        drop_mask[first:stop] = True
    ranges = [
        tuple(r)
        for r in bounds[np.diff(drop_mask, prepend=False)].reshape(-1, 2).tolist()
    ]
    cleaned_text = text and replace_ranges(
        text, [(start, end, "") for start, end in ranges]
    )
    return (
        cleaned_text,
        len(bounds) - 1,
        int(drop_mask.sum()),
        sum(end - start for start, end in ranges),
        ranges,
    )

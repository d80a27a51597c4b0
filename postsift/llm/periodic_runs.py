"""Detect and collapse periodic runs (tandem repeats) of words in a text.

A run of period q is a range in which words q positions apart are equal. The positions i in a run
where word i equals word i + q form a match interval. The algorithm searches for these intervals:

1. Periods are grouped into octaves [2^k, 2^(k+1)). For each octave, a document is exploded into
   overlapping tiles, with boundaries spaced so that every match interval contains at least one.
2. Each tile is processed independently. At a boundary, two Z-functions give the forward and
   backward match lengths for all periods of the octave at once (Main and Lorentz, 1984).
3. The resulting fragments are shuffled by document and period, and merged into complete intervals.

A document of n words takes O(n log n) time, however repetitive it is. Only the tiles of long
documents are shuffled, to spread the work across tasks; all others stay in their input partition.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    segment_indices,
    replace_ranges,
)
from postsift.llm.columns import (
    slice_batches,
    apply_per_row,
    unwrap_rows,
    sanitize_text,
    with_struct_fields,
)
from postsift.llm.shingles import text_digest
from postsift.operators.joins import lookup_join
from postsift.session import get_shuffle_partitions

# A tile stores encoded words starting at ``offset`` and covers the boundaries in [first, stop).
_TILES_SCHEMA = "digest binary, octave bigint, offset bigint, first bigint, stop bigint, words binary"
_FRAGMENTS_SCHEMA = "digest binary, period bigint, start bigint, stop bigint"
_RUNS_SCHEMA = "array<struct<start: bigint, period: bigint, length: bigint>>"


@dataclass(frozen=True)
class RunSearch:
    """Finds runs with at least ``min_words`` words and ``min_repeats`` repetitions of their period.

    Each tile covers about ``tile_words`` words, or more if its periods require it. The tile size
    does not affect the result.
    """

    min_repeats: int = 4
    min_words: int = 6
    tile_words: int = 8192

    def __post_init__(self):
        if self.min_repeats < 2 or min(self.min_words, self.tile_words) < 1:
            raise ValueError(
                f"all settings must be positive, and min_repeats at least 2: {self}"
            )

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Add the ``runs`` in each full ``text``, and a ``collapsed`` text without the repetitions.

        Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a
        ``start``, its smallest ``period`` and a maximal ``length``. Runs may overlap or nest, and
        are sorted by start and period. A word is dropped, along with its leading whitespace, if it
        falls after the first period of any run; ``n_dropped_words`` counts these words. The rest of
        the text is unchanged.

        Null and empty texts have no runs and collapse to an empty string. All rows are preserved,
        including duplicates, and no id column is required. Existing output columns are overwritten,
        and other columns pass through, including nulls. Empty input produces empty output.
        """
        keyed_df = docs.select(
            F.struct("*").alias("row"), text_digest().alias("digest")
        )
        joined_df = lookup_join(keyed_df, self.runs(docs), "digest", "left")
        runs_df = joined_df.select(
            "row", F.coalesce("runs", F.array().cast(_RUNS_SCHEMA)).alias("runs")
        )
        schema = "collapsed string, n_dropped_words bigint"
        collapsed_col = apply_per_row(
            _collapse_runs, schema, sanitize_text("row.text"), F.col("runs")
        )
        return unwrap_rows(with_struct_fields(runs_df, collapsed_col))

    def runs(self, docs: DataFrame) -> DataFrame:
        """Return ``digest, runs`` for each distinct text that contains at least one run."""
        window = Window.partitionBy("digest", "period").orderBy("start", "stop")
        prev_max_stop = F.max("stop").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        length = F.max("stop") + F.col("period") - F.min("start")
        min_length = F.greatest(
            F.lit(self.min_words), self.min_repeats * F.col("period")
        )
        return (
            # Duplicate texts produce identical fragments, which are deduplicated before the shuffle.
            self.fragments(docs)
            .distinct()
            .withColumn("after_gap", F.col("start") > prev_max_stop)
            .withColumn("interval", F.count_if("after_gap").over(window))
            .groupBy("digest", "period", "interval")
            .agg(F.min("start").alias("start"), length.alias("length"))
            .filter(F.col("length") >= min_length)
            # The same range also matches at multiples of its period, so keep only the smallest.
            .groupBy("digest", "start", "length")
            .agg(F.min("period").alias("period"))
            .groupBy("digest")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("start", "period", "length"))
                ).alias("runs")
            )
        )

    def fragments(self, docs: DataFrame) -> DataFrame:
        """Return ``digest, period, start, stop`` ranges where each word recurs one period later.

        The fragments cover the match interval of every run. Shorter intervals may be omitted.
        """
        texts_df = docs.select(
            text_digest().alias("digest"), sanitize_text().alias("text")
        )
        is_long = F.octet_length("text") > 8 * self.tile_words
        long_tiles_df = texts_df.filter(is_long).mapInArrow(self._tiles, _TILES_SCHEMA)
        long_tiles_df = long_tiles_df.repartition(
            get_shuffle_partitions(docs.sparkSession)
        )
        short_fragments_df = texts_df.filter(~is_long).mapInArrow(
            lambda batches: self._solved(self._tiles(batches)), _FRAGMENTS_SCHEMA
        )
        return short_fragments_df.union(
            long_tiles_df.mapInArrow(self._solved, _FRAGMENTS_SCHEMA)
        )

    def _stride(self, octave: int) -> int:
        """Return the boundary spacing, a lower bound on a run's match interval in this octave."""
        max_period = (2 << octave) - 1
        return max(self.min_words - max_period, (self.min_repeats - 1) << octave)

    def _tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split documents into tiles, yielding one batch per input slice and octave."""
        for batch in slice_batches(batches, "text"):
            codes, offsets = _encode_words(batch["text"])
            word_counts = np.diff(offsets)
            for octave in count():
                stride = self._stride(octave)
                tile_size = stride * -(-self.tile_words // stride)
                is_long_enough = word_counts >= max(
                    self.min_words, self.min_repeats << octave
                )
                if not is_long_enough.any():
                    break
                doc_idx, tile_in_doc = segment_indices(
                    is_long_enough * -(-word_counts // tile_size)
                )
                first = tile_in_doc * tile_size
                low = np.maximum(first - stride, 0)
                high = np.minimum(
                    first + tile_size + (2 << octave), word_counts[doc_idx]
                )
                tile_idx, word_idx = segment_indices(high - low)
                words = codes[(offsets[doc_idx] + low)[tile_idx] + word_idx]
                yield pa.record_batch(
                    {
                        "digest": batch["digest"].take(doc_idx),
                        "octave": np.full(len(doc_idx), octave),
                        "offset": low,
                        "first": first,
                        "stop": np.minimum(first + tile_size, word_counts[doc_idx]),
                        "words": to_binary_array(
                            words, 4 * lengths_to_offsets(high - low)
                        ).cast(pa.binary()),
                    }
                )

    def _solved(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the fragments found in each batch of tiles."""
        for batch in slice_batches(batches, "words"):
            octaves = batch["octave"].to_numpy()
            for octave in np.unique(octaves).tolist():
                tiles = batch.filter(octaves == octave)
                if fragments := _find_octave_fragments(
                    tiles, octave, self._stride(octave)
                ):
                    tile_idx, period, start, stop = np.array(fragments, np.int64).T
                    offset = tiles["offset"].to_numpy()[tile_idx]
                    columns = [
                        tiles["digest"].take(tile_idx),
                        period,
                        start + offset,
                        stop + offset,
                    ]
                    yield pa.record_batch(
                        columns, ["digest", "period", "start", "stop"]
                    )


def z_function(words: list[int], n_positions: int) -> list[int]:
    """Return the first ``n_positions`` Z-values (prefix match lengths), with 0 at index 0."""
    lengths = [0] * n_positions
    size = len(words)
    left = 0
    right = 0
    for i in range(1, min(n_positions, size)):
        length = min(lengths[i - left], right - i) if i < right else 0
        while i + length < size and words[length] == words[i + length]:
            length += 1
        lengths[i] = length
        if i + length > right:
            left, right = i, i + length
    return lengths


def _find_octave_fragments(
    tiles: pa.RecordBatch, octave: int, stride: int
) -> list[list[int]]:
    """Return ``tile, period, start, stop`` for each fragment, with tile-relative positions."""
    data, offsets = to_byte_buffer(tiles["words"])
    words, offsets = data.view(np.int32), offsets // 4
    first, stop, offset = (
        tiles[name].to_numpy() for name in ("first", "stop", "offset")
    )
    tile_idx, boundary_idx = segment_indices(-(-(stop - first) // stride))
    boundaries = (first - offset)[tile_idx] + boundary_idx * stride
    periods = range(1 << octave, 2 << octave)
    candidates = _candidate_boundaries(
        words, offsets[tile_idx] + boundaries, periods, stride
    )
    fragments, last_fragments = [], {}
    for tile, boundary in zip(
        tile_idx[candidates].tolist(), boundaries[candidates].tolist()
    ):
        tile_words = words[offsets[tile] : offsets[tile + 1]]
        for period, start, end in _intervals_at(tile_words, boundary, periods, stride):
            if (previous := last_fragments.get((tile, period))) and start <= previous[
                -1
            ]:
                previous[-1] = end
            else:
                last_fragments[tile, period] = [tile, period, start, end]
                fragments.append(last_fragments[tile, period])
    return fragments


def _candidate_boundaries(
    words: np.ndarray, boundaries: np.ndarray, periods: range, stride: int
) -> np.ndarray:
    """Return the indices of boundaries that may lie in a match interval at least ``stride`` long.

    Such an interval extends at least half a stride to one side, so a few probes filter out ordinary
    prose. A probe that crosses into an adjacent tile can only cause a false positive.
    """
    shifted_words = words.take(boundaries[:, None] + np.array(periods), mode="clip")
    boundary_idx, period_idx = np.nonzero(shifted_words == words[boundaries, None])

    def matches_at(shift: int) -> np.ndarray:
        pos = boundaries[boundary_idx] + shift
        return words.take(pos, mode="clip") == words.take(
            pos + periods[0] + period_idx, mode="clip"
        )

    half = (stride - 1) // 2
    quarter = (stride - 1) // 4
    is_candidate = matches_at(half) & matches_at(quarter) | matches_at(
        -half
    ) & matches_at(-quarter)
    return np.unique(boundary_idx[is_candidate])


def _intervals_at(
    words: np.ndarray, boundary: int, periods: range, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``period, start, stop`` for the match intervals that contain ``boundary``.

    Intervals are clipped to the adjacent boundaries. A run's clipped interval is still at least one
    stride long, so shorter intervals are skipped.
    """
    forward_z = z_function(
        words[boundary : boundary + stride + periods.stop].tolist(), periods.stop
    )
    # Backward pass: words before the boundary, a sentinel, then words before its largest shift.
    low = max(boundary - stride + 1, 0)
    high = min(boundary + periods.stop, len(words))
    reversed_words = words[low:high][::-1].tolist()
    reversed_words = [*reversed_words[high - boundary :], -1, *reversed_words]
    zero_shift_idx = high - low + 1
    backward_z = z_function(reversed_words, zero_shift_idx)
    for period in periods:
        forward_len = min(forward_z[period], stride)
        backward_len = backward_z[zero_shift_idx - period] if forward_len else 0
        if backward_len + forward_len >= stride:
            yield period, boundary - backward_len, boundary + forward_len


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-whitespace mask and the word start positions for concatenated texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_separator = np.concatenate([[True], ~in_word])
    follows_separator[offsets] = True
    return in_word, np.flatnonzero(in_word & follows_separator[:-1])


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words of all texts, returning the codes and each text's offset."""
    data, offsets = to_byte_buffer(texts)
    in_word, starts = _find_word_boundaries(data, offsets)
    lengths = np.add.reduceat(in_word, starts, dtype=np.int64)
    codes = (
        to_binary_array(data[in_word], lengths_to_offsets(lengths))
        .dictionary_encode()
        .indices
    )
    return codes.to_numpy(), starts.searchsorted(offsets)


def _collapse_runs(text: str, runs: list[dict]) -> tuple[str, int]:
    if not runs:
        return text, 0
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word, starts = _find_word_boundaries(code_points, np.array([0]))
    ends = starts + np.add.reduceat(in_word, starts, dtype=np.int64)
    drop_mask = np.zeros(len(starts) + 1, bool)
    for run in runs:
        drop_mask[run["start"] + run["period"] : run["start"] + run["length"]] = True
    # Each range extends from the end of the last retained word to the end of the last dropped word.
    drop_ranges = ends[np.diff(drop_mask)].reshape(-1, 2).tolist()
    return replace_ranges(text, [(start, end, "") for start, end in drop_ranges]), int(
        drop_mask.sum()
    )

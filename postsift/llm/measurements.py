"""Text statistics for the quality rules, computed with vectorized operations on slices of texts."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postsift.llm.arrays import to_byte_buffer
from postsift.llm.columns import apply_per_slice, sanitize_text, with_struct_fields

_WHITESPACE = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_LETTER = "[^[:digit:][:punct:]]"
_BULLET = "[•‣◦●▪*-]"
_ELLIPSIS = r"(\.\.\.|…)"
_TERMINAL_PUNCTUATION = """[.!?"'”’»。！？]"""


class Measurements(NamedTuple):
    """Per-text statistics.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.
    """

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # any of #*$%&|<>
    n_dup_lines: int  # lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a word trigram that occurs more than once
    top_word_count: int  # occurrences of the most frequent word
    n_letter_words: (
        int  # words with a character other than ASCII digits and punctuation
    )
    n_upper: int  # A to Z
    n_digits: int  # 0 to 9
    n_braces: int
    n_ellipses: int
    n_replacements: int  # U+FFFD replacement characters, which indicate encoding errors
    n_placeholders: int  # "lorem ipsum"
    n_lines: int
    line_bytes: int
    dup_line_bytes: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_finished_lines: int  # lines ending in terminal punctuation


def with_measurements(docs: DataFrame) -> DataFrame:
    """Add the ``Measurements`` columns, computed on the full text; all are 0 for null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in Measurements._fields)
    return with_struct_fields(
        docs, apply_per_slice(_measure_slice, schema, sanitize_text())
    )


class _TextSegments:
    """Dictionary-encoded words or lines from a slice of texts, excluding blank segments."""

    def __init__(self, segment_lists: pa.ListArray):
        segments = segment_lists.flatten().dictionary_encode()
        self._texts = len(segment_lists)
        self._trimmed = pc.ascii_trim_whitespace(segments.dictionary)
        codes = segments.indices.to_numpy()
        non_blank = pc.binary_length(self._trimmed).to_numpy()[codes] > 0
        self._codes = codes[non_blank]
        self._owners = segment_lists.value_parent_indices().to_numpy()[non_blank]
        self.sizes = pc.binary_length(segments.dictionary).to_numpy()[self._codes]
        # Identical segments share an id within a text, but never across texts.
        self.ids = _pair_ids(self._owners, self._codes)

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-segment ``values`` for each text, or count its segments if none are given."""
        return np.bincount(self._owners, values, self._texts).astype(np.int64)

    def greatest(self, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(self._texts, np.int64)
        np.maximum.at(max_values, self._owners, values)
        return max_values

    def matching(self, pattern: str) -> np.ndarray:
        """Count the trimmed segments of each text that contain a match for ``pattern``."""
        matches = pc.match_substring_regex(self._trimmed, pattern).to_numpy(
            zero_copy_only=False
        )
        return self.total(matches[self._codes])


def _measure_slice(texts: pa.Array) -> Measurements:
    """Compute the measurements for a slice of texts, with one array per field."""

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return byte_counts[:, list(byte_values)].sum(axis=1)

    data, offsets = to_byte_buffer(texts)
    bin_indices = np.repeat(256 * np.arange(len(texts)), np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    is_duplicate_line = pd.Index(lines.ids).duplicated()
    return Measurements(
        n_words=words.total(),
        word_chars=np.diff(offsets) - count_bytes(_WHITESPACE + _CONTINUATION_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=lines.total(is_duplicate_line),
        n_repeat_words=words.total(_repeated_window_mask(words.ids)),
        top_word_count=words.greatest(np.bincount(words.ids)[words.ids]),
        n_letter_words=words.matching(_LETTER),
        n_upper=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
        n_braces=count_bytes(b"{}"),
        n_ellipses=pc.count_substring_regex(texts, _ELLIPSIS).to_numpy(),
        n_replacements=pc.count_substring_regex(texts, "�").to_numpy(),
        n_placeholders=pc.count_substring_regex(
            pc.ascii_lower(texts), "lorem ipsum"
        ).to_numpy(),
        n_lines=lines.total(),
        line_bytes=lines.total(lines.sizes),
        dup_line_bytes=lines.total(lines.sizes * is_duplicate_line),
        n_bullet_lines=lines.matching(f"^{_BULLET}"),
        n_ellipsis_lines=lines.matching(f"{_ELLIPSIS}$"),
        n_finished_lines=lines.matching(f"{_TERMINAL_PUNCTUATION}$"),
    )


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return pd.factorize(first.astype(np.int64) << 32 | second)[0]


def _repeated_window_mask(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated trigram.

    Texts never share word ids, so a trigram that crosses a text boundary cannot repeat.
    """
    if len(word_ids) < 3:
        return np.zeros(len(word_ids), bool)
    trigram_ids = _pair_ids(_pair_ids(word_ids[:-2], word_ids[1:-1]), word_ids[2:])
    return np.convolve(np.bincount(trigram_ids)[trigram_ids] > 1, [1.0, 1.0, 1.0]) > 0

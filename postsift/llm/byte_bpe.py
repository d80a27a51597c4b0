"""A byte-level BPE tokenizer that encodes batches of text by forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, so every encoding has
a token boundary between them. These boundaries, together with those of the pre-tokenizer regex,
split a batch into short fragments. Each distinct fragment is encoded once, independently, and the
results are concatenated.
"""

import json
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from postsift.llm.arrays import (
    CharacterTable,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    to_list_array,
)

# Tokenizer files store these bytes unescaped and map all others to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_ESCAPES = dict(zip(sorted({*range(256)} - {*_PRINTABLE}), range(256, 512)))
_UNESCAPES = {code: byte for byte, code in _ESCAPES.items()}

_CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")
_LETTER, _NUMBER, _OTHER, _WHITE = range(4)
_NO_MERGE = np.iinfo(np.uint32).max


def _character_class(character: str) -> int:
    """Classify a character by probing ``tokenizers``, so that both use the same Unicode version."""
    split = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (c for c, sample in samples.items() if len(split(sample + character)) == 1),
        _WHITE,
    )


class ByteBpe:
    """Byte-level BPE encoder and decoder, built from a ``tokenizers`` JSON ``definition``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        tokens = {
            i: token.translate(_UNESCAPES).encode("latin-1")
            for token, i in vocab.items()
        }
        self._definition = definition
        self._classes = CharacterTable(_character_class)
        self._specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocab[chr(_ESCAPES.get(b, b))] for b in range(256)], "i4"
        )
        self._pairs = pd.Index([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._forced = np.ones(2**16, bool)
        self._forced[
            [a << 8 | b for token in tokens.values() for a, b in pairwise(token)]
        ] = False
        tokens |= {i: content for content, i in self._specials.items()}
        self._tokens = pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. A special token's literal text encodes as that token."""
        data, offsets = to_byte_buffer(texts)
        splits = self.cuts(data, offsets)
        fragments = to_binary_array(data, splits).dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return to_list_array(
            encoded.values, encoded.offsets.to_numpy()[splits.searchsorted(offsets)]
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list, skipping null and unknown ids. Truncated characters become U+FFFD."""
        empty_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
        )
        texts = pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(ids.value_lengths().fill_null(0))),
            b"",
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets in ``data``, the concatenated texts, that no token can span."""
        special_spans = self._find_specials(data, offsets)
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[[*offsets, *(pos for span in special_spans for pos in span)]] = True
        is_split = self._word_boundaries(data, is_edge)
        is_split[1:-1] |= self._forced.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return np.flatnonzero(is_split)

    def _find_specials(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        patterns = map(re.escape, sorted(self._specials, key=len, reverse=True))
        find = re.compile(b"|".join(patterns) or b"(?!)").finditer
        return [
            m.span()
            for bounds in pairwise(offsets.tolist())
            for m in find(data.data, *bounds)
        ]

    def _word_boundaries(self, data: np.ndarray, is_edge: np.ndarray) -> np.ndarray:
        """Mark pre-tokenizer splits between runs of letters, numbers, symbols and whitespace."""
        classes = (
            self._classes(bytes(range(128)).decode())
            .astype("i1")
            .take(data, mode="clip")
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        char_indices = np.cumsum(data[non_ascii] >= 0xC0) - 1
        classes[non_ascii] = self._classes(data[non_ascii].tobytes().decode())[
            char_indices
        ]
        is_split = is_edge.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word; a space is prepended to the word.
        last_whitespace = (classes == _WHITE) & is_split[1:] & ~is_edge[1:]
        is_split[1:] &= ~(last_whitespace & (data == ord(" ")))
        while (is_continuation := last_whitespace & (data & 0xC0 == 0x80)).any():
            last_whitespace = (last_whitespace & ~is_continuation) | np.roll(
                is_continuation, -1
            )
        is_split[:-1] |= last_whitespace

        for start, end in (match.span() for match in _CONTRACTION.finditer(data.data)):
            if is_split[start] and not (is_edge[start + 1] or is_edge[end - 1]):
                is_split[start + 1], is_split[end] = False, True
        return is_split

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode short fragments in one batch, and the rare long or special ones individually."""
        is_special = pc.is_in(fragments, pa.array(list(self._specials), fragments.type))
        use_fallback = pc.or_(is_special, pc.greater(pc.binary_length(fragments), 128))
        batch_ids = self._merge(
            *to_byte_buffer(fragments.filter(pc.invert(use_fallback)))
        )
        fallback_ids = [
            self._encode_alone(f) for f in fragments.filter(use_fallback).to_pylist()
        ]
        encoded = pa.concat_arrays([batch_ids, pa.array(fallback_ids, batch_ids.type)])
        return encoded.take(pc.subtract(pc.rank(use_fallback), 1))

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Run BPE: each iteration merges all occurrences of every fragment's best-ranked pair."""
        ids = self._byte_ids.take(data)
        fragment_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        ranks = np.empty(len(ids), np.uint32)
        unranked = np.arange(len(ids))
        finished = [(ids[:0], fragment_ids[:0])]
        while len(ids):
            pairs = ids[unranked].astype(np.int64) << 32 | ids.take(
                unranked + 1, mode="clip"
            )
            ranks[unranked] = self._pairs.get_indexer(pairs)
            starts = np.flatnonzero(
                np.concatenate([[True], fragment_ids[1:] != fragment_ids[:-1]])
            )
            ranks[starts - 1] = _NO_MERGE
            best = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            active = best != _NO_MERGE
            finished.append((ids[~active], fragment_ids[~active]))

            # Where occurrences overlap, as in "aaaa", merge every second one.
            merge_pos = np.flatnonzero(active & (ranks == best))
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_pos, prepend=-2) > 1, merge_pos, 0)
            )
            merge_pos = merge_pos[(merge_pos - run_starts) & 1 == 0]
            ids[merge_pos], active[merge_pos + 1] = (
                self._merged[ranks[merge_pos]],
                False,
            )
            changed = np.zeros(len(ids), bool)
            changed[merge_pos] = changed[merge_pos - 1] = True
            remaining = np.flatnonzero(active)
            ids = ids[remaining]
            fragment_ids = fragment_ids[remaining]
            ranks = ranks[remaining]
            unranked = np.flatnonzero(changed[remaining])
        ids, fragment_ids = map(np.concatenate, zip(*finished))
        lengths = np.bincount(fragment_ids, minlength=len(offsets) - 1)
        return to_list_array(
            ids[fragment_ids.argsort(kind="stable")], lengths_to_offsets(lengths)
        )

    def _encode_alone(self, fragment: bytes) -> list[int]:
        if fragment in self._specials:
            return [self._specials[fragment]]
        return [
            t.id
            for t in self._model.tokenize(
                fragment.decode("latin-1").translate(_ESCAPES)
            )
        ]

    @cached_property
    def _model(self) -> "tokenizers.models.BPE":
        return tokenizers.Tokenizer.from_str(self._definition).model


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )

"""Small NumPy and Arrow helpers for use inside tasks."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive pieces of these lengths, its piece and its place in it."""
    pieces = np.repeat(np.arange(len(lengths)), lengths)
    return pieces, np.arange(len(pieces)) - lengths_to_offsets(lengths)[pieces]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of null-free lists, end to end, and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of null-free texts, end to end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of ``as_bytes``: the memory of ``data`` cut at ``offsets``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class CharacterTable:
    """Applies a function to all characters of a text, asking it once about each character."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._known = np.empty(0, np.int32)

    def __call__(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if (missing := int(codes.max(initial=0)) + 1 - len(self._known)) > 0:
            self._known = np.pad(self._known, (0, missing), constant_values=-1)
        values = self._known.take(codes)
        if values.min(initial=0) >= 0:
            return values
        for code in np.unique(codes[values < 0]):
            self._known[code] = self._function(chr(code))
        return self._known.take(codes)


def replace_ranges(text: str, ranges: Iterable[tuple[int, int, str]]) -> str:
    """``text`` with each ``start, end, replacement`` applied; overlapping ranges count as one."""
    pieces, done = [], 0
    for start, end, replacement in sorted(ranges, key=lambda r: (r[0], -r[1])):
        if start >= done:
            pieces += text[done:start], replacement
        done = max(done, end)
    return "".join(pieces) + text[done:]

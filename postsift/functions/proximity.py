"""Exact and sloppy phrase frequencies within a field.

``positions`` contains one ascending list of token positions per phrase term, in phrase order.
"""

import heapq
import math
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def phrase_frequency(positions: Column) -> Column:
    """Count the occurrences of the exact phrase, including overlapping ones."""
    starts = F.transform(
        positions,
        lambda term_positions, offset: F.transform(
            term_positions, lambda p: p - offset
        ),
    )
    return F.size(F.aggregate(starts, positions[0], F.array_intersect))


def sloppy_frequency(positions: Column, slop: Column) -> Column:
    """Sum ``1 / (1 + distance)`` over the first term's occurrences that match within ``slop``.

    An alignment assigns each term a distinct position. Its distance is the range of the phrase
    starts implied by those positions: 0 for an exact phrase and 2 for two transposed terms. Each
    occurrence of the first term is scored by its minimum-distance alignment.
    """
    return F.arrow_udf(_sloppy_frequencies, "double")(positions, slop)


def _sloppy_frequencies(fields: pa.Array, slops: pa.Array) -> pa.Array:
    rows = zip(fields.to_pylist(), slops.to_pylist())
    return pa.array(
        [
            positions and _sweep_sloppy_matches(positions, slop)
            for positions, slop in rows
        ],
        pa.float64(),
    )


def _sweep_sloppy_matches(positions: list[list[int]], slop: int) -> float:
    """Compute sloppy frequency by sweeping the first term's positions (the anchors) in order.

    Runs in near-linear time in the field length. The best alignment of the other terms is computed
    once per candidate start. Its distance is a lower bound for any anchor using that start, so a
    min-heap of these bounds lets each anchor check only the few starts that could improve on its
    best distance.
    """
    starts = sorted(
        {
            p - offset
            for offset, term_positions in enumerate(positions)
            for p in term_positions
        },
        reverse=True,
    )
    heap, frequency = [], 0.0
    for anchor in positions[0]:
        while starts and starts[-1] <= anchor:
            start = starts.pop()
            heapq.heappush(heap, (_latest_start(positions, start) - start, -start))
        min_distance, visited = slop + 1, []
        while heap and heap[0][0] < min_distance:
            lower_bound, start = heap[0][0], -heap[0][1]
            if anchor - start > lower_bound:
                heapq.heapreplace(heap, (anchor - start, -start))
            else:
                visited.append(heapq.heappop(heap))
                min_distance = min(
                    min_distance,
                    max(anchor, _latest_start(positions, start, anchor)) - start,
                )
        for entry in visited:
            heapq.heappush(heap, entry)
        frequency += 1 / (1 + min_distance) if min_distance <= slop else 0
    return frequency


def _latest_start(
    positions: list[list[int]], start: int, anchor: int | None = None
) -> float:
    """Greedily align the terms after the first and return the largest implied phrase start.

    Each term takes its first unused position that implies a start at or after ``start``. Returns
    infinity if a term has no such position.
    """
    used_positions, max_start = {anchor}, start
    for offset, term_positions in enumerate(positions[1:], start=1):
        idx = bisect_left(term_positions, start + offset)
        while idx < len(term_positions) and term_positions[idx] in used_positions:
            idx += 1
        if idx == len(term_positions):
            return math.inf
        used_positions.add(term_positions[idx])
        max_start = max(max_start, term_positions[idx] - offset)
    return max_start

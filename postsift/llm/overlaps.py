"""Task-local helpers to compute pairwise set overlaps between two small groups and aggregate links."""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

from postsift.llm.arrays import flatten_lists, lengths_to_offsets, segment_indices
from postsift.operators.components import find_component_roots

LINKS_SCHEMA = "node bigint, root bigint, links bigint"

# Maximum entries per matrix in one multiplication; float32 counts are exact in this range.
_MATRIX_ENTRIES = 2**21
# Approximate cost of counting one pair individually, measured in matrix product entries.
_PAIR_COST = 1024


def count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of each list in ``left`` with each list in ``right``.

    Frequent values are counted by matrix multiplication, and rare values by enumerating pairs.
    """
    (left_values, left_lengths), (right_values, right_lengths) = flatten_lists(
        left
    ), flatten_lists(right)
    all_codes, unique_values = pd.factorize(np.concatenate([left_values, right_values]))
    row_indices = segment_indices(left_lengths)[0], segment_indices(right_lengths)[0]
    sides = list(
        zip(
            row_indices,
            np.split(all_codes, [len(left_values)]),
            (len(left), len(right)),
        )
    )
    frequencies = [
        np.bincount(codes, minlength=len(unique_values)) for _, codes, _ in sides
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    is_frequent = frequencies[0] * frequencies[1] * _PAIR_COST > overlaps.size

    (rows, codes, _), (right_rows, right_codes, _) = sides
    postings = right_rows[right_codes.argsort()]
    posting_offsets = lengths_to_offsets(frequencies[1])
    pair_counts = np.where(is_frequent, 0, frequencies[1])[codes]
    n_chunks = 1 + pair_counts.sum() // _MATRIX_ENTRIES
    for chunk in np.array_split(np.flatnonzero(pair_counts), n_chunks):
        entry_idx, posting_idx = segment_indices(pair_counts[chunk])
        columns = postings[posting_offsets[codes[chunk]][entry_idx] + posting_idx]
        np.add.at(overlaps.ravel(), rows[chunk][entry_idx] * len(right) + columns, 1)

    code_to_column = np.where(is_frequent, is_frequent.cumsum() - 1, -1)
    n_columns = np.count_nonzero(is_frequent)
    block_size = max(_MATRIX_ENTRIES // max(*overlaps.shape, 1), 1)
    for start in range(0, n_columns, block_size):
        stop = min(start + block_size, n_columns)
        matrices = []
        for rows, codes, n_rows in sides:
            columns = code_to_column[codes]
            in_block = (columns >= start) & (columns < stop)
            matrices.append(np.zeros((n_rows, stop - start), np.float32))
            matrices[-1][rows[in_block], columns[in_block] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int32)
    return overlaps


def aggregate_links(sets: pa.Table, edge_batches: Iterable[np.ndarray]) -> pa.Table:
    """Return a ``LINKS_SCHEMA`` row for each linked node in ``sets``.

    ``root`` is the root of the node's connected component, so the ``node, root`` pairs form a
    spanning forest. ``links`` is the sum of its neighbours' ``copies``.

    Each column of a batch is an edge, given as two row indices into ``sets``. Edges must be unique.
    """
    nodes = sets["node"].to_numpy()
    copies = sets["copies"].to_numpy()
    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    for edges in edge_batches:
        link_counts += np.bincount(
            edges.ravel(), copies[edges[::-1]].ravel(), len(sets)
        ).astype(np.int64)
        root_edges = roots[edges]
        roots = find_component_roots(
            len(sets), root_edges[:, root_edges[0] != root_edges[1]]
        )[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )

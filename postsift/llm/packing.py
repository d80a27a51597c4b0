"""Pack documents into fixed-capacity training sequences with little padding.

Texts are randomly assigned to groups of bounded size, so each group reflects the length
distribution of the corpus. Each group is then tokenized and packed independently, with no further
shuffling or persistence:

1. Only documents longer than a sequence are split, and the pieces are bin-packed with first-fit
   decreasing.
2. The least-filled sequences are removed, and their pieces are split to fill gaps in the others.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.llm.arrays import (
    to_binary_array,
    flatten_lists,
    lengths_to_offsets,
    segment_indices,
)
from postsift.llm.byte_bpe import ByteBpe
from postsift.llm.columns import slice_batches, sanitize_text
from postsift.llm.planes import ID_DTYPE
from postsift.operators.joins import find_hot_keys
from postsift.session import get_shuffle_partitions

DEFAULT_CAPACITY = 2048

# Per-row overhead added to the text size, so empty documents also count towards the group size.
_ROW_BYTES = 128
_PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, ids binary"""


@dataclass(frozen=True)
class Packer:
    """Pack documents, each terminated by ``end_id``, into sequences of up to ``capacity`` token ids.

    Documents are never split to fill a gap smaller than ``min_gap`` ids, so ``min_gap = capacity``
    disables gap filling. Each group holds about ``group_bytes`` of text, and ``seed`` controls the
    group assignment.
    """

    capacity: int = DEFAULT_CAPACITY
    end_id: int = 1
    min_gap: int = 16
    group_bytes: int = 2**22
    seed: int = 0

    def __post_init__(self):
        if min(self.capacity, self.min_gap, self.group_bytes) < 1:
            raise ValueError(
                f"capacity, min_gap and group_bytes must be positive: {self}"
            )

    def pack(self, docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
        """Return one row per document piece, with every token in exactly one piece.

        A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``,
        and is placed at ``offset`` in ``sequence_id``. Pieces in a sequence are contiguous from
        offset 0. ``ids`` holds the token ids as ``ID_DTYPE`` bytes, with ``ids_crc32`` as a checksum.

        Texts are never truncated, and null or empty text yields only the end id. Duplicate rows are
        packed separately, a null ``doc_id`` stays null, other columns are dropped, and empty input
        returns no rows. Length ties are broken by ``doc_id``. If ``doc_id`` is unique, the result is
        independent of the input partitioning.
        """
        texts_df = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        total_bytes = docs.agg(
            F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)
        ).first()[0]
        n_groups = math.ceil((total_bytes or 1) / self.group_bytes)
        key_hash = F.xxhash64("doc_id")
        # Salt hot keys with a unique row id so their rows don't all hash to the same group.
        salt = F.when(
            key_hash.isin(find_hot_keys(texts_df, ["doc_id"])),
            F.monotonically_increasing_id(),
        )
        group_id = F.pmod(F.xxhash64(F.lit(self.seed), key_hash, salt), F.lit(n_groups))
        return (
            texts_df.withColumn("group", group_id.cast("int"))
            # Assign groups round-robin; hash partitioning would give some tasks several and others none.
            .repartitionById(
                min(n_groups, get_shuffle_partitions(docs.sparkSession)), "group"
            )
            .groupBy("group")
            .applyInArrow(
                lambda group_docs: self._pack_group(group_docs, tokenizer),
                _PIECES_SCHEMA,
            )
            .select(
                *(
                    "doc_id",
                    "start",
                    "length",
                    F.crc32("ids").alias("ids_crc32"),
                    "doc_tokens",
                ),
                *("sequence_id", "offset", "ids"),
            )
        )

    def place(
        self, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split and bin-pack documents; return piece lengths, sequences and offsets in document order."""
        doc_idx, piece_idx = segment_indices(-(-doc_lengths // self.capacity))
        lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * self.capacity, self.capacity
        )
        longest_first = np.argsort(-lengths, kind="stable")
        placements = np.empty((len(lengths), 2), np.int64)
        placements[longest_first] = first_fit(
            lengths[longest_first].tolist(), self.capacity
        )
        return self._gaps_filled(lengths, *placements.T)

    def _gaps_filled(
        self, lengths: np.ndarray, bins: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Redistribute as many of the least-filled bins as fit into the others' gaps, largest gap first."""
        used = np.bincount(bins, lengths).astype(np.int64)
        gaps = np.where(self.capacity - used >= self.min_gap, self.capacity - used, 0)
        bins_by_usage = np.argsort(used, kind="stable")
        n_src_bins = np.count_nonzero(
            np.cumsum((used + gaps)[bins_by_usage]) <= gaps.sum()
        )
        src_bins, dst_bins = np.split(bins_by_usage, [n_src_bins])
        is_moved = np.isin(bins, src_bins)
        # Treat the moved pieces as one contiguous range and split it at every gap boundary.
        piece_starts = lengths_to_offsets(lengths * is_moved)
        gap_starts = lengths_to_offsets(gaps[dst_bins])
        splits = np.union1d(piece_starts, gap_starts[gap_starts < piece_starts[-1]])
        piece_idx, gap_idx = (
            starts.searchsorted(splits[:-1], "right") - 1
            for starts in (piece_starts, gap_starts)
        )
        moved = (
            piece_idx,
            np.diff(splits),
            dst_bins[gap_idx],
            used[dst_bins[gap_idx]] + splits[:-1] - gap_starts[gap_idx],
        )
        unmoved = np.stack([np.arange(len(lengths)), lengths, bins, offsets])[
            :, ~is_moved
        ]
        pieces = np.hstack([unmoved, moved])
        return tuple(pieces[1:, pieces[0].argsort(kind="stable")])

    def _pack_group(self, docs: pa.Table, tokenizer: ByteBpe) -> pa.Table:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded = [
            tokenizer.encode(batch["text"])
            for batch in slice_batches(docs.to_batches(), "text")
        ]
        token_ids, token_counts = flatten_lists(pa.concat_arrays(encoded))
        token_ids = np.insert(
            token_ids.astype(ID_DTYPE), np.cumsum(token_counts), self.end_id
        )
        doc_starts = lengths_to_offsets(token_counts + 1)
        lengths, bins, offsets = self.place(np.diff(doc_starts))
        piece_starts = lengths_to_offsets(lengths)
        doc_idx = doc_starts.searchsorted(piece_starts[:-1], "right") - 1
        return pa.table(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": piece_starts[:-1] - doc_starts[doc_idx],
                "length": lengths,
                "doc_tokens": np.diff(doc_starts)[doc_idx],
                "sequence_id": docs["group"][0].as_py() << 32 | bins,
                "offset": offsets,
                "ids": to_binary_array(
                    token_ids, token_ids.itemsize * piece_starts
                ).cast(pa.binary()),
            }
        )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the first bin it fits and return the (bin, offset) pairs.

    Bins are the leaves of a tournament tree whose internal nodes store the maximum free space in
    their subtree, so finding and updating a bin both take logarithmic time.
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    placements = []
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - n_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def assemble_sequences(
    packed_df: DataFrame, capacity: int = DEFAULT_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of ``Packer.pack`` into ``sequence_id, n_tokens, offsets, ids`` rows.

    ``offsets`` holds the start of each piece, for building attention masks. ``ids`` is padded to
    ``capacity`` unless the sequence length is a power of two, in which case it already fits a
    shorter batch. Only piece placements and token ids are read, so null or duplicate document ids
    and extra columns have no effect. Empty input returns no sequences.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    pad_bytes = F.lit(np.array(pad_id, ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids, (padded_length * ID_DTYPE.itemsize).cast("int"), pad_bytes
        ).alias("ids"),
    )

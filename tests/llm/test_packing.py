import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsift.llm import packing
from postsift.llm.packing import Packer
from tests.llm import brute_force
from tests.llm.corpus import documents, prose
from tests.support import get_physical_plan, rows


@given(st.lists(st.integers(1, 20), max_size=70))
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
def test_tournament_tree_first_fit_matches_brute_force(lengths):
    assert packing.first_fit(lengths, 20) == brute_force.first_fit(lengths, 20)


def test_rejects_segment_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        packing.first_fit([3, 21], 20)


def test_segments_are_placed_longest_first_with_ties_in_input_order():
    lengths, sequences, offsets = Packer(capacity=10).place(np.array([3, 7, 3, 5, 2]))
    assert lengths.tolist() == [3, 7, 3, 5, 2]
    assert list(zip(sequences, offsets)) == [(0, 7), (0, 0), (1, 5), (1, 0), (1, 8)]


@given(
    st.lists(st.integers(1, 70), min_size=1, max_size=60), st.sampled_from([1, 4, 20])
)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
def test_segments_cover_documents_and_sequences_without_gaps(sizes, min_gap):
    lengths, sequences, offsets = Packer(capacity=20, min_gap=min_gap).place(
        np.array(sizes)
    )
    assert lengths.min() > 0 and lengths.sum() == sum(sizes)
    assert {*np.cumsum(sizes)} <= {*lengths.cumsum()}
    tokens_per_sequence = Counter()
    for offset, sequence, length in sorted(zip(offsets, sequences, lengths)):
        assert offset == tokens_per_sequence[sequence] <= 20 - length
        tokens_per_sequence[sequence] += length
    if min_gap == 1:
        assert len(tokens_per_sequence) == math.ceil(sum(sizes) / 20)
    if min_gap == 20:
        assert len(lengths) == sum(math.ceil(size / 20) for size in sizes)


@pytest.mark.parametrize(
    "least, most", [(1050, 1150), (690, 700), (1025, 1025), (2030, 2047)]
)
def test_padding_stays_low_for_adversarial_lengths(least, most):
    sizes = np.random.default_rng(0).integers(least, most + 1, 1_500)
    _, sequences, _ = Packer().place(sizes)
    assert sizes.sum() > 0.99 * len(set(sequences)) * packing.DEFAULT_CAPACITY


def test_groups_depend_on_seed_but_not_partitioning(spark, tokenizer):
    docs = documents(spark, [prose(n, n % 7, 2) for n in range(600)])
    baseline, repartitioned, reseeded = (
        rows(
            Packer(64, group_bytes=20_000, seed=seed).pack(
                docs.repartition(num_partitions), tokenizer
            )
        )
        for num_partitions, seed in [(1, 0), (5, 0), (5, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_duplicate_rows_are_distributed_across_all_groups(spark, tokenizer):
    duplicates = spark.range(1_000).selectExpr(
        "bigint(NULL) AS doc_id", "'same' AS text"
    )
    packed = Packer(64, group_bytes=13_200).pack(duplicates, tokenizer)
    sizes = (
        packed.groupBy(F.shiftright("sequence_id", 32))
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert len(sizes) == 10 and sum(sizes) == 1_000 and max(sizes) < 150
    assert get_physical_plan(packed).count("Exchange") == 1


def test_assembled_sequences_preserve_document_tokens(
    spark, tokenizer, library_tokenizer
):
    texts = [None, "", *(prose(n, n % 5 + 1, 3) for n in range(40)), *[" a" * 17] * 40]
    packed = Packer(32, min_gap=2, group_bytes=2_000).pack(
        documents(spark, texts), tokenizer
    )
    assert packed.filter("start % 32 > 0").count() > 0
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed, 32, pad_id=9).collect()
    }

    reconstructed = [[] for _ in texts]
    for segment in packed.orderBy("start").collect():
        sequence = sequences[segment.sequence_id]
        ids = np.frombuffer(sequence.ids, packing.ID_DTYPE)
        assert segment.offset in sequence.offsets and set(ids[sequence.n_tokens :]) <= {
            9
        }
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 32
        )
        reconstructed[segment.doc_id] += ids[
            segment.offset : segment.offset + segment.length
        ].tolist()
    assert reconstructed == [
        [*library_tokenizer.encode(text or "").ids, 1] for text in texts
    ]

import random
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from postsift.llm import crowds
from postsift.llm.jaccard_join import JaccardJoin
from postsift.llm.overlaps import count_overlaps
from postsift.llm.shingles import build_ordered_shingle_sets
from postsift.session import written
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, documents, prose, words
from tests.support import assert_same_rows, rows


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate documents by chaining small edits, so many pairs fall near the threshold.

    Some documents also share a boilerplate passage.
    """
    rng, texts = random.Random(seed), [None, None, " "]
    for cluster_id in range(14):
        versions = [words((seed * 100 + cluster_id), rng.choice([3, 8, 30, 60, 120]))]
        versions[0] += words("passage", rng.choice([0, 0, 20, 90]))
        for _ in range(rng.choice([1, 3, 40])):
            version = list(rng.choice(versions))
            pos = rng.randrange(len(version) + 1)
            version[pos : pos + rng.randint(0, 1)] = rng.choice(
                [[], ["new"], ["Other", "new"]]
            )
            versions.append(version)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return [
        (None if n % 41 == 0 else n // 2 if n < 9 else n, text)
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_bytes=5_000, cell_sets=4, cell_shingles=400, band_sets=6),
        JaccardJoin(width=2, percent=55, cell_sets=16),
    ],
    ids=["default", "tiny parts", "other threshold"],
)
def test_components_and_links_match_brute_force(no_broadcast, join):
    docs = make_near_duplicates(join.cell_sets)
    expected = brute_force.jaccard_components(docs, join.width, join.percent)
    assert len({row[3] for row in expected}) > 10
    assert_same_rows(join.components(documents(no_broadcast, docs)), expected)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    base = words("whole", 104)
    other = words("other", 104)
    texts = [base[:68], base[:84], base, other, other[:83]]
    docs_df = documents(spark, [" ".join(text) for text in texts])
    expected = [
        (0, 64, 0, 1),
        (1, 80, 0, 2),
        (2, 100, 0, 1),
        (3, 100, 3, 0),
        (4, 79, 4, 0),
    ]
    assert rows(JaccardJoin().components(docs_df)) == expected
    assert rows(JaccardJoin().deduplicate(docs_df).select("doc_id")) == [
        (0,),
        (3,),
        (4,),
    ]


def crowd(count: int, edits: int) -> list[str]:
    """Generate near-duplicates of a 200-word text, each with ``edits`` unique substitutions."""
    rng, texts = random.Random(edits), []
    for doc_index in range(count):
        text = words("crowd", 200)
        for pos in rng.sample(range(200), edits):
            text[pos] = f"edit{edits}of{doc_index}"
        texts.append(" ".join(text))
    return texts


def build_members(spark, join: JaccardJoin, texts: list[str]):
    return join.members(
        written(
            build_ordered_shingle_sets(
                documents(spark, texts), join.width, join.percent
            )
        )
    )


def fringe_of(members_df, join: JaccardJoin):
    return crowds.build_fringe_tiles(
        members_df.where("in_crowd"), join.band_sets, join.cell_shingles
    )


def test_dense_cluster_with_clique_and_fringe_matches_brute_force(spark):
    docs = list(
        enumerate([*crowd(120, 1), *crowd(160, 3), *crowd(20, 5), *crowd(30, 1)])
    )
    result_df = JaccardJoin(cell_sets=25, band_sets=50).components(
        documents(spark, docs)
    )
    assert_same_rows(result_df, brute_force.jaccard_components(docs))


def test_multi_block_fringe_link_counts_match_all_pairs_comparison(spark):
    texts = crowd(2_500, 3)
    sets = [set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts]
    shared = [shingle for shingle, n in Counter(chain(*sets)).items() if n > 1]
    incidence = np.array(
        [[shingle in shingles for shingle in shared] for shingles in sets], float
    )
    overlaps = incidence @ incidence.T
    sizes = np.array([len(shingles) for shingles in sets])
    adjacency = 100 * overlaps >= 80 * (sizes[:, None] + sizes - overlaps)
    np.fill_diagonal(adjacency, False)
    result_df = JaccardJoin().components(documents(spark, texts))
    assert (
        collect_by_doc_id(result_df, "n_links") == adjacency.sum(axis=1).tolist()
        and adjacency.any()
    )


def test_exact_duplicates_cliques_and_boilerplate_produce_no_tiles(spark):
    singletons = [f"{prose('footer', 4)} {prose(n, 6)}" for n in range(300)]
    join = JaccardJoin(cell_sets=100)
    members_df = build_members(
        spark, join, [*crowd(3000, 1), *singletons, *[prose("same")] * 1500]
    )
    assert join.tiles(members_df).isEmpty() and fringe_of(members_df, join).isEmpty()


def test_dense_cluster_fringe_shuffles_only_differences_in_bounded_tiles(spark):
    join = JaccardJoin(cell_sets=50)
    members_df = build_members(spark, join, crowd(2_000, 3))
    assert join.tiles(members_df).isEmpty()
    shuffle_stats = (
        fringe_of(members_df, join)
        .selectExpr("count(*)", "max(size(differences))")
        .first()
    )
    assert shuffle_stats[0] <= 2 * 2_000 and shuffle_stats[1] <= 30

    tiles_pdf = (
        fringe_of(members_df, JaccardJoin(band_sets=200)).drop("differences").toPandas()
    )
    assert tiles_pdf["node"].nunique() == 2_000
    assert tiles_pdf.groupby(["low_band", "high_band"]).size().max() < 3 * 200


@pytest.mark.parametrize("heights", [(0, 3), (1, 1), (5, 300), (200, 150)])
def test_count_overlaps_handles_rare_and_frequent_values(heights):
    rng = random.Random(0)
    left, right = (
        [
            {int(rng.paretovariate(0.3)) % 9_999 for _ in range(n % 30)}
            for n in range(n_rows)
        ]
        for n_rows in heights
    )
    actual = count_overlaps(
        *(pa.array(side, pa.list_(pa.int64())) for side in (left, right))
    )
    assert actual.tolist() == [[len(a & b) for b in right] for a in left]

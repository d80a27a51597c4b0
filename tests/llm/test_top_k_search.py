import random

import pytest

from postsift.llm import top_k_search
from postsift.llm.top_k_search import TilingConfig, quantize, top_k
from postsift.session import settings, written
from tests.llm import brute_force
from tests.support import frame, get_physical_plan, rows


def vectors(spark, pairs):
    return frame(
        spark, "vec_id bigint, vector array<bigint>, shard string", list(pairs)
    )


TILINGS = {
    "one tile": TilingConfig(),
    "deep tree": TilingConfig(shard_values=12, tile_scores=40, fan_in=2),
    "many waves": TilingConfig(wave_values=150, shard_values=24),
}
MANY_TASKS_CONF = {"spark.sql.files.maxRecordsPerFile": "20"}


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame that the search writes."""
    captured_plans = []

    def capture_plan_and_write(df, path):
        captured_plans.append(get_physical_plan(df))
        return written(df, path)

    monkeypatch.setattr(top_k_search, "written", capture_plan_and_write)
    return captured_plans


@pytest.mark.parametrize("tiling", TILINGS.values(), ids=TILINGS)
def test_top_k_matches_brute_force_with_many_ties(spark, tiling, plans):
    rng = random.Random(0)
    candidates = {
        n: [rng.randint(-2, 2) for _ in range(rng.randint(0, 3))] for n in range(150)
    }
    queries = {n: vector for n, vector in candidates.items() if n % 7 == 0}
    with settings(spark, MANY_TASKS_CONF):
        result = top_k(
            *(vectors(spark, side.items()) for side in (queries, candidates)), 9, tiling
        )
    assert rows(result) == brute_force.nearest(queries, candidates, 9)

    # Candidates are shuffled once, to deduplicate ids. Query batches scan them without a shuffle.
    dedup_plan, _, *batch_plans = plans
    assert dedup_plan.count("Exchange") == 1 and len(batch_plans) == len(
        tiling.waves(len(queries), 3, 9)
    )
    for merge_plan, scan_plan in (plan.split("MapInArrow") for plan in batch_plans):
        assert "Exchange" not in scan_plan and "Join" not in merge_plan + scan_plan
        assert (merge_plan.count("Exchange") > 1) == (tiling.fan_in == 2)


@pytest.mark.parametrize(
    "largest", [1, 300, 2**20, 2**40], ids=["ties", "small", "wide", "huge"]
)
def test_top_k_matches_brute_force_on_large_shard(spark, largest):
    rng = random.Random(largest)
    candidates = {
        n: [rng.randint(-largest, largest) for _ in range(3)] for n in range(1_000)
    }
    # One query's top candidates are adjacent, and some of them fall after the last full block.
    candidates |= {n: [largest] * 3 for n in range(957, 963)}
    queries = {
        n: [rng.randint(-9, 9) * min(largest, 999) for _ in range(3)] for n in range(30)
    }
    queries |= {958: [1, 1, 1], 2_000: [0, 0, 0]}
    result = top_k(vectors(spark, queries.items()), vectors(spark, candidates.items()))
    assert rows(result) == brute_force.nearest(queries, candidates, 5)


def test_scores_just_beyond_single_precision_are_exact(spark):
    queries = [(0, [2**12, 1])]
    candidates = [(1, [2**12, 0]), (2, [2**12, 1])]
    result = top_k(vectors(spark, queries), vectors(spark, candidates))
    assert rows(result) == [(0, 1, 2, 2**24 + 1), (0, 2, 1, 2**24)]


def test_query_batches_fill_up_to_size_limit():
    tiling = TilingConfig(wave_values=100)
    assert tiling.waves(queries=7, width=20, k=5) == [
        range(1, 4),
        range(4, 7),
        range(7, 8),
    ]
    assert tiling.waves(queries=2, width=500, k=5) == [range(1, 2), range(2, 3)]


def test_large_scores_are_exact_up_to_64_bits(spark):
    queries_df = vectors(spark, [(0, [2**30, 1])])
    candidates_df = vectors(
        spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0]), (4, [-(2**63), 0])]
    )
    expected = [(3, 2**63 - 1), (2, 2**60 + 1), (1, 2**60), (4, -(2**63))]
    assert [row[2:] for row in rows(top_k(queries_df, candidates_df))] == expected


def test_handles_nulls_duplicate_ids_and_empty_inputs(spark):
    duplicates = [(1, [2]), (1, [2]), (2, [3]), (2, [5])]
    df = vectors(spark, [*duplicates, (None, [9]), (3, None), (4, [None])])
    assert rows(top_k(df, df)) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert rows(top_k(df, df.limit(0))) == rows(top_k(df.limit(0), df)) == []


def test_quantize_floors_and_clamps_to_int64(spark):
    df = frame(
        spark,
        "vec_id bigint, embedding array<float>",
        [(1, [0.5, -0.001, 3e38, -3e38])],
    )
    assert rows(quantize(df)) == [(1, [128, -1, 2**63 - 1, -(2**63)])]

"""Tests for the properties that keep jobs fast on large and skewed data."""

import random
import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from postsift.operators import hashtags, keyword_search, ranking
from postsift.operators.analysis import build_postings
from postsift.operators.clause_trees import score_searches
from postsift.operators.components import connected_components
from postsift.operators.index import fetch_by_id
from postsift.operators.joins import (
    BROADCAST_LIMIT_KEY,
    lookup_join,
    checkpoint_and_measure,
)
from postsift.operators.ranking import top_k_per_partition, number_rows, top_k
from postsift.operators.saved_index import save_index
from postsift.operators.synonyms import find_shortest_paths
from postsift.operators.vector_search import nearest
from postsift.plans import inputs, store, vectors
from postsift.session import scratch_folder, settings, written
from postsift.sources import files
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table
from tests.support import assert_same_rows, frame, get_physical_plan, rows


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)#", get_physical_plan(df))


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_broadcast_limit_applies_to_bytes_not_rows(spark):
    long_text_df = spark.range(1).select(F.repeat(F.lit("x"), 5000).alias("text"))
    with settings(spark, {BROADCAST_LIMIT_KEY: "4000"}):
        assert not checkpoint_and_measure(long_text_df).is_small
        assert checkpoint_and_measure(spark.range(100)).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either, how):
    facts = frame(
        either, "key int, n int", [(k, 1) for k in [1] * 50 + [2, 3, 3, None, None]]
    )
    lookup = frame(
        either, "key bigint, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_large_lookup_join_avoids_broadcast_and_spreads_hot_key(no_broadcast):
    skewed_df = no_broadcast.range(12_000, numPartitions=24).selectExpr("7L AS key")
    conf = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.enabled": "false"}
    with settings(no_broadcast, conf):
        joined_df = lookup_join(skewed_df, no_broadcast.range(100).toDF("key"), "key")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert max_partition_rows(joined_df) <= 12_000 / 5


def test_fetch_by_id_deduplicates_posts_before_join(spark):
    duplicate_posts = spark.range(1_000_000).selectExpr("7L AS id", "'text' AS text")
    hits = spark.range(100_000).selectExpr("id AS query_id", "7L AS id")
    assert fetch_by_id(hits, duplicate_posts, "text").count() == 100_000


def test_number_rows_splits_ties_across_partitions(spark):
    df = spark.range(9000, numPartitions=9).selectExpr(
        "IF(id < 10, id, 10) AS at", "2 AS size"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_rows(number_rows(df, ["at"])) <= 4000
        numbered_df = number_rows(df, ["at"], accumulate="size")
    expected = [(min(n - 1, 10), 2, n, 9000, 2 * n) for n in range(1, 9001)]
    assert rows(numbered_df) == expected


@pytest.mark.parametrize("k", [1, 1000, 1001, 10**9])
@pytest.mark.parametrize("by", [[], ["part"]])
def test_top_k_handles_small_and_large_k(spark, by, k):
    df = spark.range(3000).selectExpr("id % 2 AS part", "id")
    top_df = top_k(df, by, [F.desc("id")], k)
    ranked_rows = [(n % 2, n, (2999 - n) // (len(by) + 1) + 1) for n in range(3000)]
    assert_same_rows(top_df, [row for row in ranked_rows if row[2] <= k])


def test_top_k_per_partition_applies_group_limits_without_shuffle(spark):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "nullif(id % 3, 2) AS part", "id"
    )
    df = df.withColumn("depth", F.expr("IF(part = 1, 1500, 5)"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        top_df = top_k_per_partition(df, ["part"], ["id"], F.col("depth"))
        assert "Exchange" not in get_physical_plan(top_df)
        assert rows(top_df.groupBy("part").count()) == [(0, 20), (1, 6000), (None, 20)]


def test_small_per_group_k_uses_window_group_limit(spark):
    df = spark.range(100).selectExpr("id % 2 AS part", "id", "1 + id % 2 AS depth")
    top_df = top_k(df, ["part"], ["id"], 50, own_k="depth").select("id")
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(top_df)
    ) and "Arrow" not in get_physical_plan(top_df)
    assert rows(top_df) == [(0,), (1,), (3,)]


@pytest.mark.parametrize("count", [20_000, 200_000])
def test_large_k_vector_search_sort_size_is_independent_of_vector_count(
    spark, monkeypatch, count
):
    sorted_row_counts = []

    def number_rows_spy(df, order):
        sorted_row_counts.append(df.count())
        return number_rows(df, order)

    monkeypatch.setattr(ranking, "number_rows", number_rows_spy)
    embeddings = spark.range(count, numPartitions=2).selectExpr(
        "id", "array(float(id)) AS embedding"
    )
    query_rows = [(1, [1], 5000), (2, [1], 3)]
    queries = frame(spark, "query_id long, embedding array<float>, k int", query_rows)
    min_hit_ids = (
        nearest(embeddings, queries, 5000, own_k="k")
        .groupBy("query_id")
        .agg(F.min("id"))
    )
    assert rows(min_hit_ids) == [(1, count - 5000), (2, count - 3)]
    assert sorted_row_counts == [2 * 5003]


def test_overlapping_settings_contexts_restore_config(spark):
    first, second = (settings(spark, {BROADCAST_LIMIT_KEY: "1"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(BROADCAST_LIMIT_KEY) == "1"
    assert spark.conf.get(BROADCAST_LIMIT_KEY, None) is None


def test_scratch_folder_cleanup_deletes_only_its_own_tables(spark):
    with scratch_folder(spark) as scratch_dir:
        materialized_df = written(written(spark.range(3), scratch_dir).filter("id > 0"))
        assert files.list_names(spark, scratch_dir)
    assert not files.exists(spark, scratch_dir) and rows(materialized_df) == [
        (1,),
        (2,),
    ]


def test_build_postings_avoids_shuffle_and_tokenizes_once(spark, odd_dir):
    plan = get_physical_plan(
        build_postings(read_table(spark, odd_dir, "posts").selectExpr("*", "id AS doc"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 2


def test_search_pushes_down_filters_and_shuffles_only_postings_and_hits(
    spark, odd_dir, out
):
    index = inputs.load_or_build_post_index(TableFolder(spark, out), odd_dir)
    hits = keyword_search.search(index, inputs.saved_query_terms(spark, odd_dir), 10)
    plan = get_physical_plan(hits)
    assert re.search(r"PushedFilters: .*In\(term", plan) and "positions:" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan) and "Python" not in plan
    assert get_shuffle_keys(hits) == ["query_id", "doc"]
    tree_scores = score_searches(index, read_table(spark, odd_dir, "query_clauses"))
    assert set(get_shuffle_keys(tree_scores)) == {"doc"}


def test_exact_vector_search_shuffles_no_vectors(spark, odd_dir):
    assert get_shuffle_keys(vectors.search_dense_cosine(spark, odd_dir)) == ["query_id"]


def test_counting_posts_reads_only_id_column(spark, odd_dir):
    assert "ReadSchema: struct<id:bigint>" in get_physical_plan(
        store.corpus_counts(spark, odd_dir)
    )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, out):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")

    posts = spark.range(900, numPartitions=3).selectExpr(
        "id", "'a b' text", "array('#c') hashtags"
    )
    flaky_posts = posts.mapInArrow(fail_once, posts.schema)
    assert checkpoint_and_measure(flaky_posts).rows == 900
    with TableFolder(spark, out).commit() as commit:
        index = save_index(commit, flaky_posts)
    assert (
        commit.count("documents")
        == index.documents.select("doc").distinct().count()
        == 900
    )
    assert [doc_freq for _, _, doc_freq in rows(index.vocabulary())] == [900] * 3


@pytest.mark.parametrize("session, length", [("spark", 20_000), ("no_broadcast", 50)])
def test_connected_components_across_partitions(request, session, length):
    chain = random.Random(0).sample(range(length), length)
    star = range(-100, 0)
    edges = [*zip(chain, chain[1:]), *((-50, node) for node in star)]
    edges_df = frame(request.getfixturevalue(session), "a int, b int", edges)
    expected = [(node, -100) for node in star[1:]] + [
        (node, 0) for node in range(1, length)
    ]
    assert rows(connected_components(edges_df.repartition(7))) == expected


def test_synonym_shortest_paths_have_no_depth_limit(spark):
    cycle = [(f"t{n}", f"t{(n + 1) % 23}") for n in range(23)]
    edges = frame(spark, "term string, synonym string", [*cycle, ("t1", "t4")])
    paths = find_shortest_paths(
        frame(spark, "term string", [("t0",), ("alone",)]), edges
    )
    expected = [("t0", f"t{n}", n if n < 4 else n - 2) for n in range(23)]
    assert_same_rows(paths, [*expected, ("alone", "alone", 0)])


def test_tag_pair_counts_are_exact_for_posts_with_many_tags(spark):
    rng = random.Random(0)
    sizes = [2, 3, 4] * 40 + [15, 20, 25]
    tag_lists = [[f"#{n}" for n in rng.sample(range(50), size)] for size in sizes]
    tag_lists += [tag_lists[-3], [f"#only{n}" for n in range(20_000)] + tag_lists[0]]
    expected_counts = Counter(
        (a, b)
        for tags in tag_lists
        for common_tags in [[tag for tag in tags if "only" not in tag]]
        for a in common_tags
        for b in common_tags
        if a < b
    )
    tag_sets = hashtags.count_tag_sets(
        frame(spark, "id int, hashtags array<string>", enumerate(tag_lists))
    )
    pairs = hashtags.count_tag_pairs(tag_sets, narrow=4).select(
        "tag_a", "tag_b", "n_both"
    )
    assert_same_rows(
        pairs, [(*pair, n) for pair, n in expected_counts.items() if n >= 2]
    )

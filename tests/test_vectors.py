"""Tests for encoders, exact vector search and approximate search recall."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.operators import cell_index, clustering, neighbours, vector_search
from postsift.operators.joins import checkpoint_and_measure
from postsift.operators.transformer import TransformerEncoder
from postsift.plans import embedding, vectors
from postsift.session import settings
from postsift.sources.folder import TableFolder
from tests.onnx_model import SmallTransformer
from tests.support import assert_same_rows, frame, read_records, rows


def load_valid_vectors(data_dir: str, table: str, id_col: str) -> dict[int, np.ndarray]:
    by_id = {
        r[id_col]: np.array(r["embedding"] or [], dtype=float)
        for r in read_records(data_dir, table)
    }
    return {
        key: v for key, v in by_id.items() if len(v) == 768 and np.isfinite(v).all()
    }


def compute_recall(hits, queries: dict, posts: dict, k: int, skip_self=False) -> float:
    """Validate ``hits(query, rank, id, score)`` and return recall@k against exact search."""
    hits, num_correct = rows(hits), 0
    ids = np.array(list(posts))
    matrix = np.array(list(posts.values()))
    assert len(hits) == k * len(queries)
    for offset in range(0, len(hits), k):
        (query_id, *_), ranks, hit_ids, scores = zip(*hits[offset : offset + k])
        assert ranks == tuple(range(1, k + 1)) and len(set(hit_ids)) == k
        assert scores == pytest.approx(
            [posts[post_id] @ queries[query_id] for post_id in hit_ids]
        )
        sort_keys = [
            (-round(score, 6), post_id) for score, post_id in zip(scores, hit_ids)
        ]
        assert sort_keys == sorted(sort_keys) and not (
            skip_self and query_id in hit_ids
        )
        exact_scores = (matrix @ queries[query_id])[(ids != query_id) | (not skip_self)]
        num_correct += sum(
            score >= np.sort(exact_scores)[-k] - 1e-9 for score in scores
        )
    return num_correct / len(hits)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sample_dir, odd_dir):
    data_dir = odd_dir if request.param == "odd" else sample_dir(request.param)
    queries = load_valid_vectors(data_dir, "saved_queries", "query_id")
    return data_dir, queries, load_valid_vectors(data_dir, "post_vectors", "id")


def test_cell_index_meets_recall_target(spark, tables, out):
    data_dir, queries, posts = tables
    hits = vectors.search_dense_approx(spark, data_dir, out_dir=out)
    assert compute_recall(hits, queries, posts, 10) >= 0.9
    store = TableFolder(spark, out)
    assert store.count("cell_members") == len(posts)


def test_cell_index_probes_few_cells_except_for_random_queries(spark, sample_dir, out):
    data_dir = sample_dir("sf0.1")
    vectors.search_dense_approx(spark, data_dir, out_dir=out)
    store = TableFolder(spark, out)
    posts = load_valid_vectors(data_dir, "post_vectors", "id")

    def measure_probe_fraction(queries: dict) -> float:
        queries_df = frame(
            spark, "query_id bigint, embedding array<double>", queries.items()
        )
        hits = cell_index.search_cell_index(store, queries_df, 10)
        ranked_hits = hits.select("query_id", "rank", "id", "score")
        assert compute_recall(ranked_hits, queries, posts, 10) >= 0.9
        num_probes = cell_index.select_probe_cells(store, queries_df, 10).count()
        return num_probes / len(queries) / store.count("cell_centres")

    random_queries = dict(enumerate(np.random.default_rng(0).normal(size=(30, 768))))
    saved_queries = load_valid_vectors(data_dir, "saved_queries", "query_id")
    assert (
        measure_probe_fraction(saved_queries)
        < 0.2
        < measure_probe_fraction(random_queries)
    )


def test_compressed_search_candidates_meet_recall_target(spark, tables, out, data):
    data_dir, queries, posts = tables
    vectors.search_dense_compressed(spark, data_dir, out_dir=out)
    codes = TableFolder(spark, out).read("codes")
    assert rows(codes.select("id", F.length("code"))) == [
        (post_id, 96) for post_id in sorted(posts)
    ]

    # This input directory has no post vectors, so the search must use the saved codes.
    data.add("saved_queries", read_records(data_dir, "saved_queries"))
    hits = rows(vectors.search_dense_compressed(spark, data.path, out_dir=out))
    num_correct = 0
    for query_id, query in queries.items():
        sort_keys = [
            (-score, post_id) for qid, _, post_id, score in hits if qid == query_id
        ]
        assert sort_keys == sorted(set(sort_keys)) and len(sort_keys) == min(
            50, len(posts)
        )
        exact_top_ids = sorted(
            posts, key=lambda post_id: (-posts[post_id] @ query, post_id)
        )[:5]
        num_correct += len(set(exact_top_ids) & {post_id for _, post_id in sort_keys})
    assert num_correct >= 0.8 * 5 * len(queries)


def test_related_posts_meet_recall_target(spark, tables):
    data_dir, _, posts = tables
    related = vectors.related_posts_approx(spark, data_dir)
    assert compute_recall(related, posts, posts, 5, skip_self=True) >= 0.9


def test_related_posts_meet_recall_target_on_larger_sample(spark, sample_dir):
    posts = load_valid_vectors(sample_dir("sf0.1"), "post_vectors", "id")
    related = vectors.related_posts_approx(spark, sample_dir("sf0.1"))
    assert compute_recall(related, posts, posts, 5, skip_self=True) >= 0.9


@pytest.fixture
def pairs_scored(monkeypatch):
    """Record the number of pairs scored by each ``nearest`` call in the neighbour search."""
    counts = []

    def nearest_spy(points, queries, *args):
        group_cols = ["cell"] if "cell" in queries.columns else [F.lit("all")]
        left, right = (
            dict(rows(df.groupBy(*group_cols).count())) for df in (points, queries)
        )
        counts.append(sum(count * right.get(cell, 0) for cell, count in left.items()))
        return vector_search.nearest(points, queries, *args)

    monkeypatch.setattr(neighbours, "nearest", nearest_spy)
    return counts


def compute_neighbour_recall(
    spark, points: np.ndarray, config: neighbours.AnnConfig
) -> float:
    points = points.astype(np.float32)
    vectors_df = frame(
        spark, "id bigint, embedding array<float>", enumerate(points.tolist())
    )
    posts = dict(enumerate(points.astype(float)))
    hits = neighbours.nearest_neighbours(vectors_df, 5, config)
    return compute_recall(hits, posts, posts, 5, skip_self=True)


@pytest.mark.parametrize("fan_out", [1024, 12], ids=["one level", "two levels"])
def test_neighbour_search_handles_many_duplicate_vectors(spark, fan_out, pairs_scored):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.2, (2000, 16)
    )
    points = np.vstack([points, points[[0] * 1000], np.zeros((3, 16))])
    config = neighbours.AnnConfig(cell_size=16, fan_out=fan_out, audited=128)
    assert compute_neighbour_recall(spark, points, config) >= 0.9
    assert sum(pairs_scored) < 2000**2 / 4


def test_neighbour_search_prunes_most_pairs_for_unclustered_vectors(
    spark, pairs_scored
):
    points = np.random.default_rng(0).normal(size=(12_000, 16))
    assert compute_neighbour_recall(spark, points, neighbours.AnnConfig()) >= 0.9
    assert (
        max(pairs_scored) < 800 * len(points)
        and sum(pairs_scored) < len(points) ** 2 / 5
    )


@pytest.mark.parametrize(
    "effort", [{"passes": 1}, {"recall": 1}], ids=["out of passes", "asked"]
)
def test_neighbour_search_falls_back_to_exact_to_meet_recall_target(spark, effort):
    points = np.random.default_rng(0).normal(size=(3000, 200))
    assert (
        compute_neighbour_recall(
            spark, points, neighbours.AnnConfig(cell_size=16, **effort)
        )
        == 1
    )


def test_cell_size_is_bounded_with_dense_regions_and_duplicates(either):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 8)).repeat(60, axis=0) + rng.normal(0, 0.1, (1800, 8))
    posts = dict(enumerate(np.vstack([points, points[[0] * 900]])))
    queries = dict(enumerate(points[::100] + 0.05))
    config = cell_index.CellIndexConfig(cell_size=10, shard_size=300, fan_out=3)
    with TableFolder(either).commit() as commit:
        vectors_df = frame(either, "id bigint, embedding array<double>", posts.items())
        cell_index.build_cell_index(commit, vectors_df, 8, config)
    sizes = [
        size for _, size in rows(commit.read("cell_members").groupBy("cell").count())
    ]
    assert sum(sizes) == len(posts) and max(sizes) <= 20
    queries_df = frame(
        either, "query_id bigint, embedding array<double>", queries.items()
    )
    hits = cell_index.search_cell_index(commit, queries_df, 10).select(
        "query_id", "rank", "id", "score"
    )
    assert compute_recall(hits, queries, posts, 10) >= 0.9


def test_small_outlier_groups_get_separate_clusters(spark, data):
    rng = np.random.default_rng(0)
    outliers = 380 * np.eye(32)[:15].repeat(2, axis=0)
    points = np.vstack([rng.normal(size=(60_000, 32)), outliers])
    data.add("post_vectors", enumerate(points))
    inertia_df = vectors.cluster_post_vectors(spark, data.path, width=32).agg(
        F.sum("distance")
    )
    assert inertia_df.first()[0] <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_seed", lambda *_: np.array([[0.0], [-1000.0]]))
    vectors_df = frame(
        spark, "id bigint, embedding array<float>", enumerate([[0.0]] * 99 + [[500.0]])
    )
    assert sorted(
        clustering.fit(checkpoint_and_measure(vectors_df), 1, 2).means.ravel()
    ) == [0, 500]


def test_clusters_are_compact_and_report_squared_distance_to_centroid(spark, tables):
    data_dir, _, posts = tables
    assignments = rows(vectors.cluster_post_vectors(spark, data_dir))
    ids, clusters, distances = map(np.array, zip(*assignments))
    assert list(ids) == sorted(posts) and set(clusters) <= set(range(16))
    points = np.array([posts[post_id] for post_id in ids])
    means = {
        cluster: points[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assigned_distances = ((points - [means[cluster] for cluster in clusters]) ** 2).sum(
        axis=1
    )
    min_distances = np.min(
        [((points - mean) ** 2).sum(axis=1) for mean in means.values()], axis=0
    )
    assert distances == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= min_distances + 1e-9) >= 0.95
    assert assigned_distances.sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
    vector_bytes = [point.tobytes() for point in points]
    assert len(set(zip(vector_bytes, clusters))) == len(set(vector_bytes))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_approximate_jobs_handle_empty_and_tiny_inputs(spark, data, count):
    data.add("post_vectors", [(n, [1.0] * 768) for n in range(count)])
    data.add("saved_queries", [(1, "q", [0.5] * 768)])
    for job in (vectors.search_dense_approx, vectors.search_dense_compressed):
        assert rows(job(spark, data.path)) == [
            (1, n + 1, n, 384.0) for n in range(count)
        ]
    assert vectors.cluster_post_vectors(spark, data.path).count() == count
    assert vectors.related_posts_approx(spark, data.path).count() == count * (count - 1)


def test_exact_search_breaks_ties_by_id_across_batches_and_tiles(either, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 100)
    rng = np.random.default_rng(0)
    posts = dict(
        zip(rng.permutation(500).tolist(), rng.integers(-1, 2, (500, 3)).tolist())
    )
    queries = dict(enumerate(rng.integers(-1, 2, (300, 3)).tolist()))
    expected = []
    for query_id, query in queries.items():
        ranked = sorted(
            (-float(np.dot(query, v)), post_id) for post_id, v in posts.items()
        )
        expected += [
            (query_id, n + 1, post_id, -score)
            for n, (score, post_id) in enumerate(ranked[:3])
        ]
    with settings(either, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        hits = vector_search.nearest(
            frame(either, "id bigint, embedding array<float>", posts.items()),
            frame(either, "query_id bigint, embedding array<float>", queries.items()),
            k=3,
        )
        assert_same_rows(hits.select("query_id", "rank", "id", "score"), expected)


def test_only_new_and_changed_texts_are_encoded(spark, data, out):
    data.add("token_vectors", [("job", [1.0] * 32)])
    data.add("posts", [{"id": 1, "text": "job"}, {"id": 2, "text": "job"}, {"id": 3}])
    texts = {1: b"job", 2: b"other", 3: b"", 4: b"job"}
    data.add(
        "feed_posts",
        [{"delivery_id": n, "id": n, "text_bytes": t} for n, t in texts.items()],
    )
    for _ in range(2):
        updated = embedding.update_dense_index(spark, data.path, out_dir=out)
        expected = [
            (1, "kept", 1),
            (2, "changed", 0),
            (3, "changed", 0),
            (4, "added", 1),
        ]
        assert rows(updated.selectExpr("id", "status", "embedding[0]")) == expected
        assert TableFolder(spark, out).count("current_vectors") == 3 + 3
    data.add("token_vectors", [("other", [2.0] * 32)])
    with pytest.raises(ValueError, match="another encoder"):
        embedding.update_dense_index(spark, data.path, out_dir=out)


def test_vector_with_wrong_dimension_is_not_saved(spark, odd_dir, out):
    class WrongDimensionEncoder:
        width = 3

        def encode(self, df, text):
            return df.withColumns(
                {"n_tokens": F.lit(0), "embedding": F.lit([1.0, 2.0])}
            )

    with pytest.raises(Exception, match="must have 3 elements"):
        embedding.build_dense_index(
            spark, odd_dir, out_dir=out, encoder=WrongDimensionEncoder()
        )
    assert not TableFolder(spark, out).has("vectors")


@pytest.fixture(scope="module")
def transformer(tmp_path_factory):
    rng = np.random.default_rng(0)
    word_vectors = {
        word: rng.normal(0, 0.5, 8) for word in ("job", "remote", "cover", "weather")
    }
    model = SmallTransformer(word_vectors, width=768)
    return model, model.save(tmp_path_factory.mktemp("model"))


def test_batched_transformer_embeddings_match_unbatched(spark, odd_dir, transformer):
    model, model_dir = transformer
    model.tokenizer.enable_truncation(512)
    expected = []
    for post in read_records(odd_dir, "posts"):
        token_ids = model.tokenizer.encode(post["text"] or "").ids
        expected.append((post["id"], len(token_ids), model.embed(token_ids).tolist()))
    assert max(count for _, count, _ in expected) == 512
    encoded = embedding.embed_posts_transformer(spark, odd_dir, model_dir=model_dir)
    assert_same_rows(encoded, expected)


def test_transformer_encodes_both_posts_and_queries(spark, data, transformer):
    data.add(
        "posts", [{"id": 1, "text": "Job job"}, {"id": 2, "text": "weather weather"}]
    )
    data.add("saved_queries", [(1, "job"), (2, "WEATHER")])
    encoder = TransformerEncoder(spark, transformer[1])
    hits = embedding.embed_and_search(spark, data.path, encoder=encoder, k=1)
    assert rows(hits.select("query_id", "id")) == [(1, 1), (2, 2)]

"""Test exact eigenpairs and whitening against plain integer arithmetic and NumPy."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.llm import exact_eigen, jobs
from postsift.llm.whitening import Whitening, distinct_vectors
from tests.llm import brute_force
from tests.llm.corpus import make_data_folder
from tests.support import frame, get_physical_plan, read_records, rows


def make_vectors_df(spark, vectors):
    return frame(spark, "vec_id bigint, vector array<bigint>", list(enumerate(vectors)))


def fit_test_whitening(
    spark, vectors, n_components: int = 4
) -> tuple[Whitening, float]:
    distinct_df = distinct_vectors(make_vectors_df(spark, vectors).repartition(3))
    whitening = Whitening.fit(distinct_df, n_components)
    return whitening, whitening.identity_error(distinct_df)


@pytest.mark.parametrize(
    "size, rank, largest", [(1, 1, 9), (7, 7, 1), (9, 4, 2**70), (12, 30, 99)]
)
def test_characteristic_polynomial_is_exact(spark, size, rank, largest):
    rng = random.Random(size)
    entries = [
        rng.choice([0, rng.randint(-largest, largest)]) for _ in range(size * rank)
    ]
    sparse = np.array(entries, object).reshape(rank, size)
    expected = brute_force.characteristic_polynomial(sparse.T @ sparse)
    assert exact_eigen.characteristic_polynomial(spark, sparse.T @ sparse) == expected


def test_isolates_roots_indistinguishable_in_double_precision():
    roots = [10**30 + 1, 10**30, 64, 64, 64, 1]
    polynomial = brute_force.characteristic_polynomial(np.diag(np.array(roots, object)))
    for index, root in enumerate(roots):
        low, high, root_indices = exact_eigen.isolate_root(polynomial, index)
        assert low < root <= high and (high - low) * 2**exact_eigen.ROOT_BITS <= root
        assert [*root_indices] == [n for n, other in enumerate(roots) if other == root]


def test_equal_variances_yield_orthonormal_axes(spark):
    corners = [[3 * a, b, c, d] for a, b, c, d in product([0, 2], repeat=4)]
    for n_components in (2, 9):
        whitening, error = fit_test_whitening(spark, corners, n_components)
        assert whitening.variances.tolist() == [9, 1, 1, 1][:n_components]
        assert np.allclose(
            whitening.axes @ whitening.axes.T, np.eye(min(n_components, 4)), 0, 1e-15
        )
        assert error < 1e-14


def test_whitens_data_with_ill_conditioned_covariance(spark):
    vectors = [[a * (2**63 - 1), 2**62 + b] for a, b in product([-1, 1], [0, 1])]
    whitening, error = fit_test_whitening(spark, vectors)
    assert whitening.variances.tolist() == [2.0**126, 0.25] and error < 1e-14


@pytest.mark.parametrize(
    "vectors, n, rank",
    [
        ([], 0, 0),
        ([None, [1, None]], 0, 0),
        ([[], []], 1, 0),
        ([[1, 2]] * 3, 1, 0),
        ([[1], [1, 0], [2, 0, 0]], 2, 1),
        ([[n, 2 * n, n * n, n * n - n] for n in range(9)], 9, 2),
    ],
)
def test_component_count_equals_exact_rank(spark, vectors, n, rank):
    whitening, error = fit_test_whitening(spark, vectors)
    assert (whitening.n, len(whitening.axes)) == (n, rank) and error < 1e-12
    whitened_df = whitening.transform(make_vectors_df(spark, vectors))
    sizes_df = whitened_df.selectExpr("vec_id", "array_size(whitened)")
    valid_mask = [vector is not None and None not in vector for vector in vectors]
    assert rows(sizes_df) == [
        (n, rank if valid else None) for n, valid in enumerate(valid_mask)
    ]


def test_transform_preserves_rows_and_columns_without_shuffle(spark):
    whitening, _ = fit_test_whitening(spark, [[0, 5], [4, 5], [4, 5]])
    input_df = make_vectors_df(spark, [[6], None, [2, 9, 9], [None, 1], [6]])
    result = whitening.transform(
        input_df.withColumns({"WHITENED": F.lit(1), "a.b": F.lit("mine")})
    )
    assert "Exchange" not in get_physical_plan(result)
    expected = [[2.0], None, [0.0], None, [2.0]]
    actual = [row[2:] for row in result.orderBy("vec_id").collect()]
    assert actual == [("mine", pytest.approx(whitened)) for whitened in expected]


@pytest.mark.parametrize(
    "vectors", [[], [[1, 2]], [[2**62, n, n * n] for n in range(7)]]
)
def test_saved_model_round_trips_and_is_not_overwritten(spark, vectors, out):
    whitening, _ = fit_test_whitening(spark, vectors)
    whitening.save(spark, out)
    loaded = Whitening.load(spark, out)
    np.testing.assert_equal(vars(loaded), vars(whitening))
    with pytest.raises(FileExistsError):
        whitening.save(spark, out)


def test_projection_reuses_model_fitted_on_first_run(spark, tmp_path_factory, out):
    def run_projection(name: str, *embeddings) -> list[tuple]:
        data_dir = make_data_folder(
            tmp_path_factory.mktemp(name), embeddings=[*enumerate(embeddings)]
        )
        return rows(jobs.project_embeddings(spark, data_dir, model_path=out))

    assert run_projection("first", [0.0, 1.0], [4.0, 1.0], None) == rows(
        [(0, [-1.0]), (1, [1.0])]
    )
    assert run_projection("later", [8.0, 7.0], [math.nan, 0.0]) == rows([(0, [3.0])])


def test_whiten_embeddings_matches_numpy(spark, tables):
    valid_vectors = {
        row["vec_id"]: [math.floor(256 * entry) for entry in row["embedding"]]
        for row in read_records(tables, "embeddings")
        if row["embedding"]
        and all(e is not None and math.isfinite(e) for e in row["embedding"])
    }
    result = rows(jobs.whiten_embeddings(spark, tables))
    if not valid_vectors:
        assert result == []
        return
    ids = sorted(valid_vectors)
    distinct = np.unique([*valid_vectors.values()], axis=0)
    x = np.array([valid_vectors[vec_id] for vec_id in ids])
    n = len(distinct)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top_indices = np.argsort(-variances)[:4]
    deviations = ((n * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    exact_rows = [
        (i, c + 1, n, d)
        for i, d in zip(ids, deviations)
        for c in range(len(top_indices))
    ]
    assert [row[:4] for row in result] == exact_rows

    whitened, explained, error = np.array([row[4:] for row in result]).T.reshape(
        3, len(ids), -1
    )
    expected = (
        (x - distinct.mean(axis=0))
        @ axes[:, top_indices]
        / np.sqrt(variances[top_indices])
    )
    assert np.allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), 0, 1e-7
    )
    assert np.allclose(explained, variances[top_indices] / variances.sum(), 1e-7, 0)
    assert len(np.unique(error)) == 1 and error.max() < 1e-10


@pytest.mark.parametrize("prime", [2, 3, 7_723_361, 2**31 - 1])
def test_characteristic_polynomial_mod_matches_known_eigenvalues_of_large_matrix(prime):
    rng, size = np.random.default_rng(prime), 150
    roots = rng.integers(0, 2**62, size).tolist()
    matrix = np.diag(np.array(roots, object))
    expected = np.array([1], object)
    # A row addition followed by the inverse column operation is a similarity transform,
    # so it preserves the characteristic polynomial.
    for _ in range(4 * size):
        source, target = rng.choice(size, 2, replace=False)
        matrix[target] += matrix[source]
        matrix[:, source] -= matrix[:, target]
    for root in roots:
        expected = np.append(expected, 0) - root * np.insert(expected, 0, 0)
    assert (
        exact_eigen.characteristic_polynomial_mod(matrix, prime).tolist()
        == (expected % prime).tolist()
    )

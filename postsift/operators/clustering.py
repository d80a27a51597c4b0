"""k-means over an ``embedding`` column, for full vectors or for multiple subvectors at once.

A codebook is an array of shape ``(slices, centres, slice width)``. With one slice it is an
ordinary set of centres. With several it is a product quantizer whose slices are all trained in
the same passes; MLlib's ``KMeans`` would need a separate run for each.

Initialisation uses k-means|| (Bahmani et al., 2012). A few passes sample candidates from all the
vectors, favouring those far from earlier candidates, so even a tiny distant cluster gets a centre.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.matrices import matrix_to_list_array, as_matrix
from postsift.operators.joins import Measured

# Number of k-means|| sampling passes. Each samples up to max(centres, _MIN_SAMPLE_SIZE) candidates.
_SEED_PASSES = 4
_MIN_SAMPLE_SIZE = 64

MAX_PASSES = 100

# Partial sums are split into chunks of this many values to spread the aggregation across reducers.
_CHUNK_SIZE = 16384

# Rows per block, chosen so that a block's scores fit in the CPU cache.
_CACHED_ROWS = 256


@dataclass(frozen=True)
class Clustering:
    """A fitted model: ``dividers`` assign vectors to clusters, whose exact means are ``means``."""

    dividers: np.ndarray
    means: np.ndarray


def fit(
    vectors: Measured,
    width: int,
    centres: int,
    slices: int = 1,
    max_passes: int = MAX_PASSES,
    tolerance: float = 0.02,
    seed: int = 0,
) -> Clustering:
    """Run Lloyd's algorithm over all of ``vectors(id, embedding)``.

    Converges once at most a ``tolerance`` fraction of the vectors change cluster. Empty clusters
    are reinitialised from distant vectors. The result may have fewer centres than requested if
    there are few distinct vectors.
    """
    if width % slices:
        raise ValueError(
            f"vectors of width {width} cannot be cut into {slices} equal slices"
        )
    if vectors.rows == 0:
        zero_codebook = np.zeros((slices, 1, width // slices))
        return Clustering(zero_codebook, zero_codebook)
    codebook = np.stack(np.split(_seed(vectors.frame, centres, seed), slices, axis=1))
    means, sizes, _ = _run_lloyd_iteration(vectors.frame, codebook, None)
    for iteration in range(1, max_passes):
        if (empty_clusters := np.flatnonzero(~sizes.any(axis=0))).size:
            full_means = np.hstack(means)
            new_centres = _sample_by_distance(
                vectors.frame,
                full_means,
                empty_clusters.size,
                seed + _SEED_PASSES + iteration,
            )
            full_means[empty_clusters[: len(new_centres)]] = new_centres
            means = np.stack(np.split(full_means, slices, axis=1))
        new_means, sizes, n_reassigned = _run_lloyd_iteration(
            vectors.frame, means, codebook
        )
        if (
            n_reassigned <= tolerance * vectors.rows * slices
            and not sizes[:, empty_clusters].any()
        ):
            break
        codebook, means = means, new_means
    return Clustering(codebook, means)


def fit_in_memory(
    points: np.ndarray, weights: np.ndarray, centres: int, seed: int
) -> np.ndarray:
    """Fit centres to a bounded set of weighted points with greedy k-means++ and Lloyd's algorithm."""
    sq_norms = (points**2).sum(axis=1)
    rng = np.random.default_rng(seed)
    centre_indices = []
    sq_distances = np.full(len(points), np.inf)
    sample_weights = weights
    while len(centre_indices) < centres and sample_weights.any():
        candidates = rng.choice(
            len(points),
            4 + int(math.log(centres)),
            p=sample_weights / sample_weights.sum(),
        )
        trial_distances = np.minimum(
            sq_distances,
            sq_norms - 2 * points[candidates] @ points.T + sq_norms[candidates, None],
        )
        best = np.argmin(trial_distances @ weights)
        centre_indices.append(candidates[best])
        sq_distances = np.where(
            trial_distances[best] > 1e-12 * sq_norms, trial_distances[best], 0
        )
        sample_weights = sq_distances * weights
    means, labels = points[centre_indices], None
    for _ in range(MAX_PASSES):
        previous_labels = labels
        labels = assign_nearest_centres(points, means[None])[:, 0]
        if np.array_equal(previous_labels, labels):
            break
        member_weights = (labels == np.arange(len(means))[:, None]) * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        means = np.divide(member_weights @ points, sizes, out=means, where=sizes > 0)
    return means


def assign_nearest_centres(matrix: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each row and slice."""
    # The nearest centre c maximises dot(x, c) - |c|^2 / 2. Appending a 1 to x makes this one matmul.
    augmented_codebook = np.dstack([codebook, (codebook**2).sum(axis=2) / -2])
    codes = np.empty((len(matrix), len(codebook)), dtype=np.int64)
    for slice_index, subvectors in enumerate(np.split(matrix, len(codebook), axis=1)):
        augmented = np.column_stack([subvectors, np.ones(len(subvectors))])
        for start in range(0, len(subvectors), _CACHED_ROWS):
            rows = slice(start, start + _CACHED_ROWS)
            codes[rows, slice_index] = np.argmax(
                augmented[rows] @ augmented_codebook[slice_index].T, axis=1
            )
    return codes


def with_clusters(vectors: DataFrame, clustering: Clustering) -> DataFrame:
    """Add ``cluster_id`` and the squared ``distance`` to that cluster's mean."""
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(
        (clustering.dividers, clustering.means[0])
    )

    def assign_clusters(embeddings: pa.Array) -> pa.Array:
        (codebook, means), matrix = broadcast_model.value, as_matrix(embeddings)
        cluster_ids = assign_nearest_centres(matrix, codebook)[:, 0].astype(np.int32)
        distances = ((matrix - means[cluster_ids]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids, distances], ["cluster_id", "distance"]
        )

    assignment = F.arrow_udf(assign_clusters, "cluster_id int, distance double")(
        "embedding"
    )
    return vectors.withColumn("_placed", assignment).select(
        *vectors.columns, "_placed.*"
    )


def codebook_to_dataframe(spark: SparkSession, codebook: np.ndarray) -> DataFrame:
    """Convert a codebook to ``slice, centre, embedding`` rows, coalesced to save as one small file."""
    slice_ids, centre_ids = np.indices(codebook.shape[:2], dtype=np.int32).reshape(
        2, -1
    )
    embeddings = matrix_to_list_array(codebook.reshape(-1, codebook.shape[2]))
    table = pa.table(
        {"slice": slice_ids, "centre": centre_ids, "embedding": embeddings}
    )
    return spark.createDataFrame(table).coalesce(1)


def read_codebook(table: DataFrame) -> np.ndarray:
    """Invert ``codebook_to_dataframe``. The collected size depends on the settings, not the data."""
    rows = table.toArrow().sort_by([("slice", "ascending"), ("centre", "ascending")])
    matrix = as_matrix(rows["embedding"])
    return matrix.reshape(rows["slice"][-1].as_py() + 1, -1, matrix.shape[1])


def sum_batch_statistics(
    vectors: DataFrame, summarise: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``summarise(matrix)``, a flat array of fixed size, over all batches of vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(summarise(as_matrix(batch["embedding"])) for batch in batches)
        if np.ndim(totals):
            chunks = np.split(totals, range(_CHUNK_SIZE, len(totals), _CHUNK_SIZE))
            yield pa.record_batch({"piece": np.arange(len(chunks)), "values": chunks})

    elementwise_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("values"))))
    schema = "piece long, values array<double>"
    partial_sums = vectors.select("embedding").mapInArrow(compute_partial_sums, schema)
    chunks = (
        partial_sums.groupBy("piece")
        .agg(elementwise_sum.alias("values"))
        .toArrow()
        .sort_by("piece")
    )
    return chunks["values"].combine_chunks().flatten().to_numpy()


def _seed(vectors: DataFrame, centres: int, seed: int) -> np.ndarray:
    """Initialise centres by sampling candidates, weighting them by cluster size and clustering them."""
    count = max(centres, _MIN_SAMPLE_SIZE)
    initial_sample = vectors.orderBy(F.xxhash64("id", F.lit(seed))).limit(count)
    candidates = as_matrix(initial_sample.toArrow()["embedding"])
    for iteration in range(1, _SEED_PASSES):
        candidates = np.vstack(
            [
                candidates,
                _sample_by_distance(vectors, candidates, count, seed + iteration),
            ]
        )
    (means,), (sizes,), _ = _run_lloyd_iteration(vectors, candidates[None], None)
    return fit_in_memory(means, sizes, centres, seed)


def _sample_by_distance(
    vectors: DataFrame, centres: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Sample up to ``count`` vectors, weighted by squared distance to the nearest of ``centres``."""
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres)

    def squared_distances(embeddings: pa.Array) -> pa.Array:
        matrix = as_matrix(embeddings)
        distances = (
            (
                matrix
                - broadcast_centres.value[
                    assign_nearest_centres(matrix, broadcast_centres.value[None])[:, 0]
                ]
            )
            ** 2
        ).sum(axis=1)
        return pa.array(distances, mask=distances <= 1e-12 * (matrix**2).sum(axis=1))

    # Taking the smallest Exp(1) / weight keys gives a weighted sample without needing the total weight.
    exponential = -F.ln(
        (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 1) / 2**53
    )
    keyed = vectors.withColumn(
        "time", exponential / F.arrow_udf(squared_distances, "double")("embedding")
    )
    sample = keyed.orderBy(F.asc_nulls_last("time")).limit(count).toArrow().drop_null()
    broadcast_centres.destroy()
    return as_matrix(sample["embedding"]).reshape(-1, centres.shape[1])


def _run_lloyd_iteration(
    vectors: DataFrame, codebook: np.ndarray, previous_codebook: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the cluster means, cluster sizes and reassignment count since ``previous_codebook``."""
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(
        (codebook, previous_codebook)
    )
    totals = sum_batch_statistics(
        vectors,
        lambda matrix: _compute_cluster_totals(matrix, *broadcast_codebooks.value),
    )
    broadcast_codebooks.destroy()
    sums = totals[: codebook.size].reshape(codebook.shape)
    sizes = totals[codebook.size : -1].reshape(*codebook.shape[:2], 1)
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), codebook)
    return means, sizes[:, :, 0], int(totals[-1])


def _compute_cluster_totals(
    matrix: np.ndarray, codebook: np.ndarray, previous_codebook: np.ndarray | None
) -> np.ndarray:
    """Return the per-cluster vector sums, cluster sizes and reassignment count as one flat array."""
    slices, centres, width = codebook.shape
    codes = assign_nearest_centres(matrix, codebook)
    cluster_indices = (codes + np.arange(slices) * centres).ravel()
    element_indices = (cluster_indices[:, None] * width + np.arange(width)).ravel()
    n_reassigned = (
        0
        if previous_codebook is None
        else np.count_nonzero(
            codes != assign_nearest_centres(matrix, previous_codebook)
        )
    )
    sums = np.bincount(element_indices, matrix.ravel(), codebook.size)
    return np.concatenate(
        [sums, np.bincount(cluster_indices, minlength=slices * centres), [n_reassigned]]
    )

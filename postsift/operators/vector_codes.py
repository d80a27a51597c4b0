"""Product quantization (Jegou et al., 2011) with one byte per subvector.

Sentence embeddings concentrate their variance in a few directions. They are first rotated to
balance those directions across subspaces (Ge et al., 2013), which greatly reduces quantization
error.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.matrices import matrix_to_list_array, as_matrix
from postsift.operators import clustering
from postsift.operators.joins import Measured, checkpoint_and_measure
from postsift.operators.ranking import SCORE_SCALE
from postsift.operators.vector_search import Metric, nearest
from postsift.sources.folder import Commit, Snapshot

CODEBOOK_TABLE = "codebook"
CODES_TABLE = "codes"
AXES_TABLE = "code_axes"

_VALUES_PER_BYTE = 256


def save_codes(
    commit: Commit,
    vectors: DataFrame,
    width: int,
    code_bytes: int,
    max_passes: int = clustering.MAX_PASSES,
) -> None:
    """Train a quantizer on ``vectors(id, embedding)`` and save it with one ``code`` per vector."""
    original = checkpoint_and_measure(vectors)
    axes = _compute_principal_axes(original, width, code_bytes)
    rotated = checkpoint_and_measure(_rotate_vectors(original.frame, axes))
    model = clustering.fit(rotated, width, _VALUES_PER_BYTE, code_bytes, max_passes)
    broadcast_codebook = commit.spark.sparkContext.broadcast(model.means)

    def encode(embeddings: pa.Array) -> pa.Array:
        codes = clustering.assign_nearest_centres(
            as_matrix(embeddings), broadcast_codebook.value
        ).astype(np.uint8)
        buffers = [None, pa.py_buffer(codes.tobytes())]
        return pa.Array.from_buffers(pa.binary(code_bytes), len(codes), buffers).cast(
            pa.binary()
        )

    codes = rotated.frame.select(
        "id", F.arrow_udf(encode, "binary")("embedding").alias("code")
    )
    commit.replace_all(
        {
            AXES_TABLE: clustering.codebook_to_dataframe(commit.spark, axes[None]),
            CODEBOOK_TABLE: clustering.codebook_to_dataframe(commit.spark, model.means),
            CODES_TABLE: codes,
        }
    )


def search_codes(snapshot: Snapshot, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, id, approx_score`` for each query's top ``k``, using only codes."""
    broadcast_codebook = snapshot.spark.sparkContext.broadcast(
        clustering.read_codebook(snapshot.read(CODEBOOK_TABLE))
    )

    def decode(codes: pa.Array) -> np.ndarray:
        num_subspaces = len(broadcast_codebook.value)
        packed = codes.cast(pa.binary(num_subspaces))
        centroid_ids = np.frombuffer(
            packed.buffers()[1], np.uint8, len(codes) * num_subspaces
        )
        return broadcast_codebook.value[
            np.arange(num_subspaces), centroid_ids.reshape(-1, num_subspaces)
        ].reshape(len(codes), -1)

    codes = snapshot.read(CODES_TABLE).withColumnRenamed("code", "embedding")
    # Round the score to the precision used for ranking.
    approx_score = F.rint(F.col("score") * SCORE_SCALE) / SCORE_SCALE
    (axes,) = clustering.read_codebook(snapshot.read(AXES_TABLE))
    hits = nearest(codes, _rotate_vectors(queries, axes), k, Metric(vectors=decode))
    return hits.select("query_id", "rank", "id", approx_score.alias("approx_score"))


def _compute_principal_axes(
    vectors: Measured, width: int, num_subspaces: int
) -> np.ndarray:
    """Return orthonormal rows, assigned round-robin to subspaces by descending eigenvalue."""
    if vectors.rows == 0:
        return np.eye(width)
    moments = clustering.sum_batch_statistics(
        vectors.frame, lambda matrix: (matrix.T @ matrix).ravel()
    )
    sorted_axes = np.linalg.eigh(moments.reshape(width, width)).eigenvectors.T[::-1]
    return sorted_axes[np.argsort(np.arange(width) % num_subspaces, kind="stable")]


def _rotate_vectors(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Rotate the embeddings into the basis ``axes``, preserving inner products."""
    broadcast_axes = vectors.sparkSession.sparkContext.broadcast(axes)

    def rotate(embeddings: pa.Array) -> pa.Array:
        return matrix_to_list_array(as_matrix(embeddings) @ broadcast_axes.value.T)

    return vectors.withColumn(
        "embedding", F.arrow_udf(rotate, "array<double>")("embedding")
    )

"""PCA whitening of integer vectors, with results that do not depend on partitioning.

Each task sums the outer products of its distinct vectors in integer arithmetic, so the scatter
matrix is exact and its size depends only on the vector width. ``exact_eigen`` computes the
principal components. The transform is one matrix product per batch and needs no shuffle.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.matrices import matrix_to_list_array
from postsift.llm.arrays import flatten_lists
from postsift.llm.columns import slice_batches, apply_per_slice, with_struct_fields
from postsift.llm.exact_eigen import leading_eigenpairs
from postsift.session import written
from postsift.sources import files

# Maximum number of rows and columns in the matrices sent to the driver and to every executor.
MAX_WIDTH = 2048

# Arbitrary-precision sums are serialized as digits of this many bits.
_DIGIT_BITS = 62


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n`` distinct vectors with element-wise totals ``sums``.

    The rows of ``axes`` are unit eigenvectors of the population covariance (divisor ``n``).
    ``variances`` holds their eigenvalues in descending order, and ``explained`` the corresponding
    explained variance ratios.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, distinct_df: DataFrame, n_components: int) -> "Whitening":
        """Fit up to ``n_components`` principal components on all rows of ``distinct_vectors``.

        A zero-variance direction cannot be whitened, so the component count is capped at the exact
        rank of the covariance, which is zero for an empty table or a single vector. Repeated
        eigenvalues get an arbitrary but deterministic orthonormal basis of their eigenspace.
        """
        if n_components < 1:
            raise ValueError(f"components must be at least 1, not {n_components}")
        moments = _compute_moments(distinct_df)
        n, sums = moments[0, 0], moments[0, 1:]
        scatter = n * moments[1:, 1:] - np.outer(sums, sums)
        eigenvalues, axes = leading_eigenpairs(
            distinct_df.sparkSession, scatter, n_components
        )
        return cls(
            n,
            sums.tolist(),
            axes,
            eigenvalues / float(n * n),
            eigenvalues / float(scatter.trace()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``, with no loss of precision."""
        params = json.loads(files.read_bytes(spark, path))
        variances = np.array(params["variances"])
        explained = np.array(params["explained"])
        axes = np.array(params["axes"]).reshape(len(variances), len(params["sums"]))
        return cls(params["n"], params["sums"], axes, variances, explained)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so later vectors and queries use the same basis."""
        files.publish(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist).encode()
        )

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add ``whitened``: each centred ``vector`` projected on the axes, in standard deviations.

        Vectors are truncated or zero-padded to the fitted width. A vector that is null or contains
        a null yields null. All rows, including duplicates, and all other columns are preserved; an
        existing ``whitened`` column is replaced.
        """
        valid_vector = F.when(_is_valid_vector(), F.col("vector"))

        def whiten(batch: pa.Array) -> list[pa.Array]:
            whitened = matrix_to_list_array(self._projected(batch.drop_null()))
            is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
            return [whitened.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))]

        resized = _pad_or_truncate(valid_vector, len(self.sums))
        return with_struct_fields(
            vectors, apply_per_slice(whiten, "whitened array<double>", resized)
        )

    def identity_error(self, distinct_df: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        The covariance is computed from the given rows. Returns 0 if there are no rows or no
        components.
        """

        def sum_outer_products(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "vector"):
                rows = np.insert(self._projected(batch["vector"]), 0, 1, axis=1)
                products = (rows.T @ rows).ravel()
                yield pa.record_batch(
                    {"cell": np.arange(len(products)), "total": products}
                )

        resized = distinct_df.select(
            _pad_or_truncate(F.col("vector"), len(self.sums)).alias("vector")
        )
        partial_sums = resized.mapInArrow(
            sum_outer_products, "cell bigint, total double"
        )
        cells = (
            partial_sums.groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
            .sort_by("cell")
        )
        if len(cells) <= 1:
            return 0.0
        sums = cells["total"].to_numpy().reshape(len(self.axes) + 1, -1)
        means = sums / sums[0, 0]
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(np.abs(covariance - np.eye(len(covariance))).max())

    def _projected(self, vectors: pa.Array) -> np.ndarray:
        rows = flatten_lists(vectors)[0].reshape(len(vectors), len(self.sums))
        mean_parts = [divmod(total, self.n) for total in self.sums]
        int_mean = np.array([quotient for quotient, _ in mean_parts], np.int64)
        # Subtract the integer part of the mean in 32-bit halves to avoid rounding and overflow.
        centred = ((rows >> 32) - (int_mean >> 32)) * 2.0**32 + (
            rows % 2**32 - int_mean % 2**32
        )
        centred -= [remainder / self.n for _, remainder in mean_parts]
        return centred @ self.axes.T / np.sqrt(self.variances)


def distinct_vectors(vectors: DataFrame, folder: str | None = None) -> DataFrame:
    """Deduplicate the integer ``vector`` column, so duplicates do not bias the components.

    Vectors that are null or contain a null are dropped, shorter ones are zero-padded to the
    longest, and other columns are ignored. The result is written to the shared ``folder``.
    """
    valid_df = vectors.filter(_is_valid_vector())
    width = valid_df.agg(F.max(F.size("vector"))).first()[0] or 0
    if width > MAX_WIDTH:
        raise ValueError(f"vectors may be at most {MAX_WIDTH} wide, not {width}")
    padded = valid_df.select(_pad_or_truncate(F.col("vector"), width).alias("vector"))
    return written(padded.distinct(), folder)


def _is_valid_vector() -> Column:
    return F.forall("vector", F.isnotnull)


def _pad_or_truncate(vector: Column, width: int) -> Column:
    zeros = F.array_repeat(F.lit(0).cast("bigint"), width)
    return F.slice(F.concat(vector.cast("array<bigint>"), zeros), 1, width)


def _compute_moments(distinct_df: DataFrame) -> np.ndarray:
    """Return the exact sum of the outer products of the vectors, each with a 1 prepended."""
    digits = distinct_df.mapInArrow(
        _partition_moments, "i int, j int, place int, digit bigint"
    )
    total = F.sum(F.col("digit").cast("decimal(28, 0)")).alias("total")
    cells = digits.groupBy("i", "j", "place").agg(total).toArrow()
    size = int(cells["j"].to_numpy().max(initial=0)) + 1
    moments = np.zeros((size, size), object)
    for i, j, place, digit in zip(*(column.to_pylist() for column in cells.columns)):
        moments[i, j] += int(digit) << place * _DIGIT_BITS
    return moments + np.triu(moments, 1).T


def _partition_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of one partition's moments as digits; the top digit is signed."""
    total = sum(
        _exact_gram_matrix(batch["vector"])
        for batch in slice_batches(batches, "vector")
    )
    if np.ndim(total) == 0:
        return
    i, j = (indices.astype(np.int32) for indices in np.triu_indices(len(total)))
    num_digits = np.abs(total).max().bit_length() // _DIGIT_BITS + 1
    for place in range(num_digits):
        shifted = total[i, j] >> place * _DIGIT_BITS
        digit = (
            shifted if place == num_digits - 1 else shifted % 2**_DIGIT_BITS
        ).astype(np.int64)
        yield pa.record_batch(
            {"i": i, "j": j, "place": np.full_like(i, place), "digit": digit}
        )


def _exact_gram_matrix(vectors: pa.Array) -> np.ndarray:
    """Compute the Gram matrix with doubles for rows too small to round, and integers otherwise."""
    values = flatten_lists(vectors)[0]
    rows = np.insert(
        values.reshape(len(vectors), len(values) // len(vectors)), 0, 1, axis=1
    )
    doubles = rows.astype(float)
    is_small = np.abs(doubles).max(axis=1) ** 2 * len(rows) < 2**52
    small = doubles[is_small]
    large = rows[~is_small].astype(object)
    return (small.T @ small).astype(np.int64).astype(object) + large.T @ large

"""Leading eigenpairs of an integer scatter matrix, from its exact characteristic polynomial.

The error of a floating-point solver is relative to the largest eigenvalue, so small eigenvalues are
lost in rounding noise and the rank cannot be determined. This module only rounds in the last step:

1. Each task reduces the matrix to Hessenberg form modulo its primes and computes the polynomial.
   The Chinese remainder theorem recovers the integer coefficients (Cohen, 1993, section 2.2).
2. One task per component isolates its root by bisection. All roots are real, so Descartes' rule of
   signs gives the exact number of roots above a point.
3. The same task finds the null space of the matrix shifted by that root, using inverse iteration
   at a precision that depends on the root's magnitude.
"""

import decimal
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Precision of root isolation, in bits. Roots that still share an interval count as a repeated root.
ROOT_BITS = 160

_MAX_ITERATIONS = 64


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` positive eigenvalues, descending, and unit eigenvectors as rows.

    ``matrix`` must be a symmetric positive semidefinite matrix of Python integers. A repeated
    eigenvalue gets an orthonormal basis of its eigenspace. Each vector's largest-magnitude entry is
    positive.
    """
    polynomial = characteristic_polynomial(spark, matrix)
    while polynomial[-1] == 0:
        polynomial.pop()
    count = min(count, len(polynomial) - 1)
    inputs_bc = spark.sparkContext.broadcast((matrix, polynomial))

    def solve(root_indices: pa.Array) -> pa.Array:
        pairs = [
            _eigenpairs_for_root(*inputs_bc.value, i, count)
            for i in root_indices.to_pylist()
        ]
        return pa.array(pairs, pa.list_(pa.list_(pa.float64())))

    tasks_df = spark.range(count, numPartitions=max(count, 1))
    pairs_df = tasks_df.select(
        "id", F.arrow_udf(solve, "array<array<double>>")("id").alias("pairs")
    )
    collected = [pair for row in sorted(pairs_df.collect()) for pair in row.pairs]
    pairs = np.array(collected).reshape(count, len(matrix) + 1)
    return pairs[:, 0], pairs[:, 1:]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of det(xI - matrix), highest power first, for a semidefinite matrix."""
    # By Hadamard's inequality, no principal minor exceeds the product of its diagonal.
    bound = math.prod(1 + entry for entry in matrix.diagonal())
    prime_iter = _iter_primes(len(matrix))
    primes = []
    modulus = 1
    while modulus <= 2 * bound:
        primes.append(next(prime_iter))
        modulus *= primes[-1]
    matrix_bc = spark.sparkContext.broadcast(matrix)

    def compute_residues(indices: pa.Array) -> pa.Array:
        polynomials = [
            characteristic_polynomial_mod(matrix_bc.value, primes[i])
            for i in indices.to_pylist()
        ]
        return pa.array(polynomials, pa.list_(pa.int64()))

    num_partitions = min(len(primes), spark.sparkContext.defaultParallelism)
    residues_df = spark.range(len(primes), numPartitions=num_partitions).select(
        "id", F.arrow_udf(compute_residues, "array<bigint>")("id").alias("residues")
    )
    residues = residues_df.toArrow().sort_by("id")["residues"].to_pylist()
    return solve_crt(residues, primes)


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial's coefficients modulo a prime, highest power first."""
    size = len(matrix)
    dtype = float if prime <= _max_safe_modulus(size) else object
    hessenberg = _hessenberg((matrix % prime).astype(dtype), prime)
    # Row n is the polynomial of the leading n by n block, lowest power first.
    minors = np.zeros((size + 1, size + 1), dtype)
    minors[0, 0] = 1
    subdiag_products = np.ones(size, dtype)
    for n in range(size):
        subdiag_products[:n] = subdiag_products[:n] * hessenberg[n, n - 1] % prime
        factors = subdiag_products[: n + 1] * hessenberg[: n + 1, n] % prime
        prev_minors = minors[: n + 1, : n + 2]
        minors[n + 1, : n + 2] = (
            np.roll(prev_minors[n], 1) - factors @ prev_minors
        ) % prime
    return minors[size, ::-1].astype(np.int64)


def solve_crt(residues: Sequence[Sequence[int]], primes: Sequence[int]) -> list[int]:
    """Return the integers of smallest magnitude that have the given residues modulo each prime."""
    solutions, modulus = np.zeros(len(residues[0]), object), 1
    for prime_residues, prime in zip(residues, primes, strict=True):
        delta = np.array(prime_residues, object) - solutions % prime
        solutions += delta * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [n - modulus if 2 * n > modulus else n for n in solutions]


def isolate_root(
    polynomial: list[int], root_index: int
) -> tuple[Fraction, Fraction, range]:
    """Return ``(low, high, indices)``, where the root at ``root_index`` lies in ``(low, high]``.

    All roots must be real and positive. They are indexed from 0 in descending order, and
    ``indices`` covers every root in the interval.
    """
    low = Fraction(0)
    high = Fraction(1 << abs(polynomial[1]).bit_length())
    num_above_low = len(polynomial) - 1
    num_above_high = 0
    while (high - low) * 2**ROOT_BITS > low:
        mid = (low + high) / 2
        scale_bits = mid.denominator.bit_length() - 1
        scaled = [c << power * scale_bits for power, c in enumerate(polynomial)]
        if num_above_low - num_above_high > 1:
            num_above = _count_roots_above(scaled, mid.numerator)
        else:
            # With only one root left in the interval, the sign at the midpoint is enough.
            value = _synthetic_division(scaled, mid.numerator)[-1]
            num_above = num_above_high + ((-value if num_above_high % 2 else value) < 0)
        if num_above > root_index:
            low, num_above_low = mid, num_above
        else:
            high, num_above_high = mid, num_above
    return low, high, range(num_above_high, num_above_low)


def null_space(matrix: np.ndarray, shift: Fraction, dimension: int) -> np.ndarray:
    """Return orthonormal rows spanning the approximate null space of ``matrix - shift * I``.

    ``shift`` must be close to an eigenvalue.
    """
    range_bits = math.ceil(matrix.trace() / shift).bit_length()
    with decimal.localcontext(
        prec=math.ceil((ROOT_BITS + range_bits + 64) * math.log10(2))
    ):
        to_decimal = np.vectorize(decimal.Decimal, otypes=[object])
        shifted = to_decimal(matrix)
        root = decimal.Decimal(shift.numerator) / shift.denominator
        shifted[np.diag_indices(len(matrix))] -= root
        lu, permutation = _lu_factorise(shifted)
        vectors = to_decimal(
            np.random.default_rng(0).normal(size=(dimension, len(matrix)))
        )
        for _ in range(_MAX_ITERATIONS):
            previous, vectors = vectors, _orthonormalise(
                _solved(lu, vectors.T[permutation]).T
            )
            if np.abs(vectors - vectors @ previous.T @ previous).max() < 1e-30:
                break
    vectors = vectors.astype(float)
    return vectors * np.sign(
        np.take_along_axis(vectors, np.abs(vectors).argmax(1)[:, None], 1)
    )


def _eigenpairs_for_root(
    matrix: np.ndarray, polynomial: list[int], root_index: int, count: int
) -> list[list]:
    """Return ``[eigenvalue, *vector]`` rows. A repeated root returns all at its first index."""
    low, high, root_indices = isolate_root(polynomial, root_index)
    if root_index != root_indices.start:
        return []
    # Shift to just outside the interval, so that the shifted matrix is not exactly singular.
    vectors = null_space(
        matrix, 2 * high - low, min(root_indices.stop, count) - root_index
    )
    return [[float(high), *vector] for vector in vectors]


def _max_safe_modulus(size: int) -> int:
    """Return the modulus up to which float64 sums ``size`` products of residues exactly."""
    return math.isqrt(2**53 // (size + 1))


def _iter_primes(size: int) -> Iterator[int]:
    """Iterate over the primes that are safe for float64 at this matrix size, largest first."""
    max_modulus = _max_safe_modulus(size)
    divisors = np.arange(2, math.isqrt(max_modulus) + 1)
    return (n for n in range(max_modulus, 1, -1) if (n % divisors).all())


def _hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the Hessenberg matrix H with ``matrix @ L = L @ H`` for a unit lower triangular L.

    H and L are built one column at a time from matrix-vector products, so only vectors need to be
    reduced modulo the prime. Pivoting permutes the rows and columns of ``matrix`` in place.
    """
    size = len(matrix)
    hessenberg = np.zeros_like(matrix)
    lower = np.eye(size, dtype=matrix.dtype)
    inverse = np.eye(size, dtype=matrix.dtype)
    for n in range(size):
        head, tail = slice(n + 1), slice(n + 1, size)
        inverse[n, :n] = -lower[n, :n] @ inverse[:n, :n] % prime
        # Copy the column, because multiplying by a strided vector is several times slower.
        product = matrix[:, n:] @ lower[n:, n].copy() % prime
        hessenberg[head, n] = column = inverse[head, head] @ product[head] % prime
        residual = (product[tail] - lower[tail, head] @ column) % prime
        if len(nonzero := np.flatnonzero(residual)):
            residual[[0, nonzero[0]]] = residual[[nonzero[0], 0]]
            for view in (matrix, matrix.T, lower[:, head]):
                view[[n + 1, n + 1 + nonzero[0]]] = view[[n + 1 + nonzero[0], n + 1]]
            hessenberg[n + 1, n] = residual[0]
            lower[tail, n + 1] = residual * pow(int(residual[0]), -1, prime) % prime
    return hessenberg


def _synthetic_division(polynomial: list[int], point: int) -> list[int]:
    """Divide by x - point. Return the quotient, then the remainder (the value at ``point``)."""
    return list(
        accumulate(polynomial, lambda acc, coefficient: acc * point + coefficient)
    )


def _count_roots_above(polynomial: list[int], point: int) -> int:
    """Count the roots above ``point`` from the sign changes in its Taylor coefficients."""
    signs = []
    while polynomial:
        *polynomial, coefficient = _synthetic_division(polynomial, point)
        signs += [coefficient > 0] if coefficient else []
    return sum(a != b for a, b in pairwise(signs))


def _lu_factorise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorise in place with partial pivoting. Return the factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for n in range(len(matrix)):
        pivot = n + np.abs(matrix[n:, n]).argmax()
        matrix[[n, pivot]], permutation[[n, pivot]] = (
            matrix[[pivot, n]],
            permutation[[pivot, n]],
        )
        matrix[n + 1 :, n] /= matrix[n, n]
        matrix[n + 1 :, n + 1 :] -= np.outer(matrix[n + 1 :, n], matrix[n, n + 1 :])
    return matrix, permutation


def _solved(lu: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    for n in range(len(lu)):
        rhs[n] -= lu[n, :n] @ rhs[:n]
    for n in reversed(range(len(lu))):
        rhs[n] = (rhs[n] - lu[n, n + 1 :] @ rhs[n + 1 :]) / lu[n, n]
    return rhs


def _orthonormalise(vectors: np.ndarray) -> np.ndarray:
    for n, vector in enumerate(vectors):
        vector -= vectors[:n] @ vector @ vectors[:n]
        vector /= (vector @ vector).sqrt()
    return vectors

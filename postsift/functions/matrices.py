"""Conversions between Arrow list columns and NumPy matrices, for use on executors."""

import zlib

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors without nulls to a float64 matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like ``as_matrix``, but L2-normalize each non-zero row."""
    matrix = as_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array with the same element type."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack(vectors: pa.Array) -> pa.Array:
    """Losslessly compress equal-length vectors without nulls into one binary value each.

    Bytes are grouped by their position within an element (byte shuffling), because signs and
    exponents vary little and compress well. The first byte of each value stores the dtype code.
    """
    values = vectors.flatten().to_numpy()
    shape = (len(vectors), len(values) // max(len(vectors), 1), values.itemsize)
    dtype_code = values.dtype.char.encode()
    rows = values.view(np.uint8).reshape(shape)
    return pa.array(
        [dtype_code + zlib.compress(row.T.copy(), 1) for row in rows], pa.binary()
    )


def unpack_vectors(packed: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Decompress vectors encoded by ``pack``."""
    rows = packed.to_pylist()
    if not rows:
        return matrix_to_list_array(np.empty((0, 0)))
    dtype = np.dtype(chr(rows[0][0]))
    raw_bytes = np.frombuffer(
        b"".join(zlib.decompress(row[1:]) for row in rows), np.uint8
    )
    byte_planes = raw_bytes.reshape(len(rows), dtype.itemsize, -1).swapaxes(0, 1)
    return matrix_to_list_array(
        np.stack(list(byte_planes), axis=2).view(dtype)[:, :, 0]
    )

"""Text embedding encoders. Jobs accept any object that implements the ``Encoder`` protocol."""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.matrices import matrix_to_list_array, as_matrix
from postsift.functions.text import standard_tokens
from postsift.functions.vectors import is_valid_vector
from postsift.operators.joins import lookup_join, checkpoint_and_measure, split_by_count
from postsift.operators.ranking import with_row_key
from postsift.session import checkpoint

# Maximum input length of a sentence model, in tokens.
MAX_TOKENS = 512

ENCODED_SCHEMA = "n_tokens int, embedding array<float>"


class Encoder(Protocol):
    """Text encoder interface. Encoders with the same ``fingerprint`` produce the same vectors."""

    width: int
    fingerprint: str

    def encode(self, df: DataFrame, text: Column | str) -> DataFrame:
        """Add ``embedding`` (``width`` floats) and ``n_tokens``, the number of tokens pooled."""


class TokenMeanEncoder:
    """Encode a text by mean-pooling its token vectors from a ``token, embedding`` lookup table.

    Tokens without a valid vector are skipped, and a text with none gets the zero vector. A small
    table is broadcast, so texts are encoded without a shuffle. For a larger table, only the most
    frequent tokens are broadcast, and the remaining vectors are fetched with a join.
    """

    def __init__(
        self,
        token_vectors: DataFrame,
        width: int,
        max_tokens: int | None = MAX_TOKENS,
        analyzer: Callable[[Column | str], Column] = standard_tokens,
    ):
        self.width = width
        self.max_tokens = max_tokens
        self._analyzer = analyzer
        valid_vectors = token_vectors.filter(is_valid_vector(F.col("embedding"), width))
        lookup_table = valid_vectors.select("token", F.col("embedding").alias("vector"))
        self._table = checkpoint_and_measure(
            lookup_table, digest="bit_xor(xxhash64(token, vector))"
        )
        self.fingerprint = (
            f"{self._table.totals['digest']}/{analyzer.__name__}/{max_tokens}"
        )
        if self._table.is_small:
            sc = token_vectors.sparkSession.sparkContext
            self._shared = sc.broadcast(self._table.frame.toArrow())

    def encode(self, df: DataFrame, text: Column | str) -> DataFrame:
        tokens = F.coalesce(self._analyzer(text), F.array())
        if self.max_tokens is not None:
            tokens = F.slice(tokens, 1, self.max_tokens)
        if self._table.is_small:
            return self._encode_in_place(df, tokens)
        return self._encode_by_join(df, tokens)

    def _encode_in_place(self, df: DataFrame, tokens: Column) -> DataFrame:
        broadcast_table, width = self._shared, self.width

        def mean_pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = broadcast_table.value["token"].combine_chunks()
            vectors_by_dim = (
                as_matrix(broadcast_table.value["vector"]).reshape(-1, width).T.copy()
            )
            for token_lists in batches:
                yield _mean_pool_embeddings(token_lists, vocabulary, vectors_by_dim)

        encoded = df.withColumn(
            "_encoded", F.arrow_udf(mean_pool, ENCODED_SCHEMA)(tokens)
        )
        return encoded.select(*df.columns, "_encoded.*")

    def _encode_by_join(self, df: DataFrame, tokens: Column) -> DataFrame:
        keyed = with_row_key(df, "_row")
        row_tokens = keyed.select(
            "_row", F.explode(F.array_distinct(tokens)).alias("token")
        )
        token_counts = row_tokens.groupBy("token").agg(F.count("*").alias("uses"))
        common, rare = split_by_count(
            self._table.frame.join(token_counts, "token"), "uses"
        )
        remaining_tokens = checkpoint(
            row_tokens.join(F.broadcast(common.select("token")), "token", "left_anti")
        )
        rare_vectors_by_row = (
            lookup_join(remaining_tokens, rare, "token")
            .groupBy("_row")
            .agg(F.collect_list(F.struct("token", "vector")).alias("_rare"))
        )
        sc = df.sparkSession.sparkContext
        width = self.width
        broadcast_table = sc.broadcast(common.select("token", "vector").toArrow())

        def mean_pool(token_lists: pa.Array, rare_lists: pa.Array) -> pa.Array:
            common_entries = broadcast_table.value
            rare_entries = rare_lists.flatten()
            vocabulary = pa.concat_arrays(
                [*common_entries["token"].chunks, rare_entries.field("token")]
            )
            vector_columns = (common_entries["vector"], rare_entries.field("vector"))
            vectors = np.vstack(
                [as_matrix(column).reshape(-1, width) for column in vector_columns]
            )
            return _mean_pool_embeddings(token_lists, vocabulary, vectors.T.copy())

        pooled = F.arrow_udf(mean_pool, ENCODED_SCHEMA)(tokens, "_rare")
        encoded = keyed.join(rare_vectors_by_row, "_row", "left").withColumn(
            "_encoded", pooled
        )
        return encoded.select(*df.columns, "_encoded.*")


def to_encoded_array(token_counts: np.ndarray, vectors: np.ndarray) -> pa.StructArray:
    """Pack token counts and pooled vectors into an Arrow array matching ``ENCODED_SCHEMA``."""
    columns = [
        pa.array(token_counts, pa.int32()),
        matrix_to_list_array(vectors.astype(np.float32)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "embedding"])


def _mean_pool_embeddings(
    token_lists: pa.Array, vocabulary: pa.Array, vectors_by_dim: np.ndarray
) -> pa.Array:
    token_ids = pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    row_indices = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )[token_ids >= 0]
    token_ids = token_ids[token_ids >= 0]
    token_counts = np.bincount(row_indices, minlength=len(token_lists))
    sums = [
        np.bincount(row_indices, values[token_ids], len(token_lists))
        for values in vectors_by_dim
    ]
    return to_encoded_array(
        token_counts, np.column_stack(sums) / np.maximum(token_counts, 1)[:, None]
    )

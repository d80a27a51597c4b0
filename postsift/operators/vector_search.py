"""Inner-product search between query and post vectors, using matrix products over Arrow batches.

``vectors`` has ``id``, ``embedding`` and any passthrough columns. ``queries`` has ``query_id`` and
``embedding``. All embeddings must be finite and have the same dimension. If both tables have a
``cell`` column, a query is scored only against vectors in its cell; it may appear in several cells.

A small query table is broadcast, so the vectors are scored without a shuffle. Otherwise both sides
are split into tiles of bounded size and cogrouped. In both cases a top-k search emits only the rows
that can still reach the top k.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsift.functions.matrices import as_matrix, as_unit_matrix
from postsift.functions.vectors import is_valid_vector, weighted_sum
from postsift.operators.joins import Measured, lookup_join, checkpoint_and_measure
from postsift.operators.ranking import SCORE_SCALE, ranking_order, top_k
from postsift.session import checkpoint, get_shuffle_partitions

# Embedding dimension of the sentence model.
MODEL_WIDTH = 768

# Target number of rows from each side per tile.
TILE_ROWS = 8192

# Maximum queries per matrix product, which bounds the size of the score matrix.
_QUERY_BLOCK_SIZE = 256

# Maximum bytes of vectors to decode at a time, since a task holds several copies of them.
_MAX_DECODED_BYTES = 4 * 2**20

# Maximum scores a task caches across batches. Queries whose k exceeds their share of the cache are
# pruned within each batch instead.
_MAX_CACHED_SCORES = 2**24

_UNLIMITED_DEPTH = 2**62

Decoder = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Metric:
    """Decoders that convert each side's ``embedding`` column to a matrix for scoring."""

    vectors: Decoder = as_matrix
    queries: Decoder = as_matrix


INNER_PRODUCT = Metric()
COSINE = Metric(as_unit_matrix, as_unit_matrix)


def usable(rows: DataFrame, width: int = MODEL_WIDTH) -> DataFrame:
    """Filter to rows whose ``embedding`` has exactly ``width`` elements, all finite."""
    return rows.where(is_valid_vector(F.col("embedding"), width))


def score_all_pairs(
    vectors: DataFrame, queries: DataFrame | Measured, metric: Metric = INNER_PRODUCT
) -> DataFrame:
    """Return ``query_id``, ``score`` and the vector's non-embedding columns for every pair."""
    return _score(vectors, queries, F.lit(_UNLIMITED_DEPTH), metric).drop("_k")


def nearest(
    vectors: DataFrame,
    queries: DataFrame | Measured,
    k: int,
    metric: Metric = INNER_PRODUCT,
    own_k: str | None = None,
    use_tiling: bool = False,
) -> DataFrame:
    """Return the exact top ``k`` vectors for each query, with ``score`` and ``rank``.

    ``own_k`` optionally names a column of ``queries`` that holds a smaller per-query limit. Set
    ``use_tiling`` to skip checkpointing queries that are known to be numerous and safe to re-read.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    candidates = _score(
        vectors, queries, F.col(own_k) if own_k else F.lit(k), metric, use_tiling
    )
    return top_k(candidates, ["query_id"], ranking_order(), k, own_k and "_k").drop(
        "_k"
    )


def refine_queries(
    queries: DataFrame, hits: DataFrame, vectors: DataFrame, feedback_weight: float
) -> DataFrame:
    """Move each query towards the centroid of its hits by ``feedback_weight`` (Rocchio, 1971)."""
    hit_vectors = lookup_join(vectors, hits.select("query_id", "rank", "id"), "id")
    # Each group holds only one query's k hits. Sorting makes the summation order deterministic.
    sorted_embeddings = F.sort_array(F.collect_list(F.struct("rank", "embedding")))[
        "embedding"
    ]
    hits_by_query = hit_vectors.groupBy("query_id").agg(sorted_embeddings.alias("hits"))
    num_hits = F.size("hits")
    hit_sum = weighted_sum(
        F.col("hits"), F.array_repeat(F.lit(1), num_hits), F.size("embedding")
    )
    refined = F.zip_with(
        "embedding",
        hit_sum,
        lambda q, h: (1 - feedback_weight) * q + feedback_weight * h / num_hits,
    )
    return queries.join(hits_by_query, "query_id").select(
        "query_id", refined.alias("embedding")
    )


def nearest_with_feedback(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    num_refinements: int,
    feedback_weight: float = 0.5,
) -> DataFrame:
    """Run ``nearest`` with pseudo-relevance feedback; ``is_new`` flags hits not found initially."""
    vectors = checkpoint(vectors)
    initial_hits = hits = checkpoint(nearest(vectors, queries, k))
    for _ in range(num_refinements):
        refined = checkpoint_and_measure(
            refine_queries(queries, hits, vectors, feedback_weight)
        )
        queries = refined.frame
        hits = nearest(vectors, refined, k)
    initial_pairs = initial_hits.select("query_id", "id", F.lit(False).alias("is_new"))
    return hits.join(initial_pairs, ["query_id", "id"], "left").fillna({"is_new": True})


def _score(
    vectors: DataFrame,
    queries: DataFrame | Measured,
    k: Column,
    metric: Metric,
    use_tiling: bool = False,
) -> DataFrame:
    if isinstance(queries, Measured) or not use_tiling:
        measured = checkpoint_and_measure(queries)
        queries = measured.frame
        use_tiling = not measured.is_small
    cell = F.col("cell") if "cell" in queries.columns else F.lit(0)
    queries = queries.select(
        "query_id", "embedding", cell.alias("_cell"), k.alias("_k")
    )
    schema = StructType(
        [field for field in vectors.schema if field.name != "embedding"]
    )
    schema = (
        schema.add("query_id", "long")
        .add("score", "double")
        .add("_k", "long")
        .toNullable()
    )
    vectors = vectors.withColumn("_cell", cell)
    if not use_tiling:
        broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
            queries.toArrow()
        )
        return vectors.mapInArrow(
            lambda rows: _score_partition(rows, broadcast_queries.value, metric), schema
        )

    empty_table = to_arrow_schema(schema).empty_table()

    def score_tile(vector_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
        batches = vector_tile.drop_columns(["_row_tile", "_query_tile"]).to_batches()
        scored = list(_score_partition(batches, query_tile, metric))
        return pa.Table.from_batches(scored) if scored else empty_table

    vector_tiles, query_tiles = _tiles(vectors, queries)
    return vector_tiles.cogroup(query_tiles).applyInArrow(score_tile, schema)


def _tiles(vectors: DataFrame, queries: DataFrame) -> tuple[GroupedData, GroupedData]:
    """Group both sides into tiles that pair every vector bucket with every query bucket per cell."""

    def count_buckets(rows: DataFrame, count_col: str) -> DataFrame:
        return rows.groupBy("_cell").agg(
            F.ceil(F.count("*") / TILE_ROWS).alias(count_col)
        )

    def hash_to_bucket(key_col: str, count_col: str) -> Column:
        return F.pmod(F.xxhash64(key_col, F.spark_partition_id()), F.col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def group_by_tile(
        rows: DataFrame, row_tile: Column, query_tile: Column
    ) -> GroupedData:
        # Re-alias to avoid ambiguous columns, since both sides may derive from the same DataFrame.
        columns = (F.col(name).alias(name) for name in rows.columns)
        tiled = lookup_join(rows, grid, "_cell").select(
            *columns, row_tile.alias("_row_tile"), query_tile.alias("_query_tile")
        )
        tile_keys = ["_cell", "_row_tile", "_query_tile"]
        return tiled.repartition(
            get_shuffle_partitions(rows.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    grid = checkpoint_and_measure(
        count_buckets(vectors, "_row_tiles").join(
            count_buckets(queries, "_query_tiles"), "_cell"
        )
    )
    return (
        group_by_tile(
            vectors, hash_to_bucket("id", "_row_tiles"), explode_buckets("_query_tiles")
        ),
        group_by_tile(
            queries,
            explode_buckets("_row_tiles"),
            hash_to_bucket("query_id", "_query_tiles"),
        ),
    )


def _score_partition(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, metric: Metric
) -> Iterator[pa.RecordBatch]:
    """Score one partition's vectors cell by cell and yield the top-k candidates."""
    query_ids, depths = (
        queries[name].to_numpy().astype(np.int64) for name in ("query_id", "_k")
    )
    query_matrix = metric.queries(queries["embedding"])
    queries_by_cell = _group_rows_by_cell(queries["_cell"].to_numpy(), depths)
    top_keys_by_block = {}
    for batch in _split_batches(batches):
        for cell, rows in _group_rows_by_cell(
            batch["_cell"].to_numpy(), batch["id"].to_numpy()
        ).items():
            if cell not in queries_by_cell:
                continue
            vector_matrix = metric.vectors(batch["embedding"].take(rows))
            for block in _iter_query_blocks(queries_by_cell[cell], depths):
                # Adding 0.0 normalizes the -0.0 scores that a zero vector can produce.
                scores = query_matrix[block] @ vector_matrix.T + 0.0
                k = int(depths[block[0]])
                mask, top_keys = _select_top_k_candidates(
                    scores, top_keys_by_block.get(block[0], scores[:, :0]), k
                )
                if k * len(queries) <= _MAX_CACHED_SCORES:
                    top_keys_by_block[block[0]] = top_keys.copy()
                query_idx, vector_idx = np.nonzero(mask)
                yield (
                    batch.drop_columns(["embedding", "_cell"])
                    .take(rows[vector_idx])
                    .append_column("query_id", pa.array(query_ids[block[query_idx]]))
                    .append_column("score", pa.array(scores[mask]))
                    .append_column("_k", pa.array(depths[block[query_idx]]))
                )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices of bounded embedding size, skipping empty batches."""
    for batch in filter(len, batches):
        step = max(len(batch) * _MAX_DECODED_BYTES // batch["embedding"].nbytes, 1)
        yield from (batch.slice(start, step) for start in range(0, len(batch), step))


def _group_rows_by_cell(
    cells: np.ndarray, order_by: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each cell to its row indices, sorted by ``order_by`` ascending."""
    order = np.lexsort((order_by, cells))
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return dict(zip(cell_ids.tolist(), np.split(order, starts[1:])))


def _iter_query_blocks(members: np.ndarray, depths: np.ndarray) -> Iterator[np.ndarray]:
    """Split depth-sorted query indices into equal-depth blocks that fit in one matrix product."""
    for depth_group in np.split(members, np.flatnonzero(np.diff(depths[members])) + 1):
        yield from np.split(
            depth_group, range(_QUERY_BLOCK_SIZE, len(depth_group), _QUERY_BLOCK_SIZE)
        )


def _select_top_k_candidates(
    scores: np.ndarray, top_keys: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the scores that can still reach the top k, and the updated top-k sort keys.

    Columns are ordered by id, so only the first k of any tied scores can qualify.
    """
    keys = np.rint(scores * SCORE_SCALE)
    top_keys = np.hstack([top_keys, keys])
    if top_keys.shape[1] <= k:
        return np.ones(scores.shape, dtype=bool), top_keys
    top_keys = np.partition(top_keys, -k, axis=1)[:, -k:]
    cutoff = top_keys[:, :1]
    mask = keys >= cutoff
    rows_to_prune = np.flatnonzero(np.count_nonzero(mask, axis=1) > 2 * k)
    is_tied = keys[rows_to_prune] == cutoff[rows_to_prune]
    mask[rows_to_prune] &= ~is_tied | (is_tied.cumsum(axis=1) <= k)
    return mask, top_keys

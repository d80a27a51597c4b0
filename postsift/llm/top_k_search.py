"""Exact top-k inner product search for any number of queries.

Queries are broadcast in fixed-size batches (waves), so the stored candidates are scored without
being shuffled. Each task splits its candidates into shards and the wave into blocks. Each
shard-block pair is a tile: a matrix product followed by a top-k selection for every query. A task
merges the hit lists of its own tiles, and only those partial results are shuffled and combined by
tree aggregation.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.arrays import flatten_lists, lengths_to_offsets, to_list_array
from postsift.llm.columns import slice_batches
from postsift.operators.ranking import number_rows
from postsift.session import new_work_dir, scratch_folder, written

_HIT_LISTS_SCHEMA = "query_id bigint, hits array<struct<score: bigint, vec_id: bigint>>"
_RESULTS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
# A query's scores are prefiltered by the maximum of each run of this many consecutive scores.
_RUN_LENGTH = 64
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class TilingConfig:
    """Settings that control how the search is partitioned. They do not affect the result.

    A wave of queries and their hit lists holds at most ``wave_values`` 8-byte values, but always at
    least one query. A shard holds about ``shard_values`` values, and a tile about ``tile_scores``
    scores. Each merge step combines ``fan_in`` hit lists.
    """

    wave_values: int = 2**22
    shard_values: int = 2**21
    tile_scores: int = 2**21
    fan_in: int = 32

    def __post_init__(self):
        if (
            min(self.wave_values, self.shard_values, self.tile_scores, self.fan_in - 1)
            < 1
        ):
            raise ValueError(
                f"all settings must be positive, and fan_in at least 2: {self}"
            )

    def waves(self, queries: int, width: int, k: int) -> list[range]:
        """Return the range of 1-based query ordinals for each wave."""
        wave_size = max(self.wave_values // (1 + width + 2 * k), 1)
        return [
            range(1, queries + 1)[start : start + wave_size]
            for start in range(0, queries, wave_size)
        ]


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Integer components make scores exact regardless of summation order. Embeddings that are null or
    contain a null, NaN or infinity are dropped.
    """

    def is_finite(x: Column) -> Column:
        return F.abs(x) < math.inf

    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(F.forall("embedding", is_finite)).select(
        "vec_id", vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top-scoring candidates per query.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, and ties are broken by the smaller id. Rows with a null id, vector or
    component are dropped, and duplicate ids are deduplicated to their smallest vector. Shorter or
    empty vectors are zero-padded. Scores are clamped to the int64 range. If either input is empty,
    so is the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = queries.sparkSession
    output_dir = new_work_dir(spark)
    with scratch_folder(spark) as scratch_dir:
        candidates = written(_clean_vectors(candidates), scratch_dir)
        queries = written(number_rows(_clean_vectors(queries), ["vec_id"]), scratch_dir)
        num_tasks = (
            candidates.select(F.spark_partition_id().alias("task")).distinct().count()
        )
        num_queries, width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
        if not num_queries:
            return spark.createDataFrame([], _RESULTS_SCHEMA)
        for ordinals in tiling.waves(num_queries, width, k):
            wave_queries = queries.filter(
                F.col("ordinal").between(ordinals[0], ordinals[-1])
            )
            wave = spark.sparkContext.broadcast(
                wave_queries.select("vec_id", "vector").toArrow()
            )
            written(
                _merged(
                    _partial_top_k(wave, candidates, k, tiling),
                    num_tasks,
                    k,
                    tiling.fan_in,
                ),
                output_dir,
            )
            wave.destroy()
    return spark.read.schema(_RESULTS_SCHEMA).parquet(
        output_dir, recursiveFileLookup=True
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector"))
    )


def _partial_top_k(
    wave: Broadcast, candidates: DataFrame, k: int, tiling: TilingConfig
) -> DataFrame:
    """Return one ``hits`` list per query and partition, with the partition id as ``branch``."""
    hit_lists = candidates.mapInArrow(
        lambda batches: _search_partition(wave.value, batches, k, tiling),
        _HIT_LISTS_SCHEMA,
    )
    return hit_lists.withColumn("branch", F.spark_partition_id())


def _merged(hit_lists: DataFrame, num_branches: int, k: int, fan_in: int) -> DataFrame:
    """Merge each query's hit lists, ``fan_in`` at a time, and return its ranked top ``k`` hits."""
    top_hits = F.slice(
        F.array_sort(F.flatten(F.collect_list("hits")), _compare_hits), 1, k
    ).alias("hits")
    while (num_branches := math.ceil(num_branches / fan_in)) > 1:
        hit_lists = hit_lists.groupBy(
            "query_id", (F.col("branch") % num_branches).alias("branch")
        ).agg(top_hits)
    merged = hit_lists.groupBy("query_id").agg(top_hits)
    ranked = merged.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return ranked.selectExpr("query_id", "place + 1 AS rank", "hit.vec_id", "hit.score")


def _compare_hits(a: Column, b: Column) -> Column:
    ranks_higher = (a.score > b.score) | ((a.score == b.score) & (a.vec_id < b.vec_id))
    return F.when(a == b, 0).when(ranks_higher, -1).otherwise(1)


class _Matrix:
    """A matrix of integer vectors, zero-padded to the length of the longest."""

    def __init__(self, vectors: pa.Array | pa.ChunkedArray):
        values, lengths = flatten_lists(vectors)
        self.width = int(lengths.max(initial=0))
        self.largest = max(int(values.max(initial=0)), -int(values.min(initial=0)))
        self._exact = self._latest = np.zeros((len(lengths), self.width), np.int64)
        self._exact[np.arange(self.width) < lengths[:, None]] = values

    def facing(self, other: "_Matrix") -> np.ndarray:
        """Return the rows at the common width, in the fastest dtype that keeps dot products exact."""
        width = min(self.width, other.width)
        score_bound = width * self.largest * other.largest
        dtype = (
            np.float32
            if score_bound < 2**24
            else np.float64 if score_bound < 2**53 else object
        )
        if self._latest.dtype != dtype:
            self._latest = self._exact.astype(dtype)
        return self._latest[:, :width]


def _search_partition(
    wave: pa.Table, batches: Iterable[pa.RecordBatch], k: int, tiling: TilingConfig
) -> Iterator[pa.RecordBatch]:
    query_ids = wave["vec_id"].to_numpy()
    queries = _Matrix(wave["vector"])
    ids = scores = np.empty((len(wave), 0), np.int64)
    for shard in slice_batches(batches, "vector", tiling.shard_values):
        # Keep k + 1 hits, because one of them may be the query itself.
        new_ids, new_scores = _search_shard(queries, shard, k + 1, tiling.tile_scores)
        ids = np.hstack([ids, new_ids])
        scores = np.hstack([scores, new_scores])
        top_idx = np.lexsort((ids, ~scores))[:, : k + 1]
        ids = np.take_along_axis(ids, top_idx, 1)
        scores = np.take_along_axis(scores, top_idx, 1)
    keep_mask = ids != query_ids[:, None]
    keep_mask &= keep_mask.cumsum(axis=1) <= k
    hits = pa.StructArray.from_arrays(
        [scores[keep_mask], ids[keep_mask]], ["score", "vec_id"]
    )
    hit_lists = to_list_array(hits, lengths_to_offsets(keep_mask.sum(axis=1)))
    yield pa.record_batch({"query_id": query_ids, "hits": hit_lists}).filter(
        keep_mask.any(axis=1)
    )


def _search_shard(
    queries: _Matrix, shard: pa.RecordBatch, k: int, tile_scores: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top ``k`` in a shard, computed tile by tile."""
    shard = shard.sort_by("vec_id")
    candidates = _Matrix(shard["vector"])
    candidate_rows = candidates.facing(queries)
    query_rows = queries.facing(candidates)
    top_idx = np.empty((len(query_rows), min(k, len(shard))), np.int64)
    scores = np.empty_like(top_idx)
    step = max(tile_scores // len(shard), 1)
    for start in range(0, len(query_rows), step):
        products = candidate_rows @ query_rows[start : start + step].T
        if products.dtype == object:
            products = products.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_idx[start : start + step], scores[start : start + step] = _top_k_per_column(
            products, top_idx.shape[1]
        )
    return shard["vec_id"].to_numpy()[top_idx], scores


def _top_k_per_column(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_top_k_per_row``, but per column and reading most scores only once.

    The top ``k`` must lie in the ``k`` runs with the highest maxima or in the trailing partial run.
    """
    (num_candidates, num_queries), num_runs = scores.shape, len(scores) // _RUN_LENGTH
    if num_runs <= k:
        return _top_k_per_row(scores.T, k)
    run_maxima = (
        scores[: num_runs * _RUN_LENGTH]
        .reshape(num_runs, _RUN_LENGTH, num_queries)
        .max(axis=1)
    )
    run_starts = _RUN_LENGTH * np.sort(_top_k_per_row(run_maxima.T, k)[0])
    top_run_idx = (run_starts[:, :, None] + np.arange(_RUN_LENGTH)).reshape(
        num_queries, -1
    )
    shortlist = np.hstack(
        [
            top_run_idx,
            np.tile(
                np.arange(num_runs * _RUN_LENGTH, num_candidates), (num_queries, 1)
            ),
        ]
    )
    indices, values = _top_k_per_row(np.take_along_axis(scores.T, shortlist, 1), k)
    return np.take_along_axis(shortlist, indices, 1), values


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``k``, highest first, ties by lowest index."""
    scores = np.ascontiguousarray(scores, np.int64)
    kth_largest = np.partition(scores, -k, axis=1)[:, [-k]]
    selected = scores > kth_largest
    tied = scores == kth_largest
    selected |= tied & (tied.cumsum(axis=1) <= k - selected.sum(axis=1, keepdims=True))
    indices = np.nonzero(selected)[1].reshape(-1, k)
    values = scores[selected].reshape(-1, k)
    order = np.argsort(~values, axis=1, kind="stable")
    return np.take_along_axis(indices, order, 1), np.take_along_axis(values, order, 1)

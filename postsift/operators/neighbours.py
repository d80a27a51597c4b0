"""Approximate nearest neighbours of every vector, without an all-pairs comparison.

Neighbour lists are refined in passes, using the same algorithm at every scale. Each pass samples
some vectors as leaders and assigns every vector to the cell of its nearest leader (Chierichetti et
al., 2007). Each vector is then compared with the members of its few nearest cells and of the cells
of its current best neighbours, since a neighbour's neighbour is likely to be a neighbour too (Dong
et al., 2011).

Dense regions get more leaders, so the number of pairs scored per vector in a pass is bounded
regardless of dataset size. When there are too many leaders to broadcast, the nearest ones are found
through a hierarchy of leaders. Recall against exact results for a sample determines when to stop.

Vectors are stored and shuffled in packed form, and a pass leaves only its neighbour lists on disk.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.matrices import (
    matrix_to_list_array,
    as_matrix,
    as_unit_matrix,
    pack,
    unpack_vectors,
)
from postsift.operators.joins import Measured, lookup_join, checkpoint_and_measure
from postsift.operators.ranking import ranking_order, top_k
from postsift.operators.vector_search import COSINE, INNER_PRODUCT, Metric, nearest
from postsift.session import checkpoint, scratch_folder, written

log = logging.getLogger(__name__)

_NEIGHBOUR_COLUMNS = ("query_id", "id", "score")

# Shuffling a wide vector to a cell costs as much as scoring thousands there, and larger cells need
# fewer passes. So beyond this many cells, the cell size grows, up to this many members per dimension.
_FEW_CELLS, _MEMBERS_PER_ELEMENT = 128, 4


@dataclass(frozen=True)
class AnnConfig:
    """Recall target and tuning parameters for approximate nearest neighbour search.

    The search continues until the recall on a sample of ``audited`` vectors exceeds ``recall`` by
    at least two standard errors, counting only true neighbours that score at least ``min_score``.
    The target is never relaxed. Vectors with no cluster structure may not reach it in ``passes``
    passes, and then fall back to a tiled exact search. A ``recall`` of 1 always searches exactly.

    In each pass, a vector probes its ``probes`` nearest cells, which average at least ``cell_size``
    members, and the cells of its top ``probes`` neighbours. At most ``fan_out`` leaders are broadcast.
    """

    recall: float = 0.9
    min_score: float = -math.inf
    cell_size: int = 64
    probes: int = 4
    fan_out: int = 1024
    audited: int = 256
    passes: int = 50

    def __post_init__(self):
        if not 0 < self.recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {self.recall}")


def nearest_neighbours(
    vectors: DataFrame, k: int, config: AnnConfig = AnnConfig()
) -> DataFrame:
    """Return each vector's approximate top ``k`` by inner product as ``id, rank, related_id, score``.

    ``vectors(id, embedding)`` must have unique ids. Scores are exact; only the selection of
    neighbours is approximate.
    """
    fingerprint = F.concat_ws(":", F.xxhash64("embedding"), F.hash("embedding"))
    with scratch_folder(vectors.sparkSession) as scratch:
        materialize = partial(written, folder=scratch)
        packed = vectors.select(
            "id", fingerprint.alias("fingerprint"), _pack_embedding().alias("own")
        )
        fingerprinted = materialize(packed.select("id", "fingerprint", "own.*"))
        id_fingerprints = fingerprinted.select("id", "fingerprint")
        # Duplicate vectors have the same neighbours, so only one of them is used as a query. Only
        # their k + 1 smallest ids can appear in any neighbour list.
        capped = top_k(fingerprinted, ["fingerprint"], ["id"], k + 1)
        flagged = capped.withColumn("asks", F.col("rank") == 1).drop("rank")
        points = checkpoint_and_measure(
            flagged, materialize, width="ifnull(max(width), 0)"
        )
        # Sample by id, so that a heavily duplicated vector almost certainly gets exact neighbours.
        audited = _sample_rows(id_fingerprints, config.audited, seed=0).select(
            "fingerprint"
        )
        neighbours = (
            _refine_neighbour_lists(points, audited, k + 1, config)
            if config.recall < 1
            else None
        )
        if neighbours is None:
            corpus = points.frame.select("id", "embedding")
            neighbours = _nearest_packed(
                corpus, _select_query_points(points.frame), k + 1, not points.is_small
            )
        with_fingerprint = neighbours.join(
            _select_query_points(points.frame).select("query_id", "fingerprint"),
            "query_id",
        )
        related = with_fingerprint.select(
            "fingerprint", F.col("id").alias("related_id"), "score"
        )
        pairs = lookup_join(
            id_fingerprints, checkpoint_and_measure(related, materialize), "fingerprint"
        )
        ranked = top_k(
            pairs.filter("id != related_id"), ["id"], ranking_order("related_id"), k
        )
        return written(ranked.select("id", "rank", "related_id", "score"))


def _pack_embedding() -> Column:
    """Return a struct of the packed ``embedding``, its dimension ``width`` and L2 norm ``length``."""

    def pack_batch(embeddings: pa.Array) -> pa.Array:
        norms = np.linalg.norm(as_matrix(embeddings), axis=1)
        columns = [pack(embeddings), embeddings.value_lengths(), norms]
        return pa.StructArray.from_arrays(columns, ["embedding", "width", "length"])

    return F.arrow_udf(pack_batch, "embedding binary, width int, length double")(
        "embedding"
    )


def _nearest_packed(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    are_many: bool,
    metric: Metric = INNER_PRODUCT,
) -> DataFrame:
    """Run ``nearest`` on packed vectors."""
    packed_metric = Metric(
        lambda v: metric.vectors(unpack_vectors(v)),
        lambda q: metric.queries(unpack_vectors(q)),
    )
    return nearest(points, queries, k, packed_metric, None, are_many)


def _sample_rows(rows: DataFrame, count: int, seed: int) -> DataFrame:
    """Return a uniform random sample of at most ``count`` rows, small enough to broadcast."""
    return rows.orderBy(F.xxhash64("id", F.lit(seed))).limit(count)


def _select_query_points(points: DataFrame) -> DataFrame:
    return points.filter("asks").withColumnRenamed("id", "query_id")


def _refine_neighbour_lists(
    points: Measured, audited: DataFrame, k: int, config: AnnConfig
) -> DataFrame | None:
    """Return ``k`` neighbours per query point, possibly including itself, as ``query_id, id, score``.

    Return ``None`` if the passes do not reach the target recall.
    """
    corpus = points.frame.select("id", "embedding")
    queries = _select_query_points(points.frame)
    sample_queries = queries.join(F.broadcast(audited), "fingerprint", "left_semi")
    ground_truth = checkpoint(
        _nearest_packed(corpus, sample_queries, k, are_many=False)
    )
    # High-norm vectors have large inner products with many others, and fill every list up front.
    by_norm = points.frame.select("id", "length").orderBy(F.desc("length"), "id")
    seed_ids = F.broadcast(by_norm.limit(max(k, config.cell_size)))
    seed_points = checkpoint(corpus.join(seed_ids, "id", "left_semi"))
    are_many = not points.is_small
    neighbours = written(_nearest_packed(seed_points, queries, k, are_many))
    scaled_cell_size = min(
        points.rows // _FEW_CELLS, _MEMBERS_PER_ELEMENT * points.totals["width"]
    )
    num_leaders = math.ceil(points.rows / max(config.cell_size, scaled_cell_size))
    for pass_number in range(1, config.passes + 1 if num_leaders else 0):
        with scratch_folder(corpus.sparkSession) as scratch:
            assigned = _assign_nearest_cells(
                points, num_leaders, config, pass_number, scratch
            )
            cell_queries = _route_to_probe_cells(assigned, neighbours, config.probes)
            neighbours = written(
                _merged(
                    neighbours,
                    _nearest_packed(
                        _select_primary_cell(assigned), cell_queries, k, are_many
                    ),
                    k,
                )
            )
        recall, std_error = _estimate_recall(neighbours, ground_truth, config.min_score)
        log.info(
            "pass %d has found %.3f ± %.3f of the neighbours",
            pass_number,
            recall,
            std_error,
        )
        if recall - 2 * std_error >= config.recall:
            return _merged(neighbours, ground_truth, k)
    log.info(
        "the passes have not reached a recall of %s, so the search is exact",
        config.recall,
    )
    return None


def _merged(neighbours: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    combined = (
        neighbours.select(*_NEIGHBOUR_COLUMNS)
        .union(candidates.select(*_NEIGHBOUR_COLUMNS))
        .repartition("query_id")
    )
    deduplicated = combined.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return top_k(deduplicated, ["query_id"], ranking_order(), k)


def _estimate_recall(
    neighbours: DataFrame, ground_truth: DataFrame, min_score: float
) -> tuple[float, float]:
    """Return the recall on the sampled queries, and its standard error.

    A true neighbour that is replaced by one with an equally good score counts as found.
    """
    is_eligible = (F.col("id") != F.col("query_id")) & (F.col("score") >= min_score)
    thresholds = (
        ground_truth.filter(is_eligible)
        .groupBy("query_id")
        .agg(F.min("score").alias("bar"), F.count("*").alias("wanted"))
    )
    # Safe to broadcast: there is at most one threshold per sampled query.
    by_query = neighbours.join(F.broadcast(thresholds), "query_id").groupBy(
        "query_id", "wanted"
    )
    hit_counts = by_query.agg(
        F.count_if(is_eligible & (F.col("score") >= F.col("bar") - 1e-9)).alias("good")
    )
    return hit_counts.selectExpr(
        "coalesce(sum(least(good, wanted)) / sum(wanted), 1.0D)",
        "coalesce(try_divide(stddev(least(good / wanted, 1)), sqrt(count(*))), 0.0D)",
    ).first()


def _assign_nearest_cells(
    points: Measured, num_leaders: int, config: AnnConfig, seed: int, folder: str
) -> DataFrame:
    """Sample about ``num_leaders`` leaders and add each point's nearest as ``cells``, nearest first."""
    if num_leaders <= config.fan_out:
        leader_matrix = as_unit_matrix(
            unpack_vectors(
                _sample_rows(points.frame, num_leaders, seed).toArrow()["embedding"]
            )
        )
        nearest_cells = _top_row_indices(
            points.frame.sparkSession, leader_matrix, config.probes
        )
        return written(points.frame.withColumn("cells", nearest_cells), folder)
    num_coarse_leaders = max(math.isqrt(num_leaders), num_leaders // config.fan_out)
    coarse_assigned = _assign_nearest_cells(
        points, num_coarse_leaders, config, seed, folder
    )
    leaders = coarse_assigned.filter(
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(points.rows)) < num_leaders
    )
    are_many = not points.is_small
    nearest_leaders = _nearest_packed(
        _select_primary_cell(leaders),
        _explode_query_cells(coarse_assigned),
        config.probes,
        are_many,
        COSINE,
    )
    ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "id")))["id"]
    nearest_cells = nearest_leaders.groupBy("query_id").agg(ranked_ids.alias("cells"))
    return written(
        points.frame.join(nearest_cells.withColumnRenamed("query_id", "id"), "id"),
        folder,
    )


def _top_row_indices(spark: SparkSession, directions: np.ndarray, count: int) -> Column:
    """Return the indices of the rows with the largest inner products with ``embedding``, best first."""
    broadcast_directions = spark.sparkContext.broadcast(directions)

    def find_top_indices(embeddings: pa.Array) -> pa.Array:
        order = np.argsort(
            as_matrix(unpack_vectors(embeddings)) @ -broadcast_directions.value.T,
            axis=1,
            kind="stable",
        )
        return matrix_to_list_array(order[:, :count].astype(np.int32))

    return F.arrow_udf(find_top_indices, "array<int>")("embedding")


def _select_primary_cell(assigned: DataFrame) -> DataFrame:
    return assigned.select("id", "embedding", F.col("cells")[0].alias("cell"))


def _explode_query_cells(assigned: DataFrame) -> DataFrame:
    return assigned.selectExpr("id AS query_id", "embedding", "explode(cells) AS cell")


def _route_to_probe_cells(
    assigned: DataFrame, neighbours: DataFrame, num_probes: int
) -> DataFrame:
    """Route each query to its nearest cells and its top ``num_probes`` neighbours' primary cells."""
    top_neighbours = neighbours.filter(F.col("rank") <= num_probes)
    neighbour_cells = lookup_join(
        top_neighbours, _select_primary_cell(assigned).drop("embedding"), "id"
    )
    cells_by_query = neighbour_cells.groupBy(F.col("query_id").alias("id")).agg(
        F.collect_set("cell").alias("homes")
    )
    cells = F.array_union("cells", F.coalesce("homes", "cells"))
    return _explode_query_cells(
        assigned.filter("asks")
        .join(cells_by_query, "id", "left")
        .withColumn("cells", cells)
    )

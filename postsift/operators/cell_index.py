"""A two-level inverted file (IVF) index: vectors are stored by cell, and a search probes a few.

k-means over all vectors defines regions, whose centroids are broadcast. Each region is
hash-partitioned into shards of bounded size, and one task clusters each shard into cells. This
keeps cells small at any scale; their centroids are stored in a regular table.

A query probes every region, and within those every cell, whose centroid scores within a margin of
the best. A query on a single topic probes a few cells, while a vague one that scores many
centroids similarly probes many.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.matrices import matrix_to_list_array, as_matrix, as_unit_matrix
from postsift.operators import clustering
from postsift.operators.joins import lookup_join, checkpoint_and_measure, point_lookup
from postsift.operators.ranking import top_k
from postsift.operators.vector_search import Metric, score_all_pairs, nearest
from postsift.session import checkpoint, written
from postsift.sources.folder import Commit, Snapshot

REGIONS_TABLE = "cell_regions"
CENTRES_TABLE = "cell_centres"
MEMBERS_TABLE = "cell_members"

# Widen the margins, because real queries lie further from the centroids than the training vectors
# do.
_MARGIN_FACTOR = 1.2
_TUNING_K = 10

# Normalize queries to unit length so that the same margin applies to all of them.
_COSINE_METRIC = Metric(queries=as_unit_matrix)


@dataclass(frozen=True)
class CellIndexConfig:
    """Parameters for building a cell index.

    A cell holds ``cell_size`` vectors on average, and never more than twice that. Each task
    clusters about ``shard_size`` vectors. At most ``fan_out`` centroids are broadcast. The margins
    are calibrated to reach the target ``recall`` on a sample of ``trial_queries`` indexed vectors.
    """

    cell_size: int = 64
    shard_size: int = 8192
    fan_out: int = 1024
    recall: float = 0.98
    trial_queries: int = 500
    max_passes: int = clustering.MAX_PASSES


def build_cell_index(
    commit: Commit,
    vectors: DataFrame,
    width: int,
    config: CellIndexConfig = CellIndexConfig(),
) -> None:
    """Write all ``vectors(id, embedding)`` by cell, along with the calibrated search margins."""
    measured = checkpoint_and_measure(vectors.select("id", "embedding"))
    num_regions = min(math.isqrt(measured.rows // config.cell_size) + 1, config.fan_out)
    model = clustering.fit(measured, width, num_regions, max_passes=config.max_passes)
    assigned = checkpoint(clustering.with_clusters(measured.frame, model))
    sizes = checkpoint_and_measure(
        assigned.groupBy("cluster_id").agg(F.count("*").alias("size"))
    )
    shard = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / config.shard_size))
    cells = written(
        lookup_join(assigned, sizes, "cluster_id", count="size")
        .withColumn("shard", shard * num_regions + F.col("cluster_id"))
        .groupBy("shard")
        .applyInArrow(
            lambda table: _split_into_cells(table, config.cell_size),
            f"""region int, cell bigint, size int, centre array<double>,
                members array<{measured.frame.schema.simpleString()}>""",
        )
    )
    regions = clustering.codebook_to_dataframe(commit.spark, model.means)
    commit.replace_all(
        {
            REGIONS_TABLE: regions.join(
                sizes.frame.toDF("centre", "size"), "centre", "left"
            ).fillna(0),
            CENTRES_TABLE: cells.selectExpr(
                "region", "cell", "size", "centre AS embedding"
            ),
            MEMBERS_TABLE: cells.select("region", "cell", F.inline("members")),
        }
    )
    commit.facts["cell_margins"] = _calibrate_margins(commit, config)


def search_cell_index(snapshot: Snapshot, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` vectors, with exact scores, from the cells that each query probes."""
    probes = checkpoint_and_measure(select_probe_cells(snapshot, queries, k))
    probed_cells = probes.frame.select("cell").distinct()
    members = point_lookup(
        snapshot.read(MEMBERS_TABLE).drop("region"), probed_cells, "cell", "left_semi"
    )
    return nearest(members, probes, k).drop("cell")


def select_probe_cells(snapshot: Snapshot, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, embedding, cell`` for the cells within the margins.

    Further cells are added if they are needed to reach ``k`` vectors.
    """
    region_margin, cell_margin = snapshot.facts["cell_margins"]
    gaps = checkpoint(
        _cell_gaps(snapshot, _select_probe_regions(snapshot, queries, region_margin, k))
    )
    closest_first = [F.col("gap"), "cell"]
    preceding_size = F.sum("size").over(
        Window.partitionBy("query_id").orderBy("rank")
    ) - F.col("size")
    closest_cells = top_k(gaps, ["query_id"], closest_first, k).withColumn(
        "before", preceding_size
    )
    selected = gaps.filter(F.col("gap") <= cell_margin).unionByName(
        closest_cells.filter(
            (F.col("before") < k) & (F.col("gap") > cell_margin)
        ).select(*gaps.columns)
    )
    query_embeddings = queries.select("query_id", "embedding")
    return lookup_join(selected, query_embeddings, "query_id").select(
        "query_id", "embedding", "cell"
    )


def _split_into_cells(shard: pa.Table, cell_size: int) -> pa.Table:
    """Cluster a shard into one row per cell, splitting oversized clusters (e.g. of duplicates)."""
    shard = shard.sort_by("id")
    points = as_matrix(shard["embedding"])
    num_clusters = math.ceil(len(points) / cell_size)
    centroids = clustering.fit_in_memory(
        points, np.ones(len(points)), num_clusters, seed=0
    )
    labels = clustering.assign_nearest_centres(points, centroids[None])[:, 0]
    cells = [
        chunk
        for indices in (np.flatnonzero(labels == label) for label in np.unique(labels))
        for chunk in np.array_split(indices, math.ceil(len(indices) / (2 * cell_size)))
    ]
    sizes = np.array([len(indices) for indices in cells], np.int32)
    members = (
        shard.select(["id", "embedding"]).take(np.concatenate(cells)).to_struct_array()
    )
    return pa.table(
        {
            "region": pa.repeat(shard["cluster_id"][0], len(cells)),
            "cell": shard["shard"][0].as_py() << 24 | np.arange(len(cells)),
            "size": sizes,
            "centre": matrix_to_list_array(
                np.stack([points[indices].mean(axis=0) for indices in cells])
            ),
            "members": pa.ListArray.from_arrays(
                np.r_[0, sizes.cumsum()], members.combine_chunks()
            ),
        }
    )


def _region_gaps(snapshot: Snapshot) -> tuple[Column, list[int]]:
    """Return each region's score gap to the best centroid for ``embedding``, and the region sizes.

    A zero query ties with every vector and needs no particular region, so its gaps are infinite.
    """
    regions = snapshot.read(REGIONS_TABLE).toArrow().sort_by("centre")
    centroids_bc = snapshot.spark.sparkContext.broadcast(
        as_matrix(regions["embedding"])
    )

    def compute_gaps(embeddings: pa.Array) -> pa.Array:
        unit_vectors = as_unit_matrix(embeddings)
        scores = unit_vectors @ centroids_bc.value.T
        gaps = scores.max(axis=1, keepdims=True) - scores
        gaps[~unit_vectors.any(axis=1)] = np.inf
        return matrix_to_list_array(gaps)

    return (
        F.arrow_udf(compute_gaps, "array<double>")("embedding"),
        regions["size"].to_pylist(),
    )


def _select_probe_regions(
    snapshot: Snapshot, queries: DataFrame, margin: float, k: int
) -> DataFrame:
    """Return a row per query and ``region`` within the margin or needed to reach ``k`` vectors."""
    gaps, sizes = _region_gaps(snapshot)
    query_regions = queries.select(
        "query_id", F.posexplode(gaps).alias("region", "gap")
    )
    # Each window partition has one row per region, so its size is bounded by ``fan_out``.
    size = F.from_json(F.lit(str(sizes)), "array<bigint>")[F.col("region")]
    preceding_size = (
        F.sum(size).over(Window.partitionBy("query_id").orderBy("gap", "region")) - size
    )
    selected = query_regions.withColumn("before", preceding_size).filter(
        f"gap <= {margin}D OR before < {k}"
    )
    return selected.join(queries, "query_id").select("query_id", "embedding", "region")


def _cell_gaps(snapshot: Snapshot, probed_regions: DataFrame) -> DataFrame:
    """Return ``query_id, cell, size, gap`` for the cells of the probed regions."""
    centroids = snapshot.read(CENTRES_TABLE).selectExpr(
        "region AS cell", "cell AS id", "size", "embedding"
    )
    probes = probed_regions.withColumnRenamed("region", "cell")
    scores = checkpoint(score_all_pairs(centroids, probes, _COSINE_METRIC))
    is_zero = F.max(F.abs("score")) == 0
    best_scores = scores.groupBy("query_id").agg(
        F.when(is_zero, math.inf).otherwise(F.max("score")).alias("best")
    )
    joined = lookup_join(scores, best_scores, "query_id")
    return joined.selectExpr("query_id", "id AS cell", "size", "best - score AS gap")


def _calibrate_margins(snapshot: Snapshot, config: CellIndexConfig) -> list[float]:
    """Return region and cell margins that cover nearly all true neighbours of sampled queries."""
    members = snapshot.read(MEMBERS_TABLE)
    sample = members.orderBy(F.xxhash64("id", F.lit(1))).limit(config.trial_queries)
    queries = checkpoint_and_measure(sample.selectExpr("id AS query_id", "embedding"))
    ground_truth = checkpoint(
        nearest(members, queries, _TUNING_K + 1).filter("id != query_id")
    )

    def compute_margin(neighbours: DataFrame, gap: Column) -> float:
        # Split the allowed recall loss evenly between the two levels.
        quantile = neighbours.filter(gap < math.inf).agg(
            F.percentile(gap, (1 + config.recall) / 2)
        )
        return _MARGIN_FACTOR * (quantile.first()[0] or 0.0)

    region_gaps = queries.frame.select(
        "query_id", _region_gaps(snapshot)[0].alias("gaps")
    )
    region_margin = compute_margin(
        ground_truth.join(region_gaps, "query_id"), F.col("gaps")[F.col("region")]
    )
    cell_gaps = _cell_gaps(
        snapshot,
        _select_probe_regions(snapshot, queries.frame, region_margin, _TUNING_K),
    )
    return [
        region_margin,
        compute_margin(
            ground_truth.join(cell_gaps, ["query_id", "cell"]), F.col("gap")
        ),
    ]

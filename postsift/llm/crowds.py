"""Verify pairs in a cluster of sets similar to one pivot, using their differences from the pivot.

Let D be the symmetric difference between a shingle set and the pivot, and p the join's similarity
threshold in percent. A set's ``debt`` is (100 + p) |D| - (100 - p) size. Two sets are linked if and
only if their debts sum to at most 2 (100 + p) times the number of differences they share.

Sets with ``debt <= 0`` therefore form a clique, whose links only need to be counted. The remaining
sets, the fringe, are compared with each other and with the clique in tiles. Each tile is a pair of
large bands that store only the differences.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.overlaps import LINKS_SCHEMA, count_overlaps, aggregate_links
from postsift.operators.joins import lookup_join
from postsift.session import get_shuffle_partitions

# Number of sets from each band that a task compares at a time.
_SETS_PER_BLOCK = 1024


def with_pivot_differences(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Add ``differences`` and ``debt`` for sets that contain over half of their pivot's ``core``.

    Shingles unique to one text count towards ``debt`` but are not listed in ``differences``.
    """
    symmetric_diff = F.concat(
        F.array_except("core", "shared"), F.array_except("shared", "core")
    )
    num_diffs = F.array_size("differences")
    num_shared = F.array_size("shared")
    debt = (100 + threshold_pct) * (F.col("size") - num_shared + num_diffs) - (
        100 - threshold_pct
    ) * F.col("size")
    return (
        sets_df.withColumn("differences", symmetric_diff)
        .withColumn("differences", F.when(num_diffs < num_shared, F.col("differences")))
        .withColumn("debt", debt)
    )


def clique_links(members_df: DataFrame) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows linking the members of each ``party`` with ``debt <= 0``."""
    clique_df = members_df.filter("debt <= 0").select("party", "node", "copies")
    stats_df = clique_df.groupBy("party").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    joined_df = lookup_join(clique_df, stats_df, "party", count="n")
    return joined_df.selectExpr("node", "root", "n - copies AS links")


def build_fringe_tiles(
    members_df: DataFrame, sets_per_band: int, shingles_per_band: int
) -> DataFrame:
    """Replicate each member of a ``party`` once for every band it must be compared with.

    Fringe bands are numbered from 0 upwards, and clique bands from -1 downwards.
    """

    def count_bands(condition: Column) -> Column:
        num_shingles = F.sum(F.when(condition, F.size("differences")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / sets_per_band, num_shingles / shingles_per_band
            )
        )

    is_fringe = F.col("debt") > 0
    node_hash = F.xxhash64("node")
    band_counts_df = members_df.groupBy("party").agg(
        count_bands(is_fringe).alias("fringe"), count_bands(~is_fringe).alias("clique")
    )
    band = F.when(is_fringe, F.pmod(node_hash, "fringe")).otherwise(
        -1 - F.pmod(node_hash, "clique")
    )
    other_bands = F.sequence(
        F.when(is_fringe, -F.col("clique")).otherwise(0), F.col("fringe") - 1
    )
    return (
        lookup_join(
            members_df, band_counts_df.filter("fringe > 0"), "party", count="fringe"
        )
        .select("*", band.alias("band"), F.explode(other_bands).alias("other"))
        .select(
            F.least("band", "other").alias("low_band"),
            F.greatest("band", "other").alias("high_band"),
            *("party", "band", "node", "copies", "debt", "differences"),
        )
    )


def fringe_links(tiles_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows for the linked sets in each tile from ``build_fringe_tiles``."""
    tile_keys = ["party", "low_band", "high_band"]
    # Tiles are small but expensive to process, so Spark must not coalesce their partitions.
    grouped = tiles_df.repartition(
        get_shuffle_partitions(tiles_df.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return grouped.applyInArrow(
        lambda tile: aggregate_links(tile, _links(tile, threshold_pct)), LINKS_SCHEMA
    )


def _links(tile: pa.Table, threshold_pct: int) -> Iterator[np.ndarray]:
    """Yield the links between the two bands of a tile, one pair of blocks at a time."""

    def split_blocks(band: pa.Scalar) -> list[tuple[np.ndarray, pa.Array]]:
        indices = np.flatnonzero(tile["band"].to_numpy() == band.as_py())
        blocks = np.split(
            indices, range(_SETS_PER_BLOCK, len(indices), _SETS_PER_BLOCK)
        )
        return [(block, differences.take(block)) for block in blocks]

    debts = tile["debt"].to_numpy()
    differences = tile["differences"].combine_chunks()
    low_band = tile["low_band"][0]
    high_band = tile["high_band"][0]
    if low_band == high_band:
        block_pairs = combinations_with_replacement(split_blocks(low_band), 2)
    else:
        block_pairs = product(split_blocks(low_band), split_blocks(high_band))
    for (rows, left), (columns, right) in block_pairs:
        scores = count_overlaps(left, right)
        scores *= 2 * (100 + threshold_pct)
        scores -= debts[columns]
        row, column = np.divmod(
            np.flatnonzero(scores >= debts[rows, None]), max(len(columns), 1)
        )
        edges = np.stack([rows[row], columns[column]])
        yield edges[:, edges[0] < edges[1]] if low_band == high_band else edges

"""Exact Jaccard self-join on word shingles, using the grouped prefix join of Bouros et al. (2012).

1. Deduplicate identical texts into one shingle set, ordered rarest first (``shingles``).
2. Group sets that have the same size and prefix.
3. Select candidate groups that share a prefix shingle and pass the length and position filters.
4. Expand candidate groups into their members and compute exact overlaps.

No step emits document pairs. Similar sets are partitioned into cells of bounded size, and a large
near-duplicate cluster (a "crowd") spans many cells. Step 3 first finds the cell pairs (tiles) that
contain candidates. Each tile is one small task that returns only link counts and a spanning forest.

Members of a cluster share their prefix shingles, so step 3 treats the cluster as a single unit.
Pairs within a cluster are verified from their small differences from a pivot set (``crowds``).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm import crowds
from postsift.llm.columns import columns_except, sanitize_text
from postsift.llm.overlaps import LINKS_SCHEMA, count_overlaps, aggregate_links
from postsift.llm.shingles import BLOCK_BYTES, build_ordered_shingle_sets, text_digest
from postsift.operators.components import connected_components
from postsift.operators.joins import (
    Measured,
    find_hot_keys,
    find_hot_keys_from_counts,
    lookup_join,
    checkpoint_and_measure,
    salted_join,
)
from postsift.session import scratch_folder, written


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``percent``%.

    Shingles are compared by 64-bit hash. The other settings bound per-task memory and do not affect
    the result: ``block_bytes`` limits the text per block, ``cell_sets`` and ``cell_shingles`` limit
    the size of a cell, and ``band_sets`` limits the sets per band of a cluster. ``cell_shingles``
    also limits the pivot differences per band.
    """

    width: int = 5
    percent: int = 80
    block_bytes: int = BLOCK_BYTES
    cell_sets: int = 1024
    cell_shingles: int = 2**19
    band_sets: int = 2**14

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"width must be positive, and percent from 1 to 100: {self}"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, n_links`` for every row of ``docs``.

        ``component_id`` is the minimum id in the connected component, and ``n_links`` counts the
        other rows directly linked to this one. Texts are never truncated. A text with fewer than
        ``width`` words is a single shingle; a blank or null text has no links. Duplicate rows link
        to each other. Rows with a null id link normally, but ``component_id`` is null only if all
        ids in the component are. Other columns are ignored, and empty input returns no rows.
        """
        text_components = self._classes(docs)
        doc_digests = docs.select(
            F.col("doc_id").cast("bigint"), text_digest().alias("digest")
        )
        hot_keys = find_hot_keys_from_counts(text_components, ["digest"], "copies")
        return salted_join(
            doc_digests, text_components, ["digest"], hot_keys
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "IF(size > 0, component_id, doc_id) AS component_id",
            "IF(size > 0, links + copies - 1, 0) AS n_links",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the lowest ``doc_id`` (nulls last) in each component, unchanged.

        Ties on the id are broken by row content, and only one of any identical rows is kept.
        """
        duplicate_keys = (
            self._classes(docs).filter("NOT is_leader").selectExpr("digest AS key")
        )
        # Blank texts are not duplicates of each other, so append the id to their key.
        key_suffix = F.when(sanitize_text().rlike(r"\S"), "").otherwise(
            F.format_string("%s", "doc_id")
        )
        keyed_docs = docs.select(
            F.struct("*").alias("row"),
            F.concat(text_digest(), key_suffix.cast("binary")).alias("key"),
            F.struct(*columns_except(docs, "text")).cast("string").alias("rest"),
        )
        # Spark keeps only the first row per key in each task before the shuffle.
        dedup_window = Window.partitionBy("key").orderBy(
            F.asc_nulls_last("row.doc_id"), "rest"
        )
        first_rows = keyed_docs.withColumn(
            "copy", F.row_number().over(dedup_window)
        ).filter("copy = 1")
        return first_rows.join(duplicate_keys, "key", "left_anti").select("row.*")

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return ``digest, copies, size, links, component_id, is_leader`` per distinct text."""
        with scratch_folder(docs.sparkSession) as scratch_dir:
            sets = written(
                build_ordered_shingle_sets(
                    docs, self.width, self.percent, self.block_bytes
                ),
                scratch_dir,
            )
            verified_links = written(self._links(sets, scratch_dir), scratch_dir)
            roots = connected_components(
                verified_links.filter("node != root").select("node", "root")
            )
            linked_nodes = written(
                verified_links.groupBy("node")
                .agg(F.sum("links").alias("links"))
                .join(roots, "node", "left")
                .join(sets.select("node", "first_id", "digest"), "node")
                .withColumn("root", F.coalesce("root", "node")),
                scratch_dir,
            )
            leader = F.min(
                F.struct(
                    F.isnull("first_id").alias("is_nameless"), "first_id", "digest"
                )
            )
            leaders = linked_nodes.groupBy("root").agg(
                leader.alias("leader"), F.count("*").alias("texts")
            )
            hot_keys = find_hot_keys_from_counts(leaders, ["root"], "texts")
            node_leaders = salted_join(
                linked_nodes.select("node", "root", "links"),
                leaders,
                ["root"],
                hot_keys,
            )
            return written(
                sets.join(node_leaders, "node", "left").selectExpr(
                    "digest",
                    "copies",
                    "size",
                    "coalesce(links, 0) AS links",
                    "coalesce(leader.first_id, first_id) AS component_id",
                    "coalesce(leader.digest = digest, true) AS is_leader",
                )
            )

    def _links(self, sets: DataFrame, scratch_dir: str) -> DataFrame:
        """Return ``node, root, links`` for each tile or clique in which a set has links."""
        members = self.members(sets, scratch_dir)
        percent = self.percent
        tiles = self.tiles(members, scratch_dir).groupBy("low_cell", "high_cell")
        cluster_members = members.filter("in_crowd")
        fringe_tiles = crowds.build_fringe_tiles(
            cluster_members, self.band_sets, self.cell_shingles
        )
        return (
            tiles.applyInArrow(lambda tile: _verify_tile(tile, percent), LINKS_SCHEMA)
            .union(crowds.fringe_links(fringe_tiles, percent))
            .union(crowds.clique_links(cluster_members))
        )

    def members(self, sets: DataFrame, scratch_dir: str | None = None) -> DataFrame:
        """Assign each set that may have a match to a ``cell`` of bounded size.

        Sets in the same cluster, or otherwise with the same anchor, are partitioned into as few
        cells as possible. ``party`` identifies the unit of candidate generation: either a whole
        cluster spanning ``cells`` cells, or a single cell outside any cluster.
        """
        prefix = F.slice("shared", 1, F.col("prefix_length"))
        candidates = sets.filter("anchor IS NOT NULL").withColumn("prefix", prefix)
        bucketed_sets = written(self._with_homes(candidates), scratch_dir)
        n_cells = F.coalesce("cells", F.lit(1))
        cell_index = F.pmod(F.xxhash64("digest"), n_cells)
        in_cluster = F.col("debt").isNotNull()
        party_id = F.when(in_cluster, F.col("home")).otherwise(
            F.xxhash64("home", cell_index)
        )
        return lookup_join(
            bucketed_sets, self._crowded(bucketed_sets, "home"), "home", "left", "cells"
        ).select(
            party_id.alias("party"),
            F.when(in_cluster, n_cells).otherwise(1).alias("cells"),
            F.xxhash64(party_id, F.when(in_cluster, cell_index).otherwise(0)).alias(
                "cell"
            ),
            in_cluster.alias("in_crowd"),
            *("node", "copies", "size", "prefix", "shared", "debt", "differences"),
        )

    def tiles(self, members: DataFrame, scratch_dir: str | None = None) -> DataFrame:
        """Replicate each member to every cell pair where it may match a set outside its cluster."""
        party_cols = ["party", "cells", "in_crowd"]
        groups = members.groupBy(
            *party_cols, "size", F.size("shared").alias("held"), "prefix"
        ).count()
        # Position filter: the maximum size of a match if this is the first shingle both sets share.
        max_match_size = F.expr(
            f"max((held - place) * {100 + self.percent}L DIV {self.percent} - size)"
        )
        postings = written(
            groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
            .groupBy("shingle", *party_cols)
            .agg(
                F.min("size").alias("size"),
                max_match_size.alias("reach"),
                F.sum("count").alias("n"),
            ),
            scratch_dir,
        )
        posting = F.struct(*party_cols, "size", "reach", "n")
        join_sides = (postings.select("shingle", posting.alias(side)) for side in "ab")
        cell_pairs = (
            salted_join(*join_sides, ["shingle"], find_hot_keys(postings, ["shingle"]))
            .filter("a.size <= b.reach AND b.size <= a.reach")
            .filter("a.party != b.party OR (a.n > 1 AND NOT a.in_crowd)")
            .groupBy(
                *(
                    F.struct(f"{side}.party", f"{side}.cells").alias(side)
                    for side in "ab"
                )
            )
            .agg(F.collect_list("shingle").alias("common"))
            .selectExpr("*", "explode(sequence(0, a.cells - 1)) AS a_part")
            .selectExpr("*", "explode(sequence(0, b.cells - 1)) AS b_part")
            .withColumn("cell", F.xxhash64("a.party", "a_part"))
            .select("cell", F.xxhash64("b.party", "b_part").alias("other"), "common")
        )
        return (
            members.join(cell_pairs, "cell")
            .filter(F.arrays_overlap("prefix", "common"))
            .select(
                F.least("cell", "other").alias("low_cell"),
                F.greatest("cell", "other").alias("high_cell"),
                F.xxhash64("size", "prefix").alias("group"),
                *("cell", "node", "copies", "size", "prefix", "shared"),
            )
        )

    def _with_homes(self, sets: DataFrame) -> DataFrame:
        """Add each set's pivot differences and its bucket key, ``home`` (cluster, else anchor).

        Each oversized anchor defines a cluster, whose pivot is its most typical set. Every anchor
        maps to the cluster in which the most prefixes contain it, so near-duplicates that lack the
        cluster's own anchor are still assigned to it.
        """
        clustered_sets = lookup_join(
            sets, self._crowded(sets, "anchor"), "anchor", count="cells"
        )
        clustered_sets = clustered_sets.withColumnRenamed("anchor", "crowd")
        pivot = F.max_by("shared", F.struct("typicality", "digest"))
        pivots = clustered_sets.groupBy("crowd").agg(pivot.alias("core"))
        cluster_by_anchor = (
            clustered_sets.select("crowd", F.explode("prefix").alias("anchor"))
            .groupBy("crowd", "anchor")
            .count()
            .groupBy("anchor")
            .agg(F.max_by("crowd", F.struct("count", "crowd")).alias("crowd"))
        )
        with_cluster = lookup_join(sets, cluster_by_anchor, "anchor", "left")
        with_pivot = lookup_join(with_cluster, pivots, "crowd", "left")
        bucket_key = F.when(F.col("debt").isNotNull(), F.xxhash64("crowd")).otherwise(
            F.col("anchor")
        )
        with_differences = crowds.with_pivot_differences(with_pivot, self.percent)
        return with_differences.select(
            *sets.columns, "debt", "differences", bucket_key.alias("home")
        )

    def _crowded(self, sets: DataFrame, key: str) -> Measured:
        """Return the ``key`` values whose sets exceed one cell, with the number of ``cells``."""
        cells_needed = F.greatest(
            F.count("*") / self.cell_sets, F.sum("size") / self.cell_shingles
        )
        return checkpoint_and_measure(
            sets.groupBy(key)
            .agg(F.ceil(cells_needed).alias("cells"))
            .filter("cells > 1")
        )


def _verify_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return ``node, root, links`` for the sets that match across the tile's pair of cells."""
    cells = tile["cell"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(cells == tile[c][0].as_py()) for c in ("low_cell", "high_cell")
    )
    candidates = _find_candidate_pairs(tile, low_idx, high_idx, percent)
    if tile["low_cell"][0] == tile["high_cell"][0]:
        candidates = np.triu(candidates, 1)
    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    low_idx = low_idx[row_mask]
    high_idx = high_idx[col_mask]
    sizes = tile["size"].to_numpy()
    overlaps = count_overlaps(
        tile["shared"].take(low_idx), tile["shared"].take(high_idx)
    )
    is_similar = 100 * overlaps >= percent * (
        sizes[low_idx, None] + sizes[high_idx] - overlaps
    )
    left, right = np.nonzero(is_similar & candidates[row_mask][:, col_mask])
    return aggregate_links(tile, [np.stack([low_idx[left], high_idx[right]])])


def _find_candidate_pairs(
    tile: pa.Table, low_idx: np.ndarray, high_idx: np.ndarray, percent: int
) -> np.ndarray:
    """Apply the prefix and length filters to group pairs, then expand the mask to member pairs."""
    groups = tile["group"].to_numpy()
    sizes = tile["size"].to_numpy()
    (_, left, left_inverse), (_, right, right_inverse) = (
        np.unique(groups[side], return_index=True, return_inverse=True)
        for side in (low_idx, high_idx)
    )
    left, right = low_idx[left], high_idx[right]
    is_candidate = (
        count_overlaps(tile["prefix"].take(left), tile["prefix"].take(right)) > 0
    )
    is_candidate &= percent * sizes[left, None] <= 100 * sizes[right]
    is_candidate &= percent * sizes[right] <= 100 * sizes[left, None]
    return is_candidate[left_inverse][:, right_inverse]

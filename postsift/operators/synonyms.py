"""Query expansion using a directed synonym graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.operators.joins import Measured, lookup_join, checkpoint_and_measure

_HOPS_PER_STAGE = 5


def normalize_synonym_links(synonyms: DataFrame) -> DataFrame:
    """Lowercase and deduplicate ``term, synonym`` edges, dropping nulls and self-loops."""
    lowercased = synonyms.select(
        F.lower("term").alias("term"), F.lower("synonym").alias("synonym")
    )
    return lowercased.filter(F.col("term") != F.col("synonym")).distinct()


def add_direct_synonyms(terms: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Expand ``terms(query_id, term, weight)`` with direct synonyms at the same weight."""
    matches = lookup_join(terms, normalize_synonym_links(synonyms), "term")
    return terms.unionByName(
        matches.select("query_id", F.col("synonym").alias("term"), "weight")
    )


def add_transitive_synonyms(
    terms: DataFrame, synonyms: DataFrame, decay: float = 0.5
) -> DataFrame:
    """Add all reachable synonyms, scaling the weight by ``decay`` per hop of the shortest path."""
    paths = find_shortest_paths(
        terms.select("term").distinct(), normalize_synonym_links(synonyms)
    )
    expanded = lookup_join(terms.withColumnRenamed("term", "start"), paths, "start")
    weight = F.col("weight") * F.pow(F.lit(decay), "links")
    return expanded.select("query_id", "term", weight.alias("weight"))


def find_shortest_paths(start_terms: DataFrame, links: DataFrame) -> DataFrame:
    """Run an unbounded breadth-first search from each start term; return ``start, term, links``."""
    edges = checkpoint_and_measure(links)
    visited = start_terms.selectExpr(
        "term AS start", "term", "0 AS links", "true AS fresh"
    )
    while True:
        if edges.is_small:
            # Broadcasting the edges preserves partitioning by start, so several hops share a stage.
            visited = visited.repartition("start")
        for _ in range(_HOPS_PER_STAGE if edges.is_small else 1):
            visited = _expand_frontier(visited, edges)
        checkpointed = checkpoint_and_measure(visited, fresh="count_if(fresh)")
        visited = checkpointed.frame
        if not checkpointed.totals["fresh"]:
            return visited.drop("fresh")


def _expand_frontier(visited: DataFrame, edges: Measured) -> DataFrame:
    """Advance the ``fresh`` frontier by one hop; newly visited terms form each start's next one."""
    current = "struct(term, links, false AS fresh)"
    neighbour = (
        "struct(IF(fresh, synonym, NULL) AS term, links + 1 AS links, true AS fresh)"
    )
    return (
        lookup_join(visited, edges, "term", "left")
        .selectExpr("start", f"inline(array({current}, {neighbour}))")
        .filter("term IS NOT NULL")
        .groupBy("start", "term")
        .agg(F.min("links").alias("links"), F.min("fresh").alias("fresh"))
    )

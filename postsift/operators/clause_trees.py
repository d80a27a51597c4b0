"""Evaluate boolean queries: OR, AND and NOT over clauses, nested to any depth.

The clauses of a ``search_id`` form a tree through ``parent_id``, whose inner nodes have the kind
``group``. Each clause's ``occur`` is ``should``, ``must`` or ``must_not``. A group matches if all
its required children match, no prohibited child does, and at least one child contributes a score.
Its score is the sum over its matching children.

The whole tree is evaluated once per default field (a branch), and the branch scores are combined
in a weighted sum. Two required words must therefore occur in the same field, and a prohibited word
in the text does not exclude a match in the hashtags.

Trees are contracted path by path (``tree_paths``), not level by level. Each round is an aggregation
that reuses the matches' partitioning by document, so shuffle and job counts do not grow with depth.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.tree_paths import STEP_TYPE, compute_clause_placements
from postsift.operators import pruning
from postsift.operators.clauses import score_leaves
from postsift.operators.index import Index
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.keyword_search import FIELD_WEIGHTS, Weights
from postsift.operators.ranking import ranking_order, top_k
from postsift.session import checkpoint

_DOCUMENT_KEY = ["search_id", "doc", "id"]
_LEAF_COLUMNS = ["clause_id", "search_id", "scale", "cover"]
_PATH_COLUMNS = ["place", "link", "gates_above", "gates_through"]


def top_k_matches(index: Index, clauses: DataFrame, k: int) -> DataFrame:
    """Return ``search_id, doc, id, score, rank`` for the top ``k`` documents of each search."""
    return top_k(score_searches(index, clauses), ["search_id"], ranking_order(), k)


def score_searches(
    index: Index, clauses: DataFrame, weights: Weights = FIELD_WEIGHTS
) -> DataFrame:
    """Return ``search_id, doc, id, score`` for every document that a search matches."""
    nodes = checkpoint_and_measure(
        _placed(clauses),
        rounds="ifnull(max(round), 0)",
        with_paths="bit_or(IF(link IS NOT NULL, shiftleft(1L, round), 0))",
    )
    links = nodes.narrowed(lambda df: df.select("clause_id", "occur", *STEP_TYPE.names))
    leaf_clauses = nodes.narrowed(
        lambda df: df.filter("kind != 'group'").select(*_LEAF_COLUMNS)
    )
    prune = partial(pruning.of_possible_matches, clauses=leaf_clauses)
    matches = score_leaves(index, nodes.frame.select(*clauses.columns), weights, prune)
    # Each branch has its own score column, which is null where the branch does not match.
    branches = {f"{field}_score": field for field in weights}
    branch_scores = (
        F.when(
            F.col("pinned") | (F.col("field") == field), F.expr("scale * score")
        ).alias(branch)
        for branch, field in branches.items()
    )
    leaf_matches = lookup_join(matches, leaf_clauses, "clause_id")
    scored = leaf_matches.select(*_DOCUMENT_KEY, "clause_id", "nested", *branch_scores)

    def contract(children: DataFrame, round_num: int) -> DataFrame:
        has_paths = bool((nodes.totals["with_paths"] or 0) >> round_num & 1)
        return _collapse_paths(
            lookup_join(children, links, "clause_id"),
            list(branches),
            round_num,
            has_paths,
        )

    top_level = scored.filter("NOT nested").drop("nested")
    if nodes.totals["rounds"]:
        nested = scored.filter("nested").drop("nested")
        for round_num in range(1, nodes.totals["rounds"] + 1):
            nested = (
                contract(nested, round_num)
                if links.is_small
                else checkpoint(contract(nested, round_num))
            )
        top_level = top_level.unionByName(nested)
    score = sum(
        weights[field] * F.zeroifnull(branch) for branch, field in branches.items()
    )
    return contract(top_level, 0).select(*_DOCUMENT_KEY, score.alias("score"))


def _placed(clauses: DataFrame) -> DataFrame:
    """Return the clauses reachable from the root of their search, with their tree placements."""
    searches = clauses.groupBy("search_id").agg(
        F.collect_list(F.struct("*")).alias("clause")
    )
    return (
        searches.withColumn("placed", compute_clause_placements(F.col("clause")))
        .select(F.inline(F.arrays_zip("clause", "placed")))
        .filter(F.isnotnull("placed.step"))
        .select("clause.*", "placed.scale", "placed.cover", "placed.step.*")
    )


def _collapse_paths(
    matches: DataFrame, branches: list[str], round_num: int, has_paths: bool
) -> DataFrame:
    """Replace the matching children of one round's paths with the path roots that match.

    Children of later paths pass through as singleton groups, so all rows stay in one linear plan.
    """
    in_round = f"round = {round_num}"
    children = matches.selectExpr(
        *_DOCUMENT_KEY,
        *branches,
        f"IF({in_round}, top, clause_id) AS clause_id",
        f"IF({in_round}, required, 0) AS required",
        f"{in_round} AND occur = 'must' AS must",
        f"{in_round} AND occur = 'must_not' AS banned",
        *(f"IF({in_round}, {name}, NULL) AS {name}" for name in _PATH_COLUMNS),
    )

    def aggregate_children(branch: str) -> Column:
        is_satisfied = f"""count_if(must AND {branch} IS NOT NULL) = max(required)
            AND NOT bool_or(banned AND {branch} IS NOT NULL)"""
        return F.struct(
            F.expr(is_satisfied).alias("agree"), F.sum(branch).alias("score")
        ).alias(branch)

    path_key = [*_DOCUMENT_KEY, "clause_id"]
    if has_paths:
        groups = children.groupBy(*path_key, *_PATH_COLUMNS).agg(
            *map(aggregate_children, branches)
        )
        bottom_up = F.sort_array(
            F.collect_list(F.struct(*_PATH_COLUMNS, *branches)), asc=False
        )
        paths, score_fn = (
            groups.groupBy(*path_key).agg(bottom_up.alias("groups")),
            _propagate_path_score,
        )
    else:
        paths, score_fn = (
            children.groupBy(*path_key).agg(*map(aggregate_children, branches)),
            _single_group_score,
        )
    roots = paths.select(
        *path_key, *(score_fn(branch).alias(branch) for branch in branches)
    )
    return roots if has_paths else roots.filter(F.coalesce(*branches).isNotNull())


def _single_group_score(branch: str) -> Column:
    return F.when(F.col(branch).agree, F.col(branch).score)


def _propagate_path_score(branch: str) -> Column:
    """Compute the score of a path's root from its ``groups`` that have a matching off-path child.

    The groups in between propagate a score unchanged, unless one is a gate, which blocks it.
    """

    def merge_group(acc: Column, group: Column) -> Column:
        current = group[branch]
        child_score = F.when(acc.gates_above == group.gates_through, acc.score)
        link_satisfied = (
            F.when(group.link == "must", child_score.isNotNull())
            .when(group.link == "must_not", child_score.isNull())
            .otherwise(True)
        )
        score = F.when(
            current.agree & link_satisfied,
            F.coalesce(current.score + child_score, current.score, child_score),
        )
        return F.struct(score.alias("score"), group.gates_above.alias("gates_above"))

    initial = F.expr("struct(double(NULL) AS score, int(NULL) AS gates_above)")
    return F.aggregate(
        "groups",
        initial,
        merge_group,
        lambda acc: F.when(F.zeroifnull(acc.gates_above) == 0, acc.score),
    )

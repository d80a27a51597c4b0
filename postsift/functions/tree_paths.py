"""Path decomposition of a search's group tree, so that tree contraction takes few rounds.

A group extends the path of its child with the highest round, if that child is unique. Otherwise it
starts a new path in the next round. A tree of n groups therefore takes at most log2(n + 1) rounds,
and a chain of nested groups of any length takes one.
"""

from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# A clause's parent group, as a step on a path. The path is contracted in ``round`` and identified
# by its ``top`` group. ``link`` is the occurrence type of the next group down the path, and
# ``required`` counts this group's other required members. A gate is a group that cannot match
# unless one of those other members does. The root of a search has round 0 and is on no path.
STEP_TYPE = pa.struct(
    {
        "round": pa.int32(),
        "top": pa.int64(),
        "place": pa.int32(),
        "link": pa.string(),
        "required": pa.int32(),
        "gates_above": pa.int32(),
        "gates_through": pa.int32(),
    }
)
_PLACEMENT_TYPE = pa.struct(
    {"scale": pa.float64(), "cover": pa.int64(), "step": STEP_TYPE}
)


@dataclass(eq=False)
class _Node:
    clause_id: int | None = None
    parent_id: int | None = None
    kind: str = "group"
    occur: str = "must"
    boost: float | None = None
    members: list["_Node"] = field(default_factory=list)
    round: int = 0
    scale: float = 1.0
    cover: int | None = 0
    is_necessary: bool = True
    step: dict | None = None


def compute_clause_placements(clauses: Column) -> Column:
    """Map the array of one search's clauses to an array of ``struct(scale, cover, step)``.

    ``scale`` is the product of the boosts of a clause's ancestor groups. Every match of the search
    satisfies at least one of the clauses that share a ``cover``. ``step`` is a ``STEP_TYPE``
    struct, or null if the clause is not reachable from the root of the search.
    """
    fields = ("clause_id", "parent_id", "kind", "occur", "boost")
    nodes = F.transform(
        clauses, lambda clause: F.struct(*(clause[n].alias(n) for n in fields))
    )
    return F.arrow_udf(
        _compute_placements_batch, from_arrow_type(pa.list_(_PLACEMENT_TYPE))
    )(nodes)


def _compute_placements_batch(searches: pa.Array) -> pa.Array:
    return pa.array(map(placements, searches.to_pylist()), pa.list_(_PLACEMENT_TYPE))


def placements(clauses: list[dict]) -> list[tuple]:
    """Return the result of ``compute_clause_placements`` for a single search."""
    nodes = [_Node(**clause) for clause in clauses]
    by_parent = defaultdict(list)
    for node in nodes:
        by_parent[node.parent_id].append(node)
    bfs_order = [_Node()]
    for group in bfs_order:
        group.members = by_parent.pop(group.clause_id, [])
        bfs_order += [member for member in group.members if member.kind == "group"]
    for group in reversed(bfs_order[1:]):
        second_max, max_round = sorted(
            [0, 0, *(member.round for member in group.members)]
        )[-2:]
        group.round = max(max_round, second_max + 1)
    node_ids = {node: node_id for node_id, node in enumerate(nodes, 1)}
    for group in bfs_order:
        step = _build_step(group)
        boost = 1.0 if group.boost is None else group.boost
        any_required = any(member.occur == "must" for member in group.members)
        for member in group.members:
            member.step, member.scale = step, group.scale * boost
            member.is_necessary = group.is_necessary and member.occur == "must"
            inherits_cover = (
                member.occur == "must" if any_required else member.occur != "must_not"
            )
            inherited_cover = group.cover if inherits_cover else None
            member.cover = node_ids[member] if member.is_necessary else inherited_cover
    return [(node.scale, node.cover, node.step) for node in nodes]


def _build_step(group: _Node) -> dict:
    extends_path = group.round > 0 and group.step["round"] == group.round
    parent_step = (
        group.step
        if extends_path
        else dict(top=group.clause_id, place=-1, gates_through=0)
    )
    link = next(
        (member.occur for member in group.members if member.round == group.round > 0),
        None,
    )
    num_required = sum(member.occur == "must" for member in group.members) - (
        link == "must"
    )
    return {
        "round": group.round,
        "top": parent_step["top"],
        "place": parent_step["place"] + 1,
        "link": link,
        "required": num_required,
        "gates_above": parent_step["gates_through"],
        "gates_through": parent_step["gates_through"]
        + (num_required > 0 or link == "must_not"),
    }

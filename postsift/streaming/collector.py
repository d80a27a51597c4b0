"""Streaming consumers that ingest accepted feed deliveries into a post store."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators import feed
from postsift.operators.joins import checkpoint_and_measure
from postsift.operators.ranking import number_rows
from postsift.session import checkpoint, run_concurrently
from postsift.sources.folder import Commit, Snapshot
from postsift.sources.keyed_table import KeyedTable
from postsift.sources.post_store import append_to_store

log = logging.getLogger(__name__)

CHUNK_PLAN_TABLE = "chunk_plan"
CHUNK_LEDGER_TABLE = "chunk_ledger"
LATE_DELIVERIES_TABLE = "late_deliveries"
UNIQUE_POSTS = KeyedTable(
    "unique_posts", ["id"], sums=["n_deliveries"], earliest="delivery_id"
)

SIZE_BUDGET_BYTES = 512 * 2**20


def collect(
    commit: Commit, deliveries: DataFrame, rules: Sequence[str], posts_per_file: int = 0
) -> None:
    """Append accepted deliveries to the store and quarantine those with invalid text."""
    posts = feed.to_stored_posts(feed.accepted_deliveries(deliveries, rules))
    run_concurrently(
        commit.spark,
        lambda: append_to_store(commit, posts, posts_per_file),
        lambda: commit.append(
            feed.REJECTED_TABLE, feed.rejected_deliveries(deliveries)
        ),
    )


def collect_unique(commit: Commit, deliveries: DataFrame, rules: Sequence[str]) -> None:
    """Deduplicate posts by ID, keeping the first accepted delivery and a delivery count.

    The state lives in the table, so unlike watermark-based deduplication it never expires.
    """
    posts = feed.accepted_deliveries(deliveries, rules).selectExpr(
        "id", "delivery_id", "created_at", "author_id", "text", "1L AS n_deliveries"
    )
    commit.merge(UNIQUE_POSTS, posts)


@dataclass(frozen=True)
class CappedCollector:
    """Stores posts in complete chunks until their total text size reaches ``budget`` bytes.

    Posts are counted in ``delivery_id`` order regardless of batching. Before a batch with new IDs
    is stored, chunks are therefore planned over all pending deliveries returned by ``waiting``.
    A delivery that arrives after a higher ID has been planned can no longer be assigned a chunk
    and is written to ``late_deliveries``. Deliveries after the last chunk are dropped, as if the
    feed had been disconnected.
    """

    waiting: Callable[[], DataFrame]
    budget: int = SIZE_BUDGET_BYTES
    chunk_size: int = feed.CHUNK_SIZE
    rules: Sequence[str] = feed.DEFAULT_RULES

    def is_full(self, snapshot: Snapshot) -> bool:
        """Return whether the planned chunks reach the budget and all their posts are stored."""
        return self._is_planned(snapshot) and snapshot.count(
            CHUNK_LEDGER_TABLE
        ) >= snapshot.count(CHUNK_PLAN_TABLE)

    def __call__(self, commit: Commit, deliveries: DataFrame) -> None:
        accepted = feed.accepted_deliveries(deliveries, self.rules)
        posts = checkpoint_and_measure(
            feed.to_stored_posts(accepted, "delivery_id"),
            least="min(delivery_id)",
            greatest="max(delivery_id)",
        )
        id_range = posts.totals
        last_planned_id = commit.facts.get("last_planned")
        has_new_ids = last_planned_id is None or (
            posts.rows > 0 and id_range["greatest"] > last_planned_id
        )
        if has_new_ids and not self._is_planned(commit):
            self._plan(commit)
        plan = commit.read(CHUNK_PLAN_TABLE).filter(
            F.col("delivery_id").between(id_range["least"], id_range["greatest"])
        )
        eligible = posts.frame.filter(
            F.col("delivery_id") <= commit.facts.get("last_planned")
        )
        joined = checkpoint(eligible.join(plan, "delivery_id", "left"))
        on_time = joined.filter("chunk IS NOT NULL")
        late = joined.filter("chunk IS NULL")
        run_concurrently(
            commit.spark,
            lambda: append_to_store(commit, on_time),
            lambda: commit.append(
                CHUNK_LEDGER_TABLE, on_time.select("id", *plan.columns)
            ),
            lambda: commit.append(
                LATE_DELIVERIES_TABLE, late.select(*posts.frame.columns)
            ),
        )
        commit.facts["budget"] = self.budget
        if self.is_full(commit):
            log.info("the store has reached its budget of %d bytes", self.budget)

    def _is_planned(self, snapshot: Snapshot) -> bool:
        """Return whether the last planned chunk is complete and the plan reaches the budget."""
        if not snapshot.has(CHUNK_PLAN_TABLE):
            return False
        is_last_chunk_full = snapshot.count(CHUNK_PLAN_TABLE) % self.chunk_size == 0
        return (
            is_last_chunk_full and snapshot.facts.get("planned_bytes", 0) >= self.budget
        )

    def _plan(self, commit: Commit) -> None:
        """Assign chunks to pending posts after the last planned ID, until the budget is reached."""
        planned_count = (
            commit.count(CHUNK_PLAN_TABLE) if commit.has(CHUNK_PLAN_TABLE) else 0
        )
        planned_bytes = commit.facts.get("planned_bytes", 0)
        pending = self.waiting().filter(F.lit(self.budget > 0))
        if planned_count:
            pending = pending.filter(
                F.col("delivery_id") > commit.facts["last_planned"]
            )
        accepted = feed.accepted_deliveries(pending, self.rules)
        sizes = checkpoint(
            accepted.select("delivery_id", F.octet_length("text").alias("bytes"))
        )
        numbered = checkpoint(
            number_rows(sizes, ["delivery_id"], accumulate="bytes").select(
                "delivery_id",
                (F.col("ordinal") + planned_count).alias("ordinal"),
                (F.col("running_total") + planned_bytes).alias("running_bytes"),
            )
        )
        reaches_budget = (F.col("ordinal") % self.chunk_size == 0) & (
            F.col("running_bytes") >= self.budget
        )
        position = F.struct("delivery_id", "running_bytes")
        if cutoff := numbered.agg(
            F.coalesce(F.min(F.when(reaches_budget, position)), F.max(position))
        ).first()[0]:
            commit.facts["last_planned"], commit.facts["planned_bytes"] = cutoff
            numbered = numbered.filter(F.col("delivery_id") <= cutoff["delivery_id"])
        commit.append(
            CHUNK_PLAN_TABLE,
            numbered.withColumn("chunk", feed.chunk_number(self.chunk_size)),
        )


def read_stored_chunks(snapshot: Snapshot) -> DataFrame:
    """Return ``delivery_id, id, chunk, stored_bytes``, the store's size after each post's chunk."""
    stored_bytes = F.max("running_bytes").over(Window.partitionBy("chunk"))
    return snapshot.read(CHUNK_LEDGER_TABLE).select(
        "delivery_id", "id", "chunk", stored_bytes.alias("stored_bytes")
    )

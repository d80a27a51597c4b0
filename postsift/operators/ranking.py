"""Top-k and row numbering operators that never collect a large group in a single task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators.joins import lookup_join
from postsift.session import checkpoint

# Round scores to six decimals so that floating-point summation order does not affect ranking.
SCORE_SCALE = 1e6

# For k up to this limit, use Spark's built-in top-k, which merges each group in a single task.
SHORT_LIST_LIMIT = 1000

SortOrder = Sequence[Column | str]


def ranking_order(*ties: Column | str) -> list[Column | str]:
    """Return the hit order: ``score`` (six decimals) descending, then ``ties`` (default ``id``)."""
    return [F.rint(F.col("score") * SCORE_SCALE).desc(), *(ties or ["id"])]


def top_k(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    k: int,
    own_k: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    ``own_k`` optionally names a column with a smaller per-group limit. For any ``k``, each task
    shuffles only its local top rows of a group. For large ``k``, rows are truncated to the
    per-group limit and then merged with a distributed sort.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    limit = F.least(F.col(own_k), F.lit(k)) if own_k else F.lit(k)
    if k <= SHORT_LIST_LIMIT and not (by or own_k):
        # Each task emits its local top k rows, which are merged into one sorted partition.
        top_rows = (
            rows.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
        )
        return top_rows.withColumn(
            "rank", (F.monotonically_increasing_id() + 1).cast("int")
        )
    if k <= SHORT_LIST_LIMIT:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        # Spark only pushes the limit below the shuffle when it is a literal.
        top_rows = rows.withColumn("rank", rank).filter(F.col("rank") <= k)
        return top_rows.filter(F.col("rank") <= limit) if own_k else top_rows
    local_top_rows = checkpoint(top_k_per_partition(rows, by, order, limit))
    numbered = number_rows(local_top_rows, [*by, *order])
    group_offset = F.lit(0)
    if by:
        offsets = numbered.groupBy(*by).agg((F.min("ordinal") - 1).alias("_before"))
        numbered = lookup_join(numbered, offsets, by)
        group_offset = F.col("_before")
    rank = F.col("ordinal") - group_offset
    return numbered.filter(rank <= limit).select(
        *rows.columns, rank.cast("int").alias("rank")
    )


def top_k_per_partition(
    rows: DataFrame, by: Sequence[str], order: SortOrder, limit: Column
) -> DataFrame:
    """Return the top ``limit`` rows of each group within each partition, without a shuffle."""

    def limit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_group, last_count = None, 0
        for batch in filter(len, batches):
            group_ids = batch["_group"].dictionary_encode("encode").indices.to_numpy()
            positions = np.arange(len(batch)) - group_ids.searchsorted(group_ids)
            positions[group_ids == 0] += (
                last_count if batch["_group"][0] == last_group else 0
            )
            last_group = batch["_group"][-1]
            last_count = positions[-1] + 1
            within_limit = positions < batch["_limit"].to_numpy()
            yield batch.drop_columns(["_group", "_limit"]).filter(within_limit)

    is_bigint_key = len(by) == 1 and dict(rows.dtypes)[by[0]] == "bigint"
    group_key = F.col(by[0]) if is_bigint_key else F.to_json(F.struct(F.lit(0), *by))
    keyed = rows.sortWithinPartitions(*by, *order).withColumns(
        {"_group": group_key, "_limit": limit}
    )
    return keyed.mapInArrow(limit_groups, rows.schema.toNullable())


def number_rows(
    rows: DataFrame, order: SortOrder, accumulate: str | None = None
) -> DataFrame:
    """Add a 1-based ``ordinal`` in the given order and the total row count ``n_rows``.

    If ``accumulate`` names a column, also add its inclusive cumulative sum as ``running_total``.
    Rows are range-partitioned and numbered within each partition; only one summary row per
    partition is collected to the driver.
    """
    # Break ties by input partition ID so that a heavily skewed key can span several partitions.
    partitioned = checkpoint(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"),
        F.min("_row").alias("first"),
        F.sum(accumulate or F.lit(0)).alias("total"),
    )
    stats = partition_stats.toArrow().sort_by("_range")
    counts, first_ids, totals = (
        stats[name].to_numpy() for name in ("rows", "first", "total")
    )
    offsets = pa.table(
        {
            "_range": stats["_range"],
            "_shift": counts.cumsum() - counts - first_ids + 1,
            "_total_before": totals.cumsum() - totals,
        }
    )
    new_columns = [
        (F.col("_row") + F.col("_shift")).alias("ordinal"),
        F.lit(int(counts.sum())).cast("bigint").alias("n_rows"),
    ]
    if accumulate:
        local_sum = F.sum(accumulate).over(Window.partitionBy("_range").orderBy("_row"))
        new_columns.append((F.col("_total_before") + local_sum).alias("running_total"))
    joined = partitioned.join(
        F.broadcast(rows.sparkSession.createDataFrame(offsets)), "_range"
    )
    return joined.select(*rows.columns, *new_columns)


def with_row_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique surrogate key, checkpointed so that it is stable across task retries."""
    return checkpoint(rows.withColumn(name, F.monotonically_increasing_id()))

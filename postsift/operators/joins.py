"""Join helpers that broadcast small tables and salt skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from postsift.functions.literals import MAX_FILTER_KEYS, build_in_predicate
from postsift.session import checkpoint, get_shuffle_partitions

# Session config key for the maximum size, in bytes, of a broadcast table.
BROADCAST_LIMIT_KEY = "spark.postsift.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

# Number of most frequent keys to salt. No other key can then hold more than 1 / MAX_SALTED_KEYS of
# the rows, and adaptive query execution handles the remaining skew.
MAX_SALTED_KEYS = 128


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame, and whether its measured size is within the broadcast limit."""

    frame: DataFrame
    rows: int
    is_small: bool
    totals: Mapping[str, Any]

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Measured":
        """Apply a transform that cannot enlarge the table. A large table is measured again."""
        transformed = transform(self.frame)
        return (
            replace(self, frame=transformed)
            if self.is_small
            else checkpoint_and_measure(transformed)
        )

    def renamed(self, *columns: str) -> "Measured":
        return replace(self, frame=self.frame.toDF(*columns))


def checkpoint_and_measure(
    frame: DataFrame | Measured,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **aggregates: str,
) -> Measured:
    """Checkpoint a DataFrame, measuring its size on the executors in the same pass.

    ``aggregates`` are additional SQL aggregates, of bounded size, to compute in that pass.
    ``materialize`` replaces the checkpoint with another way of storing the DataFrame.
    """
    if isinstance(frame, Measured):
        return frame
    metric_exprs = {"rows": "count(*)", "bytes": _total_size_sql(frame), **aggregates}
    observation = Observation()
    materialized = materialize(
        frame.observe(
            observation, *(F.expr(f"{v} AS {k}") for k, v in metric_exprs.items())
        )
    )
    metrics = observation.get
    is_small = metrics["bytes"] <= get_broadcast_limit(frame.sparkSession)
    return Measured(materialized, metrics["rows"], is_small, metrics)


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Equi-join ``rows``, of any size and skew, with ``lookup``.

    A lookup within the broadcast limit is broadcast, so ``rows`` is not shuffled. Otherwise both
    sides are shuffled, with the hot keys of ``rows`` salted across all reducers. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    ``count`` optionally names a lookup column holding each key's frequency, which avoids an extra
    pass over ``rows`` to find the hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = checkpoint_and_measure(lookup)
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.frame), keys, how)
    hot_keys = (
        find_hot_keys_from_counts(lookup.frame, keys, count)
        if count
        else find_hot_keys(rows, keys)
    )
    return salted_join(rows, lookup.frame, keys, hot_keys, how)


def partial_broadcast_join(
    rows: DataFrame, lookup: DataFrame | Measured, keys: Sequence[str], count: str
) -> DataFrame:
    """Run an inner ``lookup_join`` on highly skewed keys like words, reading ``rows`` up to twice.

    The lookup has one row per key, with its frequency in the ``count`` column. The most frequent
    keys use a broadcast join however large the lookup is, and only the remaining rows are shuffled.
    """
    lookup = checkpoint_and_measure(lookup)
    if lookup.is_small:
        return lookup_join(rows, lookup, keys)
    common, rare = split_by_count(lookup, count)
    remaining_rows = rows.join(
        F.broadcast(common.select(*keys)), list(keys), "left_anti"
    )
    broadcast_joined = rows.join(F.broadcast(common), list(keys))
    return broadcast_joined.unionByName(
        lookup_join(remaining_rows, rare, keys, count=count)
    )


def split_by_count(
    lookup: DataFrame | Measured, count: str
) -> tuple[DataFrame, DataFrame]:
    """Split a lookup into the highest-``count`` rows that fit in a broadcast, and the rest."""
    frame = checkpoint_and_measure(lookup).frame
    # There are at most 64 buckets.
    bucket = F.floor(F.log2(F.greatest(F.col(count), F.lit(1))))
    bucket_sizes = frame.groupBy(bucket).agg(F.expr(_total_size_sql(frame))).collect()
    remaining_bytes = get_broadcast_limit(frame.sparkSession)
    min_bucket = 64
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        if size > remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size
        min_bucket = bucket_id
    return frame.filter(bucket >= min_bucket), frame.filter(bucket < min_bucket)


def point_lookup(
    table: DataFrame, lookup: DataFrame | Measured, key: str, how: str = "inner"
) -> DataFrame:
    """Join or semi-join a table with a few rows, pushing their keys down to skip other pages."""
    measured = checkpoint_and_measure(lookup)
    if measured.rows <= MAX_FILTER_KEYS:
        keys = [row[key] for row in measured.frame.select(key).collect()]
        table = table.filter(build_in_predicate(key, keys))
    return lookup_join(table, measured, key, how)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys, found by a sketch in one pass without a shuffle."""
    num_keys = F.lit(MAX_SALTED_KEYS)
    max_tracked = F.lit(16 * MAX_SALTED_KEYS)
    top_keys = F.call_function("approx_top_k", F.xxhash64(*keys), num_keys, max_tracked)
    return [key["item"] for key in rows.agg(top_keys).first()[0] if key["count"] > 1]


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count: str
) -> list[int]:
    """Like ``find_hot_keys``, but use the precomputed row counts in the ``count`` column."""
    top_keys = (
        counts.filter(F.col(count) > 1).orderBy(F.desc(count)).limit(MAX_SALTED_KEYS)
    )
    return [key for key, in top_keys.select(F.xxhash64(*keys)).collect()]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: list[int],
    how: str = "inner",
) -> DataFrame:
    """Equi-join with a shuffle, salting the ``hot`` keys to spread their rows over all reducers."""
    partitions = get_shuffle_partitions(rows.sparkSession)
    num_salts = F.when(F.xxhash64(*keys).isin(hot), partitions).otherwise(1)
    # Salt by input partition ID: unlike a row hash it separates exact duplicates, and unlike a
    # random number it is stable across task retries.
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    # Equal keys have the same hash only if they have the same type.
    cast_lookup = lookup.withColumns(
        {k: F.col(k).try_cast(rows.schema[k].dataType) for k in keys}
    )
    salted_lookup = cast_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _total_size_sql(frame: DataFrame) -> str:
    """Return a SQL aggregate that estimates the size of a group of rows, in bytes."""
    return (
        f"coalesce(sum({' + '.join(['8L', *map(_column_size_sql, frame.schema)])}), 0)"
    )


def _column_size_sql(field: StructField) -> str:
    """Return SQL that estimates a column's bytes per row, erring on the high side."""
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampType)
    data_type = field.dataType
    name = f"`{field.name}`"
    if isinstance(data_type, fixed_width_types):
        return "8"
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({name})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, fixed_width_types
    ):
        payload_size = f"8L * array_size({name})"
    else:
        payload_size = f"8L * octet_length(string({name}))"
    return f"16 + coalesce({payload_size}, 0)"

"""A merge-on-read table with one current row per key, updated without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyedTable:
    """Merge rules for rows that share a key, independent of arrival order and batching.

    Columns in ``sums`` are summed, and those in ``maxima`` keep their maximum. All other columns
    come from the row with the largest ``latest`` value or, if that is unset, the smallest
    ``earliest`` value. ``Commit.merge`` writes only the new rows, so its cost does not depend on
    table size; they are merged with the existing rows on read.
    """

    name: str
    keys: Sequence[str]
    sums: Sequence[str] = ()
    maxima: Sequence[str] = ()
    latest: str | None = None
    earliest: str | None = None

    def current(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` into the deduplicated ``base``, re-aggregating only updated keys."""
        keys = list(self.keys)
        updated_keys = updates.select(*keys)
        merged = self.combine(
            base.join(updated_keys, keys, "left_semi").unionByName(updates)
        )
        return (
            base.join(updated_keys, keys, "left_anti")
            .unionByName(merged)
            .select(*base.columns)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""
        agg_exprs = [F.sum(name).alias(name) for name in self.sums]
        agg_exprs += [F.max(name).alias(name) for name in self.maxima]
        key_and_agg_cols = [*self.keys, *self.sums, *self.maxima]
        other_cols = [name for name in df.columns if name not in key_and_agg_cols]
        if not other_cols:
            return df.groupBy(*self.keys).agg(*agg_exprs).select(*df.columns)
        agg_fn = F.max_by if self.latest else F.min_by
        # Wrap the ordering column in a struct so nulls sort first; a bare null would skip the row.
        selected_row = agg_fn(
            F.struct(*other_cols), F.struct(self.latest or self.earliest)
        ).alias("winner")
        grouped = df.groupBy(*self.keys).agg(selected_row, *agg_exprs)
        return grouped.select(*key_and_agg_cols, "winner.*").select(*df.columns)

    def tidied(self, df: DataFrame) -> DataFrame:
        """Aggregate by key and sort within partitions, so key filters can skip Parquet pages."""
        return self.combine(df).sortWithinPartitions(*self.keys)

"""Time series for throughput plots: items completed against seconds elapsed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators.ranking import number_rows
from postsift.sources.folder import CSV, Commit

PROGRESS_TABLE = "progress"
VECTOR_PROGRESS_TABLE = "vector_progress"


def current_time() -> Column:
    """Return the executor's time per row, unlike ``current_timestamp``, which is fixed per query."""
    millis = F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis"))
    return F.timestamp_millis(millis.cast("bigint"))


def save_progress(
    commit: Commit, events: DataFrame, start_time: float | None = None
) -> DataFrame:
    """Overwrite the CSV table ``x, y``, sorted by ``x``, and return the saved table.

    Each row of ``events`` is one item, completed at the timestamp ``at``. Elapsed seconds are
    measured from ``start_time``, in Unix time, or from the first item if it is omitted.
    """
    micros = F.unix_micros("at")
    start_micros = (
        events.agg(F.min(micros)).scalar()
        if start_time is None
        else round(start_time * 1e6)
    )
    elapsed_seconds = F.greatest(micros - start_micros, F.lit(0)) / 1e6
    series = number_rows(events, ["at"]).select(
        F.col("ordinal").alias("x"), elapsed_seconds.alias("y")
    )
    return commit.replace(PROGRESS_TABLE, series, CSV)


def save_build_progress(
    commit: Commit, name: str, saved_table: DataFrame, start_time: float
) -> None:
    """Like ``save_progress``, but for a newly written table, with one data point per file.

    Each row of ``saved_table`` is one item. Elapsed seconds are measured from ``start_time``, in
    Unix time.
    """
    end_time = F.unix_micros(F.max("_metadata.file_modification_time")) / 1e6
    file_stats = saved_table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("items"),
        F.round(F.greatest(end_time - start_time, F.lit(0)), 3).alias("y"),
    )
    # There is only one small row per file, so coalesce them into a single CSV file.
    coalesced = file_stats.coalesce(1).withColumn("part", F.spark_partition_id())
    cumulative_items = F.sum("items").over(
        Window.partitionBy("part").orderBy("y", "file")
    )
    commit.replace(
        name,
        coalesced.select(cumulative_items.alias("x"), "y").sortWithinPartitions("x"),
        CSV,
    )

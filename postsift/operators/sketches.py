"""Single-pass vocabulary statistics from mergeable sketches, without building the dictionary."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators.analysis import tokenize_fields

# 2**14 registers give a standard error below 1%.
_HLL_BITS = 14

_MERGE_GROUPS = 256


def estimate_vocabulary_growth(posts: DataFrame, day_col: str) -> DataFrame:
    """Return exact ``n_tokens``, estimated ``n_terms`` and ``n_terms_so_far`` per field and day."""
    tokens = tokenize_fields(posts, day_col).select(
        "field", day_col, F.explode("tokens").alias("term")
    )
    daily = tokens.groupBy("field", day_col).agg(
        F.count("*").alias("n_tokens"),
        F.hll_sketch_agg("term", _HLL_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("field").orderBy(day_col)
    )
    return daily.select(
        "field",
        day_col,
        "n_tokens",
        F.hll_sketch_estimate("sketch").alias("n_terms"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_terms_so_far"),
    )


def find_heavy_hitters(posts: DataFrame, min_share: float) -> DataFrame:
    """Return ``field, term, approx_cf, n_tokens`` for the most frequent terms of each field.

    Includes every term with at least ``min_share`` of the field's tokens, and none below half that.
    """
    # The sketch overestimates a count by at most 3.5 / max_tracked of all tokens: min_share / 8.
    max_tracked = math.ceil(28 / min_share)
    k = math.ceil(2 / min_share)
    tokens = tokenize_fields(posts).select("field", F.explode("tokens").alias("term"))
    # Use two-stage aggregation so that no single task has to merge every partition's sketch.
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    return (
        tokens.withColumn("merger", merge_group)
        .groupBy("field", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("field")
        .agg(
            F.expr("approx_top_k_combine(sketch) AS sketch"),
            F.sum("n").alias("n_tokens"),
        )
        .withColumn("leading", F.expr(f"approx_top_k_estimate(sketch, {k})"))
        .select("field", F.inline("leading").alias("term", "approx_cf"), "n_tokens")
        .filter(F.col("approx_cf") >= 0.75 * min_share * F.col("n_tokens"))
    )

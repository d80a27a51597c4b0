"""Ranking evaluation metrics based on relevance labels."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_ranking_metrics(
    rankings: DataFrame, relevant_hits: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Add ``n_found``, ``reciprocal_rank`` and ``ndcg`` at ``k`` to ``rankings(keys, n_relevant)``.

    ``relevant_hits(keys, rank)`` holds the relevant documents retrieved. Each ranking must have
    ``n_relevant >= 1``; one without relevant hits scores zero. A hit's discounted gain is
    1 / log2(rank + 1), and ``ndcg`` is their sum over the ideal DCG (Järvelin and Kekäläinen, 2002).
    """
    hit_stats = (
        relevant_hits.filter(F.col("rank") <= k)
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n_found"),
            (1 / F.min("rank")).alias("reciprocal_rank"),
            F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"),
        )
    )
    ideal_dcg_by_count = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(
        ideal_dcg_by_count, F.least("n_relevant", F.lit(k)).cast("int")
    )
    metrics = rankings.join(hit_stats, list(keys), "left").fillna(
        0, ["n_found", "reciprocal_rank", "gain"]
    )
    return metrics.withColumn("ndcg", F.col("gain") / ideal_dcg).drop("gain")

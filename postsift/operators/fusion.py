"""Compare and fuse lexical (keyword) and dense (vector) rankings of the same queries.

Both rankings have ``query_id, rank, id`` and at most k rows per query.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.vectors import dot
from postsift.operators.encoders import Encoder
from postsift.operators.ranking import ranking_order, top_k


def places(lexical: DataFrame, dense: DataFrame) -> DataFrame:
    """Return each post's best rank in each list as ``query_id, id, lexical_rank, dense_rank``."""
    combined = lexical.select(
        "query_id", "id", F.col("rank").alias("lexical_rank")
    ).unionByName(
        dense.select("query_id", "id", F.col("rank").alias("dense_rank")),
        allowMissingColumns=True,
    )
    best_ranks = (F.min(name).alias(name) for name in ("lexical_rank", "dense_rank"))
    return combined.groupBy("query_id", "id").agg(*best_ranks)


def reciprocal_rank_fusion(
    lexical: DataFrame, dense: DataFrame, k: int, rank_constant: int = 60
) -> DataFrame:
    """Merge two rankings with reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009)."""
    reciprocal_ranks = (
        F.zeroifnull(1 / (rank_constant + F.col(name)))
        for name in ("lexical_rank", "dense_rank")
    )
    scored = places(lexical, dense).withColumn("score", sum(reciprocal_ranks))
    return top_k(scored, ["query_id"], ranking_order(), k)


def compute_overlap(
    queries: DataFrame, lexical: DataFrame, dense: DataFrame
) -> DataFrame:
    """Count each query's distinct posts in each ranking and in both, and add their Jaccard index."""
    counts = (
        places(lexical, dense)
        .groupBy("query_id")
        .agg(
            F.count("lexical_rank").cast("int").alias("n_lexical"),
            F.count("dense_rank").cast("int").alias("n_dense"),
            F.count(F.col("lexical_rank") + F.col("dense_rank"))
            .cast("int")
            .alias("n_common"),
            F.count("*").alias("n_either"),
        )
    )
    overlap = counts.withColumn("jaccard", F.col("n_common") / F.col("n_either")).drop(
        "n_either"
    )
    return queries.select("query_id").join(overlap, "query_id", "left").fillna(0)


def rerank(
    candidates: DataFrame, queries: DataFrame, encoder: Encoder, k: int
) -> DataFrame:
    """Rerank candidates by the dot product of their ``text`` and ``query_text`` embeddings.

    Only the candidate posts are encoded. Their original score is kept as ``lexical_score``.
    """
    encoded_queries = encoder.encode(
        queries.select("query_id", "query_text"), "query_text"
    )
    encoded_candidates = encoder.encode(
        candidates.withColumnRenamed("score", "lexical_score"), "text"
    )
    joined = encoded_candidates.join(
        encoded_queries.select("query_id", F.col("embedding").alias("asked")),
        "query_id",
    )
    scored = joined.select(
        "query_id", "id", dot("asked", "embedding").alias("score"), "lexical_score"
    )
    return top_k(scored, ["query_id"], ranking_order(), k)

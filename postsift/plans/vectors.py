"""Jobs over post and saved query embeddings produced by an external sentence model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.vectors import norm, vector_status
from postsift.operators import cell_index, clustering, vector_codes, vector_search
from postsift.operators.index import fetch_by_id
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.neighbours import AnnConfig, nearest_neighbours
from postsift.operators.vector_search import COSINE, MODEL_WIDTH, nearest, usable
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table
from postsift.sources.vector_table import VECTORS_TABLE, load_vectors

_HIT_COLUMNS = ("query_id", "rank", "id", "score")
_REJECTED_TABLE = "rejected_vectors"


def store_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    width: int = MODEL_WIDTH,
) -> DataFrame:
    """Save valid vectors, quarantine invalid ones, and read both back into a status report."""
    vectors = read_table(spark, data_dir, "post_vectors")
    store = TableFolder(spark, out_dir)
    with store.commit() as commit:
        commit.replace_all(
            {
                VECTORS_TABLE: usable(vectors, width),
                _REJECTED_TABLE: _get_invalid_vectors(vectors, width),
            }
        )
    width_col = F.array_size("embedding").alias("width")
    saved = load_vectors(store).select(
        "id", F.lit("ok").alias("status"), width_col, norm("embedding").alias("norm")
    )
    rejected = store.read(_REJECTED_TABLE).select("id", "status", width_col)
    return saved.unionByName(rejected, allowMissingColumns=True)


def score_vectors(
    spark: SparkSession, data_dir: str, *, width: int = MODEL_WIDTH
) -> DataFrame:
    """Compute the inner product of every saved query with every post."""
    vectors = _read_distinct_vectors(spark, data_dir, width)
    queries = _read_query_vectors(spark, data_dir, width)
    return vector_search.score_all_pairs(vectors, queries).select(
        "query_id", "id", "score"
    )


def search_dense(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = 5,
    width: int = MODEL_WIDTH,
) -> DataFrame:
    """Find the exact top ``k`` stored posts for each saved query by inner product.

    Valid vectors are saved and searched. Invalid vectors and queries are quarantined.
    """
    posts, vectors, queries = (
        read_table(spark, data_dir, name)
        for name in ("posts", "post_vectors", "saved_queries")
    )
    store = TableFolder(spark, out_dir)
    with store.commit() as commit:
        commit.replace_all(
            {
                VECTORS_TABLE: usable(vectors, width),
                _REJECTED_TABLE: _get_invalid_vectors(vectors, width),
                "rejected_query_vectors": _get_invalid_vectors(queries, width),
                "orphans": vectors.select("id").subtract(posts.select("id").distinct()),
            }
        )
    candidates = lookup_join(
        load_vectors(store), store.read("orphans"), "id", "left_anti"
    )
    post_columns = ("created_at", "author_id", "text")
    hits = nearest(candidates, usable(queries, width), k)
    return fetch_by_id(hits, posts, *post_columns).select(*_HIT_COLUMNS, *post_columns)


def search_dense_cosine(
    spark: SparkSession, data_dir: str, *, k: int = 5, width: int = MODEL_WIDTH
) -> DataFrame:
    """Search by cosine similarity, which ignores magnitude and is undefined for zero vectors."""
    is_nonzero = F.expr("array_max(embedding) > 0 OR array_min(embedding) < 0")
    vectors = usable(read_table(spark, data_dir, "post_vectors"), width).filter(
        is_nonzero
    )
    queries = _read_query_vectors(spark, data_dir, width).filter(is_nonzero)
    return nearest(vectors, queries, k, COSINE).select(*_HIT_COLUMNS)


def search_dense_feedback(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    refinements: int = 3,
    width: int = MODEL_WIDTH,
) -> DataFrame:
    """Search with pseudo-relevance feedback, repeatedly averaging a query with its hit centroid."""
    vectors = _read_distinct_vectors(spark, data_dir, width)
    queries = _read_query_vectors(spark, data_dir, width)
    hits = vector_search.nearest_with_feedback(vectors, queries, k, refinements)
    return hits.select(*_HIT_COLUMNS, "is_new")


def search_dense_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = 10,
    width: int = MODEL_WIDTH,
    rebuild: bool = False,
    cell_size: int = cell_index.CellIndexConfig.cell_size,
    trial_queries: int = cell_index.CellIndexConfig.trial_queries,
    max_passes: int = clustering.MAX_PASSES,
) -> DataFrame:
    """Find the approximate top ``k`` posts using a saved cell index, building it if missing.

    Training uses all vectors and runs until convergence or ``max_passes`` iterations. The number of
    cells to probe is then calibrated against exact search for ``trial_queries`` of the vectors.
    """
    store = TableFolder(spark, out_dir)
    if rebuild or not store.has(cell_index.MEMBERS_TABLE):
        vectors = _read_distinct_vectors(spark, data_dir, width)
        config = cell_index.CellIndexConfig(
            cell_size, trial_queries=trial_queries, max_passes=max_passes
        )
        with store.commit() as commit:
            cell_index.build_cell_index(commit, vectors, width, config)
    return cell_index.search_cell_index(
        store, _read_query_vectors(spark, data_dir, width), k
    ).select(*_HIT_COLUMNS)


def search_dense_compressed(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = 50,
    code_bytes: int = 96,
    width: int = MODEL_WIDTH,
    rebuild: bool = False,
    max_passes: int = clustering.MAX_PASSES,
) -> DataFrame:
    """Retrieve candidate posts using only the saved quantization codes, building them if missing.

    Training uses all vectors and runs until convergence or ``max_passes`` iterations.
    """
    store = TableFolder(spark, out_dir)
    if rebuild or not store.has(vector_codes.CODES_TABLE):
        vectors = _read_distinct_vectors(spark, data_dir, width)
        with store.commit() as commit:
            vector_codes.save_codes(commit, vectors, width, code_bytes, max_passes)
    return vector_codes.search_codes(
        store, _read_query_vectors(spark, data_dir, width), k
    )


def related_posts_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    width: int = MODEL_WIDTH,
    recall: float = AnnConfig.recall,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of every post that has a vector.

    The neighbour lists are refined iteratively until they reach the target ``recall``. A
    ``recall`` of 1 returns exact results, at the cost of scoring all pairs.
    """
    return nearest_neighbours(
        _read_distinct_vectors(spark, data_dir, width), k, AnnConfig(recall)
    )


def cluster_post_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    clusters: int = 16,
    width: int = MODEL_WIDTH,
) -> DataFrame:
    """Cluster the posts into topics with k-means, and save the centroids and assignments."""
    vectors = checkpoint_and_measure(_read_distinct_vectors(spark, data_dir, width))
    model = clustering.fit(vectors, width, clusters)
    assignments = clustering.with_clusters(vectors.frame, model).drop("embedding")
    codebook = clustering.codebook_to_dataframe(spark, model.means)
    centroids = codebook.select(F.col("centre").alias("cluster_id"), "embedding")
    with TableFolder(spark, out_dir).commit() as commit:
        commit.replace_all(
            {"cluster_centres": centroids, "cluster_assignments": assignments}
        )
        return commit.read("cluster_assignments")


def _read_query_vectors(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return usable(read_table(spark, data_dir, "saved_queries"), width).drop(
        "query_text"
    )


def _read_distinct_vectors(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return usable(read_table(spark, data_dir, "post_vectors"), width).dropDuplicates(
        ["id"]
    )


def _get_invalid_vectors(df: DataFrame, width: int) -> DataFrame:
    with_status = df.withColumn("status", vector_status(F.col("embedding"), width))
    return with_status.filter(F.col("status") != "ok")

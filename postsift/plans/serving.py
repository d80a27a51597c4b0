"""Jobs that use the lexical and dense engines to serve requests, or to compare and fuse hits."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.query_syntax import parse_clauses
from postsift.operators import fusion, keyword_search, serving, word_clouds
from postsift.operators.encoders import Encoder
from postsift.operators.joins import Measured, lookup_join, checkpoint_and_measure
from postsift.operators.serving import PAGE_KEY, join_pages_to_requests
from postsift.operators.vector_search import nearest
from postsift.plans import inputs
from postsift.session import run_concurrently
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table

HITS_TABLE = "request_hits"
CLOUDS_TABLE = "request_clouds"
INVALID_REQUESTS_TABLE = "invalid_requests"
EMPTY_REQUESTS_TABLE = "empty_requests"

_STORED_COLUMNS = ("created_at", "author_id", "text")
_HIT_COLUMNS = ("request_id", "rank", "engine", "id", "score", *_STORED_COLUMNS)


def serve_search_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Serve each request from the saved index and vectors, using its own engine and ``top_k``.

    Writes the hits, the invalid requests with a rejection reason, and valid requests with no hits.
    """
    store = TableFolder(spark, out_dir)
    requests = read_table(spark, data_dir, "search_requests")
    return _serve(
        store, inputs.build_search_service(store, data_dir, encoder), requests
    )


def serve_typed_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Serve each request, applying query operators in lexical requests.

    Requests that fail to parse are written to the invalid requests table with the reason.
    """
    store = TableFolder(spark, out_dir)
    requests = read_table(spark, data_dir, "search_requests")
    return _serve(
        store,
        inputs.build_search_service(store, data_dir, encoder, syntax=True),
        requests,
    )


def typed_results_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Build the full results page for each request: hits, their hashtags and a word cloud.

    Query operators in lexical requests are applied. A row's ``kind`` is ``hit`` or ``word``; a
    request without hits gets one rank-0 row of kind ``invalid``, ``malformed`` or ``no_results``.
    Hits, clouds, rejected requests and zero-result requests are committed together as four tables.
    """
    store = TableFolder(spark, out_dir)
    requests = read_table(spark, data_dir, "search_requests", spread=True)
    service = inputs.build_search_service(store, data_dir, encoder, syntax=True)
    pages = checkpoint_and_measure(
        service.index.fetch(service.pages(requests), *_STORED_COLUMNS, "hashtags")
    )
    clouds = word_clouds.rank_cloud_entries(
        _build_page_clouds(pages, data_dir), PAGE_KEY
    )
    tables = _build_outcome_tables(service, requests, pages, "hashtags")
    with store.commit() as commit:
        commit.replace_all(
            {**tables, CLOUDS_TABLE: join_pages_to_requests(requests, clouds)}
        )

    is_invalid = serving.rejection_reason().isNotNull()
    rejected_requests = store.read(INVALID_REQUESTS_TABLE).select(
        "request_id",
        F.when(is_invalid, "invalid").otherwise("malformed").alias("kind"),
        F.when(~is_invalid, F.col("engine")).alias("engine"),
    )
    kind_by_table = {
        HITS_TABLE: "hit",
        CLOUDS_TABLE: "word",
        EMPTY_REQUESTS_TABLE: "no_results",
    }
    labelled_dfs = [
        store.read(name).withColumn("kind", F.lit(kind))
        for name, kind in kind_by_table.items()
    ]
    page_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*labelled_dfs, rejected_requests],
    )
    return page_rows.fillna({"rank": 0}).select(
        "request_id",
        "kind",
        *_HIT_COLUMNS[1:],
        "hashtags",
        "term",
        "word",
        "freq",
        "weight",
    )


def search_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str,
    engine: str = "lexical",
    k: int = 10,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Run a single query against the saved index and vectors, building them if missing."""
    if engine not in serving.ENGINES:
        raise ValueError(f"the engine is lexical or dense, not {engine!r}")
    store = TableFolder(spark, out_dir)
    if engine == "lexical":
        # Fail fast on syntax errors, before loading or building the index.
        parse_clauses(query)
        service = serving.SearchService(
            inputs.load_or_build_post_index(store, data_dir), syntax=True
        )
    else:
        service = inputs.build_search_service(store, data_dir, encoder)
    request = (
        spark.range(1).select(F.lit(query), F.lit(engine), F.lit(k)).toDF(*PAGE_KEY)
    )
    hits = service.index.fetch(service.pages(request), *_STORED_COLUMNS, "hashtags")
    return hits.select("rank", "id", "score", *_STORED_COLUMNS, "hashtags").orderBy(
        "rank"
    )


def request_word_clouds(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Write each request's hits and word cloud, and return the clouds."""
    store = TableFolder(spark, out_dir)
    requests = read_table(spark, data_dir, "search_requests", spread=True)
    service = inputs.build_search_service(store, data_dir, encoder)
    pages = checkpoint_and_measure(
        service.index.fetch(service.pages(requests), *_STORED_COLUMNS)
    )
    clouds = join_pages_to_requests(requests, _build_page_clouds(pages, data_dir)).drop(
        *PAGE_KEY
    )
    hits = join_pages_to_requests(requests, pages).select(*_HIT_COLUMNS)
    with store.commit() as commit:
        commit.replace_all({HITS_TABLE: hits, CLOUDS_TABLE: clouds})
    return store.read(CLOUDS_TABLE)


def engine_overlap(
    spark: SparkSession, data_dir: str, *, encoder: Encoder | None = None, k: int = 10
) -> DataFrame:
    """Compute the overlap between the lexical and dense top ``k`` hits for each saved query."""
    queries = inputs.saved_query_texts(spark, data_dir)
    return fusion.compute_overlap(
        queries, *_rank_with_both_engines(queries, data_dir, encoder, k)
    )


def search_hybrid(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder | None = None,
    k: int = 10,
    depth: int = 50,
) -> DataFrame:
    """Fuse both engines' top ``depth`` hits by reciprocal rank, as scores are not comparable."""
    queries = inputs.saved_query_texts(spark, data_dir)
    fused = fusion.reciprocal_rank_fusion(
        *_rank_with_both_engines(queries, data_dir, encoder, depth), k
    )
    return fused.select("query_id", "rank", "id", "score", "lexical_rank", "dense_rank")


def rerank_lexical_by_dense(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder | None = None,
    k: int = 10,
    depth: int = 50,
) -> DataFrame:
    """Rerank the top ``depth`` keyword hits by vector similarity."""
    index = inputs.get_post_index(spark, data_dir)
    queries = inputs.saved_query_texts(spark, data_dir)
    candidates = keyword_search.search(
        index, keyword_search.query_terms(queries), depth
    )
    encoder = encoder or inputs.load_token_encoder(spark, data_dir)
    hits = fusion.rerank(index.fetch(candidates, "text"), queries, encoder, k)
    return hits.select("query_id", "rank", "id", "score", "lexical_score")


def _serve(
    folder: TableFolder, service: serving.SearchService, requests: DataFrame
) -> DataFrame:
    pages = checkpoint_and_measure(
        service.index.fetch(service.pages(requests), *_STORED_COLUMNS)
    )
    with folder.commit() as commit:
        commit.replace_all(_build_outcome_tables(service, requests, pages))
    return folder.read(HITS_TABLE)


def _build_outcome_tables(
    service: serving.SearchService,
    requests: DataFrame,
    pages: Measured,
    *extra_columns: str,
) -> dict[str, DataFrame]:
    """Build the hits, invalid and empty request tables. Each request appears in exactly one."""
    pages_with_hits = pages.narrowed(
        lambda df: df.filter(F.col("rank") == 1).select(*PAGE_KEY)
    )
    rejected_requests = service.refused(requests)
    empty_requests = join_pages_to_requests(requests, pages_with_hits, "left_anti")
    if service.syntax:
        empty_requests = lookup_join(
            empty_requests,
            rejected_requests.select("request_id"),
            "request_id",
            "left_anti",
        )
    hits = join_pages_to_requests(requests, pages).select(*_HIT_COLUMNS, *extra_columns)
    return {
        HITS_TABLE: hits,
        INVALID_REQUESTS_TABLE: rejected_requests,
        EMPTY_REQUESTS_TABLE: empty_requests,
    }


def _build_page_clouds(pages: Measured, data_dir: str) -> DataFrame:
    stop_words = inputs.stop_words(pages.frame.sparkSession, data_dir)
    spelling_counts = word_clouds.count_hit_spellings(pages.frame, stop_words, PAGE_KEY)
    return word_clouds.compute_cloud_weights(spelling_counts, PAGE_KEY)


def _rank_with_both_engines(
    queries: DataFrame, data_dir: str, encoder: Encoder | None, k: int
) -> list[DataFrame]:
    spark = queries.sparkSession

    def run_lexical_search() -> DataFrame:
        terms = keyword_search.query_terms(queries)
        return keyword_search.search(inputs.get_post_index(spark, data_dir), terms, k)

    def run_dense_search() -> DataFrame:
        model = encoder or inputs.load_token_encoder(spark, data_dir)
        vectors = model.encode(
            read_table(spark, data_dir, "posts", spread=True), "text"
        )
        return nearest(
            vectors.select("id", "embedding"), model.encode(queries, "query_text"), k
        )

    return run_concurrently(spark, run_lexical_search, run_dense_search)

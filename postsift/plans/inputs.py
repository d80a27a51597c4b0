"""Shared helpers that load or derive job inputs from the source tables."""

from collections.abc import Callable
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import saved_index
from postsift.operators.analysis import Fields
from postsift.operators.encoders import MAX_TOKENS, Encoder, TokenMeanEncoder
from postsift.operators.index import Index, TransientIndex
from postsift.operators.keyword_search import query_terms
from postsift.operators.serving import SearchService
from postsift.operators.vector_updates import encode_documents, vectors_for_index
from postsift.sources import files
from postsift.sources.folder import Commit, TableFolder
from postsift.sources.tables import read_table, table_path

# Embedding dimension of the token_vectors table.
TOKEN_WIDTH = 32


def get_post_index(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> Index:
    """Load the index from ``index_dir`` if given, otherwise build a transient one on ``posts``."""
    if index_dir:
        return saved_index.load_index(TableFolder(spark, index_dir))
    return TransientIndex(read_table(spark, data_dir, "posts", spread=True))


def load_or_build_post_index(
    folder: TableFolder,
    data_dir: str,
    rebuild: bool = False,
    meanwhile: Callable[[Commit], object] | None = None,
    fields: Fields | None = None,
    arranged_next: bool = False,
) -> Index:
    """Load the index in ``folder``, building it from ``posts`` if missing or ``rebuild`` is set."""
    if rebuild or not folder.has(saved_index.POSTINGS_TABLE):
        posts = read_table(folder.spark, data_dir, "posts", spread=True).drop("place")
        # Only posts appended later from the feed have a delivery_id.
        posts = posts.selectExpr("*", "bigint(NULL) AS delivery_id")
        with folder.commit() as commit:
            saved_index.save_index(
                commit, posts, fields, meanwhile, arranged_next=arranged_next
            )
    return saved_index.load_index(folder)


def load_token_encoder(
    spark: SparkSession,
    data_dir: str,
    width: int = TOKEN_WIDTH,
    max_tokens: int = MAX_TOKENS,
) -> Encoder:
    """Return the default encoder, which mean-pools the vectors in ``token_vectors``."""
    return TokenMeanEncoder(
        read_table(spark, data_dir, "token_vectors"), width, max_tokens
    )


def build_search_service(
    folder: TableFolder, data_dir: str, encoder: Encoder | None, syntax: bool = False
) -> SearchService:
    """Create a keyword and vector search service over ``folder``, building any missing index."""
    get_encoder = cache(lambda: encoder or load_token_encoder(folder.spark, data_dir))
    index = load_or_build_post_index(
        folder,
        data_dir,
        meanwhile=lambda commit: encode_documents(commit, get_encoder()),
    )
    return SearchService(
        index, vectors_for_index(folder, get_encoder()), get_encoder(), syntax
    )


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``stop_words`` table, falling back to Spark's English list if it does not exist."""
    if files.exists(spark, table_path(data_dir, "stop_words")):
        return read_table(spark, data_dir, "stop_words")
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame([(word,) for word in default_words], "word string")


def saved_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_terms(read_table(spark, data_dir, "saved_queries"))


def saved_query_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``query_id, query_text`` for the saved queries with non-null text."""
    queries = read_table(spark, data_dir, "saved_queries")
    return queries.filter(F.isnotnull("query_text")).select("query_id", "query_text")

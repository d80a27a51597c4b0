"""End-to-end pipelines that build a searchable collection from valid or corrupt collector files."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import keyword_search, saved_index
from postsift.operators.analysis import WHOLE_FIELD_TERM
from postsift.operators.encoders import Encoder
from postsift.operators.feed import DEFAULT_RULES
from postsift.operators.index import Index
from postsift.operators.progress import VECTOR_PROGRESS_TABLE, save_build_progress
from postsift.operators.vector_updates import DOCUMENT_VECTORS_TABLE, encode_documents
from postsift.plans import inputs
from postsift.plans.archives import index_and_search_archives, repair_post_archives
from postsift.plans.streams import DEFAULT_TRIGGER, Pace, collect_feed_stream
from postsift.sources.archives import DOCUMENT_COLUMNS, Archives
from postsift.sources.array_files import DEFAULT_FILE_BYTES, save_archives
from postsift.sources.folder import TableFolder
from postsift.sources.post_store import POSTS_TABLE
from postsift.sources.tables import read_table


def collect_index_and_search(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    out_dir: str | None = None,
    rules: Sequence[str] = DEFAULT_RULES,
    k: int = 10,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append the feed to the repaired archives, index the result, and run the saved queries.

    A missing post store is initialized from the repaired archives. The collector resumes where it
    stopped and the index is rebuilt in the ``index`` subdirectory, so the job is safe to rerun
    after a failure at any stage. Every stored record is indexed, including duplicate IDs.
    """
    store = TableFolder(spark, out_dir)
    if not store.has(POSTS_TABLE):
        repair_post_archives(spark, data_dir, input_dir=input_dir, out_dir=store.path)
    collect_feed_stream(spark, data_dir, out_dir=store.path, rules=rules, pace=pace)
    store.refresh()
    index_dir = f"{store.path}/index"
    index_and_search_archives(spark, data_dir, input_dir=store.path, out_dir=index_dir)
    index_store = TableFolder(spark, index_dir)
    doc_count = _require_equal_counts(
        stored=store.count(POSTS_TABLE),
        indexed=index_store.count(saved_index.DOCUMENTS_TABLE),
    )

    tiebreak_cols = ["text", "hashtags", "created_at", "author_id", "place_id"]
    terms = inputs.saved_query_terms(spark, data_dir)
    hits = keyword_search.search_with_stored_columns(
        saved_index.load_index(index_store), terms, k, tiebreak_cols, tiebreak_cols
    )
    n_documents = F.lit(doc_count).cast("bigint").alias("n_documents")
    return hits.select(
        "query_id", "rank", "id", "score", *DOCUMENT_COLUMNS[1:], n_documents
    )


def repair_and_build_indexes(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Repair the archives, build the keyword and vector indexes, and return the indexed records.

    Both indexes are replaced in one commit, each with a progress CSV. The serving jobs can then
    read them from ``out_dir``.
    """
    store = TableFolder(spark, out_dir)
    encoder = encoder or inputs.load_token_encoder(spark, data_dir)
    repair_post_archives(spark, data_dir, input_dir=input_dir, out_dir=store.path)
    with store.commit() as commit:
        start_time = time.time()
        documents = Archives.read(spark, store.path).documents()
        index = saved_index.save_index(commit, documents, started=start_time)
        start_time = time.time()
        vectors = encode_documents(commit, encoder)
        save_build_progress(commit, VECTOR_PROGRESS_TABLE, vectors, start_time)
        _require_equal_counts(
            stored=commit.count(POSTS_TABLE),
            indexed=commit.count(saved_index.DOCUMENTS_TABLE),
            encoded=commit.count(DOCUMENT_VECTORS_TABLE),
        )
    docs_with_vectors = _with_field_lengths(index).join(vectors.drop("id"), "doc")
    return docs_with_vectors.select(
        *DOCUMENT_COLUMNS, "text_len", "hashtags_len", "n_tokens", "embedding"
    )


def index_full_size_collection(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Write all posts as indented JSON array files of ``file_bytes`` each, and index those files.

    Replaces any existing files and index, and also writes the quarantine table and an indexing
    progress CSV. Returns the documents from the saved index.
    """
    store = TableFolder(spark, out_dir)
    posts = read_table(spark, data_dir, "posts", spread=True)
    with store.commit() as commit:
        archive_dir = save_archives(commit, posts, file_bytes)
    index_and_search_archives(
        spark, data_dir, input_dir=archive_dir, out_dir=store.path
    )
    store.refresh()
    return _with_field_lengths(saved_index.load_index(store)).drop("doc")


def _with_field_lengths(index: Index) -> DataFrame:
    """Return the documents with ``text_len`` and ``hashtags_len`` derived from the postings."""
    field_postings = index.postings.filter(F.col("term") == WHOLE_FIELD_TERM)
    lengths = field_postings.groupBy("doc").agg(
        F.sum(F.when(F.col("field") == "text", F.col("len"))).alias("text_len"),
        F.sum(F.when(F.col("field") == "hashtags", F.col("len"))).alias("hashtags_len"),
    )
    return index.documents.join(lengths, "doc")


def _require_equal_counts(**counts: int) -> int:
    """Return the document count, raising ``RuntimeError`` if the given counts differ."""
    if len(set(counts.values())) > 1:
        raise RuntimeError(f"documents were lost or doubled: {counts}")
    return max(counts.values())

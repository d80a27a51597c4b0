"""Streaming jobs.

Each job reads an input table as a stream, resumes from the checkpoint in ``out_dir``, and returns
the state of its tables when the stream stops. ``pace`` sets the micro-batch size and trigger; by
default a job processes all available input and then stops.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.encoders import Encoder
from postsift.operators.feed import CHUNK_SIZE, DEFAULT_RULES
from postsift.operators.index import TERM_KEY
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.saved_index import load_index
from postsift.operators.vector_search import MODEL_WIDTH, usable
from postsift.plans import inputs
from postsift.sources.folder import TableFolder
from postsift.sources.post_store import read_store
from postsift.sources.tables import read_table, read_table_stream
from postsift.sources.vector_table import load_vectors
from postsift.streaming import collector, indexing, summaries
from postsift.streaming.batches import consume_stream


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    ``files_per_batch`` caps the files in a micro-batch. ``follow`` is a trigger interval, such as
    ``"30 seconds"``, for polling new input; if unset, the stream stops once it has caught up.
    """

    files_per_batch: int | None = None
    follow: str | None = None


DEFAULT_TRIGGER = Pace()


def collect_feed_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rules: Sequence[str] = DEFAULT_RULES,
    posts_per_file: int = 0,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append feed deliveries that match any of ``rules`` to the JSON store.

    Deliveries with missing or malformed text are written to the ``rejected_deliveries`` table.
    """
    store = TableFolder(spark, out_dir)
    stream = read_table_stream(spark, data_dir, "feed_posts", pace.files_per_batch)
    consumer = partial(collector.collect, rules=rules, posts_per_file=posts_per_file)
    consume_stream(stream, store, consumer, "collector", pace.follow)
    return read_store(store)


def collect_until_size_cap(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    budget: int | None = None,
    chunk_size: int = CHUNK_SIZE,
    rules: Sequence[str] = DEFAULT_RULES,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest posts in whole chunks, stopping once the stored text reaches ``budget`` bytes.

    If ``budget`` is unset, an existing store reuses its saved budget and a new store gets half the
    size of the available text, capped at 512 MiB. Posts are counted in delivery order regardless
    of file order; those that arrive too late for their position go to ``late_deliveries``.
    """
    store = TableFolder(spark, out_dir)
    read_feed = partial(read_table, spark, data_dir, "feed_posts", spread=True)
    if budget is None:
        budget = store.facts.get("budget")
    if budget is None:
        total_bytes = read_feed().agg(F.sum(F.length("text_bytes"))).first()[0]
        budget = min(collector.SIZE_BUDGET_BYTES, (total_bytes or 0) // 2)
    consumer = collector.CappedCollector(read_feed, budget, chunk_size, rules)
    stream = read_table_stream(spark, data_dir, "feed_posts", pace.files_per_batch)
    consume_stream(
        stream, store, consumer, "capped_collector", pace.follow, until=consumer.is_full
    )
    return collector.read_stored_chunks(store)


def stream_unique_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rules: Sequence[str] = DEFAULT_RULES,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest the feed, deduplicating redelivered posts."""
    store = TableFolder(spark, out_dir)
    consumer = partial(collector.collect_unique, rules=rules)
    stream = read_table_stream(spark, data_dir, "feed_posts", pace.files_per_batch)
    consume_stream(stream, store, consumer, "unique_posts", pace.follow)
    return store.read(collector.UNIQUE_POSTS.name)


def stream_index_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rules: Sequence[str] = DEFAULT_RULES,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Index posts incrementally so they are searchable on arrival, and return the postings."""
    store = TableFolder(spark, out_dir)
    stream = read_table_stream(spark, data_dir, "feed_posts", pace.files_per_batch)
    consume_stream(
        stream,
        store,
        partial(indexing.index_posts, rules=rules),
        "indexer",
        pace.follow,
    )
    index = load_index(store)
    with_doc_freq = lookup_join(
        index.postings, index.dictionary().select(*TERM_KEY, "df"), TERM_KEY
    )
    with_delivery_id = lookup_join(
        with_doc_freq, index.documents.select("doc", "delivery_id"), "doc"
    )
    return with_delivery_id.selectExpr(
        "delivery_id", *TERM_KEY, "id", "bigint(tf) AS tf", "positions", "df"
    )


def stream_embed_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
    rules: Sequence[str] = DEFAULT_RULES,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Encode posts as they arrive and append their vectors to the vector table."""
    encoder = encoder or inputs.load_token_encoder(spark, data_dir)
    store = TableFolder(spark, out_dir)
    consumer = partial(indexing.embed_posts, rules=rules, encoder=encoder)
    stream = read_table_stream(spark, data_dir, "feed_posts", pace.files_per_batch)
    consume_stream(stream, store, consumer, "encoder", pace.follow)
    return load_vectors(store)


def stream_query_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Emit one alert per saved query and new post that contains all of the query's terms."""
    store = TableFolder(spark, out_dir)
    queries = read_table(spark, data_dir, "saved_queries")
    consumer = partial(indexing.raise_alerts, queries=queries)
    stream = read_table_stream(spark, data_dir, "feed_posts", pace.files_per_batch)
    consume_stream(stream, store, consumer, "alerts", pace.follow)
    return store.read(indexing.ALERTS.name)


def stream_search_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Serve each incoming request exactly once from the previously saved index and vectors."""
    store = TableFolder(spark, out_dir)
    service = inputs.build_search_service(store, data_dir, encoder)
    consumer = partial(indexing.answer_requests, service=service)
    stream = read_table_stream(spark, data_dir, "search_requests", pace.files_per_batch)
    consume_stream(stream, store, consumer, "requests", pace.follow)
    return store.read(indexing.ANSWERS_TABLE)


def stream_dense_top_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = 5,
    width: int = MODEL_WIDTH,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each saved query's ``k`` nearest neighbours as new vectors arrive."""
    store = TableFolder(spark, out_dir)
    queries = checkpoint_and_measure(
        usable(read_table(spark, data_dir, "saved_queries"), width)
    )
    consumer = partial(indexing.keep_best_hits, queries=queries, k=k, width=width)
    stream = read_table_stream(spark, data_dir, "post_vectors", pace.files_per_batch)
    consume_stream(stream, store, consumer, "best_hits", pace.follow)
    return store.read(indexing.TOP_HITS_TABLE)


def stream_hashtag_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain hourly hashtag counts for the feed, updating past hours for late-arriving posts."""
    store = TableFolder(spark, out_dir)
    stream = read_table_stream(spark, data_dir, "feed_posts", pace.files_per_batch)
    consume_stream(
        stream, store, summaries.count_hashtags, "hashtag_counts", pace.follow
    )
    return store.read(summaries.HASHTAG_COUNTS.name)


def stream_word_clouds(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rules: Sequence[str] = DEFAULT_RULES,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain daily word clouds for the feed, updating past days for late-arriving posts."""
    store = TableFolder(spark, out_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    consumer = partial(
        summaries.update_daily_clouds, rules=rules, stop_words=stop_words
    )
    stream = read_table_stream(spark, data_dir, "feed_posts", pace.files_per_batch)
    consume_stream(stream, store, consumer, "daily_clouds", pace.follow)
    return store.read(summaries.DAILY_WORD_CLOUDS_TABLE)

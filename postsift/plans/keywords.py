"""Keyword search jobs, plus spelling and synonym suggestions for improving queries.

Jobs that take ``index_dir`` use the index saved there, or analyse ``posts`` if it is not given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.scoring import bm25, tfidf
from postsift.functions.symbols import is_symbol, symbol_tokens
from postsift.functions.text import standard_tokens
from postsift.operators import spelling, synonyms, term_similarity
from postsift.operators.analysis import post_fields
from postsift.operators.authors import with_screen_names
from postsift.operators.clauses import deduplicate_post_scores
from postsift.operators.index import TransientIndex
from postsift.operators.joins import lookup_join
from postsift.operators.keyword_search import (
    FIELD_WEIGHTS,
    SCREEN_NAME_WEIGHT,
    Weights,
    query_terms,
    score_documents,
    search,
)
from postsift.operators.neighbours import AnnConfig
from postsift.operators.ranking import with_row_key
from postsift.operators.word_matching import match_any_word, text_and_hashtag_tokens
from postsift.plans import inputs
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table

_HIT_COLUMNS = ("query_id", "rank", "id", "score")


def search_lexical(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = 10,
    weights: Weights = FIELD_WEIGHTS,
) -> DataFrame:
    """Run the saved queries against the saved index using TF-IDF, building the index if missing."""
    index = inputs.load_or_build_post_index(TableFolder(spark, out_dir), data_dir)
    hits = search(index, inputs.saved_query_terms(spark, data_dir), k, weights)
    return index.fetch(hits, "text", "hashtags").select(
        *_HIT_COLUMNS, "text", "hashtags"
    )


def search_emoji_and_han(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Search with each emoji, Han or Hiragana character treated as a separate token.

    Runs every saved query text, plus one query per such symbol found in the posts. Tokenization
    differs from the default index, so this one is stored under ``symbols`` and built if missing.
    """
    store = TableFolder(spark, out_dir and f"{out_dir}/symbols")
    index = inputs.load_or_build_post_index(
        store, data_dir, fields=post_fields(symbol_tokens)
    )
    symbols = index.vocabulary().filter(is_symbol(F.col("term"))).select("term")
    query_texts = (
        inputs.saved_query_texts(spark, data_dir).select("query_text").union(symbols)
    )
    queries = with_row_key(query_texts.distinct(), "query_id")
    hits = index.fetch(search(index, query_terms(queries, symbol_tokens), k), "text")
    return lookup_join(hits, queries, "query_id").select(
        "query_text", *_HIT_COLUMNS[1:], "text"
    )


def score_tfidf(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Return per-field and total TF-IDF scores for every post matching a saved query term."""
    index = inputs.get_post_index(spark, data_dir, index_dir)
    terms = inputs.saved_query_terms(spark, data_dir)
    scores = deduplicate_post_scores(score_documents(index, terms), "query_id")
    return scores.select("query_id", "id", "text_score", "hashtags_score", "score")


def search_quantized_lengths(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Rank by TF-IDF with field lengths quantized to one byte, as in a compact index."""
    terms = inputs.saved_query_terms(spark, data_dir)
    index = inputs.get_post_index(spark, data_dir, index_dir)
    return search(index, terms, k, similarity=tfidf(quantize=True)).select(
        *_HIT_COLUMNS
    )


def search_bm25(
    spark: SparkSession,
    data_dir: str,
    *,
    index_dir: str | None = None,
    k: int = 10,
    k1: float = 1.4,
    b: float = 0.4,
) -> DataFrame:
    """Rank by BM25, which saturates term frequency so repeated terms have diminishing effect."""
    terms = inputs.saved_query_terms(spark, data_dir)
    index = inputs.get_post_index(spark, data_dir, index_dir)
    return search(index, terms, k, similarity=bm25(k1, b)).select(*_HIT_COLUMNS)


def search_with_synonyms(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Search with each query term expanded to include its direct synonyms."""
    synonym_pairs = read_table(spark, data_dir, "term_synonyms")
    terms = synonyms.add_direct_synonyms(
        inputs.saved_query_terms(spark, data_dir), synonym_pairs
    )
    index = inputs.get_post_index(spark, data_dir, index_dir)
    return search(index, terms, k).select(*_HIT_COLUMNS)


def search_synonym_chains(
    spark: SparkSession,
    data_dir: str,
    *,
    index_dir: str | None = None,
    k: int = 10,
    decay: float = 0.5,
) -> DataFrame:
    """Search with transitive synonyms at any depth, multiplying the weight by ``decay`` per hop."""
    synonym_pairs = read_table(spark, data_dir, "term_synonyms")
    terms = synonyms.add_transitive_synonyms(
        inputs.saved_query_terms(spark, data_dir), synonym_pairs, decay
    )
    index = inputs.get_post_index(spark, data_dir, index_dir)
    return search(index, terms, k).select(*_HIT_COLUMNS)


def search_with_authors(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Search posts by known authors, with the untokenized screen name as the top-weighted field."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    posts_with_authors = with_screen_names(
        posts, read_table(spark, data_dir, "authors")
    )
    index = TransientIndex(
        posts_with_authors, {**post_fields(), "name": F.array(F.lower("screen_name"))}
    )
    weights = {**FIELD_WEIGHTS, "name": SCREEN_NAME_WEIGHT}
    hits = search(index, inputs.saved_query_terms(spark, data_dir), k, weights)
    return index.fetch(hits, "screen_name").select(*_HIT_COLUMNS, "screen_name")


def concat_hit_text(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Concatenate the text of each saved query's hits in rank order."""
    index = inputs.get_post_index(spark, data_dir, index_dir)
    hits = index.fetch(
        search(index, inputs.saved_query_terms(spark, data_dir), k), "text"
    )
    ranked_texts = F.sort_array(F.collect_list(F.struct("rank", "text")))["text"]
    hit_texts = hits.groupBy("query_id").agg(
        F.count("*").cast("int").alias("n_hits"),
        F.array_join(ranked_texts, " ").alias("hit_text"),
    )
    queries = read_table(spark, data_dir, "saved_queries").select("query_id")
    return queries.join(hit_texts, "query_id", "left").fillna(
        {"n_hits": 0, "hit_text": ""}
    )


def hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching posts for each query text in the request log, and flag zero-result queries."""
    requests = read_table(spark, data_dir, "search_requests").filter(
        F.isnotnull("query_text")
    )
    request_counts = requests.groupBy("query_text").agg(
        F.count("*").alias("n_requests")
    )
    queries = with_row_key(request_counts, "query_id")
    posts = read_table(spark, data_dir, "posts", spread=True)
    matches = match_any_word(
        posts.select(text_and_hashtag_tokens().alias("tokens")), queries
    )
    match_counts = matches.groupBy("query_id").agg(F.count("*").alias("n_matches"))
    query_stats = queries.join(match_counts, "query_id", "left").fillna(
        {"n_matches": 0}
    )
    return query_stats.drop("query_id").withColumn(
        "no_results", F.col("n_matches") == 0
    )


def suggest_spellings(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Suggest a more frequent term within edit distance 2 for each token in the request log."""
    dictionary = (
        inputs.get_post_index(spark, data_dir, index_dir)
        .vocabulary()
        .filter("field = 'text'")
    )
    requests = read_table(spark, data_dir, "search_requests")
    words = requests.select(F.explode(standard_tokens("query_text")).alias("word"))
    return spelling.suggest_spellings(dictionary, words).withColumnRenamed(
        "word", "token"
    )


def learn_synonyms(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    min_count: int = 10,
    min_similarity: float = 0.6,
    with_numbers: bool = False,
    recall: float = AnnConfig.recall,
) -> DataFrame:
    """Propose new synonyms from words that occur in similar contexts in the posts.

    Such words do not always have the same meaning, so proposals need manual review. ``recall`` is
    the minimum fraction of the most similar words to find; 1 makes the search exact.
    """
    posts, synonym_pairs = (
        read_table(spark, data_dir, name) for name in ("posts", "term_synonyms")
    )
    stop_words = inputs.stop_words(spark, data_dir)
    return term_similarity.propose_synonyms(
        posts,
        synonym_pairs,
        stop_words,
        k,
        min_count,
        min_similarity,
        with_numbers,
        recall,
    )

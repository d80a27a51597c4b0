"""Jobs that compute weighted words and bigrams for word clouds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import keyword_search, word_clouds
from postsift.operators.feed import DEFAULT_RULES
from postsift.operators.saved_index import save_index
from postsift.operators.word_clouds import COLLOCATION_THRESHOLD, MAX_WORDS
from postsift.plans import inputs
from postsift.plans.streams import collect_feed_stream
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in all posts, excluding stop words and numbers, normalizing case and plurals."""
    return word_clouds.word_frequencies(_count_post_spellings(spark, data_dir))


def collocations(
    spark: SparkSession, data_dir: str, *, threshold: float = COLLOCATION_THRESHOLD
) -> DataFrame:
    """Find bigrams whose co-occurrence count is statistically significant."""
    return word_clouds.find_collocations(
        _count_post_spellings(spark, data_dir), threshold=threshold
    )


def corpus_word_cloud(
    spark: SparkSession, data_dir: str, *, max_words: int = MAX_WORDS
) -> DataFrame:
    """Compute word cloud weights for the top words and bigrams in the corpus."""
    return word_clouds.compute_cloud_weights(
        _count_post_spellings(spark, data_dir), max_words=max_words
    )


def author_word_clouds(
    spark: SparkSession, data_dir: str, *, max_words: int = MAX_WORDS
) -> DataFrame:
    """Compute a separate word cloud from each author's posts."""
    group_cols = ["author_id"]
    return word_clouds.compute_cloud_weights(
        _count_post_spellings(spark, data_dir, group_cols), group_cols, max_words
    )


def feed_to_word_clouds(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rules: Sequence[str] = DEFAULT_RULES,
    k: int = 10,
) -> DataFrame:
    """Ingest and index the feed, then build a word cloud from each saved query's hits.

    The collector resumes where it stopped, and the index, hits and clouds are replaced in one
    commit, so the job is safe to rerun after a failure at any stage.
    """
    store = TableFolder(spark, out_dir)
    group_cols = ["query_id"]
    posts = collect_feed_stream(spark, data_dir, out_dir=store.path, rules=rules)
    terms = inputs.saved_query_terms(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    with store.commit() as commit:
        index = save_index(commit, posts.drop("place"))
        results = keyword_search.search_with_stored_columns(
            index, terms, k, stored=["text"], ties=["text"]
        )
        hits = commit.replace(
            "query_hits", results.select(*group_cols, "rank", "id", "score", "text")
        )
        spellings = word_clouds.count_hit_spellings(hits, stop_words, group_cols)
        clouds = word_clouds.compute_cloud_weights(spellings, group_cols)
        hit_counts = hits.groupBy(*group_cols).agg(F.max("rank").alias("n_hits"))
        return commit.replace("query_clouds", clouds.join(hit_counts, group_cols))


def _count_post_spellings(
    spark: SparkSession, data_dir: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    posts = read_table(spark, data_dir, "posts", spread=True).dropna(
        subset=["text", *group_cols]
    )
    return word_clouds.count_spellings(
        posts, inputs.stop_words(spark, data_dir), group_cols
    )

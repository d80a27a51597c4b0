"""Transform raw deliveries into posts. Each step is row-wise and supports batch and streaming."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from postsift.functions import json_values
from postsift.functions.binding import with_pushdown_barrier
from postsift.functions.text import extract_hashtags, standard_tokens
from postsift.functions.times import format_created_at
from postsift.session import apply_required_settings

# Keyword rules that select job-related posts.
DEFAULT_RULES = (
    "job",
    "career",
    "hiring",
    "employment",
    "job opportunities",
    "job search",
    "resume",
    "interview",
    "worknet.example/jobs",
)

# Number of posts per chunk stored by the collector.
CHUNK_SIZE = 100

# Quarantine table for deliveries with missing or malformed text.
REJECTED_TABLE = "rejected_deliveries"

PLACE_SCHEMA = (
    StructType()
    .add("place_id", StringType())
    .add("coordinates", StructType().add("coordinates", ArrayType(DoubleType())))
)


def with_text_status(deliveries: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``missing`` or ``malformed``) and, if ok, the decoded ``text``."""
    text = F.col("text_bytes").cast("string")
    is_valid = F.is_valid_utf8(text)
    status = (
        F.when(is_valid, "ok").when(text.isNull(), "missing").otherwise("malformed")
    )
    return deliveries.withColumns({"status": status, "text": F.when(is_valid, text)})


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries whose bytes are valid UTF-8, with the decoded ``text``."""
    decoded = deliveries.withColumn("text", F.col("text_bytes").cast("string"))
    return decoded.filter(F.is_valid_utf8("text")).drop("text_bytes")


def rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the raw deliveries whose text is missing or malformed, with their ``status``."""
    return with_text_status(deliveries).filter(F.col("status") != "ok").drop("text")


def filter_by_rules(
    posts: DataFrame, rules: Sequence[str] = DEFAULT_RULES
) -> DataFrame:
    """Keep rows whose ``text`` matches a rule, and add the 1-based ``rule_ids`` that matched.

    A text matches a rule if it contains all the rule's words, in any order and case. Alphanumeric
    words must match a whole token; words with punctuation, such as URLs, match as substrings.
    """
    if isinstance(rules, str) or not rules or not all(rule.split() for rule in rules):
        raise ValueError(
            "rules must be a list of one or more rules, each with a word in it"
        )

    def contains_word(word: str) -> Column:
        if word.isalnum():
            return F.array_contains("_tokens", word)
        return F.col("_lowered").contains(word)

    rule_words = [rule.lower().split() for rule in rules]
    rule_matches = [
        F.when(reduce(and_, map(contains_word, words)), rule_id).otherwise(0)
        for rule_id, words in enumerate(rule_words, start=1)
    ]
    # Tokenising is expensive, so prefilter to texts that contain the first word of some rule.
    first_words = sorted({words[0] for words in rule_words})
    return (
        posts.select("*", with_pushdown_barrier(_lowered=F.lower("text")))
        .filter(reduce(or_, map(F.col("_lowered").contains, first_words)))
        .select("*", with_pushdown_barrier(_tokens=standard_tokens("text")))
        .select(
            *posts.columns, F.array_remove(F.array(*rule_matches), 0).alias("rule_ids")
        )
        .filter(F.size("rule_ids") > 0)
    )


def accepted_deliveries(
    deliveries: DataFrame, rules: Sequence[str] = DEFAULT_RULES
) -> DataFrame:
    """Return the deliveries the collector keeps: those with valid text that matches a rule."""
    return filter_by_rules(valid_deliveries(deliveries), rules)


def to_stored_posts(deliveries: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project valid deliveries to the six-column storage schema, followed by ``extra_columns``."""
    return deliveries.select(
        "id",
        format_created_at("created_at").alias("created_at"),
        "author_id",
        "text",
        extract_hashtags("text").alias("hashtags"),
        F.coalesce("geo", F.lit("[]")).alias("place"),
        *extra_columns,
    )


def chunk_number(chunk_size: int) -> Column:
    """Return the 0-based chunk index for a row's 1-based ``ordinal``."""
    return F.expr(f"(ordinal - 1) DIV {chunk_size:d}")


def with_parsed_place(df: DataFrame, column: str) -> DataFrame:
    """Replace a JSON string column with ``has_place``, ``place_id`` and ``point``.

    Only a complete JSON object counts as a place; the placeholder ``[]`` and truncated JSON do not.
    """
    apply_required_settings(df.sparkSession)
    raw_json = F.col(column)
    place = F.when(
        raw_json.contains("{"),
        json_values.cast_variant_strict(
            json_values.parse_json_strict(raw_json), PLACE_SCHEMA
        ),
    )
    return df.select("*", with_pushdown_barrier(_place=place)).select(
        *(name for name in df.columns if name != column),
        F.isnotnull("_place").alias("has_place"),
        "_place.place_id",
        F.col("_place.coordinates.coordinates").alias("point"),
    )


def compute_rule_stats(
    deliveries: DataFrame, rules: Sequence[str] = DEFAULT_RULES
) -> DataFrame:
    """Count the deliveries, posts and authors each rule matches, and the deliveries unique to it."""
    matches = accepted_deliveries(deliveries, rules).select(
        "id",
        "author_id",
        F.size("rule_ids").alias("met"),
        F.explode("rule_ids").alias("rule_id"),
    )
    counts = matches.groupBy("rule_id").agg(
        F.count("*").alias("n_deliveries"),
        F.count_distinct("id").alias("n_posts"),
        F.count_distinct("author_id").alias("n_authors"),
        F.count_if(F.col("met") == 1).alias("n_only"),
    )
    rules_df = deliveries.sparkSession.tvf.posexplode(F.lit(list(rules))).select(
        (F.col("pos") + 1).alias("rule_id"), F.col("col").alias("rule_text")
    )
    # Safe to broadcast: the counts have at most one row per rule.
    return rules_df.join(F.broadcast(counts), "rule_id", "left").fillna(0)

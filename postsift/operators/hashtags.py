"""Hashtag analytics: co-occurrence counts, topic clusters and query facets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import normalize_hashtags
from postsift.operators.components import connected_components
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.ranking import top_k
from postsift.operators.word_matching import match_any_word, text_and_hashtag_tokens
from postsift.session import checkpoint, get_shuffle_partitions

# Only sets of up to this many tags are exploded directly into pairs.
MAX_NARROW_SET_SIZE = 64

_PAIR_KEY = ["tag_a", "tag_b"]


def count_tag_sets(posts: DataFrame) -> DataFrame:
    """Count the distinct posts for each distinct tag set, as ``tags, n``."""
    tagged_posts = (
        posts.filter(F.array_size("hashtags") > 0).select("id", "hashtags").distinct()
    )
    grouped = tagged_posts.groupBy(normalize_hashtags("hashtags").alias("tags"))
    return checkpoint(grouped.agg(F.count("*").alias("n")))


def count_tags(tag_sets: DataFrame) -> DataFrame:
    """Count the posts for each tag, as ``tag, n_posts``."""
    occurrences = tag_sets.select(F.explode("tags").alias("tag"), "n")
    return occurrences.groupBy("tag").agg(F.sum("n").alias("n_posts"))


def count_tag_pairs(
    tag_sets: DataFrame, narrow: int = MAX_NARROW_SET_SIZE
) -> DataFrame:
    """Return ``tag_a, tag_b, n_both, n_a, n_b, jaccard`` for tags co-occurring in two or more posts."""
    is_wide = F.size("tags") > narrow
    pairs = _count_pairs(
        tag_sets.filter(~is_wide).selectExpr("tags AS firsts", "tags AS seconds", "n")
    )
    wide_sets = checkpoint_and_measure(
        tag_sets.filter(is_wide).withColumn("set", F.monotonically_increasing_id())
    )
    if wide_sets.rows:
        pairs = _add_wide_set_counts(checkpoint(pairs), wide_sets.frame, narrow)
    pairs = pairs.filter(F.col("n_both") >= 2)
    tag_counts = checkpoint_and_measure(count_tags(tag_sets))
    for side in "ab":
        pairs = lookup_join(
            pairs, tag_counts.renamed(f"tag_{side}", f"n_{side}"), f"tag_{side}"
        )
    jaccard = F.expr("n_both / (n_a + n_b - n_both)")
    return pairs.select(*_PAIR_KEY, "n_both", "n_a", "n_b", jaccard.alias("jaccard"))


def _count_pairs(blocks: DataFrame) -> DataFrame:
    """Sum ``n`` for each pair ``tag_a < tag_b`` from the short arrays ``firsts`` and ``seconds``."""
    pairs = blocks.selectExpr(
        "n", "explode(firsts) AS tag_a", "explode(seconds) AS tag_b"
    )
    return (
        pairs.filter("tag_a < tag_b")
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("n").alias("n_both"))
    )


def _add_wide_set_counts(
    pairs: DataFrame, wide_sets: DataFrame, narrow: int
) -> DataFrame:
    """Add exact pair counts from wide tag sets without enumerating all their pairs.

    A pair must occur in at least two posts. So either it already occurs in a narrow set and can be
    looked up in the wide sets, or both its tags occur in multiple wide posts. Only the latter tags
    are expanded into pairs, in blocks that are distributed across tasks.
    """
    occurrences = wide_sets.select("set", "n", F.explode("tags").alias("tag"))
    occurrences = checkpoint(lookup_join(occurrences, count_tags(wide_sets), "tag"))
    singleton_pairs = _count_singleton_tag_pairs(pairs, occurrences)
    shared_pairs = _count_shared_tag_pairs(occurrences, narrow)
    all_pairs = pairs.unionByName(singleton_pairs).unionByName(shared_pairs)
    return all_pairs.groupBy(*_PAIR_KEY).agg(F.sum("n_both").alias("n_both"))


def _count_singleton_tag_pairs(
    known_pairs: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Count known pairs with a tag unique to one wide post, by checking that post for the other tag."""
    singleton_tags = checkpoint_and_measure(
        occurrences.filter("n_posts = 1").select("tag", "set")
    )
    for side in "ab":
        set_lookup = singleton_tags.renamed(f"tag_{side}", f"set_{side}")
        known_pairs = lookup_join(known_pairs, set_lookup, f"tag_{side}", "left")
    candidates = known_pairs.selectExpr(
        *_PAIR_KEY,
        "coalesce(set_a, set_b) AS set",
        "IF(set_a IS NULL, tag_a, tag_b) AS tag",
    )
    return candidates.join(occurrences, ["set", "tag"], "left_semi").selectExpr(
        *_PAIR_KEY, "1 AS n_both"
    )


def _count_shared_tag_pairs(occurrences: DataFrame, block_size: int) -> DataFrame:
    shared_tags = occurrences.filter("n_posts > 1").groupBy("set", "n")
    block_starts = F.sequence(F.lit(1), F.size("tags"), F.lit(block_size))
    blocks = shared_tags.agg(F.sort_array(F.collect_list("tag")).alias("tags")).select(
        "set",
        "n",
        F.explode(
            F.transform(block_starts, lambda start: F.slice("tags", start, block_size))
        ),
    )
    block_pairs = (
        blocks.toDF("set", "n", "firsts")
        .join(blocks.toDF("set", "n", "seconds"), ["set", "n"])
        .filter("firsts[0] <= seconds[0]")
    )
    return _count_pairs(
        block_pairs.repartition(get_shuffle_partitions(occurrences.sparkSession))
    )


def cluster_tags(tag_sets: DataFrame, min_jaccard: float = 0.1) -> DataFrame:
    """Cluster similar tags by connected components, as ``tag, n_posts, group_tag, group_size``."""
    edges = (
        count_tag_pairs(tag_sets)
        .filter(F.col("jaccard") >= min_jaccard)
        .select(*_PAIR_KEY)
    )
    non_root_tags = connected_components(edges).toDF("tag", "group_tag")
    group_sizes = non_root_tags.groupBy("group_tag").agg(
        (F.count("*") + 1).alias("group_size")
    )
    joined = count_tags(tag_sets).join(non_root_tags, "tag", "left")
    with_groups = joined.withColumn("group_tag", F.coalesce("group_tag", "tag"))
    with_sizes = lookup_join(with_groups, group_sizes, "group_tag", "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("tag", "n_posts", "group_tag", "group_size")


def compute_facets(posts: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tags in each query's matches as ``query_id, rank, tag, n_posts, share``."""
    # Prepend a null sentinel tag to each post so the same aggregation also counts total matches.
    tags = F.array_prepend(
        F.coalesce(normalize_hashtags("hashtags"), F.array()),
        F.lit(None).cast("string"),
    )
    tokenised = posts.select(
        tags.alias("tags"), text_and_hashtag_tokens().alias("tokens")
    )
    occurrences = match_any_word(tokenised, queries).select(
        "query_id", F.explode("tags").alias("tag")
    )
    tag_counts = occurrences.groupBy("query_id", "tag").agg(
        F.count("*").alias("n_posts")
    )
    top_tags = top_k(
        tag_counts, ["query_id"], [F.desc("n_posts"), F.asc_nulls_first("tag")], k + 1
    )
    share = F.col("n_posts") / F.max("n_posts").over(Window.partitionBy("query_id"))
    return top_tags.select(
        "query_id",
        (F.col("rank") - 1).alias("rank"),
        "tag",
        "n_posts",
        share.alias("share"),
    ).filter(F.isnotnull("tag"))

"""Find distributionally similar terms, i.e. terms that occur in the same contexts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.binding import with_pushdown_barrier, let
from postsift.functions.text import blank_hashtags, standard_tokens
from postsift.functions.vectors import norm
from postsift.operators.joins import lookup_join, checkpoint_and_measure
from postsift.operators.neighbours import AnnConfig, nearest_neighbours
from postsift.operators.ranking import ranking_order, top_k, with_row_key
from postsift.operators.synonyms import normalize_synonym_links
from postsift.operators.vector_search import nearest
from postsift.session import checkpoint

# Token offsets, relative to a term, that form its context window.
_CONTEXT_OFFSETS = (-2, -1, 1, 2)

# Weight of a pseudo-context unique to each term, added to the norm to shrink low-evidence vectors.
_SMOOTHING = 5.0

# URLs and mentions are identifiers, so they have no synonyms.
_URL_OR_MENTION_PATTERN = r"(?:https?://|@)\S+"


def build_context_vectors(
    texts: DataFrame, min_count: int, width: int = 256
) -> DataFrame:
    """Return ``term, n_uses, embedding`` for each term that occurs at least ``min_count`` times.

    A context is a neighbouring term and its offset. It is weighted by its positive pointwise mutual
    information (PPMI) with the term, discounted for rare co-occurrences. Signed feature hashing
    maps contexts to ``width`` dimensions, which approximately preserves cosine similarity
    (Weinberger et al., 2009).

    A vector's norm approaches 1 as its evidence grows, so two terms that share only a couple of
    co-occurrences do not score as similar.
    """
    cleaned_text = blank_hashtags(
        F.regexp_replace("text", _URL_OR_MENTION_PATTERN, " ")
    )
    term_contexts = (
        texts.select(with_pushdown_barrier(tokens=standard_tokens(cleaned_text)))
        .select("tokens", F.posexplode("tokens").alias("pos", "term"))
        .withColumn("offset", F.explode(F.lit(list(_CONTEXT_OFFSETS))))
        .select(
            "term",
            "offset",
            F.get("tokens", F.col("pos") + F.col("offset")).alias("context"),
        )
    )
    pair_counts = checkpoint(
        term_contexts.groupBy("term", "offset", "context").agg(F.count("*").alias("n"))
    )
    # Out-of-range positions yield a null context, so any single offset covers every occurrence.
    single_offset_counts = pair_counts.filter(F.col("offset") == _CONTEXT_OFFSETS[0])
    term_counts = single_offset_counts.groupBy("term").agg(F.sum("n").alias("n_uses"))
    frequent_terms = checkpoint_and_measure(
        term_counts.filter(F.col("n_uses") >= min_count)
    )
    contexts = frequent_terms.renamed("context", "context_uses")
    frequent_pairs = lookup_join(
        lookup_join(pair_counts, frequent_terms, "term"), contexts, "context"
    )
    expected_count = (
        F.col("n_uses")
        / single_offset_counts.agg(F.sum("n")).scalar()
        * F.col("context_uses")
    )
    weight = F.greatest(
        F.ln((F.col("n") + 1) / (expected_count + 1)), F.lit(0.0)
    ) * F.log1p("n")
    context_hash = F.xxhash64("context", "offset")
    features = frequent_pairs.groupBy(
        "term", "n_uses", F.pmod(context_hash, width).cast("int").alias("at")
    ).agg(F.sum(weight * F.signum(context_hash)).alias("value"))
    sparse = F.map_from_entries(F.collect_list(F.struct("at", "value"))).alias("sparse")
    sparse_vectors = features.filter("value != 0").groupBy("term", "n_uses").agg(sparse)
    embedding = let(
        F.hypot(norm(F.map_values("sparse")), F.lit(_SMOOTHING)),
        lambda smoothed_norm: F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda i: (F.zeroifnull(F.col("sparse")[i]) / smoothed_norm).cast("float"),
        ),
    )
    return sparse_vectors.select(
        "term", "n_uses", with_pushdown_barrier(embedding=embedding)
    )


def propose_synonyms(
    texts: DataFrame,
    synonyms: DataFrame,
    stop_words: DataFrame,
    k: int,
    min_count: int,
    min_similarity: float,
    include_numbers: bool = False,
    recall: float = AnnConfig.recall,
) -> DataFrame:
    """Return ``term, rank, synonym, similarity`` for each term's top ``k`` new synonym candidates.

    Pairs already in ``synonyms`` are excluded. Texts are deduplicated so that reposts do not skew
    the counts. Terms without a letter are used only as contexts unless ``include_numbers`` is set.
    """
    vectors = build_context_vectors(texts.select("text").distinct(), min_count)
    stop_terms = stop_words.select(F.lower("word").alias("term"))
    # Norms are at most 1, so a vector's own norm is an upper bound on its similarity scores.
    is_candidate = norm("embedding") >= min_similarity
    if not include_numbers:
        is_candidate &= F.col("term").rlike(r"\p{L}")
    candidates = lookup_join(
        vectors.filter(is_candidate), stop_terms, "term", "left_anti"
    )
    keyed_terms = with_row_key(checkpoint(candidates).orderBy("term"), "id")
    existing_links = checkpoint_and_measure(normalize_synonym_links(synonyms))
    # Over-fetch so that k results remain after existing synonyms are removed. The few terms that
    # have any use exact search with a per-term depth, which avoids raising k for all other terms.
    depths = existing_links.frame.groupBy("term").agg(
        (F.count("*") + k + 1).alias("depth")
    )
    exact_queries = checkpoint_and_measure(
        lookup_join(keyed_terms, depths, "term").selectExpr(
            "id AS query_id", "embedding", "depth"
        ),
        deepest="max(depth)",
    )
    embeddings = keyed_terms.select("id", "embedding")
    exact_hits = nearest(
        embeddings, exact_queries, exact_queries.totals["deepest"] or k, own_k="depth"
    )
    ann_hits = nearest_neighbours(
        embeddings, k, AnnConfig(recall, min_score=min_similarity)
    )
    neighbours = (
        lookup_join(
            ann_hits,
            exact_queries.frame.selectExpr("query_id AS id"),
            "id",
            "left_anti",
        )
        .select("id", "related_id", "score")
        .union(exact_hits.filter("id != query_id").select("query_id", "id", "score"))
    )
    similar_pairs = neighbours.filter(F.col("score") >= min_similarity)
    term_lookup = checkpoint_and_measure(keyed_terms.select("id", "term"))
    synonym_lookup = term_lookup.renamed("related_id", "synonym")
    term_pairs = lookup_join(
        lookup_join(similar_pairs, term_lookup, "id"), synonym_lookup, "related_id"
    )
    new_pairs = lookup_join(
        term_pairs, existing_links, ["term", "synonym"], "left_anti"
    )
    ranked = top_k(new_pairs, ["term"], ranking_order("synonym"), k)
    return ranked.select("term", "rank", "synonym", F.col("score").alias("similarity"))

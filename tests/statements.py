"""Map each job with an exact result to its reference implementation: SQL or brute force."""

from functools import partial

from postsift.plans import (
    archives,
    archives_sql,
    clouds,
    clouds_sql,
    embedding,
    embedding_sql,
    evaluation,
    evaluation_sql,
    feed,
    feed_sql,
    flows,
    hashtags,
    hashtags_sql,
    indexing,
    indexing_sql,
    keywords,
    keywords_sql,
    serving,
    serving_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    structured,
    structured_sql,
    vectors,
    vectors_sql,
)
from tests import brute_force

SQL_BY_JOB = {
    feed.validate_feed_text: feed_sql.TEXT_STATUS,
    feed.normalize_feed_posts: feed_sql.NORMALIZED_POSTS,
    feed.match_feed_rules: feed_sql.RULE_MATCHES,
    feed.rule_yield: feed_sql.RULE_YIELD,
    feed.extract_hashtags: feed_sql.HASHTAG_USES,
    feed.assign_chunks: feed_sql.CHUNKS,
    feed.progress_curve: feed_sql.PROGRESS_CURVE,
    store.append_feed_to_store: store_sql.APPENDED_STORE,
    store.upsert_feed_into_store: store_sql.UPSERTED_STORE,
    store.parse_stored_posts: store_sql.TYPED_POSTS,
    store.attach_authors: store_sql.POSTS_WITH_AUTHORS,
    store.first_posts: store_sql.FIRST_POSTS,
    store.corpus_counts: store_sql.CORPUS_COUNTS,
    archives.load_post_archives: archives_sql.ARCHIVED_POSTS,
    archives.index_and_search_archives: archives_sql.TOP_ARCHIVED_POSTS,
    flows.index_full_size_collection: archives_sql.POSTS_AFTER_ARCHIVING,
    indexing.index_fields: indexing_sql.FIELD_TEXTS,
    indexing.standard_tokens: indexing_sql.STANDARD_TOKENS,
    indexing.whitespace_tokens: indexing_sql.WHITESPACE_TOKENS,
    indexing.term_stats: indexing_sql.TERM_STATS,
    indexing.field_lengths: indexing_sql.FIELD_LENGTHS,
    indexing.build_lexical_index: indexing_sql.POSTINGS,
    indexing.update_lexical_index: indexing_sql.UPDATED_DICTIONARY,
    indexing.arrange_lexical_index: indexing_sql.TERM_MAX_SCORES,
    indexing.purge_lexical_index: indexing_sql.PURGED_DICTIONARY,
    keywords.search_lexical: keywords_sql.TFIDF_HITS,
    keywords.score_tfidf: keywords_sql.TFIDF_SCORES,
    keywords.search_quantized_lengths: keywords_sql.ONE_BYTE_LENGTH_HITS,
    keywords.search_bm25: keywords_sql.BM25_HITS,
    keywords.search_with_synonyms: keywords_sql.SYNONYM_HITS,
    keywords.search_synonym_chains: keywords_sql.SYNONYM_CHAIN_HITS,
    keywords.search_with_authors: keywords_sql.AUTHOR_HITS,
    keywords.concat_hit_text: keywords_sql.HIT_TEXTS,
    keywords.hit_counts: keywords_sql.HIT_COUNTS,
    structured.match_field_terms: structured_sql.TERM_MATCHES,
    structured.match_prefix: structured_sql.PREFIX_MATCHES,
    structured.match_wildcard: structured_sql.WILDCARD_MATCHES,
    structured.match_regex: structured_sql.REGEX_MATCHES,
    structured.match_range: structured_sql.RANGE_MATCHES,
    structured.match_all_posts: structured_sql.ALL_POSTS,
    structured.match_phrase: structured_sql.PHRASE_MATCHES,
    embedding.build_dense_index: embedding_sql.POST_VECTORS,
    embedding.embed_queries: embedding_sql.REQUEST_VECTORS,
    embedding.embed_and_search: embedding_sql.DENSE_HITS,
    embedding.update_dense_index: embedding_sql.UPDATED_VECTORS,
    embedding.mean_pool_states: embedding_sql.POOLED_STATES,
    vectors.store_vectors: vectors_sql.VECTOR_STATUS,
    vectors.score_vectors: vectors_sql.INNER_PRODUCTS,
    vectors.search_dense: vectors_sql.NEAREST_POSTS,
    vectors.search_dense_cosine: vectors_sql.NEAREST_BY_COSINE,
    vectors.search_dense_feedback: vectors_sql.NEAREST_AFTER_FEEDBACK,
    serving.serve_search_requests: serving_sql.REQUEST_HITS,
    serving.request_word_clouds: serving_sql.REQUEST_CLOUDS,
    serving.engine_overlap: serving_sql.ENGINE_OVERLAP,
    serving.search_hybrid: serving_sql.FUSED_HITS,
    serving.rerank_lexical_by_dense: serving_sql.RERANKED_HITS,
    evaluation.evaluate_search_quality: evaluation_sql.SEARCH_QUALITY,
    clouds.word_frequencies: clouds_sql.WORD_FREQUENCIES,
    clouds.collocations: clouds_sql.COLLOCATIONS,
    clouds.corpus_word_cloud: clouds_sql.CORPUS_CLOUD,
    clouds.author_word_clouds: clouds_sql.AUTHOR_CLOUDS,
    clouds.feed_to_word_clouds: clouds_sql.FEED_QUERY_CLOUDS,
    hashtags.hashtag_facets: hashtags_sql.FACETS,
    hashtags.hashtag_pairs: hashtags_sql.TAG_PAIRS,
    hashtags.hashtag_groups: hashtags_sql.TAG_GROUPS,
    streams.collect_feed_stream: streams_sql.COLLECTED_POSTS,
    streams.collect_until_size_cap: streams_sql.STORED_CHUNKS,
    streams.stream_unique_posts: streams_sql.UNIQUE_POSTS,
    streams.stream_index_updates: streams_sql.FEED_POSTINGS,
    streams.stream_embed_posts: streams_sql.FEED_VECTORS,
    streams.stream_query_alerts: streams_sql.ALERTS,
    streams.stream_search_requests: streams_sql.ANSWERS,
    streams.stream_dense_top_hits: streams_sql.TOP_HITS,
    streams.stream_hashtag_counts: streams_sql.HOURLY_HASHTAG_COUNTS,
    streams.stream_word_clouds: streams_sql.DAILY_WORD_CLOUDS,
}

REFERENCE_BY_JOB = {
    archives.repair_post_archives: brute_force.repaired_archives,
    flows.collect_index_and_search: brute_force.store_hits,
    flows.repair_and_build_indexes: brute_force.indexed_records,
    keywords.search_emoji_and_han: brute_force.symbol_hits,
    keywords.suggest_spellings: brute_force.spellings,
    serving.serve_typed_requests: brute_force.typed_request_hits,
    serving.typed_results_pages: brute_force.typed_pages,
    structured.match_near: partial(brute_force.clause_matches, kind="near"),
    structured.match_fuzzy: partial(brute_force.clause_matches, kind="fuzzy"),
    structured.match_boolean: brute_force.boolean_matches,
    structured.search_clause_trees: brute_force.tree_hits,
    structured.search_operator_strings: brute_force.operator_hits,
    structured.search_query_syntax: brute_force.syntax_hits,
}

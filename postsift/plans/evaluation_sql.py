"""DuckDB reference SQL for the job in ``evaluation``."""

from postsift.plans.shared_sql import (
    BM25,
    HASHTAG_PATTERN,
    best,
    dense,
    index,
    lexical,
    tokens,
)

_POSTS_WITHOUT_HASHTAGS = f"""(SELECT id, regexp_replace(coalesce(text, ''), '{HASHTAG_PATTERN}', ' ', 'g') AS text,
    []::VARCHAR[] AS hashtags FROM unique_posts)"""


def _top_hits_sql(engine: str, ctes: str, scores_table: str) -> str:
    columns = f"query_id, '{engine}' AS engine, rank, id"
    return f"(WITH {ctes} SELECT {columns} FROM {best(scores_table, 10)})"


SEARCH_QUALITY = f"""WITH unique_posts AS (SELECT DISTINCT id, text, hashtags FROM posts),
{index(_POSTS_WITHOUT_HASHTAGS)},
hits AS (
    {_top_hits_sql("tfidf", lexical(), "lexical")}
    UNION ALL {_top_hits_sql("bm25", lexical(similarity=BM25), "lexical")}
    UNION ALL {_top_hits_sql("dense", dense(posts=_POSTS_WITHOUT_HASHTAGS), "dense")}),
relevant AS (
    SELECT DISTINCT query_id, id
    FROM (SELECT id, unnest({tokens("array_to_string(hashtags, ' ')")}) AS word FROM unique_posts)
    JOIN (SELECT query_id, unnest({tokens("query_text")}) AS word FROM saved_queries) USING (word)),
lists AS (
    SELECT query_id, unnest(['tfidf', 'bm25', 'dense']) AS engine, n_relevant
    FROM (SELECT query_id, count(*) AS n_relevant FROM relevant GROUP BY query_id))
SELECT query_id, engine, n_relevant, count(rank)::INT AS n_found,
    coalesce(1 / min(rank), 0) AS reciprocal_rank,
    coalesce(sum(1 / log2(rank + 1)), 0)
        / list_sum([1 / log2(r + 2) FOR r IN range(least(n_relevant, 10))]) AS ndcg
FROM lists LEFT JOIN (FROM hits JOIN relevant USING (query_id, id)) USING (query_id, engine)
GROUP BY query_id, engine, n_relevant"""

"""DuckDB reference SQL for the jobs in ``embedding``, using the default token-vector encoder."""

from postsift.plans.shared_sql import (
    VALID_DELIVERIES_CTES,
    best,
    dense,
    embedding_cte,
    usable,
)

POST_VECTORS = f"WITH {embedding_cte('means', 'posts', 'text')} SELECT id, n_tokens, embedding FROM means"

REQUEST_VECTORS = f"""WITH {embedding_cte("means", "search_requests", "query_text")}
SELECT request_id, n_tokens, embedding FROM means WHERE query_text IS NOT NULL"""

DENSE_HITS = f"""WITH {dense()}
SELECT query_id, rank, id, score, text
FROM {best("dense", 5)} JOIN (SELECT DISTINCT id, text FROM posts) USING (id)"""

UPDATED_VECTORS = f"""WITH {VALID_DELIVERIES_CTES},
texts AS (
    SELECT coalesce(p.id, v.id) AS id, coalesce(v.text, p.text) AS text,
        CASE WHEN p.id IS NULL THEN 'added'
            WHEN v.id IS NOT NULL AND v.text IS DISTINCT FROM p.text THEN 'changed'
            ELSE 'kept' END AS status
    FROM (SELECT DISTINCT id, text FROM posts) p
    FULL JOIN (SELECT id, arg_max(text, delivery_id) AS text FROM valid GROUP BY id) v
        ON p.id = v.id),
{embedding_cte("means", "texts", "text")}
SELECT id, status, embedding FROM means"""

POOLED_STATES = f"""WITH checked AS (
    SELECT *, CASE WHEN len(hidden) = len(mask) AND list_count(mask) = len(mask)
        AND len(list_filter(hidden, lambda state: {usable("state", 32)})) = len(hidden)
        THEN coalesce(list_sum(mask), 0)::BIGINT END AS n_tokens
    FROM encoder_states)
SELECT id, n_tokens,
    CASE WHEN n_tokens IS NOT NULL THEN list_transform(range(1, 33), lambda i: coalesce(
        list_sum(list_transform(list_zip(hidden, mask), lambda p: p[1][i]::DOUBLE * p[2])), 0)
        / greatest(n_tokens, 1e-9))::FLOAT[] END AS embedding
FROM checked"""

"""DuckDB SQL for the expected output of the exact (non-approximate) ``vectors`` jobs."""

from postsift.plans.shared_sql import best, dot, usable

VALID_VECTORS_CTE = f"""v AS (SELECT * FROM post_vectors WHERE {usable("embedding")}),
q AS (
    SELECT query_id, embedding::DOUBLE[] AS asked FROM saved_queries WHERE {usable("embedding")})"""

DOT_PRODUCT = dot("embedding", "asked")

VECTOR_STATUS = f"""
SELECT id,
    CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) <> 768 THEN 'wrong_width'
        WHEN {usable("embedding")} THEN 'ok' ELSE 'not_finite' END AS status,
    len(embedding)::INT AS width,
    CASE WHEN {usable("embedding")}
        THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) END AS norm
FROM post_vectors"""

INNER_PRODUCTS = f"""WITH {VALID_VECTORS_CTE}
SELECT query_id, id, {DOT_PRODUCT} AS score FROM (SELECT DISTINCT * FROM v), q"""

NEAREST_POSTS = f"""WITH {VALID_VECTORS_CTE},
scores AS (SELECT query_id, id, {DOT_PRODUCT} AS score FROM v, q WHERE id IN (SELECT id FROM posts))
SELECT query_id, rank, id, score, created_at, author_id, text
FROM {best("scores", 5)} JOIN (SELECT DISTINCT * FROM posts) USING (id)"""

NEAREST_BY_COSINE = f"""WITH {VALID_VECTORS_CTE},
scores AS (
    SELECT query_id, id, sqrt({dot("embedding", "embedding")} * {dot("asked", "asked")}) AS lengths,
        {DOT_PRODUCT} / lengths AS score
    FROM v, q WHERE lengths > 0)
SELECT query_id, rank, id, score FROM {best("scores", 5)}"""


def _hits_cte(step: int) -> str:
    scores = f"(SELECT query_id, id, {DOT_PRODUCT} AS score FROM once, q{step})"
    return f"hits{step} AS MATERIALIZED {best(scores, 5)}"


def _refined_query_cte(step: int) -> str:
    return f"""q{step + 1} AS (
    SELECT query_id, list(moved ORDER BY i) AS asked
    FROM (
        SELECT query_id, i, max(own) / 2 + avg(hit) / 2 AS moved
        FROM (
            SELECT query_id, unnest(asked) AS own, unnest(embedding) AS hit, unnest(range(768)) AS i
            FROM q{step} JOIN hits{step} USING (query_id) JOIN once USING (id))
        GROUP BY ALL)
    GROUP BY ALL)"""


NEAREST_AFTER_FEEDBACK = f"""WITH {VALID_VECTORS_CTE}, once AS (SELECT DISTINCT * FROM v), q0 AS (FROM q),
{_hits_cte(0)}, {_refined_query_cte(0)}, {_hits_cte(1)}, {_refined_query_cte(1)}, {_hits_cte(2)}, {_refined_query_cte(2)}, {_hits_cte(3)}
SELECT query_id, hits3.rank, id, hits3.score, hits0.rank IS NULL AS is_new
FROM hits3 LEFT JOIN hits0 USING (query_id, id)"""

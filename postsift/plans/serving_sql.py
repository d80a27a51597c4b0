"""DuckDB reference queries for the jobs in ``serving``."""

from postsift.plans.shared_sql import (
    best,
    cloud,
    dense,
    index,
    lexical,
    query_terms_sql,
)

SERVED_CTES = f"""requests AS (
    SELECT request_id, query_text, top_k, if(engine = 'lexical', 'lexical', 'dense') AS engine,
        dense_rank() OVER (ORDER BY query_text) AS query_id
    FROM search_requests WHERE query_text IS NOT NULL AND engine IS NOT NULL AND top_k >= 1),
texts AS (SELECT DISTINCT query_id, query_text, engine FROM requests),
{index()}, {lexical(query_terms_sql("texts WHERE engine = 'lexical'"))},
{dense("(FROM texts WHERE engine = 'dense')")},
scores AS (
    SELECT query_id, 'lexical' AS engine, id, score FROM lexical
    UNION ALL SELECT query_id, 'dense', id, score FROM dense),
served AS (
    SELECT request_id, rank, engine, id, score, created_at, author_id, text
    FROM {best("scores", "(SELECT max(top_k) FROM requests)", "query_id, engine")}
    JOIN requests USING (query_id, engine) JOIN (SELECT DISTINCT * FROM posts) USING (id)
    WHERE rank <= top_k)"""

REQUEST_HITS = f"WITH {SERVED_CTES} SELECT * FROM served"

REQUEST_CLOUDS = f"""WITH {SERVED_CTES},
pages AS (
    SELECT request_id AS grp, string_agg(text, ' ' ORDER BY rank) AS text FROM served GROUP BY ALL),
{cloud("pages")}
SELECT grp AS request_id, term, word, freq, weight FROM cloud"""


def _engine_ranks_sql(k: int) -> str:
    return f"""{index()}, {lexical()}, {dense()},
places AS (
    FROM (SELECT query_id, id, min(rank) AS lexical_rank FROM {best("lexical", k)} GROUP BY ALL)
    FULL JOIN (SELECT query_id, id, min(rank) AS dense_rank FROM {best("dense", k)} GROUP BY ALL)
    USING (query_id, id))"""


ENGINE_OVERLAP = f"""WITH {_engine_ranks_sql(10)}
SELECT query_id, count(lexical_rank)::INT AS n_lexical, count(dense_rank)::INT AS n_dense,
    count(lexical_rank + dense_rank)::INT AS n_common, n_common / count(*) AS jaccard
FROM saved_queries LEFT JOIN places USING (query_id)
WHERE query_text IS NOT NULL GROUP BY query_id"""

FUSED_HITS = f"""WITH {_engine_ranks_sql(50)},
fused AS (
    SELECT *, coalesce(1 / (60 + lexical_rank), 0) + coalesce(1 / (60 + dense_rank), 0) AS score
    FROM places)
SELECT query_id, rank, id, score, lexical_rank, dense_rank FROM {best("fused", 10)}"""

RERANKED_HITS = f"""WITH {index()}, {lexical()}, {dense()},
candidates AS (
    SELECT query_id, id, d.score, l.score AS lexical_score
    FROM {best("lexical", 50)} l
    JOIN (SELECT query_id, id, max(score) AS score FROM dense GROUP BY ALL) d USING (query_id, id))
SELECT query_id, rank, id, score, lexical_score FROM {best("candidates", 10)}"""

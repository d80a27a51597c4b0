"""DuckDB reference queries for the jobs in ``store``."""

from postsift.plans.shared_sql import COLLECTED_CTE, instant, place_columns, usable

APPENDED_STORE = f"""WITH {COLLECTED_CTE}
SELECT * FROM posts UNION ALL SELECT * EXCLUDE delivery_id FROM collected"""

UPSERTED_STORE = f"""WITH {COLLECTED_CTE}
SELECT DISTINCT *, NULL::BIGINT AS last_delivery_id FROM posts ANTI JOIN collected USING (id)
UNION ALL
SELECT * FROM collected QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY id)"""

TYPED_POSTS = f"""
SELECT id, instant AS created_at, instant::DATE AS post_date, author_id, text, hashtags,
    {place_columns("place")}
FROM (SELECT *, {instant("created_at")} AS instant FROM posts)"""

POSTS_WITH_AUTHORS = """
SELECT id, author_id, screen_name, text
FROM posts JOIN authors USING (author_id) WHERE screen_name IS NOT NULL"""

FIRST_POSTS = f"""
SELECT row_number() OVER (ORDER BY {instant("created_at")} NULLS LAST, id)::INT AS ordinal,
    id, created_at, text
FROM posts QUALIFY ordinal <= 101"""

CORPUS_COUNTS = f"""WITH sound AS (SELECT id FROM post_vectors WHERE {usable("embedding")})
SELECT (SELECT count(*) FROM posts) AS n_posts,
    (SELECT count(DISTINCT id) FROM posts) AS n_post_ids,
    (SELECT count(*) FROM post_vectors) AS n_vectors,
    (SELECT count(*) FROM sound) AS n_usable,
    (SELECT count(DISTINCT id) FROM posts ANTI JOIN sound USING (id)) AS n_unembedded,
    (SELECT count(DISTINCT id) FROM post_vectors ANTI JOIN posts USING (id)) AS n_orphans"""

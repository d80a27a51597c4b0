"""DuckDB SQL for the expected output of the ``streams`` jobs after all input is processed."""

from postsift.plans.serving_sql import SERVED_CTES
from postsift.plans.shared_sql import (
    ACCEPTED_CTE,
    COLLECTED_CTE,
    HASHTAG_PATTERN,
    VALID_DELIVERIES_CTES,
    best,
    cloud,
    embedding_cte,
    index,
    tokens,
)
from postsift.plans.vectors_sql import DOT_PRODUCT, VALID_VECTORS_CTE

_CREATED_UTC = "make_timestamp(epoch_us(created_at))"

COLLECTED_POSTS = f"WITH {COLLECTED_CTE} SELECT * EXCLUDE delivery_id FROM collected"

STORED_CHUNKS = f"""WITH {ACCEPTED_CTE},
chunked AS (SELECT *, (row_number() OVER (ORDER BY delivery_id) - 1) // 100 AS chunk FROM accepted)
SELECT delivery_id, id, chunk,
    sum(octet_length(text_bytes)) OVER (ORDER BY chunk)::BIGINT AS stored_bytes
FROM chunked
QUALIFY stored_bytes - sum(octet_length(text_bytes)) OVER (PARTITION BY chunk)
    < (SELECT least(512 * 1024 * 1024, sum(octet_length(text_bytes)) // 2) FROM feed_posts)"""

UNIQUE_POSTS = f"""WITH {ACCEPTED_CTE}
SELECT id, delivery_id, {_CREATED_UTC} AS created_at, author_id, text,
    count(*) OVER (PARTITION BY id) AS n_deliveries
FROM accepted QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY id)"""

FEED_POSTINGS = f"""WITH {COLLECTED_CTE}, {index("collected")}
SELECT delivery_id, field, term, id, tf, positions, df FROM postings JOIN docs USING (doc, id)"""

FEED_VECTORS = f"""WITH {ACCEPTED_CTE}, {embedding_cte("means", "accepted", "text")}
SELECT delivery_id, id, embedding FROM means"""

ALERTS = f"""WITH {VALID_DELIVERIES_CTES}
SELECT query_id, id, min(delivery_id) AS delivery_id
FROM (SELECT *, {tokens("text")} AS tokens FROM valid)
JOIN (SELECT query_id, {tokens("query_text")} AS words FROM saved_queries)
    ON len(words) > 0 AND list_has_all(tokens, words)
GROUP BY ALL"""

ANSWERS = f"""WITH {SERVED_CTES}
SELECT request_id,
    CASE WHEN request_id NOT IN (SELECT request_id FROM requests) THEN 'invalid'
        WHEN ids IS NULL THEN 'no_results' ELSE 'ok' END AS status,
    coalesce(ids, []) AS hit_ids, top_score
FROM search_requests LEFT JOIN (
    SELECT request_id, list(id ORDER BY rank) AS ids, arg_min(score, rank) AS top_score
    FROM served GROUP BY ALL)
USING (request_id)"""

TOP_HITS = f"""WITH {VALID_VECTORS_CTE}, scores AS (SELECT query_id, id, {DOT_PRODUCT} AS score FROM v, q)
SELECT query_id, rank, id, score FROM {best("scores", 5)}"""

HOURLY_HASHTAG_COUNTS = f"""WITH {VALID_DELIVERIES_CTES}
SELECT date_trunc('hour', {_CREATED_UTC}) AS hour_start, lower(hashtag) AS tag,
    count(*) AS n_uses, count(DISTINCT delivery_id) AS n_deliveries
FROM (SELECT *, unnest(regexp_extract_all(text, '{HASHTAG_PATTERN}')) AS hashtag FROM valid)
WHERE created_at IS NOT NULL GROUP BY ALL"""

DAILY_WORD_CLOUDS = f"""WITH {ACCEPTED_CTE},
dated AS (SELECT {_CREATED_UTC}::DATE AS grp, text FROM accepted WHERE created_at IS NOT NULL),
{cloud("dated")}
SELECT grp AS post_date, term, word, freq, weight FROM cloud"""

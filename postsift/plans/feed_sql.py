"""DuckDB reference SQL for the jobs in ``feed``."""

from postsift.plans.shared_sql import (
    HASHTAG_PATTERN,
    VALID_DELIVERIES_CTES,
    place_columns,
    tokens,
)

_RULE_MATCH_CTES = f"""{VALID_DELIVERIES_CTES},
rules(rule_id, rule_text) AS (
    VALUES (1, 'job'), (2, 'career'), (3, 'hiring'), (4, 'employment'), (5, 'job opportunities'),
        (6, 'job search'), (7, 'resume'), (8, 'interview'), (9, 'worknet.example/jobs')),
met AS (
    SELECT delivery_id, id, author_id, rule_id, count(*) OVER (PARTITION BY delivery_id) AS n_rules
    FROM (SELECT *, {tokens("text")} AS tokens FROM valid) JOIN rules ON CASE
        WHEN rule_id = 9 THEN contains(lower(text), rule_text)
        ELSE list_has_all(tokens, string_split(rule_text, ' ')) END)"""

TEXT_STATUS = f"""WITH {VALID_DELIVERIES_CTES}
SELECT delivery_id, id,
    CASE WHEN text_bytes IS NULL THEN 'missing' WHEN text IS NULL THEN 'malformed' ELSE 'ok' END
        AS status,
    text, length(text)::INT AS n_chars
FROM decoded"""

NORMALIZED_POSTS = f"""WITH {VALID_DELIVERIES_CTES}
SELECT delivery_id, id, make_timestamp(epoch_us(created_at)) AS created_at, author_id, text,
    regexp_extract_all(text, '{HASHTAG_PATTERN}') AS hashtags, {place_columns("geo")}
FROM valid"""

RULE_MATCHES = f"""WITH {_RULE_MATCH_CTES}
SELECT delivery_id, id, list_sort(list(rule_id)) AS rule_ids FROM met GROUP BY ALL"""

RULE_YIELD = f"""WITH {_RULE_MATCH_CTES}
SELECT rule_id, rule_text, count(id) AS n_deliveries, count(DISTINCT id) AS n_posts,
    count(DISTINCT author_id) AS n_authors, count(*) FILTER (n_rules = 1) AS n_only
FROM rules LEFT JOIN met USING (rule_id) GROUP BY ALL"""

HASHTAG_USES = f"""WITH {VALID_DELIVERIES_CTES}
SELECT delivery_id, (generate_subscripts(tags, 1) - 1)::INT AS pos, id, unnest(tags) AS hashtag,
    lower(unnest(tags)) AS tag
FROM (SELECT *, regexp_extract_all(text, '{HASHTAG_PATTERN}') AS tags FROM valid)"""

CHUNKS = f"""WITH {VALID_DELIVERIES_CTES}
SELECT *, (ordinal - 1) // 100 AS chunk,
    count(*) OVER (PARTITION BY (ordinal - 1) // 100)::INT AS chunk_posts
FROM (SELECT delivery_id, row_number() OVER (ORDER BY delivery_id) AS ordinal FROM valid)"""

PROGRESS_CURVE = """
SELECT row_number() OVER (ORDER BY received_at) AS x,
    (epoch_us(received_at) - min(epoch_us(received_at)) OVER ()) / 1e6 AS y
FROM feed_posts"""

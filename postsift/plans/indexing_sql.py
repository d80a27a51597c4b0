"""DuckDB reference SQL for the jobs in ``indexing`` that have exact results."""

from postsift.plans.shared_sql import COLLECTED_CTE, ONE_BYTE_LEN, TFIDF, index

# Matches one whitespace analyzer token. Non-breaking spaces are not treated as separators.
_NON_WHITESPACE_PATTERN = (
    r"[^\x09-\x0d\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}"
    r"\x{2028}\x{2029}\x{205f}\x{3000}]+"
)

FIELD_TEXTS = """
SELECT id, 'text' AS field, text AS field_text FROM posts
UNION ALL
SELECT id, 'hashtags',
    if(list_count(hashtags) = 0, '[]', '[''' || array_to_string(hashtags, ''', ''') || ''']')
FROM posts"""

STANDARD_TOKENS = f"WITH {index()} SELECT id, field, pos, term FROM occurrences"

WHITESPACE_TOKENS = f"""
SELECT id, (generate_subscripts(tokens, 1) - 1)::INT AS pos, lower(unnest(tokens)) AS term
FROM (SELECT id, regexp_extract_all(text, '{_NON_WHITESPACE_PATTERN}') AS tokens FROM posts)"""

TERM_STATS = f"""WITH {index()}
SELECT field, term, df, sum(tf)::BIGINT AS cf, 1 + ln((n + 1) / (df + 1)) AS idf
FROM postings GROUP BY field, term, df, n"""

FIELD_LENGTHS = f"""WITH {index()}
SELECT DISTINCT id, field, len, {ONE_BYTE_LEN} AS stored_len, n, avg_len FROM postings"""

POSTINGS = (
    f"WITH {index()} SELECT field, term, id, tf, positions, len, df, n FROM postings"
)

UPDATED_DICTIONARY = f"""WITH {COLLECTED_CTE},
extended AS (
    SELECT id, text, hashtags, false AS added FROM posts
    UNION ALL SELECT id, text, hashtags, true FROM collected),
{index("extended")}
SELECT field, term, df, sum(tf)::BIGINT AS cf, n, count(*) FILTER (added) AS df_added
FROM postings JOIN docs USING (doc) GROUP BY ALL"""

PURGED_DICTIONARY = f"""
WITH {index("posts JOIN authors USING (author_id) WHERE screen_name IS NOT NULL")}
SELECT field, term, df, sum(tf)::BIGINT AS cf, n FROM postings GROUP BY ALL"""

TERM_MAX_SCORES = f"""WITH {index()},
terms AS (SELECT field, term, df, max({TFIDF}) AS max_score FROM postings GROUP BY ALL),
common AS (
    SELECT term FROM terms WHERE df >= 0.05 * (SELECT count(*) FROM docs)
    ORDER BY df DESC, term LIMIT 32)
SELECT *, term IN (FROM common) AS is_paired FROM terms"""

"""DuckDB reference queries for the jobs in ``keywords`` that can be expressed in SQL."""

from postsift.plans.shared_sql import (
    BM25,
    ONE_BYTE_LEN,
    TFIDF,
    best,
    index,
    lexical,
    query_terms_sql,
    tokens,
)

_SELECT_TOP_10 = f"SELECT query_id, rank, id, score FROM {best('lexical', 10)}"
_SYNONYM_LINKS_CTE = """links AS (
    SELECT DISTINCT lower(term) AS term, lower(synonym) AS synonym FROM term_synonyms
    WHERE lower(term) <> lower(synonym))"""

TFIDF_HITS = f"""WITH {index()}, {lexical()}
SELECT query_id, rank, id, score, text, hashtags
FROM {best("lexical", 10)} JOIN docs USING (doc, id)"""

TFIDF_SCORES = f"""WITH {index()},
parts AS (
    SELECT query_id, doc, id, sum(if(field = 'text', {TFIDF}, 0)) AS in_text,
        sum(if(field = 'hashtags', {TFIDF}, 0)) AS in_hashtags
    FROM postings JOIN {query_terms_sql()} USING (term) GROUP BY ALL)
SELECT query_id, id, max(in_text) AS text_score, max(in_hashtags) AS hashtags_score,
    max(in_text + 2 * in_hashtags) AS score
FROM parts GROUP BY ALL"""

ONE_BYTE_LENGTH_HITS = f"""
WITH {index()}, {lexical(similarity=TFIDF.replace("len", ONE_BYTE_LEN))} {_SELECT_TOP_10}"""

BM25_HITS = f"WITH {index()}, {lexical(similarity=BM25)} {_SELECT_TOP_10}"

SYNONYM_HITS = f"""WITH {index()}, {_SYNONYM_LINKS_CTE},
widened AS (
    SELECT * FROM {query_terms_sql()}
    UNION ALL SELECT query_id, synonym, 1 FROM {query_terms_sql()} JOIN links USING (term)),
{lexical("widened")} {_SELECT_TOP_10}"""

SYNONYM_CHAIN_HITS = f"""WITH RECURSIVE {index()}, {_SYNONYM_LINKS_CTE},
walks(start, term, hops) AS (
    SELECT term, term, 0 FROM {query_terms_sql()}
    UNION
    SELECT start, synonym, hops + 1 FROM walks JOIN links USING (term)
    WHERE hops < (SELECT count(*) FROM links)),
widened AS (
    SELECT query_id, w.term, pow(0.5, hops) AS weight
    FROM {query_terms_sql()} q
    JOIN (SELECT start, term, min(hops) AS hops FROM walks GROUP BY ALL) w ON w.start = q.term),
{lexical("widened")} {_SELECT_TOP_10}"""

_POSTS_WITH_SCREEN_NAME = (
    "posts JOIN authors USING (author_id) WHERE screen_name IS NOT NULL"
)
_NAME_FIELD = "UNION ALL SELECT doc, id, 'name', [lower(screen_name)] FROM docs"

AUTHOR_HITS = f"""WITH {index(_POSTS_WITH_SCREEN_NAME, _NAME_FIELD)}, {lexical()}
SELECT query_id, rank, id, score, screen_name
FROM {best("lexical", 10)} JOIN docs USING (doc, id)"""

HIT_TEXTS = f"""WITH {index()}, {lexical()}
SELECT query_id, count(doc)::INT AS n_hits,
    coalesce(string_agg(text, ' ' ORDER BY rank), '') AS hit_text
FROM saved_queries LEFT JOIN {best("lexical", 10)} USING (query_id) LEFT JOIN docs USING (doc)
GROUP BY query_id"""

HIT_COUNTS = f"""WITH {index()},
typed AS (
    SELECT query_text, count(*) AS n_requests FROM search_requests
    WHERE query_text IS NOT NULL GROUP BY ALL),
matches AS (
    SELECT query_text, doc
    FROM (SELECT query_text, unnest({tokens("query_text")}) AS term FROM typed)
    JOIN postings USING (term))
SELECT query_text, n_requests, count(DISTINCT doc) AS n_matches, count(doc) = 0 AS no_results
FROM typed LEFT JOIN matches USING (query_text) GROUP BY ALL"""

"""DuckDB SQL for the expected output of the simpler ``structured`` jobs."""

from postsift.plans.shared_sql import FIELD_WEIGHT, TFIDF, index, tokens

_FIELD_MATCHES = "coalesce(named, field) = field"
_BOOST_FACTOR = f"coalesce(boost, 1) * if(named IS NULL, {FIELD_WEIGHT}, 3)"


def _clauses_cte(kind: str) -> str:
    return f"""clauses AS (
    SELECT * EXCLUDE field, field AS named, lower(operand) AS typed, {tokens("operand")} AS words
    FROM query_clauses WHERE kind = '{kind}')"""


def _constant_score_sql(kind: str, term_predicate: str) -> str:
    return f"""WITH {index()}, {_clauses_cte(kind)},
fitting AS (
    SELECT clause_id, field, term, {_BOOST_FACTOR} AS factor
    FROM clauses, (SELECT DISTINCT field, term FROM postings) WHERE {_FIELD_MATCHES} AND ({term_predicate}))
SELECT clause_id, id, sum(factor) AS score
FROM (SELECT DISTINCT clause_id, id, field, factor FROM fitting JOIN postings USING (field, term))
GROUP BY ALL"""


TERM_MATCHES = f"""WITH {index()}, {_clauses_cte("term")}
SELECT clause_id, id, max(score) AS score
FROM (
    SELECT clause_id, doc, id, sum({_BOOST_FACTOR} * {TFIDF}) AS score
    FROM (SELECT *, unnest(words) AS term FROM clauses) JOIN postings USING (term)
    WHERE {_FIELD_MATCHES} GROUP BY ALL)
GROUP BY ALL"""

PREFIX_MATCHES = _constant_score_sql("prefix", "starts_with(term, typed)")

WILDCARD_MATCHES = _constant_score_sql(
    "wildcard",
    r"regexp_full_match(term, replace(replace(regexp_escape(typed), '\*', '.*'), '\?', '.'))",
)

REGEX_MATCHES = _constant_score_sql("regex", "try(regexp_full_match(term, typed))")

RANGE_MATCHES = _constant_score_sql(
    "range",
    """(typed IS NULL OR term > typed OR (term = typed AND include_lower IS NOT false))
    AND (upper_bound IS NULL OR term < lower(upper_bound)
        OR (term = lower(upper_bound) AND include_upper IS NOT false))""",
)

ALL_POSTS = """
SELECT DISTINCT clause_id, id, 3 * coalesce(boost, 1) AS score
FROM query_clauses, posts WHERE kind = 'all'"""

PHRASE_MATCHES = f"""WITH {index()}, {_clauses_cte("phrase")},
slots AS (SELECT *, unnest(words) AS term, generate_subscripts(words, 1) AS slot FROM clauses),
starts AS (
    SELECT clause_id, field, doc, id, len, {_BOOST_FACTOR} AS factor, pos - slot AS start,
        sum(1 + ln((n + 1) / (df + 1))) AS idf
    FROM slots JOIN (SELECT *, unnest(positions) AS pos FROM postings) USING (term)
    WHERE {_FIELD_MATCHES} GROUP BY ALL HAVING count(*) = max(len(words))),
per_field AS (
    SELECT clause_id, field, doc, id, max(factor * idf) * sqrt(count(*) / max(len)) AS score
    FROM starts GROUP BY ALL)
SELECT clause_id, id, max(score) AS score
FROM (SELECT clause_id, doc, id, sum(score) AS score FROM per_field GROUP BY ALL) GROUP BY ALL"""

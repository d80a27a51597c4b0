"""DuckDB SQL fragments shared by the reference queries. Tables are CTEs for a ``WITH`` clause."""

TOKEN_PATTERN = (
    r"(?:[\p{L}\p{M}]+(?:[''’.:][\p{L}\p{M}]+)*|\p{Nd}+(?:[''’.,;]\p{Nd}+)*|_+)+"
)
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"
RANKING_ORDER = "round(score, 6) DESC, id"
TFIDF = "sqrt(tf / len) * (1 + ln((n + 1) / (df + 1)))"
BM25 = "ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.4 * (0.6 + 0.4 * len / avg_len))"
FIELD_WEIGHT = (
    "CASE field WHEN 'hashtags' THEN 2 WHEN 'name' THEN 2.5 ELSE 1 END::DOUBLE"
)
ONE_BYTE_LEN = """CASE WHEN len <= 40 THEN len
    ELSE 24 + (((len - 24) >> (length(bin(len - 24)) - 4)) << (length(bin(len - 24)) - 4)) END"""


def tokens(text: str) -> str:
    matches = f"regexp_extract_all(lower({text}), '{TOKEN_PATTERN}')"
    return f"list_filter({matches}, lambda t: trim(t, '_') <> '')"


def tag_set(hashtags: str) -> str:
    return f"list_distinct(list_transform({hashtags}, lambda t: lower(t)))"


def usable(vector: str, width: int = 768) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = {width} AND {finite_count} = {width}, false)"


def dot(left: str, right: str) -> str:
    return f"list_inner_product({left}::DOUBLE[], {right}::DOUBLE[])"


def best(
    rows: str, k: int | str, by: str = "query_id", order: str = RANKING_ORDER
) -> str:
    """Build a subquery selecting the top ``k`` of ``rows`` per group, with a ``rank`` column."""
    rank = f"row_number() OVER (PARTITION BY {by} ORDER BY {order})::INT"
    return f"(SELECT * FROM (SELECT *, {rank} AS rank FROM {rows}) WHERE rank <= {k})"


def instant(text: str) -> str:
    """Build an expression that parses a stored timestamp string into a naive UTC timestamp."""
    hh_mm = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d {hh_mm}:[0-5]\d[+-]{hh_mm}')
        THEN try_strptime({text}[1:19], '%Y-%m-%d %H:%M:%S')
            - to_minutes(try_cast({text}[20:22] AS INT) * 60
                + try_cast({text}[20] || {text}[24:25] AS INT)) END"""


def strict_json(text: str) -> str:
    """Cast to JSON, or null if invalid. Unlike DuckDB, reject trailing commas, NaN and Infinity."""
    strings_masked = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END)::JSON"
    )


def json_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END"


def place_columns(text: str) -> str:
    place = strict_json(text)
    point = f"({place} -> '$.coordinates.coordinates')"
    is_non_numeric = (
        "lambda x: coalesce(json_type(x), '') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    )
    return f"""coalesce(json_type({place}) = 'OBJECT', false) AS has_place,
        {json_string(f"{place} -> '$.place_id'")} AS place_id,
        CASE WHEN json_type({point}) = 'ARRAY'
            AND len(list_filter(json_extract({point}, '$[*]'), {is_non_numeric})) = 0
            THEN try_cast({point} AS DOUBLE[]) END AS point"""


VALID_DELIVERIES_CTES = """decoded AS (SELECT *, try(decode(text_bytes)) AS text FROM feed_posts),
valid AS (SELECT * FROM decoded WHERE text IS NOT NULL)"""

ACCEPTED_CTE = f"""{VALID_DELIVERIES_CTES},
accepted AS (
    SELECT * FROM valid
    WHERE contains(lower(text), 'worknet.example/jobs') OR list_has_any(
        {tokens("text")}, ['job', 'career', 'hiring', 'employment', 'resume', 'interview']))"""

COLLECTED_CTE = f"""{ACCEPTED_CTE},
collected AS (
    SELECT id,
        coalesce(strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%d %H:%M:%S+00:00'), 'None')
            AS created_at,
        author_id, text, regexp_extract_all(text, '{HASHTAG_PATTERN}') AS hashtags,
        coalesce(geo, '[]') AS place, delivery_id
    FROM accepted)"""


def index(posts: str = "posts", extra_fields: str = "") -> str:
    """Build the index CTEs: ``docs``, ``occurrences``, and ``postings`` with scoring statistics."""
    return f"""docs AS MATERIALIZED (SELECT *, row_number() OVER () AS doc FROM {posts}),
fields AS (
    SELECT doc, id, 'text' AS field, {tokens("text")} AS tokens FROM docs
    UNION ALL SELECT doc, id, 'hashtags', {tokens("array_to_string(hashtags, ' ')")} FROM docs
    {extra_fields}),
occurrences AS (
    SELECT doc, id, field, len(tokens) AS len, unnest(tokens) AS term,
        (generate_subscripts(tokens, 1) - 1)::INT AS pos
    FROM fields),
sizes AS (
    SELECT field, count(*) AS n, avg(len(tokens)) AS avg_len
    FROM fields WHERE len(tokens) > 0 GROUP BY field),
postings AS (
    SELECT *, count(*) OVER (PARTITION BY field, term) AS df
    FROM (
        SELECT doc, id, field, len, term, count(*) AS tf, list_sort(list(pos)) AS positions
        FROM occurrences GROUP BY ALL)
    JOIN sizes USING (field))"""


def query_terms_sql(queries: str = "saved_queries") -> str:
    return f"(SELECT query_id, unnest({tokens('query_text')}) AS term, 1 AS weight FROM {queries})"


def lexical(terms: str = query_terms_sql(), similarity: str = TFIDF) -> str:
    """Build the ``lexical`` CTE, scoring every matching document. Requires the ``index`` CTEs."""
    return f"""lexical AS (
    SELECT query_id, doc, id, sum({FIELD_WEIGHT} * weight * {similarity}) AS score
    FROM postings JOIN {terms} USING (term) GROUP BY ALL)"""


def embedding_cte(name: str, rows: str, text: str) -> str:
    """Build the CTE ``name``, adding ``n_tokens`` and a mean-pooled ``embedding`` to ``rows``."""
    means = ", ".join(f"coalesce(avg(vector[{i}]), 0)" for i in range(1, 33))
    return f"""{name}_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {rows}),
{name} AS (
    SELECT * FROM {name}_rows JOIN (
        SELECT row_no, count(vector)::INT AS n_tokens, [{means}]::FLOAT[] AS embedding
        FROM (
            SELECT row_no, unnest(list_append(({tokens(text)})[1:512], NULL)) AS token
            FROM {name}_rows)
        LEFT JOIN (
            SELECT token, embedding AS vector FROM token_vectors WHERE {usable("embedding", 32)})
        USING (token)
        GROUP BY row_no)
    USING (row_no))"""


def dense(queries: str = "saved_queries", posts: str = "posts") -> str:
    """Build the ``dense`` CTE, scoring every post against every query with non-null text."""
    non_null_queries = (
        f"(SELECT query_id, query_text FROM {queries} WHERE query_text IS NOT NULL)"
    )
    return f"""{embedding_cte("post_means", posts, "text")},
{embedding_cte("query_means", non_null_queries, "query_text")},
dense AS (
    SELECT query_id, id, {dot("p.embedding", "q.embedding")} AS score
    FROM post_means p, query_means q)"""


def cloud(texts: str) -> str:
    """Build the ``words``, ``pairs`` and ``cloud`` CTEs per ``grp`` of ``texts(grp, text)``."""

    def merge_variants(name: str, spellings: str) -> str:
        return f"""{name}_forms AS (SELECT DISTINCT grp, lower(word) AS form FROM {spellings}),
{name}_terms AS (
    SELECT f.grp, f.form, coalesce(s.form, f.form) AS term
    FROM {name}_forms f LEFT JOIN {name}_forms s
        ON s.grp = f.grp AND s.form || 's' = f.form AND NOT ends_with(s.form, 's')),
{name} AS (
    SELECT grp, term, first(word ORDER BY n DESC, word) AS word, sum(n)::BIGINT AS freq
    FROM (
        SELECT t.grp, term, if(term = form, word, word[:-2]) AS word, count(*) AS n
        FROM {spellings} w JOIN {name}_terms t ON t.grp = w.grp AND t.form = lower(w.word)
        GROUP BY ALL)
    GROUP BY ALL)"""

    def log_likelihood(k: str, n: str, p: str) -> str:
        return f"(({k}) * ln(greatest({p}, 1e-10)) + ({n} - ({k})) * ln(greatest(1 - {p}, 1e-10)))"

    return rf"""split AS (
    SELECT grp, list_filter(
        list_transform(
            regexp_extract_all(text, '[\p{{L}}\p{{N}}_][\p{{L}}\p{{N}}_'']*'),
            lambda w: regexp_replace(w, '''[sS]$', '')),
        lambda w: NOT regexp_full_match(w, '\p{{Nd}}+')) AS list
    FROM {texts}),
stops AS (SELECT lower(word) FROM stop_words),
kept AS (
    SELECT * FROM (SELECT grp, unnest(list) AS word, unnest(list[2:]) AS next FROM split)
    WHERE lower(word) NOT IN (FROM stops)),
neighbours AS (
    SELECT grp, word || ' ' || next AS word FROM kept
    WHERE next IS NOT NULL AND lower(next) NOT IN (FROM stops)),
{merge_variants("words", "kept")},
{merge_variants("all_pairs", "neighbours")},
counted AS (SELECT grp, form, term, freq FROM words_terms JOIN words USING (grp, term)),
pairs AS (
    SELECT * FROM (
        SELECT *, CASE WHEN total IN (a, b) THEN 0 ELSE 2 * (
            {log_likelihood("freq", "a", "freq / a")}
            + {log_likelihood("b - freq", "total - a", "(b - freq) / (total - a)")}
            - {log_likelihood("freq", "a", "b / total")}
            - {log_likelihood("b - freq", "total - a", "b / total")}) END AS score
        FROM (
            SELECT p.*, x.term AS term_a, x.freq AS a, y.term AS term_b, y.freq AS b, total
            FROM all_pairs p
            JOIN counted x ON x.grp = p.grp AND x.form = split_part(p.term, ' ', 1)
            JOIN counted y ON y.grp = p.grp AND y.form = split_part(p.term, ' ', 2)
            JOIN (SELECT grp, sum(freq) AS total FROM words GROUP BY grp) t ON t.grp = p.grp))
    WHERE score > 30),
entries AS (
    SELECT grp, term, word, (freq - coalesce(taken, 0))::BIGINT AS freq
    FROM words LEFT JOIN (
        SELECT grp, term, sum(freq) AS taken
        FROM (SELECT grp, unnest([term_a, term_b]) AS term, freq FROM pairs) GROUP BY ALL)
    USING (grp, term)
    UNION ALL SELECT grp, term, word, freq FROM pairs),
cloud AS (
    SELECT grp, term, word, freq, freq / max(freq) OVER (PARTITION BY grp) AS weight
    FROM {best("entries WHERE freq > 0", 200, "grp", "freq DESC, term")})"""

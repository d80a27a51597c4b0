"""DuckDB reference SQL for the archive jobs whose output can be expressed in SQL."""

from postsift.plans.shared_sql import (
    RANKING_ORDER,
    best,
    index,
    json_string,
    lexical,
    query_terms_sql,
    strict_json,
    tokens,
)

_ARCHIVED_CTES = f"""elements AS (
    SELECT file_id, unnest(parsed -> '$[*]') AS e
    FROM (SELECT *, {strict_json("body")} AS parsed FROM archive_files)
    WHERE json_type(parsed) = 'ARRAY'),
records AS (
    SELECT file_id,
        CASE WHEN json_type(e -> '$.id') LIKE '%BIGINT' THEN try_cast(e ->> '$.id' AS BIGINT) END
            AS id,
        {json_string("e -> '$.created_at'")} AS created_at,
        CASE WHEN json_type(e -> '$.author_id') LIKE '%BIGINT'
            THEN try_cast(e ->> '$.author_id' AS BIGINT) END AS author_id,
        {json_string("e -> '$.text'")} AS text,
        CASE WHEN json_type(e -> '$.Hashtags') = 'ARRAY'
            THEN list_transform(json_extract(e, '$.Hashtags[*]'), lambda t: {json_string("t")})
            END AS hashtags,
        {json_string("e -> '$.place.place_id'")} AS place_id
    FROM elements),
archived AS (
    SELECT * FROM records
    WHERE id IS NOT NULL AND text IS NOT NULL AND list_count(hashtags) = len(hashtags))"""

ARCHIVED_POSTS = f"WITH {_ARCHIVED_CTES} SELECT * FROM archived"

TOP_ARCHIVED_POSTS = f"""WITH {_ARCHIVED_CTES}, {index("archived")},
{lexical(query_terms_sql("(SELECT 0 AS query_id, 'remote job' AS query_text)"))},
shown AS (
    SELECT query_id, id, score, text,
        if(len(hashtags) = 0, '[]', '[''' || array_to_string(hashtags, ''', ''') || ''']')
            AS hashtags
    FROM lexical JOIN docs USING (doc, id))
SELECT rank, id, score, hashtags, text
FROM {best("shown", 10, order=f"{RANKING_ORDER}, text, hashtags")}"""

POSTS_AFTER_ARCHIVING = f"""
SELECT id, created_at, author_id, text, hashtags,
    {json_string(strict_json("place") + " -> '$.place_id'")} AS place_id,
    len({tokens("text")}) AS text_len,
    coalesce(len({tokens("array_to_string(hashtags, ' ')")}), 0) AS hashtags_len
FROM posts WHERE text IS NOT NULL AND list_count(hashtags) = len(hashtags)"""

"""DuckDB reference SQL for the jobs in ``hashtags`` that have exact results."""

from postsift.plans.shared_sql import best, index, query_terms_sql, tag_set

_TAG_PAIR_CTES = f"""uses AS (SELECT DISTINCT id, unnest({tag_set("hashtags")}) AS tag FROM posts),
counts AS (SELECT tag, count(*) AS n_posts FROM uses GROUP BY tag),
pairs AS (
    SELECT tag_a, tag_b, n_both, a.n_posts AS n_a, b.n_posts AS n_b
    FROM (
        SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS n_both
        FROM uses x JOIN uses y ON x.id = y.id AND x.tag < y.tag GROUP BY ALL)
    JOIN counts a ON a.tag = tag_a JOIN counts b ON b.tag = tag_b
    WHERE n_both >= 2)"""

FACETS = f"""WITH {index()},
matches AS (
    SELECT *, count(*) OVER (PARTITION BY query_id) AS total
    FROM (SELECT DISTINCT query_id, doc FROM postings JOIN {query_terms_sql()} USING (term))),
counts AS (
    SELECT query_id, tag, count(*) AS n_posts, count(*) / max(total) AS share
    FROM matches JOIN (SELECT doc, unnest({tag_set("hashtags")}) AS tag FROM docs) USING (doc)
    GROUP BY ALL)
SELECT query_id, rank, tag, n_posts, share FROM {best("counts", 10, order="n_posts DESC, tag")}"""

TAG_PAIRS = f"WITH {_TAG_PAIR_CTES} SELECT *, n_both / (n_a + n_b - n_both) AS jaccard FROM pairs"

TAG_GROUPS = f"""WITH RECURSIVE {_TAG_PAIR_CTES},
links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other
    FROM pairs WHERE 10 * n_both >= n_a + n_b - n_both),
reached(tag, origin) AS (
    SELECT tag, tag FROM counts
    UNION SELECT other, origin FROM reached JOIN links USING (tag) WHERE origin < other)
SELECT tag, n_posts, group_tag, count(*) OVER (PARTITION BY group_tag) AS group_size
FROM counts JOIN (SELECT tag, min(origin) AS group_tag FROM reached GROUP BY tag) USING (tag)"""

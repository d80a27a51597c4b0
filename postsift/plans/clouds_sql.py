"""DuckDB reference SQL for the jobs in ``clouds``."""

from postsift.plans.shared_sql import (
    RANKING_ORDER,
    COLLECTED_CTE,
    best,
    cloud,
    index,
    lexical,
)

_CORPUS_CLOUD_CTES = cloud("(SELECT 0 AS grp, text FROM posts)")

WORD_FREQUENCIES = f"WITH {_CORPUS_CLOUD_CTES} SELECT term, word, freq FROM words"

COLLOCATIONS = f"WITH {_CORPUS_CLOUD_CTES} SELECT term, word, freq, score FROM pairs"

CORPUS_CLOUD = f"WITH {_CORPUS_CLOUD_CTES} SELECT term, word, freq, weight FROM cloud"

AUTHOR_CLOUDS = f"""
WITH {cloud("(SELECT author_id AS grp, text FROM posts WHERE author_id IS NOT NULL)")}
SELECT grp AS author_id, term, word, freq, weight FROM cloud"""

FEED_QUERY_CLOUDS = f"""WITH {COLLECTED_CTE}, {index("collected")}, {lexical()},
pages AS (
    SELECT query_id AS grp, string_agg(text, ' ' ORDER BY rank) AS text, count(*)::INT AS n_hits
    FROM {best("lexical JOIN docs USING (doc, id)", 10, order=f"{RANKING_ORDER}, text")} GROUP BY ALL),
{cloud("pages")}
SELECT grp AS query_id, term, word, freq, weight, n_hits FROM cloud JOIN pages USING (grp)"""

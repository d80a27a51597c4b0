"""Check every job with an exact result against a SQL or brute-force reference.

Each job runs on the sample tables, edge-case tables (with and without broadcast joins) and empty
tables. Jobs with large-data code paths also run with those paths forced on. The jobs are small and
mostly wait on Spark, so several run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postsift.sources.tables import SCHEMAS
from tests.statements import REFERENCE_BY_JOB, SQL_BY_JOB
from tests.support import DataFolder, assert_matches_sql, assert_same_rows

JOBS_WITH_LARGE_DATA_PATHS = """
    load_post_archives repair_post_archives index_full_size_collection build_lexical_index
    update_lexical_index purge_lexical_index search_lexical search_bm25 match_phrase
    search_clause_trees serve_search_requests serve_typed_requests""".split()

CASES = [
    pytest.param(job, tables, id=f"{job.__name__}-{tables}")
    for job in [*SQL_BY_JOB, *REFERENCE_BY_JOB]
    for tables in ["sample", "odd", "odd_shuffled", "odd_at_scale", "empty"]
    if tables != "odd_at_scale" or job.__name__ in JOBS_WITH_LARGE_DATA_PATHS
]


def compare(spark, data_dir: str, job) -> int:
    result = job(spark, data_dir)
    if job in SQL_BY_JOB:
        return assert_matches_sql(result, data_dir, SQL_BY_JOB[job])
    expected = REFERENCE_BY_JOB[job](data_dir)
    assert_same_rows(result, expected)
    return len(expected)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, no_broadcast, at_scale, sample_dir, odd_dir, tmp_path_factory
):
    """Submit a comparison for each selected test in this module and yield the futures."""
    empty = DataFolder(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        empty.add(name, [])
    setups = {
        "sample": (spark, sample_dir("sf0.01")),
        "odd": (spark, odd_dir),
        "odd_shuffled": (no_broadcast, odd_dir),
        "odd_at_scale": (at_scale, odd_dir),
        "empty": (spark, empty.path),
    }
    selected = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            compare, *setups[case["tables"]], case["job"]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job, tables", CASES)
def test_job_matches_reference(comparisons, job, tables):
    rows_compared = comparisons[job, tables].result()
    assert rows_compared > 0 or tables == "empty"

"""Tests that jobs return the same rows after losing executors and their shuffle output."""

import pytest

from postsift.plans import feed, indexing, keywords, serving
from tests.support import assert_same_rows, losing_machines, rows

# These jobs assign row numbers at runtime, which must stay stable across stage retries.
JOBS = [
    feed.assign_chunks,
    indexing.update_lexical_index,
    keywords.search_bm25,
    serving.serve_search_requests,
]


def test_executor_loss_reruns_completed_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_run(batches):
        task_runs.add(1)
        yield from batches

    shuffled = (
        spark.range(10, numPartitions=2)
        .mapInArrow(count_run, "id long")
        .repartition(3, "id")
    )
    assert (
        len(shuffled.collect()) == len(shuffled.collect()) == 10
        and task_runs.value == 2
    )
    with losing_machines(spark):
        spark.range(1).selectExpr(
            "reflect('java.lang.Thread', 'sleep', 1000L)"
        ).collect()
    assert len(shuffled.collect()) == 10 and task_runs.value == 4


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_lost_shuffle_output_does_not_change_results(either, sample_dir, job):
    expected = rows(job(either, sample_dir("sf0.001")))
    with losing_machines(either):
        assert_same_rows(job(either, sample_dir("sf0.001")), expected)
    assert expected

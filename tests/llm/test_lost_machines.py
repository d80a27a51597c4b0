"""Check that jobs that shuffle return the same rows after losing executors and their shuffle output."""

import pytest

import corpus_pipeline
from postsift.llm import jobs
from tests.support import assert_same_rows, losing_machines, rows

JOBS = [
    jobs.cut_repeated_passages,
    jobs.report_toxicity,
    jobs.report_token_lengths,
    jobs.group_near_duplicates,
    jobs.find_nearest_embeddings,
    jobs.collapse_repetitions,
    jobs.store_token_ids,
    jobs.whiten_embeddings,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    baseline = rows(job(spark, sample_dir("sf0.001")))
    with losing_machines(spark):
        assert_same_rows(job(spark, sample_dir("sf0.001")), baseline)
    assert baseline

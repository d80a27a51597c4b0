"""Command-line entry point: ``python -m postsift.llm JOB DATA_DIR [settings]``."""

from postsift import cli
from postsift.llm import jobs

COMMANDS = {
    job.__name__: job
    for job in (
        jobs.report_quality,
        jobs.report_rule_ablations,
        jobs.report_toxicity,
        jobs.report_licenses,
        jobs.report_personal_data,
        jobs.group_near_duplicates,
        jobs.cut_repeated_passages,
        jobs.collapse_repetitions,
        jobs.report_token_round_trips,
        jobs.report_token_lengths,
        jobs.plan_training_sequences,
        jobs.store_token_ids,
        jobs.read_token_sequences,
        jobs.find_nearest_embeddings,
        jobs.whiten_embeddings,
        jobs.project_embeddings,
    )
}

if __name__ == "__main__":
    cli.main(offered=COMMANDS)

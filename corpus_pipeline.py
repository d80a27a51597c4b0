"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous stage, and its result is materialized as Parquet in the
session's shared directory before the next stage starts. If an executor is lost, only its running
tasks need to be recomputed.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift import cli
from postsift.llm.jaccard_join import JaccardJoin
from postsift.llm.jobs import read_documents
from postsift.llm.packing import Packer
from postsift.llm.personal_data import redact_personal_data
from postsift.llm.quality import filter_by_policy
from postsift.llm.repeated_spans import remove_repeated_spans
from postsift.llm.tokens import load_tokenizer
from postsift.session import scratch_folder, written


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy, including those with null or empty text.

    Texts are evaluated without truncation, and duplicate rows get the same result. Retained rows
    are unchanged, regardless of the names or values of other columns. Empty input gives empty
    output.
    """
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates.

    Null ids sort last, and ties are broken by row content. Texts are compared without truncation;
    null and empty texts count as duplicates only if they share an id. Retained rows are unchanged,
    regardless of the names or values of other columns. Empty input gives empty output.
    """
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, and drop documents that contain nothing else.

    Null ids sort last, and rows that share an id are not deduplicated against each other. Texts are
    scanned without truncation; null and empty texts are retained. Only ``text`` and ``n_chars``
    change, regardless of the names or values of other columns. Empty input gives empty output.
    """
    deduped_df = remove_repeated_spans(_wrap_rows(docs))
    return _unwrap_with_new_text(
        deduped_df.filter("n_removed_sentences < greatest(n_sentences, 1)"), docs
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, retaining all rows, including duplicates.

    Texts are scanned without truncation; null and empty texts are unchanged. Only ``text`` and
    ``n_chars`` change, regardless of the names or values of other columns. Empty input gives empty
    output.
    """
    return _unwrap_with_new_text(redact_personal_data(_wrap_rows(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk with its token ids.

    A long text produces multiple chunks, and a null or empty text produces only the EOS token id.
    Duplicate rows are packed separately. ``doc_id``, which may be null, is the only input column
    retained, so column names cannot collide. Empty input gives empty output.
    """
    return Packer().pack(docs, load_tokenizer(spark))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory's ``documents`` table, keeping only the final output."""
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_documents(spark, sf_dir)
    with ExitStack() as cleanup_stack:
        for stage in cleaning_stages:
            # Exiting this block deletes the previous stage's intermediate output.
            with cleanup_stack.pop_all():
                scratch_dir = cleanup_stack.enter_context(scratch_folder(spark))
                docs = written(stage(spark, docs, sf_dir), scratch_dir)
        return written(final_stage(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that an operator cannot overwrite its columns."""
    return docs.select(F.struct("*").alias("original"), "doc_id", "text")


def _unwrap_with_new_text(transformed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original rows, updating ``text`` and, if present, ``n_chars``."""
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return transformed_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    cli.main(offered={"run": run})

"""Test how all operators handle null IDs, duplicate rows, column name conflicts and invalid UTF-8."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postsift.llm import personal_data, quality, tokens
from postsift.llm.licenses import scan_licenses
from postsift.llm.periodic_runs import RunSearch
from postsift.llm.repeated_spans import remove_repeated_spans
from postsift.llm.toxicity import score_toxicity
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows, rows

# Output and intermediate column names used by the operators, plus some that need quoting.
CONFLICTING_COLUMNS = """row key rest copy doc version cuts spans ids score n_words hits matches kept digest
    detections failed_bits n_tokens removed original piece length start offset _salt a.b c`d
    runs collapsed""".split()

OPERATORS = {
    "encode": tokens.encode,
    "count_tokens": tokens.count_tokens,
    "evaluate_rules": lambda docs, _: quality.evaluate_rules(docs),
    "scan_licenses": lambda docs, _: scan_licenses(docs),
    "score_toxicity": lambda docs, _: score_toxicity(docs),
    "find_personal_data": lambda docs, _: personal_data.find_personal_data(docs),
    "redact_personal_data": lambda docs, _: personal_data.redact_personal_data(docs),
    "remove_repeated_spans": lambda docs, _: remove_repeated_spans(docs),
    "collapse_runs": lambda docs, _: RunSearch().collapse(docs),
}


@pytest.fixture(scope="module")
def plain(spark):
    records = [
        (1, prose(1)),
        (1, prose(1)),
        (1, prose(2)),
        (2, prose(1)),
        (3, None),
        (4, ""),
    ]
    records += [(None, prose(3)), (None, None), (None, None)]
    # Simulate corruption with bytes that are not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 5L AS doc_id, string(X'6162FF20C3') AS text")
    return documents(spark, records).union(invalid_utf8_df)


@pytest.fixture(scope="module")
def crowded(plain):
    extra_columns = (F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    return plain.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("N_SENTENCES")
    )


def collect_as_arrow(df):
    """Collect as an Arrow table, casting text to binary because it may contain invalid UTF-8."""
    binary_casts = (
        {"text": F.col("text").cast("binary")} if "text" in df.columns else {}
    )
    return df.withColumns(binary_casts).toArrow()


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_or_are_replaced(plain, crowded, tokenizer, name):
    expected, result = (
        collect_as_arrow(OPERATORS[name](docs, tokenizer)) for docs in (plain, crowded)
    )
    assert len(expected) == 10
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    assert_same_rows(result.select(expected.column_names), expected)
    for column in {*CONFLICTING_COLUMNS} - {*expected.column_names}:
        assert set(result[column].to_pylist()) == {"mine"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_ignore_extra_columns(spark, plain, crowded, name, stage):
    expected, result = (
        collect_as_arrow(stage(spark, docs, "")) for docs in (plain, crowded)
    )
    assert_same_rows(result.select(expected.column_names), expected)
    if name != "packing":
        assert result.column_names == crowded.columns
        assert {value for row in rows(result) for value in row[2:-1]} == {"mine"}
    retained_ids_by_stage = {
        "quality_rules": [1, 1, 1, 2, None],
        "near_duplicates": [1, 1, 3, 4, 5, None, None],
        "substring_dedup": [1, 1, 1, 3, 4, 5, None, None, None],
    }
    all_ids = [1, 1, 1, 2, 3, 4, 5, None, None, None]
    assert [row[0] for row in rows(expected)] == retained_ids_by_stage.get(
        name, all_ids
    )

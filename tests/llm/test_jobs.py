"""Compare each job with SQL, brute force or the tokenizer library on sample, edge-case and empty tables."""

import hashlib
import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from postsift import cli
from postsift.llm import folding, jobs, jobs_sql, quality
from postsift.llm.__main__ import COMMANDS
from postsift.llm.license_rules import RULES
from tests.llm import brute_force
from tests.support import assert_same_rows, read_records, rows, run_sql

SQL_BY_JOB = {
    jobs.report_licenses: jobs_sql.BASE_LICENSE_NOTICES,
    jobs.report_quality: jobs_sql.BASE_MEASUREMENTS,
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_COMPONENTS,
    jobs.find_nearest_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
}


def load_texts(tables: str) -> dict[int, str]:
    return {
        doc["doc_id"]: doc["text"] or "" for doc in read_records(tables, "documents")
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="session")
def ids(tables, library_tokenizer):
    encode = library_tokenizer.encode
    return {
        doc_id: encode(text, add_special_tokens=False).ids
        for doc_id, text in load_texts(tables).items()
    }


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, tables, job):
    expected = run_sql(tables, SQL_BY_JOB[job], jobs.SCHEMAS)
    result = job(spark, tables)
    assert result.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(result.select(*expected.column_names), expected)


def test_token_round_trips_match_tokenizer_library(
    spark, tables, ids, library_tokenizer
):
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(library_tokenizer.decode(token_ids, False)),
        )
        for doc_id, token_ids in ids.items()
    ]
    assert_same_rows(jobs.report_token_round_trips(spark, tables), expected)


def test_histogram_matches_token_lengths(spark, tables, ids):
    lengths = [len(token_ids) for token_ids in ids.values()]
    expected = [
        (
            *("all", limit, count),
            *(sum(n >= limit for n in lengths), sum(n for n in lengths if n >= limit)),
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / len(lengths),
            *(len(lengths), sum(lengths)),
        )
        for limit, count in Counter(lengths).items()
    ]
    limits, shares = [0, 7, 2048, 10**9], [0.25, 1.0]
    report = jobs.report_token_lengths(spark, tables, limits=limits, shares=shares)
    assert_same_rows(
        report.filter("kind = 'length'").select(report.columns[:9]), expected
    )

    limits_df = report.filter("kind = 'limit'")
    assert rows(limits_df.select("n_tokens", "truncated_tokens", "documents_cut")) == [
        (limit, sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
        for limit in limits
        if lengths
    ]
    assert rows(report.filter("kind = 'share'").select("share", "n_tokens")) == [
        (share, sorted(lengths)[math.ceil(share * len(lengths)) - 1])
        for share in shares
        if lengths
    ]


def test_packing_assigns_each_token_exactly_once(spark, tables, ids):
    segments = jobs.plan_training_sequences(spark, tables).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = [*ids[segment.doc_id], 1]
        segment_tokens = token_ids[segment.start : segment.start + segment.length]
        assert (segment.start, segment.doc_tokens) == (
            tokens_per_doc[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            struct.pack(f"<{segment.length}I", *segment_tokens)
        )
        tokens_per_doc[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset
            == tokens_per_sequence[segment.sequence_id]
            <= 2048 - segment.length
        )
        tokens_per_sequence[segment.sequence_id] += segment.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids.items()
    }
    assert (
        len(tokens_per_sequence) <= 1.01 * sum(tokens_per_sequence.values()) / 2048 + 2
    )


def test_personal_data_report_matches_reference_patterns(spark, tables):
    expected = []
    for doc_id, text in load_texts(tables).items():
        spans = brute_force.find_base_pii_spans(text)
        counts = [
            sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans)))
        )
    assert [
        row[:6] for row in rows(jobs.report_personal_data(spark, tables))
    ] == sorted(expected)


def test_deduplicated_text_equals_original_minus_removed_ranges(spark, tables):
    texts = load_texts(tables)
    result = jobs.cut_repeated_passages(spark, tables).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        removed_offsets = {i for start, end in row.removed for i in range(start, end)}
        expected_text = "".join(
            c for i, c in enumerate(texts[row.doc_id]) if i not in removed_offsets
        )
        assert (row.text or "", row.n_removed_chars) == (
            expected_text,
            len(removed_offsets),
        )


def test_passage_deduplication_matches_brute_force(spark, tables):
    texts = dict(sorted(load_texts(tables).items()))
    expected = brute_force.remove_repeated_passages(list(texts.values()))
    assert not texts or expected != list(texts.values())
    result = jobs.cut_repeated_passages(spark, tables).selectExpr(
        "doc_id", "coalesce(text, '')"
    )
    assert_same_rows(result, zip(texts, expected))


def test_license_report_matches_brute_force(spark, tables):
    expected = [
        (doc_id, *brute_force.license_report(text, RULES))
        for doc_id, text in load_texts(tables).items()
    ]
    assert_same_rows(jobs.report_licenses(spark, tables), expected)


def test_quality_ledger_matches_brute_force_and_is_reused_across_policies(
    spark, tables, out
):
    metrics_by_doc = {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in load_texts(tables).items()
    }
    # The rules are arithmetic expressions that evaluate the same in SQL and Python.
    failed_rules = {
        doc_id: {
            name
            for name, condition in quality.RULES.items()
            if eval(condition, {}, metrics)
        }
        for doc_id, metrics in metrics_by_doc.items()
    }
    # Only the first job gets a valid input path, so later jobs must use the stored ledger.
    for policy, input_dir in [
        (quality.CURRENT_POLICY, tables),
        (quality.STRICT_POLICY, "nowhere"),
    ]:
        expected = [
            (
                *(doc_id, *list(metrics.values())[:5]),
                metrics["n_words"] < 50
                or 2 * metrics["n_repeat_words"] > metrics["n_words"],
                not failed_rules[doc_id] & policy.rules,
            )
            for doc_id, metrics in metrics_by_doc.items()
        ]
        report = jobs.report_quality(spark, input_dir, policy.version, out)
        assert [row[:8] for row in rows(report)] == sorted(expected)
    stored_metrics = spark.read.parquet(out).drop("failed_bits", "n_rules")
    assert_same_rows(
        stored_metrics,
        [(doc_id, *metrics.values()) for doc_id, metrics in metrics_by_doc.items()],
    )

    ablations = jobs.report_rule_ablations(spark, "nowhere", out).collect()
    assert bool(ablations) == bool(metrics_by_doc)
    for row in ablations:
        rules = quality.POLICIES[row.policy_version].rules
        assert row.n_regained == sum(
            names & rules == {row.rule} for names in failed_rules.values()
        )


def test_toxicity_report_matches_brute_force(spark, tables, monkeypatch):
    lexicons = []
    original_scorer = jobs.score_toxicity
    monkeypatch.setattr(
        jobs,
        "score_toxicity",
        lambda *args: lexicons.append(args[1]) or original_scorer(*args),
    )
    texts = load_texts(tables)
    result = jobs.report_toxicity(spark, tables).collect()
    reference = brute_force.ToxicityMatcher(
        lexicons[0].weights, lexicons[0].exceptions, folding.HOMOGLYPHS
    )
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        expected, terms = reference.assess(texts[row.doc_id])
        assert (row.score, row.terms) == (pytest.approx(expected), ",".join(terms))
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)


def test_jobs_run_from_the_command_line(spark, sample_dir, out):
    cli.main(
        ["report_rule_ablations", sample_dir("sf0.001"), "--result", out], COMMANDS
    )
    assert (
        spark.read.parquet(out).filter("rule = 'symbols' AND n_regained > 0").count()
        == 2
    )

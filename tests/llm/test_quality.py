from postsift.llm import jobs, quality
from tests.llm.corpus import collect_by_doc_id, documents, prose, words
from tests.support import frame, get_physical_plan, read_records

LINES = [prose(n, 1) for n in range(10)]

# Synthetic low-quality texts, with one failing example per rule.
FAILING_TEXTS = {
    "too_few_words": prose(0, 7, 7),
    "repeated_windows": f"{prose(0)} {prose(0)}",
    "too_many_words": prose(0, 10_001),
    "short_words": " ".join(word[:2] for word in words(0, 80)),
    "long_words": " ".join(word * 3 for word in words(0, 80)),
    "symbols": prose(0).replace(".", " ## ."),
    "ellipses": "... ".join(words(0, 80)),
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(words(0, 60))),
    "dominant_word": " again ".join(words(0, 60)),
    "shouting": prose(0).upper(),
    "digits": "12345 ".join(words(0, 60)),
    "braces": "{} ".join(words(0, 60)),
    "broken_encoding": prose(0).replace("a", "\ufffd"),
    "placeholder_text": f"Lorem Ipsum {prose(0)}",
    "repeated_lines": "\nHome.\n".join(LINES),
    "repeated_line_text": "\n".join([prose(0)] * 2),
    "bullet_lines": "\n".join(f"• {line}" for line in LINES),
    "ellipsis_lines": "\n".join(f"{line}.." for line in LINES),
    "unfinished_lines": "\n".join(line[:-1] for line in LINES),
}


def test_each_rule_sets_its_own_bit(spark):
    assert list(FAILING_TEXTS) == list(quality.RULES)
    docs = documents(spark, [*FAILING_TEXTS.values(), prose(0, 5), None, ""])
    *failing_bits, clean_bits, null_bits, empty_bits = collect_by_doc_id(
        quality.evaluate_rules(docs), "failed_bits"
    )
    assert all(bits >> bit_index & 1 for bit_index, bits in enumerate(failing_bits))
    assert (clean_bits, null_bits, empty_bits) == (0, 1, 1)


def test_policies_apply_to_stored_ledger_without_text(spark, out):
    texts = [
        prose(0),
        FAILING_TEXTS["repeated_lines"],
        FAILING_TEXTS["shouting"],
        "short.",
    ]
    quality.write_ledger(documents(spark, texts), out)
    ledger = spark.read.parquet(out)
    assert "text" not in ledger.columns
    kept_by_version = {
        v: collect_by_doc_id(quality.apply_policy(ledger, p), "kept")
        for v, p in quality.POLICIES.items()
    }
    assert kept_by_version == {1: [1, 1, 1, 0], 2: [1, 0, 0, 0], 3: [1, 1, 0, 0]}
    failed_rules = collect_by_doc_id(quality.apply_policy(ledger), "failed_rules")
    assert failed_rules == [[], [], ["shouting"], ["too_few_words", "dominant_word"]]


def test_new_rule_bit_is_backfilled_from_stored_metrics(spark, out, monkeypatch):
    quality.write_ledger(documents(spark, [prose(0, 5), prose(0, 6)]), out)
    new_bit = 1 << len(quality.RULES)
    monkeypatch.setitem(quality.RULES, "under_sixty_words", "n_words < 60")
    assert collect_by_doc_id(quality.read_ledger(spark, out), "failed_bits") == [
        new_bit,
        0,
    ]


def test_ablation_matches_reapplying_policy_without_each_rule(spark):
    records = [
        (n * 2_654_435_761 >> 7 & n * 40_503 & n * 97 & 0x4227, n) for n in range(300)
    ]
    ledger = frame(spark, "failed_bits long, n_words long", records)
    result = quality.ablate_rules(ledger, list(quality.POLICIES.values())).collect()
    assert len(result) == sum(len(policy.rules) for policy in quality.POLICIES.values())
    for row in result:
        mask, bit = (
            quality.POLICIES[row.policy_version].mask,
            quality.RULE_BITS[row.rule],
        )
        baseline, ablated = (
            [n for bits, n in records if not bits & m] for m in (mask, mask - bit)
        )
        assert (row.n_kept, row.n_regained) == (
            len(baseline),
            len(ablated) - len(baseline),
        )
        assert row.words_regained == sum(ablated) - sum(baseline)
        failing_bits = [bits for bits, _ in records if bits & bit]
        implied_bits = [
            b
            for b in quality.RULE_BITS.values()
            if all(bits & b & mask for bits in failing_bits)
        ]
        assert row.n_failed == len(failing_bits)
        assert row.always_with == (sum(implied_bits) - bit if failing_bits else None)


def test_filter_computes_metrics_once_and_matches_labels(spark, sample_dir):
    input_dir = sample_dir("sf0.01")
    filtered_df = quality.filter_by_policy(jobs.read_documents(spark, input_dir))
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    retained_ids = {row.doc_id for row in filtered_df.select("doc_id").collect()}
    long_doc_ids = {
        doc["doc_id"]
        for doc in read_records(input_dir, "documents")
        if len(doc["text"].split()) >= 50
    }
    labels = [
        row
        for row in read_records(input_dir, "labels")
        if row["doc_id"] in long_doc_ids
    ]
    assert sum(
        (row["doc_id"] in retained_ids) == row["quality"] for row in labels
    ) >= 0.99 * len(labels)

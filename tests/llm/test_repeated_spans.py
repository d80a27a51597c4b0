import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from postsift.llm.repeated_spans import SpanRule, remove_repeated_spans, sentence_bounds
from postsift.session import settings
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, documents, prose, words


def test_sentences_end_at_terminal_punctuation_and_newlines():
    text = ' Pi is 3.14, see a.b! "Really?" Yes...\n\nNo stop\n漢字。かな'
    expected = [
        "Pi is 3.14, see a.b! ",
        '"Really?" ',
        "Yes...\n\n",
        "No stop\n",
        "漢字。",
        "かな",
    ]
    assert [
        text[start:end] for start, end in pairwise(sentence_bounds(text))
    ] == expected
    assert sentence_bounds("") == [0] and sentence_bounds(" \n") == [2]


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(3, 1, 10**6)], ids=["default", "any three"]
)
def test_span_removal_matches_brute_force(spark, rule):
    rng = random.Random(1)
    sentence_pool = [prose(n, 1, rng.choice([1, 2, 6, 12, 18, 35])) for n in range(14)]
    docs = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(120)]
    expected = brute_force.remove_repeats(
        docs, rule.sentences, rule.min_words, rule.sure_words
    )
    assert 0.2 < sum(map(len, expected)) / sum(map(len, docs)) < 0.9

    result = remove_repeated_spans(
        documents(spark, [" ".join(doc) for doc in docs]), rule
    )
    assert [text.strip() for text in collect_by_doc_id(result, "text")] == [
        " ".join(doc) for doc in expected
    ]


def test_common_passage_is_retained_only_in_first_document(spark):
    passage = prose("passage", 6)
    whitespace_variant = passage.replace(". ", ".\n").replace(" ", " \t")
    texts = [
        f"{prose(n)}\n{whitespace_variant if n % 2 else passage}\n{prose(f'end{n}')}"
        for n in range(200)
    ]
    result = collect_by_doc_id(remove_repeated_spans(documents(spark, texts)), "text")
    assert result == [
        texts[0],
        *(f"{prose(n)}\n{prose(f'end{n}')}" for n in range(1, 200)),
    ]


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    passage = prose("passage", 4)
    suffix = prose("own", 4)
    columns = F.lit(None).cast("bigint").alias("doc_id"), F.lit(
        f"{passage} {suffix}"
    ).alias("text")
    docs = documents(spark, [passage]).union(
        spark.range(2_400, numPartitions=24).select(*columns)
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf_overrides):
        result = remove_repeated_spans(docs).filter("doc_id IS NULL")
        partition_counts = (
            result.groupBy(F.spark_partition_id(), "text").count().collect()
        )
    sizes = [row["count"] for row in partition_counts]
    assert {row.text for row in partition_counts} == {suffix}
    assert sum(sizes) == 2_400 and max(sizes) <= 2_400 / 4


def test_long_sentence_is_never_partially_removed(spark):
    clause = words("clause", 35)
    sentences = [
        " ".join([*words(n, n - 35), *clause]) + "." for n in (49, 50, 51, 400)
    ]
    result = collect_by_doc_id(
        remove_repeated_spans(documents(spark, sentences * 2)), "text"
    )
    assert result == [*sentences, "", "", "", ""]


def test_run_on_words_enables_deduplication_of_unpunctuated_text(spark):
    passages = [words(f"passage{n}", 51) for n in range(100)]
    contexts = [
        ([f"a{n}x{m}" for m in range(n % 40)], [f"b{n}"] * (n % 3)) for n in range(200)
    ]
    texts = [
        " ".join([*prefix, *passages[n % 100], *suffix])
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    rule = SpanRule(run_on_words=50)
    result = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts), rule), "text"
    )
    assert result[:100] == texts[:100]
    for text, deduplicated, (prefix, suffix) in zip(
        texts[100:], result[100:], contexts[100:]
    ):
        assert len(deduplicated.split()) <= len(text.split()) - 30
        assert [
            word for word in deduplicated.split() if not word.isalpha()
        ] == prefix + suffix


def test_keeps_first_occurrence_of_passage_repeated_within_document(spark):
    passage = prose("turn", 5)
    result = remove_repeated_spans(
        documents(spark, [f"{passage} " * 2_000 + prose("end")])
    ).first()
    assert result.text == f"{passage} {prose('end')}"
    assert (result.n_removed_sentences, len(result.removed)) == (5 * 1_999, 1)


def test_short_repeated_phrases_are_preserved(spark):
    texts = [f"{prose(n)} Yes. No. Maybe so. Thank you." for n in range(3)]
    texts += [
        " ".join([f"a{n}", *words("idiom", 19), *words(n, 60)]) for n in range(3, 30)
    ]
    assert (
        collect_by_doc_id(remove_repeated_spans(documents(spark, texts)), "text")
        == texts
    )

"""Compare periodic run detection with brute force. All test texts are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsift.llm import jobs
from postsift.llm.periodic_runs import RunSearch, z_function
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, documents, prose, words
from tests.support import assert_same_rows, read_records, rows


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_summary(doc_id: int, text_words: list[str]) -> tuple:
    runs = brute_force.find_periodic_runs(text_words)
    retained_words = brute_force.remove_runs(text_words, runs)
    start, period, length = min(runs, key=lambda run: -run[2], default=[None] * 3)
    serialized_runs = "".join(
        f"{run_start},{run_length},{run_period}\n"
        for run_start, run_period, run_length in runs
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, " ".join(retained_words))
    )
    longest_run = start, length, period, period and 1000 * length // period
    return (
        doc_id,
        len(runs),
        *longest_run,
        *digests,
        len(text_words) - len(retained_words),
    )


def nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate a word list with nested, overlapping and interrupted runs."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = nested_repeats(rng, depth - 1)
    run = (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]
    return nested_repeats(rng, rng.randrange(depth))[:20] + run


@given(st.lists(st.integers(0, 1), max_size=30))
def test_z_function_returns_longest_common_prefix_lengths(items):
    def common_prefix_length(offset: int) -> int:
        return max(
            n for n in range(len(items) + 1) if items[offset : offset + n] == items[:n]
        )

    assert z_function(items, 35) == [0, *map(common_prefix_length, range(1, 35))]


@pytest.mark.parametrize(
    "search",
    [RunSearch(), RunSearch(tile_words=1), RunSearch(2, 1, 7), RunSearch(3, 20, 40)],
    ids=str,
)
def test_runs_match_brute_force_at_any_tile_size(spark, search):
    rng = random.Random(0)
    texts = [list(letters) for letters in product("ab", repeat=9)]
    texts += [nested_repeats(rng, rng.randint(1, 3)) for _ in range(300)]
    texts += [rng.choices("aab", k=200) for _ in range(50)]
    result = (
        search.collapse(documents(spark, map(" ".join, texts)))
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, result, strict=True):
        expected = brute_force.find_periodic_runs(
            text, search.min_repeats, search.min_words
        )
        assert [tuple(run) for run in row.runs] == expected
        assert row.collapsed.split() == brute_force.remove_runs(text, expected)


def test_run_fragments_are_merged_across_tiles(either):
    text = (
        words("head", 500)
        + words("unit", 37) * 400
        + ["x"] * 20_000
        + words("wide", 9000) * 4
    )
    docs = documents(either, [" ".join(text)])
    search = RunSearch(tile_words=1000)
    assert search.fragments(docs).filter("period = 37 AND start < 15000").count() >= 14
    (runs,) = collect_by_doc_id(search.collapse(docs), "runs")
    expected = [(500, 37, 14_800), (15_300, 1, 20_000), (35_300, 9000, 36_000)]
    assert [tuple(run.values()) for run in runs] == expected


def test_collapse_preserves_whitespace_and_short_repeats(spark):
    texts = {
        " Né:\n\nha\tha ha  ha\nha ha\n\nend \n": " Né:\n\nha\n\nend \n",
        "a b a b a b a b a": "a b",
        "no no no no no": "no no no no no",
        "a b c a b c a b c a b": "a b c a b c a b c a b",
        "Ha ha ha ha ha ha": "Ha ha ha ha ha ha",
        " ".join("aaaaaaaa"): " ".join("aaaaaaaa"),
        None: "",
    }
    assert collect_by_doc_id(
        RunSearch().collapse(documents(spark, texts)), "collapsed"
    ) == [*texts.values()]


def test_prose_yields_no_fragments_and_duplicate_texts_share_runs(spark):
    assert (
        RunSearch()
        .fragments(documents(spark, [prose(n, 50) for n in range(50)]))
        .isEmpty()
    )
    duplicates = spark.range(20_000).select(F.lit("go on " * 9).alias("text"))
    assert RunSearch().runs(duplicates).count() == 1
    assert rows(RunSearch().collapse(duplicates).groupBy("collapsed").count()) == [
        ("go on ", 20_000)
    ]


def test_summaries_match_brute_force(spark, tables):
    expected = [
        expected_summary(d["doc_id"], words_of(d["text"]))
        for d in read_records(tables, "documents")
    ]
    assert_same_rows(jobs.summarise_runs(jobs.read_documents(spark, tables)), expected)
    dropped_counts = jobs.collapse_repetitions(spark, tables).select(
        "doc_id", "n_dropped_words"
    )
    assert_same_rows(dropped_counts, [(row[0], row[-1]) for row in expected])


def test_rejects_invalid_min_repeats():
    with pytest.raises(ValueError, match="min_repeats"):
        RunSearch(min_repeats=1)

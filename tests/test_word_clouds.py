"""Tests for word clouds, using small hand-checked examples and randomly generated texts."""

import random

import pytest

from postsift.operators import word_clouds
from postsift.plans import clouds, clouds_sql
from tests.support import assert_matches_sql, assert_same_rows, frame, rows


def test_normalises_case_possessives_and_plurals(spark, data):
    texts = [
        "Job job job jobs boss 2023 the engineer's",
        "TIPS Tips bos Nurses Nurses nurse",
    ]
    data.add("posts", [{"id": n, "text": text} for n, text in enumerate(texts)])
    assert rows(clouds.word_frequencies(spark, data.path)) == [
        ("bos", "bos", 1),
        ("boss", "boss", 1),
        ("engineer", "engineer", 1),
        ("job", "job", 4),
        ("nurse", "Nurse", 3),
        ("tips", "TIPS", 2),
    ]


def test_collocation_count_is_subtracted_from_both_unigrams(spark, data):
    texts = ["cover 12 letter"] * 20 + ["letter"] * 5 + [f"w{n}" for n in range(100)]
    data.add("posts", [{"id": n, "text": text} for n, text in enumerate(texts)])
    cloud = clouds.corpus_word_cloud(spark, data.path, max_words=3).drop("word")
    assert rows(cloud) == [
        ("cover letter", 20, 1.0),
        ("letter", 5, 0.25),
        ("w0", 1, 0.05),
    ]


@pytest.mark.parametrize("hits_per_band", [1, 2, 4, word_clouds.HITS_PER_BAND])
def test_hit_spelling_counts_match_concatenated_text(either, hits_per_band):
    texts = ["night", None, "42", "shift and", "day shifts", "", "day"]
    stop_words = frame(either, "word string", [("AND",)])
    hits = frame(
        either,
        "page int, rank int, text string",
        [(1, *hit) for hit in enumerate(texts)],
    )
    concatenated_df = frame(
        either, "page int, text string", [(1, " ".join(filter(None, texts)))]
    )
    assert_same_rows(
        word_clouds.count_hit_spellings(hits, stop_words, ["page"], hits_per_band),
        word_clouds.count_spellings(concatenated_df, stop_words, ["page"]),
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_significant_bigrams_are_not_pruned(spark, data, seed):
    """Words that mostly occur alone form bigrams that are significantly rarer than expected."""
    rng, posts = random.Random(seed), []
    for author in range(60):
        words = rng.sample("abcdefghij", rng.randint(1, 7))
        texts = rng.choices(words, k=rng.choice([3, 30, 150, 600]))
        texts += [" ".join(rng.choices(words, k=2)) for _ in range(4)]
        posts += [
            (n, None, author, text) for n, text in enumerate(texts, start=len(posts))
        ]
    data.add("posts", posts).add("stop_words", [])
    result = clouds.author_word_clouds(spark, data.path)
    assert_matches_sql(result, data.path, clouds_sql.AUTHOR_CLOUDS)
    assert result.filter("freq = 1 AND term LIKE '% %'").count() > 10

"""Tests for column functions, using hand-computed and generated cases."""

import fnmatch
import random
import time
from itertools import product

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsift.functions import (
    edits,
    patterns,
    proximity,
    scoring,
    symbols,
    text,
    times,
    vectors,
)
from postsift.operators.feed import with_parsed_place
from tests import brute_force
from tests.support import frame, rows


def evaluate(spark, ddl: str, inputs, function) -> list:
    df = frame(
        spark, ddl, [row if isinstance(row, tuple) else (row,) for row in inputs]
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def generate_words(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(word)
        for n in range(max_length + 1)
        for word in product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize(
    "function, given_text, expected",
    [
        (
            text.standard_tokens,
            "We're HIRING @Acme_Co: full-time, $85,000.50 ___ C++",
            "we're hiring acme_co full time 85,000.50 c",
        ),
        (text.standard_tokens, "a1" * 50_000, "a1" * 50_000),
        (text.standard_tokens, "_" * 200_000 + " _a_", "_a_"),
        (text.whitespace_tokens, " #Job,　a b\u001cEnd ", "#job, a b end"),
        (
            text.extract_hashtags,
            "#Job #résumé a#b ##x #1 #a_b #a-b # #求人 #ré",
            "#Job #résumé #b #x #1 #a_b #a #求人 #re",
        ),
        (
            text.cloud_words,
            "Bo's 2023 7's b's's it'S dogs' x1 ²",
            "Bo b's it dogs' x1 ²",
        ),
    ],
    ids=[
        "tokens",
        "long token",
        "underscores",
        "white space",
        "hashtags",
        "cloud words",
    ],
)
def test_tokenizers_return_expected_tokens(spark, function, given_text, expected):
    assert evaluate(spark, "t string", [given_text, None], function) == [
        expected.split(" "),
        None,
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aÉ́求1٢_'’.,;:#- ", max_size=14), min_size=60, max_size=60))
def test_linear_time_token_regex_matches_reference(spark, texts):
    expected = [brute_force.tokens(sample) for sample in texts]
    assert evaluate(spark, "t string", texts, text.standard_tokens) == expected


def test_timestamps_round_trip_through_parse_and_format(either):
    stored = [
        "2024-02-09 01:00:00+05:30",
        "2024-09-29 02:50:00+00:00",
        "2023-02-29 01:00:00+00:00",
    ]
    actual = evaluate(
        either,
        "t string",
        stored,
        lambda t: times.format_created_at(times.parse_created_at(t)),
    )
    assert actual == ["2024-02-08 19:30:00+00:00", stored[1], "None"]


def test_place_json_allows_duplicate_keys(spark):
    places = frame(spark, "place string", [('{"place_id": "a", "place_id": "b"}',)])
    assert rows(with_parsed_place(places, "place")) == [(True, "b", None)]


def test_one_byte_length_quantization(spark):
    lengths = [1, 24, 40, 41, 42, 100, 1000]
    quantized = evaluate(spark, "n bigint", lengths, scoring.one_byte_length)
    assert quantized == [1, 24, 40, 40, 42, 96, 984]


def test_mean_pooling_ignores_padding(spark):
    states = [
        ([[1, 2], [3, 4]], [1, 1]),
        ([[9, 9], [1, 2], [3, 4], [9, 9]], [0, 1, 1, 0]),
        ([[1, 2]], [0]),
    ]
    ddl = "hidden array<array<float>>, mask array<int>"
    pooled = evaluate(
        spark, ddl, states, lambda hidden, mask: vectors.mean_pool(hidden, mask, 2)
    )
    assert pooled == [[2, 3], [2, 3], [0, 0]]


def test_edit_distance_and_blocking_keys_match_brute_force(spark):
    rng = random.Random(0)

    def add_typo(word: str) -> str:
        pos = rng.randrange(len(word))
        head, tail = word[:pos], word[pos:]
        return head + rng.choice(
            ["x" + tail, tail[1:], "x" + tail[1:], tail[1::-1] + tail[2:]]
        )

    pairs = list(product(generate_words("ab𝐇", 4), repeat=2))
    for word in (
        "".join(rng.choices("abcdé", k=rng.randint(4, 10))) for _ in range(3000)
    ):
        pairs += [
            (word, add_typo(add_typo(word))),
            (word, add_typo(add_typo(add_typo(word)))),
        ]

    def compare(a, b):
        overlap = F.arrays_overlap(edits.blocking_keys(a), edits.blocking_keys(b))
        return F.struct(edits.edit_distance(a, b), overlap)

    for pair, (distance, overlap) in zip(
        pairs, evaluate(spark, "a string, b string", pairs, compare)
    ):
        expected = brute_force.edit_distance(*pair)
        assert distance == (expected if expected <= 2 else None), pair
        assert overlap or expected > 2, pair


def test_phrase_frequencies_match_brute_force(spark):
    rng, cases, expected = random.Random(0), [], []
    for _ in range(1500):
        is_long = rng.random() < 0.02
        tokens = rng.choices("abcx", k=400 if is_long else rng.randint(1, 12))
        phrase = rng.choices(tokens, k=rng.randint(1, 2 if is_long else 4))
        slop = rng.choice([0, 1, 2, 3, 5, 2**31 - 1])
        cases.append(
            ([[pos for pos, t in enumerate(tokens) if t == w] for w in phrase], slop)
        )
        expected += [
            brute_force.sloppy_frequency(tokens, phrase, limit) for limit in (slop, 0)
        ]

    def compute_frequencies(positions, slop):
        return F.array(
            proximity.sloppy_frequency(positions, slop),
            proximity.phrase_frequency(positions),
        )

    actual = evaluate(
        spark, "places array<array<int>>, slop int", cases, compute_frequencies
    )
    assert [tf for pair in actual for tf in pair] == pytest.approx(expected)


@pytest.mark.parametrize(
    "fairs", [[0], [2500], range(2500), range(0, 5000, 2)], ids=str
)
def test_large_slop_on_long_repetitive_post_finishes_quickly(spark, fairs):
    job_positions = sorted({*range(5000)} - {*fairs})
    start_time = time.monotonic()
    cases = [([job_positions, job_positions, list(fairs)], 5000)]
    (tf,) = evaluate(
        spark, "places array<array<int>>, slop int", cases, proximity.sloppy_frequency
    )
    assert tf > 5 and time.monotonic() - start_time < 10


def has_required_grams(term, literals):
    return (
        F.size(F.array_except(patterns.required_ngrams(literals), patterns.grams(term)))
        == 0
    )


def has_a_choice(term, pattern):
    return F.exists(
        patterns.regex_literal_alternatives(pattern),
        lambda literals: has_required_grams(term, literals),
    )


def test_symbol_tokenizer_emits_symbols_and_limits_other_token_lengths(spark):
    parts = [*"転ひカ_a1.' ℹ©#🚀👩🇩🇪\u200d\ufe0f\u0301\U0001f3fd", "É" * 130, "𝐇" * 130]
    rng = random.Random(0)
    cases = ["".join(rng.choices(parts, k=8)) for _ in range(3000)] + [
        "\u200d".join("🚀" * 200)
    ]
    actual = evaluate(
        spark, "text string", ["転職 🚀🚀Job", *cases], symbols.symbol_tokens
    )
    assert actual == [
        ["転", "職", "🚀", "🚀", "job"],
        *map(brute_force.symbol_tokens, cases),
    ]


def test_wildcard_matching_agrees_with_fnmatch(spark):
    cases = list(product(generate_words("a.𝐇", 4), generate_words("a.*?", 4)))
    cases.append(("a" * 20_000, "*a*a*a*a*a*b"))

    def matches(term, pattern):
        full_match = F.regexp_like(term, patterns.wildcard_to_regex(pattern))
        return full_match & has_required_grams(
            term, patterns.wildcard_literals(pattern)
        )

    expected = [fnmatch.fnmatchcase(*case) for case in cases]
    assert evaluate(spark, "term string, pattern string", cases, matches) == expected


def test_regex_matches_whole_terms_and_tolerates_invalid_patterns(spark):
    valid = ["ab?", "ab*c", "ab{0,1}", "ab+", "a|bc", "(ab)?c", "[ab]+", "a.c", ""]
    valid += [
        "a(b)|(c)a",
        "(a|b)c",
        "((a|b)c?)*",
        "(?i)AB",
        r"\x61b",
        "^ab$",
        "[|a]b",
        "[]a]b",
    ]
    valid += [
        "[^b]b{0}c",
        r"\w\p{L}c",
        "a+?b",
        "(?:ab){0,}c",
        r"a\.?b",
        "[[:alpha:]]b",
        "a()*",
    ]
    cases = list(product(generate_words("abc", 3), valid))
    expected = [bool(regex.fullmatch(pattern, term)) for term, pattern in cases]
    invalid_cases = [("ab", pattern) for pattern in ("a(b", "a)(b", "[b-a]", "*ab")]

    def matches(term, pattern):
        return has_a_choice(term, pattern) & patterns.fits_regex(term, pattern)

    actual = evaluate(
        spark, "term string, pattern string", cases + invalid_cases, matches
    )
    assert actual == expected + [False] * len(invalid_cases)


def test_ngram_prefilter_has_no_false_negatives_for_nested_regexes(spark):
    rng = random.Random(3)
    atoms = {
        "a": "a",
        "b": "b",
        "c": "c",
        "é": "é",
        ".": "z",
        "[|(]": "(",
        r"\|": "|",
        r"\d": "7",
    }
    repeats = {
        "": (1, 1),
        "?": (0, 1),
        "*": (0, 2),
        "+?": (1, 2),
        "{2}": (2, 2),
        "{0,2}": (0, 2),
    }

    def generate_regex(depth: int) -> tuple[str, list[str]]:
        """Return a random pattern and sample terms that match it."""
        branches = [generate_branch(depth) for _ in range(rng.randint(1, 3))]
        return "|".join(text for text, _ in branches), [
            t for _, terms in branches for t in terms
        ]

    def generate_branch(depth: int) -> tuple[str, list[str]]:
        branch, terms = "", [""] * 2
        for _ in range(rng.randint(0, 3)):
            atom, matches = rng.choice([*atoms.items()])
            if depth and rng.random() < 0.5:
                atom, matches = generate_regex(depth - 1)
                atom = rng.choice(["(", "(?:"]) + atom + ")"
            quantifier = rng.choice([*repeats, *[""] * 9])
            branch += atom + quantifier
            counts = (rng.randint(*repeats[quantifier]) for _ in terms)
            terms = [
                term + "".join(rng.choices(matches, k=n))
                for term, n in zip(terms, counts)
            ]
        return branch, terms

    samples = [generate_regex(depth % 5) for depth in range(1000)]
    samples += [
        ("(a|b|c)" * 12, ["abc" * 4]),
        (f"x({'|'.join(map(str, range(99)))})", ["x42"]),
    ]
    cases = [(term, pattern) for pattern, terms in samples for term in terms]
    for predicate in (patterns.fits_regex, has_a_choice):
        actual = evaluate(spark, "term string, pattern string", cases, predicate)
        assert [case for case, is_match in zip(cases, actual) if not is_match] == []

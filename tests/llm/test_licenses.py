import random
import re

import pytest

from postsift.llm.license_rules import RULES, parse_rules
from postsift.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id, documents
from tests.support import get_physical_plan

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    """GNU General Public License as published by
     * the Free Software Foundation; either version 2""": [
        "gpl-2.0"
    ],
    "BSD-3-Clause or GPLv2. All Rights Reserved!": [
        "bsd-3-clause",
        "gpl-2.0",
        "reserved",
    ],
    "Tous droits réservés. Alle Rechte vorbehalten.": ["reserved", "reserved"],
    "Send me a cc by email. I saw an MIT license plate.": [],
    "This is not licensed under the GPL.": [],
    "Kaffee mit Milch, the general public, licensed drivers": [],
}


def generate_matching_text(pattern: str) -> str:
    """Build text matching the pattern, using first alternatives, optional parts and minimum repetitions."""
    text = pattern.replace("[cs]", "s").replace(r"\S+", "x").replace(r"\w*", "")
    group_regex = re.compile(r"\(([^()|]*)[^()]*\)(?:\{(\d+),\d+\})?")
    while group_regex.search(text):
        text = group_regex.sub(lambda match: match[1] * int(match[2] or 1), text)
    return text.replace("?", "").replace(".", "’")


def test_notices_get_most_specific_label(spark):
    result = collect_by_doc_id(scan_licenses(documents(spark, NOTICES)), "detections")
    assert (
        dict(zip(NOTICES, ([d["label"] for d in detections] for detections in result)))
        == NOTICES
    )


def test_every_rule_passes_keyword_prefilter_and_matches(spark):
    assert len(RULES) >= 200
    examples = [generate_matching_text(rule.pattern) for rule in RULES]
    matches = collect_by_doc_id(scan_licenses(documents(spark, examples)), "matches")
    assert [
        e for i, e in enumerate(examples) if i not in {m["rule"] for m in matches[i]}
    ] == []


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(0)
    examples = [generate_matching_text(rule.pattern).split() for rule in RULES]
    short_examples = [example for example in examples if len(example) < 7]
    texts = [
        " ".join(
            word
            for e in rng.choices(short_examples, k=12)
            for word in e[rng.random() < 0.3 :]
        )
        for _ in range(80)
    ]
    result = collect_by_doc_id(scan_licenses(documents(spark, texts)), "detections")
    for text, detections in zip(texts, result):
        expected = brute_force.detect_licenses(text, RULES)
        assert [(d["start"], d["end"], d["label"]) for d in detections] == expected


def test_priority_resolves_ties_and_partial_overlaps(spark):
    rules = parse_rules(1, "first b b c\n second a a b\n tied b b c\n long x x b c")
    result = collect_by_doc_id(
        scan_licenses(documents(spark, ["a b c", "a b", "x b c"]), rules), "detections"
    )
    assert [[d["label"] for d in detections] for detections in result] == [
        ["first"],
        ["second"],
        ["long"],
    ]


def test_dense_notices_are_all_detected_without_python_udfs(spark):
    scanned = scan_licenses(documents(spark, ["cc by " * 20_000]).repartition(1))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned))
    assert scanned.selectExpr("size(detections)").first()[0] == 20_000


def test_signature_must_start_with_a_word():
    with pytest.raises(ValueError, match="must start"):
        parse_rules(1, "label key (the )?key")


def test_long_rule_matches_and_suppresses_nested_matches(spark):
    rules = parse_rules(1, "short a a\n long start start( \\S+){90,100} end")
    texts = [f"start{' a' * count} end" for count in (100, 101)]
    result = collect_by_doc_id(
        scan_licenses(documents(spark, texts), rules), "detections"
    )
    assert [[d["label"] for d in detections] for detections in result] == [
        ["long"],
        ["short"] * 101,
    ]


@pytest.mark.parametrize(
    "signature, words",
    [
        ("a b", 2),
        ("(a|b c d)( e)?", 4),
        (r"a( \S+( x)?){2,3}", 7),
        (r"a b[ -]c\s.(?= d)", 6),
    ],
)
def test_max_words_is_derived_from_pattern(signature, words):
    assert parse_rules(1, f"label a {signature}")[0].max_words == words


@pytest.mark.parametrize(
    "signature", ["a .* b", r"a( \S+)+ b", "a [^x]{2,}", r"a (b c) \1"]
)
def test_rejects_unbounded_pattern(signature):
    with pytest.raises(ValueError, match="give each gap a limit"):
        parse_rules(1, f"label a {signature}")

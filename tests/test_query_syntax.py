"""Tests for parsing query strings into clauses."""

from contextlib import suppress

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsift.functions.query_syntax import CLAUSE_TYPE, parse_clauses


def format_parsed_query(text: str) -> str:
    """Parse a query and format its clauses with explicit +/- prefixes, fields and parentheses."""
    clauses = parse_clauses(text)

    def format_clause(clause: dict) -> str:
        prefix = {"must": "+", "must_not": "-", "should": ""}[clause["occur"]]
        if clause["kind"] == "group":
            return f"{prefix}({format_children(clause['number'])})"
        return prefix + ":".join(filter(None, [clause["field"], clause["operand"]]))

    def format_children(parent: int | None) -> str:
        return " ".join(
            format_clause(clause) for clause in clauses if clause["parent"] == parent
        )

    return format_children(None)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("  ", ""),
        ("a b", "a b"),
        ("a AND b", "+a +b"),
        ("a && b || c", "+a +b c"),
        ("a OR b AND c", "a +b +c"),
        ("-a AND b", "-a +b"),
        ("a AND NOT b", "+a -b"),
        ("a NOT b !c +d", "a -b -c +d"),
        ("a and ANDROID NOTE OR-else", "a and ANDROID NOTE OR-else"),
        ("a AND (b OR (c -d)) e", "+a +(b (c -d)) e"),
        ("(a b) AND c", "+(a b) +c"),
        ("Hashtags:(a Context:b) c", "(hashtags:a text:b) c"),
        ("nurse - night", "nurse - night"),
        ("full-time C++", "full-time C++"),
        (r"a\:b \(c\) \AND", "a:b (c) AND"),
    ],
)
def test_parses_boolean_operators(text, expected):
    assert format_parsed_query(text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("job^2.5", {"kind": "term", "boost": 2.5}),
        ('"job fair"', {"kind": "near", "operand": "job fair", "slop": None}),
        ('"job fair"^2~3', {"kind": "near", "slop": 3, "boost": 2}),
        ("hirng~", {"kind": "fuzzy", "max_edits": None}),
        ("hirng~0", {"kind": "fuzzy", "max_edits": 0}),
        ("hirng~1^4", {"kind": "fuzzy", "max_edits": 1, "boost": 4}),
        ("hirng~0.8", {"kind": "fuzzy", "max_edits": 1}),
        ("hir*", {"kind": "prefix", "operand": "hir"}),
        (r"hir\*", {"kind": "term", "operand": "hir*"}),
        ("*ir?ng", {"kind": "wildcard", "operand": "*ir?ng"}),
        (r"h?r\*", {"kind": "wildcard", "operand": None}),
        ("/jobs?/", {"kind": "regex", "operand": "jobs?"}),
        (
            "[a TO c}",
            {"upper_bound": "c", "include_lower": True, "include_upper": False},
        ),
        ('{* TO "c d"]', {"kind": "range", "operand": None, "upper_bound": "c d"}),
        ("*:*", {"kind": "all"}),
        ("(a b)^3", {"kind": "group", "boost": 3}),
    ],
)
def test_parses_each_clause_kind(text, expected):
    assert expected.items() <= parse_clauses(text)[0].items()


@pytest.mark.parametrize(
    "text",
    [
        '"open',
        "(a",
        "a)",
        "()",
        "AND a",
        "a OR",
        "a AND OR b",
        "+",
        "a^",
        "a:",
        "[a b]",
        "\\",
    ],
)
def test_rejects_invalid_syntax(text):
    with pytest.raises(ValueError):
        parse_clauses(text)


@settings(max_examples=500, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([*'ab9 +-!():^[]"{}~*?\\/.', " AND ", " TO ", "9" * 30]))
)
def test_arbitrary_text_parses_or_raises_value_error(fragments):
    clauses = []
    with suppress(ValueError):
        clauses = parse_clauses("".join(fragments))
    assert len(pa.array(clauses, CLAUSE_TYPE)) == len(clauses)

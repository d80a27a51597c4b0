"""Parse a query string into clause rows. All matching is done separately in Spark.

Supported syntax: ``word``, ``"a phrase"``, ``"close words"~3``, ``wrod~1``, ``pre*``,
``w?ld*card``, ``/regex/``, ``[low TO high}``, ``*:*``, ``field:clause``, ``clause^2``, ``(group)``,
the modifiers ``+ - !``, the boolean operators ``AND OR NOT`` or ``&& ||``, and backslash escapes.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CLAUSE_TYPE = pa.struct(
    {
        "number": pa.int32(),
        "parent": pa.int32(),
        "occur": pa.string(),
        "kind": pa.string(),
        "field": pa.string(),
        "operand": pa.string(),
        "boost": pa.float64(),
        "slop": pa.int32(),
        "max_edits": pa.int32(),
        "upper_bound": pa.string(),
        "include_lower": pa.bool_(),
        "include_upper": pa.bool_(),
    }
)
PARSED_QUERY_TYPE = pa.struct({"clauses": pa.list_(CLAUSE_TYPE), "error": pa.string()})

# Maps lowercase field aliases to canonical field names.
FIELD_ALIASES = {"context": "text"}

_TERM_CHAR = r"""(?:\\.|[^\s+\-!():^\[\]"{}~\\/])"""
_WORD = rf"{_TERM_CHAR}(?:{_TERM_CHAR}|[+-])*+"
_WORD_END = rf"(?!{_TERM_CHAR}|[+-])"
_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_RANGE_BOUND = r"""(?:"(?:\\.|[^"\\])*"|[^\s\]}]+)"""
_SUFFIXES = rf"(?P<suffixes>(?:\s*(?:~(?:{_NUMBER})?|\^{_NUMBER}))*)"
_GROUP_CLOSE = re.compile(rf"\s*\){_SUFFIXES}")
_CLAUSE = re.compile(
    rf"""\s*(?:(?P<joint>AND|OR|&&|\|\|){_WORD_END}\s*)?+
    (?:(?P<sign>[-+!](?!\s)|NOT{_WORD_END})\s*)?+
    (?:(?P<field>{_WORD})\s*:\s*)?+
    (?:(?P<open>\()
      |(?:"(?P<phrase>(?:\\.|[^"\\])*)"
         |/(?P<regex>(?:\\.|[^/\\])*)/
         |(?P<from>[\[{{])\s*(?P<low>{_RANGE_BOUND})\s+TO\s+(?P<high>{_RANGE_BOUND})\s*(?P<to>[\]}}])
         |(?!(?:AND|OR|NOT|&&|\|\|){_WORD_END})(?P<word>{_WORD}|[-+!](?=\s))
       ){_SUFFIXES})""",
    re.VERBOSE | re.DOTALL,
)
_INT_MAX = 2**31 - 1
_PLAIN_QUERY = r"\A *+(?:(?!(?:AND|OR|NOT)(?: |\z))[\p{L}\p{M}\p{N}_#@'’.,]++ *+)*+\z"


def is_plain_query(text: Column | str) -> Column:
    """Return true only if the query has no operators and is thus equivalent to its tokens."""
    return F.regexp_like(text, F.lit(_PLAIN_QUERY))


def parse_query(text: Column | str) -> Column:
    """Parse a query into ``struct(clauses, error)``, where ``error`` describes any syntax error."""
    return F.arrow_udf(_parse_query_batch, from_arrow_type(PARSED_QUERY_TYPE))(text)


def _parse_query_batch(texts: pa.Array) -> pa.Array:
    def iter_results() -> Iterator[dict]:
        for text in texts.to_pylist():
            try:
                yield {"clauses": parse_clauses(text or "")}
            except ValueError as error:
                yield {"error": str(error)}

    return pa.array(iter_results(), PARSED_QUERY_TYPE)


def parse_clauses(text: str) -> list[dict]:
    """Parse a query into clauses numbered in input order. Raises ``ValueError`` on bad syntax."""
    clauses, group_stack, last_clause = [], [], None
    pos, end = 0, len(text.rstrip())
    while pos < end:
        if group_stack and last_clause and (match := _GROUP_CLOSE.match(text, pos)):
            last_clause = group_stack.pop()
            last_clause["boost"] = _parse_suffix(match, "^")
        elif (match := _CLAUSE.match(text, pos)) and (
            last_clause or not match["joint"]
        ):
            is_and = match["joint"] in ("AND", "&&")
            if is_and and last_clause["occur"] == "should":
                last_clause["occur"] = "must"
            parent = group_stack[-1] if group_stack else {}
            field = match["field"] and _unescape(match["field"]).lower()
            default_occur = "must" if is_and else "should"
            last_clause = {
                "number": len(clauses),
                "parent": parent.get("number"),
                "occur": {None: default_occur, "+": "must"}.get(
                    match["sign"], "must_not"
                ),
                "field": FIELD_ALIASES.get(field, field) or parent.get("field"),
                **_parse_operation(match),
            }
            clauses.append(last_clause)
            if match["open"]:
                group_stack.append(last_clause)
                last_clause = None
        else:
            raise ValueError(f"cannot read the query from character {pos}")
        pos = match.end()
    if group_stack:
        raise ValueError("a bracket is never closed")
    return clauses


def _parse_operation(match: re.Match) -> dict:
    """Return a clause's ``kind`` and the fields specific to that kind."""
    if match["open"]:
        return {"kind": "group"}
    boost = {"boost": _parse_suffix(match, "^")}
    distance = _parse_suffix(match, "~")
    int_distance = None if distance is None else int(min(distance, _INT_MAX))
    if match["phrase"] is not None:
        return {
            "kind": "near",
            "operand": _unescape(match["phrase"]),
            "slop": int_distance,
            **boost,
        }
    if match["regex"] is not None:
        return {"kind": "regex", "operand": match["regex"], **boost}
    if match["from"]:
        raw_bounds = match.group("low", "high")
        low, high = (
            None if bound == "*" else _unescape(bound.strip('"'))
            for bound in raw_bounds
        )
        inclusivity = {
            "include_lower": match["from"] == "[",
            "include_upper": match["to"] == "]",
        }
        return {
            "kind": "range",
            "operand": low,
            "upper_bound": high,
            **inclusivity,
            **boost,
        }
    word = _unescape(match["word"])
    wildcards = re.sub(r"\\.|[^*?]", "", match["word"], flags=re.DOTALL)
    if match["field"] == match["word"] == "*":
        return {"kind": "all", **boost}
    if wildcards == "*" and re.search(r"(?<!\\)\*\Z", match["word"]):
        return {"kind": "prefix", "operand": word[:-1], **boost}
    if wildcards:
        # Tokens never contain "*" or "?", so a pattern that escapes either one matches nothing.
        can_match = len(wildcards) == word.count("*") + word.count("?")
        return {"kind": "wildcard", "operand": word if can_match else None, **boost}
    if "~" in match["suffixes"]:
        # A value between 0 and 1 is a minimum similarity: the fraction of the word left unedited.
        max_edits = (
            int((1 - distance) * len(word) + 1e-9)
            if distance and distance < 1
            else int_distance
        )
        return {"kind": "fuzzy", "operand": word, "max_edits": max_edits, **boost}
    return {"kind": "term", "operand": word, **boost}


def _parse_suffix(match: re.Match, operator: str) -> float | None:
    number_match = re.search(rf"\{operator}({_NUMBER})", match["suffixes"])
    return float(number_match[1]) if number_match else None


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

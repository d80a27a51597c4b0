"""Licence detection with prioritized signature rules, using only built-in Spark functions.

The scan is a single per-row expression, so it needs no shuffle. A keyword prefilter (a set
intersection) lets most texts skip signature matching entirely. For the rest, a rule is evaluated
only where one of its first words occurs, and each match is compared only with its neighbours, so
the running time stays linear.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.binding import let
from postsift.llm.columns import sanitize_text, with_struct_fields
from postsift.llm.license_rules import RULES, Rule

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = """array<struct<priority: int, label: string, score: double, keywords: array<string>,
    first_words: array<string>, pattern: string, max_words: int>>"""


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all rule ``matches``, and the ``detections`` left after resolving overlaps.

    The full text is tokenized into runs of digits, letters and non-ASCII characters, with A to Z
    lower-cased. Both arrays contain ``start, end, rule, label, score`` structs in text order. Word
    positions are zero-based, ends are exclusive, and ``rule`` is the index into ``rules``. A match
    contained in a longer one is suppressed. If spans are identical or still overlap, the earlier
    rule takes priority. Unlabelled rules only suppress other matches.

    Null or empty text has no words and no matches. All rows are preserved, including duplicates.
    Existing columns with an output column's name are overwritten, and the rest pass through.
    """

    def build_result(words: Column, matches: Column) -> Column:
        resolved = _resolve_overlaps(
            matches, max((rule.max_words for rule in rules), default=1)
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            matches.alias("matches"),
            F.filter(resolved, lambda match: match.label.isNotNull()).alias(
                "detections"
            ),
        )

    def scan(words: Column) -> Column:
        matches = let(
            _filter_rules_by_keyword(words, rules),
            lambda candidates: _matches(words, candidates),
        )
        return let(matches, lambda bound_matches: build_result(words, bound_matches))

    lower_text = F.translate(
        sanitize_text(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return with_struct_fields(
        docs, let(F.regexp_extract_all(lower_text, F.lit(WORD), 0), scan)
    )


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal from a single JSON string that Spark parses at planning time."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _filter_rules_by_keyword(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules that have at least one keyword in ``words``."""
    rows = [
        {**asdict(rule), "priority": priority, "pattern": f"^(?:{rule.pattern}) "}
        for priority, rule in enumerate(rules)
    ]
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def select_rules(keyword_hits: Column) -> Column:
        table = F.when(
            F.size(keyword_hits) > 0, _nested_literal(rows, _RULES_SCHEMA)
        ).otherwise(F.array())
        return F.filter(
            table, lambda rule: F.arrays_overlap(rule.keywords, keyword_hits)
        )

    return let(
        F.array_intersect(words, _nested_literal(keywords, "array<string>")),
        select_rules,
    )


def _matches(words: Column, rules: Column) -> Column:
    """Return all matches, sorted by start position, then descending length, then priority."""

    def filter_positions(target_words: Column, positions: Column) -> Column:
        return F.filter(
            positions, lambda pos: F.array_contains(target_words, F.get(words, pos))
        )

    def match_at(rule: Column, pos: Column) -> Column:
        window_text = F.concat(
            F.array_join(F.slice(words, pos + 1, rule.max_words), " "), F.lit(" ")
        )
        matched_text = F.call_function(
            "regexp_extract", window_text, rule.pattern, F.lit(0)
        )
        negated_length = 1 - F.size(F.split(matched_text, " "))
        return F.struct(
            pos.alias("start"),
            negated_length.alias("shortness"),
            *(rule[name].alias(name) for name in ("priority", "label", "score")),
        )

    def apply_rules(starts: Column) -> Column:
        # Iterate over rules in the outer loop so each pattern is compiled once per text.
        def apply_rule(rule: Column) -> Column:
            return F.transform(
                filter_positions(rule.first_words, starts),
                lambda pos: match_at(rule, pos),
            )

        return F.flatten(F.transform(rules, apply_rule))

    all_positions = F.when(
        F.size(rules) > 0, F.sequence(F.lit(0), F.size(words))
    ).otherwise(F.array())
    first_words = F.array_distinct(F.flatten(rules.first_words))
    candidates = let(
        let(first_words, lambda targets: filter_positions(targets, all_positions)),
        apply_rules,
    )
    return F.transform(
        F.sort_array(F.filter(candidates, lambda match: match.shortness < 0)),
        lambda match: F.struct(
            match.start.alias("start"),
            (match.start - match.shortness).alias("end"),
            match.priority.alias("rule"),
            match.label.alias("label"),
            match.score.alias("score"),
        ),
    )


def _resolve_overlaps(matches: Column, max_words: int) -> Column:
    """Keep the best match per start, drop nested matches, then resolve overlaps by priority."""

    def deduplicate_by_start(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda match, i: ~match.start.eqNullSafe(F.get(candidates, i - 1).start),
        )

    def contains(other: Column, match: Column) -> Column:
        return (other.start < match.start) & (other.end >= match.end)

    def overrides(other: Column, match: Column) -> Column:
        return (
            (other.rule < match.rule)
            & (other.start < match.end)
            & (match.start < other.end)
        )

    outermost = _filter_dominated_matches(
        let(matches, deduplicate_by_start), max_words, contains
    )
    return _filter_dominated_matches(outermost, max_words, overrides)


def _filter_dominated_matches(
    matches: Column, max_words: int, dominates: Callable[[Column, Column], Column]
) -> Column:
    """Drop every match that is dominated by a neighbouring match.

    Starts are distinct and sorted, so overlapping matches are at most ``max_words`` indices apart.
    """

    def drop_dominated(candidates: Column) -> Column:
        def is_undominated(match: Column, i: Column) -> Column:
            neighbours = F.slice(
                candidates, F.greatest(i + 1 - max_words, F.lit(1)), 2 * max_words + 1
            )
            return ~F.exists(neighbours, lambda other: dominates(other, match))

        return F.filter(candidates, is_undominated)

    return let(matches, drop_dominated)

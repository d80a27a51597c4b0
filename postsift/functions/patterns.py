"""Matching of user-supplied wildcards and regular expressions without catastrophic backtracking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from postsift.functions.binding import let

# Terms are wrapped in boundary markers and indexed by n-grams of up to this many code points.
GRAM_LENGTH = 3
_START, _END = "\x02", "\x03"

# Regex constructs treated as a single unknown character: a character class or a simple escape.
_CHAR_CLASS = r"\[\^?+\]?+(?:\[:\^?\w+:\]|\\.|[^\]])*+\]"
_ESCAPE = r"\\(?:[pP]\{[^}]*\}|[dDsSwW\p{Punct}])"
_INNER_GROUP = r"\((?:\?:|(?!\?))[^()\\]*+\)"
_NON_LITERAL = r"(?s).(?:[?*+]|\{[^}]*\})++|[.^$]"
_MAX_GROUP_DEPTH = 3

# Limits on group expansion: the number of passes and of expanded forms. Any remaining group is
# treated as an unknown character, which can add false positives but never false negatives.
_GROUPS_OPENED, _MAX_FORMS = 6, 64


def grams(term: Column) -> Column:
    """Return the distinct character n-grams used to index a term."""
    lengths = range(1, GRAM_LENGTH + 1)
    return F.array_distinct(
        F.concat(
            *(_char_ngrams(_add_boundary_markers(term), length) for length in lengths)
        )
    )


def required_ngrams(literals: Column) -> Column:
    """Return n-grams that must occur in any term containing all the literals.

    Falls back to the start marker, which every term has, if there are no selective n-grams.
    """

    def longest_ngrams(literal: Column) -> Column:
        is_long = F.length(literal) > GRAM_LENGTH
        return F.when(is_long, _char_ngrams(literal, GRAM_LENGTH)).otherwise(
            F.array(literal)
        )

    ngrams = F.flatten(F.transform(literals, longest_ngrams))
    selective_ngrams = F.array_except(ngrams, F.lit(["", _START, _END]))
    return let(
        selective_ngrams,
        lambda arr: F.when(F.size(arr) == 0, F.lit([_START])).otherwise(arr),
    )


def wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard to an anchored Java regex: ``?`` matches one code point, ``*`` any number.

    Each segment between two ``*`` becomes an atomic group, so it matches at its first occurrence
    and is never backtracked into.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*?]]", r"\\$0")
    with_dots = F.replace(escaped, F.lit("?"), F.lit("."))
    with_atomic_groups = F.regexp_replace(with_dots, r"\*([^*]*)(?=\*)", "(?>.{0,}?$1)")
    return F.concat(
        F.lit(r"(?s)\A"),
        F.replace(with_atomic_groups, F.lit("*"), F.lit(".*")),
        F.lit(r"\z"),
    )


def wildcard_literals(pattern: Column) -> Column:
    """Extract the substrings, including boundary markers, that any matching term must contain."""
    return F.split(_add_boundary_markers(pattern), r"[*?]")


def regex_literal_alternatives(pattern: Column) -> Column:
    """Extract the required literals of each regex alternative, as in ``wildcard_literals``.

    A matching term contains all the literals of at least one alternative. Groups are expanded, so
    ``hir(e|ing)|recruit.*`` has three alternatives. Literals are the unquantified text outside
    character classes, and an alternative may have none. Patterns with flags or unsupported escapes
    are not analyzed.
    """

    def expand_groups(forms: Column, _: Column) -> Column:
        max_alternatives = _MAX_FORMS / F.size(forms)
        return F.flatten(
            F.transform(forms, lambda form: _expand_first_group(form, max_alternatives))
        )

    simplified = F.regexp_replace(pattern, f"(?s){_ESCAPE}|{_CHAR_CLASS}", ".")
    forms = F.aggregate(
        F.lit([*range(_GROUPS_OPENED)]), F.array(simplified), expand_groups
    )
    alternatives = F.array_distinct(
        F.flatten(F.transform(forms, _split_top_level_alternatives))
    )
    return F.transform(
        alternatives, lambda alt: F.split(_add_boundary_markers(alt), _NON_LITERAL)
    )


def fits_regex(term: Column, pattern: Column) -> Column:
    """Return whether the entire term matches the pattern. An invalid pattern matches nothing.

    Uses Arrow's RE2 engine, which runs in linear time. ``rlike`` would recompile the pattern for
    every row, and a pattern such as ``(a|b)*`` would overflow the stack on a very long term.
    """
    return F.arrow_udf(_matches_regex, "boolean")(term, pattern)


def _expand_first_group(form: Column, max_alternatives: Column) -> Column:
    """Expand the first unquantified innermost group into one form per alternative.

    The group is left unexpanded if it has more than ``max_alternatives`` alternatives.
    """

    def expand(text: Column) -> Column:
        split_regex = rf"(?s)\A(.*?)({_INNER_GROUP})(.*)"
        prefix, group, suffix = (
            F.regexp_extract(text, split_regex, idx) for idx in (1, 2, 3)
        )
        alternatives = F.split(F.regexp_replace(group, r"\A\((?:\?:)?|\)\z", ""), r"\|")
        forms = F.transform(alternatives, lambda alt: F.concat(prefix, alt, suffix))
        can_expand = (
            (group != "")
            & ~suffix.rlike(r"\A[?*+{]")
            & (F.size(alternatives) <= max_alternatives)
        )
        return F.when(can_expand, forms).otherwise(F.array(text))

    return let(F.regexp_replace(form, _INNER_GROUP + "(?=[?*+{])", "."), expand)


def _split_top_level_alternatives(form: Column) -> Column:
    """Split on top-level ``|``, treating each group as an unknown character."""
    for _ in range(_MAX_GROUP_DEPTH):
        form = F.regexp_replace(form, _INNER_GROUP, ".")
    simplified = let(
        form, lambda text: F.when(text.rlike(r"[\\()]"), ".").otherwise(text)
    )
    return F.split(simplified, r"\|")


def _add_boundary_markers(text: Column) -> Column:
    return F.concat(F.lit(_START), text, F.lit(_END))


def _char_ngrams(text: Column, length: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)


def _matches_regex(terms: pa.Array, patterns: pa.Array) -> pa.Array:
    is_match = np.zeros(len(terms), dtype=bool)
    rows = pa.table({"pattern": patterns, "row": np.arange(len(terms))})
    groups = rows.group_by("pattern", use_threads=False).aggregate([("row", "list")])
    for pattern, row_indices in zip(groups["pattern"].to_pylist(), groups["row_list"]):
        try:
            # Validate the raw pattern first: the parentheses added below would make "a)(b" valid.
            pc.match_substring_regex("", pattern)
            full_matches = pc.match_substring_regex(
                terms.take(row_indices.values), f"^(?:{pattern})$"
            )
        except pa.ArrowInvalid:
            continue
        is_match[row_indices.values.to_numpy()] = full_matches.to_numpy(
            zero_copy_only=False
        )
    return pa.array(is_match)

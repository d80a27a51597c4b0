"""Edit distance between two words, up to a maximum of two edits.

Uses the optimal string alignment distance: an edit inserts, deletes or substitutes a code point, or
transposes two adjacent ones, and no substring is edited more than once.
"""

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsift.functions.binding import let

MAX_EDITS = 2

_KEY_LENGTH = 4


def blocking_keys(word: Column) -> Column:
    """Generate join keys such that any two words within ``MAX_EDITS`` share at least one.

    Two such words can be made equal by deleting at most two code points from each. After padding,
    their six-code-point prefixes therefore have a common subsequence of length four.
    """
    prefix_length = _KEY_LENGTH + MAX_EDITS
    prefix = F.rpad(word, prefix_length, " ")
    chars = [prefix.substr(i + 1, 1) for i in range(prefix_length)]
    keys = (F.concat(*subsequence) for subsequence in combinations(chars, _KEY_LENGTH))
    return F.array_distinct(F.array(*keys))


def edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance between two words, or null if it exceeds ``MAX_EDITS``."""
    # Levenshtein counts a transposition as two edits, so it is at most twice this distance.
    is_candidate = F.levenshtein(left, right, 2 * MAX_EDITS) >= 0
    pair = _make_pair(left, right, F.lit(0))
    # With at most two edits, a transposition can only occur at the first or last mismatch.
    variants = F.flatten(
        F.transform(_expand_leading_transposition(pair), _expand_leading_transposition)
    )
    distance = F.array_min(F.transform(variants, _pair_distance))
    return F.when(
        is_candidate, let(distance, lambda edits: F.when(edits <= MAX_EDITS, edits))
    )


def _make_pair(left: Column, right: Column, swaps: Column) -> Column:
    return F.struct(left.alias("left"), right.alias("right"), swaps.alias("swaps"))


def _pair_distance(pair: Column) -> Column:
    levenshtein = F.nullif(
        F.levenshtein(pair["left"], pair["right"], MAX_EDITS), F.lit(-1)
    )
    return levenshtein + pair["swaps"]


def _expand_leading_transposition(pair: Column) -> Column:
    """Return the pair and, if its first mismatch is a transposition, the suffixes after it.

    All strings are returned reversed, so that a second call checks the last mismatch.
    """
    left, right = pair["left"], pair["right"]
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda x, y: x == y
    )

    def build_variants(mismatch_pos: Column) -> Column:
        two = F.lit(2)
        is_transposed = (mismatch_pos > 0) & (
            left.substr(mismatch_pos, two) == F.reverse(right.substr(mismatch_pos, two))
        )
        suffixes = (
            F.reverse(F.substr(word, mismatch_pos + 2)) for word in (left, right)
        )
        return F.array_compact(
            F.array(
                _make_pair(F.reverse(left), F.reverse(right), pair["swaps"]),
                F.when(is_transposed, _make_pair(*suffixes, pair["swaps"] + 1)),
            )
        )

    return let(F.array_position(char_matches, False).cast("int"), build_variants)

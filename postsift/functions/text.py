"""Tokenization and hashtag extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHTAG = r"#[\p{L}\p{N}_]+"

# A token is a sequence of words, numbers and underscores, but not only underscores. A word may
# contain ' ’ . : between letters, and a number ' ’ . , ; between digits. The quantifiers are
# possessive because Java's regex engine otherwise recurses once per repetition and overflows the
# stack on very long tokens.
_LETTERS = r"[\p{L}\p{M}]+(?:['’.:][\p{L}\p{M}]+)*+"
_DIGITS = r"\p{Nd}+(?:['’.,;]\p{Nd}+)*+"
TOKEN = rf"(?<!_)_*+(?:(?:{_LETTERS}|{_DIGITS})_*+)++"

# Group 1 captures the token. The fast path for the most common case, an ASCII word followed by a
# space, cuts run time by about 20%.
_NEXT_TOKEN = rf"([a-z]++(?= )|{TOKEN}) ?"

# Group 1 captures a word-cloud word without its possessive suffix. It is empty for numbers.
_WORD_END = r"(?:'[sS])?(?![\p{L}\p{N}_'])"
_CLOUD_WORD = r"\p{Nd}++" + _WORD_END + r"|([\p{L}\p{N}_][\p{L}\p{N}_']*?)" + _WORD_END


def standard_tokens(text: Column | str) -> Column:
    """Tokenize into lowercase words and numbers, in order; ``#``, ``@`` and ``-`` are delimiters."""
    return F.regexp_extract_all(F.lower(text), F.lit(_NEXT_TOKEN), 1)


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase and split on whitespace, keeping punctuation and non-breaking spaces in tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\P{javaWhitespace}+"), 0)


def cloud_words(text: Column | str) -> Column:
    """Extract words in order, preserving case and dropping numbers and any trailing ``'s``."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_CLOUD_WORD), 1), "")


def extract_hashtags(text: Column | str) -> Column:
    """Extract all hashtags in order, preserving case and including those inside words or URLs."""
    return F.regexp_extract_all(text, F.lit(HASHTAG), 0)


def blank_hashtags(text: Column | str) -> Column:
    """Replace each hashtag with a space."""
    return F.regexp_replace(text, HASHTAG, " ")


def normalize_hashtags(hashtags: Column | str) -> Column:
    """Lowercase, deduplicate and sort an array of hashtags, dropping nulls."""
    return F.sort_array(
        F.array_distinct(F.transform(F.array_compact(hashtags), F.lower))
    )


def format_hashtags(hashtags: Column | str) -> Column:
    """Format a hashtag array as a string such as ``['#a', '#B']``; return null for a null array."""
    count = F.array_size(F.array_compact(hashtags))
    formatted = F.concat(F.lit("['"), F.array_join(hashtags, "', '"), F.lit("']"))
    return F.when(count == 0, "[]").otherwise(formatted)

"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, used to evade word filters."""

import re
import unicodedata

from postsift.llm.arrays import CharacterTable

# Placeholder for characters that can be read as either "i" or "l".
AMBIGUOUS_STROKE = "ǀ"
# Token inserted between sentences.
SENTENCE_SEPARATOR = "."

# Cyrillic, Greek and phonetic letters, each followed by the Latin letter that it looks like.
HOMOGLYPHS = dict("""
    аa вb сc ԁd еe һh нh іi јj кk ӏǀ мm оo рp ԛq ѕs тt ԝw хx уy
    αa βb εe ηn ιi κk νv οo ρp τt υu ωw χx γy ΗH ΜM ΝN ΥY ΖZ
    ᴀa ɑa ʙb ᴄc ᴅd ᴇe ꜰf ɡg ɢg ʜh ıi ɪi ᴊj ᴋk ʟl ᴍm ɴn ᴏo ᴘp ʀr ꜱs ᴛt ᴜu ᴠv ᴡw ʏy ᴢz
    """.split())
_LEET_TABLE = str.maketrans(
    "0345789@$1!", f"oeastbgas{AMBIGUOUS_STROKE}{AMBIGUOUS_STROKE}"
)
_LEET_RUN = re.compile(r"[0-9@$!][0-9@$!]*")
# A sentence ends at an ideographic full stop, a blank line, or end punctuation before whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?;。\n](?:(?<=。)|(?<=\n)\r?\n|(?<!\n)["'”’»)\]]*+\s)"""
)


def fold_text(text: str) -> str:
    """Normalize a text to plain lowercase words, with a single space on either side of each.

    Full-width and styled letters, homoglyphs and leetspeak are mapped to plain letters or
    ``AMBIGUOUS_STROKE``, and invisible characters are removed: "Ｌ0ЅER!" becomes " loser ".
    Accents and numbers not adjacent to a letter are preserved. Sentences are delimited by
    ``SENTENCE_SEPARATOR``.
    """
    text = _SENTENCE_END.sub(" 。 ", unicodedata.normalize("NFKC", text))
    text = _LEET_RUN.sub(_decode_leet_run, text)
    return " ".join(["", *_translate(text, _FOLDED).replace("\0", "").split(), ""])


def to_skeleton(folded: str) -> str:
    """Collapse ``AMBIGUOUS_STROKE``, "l" and "i" in a folded text to "i"."""
    return folded.replace(AMBIGUOUS_STROKE, "i").replace("l", "i")


def matches_with_strokes(candidate: str, target: str) -> bool:
    """Check that two texts with the same skeleton differ only at strokes in ``candidate``."""
    return candidate == target or all(
        a in (b, AMBIGUOUS_STROKE) for a, b in zip(candidate, target)
    )


def strip_accents(folded: str) -> str:
    """Replace each accented letter in a folded text with its base letter, preserving offsets."""
    return folded if folded.isascii() else _translate(folded, _BASES)


def _decode_leet_run(run: re.Match) -> str:
    text, (start, end) = run.string, run.span()
    alpha_before = text[max(start - 1, 0) : start].isalpha()
    alpha_after = text[end : end + 1].isalpha()
    # At a word boundary, "@" and "!" are punctuation, and a longer run is a number or decoration.
    symbols = run[0] if alpha_before else run[0].lstrip("@!")
    symbols = symbols if alpha_after else symbols.rstrip("@!")
    if (
        alpha_before
        and alpha_after
        or (alpha_before or alpha_after)
        and len(symbols) <= 2
    ):
        return symbols.translate(_LEET_TABLE)
    return f" {run[0]} "


def _fold_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return 0
    if category[0] not in "LMN":
        return ord(SENTENCE_SEPARATOR if character == "。" else " ")
    lower = HOMOGLYPHS.get(character, character).lower()[0]
    return ord(HOMOGLYPHS.get(lower, lower))


def _base_character(character: str) -> int:
    base = unicodedata.normalize("NFD", character)[0]
    return ord(HOMOGLYPHS.get(base, base if base.isascii() else character))


def _translate(text: str, table: CharacterTable) -> str:
    return table(text).astype("<u4").tobytes().decode("utf-32-le")


_FOLDED = CharacterTable(_fold_character)
_BASES = CharacterTable(_base_character)

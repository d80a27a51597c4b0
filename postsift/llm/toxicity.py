"""Score text toxicity with a weighted lexicon.

Texts are normalized with ``fold_text``, and a single Aho-Corasick automaton then matches all terms
and exception phrases in one pass, so matching time does not grow with the lexicon. The lexicon is
serialized with the tasks, and no shuffle is required.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
from pyspark.sql import DataFrame

from postsift.llm.columns import apply_per_row, sanitize_text, with_struct_fields
from postsift.llm.folding import (
    SENTENCE_SEPARATOR,
    matches_with_strokes,
    fold_text,
    to_skeleton,
    strip_accents,
)

# Log-odds that a text with no matching terms is toxic. Term weights use the same scale.
BIAS = -4.0

# Terms carry their full weight in texts of up to this many words.
SHORT_TEXT_WORDS = 100

# Abusive English terms by weight. One severe term or two moderate ones make a short text toxic.
_TERMS_BY_WEIGHT = {
    6.0: """asshole*, bitch, bitches, cunt*, dickhead*, dumbass*, fuck you, fuck off, fucker*,
        go to hell, hope you die, i will kill you, kill yourself, motherfuck*, piece of shit,
        scumbag*, shithead*, slut, sluts, subhuman*, twat, wanker*, whore, whores""",
    3.0: """bastard*, bullshit, cretin*, dimwit*, douche*, fuck*, halfwit*, hate you, idiot*,
        imbecile*, jackass*, loser, losers, lowlife*, moron*, nobody likes you, piss off, scum,
        screw you, shit, shitty, shut up, stupid, vermin, waste of space""",
    1.5: """brainless, clown, clowns, coward*, crap, creep, damn, degenerate*, disgusting, dumb,
        filth*, fool, fools, freak, garbage, jerk, liar, pathetic, repulsive, trash, ugly, useless,
        vile, worthless""",
}

# Allowlist of phrases in which a term is harmless.
_EXCEPTIONS = """april fool, april fools, bastard file, bastard sword, biggest loser, circus clown,
    clean and jerk, clown fish, degenerate case, douche bag filter, dumb terminal, dumb waiter,
    fool proof, freak accident, garbage bag, garbage can, garbage collect*, garbage truck,
    idiot proof, jerk chicken, keep it simple stupid, knee jerk, pathetic fallacy, pond scum,
    rodeo clown, scope creep, soap scum, take out the trash, trash bag*, trash bin*, trash can,
    trash cans, trash collect*, ugly duckling, vermin control, winners and losers"""

_SCORES_SCHEMA = (
    "score double, n_words bigint, hits array<struct<term: string, count: bigint>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases inside which term matches are ignored.

    An entry matches whole words within one sentence; a trailing ``*`` makes its last word a prefix
    match. Unaccented entries also match accented spellings, but accented entries require their
    accents. An ambiguous character such as "1" matches both "i" and "l".
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def assess(self, text: str) -> tuple[float, int, list[tuple[str, int]]]:
        """Return the text's toxicity score, word count and hit count per term."""
        folded = fold_text(text)
        variants = {folded, strip_accents(folded)} if self.weights else ()
        matches = {match for variant in variants for match in self._matches(variant)}
        exempt_positions = {
            pos for span, term in matches if term is None for pos in span
        }
        hits = Counter(
            term for span, term in matches if not exempt_positions.issuperset(span)
        )
        n_words = folded.count(" ") - 1 - folded.count(SENTENCE_SEPARATOR)
        total_weight = math.fsum(
            self.weights[term] * count for term, count in hits.items()
        )
        score = (1 + math.tanh((BIAS + total_weight / length_norm(n_words)) / 2)) / 2
        return score, n_words, sorted(hits.items())

    def _matches(self, folded: str) -> Iterator[tuple[range, str | None]]:
        """Yield the character span and term of each match. The term is None for exception phrases."""
        for end_idx, entries in self._automaton.iter(to_skeleton(folded)):
            for pattern, term in entries:
                start = end_idx + 1 - len(pattern)
                if matches_with_strokes(folded[start : end_idx + 1], pattern):
                    yield range(start + 1, start + len(pattern.rstrip())), term

    @cached_property
    def _automaton(self) -> "ahocorasick.Automaton":
        """Build the automaton that maps each skeleton to its ``(folded pattern, term)`` pairs."""
        automaton = ahocorasick.Automaton()
        entries = [
            *zip(self.weights, self.weights),
            *((entry, None) for entry in self.exceptions),
        ]
        for entry, term in entries:
            pattern = (
                fold_text(entry).rstrip() if entry.endswith("*") else fold_text(entry)
            )
            if not pattern.strip(f" {SENTENCE_SEPARATOR}"):
                raise ValueError(f"the entry {entry!r} has no word")
            automaton.add_word(
                to_skeleton(pattern),
                (*automaton.get(to_skeleton(pattern), ()), (pattern, term)),
            )
        automaton.make_automaton()
        return automaton


def _split_entries(comma_separated: str) -> list[str]:
    return [entry.strip() for entry in comma_separated.split(",")]


ENGLISH_LEXICON = Lexicon(
    {
        term: weight
        for weight, terms in _TERMS_BY_WEIGHT.items()
        for term in _split_entries(terms)
    },
    _split_entries(_EXCEPTIONS),
)


def length_norm(n_words: int) -> float:
    """Return the length normalization divisor for a text's total term weight.

    The square root is a compromise between a raw count, which would flag any long text, and a
    per-word rate, which would let a long text dilute an abusive paragraph.
    """
    return math.sqrt(max(n_words / SHORT_TEXT_WORDS, 1))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, ``n_words`` and the matched ``hits`` for each full text.

    The score is ``sigmoid(BIAS + total hit weight / length_norm(n_words))``; 0.5 or above means the
    text is likely toxic. It depends only on the text, and a null or empty text scores the same as
    one with no hits. All rows are preserved, including duplicates. Existing columns with the same
    name as an output are replaced, and others pass through.
    """
    return with_struct_fields(
        docs, apply_per_row(lexicon.assess, _SCORES_SCHEMA, sanitize_text())
    )

"""Brute-force reference implementations that share no code with the operators under test."""

import math
import re
import string
import unicodedata
from collections import Counter
from functools import cache
from itertools import combinations, groupby

import numpy as np


def jaccard_components(
    docs: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` rows by comparing all pairs."""
    sets = []
    for _, text in docs:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        sets.append({tuple(words[pos : pos + width]) for pos in starts})
    components = [{n} for n in range(len(docs))]
    links = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a], links[b], merged = (
                links[a] + 1,
                links[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    labels = [
        min({docs[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc[0], len(s), label, n)
        for doc, s, label, n in zip(docs, sets, labels, links)
    ]


def remove_repeats(
    docs: list[list[str]], min_sentences: int, min_words: int, long_run_words: int
) -> list[list]:
    """Remove sentences in any previously seen run that meets the length thresholds."""
    seen, results = set(), []
    for doc in docs:
        removed = set()
        for first, stop in combinations(range(len(doc) + 1), 2):
            run = tuple(" ".join(doc[first:stop]).split())
            if (stop - first >= min_sentences and len(run) >= min_words) or len(
                run
            ) >= long_run_words:
                if run in seen:
                    removed.update(range(first, stop))
                seen.add(run)
        results.append([sentence for n, sentence in enumerate(doc) if n not in removed])
    return results


def split_sentences(text: str) -> list[str]:
    """Split text into sentences with a character scan, keeping trailing whitespace."""
    sentences = []
    has_ended = True
    after_terminator = False
    for character in text.lstrip():
        if has_ended and not character.isspace():
            sentences.append([])
            has_ended = False
        sentences[-1].append(character)
        has_ended |= character in "。！？\n" or (
            after_terminator and character.isspace()
        )
        after_terminator = character in ".!?…" or (
            after_terminator and character in "\"'”’»)]"
        )
    return ["".join(sentence) for sentence in sentences]


def remove_repeated_passages(texts: list[str]) -> list[str]:
    """Apply the ``remove_repeats`` logic with the standard thresholds to full texts of any size.

    Each run is compared only with earlier runs that start with the same words.
    """
    prefix_index, results = {}, []
    for text in texts:
        sentences, words, starts, removed = split_sentences(text), [], [0], set()
        for sentence in sentences:
            words += sentence.split()
            starts.append(len(words))
        sentence_index = {start: n for n, start in enumerate(starts)}
        for first, start in enumerate(starts):
            candidates = prefix_index.setdefault(tuple(words[start : start + 20]), [])
            # Thirty sentences always meet the threshold, so longer runs need not be checked.
            for stop, end in enumerate(starts[first : first + 31], first):
                if (size := end - start) >= 20 and any(
                    pos + size in bounds
                    and (
                        size >= 30
                        or min(stop - first, bounds[pos + size] - bounds[pos]) >= 3
                    )
                    and candidate_words[pos : pos + size] == words[start:end]
                    for candidate_words, bounds, pos in candidates
                ):
                    removed.update(range(first, stop))
            candidates.append((words, sentence_index, start))
        retained = (
            sentence for n, sentence in enumerate(sentences) if n not in removed
        )
        results.append(text[: len(text) - len(text.lstrip())] + "".join(retained))
    return results


def compute_quality_metrics(text: str) -> dict[str, int]:
    def count_bytes(lines):
        return sum(len(line.encode()) for line in lines)

    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(string.whitespace)]
    trimmed = [line.strip(string.whitespace) for line in lines]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeat_starts = [
        pos
        for pos in range(len(words))
        if trigram_counts[tuple(words[pos : pos + 3])] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {pos + offset for pos in repeat_starts for offset in range(3)}
        ),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_letter_words": sum(
            bool(w.strip(string.digits + string.punctuation)) for w in words
        ),
        "n_upper": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_braces": text.count("{") + text.count("}"),
        "n_ellipses": text.count("...") + text.count("…"),
        "n_replacements": text.count("�"),
        "n_placeholders": len(re.findall("(?ai)lorem ipsum", text)),
        "n_lines": len(lines),
        "line_bytes": count_bytes(lines),
        "dup_line_bytes": count_bytes(lines) - count_bytes(set(lines)),
        "n_bullet_lines": sum(line[0] in "•‣◦●▪-*" for line in trimmed),
        "n_ellipsis_lines": sum(line.endswith(("...", "…")) for line in trimmed),
        "n_finished_lines": sum(line[-1] in ".!?\"'”’»。！？" for line in trimmed),
    }


class ToxicityMatcher:
    """Match lexicon entries at every word position. A "|" matches either "i" or "l"."""

    def __init__(self, weights: dict, exceptions: list, homoglyphs: dict):
        self.weights = weights
        self.look_alikes = homoglyphs
        self.entries = []
        for entry, term in [
            *zip(weights, weights),
            *((entry, None) for entry in exceptions),
        ]:
            *leading, last = self.words_of(entry)
            self.entries.append(([*leading, last + "*" * entry.endswith("*")], term))

    @cache
    def plain(self, character: str) -> str:
        category = unicodedata.category(character)
        if category == "Cf" or 0x300 <= ord(character) <= 0x36F:
            return ""
        lower = self.look_alikes.get(character, character).lower()[0]
        return (
            self.look_alikes.get(lower, lower).replace("ǀ", "|")
            if category[0] in "LMN"
            else " "
        )

    def words_of(self, sentence: str) -> list[str]:
        leet_map = dict(zip("0123456789@$!", "oǀ2eas6tbgasǀ"))
        runs = [
            " ",
            *("".join(run) for _, run in groupby(sentence, leet_map.__contains__)),
            " ",
        ]
        decoded = []
        for before, run, after in zip(runs, runs[1:], runs[2:]):
            adjacent_alpha = [before[-1].isalpha(), after[0].isalpha()]
            if run[0] in leet_map:
                symbols = run.lstrip("@!" * (not adjacent_alpha[0])).rstrip(
                    "@!" * (not adjacent_alpha[1])
                )
                is_leetspeak = all(adjacent_alpha) or (
                    any(adjacent_alpha) and len(symbols) <= 2
                )
                run = (
                    "".join(map(leet_map.get, symbols)) if is_leetspeak else f" {run} "
                )
            decoded.append(run)
        return "".join(map(self.plain, "".join(decoded))).split()

    def fits(self, word: str, pattern: str) -> bool:
        word = word[: len(pattern) - 1] + "*" if pattern.endswith("*") else word
        return len(word) == len(pattern) and any(
            all(a == b or (a == "|" and b in "il") for a, b in zip(spelling, pattern))
            for spelling in (word, map(self.unaccented, word))
        )

    def unaccented(self, letter: str) -> str:
        base = unicodedata.normalize("NFD", letter)[0]
        return self.look_alikes.get(base, base if base.isascii() else letter)

    @cache
    def starting_with(self, word: str) -> list[tuple]:
        return [
            entry
            for entry in self.with_initial(word[0])
            if self.fits(word, entry[0][0])
        ]

    @cache
    def with_initial(self, letter: str) -> list[tuple]:
        return [entry for entry in self.entries if self.fits(letter, entry[0][0][0])]

    def assess(self, text: str) -> tuple[float, list[str]]:
        """Return the toxicity score of a text and the terms that contribute to it."""
        hits, n_words = [], 0
        sentence_end = r"""[.!?;]["'”’»)\]]*\s|。|\n\r?\n"""
        for words in map(
            self.words_of, re.split(sentence_end, unicodedata.normalize("NFKC", text))
        ):
            matches = [
                ({*range(pos, pos + len(entry))}, term)
                for pos, word in enumerate(words)
                for entry, term in self.starting_with(word)
                if sum(map(self.fits, words[pos : pos + len(entry)], entry))
                == len(entry)
            ]
            allowlisted = set().union(
                *(positions for positions, term in matches if term is None)
            )
            hits += [term for positions, term in matches if positions - allowlisted]
            n_words += len(words)
        logit = sum(map(self.weights.get, hits)) / math.sqrt(max(n_words / 100, 1)) - 4
        return 1 / (1 + math.exp(-logit)), sorted(set(hits))


def license_report(text: str, rules) -> tuple:
    """Summarize the license notices in a text.

    Return the word count; the count, first and last positions and labels of the most common
    notices; all detected labels; and the highest score.
    """
    notices = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    words = _tokenize_license_text(text)
    base_matches = [
        (pos, notices[phrase])
        for pos in range(len(words))
        for phrase in {" ".join(words[pos : pos + 2]), " ".join(words[pos : pos + 3])}
        & notices.keys()
    ]
    starts = [pos for pos, _ in base_matches]
    labels = {label for _, label in base_matches}
    matched_rules = [rule for _, _, rule in _match_license_rules(words, rules)]
    return (
        *(
            len(words),
            len(base_matches),
            min(starts, default=None),
            max(starts, default=None),
        ),
        ",".join(sorted(labels)),
        ",".join(sorted(labels | {rule.label for rule in matched_rules})),
        max([0.7 * bool(base_matches), *(rule.score for rule in matched_rules)]),
    )


def find_base_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Find email, IP address, card and phone number spans with simple backtracking regexes."""

    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def passes_luhn(digits):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            sum(doubled[d] if n % 2 else d for n, d in enumerate(reversed(digits))) % 10
            == 0
        )

    def is_card(value):
        return 14 <= len(extract_digits(value)) <= 19 and passes_luhn(
            extract_digits(value)
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            ".",
            lambda v: all(int(p) <= 255 for p in v.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", "", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            "+",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, required_substring, is_valid) in detectors.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_licenses(text: str, rules) -> list[tuple[int, int, str]]:
    return [
        (a, b, rule.label)
        for a, b, rule in _match_license_rules(_tokenize_license_text(text), rules)
    ]


def _tokenize_license_text(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def _match_license_rules(words: list[str], rules) -> list[tuple]:
    """Try every rule at every word without a keyword prefilter, then resolve overlaps pairwise."""
    joined = " ".join(["", *words, ""])
    matches = sorted(
        (
            start := joined.count(" ", 0, match.start()),
            start + len(match[1].split()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?=({rule.pattern}) )", joined, re.ASCII)
    )
    maximal_matches = [
        (a, b, p)
        for a, b, p in matches
        if not any(
            c <= a and b <= d and (d - c, -q) > (b - a, -p) for c, d, q in matches
        )
    ]
    return [
        (a, b, rules[p])
        for a, b, p in maximal_matches
        if rules[p].label
        and not any(c < b and a < d and q < p for c, d, q in maximal_matches)
    ]


def nearest(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = {
            n: sum(x * y for x, y in zip(query, v)) for n, v in candidates.items()
        }
        top_k = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return results


def first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    bin_loads, placements = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + length <= capacity
        )
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    return placements


def find_periodic_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    """Return ``(start, period, length)`` for every run by comparing the words at each shift."""
    runs = {}
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], codes[period:] == codes[:-period], [False]]
        )
        for start, stop in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if stop - start + period >= max(min_words, min_repeats * period):
                runs.setdefault((start, stop - start + period), period)
    return sorted((start, period, length) for (start, length), period in runs.items())


def remove_runs(words: list, runs: list[tuple]) -> list:
    removed = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the coefficients with the Faddeev-LeVerrier algorithm, using Python integers."""
    identity = np.eye(len(matrix), dtype=int).astype(object)
    coefficients, product = [1], 0 * identity
    for step in range(1, len(matrix) + 1):
        product = matrix @ (product + coefficients[-1] * identity)
        coefficients.append(-product.trace() // step)
    return coefficients

"""Brute-force reference implementations for Spark job logic that SQL cannot express."""

import json
import math
from collections import Counter, defaultdict
from contextlib import suppress
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import regex

from postsift.functions.query_syntax import parse_clauses
from postsift.plans import serving_sql, shared_sql, streams_sql
from tests.support import read_records, run_sql

TOKEN_RE = regex.compile(
    r"(?:[\p{L}\p{M}]+(?:['’.:][\p{L}\p{M}]+)*|\p{Nd}+(?:['’.,;]\p{Nd}+)*|_+)+"
)
EMOJI_PATTERN = r"\p{Extended_Pictographic}[\ufe0f\p{Emoji_Modifier}]*"
SYMBOL_RE = regex.compile(
    rf"(\p{{sc=Han}}|\p{{sc=Hiragana}}|\p{{Regional_Indicator}}{{2}}|{EMOJI_PATTERN}(?:\u200d{EMOJI_PATTERN})*)"
)
CLAUSE_PATTERN = r'([+-]?)(?:(text|hashtags):)?("[^"]*"|[\p{L}\p{N}_#]+\*?)(?:\^([0-9]+(?:\.[0-9]+)?))?'
FIELD_WEIGHTS = {"hashtags": 2, "text": 1}


def tokens(text: str | None) -> list[str]:
    return [
        token for token in TOKEN_RE.findall((text or "").lower()) if token.strip("_")
    ]


def symbol_tokens(text: str | None) -> list[str]:
    result = []
    for index, part in enumerate(SYMBOL_RE.split((text or "").lower())):
        chunks = [
            word[pos : pos + 255]
            for word in tokens(part)
            for pos in range(0, len(word), 255)
        ]
        result += [part] if index % 2 else chunks
    return result


def edit_distance(a: str, b: str) -> int:
    table = [[i + j for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i, j in product(range(1, len(a) + 1), range(1, len(b) + 1)):
        substitution_cost = table[i - 1][j - 1] + (a[i - 1] != b[j - 1])
        table[i][j] = min(table[i - 1][j] + 1, table[i][j - 1] + 1, substitution_cost)
        if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
            table[i][j] = min(table[i][j], table[i - 2][j - 2] + 1)
    return table[-1][-1]


def within(word: str, terms, limit: int) -> dict[str, int]:
    """Map each term within ``limit`` edits of ``word`` to its edit distance.

    The character prefilter is safe because an edit introduces at most one new character.
    """
    chars = set(word)
    candidates = (
        t
        for t in terms
        if abs(len(t) - len(word)) <= limit and len(set(t) - chars) <= limit
    )
    return {
        term: edits
        for term in candidates
        if (edits := edit_distance(word, term)) <= limit
    }


def sloppy_frequency(field_tokens: list[str], words: list[str], slop: int) -> float:
    positions = [
        [pos for pos, token in enumerate(field_tokens) if token == word]
        for word in words
    ]
    min_distances = defaultdict(lambda: math.inf)
    for alignment in product(*positions):
        if len(set(alignment)) == len(words):
            starts = [pos - i for i, pos in enumerate(alignment)]
            min_distances[alignment[0]] = min(
                min_distances[alignment[0]], max(starts) - min(starts)
            )
    return sum(
        1 / (1 + distance) for distance in min_distances.values() if distance <= slop
    )


def boost(clause: dict) -> float:
    return 1 if clause.get("boost") is None else clause["boost"]


class Corpus:
    """In-memory search index over a list of posts. Scores are dicts keyed by list index."""

    def __init__(self, posts: list[dict], tokens=tokens):
        self.tokens = tokens
        self.ids = [post["id"] for post in posts]
        tags = [
            " ".join(tag for tag in post["hashtags"] or [] if tag) for post in posts
        ]
        self.fields = {
            "text": [tokens(post["text"]) for post in posts],
            "hashtags": [tokens(tag_text) for tag_text in tags],
        }
        self.holders = {field: defaultdict(set) for field in self.fields}
        for field, documents in self.fields.items():
            for doc, doc_tokens in enumerate(documents):
                for term in doc_tokens:
                    self.holders[field][term].add(doc)
        self.df = {
            field: Counter({term: len(docs) for term, docs in postings.items()})
            for field, postings in self.holders.items()
        }
        self.n = {
            field: sum(map(bool, documents)) for field, documents in self.fields.items()
        }

    def idf(self, field: str, doc_freq: int) -> float:
        return 1 + math.log((self.n[field] + 1) / (doc_freq + 1))

    def leaf(self, clause: dict, default_field: str) -> dict[int, float]:
        kind = clause["kind"]
        explicit_field = clause.get("field")
        field = default_field if explicit_field is None else explicit_field
        if kind == "all":
            return dict.fromkeys(range(len(self.ids)), 1.0)
        if field not in self.fields:
            return {}
        doc_freqs = self.df[field]
        words = self.tokens(clause.get("operand"))
        if kind == "term":
            return self._weighted(
                field, [(w, self.idf(field, doc_freqs[w])) for w in words]
            )
        if kind == "fuzzy":
            return self._weighted(field, self._variants(field, clause))
        if kind in ("phrase", "near"):
            slop = max(clause.get("slop") or 0, 0) if kind == "near" else 0
            idf = sum(self.idf(field, doc_freqs[w]) for w in words)
            documents = self.fields[field]
            return {
                doc: math.sqrt(tf / len(documents[doc])) * idf
                for doc in (self.holders[field].get(words[0], ()) if words else ())
                if (tf := sloppy_frequency(documents[doc], words, slop))
            }
        return {
            doc: 1.0
            for t in doc_freqs
            if _matches_term(clause, t)
            for doc in self.holders[field][t]
        }

    def _weighted(self, field: str, terms: list[tuple[str, float]]) -> dict[int, float]:
        scores = defaultdict(float)
        for term, weight in terms:
            for doc in self.holders[field].get(term, ()):
                doc_tokens = self.fields[field][doc]
                scores[doc] += weight * math.sqrt(
                    doc_tokens.count(term) / len(doc_tokens)
                )
        return scores

    def _variants(self, field: str, clause: dict) -> list[tuple[str, float]]:
        word = (clause.get("operand") or "").lower()
        max_edits = clause.get("max_edits")
        distances = within(
            word, self.df[field], 2 if max_edits is None else min(max(max_edits, 0), 2)
        )
        weights = {
            t: 1 - edits / min(len(t), len(word))
            for t, edits in distances.items()
            if word
        }
        top_terms = sorted(
            (t for t in weights if weights[t] > 0), key=lambda t: (-weights[t], t)
        )[:50]
        idf = self.idf(
            field, max((self.df[field][term] for term in top_terms), default=0)
        )
        return [(term, weights[term] * idf) for term in top_terms]

    def group(
        self, clauses: list[dict], parent_id: int | None, field: str
    ) -> dict[int, float]:
        def score_clause(clause: dict) -> dict[int, float]:
            if clause["kind"] == "group":
                return self.group(clauses, clause["clause_id"], field)
            return self.leaf(clause, field)

        children = [
            (c, score_clause(c)) for c in clauses if c.get("parent_id") == parent_id
        ]
        return {
            doc: sum(boost(c) * scores[doc] for c, scores in children if doc in scores)
            for doc in {doc for _, scores in children for doc in scores}
            if all(doc in scores for c, scores in children if c["occur"] == "must")
            and not any(
                doc in scores for c, scores in children if c["occur"] == "must_not"
            )
        }

    def search(self, clauses: list[dict]) -> dict[int, float]:
        scores = defaultdict(float)
        for field, weight in FIELD_WEIGHTS.items():
            for doc, score in self.group(clauses, None, field).items():
                scores[doc] += weight * score
        return scores

    def all_matches(self, searches: dict) -> list[tuple]:
        """Return ``(key, id, score)`` for every match. ``searches`` maps keys to clause lists."""
        scores = {
            (key, self.ids[doc]): score
            for key, clauses in searches.items()
            for doc, score in self.search(clauses).items()
        }
        return [(*key, score) for key, score in scores.items()]

    def ten_best(self, searches: dict) -> list[tuple]:
        """Return ``(key, rank, id, score)`` for the top 10 hits of each search."""
        hits = []
        for key, clauses in searches.items():
            scored = [
                (self.ids[doc], score) for doc, score in self.search(clauses).items()
            ]
            scored.sort(key=lambda hit: (-round(hit[1], 6), hit[0]))
            hits += [(key, rank, *hit) for rank, hit in enumerate(scored[:10], start=1)]
        return hits

    def spelling_suggestions(self, texts) -> list[tuple]:
        doc_freqs, suggestions = self.df["text"], []
        for word in {word for text in texts for word in tokens(text)}:
            distances = within(
                word,
                (term for term in doc_freqs if doc_freqs[term] > doc_freqs[word]),
                2,
            )
            best = min(
                distances,
                key=lambda term: (distances[term], -doc_freqs[term], term),
                default=None,
            )
            suggestions.append(
                (word, doc_freqs[word], best, distances.get(best), doc_freqs.get(best))
            )
        return suggestions


def _matches_term(clause: dict, term: str) -> bool:
    kind = clause["kind"]
    low, high = (
        clause.get(key) and clause[key].lower() for key in ("operand", "upper_bound")
    )
    if kind == "range":
        bounds = {"include_lower": low, "include_upper": high}
        if any(
            clause.get(flag) is False and term == bound
            for flag, bound in bounds.items()
        ):
            return False
        return (low is None or low <= term) and (high is None or term <= high)
    if low is None or kind not in ("prefix", "wildcard", "regex"):
        return False
    return (
        term.startswith(low)
        if kind == "prefix"
        else bool(_compile_pattern(kind, low).fullmatch(term))
    )


@cache
def _compile_pattern(kind: str, typed: str):
    if kind == "wildcard":
        typed = "".join(
            {"*": ".*", "?": "."}.get(char, regex.escape(char)) for char in typed
        )
    try:
        return regex.compile(typed)
    except regex.error:
        return regex.compile("(?!)")


def group_by_search(clauses: list[dict]) -> dict[int, list[dict]]:
    searches = defaultdict(list)
    for clause in clauses:
        searches[clause["search_id"]].append(clause)
    return searches


def parse_operator_query(text: str) -> list[dict] | None:
    """Parse a flat operator query into clauses, or return None for any other syntax."""
    if not regex.fullmatch(rf" *{CLAUSE_PATTERN}(?: +{CLAUSE_PATTERN})* *", text):
        return None
    matches = list(regex.finditer(rf"{CLAUSE_PATTERN}(?= |\Z)", text))
    if any(match[0] in ("AND", "OR", "NOT") for match in matches):
        return None
    return [
        {
            "occur": {"+": "must", "-": "must_not", "": "should"}[sign],
            "field": field,
            "kind": {'"': "phrase", "*": "prefix"}.get(operand[-1], "term"),
            "operand": operand.removesuffix("*"),
            "boost": boost_text and float(boost_text),
        }
        for sign, field, operand, boost_text in (match.groups() for match in matches)
    ]


def is_good_record(element) -> bool:
    if not isinstance(element, dict) or not isinstance(element.get("Hashtags"), list):
        return False
    has_int64_id = type(element.get("id")) is int and -(2**63) <= element["id"] < 2**63
    texts = [element.get("text"), *element["Hashtags"]]
    return has_int64_id and all(isinstance(text, str) for text in texts)


def salvage_elements(body: str) -> list:
    """Recover elements from the longest prefix of each JSON array that parses once closed."""
    elements, remaining = [], body
    while remaining:
        ends = [pos + 1 for pos, char in enumerate(remaining) if char in "]}"]
        array_end = next(
            (end for end in ends if _try_parse_array(remaining[:end]) is not None), None
        )
        if array_end is None:
            elements += next(
                (
                    parsed
                    for e in ends[::-1]
                    if (parsed := _try_parse_array(remaining[:e] + "]"))
                ),
                [],
            )
            break
        elements, remaining = (
            elements + _try_parse_array(remaining[:array_end]),
            remaining[array_end:],
        )
    return elements


def salvage_records(file_id: int, body: str) -> list[tuple]:
    repaired = _try_parse_array(body) is None
    return [
        (file_id, pos, element["id"], element["text"], element["Hashtags"], repaired)
        for pos, element in enumerate(salvage_elements(body))
        if is_good_record(element)
    ]


def _try_parse_array(text: str) -> list | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _load_corpus(data_dir: str) -> Corpus:
    return Corpus(read_records(data_dir, "posts"))


def _load_query_texts(data_dir: str) -> set[str]:
    return {
        request["query_text"] for request in read_records(data_dir, "search_requests")
    } - {None}


def clause_matches(data_dir: str, kind: str) -> list[tuple]:
    overrides = {"parent_id": None, "occur": "should"}
    clauses = [c for c in read_records(data_dir, "query_clauses") if c["kind"] == kind]
    return _load_corpus(data_dir).all_matches(
        {c["clause_id"]: [c | overrides] for c in clauses}
    )


def boolean_matches(data_dir: str) -> list[tuple]:
    flat_searches = {
        key: clauses
        for key, clauses in group_by_search(
            read_records(data_dir, "query_clauses")
        ).items()
        if all(c["kind"] == "term" and c["parent_id"] is None for c in clauses)
    }
    return _load_corpus(data_dir).all_matches(flat_searches)


def tree_hits(data_dir: str) -> list[tuple]:
    return _load_corpus(data_dir).ten_best(
        group_by_search(read_records(data_dir, "query_clauses"))
    )


def operator_hits(data_dir: str) -> list[tuple]:
    searches = {
        text: parse_operator_query(text) or [] for text in _load_query_texts(data_dir)
    }
    return _load_corpus(data_dir).ten_best(searches)


def parse_query_clauses(text: str) -> list[dict]:
    """Parse a query with the production parser (tested separately) and prune empty clauses."""
    parsed = [
        c | {"clause_id": c["number"], "parent_id": c["parent"]}
        for c in parse_clauses(text)
    ]

    def is_searchable(clause: dict) -> bool:
        if clause["kind"] == "group":
            return any(
                is_searchable(c) for c in parsed if c["parent"] == clause["number"]
            )
        return clause["kind"] not in ("term", "near") or bool(tokens(clause["operand"]))

    return list(filter(is_searchable, parsed))


def syntax_hits(data_dir: str) -> list[tuple]:
    searches = {}
    for text in _load_query_texts(data_dir):
        with suppress(ValueError):
            searches[text] = parse_query_clauses(text)
    return _load_corpus(data_dir).ten_best(searches)


@cache
def _compute_request_results(data_dir: str) -> list[dict]:
    """Return each request's hits, or a status row if it has none. Dense hits come from SQL."""
    posts = read_records(data_dir, "posts")
    corpus = _load_corpus(data_dir)
    results = []
    posts_by_id = {post["id"]: post for post in posts}
    dense_hits = defaultdict(list)
    for hit in run_sql(
        data_dir, f"{serving_sql.REQUEST_HITS} ORDER BY rank"
    ).to_pylist():
        dense_hits[hit["request_id"]].append((hit["id"], hit["score"]))

    @cache
    def search_lexical(text: str) -> list[tuple] | None:
        with suppress(ValueError):
            hits = [
                (corpus.ids[doc], s)
                for doc, s in corpus.search(parse_query_clauses(text)).items()
            ]
            return sorted(hits, key=lambda hit: (-round(hit[1], 6), hit[0]))

    for request in read_records(data_dir, "search_requests"):
        text, k = request["query_text"], request["top_k"]
        row = {"request_id": request["request_id"], "rank": 0}
        if None in (text, k, request["engine"]) or k < 1:
            results.append(row | {"kind": "invalid"})
            continue
        row["engine"] = "lexical" if request["engine"] == "lexical" else "dense"
        hits = (
            search_lexical(text)
            if row["engine"] == "lexical"
            else dense_hits[row["request_id"]]
        )
        if not hits:
            results.append(
                row | {"kind": "malformed" if hits is None else "no_results"}
            )
        for rank, (post_id, score) in enumerate((hits or [])[:k], start=1):
            results.append(
                posts_by_id[post_id]
                | row
                | {"kind": "hit", "rank": rank, "score": score}
            )
    return results


def typed_request_hits(data_dir: str) -> list[tuple]:
    columns = "request_id rank engine id score created_at author_id text".split()
    return [
        tuple(map(row.get, columns))
        for row in _compute_request_results(data_dir)
        if row["rank"]
    ]


def typed_pages(data_dir: str) -> list[tuple]:
    results = list(_compute_request_results(data_dir))
    texts = defaultdict(str)
    engines = {row["request_id"]: row.get("engine") for row in results}
    for row in results:
        texts[row["request_id"]] += f"{row.get('text') or ''} "
    columns = [
        pa.array(texts.keys(), pa.int64()),
        pa.array(texts.values(), pa.string()),
    ]
    cloud_sql = f"""WITH {shared_sql.cloud("pages")}
        SELECT *, row_number() OVER (PARTITION BY grp ORDER BY freq DESC, term) AS rank
        FROM cloud"""
    for entry in run_sql(
        data_dir, cloud_sql, pages=pa.table(columns, ["grp", "text"])
    ).to_pylist():
        request_id = entry["grp"]
        results.append(
            entry
            | {"request_id": request_id, "kind": "word", "engine": engines[request_id]}
        )
    column_names = (
        """request_id kind rank engine id score created_at author_id text hashtags
        term word freq weight""".split()
    )
    return [tuple(map(row.get, column_names)) for row in results]


def symbol_hits(data_dir: str) -> list[tuple]:
    posts = read_records(data_dir, "posts")
    corpus = Corpus(posts, symbol_tokens)
    texts = {post["id"]: post["text"] for post in posts}
    queries = {
        query["query_text"] for query in read_records(data_dir, "saved_queries")
    } - {None}
    queries |= {
        term
        for terms in corpus.df.values()
        for term in terms
        if SYMBOL_RE.fullmatch(term)
    }
    searches = {
        text: [{"kind": "term", "occur": "should", "operand": text}] for text in queries
    }
    return [(*hit, texts[hit[2]]) for hit in corpus.ten_best(searches)]


def spellings(data_dir: str) -> list[tuple]:
    return _load_corpus(data_dir).spelling_suggestions(_load_query_texts(data_dir))


def repaired_archives(data_dir: str) -> list[tuple]:
    return [
        row
        for file in read_records(data_dir, "archive_files")
        for row in salvage_records(**file)
    ]


def _if_of_type(value, kind: type):
    return value if type(value) is kind else None


def _load_repaired_posts(data_dir: str) -> list[dict]:
    return [
        {
            "id": element["id"],
            "created_at": _if_of_type(element.get("created_at"), str),
            "author_id": _if_of_type(element.get("author_id"), int),
            "text": element["text"],
            "hashtags": element["Hashtags"],
            "place_id": _extract_place_id(element.get("place")),
        }
        for file in read_records(data_dir, "archive_files")
        for element in filter(is_good_record, salvage_elements(file["body"]))
    ]


def _extract_place_id(place) -> str | None:
    return _if_of_type(place.get("place_id"), str) if isinstance(place, dict) else None


def store_hits(data_dir: str) -> list[tuple]:
    """Return saved-query hits over repaired and collected posts. Collected posts come from SQL."""
    posts, hits = _load_repaired_posts(data_dir), []
    for post in run_sql(data_dir, streams_sql.COLLECTED_POSTS).to_pylist():
        place, *extra_values = _try_parse_array(f"[{post.pop('place')}]") or [None]
        posts.append(
            post | {"place_id": None if extra_values else _extract_place_id(place)}
        )
    corpus = Corpus(posts)
    tiebreakers = ("id", "text", "hashtags", "created_at", "author_id", "place_id")

    def sort_key(hit: tuple) -> tuple:
        return -round(hit[1], 6), [
            (v is not None, v) for v in map(posts[hit[0]].get, tiebreakers)
        ]

    for query in read_records(data_dir, "saved_queries"):
        clause = {"kind": "term", "occur": "should", "operand": query["query_text"]}
        for rank, (doc, score) in enumerate(
            sorted(corpus.search([clause]).items(), key=sort_key)[:10]
        ):
            post_id, *stored_fields = posts[doc].values()
            hits.append(
                (
                    query["query_id"],
                    rank + 1,
                    post_id,
                    score,
                    *stored_fields,
                    len(posts),
                )
            )
    return hits


def indexed_records(data_dir: str) -> list[tuple]:
    vector_rows = read_records(data_dir, "token_vectors")
    embeddings = {
        row["token"]: np.array(row["embedding"] or [], float) for row in vector_rows
    }
    valid_embeddings = {
        token: v
        for token, v in embeddings.items()
        if len(v) == 32 and np.isfinite(v).all()
    }
    rows = []
    for post in _load_repaired_posts(data_dir):
        words, tags = tokens(post["text"]), tokens(" ".join(post["hashtags"]))
        vectors = [
            valid_embeddings[word] for word in words[:512] if word in valid_embeddings
        ]
        mean = np.mean(vectors or [np.zeros(32)], axis=0).tolist()
        rows.append((*post.values(), len(words), len(tags), len(vectors), mean))
    return rows

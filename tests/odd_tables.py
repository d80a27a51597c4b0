"""Small input tables covering edge cases. All names, texts and malformed values are synthetic."""

import datetime
import json
import math
import random
from itertools import cycle

from tests.support import DataFolder

MAX_ID = 2**63 - 1
START_TIME = datetime.datetime(2024, 3, 1, 22, 59, 58, 250_000, tzinfo=datetime.UTC)

TEXTS = [
    "remote job #job",
    "job fair today",
    "we are hiring #hiring #remote",
    "lovely weather",
    "",
    "  ___ ... ",
    "We're HIRING @Acme_Co: full-time, $85,000.50 ___ C++ #Job #JOB",
    "Job job job jobs boss 2023 the engineer's 2023's ENGINEER'S s x s",
    "job search, search job; job  job job job",
    "Résumé resume résumé #résumé a#b ##x #a-b # #求人 𝐇𝐢ring ｊｏｂ",
    "no break wide　space tab\tline\nend para\u001fsep 🙏 career",
    "Jobless claims fell, see https://www.WorkNet.example/jobs/view/42",
    "hirng hrinig ihring hiringg interview intreview 50%_off a.b job_fair",
    'quotes " and \\ and [brackets] {braces} � resume',
    "a1" * 3000 + " job",
    "cover letter " * 300 + "advice remote",
    "night shifts and night shift, Night Shifts " * 12 + "nurse job",
]
TIMESTAMPS = [
    "2024-02-09 10:00:00+00:00",
    "2024-02-09 01:00:00+05:30",
    "2024-02-09 23:30:00-08:00",
    "2024-02-09 10:00:00+23:59",
    "1969-12-31 23:59:59-00:00",
    "2024-02-30 09:00:00+00:00",
    "2024-02-09 24:00:00+00:00",
    " 2024-02-09 10:00:00+00:00",
    "2024-02-09 10:00:00+00:00\n",
    "2024-02-09 10",
    "None",
    "",
    None,
]
PLACES = [
    "[]",
    '{"place_id":"5f0c","coordinates":{"type":"Point","coordinates":[12.5,-40]}}',
    "{}",
    '{"place_id":"cut',
    '{"place_id":"a"} trailing',
    '{"place_id":7,"coordinates":{"coordinates":["1",2]}}',
    ' {"Place_ID":"a","coordinates":{"coordinates":[1e2,null]}} ',
    '{"coordinates":[1,2]}',
    '[{"place_id":"listed"}]',
    '"{"',
    "{'place_id':'quoted'}",
    '{"place_id":"a"},{}',
    '{"place_id":"a"}],[1',
    None,
]
TAGS = [
    ["#job"],
    [],
    ["#hiring", "#remote"],
    None,
    ["#Job", None, "#JOB", "#remote"],
    [None],
    ["#Hiring", "#remote", "#job"],
]
QUERIES = [
    "job",
    "remote job",
    "#JOB",
    "job job search",
    "résumé",
    "acme_co nurse",
    "gig",
    "absent",
    " ?! ",
    "",
    None,
]
QUERY_STRINGS = [
    *QUERIES,
    '+"job search" -day',
    'text:"cover  letter"^2 hashtags:hir*^0.5',
    "job -remote",
    '+"" job',
    "-job",
    "job AND (fair OR remote) NOT today",
    '"remote job"~3 hirng~1 j?b /jobs?/ [a TO b} title:x',
    "*:* -(job hiring)",
    '"unclosed',
    "job OR",
]

# Each search is a list of (occur, kind, operand, extra columns). A list operand defines a group.
SEARCHES = [
    [("should", "term", "job", {"field": "hashtags", "boost": 3.0})],
    [("should", "term", "Full-Time time", {}), ("should", "term", None, {})],
    [("should", "term", "job", {"field": "title"})],
    [("must", "term", "remote", {}), ("must", "term", "job", {"boost": -1.0})],
    [("should", "term", "job", {"boost": 0.0}), ("must_not", "term", "remote", {})],
    [("must_not", "term", "job", {})],
    [
        ("should", "all", "x", {"field": "title", "boost": 0.5}),
        ("must_not", "prefix", "JOB", {}),
    ],
    *(
        [("should", "prefix", prefix, {})]
        for prefix in ("", "RÉS", "job_", " job", None)
    ),
    *(
        [("should", "wildcard", p, {})]
        for p in ("j?b", "*_*", "??ring", "?.?", "50%*", "h*i*g*")
    ),
    [("should", "wildcard", "*a*1*a1", {}), ("should", "wildcard", "\\(", {})],
    *(
        [("should", "regex", p, {})]
        for p in ("jobs?", "(a|1)*", "x|we", "job)(s", "[0-9]{2,4}")
    ),
    [("should", "range", "job", {"upper_bound": "JOBS", "include_lower": False})],
    [("should", "range", None, {"upper_bound": "50", "include_upper": False})],
    [("should", "range", "ｊ", {}), ("should", "range", "z", {"upper_bound": "a"})],
    *(
        [("should", "phrase", p, {})]
        for p in ("job job", "hiring remote", "nurse", "...")
    ),
    [
        ("should", "phrase", "job absent", {}),
        ("should", "phrase", "search job", {"slop": 9}),
    ],
    *(
        [("should", "near", "job search job", {"slop": n})]
        for n in (None, -1, 2, 2**31 - 1)
    ),
    [("should", "near", "letter cover", {"slop": 2, "field": "text"})],
    *([("should", "fuzzy", "Hiring", {"max_edits": n})] for n in (None, -3, 1, 7)),
    *([("should", "fuzzy", term, {})] for term in ("s", "", None)),
    [("must", "mystery", "job", {}), ("should", "term", "job", {})],
    [("must", "group", [], {}), ("should", "term", "job", {})],
    [
        ("should", "term", "weather", {}),
        (
            "must_not",
            "group",
            [("must", "term", "job", {}), ("must", "term", "fair", {})],
            {},
        ),
        (
            "should",
            "group",
            [
                ("must", "prefix", "job", {}),
                (
                    "should",
                    "group",
                    [("should", "near", "job remote", {"slop": 2})],
                    {"boost": 3},
                ),
                ("should", "group", [("must_not", "term", "boss", {})], {}),
            ],
            {"boost": 2.0},
        ),
    ],
]


def make_archive_bodies() -> list[str]:
    def make_post(post_id, **overrides) -> dict:
        defaults = {
            "created_at": "None",
            "author_id": 7,
            "Hashtags": ["#job"],
            "place": [],
        }
        return {"id": post_id, "text": 'remote job ]["} é', **defaults, **overrides}

    mixed_records = [
        make_post(MAX_ID, place={"place_id": "p1"}, extra=1),
        make_post(MAX_ID + 1),
        make_post("5"),
        make_post(5.0),
        make_post(True),
        make_post(6, text=None),
        make_post(7, Hashtags="#job"),
        make_post(8, Hashtags=["#a", None]),
        make_post(9, Hashtags=[], author_id="7", created_at=3, place={"place_id": 4}),
        {"ID": 10, "text": "x", "hashtags": []},
        None,
        17,
        [make_post(11)],
        make_post(12, text="remote job b"),
        make_post(12, text="remote job a"),
        make_post(12, text="remote job a"),
    ]
    valid_json = json.dumps([make_post(1), make_post(2)], indent=4, ensure_ascii=False)
    return [
        json.dumps(mixed_records),
        f" \n{valid_json}\n",
        valid_json[:-40],
        valid_json[:-1],
        f"{valid_json}\n[ ]{valid_json}",
        f"{valid_json} junk {valid_json}",
        f"{valid_json}]",
        valid_json[:-1] + ",]",
        valid_json.replace('"id": 2', '"id": NaN'),
        json.dumps(make_post(3)),
        "[]",
        "",
    ]


def make_deliveries(count: int = 60) -> list[dict]:
    malformed = [
        None,
        b"job \xed\xa0\x80",
        b"job \xc3",
        b"r\xe9sum\xe9 job",
        b"\xc0\xaf job",
    ]
    payloads = [text.encode() for text in TEXTS] + malformed
    return [
        {
            "delivery_id": 3 * n - 5,
            "received_at": START_TIME
            + datetime.timedelta(microseconds=n // 3 * 1_500_001),
            "id": n % 26,
            "created_at": (
                START_TIME - datetime.timedelta(hours=n * 7 % 50) if n % 9 else None
            ),
            "author_id": n % 4 or None,
            "text_bytes": payloads[n % len(payloads)],
            "geo": PLACES[n % len(PLACES)],
        }
        for n in range(count)
    ]


def clauses() -> list[dict]:
    rows = []

    def add_clauses(search_id: int, clause_specs: list, parent_id: int | None) -> None:
        for occur, kind, operand, extra_columns in clause_specs:
            ids = {
                "clause_id": len(rows),
                "search_id": search_id,
                "parent_id": parent_id,
            }
            text = None if kind == "group" else operand
            rows.append(
                {**ids, "occur": occur, "kind": kind, "operand": text, **extra_columns}
            )
            if kind == "group":
                add_clauses(search_id, operand, ids["clause_id"])

    for search_id, clause_specs in enumerate(SEARCHES):
        add_clauses(search_id, clause_specs, None)
    # Unreachable clauses: the parent is a leaf, a group in another search, or the clause itself.
    add_clauses(0, [("must", "prefix", "absent", {})], 0)
    add_clauses(0, [("must", "prefix", "absent", {})], len(rows) - 3)
    add_clauses(0, [("must", "group", [], {})], len(rows))
    return rows


def vectors(count: int, width: int, seed: int) -> list[list | None]:
    rng = random.Random(seed)
    valid = [[rng.randint(-32, 32) / 32 for _ in range(width)] for _ in range(count)]
    invalid = [
        [value, *valid[0][1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    edge_cases = [valid[0], [0.0] * width, None, [], valid[0][1:], *invalid]
    return valid[: count - len(edge_cases)] + edge_cases


def add_edge_case_tables(data_folder: DataFolder) -> DataFolder:
    texts = [*TEXTS, None, *TEXTS[:3]]
    author_ids = [None, 1, 2, 3, 4]
    post_values = zip(
        cycle(TIMESTAMPS), cycle(author_ids), texts, cycle(TAGS), cycle(PLACES)
    )
    posts = [(n, *row) for n, row in enumerate(post_values)]
    posts += [(MAX_ID, *posts[1][1:]), *[posts[0]] * 12, posts[7]]
    post_vectors = list(enumerate(vectors(30, 768, seed=1)))
    requests = [
        (n, START_TIME, text, [5, 1, 50, None, 3, 0, 2000][n % 7], engine)
        for n, (text, engine) in enumerate(
            (text, engine)
            for text in QUERY_STRINGS
            for engine in ("lexical", "dense", "Lexical", None)
        )
    ]
    hidden_states = vectors(11, 32, seed=2)
    encoder_states = [
        ([hidden_states[0], hidden_states[1], hidden_states[0]], [0, 1, 1]),
        ([hidden_states[0], hidden_states[1]], [2, 1]),
        ([hidden_states[0]], [0]),
        ([], []),
        ([hidden_states[0]], [1, 1]),
        ([hidden_states[0]], [None]),
        ([hidden_states[0]], None),
        (None, [1]),
        *(([hidden_states[0], edge_case], [1, 0]) for edge_case in hidden_states[3:]),
    ]
    words = "job remote hiring fair search cover letter advice weather night today nurse boss a x"
    synonyms = [
        ("gig", "JOB"),
        ("gig", "job"),
        ("job", "career"),
        ("career", "weather"),
        ("weather", "gig"),
        ("job", "job"),
        ("job", ""),
        ("remote", "job fair"),
        (None, "job"),
        ("job", None),
    ]
    queries = zip([*QUERIES, "cover letter", "night"], vectors(13, 768, seed=3))
    return (
        data_folder.add("posts", posts)
        .add("feed_posts", make_deliveries()[::-1])
        .add("archive_files", list(enumerate(make_archive_bodies(), start=-1)))
        .add("authors", [(1, "Acme_Co"), (2, None), (3, ""), (9, "Acme_Co")])
        .add("post_vectors", post_vectors + post_vectors[:2])
        .add("encoder_states", [(n, *row) for n, row in enumerate(encoder_states)])
        .add("search_requests", requests)
        .add("saved_queries", [(n, *row) for n, row in enumerate(queries)])
        .add("query_clauses", clauses())
        .add("term_synonyms", synonyms)
        .add("token_vectors", list(zip(words.split(), vectors(15, 32, seed=4))))
        .add("stop_words", [("the",), ("The",), ("AND",), ("we're",), ("and",)])
    )

"""Tests for search against hand-computed scores on five posts, and the saved index lifecycle."""

import random

import pytest

from postsift.functions.text import whitespace_tokens
from postsift.operators import keyword_search, saved_index
from postsift.operators.analysis import post_fields
from postsift.operators.clause_trees import score_searches
from postsift.operators.clauses import LEAF_KINDS
from postsift.operators.index import TransientIndex
from postsift.plans import indexing, inputs, keywords, serving, serving_sql, structured
from postsift.sources.folder import TableFolder
from postsift.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import START_TIME, make_deliveries
from tests.support import assert_matches_sql, assert_same_rows, frame, rows

FIVE_POSTS = [
    {"id": 1, "author_id": 1, "text": "remote job #job", "hashtags": ["#job"]},
    {"id": 2, "author_id": 2, "text": "job fair today", "hashtags": []},
    {
        "id": 3,
        "text": "we are hiring #hiring #remote",
        "hashtags": ["#hiring", "#remote"],
    },
    {"id": 4, "author_id": 2, "text": "lovely weather", "hashtags": []},
    {"id": 5, "author_id": 2, "text": "", "hashtags": []},
]

EXPECTED_SCORES = {
    "job": [(1, 4.044514), (2, 0.872276)],
    "#JOB": [(1, 4.044514), (2, 0.872276)],
    "job -remote": [(1, 2.810930), (2, 0.872276)],
    "remote AND job": [(1, 2.105860)],
    "remote AND job AND &": [(1, 2.105860)],
    "remote AND job AND (&)": [(1, 2.105860)],
    'remote AND (job AND ((&) ""))': [(1, 2.105860)],
    "text:job": [(1, 3.700752), (2, 2.616827)],
    '"hiring remote"': [(3, 5.507909)],
    "jo*": [(1, 3.0), (2, 1.0)],
    "(" * 10 + "jo*" + ")" * 9 + ")^2": [(1, 6.0), (2, 2.0)],
    "*:*": [(n, 3.0) for n in range(1, 6)],
    "absent": [],
    "-job": [],
    "": [],
    '"unclosed': [],
}


@pytest.fixture
def five(data):
    return data.add("posts", FIVE_POSTS).add("saved_queries", [(1, "job")])


def test_query_syntax_search_matches_hand_computed_scores(spark, five, out):
    five.add(
        "search_requests",
        [(n, START_TIME, text) for n, text in enumerate(EXPECTED_SCORES)],
    )
    indexing.build_lexical_index(spark, five.path, out_dir=out)
    hits = structured.search_query_syntax(spark, five.path, index_dir=out, out_dir=out)
    expected = [
        (text, n, *hit)
        for text in EXPECTED_SCORES
        for n, hit in enumerate(EXPECTED_SCORES[text], start=1)
    ]
    assert_same_rows(
        hits.selectExpr("query_text", "rank", "id", "round(score, 6)"), expected
    )
    rejected_df = TableFolder(spark, out).read("rejected_queries")
    assert rows(rejected_df) == [
        ('"unclosed', "cannot read the query from character 0")
    ]


def test_search_is_correct_when_lookup_keys_exceed_scan_filter_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("postsift.operators.index.MAX_FILTER_KEYS", 3)
    assert_same_rows(
        structured.search_clause_trees(spark, odd_dir), brute_force.tree_hits(odd_dir)
    )


def test_random_trees_on_saved_index_match_brute_force(spark, data, out):
    rng = random.Random(0)

    def generate_words(max_words: int) -> list[str]:
        lengths = rng.choices(range(1, 6), [9, 4, 2, 2, 2], k=rng.randint(0, max_words))
        return ["".join(rng.choices("abc", k=length)) for length in lengths]

    def add_random_clauses(search_id: int, parent_id: int | None, depth: int) -> None:
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice(sorted(LEAF_KINDS) + ["term"] * 3 + ["group"] * 2 * depth)
            separator = {"wildcard": rng.choice("*?"), "regex": rng.choice("|*.")}.get(
                kind, " "
            )
            clause = {
                "clause_id": len(clauses),
                "search_id": search_id,
                "parent_id": parent_id,
                "occur": rng.choice(["should"] * 3 + ["must", "must_not"]),
                "kind": kind,
                "field": rng.choice([None, None, "text", "hashtags"]),
                "operand": separator.join(generate_words(3)),
                "boost": rng.choice([None, 0.5, 3.0]),
                "slop": rng.randint(0, 4),
                "upper_bound": "".join(generate_words(1)) or None,
            }
            clauses.append(clause)
            if kind == "group":
                add_random_clauses(search_id, clause["clause_id"], depth - 1)

    clauses = []
    for search_id in range(120):
        add_random_clauses(search_id, None, depth=4)
    posts = [
        {"id": n, "text": " ".join(generate_words(12)), "hashtags": generate_words(3)}
        for n in range(150)
    ]
    data.add("posts", posts).add("query_clauses", clauses)
    index = inputs.load_or_build_post_index(TableFolder(spark, out), data.path)
    scores = score_searches(index, read_table(spark, data.path, "query_clauses")).drop(
        "doc"
    )
    expected = brute_force.Corpus(posts).all_matches(
        brute_force.group_by_search(clauses)
    )
    assert len(expected) > 5000
    assert_same_rows(scores, expected)


def test_top_k_and_field_weights_are_configurable(spark, five):
    hits = keywords.search_lexical(spark, five.path, k=1, weights={"text": 3})
    assert rows(hits.selectExpr("id", "round(score, 6)")) == [(1, 3.700752)]


def test_whitespace_analyzer_distinguishes_hashtags_from_words(spark, five):
    index = TransientIndex(
        read_table(spark, five.path, "posts"), post_fields(whitespace_tokens)
    )
    terms = frame(
        spark, "query_id int, term string, weight double", [(1, "#remote", 1.0)]
    )
    assert rows(keyword_search.search(index, terms, 10).select("id")) == [(3,)]


def test_rebuild_overwrites_entire_index(spark, odd_dir, five, out):
    indexing.update_lexical_index(spark, odd_dir, out_dir=out)
    rebuilt_df = indexing.build_lexical_index(spark, five.path, out_dir=out)
    assert_same_rows(rebuilt_df, indexing.build_lexical_index(spark, five.path))
    assert TableFolder(spark, out).count(saved_index.DOCUMENTS_TABLE) == 5


def test_index_updates_are_incremental_and_idempotent(spark, five, out):
    deliveries = make_deliveries()
    five.add("feed_posts", deliveries[:20])
    initial_rows = rows(indexing.update_lexical_index(spark, five.path, out_dir=out))
    initial_paths = TableFolder(spark, out).paths(saved_index.POSTINGS_TABLE)
    assert (
        rows(indexing.update_lexical_index(spark, five.path, out_dir=out))
        == initial_rows
    )
    assert TableFolder(spark, out).paths(saved_index.POSTINGS_TABLE) == initial_paths

    five.add("feed_posts", deliveries[20:])
    incremental_df = indexing.update_lexical_index(spark, five.path, out_dir=out)
    assert_same_rows(incremental_df, indexing.update_lexical_index(spark, five.path))
    table_store = TableFolder(spark, out)
    assert table_store.paths(saved_index.POSTINGS_TABLE)[:2] == initial_paths
    documents = table_store.read(saved_index.DOCUMENTS_TABLE)
    assert documents.select("doc").distinct().count() == documents.count()


def test_purge_removes_postings_and_documents_idempotently(spark, five, out):
    five.add("authors", [(1, None), (2, "kept")])
    five.add("search_requests", [(1, START_TIME, "*:*", 9, "dense")])
    five.add("token_vectors", [("job", [1.0] * 32)])
    assert serving.serve_search_requests(spark, five.path, out_dir=out).count() == 5
    remaining_rows = rows(indexing.purge_lexical_index(spark, five.path, out_dir=out))
    table_store = TableFolder(spark, out)
    for table in (saved_index.DOCUMENTS_TABLE, saved_index.POSTINGS_TABLE):
        assert rows(table_store.read(table).select("id").distinct()) == [
            (2,),
            (4,),
            (5,),
        ]
    assert (
        rows(indexing.purge_lexical_index(spark, five.path, out_dir=out))
        == remaining_rows
    )
    assert TableFolder(spark, out).paths("postings") == table_store.paths("postings")

    match_all_hits = structured.search_query_syntax(spark, five.path, index_dir=out)
    assert rows(match_all_hits.select("id", "score")) == [(2, 3.0), (4, 3.0), (5, 3.0)]
    served_hits = serving.serve_search_requests(spark, five.path, out_dir=out)
    assert rows(served_hits.select("rank", "id")) == [(1, 2), (2, 4), (3, 5)]


def test_document_vectors_refresh_when_index_or_encoder_changes(spark, five, out):
    def get_top_hit() -> list[tuple]:
        hits = serving.search_posts(
            spark, five.path, query="a", engine="dense", k=1, out_dir=out
        )
        return rows(hits.select("id", "score"))

    five.add("token_vectors", [("a", [1.0] * 32)])
    assert get_top_hit() == [(1, 0.0)]
    initial_paths = TableFolder(spark, out).paths("document_vectors")
    five.add("feed_posts", [{"delivery_id": 1, "id": 6, "text_bytes": b"a career"}])
    indexing.update_lexical_index(spark, five.path, out_dir=out)
    assert get_top_hit() == [(6, 32.0)]
    assert TableFolder(spark, out).paths("document_vectors")[:-1] == initial_paths
    five.add("token_vectors", [("weather", [2.0] * 32)])
    assert get_top_hit() == [(4, 64.0)]
    assert TableFolder(spark, out).count("document_vectors") == 6


def test_invalid_and_zero_hit_requests_are_recorded(spark, five, out):
    requests = [
        ("job", 1, "lexical"),
        ("absent", 5, "lexical"),
        (None, 5, "dense"),
        ("job", 0, "dense"),
        ("job", 5, None),
    ]
    five.add(
        "search_requests", [(n, START_TIME, *row) for n, row in enumerate(requests)]
    )
    five.add("token_vectors", [])
    hits = serving.serve_search_requests(spark, five.path, out_dir=out)
    table_store = TableFolder(spark, out)
    assert rows(hits.select("request_id", "id")) == [(0, 1)]
    assert rows(table_store.read("empty_requests").select("request_id")) == [(1,)]
    reasons = rows(table_store.read("invalid_requests").select("request_id", "reason"))
    assert reasons == [(2, "no query text"), (3, "top_k below 1"), (4, "no engine")]


def test_query_operators_apply_only_to_lexical_engine(spark, five, out):
    requests = [(text, 2, "lexical") for text in EXPECTED_SCORES] + [
        ("-job", 2, "dense")
    ]
    five.add(
        "search_requests", [(n, START_TIME, *row) for n, row in enumerate(requests)]
    )
    five.add("token_vectors", [("job", [0.5] * 32)])
    hits_per_request = [*EXPECTED_SCORES.values(), [(1, 8.0), (2, 8.0)]]
    expected = [
        (n, *hit) for n, hits in enumerate(hits_per_request) for hit in hits[:2]
    ]
    hits = serving.serve_typed_requests(spark, five.path, out_dir=out)
    assert_same_rows(hits.selectExpr("request_id", "id", "round(score, 6)"), expected)

    table_store = TableFolder(spark, out)
    invalid_requests = rows(
        table_store.read("invalid_requests").select("query_text", "reason")
    )
    assert invalid_requests == [('"unclosed', "cannot read the query from character 0")]
    zero_hit_requests = rows(table_store.read("empty_requests").select("query_text"))
    assert zero_hit_requests == [("",), ("-job",), ("absent",)]


def test_requests_return_exact_results_for_any_top_k(spark, data):
    texts = ("job " * (n % 7) + "fair " * (n % 11) for n in range(6000))
    data.add("posts", [{"id": n, "text": text} for n, text in enumerate(texts)])
    data.add("token_vectors", [("job", [0.5] * 32), ("fair", [-0.25] * 32)])
    queries = [
        ("job", 5),
        ("job", 1001),
        ("fair", 5000),
        ("job fair", 3),
        ("fair job", 2**31 - 1),
    ]
    requests = [
        (*query, engine) for query in queries for engine in ("lexical", "dense")
    ]
    data.add(
        "search_requests",
        [(n, START_TIME, *request) for n, request in enumerate(requests)],
    )
    hits = serving.serve_search_requests(spark, data.path)
    assert assert_matches_sql(hits, data.path, serving_sql.REQUEST_HITS) > 20_000

"""Tests that pruning and the saved index layout reduce I/O without changing search results."""

import random
import uuid
from functools import partial

import pytest
from pyspark.sql import functions as F

from postsift.functions import patterns
from postsift.functions.query_syntax import parse_clauses, is_plain_query
from postsift.functions.scoring import bm25, tfidf
from postsift.functions.tree_paths import placements
from postsift.operators import dictionary, keyword_search, pruning, saved_index
from postsift.operators import index as index_module
from postsift.operators.bloom import bloom_semi_join
from postsift.operators.clause_trees import score_searches
from postsift.operators.clauses import match_clauses
from postsift.operators.index import PRUNE_THRESHOLD_KEY
from postsift.operators.joins import BROADCAST_LIMIT_KEY
from postsift.operators.serving import SearchService
from postsift.session import settings
from postsift.sources import folder as folder_module
from postsift.sources.folder import TableFolder
from postsift.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, frame, get_physical_plan, rows

NO_PRUNING_CONF = {PRUNE_THRESHOLD_KEY: str(10**18)}
SMALL_PAGES_CONF = {
    "parquet.page.row.count.limit": "20",
    "parquet.page.size.row.check.min": "1",
}


def make_synthetic_posts(start_id: int, count: int) -> list[dict]:
    """Generate posts with a long-tailed vocabulary; 90% contain "the" and 1% "the zebra"."""
    rng, posts = random.Random(start_id), []
    for n in range(start_id, start_id + count):
        words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 60))]
        words += ["the"] * (n % 10 > 0) * rng.randint(1, 3) + ["of"] * (n % 3)
        words += ["the zebra"] * (n % 100 == 1) + ["okapi"] * (n % 1000 == 2)
        rng.shuffle(words)
        posts.append(
            {"id": n, "text": " ".join(words), "hashtags": words[: n % 4 // 2]}
        )
    return posts


POSTS = make_synthetic_posts(0, 3000)
CORPUS = brute_force.Corpus(POSTS)


@pytest.fixture(scope="module")
def index(at_scale):
    with settings(at_scale, {"spark.sql.shuffle.partitions": "48", **SMALL_PAGES_CONF}):
        with TableFolder(at_scale).commit() as commit:
            return saved_index.save_index(
                commit, frame(at_scale, SCHEMAS["posts"], POSTS)
            )


@pytest.fixture
def shuffled(monkeypatch):
    """Capture each postings DataFrame that a search shuffles."""
    captured = []
    by_document = index_module.by_document
    monkeypatch.setattr(
        index_module, "by_document", lambda df: captured.append(df) or by_document(df)
    )
    return captured


@pytest.fixture(params=["few candidates", "many candidates"])
def either_filter(request, monkeypatch):
    """Run a test with both candidate filters: a pushed-down scan filter and a Bloom filter."""
    if request.param == "many candidates":
        monkeypatch.setattr(pruning, "MAX_FILTER_KEYS", 0)


def count_scanned_rows(df) -> int:
    """Execute a single-scan plan and return the Parquet reader's row count before filtering."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def best(spark, index, texts, k=10, **options):
    queries = frame(spark, "query_id bigint, query_text string", enumerate(texts))
    hits = keyword_search.search(
        index, keyword_search.query_terms(queries), k, **options
    )
    return rows(hits.select("query_id", "rank", "id", "score"))


def parse_queries(*texts: str) -> list[dict]:
    """Parse query strings into one list of clauses, with IDs unique across queries."""
    clauses = []
    for n, text in enumerate(texts):
        for clause in brute_force.parse_query_clauses(text):
            id_keys = (
                key for key in ("clause_id", "parent_id") if clause[key] is not None
            )
            clauses.append(
                clause
                | {key: clause[key] + 1000 * n for key in id_keys}
                | {"search_id": n}
            )
    return clauses


def assert_matches_brute_force(spark, index, corpus, clauses: list[dict]) -> int:
    expected = corpus.all_matches(brute_force.group_by_search(clauses))
    scores = score_searches(index, frame(spark, SCHEMAS["query_clauses"], clauses))
    assert_same_rows(scores.drop("doc"), expected)
    return len(expected)


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    filtered_df = bloom_semi_join(df, keys_df, "id", 2000, unless=F.col("id") == 7)
    assert {7, *range(0, 100_000, 50)} <= {
        n for n, in rows(filtered_df)
    } and filtered_df.count() < 2300
    assert "Python" not in get_physical_plan(filtered_df)
    with settings(spark, {BROADCAST_LIMIT_KEY: "800"}):
        assert bloom_semi_join(df, keys_df, "id", 2000) is df


@pytest.mark.usefixtures("either_filter")
@pytest.mark.parametrize("texts", [["zebra the"], ["okapi the", "the", "of the zebra"]])
def test_common_term_postings_are_pruned_before_shuffle(
    at_scale, index, shuffled, texts
):
    searches = {
        n: [{"kind": "term", "occur": "should", "operand": t}]
        for n, t in enumerate(texts)
    }
    assert_same_rows(best(at_scale, index, texts), CORPUS.ten_best(searches))
    assert shuffled[0].filter("term = 'the'").count() < CORPUS.df["text"]["the"] / 5


def test_scan_skips_common_term_pages_without_candidates(at_scale, index, shuffled):
    # Search only the text field: "the" is rare as a hashtag and would add many candidates.
    get_top_hit = partial(
        best, at_scale, index, ["okapi the"], k=1, weights={"text": 1}
    )
    with settings(at_scale, NO_PRUNING_CONF):
        unpruned_hits = get_top_hit()
    assert count_scanned_rows(shuffled.pop()) >= CORPUS.df["text"]["the"]
    assert_same_rows(get_top_hit(), unpruned_hits)
    assert_matches_brute_force(
        at_scale, index, CORPUS, parse_queries("+okapi +the", '"okapi the"~40')
    )
    for postings in shuffled:
        assert 0 < count_scanned_rows(postings) < CORPUS.df["text"]["the"] / 10


@pytest.mark.usefixtures("either_filter")
@pytest.mark.parametrize(
    "k, similarity, weights",
    [
        (1, bm25, keyword_search.FIELD_WEIGHTS),
        (40, partial(tfidf, quantize=True), {"text": 1}),
        (5, tfidf, {"text": 1, "hashtags": -3}),
    ],
)
def test_pruning_preserves_hits(at_scale, index, k, similarity, weights):
    options = {"similarity": similarity(), "weights": weights}
    texts = [
        "w1 w1 w9",
        "w2 the w30 zebra",
        "of",
        "okapi",
        "absent w3",
        "w40 w41 w1 the",
        "",
    ]
    with settings(at_scale, NO_PRUNING_CONF):
        unpruned_hits = best(at_scale, index, texts, k, **options)
    assert_same_rows(best(at_scale, index, texts, k, **options), unpruned_hits)


def get_actual_and_expected_hits(spark, index, texts):
    """Return the top 10 hits per query from the service (syntax enabled) and from brute force."""
    schema = "query_text string, engine string, top_k int"
    requests = frame(spark, schema, [(text, "lexical", 10) for text in texts])
    pages = SearchService(index, syntax=True).pages(requests)
    expected = CORPUS.ten_best(
        {text: brute_force.parse_query_clauses(text) for text in texts}
    )
    return pages.select("query_text", "rank", "id", "score"), expected


def test_plain_queries_are_pruned_by_score_upper_bounds(at_scale, index, shuffled):
    assert_same_rows(
        *get_actual_and_expected_hits(at_scale, index, ["Zebra  the", "#okapi, the "])
    )
    assert len(shuffled) == 1
    assert shuffled[0].filter("term = 'the'").count() < CORPUS.df["text"]["the"] / 5


def test_requests_without_candidates_return_no_hits(at_scale, index, shuffled):
    assert_same_rows(*get_actual_and_expected_hits(at_scale, index, ["+absent +the"]))
    assert shuffled[0].isEmpty()


def test_plain_and_operator_queries_are_served_together(at_scale, index):
    texts = [
        "zebra of",
        "zebra AND of",
        "zebra and of",
        "zebra -of",
        "of of okapi",
        "w9,w8",
        " ",
    ]
    assert_same_rows(*get_actual_and_expected_hits(at_scale, index, texts))


def test_plain_queries_parse_to_optional_term_clauses(spark):
    rng = random.Random(0)
    fragments = [
        "AND",
        "OR",
        "NOT",
        "&&",
        "job",
        "é",
        "#a",
        "1.5",
        *" " * 8,
        *'+-!(:^["~*?/\\\t\n',
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(5000)]
    plain_queries = rows(
        frame(spark, "text string", zip(texts))
        .filter(is_plain_query("text"))
        .distinct()
    )
    assert len(plain_queries) > 100
    for (text,) in plain_queries:
        parsed = [
            (c["occur"], c["kind"], c["field"], c["operand"])
            for c in parse_clauses(text)
        ]
        assert parsed == [("should", "term", None, word) for word in text.split()]


@pytest.mark.usefixtures("either_filter")
def test_shuffle_size_scales_with_rarest_required_clause(at_scale, index, shuffled):
    texts = [
        "+zebra +the",
        "+zebra -of",
        "+(okapi zebra) +(the w1) of",
        '+"okapi w1"~9 the',
    ]
    assert (
        assert_matches_brute_force(
            at_scale, index, CORPUS, parse_queries(*texts, "+absent +the", "-the")
        )
        > 50
    )
    assert shuffled[0].count() < 8 * CORPUS.df["text"]["zebra"]


@pytest.mark.usefixtures("either_filter")
def test_broad_search_does_not_disable_pruning_for_other_searches(
    at_scale, index, shuffled
):
    assert_matches_brute_force(
        at_scale, index, CORPUS, parse_queries("of w2", "+okapi +the -of", "*:* -w3")
    )
    assert shuffled[0].filter("term = 'the'").count() < 20


def test_phrase_search_skips_common_term_postings(at_scale, index, shuffled):
    phrases = [
        "the zebra",
        "zebra the",
        "of the zebra",
        "the the",
        "w9 of the w1",
        "of the of",
    ]
    clauses = parse_queries(*(f'"{phrase}"' for phrase in phrases))
    with settings(at_scale, NO_PRUNING_CONF):
        matches = match_clauses(
            index, frame(at_scale, SCHEMAS["query_clauses"], clauses)
        )
    assert_same_rows(
        matches, CORPUS.all_matches({c["clause_id"]: [c] for c in clauses})
    )
    assert {"the", "of"} <= {*index.common_words}
    assert shuffled[0].filter("term IN ('the', 'of')").isEmpty()


def test_rare_terms_are_colocated_and_common_terms_span_files(
    at_scale, index, shuffled
):
    for term in ("okapi", "the"):
        index.matches(frame(at_scale, "field string, term string", [("text", term)]))
    rare_file_count, common_file_count = (
        len(postings.inputFiles()) for postings in shuffled
    )
    assert (
        rare_file_count <= 2 <= common_file_count <= 4
        and len(index.postings.inputFiles()) == 48
    )


def test_saved_index_is_correct_after_inserts_and_deletes(at_scale, out):
    table_store = TableFolder(at_scale, out)
    old_posts = POSTS[:150]
    new_posts = make_synthetic_posts(9000, 150)
    new_posts.append({"id": -1, "text": "the newcomer", "hashtags": []})
    with table_store.commit() as commit:
        original_index = saved_index.save_index(
            commit, frame(at_scale, SCHEMAS["posts"], old_posts)
        )
        saved_index.remove_from_index(
            commit, original_index.documents.filter("id < 50")
        )
        saved_index.add_to_index(commit, frame(at_scale, SCHEMAS["posts"], new_posts))
    clauses = parse_queries(
        '"the zebra"', '"the newcomer"', "*com?r", "+*ebr* +of", "[w10 TO w19]"
    )
    corpus = brute_force.Corpus(old_posts[50:] + new_posts)
    assert (
        assert_matches_brute_force(
            at_scale, saved_index.load_index(table_store), corpus, clauses
        )
        > 100
    )
    assert original_index.postings.select("id").distinct().count() == 150


def test_rare_term_lookup_reads_one_file_per_index_part(
    at_scale, out, shuffled, monkeypatch
):
    monkeypatch.setattr(folder_module, "PARTS_PER_GENERATION", 3)
    table_store = TableFolder(at_scale, out)
    schema = SCHEMAS["posts"]
    many_files_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(at_scale, many_files_conf), table_store.commit() as commit:
        saved_index.save_index(commit, frame(at_scale, schema, POSTS[:100]))
        for batch in (POSTS[100:200], [], POSTS[200:300], POSTS[300:400]):
            saved_index.add_to_index(commit, frame(at_scale, schema, batch))
    updated_index = saved_index.load_index(table_store)
    corpus = brute_force.Corpus(POSTS[:400])
    assert (
        assert_matches_brute_force(
            at_scale, updated_index, corpus, parse_queries("zebra")
        )
        == 4
    )
    assert (
        len(shuffled[0].inputFiles())
        == len(table_store.paths(saved_index.POSTINGS_TABLE))
        == 3
    )
    assert len(updated_index.postings.inputFiles()) == 24
    assert_matches_brute_force(
        at_scale,
        updated_index,
        corpus,
        parse_queries('"of the"', "*:*", "/oka.*|w(12|21).?/"),
    )


def test_wildcard_candidates_are_filtered_by_rarest_ngram(either):
    words = [f"{n}{suffix}" for n in range(1000) for suffix in ("a", "ings")] + [
        "hiring",
        "ring",
    ]
    terms = frame(
        either, "field string, term string", [("text", word) for word in words]
    )
    ngram_index = dictionary.build_ngram_index(terms)
    clauses = [
        (n, "text", p) for n, p in enumerate(["*ing", "*r*", "*999ing?", "*ix*", "??"])
    ]
    clauses = frame(either, "clause_id bigint, field string, operand string", clauses)
    alternatives = F.array(patterns.wildcard_literals(clauses.operand))
    candidates = dictionary.find_ngram_candidates(ngram_index, clauses, alternatives)
    assert rows(candidates.groupBy("clause_id").count()) == [
        (0, 2),
        (1, 2),
        (2, 2),
        (4, 2002),
    ]


def test_regex_candidates_are_selected_per_alternative(either):
    words = [*map(str, range(1000)), "hire", "hiring", "recruiter", "remote", "hybrid"]
    terms = frame(
        either, "field string, term string", [("text", word) for word in words]
    )
    expected = {
        "remote|hybrid": 2,
        "(?:remote|hybrid|absent)": 2,
        ".*(r(e|ing)|uiter)": 3,
        "hybrid(s|ly)?|hybrid.+": 1,
        "remote|.+|..": len(words) + 1,
        "(?i)REMOTE|hybrid": len(words),
    }
    clauses = [(n, "text", pattern) for n, pattern in enumerate([*expected, None])]
    clauses = frame(either, "clause_id bigint, field string, operand string", clauses)
    alternatives = patterns.regex_literal_alternatives(clauses.operand)
    candidates = dictionary.find_ngram_candidates(
        dictionary.build_ngram_index(terms), clauses, alternatives
    )
    assert dict(rows(candidates.groupBy("operand").count())) == expected


@pytest.mark.parametrize("count, waste", [(20, 0), (3000, 20)])
def test_range_candidates_include_all_matches_with_few_false_positives(
    spark, count, waste
):
    terms = spark.range(20_000).selectExpr(
        "'text' AS field", "lpad(id, 5, '0') AS term"
    )
    spans = [(n * 613 % 19_990, n % 7 - 1) for n in range(count)]
    ranges = [("text", f"{low:05}", f"{low + width:05}") for low, width in spans]
    ranges += [
        ("text", None, "00004"),
        ("text", "19998", None),
        ("text", "09999", "10000"),
    ]
    ranges_df = frame(spark, "field string, low string, high string", ranges)
    candidates = dictionary.find_range_candidates(
        terms, ranges_df, F.col("low"), F.col("high")
    )
    in_range = "term BETWEEN ifnull(low, '') AND ifnull(high, 'z')"
    candidate_count, match_count = candidates.selectExpr(
        "count(*)", f"count_if({in_range})"
    ).first()
    assert match_count == sum(width + 1 for _, width in spans) + 5 + 2 + 2
    assert candidate_count <= match_count + waste * count


def test_deep_random_trees_match_brute_force(spark):
    rng, clauses = random.Random(1), []

    def add_clause(search_id: int, parent_id: int | None, kind: str) -> int:
        occur = rng.choices(
            ["should", "must", "must_not"], [10, 1 + (kind == "group"), 1]
        )[0]
        boost = rng.choice([None, None, 0.0, 0.5, 2.0])
        operand = rng.choice("abcdefgh")
        clause = dict(search_id=search_id, parent_id=parent_id, kind=kind, occur=occur)
        clauses.append(
            clause | dict(clause_id=len(clauses), boost=boost, operand=operand)
        )
        return len(clauses) - 1

    for search_id in range(60):
        group_ids = [None]
        for _ in range(rng.randint(1, 40)):
            group_ids.append(
                add_clause(
                    search_id, rng.choice(group_ids[-1 - search_id % 4 :]), "group"
                )
            )
        for group_id in rng.choices(group_ids, k=len(group_ids) * 3 // 2):
            add_clause(search_id, group_id, "term")
    token_lists = [
        [c for bit, c in enumerate("abcdefgh") if n >> bit & 1]
        for n in range(0, 256, 3)
    ]
    posts = [
        {"id": n, "text": " ".join(tokens), "hashtags": tokens[:2]}
        for n, tokens in enumerate(token_lists)
    ]
    transient_index = index_module.TransientIndex(frame(spark, SCHEMAS["posts"], posts))
    assert (
        assert_matches_brute_force(
            spark, transient_index, brute_force.Corpus(posts), clauses
        )
        > 1000
    )


def test_rounds_are_logarithmic_in_tree_size_and_exclude_cycles():
    def get_rounds(parents: list) -> list:
        groups = [
            {"clause_id": n, "parent_id": parent} for n, parent in enumerate(parents)
        ]
        return [step and step["round"] for _, _, step in placements(groups)]

    assert max(get_rounds([None, *range(9999)])) == 1
    assert max(get_rounds([None, *(n // 2 for n in range(1022))])) == 10
    assert get_rounds([None, 2, 1, 7]) == [0, None, None, None]


def test_job_count_does_not_scale_with_nesting_depth(at_scale, index):
    def count_jobs(text: str) -> int:
        sc = at_scale.sparkContext
        job_group = uuid.uuid4().hex
        sc.setJobGroup(job_group, text)
        with settings(at_scale, NO_PRUNING_CONF):
            assert (
                assert_matches_brute_force(at_scale, index, CORPUS, parse_queries(text))
                > 0
            )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert (
        count_jobs("(okapi +" * 60 + "zebra" + ")" * 60)
        <= count_jobs("(okapi +(zebra))") + 2
    )

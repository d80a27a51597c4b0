"""Tests that shuffle volume, disk usage and per-task memory stay bounded as tables grow."""

from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postsift.functions import matrices
from postsift.operators import index as index_module
from postsift.operators import (
    joins,
    keyword_search,
    neighbours,
    pruning,
    saved_index,
    sorting,
)
from postsift.operators.analysis import PAIR_SEPARATOR
from postsift.operators.bloom import bloom_semi_join
from postsift.operators.clause_trees import score_searches
from postsift.operators.encoders import TokenMeanEncoder
from postsift.operators.joins import BROADCAST_LIMIT_KEY
from postsift.operators.serving import PAGE_KEY, join_pages_to_requests
from postsift.operators.vector_search import Metric, score_all_pairs, nearest
from postsift.operators.vector_updates import DOCUMENT_VECTORS_TABLE
from postsift.operators.word_clouds import (
    find_collocations,
    count_spellings,
    merge_spelling_variants,
)
from postsift.plans import (
    evaluation,
    evaluation_sql,
    flows,
    indexing,
    indexing_sql,
    serving,
    streams,
)
from postsift.session import settings, get_shared_dir
from postsift.sources import array_files, array_splits
from postsift.sources.folder import Commit, TableFolder
from postsift.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    get_physical_plan,
    rows,
)
from tests.test_pruning import POSTS, assert_matches_brute_force, parse_queries
from tests.test_scaling import max_partition_rows, get_shuffle_keys
from tests.test_vectors import compute_recall


@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_vector_packing_is_lossless(kind):
    vectors = matrices.matrix_to_list_array(
        np.random.default_rng(0).normal(size=(9, 33)).astype(kind)
    )
    for batch in (vectors, vectors[4:5], vectors[:0]):
        assert (
            matrices.unpack_vectors(matrices.pack(batch)).to_pylist()
            == batch.to_pylist()
        )


def test_neighbour_search_leaves_no_vector_copies_on_disk(spark):
    rng = np.random.default_rng(0)
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    points = rng.normal(size=(20, 256)).repeat(30, axis=0) + rng.normal(
        0, 0.2, (600, 256)
    )
    posts = dict(enumerate(points))
    before = set(shared_dir.rglob("*"))
    embeddings = frame(spark, "id bigint, embedding array<double>", posts.items())
    with settings(spark, {BROADCAST_LIMIT_KEY: "700000"}):
        result = neighbours.nearest_neighbours(
            embeddings, 5, neighbours.AnnConfig(audited=64)
        )
    assert (
        sum(file.stat().st_size for file in set(shared_dir.rglob("*")) - before)
        < points.nbytes
    )
    assert compute_recall(result, posts, posts, 5, skip_self=True) >= 0.9


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of the latest write to each table."""
    plan_by_table, original_write = {}, Commit._write

    def spy_write(commit, name, table, *args, **options):
        plan_by_table[name] = get_physical_plan(table)
        return original_write(commit, name, table, *args, **options)

    monkeypatch.setattr(Commit, "_write", spy_write)
    return plan_by_table


def read_latest_postings(store) -> list[list[tuple]]:
    """Return the ``(term, doc, id)`` rows of each file in the latest part, in stored order."""
    part = Path(store.paths(saved_index.POSTINGS_TABLE)[-1])
    files = (
        pq.read_table(file, columns=["term", "doc", "id"])
        for file in part.glob("*.parquet")
    )
    return sorted(list(zip(*file.to_pydict().values())) for file in files)


def test_index_is_sorted_into_bounded_files_and_purged_without_shuffle(
    at_scale, out, plans, monkeypatch
):
    monkeypatch.setattr(sorting, "ROWS_PER_RANGE", 500)
    with TableFolder(at_scale, out).commit() as commit:
        index = saved_index.save_index(
            commit, frame(at_scale, SCHEMAS["posts"], POSTS[:200])
        )
        before = read_latest_postings(commit)
        assert (
            saved_index.remove_from_index(commit, index.documents.filter("id % 3 = 0"))
            == 67
        )
    assert sum(before, []) == sorted(sum(before, [])) and max(map(len, before)) < 1000
    assert read_latest_postings(commit) == [
        [row for row in file if row[2] % 3] for file in before
    ]
    assert " Exchange " not in plans[saved_index.POSTINGS_TABLE]


def test_large_append_is_sorted_into_bounded_files(at_scale, out, plans, monkeypatch):
    with TableFolder(at_scale, out).commit() as commit:
        saved_index.save_index(
            commit, frame(at_scale, SCHEMAS["posts"], POSTS[:20]), started=0
        )
        monkeypatch.setattr(sorting, "ROWS_PER_RANGE", 500)
        saved_index.add_to_index(
            commit, frame(at_scale, SCHEMAS["posts"], POSTS[20:200])
        )
    added = read_latest_postings(commit)
    assert sum(added, []) == sorted(sum(added, [])) and max(map(len, added)) < 1000
    assert {row[2] for file in added for row in file} == set(range(20, 200))
    assert "rangepartitioning" not in plans[saved_index.POSTINGS_TABLE]


@pytest.fixture
def salted(monkeypatch):
    """Capture the left DataFrame shuffled by each salted join."""
    inputs, join = [], joins.salted_join
    monkeypatch.setattr(
        joins, "salted_join", lambda *args: inputs.append(args[0]) or join(*args)
    )
    return inputs


def test_large_dictionary_shuffles_only_rare_term_postings(spark, data, salted):
    data.add("posts", POSTS[:300])
    with settings(spark, {BROADCAST_LIMIT_KEY: "12000"}):
        postings = indexing.build_lexical_index(spark, data.path)
    count = assert_matches_sql(postings, data.path, indexing_sql.POSTINGS)
    assert 0 < salted[0].count() < count / 4


def test_large_vocabulary_shuffles_only_rare_tokens_and_gives_same_vectors(
    spark, salted
):
    vectors = np.random.default_rng(0).normal(size=(5000, 8)).tolist()
    entries = zip(["the", *(f"w{n}" for n in range(4999))], vectors)
    token_vectors = frame(spark, SCHEMAS["token_vectors"], entries)
    posts = frame(
        spark, "id bigint, text string", [*POSTS[:300], (-1, None), (-2, "w4001 w4001")]
    )
    expected = rows(TokenMeanEncoder(token_vectors, 8).encode(posts, "text"))
    with settings(spark, {BROADCAST_LIMIT_KEY: "10000"}):
        assert (
            rows(TokenMeanEncoder(token_vectors, 8).encode(posts, "text")) == expected
        )
    assert 0 < salted[0].count() < sum(n_tokens for _, _, n_tokens, _ in expected) / 5


def test_scoring_parallelism_scales_with_match_count(spark, monkeypatch):
    with TableFolder(spark).commit() as commit:
        index = saved_index.save_index(
            commit, frame(spark, SCHEMAS["posts"], POSTS[:300])
        )
    queries = frame(
        spark, "query_id bigint, query_text string", enumerate(["the"] * 20)
    )
    expected = rows(
        keyword_search.score_documents(index, keyword_search.query_terms(queries))
    )
    monkeypatch.setattr(index_module, "MATCHES_PER_TASK", 400)
    scores = keyword_search.score_documents(index, keyword_search.query_terms(queries))
    assert max_partition_rows(scores) < 800
    assert_same_rows(scores, expected)
    clauses = frame(
        spark, SCHEMAS["query_clauses"], parse_queries(*['the "of w1"~3'] * 4)
    )
    assert set(get_shuffle_keys(score_searches(index, clauses))) == {"doc"}


def test_file_term_ranges_are_computed_without_sorting_postings(at_scale, out, plans):
    with TableFolder(at_scale, out).commit() as commit:
        saved_index.save_index(commit, frame(at_scale, SCHEMAS["posts"], POSTS[:50]))
    ranges = rows(commit.read(saved_index.POSTING_FILES_TABLE).select("first", "last"))
    assert ranges == [
        (file[0][0], file[-1][0]) for file in read_latest_postings(commit)
    ]
    assert "Sort" not in plans[saved_index.POSTING_FILES_TABLE]


@pytest.fixture
def wide(spark):
    """Return one partition of wide vectors, a query, and a metric that rejects large batches."""

    def decode(vectors):
        assert len(vectors) <= 1500
        return matrices.as_matrix(vectors)

    vector_expr = "array_repeat(float(id % 2000), 768) AS embedding"
    query = frame(spark, "query_id bigint, embedding array<float>", [(1, [1.0] * 768)])
    return (
        spark.range(4000, numPartitions=1).selectExpr("id", vector_expr),
        query,
        Metric(decode),
    )


def test_nearest_processes_wide_vectors_in_small_batches(wide):
    vectors, query, metric = wide
    top_hits = nearest(vectors, query, 3, metric).select("rank", "id")
    assert rows(top_hits) == [(1, 1999), (2, 3999), (3, 1998)]


def test_score_all_pairs_processes_wide_vectors_in_small_batches(wide):
    scores = score_all_pairs(*wide).select("id", "score")
    assert rows(scores) == [(n, n % 2000 * 768.0) for n in range(4000)]


def test_singleton_bigrams_in_small_word_clouds_are_not_shuffled(spark, salted):
    texts = [(n, f"a{n} b{n} c{n} d{n}") for n in range(500)]
    texts += [(-1, text) for n in range(20) for text in ("cover letter", f"w{n}")]
    posts = frame(spark, "author int, text string", texts)
    stop_words = frame(spark, "word string", [])
    with settings(spark, {BROADCAST_LIMIT_KEY: "2000"}):
        collocations = find_collocations(
            count_spellings(posts, stop_words, ["author"]), ["author"]
        )
    assert rows(collocations.select("author", "term", "freq")) == [
        (-1, "cover letter", 20)
    ]
    assert [df.count() for df in salted] == [1]


def test_merges_spelling_variants_without_window(spark):
    counts = dict(
        TipS=2, Tips=2, tips=1, CVs=3, CVS=1, cvs=2, Job=1, JobS=1, Jobs=1, job=2
    )
    merged = merge_spelling_variants(
        frame(spark, "word string, n bigint", counts.items())
    )
    expected = [
        ("cv", "cvs", "CVs", 6),
        ("job", "job", "Job", 5),
        ("tip", "tips", "TipS", 5),
    ]
    assert rows(merged) == expected and "Window" not in get_physical_plan(merged)


def test_single_large_document_file_is_indexed_across_tasks(spark, out, monkeypatch):
    monkeypatch.setattr(saved_index, "DOCUMENTS_PER_SORT", 20)
    with TableFolder(spark, out).commit() as commit:
        posts = frame(spark, SCHEMAS["posts"], POSTS[:200]).coalesce(1)
        saved_index.save_index(commit, posts, started=0)
    docs_per_file = [
        len({doc for _, doc, _ in file}) for file in read_latest_postings(commit)
    ]
    assert (
        sum(docs_per_file) == commit.count("progress") == 200
        and max(docs_per_file) < 40
    )


def test_posting_ids_are_run_length_and_delta_encoded():
    rng = np.random.default_rng(0)
    ids = 2**60 + rng.integers(2**24, size=5000).cumsum()
    docs = np.arange(5000)
    docs = docs.repeat(rng.integers(1, 4, 5000))
    postings = pa.table({"doc": docs, "id": ids[docs]})
    block = sorting._compress_block(postings, ["doc"])
    assert len(block) < 4.2 * len(ids)
    assert sorting._decompress_block(pa.py_buffer(block)).equals(postings)


@pytest.mark.parametrize(
    "ids", [[0, 0, 2**63 - 1, -(2**63), -(2**63), -1, 0], [5, None, None, 5]]
)
def test_range_sort_preserves_extreme_values_and_nulls(spark, ids):
    input_rows = [
        ("a", n, id, [None, [], [n, None]][n % 3]) for n, id in enumerate(ids * 9)
    ]
    df = frame(
        spark, "term string, doc bigint, id bigint, positions array<int>", input_rows
    )
    sorted_df = sorting.sorted_in_ranges(df.coalesce(1), ["term", "doc"])
    assert [tuple(row) for row in sorted_df.collect()] == input_rows


def test_building_and_arranging_large_index_sorts_postings_once(
    at_scale, data, out, monkeypatch
):
    data.add("posts", POSTS[:100])
    sort_keys, sort = [], saved_index.sorted_in_ranges
    monkeypatch.setattr(
        saved_index,
        "sorted_in_ranges",
        lambda *args: sort_keys.append(args[1]) or sort(*args),
    )
    max_scores = indexing.arrange_lexical_index(at_scale, data.path, out_dir=out)
    assert [list(keys) for keys in sort_keys] == [["term", "doc"], ["gram", "term"]]
    assert saved_index.load_index(TableFolder(at_scale, out)).is_arranged
    assert assert_matches_sql(max_scores, data.path, indexing_sql.TERM_MAX_SCORES) > 100


def test_evaluation_deduplication_parallelism_scales_with_post_count(
    spark, data, monkeypatch
):
    data.add("posts", POSTS[:300] + POSTS[:40])
    data.add("saved_queries", [{"query_id": 1, "query_text": "w1 the"}])
    data.add("token_vectors", [{"token": "the", "embedding": [1.0] * 32}])
    indexed, save = [], evaluation.save_index
    monkeypatch.setattr(evaluation, "POSTS_PER_TASK", 30)
    monkeypatch.setattr(
        evaluation, "save_index", lambda *args: indexed.append(args[1]) or save(*args)
    )
    quality = evaluation.evaluate_search_quality(spark, data.path)
    assert max_partition_rows(indexed[0]) < 60 and indexed[0].count() == 300
    assert assert_matches_sql(quality, data.path, evaluation_sql.SEARCH_QUALITY) == 3


@pytest.mark.parametrize("k, kth", [(1, 9), (100, 9), (101, 8), (1000, 0)])
def test_common_term_threshold_is_computed_without_sorting_postings(spark, k, kth):
    postings = spark.range(1000).selectExpr(
        "'text' AS field", "'job' AS term", "id % 10 AS tf"
    )
    terms = postings.limit(1).selectExpr(
        "field", "term", "1 AS query_id", "1.0 AS ceiling"
    )
    terms = terms.withColumns(
        {name: F.lit(1000) for name in index_module.STATS_COLUMNS}
    )
    thresholds = pruning._kth_best_scores(postings, terms, k, F.col("tf"))
    map_side_plan = get_physical_plan(thresholds).partition(
        "Exchange hashpartitioning"
    )[2]
    assert "partial_count" in map_side_plan and "Sort" not in map_side_plan
    assert rows(thresholds) == [("text", "job", kth)]


def get_compression_codecs(folder: str) -> set[str]:
    """Return the compression codecs used by the Parquet files in a directory."""
    footers = map(
        pq.read_metadata, Path(folder.removeprefix("file:")).glob("*.parquet")
    )
    return {
        meta.row_group(0).column(0).compression
        for meta in footers
        if meta.num_row_groups
    }


def test_full_size_collection_uses_zstd_and_indexes_only_common_word_bigrams(
    at_scale, data, out, monkeypatch
):
    data.add("posts", POSTS[:60])
    temp_codecs = []
    original_write = array_files.written

    def spy_write(*args, **options):
        df = original_write(*args, **options)
        temp_codecs.append(
            get_compression_codecs(df.inputFiles()[0].rpartition("/")[0])
        )
        return df

    for module in (array_files, array_splits):
        monkeypatch.setattr(module, "written", spy_write)
    assert (
        flows.index_full_size_collection(at_scale, data.path, out_dir=out).count() == 60
    )
    store = TableFolder(at_scale, out)
    terms = {term for file in read_latest_postings(store) for term, _, _ in file}
    bigram_words = {
        word
        for term in terms
        if PAIR_SEPARATOR in term
        for word in term.split(PAIR_SEPARATOR)
    }
    assert bigram_words and bigram_words <= {
        *saved_index.load_index(store).common_words
    }
    assert [
        *temp_codecs,
        get_compression_codecs(store.paths(saved_index.DOCUMENTS_TABLE)[0]),
    ] == [{"ZSTD"}] * 3


@pytest.mark.parametrize("filter_keys", [0, 5000])
def test_phrase_search_matches_common_words_via_adjacent_term_postings(
    at_scale, out, monkeypatch, filter_keys
):
    monkeypatch.setattr(saved_index, "COMMON_WORDS", 2)
    monkeypatch.setattr(index_module, "MAX_FILTER_KEYS", filter_keys)
    rng = np.random.default_rng(0)
    words = ["the", "of"] * 3 + ["cat", "dog"]
    texts = [rng.choice(words, n % 12).tolist() for n in range(120)]
    posts = [
        {"id": n, "text": " ".join(t), "hashtags": t[:3]} for n, t in enumerate(texts)
    ]
    with TableFolder(at_scale, out).commit() as commit:
        base_index = saved_index.save_index(
            commit, frame(at_scale, SCHEMAS["posts"], posts[:80])
        )
        saved_index.remove_from_index(commit, base_index.documents.filter("id < 10"))
        saved_index.add_to_index(commit, frame(at_scale, SCHEMAS["posts"], posts[80:]))
    terms = {
        term
        for term, in commit.read(saved_index.POSTINGS_TABLE).select("term").collect()
    }
    assert {
        f"the{PAIR_SEPARATOR}of",
        "cat",
    } <= terms and f"the{PAIR_SEPARATOR}cat" not in terms
    phrases = [
        " ".join(p)
        for n in (2, 3)
        for p in product(["the", "of", "cat", "dog"], repeat=n)
    ]
    clauses = parse_queries(
        *(f'"{phrase}"' for phrase in phrases), '"the cat"~2', '"the absent"', "cat"
    )
    index = saved_index.load_index(commit)
    corpus = brute_force.Corpus(posts[10:])
    assert assert_matches_brute_force(at_scale, index, corpus, clauses) > 500


def test_phrase_search_does_not_reshuffle_plain_term_postings(at_scale, out):
    with TableFolder(at_scale, out).commit() as commit:
        index = saved_index.save_index(
            commit, frame(at_scale, SCHEMAS["posts"], POSTS[:50])
        )
    clauses = frame(at_scale, SCHEMAS["query_clauses"], parse_queries('"the zebra" w1'))
    with settings(at_scale, {index_module.PRUNE_THRESHOLD_KEY: str(10**18)}):
        plan_lines = get_physical_plan(score_searches(index, clauses)).splitlines()
    posting_filters = (
        line for line in plan_lines if " Filter " in line and "term#" in line
    )
    assert any(
        "positions#" in line and "ends_pair" not in line for line in posting_filters
    )


@pytest.fixture
def one_request(data):
    """Create two posts and one phrase search request that matches only the first."""
    data.add(
        "posts",
        [{"id": 1, "text": "the the zebra"}, {"id": 2, "text": "zebra the okapi"}],
    )
    data.add("token_vectors", [{"token": "the", "embedding": [1.0] * 32}])
    search_request = {
        "request_id": 1,
        "query_text": '"the zebra"',
        "top_k": 1,
        "engine": "lexical",
    }
    return (
        data.add("search_requests", [search_request]).add("stop_words", [("the",)]).path
    )


def test_request_stream_is_served_from_zstd_compressed_vectors(spark, one_request, out):
    responses = streams.stream_search_requests(spark, one_request, out_dir=out)
    assert rows(responses.select("status", "hit_ids")) == [("ok", [1])]
    assert get_compression_codecs(
        TableFolder(spark, out).paths(DOCUMENT_VECTORS_TABLE)[0]
    ) == {"ZSTD"}


def test_results_pages_do_not_index_rare_word_bigrams(
    at_scale, one_request, out, monkeypatch
):
    monkeypatch.setattr(saved_index, "COMMON_WORDS", 1)
    pages = serving.typed_results_pages(at_scale, one_request, out_dir=out)
    assert rows(pages.select("kind", "id", "term")) == [
        ("hit", 1, None),
        ("word", None, "zebra"),
    ]
    # Four whole-field postings, five unigram postings and the bigram "the the".
    assert TableFolder(at_scale, out).count(saved_index.POSTINGS_TABLE) == 10


def test_word_clouds_do_not_index_rare_word_bigrams(
    at_scale, one_request, out, monkeypatch
):
    monkeypatch.setattr(saved_index, "COMMON_WORDS", 1)
    clouds = serving.request_word_clouds(at_scale, one_request, out_dir=out)
    assert rows(clouds) == [(1, "zebra", "zebra", 1, 1.0)]
    assert TableFolder(at_scale, out).count(saved_index.POSTINGS_TABLE) == 10


def test_hit_text_is_not_duplicated_on_disk_per_request(either, out):
    # Random, incompressible texts that together exceed Parquet's dictionary size limit.
    rng = np.random.default_rng(0)
    page_ddl = "query_text string, engine string, top_k int"
    hits = [(f"q{n}", "lexical", 1, rng.bytes(500).hex()) for n in range(2000)]
    request_rows = [(n, *hits[n % 2000][:3]) for n in range(20_000)]
    requests = frame(either, f"request_id bigint, {page_ddl}", request_rows).coalesce(1)
    joined = join_pages_to_requests(
        requests, frame(either, f"{page_ddl}, text string", hits)
    )
    saved = TableFolder(either, out).replace(serving.HITS_TABLE, joined.drop(*PAGE_KEY))
    assert rows(saved) == [(n, hits[n % 2000][3]) for n in range(20_000)]
    assert (
        sum(file.stat().st_size for file in Path(out).rglob("*.parquet"))
        < 2 * 2000 * 1000
    )


def test_bloom_filter_build_shuffles_keys_without_map_side_aggregation(spark):
    keys = spark.range(0, 100_000, 50, numPartitions=40)
    filtered = bloom_semi_join(spark.range(100_000), keys, "id", 2000)
    _, shuffle, map_side_plan = get_physical_plan(filtered).partition(
        "Exchange hashpartitioning"
    )
    assert shuffle and "bit_or" not in map_side_plan and "Exchange" not in map_side_plan
    assert {*range(0, 100_000, 50)} <= {
        n for n, in rows(filtered)
    } and filtered.count() < 2300

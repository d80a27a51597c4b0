"""Streams give the same result however their input is batched, ordered and interrupted."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from postsift.operators import keyword_search
from postsift.operators.saved_index import load_index
from postsift.plans import clouds, flows, streams
from postsift.plans.streams import Pace
from postsift.sources import files
from postsift.sources.folder import TableFolder
from tests import brute_force
from tests.odd_tables import make_deliveries
from tests.statements import SQL_BY_JOB
from tests.support import (
    DataFolder,
    assert_matches_sql,
    assert_same_rows,
    frame,
    read_records,
    rows,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMED_TABLES = {
    streams.collect_feed_stream: "feed_posts",
    streams.collect_until_size_cap: "feed_posts",
    streams.stream_unique_posts: "feed_posts",
    streams.stream_index_updates: "feed_posts",
    streams.stream_embed_posts: "feed_posts",
    streams.stream_query_alerts: "feed_posts",
    streams.stream_hashtag_counts: "feed_posts",
    streams.stream_word_clouds: "feed_posts",
    streams.stream_search_requests: "search_requests",
    streams.stream_dense_top_hits: "post_vectors",
}


@pytest.fixture
def crash(monkeypatch):
    """Makes the next commit to a folder fail, just before or just after it is published."""
    publish, planned = files.publish, {}

    def publish_or_fail(spark, path, content):
        moment = planned.pop(str(Path(path).parents[1]), None)
        if moment != "before":
            publish(spark, path, content)
        if moment:
            raise OSError("the machine is gone")

    monkeypatch.setattr(files, "publish", publish_or_fail)
    return planned.__setitem__


def test_crashes_and_late_files_lose_and_double_nothing(
    spark, odd_dir, tmp_path, crash
):
    def interrupted(job) -> None:
        table = STREAMED_TABLES[job]
        root = tmp_path / job.__name__
        shutil.copytree(
            odd_dir, root, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        data = DataFolder(root)
        out = str(root / "out")
        everything = read_records(odd_dir, table)
        data.add(table, everything[::3])
        # The capped collector sets its budget by what is waiting, so its files all come first.
        if job is not streams.collect_until_size_cap:
            job(spark, data.path, out_dir=out)
        data.add(table, everything[2::3]).add(table, everything[1::3])
        for moment in ("before", "after"):
            crash(out, moment)
            with pytest.raises(StreamingQueryException, match="the machine is gone"):
                job(spark, data.path, out_dir=out, pace=ONE_FILE_PER_BATCH)
        result = job(spark, data.path, out_dir=out, pace=ONE_FILE_PER_BATCH)
        assert assert_matches_sql(result, odd_dir, SQL_BY_JOB[job]) > 0

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(interrupted, STREAMED_TABLES))


def test_the_whole_chain_can_be_run_again_after_a_crash(spark, odd_dir, out, crash):
    job = clouds.feed_to_word_clouds
    # The first crash hits the collector, the second the commit of index, hits and clouds.
    for moment in ("after", "before"):
        crash(out, moment)
        with pytest.raises(Exception, match="the machine is gone"):
            job(spark, odd_dir, out_dir=out)
    assert_matches_sql(job(spark, odd_dir, out_dir=out), odd_dir, SQL_BY_JOB[job])
    assert TableFolder(spark, out).count("rejected_deliveries") == 10


def test_the_flow_from_archives_can_be_run_again_at_any_stage(
    spark, odd_dir, out, crash
):
    # These hit the repair twice, then the collector twice, and then the indexer.
    stops = [(out, "before"), (out, "after")] * 2 + [(f"{out}/index", "after")]
    for stop in stops:
        crash(*stop)
        with pytest.raises(Exception, match="the machine is gone"):
            flows.collect_index_and_search(spark, odd_dir, out_dir=out)
    hits = flows.collect_index_and_search(spark, odd_dir, out_dir=out)
    assert_same_rows(hits, brute_force.store_hits(odd_dir))
    reports = ("damaged_files", "archive_quarantine", "rejected_deliveries")
    assert all(map(TableFolder(spark, out).count, reports))


def test_a_store_without_its_checkpoint_is_not_resumed(spark, odd_dir, out, tmp_path):
    streams.collect_feed_stream(spark, odd_dir, out_dir=out)
    incomplete = shutil.copytree(
        out, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streams.collect_feed_stream(spark, odd_dir, out_dir=str(incomplete))


def test_a_streamed_index_is_searchable_after_every_batch(spark, data, out):
    terms = frame(spark, "query_id int, term string, weight double", [(1, "fair", 1.0)])
    for batches in (1, 2):
        data.add("feed_posts", make_deliveries()[:2])
        streams.stream_index_updates(spark, data.path, out_dir=out)
        hits = keyword_search.search(load_index(TableFolder(spark, out)), terms, 10)
        assert rows(hits.select("id")) == [(1,)] * batches


def make_ten_byte_posts(numbers) -> list[dict]:
    return [{"delivery_id": n, "id": n, "text_bytes": b"job 456789"} for n in numbers]


def test_the_size_cap_keeps_whole_chunks_and_ends_a_live_stream(spark, data, out):
    def collect(pace: Pace, **settings) -> list[tuple]:
        job = streams.collect_until_size_cap
        return rows(
            job(spark, data.path, out_dir=out, chunk_size=4, pace=pace, **settings)
        )

    data.add("feed_posts", make_ten_byte_posts([2, 0, 1])).add(
        "feed_posts", make_ten_byte_posts([3, 4])
    )
    assert collect(ONE_FILE_PER_BATCH, budget=100)[-2:] == [
        (3, 3, 0, 40),
        (4, 4, 1, 50),
    ]

    for numbers in (range(5, 11), range(11, 20), range(20, 30)):
        data.add("feed_posts", make_ten_byte_posts(numbers))
    three_chunks = [(n, n, n // 4, 40 * (n // 4 + 1)) for n in range(12)]
    assert collect(Pace(files_per_batch=1, follow="1 second")) == three_chunks
    assert collect(ONE_FILE_PER_BATCH) == three_chunks
    assert TableFolder(spark, out).count("posts") == 12


@pytest.mark.parametrize("budget, stored", [(0, 0), (40, 4), (41, 8)])
def test_a_chunk_is_stored_only_if_it_starts_under_the_budget(
    spark, data, budget, stored
):
    data.add("feed_posts", make_ten_byte_posts(range(20)))
    kept = streams.collect_until_size_cap(spark, data.path, budget=budget, chunk_size=4)
    assert kept.count() == stored


@pytest.mark.parametrize(
    "pace", [Pace(), ONE_FILE_PER_BATCH], ids=["at once", "file by file"]
)
def test_the_size_cap_follows_delivery_order_not_file_order(spark, data, out, pace):
    for numbers in (range(20, 40), range(1, 20, 2), range(0, 20, 2)):
        data.add("feed_posts", make_ten_byte_posts(numbers))
    kept = streams.collect_until_size_cap(
        spark, data.path, out_dir=out, chunk_size=4, pace=pace
    )
    assert rows(kept) == [(n, n, n // 4, 40 * (n // 4 + 1)) for n in range(20)]
    assert rows(TableFolder(spark, out).read("posts").select("id")) == [
        (n,) for n in range(20)
    ]


def test_a_delivery_too_late_for_its_place_is_set_aside(spark, data, out):
    for numbers in ([0, 2], [1, 3]):
        data.add("feed_posts", make_ten_byte_posts(numbers))
        kept = streams.collect_until_size_cap(spark, data.path, out_dir=out, budget=100)
    assert rows(kept.select("id")) == [(0,), (2,), (3,)]
    assert rows(TableFolder(spark, out).read("late_deliveries").select("id")) == [(1,)]

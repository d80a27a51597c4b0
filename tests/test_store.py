"""Tests for feed rules, the JSON store and the table of current posts."""

import json
from pathlib import Path

import pytest

from postsift.plans import feed, store, store_sql
from postsift.session import settings
from postsift.sources.folder import TableFolder
from postsift.sources.post_store import STORED_KEYS
from tests.odd_tables import make_deliveries
from tests.support import assert_matches_sql, rows


def test_feed_rules_are_configurable(spark, data):
    texts = [b"Fair JOB", b"job", b"C++ jobs"]
    data.add(
        "feed_posts", [{"delivery_id": n, "text_bytes": t} for n, t in enumerate(texts)]
    )
    matches = feed.match_feed_rules(spark, data.path, rules=["Job fair", "c++", "fair"])
    assert rows(matches.drop("id")) == [(0, [1, 3]), (2, [2])]
    for invalid_rules in ([], [" "], "job"):
        with pytest.raises(ValueError):
            feed.match_feed_rules(spark, data.path, rules=invalid_rules)


def test_rejected_deliveries_preserve_raw_bytes(spark, data, out):
    # The malformed bytes are synthetic test data.
    texts = [b"", None, b"\xed\xa0\x80"]
    data.add(
        "feed_posts", [{"delivery_id": n, "text_bytes": t} for n, t in enumerate(texts)]
    )
    feed.validate_feed_text(spark, data.path, out_dir=out)
    rejected_df = (
        TableFolder(spark, out)
        .read("rejected_deliveries")
        .select("status", "text_bytes")
    )
    assert rows(rejected_df) == [("malformed", texts[2]), ("missing", None)]


def test_append_writes_plain_json_and_is_idempotent_per_batch_name(spark, data, out):
    data.add("posts", [{"id": 2**63 - 1}])
    data.add(
        "feed_posts",
        [{"delivery_id": 1, "id": 1, "text_bytes": "job 求人 🙏".encode()}],
    )
    row_counts = [
        store.append_feed_to_store(
            spark, data.path, out_dir=out, batch_name=name
        ).count()
        for name in ("monday", "monday", "tuesday", None)
    ]
    assert row_counts == [2, 2, 3, 4]
    json_text = "".join(
        file.read_text("utf-8") for file in Path(out, "posts").glob("*/*.json")
    )
    assert "job 求人 🙏" in json_text and str(2**63 - 1) in json_text
    assert {tuple(json.loads(line)) for line in json_text.splitlines()} == {STORED_KEYS}


def test_upsert_handles_out_of_order_and_duplicate_deliveries(spark, data, out):
    data.add("posts", [{"id": n, "text": "stored"} for n in (0, 0, 99)])
    for batch in (make_deliveries()[30:], make_deliveries()[:30]):
        data.add("feed_posts", batch)
        merged_df = store.upsert_feed_into_store(
            spark, data.path, out_dir=out, batches=3
        )
        assert_matches_sql(merged_df, data.path, store_sql.UPSERTED_STORE)


def test_typed_posts_are_partitioned_by_date_and_overwritten_on_rerun(spark, data, out):
    data.add("posts", [(1, "2024-02-09 23:30:00-08:00"), (2, "None")])
    assert [
        store.parse_stored_posts(spark, data.path, out_dir=out).count() for _ in "ab"
    ] == [2, 2]
    (table_path,) = TableFolder(spark, out).paths("typed_posts")
    partitions = sorted(path.name for path in Path(table_path).glob("post_date=*"))
    assert partitions == [
        "post_date=2024-02-10",
        "post_date=__HIVE_DEFAULT_PARTITION__",
    ]


def test_progress_csv_rows_are_sorted_across_files(spark, odd_dir, out):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        feed.progress_curve(spark, odd_dir, out_dir=out)
    part_files = sorted(Path(*TableFolder(spark, out).paths("progress")).glob("*.csv"))
    lines_per_file = [path.read_text().splitlines() for path in part_files]
    assert len(part_files) > 1 and {header for header, *_ in lines_per_file} == {"x,y"}
    assert [
        int(line.split(",")[0]) for _, *body in lines_per_file for line in body
    ] == list(range(1, 61))

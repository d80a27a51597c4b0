"""Tests for reading, quarantining and repairing archive files. All corruption is synthetic."""

import csv
import json
import random
from pathlib import Path

import pytest

from postsift.plans import archives, flows, serving, streams
from postsift.sources.folder import TableFolder
from tests import brute_force
from tests.odd_tables import make_archive_bodies
from tests.support import assert_same_rows, rows


def test_indexes_and_searches_archive_directory(spark, tmp_path, out):
    mixed, valid, truncated = make_archive_bodies()[:3]
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name, body in dict(
        mixed=mixed, sound=valid, cut=truncated, blank="\n", nil=""
    ).items():
        (input_dir / f"{name}.json").write_text(body, encoding="utf-8")
    hits = archives.index_and_search_archives(
        spark, "", input_dir=str(input_dir), query="B", out_dir=out
    )
    assert rows(hits.select("id", "hashtags", "text")) == [
        (12, "['#job']", "remote job b")
    ]

    store = TableFolder(spark, out)
    quarantined = store.read(archives.QUARANTINE_TABLE).collect()
    file_errors = {
        Path(row.path).stem: row.reason for row in quarantined if row.pos is None
    }
    assert file_errors == {
        "cut": "not one JSON array",
        "blank": "empty file",
        "nil": "empty file",
    }
    assert sum(row.raw is not None for row in quarantined) == 11
    (progress_file,) = Path(*store.paths("progress")).glob("*.csv")
    header, *points = csv.reader(progress_file.read_text().splitlines())
    assert (
        header == ["x", "y"]
        and int(points[-1][0]) == 7
        and 0 < float(points[-1][1]) < 600
    )


def test_repair_writes_valid_store_and_reports_corrupt_files(spark, data, out):
    data.add("archive_files", list(enumerate(make_archive_bodies()[1:5])))
    archives.repair_post_archives(spark, data.path, out_dir=out)
    store = TableFolder(spark, out)
    assert rows(store.read("damaged_files").drop("reason")) == [(1, 1), (2, 2), (3, 4)]
    stored = spark.read.json(store.paths("posts"))
    assert stored.columns == [
        "Hashtags",
        "author_id",
        "created_at",
        "id",
        "place",
        "text",
    ]
    assert stored.count() == 9


def test_repaired_store_loads_with_places_after_collector_appends(spark, data, out):
    data.add("archive_files", [(0, make_archive_bodies()[0][:-1])])
    data.add("feed_posts", [{"id": 1, "text_bytes": b"job", "geo": '{"place_id"'}])
    data.add(
        "feed_posts",
        [{"id": 2, "text_bytes": b"a job fair", "geo": '{"place_id": "p2"}'}],
    )
    assert archives.repair_post_archives(spark, data.path, out_dir=out).count() == 5
    assert streams.collect_feed_stream(spark, data.path, out_dir=out).count() == 7
    for input_dir in (out, f"{out}/posts"):
        loaded = archives.load_post_archives(spark, "", input_dir=input_dir)
        assert rows(loaded.select("place_id")) == [("p1",), ("p2",)] + [(None,)] * 5
    hits = archives.index_and_search_archives(spark, "", input_dir=out, query="fair")
    assert rows(hits.select("id")) == [(2,)]

    archives.repair_post_archives(spark, data.path, out_dir=out)
    assert archives.load_post_archives(spark, "", input_dir=out).count() == 5


def test_only_jsonl_files_allow_records_outside_an_array(spark, tmp_path, out):
    record = json.dumps({"id": 1, "text": "a", "Hashtags": []})
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name in ("lines.jsonl", "archive.json"):
        (input_dir / name).write_text(f"{record}\n\n{record[:9]}")
    loaded = archives.load_post_archives(
        spark, "", input_dir=str(input_dir), out_dir=out
    )
    assert loaded.count() == 1
    quarantined = (
        TableFolder(spark, out).read(archives.QUARANTINE_TABLE).select("reason", "raw")
    )
    assert rows(quarantined) == [
        ("no integer id", record[:9]),
        ("not one JSON array", None),
    ]


def test_lexical_and_vector_builds_record_progress_and_can_be_served(spark, data, out):
    data.add("archive_files", list(enumerate(make_archive_bodies()[:3])))
    data.add("token_vectors", [("b", [1.0] * 32)])
    assert flows.repair_and_build_indexes(spark, data.path, out_dir=out).count() == 8
    for name in ("progress", "vector_progress"):
        (progress_file,) = Path(*TableFolder(spark, out).paths(name)).glob("*.csv")
        header, *points = csv.reader(progress_file.read_text().splitlines())
        counts = [int(x) for x, _ in points]
        assert header == ["x", "y"] and counts == sorted(counts) and counts[-1] == 8
    hits = serving.search_posts(
        spark, data.path, query="b", engine="dense", k=1, out_dir=out
    )
    assert rows(hits.select("text")) == [("remote job b",)]


def test_salvages_file_truncated_inside_multibyte_character(spark, tmp_path):
    content = make_archive_bodies()[1].encode()
    file = tmp_path / "a run.json"
    file.write_bytes(content[: content.rindex("é".encode()) + 1])
    repaired = archives.repair_post_archives(spark, "", input_dir=str(file))
    assert rows(repaired.select("id", "repaired")) == [(1, True)]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_randomly_corrupted_files_match_strict_parser(request, session, data):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    valid = json.dumps(
        [{"id": n, "text": 'a"]', "Hashtags": ["#b"], "place": {}} for n in (1, 20)]
    )
    junk = [
        *"[]{},:\"'\\ \t\n\f\0/#-+.0e\u00a0\ufeff",
        "",
        "null",
        "NaN",
        "[]",
        "/**/",
        valid,
    ]

    def corrupt(body: str) -> str:
        pos = rng.choice([0, len(body), *rng.sample(range(len(body)), 6)])
        return body[:pos] + rng.choice(junk) + body[pos + rng.choice([0, 0, 1, 2]) :]

    bodies = [valid[:end] for end in range(len(valid))]
    bodies += [corrupt(valid) for _ in range(2000)] + [
        corrupt(corrupt(valid)) for _ in range(2000)
    ]
    data.add("archive_files", list(enumerate(bodies)))
    expected = brute_force.repaired_archives(data.path)
    assert_same_rows(archives.repair_post_archives(spark, data.path), expected)
    loaded = archives.load_post_archives(spark, data.path).select("file_id", "id")
    assert_same_rows(loaded, [(row[0], row[2]) for row in expected if not row[-1]])

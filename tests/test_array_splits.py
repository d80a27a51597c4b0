"""Tests for writing and reading large archive files in splits. All corruption is synthetic."""

import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postsift.plans import archives, flows
from postsift.session import new_work_dir, settings
from postsift.sources import array_splits
from postsift.sources.archives import Archives
from postsift.sources.array_files import ARCHIVES_TABLE
from postsift.sources.array_splits import BLOCK_BYTES_KEY
from postsift.sources.folder import TableFolder
from tests import brute_force
from tests.support import assert_same_rows, frame, rows

# Texts that resemble record boundaries, with odd and even numbers of backslashes before quotes.
TRICKY_TEXTS = [
    '"}, {"id": 1, "text": "',
    "\\",
    '\\\\"{',
    "]}][{",
    "{{{",
    "é\n👩\t漢",
    '\\{"',
    "",
]
PLACES = [
    [],
    {},
    {"place_id": "}", "coordinates": {"coordinates": [1.5, -2], "note": "a, b: ["}},
]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "9000",
    "spark.sql.files.openCostInBytes": "0",
}


def record(n: int) -> dict:
    post = {
        "id": 2**62 + n,
        "created_at": None,
        "author_id": n,
        "text": TRICKY_TEXTS[n % 8] * (n % 5),
    }
    return post | {"Hashtags": TRICKY_TEXTS[: n % 3], "place": PLACES[n % 3]}


def salvaged(result) -> list[tuple]:
    return rows(
        result.posts().select("file_id", "pos", "id", "text", "hashtags", "repaired")
    )


def write_files(folder: Path, bodies: list[str]) -> str:
    for file_id, body in enumerate(bodies):
        (folder / f"file_id={file_id}").mkdir(parents=True)
        (folder / f"file_id={file_id}" / "posts.json").write_text(body, "utf-8")
    return str(folder)


@pytest.mark.parametrize("indent", [None, 4])
def test_single_array_is_parsed_in_small_chunks_across_tasks(spark, tmp_path, indent):
    body = json.dumps([*map(record, range(700))], indent=indent, ensure_ascii=False)
    input_dir = write_files(tmp_path, [body])
    with settings(spark, {**SMALL_SPLITS_CONF, BLOCK_BYTES_KEY: "2000"}):
        fragments = array_splits.read_fragments(spark, [input_dir])
        chunks = array_splits.split_files(fragments, new_work_dir(spark)).rows
        num_tasks, max_chunk_bytes = (
            chunks.withColumn("task", F.spark_partition_id())
            .selectExpr("count(DISTINCT task)", "max(octet_length(body))")
            .first()
        )
    assert num_tasks >= 8 and max_chunk_bytes < 3000


@pytest.mark.parametrize(
    "session, block_bytes", [("spark", "1"), ("no_broadcast", "700")]
)
def test_split_parsing_matches_whole_file_parsing(
    request, tmp_path, session, block_bytes
):
    spark = request.getfixturevalue(session)
    rng = random.Random(block_bytes)
    valid = json.dumps(
        [*map(record, range(90)), 7, [[]], "x", {}], indent=1, ensure_ascii=False
    )
    offsets = rng.sample(range(len(valid)), 12)
    bodies = [
        valid,
        f" {valid}\n",
        valid + "{",
        f"{valid}[] {valid}",
        "{" + valid,
        "[]",
        "[{",
    ]
    bodies += [valid[:pos] for pos in offsets[:4]]
    bodies += [
        valid[:pos] + junk + valid[pos:] for pos, junk in zip(offsets[4:], '"\\[]{},"')
    ]
    expected = [
        row for file in enumerate(bodies) for row in brute_force.salvage_records(*file)
    ]
    with settings(spark, {**SMALL_SPLITS_CONF, BLOCK_BYTES_KEY: block_bytes}):
        input_dir = write_files(tmp_path, bodies)
        repaired, strict = (
            Archives.read(spark, input_dir, salvage) for salvage in (True, False)
        )
    assert_same_rows(salvaged(repaired), expected)
    assert_same_rows(salvaged(strict), [row for row in expected if not row[-1]])
    corrupt_ids = {*range(len(bodies))} - {
        5,
        *(row[0] for row in expected if not row[-1]),
    }
    quarantined = strict.quarantine().filter("pos IS NULL").select("file_id", "reason")
    assert rows(quarantined) == [
        (file_id, "not one JSON array") for file_id in sorted(corrupt_ids)
    ]


def test_chunk_size_stays_bounded_when_closing_brace_is_missing(spark, monkeypatch):
    monkeypatch.setattr(array_splits, "MAX_RECORD_BYTES", 1000)
    body = json.dumps([*map(record, range(500))]).replace(
        '"place": {}}', '"place": {}', 1
    )
    bodies = frame(spark, "file_id bigint, body string", [(0, body)])
    with settings(spark, {BLOCK_BYTES_KEY: "300"}):
        chunks = array_splits.split_bodies(bodies, new_work_dir(spark)).rows
        assert max(rows(chunks.select(F.length("body")))) < (2000,)
        repaired = Archives.parse(bodies, salvage=True)
    assert_same_rows(salvaged(repaired), brute_force.salvage_records(0, body))


def test_collection_is_written_to_indented_files_and_indexed(spark, data, out):
    stored = [
        *map(record, range(900)),
        record(0),
        record(1) | {"text": None, "Hashtags": [None]},
    ]
    posts = [[*post.values()][:-1] + [json.dumps(post["place"])] for post in stored]
    posts[0][-1], posts[3][-1], posts[6][-1] = '{"cut": ', None, "{} {}"
    data.add("posts", map(tuple, posts))
    indexed = flows.index_full_size_collection(
        spark, data.path, out_dir=out, file_bytes=100_000
    )
    assert rows(indexed.select("id", "text")) == sorted(
        (p["id"], p["text"]) for p in stored[:-1]
    )

    store = TableFolder(spark, out)
    bodies = [
        f.read_text("utf-8")
        for f in sorted(Path(*store.paths(ARCHIVES_TABLE)).glob("*/part-*"))
    ]
    assert len(bodies) > 2 and all(
        abs(len(b.encode()) - 100_000) < 1000 for b in bodies[:-1]
    )
    arrays = [*map(json.loads, bodies)]
    assert bodies == [
        json.dumps(array, indent=4, ensure_ascii=False) + "\n" for array in arrays
    ]
    assert sorted(map(repr, sum(arrays, []))) == sorted(map(repr, stored))
    assert rows(store.read(archives.QUARANTINE_TABLE).select("reason")) == [
        ("no text",)
    ]
    (progress_file,) = Path(*store.paths("progress")).glob("*.csv")
    header, *points = csv.reader(progress_file.read_text().splitlines())
    seconds = [float(y) for _, y in points]
    assert header == ["x", "y"] and [int(x) for x, _ in points] == list(range(1, 902))
    assert seconds == sorted(seconds) and 0 < seconds[0] < seconds[-1] < 600

"""Tests for TableFolder: atomic, idempotent and non-destructive commits."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from postsift.session import get_shared_dir
from postsift.sources import folder as folder_module
from postsift.sources.folder import BatchId, TableFolder
from postsift.sources.keyed_table import KeyedTable
from tests.support import frame, rows


def test_multi_table_commit_is_atomic(spark, out):
    store = TableFolder(spark, out)
    store.replace("a", spark.range(1))
    with pytest.raises(Exception, match="lost"), store.commit(
        BatchId("load")
    ) as commit:
        commit.replace("a", spark.range(5))
        assert TableFolder(spark, out).count("a") == 1
        commit.append("b", spark.range(1).select(F.raise_error("lost").cast("int")))
    reopened = TableFolder(spark, out)
    assert rows(reopened.read("a")) == [(0,)]
    assert not reopened.has("b") and not reopened.holds(BatchId("load"))


def test_replace_preserves_old_snapshot_and_unrelated_files(spark, out):
    store = TableFolder(spark, out)
    old_df, (old_path,) = store.replace("a", spark.range(2)), store.paths("a")
    unrelated_file = Path(out, "a", "note.txt")
    unrelated_file.write_text("not ours")
    store.replace("a", spark.range(7, 8))
    assert rows(TableFolder(spark, out).read("a")) == [(7,)]
    assert rows(old_df) == [(0,), (1,)] and unrelated_file.exists()
    assert store.stale_paths() == [old_path]


def test_later_of_two_concurrent_commits_fails(spark, out):
    with pytest.raises(FileExistsError), TableFolder(
        spark, out
    ).commit() as stale_commit:
        stale_commit.replace("b", spark.range(1))
        TableFolder(spark, out).replace("a", spark.range(1))
    assert TableFolder(spark, out).has("a") and not TableFolder(spark, out).has("b")


def test_only_latest_commit_file_is_required(spark, out):
    for size in (1, 2, 3):
        TableFolder(spark, out).replace("a", spark.range(size))
    for old_file in sorted(Path(out, "_commits").glob("*.json"))[:-1]:
        old_file.unlink()
    assert TableFolder(spark, out).count("a") == 3


def test_missing_table_error_includes_table_name(spark, out):
    with pytest.raises(FileNotFoundError, match="postings"):
        TableFolder(spark, out).read("postings")


def test_repeated_merges_compact_parts_and_preserve_rows(spark, out, monkeypatch):
    monkeypatch.setattr(folder_module, "PARTS_PER_GENERATION", 2)
    table = KeyedTable("t", ["key"], sums=["n"], latest="at")
    store = TableFolder(spark, out)
    for ts in (3, None, 6, 1, 5, 2, 4):
        batch = [(0, 1, ts, f"seen {ts}"), (ts or 9, 1, ts, None)]
        with store.commit() as commit:
            commit.merge(
                table, frame(spark, "key int, n bigint, at int, note string", batch)
            )
    expected = [
        (0, 7, 6, "seen 6"),
        *((n, 1, n, None) for n in range(1, 7)),
        (9, 1, None, None),
    ]
    assert len(store.paths("t")) == 3
    assert rows(TableFolder(spark, out).read("t")) == expected
    with store.commit() as commit:
        commit.compact("t")
    assert rows(spark.read.parquet(*store.paths("t"))) == expected


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_dir(session) == "hdfs:///shared"

"""A directory-based table store with atomic multi-table commits.

Spark's save modes are not sufficient for an index or a stream: ``overwrite`` deletes the old table
before the new one exists, and ``append`` duplicates a retried batch. Instead, every write goes to a
new subdirectory, ``<table>/<part>``, and a small JSON manifest in ``_commits`` then lists the
current parts. A job that fails midway leaves the committed tables unchanged. This module never
deletes data; ``TableFolder.stale_paths`` lists what a retention policy may remove.

A store supports one writer at a time and any number of readers.
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsift.session import new_work_dir, run_concurrently
from postsift.sources import files
from postsift.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# Keyword arguments for DataFrameWriter.save, excluding the path.
WriteOptions = Mapping[str, Any]
PARQUET: WriteOptions = {"format": "parquet"}
ZSTD_PARQUET: WriteOptions = {**PARQUET, "compression": "zstd"}
CSV: WriteOptions = {"format": "csv", "header": True}
JSON_LINES: WriteOptions = {"format": "json", "ignoreNullFields": False}

# Tiered compaction: this many appended parts of one generation are compacted into one part of the
# next. This keeps both write amplification and the number of parts read logarithmic in the batch
# count.
PARTS_PER_GENERATION = 16


class BatchId(NamedTuple):
    """Idempotency key for a batch. Numbers increase monotonically within each source."""

    source: str
    number: int = 0


class Snapshot:
    """A point-in-time view of the tables in a store."""

    def __init__(self, spark: SparkSession, path: str, state: dict):
        self.spark = spark
        self.path = path
        self._state = state

    @property
    def facts(self) -> dict[str, Any]:
        """Small JSON metadata values committed with the tables, such as a running total."""
        return self._state["facts"]

    def frozen(self) -> "Snapshot":
        """Return a copy of the current snapshot that is unaffected by later commits."""
        return Snapshot(self.spark, self.path, copy.deepcopy(self._state))

    def has(self, name: str) -> bool:
        return name in self._state["tables"]

    def count(self, name: str) -> int:
        """Return the total row count of a table's parts, as recorded at write time."""
        return sum(part["rows"] for part in self._table(name)["parts"])

    def paths(self, name: str) -> list[str]:
        """Return the directories that hold a table's plain data files, oldest first."""
        return [
            f"{self.path}/{name}/{part['name']}" for part in self._table(name)["parts"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table, merging by key if it is a keyed table."""
        merge_spec = self._table(name).get("keyed")
        if not merge_spec or len(self.paths(name)) == 1:
            return self.read_parts(name, slice(None))
        base = self.read_parts(name, slice(1))
        updates = self.read_parts(name, slice(1, None))
        return KeyedTable(**merge_spec).current(base, updates)

    def read_parts(self, name: str, parts: slice) -> DataFrame:
        """Read a slice of a table's parts as written, without merging."""
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        return self.spark.read.load(
            self.paths(name)[parts], schema=schema, **table["layout"]
        )

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise FileNotFoundError(f"{self.path} holds no table named {name}")
        return self._state["tables"][name]


class Commit(Snapshot):
    """Staged changes that are not yet visible to readers of the store."""

    def replace(
        self, name: str, rows: DataFrame, layout: WriteOptions = PARQUET
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        part = self._write(name, rows, layout, generation=None)
        self._state["tables"][name] = _build_table_metadata(rows, layout, [part])
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several Parquet tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        layout: WriteOptions = PARQUET,
        tidy: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append ``rows`` to the table and return only the new rows, read back from storage.

        ``tidy`` is applied when small parts are compacted, to sort or aggregate their rows.
        """
        parts = self._state["tables"].setdefault(
            name, _build_table_metadata(rows, layout, [])
        )["parts"]
        parts.append(self._write(name, rows, layout, generation=0))
        appended = self.read_parts(name, slice(-1, None))
        tail = slice(-PARTS_PER_GENERATION, None)
        generation = 0
        while [p["generation"] for p in parts[tail]] == [
            generation
        ] * PARTS_PER_GENERATION:
            generation += 1
            compacted = tidy(self.read_parts(name, tail))
            parts[tail] = [self._write(name, compacted, layout, generation)]
        return appended

    def merge(self, table: KeyedTable, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` into a keyed table and return only those rows, read back, one per key."""
        appended = self.append(table.name, table.combine(rows), tidy=table.tidied)
        self._table(table.name)["keyed"] = asdict(table)
        return appended

    def compact(self, name: str) -> None:
        """Rewrite a table as a single part containing only its current rows."""
        self.replace(name, self.read(name), self._table(name)["layout"])

    def _write(
        self, name: str, rows: DataFrame, layout: WriteOptions, generation: int | None
    ) -> dict:
        part_name = f"{self._state['version']:08d}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        observed = rows.observe(observation, F.count("*").alias("rows"))
        observed.write.save(f"{self.path}/{name}/{part_name}", **layout)
        row_count = observation.get["rows"]
        log.info("wrote %d rows of %s to %s", row_count, name, self.path)
        return {"name": part_name, "rows": row_count, "generation": generation}


class TableFolder(Snapshot):
    """The latest tables at ``path``, which defaults to a new directory in the shared work dir."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        initial_state = {"version": 0, "tables": {}, "batches": {}, "facts": {}}
        super().__init__(
            spark, str(path or new_work_dir(spark)).rstrip("/"), initial_state
        )
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit. The commit log is listed only if no commit is loaded yet."""
        version = self._state["version"]
        if version == 0:
            latest_manifest = files.get_last_file_name(
                self.spark, f"{self.path}/_commits/*.json"
            )
            version = (
                int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
            )
        while files.exists(self.spark, self._commit_path(version + 1)):
            version += 1
        if version != self._state["version"]:
            self._state = json.loads(
                files.read_bytes(self.spark, self._commit_path(version))
            )

    def holds(self, batch: BatchId) -> bool:
        """Return whether a batch has already been committed."""
        return self._state["batches"].get(batch.source, -1) >= batch.number

    @contextmanager
    def commit(self, batch: BatchId | None = None) -> Iterator[Commit]:
        """Atomically commit all writes in the ``with`` block, only if it completes successfully."""
        self.refresh()
        state = copy.deepcopy(self._state)
        state["version"] += 1
        if batch:
            state["batches"][batch.source] = batch.number
        yield Commit(self.spark, self.path, state)
        if any(
            state[key] != self._state[key] for key in ("tables", "batches", "facts")
        ):
            manifest = json.dumps(state).encode()
            files.publish(self.spark, self._commit_path(state["version"]), manifest)
            self._state = state

    def replace(
        self, name: str, rows: DataFrame, layout: WriteOptions = PARQUET
    ) -> DataFrame:
        """Overwrite one table in its own commit and return it read back from storage."""
        with self.commit() as commit:
            return commit.replace(name, rows, layout)

    def stale_paths(self) -> list[str]:
        """Return the paths of superseded parts, which only readers of older snapshots may need."""
        current_paths = {
            path for name in self._state["tables"] for path in self.paths(name)
        }
        candidate_paths = (
            f"{self.path}/{name}/{part}"
            for name in self._state["tables"]
            for part in files.list_names(self.spark, f"{self.path}/{name}")
            if part[:8].isdigit() and int(part[:8]) <= self._state["version"]
        )
        return [path for path in candidate_paths if path not in current_paths]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"


def _build_table_metadata(
    rows: DataFrame, layout: WriteOptions, parts: list[dict]
) -> dict:
    return {"schema": rows.schema.jsonValue(), "layout": dict(layout), "parts": parts}

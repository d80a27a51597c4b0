"""Helpers for building small inputs and for comparing results."""

import datetime
import math
import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsift.sources.tables import SCHEMAS


@cache
def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become nulls."""
    schema = arrow_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


class DataFolder:
    """Input tables stored as Parquet directories. Each ``add`` call appends one file."""

    def __init__(self, root: Path):
        self.path = str(root)
        self._clock = time.time() - 3600

    def add(self, table_name: str, rows) -> "DataFolder":
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), file_path)
        # The streaming file source processes files in order of modification time.
        self._clock += 1
        os.utime(file_path, (self._clock, self._clock))
        return self


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(
    data_dir: str, sql: str, tables=SCHEMAS, **in_memory_tables: pa.Table
) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in in_memory_tables.items():
            connection.register(name, table)
        for name in tables:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.read_parquet(file_glob).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def losing_machines(spark, every: int = 3):
    """Simulate worker loss during one in ``every`` Spark jobs run inside the block.

    The scheduler receives the same event as for a real worker failure, so it discards all existing
    shuffle output and has to recompute completed stages.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = []
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()
    scheduler = sc._jsc.sc().dagScheduler()
    tracker = sc.statusTracker()

    def inject_failures():
        while not stop_event.wait(0.02):
            job_id = max(tracker.getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_job_ids or job_id >= affected_job_ids[-1] + every
            ):
                scheduler.workerRemoved("worker", host, "lost on purpose")
                affected_job_ids.append(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids, "no job ran long enough to lose anything"


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _is_floating_point(value) -> bool:
    return isinstance(value[0] if isinstance(value, list) and value else value, float)


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not _is_floating_point(value)]
    keys = [
        (v is None, repr(v) if isinstance(v, (list, dict)) else v) for v in exact_values
    ]
    return (
        len(exact_values),
        [(is_null, "" if is_null else v) for is_null, v in keys],
        repr(row),
    )


def _is_close(left, right, tolerance: float = 1e-9) -> bool:
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        # Lists hold single-precision floats, so they need a looser tolerance.
        item_tol = 1e-6 if isinstance(left, list) else tolerance
        return len(left) == len(right) and all(
            _is_close(x, y, item_tol) for x, y in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return False

"""Spark session setup and the shared directory for intermediate results.

This is the only module that changes a running session's settings: ``REQUIRED_SETTINGS``
permanently, and others temporarily in ``written``, ``limit_listing_parallelism`` and
``disable_file_packing``.
"""

import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from postsift.functions.literals import KEYS_PER_LIST
from postsift.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# These settings affect results, and Spark reads them only at execution time.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Push down IN filters so a search skips index pages that contain none of its terms or hits.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_LIST),
    # Micro-batches and loop iterations generate mostly the same code, so keep it cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Long-running streams checkpoint small tables in every batch; let Spark drop the old ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column costs more than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per (session, key): the original value, then the overrides from active ``settings`` blocks.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)
_conf_overrides_lock = threading.Lock()


def create_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings. The library also runs on other sessions."""
    builder = SparkSession.builder.appName("postsift")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postsift-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/postsift-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return frame.checkpoint()


def written(frame: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Materialize ``frame`` like ``checkpoint``, but as Parquet for compression and column pruning.

    This also suits iterative self-joins, where a checkpoint would retain a size estimate that grows
    exponentially. Spark deletes the upstream shuffle files as soon as the write completes.
    """
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_work_dir(frame.sparkSession)
    )
    with settings(frame.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def large_row_parquet_options(per_group: int) -> dict[str, str]:
    """Return Parquet options that cap row group size to bound memory for multi-megabyte rows."""
    return {
        "parquet.block.row.count.limit": str(per_group),
        "parquet.page.size.row.check.min": "1",
        "parquet.enable.dictionary": "false",
    }


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary shared directory for ``written`` tables needed only inside the block."""
    with files.temporary_folder(spark, get_shared_dir(spark)) as scratch_dir:
        yield scratch_dir


def apply_required_settings(spark: SparkSession) -> None:
    """Apply ``REQUIRED_SETTINGS`` to a session that was not created by ``create_session``."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap file listing tasks; by default Spark runs one per directory, even if tiny."""
    return settings(
        spark,
        {_LISTING_PARALLELISM_KEY: str(2 * spark.sparkContext.defaultParallelism)},
    )


def disable_file_packing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily stop Spark from packing small files into one task, which breaks sort order."""
    return settings(spark, {_FILE_OPEN_COST_KEY: str(2**40)})


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a block.

    Blocks in different threads may overlap; the last one to exit restores the original value.
    """
    with _conf_overrides_lock:
        for key, value in changes.items():
            value_stack = _conf_overrides[spark, key]
            value_stack += (
                [value] if value_stack else [spark.conf.get(key, None), value]
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            for key, value in changes.items():
                original, *overrides = _conf_overrides.pop((spark, key))
                overrides.remove(value)
                if overrides:
                    _conf_overrides[spark, key] = [original, *overrides]
                if (current := [original, *overrides][-1]) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, current)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions in parallel threads to make use of idle cores."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

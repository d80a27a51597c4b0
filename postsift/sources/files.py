"""File listing and small-file I/O on any Hadoop file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or below a path, and their total size in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``. The file list stays in the JVM."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def get_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last file name, in sort order, that matches a glob pattern, or None."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        # Read in chunks to avoid making several copies of a whole model file inside the JVM.
        return b"".join(iter(lambda: bytes(stream.readNBytes(2**22)), b""))
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory in ``parent`` and delete it on exit."""
    path = f"{parent.rstrip('/')}/postsift-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make the new folder {path}")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)

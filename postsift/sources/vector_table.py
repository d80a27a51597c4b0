"""Read and write the post vector table, validating embedding width on every write."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.vectors import require_width
from postsift.sources.folder import Commit, Snapshot

log = logging.getLogger(__name__)

VECTORS_TABLE = "vectors"


def save_vectors(commit: Commit, vectors: DataFrame, width: int) -> DataFrame:
    """Overwrite the vector table and return it read back from storage."""
    saved = commit.replace(VECTORS_TABLE, enforce_embedding_width(vectors, width))
    log.info("saved %d vectors of width %d", commit.count(VECTORS_TABLE), width)
    return saved


def append_vectors(commit: Commit, vectors: DataFrame, width: int) -> None:
    commit.append(VECTORS_TABLE, enforce_embedding_width(vectors, width))


def require_same_encoder(commit: Commit, table_name: str, fingerprint: str) -> None:
    """Refuse to add to a table that another encoder began: their vectors do not compare."""
    if commit.facts.setdefault(f"{table_name}_encoder", fingerprint) != fingerprint:
        raise ValueError(f"{table_name} in {commit.path} was made by another encoder")


def load_vectors(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(VECTORS_TABLE)


def enforce_embedding_width(vectors: DataFrame, width: int) -> DataFrame:
    """Add a check that fails the job at execution time if an ``embedding`` has the wrong width."""
    return vectors.withColumn("embedding", require_width(F.col("embedding"), width))

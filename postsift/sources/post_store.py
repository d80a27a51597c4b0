"""The post store: JSON Lines files with non-ASCII text left unescaped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.sources.folder import JSON_LINES, Commit, Snapshot

POSTS_TABLE = "posts"

# JSON keys of a stored post. The place stays a raw JSON string, so malformed values are preserved.
STORED_KEYS = ("id", "created_at", "author_id", "text", "Hashtags", "place")


def create_store(commit: Commit, posts: DataFrame) -> None:
    """Create or overwrite the store with the given posts."""
    commit.replace(POSTS_TABLE, _select_stored_keys(posts), JSON_LINES)


def append_to_store(commit: Commit, posts: DataFrame, posts_per_file: int = 0) -> None:
    """Append posts to the store, with at most ``posts_per_file`` per file (0 means no limit)."""
    write_options = {**JSON_LINES, "maxRecordsPerFile": posts_per_file}
    commit.append(POSTS_TABLE, _select_stored_keys(posts), write_options)


def read_store(snapshot: Snapshot) -> DataFrame:
    """Read all stored posts using the schema they were written with."""
    return snapshot.read(POSTS_TABLE).toDF(*(key.lower() for key in STORED_KEYS))


def _select_stored_keys(posts: DataFrame) -> DataFrame:
    return posts.select(*(F.col(key.lower()).alias(key) for key in STORED_KEYS))

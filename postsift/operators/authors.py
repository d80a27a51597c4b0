"""Author lookups for posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.operators.joins import lookup_join


def with_screen_names(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Add the author's ``screen_name``, dropping the posts for which there is none."""
    return lookup_join(posts, _authors_with_screen_name(authors), "author_id")


def posts_without_known_author(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Return the posts that ``with_screen_names`` drops."""
    return lookup_join(
        posts,
        _authors_with_screen_name(authors).select("author_id"),
        "author_id",
        "left_anti",
    )


def _authors_with_screen_name(authors: DataFrame) -> DataFrame:
    return authors.filter(F.isnotnull("screen_name")).select("author_id", "screen_name")

"""Parse user query strings into the clause rows that searches run on.

Both parsers take ``search_id, query_text`` and return the parsed clauses and the rejected queries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsift.functions.query_syntax import parse_query
from postsift.functions.text import standard_tokens
from postsift.session import checkpoint
from postsift.sources.tables import SCHEMAS

# Capture groups: sign, field, quoted phrase, word, wildcard, boost.
_CLAUSE_PATTERN = (
    r"(?!(?:AND|OR|NOT)(?: |\z))([+-]?)(?:(text|hashtags):)?"
    r'(?:("[^"]*")|([\p{L}\p{N}_#]+)(\*?))(?:\^([0-9]+(?:\.[0-9]+)?))?(?: ++|\z)'
)


def read_operator_strings(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse flat queries like ``+remote -"job fair" hashtags:hir*^2`` with built-in functions."""
    is_supported = F.col("query_text").rlike(rf"\A *+(?:{_CLAUSE_PATTERN})++\z")
    raw_clauses = searches.filter(is_supported).select(
        "search_id",
        F.explode(F.regexp_extract_all("query_text", F.lit(_CLAUSE_PATTERN), 0)).alias(
            "piece"
        ),
    )
    sign, field, phrase, word, wildcard, boost = (
        F.nullif(F.regexp_extract("piece", _CLAUSE_PATTERN, group), F.lit(""))
        for group in range(1, 7)
    )
    occur = (
        F.when(sign == "+", "must").when(sign == "-", "must_not").otherwise("should")
    )
    kind = (
        F.when(phrase.isNotNull(), "phrase")
        .when(wildcard.isNotNull(), "prefix")
        .otherwise("term")
    )
    clauses = raw_clauses.select(
        F.monotonically_increasing_id().alias("clause_id"),
        "search_id",
        occur.alias("occur"),
        kind.alias("kind"),
        field.alias("field"),
        F.coalesce(phrase, word).alias("operand"),
        boost.cast("double").alias("boost"),
    )
    rejected = searches.filter(~is_supported).withColumn(
        "reason", F.lit("unsupported syntax")
    )
    return (
        checkpoint(clauses.to(StructType.fromDDL(SCHEMAS["query_clauses"]))),
        rejected,
    )


def read_full_syntax(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the full ``functions.query_syntax`` grammar, including nested groups.

    Words and phrases that produce no tokens, such as a lone ``&``, are dropped, as are groups that
    contain nothing else.
    """
    parsed = checkpoint(
        searches.select("*", parse_query("query_text").alias("reading"))
    )
    # A query's clauses get consecutive ids, so a parent's id can be derived from its list offset.
    clauses_with_ids = (
        parsed.select(
            "search_id",
            "reading",
            _non_empty_clause_ids(F.col("reading.clauses")).alias("numbers"),
        )
        .select("search_id", "numbers", F.inline("reading.clauses"))
        .withColumn("clause_id", F.monotonically_increasing_id())
        .withColumn("counts", F.array_contains("numbers", F.col("number")))
    )
    clauses = (
        checkpoint(clauses_with_ids.drop("numbers"))
        .withColumn("parent_id", F.col("clause_id") - F.col("number") + F.col("parent"))
        .filter("counts")
        .drop("number", "parent", "counts")
    )
    rejected = parsed.select(*searches.columns, F.col("reading.error").alias("reason"))
    return clauses, rejected.filter(F.isnotnull("reason"))


def _non_empty_clause_ids(clauses: Column) -> Column:
    """Return the ``number`` of each non-empty clause. Groups must precede their children."""

    def add_if_non_empty(acc: Column, clause: Column) -> Column:
        is_non_empty = (
            F.when(clause.kind == "group", F.array_contains(acc, clause.number))
            .when(
                clause.kind.isin("term", "near"),
                F.size(standard_tokens(clause.operand)) > 0,
            )
            .otherwise(True)
        )
        clause_and_parent = F.array(
            clause.number, F.coalesce(clause.parent, clause.number)
        )
        return F.when(is_non_empty, F.concat(acc, clause_and_parent)).otherwise(acc)

    return F.aggregate(
        F.reverse(clauses), F.array().cast("array<int>"), add_if_non_empty
    )

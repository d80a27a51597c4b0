"""Key lists embedded in query plans, as Parquet pushdown filters or as lookup arrays."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of keys to push down as a scan filter; larger key sets use only a join.
MAX_FILTER_KEYS = 5000

# Parquet skips pages by individual key only for IN lists no longer than the session's
# spark.sql.parquet.pushdown.inFilterThreshold. For longer lists it uses only the min and max.
KEYS_PER_LIST = 250


def build_in_predicate(
    column_name: str, keys: Iterable[str | int], chunk_size: int = KEYS_PER_LIST
) -> str:
    """Build SQL for ``column_name IN keys``, hex-encoding strings so that they need no escaping.

    Avoids ``Column.isin``, which makes one JVM call per key.
    """
    literals = [
        f"string(X'{key.encode().hex()}')" if isinstance(key, str) else f"{key:d}"
        for key in sorted(set(keys))
    ]
    chunks = (
        ", ".join(literals[i : i + chunk_size])
        for i in range(0, len(literals), chunk_size)
    )
    return (
        f"({' OR '.join(f'{column_name} IN ({chunk})' for chunk in chunks) or 'false'})"
    )


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal, passed as one JSON string that Spark parses at plan time."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def bisect_right(sorted_values: Sequence[str], value: Column) -> Column:
    """Count the elements ``<= value`` using binary search; return 0 if ``value`` is null."""

    def advance(count: Column, step: Column) -> Column:
        should_advance = (
            F.get(string_array_literal(sorted_values), count + step - 1) <= value
        )
        return F.when(should_advance, count + step).otherwise(count)

    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length() or 1))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)

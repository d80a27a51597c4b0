"""Helpers that prevent Spark from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), body)[0]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter. Spark cannot do this through
    a generator, so the columns are emitted by a single-row generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )

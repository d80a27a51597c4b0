"""Helpers for adding computed columns to a document DataFrame, regardless of its other columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Approximate number of bytes of text that a task processes at a time, regardless of batch size.
SLICE_BYTES = 2**21


def sanitize_text(col_name: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns of ``df`` except ``names``, quoted to allow special characters."""
    excluded = {name.lower() for name in names}
    return [
        df[f"`{c.replace('`', '``')}`"] for c in df.columns if c.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any column of the same name.

    The fields are produced by a generator, so a downstream filter does not recompute them.
    """
    field_names = df.select(struct).schema[0].dataType.names
    return df.select(*columns_except(df, *field_names), F.inline(F.array(struct)))


def unwrap_rows(df: DataFrame) -> DataFrame:
    """Flatten the first column, ``row``, with the other columns adding or replacing its fields."""
    row = F.col("row")
    for name in df.columns[1:]:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def apply_per_slice(
    func: Callable[..., Sequence], schema: str, *inputs: Column
) -> Column:
    """Compute a struct column with ``func``, which maps Arrow arrays to one array per field.

    Batches are sliced by the size of the first input, which must be a text or list column.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _iter_slices(batch.field(0), SLICE_BYTES):
                results = zip(
                    func(*batch[row_slice].flatten()), arrow_fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(process_batches, struct_type)(
        F.struct(*(c.alias(f"_{n}") for n, c in enumerate(inputs)))
    )


def apply_per_row(func: Callable[..., tuple], schema: str, *inputs: Column) -> Column:
    """Like ``apply_per_slice``, but ``func`` maps the values of one row to one value per field."""
    return apply_per_slice(
        lambda *arrays: zip(*map(func, *(array.to_pylist() for array in arrays))),
        schema,
        *inputs,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes or list elements in ``col_name``."""
    return (batch[s] for batch in batches for s in _iter_slices(batch[col_name], size))


def _iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64) // size
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield slice(start, end)

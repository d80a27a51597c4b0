"""Validation and arithmetic for ``array<float>`` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsift.functions.binding import let


def all_finite(vector: Column) -> Column:
    """Check that no element is null, NaN or infinite. Avoids lambdas so that codegen applies."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    has_no_nan = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(has_no_nan & is_bounded, F.lit(False))


def vector_status(vector: Column, width: int) -> Column:
    """Return ``missing``, ``wrong_width``, ``not_finite`` or ``ok``, whichever applies first."""
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != width, "wrong_width")
        .when(~all_finite(vector), "not_finite")
        .otherwise("ok")
    )


def is_valid_vector(vector: Column, width: int) -> Column:
    """Check that a vector has exactly ``width`` elements, all finite. Never returns null."""
    return F.array_size(vector).eqNullSafe(width) & all_finite(vector)


def require_width(vector: Column, width: int) -> Column:
    """Return the vector unchanged, or fail the job if it does not have ``width`` elements."""
    error = F.raise_error(f"every vector must have {width} elements")
    return F.when(F.array_size(vector) == width, vector).otherwise(error)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def weighted_sum(vectors: Column, weights: Column, width: Column) -> Column:
    """Compute the element-wise weighted sum of an array of vectors in double precision."""
    pairs = F.zip_with(
        vectors, weights, lambda v, w: F.struct(v.alias("v"), w.alias("w"))
    )
    return F.aggregate(
        F.filter(pairs, lambda pair: pair["w"] != 0),
        F.array_repeat(F.lit(0.0), width),
        lambda acc, pair: F.zip_with(
            acc, pair["v"], lambda total, x: total + x.cast("double") * pair["w"]
        ),
    )


def count_mask_tokens(mask: Column) -> Column:
    """Count the active tokens in an attention mask."""
    return F.aggregate(mask, F.lit(0).cast("bigint"), lambda acc, flag: acc + flag)


def mean_pool(hidden_states: Column, mask: Column, width: int) -> Column:
    """Average the hidden states of the mask's active tokens, or return zeros if there are none."""
    return let(
        F.greatest(count_mask_tokens(mask).cast("double"), F.lit(1e-9)),
        lambda count: F.transform(
            weighted_sum(hidden_states, mask, F.lit(width)),
            lambda x: (x / count).cast("float"),
        ),
    )


def can_pool(hidden_states: Column, mask: Column, width: int) -> Column:
    """Check that every position has a mask value and a finite hidden state of the right width."""
    same_length = F.coalesce(
        F.array_size(hidden_states) == F.array_size(mask), F.lit(False)
    )
    return (
        same_length
        & F.forall(mask, F.isnotnull)
        & F.forall(hidden_states, lambda state: is_valid_vector(state, width))
    )

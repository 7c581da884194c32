"""Numeric expressions that return null instead of raising an error when the result is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    call_function,
    coalesce,
    covar_pop,
    lit,
    shiftright,
    sqrt,
    try_divide,
    var_pop,
    when,
    zip_with,
)

# Values whose range is below this tolerance are treated as constant.
FLAT = 1e-9


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_default(value: Column, default: float | None = None) -> Column:
    """Return the value if it is finite, otherwise ``default``."""
    return when(is_finite(value), value).otherwise(default)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def bitmap_word_and_bit(value: Column) -> tuple[Column, Column]:
    """Return an integer's bitmap word index and bit mask. Group by word and ``bit_or`` to collect distinct values."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return shiftright(value, 6), bit_mask


def safe_round(value: Column, digits: int = 2) -> Column:
    """Cast a value to a string, rounding it first if it is a finite number."""
    return coalesce(
        bround(finite_or_default(value.try_cast("double")), digits).cast("string"),
        value.cast("string"),
    )


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip a value to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def correlation_from_sums(
    sum_products: Column,
    sum_squares_a: Column,
    sum_squares_b: Column,
    range_a: Column,
    range_b: Column,
) -> Column:
    """Compute the Pearson correlation from centred sums, or null if either variable is effectively constant."""
    correlation = try_divide(sum_products, sqrt(sum_squares_a) * sqrt(sum_squares_b))
    return when(
        (range_a >= FLAT) & (range_b >= FLAT),
        clip(finite_or_default(correlation), -1.0, 1.0),
    )


def pearson(a: Column, b: Column) -> Column:
    """Aggregate the Pearson correlation over non-null pairs. Unlike ``corr``, this tolerates a constant column."""
    paired_a = when(b.isNotNull(), a)
    paired_b = when(a.isNotNull(), b)
    ranges = [F.max(column) - F.min(column) for column in (paired_a, paired_b)]
    return correlation_from_sums(
        covar_pop(a, b), var_pop(paired_a), var_pop(paired_b), *ranges
    )

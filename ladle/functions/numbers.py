"""Rounding and exact arithmetic. Halves round away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    raise_error,
    rint,
    when,
)

from ladle.functions import ColumnLike, as_column


def round_to_integer(value: ColumnLike) -> Column:
    """Round to the nearest integer; a plain cast would truncate."""
    return F.round(value).cast("long")


def round_to_cents(price: ColumnLike) -> Column:
    """Round a floating-point price to cents; null for NaN and infinite values."""
    price = as_column(price)
    # Most prices are whole cents already and can skip the slow decimal rounding.
    rounded = when(rint(price * 100) / 100 == price, price).otherwise(F.round(price, 2))
    return when(F.abs(price) < float("inf"), rounded)


def money(price: ColumnLike) -> Column:
    """Cast a price to ``decimal(38,2)`` so that sums do not depend on row order.

    NaN and infinite values become null. A finite price with over 36 integer digits fails the job.
    """
    price = as_column(price)
    overflow_error = raise_error(
        concat(lit("price too large to add up exactly: "), price)
    )
    decimal_price = coalesce(price.try_cast("decimal(38,2)"), overflow_error)
    return when(F.abs(price) < float("inf"), decimal_price)


def mean_to_tenth(value: ColumnLike, weight: ColumnLike | None = None) -> Column:
    """Aggregate non-negative integers to their exact mean, rounded to one decimal place.

    Nulls are ignored, and empty input returns null. Summing as 38-digit integers avoids both
    overflow and the floating-point error that can round a midpoint the wrong way.
    """
    value = as_column(value)
    weight = lit(1) if weight is None else as_column(weight)
    weighted_sum = F.sum(value.cast("decimal(19,0)") * weight)
    return ratio_to_tenth(weighted_sum, F.sum(when(value.isNotNull(), weight)))


def ratio_to_tenth(numerator: Column, denominator: Column) -> Column:
    """Return the exact quotient of two non-negative integers, rounded to one decimal place."""
    return call_function("div", numerator * 20 + denominator, denominator * 2) / 10

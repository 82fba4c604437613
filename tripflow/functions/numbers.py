"""Numeric expressions that avoid precision loss and silent truncation."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.macros import MONEY_TYPE


def reduce_decimals(op: Callable[[Column, Column], Column], *amounts: Column) -> Column:
    """Add or subtract monetary amounts from left to right, preserving their scale.

    Spark reduces the scale of a 38-digit sum to make room for the carry, so each step casts its
    operands to precision 37. Only values too large for that fall back to Spark's rounding.
    """
    narrow_type = "decimal(37,9)"
    exact_result = reduce(
        lambda acc, x: op(acc.try_cast(narrow_type), x.try_cast(narrow_type)), amounts
    )
    return F.coalesce(exact_result, reduce(op, amounts).try_cast(MONEY_TYPE))


def compare_decimals(comparison: Callable[..., Column], *amounts: Column) -> Column:
    """Compare multiples of monetary amounts, narrowing precision where possible to keep scale."""
    narrowed = [amount.try_cast("decimal(30,9)") for amount in amounts]
    return F.coalesce(comparison(*narrowed), comparison(*amounts))


def share(part: Column, total: Column) -> Column:
    """Return ``part / total`` as a double, or null if the total is not positive."""
    return F.when(total > 0, part.cast("double") / total.cast("double"))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(column), F.col(column))


def is_finite(column: str) -> Column:
    return F.abs(column) < float("inf")


def is_fractional(column: str) -> Column:
    return F.rint(column) != F.col(column)


def fits_bigint(column: str) -> Column:
    """Check that a double is within the range of a 64-bit integer."""
    return (F.col(column) >= -(2.0**63)) & (F.col(column) < 2.0**63)


def to_bigint_strict(column: str) -> Column:
    """Cast a double to bigint, preserving nulls. Fractional or out-of-range values fail the job."""
    is_lossy = is_fractional(column) | ~fits_bigint(column)
    error_message = F.concat(
        F.lit(f"{column} is not a whole number: "), F.col(column).cast("string")
    )
    return F.when(is_lossy, F.raise_error(error_message)).otherwise(
        F.col(column).cast("bigint")
    )

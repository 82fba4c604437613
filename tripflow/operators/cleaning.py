"""Cleaning rules applied at load time, and audit counts that measure their effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Columns, quote_identifier
from tripflow.functions.numbers import fits_bigint, is_fractional, to_bigint_strict


def drop_zero_passengers(trips: DataFrame) -> DataFrame:
    """Drop trips with a passenger count of zero, keeping those with a null count."""
    return trips.filter(_has_passengers())


def fill_missing_passengers(trips: DataFrame) -> DataFrame:
    return trips.withColumn("passenger_count", _filled_passengers())


def passenger_audit(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count zero and null passenger values before cleaning and after each rule in isolation."""
    original = F.col("passenger_count")
    is_retained = _has_passengers()
    filled = _filled_passengers()
    return trips.groupBy(*by).agg(
        F.count("*").alias("rows_before"),
        F.count_if(original == 0).alias("zeros_before"),
        F.count_if(original.isNull()).alias("nulls_before"),
        F.count_if(is_retained).alias("rows_after_drop"),
        F.count_if(is_retained & (original == 0)).alias("zeros_after_drop"),
        F.count_if(filled.isNull()).alias("nulls_after_fill"),
        F.count_if(filled == 0).alias("zeros_after_fill"),
    )


def profile_integer_columns(df: DataFrame) -> DataFrame:
    """Report non-null and fractional counts and a lossless type per bigint or double column."""

    def profile_column(name: str, dtype: str) -> Column:
        fractional = is_fractional(name) if dtype == "double" else F.lit(False)
        overflows = ~fits_bigint(name) if dtype == "double" else F.lit(False)
        narrowed_type = F.when(F.bool_or(fractional | overflows), "double").otherwise(
            "bigint"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled_values"),
            F.count_if(fractional).alias("fractional_values"),
            narrowed_type.alias("narrowed_type"),
        )

    profiles = [
        profile_column(name, dtype)
        for name, dtype in df.dtypes
        if dtype in ("bigint", "double")
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def cast_without_loss(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast the columns in ``schema``, ignoring case. Missing columns become null.

    A fractional value in an integer column fails the job instead of being truncated.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}

    def cast_column(name: str, dtype: str) -> Column:
        if name not in source_types:
            return F.lit(None).cast(dtype)
        if dtype == "bigint" and source_types[name].startswith(
            ("double", "float", "decimal")
        ):
            return to_bigint_strict(name)
        return F.col(quote_identifier(name)).cast(dtype)

    return df.select(
        *[cast_column(name, dtype).alias(name) for name, dtype in schema.items()]
    )


def _has_passengers() -> Column:
    return ~F.col("passenger_count").eqNullSafe(0)


def _filled_passengers() -> Column:
    return F.coalesce("passenger_count", F.lit(0))

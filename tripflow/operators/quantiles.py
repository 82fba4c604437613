"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.frames import join_null_safe

_BANDS_PER_LOG_UNIT = 256


def percentiles_of_few_values(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each key's non-null value count as ``trips``, and one column per named percentile.

    Uses the nearest-rank method, ``ceil(percent * trips / 100)``, so results are always observed
    values. Equal values are counted before the shuffle, and one task ranks a key's distinct
    values. This suits low-cardinality columns, such as durations of up to a few hours in seconds.
    """
    counts = _value_counts(rows, keys, value)
    return _select_percentiles(
        _with_cumulative_counts(counts, keys, value), keys, value, percents
    )


def percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute the same result as :func:`percentiles_of_few_values` for high-cardinality columns.

    Values are first counted in narrow logarithmic bands. Only the bands that contain a requested
    rank are then ranked value by value.
    """
    band = F.floor(F.asinh(F.col(value).cast("double")) * _BANDS_PER_LOG_UNIT)
    counts = _value_counts(rows, keys, value).withColumn("band", band)
    band_keys = [*keys, "band"]
    bands = _with_cumulative_counts(
        counts.groupBy(*band_keys).agg(F.sum("n").alias("n")), keys, "band"
    )
    target_bands = bands.filter(
        reduce(or_, map(_contains_percentile_rank, percents.values()))
    ).select(*band_keys, "trips", (F.col("last_rank") - F.col("n")).alias("below_band"))
    rank_in_band = F.sum("n").over(Window.partitionBy(*band_keys).orderBy(value))
    ranked = join_null_safe(counts, target_bands, band_keys).withColumn(
        "last_rank", F.col("below_band") + rank_in_band
    )
    return _select_percentiles(ranked, keys, value, percents)


def _value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("n"))
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {"last_rank": F.sum("n").over(window), "trips": F.sum("n").over(full_window)}
    )


def _contains_percentile_rank(percent: int) -> Column:
    rank = F.expr(f"(trips * {percent:d} + 99) DIV 100")
    return rank.between(F.col("last_rank") - F.col("n") + 1, F.col("last_rank"))


def _select_percentiles(
    ranked: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    aggregates = [
        F.max(F.when(_contains_percentile_rank(percent), F.col(value))).alias(name)
        for name, percent in percents.items()
    ]
    return ranked.groupBy(*keys, "trips").agg(*aggregates)

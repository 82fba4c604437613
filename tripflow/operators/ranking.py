"""Per-key ranking, deduplication and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bottom_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the ``n`` lowest rows per key, nulls last, numbered from 1 in ``rank_col``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so a hot key sends only
    ``n`` rows from each input partition. List the most selective key first: sorting is
    fastest when the first column resolves most comparisons.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[F.asc_nulls_last(name) for name in order_by]
    )
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the lowest row per key. Unlike ``dropDuplicates``, partitioning does not affect it."""
    return bottom_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_groups(
    groups: DataFrame, measure: str, ties: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` groups by ``measure``. Nulls rank first to surface missing data."""
    order_by = [F.desc_nulls_first(measure), *[F.asc_nulls_last(name) for name in ties]]
    return groups.orderBy(*order_by).limit(n)

"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import Columns, columns_to_ddl

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def create_small_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: Columns
) -> DataFrame:
    """Create a DataFrame from a few local rows. It has a known size and needs no Python workers."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(values), columns_to_ddl(schema))


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if a file-backed DataFrame's estimated size is within the limit.

    DataFrames that are larger or of unknown size fall back to a shuffle join, where adaptive query
    execution (AQE) splits skewed partitions.
    """
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(df) if size_bytes <= limit_bytes else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether :func:`broadcast_if_small` would broadcast the DataFrame."""
    return broadcast_if_small(df) is not df


def for_skewed_join(aggregate: DataFrame) -> DataFrame:
    """Hide an aggregate's partitioning from the planner to enable skew join optimization.

    Spark would otherwise run the join in the aggregate's stage, and it only splits a skewed
    partition if both sides read directly from a shuffle. Coalescing to a higher partition count
    moves no data.
    """
    return aggregate.coalesce(2**30)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Blocks lost to executor failure are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()

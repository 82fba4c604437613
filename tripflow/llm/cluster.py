"""Cluster helpers for shipping code to executors, checkpointing and bounded collects."""

from __future__ import annotations

import io
import math
import zipfile
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.filesystem import ScratchFolder, create_scratch_folder
from tripflow.session import setting

_PACKAGE_ROOT = Path(__file__).parents[1]


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship this package as a zip so tasks can import it on executors where it is not installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_ROOT.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_ROOT.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark)
    target = folder / f"tripflow-{folder.name}.zip"
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, and ship the code needed to deserialize it."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def checkpoint_to_folder(
    df: DataFrame, folder: ScratchFolder | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss.

    The upstream shuffle files are no longer needed, so Spark is set to clean them up immediately.
    """
    spark = df.sparkSession
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return (folder or create_scratch_folder(spark)).store(df)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a small DataFrame, raising ``ValueError`` if it exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def collect_top_rows(materialized_df: DataFrame, score: Column, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest positive ``score``.

    Sorting would fetch ``limit`` rows from every partition, so the cutoff comes from a log-scale
    histogram instead. Each bucket is about 1% wide, and its rows, including ties, are kept or
    dropped together.
    """
    bucket = F.floor(64 * F.log2(score))
    histogram = sorted(
        materialized_df.filter(score > 0).groupBy(bucket).count().collect(),
        reverse=True,
    )
    running_totals = accumulate(count for _, count in histogram)
    top_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return materialized_df.filter(
        bucket >= min(top_buckets, default=math.inf)
    ).toArrow()

"""Lake maintenance: small-file compaction, schema drift repair and version expiry."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS, Feed
from tripflow.filesystem import materialize
from tripflow.operators.cleaning import cast_without_loss
from tripflow.operators.frames import create_small_frame, union_by_name
from tripflow.session import setting
from tripflow.sources.footers import with_column_metadata
from tripflow.sources.lake import Lake, with_file_year
from tripflow.sources.partitioned import ExpiryResult

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


class RowCountMismatch(RuntimeError):
    """A rewrite changed the row count and was not published."""


class SchemaDrift(RuntimeError):
    """Column types in lake files do not match the declared schema."""


def compact(lake: Lake, feed: Feed, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact month partitions that have more files than their size requires, without a shuffle.

    Returns each month's ``files_before`` and ``files_after``.
    """
    spark = lake.root.spark
    lake.table(feed).recover()
    stats_before = (
        lake.files(feed)
        .groupBy("file_month")
        .agg(F.count("*"), F.sum("length"))
        .collect()
    )
    target_counts = {
        month: target_count
        for month, file_count, total_bytes in stats_before
        if file_count > (target_count := math.ceil(total_bytes / target_bytes))
    }
    if target_counts:
        # By default Spark runs a union of single-partition inputs as a single task.
        with setting(spark, "spark.sql.unionOutputPartitioning", "false"):
            rows = union_by_name(
                lake.read(feed, [month]).coalesce(n)
                for month, n in target_counts.items()
            )
            _rewrite_months(lake, feed, rows, list(target_counts))
    counts_after = dict(lake.files(feed).groupBy("file_month").count().collect())
    return create_small_frame(
        spark,
        [
            (month, file_count, counts_after.get(month, 0))
            for month, file_count, _ in stats_before
        ],
        {"file_month": "date", "files_before": "bigint", "files_after": "bigint"},
    )


def expire_versions(lake: Lake, keep: int) -> dict[Feed, ExpiryResult]:
    """Expire all but the ``keep`` latest superseded versions per month, without affecting readers.
    Only versions written by this run are deleted; those from other runs are logged and retained.
    """
    results = {feed: lake.table(feed).expire(keep) for feed in FEEDS}
    for feed, result in results.items():
        metrics = len(result.removed), result.removed_bytes
        log.info("%s: removed %d versions of %d bytes in all", feed.name, *metrics)
        for version in result.left:
            log.warning(
                "%s is due, but was written by another run", version.folder.path
            )
    return results


def count_rows_by_version(lake: Lake) -> DataFrame:
    """Count stored ``rows`` by ``service``, ``file_month`` and number of ``newer_versions``."""
    spark = lake.root.spark
    key_schema = {"service": "string", "file_month": "date", "newer_versions": "int"}
    version_paths: dict[tuple[str, int], list[str]] = {}
    for feed in FEEDS:
        for version in lake.table(feed).versions():
            version_paths.setdefault((feed.name, version.age), []).append(
                version.folder.path
            )
    month = F.regexp_extract(
        "_metadata.file_path", r"file_month=([\d-]+)/[^/]+$", 1
    ).cast("date")
    reader = spark.read.schema("pulocationid bigint").option(
        "recursiveFileLookup", True
    )
    dfs = [
        reader.parquet(*paths)
        .select(F.lit(service), month, F.lit(age))
        .toDF(*key_schema)
        for (service, age), paths in version_paths.items()
    ]
    return (
        union_by_name([create_small_frame(spark, [], key_schema), *dfs])
        .groupBy(*key_schema)
        .agg(F.count("*").alias("rows"))
    )


def compute_monthly_totals(lake: Lake, feed: Feed) -> DataFrame:
    """Compute a taxi service's monthly control totals, which maintenance must not change."""
    return (
        lake.read(feed)
        .groupBy("file_month")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("passenger_count").alias("passengers"),
            F.min(feed.pickup).alias("first_pickup"),
            F.max(feed.pickup).alias("last_pickup"),
        )
    )


def validate_column_types(lake: Lake, feed: Feed, months: Iterable[date]) -> None:
    """Fail if any file in these months has schema drift, which a row count would not detect."""
    files_df = lake.files(feed).filter(F.col("file_month").isin(list(months)))
    if (
        mismatches := _find_type_mismatches(with_column_metadata(files_df), feed)
        .orderBy("path")
        .take(3)
    ):
        raise SchemaDrift(
            f"repair the lake first; the files that differ include {mismatches}"
        )


def repair_drift(lake: Lake, feed: Feed) -> DataFrame:
    """Rewrite month partitions with files whose column types differ from the declared schema.

    Spark cannot read such files together, so they are grouped by schema, then read and cast.
    A fractional ID fails the job before anything is replaced. Returns the drifted columns by file.
    """
    lake.table(feed).recover()
    columns = materialize(with_column_metadata(lake.files(feed)))
    mismatches_df = _find_type_mismatches(columns, feed)
    drift_counts = dict(
        mismatches_df.groupBy("file_month").agg(F.count_distinct("path")).collect()
    )
    for month, file_count in sorted(drift_counts.items()):
        log.warning(
            "%d files of %s differ from the declared column types", file_count, month
        )
    if months := sorted(drift_counts):
        affected_df = columns.filter(F.col("file_month").isin(months))
        _rewrite_months(
            lake, feed, _read_with_declared_schema(lake, feed, affected_df), months
        )
    return mismatches_df


def _find_type_mismatches(columns: DataFrame, feed: Feed) -> DataFrame:
    declared_types = F.create_map(
        *[F.lit(item) for pair in feed.columns.items() for item in pair]
    )
    return columns.select(
        "file_month",
        "path",
        "column_name",
        F.col("data_type").alias("stored_type"),
        F.try_element_at(declared_types, F.col("column_name")).alias("declared_type"),
    ).filter("stored_type != declared_type")


def _read_with_declared_schema(lake: Lake, feed: Feed, columns: DataFrame) -> DataFrame:
    """Read files and cast to the declared schema. As in any read, the driver holds all paths."""
    column_ddl = F.format_string("`%s` %s", "column_name", "data_type")
    schemas_df = (
        columns.filter(F.col("column_name").isin(list(lake.columns(feed))))
        .groupBy("path")
        .agg(F.array_join(F.array_sort(F.collect_list(column_ddl)), ", "))
    )
    paths_by_schema: dict[str, list[str]] = {}
    for path, schema in schemas_df.collect():
        paths_by_schema.setdefault(schema, []).append(path)
    root = lake.table(feed).folder
    return union_by_name(
        cast_without_loss(
            root.spark.read.schema(schema)
            .option("basePath", root.path)
            .parquet(*paths),
            {**lake.columns(feed), "file_month": "date"},
        )
        for schema, paths in paths_by_schema.items()
    )


def _rewrite_months(
    lake: Lake, feed: Feed, rows: DataFrame, months: Sequence[date]
) -> None:
    """Stage rewritten month partitions and publish them only if their row counts are unchanged."""
    table = lake.table(feed)
    partitions = lake.partitions(months)
    with table.draft(with_file_year(rows)) as staged:
        current_counts, staged_counts = (
            dict(df.groupBy("file_month").count().collect())
            for df in (table.read(partitions), staged.read())
        )
        if current_counts != staged_counts:
            raise RowCountMismatch(
                f"the lake holds {current_counts} rows, but its new copy {staged_counts}"
            )
        table.publish(staged, emptying=partitions)

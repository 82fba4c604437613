"""Three warehouse table layouts for for-hire trips, and a comparison of their scan costs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.feeds import FHV
from tripflow.functions.numbers import share
from tripflow.functions.times import day_of
from tripflow.ingest.maintenance import validate_column_types
from tripflow.operators.frames import create_small_frame, union_by_name
from tripflow.reports.for_hire import active_bases, distinct_bases
from tripflow.sources.footers import with_column_metadata
from tripflow.sources.lake import Lake, months_of
from tripflow.sources.warehouse import Warehouse

TABLES = {
    layout: f"fhv_trips_{layout}" for layout in ("external", "plain", "partitioned")
}


def create_external_table(warehouse: Warehouse, lake: Lake, year: int) -> DataFrame:
    """Register a year's lake files as an external table, after checking for incomplete partition
    swaps and schema drift. Later reads of the table do not repeat these checks."""
    validate_column_types(lake, FHV, months_of(year))
    warehouse.register_external(
        TABLES["external"], lake.year_folder(FHV, year), FHV.columns
    )
    return warehouse.read(TABLES["external"])


def create_plain_table(warehouse: Warehouse, trips_df: DataFrame) -> DataFrame:
    return warehouse.replace(TABLES["plain"], trips_df.select(*FHV.columns))


def create_partitioned_table(warehouse: Warehouse, trips_df: DataFrame) -> DataFrame:
    """Write trips partitioned by ``pickup_date`` and range-clustered by affiliated base."""
    dated_df = trips_df.select(*FHV.columns, day_of(FHV.pickup).alias("pickup_date"))
    cluster_by = ["affiliated_base_number", FHV.pickup, "dropoff_datetime"]
    return warehouse.replace_clustered(
        TABLES["partitioned"], dated_df, "pickup_date", cluster_by
    )


def count_trips_and_bases(warehouse: Warehouse, *layouts: str) -> DataFrame:
    """Count trips and distinct bases in each layout. Copies of the same data should match."""
    return union_by_name(
        warehouse.read(TABLES[layout]).agg(
            F.lit(layout).alias("table_kind"),
            F.count("*").alias("trips"),
            F.count_distinct("affiliated_base_number").alias("distinct_bases"),
        )
        for layout in layouts
    )


def compare_scan_costs(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Compare each layout's scan cost for listing all bases and those active in a date range.

    ``bytes_read`` is the on-disk size of the columns Spark's plan reads, in the files left after
    partition pruning. ``bases`` is the result's row count, which must match across layouts.
    """
    key_schema = {"question": "string", "table_kind": "string"}
    result_counts, scans = [], []
    for layout, table in TABLES.items():
        trips_df = warehouse.read(table)
        queries = {
            "all_bases": distinct_bases(trips_df),
            "bases_in_range": active_bases(trips_df, first_day, last_day),
        }
        for query_name, query_df in queries.items():
            result_counts.append((query_name, layout, query_df.count()))
            labels = {"question": F.lit(query_name), "table_kind": F.lit(layout)}
            scans.append(_scanned_files(trips_df, query_df).withColumns(labels))

    scanned_bytes = F.when(
        F.expr("array_contains(scanned, column_name)"), F.col("stored_bytes")
    )
    costs_df = (
        with_column_metadata(union_by_name(scans))
        .groupBy(*key_schema)
        .agg(
            F.count_distinct("path").alias("files_read"),
            F.sum(scanned_bytes).alias("bytes_read"),
        )
    )
    min_bytes_read = F.min("bytes_read").over(Window.partitionBy("question"))
    return (
        create_small_frame(
            warehouse.spark, result_counts, {**key_schema, "bases": "bigint"}
        )
        .join(costs_df, list(key_schema), "left")
        .fillna(0, ["files_read", "bytes_read"])
        .withColumn("times_cheapest", share(F.col("bytes_read"), min_bytes_read))
        .withColumn("is_cheapest", F.col("bytes_read") == min_bytes_read)
    )


def _scanned_files(table_df: DataFrame, query_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each table file the query reads, and the columns ``scanned``."""
    scan = query_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    partition_filters = scan.partitionFilters()
    for i in range(partition_filters.size()):
        table_df = table_df.filter(partition_filters.apply(i).sql())
    columns = F.lit(list(scan.requiredSchema().fieldNames())).alias("scanned")
    uris_df = table_df.selectExpr(
        "replace(_metadata.file_path, '+', '%2B') AS uri"
    ).distinct()
    return uris_df.select(F.url_decode("uri").alias("path"), columns)

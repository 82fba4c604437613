from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_results_equal, rows, values
from tests.support.stops import stopped_at
from tests.support.tables import FEBRUARY, JANUARY, MARCH, raw, trip
from tripflow.feeds import FHV
from tripflow.filesystem import Location
from tripflow.ingest import layouts, maintenance
from tripflow.reports.for_hire import active_bases
from tripflow.sources.lake import Lake, with_file_year


@pytest.fixture
def rides(spark):
    """Return 40 FHV rides per day for the first two days of January, February and March."""
    records = [
        trip(
            datetime(2019, month.month, 1 + n % 2) + timedelta(minutes=n),
            file_month=month,
            affiliated_base_num=f"B{n * 7 % 10}{month.month}",
            pickup_locationid=n or None,
        )
        for month in (JANUARY, FEBRUARY, MARCH)
        for n in range(80)
    ]
    return raw(spark, FHV, records)


@pytest.fixture
def lake(folder, rides):
    fragmented_lake = Lake(folder / "lake")
    fragmented_lake.replace_months(FHV, rides.repartition(4))
    return fragmented_lake


def append_lake_file(lake, rides):
    writer = (
        with_file_year(rides).coalesce(1).write.partitionBy("file_year", "file_month")
    )
    writer.parquet(lake.table(FHV).folder.path, mode="append")


def test_compaction_is_idempotent_and_preserves_rows(lake, rides):
    assert (
        rows(maintenance.compact(lake, FHV), "files_before", "files_after")
        == [(4, 1)] * 3
    )
    paths = values(lake.files(FHV), "path")
    maintenance.compact(lake, FHV)
    assert values(lake.files(FHV), "path") == paths
    assert_results_equal(lake.read(FHV), rides)


def test_large_partition_compacts_to_multiple_files(lake):
    max_file_size = max(values(lake.files(FHV), "length"))
    assert (
        values(maintenance.compact(lake, FHV, 2 * max_file_size), "files_after")
        == [2] * 3
    )


def test_interrupted_compaction_recovers_on_rerun(lake, rides):
    with stopped_at(Location, "move_to", call=3):
        maintenance.compact(lake, FHV)
    maintenance.compact(lake, FHV)
    assert_results_equal(lake.read(FHV), rides)


def test_rewrite_is_not_published_on_row_count_mismatch(lake, rides, monkeypatch):
    monkeypatch.setattr(
        maintenance, "with_file_year", lambda df: with_file_year(df.limit(9))
    )
    with pytest.raises(maintenance.RowCountMismatch):
        maintenance.compact(lake, FHV)
    assert_results_equal(lake.read(FHV), rides)


def test_repair_rewrites_only_partitions_with_schema_drift(lake, rides, warehouse):
    march_df = rides.filter(F.col("file_month") == MARCH)
    append_lake_file(
        lake, march_df.withColumn("PUlocationID", F.col("pulocationid").cast("double"))
    )
    with pytest.raises(maintenance.SchemaDrift):
        layouts.create_external_table(warehouse, lake, 2019)
    unaffected_paths = values(
        lake.files(FHV).filter(F.col("file_month") != MARCH), "path"
    )
    drift_df = maintenance.repair_drift(lake, FHV)
    assert rows(drift_df.drop("path")) == [(MARCH, "pulocationid", "double", "bigint")]
    assert set(unaffected_paths) < set(values(lake.files(FHV), "path"))
    assert_results_equal(lake.read(FHV), rides.union(march_df))
    assert maintenance.repair_drift(lake, FHV).isEmpty()


def test_repair_rejects_fractional_id_and_leaves_lake_unchanged(lake, rides):
    append_lake_file(lake, rides.limit(1).withColumn("pulocationid", F.lit(41.5)))
    files_before = rows(lake.files(FHV))
    with pytest.raises(Exception, match="pulocationid is not a whole number: 41.5"):
        maintenance.repair_drift(lake, FHV)
    assert rows(lake.files(FHV)) == files_before


def test_partitioned_layout_is_sorted_and_has_lowest_range_scan_cost(
    lake, rides, warehouse
):
    lake_files = rows(lake.files(FHV))
    for _ in range(2):
        external_df = layouts.create_external_table(warehouse, lake, 2019)
        plain_df = layouts.create_plain_table(warehouse, external_df)
        partitioned_df = layouts.create_partitioned_table(warehouse, external_df)
    assert rows(lake.files(FHV)) == lake_files
    assert plain_df.count() == partitioned_df.count() == rides.count()

    files = list(Path(warehouse.folder.path).glob("*/pickup_date=*/*.parquet"))
    assert len(files) == 6
    for file in files:
        bases = pq.ParquetFile(file).read()["affiliated_base_number"].to_pylist()
        assert bases == sorted(bases)

    march = (date(2019, 3, 1), date(2019, 3, 31))
    assert_results_equal(
        active_bases(partitioned_df, *march), active_bases(plain_df, *march)
    )
    costs_df = layouts.compare_scan_costs(warehouse, *march).filter(
        "question = 'bases_in_range'"
    )
    assert rows(costs_df, "table_kind", "bases", "is_cheapest") == [
        ("external", 10, False),
        ("partitioned", 10, True),
        ("plain", 10, False),
    ]
    assert values(costs_df.filter("is_cheapest"), "files_read") == [2]

"""Test load reruns, redeliveries and restarts. All CSV data is synthetic."""

import os
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import rows, values
from tests.support.stops import stopped_at
from tests.support.tables import FEBRUARY, JANUARY, MARCH, raw, trip, write_csv
from tripflow.feeds import GREEN, YELLOW
from tripflow.ingest import maintenance
from tripflow.ingest.to_lake import backfill_lake, load_into_lake
from tripflow.ingest.to_warehouse import DeliveryLoader, append_lake_months
from tripflow.sources.deliveries import Delivery
from tripflow.sources.lake import Lake, NoSuchMonths
from tripflow.sources.warehouse import Warehouse


@pytest.fixture
def deliver(folder):
    """Return a factory for monthly yellow deliveries with one 2019-01-01 trip per passenger count."""
    file_ids = count(1)

    def make_delivery(month, *passenger_counts):
        file_id = next(file_ids)
        file = write_csv(
            folder / f"inbox/{file_id}/yellow_tripdata_{month:%Y-%m}.csv.gz",
            "tpep_pickup_datetime,passenger_count",
            *[
                f"2019-01-01 10:00:00,{passenger_count}"
                for passenger_count in passenger_counts
            ],
        )
        return replace(Delivery.at(file), file_id=file_id)

    return make_delivery


def test_append_reads_only_requested_months_and_appends_again_on_rerun(
    spark, folder, warehouse
):
    lake = Lake(folder / "lake")
    trips = [
        trip(None, passenger_count=None, file_month=month)
        for month in (JANUARY, FEBRUARY)
    ]
    lake.replace_months(YELLOW, raw(spark, YELLOW, trips))
    for file in Path(lake.root.path).glob("*/*/file_month=2019-02-01/*.parquet"):
        file.write_text("corrupted for the test, so that reading it would fail")
    report = append_lake_months(
        lake, warehouse, "trips", "yellow", 2019, [1], fill_passengers=True
    )
    assert (
        report.passenger_audit.items()
        >= {"nulls_before": 1, "nulls_after_fill": 0}.items()
    )
    spark.sql(f"DROP TABLE {warehouse.name('trips')}")
    append_lake_months(lake, warehouse, "trips", "yellow", 2019, [1])
    assert values(warehouse.read("trips"), "passenger_count") == [0, None]


@pytest.mark.parametrize("step", ["overwrite_partitions", "empty_partition", "append"])
def test_interrupted_load_resumes_with_pending_files(folder, warehouse, deliver, step):
    loader = DeliveryLoader(warehouse, folder / "quarantine")
    deliveries = [deliver(JANUARY, 1), deliver(FEBRUARY, 2), deliver(MARCH, 3)]
    loader.run(deliveries)
    redeliveries = [deliver(JANUARY, 4, 4), deliver(FEBRUARY)]
    with stopped_at(Warehouse, step):
        loader.run(deliveries + redeliveries)
    # The tables may no longer be registered in the catalog after a restart.
    warehouse.spark.sql(f"DROP TABLE {warehouse.name(YELLOW.table)}")
    restarted_loader = DeliveryLoader(warehouse, folder / "quarantine")
    assert restarted_loader.run(deliveries + redeliveries) == redeliveries
    assert (
        restarted_loader.run(deliveries + redeliveries)
        == restarted_loader.run(deliveries)
        == []
    )
    assert values(warehouse.read(YELLOW.table), "passenger_count") == [3, 4, 4]


def test_restart_skips_files_loaded_before_interruption(folder, warehouse, deliver):
    green_file = write_csv(folder / "green_tripdata_2019-01.csv", "vendorid", "1")
    deliveries = [
        deliver(JANUARY, 1),
        deliver(FEBRUARY, 2),
        deliver(MARCH, 3),
        Delivery.at(green_file),
    ]
    with stopped_at(Warehouse, "overwrite_partitions", call=2):
        DeliveryLoader(warehouse, folder / "quarantine").run(deliveries)
    committed_files = sorted(warehouse.read(YELLOW.table).inputFiles())
    assert (
        DeliveryLoader(warehouse, folder / "quarantine").run(deliveries)
        == deliveries[3:]
    )
    assert sorted(warehouse.read(YELLOW.table).inputFiles()) == committed_files != []
    assert values(warehouse.read(GREEN.table), "vendorid") == [1]


def test_changed_file_is_reloaded_even_with_older_mtime(folder, warehouse):
    loader = DeliveryLoader(warehouse, folder / "quarantine")
    for vendor, mtime in (("1", 2000), ("2", 1000), ("33", 1000)):
        file = write_csv(folder / "green_tripdata_2019-01.csv", "vendorid", vendor)
        os.utime(file.path, (mtime, mtime))
        assert [len(loader.run([Delivery.at(file)])) for _ in range(2)] == [1, 0]
        assert values(warehouse.read(GREEN.table), "vendorid") == [int(vendor)]


def test_load_reports_missing_months_and_fails_if_all_are_missing(
    folder, warehouse, deliver
):
    lake = Lake(folder / "lake")
    deliveries = [deliver(JANUARY, 1), deliver(FEBRUARY)]
    loads = (
        lambda months: backfill_lake(
            deliveries, lake, folder / "quarantine", "yellow", 2019, months
        ),
        lambda months: append_lake_months(
            lake, warehouse, "trips", "yellow", 2019, months
        ),
    )
    for load in loads:
        with pytest.raises(NoSuchMonths, match="2019-03, 2019-04"):
            load([3, 4])
    assert not lake.root.exists() and warehouse.models() == []
    assert [load([1, 2, 3]).absent_months for load in loads] == [[MARCH], [MARCH]]


def test_lake_schema_evolves_without_rewriting_existing_partitions(folder, deliver):
    lake = Lake(folder / "lake")
    quarantine_dir = folder / "quarantine"
    load_into_lake([deliver(JANUARY, 1)], lake, quarantine_dir, add_columns=True)
    january_files = lake.read(YELLOW).inputFiles()
    extra_columns_dir = folder / "yellow_tripdata_2019-02.csv"
    for part in ("a", "b"):
        write_csv(
            extra_columns_dir / part,
            "Airport.Fee,passenger_count,file_month",
            '" 1,5",2,soon',
        )
    load_into_lake(
        [Delivery.at(extra_columns_dir)], lake, quarantine_dir, add_columns=True
    )
    load_into_lake([deliver(MARCH, 3)], lake, quarantine_dir)
    maintenance.compact(lake, YELLOW)
    stored = rows(
        lake.read(YELLOW), "passenger_count", "`airport.fee`", "delivered_file_month"
    )
    assert stored == [
        (1, None, None),
        (2, " 1,5", "soon"),
        (2, " 1,5", "soon"),
        (3, None, None),
    ]
    assert lake.read(YELLOW, [JANUARY]).inputFiles() == january_files

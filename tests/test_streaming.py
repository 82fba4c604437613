"""Streams interrupted mid-batch and resumed must produce the same output as uninterrupted runs."""

import random
from datetime import datetime
from urllib.parse import unquote

import pytest

from tests.support.awkward import generate_edge_case_trips
from tests.support.compare import assert_results_equal, run_duckdb_query, rows
from tests.support.stops import stopped_at
from tests.support.tables import (
    JANUARY,
    TABLES,
    UNLISTED,
    build_fact_trips,
    raw,
    raw_rows,
    trip,
    zones,
)
from tripflow.feeds import FHV, GREEN
from tripflow.filesystem import Location
from tripflow.operators.frames import create_small_frame
from tripflow.plans.marts import monthly_zone_revenue
from tripflow.reference_sql import reference_sql
from tripflow.sources.deliveries import Delivery
from tripflow.sources.partitioned import PartitionedTable
from tripflow.streaming import queries
from tripflow.streaming.csv_lake import LINES_STREAM, CsvToLakeJob
from tripflow.streaming.demand import HourlyDemandJob
from tripflow.streaming.job import read_parquet_stream
from tripflow.streaming.sessions import DispatchBaseSessionsJob
from tripflow.streaming.taxi import TripDedupJob, MonthlyRevenueJob
from tripflow.streaming.trip_log import TripLog

NOON = "2019-01-01 12:00"


class StreamingTestSource:
    """Writes rows to one of a job's input streams and resumes the job from its checkpoint."""

    def __init__(self, job, name):
        self.job = job
        self.name = name
        self.folder = job.folder / "inbox"
        self.columns = TABLES[name if name == LINES_STREAM else name.table]

    def land(self, *records):
        input_rows = (
            records if self.name == LINES_STREAM else raw_rows(self.name, records)
        )
        df = create_small_frame(self.folder.spark, input_rows, self.columns)
        df.coalesce(1).write.parquet(self.folder.path, mode="append")
        self.resume()

    def resume(self):
        self.job.catch_up({self.name: read_parquet_stream(self.folder, self.columns)})


def test_dedup_keeps_first_record_across_batches(folder):
    job = TripDedupJob(folder)
    source = StreamingTestSource(job, GREEN)
    source.land(
        trip(NOON, total_amount=1.0), trip(None, total_amount=2.0), trip("2041-01-01")
    )
    with stopped_at(Location, "move_to", call=3):
        source.land(trip(NOON, 1), trip(None), trip("2003-01-01", total_amount=3.0))
    source.resume()
    assert rows(job.read(), "total_amount") == [(1.0,), (2.0,), (3.0,), (10.0,)]


def test_trip_log_is_sorted_and_lookup_prunes_month_partitions(spark, folder):
    columns = {"pickup_datetime": "timestamp_ntz"}
    times = [(datetime(2019, month, day),) for day in (9, 2, 5) for month in (1, 2)]
    log = TripLog(folder, columns)
    log.append(create_small_frame(spark, times, columns), batch_id=0)
    result_df = log.read_days_of(
        create_small_frame(spark, [(datetime(2019, 2, 5, 12),)], columns)
    )
    assert rows(result_df) == [(datetime(2019, 2, 5),)]
    (file,) = result_df.inputFiles()
    assert [
        row.pickup_date.day for row in spark.read.parquet(unquote(file)).collect()
    ] == [2, 5, 9]


def test_dedup_emits_one_source_record_per_key(spark, data_dir):
    input_dir = data_dir("awkward")
    deduped_df = queries.stream_trip_dedup(spark, input_dir)
    keys = "service_type, vendorid, pickup_datetime, tripid"
    expected = run_duckdb_query(
        f"SELECT {keys} FROM ({reference_sql('staged_trips')})", input_dir
    )
    assert_results_equal(deduped_df.select(*expected.column_names), expected)
    values_df = deduped_df.drop("tripid")
    records = run_duckdb_query(reference_sql("taxi_records"), input_dir).select(
        values_df.columns
    )
    assert set(map(str, rows(values_df))) <= {
        str(tuple(r.values())) for r in records.to_pylist()
    }


def test_revenue_retracts_superseded_records(spark, folder):
    job = MonthlyRevenueJob(folder, zones(spark))
    source = StreamingTestSource(job, GREEN)
    source.land(trip(NOON, 90, extra=1.0), trip("2019-02-01", 90))
    with stopped_at(PartitionedTable, "merge"):
        source.land(trip(NOON, 60), trip("2019-02-01", 60, dropoff_locationid=UNLISTED))
    source.resume()
    columns = ("revenue_month", "total_monthly_trips", "revenue_monthly_extra")
    assert rows(job.read(), *columns) == [(datetime(2019, 1, 1), 1, None)]


def test_revenue_is_unaffected_by_arrival_order_and_batch_replay(spark, folder):
    trips = generate_edge_case_trips(random.Random(8), 300)
    job = MonthlyRevenueJob(folder, zones(spark))
    for batch_id, records in [(0, trips[100:]), (1, trips[:150]), (1, trips[:150])]:
        batch_df = create_small_frame(
            spark, raw_rows(GREEN, records), TABLES[GREEN.table]
        )
        job.apply_batch(job.prepare({GREEN: batch_df}), batch_id)
    assert_results_equal(
        job.read(), monthly_zone_revenue(build_fact_trips(spark, trips))
    )


@pytest.mark.parametrize("move", [1, 3])
def test_late_pickup_is_counted_once_in_its_event_time_window(spark, folder, move):
    job = HourlyDemandJob(folder, zones(spark))
    source = StreamingTestSource(job, FHV)
    source.land(trip(NOON), trip("2041-01-01"))
    with stopped_at(Location, "move_to", move):
        source.land(trip("2019-01-01 12:59:59"), trip(NOON, pickup_locationid=UNLISTED))
    source.resume()
    assert rows(job.read(), "hour_start", "fhv_count") == [
        (datetime(2019, 1, 1, 12), 2),
        (datetime(2041, 1, 1), 1),
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, folder):
    job = HourlyDemandJob(folder, zones(spark))
    input_dir = folder / "inbox"
    raw(spark, FHV, [trip(NOON)] * 3).write.option("maxRecordsPerFile", 1).parquet(
        input_dir.path
    )
    job.catch_up({FHV: read_parquet_stream(input_dir, FHV.columns, batch_bytes=1)})
    assert len(folder.glob("checkpoint/commits/[0-9]")) == 3
    assert rows(job.read(), "fhv_count") == [(3,)]


def test_late_trip_merges_sessions_across_month_boundary(folder):
    job = DispatchBaseSessionsJob(folder)
    source = StreamingTestSource(job, FHV)
    source.land(
        trip("2019-01-31 23:20"), trip("2019-02-01 00:20"), trip("2019-02-01 00:50:01")
    )
    with stopped_at(Location, "move_to", call=3):
        source.land(trip("2019-01-31 23:50"))
    source.land(trip("2019-01-31 23:21"))
    assert rows(job.read(), "first_pickup", "last_pickup", "trips") == [
        (datetime(2019, 1, 31, 23, 20), datetime(2019, 2, 1, 0, 20), 4),
        (datetime(2019, 2, 1, 0, 50, 1), datetime(2019, 2, 1, 0, 50, 1), 1),
    ]


def test_csv_lines_are_loaded_or_quarantined_exactly_once(folder):
    job = CsvToLakeJob(folder, [Delivery(1, "rides.csv", FHV, JANUARY, "sr_flag")])
    source = StreamingTestSource(job, LINES_STREAM)
    with stopped_at(PartitionedTable, "publish", call=3):
        source.land((1, 1, "1"), (2, 1, "1"), (3, 1, "x"), (4, 1, ""), (5, 404, "1"))
    source.land((6, 1, "2"), (7, 1, "sr_flag"))
    assert rows(job.read(), "file_id", "loaded_rows", "rejected_lines") == [(1, 3, 2)]

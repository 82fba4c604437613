import math
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.compare import assert_results_equal, rows
from tests.support.stops import stopped_at
from tests.support.tables import raw, trip
from tripflow import filesystem
from tripflow.feeds import FHV
from tripflow.filesystem import Location, create_scratch_folder
from tripflow.ingest import layouts
from tripflow.operators.frames import create_small_frame
from tripflow.session import setting
from tripflow.sources.database import (
    CONNECTIONS_SETTING,
    EmbeddedDatabase,
    session_database,
)
from tripflow.sources.lake import Lake
from tripflow.sources.partitioned import (
    KEEP_VERSIONS_SETTING,
    PartitionedTable,
    UnfinishedSwapError,
)
from tripflow.streaming.trip_log import TripLog

COLUMNS = {"n": "int", "part": "string"}


@pytest.fixture
def frame(spark):
    return lambda *records: create_small_frame(spark, records, COLUMNS)


@pytest.fixture
def table(folder, frame):
    partitioned_table = PartitionedTable(folder / "table", COLUMNS, ["part"])
    partitioned_table.overwrite(frame((1, "a"), (2, "b/=%"), (3, None), (4, "kept")))
    return partitioned_table


def test_unwritten_table_is_empty(folder):
    assert rows(PartitionedTable(folder / "absent", COLUMNS, ["part"]).read()) == []


def test_overwrite_replaces_or_clears_only_target_partitions(table, frame):
    table.overwrite(frame((10, "a")), partitions=[("b/=%",), (None,)])
    assert rows(table.read()) == [(4, "kept"), (10, "a")]


def test_overwrite_retains_previous_partition_versions(spark, table, frame):
    table.overwrite(frame((10, "a")))
    (retired_dir,) = table.folder.glob("_retired/*")
    assert rows(spark.read.parquet(retired_dir.path)) == [(1, "a")]


def test_unpublished_draft_is_isolated_and_cleaned_up(table, frame):
    original_rows = rows(table.read())
    with table.draft(frame((10, "a"))) as draft:
        assert rows(draft.read()) == [(10, "a")]
        assert rows(table.read()) == original_rows
    assert table.folder.glob("_drafts/*") == []


@pytest.mark.parametrize("move", range(1, 7))
def test_interrupted_merge_is_applied_exactly_once_after_restart(table, frame, move):
    def merge():
        updates_df = frame((10, "a"), (20, "new"), (30, None))
        table.merge(updates_df, lambda old, new: old.union(new).dropna(), label="first")

    with stopped_at(Location, "move_to", move):
        merge()
    merge()
    merge()
    assert rows(table.read()) == [
        (1, "a"),
        (2, "b/=%"),
        (4, "kept"),
        (10, "a"),
        (20, "new"),
    ]


def test_read_fails_until_incomplete_swap_is_recovered(table, frame):
    with stopped_at(Location, "move_to", call=3):
        table.overwrite(frame((10, "a")))
    with pytest.raises(UnfinishedSwapError):
        table.read()
    table.recover()
    assert rows(table.read([("a",)])) == [(10, "a")]


def test_move_fails_if_target_exists(folder):
    for name in ("a", "b"):
        (folder / name).write_line(name)
    with pytest.raises(FileExistsError):
        (folder / "a").move_to(folder / "b")


def test_scratch_folders_use_checkpoint_dir_and_clean_up_independently(spark):
    other_folder = create_scratch_folder(spark)
    with create_scratch_folder(spark) as folder:
        assert Path(folder.path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert other_folder.exists() and not folder.exists()


@pytest.fixture(params=["UTC", "America/New_York"])
def any_machine_zone(spark, request):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(request.param))
    yield
    timezone_cls.setDefault(original_timezone)


def test_database_round_trip_preserves_edge_case_values(spark, any_machine_zone):
    dst_gap = datetime(2019, 3, 10, 2, 30)
    dst_overlap = datetime(2019, 11, 3, 5, 30)
    input_df = create_small_frame(
        spark,
        [
            (dst_gap, math.nan, " é ", 2**63 - 1),
            (dst_overlap, math.inf, "", 0),
            (None, -math.inf, "x" * 40_000, None),
            (None, None, None, None),
        ],
        {"at": "timestamp_ntz", "amount": "double", "note": "string", "id": "bigint"},
    )
    database = EmbeddedDatabase.create(spark)
    database.append("odd_values", input_df)
    assert_results_equal(database.read(spark, "odd_values"), input_df)


def test_database_append_is_atomic_and_deduplicates_task_retries(spark, monkeypatch):
    database = EmbeddedDatabase.create(spark)
    numbers_df = spark.range(8, numPartitions=4)
    database.append("numbers", numbers_df)
    with pytest.raises(Exception, match="bad row"):
        database.append(
            "numbers", numbers_df.filter("assert_true(id < 7, 'bad row') IS NULL")
        )
    assert_results_equal(database.read(spark, "numbers"), numbers_df)

    def simulate_task_retry(writer, url, table, properties):
        monkeypatch.undo()
        for _ in range(2):
            numbers_df.write.jdbc(url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", simulate_task_retry)
    database.append("numbers", numbers_df)
    assert_results_equal(database.read(spark, "numbers"), numbers_df.union(numbers_df))


def test_jdbc_partitions_are_balanced_despite_timestamp_outliers(
    spark, any_machine_zone
):
    times = [datetime(2019, 1, 1) + timedelta(hours=6 * n) for n in range(80)]
    times += [datetime(2003, 1, 1), datetime(2041, 1, 1), None]
    input_df = create_small_frame(
        spark, [(time,) for time in times], {"at": "timestamp_ntz"}
    )
    database = replace(EmbeddedDatabase.create(spark), connections=4, rows_per_reader=1)
    database.append("spread", input_df)
    result_df = database.read(spark, "spread", split_by="at")
    assert_results_equal(result_df, input_df)
    counts_df = (
        result_df.selectExpr("spark_partition_id() AS reader").groupBy("reader").count()
    )
    assert [10 <= count <= 25 for _, count in rows(counts_df)] == [True] * 4


def test_append_ignores_uncommitted_files_from_killed_write(warehouse, frame):
    uncommitted_dir = (
        warehouse.folder / "numbers/_temporary/0/task_20190101_0001_m_000000"
    )
    frame((1, "killed")).write.parquet(uncommitted_dir.path)
    warehouse.append("numbers", frame((2, "a")))
    assert rows(warehouse.read("numbers")) == [(2, "a")]
    warehouse.append("numbers", frame((3, "b")).select("part", "n"))
    assert rows(warehouse.read("numbers")) == [(2, "a"), (3, "b")]
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append("numbers", frame((4, "c")).drop("part"))


def test_warehouse_rejects_sql_injection_in_table_names(warehouse):
    with pytest.raises(ValueError, match="not a name"):
        warehouse.read("a`; DROP TABLE b")


def test_database_rejects_sql_injection_in_table_names(spark):
    database = EmbeddedDatabase.create(spark)
    name = "a; DROP TABLE b"
    for op in (
        lambda: database.read(spark, name),
        lambda: database.append(name, spark.range(1)),
    ):
        with pytest.raises(ValueError, match="not a name"):
            op()


def test_jdbc_read_splits_skewed_day_across_partitions(spark, any_machine_zone):
    skewed_day = datetime(2019, 3, 10)
    times = [skewed_day + timedelta(minutes=4 * n) for n in range(60)]
    times += [skewed_day + timedelta(days=n) for n in range(1, 21)]
    input_df = create_small_frame(
        spark, [(time,) for time in times], {"at": "timestamp_ntz"}
    )
    with setting(spark, CONNECTIONS_SETTING, "8"):
        database = replace(session_database(spark), rows_per_reader=1)
    database.append("busy", input_df)
    result_df = database.read(spark, "busy", split_by="at")
    assert_results_equal(result_df, input_df)
    counts = rows(
        result_df.filter("date(at) = '2019-03-10'")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert len(counts) >= 5 and all(count <= 20 for _, count in counts)


def test_expire_retains_latest_versions_and_resumes_after_interruption(
    spark, table, frame
):
    for number in (10, 20, 30):
        table.overwrite(frame((number, "a")))
    current_rows = rows(table.read())
    with stopped_at(Location, "remove_own", call=2):
        table.expire(keep=1)
    expiry = table.expire(keep=1)
    assert [version.age for version in expiry.removed] == [
        2
    ] and expiry.removed_bytes > 0
    assert table.expire(keep=1).removed == []
    (retired_dir,) = table.folder.glob("_retired/*")
    assert rows(spark.read.parquet(retired_dir.path)) == [(20, "a")]
    assert rows(table.read()) == current_rows


def test_expire_reports_but_does_not_delete_versions_from_other_runs(
    table, frame, monkeypatch
):
    monkeypatch.setattr(filesystem, "_RUN_MARK", "_made-by-a-later-run")
    for number in (10, 20):
        table.overwrite(frame((number, "a")))
    expiry = table.expire(keep=0)
    assert ([v.age for v in expiry.removed], [v.age for v in expiry.left]) == ([1], [2])
    with pytest.raises(PermissionError):
        expiry.left[0].folder.remove_own()


def test_trip_log_compaction_limits_folder_count(spark, folder):
    columns = {"pickup_datetime": "timestamp_ntz", "n": "int"}
    log = TripLog(folder, columns, max_folders=4)
    folder_counts = []
    with setting(spark, KEEP_VERSIONS_SETTING, "0"):
        for batch in range(20):
            log.append(
                create_small_frame(spark, [(datetime(2019, 1, 1), batch)], columns),
                batch,
            )
            folder_counts.append(len(list(Path(folder.path).rglob("batch_id=*"))))
    assert max(folder_counts) == 4
    assert rows(log.read(), "n") == [(batch,) for batch in range(20)]
    assert rows(log.read_batch(19), "n") == [(19,)]


def test_large_day_is_range_partitioned_by_base_and_hot_key_is_split(spark, warehouse):
    start = datetime(2019, 1, 1)
    trips = [
        trip(
            start + timedelta(minutes=n),
            affiliated_base_num=f"B{n % 97 if n % 2 else 50:02}",
        )
        for n in range(600)
    ]
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"):
        table_df = layouts.create_partitioned_table(warehouse, raw(spark, FHV, trips))
    base_col = "affiliated_base_number"
    file_stats_df = table_df.groupBy("_metadata.file_name").agg(
        F.min(base_col), F.max(base_col)
    )
    ranges = rows(file_stats_df.drop("file_name"))
    assert all(high <= low for (_, high), (low, _) in pairwise(ranges))
    assert sum(low <= "B50" <= high for low, high in ranges) >= 4


def test_create_external_table_fails_on_incomplete_swap(spark, folder, warehouse):
    lake = Lake(folder / "lake")
    trips_df = raw(spark, FHV, [trip("2019-01-01")])
    lake.replace_months(FHV, trips_df)
    with stopped_at(Location, "move_to", call=3):
        lake.replace_months(FHV, trips_df)
    with pytest.raises(UnfinishedSwapError):
        layouts.create_external_table(warehouse, lake, 2019)

"""End-to-end CLI tests against a landing directory of synthetic files."""

import uuid
from datetime import date

import pytest

from tests.support.compare import rows, values
from tests.support.tables import write_csv
from tripflow.cli import main
from tripflow.sources.database import EmbeddedDatabase


@pytest.fixture
def database_name():
    return f"cli_{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, folder, database_name):
    """Return a CLI runner that fills in the value of each path option."""
    write_csv(
        folder / "zones",
        "locationid,borough,zone,service_zone",
        "1,North,Harbour,Boro Belt",
    )
    names = {
        name: name for name in ("deliveries", "zones", "lake", "quarantine", "output")
    }
    paths = {
        f"--{k}": (folder / v).path
        for k, v in {**names, "warehouse": database_name}.items()
    }

    def run_command(command, *extra_args):
        arg_groups = [
            [arg, paths[arg]] if arg in paths else [arg] for arg in command.split()
        ]
        return main([*sum(arg_groups, []), *extra_args])

    return run_command


def write_green_delivery(folder, *dropoff_ids):
    return write_csv(
        folder / "deliveries/green_tripdata_2019-01.csv.gz",
        "VendorID,lpep_pickup_datetime,PULocationID,DOLocationID,total_amount",
        *[
            f"{vendor},2019-01-01 10:00:00,1,{zone},2.5"
            for vendor, zone in enumerate(dropoff_ids)
        ],
    )


def test_taxi_chain_reports_errors_and_reruns_without_duplicates(
    spark, folder, run, database_name
):
    command = "taxi-chain --deliveries --zones --lake --quarantine --warehouse"
    write_green_delivery(folder, 1, 999)
    assert run(command) == 1
    write_green_delivery(folder, 1, 1)
    assert run(command) == 0
    revenue_df = spark.table(f"{database_name}.monthly_zone_revenue")
    assert rows(revenue_df, "revenue_zone", "revenue_monthly_total_amount") == [
        ("Harbour", 5)
    ]


def test_individual_commands_build_staging_view_from_csv(
    spark, folder, run, database_name
):
    write_green_delivery(folder, 1, 999)
    month_args = "--service green --year 2019 --months 1"
    assert run(f"load-lake --deliveries --lake --quarantine {month_args}") == 0
    assert run("compact --lake --service green") == 0
    assert (
        run(
            f"load-warehouse --lake --warehouse --table rides {month_args} --fill-passengers"
        )
        == 0
    )
    source_args = f"--sources green={database_name}.rides"
    assert run(f"build --warehouse --zones {source_args} --models stg_green_trips") == 0
    assert values(
        spark.table(f"{database_name}.stg_green_trips"), "passenger_count"
    ) == [0, 0]


def test_load_database_writes_csv_rows_to_table(spark, folder, run):
    database = EmbeddedDatabase.create(spark)
    file = write_green_delivery(folder, 1, 999)
    assert (
        run(
            f"load-database --url {database.url} --table t --quarantine --files",
            file.path,
        )
        == 0
    )
    assert values(database.read(spark, "t"), "dolocationid") == [1, 999]


def test_cli_builds_trip_report_from_trip_and_zone_files(spark, folder, run):
    database = EmbeddedDatabase.create(spark)
    header = "lpep_pickup_datetime,PULocationID,DOLocationID,"
    header += "passenger_count,trip_distance,tip_amount"
    lines = ("2019-01-01 10:00:00,1,1,2,3.5,4", "2019-01-15 10:00:00,9,1,3,8.5,6")
    trips_file = write_csv(folder / "trips.csv", header, *lines)
    db_args = f"--url {database.url} --connections 2"
    assert (
        run(f"load-database {db_args} --table t --quarantine --files", trips_file.path)
        == 0
    )
    assert run(f"load-zones {db_args} --table z --zones") == 0
    report_args = "--service green --pickup-zone Harbour"
    assert (
        run(f"trip-report {db_args} --table t --zones-table z {report_args} --output")
        == 0
    )
    report_df = spark.read.parquet((folder / "output").path)
    assert rows(report_df) == [(2, 1, 1, 0, date(2019, 1, 15), 8.5, "Harbour", 4.0)]
    assert (
        run(
            f"load-csv {db_args} --table raw --quarantine --file",
            (folder / "zones").path,
        )
        == 0
    )
    assert rows(database.read(spark, "raw"), "locationid", "zone") == [(1, "Harbour")]


def test_load_months_exits_nonzero_without_matching_deliveries(folder, run):
    write_green_delivery(folder, 1)
    command = "load-months --deliveries --lake --quarantine --warehouse --service green --year"
    assert (run(command, "2020"), run(command, "2019")) == (1, 0)


def test_old_versions_are_listed_but_not_removed(folder, run, capsys):
    write_green_delivery(folder, 1)
    for _ in range(3):
        run("load-lake --deliveries --lake --quarantine --service green --year 2019")
    assert run("old-versions --lake --keep 1") == 0
    oldest, _ = folder.glob("lake/green_trips/_retired/*/*/file_month=*")
    assert capsys.readouterr().out == f"{oldest.path}\n"


def test_checks_are_loaded_from_settings_file(spark, folder, run):
    write_green_delivery(folder, 1, 999)
    settings = write_csv(
        folder / "checks.toml",
        "variables.vendors = [0, 1]",
        "[[checks]]",
        *("model = 'stg_green_trips'", "column = 'vendorid'"),
        *("check = 'accepted_values'", "values = '$vendors'"),
    )
    chain_command = (
        "taxi-chain --deliveries --zones --lake --quarantine --warehouse --settings"
    )
    assert run(chain_command, settings.path) == 0
    strict_check_command = "check --warehouse --variables vendors=[1] --settings"
    assert (
        run(strict_check_command, settings.path, "--failures", (folder / "failed").path)
        == 1
    )
    (failures_dir,) = folder.glob("failed/*")
    assert values(spark.read.parquet(failures_dir.path), "vendorid") == [0]


def test_query_writes_result_to_parquet(spark, folder, run, data_dir):
    assert run("query --name service_share --output --data", data_dir("sf0.001")) == 0
    result_df = spark.read.parquet((folder / "output").path)
    assert values(result_df, "service_type") == ["Green", "Yellow"]


def test_fhv_files_load_into_fact_and_synced_tables(spark, folder, run, database_name):
    write_csv(
        folder / "deliveries/fhv_tripdata_2019-03.csv",
        "pickup_datetime,PUlocationID,DOlocationID",
        "2019-03-01 10:00:00,1.0,1.0",
        ",,",
    )
    assert (
        run(
            "fhv-chain --deliveries --zones --lake --quarantine --warehouse --year 2019"
        )
        == 0
    )
    assert run("repair --lake --service fhv") == 0
    assert run("sync-warehouse --deliveries --warehouse --quarantine") == 0
    assert spark.table(f"{database_name}.fact_fhv_trips").count() == 1
    assert spark.table(f"{database_name}.fhv_trips").count() == 2


def test_missing_landing_directory_raises(run):
    with pytest.raises(FileNotFoundError):
        run("sync-warehouse --deliveries --warehouse --quarantine")


def test_schemas_and_queries_are_printed(folder, run, capsys):
    run("infer-schema --files", write_green_delivery(folder, 1).path)
    run("list-queries")
    stdout = capsys.readouterr().out
    assert "`total_amount` double" in stdout and "monthly_zone_revenue" in stdout

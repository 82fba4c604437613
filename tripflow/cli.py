"""Command-line interface. Each subcommand is a function whose parameters define its options."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tripflow.chains.end_to_end import run_fhv_chain, run_taxi_chain
from tripflow.chains.requests import MonthRequests
from tripflow.feeds import FEEDS, get_feed_by_name
from tripflow.filesystem import Location
from tripflow.ingest import maintenance
from tripflow.ingest.inspection import infer_column_types, table_definitions
from tripflow.ingest.to_database import load_any_csv, load_into_database
from tripflow.ingest.to_lake import backfill_lake
from tripflow.ingest.to_warehouse import DeliveryLoader, append_lake_months
from tripflow.plans.star_schema import MODELS, build_star_schema
from tripflow.quality.checks import (
    Check,
    DataQualityError,
    check_warehouse,
    declared_checks,
)
from tripflow.quality.settings import (
    SettingsError,
    parse_checks,
    parse_overrides,
    require_columns,
)
from tripflow.registry import all_queries
from tripflow.reports.questions import Questions, report_from_database
from tripflow.session import get_session
from tripflow.sources.csv_files import open_files
from tripflow.sources.database import Database
from tripflow.sources.deliveries import Delivery, find_deliveries
from tripflow.sources.lake import ALL_MONTHS, Lake, NoSuchMonths
from tripflow.sources.warehouse import Warehouse
from tripflow.sources.zone_lookup import read_zone_csv

log = logging.getLogger(__name__)

PASSWORD_VARIABLE = "TRIPFLOW_JDBC_PASSWORD"


def infer_schema(spark, files) -> None:
    """Print a table definition for each CSV file, numbered in the order given."""
    deliveries = [Delivery.undeclared_at(Location(spark, path)) for path in files]
    lines = open_files(
        [replace(file, file_id=i) for i, file in enumerate(deliveries, 1)]
    )
    for row in sorted(table_definitions(infer_column_types(lines)).collect()):
        print(row.definition)


def load_database(
    spark, files, database, table, quarantine, drop_zero_passengers, limit
) -> None:
    """Append trip files to a database table using their declared schema."""
    deliveries = [Delivery.at(Location(spark, path)) for path in files]
    load_into_database(
        deliveries, database, table, quarantine, drop_zero_passengers, limit
    )


def load_csv(file, database, table, quarantine) -> None:
    """Append any CSV file with a header row to a database table, inferring its schema."""
    load_any_csv({table: file}, database, quarantine)


def load_zones(zones, database, table) -> None:
    """Append the zone lookup to a database table using the column names that reports expect."""
    database.append(table, zones)


def trip_report(
    spark,
    database,
    table,
    zones_table,
    service,
    count_day,
    passenger_day,
    pickup_zone,
    output,
) -> None:
    """Run the five standard report queries against the trip and zone database tables."""
    questions = Questions(
        get_feed_by_name(service), count_day, passenger_day, pickup_zone
    )
    _write_or_show(
        report_from_database(spark, database, table, zones_table, questions), output
    )


def load_lake(deliveries, lake, quarantine, service, year, months, add_columns) -> None:
    """Overwrite monthly lake partitions from CSV deliveries; exit with status 1 if none exist."""
    backfill_lake(deliveries, lake, quarantine, service, year, months, add_columns)


def load_months(deliveries, lake, quarantine, warehouse, service, year, months) -> None:
    """Load a service's months into the lake and warehouse; exit with status 1 if none exist."""
    MonthRequests(deliveries, lake, quarantine, warehouse).load(service, year, months)


def load_warehouse(
    lake, warehouse, table, service, year, months, fill_passengers
) -> None:
    """Append monthly lake partitions to a warehouse table."""
    append_lake_months(lake, warehouse, table, service, year, months, fill_passengers)


def sync_warehouse(deliveries, warehouse, quarantine) -> None:
    """Incrementally load deliveries that are not yet in the warehouse."""
    DeliveryLoader(warehouse, quarantine).run(deliveries)


def compact(lake, service) -> None:
    """Compact small files in a service's monthly lake partitions."""
    maintenance.compact(lake, get_feed_by_name(service)).show(truncate=False)


def repair(lake, service) -> None:
    """Rewrite monthly lake partitions whose column types have drifted."""
    maintenance.repair_drift(lake, get_feed_by_name(service)).show(truncate=False)


def old_versions(lake, keep) -> None:
    """Print paths of superseded partition versions for a retention job, except the latest KEEP."""
    for feed in FEEDS:
        for version in lake.table(feed).versions():
            if version.age > max(keep, 0):
                print(version.folder.path)


def build(warehouse, sources, zones, models, test_run) -> None:
    """Publish the star schema from catalog tables."""
    tables = dict(source.split("=", 1) for source in sources)
    tables_by_feed = {
        get_feed_by_name(service): table for service, table in tables.items()
    }
    build_star_schema(warehouse, tables_by_feed, zones, models, test_run)


def check(warehouse, settings, variables, failures) -> None:
    """Run data quality checks on the published models; exit with status 1 on error."""
    checks = _parse_check_options(settings, variables)
    require_columns(checks, warehouse.read, warehouse.models())
    check_warehouse(warehouse, checks, failures).raise_on_error()


def taxi_chain(
    deliveries, zones, lake, quarantine, warehouse, settings, variables
) -> None:
    """Build and validate monthly revenue from taxi deliveries; exit with status 1 on error."""
    checks = _parse_check_options(settings, variables)
    run_taxi_chain(
        deliveries, zones, lake, quarantine, warehouse, checks
    ).raise_on_error()


def fhv_chain(deliveries, zones, lake, quarantine, warehouse, year) -> None:
    """Build the FHV fact table from one year of deliveries."""
    run_fhv_chain(deliveries, zones, lake, quarantine, warehouse, year)


def query(spark, name, data, output) -> None:
    """Run a query against a directory of source tables."""
    _write_or_show(all_queries()[name](spark, data), output)


def list_queries() -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name:30}{query_fn.__doc__}")


def _parse_check_options(settings: str | None, variables: Sequence[str]) -> list[Check]:
    if settings is None and not variables:
        return declared_checks()
    return parse_checks(settings or "", parse_overrides(variables))


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


COMMANDS = (
    infer_schema,
    load_database,
    load_csv,
    load_zones,
    trip_report,
    load_lake,
    load_months,
    load_warehouse,
    sync_warehouse,
    compact,
    repair,
    old_versions,
    build,
    check,
    taxi_chain,
    fhv_chain,
    query,
    list_queries,
)

# Options are required unless they have a default or are boolean flags.
_OPTIONS = {
    "files": {"nargs": "+", "help": "CSV files of one service, plain or gzip"},
    "url": {"help": "JDBC URL of the database"},
    "user": {
        "default": None,
        "help": f"database user; the password is ${PASSWORD_VARIABLE}",
    },
    "connections": {
        "type": int,
        "default": Database.connections,
        "help": "most at a time",
    },
    "file": {"help": "a headed CSV file, plain or gzip"},
    "zones_table": {"help": "name of the table of zones"},
    "count_day": {"type": date.fromisoformat, "default": Questions.count_day},
    "passenger_day": {"type": date.fromisoformat, "default": Questions.passenger_day},
    "pickup_zone": {
        "default": Questions.pickup_zone,
        "help": "zone whose tips are compared",
    },
    "add_columns": {
        "action": "store_true",
        "help": "keep undeclared columns too, as text",
    },
    "keep": {
        "type": int,
        "default": 0,
        "help": "replaced versions of each month to leave out",
    },
    "settings": {
        "default": None,
        "help": "TOML file of checks; else the declared ones run",
    },
    "variables": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "of the settings",
    },
    "failures": {"default": None, "help": "new folder for each check's failing rows"},
    "table": {"help": "name of the table"},
    "limit": {"type": int, "default": None, "help": "load only so many lines"},
    "drop_zero_passengers": {
        "action": "store_true",
        "help": "leave out trips with 0 passengers",
    },
    "fill_passengers": {
        "action": "store_true",
        "help": "set missing passenger counts to 0",
    },
    "deliveries": {"help": "folder of files named like green_tripdata_2019-01.csv.gz"},
    "quarantine": {"help": "folder for the lines that cannot be loaded"},
    "lake": {"help": "folder of the lake"},
    "warehouse": {
        "help": "folder of the warehouse; its last part names the catalog database"
    },
    "zones": {"help": "CSV file of the zone lookup"},
    "service": {"choices": [feed.name for feed in FEEDS]},
    "year": {"type": int},
    "months": {"type": int, "nargs": "+", "default": ALL_MONTHS},
    "sources": {"nargs": "+", "default": (), "metavar": "SERVICE=TABLE"},
    "models": {"nargs": "+", "default": MODELS, "choices": MODELS},
    "test_run": {"action": "store_true", "help": "cap each staging view at 100 rows"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "data": {"help": "folder of the source tables"},
    "output": {
        "default": None,
        "help": "new Parquet folder for the result; else it is shown",
    },
}

# Convert path options into the objects that commands expect.
_ARGUMENT_FACTORIES = {
    "deliveries": find_deliveries,
    "quarantine": lambda folder: folder,
    "lake": Lake,
    "warehouse": lambda folder: Warehouse(folder, folder.name),
    "zones": read_zone_csv,
    "file": Delivery.undeclared_at,
    "settings": lambda file: file.read_bytes().decode(),
    "failures": lambda folder: folder,
}

# Options used to build a command's ``database`` argument.
_DATABASE_OPTIONS = ("url", "user", "connections")


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = get_session()
    for name in _ARGUMENT_FACTORIES.keys() & options.keys():
        if options[name] is not None:
            options[name] = _ARGUMENT_FACTORIES[name](
                Location(get_session(), options[name])
            )
    if "url" in options:
        options["database"] = _build_database(*map(options.pop, _DATABASE_OPTIONS))
    try:
        command(**options)
    except (DataQualityError, NoSuchMonths, SettingsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_database(url: str, user: str | None, connections: int) -> Database:
    credentials = {"user": user, "password": os.environ.get(PASSWORD_VARIABLE)}
    return Database(
        url, {key: value for key, value in credentials.items() if value}, connections
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        parameters = inspect.signature(command).parameters
        for option in [
            *parameters,
            *(_DATABASE_OPTIONS if "database" in parameters else ()),
        ]:
            if spec := _OPTIONS.get(option):
                required = not {"default", "action"} & spec.keys()
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", required=required, **spec
                )
    return parser

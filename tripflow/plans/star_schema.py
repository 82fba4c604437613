"""Publish the star schema: three staging views and four tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS, FHV, TAXI_FEEDS, Feed
from tripflow.functions.times import month_of
from tripflow.operators.frames import fits_broadcast, union_by_name
from tripflow.plans import marts
from tripflow.plans.staging import FHV_DERIVED, TAXI_DERIVED, staging_view_query
from tripflow.session import (
    TASK_SIZE_SETTING,
    advisory_partition_bytes,
    run_concurrently,
    setting,
)
from tripflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_RUN_ROWS = 100

ZONE_LOOKUP = "taxi_zones"
STAGING_VIEWS = {feed: f"stg_{feed.table}" for feed in FEEDS}
FACTS = ("fact_trips", "fact_fhv_trips")
TABLES = ("dim_zones", *FACTS, "monthly_zone_revenue")
MODELS = (*STAGING_VIEWS.values(), *TABLES)
TAXI_MODELS = tuple(model for model in MODELS if FHV.name not in model)
FHV_MODELS = (STAGING_VIEWS[FHV], "dim_zones", "fact_fhv_trips")

# Build order: each model depends only on models in earlier layers.
_LAYERS = (
    (*STAGING_VIEWS.values(), "dim_zones"),
    FACTS,
    ("monthly_zone_revenue",),
)

# Spark sizes partitions by shuffle bytes, but the trip ID and four zone names added after the
# shuffle make fact rows 2-3x wider. Shrink partitions to match, as each writer sorts all its rows.
_FACT_WIDENING = 3


def build_star_schema(
    warehouse: Warehouse,
    sources: Mapping[Feed, str],
    zone_lookup: DataFrame | None = None,
    models: Collection[str] = MODELS,
    test_run: bool = False,
) -> None:
    """Create or replace the listed models in dependency order.

    ``sources`` maps each feed being staged to its raw table. ``zone_lookup``, if given, is written
    as a table first. An omitted lookup or unlisted model is left as a previous build published it.
    A test run limits each staging view to :data:`TEST_RUN_ROWS` rows. Every step fully overwrites
    its output, so an interrupted build can be completed by rerunning it.
    """
    if unknown_models := set(models) - set(MODELS):
        raise ValueError(
            f"unknown models {sorted(unknown_models)}; expected some of {MODELS}"
        )
    if missing_sources := [
        f.name for f in FEEDS if STAGING_VIEWS[f] in models and f not in sources
    ]:
        raise ValueError(f"no source table is given for {missing_sources}")
    if zone_lookup is not None:
        warehouse.replace(ZONE_LOOKUP, zone_lookup)
    spark = warehouse.spark
    read_model = warehouse.read
    model_builders = {
        "dim_zones": lambda: marts.dim_zones(read_model(ZONE_LOOKUP)),
        "monthly_zone_revenue": lambda: marts.monthly_zone_revenue(
            read_model("fact_trips")
        ),
    }
    feeds_by_view = {view: feed for feed, view in STAGING_VIEWS.items()}

    def publish_model(model: str) -> None:
        if feed := feeds_by_view.get(model):
            _publish_staging_view(warehouse, feed, sources[feed], test_run)
        elif model == "fact_trips":
            taxi_trips = _staged_taxi_trips(warehouse)
            _build_facts(warehouse, model, taxi_trips, TAXI_DERIVED, marts.fact_trips)
        elif model == "fact_fhv_trips":
            fhv_trips = read_model(STAGING_VIEWS[FHV])
            _build_facts(warehouse, model, fhv_trips, FHV_DERIVED, marts.fact_fhv_trips)
        else:
            warehouse.replace(model, model_builders[model]())
        log.info("published %s", model)

    with setting(
        spark,
        TASK_SIZE_SETTING,
        str(ceil(advisory_partition_bytes(spark) / _FACT_WIDENING)),
    ):
        for layer in _LAYERS:
            run_concurrently(
                spark, [partial(publish_model, m) for m in layer if m in models]
            )


def publish_facts(
    warehouse: Warehouse,
    table: str,
    facts: DataFrame,
    post_shuffle_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write a fact table partitioned by ``pickup_month`` to enable partition pruning.

    ``post_shuffle_transform`` is applied after the rows are shuffled by month. Returns the written
    table without the partition column.
    """
    facts_with_month = facts.withColumn("pickup_month", month_of("pickup_datetime"))
    return warehouse.replace_partitioned(
        table, facts_with_month, "pickup_month", post_shuffle_transform
    ).drop("pickup_month")


def count_model_rows(
    warehouse: Warehouse, models: Collection[str] = MODELS
) -> DataFrame:
    """Return the materialization (table or view) and row count of each published model."""
    return union_by_name(
        warehouse.read(model).agg(
            F.lit(model).alias("model"),
            F.lit("table" if model in TABLES else "view").alias("stored_as"),
            F.count("*").alias("row_count"),
        )
        for model in models
    )


def _publish_staging_view(
    warehouse: Warehouse, feed: Feed, source_table: str, test_run: bool
) -> None:
    spark, view = warehouse.spark, STAGING_VIEWS[feed]
    query = staging_view_query(
        feed, source_table, dict(spark.table(source_table).dtypes)
    )
    if test_run:
        # Materialize the sample so every reader sees the same rows and staging runs only once.
        warehouse.replace(f"{view}_sample", spark.sql(query).limit(TEST_RUN_ROWS))
        query = f"SELECT * FROM {warehouse.name(f'{view}_sample')}"
    warehouse.publish_view(view, query)


def _build_facts(
    warehouse: Warehouse,
    table: str,
    staged_trips: DataFrame,
    derived_columns: Mapping[str, str],
    fact_builder: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Publish a fact table, keeping zone names and derived columns out of shuffles if possible."""
    zones = warehouse.read("dim_zones")

    def enrich_trips(trips: DataFrame) -> DataFrame:
        trips_with_derived = trips.withColumns(
            {name: F.expr(sql) for name, sql in derived_columns.items()}
        )
        return fact_builder(
            trips_with_derived.select(*staged_trips.columns, "pickup_month"), zones
        )

    if fits_broadcast(zones):
        pruned_trips = marts.filter_trips_in_known_zones(
            staged_trips.drop(*derived_columns), zones
        )
        publish_facts(warehouse, table, pruned_trips, enrich_trips)
    else:
        # Shuffle joins must run first, or they would undo the partitioning by month.
        publish_facts(warehouse, table, fact_builder(staged_trips, zones))


def _staged_taxi_trips(warehouse: Warehouse) -> DataFrame:
    return union_by_name(
        warehouse.read(STAGING_VIEWS[feed]).withColumn(
            "service_type", F.lit(feed.label)
        )
        for feed in TAXI_FEEDS
    )

"""The zone dimension, the two fact tables and monthly revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import month_start
from tripflow.operators.frames import broadcast_if_small
from tripflow.operators.sums import exact_totals

ENDS = ("pickup", "dropoff")
UNKNOWN_BOROUGH = "Unknown"

REVENUE_KEY = ("revenue_zone", "revenue_month", "service_type")

# Published revenue columns, mapped to the fact columns they sum or average. Downstream reports
# depend on the spelling "montly".
REVENUE_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}
REVENUE_MEANS = {
    "avg_montly_passenger_count": "passenger_count",
    "avg_montly_trip_distance": "trip_distance",
}
REVENUE_MEASURES = (*REVENUE_SUMS.values(), *REVENUE_MEANS.values())

_ZONE_COLUMNS = [
    f"{end}_{suffix}" for end in ENDS for suffix in ("locationid", "borough", "zone")
]


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Build the zone dimension, replacing "Boro" with "Green" (taxi) in service zone names."""
    service_zone = F.replace("service_zone", F.lit("Boro"), F.lit("Green"))
    return lookup.select(
        "locationid",
        "borough",
        F.col("zone_name").alias("zone"),
        service_zone.alias("service_zone"),
    )


def is_known_zone() -> Column:
    """Return a predicate matching zones whose borough is neither null nor ``Unknown``."""
    return F.col("borough") != UNKNOWN_BOROUGH


def known_zones(zones: DataFrame) -> DataFrame:
    return zones.filter(is_known_zone())


def join_zones(trips: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Join the zone dimension to add each trip's pickup and dropoff borough and zone name."""
    lookup = broadcast_if_small(zones.select("locationid", "borough", "zone"))
    for end in ENDS:
        prefixed_lookup = lookup.toDF(
            f"{end}_locationid", f"{end}_borough", f"{end}_zone"
        )
        trips = trips.join(prefixed_lookup, f"{end}_locationid", how)
    return trips


def filter_trips_in_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips with known pickup and dropoff zones, without adding zone columns."""
    known_ids = broadcast_if_small(known_zones(zones).select("locationid"))
    for end in ENDS:
        trips = trips.join(
            known_ids.toDF(f"{end}_locationid"), f"{end}_locationid", "semi"
        )
    return trips


def fact_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Build facts from staged or deduplicated trips of any ``service_type`` between known zones."""
    facts = join_zones(staged, known_zones(zones))
    return _move_columns_first(
        facts, "tripid", "vendorid", "service_type", "ratecodeid", *_ZONE_COLUMNS
    )


def fact_fhv_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Build facts from staged for-hire vehicle trips between known zones."""
    facts = join_zones(staged, known_zones(zones))
    return _move_columns_first(
        facts, "tripid", "dispatching_base_num", "affiliated_base_num", *_ZONE_COLUMNS
    )


def with_revenue_key(facts: DataFrame) -> DataFrame:
    """Add :data:`REVENUE_KEY`. Zones are keyed by name, so ids with the same name are merged."""
    return facts.withColumns(
        {
            "revenue_zone": F.col("pickup_zone"),
            "revenue_month": month_start("pickup_datetime"),
        }
    )


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Compute revenue, trip counts and averages per pickup zone, month and service type."""
    return revenue_from_totals(revenue_totals(facts))


def revenue_totals(facts: DataFrame, sign: str | None = None) -> DataFrame:
    """Compute monthly revenue's additive sums and counts, which can be updated incrementally."""
    return exact_totals(with_revenue_key(facts), REVENUE_KEY, REVENUE_MEASURES, sign)


def revenue_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the published revenue columns from sums and counts.

    A sum with no input values is null rather than zero, so data quality checks can detect it.
    """
    return totals.selectExpr(
        *REVENUE_KEY,
        *[
            f"IF(count_{c} > 0, sum_{c}, NULL) AS {name}"
            for name, c in REVENUE_SUMS.items()
        ],
        "trips AS total_monthly_trips",
        *[
            f"try_divide(double(sum_{c}), count_{c}) AS {name}"
            for name, c in REVENUE_MEANS.items()
        ],
    )


def _move_columns_first(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Move the given columns to the front, ignoring any that are missing."""
    columns = dict.fromkeys([*leading_cols, *df.columns])
    return df.selectExpr(*[name for name in columns if name in df.columns])

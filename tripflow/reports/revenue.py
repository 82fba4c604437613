"""Revenue reports on the taxi fact table."""

from __future__ import annotations

from operator import sub

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.macros import CARD_PAYMENT_TYPE, MONEY_TYPE, PAYMENT_TYPES
from tripflow.functions.numbers import reduce_decimals, share
from tripflow.functions.times import month_index, month_of
from tripflow.operators.quantiles import percentiles
from tripflow.plans.marts import REVENUE_KEY, with_revenue_key

_PAYMENT_COLUMNS = (
    "card_trips",
    "cash_trips",
    "no_charge_trips",
    "dispute_trips",
    "unknown_trips",
    "voided_trips",
)


def rollup(facts: DataFrame) -> DataFrame:
    """Roll up trips, revenue and tips by pickup zone, borough and service, with a grand total."""
    dimensions = ["service_type", "pickup_borough", "pickup_zone"]
    zone_totals = facts.groupBy(*dimensions).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )
    # rollup() emits no grand total for empty input, so add a zero-trip row to guarantee one.
    placeholder_df = facts.sparkSession.sql("SELECT 0L AS trips")
    grain = F.lit(["zone", "borough", "service", "all"])[F.bit_count(F.grouping_id())]
    measures = ["trips", "revenue", "tips"]
    return (
        zone_totals.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in measures])
        .filter("trips > 0 OR grain = 'all'")
        .select("grain", *dimensions, *measures)
    )


def zone_growth(facts: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per zone, by calendar month."""
    zone_window = Window.partitionBy("revenue_zone", "service_type").orderBy("month_no")

    def get_prior_revenue(months_ago: int) -> Column:
        return F.max("revenue").over(zone_window.rangeBetween(-months_ago, -months_ago))

    def compute_growth_rate(baseline_column: str) -> Column:
        return share(
            reduce_decimals(sub, F.col("revenue"), F.col(baseline_column)),
            F.col(baseline_column),
        )

    return (
        _revenue_by_zone_month(facts)
        .withColumn("month_no", month_index("revenue_month"))
        .withColumns(
            {
                "prior_month_revenue": get_prior_revenue(1),
                "prior_year_revenue": get_prior_revenue(12),
            }
        )
        .withColumn("month_growth", compute_growth_rate("prior_month_revenue"))
        .withColumn("year_growth", compute_growth_rate("prior_year_revenue"))
        .drop("month_no")
    )


def top_zones(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top pickup zones by revenue per service and month, with their revenue share."""
    month_window = Window.partitionBy("service_type", "revenue_month")
    rank_window = month_window.orderBy(
        F.desc("revenue"), F.asc_nulls_last("revenue_zone")
    )
    return (
        _revenue_by_zone_month(facts)
        .filter("revenue IS NOT NULL")
        .select(
            "service_type",
            "revenue_month",
            F.row_number().over(rank_window).alias("place"),
            "revenue_zone",
            "revenue",
            share(F.col("revenue"), F.sum("revenue").over(month_window)).alias(
                "revenue_share"
            ),
        )
        .filter(F.col("place") <= top_n)
    )


def payment_mix(facts: DataFrame) -> DataFrame:
    """Return monthly trip counts by payment type, and card tips as a share of card fares.

    The tip rate covers only card payments because meters do not record cash tips.
    """
    payment_type = F.col("payment_type")
    is_valid_card_trip = (
        (payment_type == CARD_PAYMENT_TYPE)
        & (F.col("fare_amount") > 0)
        & F.col("tip_amount").isNotNull()
    )
    card_tips, card_fares = (
        F.sum(F.when(is_valid_card_trip, F.col(name)))
        for name in ("tip_amount", "fare_amount")
    )
    return facts.groupBy(
        "service_type", month_of("pickup_datetime").alias("pickup_month")
    ).agg(
        *[
            F.count_if(payment_type == code).alias(name)
            for code, name in zip(PAYMENT_TYPES, _PAYMENT_COLUMNS)
        ],
        F.count_if(
            payment_type.isNull() | ~payment_type.isin(list(PAYMENT_TYPES))
        ).alias("other_trips"),
        share(card_tips, card_fares).alias("card_tip_rate"),
    )


def fare_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of positive fares per service and month."""
    fares = facts.filter("pickup_datetime IS NOT NULL AND fare_amount > 0").withColumn(
        "pickup_month", month_of("pickup_datetime")
    )
    target_percentiles = {"p50": 50, "p90": 90, "p99": 99}
    percentiles_df = percentiles(
        fares, ["service_type", "pickup_month"], "fare_amount", target_percentiles
    )
    return percentiles_df.withColumns(
        {name: F.col(name).cast(MONEY_TYPE) for name in target_percentiles}
    )


def _revenue_by_zone_month(facts: DataFrame) -> DataFrame:
    keyed_trips = with_revenue_key(facts.filter("pickup_datetime IS NOT NULL"))
    return keyed_trips.groupBy(*REVENUE_KEY).agg(F.sum("total_amount").alias("revenue"))

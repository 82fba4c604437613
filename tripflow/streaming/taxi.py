"""Streaming jobs for the two taxi feeds. Inputs are the raw streams, keyed by feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.filesystem import Location
from tripflow.functions import macros
from tripflow.functions.times import month_of
from tripflow.functions.trips import TRIP_KEY_COLUMNS
from tripflow.operators.frames import join_null_safe
from tripflow.plans import marts, staging
from tripflow.plans.marts import REVENUE_KEY, REVENUE_MEASURES
from tripflow.plans.staging import RECORD_COLUMNS, RECORD_ORDER, TRIP_KEY, RawFeeds
from tripflow.sources.partitioned import PartitionedTable
from tripflow.streaming.job import StreamJob, upsert_totals
from tripflow.streaming.trip_log import TripLog

_DEDUP_VALUE_COLUMNS = (
    "dropoff_datetime",
    "pickup_locationid",
    "dropoff_locationid",
    "total_amount",
)


class TripDedupJob(StreamJob):
    """Deduplicates trips by service, vendor and pickup time, however late a duplicate arrives."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        columns = {
            **{name: RECORD_COLUMNS[name] for name in TRIP_KEY_COLUMNS},
            "tripid": "string",
            **{name: RECORD_COLUMNS[name] for name in _DEDUP_VALUE_COLUMNS},
        }
        self._staged = TripLog(folder / "staged_trips", columns)

    def prepare(self, inputs: RawFeeds) -> DataFrame:
        return staging.taxi_records(inputs).select(
            *TRIP_KEY_COLUMNS, *_DEDUP_VALUE_COLUMNS
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._staged.has_batch(batch_id):
            return
        existing_keys_df = self._staged.read_days_of(batch_df).select(*TRIP_KEY)
        new_df = join_null_safe(
            staging.survivors(batch_df), existing_keys_df, TRIP_KEY, "anti"
        )
        tripid = F.expr(macros.trip_key("vendorid", "pickup_datetime"))
        self._staged.append(new_df.withColumn("tripid", tripid), batch_id)

    def read(self) -> DataFrame:
        return self._staged.read()


class MonthlyRevenueJob(StreamJob):
    """Maintains monthly zone revenue incrementally, matching a full rebuild over all records.

    Each batch appends signed entries to a ledger: +1 for a new record that deduplication keeps,
    and -1 to retract the record it supersedes. The entries are then added to the stored totals,
    so earlier trips are neither rewritten nor re-aggregated.
    """

    def __init__(self, folder: Location, zones: DataFrame):
        super().__init__(folder)
        totals_columns = {
            "revenue_zone": "string",
            "revenue_month": "timestamp_ntz",
            "service_type": "string",
            "pickup_month": "date",
            "trips": "bigint",
            **{f"sum_{name}": macros.MONEY_TYPE for name in REVENUE_MEASURES},
            **{f"count_{name}": "bigint" for name in REVENUE_MEASURES},
        }
        self._zones = zones
        self._ledger = TripLog(folder / "ledger", {**RECORD_COLUMNS, "sign": "int"})
        self._totals = PartitionedTable(
            folder / "revenue", totals_columns, ["pickup_month"]
        )

    def prepare(self, inputs: RawFeeds) -> DataFrame:
        return staging.round_amounts(staging.taxi_records(inputs))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._ledger.has_batch(batch_id):
            self._ledger.append(self._entries(batch_df), batch_id)
        entries_df = marts.fact_trips(self._ledger.read_batch(batch_id), self._zones)
        changes_df = marts.revenue_totals(entries_df, sign="sign")
        monthly_changes_df = changes_df.withColumn(
            "pickup_month", month_of("revenue_month")
        )
        upsert_totals(self._totals, monthly_changes_df, REVENUE_KEY, batch_id)

    def read(self) -> DataFrame:
        return marts.revenue_from_totals(self._totals.read())

    def _entries(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's ledger entries: insertions (+1) and retractions (-1).

        Each key's deduplicated new record is ranked against its earlier insertions, at most one
        per batch. The first of those in sort order is the current record, and is kept on a tie.
        """
        history_df = self._ledger.read_days_of(batch_df).filter("sign > 0").drop("sign")
        candidates_df = history_df.withColumn("is_new", F.lit(False)).unionByName(
            staging.survivors(batch_df).withColumn("is_new", F.lit(True))
        )
        dedup_window = Window.partitionBy(*TRIP_KEY).orderBy(
            *map(F.asc_nulls_last, RECORD_ORDER), "is_new"
        )
        row_num = F.row_number().over(dedup_window)
        sign = F.when((row_num == 1) & F.col("is_new"), 1).when(
            (row_num == 2) & F.lag("is_new").over(dedup_window), -1
        )
        return (
            candidates_df.withColumn("sign", sign)
            .filter("sign IS NOT NULL")
            .drop("is_new")
        )

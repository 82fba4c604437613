"""Detect anomalous trips by scoring their deviation from peer groups.

Fixed thresholds catch impossible values. A doubled fare or a fast odometer passes those checks and
only stands out against similar trips. Three signals are modelled, each on a log scale:

* ``fare``, grouped by rate code, distance and duration, to detect overcharging;
* ``distance``, grouped by route, to detect detours and odometer faults;
* ``duration``, grouped by distance, borough and time of day, to detect meters left running.

Baselines use the median and interquartile range (IQR), which are robust to these outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import materialize
from tripflow.functions.times import is_weekend, trip_seconds
from tripflow.functions.trips import ROUTE_COLUMNS, TRIP_KEY_COLUMNS
from tripflow.operators.frames import broadcast_if_small
from tripflow.operators.quantiles import percentiles_of_few_values
from tripflow.quality.trip_audits import flag_implausible

MIN_PEERS = 20
ANOMALY_THRESHOLD = 4.0

# Peer groups per signal, most specific first. A trip is scored against the first with enough peers.
PEER_GROUP_KEYS = {
    "fare": (
        ("service_type", "ratecodeid", "distance_band", "duration_band"),
        ("ratecodeid", "distance_band"),
    ),
    "distance": (ROUTE_COLUMNS, ("pickup_borough", "dropoff_borough")),
    "duration": (("distance_band", "pickup_borough", "day_part"), ("distance_band",)),
}

# Signals are natural logs scaled by 100 and rounded to integers, so one unit is about 1%.
_SCALE_FACTOR = 100
_BAND_UNITS = 15
_MIN_SPREAD_UNITS = 5
_IQR_OF_NORMAL = 1.349


def score_trips(facts: DataFrame) -> DataFrame:
    """Compute a robust z-score per signal for each trip, relative to its peer group.

    ``anomaly_score`` is the largest absolute score; if it reaches the threshold, ``reason`` names
    the signal. A signal that is null, non-positive or has no peer group gets a null score.
    ``breaks_fixed_rule`` indicates whether the plausibility rules already flag the trip.
    """
    trips = materialize(compute_signals(facts))
    return score(trips, materialize(compute_peer_baselines(trips)))


def compute_signals(facts: DataFrame) -> DataFrame:
    """Compute each trip's log-scaled signals and peer group IDs."""
    signals = {
        "fare": F.col("fare_amount"),
        "distance": F.col("trip_distance"),
        "duration": trip_seconds(),
    }
    bucket_columns = {
        "distance_band": F.floor(F.col("distance") / _BAND_UNITS),
        "duration_band": F.floor(F.col("duration") / (2 * _BAND_UNITS)),
        "day_part": F.floor(F.hour("pickup_datetime") / 3) * 2
        + is_weekend("pickup_datetime").cast("int"),
    }
    peer_ids = [
        F.xxhash64(F.lit(group), *columns, *map(F.isnull, columns)).alias(group)
        for signal in PEER_GROUP_KEYS
        for group, columns in _peer_group_columns(signal).items()
    ]
    return (
        flag_implausible(facts)
        .withColumns(
            {
                name: F.rint(F.log(value) * _SCALE_FACTOR).cast("int")
                for name, value in signals.items()
            }
        )
        .withColumns(bucket_columns)
        .select(*TRIP_KEY_COLUMNS, "fare_amount", "is_implausible", *signals, *peer_ids)
    )


def compute_peer_baselines(trips: DataFrame) -> DataFrame:
    """Compute the median (``usual``) and IQR-based ``spread`` of each group with enough peers."""
    stack_args = [
        f"{group}, {signal}"
        for signal in PEER_GROUP_KEYS
        for group in _peer_group_columns(signal)
    ]
    unpivoted = trips.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (peers, value)"
    )
    quartiles = {"q1": 25, "usual": 50, "q3": 75}
    spread = F.greatest(
        (F.col("q3") - F.col("q1")) / _IQR_OF_NORMAL, F.lit(_MIN_SPREAD_UNITS)
    )
    return (
        percentiles_of_few_values(unpivoted, ["peers"], "value", quartiles)
        .filter(F.col("trips") >= MIN_PEERS)
        .select("peers", F.struct("usual", spread.alias("spread")).alias("norm"))
    )


def score(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score trip signals against peer baselines, which may have been computed from other trips."""
    baselines = broadcast_if_small(baselines)
    for signal in PEER_GROUP_KEYS:
        for group in _peer_group_columns(signal):
            trips = trips.join(baselines.toDF(group, f"{group}_norm"), group, "left")
    scores = {
        f"{s}_score": (F.col(s) - _norm(s).usual) / _norm(s).spread
        for s in PEER_GROUP_KEYS
    }
    max_abs_score = F.greatest(*map(F.abs, scores), F.lit(0.0))
    reasons = [
        F.when(
            F.col(f"{signal}_score") * sign == F.col("anomaly_score"),
            f"{direction}_{signal}",
        )
        for signal in PEER_GROUP_KEYS
        for sign, direction in ((1, "high"), (-1, "low"))
    ]
    is_anomaly = F.col("anomaly_score") >= ANOMALY_THRESHOLD
    return (
        trips.withColumns(scores)
        .withColumn("anomaly_score", max_abs_score)
        .select(
            *TRIP_KEY_COLUMNS,
            "fare_amount",
            F.round(F.exp(_norm("fare").usual / _SCALE_FACTOR), 2).alias("usual_fare"),
            *scores,
            "anomaly_score",
            is_anomaly.alias("is_anomaly"),
            F.when(is_anomaly, F.coalesce(*reasons)).alias("reason"),
            F.col("is_implausible").alias("breaks_fixed_rule"),
        )
    )


def _peer_group_columns(signal: str) -> dict[str, tuple[str, ...]]:
    return {
        f"{signal}_peers_{level}": columns
        for level, columns in enumerate(PEER_GROUP_KEYS[signal])
    }


def _norm(signal: str) -> Column:
    return F.coalesce(*[f"{group}_norm" for group in _peer_group_columns(signal)])

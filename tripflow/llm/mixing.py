"""Mix sources to target weights using hash-based sampling.

Each document gets a sampling hash of its id and text (the ``draw`` column). A source is included
in full as many times as fits its target, and the remainder is filled with documents whose hash is
below a threshold. The threshold is found from a histogram of sizes by source and hash prefix; only
the bucket containing the boundary is refined, using the next bits. Documents are never sorted or
shuffled, so a large source cannot overload a single task.

Hashes do not depend on the budget, so mixes are nested: each is a superset of every smaller one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.cluster import collect_at_most, checkpoint_to_folder
from tripflow.llm.columns import (
    WORD_PATTERN,
    count_matches,
    null_to_empty,
    temp_column_name,
    make_struct,
    with_lookup,
)
from tripflow.operators.frames import join_null_safe, create_small_frame

Source = str | None

MAX_SOURCES = 100_000

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12
_QUOTA_COLUMNS = {
    "source": "string",
    "source_size": "bigint",
    "target": "double",
    "passes": "bigint",
    "threshold": "bigint",
}
_SEARCH_COLUMNS = {
    "source": "string",
    "goal": "bigint",
    "prefix": "bigint",
    "below": "bigint",
}


@dataclass(frozen=True)
class Quota:
    """Sampling quota for ``source``: each document is included ``passes`` times, plus once more if
    its sampling hash is below ``threshold``."""

    source: Source
    source_size: int
    target: float
    passes: int
    threshold: int


@dataclass(frozen=True)
class Mix:
    quotas: tuple[Quota, ...]
    seed: int

    def select(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one unchanged row per sampled copy of a document."""
        count_column = temp_column_name()
        explode_column = temp_column_name()
        with_counts = with_lookup(
            documents,
            _source_key(),
            self._table(documents),
            lambda quota: F.struct(
                _copy_count(quota, _sampling_hash(self.seed)).alias(count_column)
            ),
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col(count_column).cast("int")))
        return with_counts.withColumn(explode_column, repeats).drop(
            count_column, explode_column
        )

    def report(self, planner: MixPlanner) -> DataFrame:
        """Return each row's ``doc_id``, ``source`` and ``size``, its source's ``source_size`` and
        ``target``, its number of ``copies`` in the mix and their total size (``taken``).
        """

        def build_report_fields(quota: Column) -> Column:
            copies = _copy_count(quota, F.col("draw"))
            return make_struct(
                source_size=quota["source_size"],
                target=quota["target"],
                copies=copies,
                taken=copies * F.col("size"),
            )

        quotas = self._table(planner.rows)
        return with_lookup(
            planner.rows, _source_key(), quotas, build_report_fields
        ).drop("draw")

    def _table(self, rows: DataFrame) -> DataFrame:
        quotas = create_small_frame(
            rows.sparkSession, list(map(astuple, self.quotas)), _QUOTA_COLUMNS
        )
        return F.broadcast(quotas.withColumn("key", _source_key()))


class MixPlanner:
    """Plan any number of mixes from document sizes and sampling hashes that are computed once.

    ``size`` defaults to the word count; null or negative sizes count as 0. A null source is treated
    as a separate source. Duplicate rows are each counted, and are sampled together because they
    have the same hash. Input with more than ``MAX_SOURCES`` sources is rejected.
    """

    def __init__(self, documents: DataFrame, size: Column | None = None, seed: int = 0):
        size = (
            count_matches(null_to_empty("text"), WORD_PATTERN) if size is None else size
        )
        self.seed = seed
        self.rows = checkpoint_to_folder(
            documents.select(
                "doc_id",
                F.col("source").cast("string").alias("source"),
                F.greatest(size.cast("long"), F.lit(0)).alias("size"),
                _sampling_hash(seed).alias("draw"),
            )
        )
        totals = self.rows.groupBy("source").agg(F.sum("size"))
        self.sizes: dict[Source, int] = dict(
            collect_at_most(totals, MAX_SOURCES, "sources")
        )

    def plan(
        self,
        weights: Mapping[Source, float],
        budgets: Sequence[int],
        max_passes: float = 3,
    ) -> list[Mix]:
        """Return one mix for each total size in ``budgets``, excluding sources without a weight.

        Documents are never split, so a source misses its target by at most half the size of the
        document at its threshold.
        """
        allocations = [
            allocate_budget(self.sizes, weights, budget, max_passes)
            for budget in budgets
        ]

        def split_target(source: Source, target: Fraction) -> tuple[int, int]:
            return divmod(round(target), self.sizes[source] or 1)

        goals = {
            (source, remainder)
            for targets in allocations
            for source, target in targets.items()
            if (remainder := split_target(source, target)[1])
        }
        thresholds = self._thresholds(list(goals))

        def build_quota(source: Source, target: Fraction) -> Quota:
            passes, remainder = split_target(source, target)
            threshold = thresholds.get((source, remainder), 0)
            return Quota(source, self.sizes[source], float(target), passes, threshold)

        return [
            Mix(tuple(map(build_quota, targets, targets.values())), self.seed)
            for targets in allocations
        ]

    def _thresholds(
        self, goals: list[tuple[Source, int]]
    ) -> dict[tuple[Source, int], int]:
        """Find the hash threshold whose cumulative size is closest to each source's goal."""
        thresholds = {}
        searches = [(source, goal, 0, 0) for source, goal in goals]
        remaining_bits = _SAMPLING_HASH_BITS
        while searches:
            boundaries = self._boundary_buckets(searches, remaining_bits).collect()
            searches = []
            for (
                source,
                goal,
                bucket,
                size_below,
                size,
                min_hash,
                max_hash,
            ) in boundaries:
                if min_hash == max_hash:
                    thresholds[source, goal] = min_hash + (
                        2 * (goal - size_below) >= size
                    )
                else:
                    searches.append((source, goal, bucket, size_below))
            remaining_bits -= _BUCKET_BITS
        return thresholds

    def _boundary_buckets(
        self, searches: list[tuple], remaining_bits: int
    ) -> DataFrame:
        """Return the bucket under each search's prefix where the cumulative size passes its goal."""
        searches_df = F.broadcast(
            create_small_frame(self.rows.sparkSession, searches, _SEARCH_COLUMNS)
        )
        rows = self.rows.withColumn("prefix", F.shiftright("draw", remaining_bits))
        bucket = F.shiftright("draw", remaining_bits - _BUCKET_BITS).alias("bucket")
        histogram = (
            join_null_safe(rows, searches_df, ["source", "prefix"])
            .groupBy("source", "goal", "below", bucket)
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy("source", "goal").orderBy("bucket")
        )
        return (
            histogram.withColumn(
                "below", F.col("below") + cumulative_size - F.col("size")
            )
            .filter("below <= goal AND goal < below + size")
            .select("source", "goal", "bucket", "below", "size", "lowest", "highest")
        )


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_passes: float,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each source at ``max_passes`` times its size. The excess
    is redistributed to the other sources, or left unallocated once all of them are capped.
    """
    if budget < 0 or max_passes < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget, max_passes and weights cannot be negative")
    source_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(source_weights.values())
    for source in sorted(
        source_weights, key=lambda source: sizes[source] / source_weights[source]
    ):
        share = remaining_budget * source_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_passes) * sizes[source])
        remaining_budget -= targets[source]
        remaining_weight -= source_weights[source]
    return targets


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), "doc_id", null_to_empty("text"))
    return F.shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS)


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return make_struct(source=F.col("source").cast("string"))


def _copy_count(quota: Column, sampling_hash: Column) -> Column:
    return F.coalesce(
        quota["passes"] + (sampling_hash < quota["threshold"]).cast("long"), F.lit(0)
    )

"""Pack document pieces into as few training sequences as possible without splitting any piece.

Only the length histogram is collected to the driver, where ``packing_plan`` builds a plan from it.
The plan numbers the slots for each length, Spark numbers the pieces of each length, and the n-th
piece is assigned to the n-th slot. Packing is therefore planned across the whole corpus, while the
size of the plan depends only on the capacity.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.cluster import collect_at_most, checkpoint_to_folder
from tripflow.llm.columns import temp_column_name, make_struct, with_lookup
from tripflow.llm.packing_plan import Configuration, plan_sequences
from tripflow.operators.frames import create_small_frame

_PIECES_PER_SHARD = 200_000
_PLACEMENT_COLUMNS = dict.fromkeys(
    [
        "length",
        "first_number",
        "places",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ],
    "bigint",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Duplicate rows and pieces
    of equal length each get their own slot. A piece whose length is null or less than 1 gets nulls;
    a piece longer than ``capacity`` raises an error.
    """
    spark = pieces.sparkSession
    row_id = temp_column_name()
    pieces = checkpoint_to_folder(
        pieces.withColumn(row_id, F.monotonically_increasing_id())
    )
    lengths = pieces.select(F.col(row_id).alias("key"), F.col("length").cast("long"))
    lengths = lengths.filter("length > 0")
    histogram = dict(
        collect_at_most(lengths.groupBy("length").count(), capacity, "lengths")
    )
    if max(histogram, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(histogram)} tokens does not fit into {capacity}"
        )

    placements = create_small_frame(
        spark,
        _build_placements(plan_sequences(histogram, capacity)),
        _PLACEMENT_COLUMNS,
    )
    assignments = (
        _number_pieces_by_length(lengths, histogram)
        .join(F.broadcast(placements), "length")
        .withColumn("place", F.expr("number - first_number"))
        .filter("0 <= place AND place < places")
        .selectExpr(
            "key",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )

    def get_position(entry: Column) -> Column:
        return make_struct(sequence_id=entry["sequence_id"], offset=entry["offset"])

    return with_lookup(pieces, F.col(row_id), assignments, get_position).drop(row_id)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``length``, the concatenated token
    ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces for attention masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_placements(plan: Counter[Configuration]) -> list[tuple[int, ...]]:
    """Build one ``_PLACEMENT_COLUMNS`` row for each run of equal lengths in a configuration."""
    rows = []
    slot_counts = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(configuration):
            per_sequence = len(list(run))
            rows.append(
                (
                    length,
                    slot_counts[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            slot_counts[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return rows


def _number_pieces_by_length(
    lengths: DataFrame, histogram: dict[int, int]
) -> DataFrame:
    """Assign each piece a zero-based ``number`` among the pieces of the same length.

    Full-length pieces can make up most of the rows. To avoid skew, frequent lengths are hashed into
    shards that are numbered independently, each offset by the total count of the preceding shards.
    """
    spark = lengths.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_size = min(
        _PIECES_PER_SHARD, 1 + sum(histogram.values()) // (4 * n_partitions)
    )
    shard_counts = [
        (length, math.ceil(count / shard_size)) for length, count in histogram.items()
    ]
    shards = create_small_frame(
        spark, shard_counts, {"length": "bigint", "shards": "bigint"}
    )
    sharded = lengths.join(F.broadcast(shards), "length").select(
        "key", "length", F.pmod(F.xxhash64("key"), "shards").alias("shard")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("start", cumulative_count - F.col("count"))
    )
    index_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("key")) - 1
    )
    return sharded.join(shard_offsets, ["length", "shard"]).select(
        "key", "length", (F.col("start") + index_in_shard).alias("number")
    )

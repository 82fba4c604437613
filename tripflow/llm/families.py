"""Partition families of likely near-duplicates into tiles and find each family's core.

A family is the group of texts with the same ``anchor``. Its core is the subset that is guaranteed
to match without pairwise comparison.

For any set C, two sets A and B share at least ``|A & C| + |B & C| - |C|`` shingles. They reach
Jaccard similarity t if they share ``t / (1 + t)`` of ``|A| + |B|``. Define the slack of a set as

    |A & C| - |C| / 2 - |A| * t / (1 + t).

Two sets whose slacks sum to 0 or more are then guaranteed to match. With the family's consensus
set as C, a single pass over its members replaces an all-pairs comparison. A poor consensus only
shrinks the core; it does not affect correctness.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import ScratchFolder
from tripflow.llm.arrays import offsets, unpack_segments
from tripflow.llm.cluster import checkpoint_to_folder
from tripflow.operators.frames import broadcast_if_small, for_skewed_join

_TILE_SHINGLES = 2**18
_TILE_SETS = 2**10


def assign_tiles(texts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Partition the texts of each ``anchor`` into tiles of bounded size.

    Adds each text's ``tile``, its family's text count (``family``) and tile count (``tiles``), and
    any ``extra_aggs`` computed per family.
    """
    members = texts.join(
        for_skewed_join(_plan_family_tiles(texts, *extra_aggs)), "anchor"
    )
    return members.withColumn("tile", F.xxhash64("anchor", _tile_index())).drop(
        "first_hash"
    )


def find_core_texts(
    shingle_sets: DataFrame, threshold: Fraction, pairwise: bool, folder: ScratchFolder
) -> DataFrame:
    """Return the ``text_id`` of every set in the core of a multi-tile family.

    If ``pairwise``, all sets in a core match each other. Otherwise they only need to match the set
    with the highest slack, which gives a larger core.
    """
    slacks = checkpoint_to_folder(
        _compute_slacks(shingle_sets, threshold, folder), folder
    )
    if pairwise:
        return slacks.filter("slack >= 0").select("text_id")
    max_slacks = for_skewed_join(
        slacks.groupBy("anchor").agg(F.max("slack").alias("most"))
    )
    return (
        slacks.join(max_slacks, "anchor").filter("slack + most >= 0").select("text_id")
    )


def _plan_family_tiles(texts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the tile count per family. A large family gets at least enough tiles for its number
    of tile pairs to be on the order of its text count, which spreads the work across all tasks.
    """
    load = F.sum(F.greatest("n_shared", F.lit(_TILE_SHINGLES // _TILE_SETS)))
    return texts.groupBy("anchor").agg(
        F.ceil(F.greatest(load / _TILE_SHINGLES, F.sqrt(F.count("*") / 8))).alias(
            "tiles"
        ),
        F.count("*").alias("family"),
        F.min(F.xxhash64("digest")).alias("first_hash"),
        *extra_aggs,
    )


def _tile_index() -> Column:
    """Return the index of a text's tile within its family. Tile 0 is never empty."""
    return F.pmod(F.xxhash64("digest").bitwiseXOR(F.col("first_hash")), "tiles")


def _compute_slacks(
    shingle_sets: DataFrame, threshold: Fraction, folder: ScratchFolder
) -> DataFrame:
    """Compute the slack of each set in a multi-tile family. The consensus is built from tile 0 and
    replicated to every tile of the family."""
    large_families = checkpoint_to_folder(
        _plan_family_tiles(shingle_sets).filter("tiles > 1"), folder
    )
    tiled_sets = shingle_sets.join(broadcast_if_small(large_families), "anchor").select(
        "anchor", _tile_index().alias("seat"), "tiles", "text_id", "size", "shared"
    )
    replicated_consensus = (
        tiled_sets.filter("seat = 0")
        .groupBy("anchor")
        .applyInArrow(_compute_consensus, "family long, seats long, consensus binary")
        .selectExpr("family", "explode(sequence(0L, seats - 1)) AS copy", "consensus")
    )
    return (
        tiled_sets.groupBy("anchor", "seat")
        .cogroup(replicated_consensus.groupBy("family", "copy"))
        .applyInArrow(
            lambda tile, consensus_table: _compute_tile_slacks(
                tile, consensus_table, threshold
            ),
            "anchor long, text_id long, slack long",
        )
    )


def _compute_consensus(tile: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        unpack_segments(tile["shared"], np.int64)[0], return_counts=True
    )
    majority_shingles = [shingles[2 * counts > len(tile)].tobytes()]
    return pa.table(
        {
            "family": tile["anchor"][:1],
            "seats": tile["tiles"][:1],
            "consensus": majority_shingles,
        }
    )


def _compute_tile_slacks(
    tile: pa.Table, consensus_table: pa.Table, threshold: Fraction
) -> pa.Table:
    """Compute the slack of each set in a tile, scaled by a common factor to give integers."""
    consensus, _ = unpack_segments(consensus_table["consensus"], np.int64)
    shingles, bounds = unpack_segments(tile["shared"], np.int64)
    consensus_overlap = np.diff(offsets(np.isin(shingles, consensus))[bounds])
    overlap_term = (threshold.numerator + threshold.denominator) * (
        2 * consensus_overlap - len(consensus)
    )
    slack = overlap_term - 2 * threshold.numerator * tile["size"].to_numpy()
    return pa.table(
        {"anchor": tile["anchor"], "text_id": tile["text_id"], "slack": slack}
    )

"""Graph algorithms as iterative joins over an edge list of ``source``, ``target`` and ``weight``.

Each pass is checkpointed to the shared scratch folder, which truncates lineage and lets the job
recover from executor loss. Neighbours are only aggregated or joined, never collected into lists,
so a high-degree node does not overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.filesystem import ScratchFolder, create_scratch_folder
from tripflow.operators.frames import (
    broadcast_if_small,
    for_skewed_join,
    join_null_safe,
    union_by_name,
)

_STEPS_PER_PASS = 10
_TOLERANCE = 1e-11
_LEG_BITS = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converges in few passes even on long chains.
    """
    folder = create_scratch_folder(edges.sparkSession)
    oriented_edges = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS root"
    )
    links = folder.store(oriented_edges.distinct())
    while not _is_star_forest(links):
        links = folder.store(_small_star(_large_star(links)))
    return links


def _min_roots(links: DataFrame) -> DataFrame:
    return for_skewed_join(links.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's root with that root's own minimum root, if it has one."""
    next_roots = _min_roots(links).withColumnRenamed("node", "root")
    return links.join(next_roots, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to the node's minimum root."""
    return (
        links.join(_min_roots(links), "node")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    roles = links.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    unconverged = F.bool_or("is_node") & (F.count("*") > 1)
    return (
        roles.groupBy("id")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def pagerank(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each ``node``'s weighted PageRank as ``share``. The random walk follows an edge with
    probability ``damping``; otherwise, or at a dangling node, it teleports to a random node.

    Runs power iteration to convergence. Teleports go through a virtual node with a null id, so each
    step is a plain join and sum with no global aggregate, and several steps fit in one job.
    """
    folder = create_scratch_folder(edges.sparkSession)
    edges = folder.store(edges)
    if edges.isEmpty():
        return edges.selectExpr("source AS node", "0D AS share")
    transitions = folder.store(_transition_probabilities(edges, damping))
    ranks = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "chance AS share"
    )
    transitions = broadcast_if_small(transitions.withColumnRenamed("source", "node"))
    delta = float("inf")
    while delta > _TOLERANCE:
        for _ in range(_STEPS_PER_PASS):
            ranks = (
                join_null_safe(ranks.select("node", "share"), transitions, ["node"])
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.expr("sum(share * chance) AS share"),
                    F.expr("max(IF(node <=> target, share, 0)) AS before"),
                )
            )
        ranks = folder.store(ranks)
        delta, real_node_mass = ranks.selectExpr(
            "sum(abs(share - before))", "sum(IF(node IS NULL, 0, share))"
        ).first()
    return ranks.filter("node IS NOT NULL").select(
        "node", (F.col("share") / real_node_mass).alias("share")
    )


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each transition's probability as ``chance``.

    Every node gets a self-loop, which makes its previous rank available to the convergence check.
    """
    nodes = (
        edges.selectExpr(
            "stack(2, source, double(weight), target, 0D) AS (source, weight)"
        )
        .groupBy("source")
        .agg(F.sum("weight").alias("leaving"))
    )
    node_count = nodes.count()
    edge_probs = edges.join(nodes, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("leaving")).alias("chance"),
    )
    extra_edges = [
        ("source", "NULL", f"IF(leaving > 0, {1 - damping!r}D, 1D)"),
        ("NULL", "source", f"0.5D / {node_count}"),
        ("source", "source", "0D"),
    ]
    # The virtual node retains half of its rank to prevent oscillation.
    virtual_loop = edges.sparkSession.sql(
        "SELECT NULL AS source, NULL AS target, 0.5D AS chance"
    )
    return union_by_name(
        [
            edge_probs,
            virtual_loop,
            *[
                nodes.selectExpr(*exprs).toDF(*virtual_loop.columns)
                for exprs in extra_edges
            ],
        ]
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``weight`` from each ``source`` to every other reachable ``target``,
    and the fewest ``legs`` (edges) that achieve it. Weights must be positive integers.
    """
    folder = create_scratch_folder(edges.sparkSession)
    # Pack the leg count into the low bits of the weight, so a single min also breaks ties.
    packed_weight = F.col("weight").cast("bigint") * 2**_LEG_BITS + 1
    edges = folder.store(
        edges.filter("source != target").withColumn("weight", packed_weight)
    )
    paths = _paths_by_doubling(edges, folder)
    weight = F.shiftright("weight", _LEG_BITS).alias("weight")
    return paths.select("source", "target", weight, _legs().alias("legs"))


def _legs() -> Column:
    return F.col("weight").bitwiseAND(2**_LEG_BITS - 1).cast("int")


def _paths_by_doubling(paths: DataFrame, folder: ScratchFolder) -> DataFrame:
    """Find shortest paths by doubling the leg limit on each pass. Any prefix of a shortest path is
    also a shortest path, so only paths exactly at the current limit need extending."""
    num_partitions = folder.spark.sparkContext.defaultParallelism
    max_legs = 1
    while not (frontier := paths.filter(_legs() == max_legs)).isEmpty():
        extended = (
            frontier.selectExpr("source", "target AS via", "weight AS so_far")
            .repartition(num_partitions, "source")
            .join(broadcast_if_small(paths.withColumnRenamed("source", "via")), "via")
            .filter("source != target")
            .selectExpr("source", "target", "so_far + weight AS weight")
        )
        pairs = paths.unionByName(extended).groupBy("source", "target")
        paths = folder.store(pairs.agg(F.min("weight").alias("weight")))
        max_legs = 2 * max_legs
    return paths

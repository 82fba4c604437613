"""Exact Jaccard self-join on word shingles, with separate strategies for small and large sets.

With shingles ordered rarest first, two similar sets share two shingles within a short prefix. That
overlap is found as in Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
(2018). A small set enumerates the two-element subsets of its prefix and is joined to sets with the
same subset. A large set has too many subsets, so it scans the inverted lists of its prefix
instead. The size boundary minimises the estimated total cost of both strategies.

Text pairs are never materialised as rows. Likely near-duplicates are grouped into tiles of bounded
size, and the subsets and inverted lists reference tiles. Each candidate tile pair is verified
exactly by a matrix product, which yields link (match) counts and a spanning forest. Exact
duplicates are collapsed up front. Tiles within a large family's core are never compared with each
other, because their links are guaranteed (see ``families``).

Throughout this module, ``least`` is the similarity threshold as a ``Fraction``.
"""

from __future__ import annotations

import logging
import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.filesystem import create_scratch_folder
from tripflow.llm.arrays import segment_ids, unpack_segments
from tripflow.llm.cluster import checkpoint_to_folder, ship_library
from tripflow.llm.columns import null_to_empty, temp_column_name, make_struct
from tripflow.llm.families import find_core_texts, assign_tiles
from tripflow.llm.shingles import ordered_shingle_sets, text_digest
from tripflow.operators.frames import for_skewed_join
from tripflow.operators.graphs import connected_components

log = logging.getLogger(__name__)

_BLOCK_BYTES = 4 * 2**20
_PRODUCT_COLUMNS = 2**11
# Set metadata stored with each posting in the inverted index.
_POSTING_COLUMNS = ("party", "tile", "size")


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    size_boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``,
    the text ``digest``, and ``leads`` (whether the row is its component's representative).

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with A-Z
    lower-cased; a shorter document is a single shingle. Rows are linked if the Jaccard similarity
    of their sets is at least ``threshold``. ``component_id`` is the smallest id in the component.
    ``size_boundary`` does not affect the result; by default it is chosen by estimated cost. If
    ``count_links`` is false, ``n_links`` is omitted and the same components need fewer comparisons.

    Null texts and texts without words have no links. Matching depends only on the text, so
    duplicate rows link to each other, and a row with a null id links normally but never supplies
    the component id. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1], and shingle_words at least 1")
    least = Fraction(threshold).limit_denominator(10**6)
    spark = documents.sparkSession
    ship_library(spark)
    text_bytes = F.octet_length(null_to_empty("text")).alias("bytes")
    doc_digests = checkpoint_to_folder(
        documents.select("doc_id", text_digest().alias("digest"), text_bytes)
    )
    with create_scratch_folder(spark) as folder:
        total_bytes = doc_digests.agg(F.sum("bytes")).first()[0] or 0
        num_blocks = max(
            math.ceil(total_bytes / _BLOCK_BYTES), spark.sparkContext.defaultParallelism
        )
        shingle_sets = ordered_shingle_sets(documents, shingle_words, least, num_blocks)
        shingle_sets = checkpoint_to_folder(
            shingle_sets.withColumn("text_id", F.monotonically_increasing_id()), folder
        )
        duplicate_counts = doc_digests.groupBy("digest").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
        texts = checkpoint_to_folder(
            shingle_sets.drop("shared", "prefix").join(duplicate_counts, "digest"),
            folder,
        )
        shingle_sets, anchored_texts = shingle_sets.filter(
            "anchor IS NOT NULL"
        ), texts.filter("anchor IS NOT NULL")
        members = _assign_member_tiles(
            anchored_texts, find_core_texts(shingle_sets, least, count_links, folder)
        )
        members = checkpoint_to_folder(
            members.join(shingle_sets.select("text_id", "prefix"), "text_id"), folder
        )
        core_links = members.filter("party != tile").selectExpr(
            "text_id", "root", "core_rows AS rows"
        )
        verified_links = _compute_tile_links(
            shingle_sets, members, least, size_boundary
        )
        components = _assign_components(
            texts, checkpoint_to_folder(verified_links.unionByName(core_links), folder)
        )
    has_shingles = F.col("size") > 0
    joined = doc_digests.join(components, "digest").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_shingles, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_shingles, F.col("n_links")).otherwise(0).alias("n_links"),
        "digest",
        (~has_shingles | F.expr("leads AND doc_id <=> component_id")).alias("leads"),
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one unmodified row per ``jaccard_join`` component: the one with the smallest id, with
    ties broken deterministically. Null texts and texts without words have no links, so they are
    only deduplicated by id and text."""
    key_name = temp_column_name()
    rank_name = temp_column_name()
    representatives = jaccard_join(
        documents, threshold, shingle_words, count_links=False
    ).filter("leads")
    dedup_key = make_struct(doc_id=F.col("doc_id"), digest=text_digest())
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    return (
        documents.select("*", dedup_key.alias(key_name), row_hash.alias(rank_name))
        .withColumn(
            rank_name,
            F.row_number().over(Window.partitionBy(key_name).orderBy(rank_name)),
        )
        .filter(F.col(rank_name) == 1)
        .join(
            representatives.select(F.struct("doc_id", "digest").alias(key_name)),
            key_name,
            "left_semi",
        )
        .drop(key_name, rank_name)
    )


def _assign_member_tiles(texts: DataFrame, core_texts: DataFrame) -> DataFrame:
    """Assign each family's core and non-core texts to separate tiles. ``party`` is a group id: all
    tiles of a core share one, and every other tile has its own.

    For a core text, ``core_rows`` counts the other rows in its core and ``root`` is the core's
    smallest ``text_id``. A non-core text is its own root.
    """
    flagged_texts = texts.join(
        core_texts.withColumn("in_core", F.lit(True)), "text_id", "left"
    )
    return assign_tiles(
        flagged_texts.withColumn("anchor", F.xxhash64("anchor", "in_core")),
        F.min("text_id").alias("first_text"),
        F.sum("copies").alias("family_rows"),
    ).selectExpr(
        "text_id",
        "IF(in_core, anchor, tile) AS party",
        "IF(in_core, first_text, text_id) AS root",
        "IF(in_core, family_rows - copies, 0) AS core_rows",
        "tile",
        "size",
        "n_shared",
        "copies",
        "postings",
        "family",
        "tiles",
    )


def _compute_tile_links(
    shingle_sets: DataFrame, members: DataFrame, least: Fraction, boundary: int | None
) -> DataFrame:
    """Return one row per candidate tile pair and linked ``text_id``, with the text's component
    ``root`` and its number of linked ``rows`` within that pair."""
    boundary = _choose_size_boundary(members, least) if boundary is None else boundary
    log.info(
        "sets of up to %d shingles enumerate subsets; larger ones scan lists", boundary
    )
    pair_tiles = F.explode(F.array_distinct(F.array("first", "second")))
    return (
        _meetings(members, least, boundary)
        .withColumn("tile", pair_tiles)
        .join(members.select("tile", "text_id", "root", "size", "copies"), "tile")
        .join(shingle_sets.select("text_id", "shared"), "text_id")
        .withColumns(
            {"in_first": F.expr("tile = first"), "in_second": F.expr("tile = second")}
        )
        .groupBy("first", "second")
        .applyInArrow(
            lambda tile_pair: _compare_tiles(tile_pair, least),
            "text_id long, root long, rows long",
        )
    )


def _prefix_length(overlap_ratio: Fraction, subset: int) -> Column:
    """Return the prefix length (rarest shared shingles first) guaranteed to contain ``subset``
    shingles of any overlap that covers ``overlap_ratio`` of the set."""
    numerator, denominator = overlap_ratio.as_integer_ratio()
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")
    return F.greatest(F.col("n_shared") - min_overlap + subset, F.lit(0))


def _choose_size_boundary(members: DataFrame, least: Fraction) -> int:
    """Choose the maximum size of a small set, using costs aggregated into at most 256 size buckets.

    A set's enumeration cost is its number of subsets, each of which is written and joined to the
    tiles of its own family. Its scan cost is the length of its inverted lists, measured in tiles.
    """
    prefix_length = _prefix_length(least, 2).cast("double")
    enumeration_cost = prefix_length * (prefix_length - 1) / 2 * (1 + F.col("tiles"))
    scan_cost = prefix_length + F.col("postings") / F.col("family") * F.col("tiles")
    size_buckets = members.groupBy(F.floor(4 * F.log2("size"))).agg(
        F.max("size").alias("largest"),
        F.sum(enumeration_cost - scan_cost).alias("extra_cost"),
    )
    sorted_buckets = sorted(size_buckets.select("largest", "extra_cost").collect())
    cumulative_costs = accumulate((row.extra_cost for row in sorted_buckets), initial=0)
    return min(zip(cumulative_costs, [0, *(row.largest for row in sorted_buckets)]))[1]


def _meetings(prefixes: DataFrame, least: Fraction, boundary: int) -> DataFrame:
    """Return the candidate tile pairs (``first`` <= ``second``) that may contain a link.

    The larger set of a pair probes for the smaller. The overlap must cover a greater fraction of
    the smaller set, so it can be indexed by a shorter prefix. A core is looked up as one group,
    and only probes from outside it are then resolved to the core tiles that have the signature.
    """
    is_small = F.col("size") <= boundary
    # Two-element subsets would miss matches for sets small enough to link on a single shingle.
    use_subsets = is_small & (F.col("size") * least.numerator > least.denominator)
    index_ratio = 2 * least / (1 + least)
    probes = _build_subset_signatures(prefixes.filter(use_subsets), least).union(
        _build_postings(prefixes.filter(~use_subsets), least)
    )
    index = _build_subset_signatures(prefixes.filter(is_small), index_ratio).union(
        _build_postings(prefixes, index_ratio)
    )

    size_bounds = F.min("size").alias("smallest"), F.max("size").alias("largest")
    is_core = F.expr("bool_or(party != tile)").alias("is_core")
    candidate_groups = (
        probes.groupBy("signature", "party", "tile")
        .agg(*size_bounds)
        .alias("probe")
        .join(
            index.groupBy("signature", "party")
            .agg(*size_bounds, is_core)
            .alias("entry"),
            "signature",
        )
        .filter(
            "NOT (is_core AND probe.party = entry.party) AND entry.smallest <= probe.largest"
        )
        .filter(
            f"entry.largest * {least.denominator} >= probe.smallest * {least.numerator}"
        )
        .selectExpr(
            "tile AS asking", "entry.party", "IF(is_core, signature, 0) AS signature"
        )
        .distinct()
    )
    core_tiles = (
        index.filter("party != tile").select("party", "signature", "tile").distinct()
    )
    candidate_tile = F.coalesce("tile", "party")
    return (
        candidate_groups.join(core_tiles, ["party", "signature"], "left")
        .select(
            F.least("asking", candidate_tile).alias("first"),
            F.greatest("asking", candidate_tile).alias("second"),
        )
        .distinct()
    )


def _build_postings(prefixes: DataFrame, overlap_ratio: Fraction) -> DataFrame:
    shingles = F.slice("prefix", 1, _prefix_length(overlap_ratio, 1).cast("int"))
    return prefixes.select(*_POSTING_COLUMNS, F.explode(shingles).alias("signature"))


def _build_subset_signatures(prefixes: DataFrame, overlap_ratio: Fraction) -> DataFrame:
    shingles = F.slice("prefix", 1, _prefix_length(overlap_ratio, 2).cast("int"))
    return (
        prefixes.select(*_POSTING_COLUMNS, shingles.alias("prefix"))
        .select("*", F.posexplode("prefix").alias("place", "later"))
        .select(
            *_POSTING_COLUMNS,
            "later",
            F.explode(F.slice("prefix", 1, "place")).alias("earlier"),
        )
        .select(*_POSTING_COLUMNS, F.xxhash64("earlier", "later").alias("signature"))
    )


def _compare_tiles(tile_pair: pa.Table, least: Fraction) -> pa.Table:
    """Find all links between two tiles, or within one, and aggregate them per text.

    Linked texts are assigned the smallest root among them. A text compared with many tiles of a
    core therefore gets the same root each time, and adds only one edge to the component graph.
    """
    tile_pair = tile_pair.sort_by("root")
    ids, sizes, duplicate_counts = (
        tile_pair[name].to_numpy() for name in ("text_id", "size", "copies")
    )
    first_idx, second_idx = (
        np.flatnonzero(tile_pair[name].to_numpy()) for name in ("in_first", "in_second")
    )
    overlap = _intersection_sizes(tile_pair["shared"], first_idx, second_idx)
    union = sizes[first_idx, None] + sizes[second_idx] - overlap
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(first_idx, second_idx)] = (
        overlap * least.denominator >= union * least.numerator
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    roots = tile_pair["root"].take(_find_component_roots(adjacency))
    links = pa.table(
        {"text_id": ids, "root": roots, "rows": adjacency @ duplicate_counts}
    )
    return links.filter(adjacency.any(axis=1))


def _intersection_sizes(
    shingle_sets: pa.ChunkedArray, first_idx: np.ndarray, second_idx: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying incidence matrices, one shingle block at a time."""
    shingles, bounds = unpack_segments(shingle_sets, np.int64)
    order = np.argsort(shingles)
    shingles = shingles[order]
    row_idx = segment_ids(bounds)[order]
    col_idx = np.cumsum(np.concatenate([[False], shingles[1:] != shingles[:-1]]))
    overlap = np.zeros((len(first_idx), len(second_idx)), np.int64)
    for block_start in range(0, col_idx[-1] + 1, _PRODUCT_COLUMNS):
        start, end = np.searchsorted(
            col_idx, [block_start, block_start + _PRODUCT_COLUMNS]
        )
        incidence = np.zeros(
            (len(shingle_sets), col_idx[end - 1] - block_start + 1), np.float32
        )
        incidence[row_idx[start:end], col_idx[start:end] - block_start] = 1
        overlap += (incidence[first_idx] @ incidence[second_idx].T).astype(np.int64)
    return overlap


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _assign_components(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each text's component and link count. A checkpoint truncates the lineage, so the
    result no longer depends on the input DataFrames."""
    forest = connected_components(
        links.selectExpr("text_id AS source", "root AS target")
    )
    degrees = links.groupBy("text_id").agg(F.sum("rows").alias("rows"))
    texts_with_roots = checkpoint_to_folder(
        texts.join(forest.withColumnRenamed("node", "text_id"), "text_id", "left")
        .join(degrees, "text_id", "left")
        .selectExpr(
            "digest",
            "size",
            "first_id",
            "coalesce(root, text_id) AS root",
            "copies - 1 + coalesce(rows, 0) AS n_links",
        )
    )
    # The digest breaks ties between texts that share an id; null ids sort last.
    representative = F.min(
        F.struct(F.isnull("first_id").alias("nameless"), "first_id", "digest")
    )
    representatives = for_skewed_join(
        texts_with_roots.groupBy("root").agg(representative.alias("leader"))
    )
    return texts_with_roots.join(representatives, "root").selectExpr(
        "digest",
        "size",
        "n_links",
        "leader.first_id AS component_id",
        "digest = leader.digest AS leads",
    )

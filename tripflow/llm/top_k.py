"""Exact top-k maximum inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each
(block, shard) pair forms a tile, which multiplies the two matrices and keeps the top k per query.
These partial results are then merged by tree reduction. Nothing is broadcast or collected, so both
sides can scale, and pairs outside a tile's top k are never materialized as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.cluster import ship_library
from tripflow.llm.columns import make_struct

_STRIP_CELLS = 2**20
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, so scores are integers and ties are exact.

    Returns null if the vector is null, contains a null or non-finite component, or has a squared
    norm that would overflow a long.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return F.when(
        squared_norm_bound < float(2**63), F.transform(scaled, lambda x: F.floor(x))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_components: int = 2**21,
    fan_in: int = 8,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, one-based ``rank``, ``vec_id`` and
    ``score``.

    Both inputs need a ``vec_id`` and a ``vector`` from ``quantize``; other columns are ignored.
    Each side of a tile holds about ``tile_components`` vector components.

    Self-matches are excluded by id, and ties are broken by the smaller id. If there are fewer than
    ``k`` candidates, all are returned. Rows with a null id or vector are dropped. Shorter vectors,
    including empty ones, are zero-padded. Queries are deduplicated by id, keeping the smallest
    vector; duplicate candidates remain separate rows and can each appear in the result.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = queries.sparkSession
    ship_library(spark)
    queries = (
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _select_valid_vectors(candidates)
    num_blocks = _num_partitions(queries, tile_components)
    min_shards = math.ceil(2 * spark.sparkContext.defaultParallelism / num_blocks)
    num_shards = max(_num_partitions(candidates, tile_components), min_shards)

    partial_df = (
        _group_by_tile(
            queries,
            block=_hash_partition_id(num_blocks),
            shard=_explode_partition_ids(num_shards),
        )
        .cogroup(
            _group_by_tile(
                candidates,
                block=_explode_partition_ids(num_blocks),
                shard=_hash_partition_id(num_shards),
            )
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k),
            "query_id long, shard long, ids array<long>, scores array<long>",
        )
    )
    hits = F.zip_with(
        "scores", "ids", lambda score, vec_id: make_struct(loss=-score, vec_id=vec_id)
    )
    merged_df = _merge_top_k(
        partial_df.select("query_id", "shard", hits.alias("hits")),
        num_shards,
        k,
        fan_in,
    )
    return merged_df.select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    ).selectExpr("query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _num_partitions(df: DataFrame, tile_components: int) -> int:
    row_count, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(row_count * (max_dim or 1) / tile_components))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _group_by_tile(df: DataFrame, block: Column, shard: Column):
    tiled_df = df.select(block, shard, "vec_id", "vector").toDF(
        "block", "shard", "id", "components"
    )
    return tiled_df.groupBy("block", "shard")


def _merge_top_k(
    partial_df: DataFrame, num_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Merge each query's partial top-k lists, ``fan_in`` at a time, until one remains."""
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
        "hits"
    )
    merged_df = partial_df.groupBy(
        "query_id", F.expr(f"shard DIV {fan_in} AS shard")
    ).agg(top_hits)
    return (
        merged_df
        if num_shards <= fan_in
        else _merge_top_k(merged_df, math.ceil(num_shards / fan_in), k, fan_in)
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    queries, candidates = _align_matrices(
        _to_matrix(block["components"]), _to_matrix(shard["components"])
    )
    top_ids, top_scores = [], []
    batch_size = max(1, _STRIP_CELLS // max(1, len(candidate_ids)))
    for start in range(0, len(queries), batch_size):
        scores = (queries[start : start + batch_size] @ candidates.T).astype(np.int64)
        scores[query_ids[start : start + batch_size, None] == candidate_ids] = _NO_SCORE
        for query_scores in scores:
            top_indices = _top_k_indices(query_scores, k)
            top_ids.append(candidate_ids[top_indices])
            top_scores.append(query_scores[top_indices])
    arrays = [
        pa.array(values, pa.list_(pa.int64())) for values in (top_ids, top_scores)
    ]
    return pa.table(
        [block["id"], block["shard"], *arrays], ["query_id", "shard", "ids", "scores"]
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _align_matrices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate both matrices to the same width and cast them to a common dtype.

    Uses float64 when the product stays exact, since it multiplies much faster than int64.
    """
    width = min(left.shape[1], right.shape[1])
    score_bound = (
        width * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    )
    dtype = np.float64 if score_bound < 2**53 else np.int64
    return left[:, :width].astype(dtype), right[:, :width].astype(dtype)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores without sorting, breaking ties by lowest index."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else _NO_SCORE
    above_cutoff = np.flatnonzero(scores > cutoff)
    if cutoff == _NO_SCORE:
        return above_cutoff
    return np.concatenate(
        [above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)]]
    )

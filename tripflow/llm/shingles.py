"""Build the shingle set of each distinct text, ordered by ascending document frequency.

Counting shingles is the largest shuffle in a similarity join, so it omits document ids. Texts are
hash-partitioned into blocks. Each block emits one four-byte fingerprint per distinct shingle and
receives frequencies only for shingles that occur in multiple texts. This avoids skew: a shingle
found in a third of the corpus costs one entry per block, like any other.

Shingles with colliding fingerprints are counted together. This only inflates their frequency, and
does so consistently across blocks; the sets themselves keep 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripflow.llm.arrays import (
    GOLDEN_RATIO_64,
    Spans,
    iter_text_batches,
    offsets,
    pack_segments,
    mix_bits,
    unpack_segments,
)
from tripflow.llm.columns import null_to_empty

# Lowercases A-Z and maps ASCII whitespace to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t\n\v\f\r",
    string.ascii_lowercase.encode() + b" " * 5,
)
_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "shared": pa.binary(),
        "n_shared": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "postings": pa.int64(),
        "anchor": pa.int64(),
    }
)


def text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 hash of the ``text`` column."""
    return F.unhex(F.left(F.sha2(null_to_empty("text"), 256), F.lit(32)))


def ordered_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction, num_blocks: int
) -> DataFrame:
    """Return one row per distinct text, with its ``digest`` and shingle set ``size``.

    The other columns are null unless the text shares enough shingles with other texts to reach
    ``threshold``. ``shared`` holds the ``n_shared`` shared shingles. ``prefix`` holds the rarest
    ones, two of which must appear in any similar set, and ``postings`` is the total length of their
    posting lists. ``anchor`` is a min-hash shingle that is likely to match across near-duplicates.
    """
    counter = _ShingleCounter(width, threshold, num_blocks)
    text = null_to_empty("text")
    blocks_df = documents.groupBy(
        F.pmod(F.xxhash64(text), F.lit(num_blocks)).alias("block")
    ).agg(F.collect_set(text).alias("texts"))
    frequencies_df = (
        blocks_df.mapInArrow(
            counter.ask, "bucket long, block long, names binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _count_shared_shingles, "block long, cells binary, frequencies binary"
        )
        .groupBy("block")
        .agg(F.collect_list(F.struct("cells", "frequencies")).alias("answers"))
    )
    joined_df = blocks_df.join(frequencies_df.hint("merge"), "block", "left")
    return joined_df.mapInArrow(counter.order, from_arrow_schema(_SET_SCHEMA))


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    words = Spans.of_words(texts, _NORMALIZATION_TABLE)
    word_hashes = words.hashes()
    shingle_hashes = _rolling_hash(word_hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles = np.sort(shingle_hashes[start : end - width + 1])
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
        else:
            yield _rolling_hash(word_hashes[start:end], max(end - start, 1))


def _rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.ones(num_windows, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64 + hashes[offset : offset + num_windows]
        )
    return mix_bits(window_hashes)


@dataclass(frozen=True)
class _ShingleCounter:
    width: int
    threshold: Fraction
    buckets: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield shingle fingerprints and their partial document counts per block and bucket."""
        for batch in batches:
            for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                _, sets = self._read(texts.values)
                keys, counts = np.unique(
                    self._cells(np.concatenate(sets)), return_counts=True
                )
                buckets, sizes = np.unique(keys >> 32, return_counts=True)
                yield pa.record_batch(
                    {
                        "bucket": buckets.astype(np.int64),
                        "block": np.full(len(buckets), block),
                        "names": pack_segments(keys.astype(np.uint32), offsets(sizes)),
                        "counts": pack_segments(
                            counts.astype(np.uint32), offsets(sizes)
                        ),
                    }
                )

    def order(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                digests, sets = self._read(batch["texts"][row_index].values)
                shared_counts = batch["answers"].slice(row_index, 1).flatten()
                frequencies = _lookup_frequencies(
                    self._cells(np.concatenate(sets)), shared_counts
                )
                frequencies_by_set = np.split(
                    frequencies, offsets(list(map(len, sets)))[1:-1]
                )
                rows = list(map(self._describe, digests, sets, frequencies_by_set))
                yield pa.RecordBatch.from_pylist(rows, _SET_SCHEMA)

    def _read(self, texts: pa.Array) -> tuple[list[bytes], list[np.ndarray]]:
        digests, sets = [], []
        for text_batch in iter_text_batches(texts):
            digests += [hashlib.sha256(text).digest()[:16] for text in text_batch]
            sets += shingle_sets(text_batch, self.width)
        return digests, sets

    def _cells(self, shingles: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket (high 32 bits) and fingerprint (low 32 bits) into a key."""
        return ((shingles >> 32) * np.uint64(self.buckets) >> 32 << 32) | (
            shingles & 0xFFFFFFFF
        )

    def _describe(
        self, digest: bytes, shingles: np.ndarray, frequencies: np.ndarray
    ) -> dict:
        row = {"digest": digest, "size": len(shingles)}
        is_shared = frequencies > 1
        min_overlap = max(math.ceil(self.threshold * len(shingles)), 1)
        slack = np.count_nonzero(is_shared) - min_overlap
        if slack < 0:
            return row
        shared = shingles[is_shared].view(np.int64)
        frequencies = frequencies[is_shared]
        prefix_indices = np.argsort(frequencies, kind="stable")[: slack + 2]
        # Exclude boilerplate from the min-hash, since unrelated texts would match on it.
        is_anchor_candidate = frequencies <= 2 * frequencies[prefix_indices[slack]]
        return row | {
            "shared": shared.tobytes(),
            "n_shared": len(shared),
            "prefix": shared[prefix_indices],
            "postings": int(frequencies[prefix_indices].sum()),
            "anchor": int(shared[is_anchor_candidate][0]),
        }


def _count_shared_shingles(questions: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return, for each block, the keys and document
    frequencies of its shingles that occur in multiple texts."""
    fingerprints, bounds = unpack_segments(questions["names"], np.uint32)
    counts, _ = unpack_segments(questions["counts"], np.uint32)
    _, shingle_ids = np.unique(fingerprints, return_inverse=True)
    frequencies = np.bincount(shingle_ids, counts)[shingle_ids]
    shared_indices = np.flatnonzero(frequencies > 1)
    keys = fingerprints[shared_indices] | np.uint64(
        questions["bucket"][0].as_py() << 32
    )
    bounds = np.searchsorted(shared_indices, bounds)
    return pa.table(
        {
            "block": questions["block"],
            "cells": pack_segments(keys, bounds),
            "frequencies": pack_segments(
                frequencies[shared_indices].astype(np.float32), bounds
            ),
        }
    )


def _lookup_frequencies(keys: np.ndarray, shared_counts: pa.StructArray) -> np.ndarray:
    """Return the document frequency of each shingle key, defaulting to 1 if it is not found."""
    shared_keys, _ = unpack_segments(shared_counts.field("cells"), np.uint64)
    frequencies, _ = unpack_segments(shared_counts.field("frequencies"), np.float32)
    return np.append(frequencies, 1)[pd.Index(shared_keys).get_indexer(keys)]

"""NumPy helpers for Spark tasks: vectorized tokenization, word hashing and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PADDING = b" " * 8

_BATCH_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in order, in batches of about 512 KiB to limit memory use."""
    batch, batch_bytes = [], 0
    for value in texts.cast(pa.large_binary()):
        batch.append(value.as_py() or b"")
        batch_bytes += len(batch[-1]) + 1
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


@dataclass(frozen=True)
class Spans:
    """Byte ranges in ``data``. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.

    The data ends with ``PADDING``, so an 8-byte read from any position in a span stays in bounds.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_words(cls, texts: list[bytes], translation_table: bytes) -> Spans:
        """Map each byte through ``translation_table``, then split on spaces into word spans."""
        data = b" ".join([b"", *texts]).translate(translation_table) + PADDING
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = edges[0::2].copy(), edges[1::2]
        bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
        return cls(data, starts, ends - starts, bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each span, optionally truncated to ``max_bytes``."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = self._hash_eight(self.starts, lengths)
        long_span_ids = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_span_ids] - 1) // 8
        span_ids = np.repeat(long_span_ids, extra_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        block_hashes = self._hash_eight(
            self.starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
        )
        hashes[long_span_ids] += np.add.reduceat(
            block_hashes, offsets(extra_blocks)[:-1]
        )
        return hashes

    def _hash_eight(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix_bits(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def pack_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack array segments into binary values, which Spark transfers much faster than lists."""
    offsets_buffer = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    data_buffer = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_segments(
    segments: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_segments`` into the original values and bounds."""
    blobs = segments.to_pylist()
    values = np.frombuffer(b"".join(blobs), dtype)
    return values, offsets([len(blob) for blob in blobs]) // values.itemsize

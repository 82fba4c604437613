"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tripflow.filesystem import Location
from tripflow.llm.arrays import (
    PADDING,
    Spans,
    iter_text_batches,
    offsets,
    pack_segments,
    concat_ranges,
)
from tripflow.llm.cluster import share
from tripflow.llm.columns import null_to_empty

ID_TYPE = np.dtype("<u4")

_PIECE_COLUMNS = "piece int, start long, length long, ids binary"
# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_BEFORE_END_OF_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def token_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents and return one row per piece: ``doc_id``, a zero-based ``piece`` index,
    its ``start`` offset and ``length`` in tokens, and its ``ids`` as little-endian uint32 values.

    Each document is encoded using the ``tokenizers`` JSON file and terminated with ``end_id``; null
    or empty text yields only ``end_id``. Only documents longer than ``max_tokens`` are split, with
    the remainder in the first piece. Rows are tokenized independently, including duplicates and
    rows with a null ``doc_id``. Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = share(spark, Location(spark, tokenizer_file).read_bytes().decode())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _create_encoder(definition.value)
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                ids, bounds = encoder.encode(texts)
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield _split_into_pieces(
                    doc_ids, terminated_ids, np.diff(bounds) + 1, max_tokens
                )
                row_offset += len(texts)

    texts_df = documents.select("doc_id", null_to_empty("text").alias("text"))
    schema = StructType(
        [texts_df.schema["doc_id"], *StructType.fromDDL(_PIECE_COLUMNS)]
    )
    return texts_df.mapInArrow(tokenize, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_index = concat_ranges(0 * counts, counts)
    end = doc_lengths[doc_index] - max_tokens * (counts[doc_index] - 1 - piece_index)
    length = np.minimum(end, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pack_segments(ids, offsets(length)),
        }
    )


@lru_cache(maxsize=1)
def _create_encoder(definition: str) -> TextEncoder:
    return (
        WordEncoder(definition)
        if splits_at_spaces(definition)
        else TextEncoder(definition)
    )


def splits_at_spaces(definition: str) -> bool:
    """Check for plain byte-level BPE, where no token spans a word and the following space."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        decoded = map(_decode_utf8, texts)
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.concatenate(ids).astype(ID_TYPE), offsets(list(map(len, ids)))


class WordEncoder(TextEncoder):
    """Encoder that caches token ids per word, producing the same output several times faster.

    Cached ids are stored in a pool indexed by a direct-mapped hash table. Both have a fixed size;
    the cache is cleared when the pool is full.
    """

    def __init__(self, definition: str, slot_bits: int = 22, pool_size: int = 2**23):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.slot_shift = 64 - slot_bits
        self.slots = np.zeros(
            2**slot_bits, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self.pool = np.zeros(pool_size, ID_TYPE)
        self.used = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = _words_with_leading_space(texts)
        self._make_room(len(words.data))
        hashes = words.hashes()
        entries = self.slots.take((hashes >> self.slot_shift).view(np.int64))
        misses = np.flatnonzero((entries["hash"] != hashes) | (entries["count"] == 0))
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            entries[misses] = self._learn(words, misses[first_indices], new_hashes)[
                inverse
            ]
        counts = entries["count"]
        return (
            self.pool[concat_ranges(entries["start"], counts)],
            offsets(counts)[words.bounds],
        )

    def _make_room(self, num_tokens: int) -> None:
        if self.used + num_tokens > len(self.pool):
            self.slots["count"], self.used = 0, 0
        if num_tokens > len(self.pool):
            self.pool = np.zeros(num_tokens, ID_TYPE)

    def _learn(
        self, words: Spans, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Tokenize the selected words in one call and cache their ids.

        Word boundaries in the output are recovered from the byte length of each token.
        """
        starts = words.starts[indices]
        lengths = words.lengths[indices]
        byte_ranges = zip(starts.tolist(), (starts + lengths).tolist())
        texts = [_decode_utf8(words.data[start:end]) for start, end in byte_ranges]
        (encoded,) = self.tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE)
        word_offsets = offsets([len(text.encode()) for text in texts])
        bounds = np.searchsorted(offsets(self.token_bytes[ids]), word_offsets)
        entries = np.zeros(len(indices), self.slots.dtype)
        entries["hash"] = hashes
        entries["start"], entries["count"] = self.used + bounds[:-1], np.diff(bounds)
        self.slots[hashes >> self.slot_shift] = entries
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return entries


def _decode_utf8(text: bytes) -> str:
    return text.decode("utf-8", "replace")


def _words_with_leading_space(texts: list[bytes]) -> Spans:
    """Split before each space or line feed, unless the previous character could be whitespace."""
    data = b"".join(texts) + PADDING
    codes = np.frombuffer(data, np.uint8)
    text_offsets = offsets(list(map(len, texts)))
    is_boundary = (codes == ord(" ")) | (codes == ord("\n"))
    is_boundary[1:] &= codes[:-1] > ord(" ")
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (codes[:-1] > 0x7F)) + 1
    is_boundary[after_non_ascii] = ~_BEFORE_END_OF_SPACE[codes[after_non_ascii - 2]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary[: text_offsets[-1] + 1])
    return Spans(
        data,
        word_offsets[:-1],
        np.diff(word_offsets),
        np.searchsorted(word_offsets, text_offsets),
    )

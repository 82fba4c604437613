"""Score toxicity by comparing Kneser-Ney language models of toxic and ordinary documents.

A text's margin is its per-word log-likelihood ratio between the toxic and ordinary models, relative
to a baseline of out-of-vocabulary text. Logistic calibration converts it to a probability.

Abusive words are a small fraction of a text, so random differences between the classes would
dominate the signal. An n-gram therefore gets class-specific estimates only if it is significantly
more frequent in toxic documents; all others back off to counts shared by both models. An
out-of-vocabulary word falls back to its stem, which covers unseen inflections, and then to the
unknown token. Counts are aggregated in Spark over all labelled documents, and only the bounded-size
model is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.filesystem import ScratchFolder, create_scratch_folder
from tripflow.llm.arrays import GOLDEN_RATIO_64, Spans, iter_text_batches, segment_ids
from tripflow.llm.cluster import (
    collect_top_rows,
    checkpoint_to_folder,
    share,
    ship_library,
)
from tripflow.llm.columns import null_to_empty, make_struct, with_struct_fields
from tripflow.llm.kneser_ney import KneserNeyPair
from tripflow.llm.shingles import shingle_sets

_CLASSES = ("ordinary", "toxic")
_OTHER, _START = 0, 1
_STEM_BYTES = (6, 4)
# Sentinel key. Its two lowest bits ensure it never collides with a word or stem hash.
_NO_WORD = -1
_SHINGLE_WORDS = 5
_COUNTS_SCHEMA = "key long, ordinary long, toxic long, ordinary_evidence double, toxic_evidence double"
_COUNTS_IN_MEMORY = 500_000
# Maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    ``max_expressions`` caps the words and stems, and separately the bigrams, that get
    class-specific estimates; each must be at least ``min_ratio`` times as frequent in toxic
    documents. Words in these bigrams are added to the vocabulary regardless of frequency. The top
    ``common_words`` words are also added, as contexts for stems. Examples with a Jaccard similarity
    of at least ``copy_similarity`` are treated as near-duplicates.
    """

    max_expressions: int = 100_000
    min_ratio: float = 5.0
    common_words: int = 2_000
    discount: float = 0.75
    copy_similarity: float = 0.5


class Vocabulary:
    """Maps word and stem hashes to token ids, reserving 0 for unknown and 1 for start of text."""

    def __init__(self, hashes: np.ndarray):
        self.index = pd.Index(hashes)
        self.size = len(hashes) + 2

    def bigrams(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the preceding (context) token id and the token id for each word."""
        tokens = np.full(len(words.starts), _OTHER)
        for hashes in reversed(_hash_words_and_stems(words)):
            indices = self.index.get_indexer(hashes)
            tokens = np.where(indices >= 0, indices + 2, tokens)
        contexts = np.roll(tokens, 1)
        contexts[words.bounds[words.bounds < len(tokens)]] = _START
        return contexts, tokens


@dataclass(frozen=True)
class LanguageModels:
    vocabulary: Vocabulary
    pair: KneserNeyPair

    def margin(self, spark: SparkSession) -> Column:
        """Return the margin of the ``text`` column, or 0 for text with no words."""
        broadcast_models = share(spark, self)

        @F.arrow_udf("double")
        def margin(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [[], *map(broadcast_models.value._margins, _tokenize_words(texts))]
                )
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        return margin.asNondeterministic()(null_to_empty("text"))

    def _margins(self, words: Spans) -> np.ndarray:
        unknown = np.array([_OTHER])
        log_ratios = self._gains(*self.vocabulary.bigrams(words)) - self._gains(
            unknown, unknown
        )
        lengths = np.diff(words.bounds)
        return np.bincount(
            segment_ids(words.bounds), log_ratios, len(lengths)
        ) / lengths.clip(1)

    def _gains(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        ordinary, toxic = self.pair.log_probabilities(contexts, tokens)
        return toxic - ordinary


@dataclass(frozen=True)
class ToxicityModel:
    language_models: LanguageModels
    slope: float
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``margin`` and ``score`` (0 to 1) columns, which depend only on each row's text.

        Null texts and texts with no words get a margin of 0 and the corresponding score. Identical
        texts get exactly the same score.
        """
        margin = self.language_models.margin(documents.sparkSession)
        logit = self.slope * _compress_margin(F.col("margin")) + self.intercept
        margin_df = with_struct_fields(documents, make_struct(margin=margin))
        return with_struct_fields(margin_df, make_struct(score=1 / (1 + F.exp(-logit))))

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        nested_df = documents.select("text", F.struct("*").alias("row"))
        return self.score(nested_df).where(F.col("score") < threshold).select("row.*")


def train_toxicity_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``text`` and ``toxic`` (0/1 or boolean) columns; other columns are ignored.

    Rows with a null label are dropped, as are exact duplicates and most near-duplicates. If no
    feature separates the classes, every score equals the fraction of toxic labels, or about 0 if
    there are none.
    """
    spark = labelled_df.sparkSession
    ship_library(spark)
    label = F.col("toxic").cast("boolean").alias("label")
    with create_scratch_folder(spark) as folder:
        examples = labelled_df.select(
            null_to_empty("text").alias("text"), label
        ).dropna()
        examples = _drop_near_duplicates(examples, config.copy_similarity, folder)
        vocabulary, is_toxic_token = _build_vocabulary(examples, config, folder)
        models = LanguageModels(
            vocabulary,
            _fit_language_models(examples, vocabulary, is_toxic_token, config, folder),
        )
        compressed_margin = F.round(_compress_margin(models.margin(spark)), 2).alias(
            "squeezed"
        )
        histogram = (
            examples.select(compressed_margin, "label")
            .groupBy("squeezed", "label")
            .count()
        )
        return ToxicityModel(models, *_calibrate(histogram.toArrow()))


def _drop_near_duplicates(
    examples: DataFrame, threshold: float, folder: ScratchFolder
) -> DataFrame:
    """Drop examples detected as near-duplicates of a retained example with the same label.
    Otherwise, harmless words in a frequently duplicated toxic text would count as toxic evidence.

    Examples are grouped by min-hash. One representative per group is kept, and the others are
    compared with it. Non-duplicates are regrouped by the min-hash of their shingles that are absent
    from the representative, until no examples remain.
    """

    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            shingles
            for batch in iter_text_batches(texts)
            for shingles in shingle_sets(batch, _SHINGLE_WORDS)
        )

    def min_hash_difference(
        shingles: np.ndarray, representative: np.ndarray
    ) -> bytes | None:
        difference = np.setdiff1d(shingles, representative, assume_unique=True)
        if len(shingles) - len(difference) >= threshold * (
            len(representative) + len(difference)
        ):
            return None
        return difference[:1].tobytes()

    @F.arrow_udf("binary")
    def min_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles[:1].tobytes() for shingles in iter_shingle_sets(texts)],
            pa.binary(),
        )

    @F.arrow_udf("binary")
    def min_hash_unless_duplicate(
        texts: pa.Array, representatives: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    min_hash_difference,
                    iter_shingle_sets(texts),
                    iter_shingle_sets(representatives),
                )
            ),
            pa.binary(),
        )

    text_hash = F.xxhash64("text")
    deduplicated_df = examples.limit(0)
    with create_scratch_folder(examples.sparkSession) as temp_folder:
        remaining_df = checkpoint_to_folder(
            examples.withColumn("group", F.xxhash64(min_hash("text"))), temp_folder
        )
        while not remaining_df.isEmpty():
            representatives_df = remaining_df.groupBy("label", "group").agg(
                F.min_by("text", text_hash).alias("kept"),
                (F.min(text_hash) != F.max(text_hash)).alias("varied"),
            )
            representatives_df = checkpoint_to_folder(representatives_df, folder)
            deduplicated_df = deduplicated_df.union(
                representatives_df.select(F.col("kept").alias("text"), "label")
            )
            remaining_df = checkpoint_to_folder(
                remaining_df.join(
                    representatives_df.where("varied"), ["label", "group"]
                )
                .where("text != kept")
                .withColumn(
                    "rest",
                    min_hash_unless_duplicate.asNondeterministic()("text", "kept"),
                )
                .where("rest IS NOT NULL")
                .select("text", "label", F.xxhash64("group", "rest").alias("group")),
                temp_folder,
            )
    return deduplicated_df


def _tokenize_words(texts: pa.Array) -> Iterator[Spans]:
    """Split texts into lowercase alphanumeric words."""
    for batch in iter_text_batches(texts):
        decoded = pa.array([text.decode("utf-8", "replace") for text in batch])
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(decoded), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        yield Spans.of_words(
            normalized.cast(pa.binary()).to_pylist(), _NORMALIZATION_TABLE
        )


def _hash_words_and_stems(words: Spans) -> list[np.ndarray]:
    """Hash full words, then progressively shorter stems. The two lowest bits encode the kind."""
    return [
        (words.hashes(length) << 2 | np.uint64(kind)).view(np.int64)
        for kind, length in enumerate([None, *_STEM_BYTES])
    ]


def _count(
    examples: DataFrame, extract_keys: Callable[[Spans], list[np.ndarray]]
) -> DataFrame:
    """Aggregate the occurrence count and evidence for each ``key`` and class.

    Evidence is a saturating term frequency: a document containing the key contributes at least 1
    and always less than 2, so repetition in a few documents cannot make an n-gram significant.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for words in _tokenize_words(batch["text"]):
                chunk_labels, labels = np.split(labels, [len(words.bounds) - 1])
                buffer += [
                    _count_keys_by_class(keys, segment_ids(words.bounds), chunk_labels)
                    for keys in extract_keys(words)
                ]
                if sum(map(len, buffer)) > _COUNTS_IN_MEMORY:
                    yield from _merge_counts(buffer)
                    buffer = []
        yield from _merge_counts(buffer)

    counts = examples.mapInArrow(count_partition, _COUNTS_SCHEMA)
    return counts.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )


def _count_keys_by_class(
    keys: np.ndarray, doc_indices: np.ndarray, labels: np.ndarray
) -> pa.Table:
    key_codes, unique_keys = pd.factorize(keys)
    key_doc_pairs, counts = np.unique(
        key_codes * len(labels) + doc_indices, return_counts=True
    )
    bins = key_doc_pairs // len(labels) + labels[key_doc_pairs % len(labels)] * len(
        unique_keys
    )

    def sum_by_class(weights: np.ndarray, dtype: type) -> np.ndarray:
        return (
            np.bincount(bins, weights, 2 * len(unique_keys))
            .astype(dtype)
            .reshape(2, len(unique_keys))
        )

    column_names = ["key", *_CLASSES, *(f"{name}_evidence" for name in _CLASSES)]
    return pa.table(
        [unique_keys, *sum_by_class(counts, int), *sum_by_class(2 - 1 / counts, float)],
        column_names,
    )


def _merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not partial_counts:
        return []
    key_column, *value_columns = column_names = partial_counts[0].column_names
    grouped = pa.concat_tables(partial_counts).group_by(key_column, use_threads=False)
    sums = grouped.aggregate([(name, "sum") for name in value_columns])
    reordered = sums.select([key_column, *(f"{name}_sum" for name in value_columns)])
    return reordered.rename_columns(column_names).to_batches()


def _select_toxic_keys(counts: DataFrame, config: TrainingConfig) -> pa.Table:
    """Select keys overrepresented in toxic text, by a G-test corrected for multiple comparisons."""
    toxic = F.col("toxic_evidence")
    ordinary = F.col("ordinary_evidence")
    total_toxic, total_ordinary, num_tests = counts.agg(
        F.sum(toxic), F.sum(ordinary), F.count_if(toxic >= 3)
    ).first()
    if not (total_toxic and total_ordinary):
        return counts.limit(0).toArrow()

    def g_test_term(observed: Column, class_total: float) -> Column:
        expected = (toxic + ordinary) * class_total / (total_toxic + total_ordinary)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    log_likelihood_ratio = g_test_term(toxic, total_toxic) + g_test_term(
        ordinary, total_ordinary
    )
    candidates_df = counts.where(
        toxic / total_toxic >= config.min_ratio * ordinary / total_ordinary
    )
    significant_df = candidates_df.where(
        log_likelihood_ratio >= math.log(num_tests + 20)
    )
    return collect_top_rows(
        significant_df, log_likelihood_ratio, config.max_expressions
    )


def _hash_bigrams(words: Spans) -> list[np.ndarray]:
    """Hash each word with the previous word, or with the start token if it begins a text."""
    hashes = words.hashes()
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.bounds[words.bounds < len(hashes)]] = _START
    return [(previous_hashes * GOLDEN_RATIO_64 + hashes).view(np.int64)]


def _select_toxic_bigrams(
    examples: DataFrame, config: TrainingConfig, folder: ScratchFolder
) -> np.ndarray:
    """Return the hashes of word bigrams that are overrepresented in toxic text."""
    # Bigrams absent from toxic text only affect the G-test totals, so aggregate them into one row.
    key = F.when(F.col("toxic") > 0, F.col("key")).otherwise(_NO_WORD)
    counts = _count(examples, _hash_bigrams)
    sums = [F.sum(name).alias(name) for name in counts.columns[1:]]
    counts = checkpoint_to_folder(counts.groupBy(key.alias("key")).agg(*sums), folder)
    return _select_toxic_keys(counts, config)["key"].to_numpy()


def _out_of_vocabulary_words(
    examples: DataFrame, toxic_bigrams: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the hashes of words in ``toxic_bigrams`` that have neither a word nor a stem token."""
    broadcast_lookups = share(
        examples.sparkSession, (pd.Index(toxic_bigrams), vocabulary)
    )

    def extract_oov_keys(words: Spans) -> list[np.ndarray]:
        bigram_index, vocab = broadcast_lookups.value
        contexts, tokens = vocab.bigrams(words)
        ends_bigram = bigram_index.get_indexer(_hash_bigrams(words)[0]) >= 0
        starts_bigram = np.roll(ends_bigram & (contexts != _START), -1)
        needs_token = (starts_bigram | ends_bigram) & (tokens == _OTHER)
        return [np.where(needs_token, _hash_words_and_stems(words)[0], _NO_WORD)]

    oov_df = _count(examples.where("label"), extract_oov_keys).where(
        F.col("key") != _NO_WORD
    )
    return oov_df.select("key").toArrow()["key"].to_numpy()


def _build_vocabulary(
    examples: DataFrame, config: TrainingConfig, folder: ScratchFolder
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and a mask of the tokens that are overrepresented in toxic text."""
    counts = checkpoint_to_folder(_count(examples, _hash_words_and_stems), folder)
    toxic_hashes = _select_toxic_keys(counts, config)["key"].to_numpy()
    word_counts = counts.where("key & 3 = 0")
    frequency = F.expr("ordinary + toxic")
    common_hashes = collect_top_rows(word_counts, frequency, config.common_words)[
        "key"
    ].to_numpy()
    hashes = np.union1d(toxic_hashes, common_hashes)
    toxic_bigrams = _select_toxic_bigrams(examples, config, folder)
    hashes = np.union1d(
        hashes, _out_of_vocabulary_words(examples, toxic_bigrams, Vocabulary(hashes))
    )
    return Vocabulary(hashes), np.concatenate(
        [[False, False], np.isin(hashes, toxic_hashes)]
    )


def _fit_language_models(
    examples: DataFrame,
    vocabulary: Vocabulary,
    is_toxic_token: np.ndarray,
    config: TrainingConfig,
    folder: ScratchFolder,
) -> KneserNeyPair:
    broadcast_vocab = share(examples.sparkSession, vocabulary)
    vocab_size = vocabulary.size

    def extract_bigram_keys(words: Spans) -> list[np.ndarray]:
        contexts, tokens = broadcast_vocab.value.bigrams(words)
        return [contexts * vocab_size + tokens]

    def stack_class_counts(table: pa.Table) -> np.ndarray:
        return np.stack([table[name].to_numpy() for name in _CLASSES])

    def sum_by_token(token_expr: str) -> np.ndarray:
        sums = [F.sum(name).alias(name) for name in _CLASSES]
        table = counts.groupBy(F.expr(token_expr).alias("token")).agg(*sums).toArrow()
        dense_counts = np.zeros((2, vocab_size))
        dense_counts[:, table["token"].to_numpy()] = stack_class_counts(table)
        return dense_counts

    counts = checkpoint_to_folder(_count(examples, extract_bigram_keys), folder)
    bigrams = _select_toxic_keys(counts, config)
    return KneserNeyPair(
        context_counts=sum_by_token(f"key DIV {vocab_size}"),
        token_counts=sum_by_token(f"key % {vocab_size}"),
        own_tokens=is_toxic_token,
        bigrams=np.stack(np.divmod(bigrams["key"].to_numpy(), vocab_size)),
        bigram_counts=stack_class_counts(bigrams),
        discount=config.discount,
    )


def _compress_margin(margin: Column) -> Column:
    """Apply an asinh transform so the margins of very short texts do not dominate calibration."""
    return F.asinh(margin * 40)


def _calibrate(histogram: pa.Table) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method and return its slope and intercept.

    L2 regularization keeps both finite when the classes are separable or one class is missing.
    """
    margins, labels, counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    if not labels.any():
        return 0.0, -20.0
    features = np.stack([margins, np.ones_like(margins)], axis=1)
    penalty = np.diag([1.0, 0.01])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = (
            features.T @ (counts * (probabilities - labels)) + penalty @ coefficients
        )
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])

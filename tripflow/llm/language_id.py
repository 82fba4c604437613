"""Identify the language of web pages and other texts by combining signals with Bayes' rule.

    posterior ~ P(text | language) * P(declared tag | language) * P(language | URL)

The text likelihood comes from a byte trigram model. The accuracy of declared language tags is
estimated from the pages themselves. The prior is hierarchical: corpus, suffix (where a country-code
TLD favours that country's language), domain, then host. Each level sums the text posteriors of its
other pages and is smoothed towards its parent level. The prior therefore dominates for pages with
little text, while the text likelihood dominates for longer pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import GOLDEN_RATIO_64, iter_text_batches
from tripflow.llm.cluster import (
    collect_at_most,
    checkpoint_to_folder,
    share,
    ship_library,
)
from tripflow.llm.columns import let, null_to_empty
from tripflow.llm.web import url_host, extract_visible_text
from tripflow.operators.frames import for_skewed_join

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs, keyed by the country's main language.
COUNTRY_SUFFIXES = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_HOST_LEVELS = ("suffix", "domain", "host")
# Lower-cases A-Z and replaces non-letter ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
).lower()
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?content\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
# Matches the last two labels of a host, or three for a suffix like co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]++\.(?:(?:com?|org|net|gov|edu|ac)\.[^.]{2}|[^.]++))$"


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed byte trigrams, with one row per entry in ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def posterior(self, text: bytes) -> np.ndarray | None:
        """Return per-language likelihoods normalised to sum to 1, or None if there are no letters."""
        trigrams, counts = np.unique(_hash_trigrams(text), return_counts=True)
        if not len(trigrams):
            return None
        # Each byte appears in three trigrams, so divide by 3 to count it only once.
        log_likelihoods = self.log_probabilities.take(trigrams, axis=1) @ (counts / 3)
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
        return likelihoods / likelihoods.sum()


@dataclass(frozen=True)
class FusionConfig:
    """Settings for the hierarchical URL prior.

    ``smoothing_pages`` is the pseudo-count given to the parent level when smoothing a suffix,
    domain or host. A country-code TLD multiplies the odds of its language by ``country_odds``
    before any of its pages are counted.
    """

    smoothing_pages: float = 5.0
    country_odds: float = 20.0
    country_suffixes: Mapping[str, tuple[str, ...]] = field(
        default_factory=COUNTRY_SUFFIXES.copy
    )


def train_text_model(documents: DataFrame) -> TextModel:
    """Train a model from the trigram counts of ``text`` per ``lang``, skipping unlabelled rows.

    With no labelled rows, the model contains only ``UNDETERMINED``. Input with more than
    ``MAX_LANGUAGES`` languages is rejected.
    """
    ship_library(documents.sparkSession)
    labelled = documents.select(
        F.lower("lang").alias("lang"), null_to_empty("text").alias("text")
    )
    labelled = labelled.filter("lang != ''")
    language_rows = collect_at_most(
        labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in language_rows) or [UNDETERMINED]
    language_to_idx = {language: i for i, language in enumerate(languages)}
    shape = len(languages), 2**_BUCKET_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            texts = (
                text
                for text_batch in iter_text_batches(batch["text"])
                for text in text_batch
            )
            for language, text in zip(batch["lang"].to_pylist(), texts):
                np.add.at(counts[language_to_idx[language]], _hash_trigrams(text), 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    totals = (
        labelled.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cells, cell_counts = (column.to_numpy() for column in totals.toArrow().columns)
    smoothed_counts = np.full(shape, 0.1)
    smoothed_counts.flat[cells] += cell_counts
    probs = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    return TextModel(languages, np.log(probs).astype(np.float32))


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the ``text``, ``host`` and ``declared_language`` for each ``page_id``."""
    tags = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    ]
    return pages.select(
        "page_id",
        extract_visible_text().alias("text"),
        F.regexp_replace(url_host(), r"^.*@|\.?(:\d*)?$", "").alias("host"),
        F.lower(F.coalesce(*tags)).alias("declared_language"),
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    ids: Sequence[str] = ("page_id",),
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Predict the language of each row, given the columns produced by ``extract_page_features``.

    Returns the ``ids`` columns, the most likely ``language`` and its ``probability``, and the
    prediction from each signal alone: ``text_language``, ``declared_language`` and
    ``address_language``.

    A row without letters has a null ``text_language`` and is classified from the other signals. A
    null or empty host or tag is ignored, as is a tag unknown to the model. Ties are broken
    alphabetically. Duplicate rows each count towards their host. Id columns are passed through,
    and other columns are ignored.
    """
    evidence = checkpoint_to_folder(_evidence(pages, model, ids))
    num_languages = len(model.languages)
    vote_sums = F.array(
        *[F.coalesce(F.sum(F.col("vote")[i]), F.lit(0.0)) for i in range(num_languages)]
    )
    declared_prob = F.col("vote")[F.col("declared")]
    corpus_votes, tag_agreement, num_tagged = evidence.agg(
        vote_sums, F.sum(declared_prob), F.count(declared_prob)
    ).first()
    # Smooth the estimate with a prior of 9 correct tags out of 10.
    tag_accuracy = ((tag_agreement or 0) + 9) / (num_tagged + 10)

    scored = evidence.join(
        _votes_by_level(evidence, vote_sums), "host", "left"
    ).withColumn("prior", _country_prior(model.languages, corpus_votes, fusion))
    for level in _HOST_LEVELS:
        scored = scored.withColumn(
            "prior", _smooth_votes(F.col(f"{level}_votes"), fusion)
        )
    scored = scored.withColumn("posterior", _posterior(tag_accuracy, num_languages))

    def get_top_language(probs_column: str) -> Column:
        position = F.array_position(probs_column, F.array_max(probs_column)).cast("int")
        return F.get(F.lit(model.languages), position - 1)

    return scored.select(
        "ids.*",
        get_top_language("posterior").alias("language"),
        F.array_max("posterior").alias("probability"),
        get_top_language("vote").alias("text_language"),
        "declared_language",
        get_top_language("prior").alias("address_language"),
    )


def _hash_trigrams(text: bytes) -> np.ndarray:
    normalised = b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""])
    byte_windows = np.ndarray(
        max(len(normalised) - 2, 0), "<u4", normalised + b"\0", strides=1
    )
    return (byte_windows & 0xFFFFFF) * np.uint32(GOLDEN_RATIO_64 >> 32) >> (
        32 - _BUCKET_BITS
    )


def _evidence(pages: DataFrame, model: TextModel, ids: Sequence[str]) -> DataFrame:
    """Compute the per-page signals. ``vote`` is the posterior from the text alone, and
    ``declared`` is the index of the declared language in ``model.languages``."""
    shared_model = share(pages.sparkSession, model)

    @F.arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        posteriors = [
            shared_model.value.posterior(text)
            for text_batch in iter_text_batches(texts)
            for text in text_batch
        ]
        return pa.array(posteriors, pa.list_(pa.float64()))

    position = F.array_position(
        F.lit(model.languages), F.col("declared_language")
    ).cast("int")
    return pages.select(
        F.struct(*ids).alias("ids"),
        null_to_empty("host").alias("host"),
        "declared_language",
        score_texts(null_to_empty("text")).alias("vote"),
    ).withColumn("declared", F.when(position > 0, position - 1))


def _host_suffix() -> Column:
    return F.substring_index("host", ".", -1)


def _votes_by_level(evidence: DataFrame, vote_sums: Column) -> DataFrame:
    """Return one row per host, with page votes summed at the host, domain and suffix levels."""
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    hosts = evidence.filter("host != ''").groupBy("host").agg(vote_sums.alias("vote"))
    hosts = checkpoint_to_folder(
        hosts.withColumns({"domain": domain, "suffix": _host_suffix()})
    )
    joined = hosts.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
        joined = joined.join(for_skewed_join(level_votes), level)
    return joined.drop("domain", "suffix")


def _country_prior(
    languages: list[str], corpus_votes: list[float], fusion: FusionConfig
) -> Column:
    def compute_weight(language: str, page_count: float) -> Column:
        has_country_suffix = _host_suffix().isin(
            *fusion.country_suffixes.get(language, ())
        )
        return (page_count + 1) * F.when(
            has_country_suffix, fusion.country_odds
        ).otherwise(1.0)

    return _normalise(F.array(*map(compute_weight, languages, corpus_votes)))


def _smooth_votes(level_votes: Column, fusion: FusionConfig) -> Column:
    """Compute a level's Dirichlet posterior, excluding the page's vote to avoid double counting."""
    other_votes = F.zip_with(
        level_votes,
        "vote",
        lambda total, page_vote: F.greatest(total - page_vote, F.lit(0.0)),
    )
    weights = F.zip_with(
        F.coalesce(other_votes, level_votes),
        "prior",
        lambda page_count, parent_prior: page_count
        + fusion.smoothing_pages * parent_prior,
    )
    return F.coalesce(_normalise(weights), "prior")


def _posterior(tag_accuracy: float, num_languages: int) -> Column:
    def apply_tag_likelihood(prior: Column, language_idx: Column) -> Column:
        mismatch_prob = (1 - tag_accuracy) / max(num_languages - 1, 1)
        return prior * F.when(
            F.col("declared") != language_idx, mismatch_prob
        ).otherwise(tag_accuracy)

    prior_with_tag = F.transform("prior", apply_tag_likelihood)
    joint_probs = F.zip_with(
        prior_with_tag, "vote", lambda prob, likelihood: prob * likelihood
    )
    return _normalise(F.coalesce(joint_probs, prior_with_tag))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)

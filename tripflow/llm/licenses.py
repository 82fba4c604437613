"""Detect license names and notices by diagonal voting, using only DataFrame functions.

Each word n-gram of a document is hashed and joined to an index of template n-grams. A hit votes
for a diagonal: its position in the document minus its position in the template. A verbatim notice
puts all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to
an adjacent one, so nearby diagonals are merged into bands. A band with enough votes is then
verified: its span is reconstructed from the words of its hits and compared with the template word
by word. Only hits are shuffled, never the full texts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.cluster import checkpoint_to_folder
from tripflow.llm.columns import (
    count_matches,
    document_key,
    let,
    null_to_empty,
    make_struct,
    with_struct_fields,
    with_lookup,
)
from tripflow.llm.license_templates import TEMPLATES, Template
from tripflow.operators.frames import create_small_frame

MAX_TEMPLATE_WORDS = 1_000_000

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Java matches a list of single characters with a lookup table, twice as fast as equivalent ranges.
_WORD_PATTERN = (
    "[^" + "".join(f"\\x{ord(separator):02x}" for separator in _SEPARATORS) + "]+"
)
_TEMPLATE_COLUMNS = {
    "template": "int",
    "label": "string",
    "wording": "array<string>",
    "width": "int",
    "min_score": "double",
}


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of matches sorted by position, to each row.

    Each match has ``first_word`` and ``last_word`` (zero-based), ``template`` (an index into
    ``templates``), ``label`` and ``score``. The score is the number of words that the span and the
    template share in n-grams of ``ngram_size`` words, divided by the longer of their lengths.

    ASCII case and punctuation are ignored. All exact matches are reported; where fuzzy matches
    overlap, only those with the best score are kept. Null and empty texts have no words and no
    licenses. A row's result depends only on its text, even if ids are null or duplicated.
    """
    template_df, ngram_sizes = _build_template_table(
        documents.sparkSession, templates, ngram_size
    )
    spans = _verify_candidates(
        _merge_diagonals(_votes(documents, template_df, ngram_sizes), template_df),
        template_df,
    )
    spans_by_doc = spans.groupBy("key").agg(F.collect_list("span").alias("spans"))
    return with_lookup(
        with_struct_fields(
            documents,
            make_struct(n_words=count_matches(null_to_empty("text"), _WORD_PATTERN)),
        ),
        document_key(),
        checkpoint_to_folder(
            spans_by_doc.select(
                "key", _resolve_overlaps(F.col("spans")).alias("licenses")
            )
        ),
        lambda entry: make_struct(licenses=F.coalesce(entry["licenses"], F.array())),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the template DataFrame and the distinct n-gram sizes it uses. A template with fewer
    than ``ngram_size`` words is a single shorter n-gram."""
    template_tokens = [
        re.findall(_WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        not template_tokens
        or not all(template_tokens)
        or sum(map(len, template_tokens)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"every template needs words, and all at most {MAX_TEMPLATE_WORDS}"
        )
    rows = [
        (
            index,
            template.label,
            tokens,
            min(len(tokens), ngram_size),
            float(template.min_score),
        )
        for index, (template, tokens) in enumerate(zip(templates, template_tokens))
    ]
    ngram_sizes = sorted({min(len(tokens), ngram_size) for tokens in template_tokens})
    return create_small_frame(spark, rows, _TEMPLATE_COLUMNS), ngram_sizes


def _extract_ngrams(
    df: DataFrame, tokens: Column, ngram_sizes: list[int], *keep_columns: str
) -> DataFrame:
    """Explode ``tokens`` into n-grams (``run``) of each size, with their ``position`` and hash."""
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(str(offset))
        for offset in range(max(ngram_sizes))
    ]
    ngrams = [
        F.array(*[F.col("ahead")[str(offset)] for offset in range(size)])
        for size in ngram_sizes
    ]
    # Unlike higher-order array functions, all of these expressions support Spark codegen.
    return (
        df.select(*keep_columns, tokens.alias("words"))
        .select(
            *keep_columns,
            F.posexplode(F.arrays_zip(*shifted)).alias("position", "ahead"),
        )
        .select(*keep_columns, "position", F.explode(F.array(*ngrams)).alias("run"))
        .filter(F.element_at("run", -1).isNotNull())
        .withColumn("gram", F.xxhash64("run"))
    )


def _tokenize(text_column: str) -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalised = F.translate(
        text_column, string.ascii_uppercase + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalised, " "), "")


def _votes(
    documents: DataFrame, template_df: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Collect the ``hits`` for each document, template and diagonal: at most one per template word."""
    index = (
        _extract_ngrams(template_df, F.col("wording"), ngram_sizes, "template", "width")
        .filter(F.size("run") == F.col("width"))
        .select("gram", "template", F.col("position").alias("template_position"))
    )
    texts = documents.select(
        document_key().alias("key"), null_to_empty("text").alias("text")
    )
    return (
        _extract_ngrams(texts, _tokenize("text"), ngram_sizes, "key")
        .join(F.broadcast(index), "gram")
        .groupBy("key", "template", F.expr("position - template_position AS diagonal"))
        .agg(
            F.collect_set(F.struct("position", "template_position", "run")).alias(
                "hits"
            )
        )
    )


def _merge_diagonals(votes: DataFrame, template_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and keep those with enough ``hits`` to be a match.

    A template's slack is the number of its words that may be missing. Diagonals at most that far
    apart are merged. Each missing word can remove up to n votes, where n is the n-gram size.
    """
    num_words = F.size("wording")
    ngram_size = F.col("width")
    slack = F.floor(F.round(num_words * (1 - F.col("min_score")), 6))
    thresholds = template_df.select(
        "template",
        slack.alias("slack"),
        (num_words - ngram_size + 1 - slack * ngram_size).alias("min_votes"),
    )
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("slack")
    return (
        votes.join(F.broadcast(thresholds), "template")
        .withColumn("apart", starts_new_band)
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy("key", "template", "band", "min_votes")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"))
        .filter(F.size("hits") >= F.col("min_votes"))
    )


def _verify_candidates(bands: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return the ``span`` of each band that matches its template. Compares the actual words to
    rule out hash collisions."""

    def get_matching_words(hit: Column) -> Column:
        def align_word(word: Column, offset: Column) -> Column:
            template_position = hit["template_position"] + offset
            is_match = F.get("wording", template_position) == word
            return make_struct(
                in_text=hit["position"] + offset,
                in_template=template_position,
                same=is_match,
            )

        return F.filter(F.transform(hit["run"], align_word), lambda word: word["same"])

    def build_span(matched: Column) -> Column:
        first = F.array_min(matched["in_text"])
        last = F.array_max(matched["in_text"])
        match_counts = [
            F.size(F.array_distinct(matched[field]))
            for field in ("in_text", "in_template")
        ]
        return make_struct(
            first_word=first.cast("long"),
            last_word=last.cast("long"),
            template=F.col("template"),
            label=F.col("label"),
            score=F.least(*match_counts)
            / F.greatest(F.size("wording"), last - first + 1),
            min_score=F.col("min_score"),
        )

    return (
        bands.join(F.broadcast(template_df), "template")
        .select(
            "key",
            let(F.flatten(F.transform("hits", get_matching_words)), build_span).alias(
                "span"
            ),
        )
        .filter("span.score >= span.min_score")
    )


def _resolve_overlaps(spans: Column) -> Column:
    """Drop fuzzy matches that overlap a higher-scoring notice, since related licenses have nearly
    identical notices."""

    def keep_best_spans(notices: Column) -> Column:
        def has_better_overlap(span: Column) -> Column:
            return F.exists(
                notices,
                lambda other: (other["score"] > span["score"])
                & (other["first_word"] <= span["last_word"])
                & (span["first_word"] <= other["last_word"]),
            )

        return F.filter(
            spans, lambda span: (span["score"] == 1) | ~has_better_overlap(span)
        )

    best_spans = let(
        F.filter(spans, lambda span: span["min_score"] < 1), keep_best_spans
    )
    return F.sort_array(
        F.transform(best_spans, lambda span: span.dropFields("min_score"))
    )

"""Rule-based quality filtering: remove failing lines, then check how much text each document lost.

All rules are row-level column expressions, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    null_to_empty,
    make_struct,
    total,
    map_sliding_windows,
    with_struct_fields,
    words,
)

VIOLATION_TYPES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…:;؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_PUNCTUATION_RUN = r"[!?#*$%&|<>]{2,}"
_MENU_SEPARATOR = r"[|>»›·•](?<=\s.)(?!\S)"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Percentages are relative to the word count, except
    for ``max_lost_percent``, which is measured in characters."""

    # A line is navigation if it matches one of these or has too many menu separators.
    menu_entries: tuple[str, ...] = (
        "home",
        "menu",
        "search",
        "log in",
        "sign in",
        "sign up",
        "next",
        "previous",
        "read more",
        "back to top",
        "skip to content",
        "contact us",
    )
    max_separator_percent: int = 15
    # A short line is boilerplate if it contains one of these.
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "privacy policy",
        "cookie policy",
        "uses cookies",
        "use cookies",
        "terms of use",
        "terms of service",
        "enable javascript",
        "subscribe to our",
        "lorem ipsum",
    )
    # Short lines must contain a sentence terminator. Longer lines count as prose even if truncated.
    short_line_words: int = 15
    max_punctuation_run_percent: int = 20

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 30


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the cleaned text, quality metrics and filter result to each row.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that duplicate
      an earlier line) and ``n_repeat_words`` (words in n-grams that occur more than once) describe
      the original text; ``base_failed`` is true if it is too short or too repetitive.
    - ``clean_text`` omits the failed lines, which ``n_navigation_lines``, ``n_boilerplate_lines``
      and ``n_punctuation_lines`` count by their first violation. Blank lines are kept.
    - ``kept`` is true if the base rules pass and ``lost_share`` is within the limit.

    Null text is treated as empty: its counts are 0 and it is not kept. A value exactly at a limit
    passes. Each row is evaluated on its own text, so duplicates and nulls elsewhere have no effect.
    """
    text = null_to_empty("text")
    with_metrics = with_struct_fields(
        documents, let(words(text), lambda tokens: _text_metrics(text, tokens, rules))
    )
    classified_lines = F.transform(
        F.split(text, "\n"), lambda line: _classify_line(line, rules)
    )
    cleaned = with_struct_fields(
        with_metrics, let(classified_lines, _line_cleaning_result)
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    passes_rules = ~base_failed & (F.col("lost_share") <= rules.max_lost_percent / 100)
    return with_struct_fields(
        cleaned, make_struct(base_failed=base_failed, kept=passes_rules)
    )


def _classify_line(line: Column, rules: QualityRules) -> Column:
    def find_first_violation(n_words: Column) -> Column:
        def exceeds_limit(pattern: str, percent: int) -> Column:
            return count_matches(line, pattern) > F.greatest(
                percent * n_words / 100, F.lit(1)
            )

        is_short = n_words <= rules.short_line_words
        is_menu_entry = line.rlike(
            rf"(?iU)^\W*+{_phrases_to_regex(rules.menu_entries)}\W*+\z"
        )
        has_boilerplate = line.rlike(
            rf"(?iu)\b{_phrases_to_regex(rules.boilerplate_phrases)}\b"
        )
        has_excess_separators = exceeds_limit(
            _MENU_SEPARATOR, rules.max_separator_percent
        )
        has_excess_punctuation = exceeds_limit(
            _PUNCTUATION_RUN, rules.max_punctuation_run_percent
        )
        return (
            F.when(n_words == 0, F.lit(None))
            .when((is_short & is_menu_entry) | has_excess_separators, "navigation")
            .when(is_short & has_boilerplate, "boilerplate")
            .when(
                (is_short & ~line.rlike(_SENTENCE_END)) | has_excess_punctuation,
                "punctuation",
            )
        )

    return make_struct(
        text=line, fault=let(count_matches(line, WORD_PATTERN), find_first_violation)
    )


def _phrases_to_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _line_cleaning_result(lines: Column) -> Column:
    def count_characters(selected_lines: Column) -> Column:
        return total(F.transform(selected_lines, lambda line: F.length(line["text"])))

    def count_violations(violation: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["fault"] == violation)).cast(
            "long"
        )

    passed = F.filter(lines, lambda line: line["fault"].isNull())
    failed = F.filter(lines, lambda line: line["fault"].isNotNull())
    return make_struct(
        clean_text=F.array_join(passed["text"], "\n"),
        **{
            f"n_{violation}_lines": count_violations(violation)
            for violation in VIOLATION_TYPES
        },
        lost_share=count_characters(failed)
        / F.greatest(count_characters(lines), F.lit(1)),
    )


def _text_metrics(text: Column, tokens: Column, rules: QualityRules) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return make_struct(
        n_words=F.size(tokens).cast("long"),
        word_chars=F.length(F.concat_ws("", tokens)).cast("long"),
        n_symbols=count_matches(text, _SYMBOL),
        n_dup_lines=let(lines, _count_duplicates),
        n_repeat_words=_count_repeated_ngram_words(tokens, rules.repeat_window),
    )


def _count_duplicates(items: Column) -> Column:
    return (F.size(items) - F.size(F.array_distinct(items))).cast("long")


def _count_repeated_ngram_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. A cheap hash check rules out most texts. The
    rest are counted exactly, by sorting their n-grams so that duplicates are adjacent.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(ngram_size))

        return total(F.transform(starts, count_newly_covered))

    ngrams = map_sliding_windows(
        tokens, ngram_size, lambda window: F.concat_ws(" ", window)
    )
    sorted_ngrams = F.sort_array(
        F.transform(ngrams, lambda text, start: make_struct(text=text, start=start))
    )
    has_duplicates = (
        let(map_sliding_windows(tokens, ngram_size, F.xxhash64), _count_duplicates) > 0
    )
    return F.when(
        has_duplicates,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)

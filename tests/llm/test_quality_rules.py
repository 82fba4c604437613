import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import get_executed_plan, rows
from tripflow.llm.quality_rules import VIOLATION_TYPES, apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "a ", "<b>\n", "\n"], k=length))
        for length in range(90)
    ]
    texts += [*EDGE_CASE_TEXTS, random_text(30_000, 1) * 2, "a " * 20_000]
    actual = rows(
        apply_quality_rules(documents_from_texts(spark, texts)),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert actual == [
        (n, *compute_expected_metrics(text or "")) for n, text in enumerate(texts)
    ]


def test_removed_lines_are_counted_under_their_first_violation(spark):
    violation_by_line = {
        "Home | News | Privacy policy | About us.": "navigation",
        "  » Read more": "navigation",
        "© 2020 Somebody. All Rights Reserved.": "boilerplate",
        "tags cats dogs": "punctuation",
        "BUY!! THIS!! NOW!!": "punctuation",
        "She said “go home.”": None,
        "Is 3 > 2? Surely!!": None,
        "これは文です。": None,
        "": None,
        random_text(20, 1) + " The privacy policy was cut off in the": None,
    }
    body = random_text(80, 2)
    result_df = apply_quality_rules(
        documents_from_texts(spark, [f"{line}\n{body}" for line in violation_by_line])
    )
    actual = rows(
        result_df,
        "doc_id",
        "clean_text",
        *[f"n_{violation}_lines" for violation in VIOLATION_TYPES],
    )
    assert actual == [
        (
            n,
            body if violation else f"{line}\n{body}",
            *[int(violation == kind) for kind in VIOLATION_TYPES],
        )
        for n, (line, violation) in enumerate(violation_by_line.items())
    ]


@pytest.mark.parametrize("lost, kept", [(30, True), (31, False)])
def test_removed_text_limit_is_inclusive(spark, lost, kept):
    body = " ".join("abcdefghijklmnopqrstuvwxyz").ljust(70, ".")
    result_df = apply_quality_rules(
        documents_from_texts(spark, [f"{body}\n{'x' * lost}"])
    )
    assert rows(result_df, "base_failed", "lost_share", "kept") == [
        (False, lost / (70 + lost), kept)
    ]


def test_evaluates_rows_independently_without_python_udfs_or_shuffle(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, random_text(20, 1))] * 2 + [(1, None), (1, "")])
    )
    result_df = apply_quality_rules(docs.coalesce(1))
    assert (
        rows(result_df, "kept", "n_words", "words")
        == [(False, 0, "extra")] * 2 + [(True, 20, "extra")] * 2
    )
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and "Python" not in plan
    assert apply_quality_rules(documents(spark, [])).isEmpty()

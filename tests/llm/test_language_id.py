"""Tests for language identification. Both languages, the pages and their URLs are synthetic."""

import pytest

from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support.compare import rows, values
from tripflow.llm.language_id import (
    UNDETERMINED,
    extract_page_features,
    identify_languages,
    train_text_model,
)
from tripflow.operators.frames import create_small_frame

SYLLABLES = {"de": "sch ei ung ge ö keit ber", "en": "th ing er wh ou ly ber"}


def make_html_page(language=None, declared_language=None, n_words=30):
    body = (
        random_text(n_words, n_words, SYLLABLES[language])
        if language
        else "<img src='a.png'> 404"
    )
    script = f"<script>{random_text(200, 1, SYLLABLES['en'])}</script>"
    return f"<html {f'LANG={declared_language}' if declared_language else ''}>{script}<p>{body}</p></html>"


def run_language_id(spark, model, records):
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    pages_df = extract_page_features(
        with_conflicting_columns(create_small_frame(spark, records, schema))
    )
    return identify_languages(with_conflicting_columns(pages_df), model)


def train_model(spark, examples):
    return train_text_model(
        create_small_frame(spark, examples, {"lang": "string", "text": "string"})
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, random_text(3000, -1, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    return train_model(
        spark, [*examples, (None, "unlabelled"), ("de", None), ("en", "")]
    )


def test_text_outweighs_misleading_markup_and_url(spark, model):
    records = [
        (1, "http://a.uk/", make_html_page("de", "en")),
        (2, "http://a.de/", make_html_page("en", "de", 30_000)),
    ]
    result_df = run_language_id(spark, model, records)
    predictions = rows(result_df, "page_id", "language", "declared_language")
    assert predictions == [(1, "de", "en"), (2, "en", "de")]
    assert min(values(result_df, "probability")) > 0.99


def test_page_without_text_falls_back_to_markup_or_most_specific_url_level(
    spark, model
):
    language_by_url = {
        "http://www.big.com/": "en",
        "http://de.big.com/": "de",
        "http://www.small.org/": "de",
    }
    records = [
        (0, url, make_html_page(lang, lang))
        for url, lang in language_by_url.items()
        for _ in range(12)
    ]
    records += [(0, "http://www.big.com/", make_html_page("en", "en"))] * 60
    cases = [
        ("http://user@DE.big.com:80/x", None, "de"),
        ("http://new.big.com/", None, "en"),
        ("http://new.small.org/", None, "de"),
        ("http://unseen.de/", None, "de"),
        ("http://unseen.net/", None, "en"),
        ("http://unseen.net/", "de-AT", "de"),
        ("http://unseen.net/", "tlh", "en"),
        (None, None, "en"),
    ]
    records += [
        (n, url, make_html_page(None, tag)) for n, (url, tag, _) in enumerate(cases, 1)
    ]
    result_df = run_language_id(spark, model, records).filter("page_id > 0")
    assert rows(result_df, "page_id", "text_language", "language") == [
        (n, None, language) for n, (_, _, language) in enumerate(cases, 1)
    ]


def test_tie_without_evidence_resolves_to_first_language(spark, model):
    result_df = run_language_id(
        spark, model, [(None, None, None), (None, None, None), (1, "", "")]
    )
    assert rows(result_df, "language", "probability") == [("de", 0.5)] * 3


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert run_language_id(spark, model, []).isEmpty()
    result_df = run_language_id(
        spark, train_model(spark, []), [(1, "http://a.de/", make_html_page("de", "de"))]
    )
    assert values(result_df, "language") == [UNDETERMINED]

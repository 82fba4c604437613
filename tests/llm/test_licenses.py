import random
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tripflow.llm.license_templates import PRIMARY_NAME_TEMPLATES, NOTICES
from tripflow.llm.licenses import scan_licenses

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def collect_license_matches(spark, texts, templates):
    results = (
        scan_licenses(documents_from_texts(spark, texts), templates)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_words for row in results] == [len(words_of(text)) for text in texts]
    return [
        [(m.first_word, m.last_word, m.label, m.score) for m in row.licenses]
        for row in results
    ]


def test_license_name_occurrences_match_brute_force(spark):
    rng = random.Random(8)
    parts = [
        "MIT ",
        "mit-",
        "License",
        "license\n",
        "Apache_",
        "general public ",
        "é",
        "LİCENSE ",
    ]
    texts = ["".join(rng.choices(parts, k=length)) for length in range(70)]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(30_000, 1) + " MIT License",
        "mit license " * 2000,
    ]
    names = [
        (template.label, words_of(template.text)) for template in PRIMARY_NAME_TEMPLATES
    ]
    expected = [
        [
            (start, start + len(name) - 1, label, 1.0)
            for start in range(len(words))
            for label, name in names
            if words[start : start + len(name)] == name
        ]
        for words in map(words_of, texts)
    ]
    assert collect_license_matches(spark, texts, PRIMARY_NAME_TEMPLATES) == expected


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    words = [word.decode() for word in words_of(NOTICE_TEXT_BY_LABEL["mit"])]
    edited = [*words[:15], "two", "more", *words[15:30], *words[33:]]
    fragmented = [*words[:25], *random_text(60, 1).split(), *words[25:]]
    texts = [
        " ".join(["see", "below", *variant])
        for variant in (edited, fragmented, words[:25])
    ]
    span = (2, len(edited) + 1, "mit", (len(words) - 3) / len(words))
    assert collect_license_matches(spark, texts, NOTICES) == [[span], [], []]


def test_better_match_suppresses_only_overlapping_notices(spark):
    texts = [
        NOTICE_TEXT_BY_LABEL["lgpl"],
        f"{NOTICE_TEXT_BY_LABEL['gpl']} {random_text(30, 1)} {NOTICE_TEXT_BY_LABEL['lgpl']}",
    ]
    labels = [
        [label for _, _, label, _ in matches]
        for matches in collect_license_matches(spark, texts, NOTICES)
    ]
    assert labels == [["lgpl"], ["gpl", "lgpl"]]


def test_scans_each_row_independently(spark):
    records = [
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "none"),
        (None, "CC BY-NC 4.0"),
        (2, None),
    ]
    result_df = scan_licenses(with_conflicting_columns(documents(spark, records)))
    assert rows(result_df, "doc_id", "licenses.label", "template") == [
        (1, [], "extra"),
        (1, ["mit"], "extra"),
        (1, ["mit"], "extra"),
        (2, [], "extra"),
        (None, ["cc-by-nc"], "extra"),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()

from itertools import product

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tripflow.llm.line_templates import (
    NearDuplicateConfig,
    TemplateTree,
    drop_recurring_lines,
)

NAMES = "ann bob cy dee eve fay".split()


def run_line_dedup(docs, **kwargs):
    return rows(
        drop_recurring_lines(docs, **kwargs), "doc_id", "text", "n_dropped_lines"
    )


def test_generalises_variable_fields_and_keeps_lines_in_first_document(spark):
    # Synthetic boilerplate: a constant line, one with masked fields, and one with a variable field
    # detected by voting.
    texts = [
        f"Share  this page\n{random_text(30, n)}\nPosted 2020-01-0{n} at {n}:15 in News\n\n"
        f"This post was written by {name} for the blog"
        for n, name in enumerate(NAMES)
    ]
    cleaned_rows = [(n, f"{random_text(30, n)}\n", 3) for n in range(6)]
    assert run_line_dedup(documents_from_texts(spark, texts)) == [
        (0, texts[0], 0),
        *cleaned_rows[1:],
    ]
    assert (
        run_line_dedup(documents_from_texts(spark, texts), keep_first=False)
        == cleaned_rows
    )


def test_preserves_prose_numeric_rows_and_rare_lines(spark):
    texts = [
        f"It was the {random_text(5, n)}\n{n} {n}.5 {n}0\n\n \n" for n in range(12)
    ]
    texts += ["in four documents only"] * 4 + [
        "many times in one\n" * 50,
        *EDGE_CASE_TEXTS,
    ]
    assert run_line_dedup(documents_from_texts(spark, texts)) == [
        (n, text, 0) for n, text in enumerate(texts)
    ]


def test_leaf_supports_multiple_templates_and_an_unmatched_line(spark):
    templates = [
        "You can now follow {} on the radio",
        "You can now write to {} by post",
    ]
    texts = [template.format(name) for template in templates for name in NAMES]
    texts.append("You can now see why it was wrong")
    non_empty_ids = [
        n for n, text, _ in run_line_dedup(documents_from_texts(spark, texts)) if text
    ]
    assert non_empty_ids == [0, 6, 12]


def test_detects_template_alongside_much_more_frequent_line(spark):
    names = ["why", *map("".join, product("abcdefghij", repeat=3))][:1000]
    texts = [f"You can now follow {name} on the radio" for name in names]
    texts += ["You can now see why it was wrong"] * 4001
    assert [
        n for n, text, _ in run_line_dedup(documents_from_texts(spark, texts)) if text
    ] == [0, 1000]


def test_detects_equally_frequent_templates_with_shared_field_values_in_one_leaf(spark):
    templates = [f"You can now {c}ask {{}} {c}on {c}the {c}air" for c in "abcdefghijkl"]
    texts = [template.format(name) for template in templates for name in NAMES]
    assert [
        n for n, text, _ in run_line_dedup(documents_from_texts(spark, texts)) if text
    ] == [*range(0, 72, 6)]


def test_detects_template_among_increasingly_frequent_lines(spark):
    texts = [f"You can now go and ask {name} about the tide" for name in NAMES]
    texts += ["You can now go and ask for a new map"] * 40
    texts += ["You can now see why it was so very wrong"] * 300
    assert [
        n for n, text, _ in run_line_dedup(documents_from_texts(spark, texts)) if text
    ] == [0, 6, 46]


def test_deduplicates_long_line_repeated_verbatim_in_two_documents(spark):
    texts = [f"{name}\n{random_text(51, 1)}" for name in NAMES[:2]]
    texts += [random_text(50, 2)] * 2 + [f"{random_text(60, 3)} {n}" for n in range(2)]
    texts.append(f"{random_text(60, 4)}\n" * 2)
    expected = [(n, text, 0) for n, text in enumerate(texts)]
    expected[1] = (1, "bob", 1)
    assert run_line_dedup(documents_from_texts(spark, texts)) == expected


def test_spare_copies_exempts_only_near_duplicates_from_long_line_removal(spark):
    long_line = random_text(60, 1)
    body = random_text(40, 2)
    texts = [
        f"{long_line}\n{body}",
        f"{long_line}\n{body} edited",
        f"{long_line}\n{random_text(40, 3)}",
    ]
    assert run_line_dedup(
        with_conflicting_columns(documents_from_texts(spark, texts)),
        spare_copies=NearDuplicateConfig(),
    ) == [
        (0, texts[0], 0),
        (1, texts[1], 0),
        (2, random_text(40, 3), 1),
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    records = [(1, "alone")] * 3 + [
        (2, "menu\na"),
        (2, "menu\nb"),
        (None, "menu\nc"),
        (2, "menu\nb"),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    assert run_line_dedup(docs, tree=TemplateTree(min_documents=3)) == [
        *[(1, "alone", 0)] * 3,
        (2, "a", 1),
        *[(2, "b", 1)] * 2,
        (None, "menu\nc", 0),
    ]


def test_cleans_very_long_text_without_truncation(spark):
    lines = [random_text(4, n) for n in range(10_000)]
    texts = ["menu"] * 4 + ["\nmenu\n".join(lines)]
    assert run_line_dedup(documents_from_texts(spark, texts))[-2:] == [
        (3, "", 1),
        (4, "\n".join(lines), 9999),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(documents(spark, [])) == []

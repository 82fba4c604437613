from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows, values
from tripflow.llm.cluster import checkpoint_to_folder
from tripflow.operators.frames import create_small_frame

FOOTER = "\nFollow us for more"
TOXIC, CLEAN = range(30), range(30, 150)
NEAR_COPY, ONLY_FOOTER, LONG = 200, 201, 202


def write_tables(output_dir, docs, labels):
    docs.write.parquet(f"{output_dir}/documents.parquet")
    schema = {"doc_id": "bigint", "toxic": "int"}
    create_small_frame(docs.sparkSession, labels, schema).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_applies_every_stage_to_corpus_with_edge_cases(spark, tmp_path, tokenizer_file):
    # "zork" is a synthetic insult.
    records = [(n, f"zork {random_text(40, n)} zork", "a") for n in TOXIC]
    records += [(n, random_text(40, n) + FOOTER, "abc"[n % 3]) for n in CLEAN]
    records += [
        (NEAR_COPY, random_text(40, 50) + " indeed", "a"),
        (ONLY_FOOTER, FOOTER, "a"),
    ]
    records += [
        (LONG, random_text(20_000, -1), None),
        (None, "no id", "a"),
        records[60],
    ]
    records += [(300 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(documents(spark, records))
    sf_dir = write_tables(
        tmp_path, docs, [(n, int(n in TOXIC)) for n in [*TOXIC, *CLEAN]]
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = checkpoint_to_folder(stage(spark, docs, sf_dir))
        assert name == "packing" or outputs[name].dtypes == docs.dtypes
        docs = outputs[name]
    id_counts = {name: Counter(values(df, "doc_id")) for name, df in outputs.items()}

    assert Counter(row[0] for row in records) - id_counts["toxicity"] == Counter(TOXIC)
    assert id_counts["toxicity"] - id_counts["line_dedup"] == {ONLY_FOOTER: 1}
    assert values(
        outputs["line_dedup"].filter("contains(text, 'Follow us')"), "doc_id"
    ) == [30]
    assert outputs["line_dedup"].filter("NOT n_chars <=> length(text)").isEmpty()
    assert id_counts["line_dedup"] - id_counts["near_duplicates"] == {
        NEAR_COPY: 1,
        60: 1,
        304: 1,
    }
    assert id_counts["source_mix"].keys() <= id_counts["near_duplicates"].keys()
    assert id_counts["source_mix"][30] == 3 > id_counts["source_mix"][LONG]
    assert (
        Counter(values(docs.filter("piece = 0"), "doc_id")) == id_counts["source_mix"]
    )
    assert len(set(rows(docs, "sequence_id", "offset"))) == docs.count()


@pytest.mark.usefixtures("tokenizer_file")
def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, documents(spark, []), [])
    ).isEmpty()

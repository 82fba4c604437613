"""Validate the queries on the provided datasets against reference SQL or held-out labels."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_results_equal, rows
from tripflow.llm import queries
from tripflow.llm.recipe import held_out, read_table
from tripflow.reference_sql import reference_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.document_quality, "text_measures"),
        (queries.license_findings, "main_license_names"),
    ],
)
def test_sql_expressible_columns_match_reference_sql(spark, data_dir, query, statement):
    sf_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'"
            )
        expected = connection.sql(reference_sql(statement)).to_arrow_table()
    assert_results_equal(query(spark, sf_dir).select(*expected.column_names), expected)


def share(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_toxicity_model_has_high_recall_and_few_false_positives_on_held_out_data(
    spark, data_dir
):
    sf_dir = data_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, sf_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, sf_dir, "labels"), "doc_id")
    positive_rates = dict(rows(labelled_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_quality_rules_agree_with_labels(spark, data_dir):
    sf_dir = data_dir("sf0.01")
    quality_df = queries.document_quality(spark, sf_dir).filter("NOT base_failed")
    labelled_df = quality_df.join(read_table(spark, sf_dir, "labels"), "doc_id")
    pass_rates = dict(
        rows(labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_predicted_languages_match_held_out_labels_and_url_paths(spark, data_dir):
    sf_dir = data_dir("sf0.01")
    languages_df = queries.corpus_languages(spark, sf_dir)
    pages_df = languages_df.join(read_table(spark, sf_dir, "pages"), "page_id")
    assert share(pages_df, "language = split_part(url, '/', 4)") > 0.97
    docs = languages_df.join(
        read_table(spark, sf_dir, "documents").filter(held_out()), "doc_id"
    )
    assert share(docs, "language = lang") > 0.97

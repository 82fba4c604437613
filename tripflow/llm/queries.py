"""Queries that run each operator with production settings on its full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import language_id, recipe, url_filter
from tripflow.llm.jaccard import jaccard_join
from tripflow.llm.license_templates import PRIMARY_NAME_TEMPLATES, TEMPLATES
from tripflow.llm.licenses import scan_licenses
from tripflow.llm.line_templates import drop_recurring_lines
from tripflow.llm.mixing import MixPlanner
from tripflow.llm.quality_rules import VIOLATION_TYPES, apply_quality_rules
from tripflow.llm.recipe import read_table
from tripflow.llm.top_k import quantize, top_k_search


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a mix the size of the corpus."""
    planner = MixPlanner(read_table(spark, data_dir, "documents"))
    report = recipe.source_mix(planner).report(planner)
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similar documents."""
    groups = jaccard_join(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line-cleaning statistics and filter result."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *[f"n_{violation}_lines" for violation in VIOLATION_TYPES],
        "lost_share",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    query_vectors = vectors.filter(F.col("vec_id") % recipe.QUERY_EVERY == 0)
    return top_k_search(query_vectors, vectors, recipe.NUM_NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scored = recipe.toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (
        (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    held_out = recipe.held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, "margin")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed. URLs have no labels, so seed words label the hosts."""
    pages = read_table(spark, data_dir, "pages")
    segmenter = url_filter.train_segmenter(pages)
    labelled = url_filter.label_by_seed_words(pages, segmenter)
    classifier = url_filter.train_url_classifier(labelled, segmenter)
    classified = url_filter.filter_urls(pages, classifier, recipe.URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return recipe.packing_manifest(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and where it names the three main ones."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    primary_template_ids = [
        TEMPLATES.index(template) for template in PRIMARY_NAME_TEMPLATES
    ]
    primary_matches = F.filter(
        "licenses", lambda match: match["template"].isin(primary_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(primary_matches).cast("long").alias("n_base"),
        F.array_min(primary_matches["first_word"]).alias("first_word"),
        F.array_max(primary_matches["first_word"]).alias("last_word"),
        format_labels(primary_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document, using a document's source as its host.

    The text model is trained on the language labels of the documents that are not held out.
    """
    documents = read_table(spark, data_dir, "documents")
    model = language_id.train_text_model(documents.filter(~recipe.held_out()))
    texts = documents.select(
        "doc_id", "text", F.col("source").alias("host")
    ).unionByName(
        language_id.extract_page_features(read_table(spark, data_dir, "pages")),
        allowMissingColumns=True,
    )
    return language_id.identify_languages(texts, model, ids=["doc_id", "page_id"])


def texts_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across the corpus."""
    cleaned = drop_recurring_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_dropped_lines")

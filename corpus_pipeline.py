"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra columns with arbitrary names. Empty input
produces empty output. See each stage's operator for how it handles nulls, duplicates and ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import recipe
from tripflow.llm.cluster import checkpoint_to_folder
from tripflow.llm.columns import WORD_PATTERN, temp_column_name
from tripflow.llm.jaccard import drop_near_duplicates
from tripflow.llm.line_templates import NearDuplicateConfig, drop_recurring_lines
from tripflow.llm.mixing import MixPlanner


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.
    Duplicates get the same prediction, and null text is treated as empty."""
    return recipe.toxicity_model(spark, sf_dir).drop_toxic(
        docs, recipe.TOXICITY_THRESHOLD
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line only in its first document and update ``n_chars`` for changed rows.
    Documents that lose all their words are dropped; those already null or empty are kept.
    Near-duplicates keep their long lines so that the next stage can still detect and drop them.
    """
    count_column = temp_column_name()
    is_unchanged = F.col(count_column) == 0
    return (
        drop_recurring_lines(
            docs, count_column=count_column, spare_copies=NearDuplicateConfig()
        )
        .filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop(count_column)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (lowest ID). Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to match its weight."""
    return recipe.source_mix(MixPlanner(docs)).select(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every row to a sequence. Upsampled documents are packed once per copy."""
    return recipe.packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, checkpointing each to the shared folder."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_folder(stage(spark, docs, sf_dir))
    return docs

"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.mixing import MixPlanner, Mix
from tripflow.llm.packing import pack_pieces
from tripflow.llm.tokenization import token_pieces
from tripflow.llm.toxicity import ToxicityModel, train_toxicity_model
from tripflow.llm.url_filter import Rule
from tripflow.operators.frames import broadcast_if_small

SOURCE_WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
QUERY_EVERY = 50
NUM_NEIGHBOURS = 5
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(planner: MixPlanner) -> Mix:
    """Plan a mix, assigning weights round-robin to the sources sorted by name (nulls last)."""
    sources = sorted(planner.sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle(SOURCE_WEIGHTS)))
    (mix,) = planner.plan(weights, [sum(planner.sizes.values())], MAX_PASSES)
    return mix


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the model on three quarters of the labels, holding out the rest for evaluation."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", "toxic")
    )
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_toxicity_model(texts.join(broadcast_if_small(labels), "doc_id"))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces with a checksum in place of their token ids. ``tokenizer_dir`` must
    be a local directory and defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).absolute()
    pieces = token_pieces(
        documents, f"file:{tokenizer_path}", SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2

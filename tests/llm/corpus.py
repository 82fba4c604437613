"""Helpers for building small test corpora. All texts, insults and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.frames import create_small_frame

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE\n",
    "Ünï\u00a0côde \u2028 İß K 😀\x00 x\r\n\r\ny  z ",
    "x" * 20_000,
]

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = """key row size rank count score margin draw target copies digest template words line
    leaf form tokens kept n_words licenses host path label length ids piece offset""".split()


def random_text(
    n_words: int, seed: int, syllables: str = "ba de fi go ku la me ni po ru sa te"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return (
        " ".join(
            "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
        )
        + "."
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return create_small_frame(spark, records, DOCUMENT_COLUMNS)


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide or need quoting, each set to the literal ``extra``."""
    names = [
        name
        for name in [*_CONFLICTING_COLUMNS, "a.b", "N_Links"]
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, F.lit("extra")))

"""ASCII-only string normalization, so that Unicode look-alike characters stay distinct."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_base_number(column: str) -> Column:
    """Trim surrounding spaces from a base number and convert it to uppercase."""
    return F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)


def valid_base_number(column: str) -> Column:
    """Return the normalized base number if it is a letter followed by digits, otherwise null."""
    return F.when(
        F.col(column).rlike(r"\A *[A-Za-z][0-9]+ *\z"), normalize_base_number(column)
    )

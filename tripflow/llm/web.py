"""Column expressions for parsing URLs and extracting visible text from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.llm.columns import lower_ascii, null_to_empty

_ADDRESS = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[!/?a-z][^<>]*+>)|&#?\w{1,8};"


def url_host() -> Column:
    """Extract the ASCII-lowercased host after the first ``://`` in ``url``, or an empty string."""
    return lower_ascii(F.regexp_extract(null_to_empty("url"), _ADDRESS, 1))


def url_path() -> Column:
    """Extract the path from ``url``, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty("url"), _ADDRESS, 2)


def extract_visible_text() -> Column:
    """Strip tags, comments, scripts, styles and entities from the ``html`` column."""
    return F.regexp_replace(null_to_empty("html"), _MARKUP, " ")

"""Text column expressions, and helpers for adding result columns to a DataFrame of any schema."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` items, in order."""
    num_windows = F.size(items) - (window_size - 1)
    mapped = F.transform(
        F.sequence(F.lit(1), num_windows),
        lambda start: func(F.slice(items, start, window_size)),
    )
    return F.when(num_windows > 0, mapped).otherwise(F.array())


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it at each
    reference, which inside a higher-order function means once per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def document_key() -> Column:
    """Build a join key that handles null or duplicate ids. Duplicate rows share the same key."""
    return make_struct(
        doc_id=F.col("doc_id"), text_hash=F.xxhash64(null_to_empty("text"))
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns of the same name."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_col)
    fields = {
        name: F.col(temp_name)[name]
        for name in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_name)


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup_df`` and add the struct fields returned by ``build_fields`` as columns.

    ``build_fields`` receives the matching lookup row as a struct, or null if there is no match.
    ``lookup_df`` must be unique on its ``key`` column.
    """
    key_name = temp_column_name()
    entry_name = temp_column_name()
    value_columns = [name for name in lookup_df.columns if name != "key"]
    entries = lookup_df.select(
        F.col("key").alias(key_name), F.struct(*value_columns).alias(entry_name)
    )
    # Compute the key before the join so Spark can prune unused text columns from the shuffle.
    joined = df.withColumn(key_name, join_key).join(entries, key_name, "left")
    return with_struct_fields(joined, build_fields(F.col(entry_name))).drop(
        key_name, entry_name
    )


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"

"""Detect hot keys that have too many rows to process in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 4096

# A key is hot if it exceeds both this fraction of an average task's rows and the minimum row count.
_HOT_TASK_SHARE = 0.1
_MIN_HOT_ROWS = 10_000


def in_hot_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching hot keys and the few keys that share a hash bucket with one.

    Triggers a scan of the key columns. Rows are counted by bucket, so neither the shuffle nor the
    collected result grows with key cardinality.
    """
    bucket = F.pmod(F.xxhash64(*keys), _BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = total_rows / _BUCKETS + max(
        _HOT_TASK_SHARE * total_rows / num_tasks, _MIN_HOT_ROWS
    )
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )

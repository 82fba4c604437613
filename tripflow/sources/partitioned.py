"""Partitioned Parquet tables that can be safely rewritten from their own data.

Spark's partition overwrite deletes a partition before it moves the new one in. A crash in between
is harmless if the source can be reread, but loses data when the partition itself was the source,
as in a merge or a compaction. It also cannot empty a partition. This module stages new partitions
first and records the planned swap in a journal, so the next writer can finish an interrupted swap.

These directories sit alongside the partitions and are hidden from readers:

* ``_drafts``: staged partitions being written or validated;
* ``_journal``: the pending swap, and a commit marker for each completed one;
* ``_retired``: previous partition versions, in one numbered directory per swap.

Previous versions are retained until they are expired, either on request or, if the session sets
``spark.tripflow.keepVersions``, after every swap. A run deletes only the versions that it wrote and
replaced itself. Versions from earlier runs are reported and left to the storage retention policy.

A table supports one writer at a time, and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import Columns, columns_to_ddl, quote_identifier
from tripflow.filesystem import Location, ScratchFolder
from tripflow.operators.frames import create_small_frame

Partition = tuple
"""Values of the partition columns, or a prefix of them, matched by string representation."""

KEEP_VERSIONS_SETTING = "spark.tripflow.keepVersions"

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class UnfinishedSwapError(RuntimeError):
    """Raised when a partition swap is pending, so a read could return incomplete data."""


@dataclass(frozen=True)
class PartitionVersion:
    """A stored version of a partition. ``age`` is the number of newer stored versions."""

    partition: Partition
    age: int
    folder: Location


@dataclass(frozen=True)
class ExpiryResult:
    """Expired versions that were deleted, and those skipped because an earlier run wrote them."""

    removed: list[PartitionVersion]
    removed_bytes: int
    left: list[PartitionVersion]


@dataclass(frozen=True)
class PartitionedTable:
    folder: Location
    columns: Columns
    partition_by: Sequence[str]
    compression: str = "snappy"

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A missing table reads as empty."""
        self.require_whole()
        if partitions is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [
                (self.folder / subdir).path for subdir in self._subfolders(partitions)
            ]
        if not paths:
            return create_small_frame(self.folder.spark, [], self.columns)
        reader = self.folder.spark.read.schema(columns_to_ddl(self.columns))
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .select(*self._names)
        )

    def require_whole(self) -> None:
        """Raise if a swap is pending. Call this before any read that bypasses :meth:`read`."""
        if self._pending.exists():
            raise UnfinishedSwapError(
                f"let the writer of {self.folder.path} finish, or restart it"
            )

    def partitions(self) -> list[Partition]:
        return list(self._stored(len(self.partition_by)))

    def partition_folders(self) -> dict[Partition, Location]:
        subdirs = self._stored(len(self.partition_by))
        return {
            partition: self.folder / subdir for partition, subdir in subdirs.items()
        }

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        distinct_df = df.select(*self.partition_by).distinct()
        strings_df = distinct_df.select(
            *[F.col(name).cast("string") for name in self.partition_by]
        )
        return [tuple(row) for row in strings_df.collect()]

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are written in parallel."""
        return df.hint("rebalance", *self.partition_by)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and empty any listed ones that have no rows.

        Here and in :meth:`merge`, ``label`` is an idempotency key: the write applies at most once.
        """
        if label and self.has_published(label):
            return
        with self.draft(df) as staging_table:
            self.publish(staging_table, emptying=partitions, label=label)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn(existing rows, changes_df)``."""
        self.recover()
        if label and self.has_published(label):
            return
        affected_partitions = self.partitions_of(changes_df)
        merged_df = merge_fn(self.read(affected_partitions), changes_df)
        self.overwrite(self.grouped(merged_df), affected_partitions, label)

    @contextmanager
    def draft(self, df: DataFrame) -> Iterator[PartitionedTable]:
        """Write ``df`` to a staging table hidden from readers, to be validated and published."""
        self.recover()
        staging_dir = ScratchFolder(self.folder / "_drafts")
        try:
            writer = df.select(*self._names).write.partitionBy(*self.partition_by)
            writer.parquet(
                staging_dir.path, mode="append", compression=self.compression
            )
            yield replace(self, folder=staging_dir)
        finally:
            if not self._pending.exists():
                staging_dir.remove()

    def publish(
        self,
        staging_table: PartitionedTable,
        only: Iterable[Partition] | None = None,
        emptying: Iterable[Partition] = (),
        label: str | None = None,
    ) -> None:
        """Swap in all staged partitions, or just those listed in ``only``."""
        staged_subdirs = staging_table._subfolders(only)
        for subdir in staged_subdirs:
            (staging_table.folder / subdir).mark_as_own()
        swap_ids = [
            int(swap_dir.name[5:]) for swap_dir in self.folder.glob("_retired/swap-*")
        ]
        swap = {
            "retired": f"swap-{max(swap_ids, default=0) + 1:010d}",
            "draft": staging_table.folder.name,
            "label": label or staging_table.folder.name,
            "install": staged_subdirs,
            "empty": sorted(set(self._subfolders(emptying)) - set(staged_subdirs)),
        }
        journal_entry = staging_table.folder / "_swap"
        journal_entry.write_line(json.dumps(swap))
        journal_entry.move_to(self._pending)
        self._finish(swap)
        if keep := self.folder.spark.conf.get(KEEP_VERSIONS_SETTING, None):
            self.expire(int(keep))

    def versions(self) -> list[PartitionVersion]:
        """List the current and retained previous versions of every partition, newest first.
        The last version of an emptied partition has age 1, as if it had been replaced.
        """
        self.require_whole()
        versions, ages = [], Counter()
        for folder in [self.folder, *reversed(self.folder.glob("_retired/*"))]:
            partition_dirs = replace(self, folder=folder).partition_folders()
            if folder is not self.folder:
                ages.update(partition_dirs.keys())
            versions += [
                PartitionVersion(key, ages[key], path)
                for key, path in partition_dirs.items()
            ]
        return versions

    def expire(self, keep: int) -> ExpiryResult:
        """Delete all but the ``keep`` newest previous versions of each partition, oldest first.

        Current files are never touched, so an interrupted call can safely be retried.
        """
        if keep < 0:
            raise ValueError(
                "the number of replaced versions to keep cannot be negative"
            )
        self.recover()
        expired = [
            version for version in reversed(self.versions()) if version.age > keep
        ]
        removed, removed_bytes, skipped = [], 0, []
        for version in expired:
            if version.folder.is_own():
                removed.append(version)
                removed_bytes += version.folder.size()
                version.folder.remove_own()
            else:
                skipped.append(version)
        for swap_dir in self.folder.glob("_retired/*"):
            if swap_dir.is_own() and not replace(self, folder=swap_dir).partitions():
                swap_dir.remove_own()
        return ExpiryResult(removed, removed_bytes, skipped)

    def recover(self) -> None:
        """Complete any interrupted swap. Writers call this before they read."""
        if self._pending.exists():
            self._finish(json.loads(self._pending.first_line()))

    def has_published(self, label: str) -> bool:
        """Complete any interrupted swap, then return whether the labelled write was committed."""
        self.recover()
        return self._receipt(label).exists()

    @property
    def _names(self) -> list[str]:
        return [quote_identifier(name) for name in self.columns]

    @property
    def _pending(self) -> Location:
        return self.folder / "_journal/pending"

    def _receipt(self, label: str) -> Location:
        return self.folder / f"_journal/{label}.done"

    def _finish(self, swap: dict) -> None:
        staging_dir = self.folder / f"_drafts/{swap['draft']}"
        retired_dir = self.folder / f"_retired/{swap.get('retired', swap['draft'])}"

        def retire_partition(subdir: str) -> None:
            current_partition = self.folder / subdir
            if current_partition.exists():
                if not retired_dir.exists():
                    retired_dir.mark_as_own()
                current_partition.move_to(retired_dir / subdir)

        for subdir in swap["install"]:
            staged_partition = staging_dir / subdir
            if staged_partition.exists():
                retire_partition(subdir)
                staged_partition.move_to(self.folder / subdir)
        for subdir in swap["empty"]:
            retire_partition(subdir)
        self._pending.move_to(self._receipt(swap["label"]))

    def _subfolders(self, partitions: Iterable[Partition] | None) -> list[str]:
        """Return relative paths of existing partitions, optionally limited to ``partitions``."""
        if partitions is None:
            return list(self._stored(len(self.partition_by)).values())
        requested = {
            tuple(None if v is None else str(v) for v in values)
            for values in partitions
        }
        depths = {len(values) for values in requested}
        existing = (entry for depth in depths for entry in self._stored(depth).items())
        return [path for values, path in existing if values in requested]

    def _stored(self, depth: int) -> dict[Partition, str]:
        subdirs = {}
        for leaf in self.folder.glob(
            "/".join(f"{name}=*" for name in self.partition_by[:depth])
        ):
            segments = leaf.path.split("/")[-depth:]
            raw_values = [unquote(segment.partition("=")[2]) for segment in segments]
            values = tuple(
                None if value == _NULL_FOLDER else value for value in raw_values
            )
            subdirs[values] = "/".join(segments)
        return subdirs

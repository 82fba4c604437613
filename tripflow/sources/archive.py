"""Deliveries archived in two tables: one row per file, and one row per data line."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import get_feed_by_name
from tripflow.filesystem import Location
from tripflow.operators.frames import broadcast_if_small, create_small_frame
from tripflow.session import run_concurrently
from tripflow.sources.csv_lines import CsvLines
from tripflow.sources.deliveries import Delivery

FILE_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "service": "string",
    "file_month": "date",
    "header_line": "string",
}
LINE_COLUMNS = {"line_id": "bigint", "file_id": "bigint", "line_text": "string"}

_PARTS_PER_CORE = 3
_MIN_LINES_PER_PART = 5_000
_MAX_LINES_PER_PART = 2_000_000


@dataclass(frozen=True)
class LineArchive:
    files: DataFrame
    lines: DataFrame

    @cached_property
    def deliveries(self) -> list[Delivery]:
        """The deliveries ordered by ``file_id``. Collects only file metadata to the driver."""
        return [
            Delivery(
                f.file_id,
                f.file_name,
                get_feed_by_name(f.service),
                f.file_month,
                f.header_line,
            )
            for f in sorted(self.files.collect(), key=lambda file: file.file_id)
        ]

    def open(self, deliveries: Sequence[Delivery]) -> CsvLines:
        return CsvLines(self._lines_of(deliveries), deliveries)

    def restore(
        self, deliveries: Sequence[Delivery], folder: Location
    ) -> list[Delivery]:
        """Write deliveries as CSV with headers, gzipped if the file name ends in ``.gz``.

        Each delivery becomes a directory of part files, so that large ones can be written and
        read in parallel.
        """
        line_counts = dict(
            self._lines_of(deliveries).groupBy("file_id").count().collect()
        )
        cores = folder.spark.sparkContext.defaultParallelism
        target_lines = sum(line_counts.values()) // (_PARTS_PER_CORE * cores)
        lines_per_part = min(
            max(target_lines, _MIN_LINES_PER_PART), _MAX_LINES_PER_PART
        )
        part_counts: dict[str, dict[Delivery, int]] = {}
        for delivery in deliveries:
            num_parts = math.ceil(line_counts.get(delivery.file_id, 1) / lines_per_part)
            part_counts.setdefault(_codec(delivery), {})[delivery] = num_parts
        run_concurrently(
            folder.spark,
            [
                partial(self._write, part_counts[c], folder / c, codec=c)
                for c in part_counts
            ],
        )
        return [
            replace(
                delivery,
                location=folder / f"{_codec(delivery)}/file_id={delivery.file_id}",
            )
            for delivery in deliveries
        ]

    def _lines_of(self, deliveries: Sequence[Delivery]) -> DataFrame:
        return self.lines.filter(F.col("file_id").isin([d.file_id for d in deliveries]))

    def _write(
        self, part_counts: Mapping[Delivery, int], folder: Location, codec: str
    ) -> None:
        """Write each part file in its own task, sorting the header before the data lines."""
        task_ranges, num_tasks = [], 0
        for delivery, num_parts in part_counts.items():
            task_ranges.append(
                (delivery.file_id, delivery.header, num_tasks, num_parts)
            )
            num_tasks += num_parts
        columns = {
            "file_id": "bigint",
            "header": "string",
            "first_task": "int",
            "parts": "int",
        }
        task_ranges_df = create_small_frame(folder.spark, task_ranges, columns)
        headers_df = task_ranges_df.selectExpr(
            "file_id",
            "header AS line_text",
            "explode(sequence(first_task, first_task + parts - 1)) AS task",
        )
        lines_df = self._lines_of(list(part_counts)).join(
            broadcast_if_small(task_ranges_df), "file_id"
        )
        (
            lines_df.selectExpr(
                *LINE_COLUMNS, "first_task + pmod(hash(line_id), parts) AS task"
            )
            .unionByName(headers_df, allowMissingColumns=True)
            .repartitionById(num_tasks, "task")
            .sortWithinPartitions("file_id", F.asc_nulls_first("line_id"))
            .select("file_id", "line_text")
            .write.partitionBy("file_id")
            .option("maxRecordsPerFile", 0)
            .text(folder.path, compression=codec)
        )


def _codec(delivery: Delivery) -> str:
    return "gzip" if delivery.file_name.endswith(".gz") else "uncompressed"

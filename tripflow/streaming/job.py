"""Base class and shared helpers for the streaming jobs.

Trips arrive months late, and faulty clocks date some of them decades ahead, so any watermark would
drop valid rows. Without one, Spark's state store would hold the full history on the executors. The
jobs keep their state in partitioned tables instead, and each micro-batch reads only the partitions
it affects. Each write is labelled with its batch ID, which makes replaying a batch idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.feeds import Columns, columns_to_ddl
from tripflow.filesystem import Location, create_scratch_folder
from tripflow.operators.frames import cached, union_by_name
from tripflow.session import run_concurrently
from tripflow.sources.partitioned import PartitionedTable

Inputs = Mapping[Hashable, DataFrame]


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoint in ``folder`` and resumes on restart."""

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def prepare(self, inputs: Inputs) -> DataFrame:
        """Combine the input streams using stateless transformations."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with a micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from storage."""

    def start(
        self, streams: Inputs, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(streams)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, streams: Inputs) -> None:
        """Block until all available data is processed, stopping the query if interrupted."""
        query = self.start(streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def format_batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def upsert_totals(
    table: PartitionedTable, changes_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's measures to the stored totals by key, deleting rows with all-zero totals."""
    group_columns = [*keys, *table.partition_by]
    measures = [name for name in table.columns if name not in group_columns]

    def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in measures]
        totals_df = (
            existing_df.unionByName(new_df).groupBy(*group_columns).agg(*sum_exprs)
        )
        return totals_df.filter(" OR ".join(f"{name} != 0" for name in measures))

    with cached(changes_df):
        table.merge(changes_df, merge_totals, format_batch_label(batch_id))


def read_parquet_stream(
    folder: Location, columns: Columns, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream Parquet files from a folder recursively, regardless of their modification time."""
    return (
        folder.spark.readStream.schema(columns_to_ddl(columns))
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=batch_bytes,
            maxFileAge="36500d",
        )
        .parquet(folder.path)
    )


def replay(
    job: StreamJob, tables: Inputs, arrival: str, num_chunks: int = 3
) -> DataFrame:
    """Replay stored tables through a streaming job, as in a backfill, and return its result.

    Rows are split into chunks by ranges of ``arrival``, the column identifying their source file.
    The job stops after each chunk and resumes from its checkpoint for the next.
    """
    arrivals_df = union_by_name(df.select(arrival) for df in tables.values()).distinct()
    arrivals = sorted(row[arrival] for row in arrivals_df.collect())
    boundaries = {
        arrivals[len(arrivals) * chunk // num_chunks]
        for chunk in range(1, num_chunks)
        if arrivals
    }
    chunk_index = sum(
        ((F.col(arrival) >= boundary).cast("int") for boundary in boundaries), F.lit(0)
    )

    def stage_input(df: DataFrame, staging_dir: Location) -> DataFrame:
        df.withColumn("wave", chunk_index).write.partitionBy("wave").parquet(
            (staging_dir / "waiting").path
        )
        (staging_dir / "inbox").make_folder()
        return read_parquet_stream(staging_dir / "inbox", dict(df.dtypes))

    with create_scratch_folder(job.folder.spark) as folder:
        staging_dirs = [folder / str(i) for i in range(len(tables))]
        staging_jobs = [
            partial(stage_input, *pair) for pair in zip(tables.values(), staging_dirs)
        ]
        streams = dict(zip(tables, run_concurrently(folder.spark, staging_jobs)))
        for chunk in range(len(boundaries) + 1):
            for staging_dir in staging_dirs:
                for chunk_dir in staging_dir.glob(f"waiting/wave={chunk}"):
                    chunk_dir.move_to(staging_dir / f"inbox/{chunk}")
            job.catch_up(streams)
    return job.read()

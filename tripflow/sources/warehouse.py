"""Parquet tables and views in a single Spark catalog database."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import Columns, columns_to_ddl
from tripflow.filesystem import Location, create_scratch_folder
from tripflow.session import advisory_partition_bytes, setting


class Warehouse:
    """A catalog database whose tables are stored in subfolders of ``folder``.

    Every table has an explicit path, so files left by an interrupted run, or by a session
    whose catalog was not persisted, never block the next run.
    """

    def __init__(self, folder: Location, database: str):
        self.spark = folder.spark
        self.folder = folder
        self.database = database
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} "
            f"LOCATION {_quote_string_literal(folder.qualified)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse whose files last as long as the Spark application."""
        folder = create_scratch_folder(spark)
        return cls(folder, f"tripflow_{folder.name}")

    def name(self, table: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def models(self) -> list[str]:
        """Return the names of all non-temporary tables and views."""
        tables = self.spark.catalog.listTables(self.database)
        return [table.name for table in tables if not table.isTemporary]

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table and read it back."""
        df.write.saveAsTable(
            self.name(table),
            format="parquet",
            mode="overwrite",
            partitionBy=partition_by,
            path=(self.folder / table).qualified,
            partitionOverwriteMode="static",
        )
        return self.read(table)

    def replace_partitioned(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        add_columns: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Like :meth:`replace`, but rebalance by the partition column before writing.

        A small partition is written as one file, while a large one is split across tasks.
        ``add_columns`` runs after the shuffle, so the columns it adds are not shuffled.
        """
        rebalanced_df = df.hint("rebalance", partition_by)
        return self._replace_shuffled(
            table,
            add_columns(rebalanced_df) if add_columns else rebalanced_df,
            partition_by,
        )

    def replace_clustered(
        self, table: str, df: DataFrame, partition_by: str, cluster_by: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`replace`, but sort every file by ``cluster_by``.

        A small partition is written as one file. A large one is range-partitioned on all clustering
        columns, so a skewed value in the first column can span several files.
        """
        is_large = _in_large_partition(df, partition_by)
        repartitioned_df = df.repartitionByRange(
            partition_by, F.when(is_large, F.struct(*cluster_by))
        )
        clustered_df = repartitioned_df.sortWithinPartitions(partition_by, *cluster_by)
        return self._replace_shuffled(table, clustered_df, partition_by)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if it does not exist."""
        self.create_if_absent(table, dict(df.dtypes))
        columns = dict(self.read(table).dtypes)
        if dict(df.dtypes) != columns:
            raise ValueError(
                f"{table} has the columns {columns}, not {dict(df.dtypes)}"
            )
        # With Hadoop's fixed attempt ID, this job would also commit files left by a killed job.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.parquet((self.folder / table).path, mode="append")
        self.spark.catalog.refreshTable(self.name(table))

    def create_if_absent(
        self, table: str, columns: Columns, partition_by: str | None = None
    ) -> None:
        """Create a table if it does not exist, registering any files already in its folder."""
        if self.spark.catalog.tableExists(self.name(table)):
            return
        folder = self.folder / table
        folder.make_folder()
        ddl_clauses = ""
        if partition_by:
            ddl_clauses = f"PARTITIONED BY ({partition_by}) OPTIONS (partitionOverwriteMode 'dynamic')"
        self._declare(table, columns, folder, ddl_clauses)
        if partition_by and folder.glob(f"{partition_by}=*"):
            self.spark.catalog.recoverPartitions(self.name(table))

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``.

        The table must have been created by :meth:`create_if_absent`.
        """
        df.select(*self.read(table).columns).write.insertInto(
            self.name(table), overwrite=True
        )

    def empty_partition(self, table: str, column: str, value: str) -> None:
        name = self.name(table)
        nulls = ", ".join(
            "NULL" for col_name in self.read(table).columns if col_name != column
        )
        partition = f"{_quote_identifier(column)} = {_quote_string_literal(value)}"
        self.spark.sql(
            f"INSERT OVERWRITE {name} PARTITION ({partition}) SELECT {nulls} LIMIT 0"
        )

    def register_external(
        self, table: str, location: Location, columns: Columns
    ) -> str:
        """Register Parquet files under a path as an external table; return its qualified name."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self._declare(table, columns, location, "OPTIONS (recursiveFileLookup 'true')")
        return self.name(table)

    def publish_view(self, view: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def _replace_shuffled(
        self, table: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        # AQE would coalesce a small dataset into one task, which is slow when writing many files.
        with setting(
            self.spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
        ):
            return self.replace(table, df, partition_by)

    def _declare(
        self, table: str, columns: Columns, location: Location, ddl_clauses: str
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({columns_to_ddl(columns)}) USING parquet {ddl_clauses} "
            f"LOCATION {_quote_string_literal(location.qualified)}"
        )


def _in_large_partition(df: DataFrame, column: str) -> Column:
    """Return a predicate for rows in partitions estimated to exceed the advisory partition size."""
    advisory_bytes = advisory_partition_bytes(df.sparkSession)
    partition_hash = F.xxhash64(column)
    counts_df = df.groupBy(partition_hash.alias("partition")).count()
    large_df = counts_df.filter(
        F.col("count") * df._jdf.schema().defaultSize() > advisory_bytes
    )
    return partition_hash.isin([row.partition for row in large_df.collect()])


def _quote_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return f"`{name}`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import quote_identifier
from tripflow.session import is_local

URL_SETTING = "spark.tripflow.jdbc.url"
CONNECTIONS_SETTING = "spark.tripflow.jdbc.connections"

_LOAD_ATTEMPTS = 3
_TABLE_NAME = re.compile(r"(?:[A-Za-z]\w*\.)?[A-Za-z]\w*", re.ASCII)
# SQLSTATE codes for "table not found" in Derby, PostgreSQL, MySQL and H2, Db2 and SQL Server.
_NO_SUCH_TABLE = {"42X05", "42Y07", "42P01", "42S02", "42704", "S0002"}

# Derby converts full timestamps through the JVM time zone, so convert date and time separately.
_STANDARD_SQL = {
    "rename": "ALTER TABLE {0} RENAME TO {1}",
    "time_as_text": (
        "CAST(CAST({0} AS DATE) AS VARCHAR(10)) || ' ' || CAST(CAST({0} AS TIME) AS VARCHAR(15))"
    ),
    "text_as_time": "CAST({0} AS TIMESTAMP)",
}
_DERBY_SQL = _STANDARD_SQL | {
    "rename": "RENAME TABLE {0} TO {1}",
    "text_as_time": (
        "TIMESTAMP(SUBSTR(CAST({0} AS CHAR(26)), 1, 10), SUBSTR(CAST({0} AS CHAR(26)), 12, 8))"
    ),
}

# Derby cannot store NaN or infinities, so they are encoded as these sentinel values.
_NON_FINITE_SENTINELS = {
    "NaN": "1.7976931348623101E308",
    "Infinity": "1.7976931348623111E308",
    "-Infinity": "-1.7976931348623111E308",
}


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` holds JDBC options such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_batch: int = 10_000
    rows_per_reader: int = 100_000

    def append(self, table: str, df: DataFrame) -> None:
        """Atomically append rows to a table, creating it if it does not exist.

        Tasks commit independently, and a task lost just after its commit is retried, which can
        duplicate rows. So rows go to a staging table that is promoted only if its row count matches.
        """
        _validate_table_name(table)
        expected_count = df.count()
        output_df = _cast_columns(df, _timezone_sensitive_columns(df), "string")
        writer = output_df.write.options(
            batchsize=self.rows_per_batch, numPartitions=self.connections
        )
        with self._statement(df.sparkSession) as statement:
            for _ in range(_LOAD_ATTEMPTS):
                staging_table = unique_table_name(table)
                try:
                    writer.jdbc(self.url, staging_table, properties=self._options)
                    if _row_count(statement, staging_table) == expected_count:
                        self._hand_over(statement, staging_table, table, like=df)
                        return
                finally:
                    if _table_exists(statement, staging_table):
                        statement.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{_LOAD_ATTEMPTS} loads in a row did not give {table} {expected_count} rows"
        )

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, optionally in parallel by ranges of the timestamp column ``split_by``."""
        _validate_table_name(table)
        predicates = self._time_ranges(spark, table, split_by) if split_by else None
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )
        if not (timestamp_cols := _timezone_sensitive_columns(df)):
            return df
        query = f"(SELECT {self._select_list(df, 'time_as_text')} FROM {table}) as_text"
        text_df = spark.read.jdbc(
            self.url, query, predicates=predicates, properties=self._options
        )
        return _cast_columns(text_df, timestamp_cols, "timestamp_ntz")

    @property
    def _options(self) -> dict[str, str]:
        defaults = {"preferTimestampNTZ": "true", "fetchsize": str(self.rows_per_batch)}
        return {**defaults, **self.properties}

    @property
    def _sql(self) -> dict[str, str]:
        return _DERBY_SQL if self.url.startswith("jdbc:derby:") else _STANDARD_SQL

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement on a connection from Spark's own connection factory."""
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                self.url, "unused", spark._jvm.PythonUtils.toScalaMap(self._options)
            )
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection.createStatement()

    def _hand_over(
        self, statement: JavaObject, staging_table: str, table: str, like: DataFrame
    ) -> None:
        """Promote staged rows in one statement, renaming the table instead of copying if possible."""
        if _timezone_sensitive_columns(like) or _table_exists(statement, table):
            like.limit(0).write.jdbc(
                self.url, table, mode="append", properties=self._options
            )
            columns = ", ".join(
                map(self._dialect(like.sparkSession).quoteIdentifier, like.columns)
            )
            select_list = self._select_list(like, "text_as_time")
            statement.execute(
                f"INSERT INTO {table} ({columns}) SELECT {select_list} FROM {staging_table}"
            )
        else:
            statement.execute(
                self._sql["rename"].format(staging_table, table.rpartition(".")[2])
            )

    def _select_list(self, like: DataFrame, conversion: str) -> str:
        quote = self._dialect(like.sparkSession).quoteIdentifier
        timestamp_cols = _timezone_sensitive_columns(like)
        return ", ".join(
            (
                f"{self._sql[conversion].format(column)} AS {column}"
                if name in timestamp_cols
                else column
            )
            for name, column in zip(like.columns, map(quote, like.columns))
        )

    def _time_ranges(
        self, spark: SparkSession, table: str, column: str
    ) -> list[str] | None:
        """Build index-friendly range predicates that split a table into similarly sized partitions.

        Equal strides between the min and max timestamp would be skewed, because a few bad
        timestamps stretch that range over decades. Instead, the database counts rows per day, and
        per second for any day that exceeds half the target partition size.
        """
        time_col = self._dialect(spark).quoteIdentifier(column)

        def to_timestamp_sql(text: str) -> str:
            return self._sql["text_as_time"].format(f"'{text}'")

        def count_by_bucket(
            sql_type: str, prefix_len: int, predicate: str
        ) -> list[tuple[str, int]]:
            bucket_expr = f"CAST(CAST({time_col} AS {sql_type}) AS VARCHAR(30))"
            clauses = f"FROM {table} WHERE {predicate} GROUP BY {bucket_expr}"
            query = f"(SELECT {bucket_expr} AS v, COUNT(*) AS n {clauses}) counted"
            counts_df = spark.read.jdbc(self.url, query, properties=self._options)
            buckets_df = counts_df.groupBy(F.substring("v", 1, prefix_len)).agg(
                F.sum("n").cast("bigint")
            )
            return sorted(buckets_df.collect())

        daily_counts = count_by_bucket("DATE", 10, f"{time_col} IS NOT NULL")
        total_rows = sum(row_count for _, row_count in daily_counts)
        target_rows = max(
            self.rows_per_reader, math.ceil(total_rows / self.connections)
        )
        bounds, partition_rows = [], 0
        for day, day_rows in daily_counts:
            time_counts = [("00:00:00", day_rows)]
            if day_rows > target_rows / 2:
                start = to_timestamp_sql(f"{day} 00:00:00")
                end = to_timestamp_sql(f"{day} 23:59:59")
                time_counts = count_by_bucket(
                    "TIME", 8, f"{time_col} BETWEEN {start} AND {end}"
                )
            for time_of_day, row_count in time_counts:
                if partition_rows >= target_rows:
                    bounds.append(to_timestamp_sql(f"{day} {time_of_day}"))
                    partition_rows = 0
                partition_rows += row_count
        if not bounds:
            return None
        inner_ranges = [
            f"{time_col} >= {low} AND {time_col} < {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"{time_col} < {bounds[0]} OR {time_col} IS NULL",
            *inner_ranges,
            f"{time_col} >= {bounds[-1]}",
        ]


class EmbeddedDatabase(Database):
    """Spark's bundled Derby, in memory. For local runs only, as other processes cannot access it."""

    @classmethod
    def create(cls, spark: SparkSession) -> EmbeddedDatabase:
        # By default, Derby writes its log to the working directory.
        log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark._jvm.java.lang.System.getProperties().putIfAbsent(*log_property)
        # Derby stores strings as CLOBs, which it cannot compare, so disable predicate pushdown.
        # Concurrent writers block each other, making eight connections slower than four.
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        return cls(
            url, {"pushDownPredicate": "false"}, connections=4, rows_per_batch=500
        )

    def append(self, table: str, df: DataFrame) -> None:
        super().append(table, _replace_double_values(df, _NON_FINITE_SENTINELS))

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        originals = {
            sentinel: value for value, sentinel in _NON_FINITE_SENTINELS.items()
        }
        return _replace_double_values(super().read(spark, table, split_by), originals)


def session_database(spark: SparkSession) -> Database:
    """Return the session's configured database, defaulting to a new embedded one in local mode."""
    if url := spark.conf.get(URL_SETTING, None):
        credentials = {
            k: spark.conf.get(f"spark.tripflow.jdbc.{k}", None)
            for k in ("user", "password")
        }
        database = Database(
            url, {name: value for name, value in credentials.items() if value}
        )
    elif is_local(spark):
        database = EmbeddedDatabase.create(spark)
    else:
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    connections = spark.conf.get(CONNECTIONS_SETTING, None) or database.connections
    return replace(database, connections=int(connections))


def _validate_table_name(table: str) -> None:
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"{table!r} is not a name of letters, digits and underscores")


def _cast_columns(df: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(quote_identifier(name)).cast(dtype) for name in columns}
    )


def _timezone_sensitive_columns(df: DataFrame) -> list[str]:
    """Return timestamp columns to transfer as strings, as JDBC shifts them by the JVM time zone."""
    zone = df.sparkSession._jvm.java.time.ZoneId.systemDefault().normalized()
    return (
        []
        if zone.getId() == "Z"
        else [c for c, dtype in df.dtypes if dtype == "timestamp_ntz"]
    )


def _table_exists(statement: JavaObject, table: str) -> bool:
    try:
        statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() in _NO_SUCH_TABLE:
            return False
        raise
    return True


def _row_count(statement: JavaObject, table: str) -> int:
    with closing(statement.executeQuery(f"SELECT COUNT(*) FROM {table}")) as result:
        result.next()
        return result.getLong(1)


def _replace_double_values(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    cases = " ".join(
        f"WHEN double('{old}') THEN double('{new}')"
        for old, new in replacements.items()
    )
    double_cols = {
        name: quote_identifier(name) for name, dtype in df.dtypes if dtype == "double"
    }
    exprs = {
        name: F.expr(f"CASE {c} {cases} ELSE {c} END")
        for name, c in double_cols.items()
    }
    return df.withColumns(exprs)

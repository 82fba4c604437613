"""Declarative data quality checks on model columns, reported as pass, warn or error."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import starmap
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import GREEN, TAXI_FEEDS, Feed
from tripflow.filesystem import Location, materialize, create_scratch_folder
from tripflow.functions.macros import PAYMENT_TYPES
from tripflow.operators.frames import (
    broadcast_if_small,
    create_small_frame,
    union_by_name,
)
from tripflow.plans.star_schema import STAGING_VIEWS, ZONE_LOOKUP
from tripflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Models = Callable[[str], DataFrame]
"""A function that reads a model by name, such as ``Warehouse.read``."""

PASS, WARN, ERROR = "pass", "warn", "error"


class DataQualityError(RuntimeError):
    """Raised when a check with severity ``error`` fails."""


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. By default, each flagged row counts as one failure."""

    model: str
    column: str
    severity: str

    name: ClassVar[str]
    copies_to_fail: ClassVar[int | None] = None
    """If set, count one failure per distinct value that is flagged at least this many times."""

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )

    def flag(self, rows: DataFrame, flag_column: str, read_model: Models) -> DataFrame:
        """Add a boolean column named ``flag_column``, leaving the rows otherwise unchanged."""
        raise NotImplementedError

    def violations(self, read_model: Models) -> DataFrame:
        """Return the failing rows or, for value-level checks, each failing value and its count."""
        return self.failures_among(self._flagged(read_model))

    def failures_among(self, flagged_rows: DataFrame) -> DataFrame:
        if self.copies_to_fail is None:
            return flagged_rows
        return (
            flagged_rows.groupBy(self.column)
            .count()
            .filter(F.col("count") >= self.copies_to_fail)
        )

    def failing_rows(self, read_model: Models) -> DataFrame:
        """Return the rows that caused the failures, with all their columns."""
        return self._flagged(read_model)

    def columns_read(self) -> list[tuple[str, str]]:
        """Return the (model, column) pairs that the check reads."""
        return [(self.model, self.column)]

    def _flagged(self, read_model: Models) -> DataFrame:
        return (
            self.flag(read_model(self.model), "_flag", read_model)
            .filter("_flag")
            .drop("_flag")
        )


@dataclass(frozen=True)
class NotNull(Check):
    name = "not_null"

    def flag(self, rows: DataFrame, flag_column: str, read_model: Models) -> DataFrame:
        return rows.withColumn(flag_column, F.col(self.column).isNull())


@dataclass(frozen=True)
class Unique(Check):
    """Check that a column has no duplicate values. Nulls are ignored."""

    name = "unique"
    copies_to_fail = 2

    def flag(self, rows: DataFrame, flag_column: str, read_model: Models) -> DataFrame:
        return rows.withColumn(flag_column, F.col(self.column).isNotNull())

    def failing_rows(self, read_model: Models) -> DataFrame:
        duplicate_values = broadcast_if_small(
            materialize(self.violations(read_model).select(self.column))
        )
        return read_model(self.model).join(duplicate_values, self.column, "left_semi")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that a column contains only the accepted ``values``. Nulls are ignored."""

    values: tuple

    name = "accepted_values"
    copies_to_fail = 1

    def flag(self, rows: DataFrame, flag_column: str, read_model: Models) -> DataFrame:
        value = F.col(self.column)
        return rows.withColumn(
            flag_column, value.isNotNull() & ~value.isin(list(self.values))
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against a column of the parent model. Nulls are ignored."""

    parent: str
    parent_column: str

    name = "relationships"

    def flag(self, rows: DataFrame, flag_column: str, read_model: Models) -> DataFrame:
        parent_keys = (
            read_model(self.parent)
            .select(F.col(self.parent_column).alias("_parent"))
            .distinct()
        )
        foreign_key = F.col(self.column)
        parent_key = F.col("_parent")
        joined_df = rows.join(
            broadcast_if_small(parent_keys), foreign_key == parent_key, "left"
        )
        return joined_df.withColumn(
            flag_column, foreign_key.isNotNull() & parent_key.isNull()
        ).drop("_parent")

    def columns_read(self) -> list[tuple[str, str]]:
        return [(self.model, self.column), (self.parent, self.parent_column)]


def staging_checks(
    feed: Feed, payment_types: Collection[int] = PAYMENT_TYPES
) -> list[Check]:
    """Return a taxi staging view's five checks. Only an orphaned green dropoff zone is an error."""
    view = STAGING_VIEWS[feed]
    dropoff_severity = ERROR if feed == GREEN else WARN
    return [
        Unique(view, "tripid", WARN),
        NotNull(view, "tripid", WARN),
        Relationship(view, "pickup_locationid", WARN, ZONE_LOOKUP, "locationid"),
        Relationship(
            view, "dropoff_locationid", dropoff_severity, ZONE_LOOKUP, "locationid"
        ),
        AcceptedValues(view, "payment_type", WARN, tuple(payment_types)),
    ]


REVENUE_HAS_TOTAL = NotNull(
    "monthly_zone_revenue", "revenue_monthly_total_amount", ERROR
)


def declared_checks(payment_types: Collection[int] = PAYMENT_TYPES) -> list[Check]:
    """Return all eleven checks for the star schema."""
    view_checks = [
        check for feed in TAXI_FEEDS for check in staging_checks(feed, payment_types)
    ]
    return [*view_checks, REVENUE_HAS_TOTAL]


@dataclass(frozen=True)
class QualityReport:
    failures: dict[Check, int]
    failing_rows: dict[Check, int] | None = None
    """The number of failing rows stored per check, or ``None`` if storage was not requested."""

    def status(self, check: Check) -> str:
        return check.severity if self.failures[check] else PASS

    @property
    def errors(self) -> list[Check]:
        """The failed checks with severity ``error``. Warnings do not fail the run."""
        return [check for check in self.failures if self.status(check) == ERROR]

    def raise_on_error(self) -> None:
        if self.errors:
            raise DataQualityError(f"failed checks: {self.errors}")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        metadata_schema = dict.fromkeys(
            ["model", "column_name", "check_name", "severity"], "string"
        )
        metrics = {"failures": self.failures}
        if self.failing_rows is not None:
            metrics["failing_rows"] = self.failing_rows

        def build_row(check: Check) -> tuple:
            metadata = check.model, check.column, check.name, check.severity
            return (
                *metadata,
                *(counts[check] for counts in metrics.values()),
                self.status(check),
            )

        schema = (
            metadata_schema | dict.fromkeys(metrics, "bigint") | {"status": "string"}
        )
        return create_small_frame(spark, list(map(build_row, self.failures)), schema)


def run_checks(
    read_model: Models, checks: Sequence[Check], failures_dir: Location | None = None
) -> QualityReport:
    """Run all checks without stopping at failures.

    If ``failures_dir`` is set, write each check's failing rows to a new subfolder named after it.
    """
    if failures_dir is None:
        report = QualityReport(_totals(checks, _failure_counts(read_model, checks)))
    else:
        report = _report_from_stored_rows(read_model, checks, failures_dir)
    log_levels = {PASS: logging.INFO, WARN: logging.WARNING, ERROR: logging.ERROR}
    for check, count in report.failures.items():
        level = log_levels[report.status(check)]
        log.log(
            level,
            "%s of %s.%s: %d failures",
            check.name,
            check.model,
            check.column,
            count,
        )
    return report


def check_warehouse(
    warehouse: Warehouse, checks: Sequence[Check], failures_dir: Location | None = None
) -> QualityReport:
    """Call :func:`run_checks` on published models. Taxi staging views deduplicate their feed on
    every read, so the columns that the checks need are materialized first."""
    model_columns = [column for check in checks for column in check.columns_read()]
    with create_scratch_folder(warehouse.spark) as scratch_dir:

        @cache
        def read_model(name: str) -> DataFrame:
            df = warehouse.read(name)
            if name not in [STAGING_VIEWS[feed] for feed in TAXI_FEEDS]:
                return df
            checked_columns = {
                column for model, column in model_columns if model == name
            }
            return scratch_dir.store(
                df if failures_dir else df.select(*sorted(checked_columns))
            )

        return run_checks(read_model, checks, failures_dir)


def _failure_counts(read_model: Models, checks: Sequence[Check]) -> Iterator[DataFrame]:
    """Yield failure counts per check. Row-level checks on the same model share one aggregation.
    Value-level checks shuffle only their flagged values."""
    row_check_numbers_by_model: dict[str, list[int]] = {}
    for number, check in enumerate(checks):
        if check.copies_to_fail is None:
            row_check_numbers_by_model.setdefault(check.model, []).append(number)
        else:
            yield _count_check_rows(number, check.violations(read_model))
    for model, check_numbers in row_check_numbers_by_model.items():
        df = read_model(model)
        for number in check_numbers:
            df = checks[number].flag(df, f"_flag_{number}", read_model)
        stack_args = ", ".join(
            f"{number}, count_if(_flag_{number})" for number in check_numbers
        )
        yield df.selectExpr(
            f"stack({len(check_numbers)}, {stack_args}) AS (check_no, count)"
        )


def _report_from_stored_rows(
    read_model: Models, checks: Sequence[Check], failures_dir: Location
) -> QualityReport:
    def store_failing_rows(number: int, check: Check) -> DataFrame:
        failing_df = check.failing_rows(read_model)
        path = (
            failures_dir / f"{number + 1}-{check.model}-{check.column}-{check.name}"
        ).path
        failing_df.write.parquet(path)
        return failures_dir.spark.read.schema(failing_df.schema).parquet(path)

    stored_dfs = list(starmap(store_failing_rows, enumerate(checks)))
    failures = [check.failures_among(df) for check, df in zip(checks, stored_dfs)]
    return QualityReport(
        failures=_totals(checks, starmap(_count_check_rows, enumerate(failures))),
        failing_rows=_totals(checks, starmap(_count_check_rows, enumerate(stored_dfs))),
    )


def _count_check_rows(number: int, rows: DataFrame) -> DataFrame:
    return rows.agg(F.lit(number).alias("check_no"), F.count("*").alias("count"))


def _totals(
    checks: Sequence[Check], count_dfs: Iterable[DataFrame]
) -> dict[Check, int]:
    counts_by_number = dict(union_by_name(count_dfs).collect()) if checks else {}
    return {check: counts_by_number[number] for number, check in enumerate(checks)}

"""Parse delivered CSV lines into typed rows, and report a rejection reason for invalid lines."""

from __future__ import annotations

import copy
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS, Feed, header_names, quote_identifier
from tripflow.functions import csv_fields
from tripflow.operators.frames import broadcast_if_small, cached, create_small_frame
from tripflow.sources.deliveries import DELIVERY_KEY, Delivery

VALUE_COLUMNS = {
    feed.standard_name(c): dtype for feed in FEEDS for c, dtype in feed.columns.items()
}
"""The column types of all feeds, keyed by standard column name."""

_DELIVERY_COLUMNS = DELIVERY_KEY | dict.fromkeys(
    ["file_name", "delivery", "source"], "string"
)
_LAYOUT_COLUMNS = {
    "header": "string",
    "header_names": "array<string>",
    "layout_no": "int",
    "field_names": "array<string>",
    "field_types": "array<string>",
    "positions": "array<int>",
}
_ABSENT = -1


class CsvLines:
    """Rows of ``line_text``, joined to their deliveries on ``key``: ``file_id`` or ``source``.

    Headers differ between files in order, case and columns. Each file's layout is joined to its
    lines as data, which keeps every query plan to one scan and no shuffle. Results include the
    input columns and the delivery metadata. Empty lines and lines from other files are skipped.
    """

    def __init__(
        self, lines_df: DataFrame, deliveries: Sequence[Delivery], key: str = "file_id"
    ):
        layouts = list(dict.fromkeys(map(_field_types, deliveries)))
        file_rows = [_describe(d, layouts.index(_field_types(d))) for d in deliveries]
        files_df = create_small_frame(
            lines_df.sparkSession, file_rows, _DELIVERY_COLUMNS | _LAYOUT_COLUMNS
        )
        self.headers = files_df.select("file_id", "header_names")
        self._files = broadcast_if_small(files_df)
        self._key = key
        self._own = lines_df.columns
        self._lines = lines_df.filter("line_text != ''").join(self._files, key)
        self._carried = list(dict.fromkeys([*lines_df.columns, *_DELIVERY_COLUMNS]))
        # Use literal regexes, because Spark would recompile a pattern column for every row.
        layout_cases = " ".join(
            f"WHEN layout_no = {layout_no} THEN {csv_fields.is_valid_record('line_text', types)}"
            for layout_no, types in enumerate(layouts)
        )
        self._loads = f"CASE WHEN line_text = header THEN false {layout_cases} END"

    @contextmanager
    def judged_once(self) -> Iterator[CsvLines]:
        """Yield a cached copy, so that lines are read and validated only once within the block."""
        with cached(
            self._lines.selectExpr(*self._own, f"{self._loads} AS loads")
        ) as lines_df:
            validated = copy.copy(self)
            validated._lines, validated._loads = (
                lines_df.join(self._files, self._key),
                "loads",
            )
            yield validated

    def values(self) -> DataFrame:
        """Parse valid lines into :data:`VALUE_COLUMNS`. Columns missing from a file are null."""
        return self._typed({name: name for name in VALUE_COLUMNS}, self._carried)

    def rows_of(
        self,
        feed: Feed,
        *passthrough_cols: str,
        extras: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Parse one service's valid lines into the schema of its trips table. ``extras`` maps
        additional lowercase header names to output string columns."""
        aliases = {feed.standard_name(name): name for name in feed.columns}
        typed_df = self._typed(aliases, [*passthrough_cols, "service"], extras)
        return typed_df.filter(F.col("service") == feed.name).drop("service")

    def fields(self) -> DataFrame:
        """Return all lines with raw ``fields``, null for a repeated header or malformed line."""
        return _with_fields(self._lines).select(*self._carried, "fields")

    def rejected(self) -> DataFrame:
        """Return invalid lines with a ``reason``: ``second_header``, ``bad_shape`` or ``bad_value``.
        For ``bad_value``, ``column_name`` is the first field that fails type validation.
        """
        type_check = csv_fields.matches_type("field", "kind")
        invalid_pos = f"array_position(zip_with(fields, field_types, (field, kind) -> {type_check}), false)"
        return _with_fields(self._lines.filter(f"NOT {self._loads}")).selectExpr(
            *self._carried,
            "CASE WHEN line_text = header THEN 'second_header' "
            "WHEN fields IS NULL THEN 'bad_shape' ELSE 'bad_value' END AS reason",
            f"get(field_names, int({invalid_pos}) - 1) AS column_name",
        )

    def _typed(
        self,
        aliases: dict[str, str],
        passthrough_cols: Sequence[str],
        extras: Mapping[str, str] | None = None,
    ) -> DataFrame:
        extras = extras or {}
        declared = list(VALUE_COLUMNS)
        col_specs = [
            (declared.index(name), VALUE_COLUMNS[name], aliases[name])
            for name in aliases
        ]
        col_specs += [
            (i, "string", alias)
            for i, alias in enumerate(extras.values(), len(declared))
        ]
        cast_exprs = [
            f"{csv_fields.cast_field(f'get(texts, {i})', dtype)} AS {quote_identifier(alias)}"
            for i, dtype, alias in col_specs
        ]
        reorder_expr = "transform(positions, at -> nullif(get(fields, at), ''))"
        extra_positions = [
            F.array_position("field_names", name).cast("int") - 1 for name in extras
        ]
        positions = (
            F.concat("positions", F.array(*extra_positions))
            if extras
            else F.col("positions")
        )
        return (
            self._lines.filter(self._loads)
            .withColumn("positions", positions)
            .selectExpr(
                *passthrough_cols,
                "positions",
                f"{csv_fields.split_fields('line_text')} AS fields",
            )
            .selectExpr(*passthrough_cols, f"{reorder_expr} AS texts")
            .selectExpr(*cast_exprs, *passthrough_cols)
        )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    can_split = f"line_text != header AND {csv_fields.has_valid_quoting('line_text')}"
    return lines_df.selectExpr(
        "*", f"IF({can_split}, {csv_fields.split_fields('line_text')}, NULL) AS pieces"
    ).selectExpr("*", "IF(size(pieces) = size(field_names), pieces, NULL) AS fields")


def _field_types(delivery: Delivery) -> tuple[str, ...]:
    return tuple(
        delivery.feed.columns.get(name, "string") for name in delivery.field_names
    )


def _describe(delivery: Delivery, layout_no: int) -> tuple:
    feed, names = delivery.feed, delivery.field_names
    index_by_name = {
        feed.standard_name(name): i
        for i, name in enumerate(names)
        if name in feed.columns
    }
    positions = [index_by_name.get(name, _ABSENT) for name in VALUE_COLUMNS]
    source = delivery.location and delivery.location.uri
    return (
        *(
            delivery.file_id,
            feed.name,
            delivery.month,
            delivery.file_name,
            delivery.tag,
            source,
        ),
        *(delivery.header, header_names(delivery.header), layout_no),
        *(names, _field_types(delivery), positions),
    )

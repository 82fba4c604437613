"""Test CSV field patterns against Python's parsers, using synthetic valid and malformed lines."""

import re
from datetime import datetime
from fractions import Fraction
from itertools import product

import pytest

from tests.support.compare import rows
from tests.support.tables import JANUARY
from tripflow.feeds import YELLOW
from tripflow.operators.frames import create_small_frame
from tripflow.sources.archive import LINE_COLUMNS
from tripflow.sources.csv_lines import CsvLines
from tripflow.sources.deliveries import Delivery


def csv_lines(spark, header, texts):
    lines_df = create_small_frame(
        spark, [(i, 1, text) for i, text in enumerate(texts)], LINE_COLUMNS
    )
    return CsvLines(lines_df, [Delivery(1, "trips.csv", YELLOW, JANUARY, header)])


def as_double(text):
    if not re.fullmatch("[-+.0-9]+", text):
        raise ValueError(text)
    return float(text)


def as_bigint(text):
    as_double(text)
    number = Fraction(text)
    if number.denominator != 1 or not -(2**63) <= number < 2**63:
        raise ValueError(text)
    return int(number)


def as_time(text):
    timestamp = datetime.fromisoformat(text)
    if timestamp.isoformat(" ", "seconds") != text:
        raise ValueError(text)
    return timestamp


SHORT_TEXTS = [
    "".join(chars) for n in range(1, 5) for chars in product("01.-+e ", repeat=n)
]
BIGINT_BOUNDARY_VALUES = [
    f"{sign}{2**63 + step * 10**exponent}{suffix}"
    for sign in ("", "-", "+00")
    for step in (-1, 0, 1)
    for exponent in range(20)
    for suffix in ("", ".0")
]
TIMESTAMP_STRINGS = [
    *[f"{year:04}-02-29 00:00:00" for year in range(10_000)],
    *[
        f"{y}-{m:02}-{d:02} 12:00:00"
        for y in (1999, 2019)
        for m in range(14)
        for d in range(33)
    ],
    *[
        f"2019-01-01 {h}:{m}:{s}"
        for h in (19, 23, 24)
        for m in (59, 60)
        for s in (59, 60, 5.5)
    ],
    *[
        "2019-01-01",
        "2019-01-01T00:00:00",
        " 2019-01-01 00:00:00",
        "0000-01-01 00:00:00",
    ],
]


@pytest.mark.parametrize(
    ("column", "parse", "texts"),
    [
        ("vendorid", as_bigint, SHORT_TEXTS + BIGINT_BOUNDARY_VALUES),
        ("fare_amount", as_double, SHORT_TEXTS + ["NaN", "Infinity", "1d", "0x1", "٣"]),
        ("tpep_pickup_datetime", as_time, TIMESTAMP_STRINGS),
    ],
)
def test_loads_valid_values_and_rejects_invalid_values(spark, column, parse, texts):
    expected_valid, expected_rejected = [], []
    for line_id, text in enumerate(texts * 2):
        try:
            expected_valid.append((line_id, parse(text)))
        except ValueError:
            expected_rejected.append((line_id, "bad_value", column))
    raw_lines = [f"{text},x" for text in texts] + [f'"{text}",x' for text in texts]
    lines = csv_lines(spark, f"{column.upper()},remark", raw_lines)
    assert rows(lines.rows_of(YELLOW, "line_id"), "line_id", column) == expected_valid
    assert (
        rows(lines.rejected(), "line_id", "reason", "column_name") == expected_rejected
    )


def test_quoted_strings_round_trip(spark):
    texts = ["".join(chars) for n in range(5) for chars in product('a," \\', repeat=n)]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = csv_lines(
        spark, "remark,store_and_fwd_flag,vendorid", [f"{q},{q},2" for q in quoted]
    )
    parsed_rows = rows(lines.values(), "line_id", "store_and_fwd_flag", "vendorid")
    assert parsed_rows == [
        (line_id, text or None, 2) for line_id, text in enumerate(texts)
    ]


def test_reports_first_rejection_reason_and_leftmost_invalid_column(spark):
    header = "Fare_Amount,VendorID"
    expected = {
        header: ("second_header", None),
        header.lower(): ("bad_value", "fare_amount"),
        "1,2.5": ("bad_value", "vendorid"),
        **dict.fromkeys(
            [" ", "1", "1,2,", '"1,2', '1"",2', '"1"x,2'], ("bad_shape", None)
        ),
    }
    lines = csv_lines(spark, header, [*expected, "", ","])
    rejected = rows(lines.rejected(), "line_text", "reason", "column_name")
    assert {text: (reason, column) for text, reason, column in rejected} == expected
    assert rows(lines.values(), "fare_amount", "vendorid") == [(None, None)]


def test_very_long_lines_are_not_truncated(spark):
    text = 'a,"' * 300_000
    quoted = '"' + text.replace('"', '""') + '"'
    lines = csv_lines(
        spark, "store_and_fwd_flag,vendorid", [f"{quoted},1", f"{quoted[:-1]},1"]
    )
    assert rows(lines.values(), "store_and_fwd_flag") == [(text,)]
    assert rows(lines.rejected(), "line_id", "reason") == [(1, "bad_shape")]

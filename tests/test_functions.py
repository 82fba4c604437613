import math
from datetime import date, datetime
from decimal import Decimal
from operator import add

import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows
from tripflow.functions import macros, numbers, text, times
from tripflow.operators.frames import create_small_frame


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression over column ``x``, preserving input order."""

    def evaluate(expression, data_type, inputs):
        df = create_small_frame(
            spark, list(enumerate(inputs)), {"at": "int", "x": data_type}
        )
        column = F.expr(expression) if isinstance(expression, str) else expression
        return [value for _, value in rows(df.select("at", column.alias("y")))]

    return evaluate


def test_trip_key_hashes_timestamp_as_utc_string_and_null_as_empty_string(apply):
    keys = apply(
        macros.trip_key("1", "x"), "timestamp_ntz", [datetime(2019, 1, 1, 0, 10), None]
    )
    assert keys == [
        "63a6b3e7c57450d561bda4008a486926",
        *apply(F.md5("x"), "string", ["1-"]),
    ]


def test_payment_description_maps_only_known_codes(apply):
    descriptions = apply(macros.payment_description("x"), "bigint", [1, 6, 0, 7, None])
    assert descriptions == ["Credit card", "Voided trip", None, None, None]


@pytest.mark.parametrize(
    ("data_type", "inputs"),
    [("double", [1.0, 2.5, -2.5, None]), ("string", ["1.0", "2.5", "-2.5", None])],
)
def test_cast_to_bigint_rounds_half_away_from_zero(apply, data_type, inputs):
    assert apply(
        macros.cast_source_column("x", data_type, "bigint"), data_type, inputs
    ) == [1, 3, -3, None]


def test_round_amount_matches_to_money(apply):
    inputs = [
        12.3,
        0.1 + 0.2,
        0.1234567895,
        -0.1234567895,
        4e-10,
        math.nan,
        math.inf,
        1e29,
    ]
    expected = ["12.3", "0.3", "0.12345679", "-0.12345679", "0", None, None, None]
    assert apply(macros.to_money("x"), "double", inputs) == [
        v and Decimal(v) for v in expected
    ]
    assert apply(macros.round_amount("x"), "double", inputs) == [
        v and float(v) for v in expected
    ]


def test_reduce_decimals_preserves_scale_without_overflow(apply):
    doubled = numbers.reduce_decimals(add, F.col("x"), F.col("x"))
    inputs = [Decimal("0.000000001"), Decimal("4e28"), None]
    assert apply(doubled, macros.MONEY_TYPE, inputs) == [
        Decimal("2e-9"),
        Decimal("8e28"),
        None,
    ]
    mixed = numbers.reduce_decimals(add, F.col("x"), F.lit(inputs[0]), F.lit(inputs[0]))
    assert apply(mixed, macros.MONEY_TYPE, [Decimal("1e25")]) == [
        Decimal(f"{10**25}.000000002")
    ]


def test_to_bigint_strict_preserves_nulls(apply):
    assert apply(numbers.to_bigint_strict("x"), "double", [41.0, -0.0, None]) == [
        41,
        0,
        None,
    ]


@pytest.mark.parametrize("value", [41.5, math.nan, math.inf, 2.0**63])
def test_to_bigint_strict_rejects_lossy_casts(apply, value):
    with pytest.raises(Exception, match="not a whole number"):
        apply(numbers.to_bigint_strict("x"), "double", [value])


def test_timestamp_in_dst_gap_preserves_wall_clock_time(apply):
    inputs = [datetime(2019, 3, 10, 2, 30)]
    assert apply(times.hour_start("x"), "timestamp_ntz", inputs) == [
        datetime(2019, 3, 10, 2)
    ]
    assert apply(times.month_start("x"), "timestamp_ntz", inputs) == [
        datetime(2019, 3, 1)
    ]
    assert apply(times.time_slot("x", 3600) % 24, "timestamp_ntz", inputs) == [2]


def test_within_days_includes_end_date_and_excludes_next_midnight(apply):
    in_march = times.within_days("x", date(2019, 3, 1), date(2019, 3, 31))
    inputs = [
        datetime(2019, 3, 1),
        datetime(2019, 3, 31, 23, 59, 59),
        datetime(2019, 4, 1),
        None,
    ]
    assert apply(in_march, "timestamp_ntz", inputs) == [True, True, False, None]


def test_base_number_normalization_is_ascii_only(apply):
    inputs = [" b01 ", "Ｂ1", "B1\n", "B1\N{NO-BREAK SPACE}", "B", "ß1", None]
    assert apply(text.valid_base_number("x"), "string", inputs) == ["B01"] + [None] * 6

"""Staging layer expressions, built as SQL strings so that catalog views can store them."""

from __future__ import annotations

MONEY_TYPE = "decimal(38,9)"

# Taximeter payment codes and their published descriptions.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD_PAYMENT_TYPE = 1


def payment_description(code: str) -> str:
    """Map a payment code to its description, or null if the code is not recognized."""
    branches = " ".join(
        f"WHEN {type_id} THEN '{label}'" for type_id, label in PAYMENT_TYPES.items()
    )
    return f"CASE {code} {branches} END"


def surrogate_key(*fields: str) -> str:
    """Return the hex MD5 of the dash-separated fields, treating nulls as empty strings."""
    string_exprs = ", ".join(
        f"coalesce(CAST({field} AS string), '')" for field in fields
    )
    return f"md5(concat_ws('-', {string_exprs}))"


def trip_key(provider_id: str, pickup_time: str) -> str:
    """Hash a vendor or base ID and a pickup time, formatted as ``1-2019-01-01 00:10:00+00``."""
    return surrogate_key(provider_id, f"concat(CAST({pickup_time} AS string), '+00')")


def cast_source_column(column: str, source_type: str, target_type: str) -> str:
    """Cast a source column. Integer casts accept ``'1.0'`` and round half away from zero."""
    if source_type == target_type:
        return column
    if target_type == "bigint":
        return f"CAST(CAST({column} AS decimal(38,0)) AS bigint)"
    return f"CAST({column} AS {target_type})"


def to_money(amount: str) -> str:
    """Cast a double to a decimal of scale 9; NaN, infinite and out-of-range values become null."""
    return f"try_cast({amount} AS {MONEY_TYPE})"


def round_amount(amount: str) -> str:
    """Round like :func:`to_money` but return a double, which is much cheaper to sort and shuffle.

    Nearly all amounts are whole cents, and those skip the slow round trip through a decimal.
    """
    return f"IF({is_small_whole_cents(amount)}, {amount}, CAST({to_money(amount)} AS double))"


def is_small_whole_cents(amount: str) -> str:
    """Check that an amount is whole cents and small enough to sum 900 billion rows in 64 bits."""
    return f"abs(double({amount})) < 1e5 AND rint({amount} * 100) / 100 = {amount}"

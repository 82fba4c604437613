"""Exact sums of monetary amounts."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.macros import MONEY_TYPE, is_small_whole_cents, to_money
from tripflow.functions.numbers import reduce_decimals


def exact_totals(
    df: DataFrame, keys: Sequence[str], amounts: Sequence[str], sign: str | None = None
) -> DataFrame:
    """Compute ``trips`` and each amount's decimal ``sum_<name>`` and ``count_<name>`` per key.

    An optional ``sign`` column marks each row as an addition (1) or a retraction (-1).

    Casting every double to decimal would cost as much as the rest of the query, so doubles are
    summed as integer cents. Only values that are large or have fractional cents fall back to
    decimal, and those are summed separately.
    """
    if not any(dtype == "double" for name, dtype in df.dtypes if name in amounts):
        return df.groupBy(*keys).agg(
            *_total_aggregates({name: to_money(name) for name in amounts}, sign)
        )

    cents = {
        n: f"IF({is_small_whole_cents(n)}, bigint(rint({n} * 100)), NULL)"
        for n in amounts
    }
    fallback_sums = [
        _total(f"IF({is_small_whole_cents(name)}, NULL, {to_money(name)})", sign).alias(
            f"odd_{name}"
        )
        for name in amounts
    ]
    return (
        df.groupBy(*keys)
        .agg(*_total_aggregates(cents, sign), *fallback_sums)
        .withColumns({f"sum_{name}": _combine_partial_sums(name) for name in amounts})
        .drop(*[f"odd_{name}" for name in amounts])
    )


def _total_aggregates(
    amount_exprs: Mapping[str, str], sign: str | None
) -> list[Column]:
    exprs = {"trips": "1"}
    for name, expr in amount_exprs.items():
        exprs |= {f"sum_{name}": expr, f"count_{name}": f"int({name} IS NOT NULL)"}
    return [_total(expr, sign).alias(name) for name, expr in exprs.items()]


def _total(expr: str, sign: str | None) -> Column:
    return F.expr(f"sum(IF({sign} > 0, {expr}, -{expr}))" if sign else f"sum({expr})")


def _combine_partial_sums(amount: str) -> Column:
    cents_sum = F.expr(f"CAST(sum_{amount} * 0.01BD AS {MONEY_TYPE})")
    fallback_sum = F.col(f"odd_{amount}")
    return F.coalesce(
        reduce_decimals(operator.add, cents_sum, fallback_sum), cents_sum, fallback_sum
    )

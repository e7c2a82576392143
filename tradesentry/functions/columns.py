"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradesentry.schema import MONEY

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def trade_date(ts: str | Column = "timestamp") -> Column:
    """Calendar date of a zoneless timestamp: the trade day."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def epoch_micros(ts: str = "timestamp") -> Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ``, free of any time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{ts}`)")


def is_buy(side: str = "trade_type") -> Column:
    return F.col(side) == F.lit("BUY")


def is_sell(side: str = "trade_type") -> Column:
    return F.col(side) == F.lit("SELL")


def signed_quantity(side: str = "trade_type", qty: str = "quantity") -> Column:
    """Quantity with a plus sign for buys and a minus sign for sells, as BIGINT."""
    q = F.col(qty).cast("bigint")
    return F.when(is_buy(side), q).otherwise(-q)


def money(value: Decimal | int | str) -> Column:
    """A ``DECIMAL(16,2)`` literal."""
    return F.lit(Decimal(str(value))).cast(MONEY)


def zero_money() -> Column:
    return money(0)


def side_value(side_test: Column, value: str = "trade_value") -> Column:
    """The trade value when ``side_test`` holds, else exact zero (for conditional sums)."""
    return F.when(side_test, F.col(value)).otherwise(zero_money())


def reasons_array(*pairs: tuple[Column, str]) -> Column:
    """Array of the reason names whose test is true; false or null tests are left out."""
    tagged = [F.when(test, F.lit(name)) for test, name in pairs]
    return F.filter(F.array(*tagged), lambda r: r.isNotNull())

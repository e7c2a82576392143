"""Distinct traders over ranges of days, and unusual days and losses on small made-up trades."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from tradesentry import schema
from tradesentry.operators import activity, lots, validation
from tradesentry.plans import catalog
from tradesentry.sources import tables


def made_up(spark, rows):
    """Trades from (day, symbol, trader, quantity, price), bought at noon."""
    full = []
    for i, (day, symbol, trader, quantity, price) in enumerate(rows):
        at = dt.datetime(2024, 6, 1, 12) + dt.timedelta(days=day)
        full.append((f"t{i:04d}", symbol, trader, "BUY", quantity, Decimal(price), Decimal(price) * quantity, at, at))
    return validation.valid_trades(spark.createDataFrame(full, schema.TRADES))


def test_traders_of_any_range_are_counted_once(spark, sf001):
    trades = validation.valid_trades(tables.read_trades(spark, sf001)).select("symbol", "trade_date", "trader_id")
    by_day = defaultdict(lambda: defaultdict(list))
    for symbol, day, trader in trades.collect():
        by_day[symbol][day].append(trader)

    def close(estimate, exact):
        return abs(estimate - exact) <= (1 if exact < 10 else round(exact / 10))

    found = catalog.active_traders_by_range(spark, sf001).collect()
    assert len(found) == sum(len(days) for days in by_day.values())
    for day, symbol, trades_then, estimate in found:
        recent = [t for d, traders in by_day[symbol].items() if 0 <= (day - d).days < 30 for t in traders]
        assert trades_then == len(recent) and close(estimate, len(set(recent)))
    summaries = activity.daily_traders(validation.valid_trades(tables.read_trades(spark, sf001)))
    first, last = dt.date(2024, 2, 1), dt.date(2024, 3, 15)
    for symbol, trades_then, estimate in activity.active_traders_between(summaries, first, last).collect():
        between = [t for d, traders in by_day[symbol].items() if first <= d <= last for t in traders]
        assert trades_then == len(between) and close(estimate, len(set(between)))


def test_a_day_is_judged_by_the_days_before(spark):
    quiet = [(day, "A", "x", 10 + day % 2, 1) for day in range(4)]
    busy = [(6, "A", "z", 8, 1), (6, "A", "y", 8, 1), (6, "A", "x", 1, 1), (7, "A", "x", 12, 1), (6, "B", "x", 99, 1)]
    found = activity.unusual_volume_days(made_up(spark, quiet + busy), days=4).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 6, 7), "A", 17, 10.5, 0.5, "y", 8)]


def test_losses_replay_past_price_changes(spark):
    prices = [100, 50, 100, 80, 80]
    rows = [(day, "A", "x" if day == 0 else "y", 1, price) for day, price in enumerate(prices)]
    trades = made_up(spark, [*rows, (2, "B", "x", 10, 7)])
    found = {r.trader_id: tuple(r)[2:] for r in lots.value_at_risk(trades, tail=Decimal("0.25")).collect()}
    assert found == {"x": pytest.approx((150, 4, 16, 28)), "y": pytest.approx((320, 4, 64, 112))}
    first_day = lots.value_at_risk(trades, dt.date(2024, 6, 1)).collect()
    assert [tuple(r) for r in first_day] == [(dt.date(2024, 6, 1), "x", 100, 0, None, None)]
    assert lots.value_at_risk(trades.limit(0)).collect() == []

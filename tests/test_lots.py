"""Lot matching, books, drawdowns and the pre-trade replay against share-by-share and trade-by-trade versions.

All trades are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from tradesentry import schema
from tradesentry.operators import lots, pretrade, validation
from tradesentry.schema import RiskLimits


@pytest.fixture(scope="module")
def rows():
    """Trades held overnight, short sales, zero and negative quantities, and equal times."""
    random.seed(11)
    found = []
    for i in range(400):
        at = dt.datetime(2024, 6, random.randint(1, 6), random.randint(9, 11), random.randint(0, 5), random.choice([0, 1]))
        quantity = random.choice([1, 3, 7, 20, 0, -4])
        price = Decimal(random.randint(100, 900)) / 100
        found.append((f"t{i:03d}", random.choice("AB"), random.choice(["x", "y"]), random.choice(schema.SIDES),
                      quantity, price, price * quantity, at, at))
    return found


@pytest.fixture(scope="module")
def valid(spark, rows):
    return validation.valid_trades(spark.createDataFrame(rows, schema.TRADES))


def test_realised_profit_equals_matching_share_by_share(valid, rows):
    open_lots, expected = defaultdict(deque), {}
    for _, symbol, trader, side, quantity, price, _, at, _ in sorted(rows, key=lambda r: (r[7], r[0])):
        signed = quantity if side == "BUY" else -quantity
        held, key = open_lots[trader, symbol], (at.date(), trader, symbol)
        closed, profit = expected.get(key, (0, 0))[:2]
        for _ in range(abs(signed)):
            sign = 1 if signed > 0 else -1
            if held and held[0][0] != sign:
                _, cost = held.popleft()
                closed, profit = closed + 1, profit + sign * (cost - price)
            else:
                held.append((sign, price))
        expected[key] = (closed, profit, sum(s for s, _ in held), sum(s * p for s, p in held))
    for span in (lots.SPAN, 5):
        found = {tuple(r[:3]): tuple(r[3:]) for r in lots.realised_pnl(valid, span).collect()}
        assert found == expected


def test_falls_are_measured_from_the_best_total_before(spark):
    totals = {"a": [5, 3, 9, 1, 4, 9], "b": [-2, -7, 0], "c": [1, 2], "d": [4, 4, 2, 3, 2]}
    day = lambda i: dt.date(2024, 6, 1 + i)
    given = [(t, day(i), Decimal(v)) for t, values in totals.items() for i, v in enumerate(values)]
    report = spark.createDataFrame(given, "trader_id string, trade_date date, total_pnl decimal(28,2)")
    found = {r[0]: tuple(r[1:]) for r in lots.trader_drawdowns(report).collect()}
    assert found == {
        "a": (8, 9, day(2), day(3), day(5), 0),
        "b": (7, 0, None, day(1), day(2), 0),
        "c": (0, None, None, None, None, 0),
        "d": (2, 4, day(1), day(2), None, 2),
    }


def test_replay_equals_a_loop_over_the_trades(valid, rows):
    limits = RiskLimits(25, Decimal("100.00"), 4, dt.timedelta(minutes=2))
    positions, allowed, expected = defaultdict(int), defaultdict(list), {}
    for name, symbol, trader, side, quantity, _, value, at, _ in sorted(rows, key=lambda r: (r[7], r[0])):
        signed = quantity if side == "BUY" else -quantity
        before = positions[at.date(), trader, symbol]
        recent = sum(at - t < limits.window for t in allowed[at.date(), trader])
        reasons = [
            reason
            for reason, broken in (
                ("exposure_cap", value > limits.exposure_cap),
                ("position_limit", abs(before + signed) > limits.position_limit),
                ("trade_frequency", recent + 1 > limits.frequency_limit),
            )
            if broken
        ]
        if reasons:
            expected[name] = (at.date(), trader, symbol, at, before, recent, reasons)
        else:
            positions[at.date(), trader, symbol] += signed
            allowed[at.date(), trader].append(at)
    found = {r[1]: (r[0], *r[2:]) for r in pretrade.pretrade_replay(valid, limits).collect()}
    assert found == expected
    assert {reason for row in expected.values() for reason in row[-1]} == set(schema.BREACH_TYPES)

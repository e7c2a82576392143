import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.operators import validation
from tradesentry.sources import tables

T = dt.datetime(2024, 1, 2, 10, 0)


def trade(tid, symbol="AAA", trader="TR1", side="BUY", qty=10, price="1.00", value="10.00", ts=T, created=T):
    return (tid, symbol, trader, side, qty, None if price is None else Decimal(price),
            None if value is None else Decimal(value), ts, created)


def test_every_rule_is_reported_and_copies_count_once(spark):
    # Made-up faulty rows, one per rule, plus exact copies and a re-sent id.
    rows = [
        trade("ok1"),
        trade("ok1"),  # exact copy: taken once, still valid
        trade("n1", price=None),
        trade("s1", side="buy"),
        trade("s2", side="BUY "),
        trade("l1", symbol="S\u200b" * 11),  # 22 characters, zero-width spaces included
        trade("d1", qty=10),
        trade("d1", qty=20, created=T + dt.timedelta(days=1)),
        trade("x" * 21, side="HOLD"),
        trade("neg", qty=-5, value="99.00"),
        trade("nullside", side=None),
    ]
    df = spark.createDataFrame(rows, schema.TRADES)
    got = sorted((r.trade_id, r.reason) for r in validation.trade_violations(df).collect())
    assert got == sorted(
        [
            ("n1", "null_field"),
            ("s1", "bad_side"),
            ("s2", "bad_side"),
            ("l1", "too_long"),
            ("d1", "duplicate_id"),
            ("d1", "duplicate_id"),
            ("x" * 21, "bad_side"),
            ("x" * 21, "too_long"),
            ("nullside", "null_field"),
        ]
    )
    valid = validation.valid_trades(df)
    assert sorted(r.trade_id for r in valid.collect()) == ["neg", "ok1"]
    assert {r.trade_date for r in valid.collect()} == {dt.date(2024, 1, 2)}


def test_midnight_belongs_to_the_new_day(spark):
    rows = [
        trade("a", ts=dt.datetime(2024, 1, 2, 23, 59, 59, 999999)),
        trade("b", ts=dt.datetime(2024, 1, 3, 0, 0)),
    ]
    valid = validation.valid_trades(spark.createDataFrame(rows, schema.TRADES))
    assert [r.trade_id for r in validation.trades_for_day(valid, dt.date(2024, 1, 2)).collect()] == ["a"]


def test_range_scoped_valid_trades_equal_the_whole_table_restricted(spark, data_root):
    # Made-up rows: an id re-sent on another day, midnight edges and exact copies.
    day = dt.date(2024, 1, 2)
    rows = [
        trade("a", ts=dt.datetime(2024, 1, 2, 0, 0)),
        trade("b", ts=dt.datetime(2024, 1, 2, 23, 59, 59, 999999)),
        trade("b", ts=dt.datetime(2024, 1, 2, 23, 59, 59, 999999)),
        trade("c", ts=dt.datetime(2024, 1, 3, 0, 0)),
        trade("r", ts=dt.datetime(2024, 1, 2, 9, 0)),
        trade("r", ts=dt.datetime(2024, 3, 9, 9, 0)),
        trade("p", ts=dt.datetime(2024, 1, 1, 23, 59, 59)),
        trade(None, ts=dt.datetime(2024, 1, 2, 8, 0)),
    ]
    df = spark.createDataFrame(rows, schema.TRADES)
    got = validation.valid_trades_in_range(df, day, day)
    assert sorted(r.trade_id for r in got.collect()) == ["a", "b"]



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_range_scoped_valid_trades_on_the_tables(spark, data_root, folder):
    trades = tables.read_trades(spark, os.path.join(data_root, folder))
    whole = validation.valid_trades(trades)
    days = sorted(r.trade_date for r in whole.select("trade_date").distinct().collect())
    for first, last in [(days[0], days[0]), (days[len(days) // 2], days[len(days) // 2 + 2]), (days[-1], days[-1])]:
        scoped = validation.valid_trades_in_range(trades, first, last)
        expected = whole.where(whole.trade_date.between(first, last))
        assert _keyed(scoped) == _keyed(expected)


def _keyed(df):
    return sorted(tuple(r) for r in df.collect())


def test_valid_trades_take_one_shuffle(spark):
    valid = validation.valid_trades(spark.createDataFrame([trade("a"), trade("b")], schema.TRADES))
    assert valid._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_trades_valid_then_and_now_equal_the_valid_trades_of_both_sets(spark):
    later = dt.datetime(2024, 1, 9, 9, 0)
    # Made up: an id sent again with another row, an exact copy, a trade known only later, a faulty one.
    rows = [trade("again"), trade("again", created=later), trade("copied"), trade("copied")]
    rows += [trade("late", created=later), trade("faulty", side="HOLD"), trade("plain")]
    trades = spark.createDataFrame(rows, schema.TRADES)
    known = F.col("created_at") < F.lit(later)
    both = validation.valid_trades_then_and_now(trades, known)
    for mark, of in (("valid_now", trades), ("valid_then", trades.where(known))):
        want = validation.valid_trades(of)
        got = both.where(mark).select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert both.where("valid_then AND NOT valid_now").select("trade_id").collect() == [("again",)]

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import golden
from tradesentry import schema
from tradesentry.operators import pnl, rules, validation
from tradesentry.schema import RiskLimits


def _breaches(df):
    return {
        (r.trade_id, r.trader_id, r.symbol, r.breach_type, r.breach_value, r.threshold)
        for r in df.collect()
    }


def test_all_breaches_match_the_golden_cases(spark):
    valid = validation.valid_trades(golden.trades(spark))
    out = rules.all_breaches(valid)
    assert out.count() == len(golden.EXPECTED_BREACHES)
    assert _breaches(out) == golden.EXPECTED_BREACHES
    assert {r.trade_date for r in out.collect()} == {golden.DAY}


def test_breach_schema_is_kept_when_nothing_breaks(spark):
    valid = validation.valid_trades(golden.trades(spark))
    none = rules.all_breaches(valid, RiskLimits(10**9, Decimal("1e12"), 10**6))
    assert none.count() == 0
    assert [(f.name, f.dataType) for f in none.schema] == [(f.name, f.dataType) for f in schema.BREACHES]


def test_rolling_counts_use_a_left_open_window_and_share_ties(spark):
    valid = validation.valid_trades(golden.trades(spark))
    counts = {r.trade_id: r.trade_count_window for r in rules.rolling_trade_counts(valid).collect()}
    assert counts["a11"] == 10  # a01 is exactly 60 minutes older and falls out
    assert counts["b11"] == 11
    assert all(counts[f"d{i:02d}"] == 11 for i in range(1, 12))
    assert counts["f07"] == 1  # first trade after midnight starts a new day
    assert counts["f06"] == 6


def test_peak_names_the_earliest_time_and_the_greatest_id(spark):
    valid = validation.valid_trades(golden.trades(spark))
    peaks = {(r.trade_date, r.trader_id): r for r in rules.peak_trade_frequency(valid).collect()}
    c = peaks[(golden.DAY, "TR009")]
    assert (c.peak_count, c.peak_trade_id, c.day_trades) == (12, "c12", 24)
    assert peaks[(golden.DAY, "TR010")].peak_trade_id == "d11"
    for row in peaks.values():
        assert 1 <= row.peak_count <= row.day_trades


def test_report_matches_the_golden_report(spark):
    valid = validation.valid_trades(golden.trades(spark))
    log = rules.with_breach_ids(rules.all_breaches(valid)).select(
        F.monotonically_increasing_id().alias("breach_id"),
        "trade_id",
        "symbol",
        "trader_id",
        "breach_type",
        "breach_value",
        "threshold",
        F.localtimestamp().alias("flagged_at"),
    )
    counts = pnl.breach_counts(pnl.breach_log_by_day(log, valid))
    report = pnl.daily_pnl_report(pnl.daily_pnl(valid), counts)
    got = {
        (r.report_date, r.trader_id, r.symbol, r.total_bought, r.total_sold, r.trade_count, r.net_pnl, r.breach_count)
        for r in report.collect()
    }
    assert got == golden.EXPECTED_REPORT
    assert report.where(F.col("report_date") == dt.date(2024, 6, 16)).count() == 0


def test_top_pnl_ranks_signed_values_and_formats_amounts(spark):
    valid = validation.valid_trades(golden.trades(spark))
    counts = pnl.breach_counts(pnl.breach_log_by_day(spark.createDataFrame([], schema.BREACH_LOG), valid))
    top = pnl.top_pnl(pnl.daily_pnl_report(pnl.daily_pnl(valid), counts), k=3)
    day = [r for r in top.orderBy("report_date", "rank").collect() if r.report_date == golden.DAY]
    assert [r.rank for r in day] == [1, 2, 3]
    assert (day[0].trader_id, day[0].net_pnl_text) == ("TR002", "50,010.00")
    worst = pnl.top_pnl(pnl.daily_pnl_report(pnl.daily_pnl(valid), counts), k=100)
    texts = {r.trader_id: r.net_pnl_text for r in worst.collect() if r.report_date == golden.DAY}
    assert texts["TR006"] == "-6,000,000.00"
    assert texts["TR005"] == "0.01"


def test_raising_a_limit_never_adds_a_breach(spark):
    valid = validation.valid_trades(golden.trades(spark)).cache()
    last = None
    for scale in (1, 2, 3):
        limits = RiskLimits(5000 * scale, Decimal(5_000_000 * scale), 10 * scale)
        found = _breaches(rules.all_breaches(valid, limits))
        if last is not None:
            assert found <= last
        last = found


def test_a_trade_that_leaves_the_window_carries_only_its_time(spark):
    valid = validation.valid_trades(spark.createDataFrame(golden.rows(), schema.TRADES))
    left = rules.window_changes(valid).where("_change = -1")
    assert left.count() == valid.count()
    assert left.where("trade_id IS NOT NULL OR symbol IS NOT NULL OR timestamp IS NOT NULL").isEmpty()

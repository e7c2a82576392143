"""Plan checks: filters reach the scan, no Python in the hot path, windows are partitioned."""

from tradesentry.operators import pnl, rules, validation
from tradesentry.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_and_report_run_without_python(spark, sf001):
    valid = validation.valid_trades(tables.read_trades(spark, sf001))
    for df in (rules.all_breaches(valid), pnl.daily_pnl(valid), rules.rolling_trade_counts(valid)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_scans_read_only_the_needed_columns(spark, sf001):
    log = tables.read_breach_log(spark, sf001)
    df = log.where(log.breach_type == "exposure_cap").select("breach_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(breach_type), EqualTo(breach_type,exposure_cap)]" in plan
    assert "ReadSchema: struct<breach_id:bigint,breach_type:string>" in plan


def test_rolling_window_is_partitioned_by_day_trader_and_bucket(spark, sf001):
    valid = validation.valid_trades(tables.read_trades(spark, sf001))
    plan = _plan(rules.rolling_trade_counts(valid))
    assert "Window [" in plan
    assert "hashpartitioning(trade_date" in plan and "_bucket" in plan

"""Ready-to-run jobs over a folder of stored tables.

Each function takes a session and a folder holding ``trades``,
``breach_log``, ``pnl_report`` and ``trade_drops`` (one Parquet file or
directory per table) and returns the job's result as a lazy DataFrame. The
functions only wire readers to operators with the default limits; teams
with other layouts call the operators directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry.operators import activity, analytics, evidence, logs, lots, pnl, pretrade, rules, trade_files, validation
from tradesentry.plans import end_of_day, load, report, risk
from tradesentry.session import scratch_table, stored
from tradesentry.sources import landed, tables

DEFAULT_DAY = dt.date(2024, 1, 15)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.valid_trades(tables.read_trades(spark, data_dir))


def _stored_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades for jobs that read them several times: derived once and written."""
    return stored(_valid(spark, data_dir), "valid_trades")


def _valid_days(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Valid trades of ``[first, last]``: reads the range and the rows sharing its ids."""
    return validation.valid_trades_in_range(tables.read_trades(spark, data_dir), first, last)


def _log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.breach_log_by_day(tables.read_breach_log(spark, data_dir), _valid(spark, data_dir))


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = _stored_valid(spark, data_dir)
    counts = pnl.breach_counts(pnl.breach_log_by_day(tables.read_breach_log(spark, data_dir), valid))
    return pnl.daily_pnl_report(pnl.daily_pnl(valid), counts)


# Integrity of the trades table.


def trade_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.trade_violations(tables.read_trades(spark, data_dir))


def trades_for_day(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    return validation.trades_for_day(_valid_days(spark, data_dir, day, day), day)


def trade_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.trade_value_mismatches(_valid(spark, data_dir))


# Risk rules.


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.net_positions(_valid(spark, data_dir))


def position_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.position_limit_breaches(_valid(spark, data_dir))


def exposure_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.exposure_cap_breaches(_valid(spark, data_dir))


def rolling_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rolling_trade_counts(_stored_valid(spark, data_dir)).drop("symbol")


def trade_frequency_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.trade_frequency_breaches(_stored_valid(spark, data_dir))


def peak_trade_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.peak_trade_frequency(_stored_valid(spark, data_dir)).drop("peak_symbol")


def all_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.all_breaches(_stored_valid(spark, data_dir))


def breach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.breach_summary(_stored_valid(spark, data_dir))


def multi_breach_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.multi_breach_trades(rules.all_breaches(_stored_valid(spark, data_dir)))


def breach_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    breaches = rules.with_breach_ids(rules.all_breaches(_stored_valid(spark, data_dir)))
    return breaches.select("trade_id", "breach_type", "breach_id")


# PnL and the daily report.


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.daily_pnl(_valid(spark, data_dir))


def breach_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log_by_day(spark, data_dir)


def breach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.breach_counts(_log_by_day(spark, data_dir))


def daily_pnl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir)


def top_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.top_pnl(_report(spark, data_dir))


def pnl_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.pnl_range_totals(pnl.daily_pnl(_valid(spark, data_dir)))


def trader_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trader_day_summary(_stored_valid(spark, data_dir))


def symbol_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.symbol_day_summary(_valid(spark, data_dir))


# Breach history, what-if and calibration.


def trader_breach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trader_breach_history(rules.all_breaches(_stored_valid(spark, data_dir)))


def repeat_offenders(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    return analytics.repeat_offenders(rules.all_breaches(_stored_valid(spark, data_dir)), min_days)


def limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.limit_sensitivity(_stored_valid(spark, data_dir))


def position_limit_calibration(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return analytics.position_limit_calibration(_valid(spark, data_dir), share)


def frequency_limit_calibration(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return analytics.frequency_limit_calibration(_stored_valid(spark, data_dir), share)


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_trade_value_quantiles(_valid(spark, data_dir))


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_traders(_valid(spark, data_dir))


# The stored breach log and report.


def orphan_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.orphan_breaches(tables.read_breach_log(spark, data_dir), tables.read_trades(spark, data_dir))


def breach_log_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.breach_log_violations(tables.read_breach_log(spark, data_dir))


def duplicate_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.duplicate_breaches(tables.read_breach_log(spark, data_dir))


def pnl_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.pnl_report_latest(tables.read_pnl_report(spark, data_dir))


def duplicate_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.duplicate_report_keys(tables.read_pnl_report(spark, data_dir))


def pnl_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = logs.pnl_report_latest(tables.read_pnl_report(spark, data_dir))
    return logs.pnl_report_drift(stored, _report(spark, data_dir))


def late_trade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.late_trade_days(_valid(spark, data_dir))


def day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.day_coverage(
        _stored_valid(spark, data_dir), _log_by_day(spark, data_dir), tables.read_pnl_report(spark, data_dir)
    )


# Jobs that write tables. Each call writes into a new folder under the
# session's shared working folder and returns what it wrote, read back.

FEBRUARY = (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def breach_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored breach log without rerun copies, as a new table."""
    return stored(logs.breach_log_dedup(tables.read_breach_log(spark, data_dir)), "breach_log_dedup")


def trades_validated_write(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_table(spark, "trades_validated")
    load.write_validated_trades(spark, tables.read_trades(spark, data_dir), root)
    return load.read_validated_trades(spark, root).select(*load.VALIDATED.fieldNames())


def risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_table(spark, "breach_log")
    risk.log_counts(risk.run_risk(spark, _stored_valid(spark, data_dir), root))
    return risk.read_breach_log(spark, root)


def risk_run_day(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    root = scratch_table(spark, "breach_log")
    risk.log_counts(risk.run_risk(spark, _valid_days(spark, data_dir, day, day), root, day, day))
    return risk.read_breach_log(spark, root).where(F.col("trade_date") == F.lit(day))


def risk_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week of trade days per job, stopping after a few days, then resume to the end."""
    root = scratch_table(spark, "backfill")
    load.write_validated_trades(spark, tables.read_trades(spark, data_dir), f"{root}/trades")
    valid = load.read_validated_trades(spark, f"{root}/trades")
    risk.backfill_risk(spark, valid, f"{root}/breach_log", max_days=3)
    risk.backfill_risk(spark, valid, f"{root}/breach_log", days_per_job=7)
    return risk.read_breach_log(spark, f"{root}/breach_log")


def breach_log_rerun(
    spark: SparkSession, data_dir: str, first: dt.date = FEBRUARY[0], last: dt.date = FEBRUARY[1]
) -> DataFrame:
    root = scratch_table(spark, "breach_log_rerun")
    risk.import_stored_log(spark, tables.read_breach_log(spark, data_dir), _valid(spark, data_dir), root)
    risk.rerun_breach_log(spark, _valid_days(spark, data_dir, first, last), root, first, last)
    return risk.dated_log_table(spark, root).read()


def pnl_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_table(spark, "pnl_report")
    run = report.run_report(
        spark, _valid(spark, data_dir), tables.read_breach_log(spark, data_dir), f"{root}/table", f"{root}/csv"
    )
    report.log_top(run)
    return run.written


def pnl_report_day(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    root = scratch_table(spark, "pnl_report")
    run = report.run_report(
        spark,
        _valid_days(spark, data_dir, day, day),
        tables.read_breach_log(spark, data_dir),
        f"{root}/table",
        f"{root}/csv",
        day,
        day,
    )
    report.log_top(run)
    return run.written


def pnl_report_rerun(
    spark: SparkSession, data_dir: str, first: dt.date = FEBRUARY[0], last: dt.date = FEBRUARY[1]
) -> DataFrame:
    root = scratch_table(spark, "pnl_report_rerun")
    report.import_stored_report(spark, tables.read_pnl_report(spark, data_dir), root)
    valid = _valid_days(spark, data_dir, first, last)
    report.rerun_report(spark, valid, tables.read_breach_log(spark, data_dir), root, first, last)
    return report.serial_report_table(spark, root).read()


def pnl_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_table(spark, "pnl_csv")
    out = report.export_csv(_report(spark, data_dir), root)
    return report.read_csv_export(spark, out)


# Landed trade files.


def trade_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = trade_files.parsed_lines(tables.read_trade_drops(spark, data_dir))
    decided = trade_files.decide_files(lines, tables.read_trades(spark, data_dir))
    return trade_files.file_violations(decided)


def trade_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_table(spark, "trade_load")
    load.load_trade_files(spark, tables.read_trade_drops(spark, data_dir), tables.read_trades(spark, data_dir), root)
    return load.read_loaded_trades(spark, root).select(*load.LOADED_COLUMNS)


def landed_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw landed files: split, check, accept or reject each whole, append accepted trades."""
    root = scratch_table(spark, "landed_load")
    records = landed.split_records(tables.read_landed_files(spark, data_dir))
    load.load_trade_files(spark, records, tables.read_trades(spark, data_dir), root)
    return load.read_loaded_trades(spark, root).select(*load.LOADED_COLUMNS)


def end_of_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in landed files and bring breaches and report of the days they touch up to date."""
    records = landed.split_records(tables.read_landed_files(spark, data_dir))
    trades = tables.read_trades(spark, data_dir)
    return end_of_day.run_end_of_day(spark, records, trades, scratch_table(spark, "end_of_day"))


# Further reviews of positions and of the stored log.


def intraday_position_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.intraday_position_peaks(_stored_valid(spark, data_dir))


def frequency_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.frequency_burst_episodes(_stored_valid(spark, data_dir))


def breach_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = _stored_valid(spark, data_dir)
    log_by_day = pnl.breach_log_by_day(tables.read_breach_log(spark, data_dir), valid)
    return logs.breach_log_drift(log_by_day, rules.all_breaches(valid))


# Profit with lots held overnight, books at market prices, and bars of equal quantity.


def realised_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.realised_pnl(_stored_valid(spark, data_dir))


def mark_to_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = _stored_valid(spark, data_dir)
    return lots.market_report(valid, stored(lots.realised_pnl(valid), "realised_pnl"))


def trader_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.trader_drawdowns(stored(mark_to_market_report(spark, data_dir), "market_report"))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.volume_bars(_stored_valid(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.value_at_risk(_stored_valid(spark, data_dir))


# The trades behind breaches, and how much and by whom symbols are traded.


def breach_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = evidence.contributions(_stored_valid(spark, data_dir))
    return evidence.breach_evidence(stored(parts, "breach_parts"))


def unusual_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unusual_volume_days(_valid(spark, data_dir))


def active_traders_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary per symbol and trade day, and answer 30-day ranges from the summaries."""
    return activity.active_traders_by_range(stored(activity.daily_traders(_valid(spark, data_dir)), "daily_traders"))


# What enforcing the limits, or knowing of late trades, would have changed.


def pretrade_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return pretrade.pretrade_replay(_valid(spark, data_dir))


def late_breach_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of a run at the end of each trade day against those of all trades known now."""
    in_time = F.to_date("created_at") <= F.to_date("timestamp")
    marked = validation.valid_trades_then_and_now(tables.read_trades(spark, data_dir), in_time)
    trades = stored(marked.drop("price", "created_at"), "trades_then_and_now")
    first, final = (rules.all_breaches(trades.where(mark)) for mark in ("valid_then", "valid_now"))
    return logs.late_breach_changes(first, final)

"""End of day: take in landed files, then bring breaches and report of every touched day up to date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.operators import pnl, rules, validation
from tradesentry.plans import load, report, risk
from tradesentry.plans.storage import RUN, written_at
from tradesentry.schema import DEFAULT_LIMITS, RiskLimits
from tradesentry.session import stored

log = logging.getLogger(__name__)


def pending_days(spark: SparkSession, root: str) -> list:
    """Trade days with trades loaded after the day's report was last written.

    One row per trade day reaches the driver. Loads and reports carry the time of their run, so
    a stop between a load and its report leaves the days pending.
    """
    loads = load.loaded_trades(spark, f"{root}/loaded").groupBy("trade_date").agg(F.max(RUN).alias("loaded"))
    reported = report.report_table(spark, f"{root}/pnl_report").runs().toDF("trade_date", "reported")
    behind = F.col("reported").isNull() | (F.col("reported") < F.col("loaded"))
    rows = loads.join(reported, "trade_date", "left").where(behind).select("trade_date").collect()
    return sorted(row.trade_date for row in rows)


def run_end_of_day(
    spark: SparkSession, files: DataFrame, trades: DataFrame, root: str, limits: RiskLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Load ``files``, then rerun rules and report for every trade day with new trades.

    ``files`` are landed records (``landed.split_records``), ``trades`` the stored trades. Under
    ``root`` this keeps the loaded trades and quarantined files (``loaded``), the breach log
    (``breach_log``), the report (``pnl_report``) and its CSV exports (``csv``). The report is
    written last, so a day counts as done only when all of them agree. Running again with the
    same files changes nothing. Returns the report of all days that have loaded trades.
    """
    load.load_trade_files(spark, files, trades, f"{root}/loaded")
    days = pending_days(spark, root)
    table = report.report_table(spark, f"{root}/pnl_report")
    if days:
        loaded = load.read_loaded_trades(spark, f"{root}/loaded").where(F.col("trade_date").isin(days))
        known = validation.valid_trades_in_range(trades, days[0], days[-1]).where(F.col("trade_date").isin(days))
        columns = ["trade_date", *schema.TRADE_COLUMNS]
        current = stored(known.select(*columns).unionByName(loaded.select(*columns)), "current_trades")
        summary = risk.run_risk_days(spark, current, f"{root}/breach_log", days, limits)
        risk.log_counts(summary)
        found = risk.breach_log_table(spark, f"{root}/breach_log").read_run(summary.run)
        rows = stored(pnl.daily_pnl_report(pnl.daily_pnl(current), pnl.breach_counts(found)), "day_reports")
        report.export_csv(rows, f"{root}/csv")
        covered = spark.createDataFrame([(day,) for day in days], "report_date date")
        table.write(
            rows.select("*", report.report_id().alias("report_id"), written_at().alias("generated_at")), covered
        )
        log.info("end of day: %d days brought up to date, %s to %s", len(days), days[0], days[-1])
    with_loads = load.read_loaded_trades(spark, f"{root}/loaded").select(F.col("trade_date").alias("report_date"))
    return table.read().join(with_loads.distinct(), "report_date", "left_semi").select(*schema.REPORT_COLUMNS)

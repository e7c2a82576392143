"""Command line: run the jobs for one date or a range of dates.

    python -m tradesentry validate --trades DATA/trades.parquet --out WAREHOUSE/trades
    python -m tradesentry risk --trades WAREHOUSE/trades --log WAREHOUSE/breach_log --date 2024-06-15
    python -m tradesentry report --trades WAREHOUSE/trades --log WAREHOUSE/breach_log \\
        --report WAREHOUSE/pnl_report --csv EXPORTS/pnl --date 2024-06-15
    python -m tradesentry load-files --landing LANDING/ --trades DATA/trades.parquet --out WAREHOUSE/loaded

``--trades`` names either a stored trades table (Parquet) or a validated
table written by ``validate``; ``--log`` for ``report`` is the breach log a
``risk`` run keeps. Dates are ISO ``yyyy-mm-dd``; ``--first``/``--last``
give a range instead of ``--date``. Under ``spark-submit`` the session comes
from the cluster's settings.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tradesentry import schema
from tradesentry.operators import validation
from tradesentry.plans import load, report, risk
from tradesentry.plans.storage import path_exists
from tradesentry.schema import RiskLimits
from tradesentry.session import build_session
from tradesentry.sources.landed import read_landed_files


def _valid(spark: SparkSession, path: str) -> DataFrame:
    """Valid trades from a validated table folder, else from a stored trades table."""
    if path_exists(spark, f"{path}/valid"):
        return load.read_validated_trades(spark, path)
    return validation.valid_trades(spark.read.schema(schema.TRADES).parquet(path))


def _range(args) -> tuple[dt.date | None, dt.date | None]:
    if args.date:
        day = dt.date.fromisoformat(args.date)
        return day, day
    first = dt.date.fromisoformat(args.first) if args.first else None
    last = dt.date.fromisoformat(args.last) if args.last else None
    return first, last


def _logged_breaches(spark: SparkSession, root: str) -> DataFrame:
    """A risk run's log in the stored breach-log layout, for counting."""
    rows = risk.read_breach_log(spark, root)
    return rows.selectExpr(
        "CAST(NULL AS BIGINT) AS breach_id",
        "trade_id",
        "symbol",
        "trader_id",
        "breach_type",
        "breach_value",
        "threshold",
        "flagged_at",
    )


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tradesentry", description="Trade surveillance and daily PnL jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    def dates(cmd):
        cmd.add_argument("--date", help="one trade day, yyyy-mm-dd")
        cmd.add_argument("--first", help="first trade day of a range")
        cmd.add_argument("--last", help="last trade day of a range")

    v = sub.add_parser("validate", help="write valid trades by trade day and set the others aside")
    v.add_argument("--trades", required=True)
    v.add_argument("--out", required=True)

    r = sub.add_parser("risk", help="run the risk rules and replace those days in the breach log")
    r.add_argument("--trades", required=True)
    r.add_argument("--log", required=True)
    r.add_argument("--position-limit", type=int, default=schema.DEFAULT_LIMITS.position_limit)
    r.add_argument("--exposure-cap", type=Decimal, default=schema.DEFAULT_LIMITS.exposure_cap)
    r.add_argument("--frequency-limit", type=int, default=schema.DEFAULT_LIMITS.frequency_limit)
    r.add_argument("--window-minutes", type=float, default=60.0)
    r.add_argument("--day-by-day", action="store_true", help="write one day at a time and resume")
    r.add_argument("--days-per-job", type=int, default=1, help="with --day-by-day: days per job")
    dates(r)

    rep = sub.add_parser("report", help="build, store and export the daily PnL report")
    rep.add_argument("--trades", required=True)
    rep.add_argument("--log", required=True)
    rep.add_argument("--report", required=True)
    rep.add_argument("--csv")
    rep.add_argument("--top", type=int, default=15)
    dates(rep)

    lf = sub.add_parser("load-files", help="check landed trade files and load the accepted ones")
    lf.add_argument("--landing", required=True)
    lf.add_argument("--trades", required=True, help="stored trades whose ids must not repeat")
    lf.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = spark or build_session()
    if args.command == "validate":
        trades = spark.read.schema(schema.TRADES).parquet(args.trades)
        load.write_validated_trades(spark, trades, args.out)
    elif args.command == "risk":
        limits = RiskLimits(
            args.position_limit,
            args.exposure_cap,
            args.frequency_limit,
            dt.timedelta(minutes=args.window_minutes),
        )
        first, last = _range(args)
        valid = _valid(spark, args.trades)
        if args.day_by_day:
            risk.backfill_risk(spark, valid, args.log, first, last, limits, days_per_job=args.days_per_job)
        else:
            risk.log_counts(risk.run_risk(spark, valid, args.log, first, last, limits))
    elif args.command == "report":
        first, last = _range(args)
        run = report.run_report(
            spark, _valid(spark, args.trades), _logged_breaches(spark, args.log), args.report, args.csv, first, last, args.top
        )
        report.log_top(run)
    elif args.command == "load-files":
        trades = spark.read.schema(schema.TRADES).parquet(args.trades)
        load.load_trade_files(spark, read_landed_files(spark, args.landing), trades, args.out)
    return 0

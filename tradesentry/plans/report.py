"""Report runs: build the daily PnL report, store it by day, export CSV, show the top rows.

The report reads breach counts from the stored log and does not rerun the
rules. The report table is a ``DayTable`` replaced by report day, so a
rerun leaves each (report_date, trader_id, symbol) once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import logging

from tradesentry import schema
from tradesentry.operators import pnl
from tradesentry.plans.risk import covered_days, in_range
from tradesentry.plans.storage import DayTable, written_at
from tradesentry.schema import CSV_COLUMNS

log = logging.getLogger(__name__)

STORED_REPORT = schema.StructType(
    [
        schema.StructField("report_date", schema.DateType()),
        schema.StructField("trader_id", schema.StringType()),
        schema.StructField("symbol", schema.StringType()),
        schema.StructField("total_bought", schema.MONEY),
        schema.StructField("total_sold", schema.MONEY),
        schema.StructField("net_pnl", schema.MONEY),
        schema.StructField("trade_count", schema.LongType()),
        schema.StructField("breach_count", schema.LongType()),
        schema.StructField("report_id", schema.StringType()),
        schema.StructField("generated_at", schema.TimestampNTZType()),
    ]
)

# The report in the stored layout (serial BIGINT ids).
SERIAL_REPORT = schema.StructType(
    [schema.StructField("report_id", schema.LongType())]
    + [f for f in STORED_REPORT.fields if f.name not in ("report_id",)]
)


def report_table(spark: SparkSession, root: str) -> DayTable:
    return DayTable(spark, root, STORED_REPORT, "report_date")


def serial_report_table(spark: SparkSession, root: str) -> DayTable:
    return DayTable(spark, root, SERIAL_REPORT, "report_date")


def report_id() -> F.Column:
    """Stable id of a report row from its key (date, trader, symbol), SHA-256 of an unambiguous encoding."""
    return F.sha2(
        F.to_json(F.array(F.col("report_date").cast("string"), F.col("trader_id"), F.col("symbol"))), 256
    )


def build_report(valid: DataFrame, log: DataFrame, first=None, last=None) -> DataFrame:
    """Daily PnL of ``[first, last]`` with breach counts from the stored log."""
    scoped = in_range(valid, first, last)
    counts = pnl.breach_counts(pnl.breach_log_by_day(log, valid))
    return pnl.daily_pnl_report(pnl.daily_pnl(scoped), in_range(counts, first, last))


@dataclass
class ReportRun:
    run: int
    written: DataFrame
    top: DataFrame
    csv_dir: str | None


def run_report(
    spark: SparkSession,
    valid: DataFrame,
    log: DataFrame,
    report_root: str,
    csv_root: str | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
    top_k: int = 15,
    generated_at: dt.datetime | None = None,
) -> ReportRun:
    """Store the report of ``[first, last]`` (every day when open), replacing those days;
    then export the written days as CSV and derive the top rows from them."""
    table = report_table(spark, report_root)
    rows = build_report(valid, log, first, last).select(
        *schema.REPORT_COLUMNS, report_id().alias("report_id"), written_at(generated_at).alias("generated_at")
    )
    days = covered_days(spark, valid, first, last, "report_date")
    run = table.write(rows, days)
    written = table.read_run(run)
    csv_dir = export_csv(written, csv_root) if csv_root else None
    return ReportRun(run, written, pnl.top_pnl(written, top_k), csv_dir)


def log_top(run: ReportRun) -> list[tuple]:
    """Log, and return, the top rows per report day (at most k rows per day are collected)."""
    rows = [
        tuple(r)
        for r in run.top.select("report_date", "rank", "trader_id", "symbol", "net_pnl_text", "trade_count", "breach_count")
        .orderBy("report_date", "rank")
        .collect()
    ]
    for day, rank, trader, symbol, amount, trades, breaches in rows:
        log.info("%s %2d  %-10s %-12s %18s %8d %8d", day, rank, trader, symbol, amount, trades, breaches)
    return rows


def export_csv(report: DataFrame, csv_root: str) -> str:
    """Write one folder per report day, each with one CSV file and a header line.

    Every export goes to a new folder under ``csv_root`` (returned), so an
    export never overwrites an earlier one. Amounts are written as plain
    decimals with two places, dates as yyyy-MM-dd; text keeps its white space,
    and fields holding the separator, a quote or a line break are quoted. A day's rows are gathered
    into one task, because the day's file is a single file.
    """
    out = f"{csv_root.rstrip('/')}/export-{uuid.uuid4().hex[:12]}"
    as_text = report.select(
        *[F.col(c).cast("string").alias(c) for c in CSV_COLUMNS],
        F.col("report_date").cast("string").alias("day"),
    )
    (
        as_text.repartition("day")
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("day")
        .csv(out)
    )
    return out


def read_csv_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """All rows of a CSV export, every field as text."""
    text_schema = schema.StructType([schema.StructField(c, schema.StringType()) for c in CSV_COLUMNS])
    rows = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(export_dir)
    )
    return rows.select(*CSV_COLUMNS)


def import_stored_report(spark: SparkSession, stored: DataFrame, report_root: str) -> int:
    """Bring a report in the stored layout into a day table."""
    table = serial_report_table(spark, report_root)
    rows = stored.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERIAL_REPORT.fields]
    )
    return table.write(rows, stored.select("report_date").distinct())


def rerun_report(
    spark: SparkSession,
    valid: DataFrame,
    log: DataFrame,
    report_root: str,
    first: dt.date,
    last: dt.date,
    generated_at: dt.datetime | None = None,
) -> int:
    """Replace the days ``[first, last]`` of a report kept in the stored layout.

    New rows get ids above every stored id; days of the range without valid
    trades end up empty; rows outside the range stay as stored.
    """
    table = serial_report_table(spark, report_root)
    top = table.read().agg(F.max("report_id").alias("m")).first()["m"] or 0
    fresh = build_report(valid, log, first, last).select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("report_id"),
        *schema.REPORT_COLUMNS,
        written_at(generated_at).alias("generated_at"),
    )
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"))
    return table.write(fresh, days)

"""Risk runs: apply the three rules and keep the breach log, safe to rerun.

The breach log is a ``DayTable``, replaced by trade day.
A run covers a set of trade days: every day of a closed range, else the range's
days with valid trades. It replaces exactly those days,
so a rerun never duplicates breaches, a rerun that finds none empties its
days, and days outside the run are untouched. Breach ids are hashes of
(trade_id, breach_type), equal in every run.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.operators import pnl, rules
from tradesentry.plans.storage import DayTable, written_at
from tradesentry.schema import DEFAULT_LIMITS, RiskLimits

log = logging.getLogger(__name__)

# Breach log in the stored layout (serial BIGINT ids), dated by trade day.
DATED_LOG = schema.StructType(
    [schema.StructField("trade_date", schema.DateType())] + list(schema.BREACH_LOG.fields)
)


def breach_log_table(spark: SparkSession, root: str) -> DayTable:
    return DayTable(spark, root, schema.RISK_LOG)


def dated_log_table(spark: SparkSession, root: str) -> DayTable:
    return DayTable(spark, root, DATED_LOG)


def in_range(df: DataFrame, first: dt.date | None, last: dt.date | None, column: str = "trade_date") -> DataFrame:
    if first is not None:
        df = df.where(F.col(column) >= F.lit(first))
    if last is not None:
        df = df.where(F.col(column) <= F.lit(last))
    return df


def covered_days(
    spark: SparkSession,
    valid: DataFrame,
    first: dt.date | None,
    last: dt.date | None,
    column: str = "trade_date",
) -> DataFrame:
    """Days a run covers: every day of a closed range, else the range's days with trades."""
    if first is not None and last is not None:
        return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(column))
    return in_range(valid, first, last).select(F.col("trade_date").alias(column)).distinct()


@dataclass
class RunSummary:
    run: int
    counts: DataFrame
    """Per covered day: breaches per rule and in total, from the written rows."""


def _daily_counts(rows: DataFrame, days: DataFrame) -> DataFrame:
    per_day = rules.breach_counts_by_type(rows, "trade_date")
    zero = F.lit(0).cast("bigint")
    return days.join(per_day, "trade_date", "left").select(
        "trade_date",
        *[F.coalesce(c, zero).alias(c) for c in ("position_breaches", "exposure_breaches", "frequency_breaches")],
        F.coalesce("breaches", zero).alias("total_breaches"),
    )


def run_risk(
    spark: SparkSession,
    valid: DataFrame,
    log_root: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
    limits: RiskLimits = DEFAULT_LIMITS,
    flagged_at: dt.datetime | None = None,
) -> RunSummary:
    """Run the rules over the valid trades of ``[first, last]`` (all days when open) and
    replace those days in the breach log at ``log_root``. ``flagged_at`` fixes the
    write time (default: now)."""
    summary = _write_run(
        in_range(valid, first, last),
        covered_days(spark, valid, first, last),
        breach_log_table(spark, log_root),
        limits,
        flagged_at,
    )
    log.info("risk run %s wrote days %s..%s", summary.run, first, last)
    return summary


def run_risk_days(
    spark: SparkSession,
    valid: DataFrame,
    log_root: str,
    days: list[dt.date],
    limits: RiskLimits = DEFAULT_LIMITS,
    flagged_at: dt.datetime | None = None,
) -> RunSummary:
    """Run the rules over the listed trade days only and replace exactly those days.

    The days are literals, so a ``valid`` table partitioned by trade day is
    read for those days alone.
    """
    scoped = valid.where(F.col("trade_date").isin(*days))
    covered = spark.createDataFrame([(d,) for d in days], "trade_date date")
    summary = _write_run(scoped, covered, breach_log_table(spark, log_root), limits, flagged_at)
    log.info("risk run %s wrote %d days from %s to %s", summary.run, len(days), min(days), max(days))
    return summary


def _write_run(
    scoped: DataFrame,
    days: DataFrame,
    table: DayTable,
    limits: RiskLimits,
    flagged_at: dt.datetime | None,
) -> RunSummary:
    breaches = rules.with_breach_ids(rules.all_breaches(scoped, limits)).withColumn(
        "flagged_at", written_at(flagged_at)
    )
    run = table.write(breaches, days)
    return RunSummary(run, _daily_counts(table.read_run(run), days))


def log_counts(summary: RunSummary) -> list[tuple]:
    """Log, and return, the run's breaches per rule and in total for each covered day.

    One row per covered trade day is collected: bounded by the calendar.
    """
    rows = [tuple(r) for r in summary.counts.orderBy("trade_date").collect()]
    for day, position, exposure, frequency, total in rows:
        log.info(
            "%s  position %d  exposure %d  frequency %d  total %d", day, position, exposure, frequency, total
        )
    return rows


def read_breach_log(spark: SparkSession, log_root: str) -> DataFrame:
    return breach_log_table(spark, log_root).read()


def finished_days(spark: SparkSession, log_root: str) -> DataFrame:
    return breach_log_table(spark, log_root).runs().select("trade_date")


def backfill_risk(
    spark: SparkSession,
    valid: DataFrame,
    log_root: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
    limits: RiskLimits = DEFAULT_LIMITS,
    max_days: int | None = None,
    days_per_job: int = 1,
) -> list[dt.date]:
    """Run the rules over the unfinished trade days in ascending order, skipping finished days.

    Pending days are taken ``days_per_job`` at a time: each group is one
    Spark job. A day is finished when that job has ended, which makes its rows
    visible; a group interrupted before that is redone from scratch on the
    next call. One day per job keeps the redone work after a stop smallest
    and already fills a large cluster at full volume; more days per job
    spread fixed job costs when days are small. ``max_days`` bounds the days
    done per call. ``valid`` should be a stored table partitioned by trade
    day (see ``load.write_validated_trades``) so that each job reads its
    days alone. Returns the days done by this call.
    """
    if days_per_job < 1:
        raise ValueError("days_per_job is at least 1")
    todo = in_range(valid, first, last).select("trade_date").distinct()
    todo = todo.join(finished_days(spark, log_root), "trade_date", "left_anti")
    # One row per trade day: bounded by the calendar, not by the data volume.
    days = sorted(r["trade_date"] for r in todo.collect())
    if max_days is not None:
        days = days[:max_days]
    for start in range(0, len(days), days_per_job):
        run_risk_days(spark, valid, log_root, days[start : start + days_per_job], limits)
    return days


def rerun_breach_log(
    spark: SparkSession,
    valid: DataFrame,
    log_root: str,
    first: dt.date,
    last: dt.date,
    limits: RiskLimits = DEFAULT_LIMITS,
    flagged_at: dt.datetime | None = None,
) -> int:
    """Replace the days ``[first, last]`` of a log kept in the stored layout (serial ids).

    New breaches get ids above every id in the log, so they never collide
    with stored rows; rows of other days, and rows without a day, stay as
    they are.
    """
    table = dated_log_table(spark, log_root)
    top = table.read().agg(F.max("breach_id").alias("m")).first()["m"] or 0
    breaches = rules.all_breaches(in_range(valid, first, last), limits)
    fresh = breaches.select(
        "trade_date",
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("breach_id"),
        "trade_id",
        "symbol",
        "trader_id",
        "breach_type",
        "breach_value",
        "threshold",
        written_at(flagged_at).alias("flagged_at"),
    )
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("trade_date"))
    return table.write(fresh, days)


def import_stored_log(spark: SparkSession, stored_log: DataFrame, valid: DataFrame, log_root: str) -> int:
    """Bring a breach log in the stored layout into a day table, dated by its trades."""
    table = dated_log_table(spark, log_root)
    dated = pnl.breach_log_by_day(stored_log, valid)
    days = dated.select("trade_date").distinct()
    return table.write(dated, days)

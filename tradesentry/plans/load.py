"""Loads: the validated trades table and landed trade files.

``write_validated_trades`` rewrites stored trades as a table partitioned by
trade day that holds only valid trades, and sets the others aside with their
reasons. ``load_trade_files`` checks landed files, appends the accepted
files' trades to a trades table partitioned by trade day and quarantines the
rejected files' lines. The stored lines name their files, so a restart
neither reloads nor rejects a file twice.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tradesentry import schema
from tradesentry.functions.columns import trade_date
from tradesentry.operators import trade_files, validation
from tradesentry.plans.storage import RUN, DayTable, read_or_empty
from tradesentry.session import stored

log = logging.getLogger(__name__)

VALIDATED = StructType([StructField("trade_date", schema.DateType())] + list(schema.TRADES.fields))
SET_ASIDE = StructType([*VALIDATED.fields, StructField("reasons", ArrayType(StringType()))])

LOADED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", schema.IntegerType()),
        StructField("trade_date", schema.DateType()),
    ]
    + [f for f in schema.TRADES.fields if f.name != "created_at"]
)
# Columns of a loaded trade, in output order.
LOADED_COLUMNS = (
    "source_file",
    "line_no",
    "trade_id",
    "symbol",
    "trader_id",
    "trade_type",
    "quantity",
    "price",
    "trade_value",
    "timestamp",
    "trade_date",
)
QUARANTINE = StructType(list(schema.TRADE_DROPS.fields) + [StructField("reasons", ArrayType(StringType()))])


def validated_table(spark: SparkSession, root: str) -> DayTable:
    return DayTable(spark, f"{root}/valid", VALIDATED)


def set_aside_table(spark: SparkSession, root: str) -> DayTable:
    return DayTable(spark, f"{root}/set_aside", SET_ASIDE)


@dataclass
class WriteCounts:
    valid_rows: int
    set_aside_rows: int


def write_validated_trades(spark: SparkSession, trades: DataFrame, root: str) -> WriteCounts:
    """Write valid trades by trade day under ``root/valid`` and the rest under ``root/set_aside``.

    The checked rows are computed once and written, then dealt to both tables. Both are
    replaced for every day that occurs in ``trades``.
    """
    dated = validation.checked_trades(trades).withColumn("trade_date", trade_date())
    checked = stored(dated, "checked_trades")
    days = checked.select("trade_date")
    seen_valid, seen_aside = Observation("valid"), Observation("set_aside")
    count = F.count(F.lit(1)).alias("rows")
    validated_table(spark, root).write(checked.where(F.size("reasons") == 0).observe(seen_valid, count), days)
    set_aside_table(spark, root).write(checked.where(F.size("reasons") > 0).observe(seen_aside, count), days)
    counts = WriteCounts(seen_valid.get["rows"], seen_aside.get["rows"])
    log.info("validated trades: %d written, %d set aside", counts.valid_rows, counts.set_aside_rows)
    return counts


def read_validated_trades(spark: SparkSession, root: str) -> DataFrame:
    return validated_table(spark, root).read()


@dataclass
class LoadResult:
    files_accepted: int
    files_rejected: int
    lines_read: int
    lines_accepted: int
    lines_rejected: int


def loaded_trades(spark: SparkSession, root: str) -> DataFrame:
    """Loaded trades with the time of their load, in ``run``."""
    return read_or_empty(spark, f"{root}/trades", StructType([*LOADED.fields]).add(RUN, "long"))


def read_loaded_trades(spark: SparkSession, root: str) -> DataFrame:
    return loaded_trades(spark, root).drop(RUN)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All lines of rejected files, with their reasons."""
    return read_or_empty(spark, f"{root}/quarantine", QUARANTINE)


def decided_files(loaded: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Files that a load has accepted or rejected: those whose lines are stored."""
    return loaded.select("source_file").union(quarantine.select("source_file")).distinct()


def load_trade_files(spark: SparkSession, drops: DataFrame, stored_trades: DataFrame, root: str) -> LoadResult:
    """Check and load landed files not decided before; append accepted trades under ``root/trades``.

    ``stored_trades`` are the trades already stored elsewhere; ids loaded by earlier runs into
    ``root/trades`` count as stored too. Rejected files' lines are appended to
    ``root/quarantine`` with their reasons. The stored lines say which files are decided, so a
    rerun takes each file once. After a stop between the two appends, the files left over are
    checked again, with the same outcome.
    """
    loaded = read_loaded_trades(spark, root)
    pending = drops.join(decided_files(loaded, read_quarantine(spark, root)), "source_file", "left_anti")
    lines = stored(trade_files.parsed_lines(pending), "parsed_lines")
    known_ids = stored_trades.select("trade_id").unionByName(loaded.select("trade_id"))
    files, duplicates = trade_files.file_decisions(lines, known_ids)
    accepted, rejected = (F.col("status") == status for status in ("accepted", "rejected"))
    counts = files.agg(
        F.count_if(accepted),
        F.count_if(rejected),
        *[F.coalesce(F.sum(n), F.lit(0)) for n in (F.col("lines"), F.when(accepted, F.col("lines")), F.when(rejected, F.col("lines")))],
    ).first()
    result = LoadResult(*counts)
    if result.lines_rejected:
        decided = trade_files.decided_lines(lines, files, duplicates)
        trade_files.rejected_lines(decided).write.mode("append").parquet(f"{root}/quarantine")
    if result.lines_accepted:
        fresh = trade_files.accepted_trades(lines.join(files, "source_file")).withColumn(RUN, F.lit(time.time_ns()))
        fresh.hint("rebalance", "trade_date").write.mode("append").partitionBy("trade_date", RUN).parquet(f"{root}/trades")
    log.info("load: %s", result)
    return result

"""Daily cash-flow PnL, breach counts from the stored log, and the daily report.

PnL is cash flow: value sold minus value bought per trade day, trader and
symbol, with no lot matching, fees or marking to market, so an open long
position shows as a loss. Sums are exact decimals over the stored
``trade_value``.

Breach counts come from the stored breach log, not from rerunning the rules;
each logged breach is dated by the trade it names, and counted against the
trader and symbol written on the breach row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesentry.functions.columns import is_buy, is_sell, side_value
from tradesentry.schema import MONEY

KEY = ("trade_date", "trader_id", "symbol")


def daily_pnl(valid: DataFrame) -> DataFrame:
    """Value bought, value sold, trade count and net PnL per trade day, trader and symbol."""
    sums = valid.groupBy(*KEY).agg(
        F.sum(side_value(is_buy())).alias("_bought"),
        F.sum(side_value(is_sell())).alias("_sold"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return sums.select(
        *KEY,
        F.col("_bought").cast(MONEY).alias("total_bought"),
        F.col("_sold").cast(MONEY).alias("total_sold"),
        "trade_count",
        (F.col("_sold") - F.col("_bought")).cast(MONEY).alias("net_pnl"),
    )


def breach_log_by_day(log: DataFrame, valid: DataFrame) -> DataFrame:
    """Every stored breach row with the trade day of the valid trade it names (else null).

    Rows without a ``trade_id`` cannot match and bypass the join, so a large
    share of them never piles up on one join partition.
    """
    days = valid.select("trade_id", "trade_date")
    named = log.where(F.col("trade_id").isNotNull()).join(days, "trade_id", "left")
    unnamed = log.where(F.col("trade_id").isNull()).withColumn("trade_date", F.lit(None).cast("date"))
    return named.unionByName(unnamed).select(*log.columns, "trade_date")


def breach_counts(log_by_day: DataFrame) -> DataFrame:
    """Stored breaches per trade day, trader and symbol (keys from the breach rows)."""
    return (
        log_by_day.where(F.col("trade_date").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("breach_count"))
    )


def daily_pnl_report(pnl: DataFrame, counts: DataFrame) -> DataFrame:
    """Daily PnL with the stored log's breach count (0 when none) for the same key."""
    joined = pnl.join(counts, list(KEY), "left")
    return joined.select(
        F.col("trade_date").alias("report_date"),
        "trader_id",
        "symbol",
        "total_bought",
        "total_sold",
        "net_pnl",
        "trade_count",
        F.coalesce(F.col("breach_count"), F.lit(0).cast("bigint")).alias("breach_count"),
    )


def top_pnl(report: DataFrame, k: int = 15) -> DataFrame:
    """The k best rows by net PnL per report day, ties by trader then symbol.

    Spark turns the rank filter into a per-partition group limit before the
    shuffle, so only k rows per day and map task move.
    """
    order = Window.partitionBy("report_date").orderBy(
        F.col("net_pnl").desc(), F.col("trader_id").asc(), F.col("symbol").asc()
    )
    ranked = report.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "report_date",
        F.col("rank").cast("int").alias("rank"),
        "trader_id",
        "symbol",
        "net_pnl",
        F.format_number("net_pnl", 2).alias("net_pnl_text"),
        "trade_count",
        "breach_count",
    )


def pnl_range_totals(pnl: DataFrame) -> DataFrame:
    """PnL per trader and symbol over all days in the input, with the days traded."""
    wide = "decimal(20,2)"
    sums = pnl.groupBy("trader_id", "symbol").agg(
        F.count(F.lit(1)).alias("days_traded"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_bought").alias("_bought"),
        F.sum("total_sold").alias("_sold"),
    )
    return sums.select(
        "trader_id",
        "symbol",
        "days_traded",
        "trade_count",
        F.col("_bought").cast(wide).alias("total_bought"),
        F.col("_sold").cast(wide).alias("total_sold"),
        (F.col("_sold") - F.col("_bought")).cast(wide).alias("net_pnl"),
    )


def symbol_day_summary(valid: DataFrame) -> DataFrame:
    """Trades, traders, quantities and values by side, and price range per symbol and day."""
    qty = F.col("quantity").cast("bigint")
    zero = F.lit(0).cast("bigint")
    wide = "decimal(18,2)"
    sums = valid.groupBy("trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.count_distinct("trader_id").alias("trader_count"),
        F.sum(F.when(is_buy(), qty).otherwise(zero)).alias("bought_quantity"),
        F.sum(F.when(is_sell(), qty).otherwise(zero)).alias("sold_quantity"),
        F.sum(side_value(is_buy())).alias("_bought"),
        F.sum(side_value(is_sell())).alias("_sold"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return sums.select(
        "trade_date",
        "symbol",
        "trade_count",
        "trader_count",
        "bought_quantity",
        "sold_quantity",
        F.col("_bought").cast(wide).alias("total_bought"),
        F.col("_sold").cast(wide).alias("total_sold"),
        "min_price",
        "max_price",
    )

"""Profit by matching shares first in first out, books at market prices, and bars of equal quantity.

Shares are numbered in trading order: the k-th share bought and the k-th sold form a pair. Every
trade is an interval of such numbers, so pairs are found by laying the bought and the sold
intervals over each other, with at most one row per end of an interval, never one per share.

Plans. Numbers are summed in two levels, inside each day and over the days before, and intervals
are cut at fixed share numbers. So no task holds the whole history of a busy trader or symbol.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesentry.functions.columns import signed_quantity

AMOUNT = "decimal(28,2)"
#: Shares of one trader and symbol that a task pairs at once.
SPAN = 1_000_000
BAR_SIZE = 10_000

BOOK = ("trader_id", "symbol")


def _earlier_days(*keys: str):
    return Window.partitionBy(*keys).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)


def _up_to_day(*keys: str):
    return Window.partitionBy(*keys).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)


def numbered_shares(trades: DataFrame, *keys: str) -> DataFrame:
    """Add ``start`` and ``stop``: the ``shares`` of the key traded before each trade, and after it."""
    days = trades.groupBy(*keys, "trade_date").agg(F.sum("shares").alias("_day"))
    before = days.select(
        *keys, "trade_date", F.coalesce(F.sum("_day").over(_earlier_days(*keys)), F.lit(0)).alias("_before")
    )
    in_day = (
        Window.partitionBy(*keys, "trade_date")
        .orderBy("timestamp", "trade_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        trades.withColumn("_upto", F.sum("shares").over(in_day))
        .join(before, [*keys, "trade_date"])
        .withColumn("stop", F.col("_before") + F.col("_upto"))
        .withColumn("start", F.col("stop") - F.col("shares"))
        .drop("_upto", "_before")
    )


def cut_at(intervals: DataFrame, width: int, number: str) -> DataFrame:
    """Cut share intervals at the multiples of ``width``; ``number`` counts the stretches from 0."""
    stretches = F.sequence(F.expr(f"start div {width}"), F.expr(f"(stop - 1) div {width}"))
    return (
        intervals.withColumn(number, F.explode(stretches))
        .withColumn("start", F.greatest("start", F.col(number) * width))
        .withColumn("stop", F.least("stop", (F.col(number) + 1) * width))
    )


def share_pairs(valid: DataFrame, span: int = SPAN) -> DataFrame:
    """Runs of paired shares with one buying and one selling price, on the day of the later trade."""
    signed = signed_quantity()
    sides = valid.select(
        *BOOK, "trade_date", "timestamp", "trade_id", "price", (signed > 0).alias("bought"), F.abs(signed).alias("shares")
    ).where("shares > 0")
    pieces = cut_at(numbered_shares(sides, *BOOK, "bought"), span, "stretch")
    # From the last end down, the latest interval seen of each side holds the shares below this end.
    down = Window.partitionBy(*BOOK, "stretch").orderBy(F.desc("stop"))
    trade = F.struct("price", "trade_date")
    return (
        pieces.select(
            *BOOK,
            F.last(F.when(F.col("bought"), trade), ignorenulls=True).over(down).alias("buy"),
            F.last(F.when(~F.col("bought"), trade), ignorenulls=True).over(down).alias("sell"),
            (F.col("stop") - F.coalesce(F.lead("stop").over(down), F.col("stretch") * span)).alias("quantity"),
        )
        .where("quantity > 0 and buy is not null and sell is not null")
        .select(
            *BOOK,
            F.greatest("buy.trade_date", "sell.trade_date").alias("trade_date"),
            "quantity",
            ((F.col("sell.price") - F.col("buy.price")) * F.col("quantity").cast("decimal(19,0)")).alias("profit"),
        )
    )


def realised_pnl(valid: DataFrame, span: int = SPAN) -> DataFrame:
    """Shares closed and profit realised per trade day, trader and symbol, and what stays open.

    Lots are held overnight and may be sold short. A negative quantity counts on the other side.
    ``open_cost`` is what the open shares were bought for, negative if they were sold short.
    ``span`` changes how the work is split, not the result.
    """
    signed = signed_quantity()
    days = valid.groupBy("trade_date", *BOOK).agg(
        F.sum(signed).alias("_net"),
        F.sum(F.col("price") * signed.cast("decimal(19,0)")).alias("_spent"),
    )
    closed = (
        share_pairs(valid, span)
        .groupBy("trade_date", *BOOK)
        .agg(F.sum("quantity").alias("closed_quantity"), F.sum("profit").alias("realised_pnl"))
    )
    so_far = _up_to_day(*BOOK)
    profit = F.coalesce("realised_pnl", F.lit(0).cast(AMOUNT))
    return days.join(closed, ["trade_date", *BOOK], "left").select(
        "trade_date",
        *BOOK,
        F.coalesce("closed_quantity", F.lit(0).cast("bigint")).alias("closed_quantity"),
        profit.cast(AMOUNT).alias("realised_pnl"),
        F.sum("_net").over(so_far).alias("open_quantity"),
        # All money spent, less what the closed pairs cost: spent plus realised.
        (F.sum("_spent").over(so_far) + F.sum(profit).over(so_far)).cast(AMOUNT).alias("open_cost"),
    )


def last_price() -> Column:
    """The price of a group's latest trade."""
    return F.max(F.struct("timestamp", "trade_id", "price"))["price"]


def market_report(valid: DataFrame, realised: DataFrame) -> DataFrame:
    """Every trader's book at each trade day's last known prices, from the trader's first day on.

    ``realised`` is ``realised_pnl(valid)``. A symbol's price is that of its latest trade by
    anyone up to the day's end. Positions and prices hold until the next row replaces them; a
    position that is closed gives no further rows.
    """
    days = valid.select("trade_date").distinct()
    last_day = F.lit(days.agg(F.max("trade_date")).first()[0]).cast("date")

    def held_until_next(rows: DataFrame, *keys: str) -> DataFrame:
        following = F.lead("trade_date").over(Window.partitionBy(*keys).orderBy("trade_date"))
        until = F.coalesce(F.date_sub(following, 1), last_day)
        held = rows.withColumn("_until", until).withColumn("trade_date", F.explode(F.sequence("trade_date", "_until")))
        return held.drop("_until").join(days, "trade_date")

    last_prices = valid.groupBy("symbol", "trade_date").agg(last_price().alias("mark"))
    marks = held_until_next(last_prices, "symbol")
    books = held_until_next(realised.select("trade_date", *BOOK, "open_quantity", "open_cost"), *BOOK)
    value = F.col("mark") * F.col("open_quantity").cast("decimal(19,0)")
    open_books = (
        books.where("open_quantity <> 0")
        .join(marks, ["symbol", "trade_date"])
        .groupBy("trade_date", "trader_id")
        .agg(
            F.count("*").alias("open_positions"),
            F.sum(F.abs(value)).alias("gross_value"),
            F.sum(value).alias("net_value"),
            F.sum("open_cost").alias("open_cost"),
        )
    )
    earned = realised.groupBy("trader_id", "trade_date").agg(F.sum("realised_pnl").alias("earned"))
    total = F.sum("earned").over(_up_to_day("trader_id")).cast(AMOUNT)
    traders = held_until_next(earned.withColumn("realised_pnl", total), "trader_id")
    zero = F.lit(0).cast(AMOUNT)
    report = traders.join(open_books, ["trade_date", "trader_id"], "left").select(
        "trade_date",
        "trader_id",
        F.coalesce("open_positions", F.lit(0).cast("bigint")).alias("open_positions"),
        F.coalesce(F.col("gross_value").cast(AMOUNT), zero).alias("gross_value"),
        F.coalesce(F.col("net_value").cast(AMOUNT), zero).alias("net_value"),
        "realised_pnl",
        F.coalesce((F.col("net_value") - F.col("open_cost")).cast(AMOUNT), zero).alias("unrealised_pnl"),
    )
    report = report.withColumn("total_pnl", (F.col("realised_pnl") + F.col("unrealised_pnl")).cast(AMOUNT))
    previous = F.lag("total_pnl").over(Window.partitionBy("trader_id").orderBy("trade_date"))
    return report.withColumn("day_pnl", (F.col("total_pnl") - F.coalesce(previous, zero)).cast(AMOUNT))


def trader_drawdowns(report: DataFrame) -> DataFrame:
    """Each trader's deepest fall of total profit from its best before, and when it was made good.

    ``report`` is that of ``market_report``, with one row per trader and trade day. Profit
    starts from zero before the first day.
    """
    days = Window.partitionBy("trader_id").orderBy("trade_date")
    zero = F.lit(0).cast(AMOUNT)
    peak = F.greatest(F.max("total_pnl").over(days), zero)
    falls = report.select("trader_id", "trade_date", "total_pnl", peak.alias("peak")).withColumn(
        "fall", (F.col("peak") - F.col("total_pnl")).cast(AMOUNT)
    )
    deepest = falls.groupBy("trader_id").agg(
        F.max("fall").alias("max_fall"),
        F.max_by(F.struct("trade_date", "peak"), F.struct("fall", -F.unix_date("trade_date"))).alias("trough"),
        F.max_by("fall", "trade_date").alias("current_fall"),
    )
    fell = F.col("max_fall") > 0
    date, total, trough = F.col("trade_date"), F.col("total_pnl"), F.col("trough.trade_date")
    return (
        falls.select("trader_id", "trade_date", "total_pnl")
        .join(deepest, "trader_id")
        .groupBy("trader_id", "max_fall", "trough", "current_fall")
        .agg(
            F.max(F.when((date <= trough) & (total == F.col("trough.peak")), date)).alias("peak_date"),
            F.min(F.when((date > trough) & (total >= F.col("trough.peak")), date)).alias("recovery_date"),
        )
        .select(
            "trader_id",
            "max_fall",
            F.when(fell, F.col("trough.peak")).alias("peak_pnl"),
            F.when(fell, F.col("peak_date")).alias("peak_date"),
            F.when(fell, trough).alias("trough_date"),
            F.when(fell, F.col("recovery_date")).alias("recovery_date"),
            "current_fall",
        )
    )


def volume_bars(valid: DataFrame, size: int = BAR_SIZE) -> DataFrame:
    """Price bars per symbol that each hold ``size`` traded shares; the last may hold fewer.

    A trade counts with its absolute quantity and may reach into several bars.
    """
    trades = valid.withColumn("shares", F.abs(F.col("quantity").cast("bigint"))).where("shares > 0")
    trades = trades.select("symbol", "trade_date", "timestamp", "trade_id", "price", "shares")
    pieces = cut_at(numbered_shares(trades, "symbol"), size, "bar")
    shares = F.col("stop") - F.col("start")
    bars = pieces.groupBy("symbol", "bar").agg(
        F.min(F.struct("start", "timestamp", "price")).alias("first"),
        F.max(F.struct("start", "timestamp", "price")).alias("last"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum(shares).alias("quantity"),
        F.sum(F.col("price") * shares.cast("decimal(19,0)")).cast(AMOUNT).alias("traded_value"),
        F.count("*").alias("trade_count"),
    )
    return bars.select(
        "symbol",
        (F.col("bar") + 1).alias("bar_no"),
        F.col("first.timestamp").alias("start_time"),
        F.col("last.timestamp").alias("end_time"),
        F.col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last.price").alias("close_price"),
        "quantity",
        "traded_value",
        "trade_count",
    )


def value_at_risk(valid: DataFrame, day: dt.date | None = None, tail: Decimal = Decimal("0.05")) -> DataFrame:
    """What each trader's open positions could lose in one day, by replaying past price changes.

    The book is that at the end of ``day`` (the latest trade day by default), at its last known
    prices. Every trade day up to it but the first is a scenario: prices move as they did then; a
    symbol without an earlier price above zero does not move. ``value_at_risk`` is the smallest of
    the worst losses, one more than the ``tail`` share of the scenarios holds, and
    ``expected_shortfall`` their mean. Both are null without a scenario.

    A price only changes on days when its symbol trades, so books meet those days alone; a trader's
    other scenarios lose nothing. The losses sorted per trader are at most one number per trade day.
    """
    if day is not None:
        valid = valid.where(F.col("trade_date") <= F.lit(day))
    last_day, days = valid.agg(F.max("trade_date"), F.count_distinct("trade_date")).first()
    scenarios = max(days - 1, 0)
    worst = min(int(scenarios * tail) + 1, scenarios)
    marks = valid.groupBy("symbol", "trade_date").agg(last_price().alias("mark"))
    previous = F.lag("mark").over(Window.partitionBy("symbol").orderBy("trade_date"))
    moves = (
        marks.withColumn("previous", previous)
        .where("previous > 0 and mark <> previous")
        .select("symbol", "trade_date", (1 - F.col("mark").cast("double") / F.col("previous")).alias("fall"))
    )
    books = (
        valid.groupBy(*BOOK)
        .agg(F.sum(signed_quantity()).alias("held"))
        .where("held <> 0")
        .join(marks.groupBy("symbol").agg(F.max_by("mark", "trade_date").alias("mark")), "symbol")
        .select(*BOOK, (F.col("mark") * F.col("held").cast("decimal(19,0)")).alias("value"))
    )
    losses = (
        books.join(moves, "symbol")
        .groupBy("trader_id", "trade_date")
        .agg(F.sum(F.col("value").cast("double") * F.col("fall")).alias("loss"))
        .groupBy("trader_id")
        .agg(F.collect_list("loss").alias("losses"))
    )
    moved = F.coalesce("losses", F.array().cast("array<double>"))
    unmoved = F.array_repeat(F.lit(0.0), F.lit(scenarios) - F.size(moved))
    greatest = F.slice(F.sort_array(F.concat(moved, unmoved), asc=False), 1, worst)
    total = F.aggregate("greatest", F.lit(0.0), lambda a, b: a + b)
    return (
        books.groupBy("trader_id")
        .agg(F.sum(F.abs("value")).cast(AMOUNT).alias("gross_value"))
        .join(losses, "trader_id", "left")
        .withColumn("greatest", greatest)
        .select(
            F.lit(day or last_day).cast("date").alias("valuation_date"),
            "trader_id",
            "gross_value",
            F.lit(scenarios).cast("bigint").alias("scenarios"),
            F.get("greatest", F.lit(worst - 1)).alias("value_at_risk"),
            F.when(F.lit(worst > 0), total / F.lit(max(worst, 1))).alias("expected_shortfall"),
        )
    )

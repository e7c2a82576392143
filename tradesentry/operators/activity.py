"""How much a symbol trades, and by whom: unusual days, and distinct traders over any range of days.

Both work on one row per symbol and trade day, which aggregates with map-side combining make of
the trades. So the windows over days hold a symbol's calendar, never its trades.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Earlier trade days that a day's volume is judged by, and how many spreads above them it may lie.
BASELINE_DAYS = 20
SPREADS = 10
#: Two to this power is the number of registers (one byte each) of a daily summary of traders.
#: The standard error of its counts is 1.6 %.
SKETCH_BITS = 12


def median(values: Column) -> Column:
    """The middle of an array's values, or the mean of the middle two."""
    ordered, last = F.sort_array(values), F.size(values) - 1
    low, high = (F.get(ordered, side(last / 2).cast("int")) for side in (F.floor, F.ceil))
    return (low + high) / F.lit(2.0)


def unusual_volume_days(valid: DataFrame, days: int = BASELINE_DAYS, spreads: float = SPREADS) -> DataFrame:
    """Days on which a symbol traded far more than on its ``days`` trade days before, and who most.

    Volume is absolute quantity. The limit is the earlier days' median plus ``spreads`` times the
    median distance from it, so that a few wild days before do not hide the next one. A day with
    fewer earlier trade days is not judged. Of equal shares the smallest ``trader_id`` is named.
    """
    by_trader = valid.groupBy("symbol", "trade_date", "trader_id").agg(
        F.sum(F.abs(F.col("quantity").cast("bigint"))).alias("shares")
    )
    by_day = by_trader.groupBy("symbol", "trade_date").agg(
        F.sum("shares").alias("volume"),
        F.min(F.struct((-F.col("shares")).alias("negated"), "trader_id")).alias("top"),
    )
    before = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-days, -1)
    judged = (
        by_day.withColumn("earlier", F.collect_list("volume").over(before))
        .where(F.size("earlier") == days)
        .withColumn("median_volume", median(F.col("earlier")))
        # The median goes in as an argument, so that it is not computed anew for every earlier day.
        .withColumn(
            "spread",
            F.transform(
                F.array("median_volume"), lambda m: median(F.transform("earlier", lambda v: F.abs(v - m)))
            )[0],
        )
    )
    return judged.where(F.col("volume") > F.col("median_volume") + F.lit(float(spreads)) * F.col("spread")).select(
        "trade_date",
        "symbol",
        "volume",
        "median_volume",
        "spread",
        F.col("top.trader_id").alias("top_trader_id"),
        (-F.col("top.negated")).alias("top_trader_volume"),
    )


def daily_traders(valid: DataFrame) -> DataFrame:
    """One summary per symbol and trade day: its trade count and a sketch of its traders.

    A sketch takes at most about 4 KB however many traders there are. Sketches of several days
    can be merged, which counts a trader active on all of them once; daily counts cannot be added.
    """
    return valid.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("trade_count"), F.hll_sketch_agg("trader_id", SKETCH_BITS).alias("traders")
    )


def active_traders_by_range(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Trades and distinct traders of a symbol in the ``days`` calendar days up to each trade day.

    Reads the summaries of ``daily_traders`` alone.
    """
    recent = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date")).rangeBetween(1 - days, 0)
    return summaries.select(
        "trade_date",
        "symbol",
        F.sum("trade_count").over(recent).alias("trade_count"),
        F.hll_sketch_estimate(F.hll_union_agg("traders").over(recent)).alias("traders_estimate"),
    )


def active_traders_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trades and distinct traders per symbol from ``first`` to ``last``, from the summaries alone."""
    return (
        summaries.where(F.col("trade_date").between(F.lit(first), F.lit(last)))
        .groupBy("symbol")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.hll_sketch_estimate(F.hll_union_agg("traders")).alias("traders_estimate"),
        )
    )

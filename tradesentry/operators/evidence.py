"""The trades behind every breach, each with its part in the breach value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.functions.columns import epoch_micros, money, signed_quantity
from tradesentry.operators import rules
from tradesentry.schema import DEFAULT_LIMITS, MONEY, RiskLimits

BREACH = ("breach_type", "breach_trade_id")


def contributions(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """One row per breach of the three rules and trade behind it.

    * Position limit: the day's trades of the trader in the symbol, with their signed quantity,
      turned round where the net position is short.
    * Exposure cap: the trade itself, with its value.
    * Trade frequency: the trader's trades in the window that ends at the named trade, one each.

    Over a breach, ``contribution`` sums to its value. A trader breaks the position limit once
    per day and symbol and the frequency limit once per day, so no join multiplies trades.
    """

    def behind(trades: DataFrame, breach_type: str, named: str, contribution: Column) -> DataFrame:
        return trades.select(
            "trade_date",
            F.lit(breach_type).alias("breach_type"),
            F.col(named).alias("breach_trade_id"),
            "trader_id",
            "trade_id",
            "symbol",
            "timestamp",
            contribution.cast(MONEY).alias("contribution"),
        )

    positions = rules.net_positions(valid).where(F.abs("net_position") > F.lit(limits.position_limit))
    peaks = rules.peak_trade_frequency(valid, limits).where(F.col("peak_count") > F.lit(limits.frequency_limit))
    age = epoch_micros("peak_time") - epoch_micros("timestamp")
    in_window = valid.join(peaks, ["trade_date", "trader_id"]).where((age >= 0) & (age < F.lit(limits.window_micros)))
    return (
        behind(
            valid.join(positions, list(rules.KEY)),
            schema.POSITION_LIMIT,
            "latest_trade_id",
            signed_quantity() * F.signum("net_position").cast("int"),
        )
        .union(
            behind(
                valid.where(F.col("trade_value") > money(limits.exposure_cap)),
                schema.EXPOSURE_CAP,
                "trade_id",
                F.col("trade_value"),
            )
        )
        .union(behind(in_window, schema.TRADE_FREQUENCY, "peak_trade_id", F.lit(1)))
    )


def breach_evidence(parts: DataFrame) -> DataFrame:
    """Add ``running_value``: a breach's contributions summed in order of time, then ``trade_id``.

    ``parts`` is that of ``contributions``. It is read twice: once for the totals of short time
    buckets, which are summed in order, and once for the sums inside each bucket, so that no
    task holds all trades behind a large position.
    """
    bucket = F.floor(epoch_micros("timestamp") / F.lit(rules.BUCKET.total_seconds() * 1_000_000))
    parts = parts.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*BREACH).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        parts.groupBy(*BREACH, "_bucket")
        .agg(F.sum("contribution").alias("_total"))
        .select(*BREACH, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    )
    upto = (
        Window.partitionBy(*BREACH, "_bucket")
        .orderBy("timestamp", "trade_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        parts.withColumn("_here", F.sum("contribution").over(upto))
        .join(carried, [*BREACH, "_bucket"])
        .select(
            "trade_date",
            *BREACH,
            "trader_id",
            "trade_id",
            "symbol",
            "timestamp",
            "contribution",
            (F.col("_before") + F.col("_here")).cast(MONEY).alias("running_value"),
        )
    )

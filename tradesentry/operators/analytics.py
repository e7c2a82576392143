"""Summaries, breach history and limit calibration.

These answer questions around the rules: who breaks them repeatedly, how the
breach counts would move under other limits, which limit keeps breaches to a
given share, and what single-trade values and trader crowding look like per
symbol. All of them are aggregates with map-side combining, so a hot trader
or symbol is reduced before any shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.functions.columns import epoch_micros, is_buy, is_sell, money, side_value, signed_quantity
from tradesentry.operators import rules
from tradesentry.schema import DEFAULT_LIMITS, MONEY, RiskLimits
from tradesentry.session import ensure_checkpoint_dir


def trader_day_summary(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """One line per trader and trade day: activity, cash flow, largest trade, breaches by rule.

    Trades are first reduced per (day, trader, symbol): that one aggregate
    yields the PnL sums, the net position for the position rule and the
    exposure-cap hits, and a second, much smaller aggregate rolls it up per
    trader. The frequency rule joins in from the rolling-count peaks.
    """
    cap = money(limits.exposure_cap)
    per_symbol = valid.groupBy("trade_date", "trader_id", "symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(side_value(is_buy())).alias("bought"),
        F.sum(side_value(is_sell())).alias("sold"),
        F.max("trade_value").alias("max_trade_value"),
        F.sum(signed_quantity()).alias("net_position"),
        F.count_if(F.col("trade_value") > cap).alias("exposure_breaches"),
    )
    wide = "decimal(18,2)"
    per_trader = per_symbol.groupBy("trade_date", "trader_id").agg(
        F.sum("trade_count").alias("trade_count"),
        F.count(F.lit(1)).alias("symbol_count"),
        F.sum("bought").alias("_bought"),
        F.sum("sold").alias("_sold"),
        F.max("max_trade_value").alias("max_trade_value"),
        F.count_if(F.abs("net_position") > F.lit(limits.position_limit)).alias("position_breaches"),
        F.sum("exposure_breaches").alias("exposure_breaches"),
    )
    peaks = rules.peak_trade_frequency(valid, limits).select(
        "trade_date",
        "trader_id",
        (F.col("peak_count") > F.lit(limits.frequency_limit)).cast("bigint").alias("frequency_breaches"),
    )
    joined = per_trader.join(peaks, ["trade_date", "trader_id"], "left")
    return joined.select(
        "trade_date",
        "trader_id",
        "trade_count",
        "symbol_count",
        F.col("_bought").cast(wide).alias("total_bought"),
        F.col("_sold").cast(wide).alias("total_sold"),
        (F.col("_sold") - F.col("_bought")).cast(wide).alias("net_pnl"),
        "max_trade_value",
        "position_breaches",
        "exposure_breaches",
        F.coalesce("frequency_breaches", F.lit(0).cast("bigint")).alias("frequency_breaches"),
    )


def trader_breach_history(breaches: DataFrame) -> DataFrame:
    """Per trader and rule: breaches, breach days, first and last day, worst value."""
    return breaches.groupBy("trader_id", "breach_type").agg(
        F.count(F.lit(1)).alias("breaches"),
        F.count_distinct("trade_date").alias("breach_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max("breach_value").alias("max_breach_value"),
    )


def repeat_offenders(breaches: DataFrame, min_days: int = 3) -> DataFrame:
    """Traders with breaches of any rule on at least ``min_days`` distinct trade days."""
    t = F.col("breach_type")
    per_trader = breaches.groupBy("trader_id").agg(
        F.count_distinct("trade_date").alias("breach_days"),
        F.count(F.lit(1)).alias("breaches"),
        F.count_if(t == schema.POSITION_LIMIT).alias("position_breaches"),
        F.count_if(t == schema.EXPOSURE_CAP).alias("exposure_breaches"),
        F.count_if(t == schema.TRADE_FREQUENCY).alias("frequency_breaches"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return per_trader.where(F.col("breach_days") >= F.lit(min_days))


DEFAULT_POSITION_GRID = (2_500, 5_000, 7_500, 10_000, 20_000)
DEFAULT_CAP_GRID = (1_000_000, 2_500_000, 5_000_000, 10_000_000, 20_000_000)
DEFAULT_FREQUENCY_GRID = (5, 10, 15, 20, 30)


def _grid_entries(breach_type: str, grid, prefix: str) -> list:
    """One struct per grid value, from the ``<prefix>n<i>`` and ``<prefix>d<i>`` totals."""
    return [
        F.struct(
            F.lit(breach_type).alias("breach_type"),
            money(g).alias("limit_value"),
            F.coalesce(F.col(f"{prefix}n{i}"), F.lit(0)).cast("bigint").alias("breaches"),
            F.coalesce(F.col(f"{prefix}d{i}"), F.lit(0)).cast("bigint").alias("breach_days"),
        )
        for i, g in enumerate(grid)
    ]


def _over_days(counts: str, day_max: str, grid, prefix: str) -> list:
    """Folds of per-day counts over the days: breaches add up; a day counts when its maximum exceeds."""
    return [F.sum(f"{counts}{i}").alias(f"{prefix}n{i}") for i in range(len(grid))] + [
        F.count_if(F.col(day_max) > F.lit(g)).alias(f"{prefix}d{i}") for i, g in enumerate(grid)
    ]


def limit_sensitivity(
    valid: DataFrame,
    position_limits=DEFAULT_POSITION_GRID,
    exposure_caps=DEFAULT_CAP_GRID,
    frequency_limits=DEFAULT_FREQUENCY_GRID,
    limits: RiskLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Breach counts and breach days per rule under each alternative limit.

    Each rule's measure is computed once and every grid value is a
    conditional count over it. Positions and single-trade values come from
    one aggregate per (day, trader, symbol), folded per day; frequency peaks
    from the rolling counts, folded per day. The two per-day frames (one row
    per trade day) are joined and folded once more into one row, which
    yields every output row. A day has a breach under a limit exactly when
    its largest measure exceeds it, so breach days need no distinct count.
    """
    caps = [Decimal(str(c)) for c in exposure_caps]
    value = F.col("trade_value")
    per_key = valid.groupBy(*rules.KEY).agg(
        F.sum(signed_quantity()).alias("_net"),
        F.max(value).alias("_vmax"),
        *[F.count_if(value > money(c)).alias(f"_e{i}") for i, c in enumerate(caps)],
    )
    net = F.abs(F.col("_net"))
    per_day = per_key.groupBy("trade_date").agg(
        F.max(net).alias("_pmax"),
        *[F.count_if(net > F.lit(g)).alias(f"_p{i}") for i, g in enumerate(position_limits)],
        F.max("_vmax").alias("_emax"),
        *[F.sum(f"_e{i}").alias(f"_e{i}") for i in range(len(caps))],
    )
    peak = F.col("peak_count")
    peaks_per_day = (
        rules.peak_trade_frequency(valid, limits)
        .groupBy("trade_date")
        .agg(
            F.max(peak).alias("_fmax"),
            *[F.count_if(peak > F.lit(g)).alias(f"_f{i}") for i, g in enumerate(frequency_limits)],
        )
    )
    days = per_day.join(peaks_per_day, "trade_date", "full")
    totals = days.agg(
        *_over_days("_p", "_pmax", position_limits, "p"),
        *_over_days("_e", "_emax", [money(c) for c in caps], "e"),
        *_over_days("_f", "_fmax", frequency_limits, "f"),
    )
    entries = (
        _grid_entries(schema.POSITION_LIMIT, position_limits, "p")
        + _grid_entries(schema.EXPOSURE_CAP, caps, "e")
        + _grid_entries(schema.TRADE_FREQUENCY, frequency_limits, "f")
    )
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> tuple[int, int]:
    """Exact k-th largest of a whole-number column and how many values exceed it.

    Distributed selection: each pass counts the values in up to ``bins``
    equal-width bins of the current range (a small aggregate whose result is
    at most ``bins`` rows), keeps the bin holding rank k and narrows the
    range to it, until bins are single values. Nothing but bin counts reaches
    the driver, whatever the input size.
    """
    if k < 1:
        raise ValueError("k counts from 1")
    v = F.col(column)
    bounds = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n")).first()
    if bounds["n"] < k:
        raise ValueError("k exceeds the number of values")
    lo, hi, above = int(bounds["lo"]), int(bounds["hi"]), 0
    while True:
        width = max(1, math.ceil((hi - lo + 1) / bins))
        in_range = values.where(v.between(lo, hi))
        binned = in_range.groupBy(F.floor((v - F.lit(lo)) / F.lit(width)).alias("b")).count()
        counts = sorted(((int(r["b"]), int(r["count"])) for r in binned.collect()), reverse=True)
        for b, n in counts:
            if above + n >= k:
                lo, hi = lo + b * width, min(hi, lo + b * width + width - 1)
                break
            above += n
        if width == 1:
            return lo, above


def _calibrate(measure: DataFrame, column: str, share: float) -> tuple[int, int, int]:
    spark: SparkSession = measure.sparkSession
    ensure_checkpoint_dir(spark)
    values = measure.select(F.col(column).cast("bigint").alias("m")).checkpoint(eager=True)
    groups = values.count()
    allowance = int(math.floor(Decimal(str(share)) * groups))
    if groups == 0:
        return 0, 0, 0
    if allowance >= groups:
        limit = 0
        breaches = values.where(F.col("m") > 0).count()
    else:
        limit, breaches = kth_largest(values, "m", allowance + 1)
        limit = max(limit, 0)
    return limit, breaches, groups


def position_limit_calibration(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Smallest whole position limit under which at most ``share`` of trader-symbol-days breach."""
    positions = rules.net_positions(valid).select(F.abs("net_position").alias("a"))
    limit, breaches, groups = _calibrate(positions, "a", share)
    return valid.sparkSession.createDataFrame(
        [(limit, breaches, groups)], "limit bigint, breaches bigint, groups bigint"
    )


def frequency_limit_calibration(
    valid: DataFrame, share: float = 0.01, limits: RiskLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Smallest whole frequency limit under which at most ``share`` of trader-days breach."""
    peaks = rules.peak_trade_frequency(valid, limits).select("peak_count")
    limit, breaches, days = _calibrate(peaks, "peak_count", share)
    return valid.sparkSession.createDataFrame(
        [(limit, breaches, days)], "limit bigint, breaches bigint, trader_days bigint"
    )


def approx_trade_value_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of single-trade value per symbol.

    ``percentile_approx`` keeps a mergeable sketch per symbol, so a hot symbol
    is combined map-side; with the default accuracy the rank error is at most
    n / 10,000, and every result is an actual trade value.
    """
    q = F.percentile_approx("trade_value", [0.5, 0.9, 0.99], accuracy)
    per_symbol = valid.groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count"), q.alias("_q"))
    return per_symbol.select(
        "symbol",
        "trade_count",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"),
        F.col("_q")[2].cast(MONEY).alias("p99"),
    )


def approx_distinct_traders(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct traders per symbol and day, with exact trade counts."""
    return valid.groupBy("trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.approx_count_distinct("trader_id", rsd).alias("traders_estimate"),
    )


def intraday_position_peaks(valid: DataFrame, bucket: dt.timedelta = rules.BUCKET) -> DataFrame:
    """Per trade day, trader and symbol: the running net position farthest from flat, and when.

    The position limit is tested at the close; this shows excursions unwound
    before it. The running position at a time includes every trade up to
    and at that time. It is a prefix sum computed in two levels so that no
    task holds more than one bucket of one group: bucket totals are summed
    in bucket order per group (at most a day's buckets), and each bucket's running
    sum starts from that offset.
    """
    width = int(bucket.total_seconds() * 1_000_000)
    key = list(rules.KEY)
    at_time = (
        valid.groupBy(*key, "timestamp")
        .agg(F.sum(signed_quantity()).alias("_q"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_b", F.floor(epoch_micros("timestamp") / F.lit(width)))
    )
    totals = at_time.groupBy(*key, "_b").agg(F.sum("_q").alias("_bq"))
    before = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bq").over(before), F.lit(0).cast("bigint")))
    running = Window.partitionBy(*key, "_b").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    positions = at_time.join(offsets.select(*key, "_b", "_off"), key + ["_b"]).withColumn(
        "_pos", F.col("_off") + F.sum("_q").over(running)
    )
    peak = F.max(
        F.struct(
            F.abs("_pos").alias("size"),
            (-epoch_micros("timestamp")).alias("neg_t"),
            F.col("_pos").alias("pos"),
            F.col("timestamp").alias("ts"),
        )
    )
    per_group = positions.groupBy(*key).agg(
        peak.alias("_p"), F.sum("_q").alias("close_position"), F.sum("_n").alias("trade_count")
    )
    return per_group.select(
        *key,
        F.col("_p.pos").alias("peak_position"),
        F.col("_p.ts").alias("peak_time"),
        "close_position",
        "trade_count",
    )

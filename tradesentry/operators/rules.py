"""The three risk rules and what is derived from their breaches.

Inputs are valid trades (see ``validation.valid_trades``). Every rule works
per trade day, so one job covers any number of days and a multi-day run
equals the union of single-day runs.

* Position limit: per (trade_date, trader_id, symbol), the day's bought minus
  sold quantity; a breach when its absolute value is strictly above the
  limit. The breach names the group's latest trade.
* Exposure cap: a breach for every trade whose stored value is strictly above
  the cap, on either side.
* Trade frequency: per trader and day, the count of the trader's trades in
  the trailing window ``(t - window, t]`` ending at each trade; a breach, once
  per trader and day, when the peak count is strictly above the limit. It
  names the earliest time the peak is reached and, among trades at that time,
  the greatest ``trade_id``.

Plans. Position and exposure are one partial/final aggregate and a filter.
The rolling count is a running sum: every trade adds one at its time and takes
one away a window later. The sum is computed in two levels, so that no task
holds a trader's day or hour: totals per short time bucket are summed in bucket
order (at most a day's buckets per trader), and each bucket's own running sum
starts from there. A trader with a third of all trades is spread over as many
tasks as the day has busy minutes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.functions.columns import epoch_micros, money, signed_quantity
from tradesentry.schema import DEFAULT_LIMITS, MONEY, RiskLimits

KEY = ("trade_date", "trader_id", "symbol")
#: Time span of one trader's trades that a task sums up at once.
BUCKET = dt.timedelta(minutes=1)


def _latest_trade() -> F.Column:
    """Latest trade of a group: greatest timestamp, then greatest trade_id."""
    return F.max(F.struct(F.col("timestamp"), F.col("trade_id")))["trade_id"]


def net_positions(valid: DataFrame) -> DataFrame:
    """Net quantity (bought minus sold) per trade day, trader and symbol, and the latest trade."""
    return valid.groupBy(*KEY).agg(
        F.sum(signed_quantity()).alias("net_position"),
        _latest_trade().alias("latest_trade_id"),
    )


def _breach_rows(df: DataFrame, trade_id, breach_type: str, value, threshold) -> DataFrame:
    return df.select(
        F.col("trade_date"),
        F.col(trade_id).alias("trade_id") if isinstance(trade_id, str) else trade_id.alias("trade_id"),
        F.col("symbol"),
        F.col("trader_id"),
        F.lit(breach_type).alias("breach_type"),
        value.cast(MONEY).alias("breach_value"),
        money(threshold).alias("threshold"),
    )


def position_limit_breaches(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    positions = net_positions(valid)
    over = positions.where(F.abs(F.col("net_position")) > F.lit(limits.position_limit))
    return _breach_rows(
        over, "latest_trade_id", schema.POSITION_LIMIT, F.abs(F.col("net_position")), limits.position_limit
    )


def exposure_cap_breaches(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    over = valid.where(F.col("trade_value") > money(limits.exposure_cap))
    return _breach_rows(over, "trade_id", schema.EXPOSURE_CAP, F.col("trade_value"), limits.exposure_cap)


def rolling_trade_counts(
    valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS, bucket: dt.timedelta = BUCKET
) -> DataFrame:
    """For every valid trade, the trader's trades in ``(t - window, t]`` of the same day.

    Trades sharing a timestamp all get the count that includes every one of them.
    The width of ``bucket`` changes how the work is split, not the result.
    """
    return _bucketed_counts(valid, limits, bucket).select(
        "trade_id", "trade_date", "trader_id", "symbol", "timestamp", "trade_count_window"
    )


def window_changes(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Two rows per trade: it enters its trader's window at its time ``_t`` and leaves it a window later.

    Only the time counts of a trade that leaves, so its other columns are null and not shuffled.
    """
    trade = ("trade_id", "symbol", "timestamp")
    entering = F.struct(epoch_micros("timestamp").alias("_t"), F.lit(1).alias("_change"), *trade)
    leaving = F.struct(
        (epoch_micros("timestamp") + F.lit(limits.window_micros)).alias("_t"),
        F.lit(-1).alias("_change"),
        *[F.when(F.lit(False), F.col(name)).alias(name) for name in trade],
    )
    changes = valid.select("trade_date", "trader_id", F.explode(F.array(entering, leaving)).alias("_e"))
    return changes.select("trade_date", "trader_id", "_e.*")


def _bucketed_counts(valid: DataFrame, limits: RiskLimits, bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Rolling counts that keep ``_t`` (microseconds) and ``_bucket``, for later per-bucket steps."""
    trader_day = ["trade_date", "trader_id"]
    width = F.lit(bucket // dt.timedelta(microseconds=1))
    changes = window_changes(valid, limits).withColumn("_bucket", F.floor(F.col("_t") / width))
    earlier = Window.partitionBy(*trader_day).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        changes.groupBy(*trader_day, "_bucket")
        .agg(F.sum("_change").alias("_total"))
        .select(*trader_day, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    )
    upto_now = (
        Window.partitionBy(*trader_day, "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        changes.withColumn("_here", F.sum("_change").over(upto_now))
        .where(F.col("_change") == 1)
        .join(carried, [*trader_day, "_bucket"])
        .withColumn("trade_count_window", F.col("_carried") + F.col("_here"))
        .drop("_change", "_here", "_carried")
    )


def peak_trade_frequency(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Each trader's busiest trailing window per trade day, breach or not.

    The peak is found by one partial/final aggregate over the rolling counts:
    the greatest (count, -time, trade_id) triple is the highest count at its
    earliest time, and the greatest trade_id there.
    """
    counts = rolling_trade_counts(valid, limits)
    best = F.max(
        F.struct(
            F.col("trade_count_window").alias("count"),
            (-epoch_micros("timestamp")).alias("neg_t"),
            F.col("trade_id"),
            F.col("timestamp"),
            F.col("symbol"),
        )
    )
    peaks = counts.groupBy("trade_date", "trader_id").agg(
        F.count(F.lit(1)).alias("day_trades"), best.alias("_peak")
    )
    return peaks.select(
        "trade_date",
        "trader_id",
        "day_trades",
        F.col("_peak.count").alias("peak_count"),
        F.col("_peak.timestamp").alias("peak_time"),
        F.col("_peak.trade_id").alias("peak_trade_id"),
        F.col("_peak.symbol").alias("peak_symbol"),
    )


def frequency_breaches_from_peaks(peaks: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    over = peaks.where(F.col("peak_count") > F.lit(limits.frequency_limit)).withColumnRenamed(
        "peak_symbol", "symbol"
    )
    return _breach_rows(
        over, "peak_trade_id", schema.TRADE_FREQUENCY, F.col("peak_count"), limits.frequency_limit
    )


def trade_frequency_breaches(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    return frequency_breaches_from_peaks(peak_trade_frequency(valid, limits), limits)


def frequency_burst_episodes(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Every burst of a trader's day, not only the day's peak.

    A burst is a maximal run of the trader's consecutive trades of one day,
    in time order, whose trailing-window count is strictly above the
    frequency limit. Trades sharing a timestamp share their count, so a run
    never splits a timestamp. Each burst reports its first trade (earliest
    time, then smallest ``trade_id``), its last trade (latest time, then
    greatest ``trade_id``), its trade count and its peak count.

    Plan: a burst is named by the time of the trader's latest earlier trade
    at or under the limit that day (its calm time). That time is a running
    maximum inside short time buckets plus the maximum carried over from the day's
    earlier buckets (a window over one row per bucket), so a busy trader's
    day still spreads over many tasks; the bursts are then one partial/final
    aggregate.
    """
    counts = _bucketed_counts(valid, limits).withColumn(
        "_over", F.col("trade_count_window") > F.lit(limits.frequency_limit)
    )
    calm_time = F.when(~F.col("_over"), F.col("_t"))
    bucket_key = ["trade_date", "trader_id", "_bucket"]
    earlier_in_bucket = Window.partitionBy(*bucket_key).orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_calm_here", F.max(calm_time).over(earlier_in_bucket))
    per_bucket = counts.groupBy(*bucket_key).agg(F.max(calm_time).alias("_bucket_calm"))
    earlier_buckets = (
        Window.partitionBy("trade_date", "trader_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = per_bucket.select(*bucket_key, F.max("_bucket_calm").over(earlier_buckets).alias("_calm_before"))
    over = local.where(F.col("_over")).join(carried, bucket_key)
    keyed = over.withColumn("_calm", F.greatest("_calm_here", "_calm_before"))
    bursts = keyed.groupBy("trade_date", "trader_id", "_calm").agg(
        F.min(F.struct("timestamp", "trade_id")).alias("_first"),
        F.max(F.struct("timestamp", "trade_id")).alias("_last"),
        F.count(F.lit(1)).alias("trade_count"),
        F.max("trade_count_window").alias("peak_count"),
    )
    return bursts.select(
        "trade_date",
        "trader_id",
        F.col("_first.timestamp").alias("burst_start"),
        F.col("_first.trade_id").alias("first_trade_id"),
        F.col("_last.timestamp").alias("burst_end"),
        F.col("_last.trade_id").alias("last_trade_id"),
        "trade_count",
        "peak_count",
    )


def all_breaches(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Breaches of the three rules in one breach schema; a trade may appear once per rule."""
    return (
        position_limit_breaches(valid, limits)
        .unionByName(exposure_cap_breaches(valid, limits))
        .unionByName(trade_frequency_breaches(valid, limits))
    )


def breach_counts_by_type(breaches: DataFrame, *keys: str) -> DataFrame:
    """Breaches per key, split by rule."""
    t = F.col("breach_type")
    return breaches.groupBy(*keys).agg(
        F.count_if(t == schema.POSITION_LIMIT).alias("position_breaches"),
        F.count_if(t == schema.EXPOSURE_CAP).alias("exposure_breaches"),
        F.count_if(t == schema.TRADE_FREQUENCY).alias("frequency_breaches"),
        F.count(F.lit(1)).alias("breaches"),
    )


def breach_summary(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Breaches per rule and in total for every trade day with trades, zeros included.

    The counts equal counting ``all_breaches`` by day and rule, but come
    from the rules' measures instead of the breach rows: one aggregate per
    (day, trader, symbol) gives the net positions, the over-cap trades and
    the trade count, and the frequency peaks give one flag per trader-day.
    """
    cap = money(limits.exposure_cap)
    per_key = valid.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(signed_quantity()).alias("_net"),
        F.count_if(F.col("trade_value") > cap).alias("_over_cap"),
    )
    per_day = per_key.groupBy("trade_date").agg(
        F.sum("_n").alias("trade_count"),
        F.count_if(F.abs("_net") > F.lit(limits.position_limit)).alias("position_breaches"),
        F.sum("_over_cap").alias("exposure_breaches"),
    )
    frequency = (
        peak_trade_frequency(valid, limits)
        .groupBy("trade_date")
        .agg(F.count_if(F.col("peak_count") > F.lit(limits.frequency_limit)).alias("frequency_breaches"))
    )
    joined = per_day.join(frequency, "trade_date", "left")
    z = F.lit(0).cast("bigint")
    return joined.select(
        "trade_date",
        "trade_count",
        F.col("position_breaches").cast("bigint").alias("position_breaches"),
        F.col("exposure_breaches").cast("bigint").alias("exposure_breaches"),
        F.coalesce(F.col("frequency_breaches"), z).alias("frequency_breaches"),
        (
            F.col("position_breaches") + F.col("exposure_breaches") + F.coalesce(F.col("frequency_breaches"), z)
        ).cast("bigint").alias("total_breaches"),
    )


def multi_breach_trades(breaches: DataFrame) -> DataFrame:
    """Trades named by more than one rule's breach."""
    grouped = breaches.groupBy("trade_id").agg(
        F.min("trade_date").alias("trade_date"),
        F.min("trader_id").alias("trader_id"),
        F.min("symbol").alias("symbol"),
        F.array_sort(F.collect_set("breach_type")).alias("breach_types"),
    )
    return grouped.withColumn("breach_count", F.size("breach_types").cast("bigint")).where(
        F.col("breach_count") >= 2
    )


def breach_id(trade_id: str = "trade_id", breach_type: str = "breach_type") -> F.Column:
    """Stable surrogate id of a breach from its natural key (trade_id, breach_type).

    The key is encoded without ambiguity (the type, a separator it never
    holds, then the id) and hashed with SHA-256, so the id is the same in
    every run and on every cluster, independent of row order.
    """
    return F.sha2(F.concat_ws("\u0001", F.col(breach_type), F.col(trade_id)), 256)


def with_breach_ids(breaches: DataFrame) -> DataFrame:
    return breaches.withColumn("breach_id", breach_id())

"""Replay trade days with the three limits enforced before each trade."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.functions.columns import epoch_micros, money, signed_quantity
from tradesentry.schema import DEFAULT_LIMITS, RiskLimits

RESULT = (
    "trade_date date, trade_id string, trader_id string, symbol string, timestamp timestamp_ntz,"
    " position_before long, window_count long, reasons array<string>"
)


def pretrade_replay(valid: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Trades that the limits would have blocked, had they been enforced before the trade.

    Each trader's day is replayed in time order (then ``trade_id``). Only allowed trades change
    positions and the count of recent trades, so whether a trade passes depends on every decision
    before it. ``position_before`` and ``window_count`` are what the trade met.

    Spark sorts the trades, and each task passes over them once. It holds one trader's positions
    and the times of the trades allowed last, at most as many as the frequency limit, however
    busy the day.
    """
    exposure, position, frequency = schema.EXPOSURE_CAP, schema.POSITION_LIMIT, schema.TRADE_FREQUENCY
    most, most_trades, window = limits.position_limit, limits.frequency_limit, limits.window_micros

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, positions, recent = None, defaultdict(int), deque()
        for batch in batches:
            blocked, before, counts, reasons = [], [], [], []
            columns = (batch.column(name).to_pylist() for name in ("trade_date", "trader_id", "symbol", "t", "signed", "over"))
            for row, (day, trader, symbol, time, signed, over) in enumerate(zip(*columns, strict=True)):
                if current != (day, trader):
                    current, positions, recent = (day, trader), defaultdict(int), deque()
                while recent and recent[0] <= time - window:
                    recent.popleft()
                why = [exposure] if over else []
                if abs(positions[symbol] + signed) > most:
                    why.append(position)
                if len(recent) + 1 > most_trades:
                    why.append(frequency)
                if why:
                    blocked.append(row)
                    before.append(positions[symbol])
                    counts.append(len(recent))
                    reasons.append(why)
                else:
                    positions[symbol] += signed
                    recent.append(time)
            found = batch.take(pa.array(blocked, pa.int64()))
            yield pa.record_batch(
                {
                    **{name: found.column(name) for name in ("trade_date", "trade_id", "trader_id", "symbol", "timestamp")},
                    "position_before": pa.array(before, pa.int64()),
                    "window_count": pa.array(counts, pa.int64()),
                    "reasons": pa.array(reasons, pa.list_(pa.string())),
                }
            )

    return (
        valid.select(
            "trade_date",
            "trader_id",
            "timestamp",
            "trade_id",
            "symbol",
            epoch_micros("timestamp").alias("t"),
            signed_quantity().alias("signed"),
            (F.col("trade_value") > money(limits.exposure_cap)).alias("over"),
        )
        .repartition("trade_date", "trader_id")
        .sortWithinPartitions("trade_date", "trader_id", "timestamp", "trade_id")
        .mapInArrow(replay, RESULT)
    )

"""Integrity checks of the trades table and the valid-trade set.

A relational store would enforce the trades table's constraints on insert;
Parquet does not, so they are checked here as Spark jobs. Every other job
reads only *valid trades*: the distinct rows of ``trades`` that break none of
the rules below, each stamped with its trade day (the calendar date of its
timestamp).

Rules, with the reason each writes:

* ``null_field``: a required column is null;
* ``bad_side``: ``trade_type`` is not exactly ``BUY`` or ``SELL``;
* ``too_long``: ``trade_id``, ``symbol`` or ``trader_id`` has over 20 characters;
* ``duplicate_id``: another distinct row carries the same ``trade_id``.

Negative or zero quantities and values unequal to price times quantity are
accepted; ``trade_value_mismatches`` lists the latter for review.

Plan: exact copies are combined map-side, so a hot group of copies never lands
in one task. Valid trades then take one shuffle by ``trade_id``; where all faults
are listed, a second one counts the distinct rows per id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.functions.columns import reasons_array, trade_date

_STORED = [f.name for f in schema.TRADES.fields]


def _distinct_with_id_rows(trades: DataFrame) -> DataFrame:
    distinct = trades.select(*_STORED).distinct()
    # Rows without an id have no count to share, so they are spread instead of meeting in one task.
    spread = F.when(F.col("trade_id").isNull(), F.xxhash64(*_STORED))
    per_id = Window.partitionBy("trade_id", spread)
    return distinct.withColumn("_id_rows", F.count(F.lit(1)).over(per_id))


def _reasons(id_rows: Column) -> Column:
    c = F.col
    return reasons_array(
        (F.greatest(*[c(n).isNull() for n in schema.REQUIRED_TRADE_COLUMNS]), "null_field"),
        (~c("trade_type").isin(*schema.SIDES), "bad_side"),
        (
            F.greatest(
                *[F.length(c(n)) > schema.ID_MAX_CHARS for n in ("trade_id", "symbol", "trader_id")]
            ),
            "too_long",
        ),
        (c("trade_id").isNotNull() & (id_rows > 1), "duplicate_id"),
    )


def _is_valid(id_rows: Column) -> Column:
    c = F.col
    conditions = [c(n).isNotNull() for n in schema.REQUIRED_TRADE_COLUMNS]
    conditions.append(c("trade_type").isin(*schema.SIDES))
    conditions += [F.length(c(n)) <= schema.ID_MAX_CHARS for n in ("trade_id", "symbol", "trader_id")]
    conditions.append(id_rows == 1)
    test = conditions[0]
    for cond in conditions[1:]:
        test = test & cond
    return test


def trade_violations(trades: DataFrame) -> DataFrame:
    """One row per distinct stored trade and integrity rule it breaks, with ``reason``."""
    checked = _distinct_with_id_rows(trades).withColumn("_reasons", _reasons(F.col("_id_rows")))
    return checked.select(*_STORED, F.explode("_reasons").alias("reason"))


def valid_trades(trades: DataFrame) -> DataFrame:
    """Distinct stored trades that break no integrity rule, with ``trade_date``.

    ``trade_id`` is unique in the result.
    """
    # An id has one distinct row exactly when its smallest and greatest row are equal. Both are found
    # in one shuffle, by the id alone, as later joins want it, and copies are combined before it.
    others = [name for name in _STORED if name != "trade_id"]
    row = F.struct(*others)
    per_id = (
        trades.where(F.col("trade_id").isNotNull())
        .groupBy("trade_id")
        .agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
    )
    single = per_id.where(F.col("_least").eqNullSafe(F.col("_greatest"))).select("trade_id", "_least.*")
    return single.where(_is_valid(F.lit(1))).select(trade_date().alias("trade_date"), *_STORED)


def valid_trades_then_and_now(trades: DataFrame, known: Column) -> DataFrame:
    """Trades valid among all rows (``valid_now``), among the rows that are ``known`` (``valid_then``), or both.

    Equal to ``valid_trades`` of each set of rows, marked, in one shuffle. A trade valid in both has
    the same row in both.
    """
    row = F.struct(*[name for name in _STORED if name != "trade_id"])
    known_row = F.when(known, row)
    per_id = (
        trades.where(F.col("trade_id").isNotNull())
        .groupBy("trade_id")
        .agg(
            F.min(row).alias("_least"),
            F.max(row).alias("_greatest"),
            F.min(known_row).alias("_known_least"),
            F.max(known_row).alias("_known_greatest"),
        )
    )
    now = F.col("_least").eqNullSafe(F.col("_greatest"))
    then = F.col("_known_least").isNotNull() & F.col("_known_least").eqNullSafe(F.col("_known_greatest"))
    single = (
        per_id.select(
            "trade_id",
            F.when(now, F.col("_least")).otherwise(F.col("_known_least")).alias("_row"),
            now.alias("valid_now"),
            then.alias("valid_then"),
        )
        .where(F.col("valid_now") | F.col("valid_then"))
        .select("trade_id", "_row.*", "valid_now", "valid_then")
    )
    return single.where(_is_valid(F.lit(1))).select(
        trade_date().alias("trade_date"), *_STORED, "valid_now", "valid_then"
    )


def valid_trades_in_range(trades: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Valid trades of the trade days ``[first, last]``, without validating the whole table.

    Equal to ``valid_trades(trades)`` restricted to those days. The range's
    rows are found by a timestamp filter that reaches the Parquet scan. The
    repeated-id rule also needs every row sharing an id with them, whatever
    its day; a semi join by ``trade_id`` fetches those. Spark broadcasts the
    range's ids only when their size, estimated at planning or measured by
    adaptive execution, is under the broadcast threshold. Otherwise it
    shuffles both sides, with the runtime Bloom filter (on by default for
    scans over 10 GB) pruning the whole-table side before its shuffle and
    adaptive skew handling splitting a hot id on that side. Only the
    fetched rows go through the distinct and the per-id count.
    """
    ts = F.col("timestamp")
    start = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    # Distinct ids (combined map-side) keep a hot group of copies out of the build side.
    in_days = trades.where((ts >= start) & (ts < end)).select("trade_id").distinct()
    related = trades.join(in_days, "trade_id", "left_semi")
    return valid_trades(related).where(F.col("trade_date").between(F.lit(first), F.lit(last)))


def valid_trades_excluding(trades: DataFrame, repeated_ids: DataFrame) -> DataFrame:
    """Valid trades of ``trades`` when the ids held by more than one distinct row are known.

    ``repeated_ids`` lists every such ``trade_id`` (also across rows outside
    ``trades``); this avoids reading all rows that share ids with ``trades``,
    which is what a stream that tracks ids in its state provides. The other ids' rows are
    copies of one row, so they are told apart by id alone, and only the columns that a caller
    uses are shuffled.
    """
    single = trades.where(_is_valid(F.lit(1))).join(repeated_ids.select("trade_id").distinct(), "trade_id", "left_anti")
    return single.dropDuplicates(["trade_id"]).select(trade_date().alias("trade_date"), *_STORED)


def checked_trades(trades: DataFrame) -> DataFrame:
    """Distinct stored trades, each with the array of rules it breaks (empty when valid)."""
    checked = _distinct_with_id_rows(trades).withColumn("reasons", _reasons(F.col("_id_rows")))
    return checked.select(*_STORED, "reasons")


def invalid_trades(trades: DataFrame) -> DataFrame:
    """Distinct stored trades set aside by the integrity rules, with their reasons."""
    return checked_trades(trades).where(F.size("reasons") > 0)


def trade_value_mismatches(valid: DataFrame) -> DataFrame:
    """Valid trades whose stored value is not exactly price times quantity."""
    expected = (F.col("price") * F.col("quantity").cast("decimal(10,0)")).cast("decimal(23,2)")
    return (
        valid.withColumn("expected_value", expected)
        .where(F.col("trade_value") != F.col("expected_value"))
        .select(
            "trade_id",
            "trade_date",
            "trader_id",
            "symbol",
            "price",
            "quantity",
            "trade_value",
            "expected_value",
            (F.col("trade_value") - F.col("expected_value")).cast("decimal(24,2)").alias("difference"),
        )
    )


def trades_for_day(valid: DataFrame, day) -> DataFrame:
    """One day's valid trades in time order (then ``trade_id``), as the rules read them."""
    return (
        valid.where(F.col("trade_date") == F.lit(day).cast("date"))
        .select("trade_date", *schema.TRADE_COLUMNS)
        .orderBy("timestamp", "trade_id")
    )

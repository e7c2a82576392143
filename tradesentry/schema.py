"""Table schemas, breach types and risk limits.

Every table is read with an explicit schema so that an empty folder, a
missing column or a file written by another tool still yields the same
types: money is exact ``DECIMAL(p,2)`` and times are zoneless
``TIMESTAMP_NTZ`` wall-clock values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 2)
MONEY = DecimalType(16, 2)

# Breach types written to the breach log, one per risk rule.
POSITION_LIMIT = "position_limit"
EXPOSURE_CAP = "exposure_cap"
TRADE_FREQUENCY = "trade_frequency"
BREACH_TYPES = (POSITION_LIMIT, EXPOSURE_CAP, TRADE_FREQUENCY)

# Trade sides accepted by the trades table, compared exactly.
SIDES = ("BUY", "SELL")

# Column length limits of the relational schema the tables mirror.
ID_MAX_CHARS = 20
BREACH_TYPE_MAX_CHARS = 30

TRADE_COLUMNS = (
    "trade_id",
    "symbol",
    "trader_id",
    "trade_type",
    "quantity",
    "price",
    "trade_value",
    "timestamp",
)
# Columns a stored trade must carry (the trades table declares them NOT NULL).
REQUIRED_TRADE_COLUMNS = TRADE_COLUMNS

TRADES = StructType(
    [
        StructField("trade_id", StringType()),
        StructField("symbol", StringType()),
        StructField("trader_id", StringType()),
        StructField("trade_type", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", PRICE),
        StructField("trade_value", MONEY),
        StructField("timestamp", TimestampNTZType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

# Landed trade files: every field is text as delivered, plus where it came from.
TRADE_DROPS = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("trade_id", StringType()),
        StructField("symbol", StringType()),
        StructField("trader_id", StringType()),
        StructField("trade_type", StringType()),
        StructField("quantity", StringType()),
        StructField("price", StringType()),
        StructField("trade_value", StringType()),
        StructField("timestamp", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

# Landed trade files as raw text, one row per file.
LANDED_FILES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

BREACH_LOG = StructType(
    [
        StructField("breach_id", LongType()),
        StructField("trade_id", StringType()),
        StructField("symbol", StringType()),
        StructField("trader_id", StringType()),
        StructField("breach_type", StringType()),
        StructField("breach_value", MONEY),
        StructField("threshold", MONEY),
        StructField("flagged_at", TimestampNTZType()),
    ]
)

PNL_REPORT = StructType(
    [
        StructField("report_id", LongType()),
        StructField("report_date", DateType()),
        StructField("trader_id", StringType()),
        StructField("symbol", StringType()),
        StructField("total_bought", MONEY),
        StructField("total_sold", MONEY),
        StructField("net_pnl", MONEY),
        StructField("trade_count", IntegerType()),
        StructField("breach_count", IntegerType()),
        StructField("generated_at", TimestampNTZType()),
    ]
)

# Rule output: one row per breach, the same shape for every rule.
BREACHES = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("trade_id", StringType()),
        StructField("symbol", StringType()),
        StructField("trader_id", StringType()),
        StructField("breach_type", StringType()),
        StructField("breach_value", MONEY),
        StructField("threshold", MONEY),
    ]
)

# Breach log as the risk run writes it: natural-key id and write time.
RISK_LOG = StructType(
    [StructField("trade_date", DateType()), StructField("breach_id", StringType())]
    + [f for f in BREACHES.fields if f.name != "trade_date"]
    + [StructField("flagged_at", TimestampNTZType())]
)

# Daily report as the report run writes it.
REPORT = StructType(
    [
        StructField("report_date", DateType()),
        StructField("trader_id", StringType()),
        StructField("symbol", StringType()),
        StructField("total_bought", MONEY),
        StructField("total_sold", MONEY),
        StructField("net_pnl", MONEY),
        StructField("trade_count", LongType()),
        StructField("breach_count", LongType()),
    ]
)
REPORT_COLUMNS = tuple(f.name for f in REPORT.fields)

# Order of the columns in an exported report CSV file.
CSV_COLUMNS = (
    "trader_id",
    "symbol",
    "total_bought",
    "total_sold",
    "trade_count",
    "net_pnl",
    "breach_count",
    "report_date",
)


@dataclass(frozen=True)
class RiskLimits:
    """Limits of the three risk rules.

    position_limit: largest allowed absolute net quantity per trader, symbol
    and trade day. exposure_cap: largest allowed value of one trade.
    frequency_limit: largest allowed number of one trader's trades within
    ``window`` (a trailing, left-open time window inside one trade day).
    Every test is strict: a value equal to its limit is no breach.
    """

    position_limit: int = 5_000
    exposure_cap: Decimal = Decimal("5000000.00")
    frequency_limit: int = 10
    window: dt.timedelta = dt.timedelta(minutes=60)

    @property
    def window_micros(self) -> int:
        w = self.window
        micros = (w.days * 86_400 + w.seconds) * 1_000_000 + w.microseconds
        if micros <= 0:
            raise ValueError("the frequency window must be positive")
        return micros


DEFAULT_LIMITS = RiskLimits()

"""Relational database tables as sources and sinks, through Spark's JDBC data source.

Reads split one trade day into time slices, one ``predicates`` entry per
slice, so each executor reads one slice in parallel; ``partitionColumn``
cannot be used because it rejects zoneless timestamps. Timestamps are read
as ``TIMESTAMP_NTZ`` (``preferTimestampNTZ``) so wall-clock values are kept
without a time-zone shift, and decimals keep their declared scale.

Writes append in batches (``batchsize``). Spark commits each write partition
in its own transaction, so a write that must be all or nothing (a report day
under a unique key) is written from one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.operators import validation

TRADE_COLUMNS = ", ".join(f'"{f.name}"' for f in schema.TRADES.fields)

BREACH_LOG_DDL = (
    "CREATE TABLE {table} ("
    "breach_id BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, "
    "trade_id VARCHAR(20), symbol VARCHAR(20) NOT NULL, trader_id VARCHAR(20) NOT NULL, "
    "breach_type VARCHAR(30) NOT NULL, breach_value NUMERIC(16,2), threshold NUMERIC(16,2), "
    "flagged_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP)"
)
REPORT_DDL = (
    "CREATE TABLE {table} ("
    "report_id BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, "
    "report_date DATE NOT NULL, trader_id VARCHAR(20) NOT NULL, symbol VARCHAR(20) NOT NULL, "
    "total_bought NUMERIC(16,2), total_sold NUMERIC(16,2), net_pnl NUMERIC(16,2), "
    "trade_count INTEGER, breach_count INTEGER, generated_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP, "
    "UNIQUE (report_date, trader_id, symbol))"
)


def day_slices(day: dt.date, slices: int, column: str = '"timestamp"') -> list[str]:
    """``slices`` WHERE clauses that together cover the day exactly once, as half-open ranges."""
    if slices < 1:
        raise ValueError("at least one slice")
    start = dt.datetime.combine(day, dt.time())
    step = dt.timedelta(days=1) / slices
    bounds = [start + i * step for i in range(slices)] + [start + dt.timedelta(days=1)]
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    return [
        f"{column} >= TIMESTAMP '{lo.strftime(fmt)}' AND {column} < TIMESTAMP '{hi.strftime(fmt)}'"
        for lo, hi in zip(bounds, bounds[1:])
    ]


def read_trades_day(
    spark: SparkSession,
    url: str,
    table: str,
    day: dt.date,
    slices: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One day of stored trades from a database table, read in ``slices`` parallel time ranges."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    query = f"(SELECT {TRADE_COLUMNS} FROM {table}) t"
    raw = spark.read.jdbc(url, query, predicates=day_slices(day, slices), properties=props)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.TRADES.fields])


def valid_trades_day(raw_day: DataFrame, day: dt.date) -> DataFrame:
    """Valid trades of one day read from a database, checked as the file read checks them.

    Duplicate ids are judged within the rows read; ids repeated on other days
    need the other days' rows, which a full read supplies.
    """
    return validation.trades_for_day(validation.valid_trades(raw_day), day)


def execute(spark: SparkSession, url: str, statement: str, properties: dict[str, str] | None = None) -> None:
    """Run one DDL or DML statement on the database from the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def table_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> bool:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        for name in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, name, None)
            found = rs.next()
            rs.close()
            if found:
                return True
        return False
    finally:
        conn.close()


def append_breaches(
    spark: SparkSession,
    breaches: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 500,
) -> int:
    """Append breaches (the database assigns ids and write times); returns rows written."""
    if not table_exists(spark, url, table, properties):
        execute(spark, url, BREACH_LOG_DDL.format(table=table), properties)
    rows = breaches.select("trade_id", "symbol", "trader_id", "breach_type", "breach_value", "threshold")
    count = rows.count()
    if count:
        rows.write.jdbc(url, table, mode="append", properties={**(properties or {}), "batchsize": str(batch_size)})
    return count


def append_report(
    spark: SparkSession,
    report: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 500,
) -> int:
    """Append report rows under the table's unique (day, trader, symbol) key.

    The rows go out from one partition, hence in one transaction: if any key
    is already stored the database refuses the batch and nothing is written.
    """
    if not table_exists(spark, url, table, properties):
        execute(spark, url, REPORT_DDL.format(table=table), properties)
    rows = report.select(*schema.REPORT_COLUMNS).withColumn("trade_count", F.col("trade_count").cast("int"))
    rows = rows.withColumn("breach_count", F.col("breach_count").cast("int"))
    count = rows.count()
    if count:
        rows.coalesce(1).write.jdbc(
            url, table, mode="append", properties={**(properties or {}), "batchsize": str(batch_size)}
        )
    return count

"""Readers for the stored tables.

Each reader applies the table's fixed schema, so Parquet column pruning and
filter pushdown reach the scan and an empty table still has its columns.
``table_path`` maps a table name to ``<folder>/<name>.parquet``, the layout
of a folder holding one Parquet file or directory per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradesentry import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, table_schema) -> DataFrame:
    return spark.read.schema(table_schema).parquet(path)


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored trades, valid or not, as delivered."""
    return read_table(spark, table_path(data_dir, "trades"), schema.TRADES)


def read_breach_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "breach_log"), schema.BREACH_LOG)


def read_pnl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "pnl_report"), schema.PNL_REPORT)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trade files as raw text, one row per file."""
    return read_table(spark, table_path(data_dir, "landed_files"), schema.LANDED_FILES)


def read_trade_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed trade files, all fields as text."""
    return read_table(spark, table_path(data_dir, "trade_drops"), schema.TRADE_DROPS)

"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("trades", "breach_log", "pnl_report", "trade_drops")


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01")) if v == v.to_integral_value() or v.as_tuple().exponent >= -2 else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v).quantize(Decimal("0.01"))
    return v


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, data_dir: str, sql: str, ordered: bool = False) -> list[str]:
    """Problems found; an empty list means the results are equal."""
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    if list(spark_df.columns) != list(cols):
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        if actual != expected:
            problems.append("ordered rows differ")
    else:
        a, e = Counter(actual), Counter(expected)
        if a != e:
            only_a = list((a - e).elements())[:3]
            only_e = list((e - a).elements())[:3]
            problems.append(
                f"rows differ: spark {len(actual)} sql {len(expected)}; spark only {only_a}; sql only {only_e}"
            )
    return problems

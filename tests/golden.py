"""Hand-made trades covering every boundary, tie and midnight case of the rules.

All trades are made up for the tests. Unless stated they fall on 2024-06-14.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tradesentry import schema

DAY = dt.date(2024, 6, 14)
NEXT = dt.date(2024, 6, 15)


def _t(day: dt.date, h: int, m: int, s: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, h, m, s)


def rows() -> list[tuple]:
    out = []

    def add(tid, trader, symbol, side, qty, price, ts):
        price = Decimal(price)
        out.append((tid, symbol, trader, side, qty, price, (price * qty).quantize(Decimal("0.01")), ts, ts))

    # Position and exposure cases.
    add("p01", "TR001", "AAA", "BUY", 3000, "10.00", _t(DAY, 10, 0))
    add("p02", "TR001", "AAA", "BUY", 2000, "10.00", _t(DAY, 10, 5))  # exactly at the limit
    add("p03", "TR002", "AAA", "SELL", 5000, "10.00", _t(DAY, 10, 0))
    add("p04", "TR002", "AAA", "SELL", 1, "10.00", _t(DAY, 11, 0))  # short, one over
    add("p05", "TR003", "AAA", "BUY", 6000, "10.00", _t(DAY, 10, 0))
    add("p06", "TR003", "AAA", "SELL", 2000, "11.00", _t(DAY, 10, 30))  # unwound by the close
    add("p07", "TR004", "AAA", "BUY", 7000, "10.00", _t(DAY, 10, 0))
    add("p08", "TR004", "AAA", "SELL", 500, "10.00", _t(DAY, 12, 0))
    add("p09", "TR004", "AAA", "SELL", 500, "10.00", _t(DAY, 12, 0))  # tied latest trade
    add("p10", "TR001", "AAA", "BUY", 3000, "10.00", _t(NEXT, 10, 0))  # no carry-over
    add("e01", "TR005", "BBB", "BUY", 1000, "5000.00", _t(DAY, 10, 0))  # exactly at the cap
    add("e02", "TR005", "BBB", "SELL", 1, "5000000.01", _t(DAY, 11, 0))  # 0.01 over, sell side
    add("e03", "TR006", "BBB", "BUY", 6000, "1000.00", _t(DAY, 10, 0))  # breaks two rules
    # Frequency cases: one unit at 1.00 in CCC.
    base = _t(DAY, 10, 0)
    for i in range(11):  # every 6 minutes 10:00..11:00: the peak is 10
        add(f"a{i + 1:02d}", "TR007", "CCC", "BUY", 1, "1.00", base + dt.timedelta(minutes=6 * i))
    for i in range(10):
        add(f"b{i + 1:02d}", "TR008", "CCC", "BUY", 1, "1.00", base + dt.timedelta(minutes=6 * i))
    add("b11", "TR008", "CCC", "BUY", 1, "1.00", _t(DAY, 10, 59, 59))  # just inside the window
    for i in range(12):  # two equal bursts: the earlier one is named
        add(f"c{i + 1:02d}", "TR009", "CCC", "BUY", 1, "1.00", base + dt.timedelta(minutes=i))
        add(f"c{i + 13:02d}", "TR009", "CCC", "BUY", 1, "1.00", _t(DAY, 14, 0) + dt.timedelta(minutes=i))
    for i in range(11):  # all at one time: the greatest id is named
        add(f"d{i + 1:02d}", "TR010", "CCC", "BUY", 1, "1.00", base)
    for i in range(12):  # across midnight: windows stop at the day's end
        add(f"f{i + 1:02d}", "TR011", "CCC", "BUY", 1, "1.00", _t(DAY, 23, 54) + dt.timedelta(minutes=i))
    for i in range(11):  # counted across symbols
        add(f"g{i + 1:02d}", "TR012", "DDD" if i == 10 else "CCC", "BUY", 1, "1.00", base + dt.timedelta(minutes=i))
    return out


def trades(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows(), schema.TRADES)


def D(x: str) -> Decimal:
    return Decimal(x)


EXPECTED_BREACHES = {
    ("p04", "TR002", "AAA", "position_limit", D("5001.00"), D("5000.00")),
    ("p09", "TR004", "AAA", "position_limit", D("6000.00"), D("5000.00")),
    ("e03", "TR006", "BBB", "position_limit", D("6000.00"), D("5000.00")),
    ("e02", "TR005", "BBB", "exposure_cap", D("5000000.01"), D("5000000.00")),
    ("e03", "TR006", "BBB", "exposure_cap", D("6000000.00"), D("5000000.00")),
    ("b11", "TR008", "CCC", "trade_frequency", D("11.00"), D("10.00")),
    ("c12", "TR009", "CCC", "trade_frequency", D("12.00"), D("10.00")),
    ("d11", "TR010", "CCC", "trade_frequency", D("11.00"), D("10.00")),
    ("g11", "TR012", "DDD", "trade_frequency", D("11.00"), D("10.00")),
}

# (date, trader, symbol, bought, sold, trades, net, breaches)
EXPECTED_REPORT = {
    (DAY, "TR001", "AAA", D("50000.00"), D("0.00"), 2, D("-50000.00"), 0),
    (DAY, "TR002", "AAA", D("0.00"), D("50010.00"), 2, D("50010.00"), 1),
    (DAY, "TR003", "AAA", D("60000.00"), D("22000.00"), 2, D("-38000.00"), 0),
    (DAY, "TR004", "AAA", D("70000.00"), D("10000.00"), 3, D("-60000.00"), 1),
    (DAY, "TR005", "BBB", D("5000000.00"), D("5000000.01"), 2, D("0.01"), 1),
    (DAY, "TR006", "BBB", D("6000000.00"), D("0.00"), 1, D("-6000000.00"), 2),
    (DAY, "TR007", "CCC", D("11.00"), D("0.00"), 11, D("-11.00"), 0),
    (DAY, "TR008", "CCC", D("11.00"), D("0.00"), 11, D("-11.00"), 1),
    (DAY, "TR009", "CCC", D("24.00"), D("0.00"), 24, D("-24.00"), 1),
    (DAY, "TR010", "CCC", D("11.00"), D("0.00"), 11, D("-11.00"), 1),
    (DAY, "TR011", "CCC", D("6.00"), D("0.00"), 6, D("-6.00"), 0),
    (DAY, "TR012", "CCC", D("10.00"), D("0.00"), 10, D("-10.00"), 0),
    (DAY, "TR012", "DDD", D("1.00"), D("0.00"), 1, D("-1.00"), 1),
    (NEXT, "TR001", "AAA", D("30000.00"), D("0.00"), 1, D("-30000.00"), 0),
    (NEXT, "TR011", "CCC", D("6.00"), D("0.00"), 6, D("-6.00"), 0),
}

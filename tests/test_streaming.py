import datetime as dt
import pathlib
from decimal import Decimal

import golden
from tradesentry import schema
from tradesentry.operators import  validation


def _land(spark, folder, batches):
    """Write each batch of made-up trade rows as one file, in order."""
    import os
    import time

    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema.TRADES).coalesce(1).write.parquet(os.path.join(folder, f"b{i:03d}"))
        time.sleep(0.05)
    return f"{folder}/b*"


def _arrivals():
    rows = golden.rows()
    late_next_day = dt.datetime(2024, 6, 16, 9, 0)
    # Change arrival times: a few trades arrive days late.
    rows = [r[:8] + ((late_next_day,) if r[0] in ("c12", "p09", "e02") else (r[8],)) for r in rows]
    resent = ("p01", "AAA", "TR001", "BUY", 3000, Decimal("10.50"), Decimal("31500.00"),
              dt.datetime(2024, 6, 14, 10, 0), dt.datetime(2024, 6, 17, 8, 0))
    early = [r for r in rows if r[8] < late_next_day]
    late = [r for r in rows if r[8] >= late_next_day]
    return [early[: len(early) // 2], early[len(early) // 2 :], late, [resent]], rows + [resent]


def test_trades_without_repeated_ids_count_once(spark):
    trades = spark.createDataFrame(golden.rows() * 2, schema.TRADES)
    repeated = validation.trade_violations(trades).where("reason = 'duplicate_id'").select("trade_id")
    got = validation.valid_trades_excluding(trades, repeated)
    want = validation.valid_trades(trades)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

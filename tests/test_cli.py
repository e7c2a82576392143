import os

from pyspark.sql import functions as F

import golden
from tradesentry.cli import main
from tradesentry.plans import load, report, risk


def test_validate_risk_and_report_for_one_date(spark, scratch):
    stored = os.path.join(scratch, "trades.parquet")
    golden.trades(spark).write.parquet(stored)
    warehouse = os.path.join(scratch, "warehouse")
    assert main(["validate", "--trades", stored, "--out", f"{warehouse}/trades"], spark) == 0
    assert load.read_validated_trades(spark, f"{warehouse}/trades").count() == len(golden.rows())
    day = golden.DAY.isoformat()
    main(["risk", "--trades", f"{warehouse}/trades", "--log", f"{warehouse}/log", "--date", day], spark)
    assert risk.read_breach_log(spark, f"{warehouse}/log").count() == len(golden.EXPECTED_BREACHES)
    main(
        ["report", "--trades", f"{warehouse}/trades", "--log", f"{warehouse}/log", "--report", f"{warehouse}/report",
         "--csv", f"{scratch}/csv", "--date", day],
        spark,
    )
    stored_report = report.report_table(spark, f"{warehouse}/report").read()
    counts = {(r.trader_id, r.symbol): r.breach_count for r in stored_report.collect()}
    assert counts[("TR006", "BBB")] == 2 and counts[("TR001", "AAA")] == 0
    assert stored_report.where(F.col("report_date") != golden.DAY).count() == 0


def test_resumable_backfill_from_the_command_line(spark, scratch):
    stored = os.path.join(scratch, "trades.parquet")
    golden.trades(spark).write.parquet(stored)
    warehouse = os.path.join(scratch, "warehouse")
    main(["validate", "--trades", stored, "--out", f"{warehouse}/trades"], spark)
    command = ["risk", "--trades", f"{warehouse}/trades", "--log", f"{warehouse}/log",
               "--first", golden.DAY.isoformat(), "--last", golden.NEXT.isoformat(),
               "--day-by-day", "--days-per-job", "2"]
    assert main(command, spark) == 0
    log = risk.read_breach_log(spark, f"{warehouse}/log")
    expected = {(b[0], b[3]) for b in golden.EXPECTED_BREACHES}
    assert {(r.trade_id, r.breach_type) for r in log.collect()} == expected
    finished = risk.finished_days(spark, f"{warehouse}/log")
    assert {r.trade_date for r in finished.collect()} == {golden.DAY, golden.NEXT}
    # Every day is finished, so running again changes nothing.
    assert main(command, spark) == 0
    assert risk.read_breach_log(spark, f"{warehouse}/log").count() == len(expected)

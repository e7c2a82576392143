import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import golden
from tradesentry import schema
from tradesentry.operators import rules, validation
from tradesentry.plans import load, report, risk
from tradesentry.schema import RiskLimits

NOTHING_BREAKS = RiskLimits(10**9, Decimal("1e12"), 10**6)


def _keyed(df):
    return sorted((r.trade_date, r.breach_type, r.trade_id, r.breach_value) for r in df.collect())


def test_rerun_replaces_days_and_keeps_ids(spark, scratch):
    valid = validation.valid_trades(golden.trades(spark))
    risk.run_risk(spark, valid, scratch)
    first = risk.read_breach_log(spark, scratch)
    ids = {(r.trade_id, r.breach_type): r.breach_id for r in first.collect()}
    risk.run_risk(spark, valid, scratch)
    again = risk.read_breach_log(spark, scratch)
    assert _keyed(again) == _keyed(first)
    assert {(r.trade_id, r.breach_type): r.breach_id for r in again.collect()} == ids
    assert len(set(ids.values())) == len(ids)


def test_rerun_with_limits_nothing_exceeds_empties_only_its_days(spark, scratch):
    valid = validation.valid_trades(golden.trades(spark))
    other_day = valid.withColumn("trade_date", F.date_add("trade_date", -10))
    risk.run_risk(spark, other_day, scratch)
    risk.run_risk(spark, valid, scratch)
    before = risk.read_breach_log(spark, scratch).count()
    assert before == 2 * len(golden.EXPECTED_BREACHES)
    summary = risk.run_risk(spark, valid, scratch, golden.DAY, golden.DAY, NOTHING_BREAKS)
    after = risk.read_breach_log(spark, scratch)
    assert after.where(F.col("trade_date") == golden.DAY).count() == 0
    assert after.count() == len(golden.EXPECTED_BREACHES)
    counts = summary.counts.collect()
    assert [(r.trade_date, r.total_breaches) for r in counts] == [(golden.DAY, 0)]


def test_backfill_resumes_and_redoes_a_half_written_day(spark, scratch):
    valid = validation.valid_trades(golden.trades(spark))
    done = risk.backfill_risk(spark, valid, scratch, max_days=1)
    assert done == [golden.DAY]
    # A run that wrote rows for the next day and stopped before its days were marked.
    table = risk.breach_log_table(spark, scratch)
    stray = rules.with_breach_ids(rules.all_breaches(valid)).withColumn("flagged_at", F.localtimestamp())
    table.write(stray.withColumn("trade_date", F.lit(golden.NEXT)), stray.limit(0))
    done = risk.backfill_risk(spark, valid, scratch)
    assert done == [golden.NEXT]
    log = risk.read_breach_log(spark, scratch)
    assert log.count() == len(golden.EXPECTED_BREACHES)
    assert {(r.trade_id, r.breach_type) for r in log.collect()} == {
        (b[0], b[3]) for b in golden.EXPECTED_BREACHES
    }
    assert risk.backfill_risk(spark, valid, scratch) == []


def test_backfill_with_several_days_per_job_equals_one_run(spark, scratch):
    valid = validation.valid_trades(golden.trades(spark))
    whole = f"{scratch}/whole"
    risk.run_risk(spark, valid, whole)
    chunked = f"{scratch}/chunked"
    # A two-day job that wrote its rows and stopped before its days were marked.
    table = risk.breach_log_table(spark, chunked)
    stray = rules.with_breach_ids(rules.all_breaches(valid)).withColumn("flagged_at", F.localtimestamp())
    table.write(stray, stray.limit(0))
    assert risk.read_breach_log(spark, chunked).count() == 0
    done = risk.backfill_risk(spark, valid, chunked, days_per_job=2)
    assert done == [golden.DAY, golden.NEXT]
    assert _keyed(risk.read_breach_log(spark, chunked)) == _keyed(risk.read_breach_log(spark, whole))
    assert risk.backfill_risk(spark, valid, chunked, days_per_job=2) == []


def test_breach_log_rerun_keeps_rows_outside_the_range(spark, scratch):
    valid = validation.valid_trades(golden.trades(spark))
    t = dt.datetime(2024, 6, 1, 9, 0)
    stored = spark.createDataFrame(
        [
            (1, "p04", "AAA", "TR002", "position_limit", Decimal("1.00"), Decimal("2.00"), t),
            (2, "p04", "AAA", "TR002", "position_limit", Decimal("1.00"), Decimal("2.00"), t),
            (3, "p10", "AAA", "TR001", "exposure_cap", None, None, t),
            (4, None, None, "TR001", "manual_review", None, None, t),
            (9, "zz", "AAA", "TR001", "exposure_cap", None, None, t),
        ],
        schema.BREACH_LOG,
    )
    risk.import_stored_log(spark, stored, valid, scratch)
    risk.rerun_breach_log(spark, valid, scratch, golden.DAY, golden.DAY)
    after = risk.dated_log_table(spark, scratch).read()
    kept = {r.breach_id for r in after.where(F.col("breach_id") <= 9).collect()}
    assert kept == {3, 4, 9}
    fresh = after.where(F.col("breach_id") > 9)
    assert fresh.count() == len(golden.EXPECTED_BREACHES)
    assert fresh.select("breach_id").distinct().count() == fresh.count()


def test_report_run_stores_each_key_once_and_exports_csv(spark, scratch):
    valid = validation.valid_trades(golden.trades(spark))
    empty_log = spark.createDataFrame([], schema.BREACH_LOG)
    report.run_report(spark, valid, empty_log, f"{scratch}/report")
    run = report.run_report(spark, valid, empty_log, f"{scratch}/report", f"{scratch}/csv")
    stored = report.report_table(spark, f"{scratch}/report").read()
    assert stored.count() == len(golden.EXPECTED_REPORT)
    assert stored.select("report_id").distinct().count() == stored.count()
    back = report.read_csv_export(spark, run.csv_dir)
    assert back.count() == stored.count()
    assert run.top.where(F.col("rank") == 1).count() == 2


def test_csv_export_round_trips_awkward_text(spark, scratch):
    # Made-up symbols holding a separator, a quote, a line break and padding.
    rows = [
        (dt.date(2024, 1, 2), "TR1", 'A,B', Decimal("1.00"), Decimal("0.00"), Decimal("-1.00"), 1, 0),
        (dt.date(2024, 1, 2), "TR1", 'Q"T', Decimal("0.00"), Decimal("2.50"), Decimal("2.50"), 1, 0),
        (dt.date(2024, 1, 3), " TR2 ", "L\nB", Decimal("1234567.89"), Decimal("0.00"), Decimal("-1234567.89"), 3, 2),
    ]
    df = spark.createDataFrame(rows, schema.REPORT)
    out = report.export_csv(df, scratch)
    back = {tuple(r) for r in report.read_csv_export(spark, out).collect()}
    assert ("TR1", "A,B", "1.00", "0.00", "1", "-1.00", "0", "2024-01-02") in back
    assert ("TR1", 'Q"T', "0.00", "2.50", "1", "2.50", "0", "2024-01-02") in back
    assert (" TR2 ", "L\nB", "1234567.89", "0.00", "3", "-1234567.89", "2", "2024-01-03") in back
    import os

    for day in ("day=2024-01-02", "day=2024-01-03"):
        files = [f for f in os.listdir(os.path.join(out, day)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(out, day, files[0])) as f:
            assert f.readline().strip() == ",".join(schema.CSV_COLUMNS)


def test_report_rerun_replaces_range_with_new_ids(spark, scratch):
    valid = validation.valid_trades(golden.trades(spark))
    t = dt.datetime(2024, 6, 20, 9, 0)
    stored = spark.createDataFrame(
        [
            (7, golden.DAY, "TR001", "AAA", Decimal("1"), Decimal("1"), Decimal("0"), 1, 0, t),
            (8, golden.DAY, "TR001", "AAA", Decimal("1"), Decimal("1"), Decimal("0"), 1, 0, t),
            (9, dt.date(2024, 6, 1), "TR009", None, None, None, None, None, None, t),
        ],
        schema.PNL_REPORT,
    )
    report.import_stored_report(spark, stored, scratch)
    report.rerun_report(spark, valid, spark.createDataFrame([], schema.BREACH_LOG), scratch, golden.DAY, dt.date(2024, 6, 16))
    after = report.serial_report_table(spark, scratch).read()
    assert {r.report_id for r in after.where(F.col("report_id") <= 9).collect()} == {9}
    assert after.where(F.col("report_id") > 9).count() == len(golden.EXPECTED_REPORT)


def test_validated_write_counts_and_sets_aside(spark, scratch):
    trades = golden.trades(spark)
    bad = spark.createDataFrame(
        [("p01", "AAA", "TR001", "BUY", 1, Decimal("1.00"), Decimal("1.00"), dt.datetime(2024, 6, 14, 9), dt.datetime(2024, 6, 14, 9))],
        schema.TRADES,
    )
    counts = load.write_validated_trades(spark, trades.unionByName(bad).unionByName(trades), scratch)
    assert counts.valid_rows == len(golden.rows()) - 1
    assert counts.set_aside_rows == 2
    assert load.read_validated_trades(spark, scratch).count() == counts.valid_rows


def test_a_rerun_with_the_same_write_time_is_identical(spark, scratch):
    valid = validation.valid_trades(golden.trades(spark))
    at = dt.datetime(2024, 6, 14, 18, 0)
    risk.run_risk(spark, valid, scratch, flagged_at=at)
    first = sorted(map(tuple, risk.read_breach_log(spark, scratch).collect()))
    risk.run_risk(spark, valid, scratch, flagged_at=at)
    assert sorted(map(tuple, risk.read_breach_log(spark, scratch).collect())) == first
    assert {row[-1] for row in first} == {at}

"""Landed trade files: line checks, whole-file decisions in arrival order, loads.

Every file and line here is made up for the tests, including the faulty ones.
"""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from tradesentry import schema
from tradesentry.operators import trade_files
from tradesentry.plans import load
from tradesentry.sources import tables
from tradesentry.sources.landed import read_landed_files

T0 = dt.datetime(2024, 1, 5, 18, 0)
GOOD = ("BUY", "100", "10.50", "", "2024-01-05 10:00:00")


def line(file_no, line_no, tid, side="BUY", qty="100", price="10.50", value="", ts="2024-01-05 10:00:00",
         symbol="AAA", trader="TR000001"):
    return (f"landing/f{file_no:02d}.csv", line_no, tid, symbol, trader, side, qty, price, value, ts,
            T0 + dt.timedelta(minutes=file_no))


def sample_lines():
    rows = []
    # f01: clean.
    rows += [line(1, 2, "T1"), line(1, 3, "T2")]
    # f02: clean but repeats T1 of the accepted f01, so rejected (duplicate_id).
    rows += [line(2, 2, "T1"), line(2, 3, "T3")]
    # f03: clean; shares T3 only with the rejected f02, so accepted.
    rows += [line(3, 2, "T3"), line(3, 3, "T4", value="1050.00")]
    # f04: one line of every fault kind.
    rows += [
        line(4, 2, "T5", side="buy"),
        line(4, 3, "T6", qty="1,000"),
        line(4, 4, "T7", qty="99999999999"),
        line(4, 5, "T8", price="12.345"),
        line(4, 6, "T9", price="$88.10"),
        line(4, 7, "T10", value="1e3"),
        line(4, 8, "T11", ts="2024/01/05 10:15"),
        line(4, 9, "T12", ts="2024-02-30 10:00:00"),
        line(4, 10, "T13", symbol="S" * 21),
        line(4, 11, None),
        line(4, 12, "T14", side=""),
        line(4, 13, "T15"),
        line(4, 14, "T15"),
        line(4, 15, "STORED1"),
        line(4, 16, "T16", qty="-5", ts="2024-01-05 10:00:00.123456"),
    ]
    # f05: clean; shares T16 with the rejected f04 and T4 with accepted f03: rejected.
    rows += [line(5, 2, "T16"), line(5, 3, "T4")]
    # f06: clean and new, with a negative quantity and a derived value.
    rows += [line(6, 2, "T17", qty="-20", price="3.25")]
    # f07: fields ending in a line break, and an out-of-range price without a value.
    rows += [
        line(7, 2, "T18", qty="500\n"),
        line(7, 3, "T19", price="10.50\n"),
        line(7, 4, "T20", value="10.50\n"),
        line(7, 5, "T21", ts="2024-01-05 10:00:00\n"),
        line(7, 6, "T22", qty="50000", price="12345678901.50"),
    ]
    return rows


AMOUNT = re.compile(r"^-?[0-9]+(\.[0-9]{1,2})?$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?$")


def _line_faults(r):
    _, _, tid, sym, trader, side, qty, price, value, ts, _ = r
    def present(v):
        return v is not None and v != ""

    out = set()
    if not all(present(v) for v in (tid, sym, trader, side, qty, price, ts)):
        out.add("missing_field")
    if present(side) and side not in ("BUY", "SELL"):
        out.add("bad_side")
    if present(qty) and not (re.fullmatch(r"-?[0-9]+", qty) and -2**31 <= int(qty) < 2**31):
        out.add("bad_quantity")
    if present(price) and not (AMOUNT.fullmatch(price) and abs(Decimal(price)) < 10**10):
        out.add("bad_price")
    if present(value) and not (AMOUNT.fullmatch(value) and abs(Decimal(value)) < 10**14):
        out.add("bad_value")
    if present(ts):
        ok = bool(TS.fullmatch(ts))
        if ok:
            try:
                dt.datetime.fromisoformat(ts)
            except ValueError:
                ok = False
        if not ok:
            out.add("bad_timestamp")
    if any(v is not None and len(v) > 20 for v in (tid, sym, trader)):
        out.add("too_long")
    return out


def brute_force(rows, stored_ids):
    """The load done one file at a time, in arrival order."""
    files = {}
    for r in rows:
        files.setdefault(r[0], []).append(r)
    order = sorted(files, key=lambda f: (files[f][0][10], f))
    accepted_ids, status, faults = set(), {}, {}
    for f in order:
        lines = files[f]
        ids = [r[2] for r in lines if r[2]]
        bad = False
        for r in lines:
            reasons = _line_faults(r)
            tid = r[2]
            if tid and (ids.count(tid) > 1 or tid in stored_ids or tid in accepted_ids):
                reasons.add("duplicate_id")
            faults[(f, r[1])] = reasons
            bad = bad or bool(reasons)
        status[f] = "rejected" if bad else "accepted"
        if not bad:
            accepted_ids.update(ids)
    return status, faults


def test_files_are_decided_as_one_file_at_a_time_would(spark):
    rows = sample_lines()
    drops = spark.createDataFrame(rows, schema.TRADE_DROPS)
    stored = spark.createDataFrame([("STORED1",)], "trade_id string")
    decided = trade_files.decide_files(trade_files.parsed_lines(drops), stored)
    status, faults = brute_force(rows, {"STORED1"})
    got_status = {r.source_file: r.status for r in decided.select("source_file", "status").distinct().collect()}
    assert got_status == status
    got = {(r.source_file, r.line_no, r.reason) for r in trade_files.file_violations(decided).collect()}
    want = {(f, n, reason) for (f, n), reasons in faults.items() for reason in reasons}
    assert got == want
    assert status["landing/f02.csv"] == "rejected" and status["landing/f03.csv"] == "accepted"


def test_accepted_lines_are_parsed_exactly(spark):
    drops = spark.createDataFrame(sample_lines(), schema.TRADE_DROPS)
    decided = trade_files.decide_files(trade_files.parsed_lines(drops), spark.createDataFrame([], "trade_id string"))
    acc = {r.trade_id: r for r in trade_files.accepted_trades(decided).collect()}
    assert set(acc) == {"T1", "T2", "T3", "T4", "T17"}
    assert acc["T17"].quantity == -20 and acc["T17"].trade_value == Decimal("-65.00")
    assert acc["T4"].trade_value == Decimal("1050.00")
    assert acc["T1"].timestamp == dt.datetime(2024, 1, 5, 10, 0) and acc["T1"].trade_date == dt.date(2024, 1, 5)


def test_loading_twice_adds_nothing_and_quarantines_rejected_files(spark, scratch):
    drops = spark.createDataFrame(sample_lines(), schema.TRADE_DROPS)
    stored = spark.createDataFrame([("STORED1",)], "trade_id string")
    first = load.load_trade_files(spark, drops, stored, scratch)
    assert (first.lines_read, first.lines_accepted) == (len(sample_lines()), 5)
    again = load.load_trade_files(spark, drops, stored, scratch)
    assert again.lines_read == 0
    loaded = load.read_loaded_trades(spark, scratch)
    assert loaded.count() == 5 and loaded.select("trade_id").distinct().count() == 5
    quarantined = load.read_quarantine(spark, scratch)
    assert {r.source_file for r in quarantined.collect()} == {"landing/f02.csv", "landing/f04.csv", "landing/f05.csv", "landing/f07.csv"}


def test_a_load_stopped_between_its_appends_is_finished(spark, scratch):
    drops = spark.createDataFrame(sample_lines(), schema.TRADE_DROPS)
    stored = spark.createDataFrame([("STORED1",)], "trade_id string")
    load.load_trade_files(spark, drops, stored, f"{scratch}/whole")
    # Only the rejected lines were appended before the stop.
    load.read_quarantine(spark, f"{scratch}/whole").write.parquet(f"{scratch}/stopped/quarantine")
    result = load.load_trade_files(spark, drops, stored, f"{scratch}/stopped")
    assert (result.lines_accepted, result.lines_rejected) == (5, 0)


def test_a_load_takes_few_spark_jobs(spark, scratch):
    # A stream runs one load per micro-batch, so a small load's time is that of its jobs.
    drops = spark.createDataFrame([line(1, 2, "T1"), line(1, 3, "T2"), line(2, 2, "T2"), line(3, 2, "T3")], schema.TRADE_DROPS)
    stored = spark.createDataFrame([("STORED1",)], "trade_id string")
    spark.sparkContext.setJobGroup(scratch, "one load")
    try:
        result = load.load_trade_files(spark, drops, stored, scratch)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (result.files_accepted, result.files_rejected) == (2, 1)
    assert (result.lines_read, result.lines_accepted, result.lines_rejected) == (4, 3, 1)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)) <= 45


def test_landed_csv_files_are_read_with_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "desk-01.csv"), "w") as f:
        f.write("trade_id,symbol,trader_id,trade_type,quantity,price,trade_value,timestamp\n")
        f.write("X1, AAA ,TR000001,BUY,100,10.50,,2024-01-05 10:00:00\n")
        f.write('X2,"A,B",TR000001,SELL,5,1.00,5.00,2024-01-05 10:00:01\n')
    got = sorted(read_landed_files(spark, folder).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in got] == [2, 3]
    assert got[0].symbol == " AAA " and got[0].trade_value == ""
    assert got[1].symbol == "A,B" and got[1].source_file.endswith("desk-01.csv")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_landed_lines_are_decided_as_one_file_at_a_time_would(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    drops = tables.read_trade_drops(spark, data_dir)
    trades = tables.read_trades(spark, data_dir)
    stored = {r.trade_id for r in trades.select("trade_id").collect()}
    status, faults = brute_force([tuple(r) for r in drops.collect()], stored)
    decided = trade_files.decide_files(trade_files.parsed_lines(drops), trades)
    got_status = {r.source_file: r.status for r in decided.select("source_file", "status").distinct().collect()}
    assert got_status == status
    got = {(r.source_file, r.line_no, r.reason) for r in trade_files.file_violations(decided).collect()}
    assert got == {(f, n, reason) for (f, n), reasons in faults.items() for reason in reasons}

"""Raw landed files: splitting against a reader of single characters, loads, and the end-of-day run.

All file contents and trades are made up for the tests, broken ones too.
"""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from test_trade_files import brute_force
from tradesentry import schema
from tradesentry.operators import pnl, rules, validation
from tradesentry.plans import catalog, end_of_day, load, risk
from tradesentry.sources import landed, tables

AT = dt.datetime(2024, 1, 5, 18, 0)


def split_by_character(text):
    """(line, fields or None if broken) of each record after the header."""
    found, at, line = [], 0, 1
    while at < len(text):
        fields, field, state, start, first = [], "", "start", line, at
        while True:
            c = text[at] if at < len(text) else ""
            ends = c in ("", "\n") or text[at : at + 2] == "\r\n"
            if state == "quoted" and c:
                if c == '"' and text[at + 1 : at + 2] == '"':
                    field, at = field + c, at + 1
                elif c == '"':
                    state = "closed"
                else:
                    field += c
            elif state != "quoted" and (c == "," or ends):
                fields.append(field)
                field, state = "", "start"
                if ends:
                    break
            elif c == '"' and state == "start":
                state = "quoted"
            elif c in ("", '"') or state == "closed":
                fields = None
                break
            else:
                field, state = field + c, "plain"
            at += 1
        if fields is None:
            at = text.find("\n", first) if "\n" in text[first:] else len(text)
        else:
            at += text[at : at + 2] == "\r\n"
        at += 1
        line += text[first:at].count("\n")
        if fields != [""] or text[first : first + 1] == '"':
            found.append((start, fields if fields and len(fields) == 8 else None))
    return found[1:]


def test_records_equal_those_of_a_reader_of_single_characters(spark):
    random.seed(2)
    parts = ["a", "b,", ",", ",,,,,,,", '"', '""', '"x,y"', '"l\nb"', "\n", "\r\n", "\r", "1,2,3,4,5,6,7,8\n", "é"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(3000)] + [None, "h", 'h\n"']
    files = spark.createDataFrame([(str(i), AT, t) for i, t in enumerate(texts)], schema.LANDED_FILES)
    found = {}
    for r in landed.split_records(files).collect():
        found.setdefault(int(r.source_file), []).append((r.line_no, None if r.broken else list(r[2:10])))
    for i, text in enumerate(texts):
        assert found.get(i, []) == split_by_character(text or ""), repr(text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_files_are_loaded_as_one_file_at_a_time_would(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows, broken = [], set()
    for r in tables.read_landed_files(spark, data_dir).distinct().collect():
        for line, fields in split_by_character(r.content or ""):
            if fields is None:
                broken.add(r.source_file)
            rows.append((r.source_file, line, *(fields or [None] * 8), r.received_at))
    stored = {r.trade_id for r in tables.read_trades(spark, data_dir).select("trade_id").collect()}
    status, _ = brute_force(rows, stored)
    assert all(status[file] == "rejected" for file in broken)
    accepted = {(r[0], r[1], r[2]) for r in rows if status[r[0]] == "accepted"}
    found = catalog.landed_file_load(spark, data_dir).collect()
    assert {(r.source_file, r.line_no, r.trade_id) for r in found} == accepted
    assert len(found) == len(accepted)


def trade(name, side, quantity, day):
    return f"{name},AAA,TR1,{side},{quantity},10.00,,2024-01-{day:02d} 10:00:00\n"


def test_end_of_day_covers_touched_days_also_after_a_stop(spark, scratch):
    old = dt.datetime(2024, 1, 3, 9, 0)
    trades = spark.createDataFrame(
        [("s1", "AAA", "TR1", "BUY", 4000, 10, 40000, old, old), ("s2", "AAA", "TR1", "BUY", 9000, 10, 90000, old.replace(day=1), old)],
        "trade_id string, symbol string, trader_id string, trade_type string, quantity int, price int, trade_value int,"
        " timestamp timestamp_ntz, created_at timestamp_ntz",
    ).select(*(F.col(f.name).cast(f.dataType) for f in schema.TRADES.fields))

    def records(**contents):
        rows = [(name, AT, "header\n" + text) for name, text in contents.items()]
        return landed.split_records(spark.createDataFrame(rows, schema.LANDED_FILES))

    def reports(df):
        return {(r.report_date.day, str(r.total_bought), r.trade_count, r.breach_count) for r in df.collect()}

    first = records(a=trade("n1", "BUY", 2000, 3), b=trade("n2", "BUY", 1, 4) + "torn,off")
    expected = {(3, "60000.00", 2, 1)}
    assert reports(end_of_day.run_end_of_day(spark, first, trades, scratch)) == expected
    assert {r.reasons[0] for r in load.read_quarantine(spark, f"{scratch}/loaded").where(F.size("reasons") > 0).collect()} == {"broken_record"}
    assert end_of_day.pending_days(spark, scratch) == []
    assert reports(end_of_day.run_end_of_day(spark, first, trades, scratch)) == expected
    assert len(os.listdir(f"{scratch}/csv")) == 1
    # A run that loaded a file and stopped before its rules and report.
    more = records(c=trade("n3", "SELL", 2000, 3) + trade("n4", "BUY", 5, 5))
    load.load_trade_files(spark, more, trades, f"{scratch}/loaded")
    assert end_of_day.pending_days(spark, scratch) == [dt.date(2024, 1, 3), dt.date(2024, 1, 5)]
    done = end_of_day.run_end_of_day(spark, more, trades, scratch)
    assert reports(done) == {(3, "60000.00", 3, 0), (5, "50.00", 1, 0)}
    assert risk.read_breach_log(spark, f"{scratch}/breach_log").count() == 0


def test_end_of_day_report_equals_rules_and_report_over_all_trades(spark, sf001):
    new = catalog.landed_file_load(spark, sf001)
    columns = ["trade_date", *schema.TRADE_COLUMNS]
    days = new.select("trade_date").distinct()
    valid = validation.valid_trades(tables.read_trades(spark, sf001))
    current = valid.select(*columns).unionByName(new.select(*columns)).join(days, "trade_date", "left_semi")
    expected = pnl.daily_pnl_report(pnl.daily_pnl(current), pnl.breach_counts(rules.all_breaches(current)))
    found = catalog.end_of_day_run(spark, sf001)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.select(*found.columns).collect()))

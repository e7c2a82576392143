import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.operators import pnl, rules, validation
from tradesentry.schema import RiskLimits
from tradesentry.sources import tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_multi_day_run_equals_single_day_runs(spark, sf001):
    valid = validation.valid_trades(tables.read_trades(spark, sf001)).cache()
    everything = rules.all_breaches(valid)
    for day in (dt.date(2024, 1, 6), dt.date(2024, 1, 15), dt.date(2024, 2, 29)):
        one_day = rules.all_breaches(valid.where(F.col("trade_date") == day))
        assert _same(one_day, everything.where(F.col("trade_date") == day))


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    trades = tables.read_trades(spark, sf001)
    shuffled = trades.repartition(7, F.rand(3)).orderBy(F.col("created_at").desc())
    a, b = validation.valid_trades(trades), validation.valid_trades(shuffled)
    assert _same(rules.all_breaches(a), rules.all_breaches(b))
    assert _same(pnl.daily_pnl(a), pnl.daily_pnl(b))


def test_counts_are_conserved(spark, sf001):
    valid = validation.valid_trades(tables.read_trades(spark, sf001))
    assert pnl.daily_pnl(valid).agg(F.sum("trade_count")).first()[0] == valid.count()
    log_by_day = pnl.breach_log_by_day(tables.read_breach_log(spark, sf001), valid)
    counted = pnl.breach_counts(log_by_day).agg(F.sum("breach_count")).first()[0]
    assert counted == log_by_day.where(F.col("trade_date").isNotNull()).count()


START = dt.datetime(2024, 3, 1, 22, 30)
offsets = st.integers(min_value=0, max_value=3 * 3600 * 1_000_000)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["TR1", "TR2"]), offsets, st.booleans()), min_size=1, max_size=40),
    st.sampled_from([1, 7, 20, 90]),
)
def test_rolling_counts_and_peaks_match_brute_force(spark, picks, bucket_minutes):
    rows, times = [], {}
    for i, (trader, micros, repeat) in enumerate(picks):
        ts = START + dt.timedelta(microseconds=micros)
        if repeat and rows:
            ts = rows[-1][7]  # same time as the previous trade
        tid = f"t{i:03d}"
        rows.append((tid, "SYM", trader, "BUY", 1, Decimal("1.00"), Decimal("1.00"), ts, ts))
        times[tid] = (trader, ts)
    valid = validation.valid_trades(spark.createDataFrame(rows, schema.TRADES))
    window = dt.timedelta(minutes=20)
    limits = RiskLimits(frequency_limit=2, window=window)
    counted = rules.rolling_trade_counts(valid, limits, dt.timedelta(minutes=bucket_minutes))
    got = {r.trade_id: r.trade_count_window for r in counted.collect()}
    want = {}
    for tid, (trader, ts) in times.items():
        want[tid] = sum(
            1
            for other, (t2, ts2) in times.items()
            if t2 == trader and ts2.date() == ts.date() and ts - window < ts2 <= ts
        )
    assert got == want
    peaks = {(r.trade_date, r.trader_id): r for r in rules.peak_trade_frequency(valid, limits).collect()}
    for (day, trader), row in peaks.items():
        group = [(want[t], ts, t) for t, (tr, ts) in times.items() if tr == trader and ts.date() == day]
        top = max(c for c, _, _ in group)
        first = min(ts for c, ts, _ in group if c == top)
        assert (row.peak_count, row.peak_time) == (top, first)
        assert row.peak_trade_id == max(t for c, ts, t in group if c == top and ts == first)


def _brute_force_bursts(times, counts, limit):
    """Split each trader-day, in (time, id) order, into maximal runs of trades over the limit."""
    by_day = {}
    for tid, (trader, ts) in times.items():
        by_day.setdefault((ts.date(), trader), []).append((ts, tid))
    bursts = set()
    for (day, trader), group in by_day.items():
        run = []
        for ts, tid in sorted(group) + [(None, None)]:
            if tid is not None and counts[tid] > limit:
                run.append((ts, tid))
                continue
            if run:
                bursts.add((day, trader, run[0][0], run[0][1], run[-1][0], run[-1][1], len(run),
                            max(counts[t] for _, t in run)))
            run = []
    return bursts


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["TR1", "TR2"]), offsets, st.booleans()), min_size=1, max_size=60))
def test_burst_episodes_match_brute_force(spark, picks):
    # Made-up trades from 22:30 up to midnight; with a 10-minute window, bursts cross many bucket edges.
    rows, times = [], {}
    for i, (trader, micros, repeat) in enumerate(picks):
        ts = START + dt.timedelta(microseconds=micros // 2)
        if repeat and rows:
            ts = rows[-1][7]  # same time as the previous trade
        tid = f"t{i:03d}"
        rows.append((tid, "SYM", trader, "BUY", 1, Decimal("1.00"), Decimal("1.00"), ts, ts))
        times[tid] = (trader, ts)
    valid = validation.valid_trades(spark.createDataFrame(rows, schema.TRADES))
    window = dt.timedelta(minutes=10)
    limits = RiskLimits(frequency_limit=2, window=window)
    counts = {}
    for tid, (trader, ts) in times.items():
        counts[tid] = sum(
            1 for t2, ts2 in times.values() if t2 == trader and ts2.date() == ts.date() and ts - window < ts2 <= ts
        )
    got = {tuple(r) for r in rules.frequency_burst_episodes(valid, limits).collect()}
    assert got == _brute_force_bursts(times, counts, limits.frequency_limit)

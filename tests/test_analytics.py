import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradesentry.operators import analytics, rules, validation
from tradesentry.sources import tables


@pytest.mark.parametrize("bins", [4, 4096])
def test_kth_largest_is_exact(spark, bins):
    random.seed(7)
    values = [random.choice([0, 1, 5, 5, 5, 10**6, -3]) + random.randint(0, 50) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    ordered = sorted(values, reverse=True)
    for k in (1, 2, 17, 250, 500):
        value, above = analytics.kth_largest(df, "v", k, bins=bins)
        assert value == ordered[k - 1]
        assert above == sum(1 for v in values if v > value)


def test_calibrated_limits_are_the_smallest_that_fit(spark, sf001):
    valid = validation.valid_trades(tables.read_trades(spark, sf001)).cache()
    for share in (0.0, 0.01, 0.2, 1.0):
        row = analytics.position_limit_calibration(valid, share).first()
        values = [abs(r.net_position) for r in rules.net_positions(valid).collect()]
        allowed = math.floor(Decimal(str(share)) * len(values))
        assert row.groups == len(values)
        assert row.breaches == sum(1 for v in values if v > row.limit) <= allowed
        if row.limit > 0:
            assert sum(1 for v in values if v > row.limit - 1) > allowed
    row = analytics.frequency_limit_calibration(valid, 0.01).first()
    peaks = [r.peak_count for r in rules.peak_trade_frequency(valid).collect()]
    assert row.trader_days == len(peaks)
    assert row.breaches == sum(1 for p in peaks if p > row.limit) <= math.floor(0.01 * len(peaks))


def test_approximate_quantiles_and_distinct_counts_are_within_bounds(spark, sf001):
    valid = validation.valid_trades(tables.read_trades(spark, sf001)).cache()
    values = {}
    for r in valid.select("symbol", "trade_value").collect():
        values.setdefault(r.symbol, []).append(r.trade_value)
    for r in analytics.approx_trade_value_quantiles(valid).collect():
        xs = sorted(values[r.symbol])
        n = len(xs)
        assert r.trade_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, "the estimate is an actual value"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9
    exact = {
        (r.trade_date, r.symbol): r.n
        for r in valid.groupBy("trade_date", "symbol").agg(F.count_distinct("trader_id").alias("n")).collect()
    }
    for r in analytics.approx_distinct_traders(valid).collect():
        n = exact[(r.trade_date, r.symbol)]
        assert abs(r.traders_estimate - n) <= (1 if n < 10 else round(0.1 * n))


def test_limit_sensitivity_never_rises_with_the_limit(spark, sf001):
    valid = validation.valid_trades(tables.read_trades(spark, sf001))
    rows = analytics.limit_sensitivity(valid).collect()
    for breach_type in ("position_limit", "exposure_cap", "trade_frequency"):
        series = sorted((r.limit_value, r.breaches, r.breach_days) for r in rows if r.breach_type == breach_type)
        assert len(series) == 5
        assert all(a[1] >= b[1] and a[2] >= b[2] for a, b in zip(series, series[1:]))

"""Backtests and rankings against plain loops."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tickwise.operators import profile
from tickwise.plans import dashboard, exploration
from tickwise.sources.panel import load_base_panel


def followed(bars):
    """The backtest of one symbol's (close, signal) rows, step by step."""
    position = trades = long_days = 0
    equity, peak, drawdown, returns = 1.0, None, 0.0, []
    for (close, signal), (after, _) in zip(bars, bars[1:]):
        wanted = {"BUY": 1, "SELL": 0}.get(signal, position)
        changed = wanted != position
        position = wanted
        returns.append(position * (after / close - 1 if close else 0.0) - changed * 0.0005)
        long_days, trades = long_days + position, trades + changed
        equity *= 1 + returns[-1]
        peak = max(peak or equity, equity)
        drawdown = min(drawdown, equity / peak - 1)
    spread = statistics.stdev(returns) if len(returns) > 1 else 0
    sharpe = math.sqrt(252) * statistics.mean(returns) / spread if spread else None
    hold = bars[-1][0] / bars[0][0] - 1 if bars[0][0] else None
    return [len(returns), long_days, trades, equity - 1, hold, sharpe, drawdown]


def by_symbol(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.symbol, r.date)):
        out.setdefault(r.symbol, []).append((r.close, r.signal))
    return {s: followed(b) for s, b in out.items() if len(b) > 1}


def assert_same(got, expected):
    assert got.keys() == expected.keys()
    for symbol, values in expected.items():
        for a, b in zip(got[symbol], values, strict=True):
            assert a is b is None or a == pytest.approx(b, rel=1e-9, abs=1e-12), symbol


@pytest.mark.parametrize("data", ["folder", "odd_folder"])
def test_following_dashboard_signals(spark, request, data):
    data = request.getfixturevalue(data)
    got = {r.symbol: list(r)[1:] for r in dashboard.signal_backtest(spark, data).collect()}
    bars = dashboard.report(load_base_panel(spark, data), "all").collect()
    assert_same(got, by_symbol(bars))


def test_ranks_over_many_ranges(spark):
    df = spark.range(5000).select(F.format_string("S%05d", F.pmod(F.xxhash64("id"), F.lit(99991))).alias("k"), (F.col("id") % 7).alias("v"))
    rows = profile.ranked(df.distinct(), F.col("v").desc(), F.col("k").asc()).collect()
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r.v, r.k))] == list(range(1, len(rows) + 1))
    assert profile.ranked(df.limit(0), F.col("v")).count() == 0


def test_symbol_performance(spark, folder):
    rows = exploration.symbol_performance(spark, folder).collect()
    order = sorted(rows, key=lambda r: (-r.sharpe, r.symbol))
    assert [r["rank"] for r in order] == list(range(1, len(rows) + 1))
    closes = {}
    for r in load_base_panel(spark, folder).orderBy("symbol", "date").collect():
        closes.setdefault(r.symbol, []).append(r.close)
    for r in rows:
        returns = [b / a - 1 for a, b in zip(closes[r.symbol], closes[r.symbol][1:]) if a]
        assert r.mean_return == pytest.approx(statistics.mean(returns), abs=5.1e-5)
        if len(returns) > 1 and (spread := statistics.stdev(returns)):
            assert r.std_return == pytest.approx(spread, abs=5.1e-5)
            assert r.sharpe == pytest.approx(statistics.mean(returns) / spread, abs=5.1e-5)

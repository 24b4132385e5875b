"""Indicators and summaries against plain calculations on the same panel."""

import math
import os
from fractions import Fraction

import duckdb
import numpy as np
import pandas as pd
import pytest

from tickwise.operators import evaluation
from tickwise.plans import exploration, technical

PANEL = """SELECT DISTINCT symbol, date, open, high, low, close, volume FROM '{}/daily_prices.parquet'
  WHERE symbol IS NOT NULL AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL ORDER BY symbol, date"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request):
    """A folder and its panel, with the return of every row."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    panel = duckdb.sql(PANEL.format(folder)).df()
    before = panel.groupby("symbol").close.shift()
    panel["ret"] = panel.close / before.where(before != 0) - 1
    return folder, panel


def same(x, y):
    missing = y is None or (isinstance(y, float) and math.isnan(y))
    return x is None if missing else x is not None and x == pytest.approx(y, rel=1e-7, abs=1e-9)


def last(x, n, f):
    """f over the last n values of every row, None unless all are there."""
    x = np.asarray(x, float)
    return [None if k < n or np.isnan(x[k - n : k]).any() else f(x[k - n : k]) for k in range(1, len(x) + 1)]


def spread(x):
    return np.std(x, ddof=1)


def above(closes, fast, slow):
    """Whether the fast mean exceeds the slow one, in exact arithmetic."""
    x = [Fraction(str(c)) for c in closes]
    return [int(k >= slow and sum(x[k - fast : k]) * slow > sum(x[k - slow : k]) * fast) for k in range(1, len(x) + 1)]


def volatility(rows):
    return {f"volatility_{n}": last(rows.ret, n, spread) for n in (10, 20, 30)}


def volume(rows):
    mean = last(rows.volume, 10, np.mean)
    return {"volume_ma_10": mean, "volume_ratio": [v / m if m else None for v, m in zip(rows.volume, mean)]}


def trend(rows):
    ewm = lambda x, span: x.ewm(span=span, adjust=True).mean()
    macd = ewm(rows.close, 12) - ewm(rows.close, 26)
    signal = ewm(macd, 9)
    means = {f"ma_{n}": last(rows.close, n, np.mean) for n in (5, 20, 50)}
    return means | {"macd": macd, "macd_signal": signal, "macd_hist": macd - signal}


def rebased(rows):
    first = rows.close.iloc[0]
    return {"close": rows.close, "rebased": [100 * c / first if first else None for c in rows.close]}


def growth(rows):
    return {"daily_return": rows.ret, "growth": (1 + rows.ret.fillna(0)).cumprod().where(rows.ret.notna())}


def advanced(rows):
    ratio = rows.ret + 1
    return {
        "price_range": rows.high - rows.low,
        "price_change": rows.close - rows.open,
        "high_low_ratio": (rows.high / rows.low.where(rows.low != 0)),
        "daily_return": rows.ret,
        "log_return": [math.log(r) if r > 0 else None for r in ratio],
        "volatility_10": last(rows.ret, 10, spread),
        "volatility_30": last(rows.ret, 30, spread),
        "momentum_5": rows.close - rows.close.shift(5),
        "momentum_10": rows.close - rows.close.shift(10),
        "ma_cross": above(rows.close, 10, 20),
    } | volume(rows)


@pytest.mark.parametrize(
    "job, expected",
    [
        (technical.rolling_volatility, volatility),
        (technical.volume_features, volume),
        (technical.trend_macd, trend),
        (technical.rebased_close, rebased),
        (technical.cumulative_return, growth),
        (technical.advanced_features, advanced),
        (technical.ma_cross_state, lambda rows: {"ma_cross": above(rows.close, 10, 20)}),
    ],
)
def test_indicators(spark, data, job, expected):
    folder, panel = data
    got = {(r.symbol, r.date): r for r in job(spark, folder).collect()}
    assert len(got) == len(panel)
    for symbol, rows in panel.groupby("symbol"):
        for name, values in expected(rows).items():
            for date, y in zip(rows.date, values):
                assert same(got[symbol, date.date()][name], y), (symbol, date, name)


def binned(x, bins=50):
    lo, hi = min(x), max(x)
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(bins)]
    count = np.bincount(np.searchsorted(edges, x, side="right") - 1, minlength=bins)
    return [(i + 1, edges[i], n, n / (len(x) * width)) for i, n in enumerate(count)]


@pytest.mark.parametrize("job, column", [(exploration.volume_histogram, "volume"), (exploration.return_histogram, "ret")])
def test_histograms(spark, data, job, column):
    folder, panel = data
    got = sorted(job(spark, folder).select("bin", "lower", "count", "density").collect())
    expected = binned(panel[column].dropna().to_numpy(float))
    assert len(got) == len(expected)
    for r, e in zip(got, expected):
        assert all(same(x, y) for x, y in zip(r, e)), (r, e)


def test_price_and_volume_move_together(spark, data):
    folder, panel = data
    got = exploration.price_volume_correlation(spark, folder).first()
    spans = (panel.high - panel.low) / panel.open.where(panel.open != 0)
    assert same(got.corr_volume_range, panel.volume.corr(spans)) and same(got.corr_close_volume, panel.close.corr(panel.volume))


def test_top_symbols(spark, data):
    folder, panel = data
    by = panel.groupby("symbol").volume
    expected = []
    for ranking, values in (("rows", by.count()), ("avg_volume", by.mean())):
        best = sorted((-v, s) for s, v in values.items())[:5]
        expected += [(ranking, i, s, pytest.approx(-v)) for i, (v, s) in enumerate(best, 1)]
    assert sorted(map(tuple, exploration.top_symbols(spark, folder).collect())) == sorted(expected, key=lambda r: r[:2])


def test_summary_of_the_panel(spark, data):
    folder, panel = data
    got = exploration.eda_summary(spark, folder).first()
    means = panel.groupby("symbol").volume.mean()
    assert got.symbols == sorted(means.index) and got.total_records == len(panel)
    assert tuple(got.date_range) == (str(panel.date.min().date()), str(panel.date.max().date()))
    assert same(got.avg_daily_return, panel.ret.mean()) and same(got.volatility, panel.ret.std())
    assert same(got.up_ratio, (panel.ret > 0).mean()) and same(got.avg_volume, panel.volume.mean())
    assert got.top_symbols == [s for _, s in sorted((-v, s) for s, v in means.items())[:4]]


def test_market_breadth(spark, data):
    folder, panel = data
    got = {r.basis: r for r in exploration.market_breadth(spark, folder).collect()}
    for basis, job in (("label", exploration.up_down_by_label), ("sign", exploration.up_down_by_sign)):
        symbols = pd.DataFrame([r.asDict() for r in job(spark, folder).collect()])
        up, down = symbols.up_days.sum(), symbols.down_days.sum()
        row = got[basis]
        assert (row.up_days, row.down_days) == (up, down)
        assert same(row.up_share, up / (up + down)) and same(row.down_share, down / (up + down))
        assert same(row.mean_up_ratio, symbols.up_ratio.astype(float).mean())


def test_metrics_across_models(spark):
    metrics = ["auc", "f1", "recall"]
    table = spark.createDataFrame([("b", 0.5, 0.2, 0.7), ("a", 0.9, 0.2, 0.6), ("c", 0.6, 0.2, None)], "model string, auc double, f1 double, recall double")
    scaled = {(r.model, r.metric): r.normalized for r in evaluation.normalize_metrics(table, metrics).collect()}
    expected = {"auc": (0.0, 1.0, 0.25), "f1": (0.2, 0.2, 0.2), "recall": (1.0, 0.0, None)}
    for metric, values in expected.items():
        for model, y in zip("bac", values):
            assert same(scaled[model, metric], y), (model, metric)
    best = {r.metric: (r.model, r.value) for r in evaluation.best_model(table, metrics).collect()}
    assert best == {"auc": ("a", 0.9), "f1": ("a", 0.2), "recall": ("b", 0.7)}

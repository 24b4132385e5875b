"""Recursive indicators against plain loops written from their definitions."""

import collections
import math

import pytest

from tickwise.plans import technical


def panel_rows(folder):
    import duckdb

    sql = f"""SELECT DISTINCT symbol, date, open, high, low, close, volume FROM '{folder}/daily_prices.parquet'
      WHERE date IS NOT NULL AND symbol IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
        AND close IS NOT NULL AND volume IS NOT NULL ORDER BY symbol, date"""
    by = collections.defaultdict(list)
    for s, d, o, h, l, c, v in duckdb.sql(sql).fetchall():
        by[s].append((d, o, h, l, c))
    return by


def wilder_rsi(closes, n):
    g = l = 0.0
    out = []
    for k, c in enumerate(closes):
        ch = 0.0 if k == 0 else c - closes[k - 1]
        g = ((n - 1) * g + max(ch, 0.0)) / n
        l = ((n - 1) * l + max(-ch, 0.0)) / n
        out.append(None if k + 1 < n else (100.0 if l == 0 else 100 - 100 / (1 + g / l)))
    return out


def adx(rows, n=14):
    out, tr, pdm, mdm, dx = [], [], [], [], []
    s_tr = s_p = s_m = None
    a = None
    for k, (_, o, h, l, c) in enumerate(rows):
        if k == 0:
            tr.append(0.0), pdm.append(0.0), mdm.append(0.0), dx.append(0.0), out.append(0.0)
            continue
        pc, ph, pl = rows[k - 1][4], rows[k - 1][2], rows[k - 1][3]
        up, down = h - ph, pl - l
        tr.append(max(h, pc) - min(l, pc))
        pdm.append(up if up > down and up > 0 else 0.0)
        mdm.append(down if down > up and down > 0 else 0.0)
        row = k + 1
        if row == n + 1:
            s_tr, s_p, s_m = sum(tr[1:]), sum(pdm[1:]), sum(mdm[1:])
        elif row > n + 1:
            s_tr, s_p, s_m = s_tr * (n - 1) / n + tr[-1], s_p * (n - 1) / n + pdm[-1], s_m * (n - 1) / n + mdm[-1]
        if row >= n + 1:
            pdi = 100 * s_p / s_tr if s_tr else 0.0
            mdi = 100 * s_m / s_tr if s_tr else 0.0
            dx.append(100 * abs(pdi - mdi) / (pdi + mdi) if pdi + mdi else 0.0)
        else:
            dx.append(0.0)
        if row == 2 * n:
            a = sum(dx[n:2 * n]) / n
        elif row > 2 * n:
            a = (a * (n - 1) + dx[-1]) / n
        out.append(a if row >= 2 * n else 0.0)
    return out


def macd_seeded(closes):
    a12, a26, a9 = 2 / 13, 2 / 27, 0.2
    e12 = e26 = s = None
    out = []
    for k, c in enumerate(closes):
        e12 = c if k == 0 else (1 - a12) * e12 + a12 * c
        e26 = c if k == 0 else (1 - a26) * e26 + a26 * c
        row = k + 1
        m = e12 - e26 if row >= 26 else None
        if row == 26:
            s = m
        elif row > 26:
            s = 0.8 * s + a9 * m
        out.append((m, s if row >= 34 else None))
    return out


def stochastic(rows):
    ks, out = [], []
    for k in range(len(rows)):
        if k + 1 < 14:
            ks.append(None)
        else:
            lo = min(r[3] for r in rows[k - 13:k + 1])
            hi = max(r[2] for r in rows[k - 13:k + 1])
            ks.append(100 * (rows[k][4] - lo) / (hi - lo) if hi != lo else None)
        last = ks[-3:]
        out.append((ks[-1], sum(last) / 3 if len(last) == 3 and None not in last else None))
    return out


def near(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_recursive_indicators_match_loops(spark, which):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = panel_rows(folder)
    rsi = {(r.symbol, r.date): r for r in technical.rsi_wilder(spark, folder).collect()}
    ax = {(r.symbol, r.date): r for r in technical.adx(spark, folder).collect()}
    mc = {(r.symbol, r.date): r for r in technical.macd_seeded(spark, folder).collect()}
    st = {(r.symbol, r.date): r for r in technical.stochastic_oscillator(spark, folder).collect()}
    for sym, rs in rows.items():
        closes = [r[4] for r in rs]
        for k, (r14, r21, a, (m, s), (kk, dd)) in enumerate(zip(wilder_rsi(closes, 14), wilder_rsi(closes, 21), adx(rs), macd_seeded(closes), stochastic(rs))):
            key = (sym, rs[k][0])
            assert near(rsi[key].rsi_14, r14) and near(rsi[key].rsi_21, r21), key
            assert near(ax[key].adx, a), key
            assert near(mc[key].macd, m) and near(mc[key].macd_signal, s), key
            assert near(st[key].stoch_k, kk) and near(st[key].stoch_d, dd), key


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_autocorrelations_match_numpy(spark, which):
    import os

    import numpy as np

    from tickwise.plans import exploration

    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = panel_rows(folder)
    acf = {(r.symbol, r.series, r.lag): r.acf for r in exploration.autocorrelation(spark, folder).collect()}
    pacf = {(r.symbol, r.lag): r.pacf for r in exploration.partial_autocorrelation(spark, folder).collect()}
    for sym, rs in rows.items():
        closes = [r[4] for r in rs]
        rets = [closes[k] / closes[k - 1] - 1 for k in range(1, len(closes)) if closes[k - 1] != 0]
        for label, x in (("close", np.array(closes[1:])), ("return", np.array(rets))):
            n = len(x)
            d = x - x.mean()
            den = float((d * d).sum())
            for k in range(min(50, n // 4) + 1):
                exp = float((d[k:] * d[: n - k]).sum()) / den if den else None
                assert near(acf[(sym, label, k)], exp), (sym, label, k)
        x = np.array(rets)
        n = len(x)
        d = x - x.mean()
        nl = min(50, n // 4)
        gam = np.array([(d[j:] * d[: n - j]).sum() / (n - j) for j in range(nl + 1)])
        rho = gam / gam[0]
        for k in range(1, nl + 1):
            r_mat = rho[np.abs(np.subtract.outer(np.arange(k), np.arange(k)))]
            exp = float(np.linalg.solve(r_mat, rho[1 : k + 1])[-1])
            assert pacf[(sym, k)] == pytest.approx(exp, rel=1e-6, abs=1e-9), (sym, k)


def test_rsi_and_adx_remember_moves_before_a_long_flat_stretch(spark):
    import datetime as dt

    from tickwise.operators import indicators as ind

    # Made-up bars: 100 moving closes, then 4,000 without any move.
    closes = [50 + 5 * math.sin(i) + i / 20 for i in range(100)]
    closes += [closes[-1]] * 4000
    first = dt.date(2000, 1, 1)
    bars = [(first + dt.timedelta(days=i), c, c + (i < 100), c - (i < 100), c) for i, c in enumerate(closes)]
    schema = "date date, open double, high double, low double, close double, symbol string, volume long"
    df = spark.createDataFrame([(*b, "AAA1", 100) for b in bars], schema)
    got = ind.adx(ind.rsi_wilder(df, (14,))).orderBy("date").collect()
    for r, rsi, a in zip(got, wilder_rsi(closes, 14), adx(bars)):
        assert near(r.rsi_14, rsi) and near(r.adx, a), r.date
    assert 40 < got[-1].rsi_14 < 60 and got[-1].adx > 1

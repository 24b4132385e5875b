"""Hand-worked cases for indicators, labels, metrics and the backtest."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tickwise.operators import evaluation, indicators as ind, profile, trend
from tickwise.plans.features import build_features

D0 = dt.date(2021, 1, 1)


def panel(spark, closes, symbol="AAA1", flat=False):
    rows = []
    for i, c in enumerate(closes):
        hi, lo = (c, c) if flat else (c + 1.0, c - 1.0)
        rows.append((D0 + dt.timedelta(days=i), symbol, float(c), float(hi), float(lo), float(c), 1000))
    return spark.createDataFrame(rows, "date date, symbol string, open double, high double, low double, close double, volume long")


def col(df, name):
    return [r[name] for r in df.orderBy("symbol", "date").collect()]


def test_ema_examples(spark):
    df = panel(spark, [10, 11, 12])
    adj = col(ind.ema_adjusted(df, (3,), prefix="e"), "e3")
    assert adj == pytest.approx([10, 10.666667, 11.428571], abs=1e-6)
    rec = col(ind.ema_recursive(df, (3,), prefix="e", mask=False), "e3")
    assert rec == pytest.approx([10, 10.5, 11.25])
    masked = col(ind.ema_recursive(df, (3,), prefix="e"), "e3")
    assert masked[:2] == [None, None] and masked[2] == pytest.approx(11.25)


def test_recurrence_crosses_blocks(spark):
    # Long series, so the block scan carries values across several blocks.
    import math

    closes = [100 + 10 * math.sin(i / 7.0) + (i % 13) for i in range(2000)]
    got = col(ind.ema_recursive(panel(spark, closes), (26,), prefix="e", mask=False), "e26")
    a, y = 2 / 27, None
    for c, g in zip(closes, got):
        y = c if y is None else (1 - a) * y + a * c
        assert g == pytest.approx(y, rel=1e-12)


def test_rising_closes(spark):
    df = panel(spark, range(1, 61))
    rsi = ind.rsi_wilder(df, (14, 21))
    assert all(v == 100 for v in col(rsi, "rsi_14")[13:])
    assert all(v is None for v in col(rsi, "rsi_14")[:13])
    crosses = trend.ma_crosses(df)
    assert not any(col(crosses, "golden_cross")) and not any(col(crosses, "death_cross"))


def test_flat_bars_never_fail(spark):
    df = panel(spark, [5.0] * 60, flat=True)
    assert all(v == 100 for v in col(ind.rsi_wilder(df, (14,)), "rsi_14")[13:])
    assert all(v is None for v in col(ind.rsi_simple(df), "rsi_14"))
    assert all(v is None for v in col(ind.stochastic(df), "stoch_k"))
    adx = col(ind.adx(df), "adx")
    assert all(0 <= v <= 100 for v in adx)


def test_forward_labels_and_up_down(spark):
    df = panel(spark, [10, 11, 11, 10])
    assert col(ind.forward_labels(df), "label_up_down") == [1, 0, 0, 0]
    r = df.withColumn("daily_return", ind.daily_return_col())
    lab = profile.up_down_by_label(r).first()
    assert (lab.up_days, lab.down_days, lab.days) == (1, 3, 4)
    sign = profile.up_down_by_sign(r).first()
    assert (sign.up_days, sign.down_days, sign.returns) == (1, 1, 3)


def test_trailing_month_clamps_to_month_end(spark):
    rows = [(dt.date(2021, 2, 27), "A"), (dt.date(2021, 2, 28), "A"), (dt.date(2021, 3, 31), "A")]
    df = spark.createDataFrame(rows, "date date, symbol string")
    kept = [r.date for r in trend.trailing_period(df, "1m").orderBy("date").collect()]
    assert kept == [dt.date(2021, 2, 28), dt.date(2021, 3, 31)]


def test_feature_rows_need_fifty_bars(spark):
    assert build_features(panel(spark, range(1, 51))).count() == 0
    assert build_features(panel(spark, range(1, 52))).count() == 1


def scores(spark, labels, values, model="m"):
    return spark.createDataFrame([(model, 1, y, s) for y, s in zip(labels, values)], "model string, fold int, label int, score double")


def test_rank_metrics_example(spark):
    s = scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert evaluation.roc_auc(s, ["model"]).first().auc == pytest.approx(0.75)
    assert evaluation.average_precision(s, ["model"]).first().ap == pytest.approx(0.833333, abs=1e-6)
    b = evaluation.best_threshold(s, ["model"]).first()
    assert b.best_f1 == pytest.approx(0.8) and b.best_threshold == pytest.approx(0.11)


def test_auc_ties_count_half(spark):
    s = scores(spark, [0, 1, 0, 1], [0.5, 0.5, 0.5, 0.5])
    assert evaluation.roc_auc(s, ["model"]).first().auc == pytest.approx(0.5)
    one_class = scores(spark, [1, 1], [0.2, 0.9])
    assert evaluation.roc_auc(one_class, ["model"]).first().auc is None


def test_all_zero_f1_gives_half(spark):
    s = scores(spark, [0, 0, 0], [0.2, 0.6, 0.95])
    b = evaluation.best_threshold(s, ["model"]).first()
    assert (b.best_threshold, b.best_f1) == (0.5, 0.0)


def test_regression_r2_can_be_negative(spark):
    rows = [("r", 1, 1.0, 3.0), ("r", 1, 2.0, 0.0), ("r", 1, 3.0, 1.0)]
    p = spark.createDataFrame(rows, "model string, fold int, target double, prediction double")
    r = evaluation.regression_stats(p, ["model"]).first()
    # Errors 2, -2, -2 around targets with mean 2.
    assert r.mae == pytest.approx(2.0) and r.rmse == pytest.approx(2.0) and r.r2 == pytest.approx(1 - 12 / 2)


def test_feature_table_matches_separate_indicators(spark, folder):
    from tickwise.sources.panel import load_base_panel

    base = load_base_panel(spark, folder)
    cols = ["ema_12", "ema_26", "rsi_14", "rsi_21", "macd", "macd_signal", "macd_diff", "adx", "stoch_d", "bb_width"]
    got = {(r.symbol, r.date): r for r in build_features(base).select("symbol", "date", *cols).collect()}
    ref = ind.adx(ind.macd_seeded(ind.rsi_wilder(ind.ema_adjusted(ind.stochastic(ind.bollinger(base))))))
    for r in ref.select("symbol", "date", *cols).collect():
        g = got.get((r.symbol, r.date))
        if g is None:
            continue
        for c in cols:
            assert (g[c] is None) == (r[c] is None), c
            if r[c] is not None:
                assert g[c] == pytest.approx(r[c], rel=1e-9, abs=1e-9), c
    plan = build_features(base)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.split("\n") if "Exchange " in line]
    # The de-duplication shuffles on (symbol, date) after combining map-side;
    # one shuffle by symbol alone then serves every window of the chain.
    assert len(exchanges) == 2 and plan.count("Sort [") <= 2
    assert sum(bool(re.search(r"hashpartitioning\(symbol#\d+, \d+\)", e)) for e in exchanges) == 1
    assert sum(bool(re.search(r"hashpartitioning\(symbol#\d+, date#\d+, \d+\)", e)) for e in exchanges) == 1


def test_results_ignore_partitioning(spark, folder):
    from tickwise.sources.panel import load_base_panel

    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        base = load_base_panel(spark, folder)
        return sorted(ind.adx(ind.rsi_wilder(base)).select("symbol", "date", "rsi_14", "adx").collect())

    try:
        a, b = run(3), run(17)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.symbol == y.symbol and x.date == y.date
        assert (x.rsi_14 is None and y.rsi_14 is None) or x.rsi_14 == pytest.approx(y.rsi_14, rel=1e-12)
        assert x.adx == pytest.approx(y.adx, rel=1e-12, abs=1e-12)


def test_constant_columns_have_no_correlation(spark):
    from tickwise.operators import stats

    df = spark.range(1000).select(F.lit(0.1).alias("same"), F.col("id").alias("up"), (-F.col("id")).alias("down"))
    pairs = stats.correlation_pairs(df, ["same", "up", "down"])
    got = {(r.col_a, r.col_b): r["corr"] for r in pairs.collect()}
    assert all(v is None for k, v in got.items() if "same" in k)
    assert got["up", "down"] == pytest.approx(-1) and got["up", "up"] == pytest.approx(1)
    assert [(r.col_a, r.col_b) for r in stats.top_pairs(pairs).collect()] == [("up", "down")]


def test_metrics_without_prices_stay_in_the_correlations(spark):
    from tickwise.operators import fundamentals

    prices = spark.createDataFrame(
        [("A", "2021-03", 1.0, 5.0, 0.25), ("B", "2021-03", 2.0, 7.0, 0.75)],
        "symbol string, quarter string, close double, volume double, daily_return double",
    )
    values = [("Net profit", "A", 3.0), ("Net profit", "B", 1.0), ("Liabilities", "C", 4.0)]
    long = spark.createDataFrame([(m, s, "2021-03", v) for m, s, v in values], "index string, symbol string, quarter string, value double")
    got = [(r.column_name, r["corr"] and round(r["corr"], 6), r.pairs) for r in fundamentals.correlations_with_close(prices, long).orderBy("rank").collect()]
    assert got == [("daily_return", 1.0, 2), ("volume", 1.0, 2), ("Net profit", -1.0, 2), ("Liabilities", None, 0)]

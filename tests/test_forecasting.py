"""Forecasts against repeating the last close, and hand-worked cases."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tickwise.operators.forecast import forecast_closes
from tickwise.plans import forecasting
from tickwise.sources.panel import load_base_panel


def test_forecast_follows_the_usual_drift_and_skips_a_bad_tick(spark):
    # Made-up closes: A doubles each day, B ends in a price shifted by 100, C has no positive close.
    day = lambda i: datetime.date(2021, 1, 1 + i)
    bars = [(1, "A", day(i), 2.0**i) for i in range(3)] + [(1, "B", day(i), c) for i, c in enumerate([5.0, 5.0, 5.0, 500.0])] + [(1, "C", day(0), 0.0)]
    wanted = spark.createDataFrame([(1, s, 2) for s in "ABCD"], "fold int, symbol string, step int")
    got = {r.symbol: r.predicted for r in forecast_closes(spark.createDataFrame(bars, "fold int, symbol string, date date, close double"), wanted).collect()}
    drift = min(math.log(2), math.log(100) / 3)
    assert got == {"A": pytest.approx(4 * math.exp(2 * drift)), "B": pytest.approx(5 * math.exp(2 * drift)), "C": 0.0, "D": 0.0}


def test_withheld_dates_are_forecast_about_as_well_as_by_the_last_close(spark, folder, tmp_path):
    base = load_base_panel(spark, folder).cache()
    withheld = base.select("date").distinct().orderBy(F.desc("date")).limit(21)
    asked = base.join(withheld, "date").select("date", "symbol", "close")
    got = forecasting.predict_grid(asked, base).cache()
    assert got.count() == got.select("Id").distinct().count() == asked.count()
    start = asked.agg(F.min("date")).first()[0]
    last = base.where(F.col("date") < F.lit(start)).groupBy("symbol").agg(F.max_by("close", "date").alias("last"))
    asked = asked.where("close > 0").join(last, "symbol").withColumn("Id", F.concat_ws(":", F.col("date").cast("string"), "symbol"))
    model, naive = asked.join(got, "Id").agg(F.median(F.abs(F.col("Predicted") / F.col("close") - 1)), F.median(F.abs(F.col("last") / F.col("close") - 1))).first()
    assert 0 < model <= 1.25 * naive

    # The last of the backtest's cutoffs is the same test.
    folds = forecasting.forecast_backtest(spark, folder).collect()
    assert sorted((r.fold, r.step) for r in folds) == [(f, s) for f in range(1, 7) for s in range(1, 22)]
    assert all(r.cutoff < r.date and r.forecasts > 0 for r in folds)
    assert {r.date for r in folds if r.fold == 6} == {r.date for r in withheld.collect()}
    assert sum(r.forecasts for r in folds if r.fold == 6) == asked.count()

    out = str(tmp_path / "csv")
    rows = forecasting.forecast_prices(spark, folder, out).count()
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines[0] == "Id,Predicted" and len(lines) == rows + 1

"""Dashboard queries: indicators and a trading signal over a trailing period.

The period filter comes first and the indicators are computed on the kept
rows only (their row 1 is the first kept row), as a dashboard that loads a
period and then draws it.  All symbols are served by one plan partitioned by
symbol; a single-symbol view is the same plan with a pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.operators import backtest, trend
from tickwise.plans.technical import BASE_PANEL_SQL
from tickwise.session import checkpointed, work_dir
from tickwise.sources.panel import load_base_panel
from tickwise.sources.sinks import write_csv

REPORT_COLUMNS = ["symbol", "date", "close", "ma20", "ma50", "rsi", "macd", "signal_line", "signal"]


def trade_signal(macd: str = "macd", signal_line: str = "signal_line", rsi: str = "rsi"):
    """BUY when MACD is above its signal and RSI below 30; SELL when below and RSI above 70; else HOLD."""
    m, s, r = F.col(macd), F.col(signal_line), F.col(rsi)
    return F.when((m > s) & (r < 30), "BUY").when((m < s) & (r > 70), "SELL").otherwise("HOLD")


def period_indicators(base: DataFrame, period: str) -> DataFrame:
    kept = trend.trailing_period(base, period)
    df = ind.ensure_rn(kept)
    df = ind.moving_averages(df, (20, 50), prefix="ma")
    df = ind.rsi_simple(df, 14, name="rsi")
    df = ind.macd_from_start(df, names=("macd", "signal_line", "_hist"))
    return df.withColumn("signal", trade_signal()).drop("_hist")


def report(base: DataFrame, period: str) -> DataFrame:
    return period_indicators(base, period).select(*REPORT_COLUMNS)


def kpis(base: DataFrame, period: str) -> DataFrame:
    """Last close, volume and signal, change on the previous kept row, period high and low."""
    df = period_indicators(base, period)
    w = Window.partitionBy("symbol").orderBy("date")
    df = df.withColumn("_prev", F.lag("close").over(w))
    agg = df.groupBy("symbol").agg(
        F.max_by(F.struct("date", "close", "volume", "signal", "_prev"), "date").alias("_l"),
        F.max("high").alias("highest_high"),
        F.min("low").alias("lowest_low"),
    )
    change = F.col("_l.close") - F.col("_l._prev")
    return agg.select(
        "symbol",
        F.col("_l.date").alias("last_date"),
        F.col("_l.close").alias("last_close"),
        F.col("_l.volume").alias("last_volume"),
        F.col("_l.signal").alias("last_signal"),
        change.alias("change"),
        F.try_divide(F.lit(100.0) * change, F.col("_l._prev")).alias("pct_change"),
        "highest_high",
        "lowest_low",
    )


def newest_readings(bars: DataFrame) -> DataFrame:
    """Each ticker's newest bar with the dashboard's indicators and signal over all of its bars."""
    df = period_indicators(bars.withColumnRenamed("ticker", "symbol"), "all")
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    df = df.select(
        F.col("symbol").alias("ticker"), F.col("date").alias("last_date"), F.col("close").alias("last_close"), F.col("volume").alias("last_volume"),
        (F.col("close") - before).alias("change"), "rsi", "macd", "signal_line", "signal",
    )
    newest = df.groupBy("ticker").agg(F.max_by(F.struct(*df.columns[1:]), "last_date").alias("bar"))
    return newest.select("ticker", "bar.*")


def dashboard_report(spark: SparkSession, folder: str, period: str = "1m", out_dir: str | None = None):
    """Dashboard rows per symbol for a period, exported as headed CSV."""
    out = checkpointed(report(load_base_panel(spark, folder), period))
    # One row per bar of the period, so the whole panel for "all": written
    # by every task, not gathered into one file.
    write_csv(out, out_dir or work_dir(spark, f"dashboard-{period}"), single_file=False)
    return out


def kpi_snapshot(spark: SparkSession, folder: str, period: str = "1m"):
    return kpis(load_base_panel(spark, folder), period)


def signal_backtest(spark: SparkSession, folder: str):
    """Would following the dashboard's signals over the whole history have beaten holding each symbol?"""
    return backtest.follow_signals(report(load_base_panel(spark, folder), "all"))


DASHBOARD_REPORT_SQL = f"""
WITH {BASE_PANEL_SQL},
k AS (SELECT * FROM (SELECT *, max(date) OVER (PARTITION BY symbol) AS last_date FROM base)
      WHERE date >= CAST(last_date - INTERVAL 1 MONTH AS DATE)),
c AS (
  SELECT symbol, date, close, row_number() OVER s AS rn, coalesce(close - lag(close) OVER s, 0) AS chg,
    list_reduce(list(close) OVER r, lambda y, v: y * (1 - 2.0 / 13) + v * (2.0 / 13))
      - list_reduce(list(close) OVER r, lambda y, v: y * (1 - 2.0 / 27) + v * (2.0 / 27)) AS macd,
    CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
    CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma50
  FROM k
  WINDOW s AS (PARTITION BY symbol ORDER BY date),
         r AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
g AS (
  SELECT *, avg(greatest(chg, 0)) OVER w14 AS g, avg(greatest(-chg, 0)) OVER w14 AS l,
    list_reduce(list(macd) OVER r, lambda y, v: y * 0.8 + v * 0.2) AS signal_line
  FROM c
  WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         r AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
f AS (SELECT *, CASE WHEN rn >= 14 AND g + l <> 0 THEN 100 * g / (g + l) END AS rsi FROM g)
SELECT symbol, date, close, ma20, ma50, rsi, macd, signal_line,
  CASE WHEN macd > signal_line AND rsi < 30 THEN 'BUY' WHEN macd < signal_line AND rsi > 70 THEN 'SELL' ELSE 'HOLD' END AS signal
FROM f
"""

ORACLES = {"dashboard_report": DASHBOARD_REPORT_SQL}

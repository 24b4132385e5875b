"""Per-row indicator jobs over the base price panel of a data folder.

Each job reads ``daily_prices`` from the folder, reduces it to the base
panel (one exchange, hash-partitioned by symbol) and adds indicator columns
with window operators that all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.operators import trend
from tickwise.sources.panel import PANEL_COLUMNS, load_base_panel

KEYS = ["symbol", "date"]
PANEL_OUT = ["symbol", "date", "open", "high", "low", "close", "volume"]


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return load_base_panel(spark, folder)


def returns(spark, folder):
    return ind.returns(_base(spark, folder)).select(*KEYS, "daily_return", "log_return")


def rolling_volatility(spark, folder):
    df = ind.rolling_volatility(_base(spark, folder), (10, 20, 30))
    return df.select(*KEYS, "volatility_10", "volatility_20", "volatility_30")


def volume_features(spark, folder):
    return ind.volume_features(_base(spark, folder), 10).select(*KEYS, "volume_ma_10", "volume_ratio")


def momentum(spark, folder):
    return ind.momentum(_base(spark, folder), (5, 10)).select(*KEYS, "momentum_5", "momentum_10")


def ma_cross_state(spark, folder):
    return ind.ma_cross_state(_base(spark, folder)).select(*KEYS, "ma_cross")


ADVANCED_COLUMNS = [
    "price_range",
    "price_change",
    "high_low_ratio",
    "daily_return",
    "log_return",
    "volatility_10",
    "volatility_30",
    "volume_ma_10",
    "volume_ratio",
    "momentum_5",
    "momentum_10",
    "ma_cross",
]


def advanced_features(spark, folder):
    return ind.advanced_features(_base(spark, folder)).select(*KEYS, *ADVANCED_COLUMNS)


def forward_labels(spark, folder, h: int = 1):
    return ind.forward_labels(_base(spark, folder), h).select(*KEYS, "label_up_down", "target_return")


def moving_averages(spark, folder):
    df = ind.moving_averages(_base(spark, folder), (5, 10, 20, 50))
    return df.select(*KEYS, "sma_5", "sma_10", "sma_20", "sma_50")


def ema_adjusted(spark, folder):
    return ind.ema_adjusted(_base(spark, folder), (12, 26)).select(*KEYS, "ema_12", "ema_26")


def ema_recursive(spark, folder):
    return ind.ema_recursive(_base(spark, folder), (12, 26)).select(*KEYS, "ema_12", "ema_26")


def rsi_wilder(spark, folder):
    return ind.rsi_wilder(_base(spark, folder), (14, 21)).select(*KEYS, "rsi_14", "rsi_21")


def rsi_simple(spark, folder):
    return ind.rsi_simple(_base(spark, folder), 14).select(*KEYS, "rsi_14")


def macd_seeded(spark, folder):
    return ind.macd_seeded(_base(spark, folder)).select(*KEYS, "macd", "macd_signal", "macd_diff")


def macd_from_start(spark, folder):
    return ind.macd_from_start(_base(spark, folder)).select(*KEYS, "macd", "macd_signal", "macd_hist")


def trend_macd(spark, folder):
    df = ind.moving_averages(_base(spark, folder), (5, 20, 50), prefix="ma_")
    df = ind.macd_adjusted(df)
    return df.select(*KEYS, "ma_5", "ma_20", "ma_50", "macd", "macd_signal", "macd_hist")


def bollinger_bands(spark, folder):
    return ind.bollinger(_base(spark, folder)).select(*KEYS, "bb_high", "bb_mid", "bb_low", "bb_width")


def stochastic_oscillator(spark, folder):
    return ind.stochastic(_base(spark, folder)).select(*KEYS, "stoch_k", "stoch_d")


def adx(spark, folder):
    return ind.adx(_base(spark, folder)).select(*KEYS, "adx")


def rebased_close(spark, folder):
    return ind.rebased_close(_base(spark, folder)).select(*KEYS, "close", "rebased")


def cumulative_return(spark, folder):
    df = _base(spark, folder).withColumn("daily_return", ind.daily_return_col())
    return ind.cumulative_growth(df).select(*KEYS, "daily_return", "growth")


def technical_enrichment(spark, folder):
    df = ind.technical_enrichment(_base(spark, folder))
    cols = ["daily_return", "price_range", "candle_body", "upper_shadow", "lower_shadow", "intraday_up", "return_up", "ma_5", "ma_20"]
    return df.select(*KEYS, *cols)


def ma_crossovers(spark, folder):
    return trend.ma_crosses(_base(spark, folder)).select(*KEYS, "golden_cross", "death_cross")


def trend_regime(spark, folder):
    return trend.trend_regime(_base(spark, folder)).select(*KEYS, "ma_5", "ma_20", "trend", "ma_distance")


def trend_summary(spark, folder, last: int = 200):
    return trend.trend_summary(_base(spark, folder), last)


def recent_candles(spark, folder, last: int = 120):
    df = trend.recent_candles(_base(spark, folder), last)
    return df.select(*PANEL_OUT, "candle_body", "upper_shadow", "lower_shadow")


def trailing_period_bars(spark, folder, period: str = "1m"):
    return trend.trailing_period(_base(spark, folder), period).select(*PANEL_OUT)


# Checking SQL: the same queries in DuckDB, tables registered as views under their names.

BASE_PANEL_SQL = """
base AS (
  SELECT DISTINCT date, symbol, open, high, low, close, volume FROM daily_prices
  WHERE date IS NOT NULL AND symbol IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
)"""

TREND_SUMMARY_SQL = f"""
WITH {BASE_PANEL_SQL},
ma AS (
  SELECT symbol, date,
    CASE WHEN count(*) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_5,
    CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
    row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS back
  FROM base
  WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
flags AS (
  SELECT *,
    CASE WHEN ma_5 - ma_20 > 1e-11 * ma_20 THEN 'Uptrend' WHEN ma_20 - ma_5 > 1e-11 * ma_5 THEN 'Downtrend' ELSE 'Sideways' END AS trend,
    coalesce(ma_5 - ma_20 > 1e-11 * ma_20 AND lag(ma_5) OVER s - lag(ma_20) OVER s <= 1e-11 * lag(ma_20) OVER s, false) AS golden,
    coalesce(ma_20 - ma_5 > 1e-11 * ma_5 AND lag(ma_20) OVER s - lag(ma_5) OVER s <= 1e-11 * lag(ma_5) OVER s, false) AS death
  FROM ma WINDOW s AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, count(*) AS rows,
  count(*) FILTER (WHERE trend = 'Uptrend') AS uptrend_days,
  count(*) FILTER (WHERE trend = 'Downtrend') AS downtrend_days,
  count(*) FILTER (WHERE trend = 'Sideways') AS sideways_days,
  (count(*) FILTER (WHERE trend = 'Uptrend'))::DOUBLE / count(*) AS uptrend_share,
  (count(*) FILTER (WHERE trend = 'Downtrend'))::DOUBLE / count(*) AS downtrend_share,
  (count(*) FILTER (WHERE trend = 'Sideways'))::DOUBLE / count(*) AS sideways_share,
  count(*) FILTER (WHERE golden) AS golden_crosses,
  count(*) FILTER (WHERE death) AS death_crosses,
  avg(ma_5 - ma_20) AS avg_ma_distance
FROM flags WHERE back <= 200 GROUP BY symbol
"""

RETURNS_SQL = f"""
WITH {BASE_PANEL_SQL},
r AS (SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS pc FROM base)
SELECT symbol, date,
  CASE WHEN pc <> 0 THEN close / pc - 1 END AS daily_return,
  CASE WHEN pc <> 0 AND close / pc > 0 THEN ln(close / pc) END AS log_return
FROM r
"""

MOVING_AVERAGES_SQL = f"""
WITH {BASE_PANEL_SQL}
SELECT symbol, date,
  CASE WHEN count(*) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
  CASE WHEN count(*) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
  CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
  CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
FROM base
WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

MOMENTUM_SQL = f"""
WITH {BASE_PANEL_SQL}
SELECT symbol, date,
  close - lag(close, 5) OVER w AS momentum_5,
  close - lag(close, 10) OVER w AS momentum_10
FROM base WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

BOLLINGER_BANDS_SQL = f"""
WITH {BASE_PANEL_SQL},
b AS (
  SELECT symbol, date,
    CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS mid,
    CASE WHEN count(*) OVER w = 20 THEN stddev_pop(close) OVER w END AS sd
  FROM base WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, mid + 2 * sd AS bb_high, mid AS bb_mid, mid - 2 * sd AS bb_low,
  CASE WHEN mid <> 0 THEN 100 * ((mid + 2 * sd) - (mid - 2 * sd)) / mid END AS bb_width
FROM b
"""

EMA_RECURSIVE_SQL = f"""
WITH {BASE_PANEL_SQL},
e AS (
  SELECT symbol, date, row_number() OVER w AS rn,
    list_reduce(list(close) OVER w, lambda y, v: y * (1 - 2.0 / 13) + v * (2.0 / 13)) AS e12,
    list_reduce(list(close) OVER w, lambda y, v: y * (1 - 2.0 / 27) + v * (2.0 / 27)) AS e26
  FROM base WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, CASE WHEN rn >= 12 THEN e12 END AS ema_12, CASE WHEN rn >= 26 THEN e26 END AS ema_26 FROM e
"""

RSI_SIMPLE_SQL = f"""
WITH {BASE_PANEL_SQL},
c AS (
  SELECT symbol, date, row_number() OVER s AS rn,
    coalesce(close - lag(close) OVER s, 0) AS chg
  FROM base WINDOW s AS (PARTITION BY symbol ORDER BY date)
),
g AS (
  SELECT symbol, date, rn, avg(greatest(chg, 0)) OVER w AS g, avg(greatest(-chg, 0)) OVER w AS l
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, CASE WHEN rn >= 14 AND g + l <> 0 THEN 100 * g / (g + l) END AS rsi_14 FROM g
"""

TRAILING_PERIOD_BARS_SQL = f"""
WITH {BASE_PANEL_SQL},
l AS (SELECT *, max(date) OVER (PARTITION BY symbol) AS last_date FROM base)
SELECT symbol, date, open, high, low, close, volume FROM l
WHERE date >= CAST(last_date - INTERVAL 1 MONTH AS DATE)
"""

RECENT_CANDLES_SQL = f"""
WITH {BASE_PANEL_SQL},
l AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS back FROM base)
SELECT symbol, date, open, high, low, close, volume, close - open AS candle_body,
  high - greatest(open, close) AS upper_shadow, least(open, close) - low AS lower_shadow
FROM l WHERE back <= 120
"""

ORACLES = {
    "trend_summary": TREND_SUMMARY_SQL,
    "returns": RETURNS_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "momentum": MOMENTUM_SQL,
    "bollinger_bands": BOLLINGER_BANDS_SQL,
    "ema_recursive": EMA_RECURSIVE_SQL,
    "rsi_simple": RSI_SIMPLE_SQL,
    "trailing_period_bars": TRAILING_PERIOD_BARS_SQL,
    "recent_candles": RECENT_CANDLES_SQL,
}

__all__ = ["ORACLES", "PANEL_COLUMNS"]

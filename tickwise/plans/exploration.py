"""Exploratory jobs over the price panel: profiles, distributions, correlations, memory.

Statistics that pool the whole market de-duplicate on the (symbol, date)
hash and aggregate with map-side combining; statistics that need returns
cluster the panel by symbol once for the lag window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.operators import profile, similarity, stats, timeseries
from tickwise.plans.technical import BASE_PANEL_SQL
from tickwise.sources.panel import PANEL_COLUMNS, list_symbols as _list_symbols, load_base_panel, read_prices
from tickwise.sources.panel import symbol_history as _symbol_history
from tickwise.session import checkpointed, work_dir
from tickwise.sources.sinks import write_json

PANEL_OUT = ["symbol", "date", "open", "high", "low", "close", "volume"]
CORR_COLUMNS = [
    "open", "high", "low", "close", "volume", "daily_return",
    "price_range", "candle_body", "upper_shadow", "lower_shadow",
]


def with_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Base panel with the daily return of each row."""
    return load_base_panel(spark, folder).withColumn("daily_return", ind.daily_return_col())


# ------------------------------------------------------------ stored panel


def describe_columns(spark, folder):
    return stats.describe(read_prices(spark, folder))


def null_counts(spark, folder):
    return stats.null_counts(read_prices(spark, folder).select(*PANEL_COLUMNS))


def panel_overview(spark, folder):
    return stats.overview(read_prices(spark, folder))


def symbol_row_counts(spark, folder):
    return stats.value_counts(read_prices(spark, folder), "symbol")


def list_symbols(spark, folder):
    return _list_symbols(spark.read.parquet(f"{folder.rstrip('/')}/daily_prices.parquet"))


def symbol_history(spark, folder, symbol: str | None = None):
    """One symbol's stored rows in date order; the first symbol when none is named."""
    prices = spark.read.parquet(f"{folder.rstrip('/')}/daily_prices.parquet")
    if symbol is not None:
        return _symbol_history(prices, symbol)
    first = prices.agg(F.min("symbol").alias("_s"))
    return prices.join(first, prices["symbol"] == first["_s"], "left_semi").select(*PANEL_COLUMNS).orderBy("date")


# -------------------------------------------------------------- base panel


def avg_volume_by_symbol(spark, folder):
    return stats.mean_volume(load_base_panel(spark, folder, cluster=False))


def top_symbols(spark, folder, k: int = 5):
    base = load_base_panel(spark, folder, cluster=False)
    per = base.groupBy("symbol").agg(F.count(F.lit(1)).cast("double").alias("rows"), F.avg("volume").alias("avg_volume"))
    a = stats.top_k(per.select("symbol", F.col("rows").alias("value")), "value", k).withColumn("ranking", F.lit("rows"))
    b = stats.top_k(per.select("symbol", F.col("avg_volume").alias("value")), "value", k).withColumn("ranking", F.lit("avg_volume"))
    return a.unionByName(b).select("ranking", F.col("rank").cast("int").alias("rank"), "symbol", "value")


def top_symbol_bars(spark, folder, k: int = 4):
    base = load_base_panel(spark, folder)
    top = stats.top_k(stats.mean_volume(base), "avg_volume", k).select("symbol")
    return base.join(top, "symbol", "left_semi").select(*PANEL_OUT)


def monthly_means(spark, folder):
    return stats.monthly_means(load_base_panel(spark, folder, cluster=False))


def volume_histogram(spark, folder, bins: int = 50):
    return stats.histogram(load_base_panel(spark, folder, cluster=False), "volume", bins)


def return_histogram(spark, folder, bins: int = 50):
    return stats.histogram(with_returns(spark, folder), "daily_return", bins)


def return_distribution(spark, folder):
    return stats.distribution(with_returns(spark, folder), "daily_return")


def return_box_stats(spark, folder):
    return stats.box_stats(with_returns(spark, folder), "daily_return")


def price_volume_correlation(spark, folder):
    base = load_base_panel(spark, folder, cluster=False)
    pv = F.try_divide(F.col("high") - F.col("low"), F.col("open"))
    return base.agg(
        stats.safe_corr(F.col("volume").cast("double"), pv).alias("corr_volume_range"),
        stats.safe_corr(F.col("close"), F.col("volume").cast("double")).alias("corr_close_volume"),
    )


def _corr_input(spark, folder):
    df = with_returns(spark, folder).withColumn("price_range", F.col("high") - F.col("low"))
    return ind.candle_geometry(df)


def correlation_matrix(spark, folder):
    return stats.correlation_pairs(_corr_input(spark, folder), CORR_COLUMNS).select("col_a", "col_b", "corr")


def top_correlations(spark, folder, k: int = 10):
    pairs = stats.correlation_pairs(_corr_input(spark, folder), CORR_COLUMNS)
    return stats.top_pairs(pairs, k).withColumn("rank", F.col("rank").cast("int"))


def similar_symbols(spark, folder, top: int = 10, least: int = 252):
    """Each symbol's closest peers by daily return, from a trading year of common days on."""
    return similarity.similar_series(with_returns(spark, folder), "daily_return", top, least)


def extreme_returns(spark, folder):
    out = stats.quantile_cut(with_returns(spark, folder), "daily_return", 0.05, 0.95)
    return out.select("symbol", "date", "daily_return", "tail")


def approx_extreme_returns(spark, folder, accuracy: int = 10000):
    out = stats.quantile_cut(with_returns(spark, folder), "daily_return", 0.05, 0.95, approx=accuracy)
    return out.select("symbol", "date", "daily_return", "tail")


def approx_return_quantiles(spark, folder, accuracy: int = 10000):
    return stats.approx_quantiles(with_returns(spark, folder), "daily_return", [0.05, 0.25, 0.5, 0.75, 0.95], accuracy=accuracy)


def sample_bars(spark, folder, n: int = 1000, seed: int = 42):
    return stats.sample_rows(load_base_panel(spark, folder, cluster=False), n, seed, ["symbol", "date"]).select(*PANEL_OUT)


# ----------------------------------------------------------------- profile


def up_down_by_label(spark, folder):
    return profile.up_down_by_label(with_returns(spark, folder))


def up_down_by_sign(spark, folder):
    return profile.up_down_by_sign(with_returns(spark, folder))


def market_breadth(spark, folder):
    r = with_returns(spark, folder)
    return profile.market_breadth(profile.up_down_by_label(r), "label").unionByName(
        profile.market_breadth(profile.up_down_by_sign(r), "sign")
    )


def weekday_seasonality(spark, folder):
    return profile.weekday_seasonality(with_returns(spark, folder))


def monthly_seasonality(spark, folder):
    return profile.monthly_seasonality(with_returns(spark, folder))


def symbol_performance(spark, folder):
    performance = profile.symbol_performance(with_returns(spark, folder))
    by_sharpe = profile.ranked(performance, F.col("sharpe").desc(), F.col("symbol").asc())
    return by_sharpe.withColumn("rank", F.col("rank").cast("int"))


def best_and_worst(spark, folder):
    r = with_returns(spark, folder)
    return profile.best_and_worst(profile.up_down_by_sign(r), profile.symbol_performance(r))


def eda_summary(spark, folder, out_dir: str | None = None):
    """The nested panel summary, also written as one JSON document."""
    summary = checkpointed(profile.eda_summary(with_returns(spark, folder)))
    write_json(summary, out_dir or work_dir(spark, "eda-summary"))
    return summary


# ---------------------------------------------------------- serial memory


def autocorrelation(spark, folder):
    return timeseries.acf(with_returns(spark, folder), {"close": "close", "return": "daily_return"})


def partial_autocorrelation(spark, folder):
    return timeseries.pacf(with_returns(spark, folder), "daily_return")


def lag_regression(spark, folder):
    return timeseries.lag_regression(with_returns(spark, folder), "daily_return")


def autocorr_summary(spark, folder):
    r = with_returns(spark, folder)
    a = timeseries.acf(r, {"close": "close", "return": "daily_return"})
    p = timeseries.pacf(r, "daily_return")
    return timeseries.autocorr_summary(a, p)


# Checking SQL: the same queries in DuckDB, tables registered as views under their names.

RETURNS_CTE = f"""{BASE_PANEL_SQL},
ret AS (
  SELECT *, CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date) <> 0
    THEN close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 END AS daily_return
  FROM base
)"""

DESCRIBE_COLUMNS_SQL = """
WITH long AS (
  SELECT 'open' AS column_name, open AS v FROM daily_prices UNION ALL
  SELECT 'high', high FROM daily_prices UNION ALL
  SELECT 'low', low FROM daily_prices UNION ALL
  SELECT 'close', close FROM daily_prices UNION ALL
  SELECT 'volume', volume::DOUBLE FROM daily_prices
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
"""

PANEL_OVERVIEW_SQL = """
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT date) AS dates,
  min(date) AS first_date, max(date) AS last_date, (max(date) - min(date))::INTEGER AS span_days,
  avg(close) AS mean_close, avg(volume) AS mean_volume, min(volume) AS min_volume, max(volume) AS max_volume
FROM daily_prices
"""

SYMBOL_ROW_COUNTS_SQL = """
SELECT symbol, count(*) AS rows, count(*) / (SELECT count(*) FROM daily_prices)::DOUBLE AS share
FROM daily_prices GROUP BY symbol
"""

AVG_VOLUME_BY_SYMBOL_SQL = f"""
WITH {BASE_PANEL_SQL}
SELECT symbol, avg(volume) AS avg_volume, count(*) AS rows FROM base GROUP BY symbol
"""

MONTHLY_MEANS_SQL = f"""
WITH {BASE_PANEL_SQL},
months AS (
  SELECT last_day(m::DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS m FROM base)
),
agg AS (SELECT last_day(date) AS month_end, avg(close) AS mean_close, avg(volume) AS mean_volume, count(*) AS rows FROM base GROUP BY 1)
SELECT months.month_end, mean_close, mean_volume, coalesce(rows, 0)::BIGINT AS rows FROM months LEFT JOIN agg USING (month_end)
"""

EXTREME_RETURNS_SQL = f"""
WITH {RETURNS_CTE},
q AS (SELECT quantile_cont(daily_return, 0.05) AS lo, quantile_cont(daily_return, 0.95) AS hi FROM ret WHERE daily_return IS NOT NULL)
SELECT symbol, date, daily_return, CASE WHEN daily_return < lo THEN 'low' ELSE 'high' END AS tail
FROM ret, q WHERE daily_return < lo OR daily_return > hi
"""

UP_DOWN_BY_LABEL_SQL = f"""
WITH {RETURNS_CTE}
SELECT symbol, count(*) AS days, count(*) FILTER (WHERE daily_return > 0) AS up_days,
  count(*) - count(*) FILTER (WHERE daily_return > 0) AS down_days,
  (count(*) FILTER (WHERE daily_return > 0))::DOUBLE / count(*) AS up_ratio
FROM ret GROUP BY symbol
"""

UP_DOWN_BY_SIGN_SQL = f"""
WITH {RETURNS_CTE}
SELECT symbol, count(daily_return) AS returns,
  count(*) FILTER (WHERE daily_return > 0) AS up_days, count(*) FILTER (WHERE daily_return < 0) AS down_days,
  coalesce((count(*) FILTER (WHERE daily_return > 0))::DOUBLE / nullif(count(daily_return), 0), 0) AS up_ratio,
  coalesce((count(*) FILTER (WHERE daily_return < 0))::DOUBLE / nullif(count(daily_return), 0), 0) AS down_ratio
FROM ret GROUP BY symbol
"""

WEEKDAY_SEASONALITY_SQL = f"""
WITH {RETURNS_CTE}
SELECT (isodow(date) - 1)::INTEGER AS weekday, avg(daily_return) AS mean_return, count(*) AS rows
FROM ret WHERE daily_return IS NOT NULL GROUP BY 1
"""

MONTHLY_SEASONALITY_SQL = f"""
WITH {RETURNS_CTE}
SELECT month(date)::INTEGER AS month, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS std_return,
  avg(volume) AS mean_volume, count(*) AS rows
FROM ret WHERE daily_return IS NOT NULL GROUP BY 1
"""

RETURN_DISTRIBUTION_SQL = f"""
WITH {RETURNS_CTE}
SELECT count(daily_return) AS n, avg(daily_return) AS mean, quantile_cont(daily_return, 0.5) AS median,
  stddev_pop(daily_return) AS std_pop, stddev_samp(daily_return) AS std_samp,
  skewness(daily_return) AS skew, kurtosis(daily_return) AS kurtosis,
  min(daily_return) AS min, max(daily_return) AS max
FROM ret WHERE daily_return IS NOT NULL
"""

LAG_REGRESSION_SQL = f"""
WITH {RETURNS_CTE},
p AS (SELECT symbol, daily_return AS y, lag(daily_return) OVER (PARTITION BY symbol ORDER BY date) AS x FROM ret)
SELECT symbol, count(*) AS pairs,
  CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr,
  CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
  CASE WHEN regr_sxx(y, x) > 0 THEN avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) END AS intercept
FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY symbol
"""

RETURN_BOX_STATS_SQL = f"""
WITH {RETURNS_CTE},
q AS (
  SELECT symbol, quantile_cont(daily_return, 0.25) AS q1, quantile_cont(daily_return, 0.5) AS median,
    quantile_cont(daily_return, 0.75) AS q3
  FROM ret WHERE daily_return IS NOT NULL GROUP BY symbol
)
SELECT q.symbol, q1, median, q3, q3 - q1 AS iqr,
  min(daily_return) FILTER (WHERE daily_return >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(daily_return) FILTER (WHERE daily_return <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE daily_return < q1 - 1.5 * (q3 - q1) OR daily_return > q3 + 1.5 * (q3 - q1)) AS outliers
FROM ret JOIN q USING (symbol) WHERE daily_return IS NOT NULL
GROUP BY q.symbol, q1, median, q3
"""

LIST_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM daily_prices WHERE symbol IS NOT NULL ORDER BY symbol"

NULL_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) AS rows FROM daily_prices UNION ALL
  SELECT 'symbol', count(*) FILTER (WHERE symbol IS NULL), count(*) FROM daily_prices UNION ALL
  SELECT 'open', count(*) FILTER (WHERE open IS NULL OR isnan(open)), count(*) FROM daily_prices UNION ALL
  SELECT 'high', count(*) FILTER (WHERE high IS NULL OR isnan(high)), count(*) FROM daily_prices UNION ALL
  SELECT 'low', count(*) FILTER (WHERE low IS NULL OR isnan(low)), count(*) FROM daily_prices UNION ALL
  SELECT 'close', count(*) FILTER (WHERE close IS NULL OR isnan(close)), count(*) FROM daily_prices UNION ALL
  SELECT 'volume', count(*) FILTER (WHERE volume IS NULL), count(*) FROM daily_prices
)
"""

ORACLES = {
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "panel_overview": PANEL_OVERVIEW_SQL,
    "symbol_row_counts": SYMBOL_ROW_COUNTS_SQL,
    "avg_volume_by_symbol": AVG_VOLUME_BY_SYMBOL_SQL,
    "monthly_means": MONTHLY_MEANS_SQL,
    "extreme_returns": EXTREME_RETURNS_SQL,
    "up_down_by_label": UP_DOWN_BY_LABEL_SQL,
    "up_down_by_sign": UP_DOWN_BY_SIGN_SQL,
    "weekday_seasonality": WEEKDAY_SEASONALITY_SQL,
    "monthly_seasonality": MONTHLY_SEASONALITY_SQL,
    "return_distribution": RETURN_DISTRIBUTION_SQL,
    "lag_regression": LAG_REGRESSION_SQL,
    "return_box_stats": RETURN_BOX_STATS_SQL,
    "list_symbols": LIST_SYMBOLS_SQL,
    "null_counts": NULL_COUNTS_SQL,
}

"""Serial dependence per symbol: autocorrelation, partial autocorrelation, lag regression.

Lagged products are built with ``lag`` over the symbol window, so one pass
over the partitioned panel yields every lag's sum; the group-by then reduces
each symbol to one row of sums.  Only the Levinson-Durbin recursion on these
few dozen numbers runs in Python, as a pandas UDF over many symbols at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from tickwise.functions.columns import nan_to_null, safe_corr, safe_div
from tickwise.session import send_by_value

send_by_value(__name__)

MAX_LAGS = 50


def _lag_sums(df: DataFrame, value: str, keys: list[str], order: str, max_lags: int) -> DataFrame:
    """Per key: n and the sums of (x_t - m)(x_{t-k} - m) for k = 0..max_lags."""
    s = df.where(F.col(value).isNotNull()).select(*keys, order, F.col(value).cast("double").alias("x"))
    s = s.withColumn("_dev", F.col("x") - F.avg("x").over(Window.partitionBy(*keys)))
    w = Window.partitionBy(*keys).orderBy(order)
    lags = {f"_p{k}": F.col("_dev") * F.lag("_dev", k).over(w) for k in range(1, max_lags + 1)}
    s = s.withColumns(lags)
    sums = [F.sum(F.col("_dev") * F.col("_dev")).alias("_p0")] + [
        F.coalesce(F.sum(f"_p{k}"), F.lit(0.0)).alias(f"_p{k}") for k in range(1, max_lags + 1)
    ]
    agg = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *sums)
    return agg.select(*keys, "n", F.array(*[F.col(f"_p{k}") for k in range(max_lags + 1)]).alias("sums"))


def _drop_first(df: DataFrame, key: str, order: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_r1", F.row_number().over(w)).where(F.col("_r1") > 1).drop("_r1")


def acf(df: DataFrame, series: dict[str, str], key="symbol", order="date", max_lags=MAX_LAGS) -> DataFrame:
    """Autocorrelation per key and series up to lag min(max_lags, n // 4).

    ``series`` maps an output label to a column; each series loses the key's
    first row, and NULL values are skipped.  The series are stacked into one
    long table first, so a single pass over the key's partitioning serves
    all of them (windows by key and series).
    """
    body = _drop_first(df, key, order)
    stacked = F.array(*[F.struct(F.lit(label).alias("series"), F.col(col).cast("double").alias("x")) for label, col in series.items()])
    long = body.select(key, order, F.explode(stacked).alias("_s")).select(key, order, "_s.series", "_s.x")
    sums = _lag_sums(long, "x", [key, "series"], order, max_lags)
    nl = F.least(F.lit(max_lags), F.floor(F.col("n") / 4)).cast("int")
    ex = sums.select(key, "series", nl.alias("nl"), F.col("sums")[0].alias("_d"), F.posexplode("sums").alias("lag", "s"))
    ex = ex.where(F.col("lag") <= F.col("nl"))
    return ex.select(key, "series", F.col("lag").cast("int").alias("lag"), F.when(F.col("_d") != 0, F.col("s") / F.col("_d")).alias("acf"))


@pandas_udf(ArrayType(DoubleType()))
def _partial(sums: pd.Series, n: pd.Series) -> pd.Series:
    """PACF by the Levinson-Durbin recursion, for all symbols of a batch at once.

    Lags that a symbol lacks count as uncorrelated.  NaN where the recursion has
    no solution.
    """
    size = sums.str.len().to_numpy()
    lags = np.arange(size.max(initial=1))
    rho = np.zeros((len(size), len(lags)))
    rho[lags < size[:, None]] = np.concatenate(sums.to_list() or [[]])
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        rho /= np.maximum(n.to_numpy()[:, None] - lags, 1)
        rho /= rho[:, :1].copy()
        out, phi, left = np.ones_like(rho), np.zeros_like(rho), np.ones(len(rho))
        out[np.isnan(rho[:, 0]), 0] = np.nan
        for k in lags[1:]:
            earlier = phi[:, 1:k]
            last = (rho[:, k] - (earlier * rho[:, k - 1 : 0 : -1]).sum(axis=1)) / left
            phi[:, 1:k] = earlier - last[:, None] * earlier[:, ::-1]
            phi[:, k] = out[:, k] = last
            left = left * (1 - last**2)
    out[~np.isfinite(out)] = np.nan
    return pd.Series(list(out))


def pacf(df: DataFrame, value: str, key="symbol", order="date", max_lags=MAX_LAGS) -> DataFrame:
    """Partial autocorrelation by Yule-Walker with autocovariances over n - k."""
    body = _drop_first(df, key, order)
    sums = _lag_sums(body, value, [key], order, max_lags)
    most = F.least(F.lit(max_lags), F.floor(F.col("n") / 4))
    solved = sums.select(key, most.alias("most"), F.posexplode(_partial("sums", "n")).alias("lag", "pacf"))
    return solved.where(F.col("lag") <= F.col("most")).select(key, F.col("lag").cast("int").alias("lag"), nan_to_null("pacf").alias("pacf"))


def lag_regression(df: DataFrame, value: str, key="symbol", order="date") -> DataFrame:
    """Per key: Pearson and least-squares line of x_t on x_{t-1}."""
    w = Window.partitionBy(key).orderBy(order)
    pairs = df.select(key, F.col(value).alias("y"), F.lag(value, 1).over(w).alias("x"))
    pairs = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("pairs"),
        safe_corr("x", "y").alias("corr"),
        F.regr_sxy("y", "x").alias("_sxy"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    slope = safe_div(F.col("_sxy"), F.col("_sxx"))
    return agg.select(key, "pairs", "corr", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def autocorr_summary(acf_rows: DataFrame, pacf_rows: DataFrame, key="symbol") -> DataFrame:
    a = acf_rows.groupBy(key).agg(
        F.max(F.when((F.col("series") == "return") & (F.col("lag") == 1), F.col("acf"))).alias("acf1_return"),
        F.max(F.when((F.col("series") == "return") & (F.col("lag") == 5), F.col("acf"))).alias("acf5_return"),
        F.max(F.when((F.col("series") == "close") & (F.col("lag") == 1), F.col("acf"))).alias("acf1_close"),
    )
    p = pacf_rows.groupBy(key).agg(F.max(F.when(F.col("lag") == 1, F.col("pacf"))).alias("pacf1_return"))
    j = a.join(p, key, "full")
    return j.select(
        key, "acf1_return", "acf5_return", "pacf1_return", "acf1_close",
        F.coalesce(F.abs("acf1_return") < 0.05, F.lit(False)).alias("weak_return_memory"),
        F.coalesce(F.col("acf1_close") > 0.9, F.lit(False)).alias("strong_price_memory"),
    )

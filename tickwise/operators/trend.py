"""Trend regimes, moving-average crosses and per-symbol trend summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import above, bool_or_false, safe_div
from tickwise.operators.indicators import KEY, ORDER, moving_averages, prev, series


def ma_crosses(df: DataFrame, fast=5, slow=20, key=KEY, order=ORDER) -> DataFrame:
    """Golden cross: fast above slow now and not above on the previous row.

    Death cross mirrors it.  Both are false whenever one of the four means
    is NULL, so they are never NULL.
    """
    f, s = f"ma_{fast}", f"ma_{slow}"
    df = moving_averages(df, (fast, slow), prefix="ma_", key=key, order=order)
    pf, ps = prev(f, 1, key, order), prev(s, 1, key, order)
    return df.withColumns(
        {
            "golden_cross": bool_or_false(above(F.col(f), F.col(s)) & ~above(pf, ps)),
            "death_cross": bool_or_false(above(F.col(s), F.col(f)) & ~above(ps, pf)),
        }
    )


def trend_regime(df: DataFrame, fast=5, slow=20, key=KEY, order=ORDER) -> DataFrame:
    """'Uptrend', 'Downtrend' or 'Sideways' (ties and warm-up) and the MA distance."""
    f, s = f"ma_{fast}", f"ma_{slow}"
    if f not in df.columns:
        df = moving_averages(df, (fast, slow), prefix="ma_", key=key, order=order)
    trend = F.when(above(F.col(f), F.col(s)), "Uptrend").when(above(F.col(s), F.col(f)), "Downtrend").otherwise("Sideways")
    return df.withColumns({"trend": trend, "ma_distance": F.col(f) - F.col(s)})


def last_rows(df: DataFrame, n: int, key=KEY, order=ORDER) -> DataFrame:
    """Each key's n rows with the latest order values (all if fewer).

    Written as a rank filter, which Spark plans as a per-partition group
    limit before the window, so no key's whole history is buffered for it.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_tail", F.row_number().over(w)).where(F.col("_tail") <= n).drop("_tail")


def trend_summary(df: DataFrame, last: int = 200, key=KEY, order=ORDER) -> DataFrame:
    """Regime days and shares, cross counts and mean MA distance over the last rows.

    Means and crosses come from the full history; only then is the tail cut.
    """
    df = trend_regime(ma_crosses(df, key=key, order=order), key=key, order=order)
    tail = last_rows(df, last, key, order)
    rows = F.count(F.lit(1))
    agg = tail.groupBy(key).agg(
        rows.alias("rows"),
        F.count_if(F.col("trend") == "Uptrend").alias("uptrend_days"),
        F.count_if(F.col("trend") == "Downtrend").alias("downtrend_days"),
        F.count_if(F.col("trend") == "Sideways").alias("sideways_days"),
        F.count_if(F.col("golden_cross")).alias("golden_crosses"),
        F.count_if(F.col("death_cross")).alias("death_crosses"),
        F.avg("ma_distance").alias("avg_ma_distance"),
    )
    return agg.select(
        key,
        "rows",
        "uptrend_days",
        "downtrend_days",
        "sideways_days",
        safe_div(F.col("uptrend_days"), F.col("rows")).alias("uptrend_share"),
        safe_div(F.col("downtrend_days"), F.col("rows")).alias("downtrend_share"),
        safe_div(F.col("sideways_days"), F.col("rows")).alias("sideways_share"),
        "golden_crosses",
        "death_crosses",
        "avg_ma_distance",
    )


def trailing_period(df: DataFrame, period: str, key=KEY, order=ORDER) -> DataFrame:
    """Rows within a trailing calendar period ending on each key's own last date.

    '1m', '3m', '6m', '1y' keep dates on or after the last date minus 1, 3, 6
    or 12 months (clamped to month end); 'all' keeps everything.
    """
    months = {"1m": 1, "3m": 3, "6m": 6, "1y": 12}
    if period == "all":
        return df
    if period not in months:
        raise ValueError(f"unknown period {period!r}; use one of 1m, 3m, 6m, 1y, all")
    last = F.max(order).over(Window.partitionBy(key))
    return (
        df.withColumn("_start", F.add_months(last, -months[period]))
        .where(F.col(order) >= F.col("_start"))
        .drop("_start")
    )


def recent_candles(df: DataFrame, last: int = 120, key=KEY, order=ORDER) -> DataFrame:
    from tickwise.operators.indicators import candle_geometry

    return candle_geometry(last_rows(df, last, key, order))


__all__ = ["ma_crosses", "trend_regime", "trend_summary", "last_rows", "trailing_period", "recent_candles", "series"]

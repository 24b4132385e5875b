"""Market profile: up and down days, breadth, seasonality and per-symbol performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import safe_div, with_scalars
from tickwise.session import checkpointed

RET = "daily_return"


def up_down_by_label(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Same-day label counting: a NULL or non-positive return counts as down."""
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("days"), F.count_if(F.col(RET) > 0).alias("up_days"))
    return agg.select(
        key, "days", "up_days", (F.col("days") - F.col("up_days")).alias("down_days"),
        (F.col("up_days") / F.col("days")).alias("up_ratio"),
    )


def up_down_by_sign(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Counting over non-null returns by sign; flat days are neither."""
    agg = df.groupBy(key).agg(
        F.count(RET).alias("returns"),
        F.count_if(F.col(RET) > 0).alias("up_days"),
        F.count_if(F.col(RET) < 0).alias("down_days"),
    )
    return agg.select(
        key, "returns", "up_days", "down_days",
        F.coalesce(safe_div(F.col("up_days"), F.col("returns")), F.lit(0.0)).alias("up_ratio"),
        F.coalesce(safe_div(F.col("down_days"), F.col("returns")), F.lit(0.0)).alias("down_ratio"),
    )


def market_breadth(ratios: DataFrame, basis: str) -> DataFrame:
    """Totals of up and down days over symbols, their shares, mean up ratio."""
    row = ratios.agg(
        F.sum("up_days").cast("long").alias("up_days"),
        F.sum("down_days").cast("long").alias("down_days"),
        F.avg("up_ratio").alias("mean_up_ratio"),
    )
    tot = F.col("up_days") + F.col("down_days")
    return row.select(
        F.lit(basis).alias("basis"), "up_days", "down_days",
        safe_div(F.col("up_days").cast("double"), tot).alias("up_share"),
        safe_div(F.col("down_days").cast("double"), tot).alias("down_share"),
        "mean_up_ratio",
    )


def weekday_seasonality(df: DataFrame) -> DataFrame:
    """Mean return by weekday, Monday = 0; NULL-return rows dropped first."""
    r = df.where(F.col(RET).isNotNull())
    return r.groupBy(F.weekday("date").alias("weekday")).agg(
        F.avg(RET).alias("mean_return"), F.count(F.lit(1)).alias("rows")
    )


def monthly_seasonality(df: DataFrame) -> DataFrame:
    r = df.where(F.col(RET).isNotNull())
    return r.groupBy(F.month("date").alias("month")).agg(
        F.avg(RET).alias("mean_return"),
        F.stddev_samp(RET).alias("std_return"),
        F.avg("volume").alias("mean_volume"),
        F.count(F.lit(1)).alias("rows"),
    )


def symbol_performance(df: DataFrame, key: str = "symbol", places: int = 4) -> DataFrame:
    """Mean, sample deviation and daily Sharpe per symbol, rounded half-even."""
    agg = df.where(F.col(RET).isNotNull()).groupBy(key).agg(
        F.avg(RET).alias("_m"), F.stddev_samp(RET).alias("_s")
    )
    sharpe = F.when((F.col("_s").isNull()) | (F.col("_s") == 0), F.lit(0.0)).otherwise(F.col("_m") / F.col("_s"))
    return agg.select(
        key,
        F.bround("_m", places).alias("mean_return"),
        F.bround("_s", places).alias("std_return"),
        F.bround(sharpe, places).alias("sharpe"),
    )


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, the place of each row in a total order, without sorting in one task.

    Rows are dealt into ordered ranges and numbered within them; a range starts
    where the counts of those before it end.  The numbered rows are kept in the
    shared folder, so that counts and numbers come from the same ranges.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition above bit 33 and the row's place in it below.
    rows = checkpointed(dealt.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    counts = rows.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n"))
    # One entry per partition, whatever the number of rows.
    sizes = counts.agg(F.collect_list(F.struct("p", "n")).alias("_sizes"))
    before = F.aggregate(
        F.filter("_sizes", lambda s: s["p"] < part), F.lit(0).cast("long"), lambda total, s: total + s["n"]
    )
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return with_scalars(rows, sizes).withColumn("rank", before + place + 1).drop("_id", "_sizes")


def arg_extreme(df: DataFrame, value: str, metric: str, highest: bool, key: str = "symbol") -> DataFrame:
    """The key with the highest (or lowest) non-null value, ties by smallest key."""
    v = F.col(value)
    order = F.struct((-v if highest else v).alias("o"), F.col(key).alias("k"))
    row = df.where(v.isNotNull()).agg(F.min_by(F.struct(F.col(key).alias("k"), v.alias("v")), order).alias("w"))
    return row.select(F.lit(metric).alias("metric"), F.col("w.k").alias(key), F.col("w.v").cast("double").alias("value"))


def best_and_worst(sign_ratios: DataFrame, performance: DataFrame, key: str = "symbol") -> DataFrame:
    parts = [
        arg_extreme(sign_ratios, "up_ratio", "max_up_ratio", True, key),
        arg_extreme(sign_ratios, "up_ratio", "min_up_ratio", False, key),
        arg_extreme(performance, "mean_return", "max_mean_return", True, key),
        arg_extreme(performance, "sharpe", "max_sharpe", True, key),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eda_summary(df: DataFrame, top: int = 4, key: str = "symbol") -> DataFrame:
    """One nested row: symbols, date range, rows, return level and spread, up ratio, volume, top symbols."""
    row = df.agg(
        F.sort_array(F.collect_set(key)).alias("symbols"),
        F.struct(
            F.date_format(F.min("date"), "yyyy-MM-dd").alias("start"),
            F.date_format(F.max("date"), "yyyy-MM-dd").alias("end"),
        ).alias("date_range"),
        F.count(F.lit(1)).alias("total_records"),
        F.avg(RET).alias("avg_daily_return"),
        F.stddev_samp(RET).alias("volatility"),
        (F.count_if(F.col(RET) > 0) / F.count(F.lit(1))).alias("up_ratio"),
        F.avg("volume").alias("avg_volume"),
    )
    vol = df.groupBy(key).agg(F.avg("volume").alias("v"))
    tops = vol.orderBy(F.col("v").desc(), F.col(key).asc()).limit(top)
    ranked = tops.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("v")).alias("o"), F.col(key).alias("k")))),
            lambda s: s["k"],
        ).alias("top_symbols")
    )
    return with_scalars(row, ranked)

"""Descriptive statistics, histograms, correlations and quantile cuts.

Aggregates are plain ``groupBy().agg`` so Spark combines partial results on
the map side; only small per-group results move.  Exact quantiles (linear
interpolation at (n-1)q) come from :mod:`tickwise.operators.quantiles`,
which never gathers a group into one task; the ``approx_`` variants use
``percentile_approx``, one pass with memory bounded by its accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import safe_corr, safe_div, spread_join, with_scalars
from tickwise.operators.quantiles import quantile_columns

PRICE_VOLUME = ["open", "high", "low", "close", "volume"]


def describe(df: DataFrame, cols: list[str] = PRICE_VOLUME) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.v")
    agg = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = quantile_columns(long, "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], ["column_name"])
    return agg.join(q, "column_name", "left").select("column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def null_counts(df: DataFrame) -> DataFrame:
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("kv"),
        F.col("_rows").alias("rows"),
    ).select("kv.column_name", "kv.null_count", "rows")


def overview(df: DataFrame) -> DataFrame:
    """Rows, distinct symbols and dates, date range and span, close and volume levels."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("close").alias("mean_close"),
        F.avg("volume").alias("mean_volume"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
    )
    return row.select(
        "rows", "symbols", "dates", "first_date", "last_date",
        F.datediff("last_date", "first_date").alias("span_days"),
        "mean_close", "mean_volume", "min_volume", "max_volume",
    )


def value_counts(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Rows per key and the key's share of all rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return with_scalars(counts, total).select(key, "rows", (F.col("rows") / F.col("_total")).alias("share"))


def mean_volume(df: DataFrame, key: str = "symbol") -> DataFrame:
    return df.groupBy(key).agg(F.avg("volume").alias("avg_volume"), F.count(F.lit(1)).alias("rows"))


def top_k(df: DataFrame, value: str, k: int, key: str = "symbol") -> DataFrame:
    """The k keys with the highest value, ties by key ascending, ranked 1..k."""
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k).withColumn("rank", F.row_number().over(w))


def monthly_means(df: DataFrame) -> DataFrame:
    """Market-wide mean close and volume per calendar month, empty months included."""
    by_month = df.groupBy(F.last_day("date").alias("month_end")).agg(
        F.avg("close").alias("mean_close"), F.avg("volume").alias("mean_volume"), F.count(F.lit(1)).alias("rows")
    )
    span = df.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    months = span.select(
        F.explode(
            F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    return months.join(by_month, "month_end", "left").select(
        "month_end", "mean_close", "mean_volume", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def histogram(df: DataFrame, col: str, bins: int = 50, by: list[str] | None = None) -> DataFrame:
    """Equal-width bins from the minimum to the maximum, the last bin closed.

    One row per group and bin, empty bins included: bin, lower, upper, count,
    density = count / (total * width).  A constant column gives one bin
    holding every value with a NULL density.
    """
    by = by or []
    vals = df.select(*by, F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    rng = vals.groupBy(*by).agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("total"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(i: Column) -> Column:
        return F.col("lo") + (i - F.lit(1)).cast("double") * F.col("w")

    guess = F.least(F.floor(safe_div(F.col("x") - F.col("lo"), F.col("w"))) + F.lit(1), F.lit(bins))
    guess = F.coalesce(guess, F.lit(1)).cast("int")
    binned = spread_join(vals, rng, by) if by else with_scalars(vals, rng)
    binned = binned.withColumn("_b", guess)
    # Align with the edges reported below, which are computed the same way.
    binned = binned.withColumn(
        "_b",
        F.when((F.col("_b") > 1) & (F.col("x") < edge(F.col("_b"))), F.col("_b") - 1)
        .when((F.col("_b") < bins) & (F.col("x") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = binned.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.withColumn(
        "_b", F.explode(F.when(F.col("w") > 0, F.sequence(F.lit(1), F.lit(bins))).otherwise(F.array(F.lit(1))))
    )
    out = grid.join(counts, [*by, "_b"], "left")
    upper = F.when(F.col("_b") == bins, F.col("hi")).otherwise(edge(F.col("_b") + 1))
    return out.select(
        *by,
        F.col("_b").alias("bin"),
        edge(F.col("_b")).alias("lower"),
        F.when(F.col("w") > 0, upper).otherwise(F.col("hi")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.when(F.col("w") > 0, F.coalesce("count", F.lit(0)) / (F.col("total") * F.col("w"))).alias("density"),
    )


def distribution(df: DataFrame, col: str) -> DataFrame:
    """Moments and range: bias-corrected skew and excess kurtosis, both deviations."""
    x = F.col(col)
    med = quantile_columns(df, col, [0.5], ["median"])
    row = df.where(x.isNotNull()).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("std_pop"),
        F.stddev_samp(x).alias("std_samp"),
        F.skewness(x).alias("_g1"),
        F.kurtosis(x).alias("_g2"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    row = with_scalars(row, med)
    n = F.col("n").cast("double")
    skew = F.when(
        (F.col("n") >= 3) & (F.col("std_pop") > 0),
        F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2),
    )
    kurt = F.when(
        (F.col("n") >= 4) & (F.col("std_pop") > 0),
        ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )
    return row.select("n", "mean", "median", "std_pop", "std_samp", skew.alias("skew"), kurt.alias("kurtosis"), "min", "max")


def box_stats(df: DataFrame, col: str, key: str = "symbol") -> DataFrame:
    """Per key quartiles, 1.5 IQR whiskers at the furthest points inside, outlier count."""
    vals = df.select(key, F.col(col).alias("x")).where(F.col("x").isNotNull())
    q = quantile_columns(vals, "x", [0.25, 0.5, 0.75], ["q1", "median", "q3"], [key])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"_lo": F.col("q1") - F.lit(1.5) * F.col("iqr"), "_hi": F.col("q3") + F.lit(1.5) * F.col("iqr")}
    )
    j = vals.join(q, key)
    agg = j.groupBy(key).agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < F.col("_lo")) | (F.col("x") > F.col("_hi"))).alias("outliers"),
    )
    return q.join(agg, key).select(key, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns.

    Rows with a NULL in any column are dropped first.  One aggregate takes
    the means; a second sums the centred cross products of each unordered
    pair (stable, one multiply-add per pair and row, combined map-side).
    Its single result row - columns^2 numbers whatever the data size - is
    turned into the pair table; a constant column gives NULL.
    """
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    # A rounded mean would leave a constant column with a tiny spread, so it is centred on its value.
    centre = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c))
    means = clean.agg(*[centre(c).alias(f"_m{i}") for i, c in enumerate(cols)])
    centred = with_scalars(clean, means).select(*[(F.col(c) - F.col(f"_m{i}")).alias(f"_d{i}") for i, c in enumerate(cols)])
    sums = [F.sum(F.col(f"_d{i}") * F.col(f"_d{j}")).alias(f"_s{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    row = centred.agg(*sums).first()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            sxy, sxx, syy = row[f"_s{lo}_{hi}"], row[f"_s{i}_{i}"], row[f"_s{j}_{j}"]
            corr = sxy / math.sqrt(sxx * syy) if sxx and syy and sxx > 0 and syy > 0 else None
            rows.append((a, b, corr, i, j))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double, ia int, ib int")


def top_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Upper-triangle pairs by absolute correlation, ties by column order."""
    upper = pairs.where((F.col("ia") < F.col("ib")) & F.col("corr").isNotNull())
    order = [F.abs("corr").desc(), F.col("ia").asc(), F.col("ib").asc()]
    top = upper.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", "col_a", "col_b", "corr")


def quantile_cut(df: DataFrame, col: str, lo: float = 0.05, hi: float = 0.95, approx: int | None = None) -> DataFrame:
    """Rows strictly outside the pooled lo and hi quantiles of ``col``, tagged by tail."""
    x = F.col(col)
    if approx:
        q = F.percentile_approx(x, [lo, hi], approx)
        cuts = df.where(x.isNotNull()).agg(q.alias("_q")).select(F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    else:
        cuts = quantile_columns(df, col, [lo, hi], ["_lo", "_hi"])
    j = with_scalars(df.where(x.isNotNull()), cuts)
    out = j.where((x < F.col("_lo")) | (x > F.col("_hi")))
    return out.withColumn("tail", F.when(x < F.col("_lo"), F.lit("low")).otherwise(F.lit("high"))).drop("_lo", "_hi")


def approx_quantiles(df: DataFrame, col: str, qs: list[float], key: str = "symbol", accuracy: int = 10000) -> DataFrame:
    """Per key count and approximate quantiles; each is a value of the group."""
    x = F.col(col)
    agg = df.where(x.isNotNull()).groupBy(key).agg(F.count(x).alias("n"), F.percentile_approx(x, qs, accuracy).alias("_q"))
    names = [f"p{int(round(q * 100)):02d}" for q in qs]
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sample_rows(df: DataFrame, n: int, seed: int, keys: list[str]) -> DataFrame:
    """Exactly min(n, rows) distinct rows, the same ones for the same seed.

    Rows are ranked by a seeded hash of their key and the first n kept, which
    Spark runs as a per-partition top-n followed by a merge of n rows each.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")


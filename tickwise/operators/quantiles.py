"""Exact quantiles without gathering a group into one task.

The quantile q of n values is the linear interpolation at position (n-1)q
of the sorted values, so it needs the values of rank r = floor((n-1)q) and
r + 1.  Each (group, q) keeps a bracket [lo, hi] known to hold both ranks,
with ``below`` values under it:

1. start from the group's [min, max];
2. while a bracket holds more than ``small`` values (and lo < hi), count
   its values in ``buckets`` equal-width buckets - a grouped aggregate with
   map-side combining.  If both ranks fall in one bucket the bracket shrinks
   to that bucket's own min and max, at least ``buckets`` times narrower.
   If they fall in two buckets the ranks are adjacent, so the lower value is
   the max of the first bucket and the upper the min of the second: the
   quantile is known and the bracket is closed;
3. finally count the values left in each open bracket per distinct value
   and rank those with a window, so a value repeated many times is one row.

Every pass is a distributed aggregate; the driver only learns whether any
bracket is still large.  The values are checkpointed once, since each pass
scans them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import spread_join
from tickwise.session import checkpointed

BUCKETS = 1024
SMALL = 1_000_000
# Enough for any range of doubles, as each pass divides it by the buckets.
MAX_PASSES = 1024


def _bucket(x, lo, hi, buckets):
    width = hi - lo
    return F.when(width > 0, F.least(F.floor((x - lo) / width * F.lit(buckets)), F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")


def _narrow(hist: DataFrame, keys: list[str]) -> DataFrame:
    """New brackets from per-bucket counts, min and max, for the two target ranks.

    ``done`` marks a bracket whose ranks fell in two buckets: then ``lo`` and
    ``hi`` are the values of rank r1 and r2 themselves.
    """
    w = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    h = hist.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)) + F.col("below"))
    h = h.withColumn("_after", F.col("_before") + F.col("_c"))
    has1 = (F.col("r1") >= F.col("_before")) & (F.col("r1") < F.col("_after"))
    has2 = (F.col("r2") >= F.col("_before")) & (F.col("r2") < F.col("_after"))
    g = h.groupBy(*keys, "r1", "r2", "frac").agg(
        F.min(F.when(has1, F.col("_bk"))).alias("_b1"),
        F.min(F.when(has2, F.col("_bk"))).alias("_b2"),
        F.min(F.when(has1, F.col("_mn"))).alias("_mn1"),
        F.max(F.when(has1, F.col("_mx"))).alias("_mx1"),
        F.min(F.when(has2, F.col("_mn"))).alias("_mn2"),
        F.max(F.when(has2, F.col("_mx"))).alias("_mx2"),
        F.min(F.when(has1, F.col("_before"))).alias("below"),
        F.sum(F.when(has1, F.col("_c")).otherwise(0)).alias("_c1"),
    )
    split = F.col("_b1") != F.col("_b2")
    return g.select(
        *keys, "r1", "r2", "frac",
        F.when(split, F.col("_mx1")).otherwise(F.col("_mn1")).alias("lo"),
        F.when(split, F.col("_mn2")).otherwise(F.col("_mx2")).alias("hi"),
        "below",
        F.when(split, F.lit(0)).otherwise(F.col("_c1")).cast("long").alias("size"),
        split.alias("done"),
    )


def _holds(rank: str):
    """The distinct value whose run of ranks [_first, _last) covers ``rank``."""
    return (F.col(rank) >= F.col("_first")) & (F.col(rank) < F.col("_last"))


def _attach(x: DataFrame, brackets: DataFrame, by: list[str]) -> DataFrame:
    """Rows with the brackets of their group (one row per group and quantile).

    Without grouping keys the bracket table has one row per quantile, a
    fixed small size, and is broadcast to every row.
    """
    return spread_join(x, brackets, by) if by else x.crossJoin(F.broadcast(brackets))


def exact_quantiles(df: DataFrame, value: str, qs: list[float], by: list[str] | None = None,
                    buckets: int = BUCKETS, small: int = SMALL) -> DataFrame:
    """One row per group and quantile: ``q`` and ``value`` (NULL values are skipped)."""
    by = list(by or [])
    keys = [*by, "_qi"]
    # Checkpointed first so the counts, every pass and the final ranking see
    # the same values even when ``df`` is not deterministic.
    x = checkpointed(df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull()))
    stats = x.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    targets = stats.select(*by, "_n", "lo", "hi", F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_qi", "q"))
    pos = (F.col("_n") - 1).cast("double") * F.col("q")
    targets = checkpointed(targets.select(
        *keys, "q", "lo", "hi",
        F.floor(pos).cast("long").alias("r1"),
        F.least(F.floor(pos).cast("long") + 1, F.col("_n") - 1).alias("r2"),
        (pos - F.floor(pos)).alias("frac"),
        F.lit(0).cast("long").alias("below"),
        F.col("_n").alias("size"),
        F.lit(False).alias("done"),
    ))
    qtab = targets.select(*keys, "q")
    brackets = targets.drop("q")
    for _ in range(MAX_PASSES):
        open_ = brackets.where(~F.col("done") & (F.col("size") > small) & (F.col("lo") < F.col("hi")))
        if open_.isEmpty():
            break
        done = brackets.join(open_.select(*keys), keys, "left_anti")
        rows = _attach(x, open_, by).where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
        hist = rows.groupBy(*keys, "r1", "r2", "frac", "below", _bucket(F.col("_x"), F.col("lo"), F.col("hi"), buckets).alias("_bk")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_x").alias("_mn"), F.max("_x").alias("_mx")
        )
        brackets = checkpointed(done.unionByName(_narrow(hist, keys).select(*done.columns)))
    else:
        raise RuntimeError(f"brackets of over {small} values are left after {MAX_PASSES} passes")
    closed = brackets.where(F.col("done") | (F.col("lo") == F.col("hi")))
    known = closed.select(*keys, (F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))).alias("value"))
    rest = brackets.where(~F.col("done") & (F.col("lo") < F.col("hi")))
    rows = _attach(x, rest, by).where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
    # One row per distinct value left in a bracket (at most ``small`` of them).
    counted = rows.groupBy(*keys, "r1", "r2", "frac", "below", "_x").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("_c").over(upto), F.lit(0)) + F.col("below")
    ranked = counted.withColumn("_first", first).withColumn("_last", F.col("_first") + F.col("_c"))
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(_holds("r1"), F.col("_x"))).alias("_v1"),
        F.max(F.when(_holds("r2"), F.col("_x"))).alias("_v2"),
        F.first("frac").alias("frac"),
    )
    interp = picked.select(*keys, (F.col("_v1") + F.col("frac") * (F.col("_v2") - F.col("_v1"))).alias("value"))
    return known.unionByName(interp).join(qtab, keys).select(*by, "q", "value")


def quantile_columns(df: DataFrame, value: str, qs: list[float], names: list[str], by: list[str] | None = None, **kw) -> DataFrame:
    """The exact quantiles of each group as columns ``names`` (one row per group)."""
    by = list(by or [])
    long = exact_quantiles(df, value, qs, by, **kw)
    aggs = [F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(n) for q, n in zip(qs, names)]
    return long.groupBy(*by).agg(*aggs) if by else long.agg(*aggs)

"""Forecast closes some trading days ahead.

A forecast starts from the symbol's last close and follows the drift that is
typical of the market: the median over all symbols of their mean daily log
return.  A last close far off the closes before it is taken for a bad tick, and
the median of the last five replaces it.

Several forecasts with different cutoffs are made in one plan, told apart by a
``fold`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT = 5
# Vendors sometimes shift a price by a factor of 100; no close moves half as far in a few days.
BAD_TICK = 10.0


def forecast_closes(bars: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (fold, symbol, step, ...) with ``predicted``, from ``bars`` (fold, symbol, date, close).

    ``step`` counts trading days after the fold's last bar.  A symbol without a
    positive close gets 0.
    """
    bars = bars.where("close > 0")
    back = Window.partitionBy("fold", "symbol").orderBy(F.desc("date"))
    recent = bars.withColumn("back", F.row_number().over(back)).where(F.col("back") <= RECENT)
    level = recent.groupBy("fold", "symbol").agg(F.min_by("close", "back").alias("last"), F.median("close").alias("usual"))
    off = F.greatest(F.col("last") / F.col("usual"), F.col("usual") / F.col("last")) > BAD_TICK
    level = level.select("fold", "symbol", F.when(off, F.col("usual")).otherwise(F.col("last")).alias("level"))

    span = bars.groupBy("fold", "symbol").agg(F.min_by("close", "date").alias("a"), F.max_by("close", "date").alias("b"), F.count("*").alias("n"))
    daily = span.where("n > 1").select("fold", (F.log(F.col("b") / F.col("a")) / (F.col("n") - 1)).alias("drift"))
    drift = daily.groupBy("fold").agg(F.percentile_approx("drift", 0.5, 10_000).alias("drift"))

    ahead = wanted.join(level, ["fold", "symbol"], "left").join(drift, "fold", "left")
    value = F.col("level") * F.exp(F.col("step") * F.coalesce("drift", F.lit(0.0)))
    return ahead.withColumn("predicted", F.coalesce(value, F.lit(0.0))).drop("level", "drift")

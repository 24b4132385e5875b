"""Forecast the dates of a grid, and test the forecasts on the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import with_scalars
from tickwise.operators.forecast import forecast_closes
from tickwise.session import checkpointed, work_dir
from tickwise.sources.panel import load_base_panel, read_table
from tickwise.sources.sinks import write_csv

STEPS = 21
FOLDS = 6


def predict_grid(grid: DataFrame, base: DataFrame) -> DataFrame:
    """(Id, Predicted) of every date and symbol of the grid, from the bars before its first date."""
    # One row per date of the grid: a single ordered partition of calendar size.
    steps = grid.select("date").distinct().withColumn("step", F.row_number().over(Window.orderBy("date")))
    wanted = grid.select("date", "symbol").join(steps, "date").withColumn("fold", F.lit(1))
    bars = with_scalars(base, grid.agg(F.min("date").alias("start"))).where("date < start")
    found = forecast_closes(bars.select(F.lit(1).alias("fold"), "symbol", "date", "close"), wanted)
    return found.select(F.concat_ws(":", F.date_format("date", "yyyy-MM-dd"), "symbol").alias("Id"), F.col("predicted").alias("Predicted"))


def forecast_prices(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the grid and export it as CSV headed Id,Predicted."""
    found = checkpointed(predict_grid(read_table(spark, folder, "forecast_grid"), load_base_panel(spark, folder)))
    write_csv(found, out_dir or work_dir(spark, "forecasts"))
    return found


def backtest_forecasts(base: DataFrame) -> DataFrame:
    """Median errors of the forecasts and of the last close, 1 to 21 days after six cutoffs."""
    # The trading calendar: one row per date.
    days = base.select("date").distinct().withColumn("i", F.row_number().over(Window.orderBy("date")) - 1)
    days = with_scalars(checkpointed(days), days.agg(F.count("*").alias("D"))).where(F.col("D") >= STEPS + 7)
    folds = days.select("D").distinct().select(F.explode(F.sequence(F.lit(1), F.lit(FOLDS))).alias("fold"), "D")
    folds = folds.select("fold", F.expr(f"fold * (D - {STEPS + 1}) div {FOLDS}").alias("at"))
    cutoffs = folds.join(days.select(F.col("i").alias("at"), F.col("date").alias("cutoff")), "at")
    ahead = cutoffs.select("fold", "cutoff", "at", F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("step"))
    ahead = checkpointed(ahead.join(days.select("i", "date"), F.col("i") == F.col("at") + F.col("step")).select("fold", "step", "cutoff", "date"))

    # Six rows at most.
    cuts = F.broadcast(ahead.select("fold", "cutoff").distinct())
    known = base.join(cuts, F.col("date") <= F.col("cutoff")).select("fold", "symbol", "date", "close")
    last = known.groupBy("fold", "symbol").agg(F.max_by("close", "date").alias("last"))
    asked = base.where("close > 0").join(F.broadcast(ahead), "date").join(last, ["fold", "symbol"])
    found = forecast_closes(known, asked.select("fold", "symbol", "step", "close", "last"))
    errors = found.groupBy("fold", "step").agg(
        F.count("*").alias("forecasts"),
        F.median(F.abs(F.col("predicted") / F.col("close") - 1)).alias("model_error"),
        F.median(F.abs(F.col("last") / F.col("close") - 1)).alias("naive_error"),
    )
    return ahead.join(errors, ["fold", "step"], "left").select(
        F.col("fold").cast("int"), F.col("step").cast("int"), "cutoff", "date", F.coalesce("forecasts", F.lit(0)).cast("long").alias("forecasts"), "model_error", "naive_error"
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Do the forecasts help, and how far ahead?"""
    return backtest_forecasts(load_base_panel(spark, folder))

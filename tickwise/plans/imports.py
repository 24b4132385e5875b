"""Import jobs: headed CSV files to the tables that the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import checkpointed, work_dir
from tickwise.sources import csv_files
from tickwise.sources.panel import PANEL_COLUMNS


def import_prices(spark: SparkSession, files: str, out_dir: str | None = None) -> DataFrame:
    """Store sound lines as the ``daily_prices`` panel and the others, with their problem, as ``quarantine``.

    Returns all lines.  A second import of the same files writes the same tables.
    """
    out = out_dir or work_dir(spark, "price-import")
    rows = checkpointed(csv_files.read_price_csv(spark, files))
    sound = F.col("problem").isNull()
    rows.where(sound).select(*PANEL_COLUMNS).write.mode("overwrite").parquet(f"{out}/daily_prices.parquet")
    rows.where(~sound).write.mode("overwrite").parquet(f"{out}/quarantine.parquet")
    return rows

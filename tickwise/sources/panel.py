"""The daily price panel: reading it and reducing it to the base panel.

The panel has one row per (symbol, trading day).  Stored panels are dirty:
exact repeats, nulls and NaN.  Every per-symbol indicator works on the *base
panel*: repeats once, rows with a null price or volume dropped, NaN read as
NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tickwise.functions.columns import nan_to_null

PRICE_COLUMNS = ["open", "high", "low", "close"]
PANEL_COLUMNS = ["date", "symbol", "open", "high", "low", "close", "volume"]

PANEL_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("symbol", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The stored price panel with its declared schema, NaN read as NULL."""
    df = spark.read.schema(PANEL_SCHEMA).parquet(table_path(folder, "daily_prices"))
    return df.select("date", "symbol", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume")


def base_panel(prices: DataFrame, cluster: bool = True) -> DataFrame:
    """Repeated rows once; rows with a null key, price or volume dropped.

    Rows equal in (symbol, date) are copies, so one per key is kept.  The
    de-duplication is an aggregate that combines map-side: each input task
    sends at most one row per (symbol, date), so even a key copied into a
    large share of the rows reaches the shuffle collapsed.  With ``cluster``
    the de-duplicated panel is then hash-partitioned by symbol, and every
    later per-symbol window reuses that partitioning.  A symbol holds one row
    per trading day, so its window partition is bounded by the calendar, not
    by the size of the panel.  Market-wide statistics pass ``cluster=False``
    and keep the (symbol, date) hash partitioning of the de-duplication.
    """
    df = prices.where(
        F.col("date").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("volume").isNotNull()
        & F.col("open").isNotNull()
        & F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("close").isNotNull()
    ).dropDuplicates(["symbol", "date"])
    return df.repartition("symbol") if cluster else df


def load_base_panel(spark: SparkSession, folder: str, cluster: bool = True) -> DataFrame:
    return base_panel(read_prices(spark, folder), cluster=cluster)


def refreshed_panel(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """The stored panel with newer ``bars`` (same columns, one per symbol and date) put in place.

    A bar replaces all five values of the panel's row together, unless one of its
    prices is missing.  Rows without such a bar stay as they are.  ``change`` says
    what happened: ``new``, ``revised``, ``same`` or ``kept``.
    """
    values = [*PRICE_COLUMNS, "volume"]
    old = prices.dropDuplicates(["symbol", "date"]).select("symbol", "date", F.struct(*values).alias("old"))
    new = bars.dropna(subset=PRICE_COLUMNS).select("symbol", "date", F.struct(*values).alias("new"))
    both = old.join(new, ["symbol", "date"], "full")
    change = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "new")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("revised")
    )
    row = both.select("symbol", "date", F.coalesce("new", "old").alias("row"), change.alias("change"))
    return row.select("symbol", "date", "row.*", "change")


def symbol_history(prices: DataFrame, symbol: str) -> DataFrame:
    """Every stored row of one symbol in date order; empty when absent.

    The equality filter is pushed into the Parquet scan (row-group
    statistics), and into directory pruning for a panel partitioned by
    symbol.
    """
    return prices.where(F.col("symbol") == F.lit(symbol)).select(*PANEL_COLUMNS).orderBy("date")


def list_symbols(prices: DataFrame) -> DataFrame:
    """Distinct symbols of the stored panel, ascending by code point."""
    return prices.select("symbol").where(F.col("symbol").isNotNull()).distinct().orderBy("symbol")

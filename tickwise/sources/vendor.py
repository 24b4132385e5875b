"""Raw vendor bar downloads: declared schema, reading and cleaning.

Each vendor download (``batch_id``) covers a trailing period for one ticker;
downloads overlap and disagree, and the newest one is the truth.  All
tickers live in one table, so every step is one Spark plan over all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tickwise.functions.columns import nan_to_null, parse_vendor_date

VENDOR_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", LongType()),
        StructField("ticker", StringType()),
        StructField("batch_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

BAR_PRICES = ["open", "high", "low", "close", "adj_close"]
CLEAN_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "ticker"]


def read_vendor_bars(spark: SparkSession, path: str) -> DataFrame:
    """Vendor downloads read with the declared schema (no inference)."""
    return spark.read.schema(VENDOR_SCHEMA).parquet(path)


def typed_bars(raw: DataFrame) -> DataFrame:
    """Parse dates (junk becomes NULL) and read NaN prices as NULL; other columns unchanged."""
    extra = [c for c in raw.columns if c not in ("date", *BAR_PRICES)]
    return raw.select(parse_vendor_date("date").alias("date"), *[nan_to_null(c).alias(c) for c in BAR_PRICES], *extra)


def clean_vendor_bars(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bars without the rows that lack a close or a volume.

    Rows with a NULL date and repeated rows stay; ``keep`` names extra
    columns (such as ``batch_id``) to carry along.
    """
    typed = typed_bars(raw)
    kept = typed.where(F.col("close").isNotNull() & F.col("volume").isNotNull())
    return kept.select(*CLEAN_COLUMNS, *keep)


def newest_downloads(raw: DataFrame) -> DataFrame:
    """Per ticker the download with the greatest fetched_at, then batch_id.

    Rows are first reduced to one for each download, which needs no sorting; then
    a ticker refreshed very often still reduces to one small row per task
    before the shuffle.
    """
    downloads = raw.groupBy("ticker", "batch_id").agg(F.max("fetched_at").alias("fetched_at"))
    best = downloads.groupBy("ticker").agg(F.max(F.struct("fetched_at", "batch_id")).alias("_b"))
    return best.select("ticker", F.col("_b.fetched_at").alias("fetched_at"), F.col("_b.batch_id").alias("batch_id"))


def bar_candidates(raw: DataFrame) -> DataFrame:
    """Rows that can become a stored bar: a valid date, a close and a volume."""
    typed = typed_bars(raw)
    return typed.where(F.col("date").isNotNull() & F.col("close").isNotNull() & F.col("volume").isNotNull())


HISTORY_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "batch_id", "fetched_at"]


# After the download order, rows of one download that disagree on a bar are
# ranked by these values (highest first, NULL lowest) so the result is
# deterministic.
TIE_BREAK = ["close", "volume", "open", "high", "low", "adj_close"]


def latest_bars(candidates: DataFrame) -> DataFrame:
    """One row per (ticker, date): the row of the newest download wins.

    Identical repeats give the same row whichever is taken; a download that
    carries two different rows for one bar is settled by ``TIE_BREAK``.
    Grouping on (ticker, date) spreads a hot ticker over many tasks.
    """
    cols = [c for c in HISTORY_COLUMNS if c not in ("ticker", "date")]
    best = candidates.groupBy("ticker", "date").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "batch_id", *TIE_BREAK)).alias("_w")
    )
    return best.select("ticker", "date", *[F.col(f"_w.{c}").alias(c) for c in cols])


REVISED = ["open", "high", "low", "close", "volume"]


def bar_revisions(candidates: DataFrame) -> DataFrame:
    """Every version of each (ticker, date) bar, with the time from which and until which it was the newest.

    A download starts a new version when it changes a price or the volume; the
    adjusted close is rewritten by every dividend and doesn't count.  Rows of one
    download that disagree on a bar are settled as in ``latest_bars``.  The
    windows run over the downloads of a single bar.
    """
    bar, download = ["ticker", "date"], ["fetched_at", "batch_id"]
    ranked = F.struct(*[c for c in TIE_BREAK if c in REVISED])
    told = candidates.groupBy(*bar, *download).agg(F.max(ranked).alias("told"))
    downloads = Window.partitionBy(*bar).orderBy(*download)
    before = told.withColumn("before", F.lag("told").over(downloads))
    versions = before.where(~F.col("told").eqNullSafe(F.col("before")))
    return versions.select(
        *bar,
        F.row_number().over(downloads).alias("version"),
        *[F.col(f"told.{c}").alias(c) for c in REVISED],
        F.col("fetched_at").alias("known_from"),
        F.lead("fetched_at").over(downloads).alias("known_to"),
    )


def bars_known_at(revisions: DataFrame, when: Column) -> DataFrame:
    """The bars as they stood at a moment, one per (ticker, date) already known then."""
    return revisions.where((F.col("known_from") <= when) & (F.col("known_to").isNull() | (F.col("known_to") > when)))


def failed_downloads(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Requests whose id never appears as a delivered batch."""
    delivered = raw.select(F.col("batch_id").alias("request_id")).distinct()
    return requests.join(delivered, "request_id", "left_anti").select("request_id", "ticker", "period", "requested_at")

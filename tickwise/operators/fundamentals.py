"""Company statements: melt the wide quarterly tables and line them up with prices.

Statements arrive wide, one text column per quarter.  They are melted into
``(index, symbol, quarter, value, metric_type)`` rows, joined to
per-symbol quarterly price means on ``(symbol, quarter)``, and correlated
with close in long form, so no step needs the list of metric columns on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import safe_corr, safe_div, statement_quarter, to_number

# Income-statement metrics kept for the analysis, exactly as written.
BUSINESS_METRICS = [
    "Net interest income",
    "Gross profit",
    "Net profit",
    "Interest expense and similar charges",
    "Net fee and commission income",
]
# Balance-sheet metrics kept for the analysis, exactly as written (the
# apostrophe in owners' equity is the curly U+2019).
FINANCE_METRICS = [
    "Cash, gold, silver and gemstones",
    "Total assets",
    "Owners’ equity",
    "Liabilities",
]
BUSINESS_QUARTERS = ["q2021_03", "q2021_06", "q2021_09"]
FINANCE_QUARTERS = ["q2021_03", "q2021_06"]


def quarter_label(column: str) -> str:
    """'q2021_03' -> '2021-03'."""
    return column[1:].replace("_", "-")


def melt_statements(wide: DataFrame, metrics: list[str], quarters: list[str], metric_type: str) -> DataFrame:
    """Kept metric rows melted over the quarter columns; NULL values stay."""
    kept = wide.where(F.col("metric").isin(metrics))
    long = kept.select(
        F.col("metric").alias("index"),
        "symbol",
        F.explode(
            F.array(*[F.struct(F.lit(quarter_label(q)).alias("quarter"), F.col(q).alias("raw")) for q in quarters])
        ).alias("kv"),
    )
    return long.select(
        "index", "symbol", F.col("kv.quarter").alias("quarter"), to_number(F.col("kv.raw")).alias("value"),
        F.lit(metric_type).alias("metric_type"),
    )


def melt_fundamentals(business: DataFrame, finance: DataFrame) -> DataFrame:
    b = melt_statements(business, BUSINESS_METRICS, BUSINESS_QUARTERS, "business")
    f = melt_statements(finance, FINANCE_METRICS, FINANCE_QUARTERS, "finance")
    return b.unionByName(f)


def quarterly_prices(returns_panel: DataFrame, key: str = "symbol") -> DataFrame:
    """Mean close, volume and return per (symbol, statement quarter of the month)."""
    q = statement_quarter(F.month("date"))
    return returns_panel.groupBy(key, q.alias("quarter")).agg(
        F.avg("close").alias("close"),
        F.avg("volume").alias("volume"),
        F.avg("daily_return").alias("daily_return"),
    )


def metric_values(long: DataFrame) -> DataFrame:
    """One value per (symbol, quarter, metric): the non-null ones (repeats are copies)."""
    return long.where(F.col("value").isNotNull()).groupBy("symbol", "quarter", "index").agg(F.first("value").alias("value"))


# Each ratio as the metrics above and below the line.
RATIOS = {
    "return_on_assets": ("Net profit", "Total assets"),
    "return_on_equity": ("Net profit", "Owners’ equity"),
    "debt_to_assets": ("Liabilities", "Total assets"),
    "cash_to_assets": ("Cash, gold, silver and gemstones", "Total assets"),
}


def financial_ratios(long: DataFrame) -> DataFrame:
    """Ratios of each company and quarter with at least one of them; NULL without both values or over zero."""
    metrics = sorted({m for pair in RATIOS.values() for m in pair})
    value = lambda m: F.max(F.when(F.col("index") == m, F.col("value")))
    wide = long.where(F.col("index").isin(metrics)).groupBy("symbol", "quarter").agg(*[value(m).alias(m) for m in metrics])
    ratios = [safe_div(F.col(f"`{a}`"), F.col(f"`{b}`")).alias(name) for name, (a, b) in RATIOS.items()]
    return wide.select("symbol", "quarter", *ratios).dropna("all", subset=list(RATIOS))


def fundamental_price_analysis(prices_q: DataFrame, long: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Inner join of quarterly price means with one column per metric.

    Only metrics with at least one value become columns; their names (at
    most the kept metric list) are looked up with one small distinct query
    and handed to the pivot in the list's order.  Rows without any value are
    left out as well.
    """
    metrics = metrics or BUSINESS_METRICS + FINANCE_METRICS
    vals = metric_values(long)
    present = {r[0] for r in vals.select("index").distinct().collect()}
    names = [m for m in metrics if m in present]
    wide = vals.groupBy("symbol", "quarter").pivot("index", names).agg(F.first("value"))
    return prices_q.join(wide, ["symbol", "quarter"], "inner")


def correlations_with_close(prices_q: DataFrame, long: DataFrame, k: int = 8) -> DataFrame:
    """Correlation of each numeric column of the joined table with close; top k by signed value.

    Computed in long form: price columns over every joined row, each metric
    over the joined rows where it has a value.  Ties by column name; NULL
    correlations rank last, those of columns without any pair included.
    """
    vals = metric_values(long)
    keys = vals.select("symbol", "quarter").distinct()
    joined = prices_q.join(keys, ["symbol", "quarter"], "left_semi")
    price_long = joined.select(
        "close",
        F.explode(
            F.array(
                F.struct(F.lit("volume").alias("column_name"), F.col("volume").cast("double").alias("x")),
                F.struct(F.lit("daily_return").alias("column_name"), F.col("daily_return").alias("x")),
            )
        ).alias("kv"),
    ).select("close", "kv.column_name", "kv.x")
    metric_long = vals.join(prices_q.select("symbol", "quarter", "close"), ["symbol", "quarter"], "inner").select(
        "close", F.col("index").alias("column_name"), F.col("value").alias("x")
    )
    both = price_long.unionByName(metric_long).where(F.col("x").isNotNull() & F.col("close").isNotNull())
    agg = both.groupBy("column_name").agg(safe_corr("x", "close").alias("corr"), F.count(F.lit(1)).alias("pairs"))
    # Columns without a single pair are columns of the joined table all the same.
    prices = long.sparkSession.createDataFrame([("volume",), ("daily_return",)], "column_name string")
    named = prices.unionByName(vals.select(F.col("index").alias("column_name")).distinct())
    agg = named.join(agg, "column_name", "left").fillna(0, ["pairs"])
    order = [F.col("corr").desc_nulls_last(), F.col("column_name").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "column_name", "corr", "pairs"
    )


def quarter_close_trend(analysis: DataFrame) -> DataFrame:
    """Plain mean of the symbols' quarterly mean closes per quarter."""
    return analysis.groupBy("quarter").agg(F.avg("close").alias("avg_close"), F.count(F.lit(1)).alias("symbols"))


def common_symbols(prices: DataFrame, long: DataFrame) -> DataFrame:
    return prices.select("symbol").intersect(long.select("symbol"))

"""Jobs that line company statements up with quarterly price means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import fundamentals as fu
from tickwise.plans.exploration import RETURNS_CTE, with_returns
from tickwise.sources.panel import read_table


def long_statements(spark: SparkSession, folder: str) -> DataFrame:
    return fu.melt_fundamentals(read_table(spark, folder, "business_statements"), read_table(spark, folder, "finance_statements"))


def melt_fundamentals(spark, folder):
    return long_statements(spark, folder)


def quarterly_prices(spark, folder):
    return fu.quarterly_prices(with_returns(spark, folder))


def fundamental_price_analysis(spark, folder):
    return fu.fundamental_price_analysis(quarterly_prices(spark, folder), long_statements(spark, folder))


def quarter_close_trend(spark, folder):
    return fu.quarter_close_trend(fundamental_price_analysis(spark, folder))


def fundamental_correlations(spark, folder, k: int = 8):
    return fu.correlations_with_close(quarterly_prices(spark, folder), long_statements(spark, folder), k)


def financial_ratios(spark, folder):
    return fu.financial_ratios(long_statements(spark, folder))


def common_symbols(spark, folder):
    return fu.common_symbols(read_table(spark, folder, "daily_prices"), long_statements(spark, folder))


# Checking SQL: the same queries in DuckDB, tables registered as views under their names.

def _melt_sql(table: str, metrics: list[str], quarters: list[str], metric_type: str) -> str:
    names = ", ".join("'" + m.replace("'", "''") + "'" for m in metrics)
    parts = []
    for q in quarters:
        label = fu.quarter_label(q)
        parts.append(
            f"SELECT metric AS index, symbol, '{label}' AS quarter, "
            f"CASE WHEN regexp_full_match({q}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({q} AS DOUBLE) END AS value, '{metric_type}' AS metric_type "
            f"FROM {table} WHERE metric IN ({names})"
        )
    return " UNION ALL ".join(parts)


MELT_FUNDAMENTALS_SQL = (
    _melt_sql("business_statements", fu.BUSINESS_METRICS, fu.BUSINESS_QUARTERS, "business")
    + " UNION ALL "
    + _melt_sql("finance_statements", fu.FINANCE_METRICS, fu.FINANCE_QUARTERS, "finance")
)

QUARTERLY_PRICES_SQL = f"""
WITH {RETURNS_CTE}
SELECT symbol, CASE WHEN month(date) <= 3 THEN '2021-03' WHEN month(date) <= 6 THEN '2021-06' ELSE '2021-09' END AS quarter,
  avg(close) AS close, avg(volume) AS volume, avg(daily_return) AS daily_return
FROM ret GROUP BY 1, 2
"""

QUARTER_CLOSE_TREND_SQL = f"""
WITH qp AS ({QUARTERLY_PRICES_SQL}),
m AS ({MELT_FUNDAMENTALS_SQL}),
k AS (SELECT DISTINCT symbol, quarter FROM m WHERE value IS NOT NULL)
SELECT quarter, avg(close) AS avg_close, count(*) AS symbols FROM qp JOIN k USING (symbol, quarter) GROUP BY quarter
"""

FUNDAMENTAL_CORRELATIONS_SQL = f"""
WITH qp AS ({QUARTERLY_PRICES_SQL}),
m AS ({MELT_FUNDAMENTALS_SQL}),
v AS (SELECT DISTINCT symbol, quarter, index, value FROM m WHERE value IS NOT NULL),
k AS (SELECT DISTINCT symbol, quarter FROM v),
j AS (SELECT qp.* FROM qp JOIN k USING (symbol, quarter)),
l AS (
  SELECT 'volume' AS column_name, volume::DOUBLE AS x, close FROM j UNION ALL
  SELECT 'daily_return', daily_return, close FROM j UNION ALL
  SELECT index, value, close FROM v JOIN qp USING (symbol, quarter)
),
c AS (
  SELECT column_name,
    CASE WHEN regr_sxx(close, x) > 0 AND regr_syy(close, x) > 0
      THEN regr_sxy(close, x) / sqrt(regr_sxx(close, x) * regr_syy(close, x)) END AS corr,
    count(*) AS pairs
  FROM l WHERE x IS NOT NULL AND close IS NOT NULL GROUP BY column_name
)
SELECT (row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name))::INTEGER AS rank, column_name, corr, pairs
FROM c ORDER BY rank LIMIT 8
"""

FINANCIAL_RATIOS_SQL = f"""
WITH m AS (SELECT DISTINCT index, symbol, quarter, value FROM ({MELT_FUNDAMENTALS_SQL}) WHERE value IS NOT NULL),
top AS (SELECT * FROM m WHERE index IN ('Net profit', 'Liabilities', 'Cash, gold, silver and gemstones')),
base AS (SELECT * FROM m WHERE index IN ('Total assets', 'Owners’ equity') AND value <> 0),
r AS (
  SELECT symbol, quarter, top.index || ' / ' || base.index AS ratio, top.value / base.value AS x
  FROM top JOIN base USING (symbol, quarter)
)
SELECT symbol, quarter,
  max(x) FILTER (ratio = 'Net profit / Total assets') AS return_on_assets,
  max(x) FILTER (ratio = 'Net profit / Owners’ equity') AS return_on_equity,
  max(x) FILTER (ratio = 'Liabilities / Total assets') AS debt_to_assets,
  max(x) FILTER (ratio = 'Cash, gold, silver and gemstones / Total assets') AS cash_to_assets
FROM r GROUP BY symbol, quarter
HAVING count(*) FILTER (ratio NOT IN ('Liabilities / Owners’ equity', 'Cash, gold, silver and gemstones / Owners’ equity')) > 0
"""

COMMON_SYMBOLS_SQL = f"""
WITH m AS ({MELT_FUNDAMENTALS_SQL})
SELECT DISTINCT symbol FROM daily_prices WHERE symbol IN (SELECT symbol FROM m)
"""

ORACLES = {
    "melt_fundamentals": MELT_FUNDAMENTALS_SQL,
    "quarterly_prices": QUARTERLY_PRICES_SQL,
    "quarter_close_trend": QUARTER_CLOSE_TREND_SQL,
    "fundamental_correlations": FUNDAMENTAL_CORRELATIONS_SQL,
    "financial_ratios": FINANCIAL_RATIOS_SQL,
    "common_symbols": COMMON_SYMBOLS_SQL,
}

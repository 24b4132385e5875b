import pytest
from pyspark.sql import functions as F

from tickwise.plans import fundamentals
from oracle import assert_same, duck

KEYED = {
    "quarterly_prices": ["symbol", "quarter"],
    "quarter_close_trend": ["quarter"],
    "fundamental_correlations": ["rank"],
    "financial_ratios": ["symbol", "quarter"],
    "common_symbols": ["symbol"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, odd_folder, name, which):
    f = folder if which == "sf0.01" else odd_folder
    df = getattr(fundamentals, name)(spark, f)
    assert_same(df, f, fundamentals.ORACLES[name], KEYED[name], rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_melt_keeps_repeats_and_nulls(spark, folder, odd_folder, which):
    f = folder if which == "sf0.01" else odd_folder
    df = fundamentals.melt_fundamentals(spark, f)
    names, rows = duck(f, fundamentals.MELT_FUNDAMENTALS_SQL)
    got = sorted((r["index"], r["symbol"], r["quarter"], r["value"], r["metric_type"]) for r in df.collect())
    exp = sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))
    got = sorted(got, key=lambda r: tuple("" if v is None else str(v) for v in r))
    assert got == [tuple(r) for r in exp]


def test_number_parsing(spark):
    from tickwise.functions.columns import to_number

    vals = ["12", "-3", "1,234", "n/a", "", None, "1.234568E+11", " 5", "+7.5", ".5", "1e3"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_number(F.col("v"))).collect()]
    assert got == [12.0, -3.0, None, None, None, None, 1.234568e11, None, 7.5, 0.5, 1000.0]


def test_analysis_has_metric_columns(spark, folder):
    df = fundamentals.fundamental_price_analysis(spark, folder)
    assert {"symbol", "quarter", "close", "volume", "daily_return", "Net profit", "Total assets"} <= set(df.columns)
    assert df.count() > 0

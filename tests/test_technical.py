import pytest

from tickwise.plans import technical
from oracle import assert_same

KEYED = {
    "trend_summary": ["symbol"],
    "returns": ["symbol", "date"],
    "moving_averages": ["symbol", "date"],
    "momentum": ["symbol", "date"],
    "bollinger_bands": ["symbol", "date"],
    "ema_recursive": ["symbol", "date"],
    "rsi_simple": ["symbol", "date"],
    "trailing_period_bars": ["symbol", "date"],
    "recent_candles": ["symbol", "date"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_matches_sql(spark, folder, name):
    df = getattr(technical, name)(spark, folder)
    assert_same(df, folder, technical.ORACLES[name], KEYED[name], rel=1e-7, abs_=1e-7)


@pytest.mark.parametrize("name", sorted(KEYED))
def test_odd_rows_match_sql(spark, odd_folder, name):
    df = getattr(technical, name)(spark, odd_folder)
    assert_same(df, odd_folder, technical.ORACLES[name], KEYED[name], rel=1e-7, abs_=1e-7)


def test_dashboard_matches_sql(spark, folder, odd_folder):
    from tickwise.plans import dashboard

    for f in (folder, odd_folder):
        df = dashboard.report(__import__("tickwise.sources.panel", fromlist=["x"]).load_base_panel(spark, f), "1m")
        assert_same(df, f, dashboard.DASHBOARD_REPORT_SQL, ["symbol", "date"], rel=1e-7, abs_=1e-7)


def test_dashboard_export_holds_every_row(spark, folder):
    import tempfile

    from tickwise.plans import dashboard

    out_dir = tempfile.mkdtemp(prefix="dashboard-") + "/report"
    df = dashboard.dashboard_report(spark, folder, "all", out_dir=out_dir)
    back = spark.read.option("header", True).csv(out_dir)
    assert back.columns == df.columns
    assert back.count() == df.count() > 0

import pytest

from tickwise.plans import exploration
from oracle import assert_same

KEYED = {
    "describe_columns": ["column_name"],
    "panel_overview": [],
    "symbol_row_counts": ["symbol"],
    "avg_volume_by_symbol": ["symbol"],
    "monthly_means": ["month_end"],
    "extreme_returns": ["symbol", "date"],
    "up_down_by_label": ["symbol"],
    "up_down_by_sign": ["symbol"],
    "weekday_seasonality": ["weekday"],
    "monthly_seasonality": ["month"],
    "return_distribution": [],
    "lag_regression": ["symbol"],
    "return_box_stats": ["symbol"],
    "list_symbols": ["symbol"],
    "null_counts": ["column_name"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_matches_sql(spark, folder, name):
    df = getattr(exploration, name)(spark, folder)
    assert_same(df, folder, exploration.ORACLES[name], KEYED[name], rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("name", sorted(KEYED))
def test_odd_rows_match_sql(spark, odd_folder, name):
    df = getattr(exploration, name)(spark, odd_folder)
    assert_same(df, odd_folder, exploration.ORACLES[name], KEYED[name], rel=1e-7, abs_=1e-9)

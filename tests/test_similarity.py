"""Closest peers against correlations taken pair by pair."""

import numpy as np
import pandas as pd
import pytest

from tickwise.operators import similarity
from tickwise.plans import exploration


def plain_peers(moves: pd.DataFrame, top: int, least: int):
    """The same table from a date by symbol frame, one pair at a time."""
    out = {}
    for a in moves:
        found = []
        for b in moves.columns.drop(a):
            both = moves[[a, b]].dropna()
            if len(both) >= least and (both.nunique() > 1).all():
                found.append((-round(np.corrcoef(both[a], both[b])[0, 1], 9), b, len(both)))
        out |= {(a, rank): (b, -r, n) for rank, (r, b, n) in enumerate(sorted(found)[:top], 1)}
    return out


def check(got, moves, top, least):
    want = plain_peers(moves, top, least)
    assert {(r[0], r.rank): (r.peer, pytest.approx(r["corr"], abs=1e-8), r.common_days) for r in got.collect()} == want


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_matches_pairs_of_the_panel(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = exploration.with_returns(spark, folder).select("symbol", "date", "daily_return").toPandas()
    moves = rows.pivot(index="date", columns="symbol", values="daily_return")
    check(exploration.similar_symbols(spark, folder), moves, 10, 252)


def test_many_blocks_copies_and_constant_series(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 5)
    rng = np.random.default_rng(3)
    moves = pd.DataFrame(rng.normal(size=(40, 17)) + rng.normal(size=(40, 1)), columns=[f"s{i:02}" for i in range(17)])
    moves = moves.mask(rng.random(moves.shape) < 0.2)
    moves["s03"] = moves["s08"] = moves["s15"]  # equal series tie with every other
    moves["s04"] = 0.1  # never moves
    moves.loc[:30, "s05"] = 7.0  # moves on few dates only
    moves["s06"] = moves["s06"].where(moves.index < 12)  # too short
    moves.index = pd.date_range("2021-01-01", periods=40).date
    long = moves.rename_axis("date").reset_index().melt("date", var_name="name", value_name="x").dropna()
    check(similarity.similar_series(spark.createDataFrame(long), "x", 4, 20, key="name"), moves, 4, 20)


def test_no_series(spark):
    empty = spark.createDataFrame([], "symbol string, date date, x double")
    assert similarity.similar_series(empty, "x").count() == 0


def test_series_are_not_copied_for_each_pair_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 2)
    rows = spark.range(60).selectExpr("concat('s', id % 6) name", "date_add(date'2021-01-01', cast(id div 6 as int)) date", "sin(id * id) x")
    plan = similarity.similar_series(rows, "x", 2, 5, key="name")._jdf.queryExecution().executedPlan().toString()
    # Only the closest peers are shuffled, to be ranked.
    assert plan.count("Exchange hashpartitioning") == 1

import numpy as np
import pytest

from tickwise.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_with_refinement(spark):
    # Heavy tail and ties, with a tiny "small" so the refinement passes run.
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(size=3000), rng.standard_cauchy(size=500) * 100, np.full(400, 0.25)])
    groups = np.where(np.arange(len(vals)) % 3 == 0, "a", "b")
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, vals)], "g string, v double")
    qs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, "v", qs, ["g"], buckets=8, small=50).collect()}
    for g in ("a", "b"):
        x = vals[groups == g]
        for q in qs:
            assert got[(g, q)] == pytest.approx(float(np.quantile(x, q)), rel=1e-12, abs=1e-12)


def test_single_value_and_constant_groups(spark):
    df = spark.createDataFrame([("one", 3.0)] + [("flat", 2.0)] * 50 + [("nulls", None)], "g string, v double")
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, "v", [0.25, 0.5], ["g"], small=5).collect()}
    assert got == {("one", 0.25): 3.0, ("one", 0.5): 3.0, ("flat", 0.25): 2.0, ("flat", 0.5): 2.0}


def test_hot_value_at_the_rank_boundary(spark):
    # A third of the rows hold one value; some quantiles fall on the last copy
    # of it and the next value up, others inside the run of copies.
    rng = np.random.default_rng(5)
    vals = np.concatenate([np.zeros(600), rng.uniform(1, 2, size=900), -rng.uniform(1, 2, size=300)])
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    n = len(vals)
    qs = [299.5 / (n - 1), 899.5 / (n - 1), 0.1, 0.33, 0.4, 0.5, 0.9]
    got = {r.q: r.value for r in exact_quantiles(df, "v", qs, ["g"], buckets=4, small=10).collect()}
    for q in qs:
        assert got[q] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)
    ungrouped = {r.q: r.value for r in exact_quantiles(df, "v", qs, buckets=4, small=10).collect()}
    assert ungrouped == got

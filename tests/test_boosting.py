"""Choosing the number of boosting rounds, short panels, and the published set of models.

All rows are made up for the tests.
"""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickwise.plans import modelling
from tickwise.plans.features import FEATURES
from tickwise.sources.panel import load_base_panel

DAY = datetime.date(2020, 1, 1)


@pytest.fixture(scope="module")
def short_panel(spark, tmp_path_factory):
    """Two symbols of 70 and 60 bars: 30 feature rows, too few for a fold."""
    folder, rng, rows = tmp_path_factory.mktemp("short"), np.random.default_rng(2), []
    for symbol, n in (("AAA1", 70), ("BBB2", 60), ("CCC3", 49)):
        price = 20.0
        for i in range(n):
            price = round(price * (1 + rng.normal(0, 0.02)), 2)
            rows.append((DAY + datetime.timedelta(days=i), symbol, price, price + 0.5, price - 0.5, price, 1000 + i))
    schema = "date date, symbol string, open double, high double, low double, close double, volume long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/daily_prices.parquet")
    return str(folder)


def test_short_panels_learn_from_their_first_rows(spark, short_panel):
    features = modelling.features_once(spark, short_panel)
    (fold,) = modelling.walk_folds(features)
    assert (fold.number, fold.train_rows, fold.rows.count()) == (1, 24, 6)
    assert fold.train.agg(F.max("date")).first()[0] <= fold.rows.agg(F.min("date")).first()[0]
    assert modelling.walk_folds(features.limit(0)) == []

"""Versions of vendor bars and the refreshed price panel, against plain loops and SQL."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from oracle import duck
from test_ingest import HISTORY_SQL, nn
from tickwise.sources import vendor

ROWS_SQL = HISTORY_SQL.split("r AS (")[0].rstrip().rstrip(",") + """
SELECT ticker, date, fetched_at, batch_id, close, volume, open, high, low FROM k"""

REFRESH_SQL = f"""
WITH v AS (SELECT ticker AS symbol, date, open, high, low, close, volume FROM ({HISTORY_SQL})
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL),
p AS (SELECT DISTINCT symbol, date, {nn('open')} AS open, {nn('high')} AS high, {nn('low')} AS low, {nn('close')} AS close, volume FROM daily_prices)
SELECT symbol, date, v.open, v.high, v.low, v.close, v.volume,
  CASE WHEN p.symbol IS NULL THEN 'new'
    WHEN (v.open, v.high, v.low, v.close, v.volume) IS NOT DISTINCT FROM (p.open, p.high, p.low, p.close, p.volume) THEN 'same'
    ELSE 'revised' END AS change
FROM v LEFT JOIN p USING (symbol, date)
UNION ALL SELECT symbol, date, open, high, low, close, volume, 'kept' FROM p ANTI JOIN v USING (symbol, date)
"""


def plain_versions(folder):
    """Walk through the downloads of each bar in order and note every change."""
    lowest = lambda values: tuple((v is not None, v or 0) for v in values)
    rows = sorted(duck(folder, ROWS_SQL)[1], key=lambda r: (*r[:4], lowest(r[4:])))
    for (ticker, date), bar in groupby(rows, key=lambda r: r[:2]):
        found = []
        for _, download in groupby(bar, key=lambda r: r[2:4]):
            *_, (_, _, at, _, close, volume, open_, high, low) = download
            values = (open_, high, low, close, volume)
            if not found or found[-1][0] != values:
                found.append((values, at))
        ends = [at for _, at in found[1:]] + [None]
        for version, ((values, at), end) in enumerate(zip(found, ends), 1):
            yield (ticker, date, version, *values, at, end)


def test_bars_as_they_stood(spark):
    rows = [("A", "2021-01-04", close, 1, day) for day, close in enumerate([10.0, 10.0, 11.0, 10.0], 1)]
    raw = spark.createDataFrame(rows, "ticker string, date string, close double, volume long, batch_id long").select(
        "*", *[F.col("close").alias(c) for c in ("open", "high", "low", "adj_close")],
        F.expr("timestamp_ntz'2021-02-01' + make_dt_interval(batch_id)").alias("fetched_at"),
    )
    revisions = vendor.bar_revisions(vendor.bar_candidates(raw))
    assert [r.close for r in revisions.orderBy("version").collect()] == [10, 11, 10]
    at = lambda day: [r.close for r in vendor.bars_known_at(revisions, F.expr(f"timestamp_ntz'2021-02-0{day}'")).collect()]
    assert [at(day) for day in (1, 2, 3, 4, 5, 6)] == [[], [10], [10], [11], [10], [10]]

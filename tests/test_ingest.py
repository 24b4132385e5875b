import os
import tempfile

import pytest

PARSE = "regexp_full_match(coalesce(date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')"
DATE = f"CASE WHEN {PARSE} THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END"


def nn(c):
    # NaN is detected by its text form: DuckDB can prune isnan() filters on
    # Parquet statistics that leave NaN out.
    return f"CASE WHEN {c}::VARCHAR IN ('nan', '-nan') THEN NULL ELSE {c} END"


CLEAN_SQL = f"""
SELECT {DATE} AS date, {nn('open')} AS open, {nn('high')} AS high, {nn('low')} AS low, {nn('close')} AS close,
  {nn('adj_close')} AS adj_close, volume, ticker
FROM vendor_bars WHERE close IS NOT NULL AND close::VARCHAR NOT IN ('nan', '-nan') AND volume IS NOT NULL
"""


HISTORY_SQL = f"""
WITH c AS (
  SELECT ticker, {DATE} AS date, {nn('open')} AS open, {nn('high')} AS high, {nn('low')} AS low, {nn('close')} AS close,
    {nn('adj_close')} AS adj_close, volume, batch_id, fetched_at
  FROM vendor_bars
),
k AS (SELECT * FROM c WHERE date IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, batch_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
    high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS n FROM k)
SELECT ticker, date, open, high, low, close, adj_close, volume, batch_id, fetched_at FROM r WHERE n = 1
"""

FAILED_SQL = """
SELECT request_id, ticker, period, requested_at FROM ingest_requests
WHERE request_id NOT IN (SELECT batch_id FROM vendor_bars WHERE batch_id IS NOT NULL)
"""


def multiset(rows):
    out = {}
    for r in rows:
        k = tuple(r)
        out[k] = out.get(k, 0) + 1
    return out


def norm(v):
    return None if v is None else (round(v, 9) if isinstance(v, float) else v)


def test_vendor_dates_parse_strictly(spark):
    vals = ["2021-03-01", "2021-03-01 00:00:00", "2019-02-30", "0000-00-00", "", "NaT", "null", None, "2021-3-1", "2021-03-01 10:00:00"]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    from tickwise.functions.columns import parse_vendor_date

    got = [r[0] for r in df.select(parse_vendor_date("d")).collect()]
    assert [None if g is None else g.isoformat() for g in got] == ["2021-03-01", "2021-03-01"] + [None] * 8

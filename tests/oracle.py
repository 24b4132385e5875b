"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["daily_prices", "vendor_bars", "business_statements", "finance_statements", "forecast_grid", "ingest_requests"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def assert_same(df, folder: str, sql: str, keys: list[str], rel=1e-9, abs_=1e-9):
    cols = df.columns
    names, rows = duck(folder, sql)
    assert names == cols, f"columns differ: {names} vs {cols}"
    got = [r.asDict(recursive=True) for r in df.collect()]
    exp = [dict(zip(names, r)) for r in rows]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} duckdb {len(exp)}"

    def key(r):
        return tuple(str(_norm(r[k])) for k in keys)

    gi = {key(r): r for r in got}
    ei = {key(r): r for r in exp}
    assert len(gi) == len(got), "spark keys not unique"
    assert gi.keys() == ei.keys(), f"keys differ: {sorted(set(gi) ^ set(ei))[:5]}"
    bad = []
    for k, e in ei.items():
        g = gi[k]
        for c in cols:
            if not close(g[c], e[c], rel, abs_):
                bad.append((k, c, g[c], e[c]))
    assert not bad, f"{len(bad)} values differ, first: {bad[:5]}"

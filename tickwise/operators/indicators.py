"""Technical indicators on a panel of daily series.

Every function takes a panel with one row per (key, date) - by default
``symbol`` and ``date`` - and returns it with indicator columns added.
Windows count rows (trading days), never calendar time, and never mix
symbols: they are all ``Window.partitionBy(key).orderBy(date)``, so a chain
of indicators shares one hash partitioning and needs a single exchange.
Recursive averages go through :mod:`tickwise.operators.recurrence`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import above, flag, safe_div
from tickwise.operators.recurrence import RN, Smooth, smooth

KEY = "symbol"
ORDER = "date"


Order = str | tuple[str, ...]


def order_cols(order: Order) -> list[str]:
    """An ordering given as one column or as several (for example block, date)."""
    return [order] if isinstance(order, str) else list(order)


def series(key: str = KEY, order: Order = ORDER) -> Window:
    return Window.partitionBy(key).orderBy(*order_cols(order))


def trailing(n: int, key: str = KEY, order: Order = ORDER) -> Window:
    """The current row and the n-1 rows before it."""
    return series(key, order).rowsBetween(1 - n, 0)


def full(agg, x: Column, n: int, key: str = KEY, order: str = ORDER) -> Column:
    """agg(x) over the last n rows, NULL unless all n values are present."""
    w = trailing(n, key, order)
    return F.when(F.count(x).over(w) == n, agg(x).over(w))


def ensure_rn(df: DataFrame, key: str = KEY, order: Order = ORDER) -> DataFrame:
    if RN in df.columns:
        return df
    return df.withColumn(RN, F.row_number().over(series(key, order)))


def prev(c: str | Column, n: int = 1, key: str = KEY, order: str = ORDER) -> Column:
    return F.lag(c, n).over(series(key, order))


def daily_return_col(key: str = KEY, order: str = ORDER) -> Column:
    """close / previous close - 1; NULL on the first row and after a zero close."""
    return safe_div(F.col("close"), prev("close", 1, key, order)) - F.lit(1.0)


def _smooth(df: DataFrame, specs: list[Smooth], key: str, order: Order, block: int | None) -> DataFrame:
    """Run recurrences; with ``block`` all of them share that block length and its columns."""
    if block is None:
        return smooth(df, specs, [key], order_cols(order))
    return smooth(df, specs, [key], order_cols(order), size=block, keep_blocks=True)


@dataclass
class Part:
    """One smoothing pass of a recursive indicator.

    ``prepare`` and ``finish`` are column steps applied in order before and
    after the pass; ``temp`` names helper columns dropped after ``finish``.
    Parts of different indicators can share one pass (:func:`run_parts`),
    which saves the pass's three window layers for every indicator added.
    """

    specs: list[Smooth]
    prepare: list[dict[str, Column]] = field(default_factory=list)
    finish: list[dict[str, Column]] = field(default_factory=list)
    temp: list[str] = field(default_factory=list)


def run_parts(
    df: DataFrame,
    parts: list[Part],
    key: str = KEY,
    order: Order = ORDER,
    block: int | None = None,
    smoother: Callable[[DataFrame, list[Smooth]], DataFrame] | None = None,
) -> DataFrame:
    """Prepare every part, smooth all their recurrences in one pass, then finish them.

    ``smoother`` takes the place of the usual pass, for series held in segments.
    """
    for p in parts:
        for step in p.prepare:
            df = df.withColumns(step)
    specs = [s for p in parts for s in p.specs]
    df = smoother(df, specs) if smoother else _smooth(df, specs, key, order, block)
    for p in parts:
        for step in p.finish:
            df = df.withColumns(step)
    return df.drop(*[c for p in parts for c in p.temp])


# ---------------------------------------------------------------- averages


def moving_averages(df, sizes=(5, 10, 20, 50), prefix="sma_", col="close", key=KEY, order=ORDER):
    """Mean of the last n values, NULL before row n."""
    return df.withColumns({f"{prefix}{n}": full(F.avg, F.col(col), n, key, order) for n in sizes})


def partial_moving_averages(df, sizes=(5, 20), prefix="ma_", col="close", key=KEY, order=ORDER):
    """Mean of whatever values exist among the last n rows, from row 1."""
    return df.withColumns({f"{prefix}{n}": F.avg(col).over(trailing(n, key, order)) for n in sizes})


def _alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def recursive_ema_spec(name: str, x: Column, span: float, rn: str = RN) -> Smooth:
    """y[1] = x[1], y[k] = (1-a) y[k-1] + a x[k] with a = 2/(span+1)."""
    a = _alpha(span)
    return Smooth(name, F.when(F.col(rn) == 1, x).otherwise(x * F.lit(a)), 1.0 - a)


def ema_recursive_part(spans=(12, 26), prefix="ema_", col="close", mask=True) -> Part:
    specs = [recursive_ema_spec(f"_r{prefix}{s}", F.col(col), s) for s in spans]
    out = {}
    for s in spans:
        y = F.col(f"_r{prefix}{s}")
        out[f"{prefix}{s}"] = F.when(F.col(RN) >= s, y) if mask else y
    return Part(specs, finish=[out], temp=[f"_r{prefix}{s}" for s in spans])


def ema_recursive(df, spans=(12, 26), prefix="ema_", col="close", mask=True, key=KEY, order=ORDER, block=None):
    """Recursive EMA; with ``mask`` shown only from row ``span`` on."""
    df = ensure_rn(df, key, order)
    return run_parts(df, [ema_recursive_part(spans, prefix, col, mask)], key, order, block)


def ema_adjusted_part(spans=(12, 26), prefix="ema_", col="close") -> Part:
    specs = [Smooth(f"_n{prefix}{s}", F.col(col), 1.0 - _alpha(s)) for s in spans]
    out = {}
    for s in spans:
        b = 1.0 - _alpha(s)
        den = (F.lit(1.0) - F.pow(F.lit(b), F.col(RN).cast("double"))) / F.lit(1.0 - b)
        out[f"{prefix}{s}"] = F.col(f"_n{prefix}{s}") / den
    return Part(specs, finish=[out], temp=[f"_n{prefix}{s}" for s in spans])


def ema_adjusted(df, spans=(12, 26), prefix="ema_", col="close", key=KEY, order=ORDER, block=None):
    """Bias-adjusted EMA: sum b^i x[k-i] / sum b^i over the rows so far."""
    df = ensure_rn(df, key, order)
    return run_parts(df, [ema_adjusted_part(spans, prefix, col)], key, order, block)


# --------------------------------------------------------------------- RSI


def _change(key, order):
    return F.coalesce(F.col("close") - prev("close", 1, key, order), F.lit(0.0))


def rsi_wilder_part(periods=(14, 21), prefix="rsi_", key=KEY, order=ORDER) -> Part:
    gain = F.greatest(F.col("_chg"), F.lit(0.0))
    loss = F.greatest(-F.col("_chg"), F.lit(0.0))
    specs = []
    for n in periods:
        specs += [Smooth(f"_g{n}", gain / F.lit(float(n)), (n - 1.0) / n), Smooth(f"_l{n}", loss / F.lit(float(n)), (n - 1.0) / n)]
    out = {}
    for n in periods:
        g, l = F.col(f"_g{n}"), F.col(f"_l{n}")
        value = F.when(l == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l))
        out[f"{prefix}{n}"] = F.when(F.col(RN) >= n, value)
    temp = [c for n in periods for c in (f"_g{n}", f"_l{n}")] + ["_chg"]
    return Part(specs, prepare=[{"_chg": _change(key, order)}], finish=[out], temp=temp)


def rsi_wilder(df, periods=(14, 21), prefix="rsi_", key=KEY, order=ORDER, block=None):
    """Wilder RSI: gains and losses smoothed with factor (n-1)/n from zero.

    100 - 100/(1 + G/L), 100 when L is 0; NULL before row n.
    """
    df = ensure_rn(df, key, order)
    return run_parts(df, [rsi_wilder_part(periods, prefix, key, order)], key, order, block)


def rsi_simple(df, n=14, name="rsi_14", key=KEY, order=ORDER):
    """RSI from plain n-row means of gains and losses (row 1 counts as 0).

    100 G / (G + L): 100 when only L is 0, NULL when both are 0 or before row n.
    """
    df = ensure_rn(df, key, order).withColumn("_chg", _change(key, order))
    w = trailing(n, key, order)
    g = F.avg(F.greatest(F.col("_chg"), F.lit(0.0))).over(w)
    l = F.avg(F.greatest(-F.col("_chg"), F.lit(0.0))).over(w)
    df = df.withColumns({"_g": g, "_l": l})
    value = safe_div(F.lit(100.0) * F.col("_g"), F.col("_g") + F.col("_l"))
    return df.withColumn(name, F.when(F.col(RN) >= n, value)).drop("_chg", "_g", "_l")


# -------------------------------------------------------------------- MACD


def macd_seeded_parts(fast=12, slow=26, signal=9) -> tuple[Part, Part]:
    """The two passes of :func:`macd_seeded`: the averages, then the signal."""
    first = Part(
        [recursive_ema_spec("_ef", F.col("close"), fast), recursive_ema_spec("_es", F.col("close"), slow)],
        finish=[{"macd": F.when(F.col(RN) >= slow, F.col("_ef") - F.col("_es"))}],
    )
    a = _alpha(signal)
    u = F.when(F.col(RN) == slow, F.col("macd")).when(F.col(RN) > slow, F.col("macd") * F.lit(a)).otherwise(F.lit(0.0))
    shown = F.col(RN) >= slow + signal - 1
    second = Part(
        [Smooth("_sig", u, 1.0 - a)],
        finish=[{"macd_signal": F.when(shown, F.col("_sig")), "macd_diff": F.when(shown, F.col("macd") - F.col("_sig"))}],
        temp=["_ef", "_es", "_sig"],
    )
    return first, second


def macd_seeded(df, fast=12, slow=26, signal=9, key=KEY, order=ORDER, block=None):
    """MACD of recursive averages, masked during warm-up.

    Line from row ``slow``; the signal is a recursive average of the line
    seeded on row ``slow`` and shown from row ``slow + signal - 1``.
    """
    df = ensure_rn(df, key, order)
    first, second = macd_seeded_parts(fast, slow, signal)
    df = run_parts(df, [first], key, order, block)
    return run_parts(df, [second], key, order, block)


def macd_from_start(df, fast=12, slow=26, signal=9, names=("macd", "macd_signal", "macd_hist"), key=KEY, order=ORDER, block=None):
    """MACD of recursive averages defined from row 1, signal seeded on row 1."""
    df = ensure_rn(df, key, order)
    df = _smooth(df, [recursive_ema_spec("_ef", F.col("close"), fast), recursive_ema_spec("_es", F.col("close"), slow)], key, order, block)
    line, sig, hist = names
    df = df.withColumn(line, F.col("_ef") - F.col("_es"))
    df = _smooth(df, [recursive_ema_spec("_sig", F.col(line), signal)], key, order, block)
    return df.withColumns({sig: F.col("_sig"), hist: F.col(line) - F.col("_sig")}).drop("_ef", "_es", "_sig")


def macd_adjusted(df, fast=12, slow=26, signal=9, key=KEY, order=ORDER, block=None):
    """MACD of bias-adjusted averages; line, signal and histogram from row 1."""
    df = ema_adjusted(df, (fast, slow), prefix="_a", key=key, order=order, block=block)
    df = df.withColumn("macd", F.col(f"_a{fast}") - F.col(f"_a{slow}"))
    df = ema_adjusted(df, (signal,), prefix="_s", col="macd", key=key, order=order, block=block)
    return df.withColumns({"macd_signal": F.col(f"_s{signal}"), "macd_hist": F.col("macd") - F.col(f"_s{signal}")}).drop(
        f"_a{fast}", f"_a{slow}", f"_s{signal}"
    )


# ------------------------------------------------------------ bands, ranges


def bollinger(df, n=20, k=2.0, names=("bb_high", "bb_mid", "bb_low", "bb_width"), key=KEY, order=ORDER):
    """Mean of the last n closes +- k population deviations; width in percent."""
    hi, mid, lo, width = names
    m = full(F.avg, F.col("close"), n, key, order)
    sd = full(F.stddev_pop, F.col("close"), n, key, order)
    df = df.withColumns({mid: m, "_sd": sd})
    df = df.withColumns({hi: F.col(mid) + F.lit(k) * F.col("_sd"), lo: F.col(mid) - F.lit(k) * F.col("_sd")})
    if width:
        df = df.withColumn(width, safe_div(F.lit(100.0) * (F.col(hi) - F.col(lo)), F.col(mid)))
    return df.drop("_sd")


def stochastic(df, n=14, d=3, key=KEY, order=ORDER):
    """%K = 100 (close - lowest low) / (highest high - lowest low); %D its d-row mean."""
    df = ensure_rn(df, key, order)
    w = trailing(n, key, order)
    df = df.withColumns({"_lo": F.min("low").over(w), "_hi": F.max("high").over(w)})
    k = safe_div(F.lit(100.0) * (F.col("close") - F.col("_lo")), F.col("_hi") - F.col("_lo"))
    df = df.withColumn("stoch_k", F.when((F.col(RN) >= n) & (F.col("_hi") != F.col("_lo")), k))
    df = df.withColumn("stoch_d", full(F.avg, F.col("stoch_k"), d, key, order))
    return df.drop("_lo", "_hi")


def adx_parts(n=14, name="adx", key=KEY, order=ORDER) -> tuple[Part, Part]:
    """The two passes of :func:`adx`: the Wilder sums, then the ADX itself."""
    pc, ph, pl = prev("close", 1, key, order), prev("high", 1, key, order), prev("low", 1, key, order)
    up = F.col("high") - ph
    down = pl - F.col("low")
    moves = {
        "_tr": F.coalesce(F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc), F.lit(0.0)),
        "_pdm": F.coalesce(F.when((up > down) & (up > 0), up).otherwise(F.lit(0.0)), F.lit(0.0)),
        "_mdm": F.coalesce(F.when((down > up) & (down > 0), down).otherwise(F.lit(0.0)), F.lit(0.0)),
    }
    from_row_2 = {c: F.when(F.col(RN) >= 2, F.col(c)).otherwise(F.lit(0.0)) for c in ("_tr", "_pdm", "_mdm")}
    seed_w = trailing(n, key, order)
    b = (n - 1.0) / n

    def seeded(c):
        return F.when(F.col(RN) == n + 1, F.sum(c).over(seed_w)).when(F.col(RN) > n + 1, F.col(c)).otherwise(F.lit(0.0))

    pdi = F.coalesce(safe_div(F.lit(100.0) * F.col("_sp"), F.col("_str")), F.lit(0.0))
    mdi = F.coalesce(safe_div(F.lit(100.0) * F.col("_sm"), F.col("_str")), F.lit(0.0))
    dx = F.coalesce(safe_div(F.lit(100.0) * F.abs(F.col("_pdi") - F.col("_mdi")), F.col("_pdi") + F.col("_mdi")), F.lit(0.0))
    first = Part(
        [Smooth("_str", seeded("_tr"), b), Smooth("_sp", seeded("_pdm"), b), Smooth("_sm", seeded("_mdm"), b)],
        prepare=[moves, from_row_2],
        finish=[{"_pdi": pdi, "_mdi": mdi}, {"_dx": F.when(F.col(RN) >= n + 1, dx).otherwise(F.lit(0.0))}],
    )
    u = (
        F.when(F.col(RN) == 2 * n, F.avg("_dx").over(seed_w))
        .when(F.col(RN) > 2 * n, F.col("_dx") / F.lit(float(n)))
        .otherwise(F.lit(0.0))
    )
    second = Part(
        [Smooth("_adx", u, b)],
        finish=[{name: F.when(F.col(RN) >= 2 * n, F.col("_adx")).otherwise(F.lit(0.0))}],
        temp=["_tr", "_pdm", "_mdm", "_str", "_sp", "_sm", "_pdi", "_mdi", "_dx", "_adx"],
    )
    return first, second


def adx(df, n=14, name="adx", key=KEY, order=ORDER, block=None):
    """Wilder's average directional index, 0 during the 2n-1 warm-up rows.

    True range and directional moves from row 2; their Wilder sums are
    seeded on row n+1 with the plain sum of rows 2..n+1; ADX is seeded on
    row 2n with the mean DX of rows n+1..2n.
    """
    df = ensure_rn(df, key, order)
    first, second = adx_parts(n, name, key, order)
    df = run_parts(df, [first], key, order, block)
    return run_parts(df, [second], key, order, block)


# ------------------------------------------------ returns, volume, momentum


def returns(df, key=KEY, order=ORDER):
    """Simple and log returns against the previous trading row of the symbol."""
    ratio = safe_div(F.col("close"), prev("close", 1, key, order))
    return df.withColumns(
        {"daily_return": ratio - F.lit(1.0), "log_return": F.when(ratio > 0, F.log(ratio))}
    )


def rolling_volatility(df, sizes=(10, 20, 30), ret="daily_return", prefix="volatility_", key=KEY, order=ORDER):
    """Sample deviation of the last n returns, NULL unless all n are present."""
    if ret not in df.columns:
        df = df.withColumn(ret, daily_return_col(key, order))
    return df.withColumns({f"{prefix}{n}": full(F.stddev_samp, F.col(ret), n, key, order) for n in sizes})


def volume_features(df, n=10, key=KEY, order=ORDER):
    """n-row mean volume (current row included) and volume divided by it."""
    df = df.withColumn(f"volume_ma_{n}", full(F.avg, F.col("volume").cast("double"), n, key, order))
    return df.withColumn("volume_ratio", safe_div(F.col("volume").cast("double"), F.col(f"volume_ma_{n}")))


def momentum(df, sizes=(5, 10), key=KEY, order=ORDER):
    """close minus the close n rows earlier."""
    return df.withColumns({f"momentum_{n}": F.col("close") - prev("close", n, key, order) for n in sizes})


def ma_cross_state(df, fast=10, slow=20, name="ma_cross", key=KEY, order=ORDER):
    """1 while the fast mean is above the slow mean, else 0 (warm-up too)."""
    f = full(F.avg, F.col("close"), fast, key, order)
    s = full(F.avg, F.col("close"), slow, key, order)
    return df.withColumn(name, flag(above(f, s)))


def price_features(df):
    return df.withColumns(
        {
            "price_range": F.col("high") - F.col("low"),
            "price_change": F.col("close") - F.col("open"),
            "high_low_ratio": safe_div(F.col("high"), F.col("low")),
        }
    )


def candle_geometry(df):
    return df.withColumns(
        {
            "candle_body": F.col("close") - F.col("open"),
            "upper_shadow": F.col("high") - F.greatest("open", "close"),
            "lower_shadow": F.least("open", "close") - F.col("low"),
        }
    )


def advanced_features(df, key=KEY, order=ORDER):
    """The twelve price, return, volatility, volume and momentum features."""
    df = price_features(df)
    df = returns(df, key, order)
    df = rolling_volatility(df, (10, 30), key=key, order=order)
    df = volume_features(df, 10, key, order)
    df = momentum(df, (5, 10), key, order)
    return ma_cross_state(df, 10, 20, key=key, order=order)


def forward_labels(df, h=1, key=KEY, order=ORDER):
    """label_up_down = close h rows ahead is higher; target_return in percent."""
    ahead = F.lead("close", h).over(series(key, order))
    df = df.withColumn("_ahead", ahead)
    return df.withColumns(
        {
            "label_up_down": flag(F.col("_ahead") > F.col("close")),
            "target_return": F.lit(100.0) * (safe_div(F.col("_ahead"), F.col("close")) - F.lit(1.0)),
        }
    ).drop("_ahead")


def rebased_close(df, base=100.0, key=KEY, order=ORDER):
    first = F.first("close").over(series(key, order).rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn("rebased", safe_div(F.lit(base) * F.col("close"), first))


def cumulative_growth(df, ret="daily_return", key=KEY, order=ORDER):
    """Running product of 1 + return over non-null returns; NULL on null-return rows."""
    run = series(key, order).rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(F.when(F.col(ret).isNotNull(), F.lit(1.0) + F.col(ret))).over(run)
    return df.withColumn("growth", F.when(F.col(ret).isNotNull(), growth))


def technical_enrichment(df, key=KEY, order=ORDER):
    """Return, range, candle geometry, direction flags and short partial means."""
    df = df.withColumn("daily_return", daily_return_col(key, order))
    df = df.withColumn("price_range", F.col("high") - F.col("low"))
    df = candle_geometry(df)
    df = df.withColumns(
        {"intraday_up": flag(F.col("close") > F.col("open")), "return_up": flag(F.col("daily_return") > 0)}
    )
    return partial_moving_averages(df, (5, 20), "ma_", key=key, order=order)

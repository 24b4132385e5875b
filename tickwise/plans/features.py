"""The modelling feature table: 35 numeric features and next-day labels per bar.

One plan over the symbol-partitioned base panel: rolling windows first (they
share the (symbol, date) sort), then the recursive averages, then labels.
Rows before each symbol's 50th (warm-up of the 50-row average) and each
symbol's last row (no next-day label) are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.operators.recurrence import RN, block_size
from tickwise.sources.panel import load_base_panel

RAW_FEATURES = ["open", "high", "low", "close", "volume"]
DERIVED_FEATURES = [
    "sma_5", "sma_10", "sma_20", "sma_50", "ema_12", "ema_26", "rsi_14", "rsi_21",
    "macd", "macd_signal", "macd_diff", "bb_high", "bb_mid", "bb_low", "bb_width",
    "stoch_k", "stoch_d", "adx", "price_range", "price_change", "high_low_ratio",
    "daily_return", "log_return", "volatility_10", "volatility_30", "volume_ma_10",
    "volume_ratio", "momentum_5", "momentum_10", "ma_cross",
]
FEATURES = RAW_FEATURES + DERIVED_FEATURES
LABELS = ["label_up_down", "target_return"]
FEATURE_TABLE_COLUMNS = ["date", "symbol", *RAW_FEATURES, *DERIVED_FEATURES, *LABELS]
WARM_UP = 50
# Smoothing factors of the recursive features: EMA 12 and 26, Wilder 14 and
# 21, MACD signal 9; they share one block length.
FACTORS = [11 / 13, 25 / 27, 13 / 14, 20 / 21, 0.8]


def build_features(base: DataFrame, warm_up: int = WARM_UP, newest: bool = False) -> DataFrame:
    """Feature rows of a base panel: rows warm_up..n-1 of each symbol, 39 columns.

    With ``newest``, only each symbol's last row, which has no next-day label yet.

    After the row number, every window is ordered by (block, date) and every
    recurrence shares one block length, so the whole chain sorts each
    symbol's rows twice and shuffles by symbol once; the recursive features
    need two smoothing passes of three window layers each.
    """
    df = ind.ensure_rn(base)
    df = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    size = block_size(FACTORS)
    blk = f"_blk_{size}"
    df = df.withColumns({blk: F.floor((F.col(RN) - 1) / F.lit(size)), f"_off_{size}": ((F.col(RN) - 1) % F.lit(size)).cast("int")})
    o = (blk, "date")
    df = ind.moving_averages(df, (5, 10, 20, 50), order=o)
    df = ind.bollinger(df, order=o)
    df = ind.stochastic(df, order=o)
    df = ind.advanced_features(df, order=o)
    df = ind.forward_labels(df, 1, order=o)
    # The recursive features in two smoothing passes: the averages, RSI
    # sums, MACD averages and ADX sums first; then the MACD signal and the
    # ADX, which smooth results of the first pass.
    macd_first, macd_second = ind.macd_seeded_parts()
    adx_first, adx_second = ind.adx_parts(order=o)
    first = [ind.ema_adjusted_part((12, 26)), ind.rsi_wilder_part((14, 21), order=o), macd_first, adx_first]
    df = ind.run_parts(df, first, order=o, block=size)
    df = ind.run_parts(df, [macd_second, adx_second], order=o, block=size)
    wanted = F.col(RN) == F.col("_n") if newest else F.col(RN) < F.col("_n")
    out = df.where((F.col(RN) >= warm_up) & wanted)
    return out.select(*FEATURE_TABLE_COLUMNS)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return build_features(load_base_panel(spark, folder))

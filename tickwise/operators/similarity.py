"""Find the series that move most closely together.

Every pair of series has its own set of common dates, so their correlation can't
be taken from columns of one complete matrix.  Series are dealt into blocks of
about ``BLOCK``, and each pair of blocks is compared with a few matrix products
over values and their presence.  The blocks are stored once and every task reads
those that it compares, so series are not copied for each pair.  Only the closest
peers of each series leave a task, so no table of all pairs is ever written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpointed, send_by_value

send_by_value(__name__)

BLOCK = 512
# The blocks lie in this many parts at most, and each pair of parts is one task.
PARTS = 32
# Correlations that differ by less are ties; the order of additions alone changes the last digits.
DIGITS = 12
# Below this share of the mean square, a variance is taken anew from centred values.
UNSURE = 1e-6


def _centred_correlation(x: np.ndarray, y: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Correlation of one series with several over their common dates, NaN where either is constant there."""

    def centred(v):
        low, high = np.where(common, v, np.inf).min(1), np.where(common, v, -np.inf).max(1)
        mean = np.where(common, v, 0).sum(1) / common.sum(1)
        return np.where(common, v - mean[:, None], 0), low < high

    (dx, x_moves), (dy, y_moves) = centred(x), centred(y)
    size = np.sqrt((dx**2).sum(1) * (dy**2).sum(1))
    return np.where(x_moves & y_moves & (size > 0), (dx * dy).sum(1) / np.where(size > 0, size, 1), np.nan)


def correlations(x: np.ndarray, y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common dates of every row of ``x`` with every row of ``y``; NaN marks a missing value.

    The correlation is NaN below ``least`` common dates and where either row is constant on them.
    """
    in_x, in_y = ~np.isnan(x), ~np.isnan(y)
    x0, y0, mx, my = np.where(in_x, x, 0), np.where(in_y, y, 0), in_x.astype(float), in_y.astype(float)
    n = mx @ my.T
    days = np.maximum(n, 1)
    sum_x, sum_y, square_x, square_y = x0 @ my.T, mx @ y0.T, x0**2 @ my.T, mx @ (y0**2).T
    var_x, var_y = square_x - sum_x**2 / days, square_y - sum_y**2 / days
    enough = n >= least
    unsure = enough & ((var_x <= UNSURE * square_x) | (var_y <= UNSURE * square_y))
    sure = enough & ~unsure
    size = np.sqrt(np.where(sure, var_x * var_y, 1))
    r = np.where(sure, (x0 @ y0.T - sum_x * sum_y / days) / size, np.nan)
    for i in np.flatnonzero(unsure.any(1)):
        j = np.flatnonzero(unsure[i])
        r[i, j] = _centred_correlation(x[i], y[j], in_x[i] & in_y[j])
    return np.round(r, DIGITS), n.astype(np.int64)


def _compare_blocks(least: int, top: int):
    def closest(names: np.ndarray, peers: np.ndarray, r: np.ndarray, n: np.ndarray) -> pa.Table:
        # Peers are in ascending order, which a stable sort keeps among ties.
        best = np.argsort(np.where(np.isnan(r), np.inf, -r), axis=1, kind="stable")[:, :top]
        row = np.repeat(np.arange(len(names)), best.shape[1])
        best = best.ravel()
        found = ~np.isnan(r[row, best])
        row, best = row[found], best[found]
        columns = [pa.array(names[row], pa.string()), pa.array(peers[best], pa.string()), pa.array(r[row, best]), pa.array(n[row, best])]
        return pa.Table.from_arrays(columns, ["key", "peer", "corr", "common_days"])

    def series(block):
        """Names, lengths, days and moves of the series of a block, by name."""
        rows = pa.RecordBatch.from_struct_array(block).sort_by("key")
        days, moves = rows.column("days"), rows.column("moves")
        return rows.column("key").to_numpy(zero_copy_only=False), pc.list_value_length(days).to_numpy(), days.flatten().to_numpy(), moves.flatten().to_numpy()

    def matrix(lengths, at, moves, width):
        values = np.full((len(lengths), width), np.nan)
        values[np.repeat(np.arange(len(lengths)), lengths), at] = moves
        return values

    def run(batches):
        for batch in batches:
            for same, left, right in zip(batch.column("same").to_pylist(), batch.column("left"), batch.column("right")):
                (names, sizes, days, moves), (peers, peer_sizes, peer_days, peer_moves) = series(left.values), series(right.values)
                day, at = np.unique(np.concatenate([days, peer_days]), return_inverse=True)
                x, y = matrix(sizes, at[: len(days)], moves, len(day)), matrix(peer_sizes, at[len(days) :], peer_moves, len(day))
                r, n = correlations(x, y, least)
                if same:
                    np.fill_diagonal(r, np.nan)
                else:
                    yield from closest(peers, names, r.T, n.T).to_batches()
                yield from closest(names, peers, r, n).to_batches()

    return run


def similar_series(df: DataFrame, col: str, top: int = 10, least: int = 252, key: str = "symbol", date: str = "date") -> DataFrame:
    """The ``top`` other keys whose ``col`` correlates most with each key's own: (key, rank, peer, corr, common_days).

    Pairs count from ``least`` dates on which both have a value, unless either is
    constant there.  Ties go to the smaller peer.  ``df`` has one row per key and date.
    """
    rows = df.where(F.col(col).isNotNull()).select(F.col(key).alias("key"), F.unix_date(date).alias("day"), F.col(col).alias("move"))
    series = rows.groupBy("key").agg(F.collect_list(F.struct("day", "move")).alias("s")).where(F.size("s") >= least)
    series = checkpointed(series.select("key", F.col("s.day").alias("days"), F.col("s.move").alias("moves")))
    blocks = -(-series.count() // BLOCK) or 1
    dealt = series.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")).repartition(min(blocks, PARTS), "block")
    packed = checkpointed(dealt.groupBy("block").agg(F.collect_list(F.struct("key", "days", "moves")).alias("s")))
    a, b = packed.select(F.col("block").alias("a"), F.col("s").alias("left")), packed.select(F.col("block").alias("b"), F.col("s").alias("right"))
    # Each block meets every block once, itself included; of (a, b) and (b, a) the parity picks one, so that tasks share the work evenly.
    once = F.expr("a = b or (a < b) = ((a + b) % 2 = 0)")
    pairs = a.join(b.hint("shuffle_replicate_nl"), once).select((F.col("a") == F.col("b")).alias("same"), "left", "right")
    near = pairs.mapInArrow(_compare_blocks(least, top), "key string, peer string, corr double, common_days long")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("corr"), "peer"))
    ranked = near.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select(F.col("key").alias(key), "rank", "peer", "corr", "common_days")

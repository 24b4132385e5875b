"""First-order linear recurrences ``y[k] = b * y[k-1] + u[k]`` as window sums.

Exponential moving averages, Wilder smoothing (RSI, ADX) and the MACD signal
line are all of this form, and Spark has no window function for it.  The
recurrence is solved exactly with built-in window aggregates, so it runs in
the JVM with no Python and no per-row collection of history:

1. Rows of a series are numbered ``rn = 1, 2, ...`` and cut into blocks of
   ``B`` rows; ``j`` is the offset inside the block.
2. Inside a block ``local = b^j * running_sum(u * b^-j)``, which is the
   recurrence started from zero at the block start.  ``B`` is chosen so that
   ``b^-j`` stays far from overflow.
3. The true value at the end of block ``k`` is
   ``E_k = L_k + b^B * E_{k-1}``.  Each row folds the ends of all earlier
   blocks.  None may be left out: indicators that divide two decaying
   averages (RSI, ADX) still depend on moves from before a long flat stretch.
   ``B`` is chosen so that ``b^B <= e^-40``, which keeps the blocks long and
   their number small: a few for decades of daily rows.
4. ``y = local + b^(j+1) * E_{k-1}``.

Everything runs on the partitioning of the series key, so a chain of
indicators costs a single exchange; the windows share one sort order
``(key, block, order)``.  Cost is linear in the rows, times the few blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# b^B is kept at or below e^-TAIL and b^-B at or below e^HEAD.
TAIL = 40.0
HEAD = 600.0

RN = "_rn"


@dataclass(frozen=True)
class Smooth:
    """One recurrence: output column ``name``, input ``u`` (non-null), factor ``b``."""

    name: str
    u: Column
    b: float


def with_row_number(df: DataFrame, keys: list[str], order: list[str], name: str = RN) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def block_size(factors: list[float]) -> int:
    """A block length that suits every factor in 0 < b < 1, or 0 if none fits."""
    logs = [math.log(1.0 / b) for b in factors if 0.0 < b < 1.0]
    if not logs:
        return 1
    size = max(1, math.ceil(TAIL / min(logs)))
    if size * max(logs) > HEAD:
        return 0
    return size


def _groups(specs: list[Smooth]) -> list[tuple[int, list[Smooth]]]:
    """Split the recurrences into groups that can share one block length."""
    trivial = [s for s in specs if not (0.0 < s.b < 1.0)]
    rest = sorted((s for s in specs if 0.0 < s.b < 1.0), key=lambda s: s.b, reverse=True)
    groups: list[tuple[int, list[Smooth]]] = []
    current: list[Smooth] = []
    for s in rest:
        trial = current + [s]
        if block_size([t.b for t in trial]):
            current = trial
        else:
            groups.append((block_size([t.b for t in current]), current))
            current = [s]
    if current:
        groups.append((block_size([t.b for t in current]), current))
    if trivial:
        groups.append((1, trivial))
    return groups


def smooth(
    df: DataFrame,
    specs: list[Smooth],
    keys: list[str],
    order: list[str],
    rn: str = RN,
    size: int | None = None,
    keep_blocks: bool = False,
) -> DataFrame:
    """Add one column per recurrence; ``rn`` must number the rows 1.. per key.

    ``b`` must lie in [0, 1).  ``b == 0`` gives ``y = u``.  ``size`` forces
    one block length for every recurrence (it must suit all of them); with
    ``keep_blocks`` the block columns stay, so that a later pass with the same
    length reuses the sort order instead of sorting again.
    """
    for bad in (s for s in specs if not (0.0 <= s.b < 1.0)):
        raise ValueError(f"smoothing factor of {bad.name} must lie in [0, 1), got {bad.b}")
    if size is not None:
        logs = [math.log(1.0 / s.b) for s in specs if 0.0 < s.b < 1.0]
        if logs and (size * min(logs) < TAIL or size * max(logs) > HEAD):
            raise ValueError(f"block length {size} does not suit these smoothing factors")
        groups = [(size, list(specs))]
    else:
        groups = _groups(specs)
    made: list[str] = []
    for bsize, group in groups:
        if bsize == 1 and all(s.b == 0.0 for s in group):
            df = df.withColumns({s.name: s.u for s in group})
            continue
        df, cols = _smooth_group(df, group, bsize, keys, order, rn)
        made += [c for c in cols if c not in made]
    return df if keep_blocks else df.drop(*made)


def _smooth_group(df, group, size, keys, order, rn):
    blk, off = f"_blk_{size}", f"_off_{size}"
    if blk not in df.columns:
        df = df.withColumn(blk, F.floor((F.col(rn) - 1) / F.lit(size))).withColumn(
            off, ((F.col(rn) - 1) % F.lit(size)).cast("int")
        )
    # An order that already starts with the block column (shared blocks) is
    # not repeated, so every window here needs the same (key, block, order) sort.
    order = [o for o in order if o != blk]
    in_block = Window.partitionBy(*keys, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    j = F.col(off).cast("double")
    local = {s.name: f"_loc_{s.name}" for s in group}
    df = df.withColumns(
        {local[s.name]: F.pow(F.lit(s.b), j) * F.sum(s.u * F.pow(F.lit(s.b), -j)).over(in_block) for s in group}
    )
    series = Window.partitionBy(*keys).orderBy(blk, *order)
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    ends = {s.name: f"_ends_{s.name}" for s in group}
    df = df.withColumns(
        {ends[s.name]: F.collect_list(F.when(F.col(off) == size - 1, F.col(local[s.name]))).over(before) for s in group}
    )

    def carried(s: Smooth) -> Column:
        return F.aggregate(ends[s.name], F.lit(0.0), lambda e, end: end + F.lit(s.b**size) * e)

    df = df.withColumns({s.name: F.col(local[s.name]) + F.pow(F.lit(s.b), j + 1) * carried(s) for s in group})
    return df.drop(*local.values(), *ends.values()), [blk, off]

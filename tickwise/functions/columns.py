"""Column builders shared by every operator.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation.  Spark 4 runs in ANSI mode, where a division by zero or an
invalid cast raises; these helpers use the ``try_`` forms so that undefined
values become SQL NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number written as text: optional sign, digits with an optional point,
# optional exponent.  Thousands separators, blanks and words do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Averages closer than this share of their value are equal.
TIE = 1e-11

# A vendor bar date: a calendar date written YYYY-MM-DD, optionally followed
# by a midnight time of day.
VENDOR_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates skip it."""
    x = col_(c)
    return F.when(~F.isnan(x), x)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(num, den)


def above(a: Column, b: Column) -> Column:
    """Whether a is greater than b by more than rounding.

    Two averages of the same prices can differ in their last digits although
    they are equal; ``TIE`` is far below the smallest real difference.
    """
    return a - b > F.abs(b) * F.lit(TIE)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    NULL when either side is constant or there are fewer than two pairs,
    where Spark's ``corr`` would raise under ANSI mode.
    """
    x, y = col_(x), col_(y)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def flag(cond: Column) -> Column:
    """1 when cond is true, else 0 (NULL counts as false); INT."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def bool_or_false(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def to_number(c: str | Column) -> Column:
    """Text read as a decimal number; anything else is NULL."""
    x = col_(c)
    return F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))


def parse_vendor_date(c: str | Column) -> Column:
    """Vendor date text to DATE; junk and impossible dates become NULL."""
    x = col_(c)
    return F.when(x.rlike(VENDOR_DATE_PATTERN), F.try_to_date(F.substring(x, 1, 10), "yyyy-MM-dd"))


def statement_quarter(month: Column) -> Column:
    """Statement bucket of a month, whatever the year.

    January to March give '2021-03', April to June '2021-06' and all later
    months '2021-09', which is how the price means are lined up with the three
    statement quarters.
    """
    return (
        F.when(month <= 3, F.lit("2021-03"))
        .when(month <= 6, F.lit("2021-06"))
        .otherwise(F.lit("2021-09"))
    )


# F1-threshold grid: 81 points from 0.10 to 0.90, computed in double
# arithmetic as i * ((0.9 - 0.1) / 80) + 0.1.
THRESHOLD_STEP = (0.9 - 0.1) / 80
THRESHOLDS = [i * THRESHOLD_STEP + 0.1 for i in range(81)]


# Tasks that share the rows of one key in ``spread_join``.
SPREAD = 64


def spread_join(df: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """Inner join with a table of a few rows per group, whatever share of ``df`` a group holds.

    The rows of ``groups`` are repeated once per part and those of ``df`` dealt
    over the parts by a hash of their other columns, so that a group holding
    most of the data is joined by many tasks.
    """
    part = F.pmod(F.xxhash64(*[c for c in df.columns if c not in by]), F.lit(SPREAD)).cast("int")
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return df.withColumn("_part", part).join(copies, [*by, "_part"]).drop("_part")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate to every row of ``df``.

    ``one_row`` must be an aggregate without grouping keys, which has exactly
    one row, so broadcasting it is safe at any data size and pairs nothing.
    """
    return df.crossJoin(F.broadcast(one_row))

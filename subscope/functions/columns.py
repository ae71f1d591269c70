"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is held as an exact decimal while it is summed and compared, so that
# totals do not depend on summation order and the movement identity holds
# exactly.  Six decimals keep sub-cent unit rates exact.
MONEY = T.DecimalType(20, 6)
_MONEY_SCALE = 6


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A double amount as an exact decimal (NULL stays NULL)."""
    return col_(c).cast(MONEY)


def money0(c: str | Column) -> Column:
    """A double amount as an exact decimal with NULL read as 0."""
    return F.coalesce(money(c), F.lit(0).cast(MONEY))


def to_double(c: str | Column) -> Column:
    return col_(c).cast(T.DoubleType())


def round_ratio(num: str | Column, den: str | Column, digits: int) -> Column:
    """``num / den`` rounded to ``digits`` places, halves away from zero.

    Exact for counts and money: both sides are scaled to integers and the
    rounding is done in integer arithmetic as
    ``floor((2 * |n| * 10^k + |d|) / (2 * |d|))``, then given the sign of the
    quotient.  NULL when ``den`` is 0 or either side is NULL.
    """
    big = T.DecimalType(38, 0)
    scale = F.lit(10 ** _MONEY_SCALE).cast(big)
    n = (col_(num).cast(T.DecimalType(38, _MONEY_SCALE)) * scale).cast(big)
    d = (col_(den).cast(T.DecimalType(38, _MONEY_SCALE)) * scale).cast(big)
    top = (F.lit(2).cast(big) * F.abs(n) * F.lit(10 ** digits).cast(big) + F.abs(d)).cast(big)
    bottom = (F.lit(2).cast(big) * F.abs(d)).cast(big)
    # top - (top mod bottom) is an exact multiple of bottom, so this division is exact.
    floor_q = ((top - F.pmod(top, bottom)) / bottom).cast(big)
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(d != 0, floor_q.cast(T.DoubleType()) * sign / F.lit(float(10 ** digits)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """Unrounded ``num / den`` as a double, NULL when ``den`` is 0."""
    return F.try_divide(to_double(num), to_double(den))


def norm_text(c: str | Column) -> Column:
    """Trim and lower-case a code value."""
    return F.lower(F.trim(col_(c)))


def norm_or_unknown(c: str | Column) -> Column:
    """Trimmed, lower-cased code, with NULL or blank as 'unknown'."""
    v = norm_text(c)
    return F.when(v.isNull() | (v == ""), F.lit("unknown")).otherwise(v)


def keyed_int(key: str | Column, salt: str) -> Column:
    """Non-negative integer from the first 15 hex digits of ``md5(key + ':' + salt)``.

    It depends only on the key text, so values are stable across runs,
    partitionings and data growth, and Spark and DuckDB compute it alike.
    """
    hex15 = F.substring(F.md5(F.concat(col_(key).cast("string"), F.lit(":" + salt))), 1, 15)
    return F.conv(hex15, 16, 10).cast(T.LongType())


def unit_hash(key: str | Column, salt: str) -> Column:
    """Keyed uniform value in [0, 1): ``keyed_int(key, salt)`` modulo 10000, over 10000."""
    return F.pmod(keyed_int(key, salt), F.lit(10000)).cast(T.DoubleType()) / F.lit(10000.0)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col_(c).cast(T.DateType()), "month")


def month_start_ts(c: str | Column) -> Column:
    """Midnight of the first day of the month, as ``timestamp_ntz``."""
    return month_start(c).cast(T.TimestampNTZType())


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_sequence(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` to ``last`` (both month starts),
    empty when ``first > last``; guarded because ``sequence`` with a month step
    raises on reversed bounds."""
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))) \
        .otherwise(F.array().cast(T.ArrayType(T.DateType())))


def day_sequence(first: Column, last: Column) -> Column:
    """Array of days from ``first`` to ``last`` inclusive, empty when reversed."""
    return F.when(first <= last, F.sequence(first, last)) \
        .otherwise(F.array().cast(T.ArrayType(T.DateType())))

"""Calendars and month-end MRR snapshots.

A subscription row is a validity interval ``[start_date, cancel_date)``.
Instead of range-joining rows to a month table (which Spark can only plan as
a nested-loop join), each row computes its own first and last active month
and expands them with ``explode(sequence(...))``.  That needs no shuffle and
costs only the output rows, so it scales linearly with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions import date_lit, month_sequence, month_start

SNAPSHOT_COLUMNS = ["month_start_date", "month_end_date", "account_id", "plan_id",
                    "monthly_recurring_revenue"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()


def date_spine(spark: SparkSession, as_of: dt.date | str, days: int = 730) -> DataFrame:
    """One row per day from ``as_of - days`` to ``as_of``, both included (``days + 1`` rows)."""
    return (spark.range(0, days + 1)
            .select(F.date_sub(date_lit(as_of), F.col("id").cast("int")).alias("day")))


def month_calendar(days: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Distinct months of the calendar days up to ``as_of``, including the open month."""
    return (days.where(F.col("day") <= date_lit(as_of))
            .select(month_start("day").alias("month_start_date"),
                    F.last_day("day").alias("month_end_date"))
            .distinct())


def month_spine(subs: DataFrame, through: dt.date | str) -> DataFrame:
    """Contiguous months from the month of the earliest ``start_date`` through
    the month of ``through``, each with its first and last day.

    Only a one-row global aggregate is computed; the months are generated
    from it, so nothing is collected to the driver.
    """
    first = subs.agg(F.min("start_date").alias("first_start"))
    months = month_sequence(month_start("first_start"), month_start(date_lit(through)))
    return (first.select(F.explode(months).alias("month_start_date"))
            .select("month_start_date", F.last_day("month_start_date").alias("month_end_date")))


def _expand(subs: DataFrame, last_month, first_bound=None) -> DataFrame:
    s = distinct_rows(subs)
    first = month_start("start_date")
    if first_bound is not None:
        first = F.greatest(first, first_bound)
    return (s.select("account_id", "plan_id",
                     F.col("estimated_monthly_mrr_usd").alias("monthly_recurring_revenue"),
                     F.explode(month_sequence(first, last_month)).alias("month_start_date"))
            .select("month_start_date", F.last_day("month_start_date").alias("month_end_date"),
                    "account_id", "plan_id", "monthly_recurring_revenue"))


def mrr_month_end_account(subs: DataFrame, through: dt.date | str) -> DataFrame:
    """Month-end MRR snapshot under the exclusive active rule.

    A distinct subscription row is active at month end ``e`` when
    ``start_date <= e`` and ``cancel_date`` is NULL or after ``e``; a
    cancellation on the month end itself therefore ends the term.  Month ends
    run through the month of ``through``.  Ids are kept as stored and MRR is
    passed through, NULL and negative values included.
    """
    end_month = month_start(date_lit(through))
    last = F.when(F.col("cancel_date").isNull(), end_month) \
        .otherwise(F.least(F.add_months(month_start("cancel_date"), -1), end_month))
    return _expand(subs, last)


def mrr_month_end_inclusive(subs: DataFrame, first_month: dt.date | str,
                            last_month: dt.date | str) -> DataFrame:
    """Older month-end snapshot in which a cancellation on the month end still counts.

    Active at ``e`` when ``start_date <= e`` and ``cancel_date`` is NULL or on
    or after ``e``.  Only months from ``first_month`` to ``last_month`` are
    produced (the calendar's months).
    """
    lo = month_start(date_lit(first_month))
    hi = month_start(date_lit(last_month))
    last = F.when(F.col("cancel_date").isNull(), hi) \
        .otherwise(F.least(F.add_months(month_start(F.date_add("cancel_date", 1)), -1), hi))
    return _expand(subs, last, first_bound=lo)


def calendar_month_bounds(as_of: dt.date | str, days: int = 730) -> tuple[dt.date, dt.date]:
    """First and last month start covered by ``date_spine(as_of, days)``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    first = as_of - dt.timedelta(days=days)
    return first.replace(day=1), as_of.replace(day=1)


def mrr_month_end_total(snapshot: DataFrame) -> DataFrame:
    """Company MRR per month end: NULLs ignored, negatives included."""
    from subscope.functions import money, to_double
    return (snapshot.groupBy("month_end_date")
            .agg(F.sum(money("monthly_recurring_revenue")).alias("total"))
            .select("month_end_date", to_double("total").alias("company_total_mrr")))

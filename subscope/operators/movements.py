"""Month-over-month MRR movements.

Comparing each account's month with the previous one is written as a single
aggregation instead of a full outer self-join: every snapshot row is emitted
twice, once as the current amount of its own month and once as the previous
amount of the following month, and both are summed per account and month.
That is one shuffle with map-side partial sums (a full outer join would
shuffle both sides), it yields the churn row of the month after an
account's last month, and it handles gaps correctly, unlike a bare ``lag``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import MONEY, date_lit, money0, month_start, to_double

MOVEMENT_TYPES = ["new", "expansion", "contraction", "churn", "flat"]


def _cur_prev(snapshot: DataFrame, last_month: Column | None, with_plan: bool,
              by: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Per ``by`` key (the account by default) and month start: summed current
    and previous MRR (decimal).

    ``last_month`` bounds the emitted following-month rows; ``None`` keeps
    them all.  With ``with_plan`` the plan of the largest row of the month,
    else of the previous month, is chosen (ties to the greatest plan id).
    """
    rows = snapshot.select(
        "account_id", "plan_id", money0("monthly_recurring_revenue").alias("mrr"),
        F.inline(F.array(
            F.struct(F.col("month_start_date").alias("month"), F.lit(True).alias("is_cur")),
            F.struct(F.add_months("month_start_date", 1).alias("month"),
                     F.lit(False).alias("is_cur")),
        )))
    if last_month is not None:
        rows = rows.where(F.col("month") <= last_month)
    zero = F.lit(0).cast(MONEY)
    aggs = [
        F.coalesce(F.sum(F.when(F.col("is_cur"), F.col("mrr"))), zero).alias("cur"),
        F.coalesce(F.sum(F.when(~F.col("is_cur"), F.col("mrr"))), zero).alias("prev"),
    ]
    if with_plan:
        order = F.struct("mrr", "plan_id")
        aggs += [
            F.max_by("plan_id", F.when(F.col("is_cur"), order)).alias("cur_plan"),
            F.max_by("plan_id", F.when(~F.col("is_cur"), order)).alias("prev_plan"),
        ]
    out = rows.groupBy(*by, "month").agg(*aggs)
    if with_plan:
        out = out.withColumn("plan_id", F.coalesce("cur_plan", "prev_plan")) \
            .drop("cur_plan", "prev_plan")
    return out


def _amounts(cur: Column, prev: Column) -> dict[str, Column]:
    zero = F.lit(0).cast(MONEY)
    both = (prev > 0) & (cur > 0)
    return {
        "new": F.when((prev == 0) & (cur > 0), cur).otherwise(zero),
        "churned": F.when((prev > 0) & (cur == 0), prev).otherwise(zero),
        "expansion": F.when(both & (cur > prev), cur - prev).otherwise(zero),
        "contraction": F.when(both & (cur < prev), prev - cur).otherwise(zero),
        "flat": F.when((cur == prev) & (cur > 0), cur).otherwise(zero),
    }


def movement_type(cur: Column, prev: Column) -> Column:
    """First matching rule: churn, new, expansion, contraction, else flat."""
    return (F.when((prev > 0) & (cur == 0), "churn")
            .when((prev == 0) & (cur > 0), "new")
            .when(cur > prev, "expansion")
            .when(cur < prev, "contraction")
            .otherwise("flat"))


def mrr_movements_exact(snapshot: DataFrame, through: dt.date | str | None = None,
                        with_plan: bool = True, plan_grain: bool = False) -> DataFrame:
    """Account movements with exact decimal amounts (used by the rollups).

    Columns: month_end_date, account_id[, plan_id], movement_type and the
    decimal amounts previous_month_mrr, current_month_mrr, new_mrr,
    churned_mrr, expansion_mrr, contraction_mrr, flat_mrr.  With
    ``plan_grain`` each account and plan is compared with itself, so a move
    between plans is churn on the old plan and new revenue on the new one.
    """
    last = month_start(date_lit(through)) if through is not None else None
    if plan_grain:
        cp, with_plan = _cur_prev(snapshot, last, False, by=("account_id", "plan_id")), True
    else:
        cp = _cur_prev(snapshot, last, with_plan)
    cur, prev = F.col("cur"), F.col("prev")
    a = _amounts(cur, prev)
    plan = [F.col("plan_id")] if with_plan else []
    return cp.select(
        F.last_day("month").alias("month_end_date"), "account_id", *plan,
        movement_type(cur, prev).alias("movement_type"),
        prev.alias("previous_month_mrr"), cur.alias("current_month_mrr"),
        a["new"].alias("new_mrr"), a["churned"].alias("churned_mrr"),
        a["expansion"].alias("expansion_mrr"), a["contraction"].alias("contraction_mrr"),
        # flat keeps the current amount when nothing changed and it is positive
        F.when(movement_type(cur, prev) == "flat", a["flat"]).otherwise(F.lit(0).cast(MONEY))
        .alias("flat_mrr"),
    )


MOVEMENT_AMOUNTS = ["previous_month_mrr", "current_month_mrr", "new_mrr", "churned_mrr",
                    "expansion_mrr", "contraction_mrr", "flat_mrr"]


def mrr_movements_by_plan(snapshot: DataFrame, through: dt.date | str | None = None) -> DataFrame:
    """Month-over-month movements of each account on each plan, amounts as doubles.

    One row per account, plan and month end where that account had MRR on
    that plan in the month or the previous one.  Summed over plans, current
    minus previous MRR equals the account-level change; the split shows plan
    migrations (churn on one plan, new on another) that the account grain
    nets out.
    """
    m = mrr_movements_exact(snapshot, through, plan_grain=True)
    return m.select("month_end_date", "account_id", "plan_id", "movement_type",
                    *[to_double(c).alias(c) for c in MOVEMENT_AMOUNTS])


def mrr_movements(snapshot: DataFrame, through: dt.date | str | None = None) -> DataFrame:
    """Account-level month-over-month movements with amounts as doubles.

    One row per account and month end where the account has a snapshot row in
    that month or the previous one; with ``through`` no row is produced after
    that month (otherwise the month after the last snapshot month appears, in
    which every account churns).  A missing side counts as 0, so a returning
    account is ``new`` again.
    """
    m = mrr_movements_exact(snapshot, through)
    return m.select("month_end_date", "account_id", "plan_id", "movement_type",
                    *[to_double(c).alias(c) for c in MOVEMENT_AMOUNTS])


def mrr_movements_summed_exact(snapshot: DataFrame) -> DataFrame:
    """Older account movements (decimal amounts), keeping only snapshot months.

    Plans are summed per account first; months are limited to those that
    occur in the snapshot at all.  The distinct months are bounded by the
    calendar span, so they are broadcast for the semi join.
    """
    months = snapshot.select(F.col("month_start_date").alias("month")).distinct()
    cp = _cur_prev(snapshot, None, with_plan=False) \
        .join(F.broadcast(months), "month", "left_semi")
    cur, prev = F.col("cur"), F.col("prev")
    a = _amounts(cur, prev)
    return cp.select(
        F.col("month").alias("month_start_date"), "account_id",
        prev.alias("previous_monthly_revenue"), cur.alias("current_monthly_revenue"),
        a["new"].alias("new_revenue"), a["expansion"].alias("expansion_revenue"),
        a["contraction"].alias("contraction_revenue"), a["churned"].alias("churned_revenue"),
    )


SUMMED_AMOUNTS = ["previous_monthly_revenue", "current_monthly_revenue", "new_revenue",
                  "expansion_revenue", "contraction_revenue", "churned_revenue"]


def mrr_movements_summed(snapshot: DataFrame) -> DataFrame:
    """Older account movements on a snapshot, with amounts as doubles."""
    m = mrr_movements_summed_exact(snapshot)
    return m.select("month_start_date", "account_id",
                    *[to_double(c).alias(c) for c in SUMMED_AMOUNTS])

"""Table preparation: pricing, day and month expansion, keyed assignment and ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import (date_lit, day_sequence, money, month_sequence, month_start, to_double, unit_hash)
from subscope.operators.quality import expected_price
from subscope.operators.snapshot import distinct_rows
from subscope.session import checkpoint_dir

SUBSCRIPTION_COLUMNS = ["account_id", "plan_id", "start_date", "cancel_date", "seats_committed",
                        "monthly_commit_units", "estimated_monthly_mrr_usd"]


def price_subscriptions(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct subscription rows plus ``priced_mrr_usd`` from the plan catalogue, in cents.

    Unknown plans price to NULL.  The catalogue join is left to the planner, which
    broadcasts it while its measured size is under the broadcast threshold.
    """
    p = plans.select("plan_id", "pricing_model", "list_price_month", "unit_rate_usd")
    price = F.round(expected_price(F.col("seats_committed"), F.col("monthly_commit_units"),
                                   F.col("pricing_model"), F.col("list_price_month"),
                                   F.col("unit_rate_usd")), 2)
    return (distinct_rows(subs).join(p, "plan_id", "left")
            .select(*SUBSCRIPTION_COLUMNS, to_double(price).alias("priced_mrr_usd")))


def active_days(subs: DataFrame, since: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """Distinct (account, plan, day) covered by a subscription row, cancellation day
    included, an open row running to ``as_of``; only days in ``[since, as_of]``.

    Each row expands only its clipped interval, so the output is proportional
    to the covered days in the window.
    """
    lo = F.greatest(F.col("start_date"), date_lit(since))
    hi = F.least(F.coalesce(F.col("cancel_date"), date_lit(as_of)), date_lit(as_of))
    return (subs.select("account_id", "plan_id", "start_date", "cancel_date").distinct()
            .select("account_id", "plan_id", F.explode(day_sequence(lo, hi)).alias("day"))
            .distinct())


def invoice_schedule(subs: DataFrame, through: dt.date | str, factor: Column | float = 1.0,
                     credit: Column | float = 0.0) -> DataFrame:
    """Expected invoices: one per distinct subscription row per month from its start
    month through its cancel month (or the month of ``through`` when open).

    The amount is the stored MRR times ``factor`` rounded to cents (NULL stays
    NULL); ``credit`` is the credited amount.  Both may be columns, for example
    keyed values that vary by row and month.
    """
    first = month_start("start_date")
    last = F.coalesce(month_start("cancel_date"), month_start(date_lit(through)))
    factor_col = factor if isinstance(factor, Column) else F.lit(factor)
    credit_col = credit if isinstance(credit, Column) else F.lit(credit)
    months = (distinct_rows(subs)
              .select("*", F.explode(month_sequence(first, last)).alias("invoice_month")))
    amount = F.round(money("estimated_monthly_mrr_usd") * money(factor_col), 2)
    return months.select("invoice_month", "account_id", "plan_id",
                         to_double(amount).alias("invoice_amount_usd"),
                         to_double(F.round(money(credit_col), 2)).alias("credit_amount_usd"))


def assign_buckets(df: DataFrame, key: str, salt: str,
                   weights: list[tuple[str, float]]) -> DataFrame:
    """Stable weighted bucket per distinct key from cumulative thresholds on ``u(key, salt)``.

    ``weights`` lists (bucket, share) in order; the last bucket takes the rest.
    """
    u = unit_hash(key, salt)
    label = None
    edge = 0.0
    for name, share in weights[:-1]:
        edge += share
        label = F.when(u < edge, name) if label is None else label.when(u < edge, name)
    last = F.lit(weights[-1][0])
    label = last if label is None else label.otherwise(last)
    return df.select(key).distinct().select(key, label.alias("bucket"))


def keyed_sample(df: DataFrame, key: str, salt: str, rate: float) -> DataFrame:
    """Reproducible sample: rows (one per distinct key) with ``u(key, salt) < rate``."""
    return df.where(unit_hash(key, salt) < rate).dropDuplicates([key])


def assign_dense_ids(df: DataFrame, key: str, order_by: list[str], id_name: str,
                     partitions: int | None = None) -> DataFrame:
    """Dense 1-based ids in the order of ``order_by`` without a single-partition window.

    Rows are range-partitioned on the ordering (which splits even a heavily
    repeated leading value, as the key is part of it), sorted within each
    partition and checkpointed to the shared checkpoint folder so partition
    contents are fixed.  Each row's id is its position inside its partition
    plus the number of rows in all earlier partitions; the per-partition
    counts form a table with one row per partition, which is broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
               .checkpoint(eager=True))
    pid = F.spark_partition_id()
    positioned = ordered.select(*ordered.columns, pid.alias("_pid"),
                                (F.monotonically_increasing_id()
                                 - F.shiftleft(pid.cast("long"), 33)).alias("_pos"))
    counts = positioned.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
                            .alias("_offset"))
    return (positioned.join(F.broadcast(offsets), "_pid")
            .select(*[c for c in ordered.columns],
                    (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(id_name)))


def dense_user_keys(users: DataFrame) -> DataFrame:
    """Dense user keys ordered by each user's earliest created date, then user id."""
    firsts = users.groupBy("user_id").agg(F.min("created_date").alias("created_date"))
    ids = assign_dense_ids(firsts, "user_id", ["created_date", "user_id"], "user_key")
    return ids.select("user_id", "user_key")


def usage_daily_dense(usage: DataFrame, subs: DataFrame, start: dt.date | str,
                      end: dt.date | str) -> DataFrame:
    """A row for every active account-day in ``[start, end]``; missing usage is 0 / false.

    Active days come from expanding each subscription over the window; usage is
    first reduced to one row per account and day, so the join is an equi-join
    on two bounded keys.
    """
    lo = F.greatest(F.col("start_date"), date_lit(start))
    hi = F.least(F.coalesce(F.col("cancel_date"), date_lit(end)), date_lit(end))
    days = (subs.select("account_id", "start_date", "cancel_date").distinct()
            .select("account_id", F.explode(day_sequence(lo, hi)).alias("day")).distinct())
    daily = (distinct_rows(usage)
             .where((F.col("usage_date") >= date_lit(start)) & (F.col("usage_date") <= date_lit(end)))
             .groupBy("account_id", F.col("usage_date").alias("day"))
             .agg(F.sum("billable_units").alias("billable_units"),
                  F.sum("feature_events").alias("feature_events"),
                  F.bool_or("api_error_flag").alias("api_error_flag")))
    return (days.join(daily, ["account_id", "day"], "left")
            .select("account_id", "day",
                    F.coalesce("billable_units", F.lit(0)).cast("long").alias("billable_units"),
                    F.coalesce("feature_events", F.lit(0)).cast("long").alias("feature_events"),
                    F.coalesce("api_error_flag", F.lit(False)).alias("api_error_flag")))

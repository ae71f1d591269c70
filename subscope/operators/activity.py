"""User activity: purchase funnels within a visit, and active users of any period from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import month_start, to_double
from subscope.operators.revenue import with_slices

PRODUCT_ACTIONS = ["project_create", "file_upload", "job_run", "api_call"]


def session_funnel_monthly(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessions that get from using the product to the paywall and to a subscribe click, in this order.

    A user's session ends where nothing follows for ``idle_minutes``.  All windows run over a
    user's events by time, so the events are shuffled and sorted once.  A session reaches a step where
    the latest event that got so far isn't older than the session's start.  Frames by
    range take events of the same instant together; the first event of a session at each step is counted.
    """
    by_user = Window.partitionBy("user_id").orderBy("event_timestamp")
    so_far = by_user.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_user.rowsBetween(Window.unboundedPreceding, -1)
    name, time = F.col("event_name"), F.col("event_timestamp")
    step = (F.when(name.isin(PRODUCT_ACTIONS), 1).when(name == "paywall_view", 2).when(name == "subscribe_click", 3)
            .cast("tinyint").alias("step"))
    gap = F.lag("event_timestamp").over(by_user) + F.expr(f"interval {idle_minutes} minutes")
    rows = (events.where("user_id is not null").select("user_id", "event_timestamp", step)
            .withColumn("begins", F.coalesce(time > gap, F.lit(True)))
            .withColumn("start", F.max(F.when(F.col("begins"), time)).over(so_far))
            .withColumn("reached", F.col("start")))
    steps = ["used_product", "saw_paywall", "clicked_subscribe"]
    for k, column in enumerate(steps, 1):
        rows = (rows.withColumn("at", F.when((F.col("step") == k) & (F.col("reached") >= F.col("start")), time))
                .withColumns({"before": F.max("at").over(earlier), "reached": F.max("at").over(so_far)})
                .withColumn(column, F.col("at").isNotNull() & F.coalesce(F.col("before") < F.col("start"), F.lit(True))))
    return rows.groupBy(month_start("start").alias("month_start_date")).agg(
        F.count_if("begins").alias("sessions"), *(F.count_if(column).alias(column) for column in steps))


def monthly_user_sketches(events: DataFrame, accounts: DataFrame, bits: int = 14) -> DataFrame:
    """One mergeable sketch of the active users per month, segment and region.

    With 2 ** 14 registers, an estimate is off by about 0.8 percent.
    """
    rows = events.where("user_id is not null").select("account_id", "user_id", month_start("event_timestamp").alias("month"))
    return (with_slices(rows, accounts).groupBy("month", "segment", "region")
            .agg(F.hll_sketch_agg("user_id", F.lit(bits)).alias("users")))


def active_users_any_period(sketches: DataFrame) -> DataFrame:
    """Estimated active users per month, quarter and year, for every segment and region and for all.

    Reads nothing but the output of :func:`monthly_user_sketches`; users who are active in several
    months or slices count once in their union.
    """
    periods = F.inline(F.array(*(F.struct(F.lit(p).alias("period_type"), F.trunc("month", p).alias("period_start"))
                                 for p in ("month", "quarter", "year"))))
    by = ["period_type", "period_start"]
    return (sketches.select("segment", "region", "users", periods)
            .groupingSets([[*by, "segment", "region"], [*by, "segment"], [*by, "region"], by], *by, "segment", "region")
            .agg(to_double(F.hll_sketch_estimate(F.hll_union_agg("users"))).alias("approx_users")))

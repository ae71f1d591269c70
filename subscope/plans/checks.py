"""Data-quality jobs over the tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import movements as mv
from subscope.operators import quality as q
from subscope.operators import revenue as rv
from subscope.operators import snapshot as sn
from subscope.plans.revenue import MART_AS_OF, MART_DAYS, THROUGH
from subscope.sources import SCHEMAS, Tables


def _all(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {name: getattr(t, name) for name in SCHEMAS}


def check_non_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_non_negative(Tables(spark, base_dir).fact_subscriptions)


def check_plan_totals(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return q.check_plan_totals(sn.mrr_month_end_account(Tables(spark, base_dir).fact_subscriptions,
                                                        through))


def check_active_rule(spark: SparkSession, base_dir: str, as_of: str = MART_AS_OF,
                      days: int = MART_DAYS) -> DataFrame:
    subs = Tables(spark, base_dir).fact_subscriptions
    first, last = sn.calendar_month_bounds(as_of, days)
    return q.check_active_rule(sn.mrr_month_end_inclusive(subs, first, last), subs, last)


def mrr_assertions(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    subs = Tables(spark, base_dir).fact_subscriptions
    return q.mrr_assertions(sn.mrr_month_end_account(subs, through), subs, through)


def check_movement_identity(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    snap = sn.mrr_month_end_account(Tables(spark, base_dir).fact_subscriptions, through)
    return q.check_movement_identity(mv.mrr_movements_exact(snap, through, with_plan=False))


def check_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_references(_all(spark, base_dir))


def check_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return q.check_pricing(t.fact_subscriptions, t.dim_plan)


def check_unique_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_unique_grain(_all(spark, base_dir))


def check_nrr_bounds(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    snap = sn.mrr_month_end_account(Tables(spark, base_dir).fact_subscriptions, through)
    return q.check_nrr_bounds(rv.nrr_monthly(mv.mrr_movements_exact(snap, through, False)))


def check_slice_totals(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    m = mv.mrr_movements_exact(sn.mrr_month_end_account(t.fact_subscriptions, through), through,
                               with_plan=False)
    return q.check_slice_totals(rv.arr_bridge_by_slice(m, t.dim_account), rv.arr_bridge(m))


def check_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_columns(_all(spark, base_dir))


def check_contiguous_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_contiguous_months(Tables(spark, base_dir).fact_invoices)

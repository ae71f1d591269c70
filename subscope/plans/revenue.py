"""Revenue jobs: read the tables under a folder and run the revenue operators.

Each job takes ``(spark, base_dir)`` plus keyword parameters with the
reporting defaults (month ends through December 2025, point-in-time date
2025-06-30) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import movements as mv
from subscope.operators import revenue as rv
from subscope.operators import snapshot as sn
from subscope.sources import Tables

THROUGH = "2025-12-31"
POINT_IN_TIME = "2025-06-30"
MART_AS_OF = "2025-12-31"
MART_DAYS = 730


def _snapshot(t: Tables, through: str) -> DataFrame:
    return sn.mrr_month_end_account(t.fact_subscriptions, through)


def _movements(t: Tables, through: str, with_plan: bool = True) -> DataFrame:
    return mv.mrr_movements_exact(_snapshot(t, through), through, with_plan=with_plan)


def _inclusive(t: Tables, as_of: str, days: int) -> DataFrame:
    first, last = sn.calendar_month_bounds(as_of, days)
    return sn.mrr_month_end_inclusive(t.fact_subscriptions, first, last)


def month_spine(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return sn.month_spine(Tables(spark, base_dir).fact_subscriptions, through)


def mrr_month_end_account(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return _snapshot(Tables(spark, base_dir), through)


def mrr_month_end_inclusive(spark: SparkSession, base_dir: str, as_of: str = MART_AS_OF,
                            days: int = MART_DAYS) -> DataFrame:
    return _inclusive(Tables(spark, base_dir), as_of, days)


def mrr_month_end_total(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return sn.mrr_month_end_total(_snapshot(Tables(spark, base_dir), through))


def mrr_point_in_time(spark: SparkSession, base_dir: str, as_of: str = POINT_IN_TIME) -> DataFrame:
    return rv.mrr_point_in_time(Tables(spark, base_dir).fact_subscriptions, as_of)


def mrr_by_plan_on_date(spark: SparkSession, base_dir: str,
                        as_of: str = POINT_IN_TIME) -> DataFrame:
    return rv.mrr_by_plan_on_date(Tables(spark, base_dir).fact_subscriptions, as_of)


def mrr_movements(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return mv.mrr_movements(_snapshot(Tables(spark, base_dir), through), through)


def mrr_movements_by_plan(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return mv.mrr_movements_by_plan(_snapshot(Tables(spark, base_dir), through), through)


def arr_bridge(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return rv.arr_bridge(_movements(Tables(spark, base_dir), through, with_plan=False))


def nrr_monthly(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return rv.nrr_monthly(_movements(Tables(spark, base_dir), through, with_plan=False))


def grr_monthly(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return rv.grr_monthly(_movements(Tables(spark, base_dir), through, with_plan=False))


def revenue_kpis_monthly(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return rv.revenue_kpis_monthly(_movements(Tables(spark, base_dir), through, with_plan=False))


def plan_mix(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return rv.plan_mix(_movements(t, through), t.dim_plan)


def plan_mix_share(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return rv.plan_mix_share(_snapshot(Tables(spark, base_dir), through))


def mrr_by_slice(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return rv.mrr_by_slice(_snapshot(t, through), t.dim_account)


def arr_bridge_by_slice(spark: SparkSession, base_dir: str, through: str = THROUGH,
                        by: str = "segment") -> DataFrame:
    t = Tables(spark, base_dir)
    return rv.arr_bridge_by_slice(_movements(t, through, with_plan=False), t.dim_account, by)


def retention_by_slice(spark: SparkSession, base_dir: str, through: str = THROUGH,
                       by: str = "segment") -> DataFrame:
    t = Tables(spark, base_dir)
    return rv.retention_by_slice(_movements(t, through, with_plan=False), t.dim_account, by)


def mrr_by_acv_band(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return rv.mrr_by_acv_band(_snapshot(Tables(spark, base_dir), through))


def approx_mrr_percentiles_by_segment(spark: SparkSession, base_dir: str,
                                      through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return rv.approx_mrr_percentiles_by_segment(_snapshot(t, through), t.dim_account)


def logo_retention_by_start_cohort(spark: SparkSession, base_dir: str,
                                   through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return rv.logo_retention_by_start_cohort(t.fact_subscriptions, _snapshot(t, through), through)


def revenue_retention_by_start_cohort(spark: SparkSession, base_dir: str,
                                      through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return rv.revenue_retention_by_start_cohort(t.fact_subscriptions, _snapshot(t, through),
                                                through)


def mrr_movements_summed(spark: SparkSession, base_dir: str, as_of: str = MART_AS_OF,
                         days: int = MART_DAYS) -> DataFrame:
    return mv.mrr_movements_summed(_inclusive(Tables(spark, base_dir), as_of, days))


def mrr_movement_totals(spark: SparkSession, base_dir: str, as_of: str = MART_AS_OF,
                        days: int = MART_DAYS) -> DataFrame:
    summed = mv.mrr_movements_summed_exact(_inclusive(Tables(spark, base_dir), as_of, days))
    return rv.mrr_movement_totals_out(summed)


def arr_bridge_components(spark: SparkSession, base_dir: str, as_of: str = MART_AS_OF,
                          days: int = MART_DAYS) -> DataFrame:
    summed = mv.mrr_movements_summed_exact(_inclusive(Tables(spark, base_dir), as_of, days))
    return rv.arr_bridge_components(rv.mrr_movement_totals(summed))


def nrr_components(spark: SparkSession, base_dir: str, as_of: str = MART_AS_OF,
                   days: int = MART_DAYS) -> DataFrame:
    summed = mv.mrr_movements_summed_exact(_inclusive(Tables(spark, base_dir), as_of, days))
    return rv.nrr_components(summed)


def trailing_twelve_month_nrr(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return rv.trailing_retention(_snapshot(Tables(spark, base_dir), through), through)

"""Churn jobs over the tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import churn as ch
from subscope.operators import snapshot as sn
from subscope.plans.revenue import THROUGH
from subscope.sources import Tables

CHURN_CUTOFF = "2025-09-30"


def pre_churn_usage_drop(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return ch.pre_churn_usage_drop(sn.mrr_month_end_account(t.fact_subscriptions, through),
                                   t.fact_usage_daily)


def churn_risk_scores(spark: SparkSession, base_dir: str, cutoff: str = CHURN_CUTOFF) -> DataFrame:
    t = Tables(spark, base_dir)
    return ch.churn_risk_scores(t.fact_subscriptions, t.fact_usage_daily, t.fact_tickets,
                                t.fact_product_events, t.dim_account, cutoff)

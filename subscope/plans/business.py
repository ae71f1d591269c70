"""Billing, usage, sales and support jobs over the tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import business as bz
from subscope.operators import snapshot as sn
from subscope.plans.revenue import THROUGH
from subscope.sources import Tables

COMMIT_FIRST_MONTH = "2023-01-01"


def invoice_credit_rate_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return bz.invoice_credit_rate_monthly(Tables(spark, base_dir).fact_invoices)


def invoice_vs_mrr_variance(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return bz.invoice_vs_mrr_variance(t.fact_invoices,
                                      sn.mrr_month_end_account(t.fact_subscriptions, through))


def invoice_variance_by_plan(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return bz.invoice_variance_by_plan(t.fact_invoices,
                                       sn.mrr_month_end_account(t.fact_subscriptions, through))


def usage_vs_commit_monthly(spark: SparkSession, base_dir: str, first: str = COMMIT_FIRST_MONTH,
                            last: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return bz.usage_vs_commit_monthly(t.fact_subscriptions, t.fact_usage_daily, t.dim_plan,
                                      first, last)


def seat_utilization_monthly(spark: SparkSession, base_dir: str, first: str = COMMIT_FIRST_MONTH,
                             last: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return bz.seat_utilization_monthly(t.fact_subscriptions, t.fact_product_events, t.dim_plan,
                                       first, last)


def api_error_rate_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return bz.api_error_rate_monthly(Tables(spark, base_dir).fact_usage_daily)


def account_health_monthly(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return bz.account_health_monthly(sn.mrr_month_end_account(t.fact_subscriptions, through),
                                     t.fact_usage_daily, t.fact_tickets)


def opportunities_by_source_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return bz.opportunities_by_source_stage(Tables(spark, base_dir).fact_opportunities)


def win_rate_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return bz.win_rate_by_source(Tables(spark, base_dir).fact_opportunities)


def pipeline_by_created_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return bz.pipeline_by_created_month(Tables(spark, base_dir).fact_opportunities)


def ticket_resolution_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return bz.ticket_resolution_by_category(Tables(spark, base_dir).fact_tickets)


def ticket_backlog_daily(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    return bz.ticket_backlog_daily(Tables(spark, base_dir).fact_tickets, through)


def revenue_tie_out_monthly(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return bz.revenue_tie_out_monthly(
        t.fact_invoices, sn.mrr_month_end_account(t.fact_subscriptions, through), through)


def cac_payback_by_channel(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    t = Tables(spark, base_dir)
    return bz.cac_payback_by_channel(
        t.fact_marketing_spend, sn.mrr_month_end_account(t.fact_subscriptions, through), t.fact_opportunities)

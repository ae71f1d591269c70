"""Product jobs: read accounts, subscriptions and the event log under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import product as pr
from subscope.sources import Tables


def account_signup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.account_signup(t.dim_account, t.fact_product_events)


def account_activation_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.account_activation_flags(t.dim_account, t.fact_product_events)


def activation_7d_account(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.activation_7d_account(t.dim_account, t.fact_product_events)


def activation_curve(spark: SparkSession, base_dir: str, max_days: int = 28) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.activation_curve(t.dim_account, t.fact_product_events, max_days)


def activation_7d_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.activation_7d_user(Tables(spark, base_dir).fact_product_events)


def activation_by_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.activation_by_slice(t.dim_account, t.fact_product_events, t.fact_subscriptions)


def pql_window_counts(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    return pr.pql_window_counts(Tables(spark, base_dir).fact_product_events, days)


def pql_accounts(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    return pr.pql_accounts(Tables(spark, base_dir).fact_product_events, days)


def pql_accounts_combined(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    return pr.pql_accounts_combined(Tables(spark, base_dir).fact_product_events, days)


def product_funnel_monthly(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    return pr.product_funnel_monthly(Tables(spark, base_dir).fact_product_events, days)


def monthly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.monthly_active_users(Tables(spark, base_dir).fact_product_events)


def approx_monthly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.approx_monthly_active_users(Tables(spark, base_dir).fact_product_events)


def top_accounts_by_events(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return pr.top_accounts_by_events(Tables(spark, base_dir).fact_product_events, k)


def user_retention_by_signup_cohort(spark: SparkSession, base_dir: str,
                                    through: str = "2025-12-31") -> DataFrame:
    return pr.user_retention_by_signup_cohort(Tables(spark, base_dir).fact_product_events, through)


def days_to_pql_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.days_to_pql_by_cohort(Tables(spark, base_dir).fact_product_events)


def pql_paid_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pr.pql_paid_conversion(t.fact_product_events, t.fact_subscriptions)

"""Table-preparation jobs over the tables under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import prepare as pp
from subscope.sources import Tables

WINDOW_START = "2025-10-01"
WINDOW_END = "2025-12-31"
BILLED_THROUGH = "2025-12-31"
EXPERIMENT_SALT = "exp_onboarding"
EXPERIMENT_BUCKETS = [("control", 0.5), ("variant_a", 0.25), ("variant_b", 0.25)]
SAMPLE_SALT = "sample"
SAMPLE_RATE = 0.1


def price_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pp.price_subscriptions(t.fact_subscriptions, t.dim_plan)


def active_days(spark: SparkSession, base_dir: str, since: str = WINDOW_START,
                as_of: str = WINDOW_END) -> DataFrame:
    return pp.active_days(Tables(spark, base_dir).fact_subscriptions, since, as_of)


def invoice_schedule(spark: SparkSession, base_dir: str, through: str = BILLED_THROUGH) -> DataFrame:
    return pp.invoice_schedule(Tables(spark, base_dir).fact_subscriptions, through)


def assign_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return pp.assign_buckets(Tables(spark, base_dir).dim_account, "account_id", EXPERIMENT_SALT,
                             EXPERIMENT_BUCKETS)


def keyed_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    accounts = Tables(spark, base_dir).dim_account
    return pp.keyed_sample(accounts, "account_id", SAMPLE_SALT, SAMPLE_RATE).select(
        "account_id", "segment", "region", "first_seen_date")


def assign_dense_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return pp.dense_user_keys(Tables(spark, base_dir).dim_user)


def usage_daily_dense(spark: SparkSession, base_dir: str, start: str = WINDOW_START,
                      end: str = WINDOW_END) -> DataFrame:
    t = Tables(spark, base_dir)
    return pp.usage_daily_dense(t.fact_usage_daily, t.fact_subscriptions, start, end)

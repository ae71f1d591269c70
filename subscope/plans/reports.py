"""Reports on terms, activity and data drift: read the tables under a folder and run the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscope.operators import activity, drift, repair, terms
from subscope.operators.snapshot import mrr_month_end_account
from subscope.plans.builds import _out, _write_read
from subscope.plans.revenue import THROUGH
from subscope.sources import Tables

WATCHED = [("fact_invoices", "invoice_amount_usd", "invoice_month"), ("fact_usage_daily", "billable_units", "usage_date"),
           ("fact_usage_daily", "feature_events", "usage_date"),
           ("fact_subscriptions", "estimated_monthly_mrr_usd", "start_date"),
           ("fact_opportunities", "amount_usd", "created_date")]


def double_counted_mrr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches with several active terms of one account and plan, and the MRR that may count twice."""
    return terms.double_counted_mrr(Tables(spark, base_dir).fact_subscriptions)


def earned_revenue_bridge(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    """Month-end MRR reconciled to the revenue earned in the month."""
    t = Tables(spark, base_dir)
    return terms.earned_revenue_bridge(t.fact_subscriptions, t.fact_invoices, through)


def account_survival_by_segment(spark: SparkSession, base_dir: str, through: str = THROUGH) -> DataFrame:
    """How long paying accounts last, per segment."""
    t = Tables(spark, base_dir)
    return terms.account_survival_by_segment(mrr_month_end_account(t.fact_subscriptions, through), t.dim_account, through)


def revenue_audit_sample(spark: SparkSession, base_dir: str, as_of: str = THROUGH, size: int = 100) -> DataFrame:
    """A fixed number of paying accounts for an audit, with the MRR each stands for."""
    return terms.revenue_audit_sample(mrr_month_end_account(Tables(spark, base_dir).fact_subscriptions, as_of), as_of, size)


def session_funnel_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions that reach the paywall and the subscribe click, per month."""
    return activity.session_funnel_monthly(Tables(spark, base_dir).fact_product_events)


def active_users_any_period(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active users of months, quarters and years by segment and region, from written monthly sketches."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "active_users", base_dir)
    sketches = _write_read(spark, activity.monthly_user_sketches(t.fact_product_events, t.dim_account), f"{out}/monthly_users")
    return activity.active_users_any_period(sketches)


def column_drift_monthly(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Changes in the main numeric columns from month to month, from written monthly summaries."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "column_drift", base_dir)
    watched = [(table, getattr(t, table), column, date) for table, column, date in WATCHED]
    return drift.column_drift(_write_read(spark, drift.column_summaries(watched), f"{out}/column_summaries"))


def suggest_account_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each account id that the accounts table lacks, the known id it was most likely meant to be."""
    t = Tables(spark, base_dir)
    return repair.suggest_repairs(t.dim_account, [
        t.dim_user, t.fact_subscriptions, t.fact_usage_daily, t.fact_product_events, t.fact_invoices,
        t.fact_opportunities, t.fact_tickets])

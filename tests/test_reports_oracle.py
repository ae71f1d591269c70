"""Checks, preparation and business jobs against their reference SQL."""

from __future__ import annotations

import pytest

from subscope.plans import business, business_sql, checks, checks_sql, prepare, prepare_sql, reports, reports_sql
from tests.compare import assert_same, duck
from tests.conftest import small_dirs

CASES = {
    "earned_revenue_bridge": (reports.earned_revenue_bridge, reports_sql.EARNED_REVENUE_BRIDGE),
    "revenue_tie_out_monthly": (business.revenue_tie_out_monthly, business_sql.REVENUE_TIE_OUT_MONTHLY),
    "cac_payback_by_channel": (business.cac_payback_by_channel, business_sql.CAC_PAYBACK_BY_CHANNEL),
    "check_non_negative": (checks.check_non_negative, checks_sql.CHECK_NON_NEGATIVE),
    "check_plan_totals": (checks.check_plan_totals, checks_sql.CHECK_PLAN_TOTALS),
    "check_active_rule": (checks.check_active_rule, checks_sql.CHECK_ACTIVE_RULE),
    "mrr_assertions": (checks.mrr_assertions, checks_sql.MRR_ASSERTIONS),
    "check_movement_identity": (checks.check_movement_identity,
                                checks_sql.CHECK_MOVEMENT_IDENTITY),
    "check_references": (checks.check_references, checks_sql.CHECK_REFERENCES),
    "check_pricing": (checks.check_pricing, checks_sql.CHECK_PRICING),
    "check_unique_grain": (checks.check_unique_grain, checks_sql.CHECK_UNIQUE_GRAIN),
    "check_nrr_bounds": (checks.check_nrr_bounds, checks_sql.CHECK_NRR_BOUNDS),
    "check_slice_totals": (checks.check_slice_totals, checks_sql.CHECK_SLICE_TOTALS),
    "check_columns": (checks.check_columns, checks_sql.CHECK_COLUMNS),
    "check_contiguous_months": (checks.check_contiguous_months,
                                checks_sql.CHECK_CONTIGUOUS_MONTHS),
    "price_subscriptions": (prepare.price_subscriptions, prepare_sql.PRICE_SUBSCRIPTIONS),
    "active_days": (prepare.active_days, prepare_sql.ACTIVE_DAYS),
    "invoice_schedule": (prepare.invoice_schedule, prepare_sql.INVOICE_SCHEDULE),
    "assign_buckets": (prepare.assign_buckets, prepare_sql.ASSIGN_BUCKETS),
    "keyed_sample": (prepare.keyed_sample, prepare_sql.KEYED_SAMPLE),
    "assign_dense_ids": (prepare.assign_dense_ids, prepare_sql.ASSIGN_DENSE_IDS),
    "usage_daily_dense": (prepare.usage_daily_dense, prepare_sql.USAGE_DAILY_DENSE),
    "invoice_credit_rate_monthly": (business.invoice_credit_rate_monthly,
                                    business_sql.INVOICE_CREDIT_RATE_MONTHLY),
    "invoice_vs_mrr_variance": (business.invoice_vs_mrr_variance,
                                business_sql.INVOICE_VS_MRR_VARIANCE),
    "invoice_variance_by_plan": (business.invoice_variance_by_plan,
                                 business_sql.INVOICE_VARIANCE_BY_PLAN),
    "usage_vs_commit_monthly": (business.usage_vs_commit_monthly,
                                business_sql.USAGE_VS_COMMIT_MONTHLY),
    "seat_utilization_monthly": (business.seat_utilization_monthly,
                                 business_sql.SEAT_UTILIZATION_MONTHLY),
    "api_error_rate_monthly": (business.api_error_rate_monthly,
                               business_sql.API_ERROR_RATE_MONTHLY),
    "account_health_monthly": (business.account_health_monthly,
                               business_sql.ACCOUNT_HEALTH_MONTHLY),
    "opportunities_by_source_stage": (business.opportunities_by_source_stage,
                                      business_sql.OPPORTUNITIES_BY_SOURCE_STAGE),
    "win_rate_by_source": (business.win_rate_by_source, business_sql.WIN_RATE_BY_SOURCE),
    "pipeline_by_created_month": (business.pipeline_by_created_month,
                                  business_sql.PIPELINE_BY_CREATED_MONTH),
    "ticket_resolution_by_category": (business.ticket_resolution_by_category,
                                      business_sql.TICKET_RESOLUTION_BY_CATEGORY),
    "ticket_backlog_daily": (business.ticket_backlog_daily, business_sql.TICKET_BACKLOG_DAILY),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    job, query = CASES[name]
    for base in small_dirs():
        assert_same(job(spark, base), duck(base, query))

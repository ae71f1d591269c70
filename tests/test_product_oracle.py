"""Product jobs against their reference SQL on the small tables."""

from __future__ import annotations

import pytest

from subscope.plans import product as jobs
from subscope.plans import product_sql as sql
from tests.compare import assert_same, duck
from tests.conftest import small_dirs

CASES = {
    "user_retention_by_signup_cohort": (jobs.user_retention_by_signup_cohort, sql.USER_RETENTION_BY_SIGNUP_COHORT),
    "days_to_pql_by_cohort": (jobs.days_to_pql_by_cohort, sql.DAYS_TO_PQL_BY_COHORT),
    "pql_paid_conversion": (jobs.pql_paid_conversion, sql.PQL_PAID_CONVERSION),
    "account_signup": (jobs.account_signup, sql.ACCOUNT_SIGNUP),
    "account_activation_flags": (jobs.account_activation_flags, sql.ACCOUNT_ACTIVATION_FLAGS),
    "activation_7d_account": (jobs.activation_7d_account, sql.ACTIVATION_7D_ACCOUNT),
    "activation_curve": (jobs.activation_curve, sql.ACTIVATION_CURVE),
    "activation_7d_user": (jobs.activation_7d_user, sql.ACTIVATION_7D_USER),
    "activation_by_slice": (jobs.activation_by_slice, sql.ACTIVATION_BY_SLICE),
    "pql_window_counts": (jobs.pql_window_counts, sql.PQL_WINDOW_COUNTS),
    "pql_accounts": (jobs.pql_accounts, sql.PQL_ACCOUNTS),
    "pql_accounts_combined": (jobs.pql_accounts_combined, sql.PQL_ACCOUNTS_COMBINED),
    "product_funnel_monthly": (jobs.product_funnel_monthly, sql.PRODUCT_FUNNEL_MONTHLY),
    "monthly_active_users": (jobs.monthly_active_users, sql.MONTHLY_ACTIVE_USERS),
    "top_accounts_by_events": (jobs.top_accounts_by_events, sql.TOP_ACCOUNTS_BY_EVENTS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    job, query = CASES[name]
    for base in small_dirs():
        assert_same(job(spark, base), duck(base, query))


def test_approx_active_users_within_five_percent(spark):
    for base in small_dirs():
        approx = {r["month_start_date"]: r for r in
                  jobs.approx_monthly_active_users(spark, base).collect()}
        exact = {r["month_start_date"]: r for r in jobs.monthly_active_users(spark, base).collect()}
        assert approx.keys() == exact.keys()
        for m, r in exact.items():
            assert abs(approx[m]["approx_active_users"] - r["active_users"]) <= 0.05 * r["active_users"]
            assert abs(approx[m]["approx_active_accounts"] - r["active_accounts"]) \
                <= 0.05 * r["active_accounts"]

"""Results stay exact when one account holds a third of a fact table.

The skewed copies of the small tables below are made up for the test: every
third row of events, subscriptions or usage is moved to one account, which
then dominates that table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from subscope.plans import business, business_sql, product, product_sql
from tests.compare import TABLES, assert_same, duck
from tests.conftest import small_dirs

CASES = {
    "pql_window_counts": (product.pql_window_counts, product_sql.PQL_WINDOW_COUNTS),
    "pql_accounts": (product.pql_accounts, product_sql.PQL_ACCOUNTS),
    "pql_accounts_combined": (product.pql_accounts_combined, product_sql.PQL_ACCOUNTS_COMBINED),
    "account_activation_flags": (product.account_activation_flags,
                                 product_sql.ACCOUNT_ACTIVATION_FLAGS),
    "activation_curve": (product.activation_curve, product_sql.ACTIVATION_CURVE),
    "top_accounts_by_events": (product.top_accounts_by_events, product_sql.TOP_ACCOUNTS_BY_EVENTS),
    "monthly_active_users": (product.monthly_active_users, product_sql.MONTHLY_ACTIVE_USERS),
    "seat_utilization_monthly": (business.seat_utilization_monthly,
                                 business_sql.SEAT_UTILIZATION_MONTHLY),
}


def _skewed_copy(table: str) -> str:
    """The small tables with every third row of ``table`` moved to one account."""
    base = small_dirs()[0]
    folder = tempfile.mkdtemp(prefix="subscope-hot-")
    for t in TABLES:
        if t != table:
            os.symlink(os.path.join(base, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    rows = pq.read_table(os.path.join(base, f"{table}.parquet"))
    hot = pc.drop_null(rows.column("account_id"))[0].as_py()
    every_third = pa.array([i % 3 == 0 for i in range(rows.num_rows)])
    moved = pc.if_else(every_third, pa.scalar(hot), rows.column("account_id"))
    rows = rows.set_column(rows.schema.get_field_index("account_id"), "account_id", moved)
    pq.write_table(rows, os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.fixture(scope="module")
def skewed_dir() -> str:
    return _skewed_copy("fact_product_events")


@pytest.fixture(scope="module")
def skewed_subs_dir() -> str:
    return _skewed_copy("fact_subscriptions")


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_account_matches_reference_sql(spark, skewed_dir, name):
    job, query = CASES[name]
    assert_same(job(spark, skewed_dir), duck(skewed_dir, query))


USAGE_CASES = {
    "account_health_monthly": (business.account_health_monthly,
                               business_sql.ACCOUNT_HEALTH_MONTHLY),
    "usage_vs_commit_monthly": (business.usage_vs_commit_monthly,
                                business_sql.USAGE_VS_COMMIT_MONTHLY),
}


@pytest.fixture(scope="module")
def skewed_usage_dir() -> str:
    return _skewed_copy("fact_usage_daily")


@pytest.mark.parametrize("name", sorted(USAGE_CASES))
def test_hot_account_usage_matches_reference_sql(spark, skewed_usage_dir, name):
    job, query = USAGE_CASES[name]
    assert_same(job(spark, skewed_usage_dir), duck(skewed_usage_dir, query))

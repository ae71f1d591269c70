"""Invoice factors and SQL views.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from subscope.operators import prepare as pp
from subscope.sources import SCHEMAS, register_views
from tests.conftest import small_dirs

D = dt.date


def test_invoice_factor_and_credit(spark):
    subs = spark.createDataFrame([("A", "team", D(2024, 1, 15), D(2024, 3, 2), 10, None, 200.0),
                                  ("A", "team", D(2024, 1, 15), D(2024, 3, 2), 10, None, 200.0)],
                                 SCHEMAS["fact_subscriptions"])
    out = pp.invoice_schedule(subs, "2025-12-31", factor=1.075, credit=F.lit(12.345)).collect()
    assert [r["invoice_month"] for r in sorted(out)] == [D(2024, 1, 1), D(2024, 2, 1),
                                                         D(2024, 3, 1)]
    assert {r["invoice_amount_usd"] for r in out} == {215.0}
    assert {r["credit_amount_usd"] for r in out} == {12.35}


def test_register_views_for_sql(spark):
    register_views(spark, small_dirs()[0], ["dim_plan", "fact_subscriptions"])
    n = spark.sql("SELECT count(*) FROM fact_subscriptions s JOIN dim_plan p USING (plan_id)").first()[0]
    assert n > 0

"""Refreshed revenue tables against a full build, for mixed changes, and what a refresh leaves alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from subscope.operators.movements import mrr_movements
from subscope.operators.snapshot import mrr_month_end_account
from subscope.plans.incremental import publish_revenue, refresh_revenue
from subscope.sources import Tables
from tests.conftest import small_dirs

THROUGH = "2025-12-31"


def files(out):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(out) for name in names if name.startswith("part-")}


def assert_full_build(spark, subs, out):
    snapshot = mrr_month_end_account(subs, THROUGH)
    for table, wanted in (("mrr_month_end_account", snapshot), ("mrr_movements", mrr_movements(snapshot, THROUGH))):
        found = spark.read.parquet(f"{out}/{table}").select(wanted.columns)
        assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


@pytest.mark.parametrize("months", [("2025-12-02", None), ("2022-01-01", "2022-03-01")])
def test_added_changed_and_removed_rows(spark, tmp_path, months):
    subs = Tables(spark, small_dirs()[0]).fact_subscriptions
    start, end = (F.lit(m).cast("date") for m in months)
    odd = F.pmod(F.xxhash64("account_id"), F.lit(7))
    # Made up for the test: withdrawn, repriced and added terms, the latter only within the given months.
    extra = subs.where(odd == 3).withColumns({"start_date": start, "cancel_date": end})
    changed = subs.where(F.col("start_date") >= "2025-09-01").withColumn("estimated_monthly_mrr_usd", F.col("estimated_monthly_mrr_usd") + odd)
    loads = [subs, subs.unionByName(extra), subs.where((F.col("start_date") < "2025-09-01") & (odd != 1)).unionByName(changed)]
    out = str(tmp_path)
    publish_revenue(loads[0], out)
    for load in loads[1:]:
        refresh_revenue(load, out)
        assert_full_build(spark, load, out)


def test_untouched_months_stay_and_a_rerun_writes_nothing(spark, tmp_path):
    subs = Tables(spark, small_dirs()[0]).fact_subscriptions
    out = str(tmp_path)
    publish_revenue(subs, out)
    before = files(out)
    load = subs.unionByName(subs.limit(3).withColumns({"start_date": F.lit("2024-04-02").cast("date"), "cancel_date": F.lit("2024-06-10").cast("date")}))
    report = {str(r.month_end_date): r for r in refresh_revenue(load, out).collect()}
    assert {m for m, r in report.items() if r.restated_accounts} == {"2024-04-30", "2024-05-31"}
    after = files(out)
    gone = {path.split("month_start_date=")[1][:7] for path in before.keys() - after.keys()}
    assert gone == {"2024-04", "2024-05", "2024-06"}  # the last has movements only
    assert all(after[path] == time for path, time in before.items() if path in after)
    again = refresh_revenue(load, out).collect()
    assert files(out) == after and all(r.published_mrr == r.restated_mrr and not r.restated_accounts for r in again)

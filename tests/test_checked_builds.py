"""Builds that check their tables: results, reruns and what a failed check leaves behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from subscope.plans import builds, builds_sql, product_sql
from tests.compare import assert_same, duck
from tests.conftest import small_dirs

CASES = {
    "activation_7d_first_seen": (builds.activation_7d_first_seen, product_sql.ACTIVATION_7D_FIRST_SEEN),
    "revenue_slices_build": (builds.revenue_slices_build, builds_sql.REVENUE_SLICES_BUILD),
    "certified_revenue_refresh": (builds.certified_revenue_refresh, builds_sql.CERTIFIED_REVENUE_REFRESH),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tmp_path, name):
    job, query = CASES[name]
    base = small_dirs()[0]
    assert_same(job(spark, base, str(tmp_path)), duck(base, query))


def test_failed_check_keeps_the_published_tables(spark, tmp_path, monkeypatch):
    base, out = small_dirs()[0], f"{tmp_path}/certified_revenue"
    builds.certified_revenue_refresh(spark, base, str(tmp_path))
    first = builds.published_revenue(spark, out)
    with monkeypatch.context() as patched:
        # Made up for the test: a check that always finds a fault.
        patched.setattr(builds.qa, "mrr_assertions", lambda *_: spark.range(1).select(F.lit(1).alias("faults")))
        with pytest.raises(ValueError, match="faults"):
            builds.certified_revenue_refresh(spark, base, str(tmp_path))
    assert builds.published_revenue(spark, out) == first
    builds.certified_revenue_refresh(spark, base, str(tmp_path))
    again = builds.published_revenue(spark, out)
    assert again != first
    for table in ("mrr_movements", "nrr_monthly", "arr_bridge"):
        old, new = (spark.read.parquet(f"{run}/{table}") for run in (first, again))
        assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()


def test_slices_that_do_not_add_up_leave_the_last_table(spark, tmp_path, monkeypatch):
    base = small_dirs()[0]
    rows = builds.revenue_slices_build(spark, base, str(tmp_path)).count()
    slices = builds.rv.revenue_slices
    # Made up for the test: the slices lose a region.
    monkeypatch.setattr(builds.rv, "revenue_slices", lambda *a: slices(*a).where("slice_value <> 'us'"))
    with pytest.raises(ValueError, match="slices differ"):
        builds.revenue_slices_build(spark, base, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/revenue_slices/revenue_slices").count() == rows

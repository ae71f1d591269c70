"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from subscope.__main__ import jobs, main
from subscope.plans import product, revenue
from tests.conftest import small_dirs


def test_runs_a_job_with_typed_parameters(spark):
    base = small_dirs()[0]
    out = os.path.join(tempfile.mkdtemp(prefix="subscope-cli-"), "pit")
    main(["mrr_point_in_time", base, out, "--param", "as_of=2025-03-31"])
    got = sorted(spark.read.parquet(out).collect())
    assert got == sorted(revenue.mrr_point_in_time(spark, base, as_of="2025-03-31").collect())
    out2 = os.path.join(os.path.dirname(out), "top")
    main(["top_accounts_by_events", base, out2, "--param", "k=3"])
    assert sorted(spark.read.parquet(out2).collect()) == \
        sorted(product.top_accounts_by_events(spark, base, k=3).collect())


def test_lists_every_plan_job_and_rejects_unknown_names():
    known = jobs()
    assert {"arr_bridge", "events_load", "streaming_pql_alerts", "churn_risk_scores"} <= set(known)
    with pytest.raises(SystemExit):
        main(["no_such_job", "in", "out"])

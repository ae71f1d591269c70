"""Reports on terms, activity and drift against reference SQL, hand-worked cases and planted shifts."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from subscope.operators import activity, drift, repair, terms
from subscope.plans import reports, reports_sql
from tests.compare import assert_same, duck
from tests.conftest import small_dirs

EXACT = {
    "double_counted_mrr": (reports.double_counted_mrr, reports_sql.DOUBLE_COUNTED_MRR),
    "account_survival_by_segment": (reports.account_survival_by_segment, reports_sql.ACCOUNT_SURVIVAL_BY_SEGMENT),
    "revenue_audit_sample": (reports.revenue_audit_sample, reports_sql.REVENUE_AUDIT_SAMPLE),
    "suggest_account_repairs": (reports.suggest_account_repairs, reports_sql.SUGGEST_ACCOUNT_REPAIRS),
    "session_funnel_monthly": (reports.session_funnel_monthly, reports_sql.SESSION_FUNNEL_MONTHLY),
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_reference_sql(spark, name):
    job, query = EXACT[name]
    for base in small_dirs():
        assert_same(job(spark, base), duck(base, query))


def test_active_users_are_within_the_promised_error(spark, tmp_path):
    for base in small_dirs():
        found = {tuple(r)[:4]: r.approx_users for r in reports.active_users_any_period(spark, base, str(tmp_path)).collect()}
        exact = {(t, start.date(), s if isinstance(s, str) else None, r if isinstance(r, str) else None): n for t, start, s, r, n in
                 duck(base, reports_sql.ACTIVE_USERS_ANY_PERIOD).itertuples(index=False)}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_sketches_of_many_users(spark):
    events = spark.range(60_000).selectExpr("'A' as account_id", "concat('U', id div 3 * (1 + id % 3)) as user_id",
                                            "cast(add_months(date'2025-01-01', cast(id % 3 as int)) as timestamp_ntz) as event_timestamp")
    accounts = spark.createDataFrame([("A", "mid", "us")], "account_id string, segment string, region string")
    exact = events.select("user_id").distinct().count()
    found = activity.active_users_any_period(activity.monthly_user_sketches(events, accounts))
    year = found.where("period_type = 'year' and segment is null and region is null").first().approx_users
    assert abs(year - exact) < 0.05 * exact


def test_overlaps_change_where_a_term_starts_or_ends(spark):
    day = lambda n: dt.date(2025, 1, n)
    rows = [("a", "p", day(1), day(20), 10.0), ("a", "p", day(5), day(10), 4.0), ("a", "p", day(10), None, 6.0),
            ("a", "q", day(1), None, 9.0), ("a", "p", day(7), day(7), 50.0), ("a", "p", day(1), day(20), 10.0)]
    subs = spark.createDataFrame(rows, "account_id string, plan_id string, start_date date, cancel_date date, estimated_monthly_mrr_usd double")
    found = sorted(tuple(r)[2:] for r in terms.double_counted_mrr(subs).collect())
    assert found == [(day(5), day(10), 2, 14.0, 4.0), (day(10), day(20), 2, 16.0, 6.0)]


def test_survival_of_a_hand_worked_case(spark):
    months = {"a": range(1, 13), "b": range(1, 4), "c": [1, 2, 5, 6], "d": range(9, 13), "e": [12]}
    rows = [(k, "p", dt.date(2025, m, 1), 5.0) for k, every in months.items() for m in every]
    snapshot = spark.createDataFrame(rows, "account_id string, plan_id string, month_start_date date, monthly_recurring_revenue double")
    accounts = spark.createDataFrame([(k, "mid", "us") for k in "abcde"], "account_id string, segment string, region string")
    found = {r.age_months: r for r in terms.account_survival_by_segment(snapshot, accounts, "2025-12-31").collect()}
    assert {k: (r.at_risk, r.lost) for k, r in found.items()} == {
        1: (4, 0), 2: (4, 1), 3: (3, 1), **{k: (1, 0) for k in range(4, 12)}}
    assert math.isclose(found[11].survival, 0.75 * 2 / 3)
    assert math.isclose(found[3].std_error, 0.5 * math.sqrt(1 / 12 + 1 / 6))


def test_planted_shifts_are_flagged_and_stable_columns_are_not(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("id", "add_months(date'2025-01-01', cast(id % 4 as int)) as day", "pmod(hash(id), 1000) as u")
    table = rows.selectExpr("day", "cast(u as double) as stable", "if(month(day) = 3, u * 1.4, u) as moved",
                            "if(u % 10 < 2 * month(day), null, 5) as thinned")
    watched = [("t", table, c, "day") for c in ("stable", "moved", "thinned")]
    found = {(r.column_name, r.month_start_date.month): r for r in drift.column_drift(drift.column_summaries(watched)).collect()}
    assert {k for k, r in found.items() if r.drifted} == {("moved", 3), ("moved", 4)}
    assert abs(found["moved", 3]["shift"] - (1 - 1 / 1.4)) < 0.03 and found["stable", 1]["shift"] is None
    assert [round(found["thinned", m].null_share, 1) for m in (1, 2, 3, 4)] == [0.2, 0.4, 0.6, 0.8]


def test_drift_equals_exact_shares(spark, tmp_path):
    base = small_dirs()[0]
    found = {(r.month_start_date): r for r in reports.column_drift_monthly(spark, base, str(tmp_path))
             .where("column_name = 'billable_units'").collect()}
    values: dict[dt.date, list] = {}
    for month, value in duck(base, "SELECT date_trunc('month', usage_date) AS m, billable_units FROM fact_usage_daily").itertuples(index=False):
        values.setdefault(month.date(), []).append(value)
    months = sorted(values)
    for before, now in zip(months, months[1:]):
        a, b = values[before], values[now]
        share = lambda rows, x: sum(v <= x for v in rows) / len(rows)
        exact = max(abs(share(a, x) - share(b, x)) for x in {*a, *b})
        assert abs(found[now]["shift"] - exact) <= 0.02 and found[now].row_count == len(b)


def test_repairs_of_odd_ids(spark):
    known = spark.createDataFrame([(k,) for k in ("A100", "A101", "B2", "", "B2", None)], "account_id string")
    rows = spark.createDataFrame([(k,) for k in ("A10", "A1005", "a100", "x" * 500, "ZZZZZ", "B2", None, "A1005", "é")], "account_id string")
    found = {tuple(r) for r in repair.suggest_repairs(known, [rows, rows]).collect()}
    assert found == {("A10", 2, 1, None), ("A1005", 4, 1, "A100"), ("a100", 2, 1, "A100"), ("x" * 500, 2, None, None),
                     ("ZZZZZ", 2, None, None), ("é", 2, 1, "")}


def physical_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_shortened_ids_are_never_sent_whole_to_every_task(spark):
    ids = lambda first: spark.range(first, first + 3000).select(F.format_string("A%05d", "id").alias("account_id"))
    found = repair.suggest_repairs(ids(0), [ids(2999)])
    assert not re.search(r"BroadcastHashJoin \[part", physical_plan(found)) and re.search(r"SortMergeJoin \[part", physical_plan(found))
    assert found.count() == 2999


def test_sessions_of_a_hand_worked_case_need_one_sort(spark):
    use, see, click = "job_run", "paywall_view", "subscribe_click"
    visits = {"in order": [(0, use), (9, see), (39, click)], "too late": [(0, use), (9, see), (40, click)],
              "at once": [(5, click), (5, see), (5, use)], "click first": [(0, use), (1, click), (2, see)],
              "view first": [(0, see), (1, use), (2, click)], "again": [(0, use), (0, use), (3, see), (3, see), (4, click), (5, use), (6, click)],
              "two visits": [(0, use), (1, see), (100, see), (101, click), (102, use), (103, see)], "other": [(0, "login")]}
    start = dt.datetime(2025, 1, 31, 12)
    rows = [(user, start + dt.timedelta(minutes=m), name) for user, own in visits.items() for m, name in own] + [(None, start, use)]
    found = activity.session_funnel_monthly(spark.createDataFrame(rows, "user_id string, event_timestamp timestamp_ntz, event_name string"))
    assert len(re.findall(r"\bSort \[", physical_plan(found))) == 1
    assert [tuple(r) for r in found.collect()] == [(dt.date(2025, 1, 1), 10, 8, 7, 3)]

"""Planted defects, invariants and plan shapes.

Defect rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from subscope.operators import movements as mv
from subscope.operators import quality as q
from subscope.operators import revenue as rv
from subscope.operators import snapshot as sn
from subscope.sources import SCHEMAS, Tables
from tests.conftest import small_dirs

D = dt.date
THROUGH = "2025-12-31"


def _subs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fact_subscriptions"])


BASE = [("A", "pro", D(2024, 1, 10), None, 12, None, 600.0),
        ("B", "team", D(2024, 1, 5), D(2024, 3, 20), 5, None, 100.0)]


def test_negative_mrr_is_found(spark):
    subs = _subs(spark, BASE + [("C", "team", D(2024, 1, 1), None, 1, None, -20.0)])
    assert q.check_non_negative(subs).first()[0] == 1
    snap = sn.mrr_month_end_account(subs, "2024-03-31")
    moves = mv.mrr_movements_exact(snap, "2024-03-31", with_plan=False)
    assert any(r["residual"] != 0 for r in q.check_movement_identity(moves).collect())


def test_row_after_cancellation_breaks_the_active_rule(spark):
    subs = _subs(spark, BASE)
    snap = sn.mrr_month_end_account(subs, "2024-03-31")
    bad = spark.createDataFrame([(D(2024, 3, 1), D(2024, 3, 31), "B", "team", 100.0)],
                                snap.schema)
    assert q.check_active_rule(snap.unionByName(bad), subs, "2024-03-31").first()[0] == 1


def test_orphans_prices_duplicates_bounds_and_gaps_are_found(spark):
    subs = _subs(spark, BASE + [("Z", "gold", D(2024, 1, 1), None, 2, None, 99.0)])
    accounts = spark.createDataFrame([("A", "mid", "us", D(2024, 1, 1)),
                                      ("B", "small", "eu", D(2024, 1, 1)),
                                      ("B", "small", "eu", D(2024, 1, 1)),
                                      ("A", "MID", None, D(2024, 1, 1))], SCHEMAS["dim_account"])
    plans = spark.createDataFrame([("pro", "Pro", "seat", 50.0, None),
                                   ("team", "Team", "seat", 20.0, None)], SCHEMAS["dim_plan"])
    orphans = q.orphan_rows(subs, "account_id", accounts, "account_id").first()[0]
    assert orphans == 1
    assert q.orphan_rows(subs, "plan_id", plans, "plan_id").first()[0] == 1
    pricing = {r["plan_id"]: r["mismatched_rows"] for r in q.check_pricing(subs, plans).collect()}
    assert pricing == {"pro": 0, "team": 0}
    wrong = _subs(spark, [("A", "pro", D(2024, 1, 10), None, 12, None, 601.0)])
    assert q.check_pricing(wrong, plans).where("plan_id = 'pro'").first()["mismatched_rows"] == 1
    dups = {r["key_value"]: (r["row_count"], r["distinct_rows"])
            for r in q.duplicate_keys(accounts, "account_id").collect()}
    assert dups == {"A": (2, 2), "B": (2, 1)}
    nrr = spark.createDataFrame([(D(2024, 1, 31), 250.0), (D(2024, 2, 29), None),
                                 (D(2024, 3, 31), 200.0)], "month_end_date date, current_month_nrr double")
    assert [r[0] for r in q.check_nrr_bounds(nrr).collect()] == [D(2024, 1, 31)]
    inv = spark.createDataFrame([(D(2024, 1, 1), "A", "pro", 1.0, 0.0),
                                 (D(2024, 3, 15), "A", "pro", 1.0, None)], SCHEMAS["fact_invoices"])
    assert [tuple(r) for r in q.check_contiguous_months(inv).collect()] == [("A", D(2024, 2, 1))]
    rules = {(r["column_name"], r["rule"]): r["violations"]
             for r in q.check_columns({"dim_account": accounts},
                                      [x for x in q.COLUMN_RULES if x.table == "dim_account"])
             .collect()}
    assert rules[("segment", "allowed")] == 1 and rules[("region", "required")] == 1


def test_dropped_slice_shows_in_slice_totals(spark):
    base = small_dirs()[0]
    t = Tables(spark, base)
    moves = mv.mrr_movements_exact(sn.mrr_month_end_account(t.fact_subscriptions, THROUGH),
                                   THROUGH, with_plan=False)
    sliced = rv.arr_bridge_by_slice(moves, t.dim_account)
    total = rv.arr_bridge(moves)
    ok = q.check_slice_totals(sliced, total)
    assert ok.where(F.abs("difference") > 0.005 * 5).count() == 0
    dropped = sliced.where(F.col("segment") != "mid")
    assert q.check_slice_totals(dropped, total).where(F.abs("difference") > 1).count() > 0


@pytest.mark.parametrize("base", small_dirs())
def test_revenue_invariants(spark, base):
    t = Tables(spark, base)
    subs = t.fact_subscriptions.where(F.col("estimated_monthly_mrr_usd") >= 0)
    snap = sn.mrr_month_end_account(subs, THROUGH)
    moves = mv.mrr_movements_exact(snap, THROUGH, with_plan=False)
    assert {r["residual"] for r in q.check_movement_identity(moves).collect()} == {0.0}
    # Each month starts where the previous one ended.
    bridge = sorted(rv.arr_bridge(moves).collect(), key=lambda r: r["month_end_date"])
    for prev, cur in zip(bridge, bridge[1:]):
        assert cur["starting_arr"] == prev["ending_arr"]
    grr = {r["month_end_date"]: r["grr"] for r in rv.grr_monthly(moves).collect()}
    kpis = {r["month_end_date"]: r for r in rv.revenue_kpis_monthly(moves).collect()}
    for m, g in grr.items():
        assert g <= 1.0
        assert kpis[m]["grr"] <= 1.0
    for r in rv.retention_by_slice(moves, t.dim_account).collect():
        assert r["grr"] <= r["nrr"] + 1e-12 and r["grr"] <= 1.0
    # The snapshot at a month end equals the point-in-time MRR on that date.
    e = D(2025, 6, 30)
    pit = rv.mrr_point_in_time(subs, e).first()
    at_e = snap.where(F.col("month_end_date") == e).agg(F.sum("monthly_recurring_revenue")).first()[0]
    assert abs(pit["total_mrr"] - at_e) < 1e-6


def test_repartitioning_changes_nothing(spark):
    base = small_dirs()[-1]
    t = Tables(spark, base)
    subs = t.fact_subscriptions
    a = rv.arr_bridge(mv.mrr_movements_exact(sn.mrr_month_end_account(subs, THROUGH), THROUGH))
    spread = subs.repartition(7, "plan_id")
    b = rv.arr_bridge(mv.mrr_movements_exact(sn.mrr_month_end_account(spread, THROUGH), THROUGH))
    assert sorted(a.collect()) == sorted(b.collect())


def test_partition_layout_changes_nothing_for_windows_hashes_and_offsets(spark):
    from subscope.operators import business as bz
    from subscope.operators import prepare as pp
    from subscope.operators import product as pr
    t = Tables(spark, small_dirs()[-1])
    users, events, tickets = t.dim_user, t.fact_product_events, t.fact_tickets
    pairs = [
        (pp.dense_user_keys(users), pp.dense_user_keys(users.repartition(11))),
        (bz.ticket_backlog_daily(tickets, THROUGH),
         bz.ticket_backlog_daily(tickets.repartition(5, "category"), THROUGH)),
        (pr.activation_curve(t.dim_account, events),
         pr.activation_curve(t.dim_account.repartition(3), events.repartition(9, "user_id"))),
        (pr.top_accounts_by_events(events), pr.top_accounts_by_events(events.repartition(13))),
    ]
    for a, b in pairs:
        assert sorted(a.collect()) == sorted(b.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_only_jobs() -> dict:
    """Every job of (spark, folder) in the plan modules that only reads.

    Build and streaming jobs write tables and are tested elsewhere; the churn
    score fits its model when called, so its plan is not a lazy DataFrame.
    """
    import inspect

    from subscope.plans import business, checks, churn, prepare, product, revenue
    jobs = {}
    for module in [revenue, product, business, checks, prepare, churn]:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "base_dir"]):
                jobs[name] = fn
    jobs.pop("churn_risk_scores")
    return jobs


@pytest.mark.parametrize("name", sorted(_read_only_jobs()))
def test_plans_have_no_cartesian_or_python_steps(spark, name):
    plan = _plan(_read_only_jobs()[name](spark, os.path.join(small_dirs()[0])))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"]:
        assert bad not in plan, f"{name} plans {bad}"


def test_event_filters_reach_the_scan(spark):
    from subscope.operators import product as pr
    events = Tables(spark, small_dirs()[0]).fact_product_events
    plan = _plan(pr.account_signup(Tables(spark, small_dirs()[0]).dim_account, events))
    assert "PushedFilters: [IsNotNull(event_name), IsNotNull(account_id), EqualTo(event_name,signup)]" \
        in plan or "EqualTo(event_name,signup)" in plan


def test_plan_grain_movements_show_migration_and_net_to_account_change(spark):
    # Account A moves from 'team' to 'pro' at the start of March; B stays put.
    subs = _subs(spark, [("A", "team", D(2024, 1, 10), D(2024, 3, 1), 5, None, 100.0),
                         ("A", "pro", D(2024, 3, 1), None, 10, None, 250.0),
                         ("B", "team", D(2024, 1, 5), None, 5, None, 100.0)])
    snap = sn.mrr_month_end_account(subs, "2024-04-30")
    by_plan = mv.mrr_movements_by_plan(snap, "2024-04-30")
    march = {(r["account_id"], r["plan_id"]): r for r in
             by_plan.where(F.col("month_end_date") == D(2024, 3, 31)).collect()}
    assert march[("A", "team")]["movement_type"] == "churn"
    assert march[("A", "team")]["churned_mrr"] == 100.0
    assert march[("A", "pro")]["movement_type"] == "new"
    assert march[("A", "pro")]["new_mrr"] == 250.0
    assert march[("B", "team")]["movement_type"] == "flat"
    account = {(r["account_id"], r["month_end_date"]): r for r in
               mv.mrr_movements(snap, "2024-04-30").collect()}
    assert account[("A", D(2024, 3, 31))]["movement_type"] == "expansion"
    net = (by_plan.groupBy("account_id", "month_end_date")
           .agg(F.sum(F.col("current_month_mrr") - F.col("previous_month_mrr")).alias("d"))
           .collect())
    assert len(net) == len(account)
    for r in net:
        a = account[(r["account_id"], r["month_end_date"])]
        assert abs(r["d"] - (a["current_month_mrr"] - a["previous_month_mrr"])) < 1e-9


def test_commitment_counts_rows_active_at_the_month_end(spark):
    from subscope.operators import business as bz
    # Made-up seat rows: cancelled on the January month end, on the first of
    # February, and never; plus a row on a plan outside the filter.
    subs = _subs(spark, [("A", "team", D(2024, 1, 10), D(2024, 1, 31), 5, None, 100.0),
                         ("B", "team", D(2024, 1, 10), D(2024, 2, 1), 7, None, 140.0),
                         ("C", "team", D(2024, 1, 31), None, 3, None, 60.0),
                         ("C", "pro", D(2024, 1, 1), None, 9, None, 900.0)])
    plans = spark.createDataFrame([("team",)], ["plan_id"])
    got = {(r["account_id"], r["month_start_date"]): r["committed"] for r in
           bz.committed_by_month(subs, plans, "seats_committed", "2024-01-01", "2024-02-01")
           .collect()}
    assert got == {("B", D(2024, 1, 1)): 7, ("C", D(2024, 1, 1)): 3, ("C", D(2024, 2, 1)): 3}

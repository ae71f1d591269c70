"""Small hand-built tables with known answers: movements, boundaries, activation and PQL.

All rows below are made up for the tests; dates are in 2024.
"""

from __future__ import annotations

import datetime as dt

import pytest

from subscope.operators import movements as mv
from subscope.operators import prepare as pp
from subscope.operators import product as pr
from subscope.operators import quality as q
from subscope.operators import revenue as rv
from subscope.operators import snapshot as sn
from subscope.sources.schemas import SCHEMAS

D = dt.date
TS = dt.datetime
THROUGH = "2024-03-31"


def subs_df(spark, rows):
    full = [(a, p, s, c, None, None, m) for a, p, s, c, m in rows]
    return spark.createDataFrame(full, SCHEMAS["fact_subscriptions"])


# Four movements: expansion (A), churn (B), new (C) and a plan change with contraction (D).
F1 = [("A", "pro", D(2024, 1, 10), D(2024, 2, 10), 600.0),
      ("A", "pro", D(2024, 2, 10), None, 800.0),
      ("B", "pro", D(2024, 1, 5), D(2024, 2, 20), 500.0),
      ("C", "team", D(2024, 2, 1), None, 300.0),
      ("D", "pro", D(2024, 1, 31), D(2024, 2, 15), 700.0),
      ("D", "team", D(2024, 2, 15), None, 400.0)]


@pytest.fixture
def f1(spark):
    # An exact repeated row must not change anything.
    return subs_df(spark, F1 + [F1[0]])


def _by_month(df, key="month_end_date"):
    return {r[key]: r for r in df.collect()}


def test_movements_and_bridge(f1):
    snap = sn.mrr_month_end_account(f1, THROUGH)
    moves = mv.mrr_movements(snap, THROUGH)
    feb = {r["account_id"]: r for r in moves.where("month_end_date = '2024-02-29'").collect()}
    assert feb["A"]["movement_type"] == "expansion" and feb["A"]["expansion_mrr"] == 200
    assert feb["B"]["movement_type"] == "churn" and feb["B"]["churned_mrr"] == 500
    assert feb["C"]["movement_type"] == "new" and feb["C"]["new_mrr"] == 300
    assert feb["D"]["movement_type"] == "contraction" and feb["D"]["contraction_mrr"] == 300
    assert feb["D"]["plan_id"] == "team"
    bridge = _by_month(rv.arr_bridge(mv.mrr_movements_exact(snap, THROUGH)))
    jan, febb, mar = (bridge[D(2024, 1, 31)], bridge[D(2024, 2, 29)], bridge[D(2024, 3, 31)])
    assert (jan["starting_arr"], jan["est_new_arr"], jan["ending_arr"]) == (0, 21600, 21600)
    assert (febb["starting_arr"], febb["ending_arr"], febb["net_new_arr"]) == (21600, 18000, -3600)
    assert (mar["net_new_arr"], mar["ending_arr"]) == (0, 18000)
    assert all(r["recon_diff"] == 0 for r in bridge.values())


def test_nrr_and_grr(f1):
    snap = sn.mrr_month_end_account(f1, THROUGH)
    moves = mv.mrr_movements_exact(snap, THROUGH)
    nrr = _by_month(rv.nrr_monthly(moves))
    assert nrr[D(2024, 1, 31)]["current_month_nrr"] is None
    assert nrr[D(2024, 2, 29)]["current_month_nrr"] == 66.67
    assert nrr[D(2024, 3, 31)]["current_month_nrr"] == 100.0
    grr = _by_month(rv.grr_monthly(moves))
    assert D(2024, 1, 31) not in grr
    assert grr[D(2024, 2, 29)]["grr"] == 0.5556 and grr[D(2024, 3, 31)]["grr"] == 1.0


def test_phantom_month_without_closing_month(f1):
    snap = sn.mrr_month_end_account(f1, THROUGH)
    open_ended = mv.mrr_movements(snap)
    april = open_ended.where("month_end_date = '2024-04-30'").collect()
    assert {r["movement_type"] for r in april} == {"churn"}
    assert sum(r["churned_mrr"] for r in april) == 1500


def test_active_rule_holds_with_two_terms_on_one_plan(spark, f1):
    first, last = D(2024, 1, 1), D(2024, 3, 1)
    incl = sn.mrr_month_end_inclusive(f1, first, last)
    assert q.check_active_rule(incl, f1, THROUGH).first()[0] == 0


# Boundaries: cancel on a month end (E), inside one month (F), return (G),
# concurrent terms (H) and a free plan (I).
F2 = [("E", "team", D(2024, 1, 15), D(2024, 2, 29), 100.0),
      ("F", "usage", D(2024, 2, 3), D(2024, 2, 20), 130.0),
      ("G", "team", D(2024, 1, 1), D(2024, 2, 5), 40.0),
      ("G", "team", D(2024, 3, 10), None, 60.0),
      ("H", "team", D(2024, 1, 1), None, 200.0),
      ("H", "usage", D(2024, 1, 1), None, 130.0),
      ("I", "free", D(2024, 1, 1), None, 0.0)]


def test_subscription_boundaries(spark):
    subs = subs_df(spark, F2)
    snap = sn.mrr_month_end_account(subs, THROUGH)
    totals = {r[0]: r[1] for r in sn.mrr_month_end_total(snap).collect()}
    assert [totals[D(2024, m, d)] for m, d in [(1, 31), (2, 29), (3, 31)]] == [470, 330, 390]
    incl = sn.mrr_month_end_inclusive(subs, D(2024, 1, 1), D(2024, 3, 1))
    totals = {r[0]: r[1] for r in sn.mrr_month_end_total(incl).collect()}
    assert [totals[D(2024, m, d)] for m, d in [(1, 31), (2, 29), (3, 31)]] == [470, 430, 390]
    assert snap.where("account_id = 'F'").count() == 0
    moves = mv.mrr_movements(snap, THROUGH)
    g = {r["month_end_date"]: r["movement_type"] for r in moves.where("account_id = 'G'").collect()}
    assert g == {D(2024, 1, 31): "new", D(2024, 2, 29): "churn", D(2024, 3, 31): "new"}
    h = moves.where("account_id = 'H'").collect()
    assert len(h) == 3 and {r["plan_id"] for r in h} == {"team"}
    assert {r["current_month_mrr"] for r in h} == {330}
    i = moves.where("account_id = 'I'").collect()
    assert {r["movement_type"] for r in i} == {"flat"}
    assert all(r[c] == 0 for r in i for c in mv.MOVEMENT_AMOUNTS)


def test_catalogue_pricing_examples(spark):
    plans = spark.createDataFrame(
        [("free", "Free", "seat", 0.0, None), ("pro", "Pro", "seat", 50.0, None),
         ("usage", "Usage", "usage", 0.0, 0.02)], SCHEMAS["dim_plan"])
    rows = [("X", "pro", D(2024, 1, 1), None, 12, None, 600.0),
            ("Y", "usage", D(2024, 1, 1), None, None, 6500, 130.0),
            ("Z", "free", D(2024, 1, 1), None, None, None, 0.0),
            ("W", "pro", D(2024, 1, 1), None, None, None, 10.0),
            ("V", "trial", D(2024, 1, 1), None, 3, None, 1.0)]
    subs = spark.createDataFrame(rows, SCHEMAS["fact_subscriptions"])
    priced = {r["account_id"]: r["priced_mrr_usd"] for r in pp.price_subscriptions(subs, plans).collect()}
    assert priced == {"X": 600.0, "Y": 130.0, "Z": 0.0, "W": None, "V": None}


# Activation and PQL: one user per account.
ACCOUNTS = [("P", "mid", "us", D(2024, 1, 1)), ("Q", "mid", "us", D(2024, 1, 1)),
            ("R", "small", "eu", D(2024, 2, 1)), ("S", "small", "eu", D(2024, 2, 5)),
            ("T", "enterprise", "apac", D(2024, 1, 20)), ("U", None, " EU", D(2024, 1, 20))]
EVENTS = [(TS(2024, 1, 10, 12), "P", "uP", "signup"),
          (TS(2024, 1, 17, 12), "P", "uP", "project_create"),
          (TS(2024, 1, 10, 8), "Q", "uQ", "api_call"),
          (TS(2024, 1, 10, 12), "Q", "uQ", "signup"),
          (TS(2024, 2, 3), "R", "uR", "file_upload"),
          (TS(2024, 1, 25), "T", "uT", "signup"),
          (TS(2024, 2, 2), "T", "uT", "job_run"),
          (TS(2024, 2, 3), "T", "uT", "job_run"),
          (TS(2024, 2, 4), "T", "uT", "api_call"),
          (TS(2024, 1, 25), "U", "uU", "SIGNUP"),
          (TS(2024, 2, 22), "U", "uU", "subscribe_click"),
          (TS(2024, 2, 22), "U", None, "subscribe_click")]


@pytest.fixture
def product_tables(spark):
    accounts = spark.createDataFrame(ACCOUNTS + [ACCOUNTS[0]], SCHEMAS["dim_account"])
    rows = [(t, a, u, n, t) for t, a, u, n in EVENTS]
    events = spark.createDataFrame(rows + rows[:2], SCHEMAS["fact_product_events"])
    return accounts, events


def test_account_and_user_activation(product_tables):
    accounts, events = product_tables
    flags = {r["account_id"]: r["activated_7d_flag"]
             for r in pr.account_activation_flags(accounts, events).collect()}
    assert flags == {"P": False, "Q": True, "R": True, "S": False, "T": False, "U": False}
    cohorts = {r["signup_month"].month: (r["signups"], r["activated_7d"], r["activation_rate_7d"])
               for r in pr.activation_7d_account(accounts, events).collect()}
    assert cohorts == {1: (4, 1, 0.25), 2: (2, 1, 0.5)}
    users = pr.activation_7d_user(events).collect()
    assert [(r["signups"], r["activated_7d"], r["activation_rate_7d"]) for r in users] == \
        [(4, 1, 0.25)]


def test_pql_rules(product_tables):
    _, events = product_tables
    per_event = {r["account_id"]: r["pql_month"].month for r in pr.pql_accounts(events).collect()}
    assert per_event == {"U": 1}
    combined = {r["account_id"]: r["pql_month"].month
                for r in pr.pql_accounts_combined(events).collect()}
    assert combined == {"T": 2, "U": 2}
    q_at = {r["account_id"]: r["qualified_at"] for r in pr.pql_qualified(events).collect()}
    assert q_at["T"] == TS(2024, 2, 4) and q_at["U"] == TS(2024, 2, 22)


def test_activation_by_slice_sums_to_all_accounts(spark, product_tables):
    accounts, events = product_tables
    subs = subs_df(spark, [("P", "pro", D(2024, 1, 1), None, 10.0),
                           ("P", "team", D(2024, 1, 1), None, 10.0)])
    rows = pr.activation_by_slice(accounts, events, subs).collect()
    by_type = {}
    for r in rows:
        by_type.setdefault(r["slice_type"], 0)
        by_type[r["slice_type"]] += r["signups"]
    assert by_type == {"segment": 6, "region": 6, "plan": 6}
    plans = {r["slice_value"] for r in rows if r["slice_type"] == "plan"}
    assert plans == {"team", "none"}
    regions = {r["slice_value"] for r in rows if r["slice_type"] == "region"}
    assert regions == {"us", "eu", "apac"}
    assert "unknown" in {r["slice_value"] for r in rows if r["slice_type"] == "segment"}

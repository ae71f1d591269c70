"""Reports checked against other reports they must agree with."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

from subscope.operators.revenue import account_month_mrr, with_slices
from subscope.plans import business, product, revenue
from subscope.sources import Tables
from tests.conftest import small_dirs


def test_curve_day_seven_is_seven_day_activation(spark):
    for base in small_dirs():
        curve = {r["signup_month"]: r for r in
                 product.activation_curve(spark, base).where("day_n = 7").collect()}
        seven = {r["signup_month"]: r for r in product.activation_7d_account(spark, base).collect()}
        assert curve.keys() == seven.keys()
        for m, r in seven.items():
            assert curve[m]["signups"] == r["signups"]
            assert curve[m]["activated"] == r["activated_7d"]


def test_curve_never_falls(spark):
    for base in small_dirs():
        rows = product.activation_curve(spark, base).orderBy("signup_month", "day_n").collect()
        assert len({r["signup_month"] for r in rows}) * 28 == len(rows)
        for a, b in zip(rows, rows[1:]):
            if a["signup_month"] == b["signup_month"]:
                assert b["activated"] >= a["activated"]


def test_backlog_after_last_ticket_is_unresolved_count(spark):
    for base in small_dirs():
        report = {r["category"]: r for r in
                  business.ticket_resolution_by_category(spark, base).collect()}
        # Far enough out that every opening and resolution has happened.
        last = {r["category"]: r for r in business.ticket_backlog_daily(spark, base, "2030-12-31")
                .where("day = DATE'2030-12-31'").collect()}
        assert last.keys() == report.keys()
        for c, r in report.items():
            assert last[c]["open_tickets"] == r["tickets"] - r["resolved"]


def test_cohort_revenue_adds_up_to_company_mrr(spark):
    for base in small_dirs():
        rows = revenue.revenue_retention_by_start_cohort(spark, base).collect()
        by_month = {}
        for r in rows:
            y, m = divmod(r["cohort_month"].month - 1 + r["months_since"], 12)
            key = (r["cohort_month"].year + y, m + 1)
            by_month[key] = by_month.get(key, 0.0) + r["mrr"]
            if r["months_since"] == 0 and r["starting_mrr"] > 0:
                assert abs(r["revenue_retention"] - 1.0) < 1e-12
        total = {(r["month_end_date"].year, r["month_end_date"].month): r["company_total_mrr"]
                 for r in revenue.mrr_month_end_total(spark, base).collect()}
        for key, v in total.items():
            assert abs(by_month.get(key, 0.0) - (v or 0.0)) < 1e-6


def test_percentiles_have_nearly_the_exact_ranks(spark):
    for base in small_dirs():
        snapshot = revenue.mrr_month_end_account(spark, base)
        values = defaultdict(list)
        for r in with_slices(account_month_mrr(snapshot), Tables(spark, base).dim_account).collect():
            values[r["month_end_date"], r["segment"]].append(float(r["mrr"]))
        for r in revenue.approx_mrr_percentiles_by_segment(spark, base).collect():
            group = sorted(values.pop((r["month_end_date"], r["segment"])))
            assert r["accounts"] == len(group)
            for share, found in ((0.5, r["p50_mrr"]), (0.9, r["p90_mrr"])):
                slack = 0.01 * len(group) + 1
                assert bisect_left(group, found) - slack <= share * len(group) <= bisect_right(group, found) + slack
        assert not values


def test_seat_utilization_covers_only_seat_plans(spark):
    for base in small_dirs():
        rows = business.seat_utilization_monthly(spark, base).collect()
        assert rows
        assert all(r["committed_seats"] > 0 and r["active_users"] >= 0 for r in rows)

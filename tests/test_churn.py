"""Churn warning against a brute-force computation, and the learned score on held-out labels."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from subscope.operators import churn as ch
from subscope.plans import churn as jobs
from subscope.sources.schemas import SCHEMAS
from tests.conftest import data_root, small_dirs


def test_usage_drop_matches_brute_force(spark):
    base = small_dirs()[-1]
    got = jobs.pre_churn_usage_drop(spark, base).toPandas()
    usage = pd.read_parquet(os.path.join(base, "fact_usage_daily.parquet")).drop_duplicates()
    daily = usage.groupby(["account_id", "usage_date"])["billable_units"].sum().reset_index()
    sample = got.sort_values(["account_id", "month_end_date"]).head(300)
    for row in sample.itertuples():
        e = pd.Timestamp(row.month_end_date)
        d = daily[daily.account_id == row.account_id]
        days = pd.to_datetime(d.usage_date)
        recent = d[(days > e - pd.Timedelta(days=30)) & (days <= e)].billable_units.sum() / 30
        base_ = d[(days > e - pd.Timedelta(days=90)) & (days <= e - pd.Timedelta(days=30))] \
            .billable_units.sum() / (min(60, (e - days.min()).days - 29) if days.min() <= e - pd.Timedelta(days=30) else 60)
        assert abs(row.recent_units_per_day - recent) < 1e-9
        assert abs(row.baseline_units_per_day - base_) < 1e-9
        assert row.usage_drop_flag == bool(base_ > 0 and recent / base_ - 1 <= -0.5)
    assert got.mrr.min() > 0


def test_usage_drop_of_a_young_account(spark):
    # Made up for the test: ten busy days, then 30 days at a third of that usage.
    rows = [("a", "p", dt.date(2025, 2, 20) + dt.timedelta(days=k), 90 if k < 10 else 30, 0, False) for k in range(40)]
    usage = spark.createDataFrame(rows, SCHEMAS["fact_usage_daily"])
    end = dt.date(2025, 3, 31)
    snapshot = spark.createDataFrame([(end, "a", 10.0)], "month_end_date date, account_id string, monthly_recurring_revenue double")
    row = ch.pre_churn_usage_drop(snapshot, usage).first()
    assert (row.baseline_units_per_day, row.recent_units_per_day, row.usage_drop_flag) == (90, 30, True)


def _auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_churn_scores_rank_held_out_churners(spark):
    base = os.path.join(data_root(), "sf0.01")
    scores = jobs.churn_risk_scores(spark, base).toPandas()
    subs = spark.read.parquet(os.path.join(base, "fact_subscriptions.parquet"))
    labels = ch.churn_labels(subs, dt.date(2025, 9, 30), dt.date(2025, 12, 31)).toPandas()
    j = labels.merge(scores, on="account_id", how="left")
    assert len(j) == len(scores) == len(labels)
    assert j.churn_probability.between(0, 1).all()
    assert _auc(j.churn_probability, j.label) >= 0.65


def _brute_features(base: str, cutoff: pd.Timestamp) -> pd.DataFrame:
    """Churn features at one cutoff, computed directly from the Parquet files."""
    def read(name):
        return pd.read_parquet(os.path.join(base, f"{name}.parquet"))

    def day(s):
        return pd.to_datetime(s)

    subs = read("fact_subscriptions").drop_duplicates()
    known = subs[day(subs.start_date) <= cutoff]
    active = known[known.cancel_date.isna() | (day(known.cancel_date) > cutoff)]
    out = active.groupby("account_id").agg(
        mrr=("estimated_monthly_mrr_usd", lambda x: x.fillna(0).sum()),
        active_rows=("plan_id", "size"))
    first = known.groupby("account_id").start_date.min()
    out["tenure_days"] = (cutoff - day(first.reindex(out.index))).dt.days

    usage = read("fact_usage_daily").drop_duplicates()
    ud = day(usage.usage_date)
    usage = usage[(ud > cutoff - pd.Timedelta(days=90)) & (ud <= cutoff)]
    recent = day(usage.usage_date) > cutoff - pd.Timedelta(days=30)
    out["recent_units"] = usage[recent].groupby("account_id").billable_units.sum()
    out["baseline_units"] = usage[~recent].groupby("account_id").billable_units.sum()
    out["recent_days"] = usage[recent].groupby("account_id").usage_date.nunique()

    tickets = read("fact_tickets").drop_duplicates()
    od = day(tickets.opened_date)
    tickets = tickets[(od > cutoff - pd.Timedelta(days=90)) & (od <= cutoff)]
    out["tickets_90d"] = tickets.groupby("account_id").size()

    ev = read("fact_product_events")
    ed = ev.event_timestamp.dt.normalize()
    ev = ev[ev.account_id.notna() & (ed > cutoff - pd.Timedelta(days=90)) & (ed <= cutoff)]
    last30 = ev.event_timestamp.dt.normalize() > cutoff - pd.Timedelta(days=30)
    out["events_30d"] = ev[last30].groupby("account_id").size()
    out["events_prev_60d"] = ev[~last30].groupby("account_id").size()
    out["users_30d"] = ev[last30].groupby("account_id").user_id.nunique()
    return out.fillna(0.0)


def test_churn_features_match_brute_force(spark):
    from subscope.sources import Tables
    cutoffs = [dt.date(2025, 3, 31), dt.date(2025, 6, 30)]
    for base in [*small_dirs()[1:], os.path.join(data_root(), "sf0.01")]:
        t = Tables(spark, base)
        got = ch.churn_features(t.fact_subscriptions, t.fact_usage_daily, t.fact_tickets,
                                t.fact_product_events, t.dim_account, cutoffs).toPandas()
        assert not got.duplicated(["account_id", "cutoff_date"]).any()
        for c in cutoffs:
            want = _brute_features(base, pd.Timestamp(c))
            have = got[got.cutoff_date == c].set_index("account_id").sort_index()
            assert sorted(have.index) == sorted(want.index)
            for col in want.columns:
                diff = (have[col] - want.loc[have.index, col].astype(float)).abs()
                assert (diff < 1e-6).all(), (base, c, col)

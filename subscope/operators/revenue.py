"""Revenue rollups built on the month-end snapshot and the movements.

Rollups sum exact decimals and convert to doubles only on output, so the
bridge reconciles to the cent and results never depend on summation order.
Per-account slicing first reduces the snapshot to one row per account and
month, which bounds every account's share of a join by the number of months
and keeps a very large account from skewing the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import (date_lit, money, money0, month_sequence, month_start,
                                norm_or_unknown, ratio, round_ratio, to_double)
from subscope.operators.snapshot import distinct_rows

BRIDGE_COLUMNS = ["starting_arr", "ending_arr", "est_new_arr", "est_exp_arr", "est_contr_arr",
                  "est_churned_arr", "net_new_arr", "recon_diff"]


def _m(c: str) -> Column:
    """Movement amount as an exact decimal, whether it arrives as decimal or double."""
    return money(c)


# ---------------------------------------------------------------- snapshot rollups

def account_month_mrr(snapshot: DataFrame) -> DataFrame:
    """One row per account and month end with its summed MRR (NULL as 0), decimal."""
    return (snapshot.groupBy("month_end_date", "account_id")
            .agg(F.sum(money0("monthly_recurring_revenue")).alias("mrr")))


def account_slices(accounts: DataFrame) -> DataFrame:
    """Distinct accounts with segment and region trimmed, lower-cased, blank as 'unknown'."""
    return (distinct_rows(accounts)
            .select("account_id", norm_or_unknown("segment").alias("segment"),
                    norm_or_unknown("region").alias("region")))


def with_slices(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach segment and region; accounts missing from the dimension get 'unknown'."""
    out = df.join(account_slices(accounts), "account_id", "left")
    return out.withColumns({"segment": F.coalesce("segment", F.lit("unknown")),
                            "region": F.coalesce("region", F.lit("unknown"))})


def plan_mix_share(snapshot: DataFrame) -> DataFrame:
    """MRR per plan and month end with the plan's share of the month's total.

    The share window runs over the already aggregated plan rows, a handful
    per month.
    """
    per_plan = (snapshot.groupBy("month_end_date", "plan_id")
                .agg(F.sum(money0("monthly_recurring_revenue")).alias("plan_mrr")))
    total = F.sum("plan_mrr").over(Window.partitionBy("month_end_date"))
    return per_plan.select("month_end_date", "plan_id", to_double("plan_mrr").alias("plan_mrr"),
                           ratio("plan_mrr", total).alias("share_of_month"))


def mrr_by_slice(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Month-end MRR by plan, segment and region, plus the company total.

    Plan slices come straight from the snapshot; the other three come from
    one grouping-sets aggregation over per-account rows.
    """
    by_plan = (snapshot.groupBy("month_end_date", "plan_id")
               .agg(F.sum(money0("monthly_recurring_revenue")).alias("mrr"),
                    F.countDistinct("account_id").alias("accounts"))
               .select("month_end_date", F.lit("plan").alias("slice_type"),
                       F.col("plan_id").alias("slice_value"), "mrr", "accounts"))
    acct = with_slices(account_month_mrr(snapshot), accounts)
    sets = (acct.groupingSets([["month_end_date", "segment"], ["month_end_date", "region"],
                               ["month_end_date"]], "month_end_date", "segment", "region")
            .agg(F.sum("mrr").alias("mrr"), F.count("*").alias("accounts"),
                 F.grouping_id().alias("gid")))
    # grouping_id bits: segment (2), region (1); a set bit means "not grouped".
    slice_type = (F.when(F.col("gid") == 1, "segment").when(F.col("gid") == 2, "region")
                  .otherwise("total"))
    slice_value = (F.when(F.col("gid") == 1, F.col("segment"))
                   .when(F.col("gid") == 2, F.col("region")))
    other = sets.select("month_end_date", slice_type.alias("slice_type"),
                        slice_value.alias("slice_value"), "mrr", "accounts")
    return by_plan.unionByName(other).select(
        "month_end_date", "slice_type", "slice_value", to_double("mrr").alias("mrr"),
        F.col("accounts").cast("long").alias("accounts"))


ACV_BANDS = [("under_1k", None, 1000), ("1k_5k", 1000, 5000), ("5k_15k", 5000, 15000),
             ("15k_plus", 15000, None)]


def acv_band(acv: Column, bands=ACV_BANDS) -> Column:
    """The name of the band that an annual amount falls into, lower bounds included."""
    band = None
    for name, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (acv >= lo)
        if hi is not None:
            cond = cond & (acv < hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
    return band


def mrr_by_acv_band(snapshot: DataFrame, bands=ACV_BANDS) -> DataFrame:
    """Accounts and MRR per annual-contract-value band (12 x MRR)."""
    acct = account_month_mrr(snapshot)
    band = acv_band(F.col("mrr") * F.lit(12), bands)
    return (acct.groupBy("month_end_date", band.alias("acv_band"))
            .agg(F.count("*").alias("accounts"), F.sum("mrr").alias("mrr"))
            .select("month_end_date", "acv_band", "accounts", to_double("mrr").alias("mrr")))


def approx_mrr_percentiles_by_segment(snapshot: DataFrame, accounts: DataFrame,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of account MRR per segment and month end.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial on the map side and never gathers a group's values
    in one task.  Its rank error is at most ``n / accuracy``.
    """
    acct = with_slices(account_month_mrr(snapshot), accounts)
    q = F.percentile_approx(F.col("mrr"), [0.5, 0.9], accuracy)
    return (acct.groupBy("month_end_date", "segment")
            .agg(F.count("*").alias("accounts"), q.alias("q"))
            .select("month_end_date", "segment", "accounts",
                    to_double(F.col("q")[0]).alias("p50_mrr"),
                    to_double(F.col("q")[1]).alias("p90_mrr")))


def logo_retention_by_start_cohort(subs: DataFrame, snapshot: DataFrame,
                                   through: dt.date | str) -> DataFrame:
    """Share of each start-month cohort's accounts with a snapshot row at each later month end."""
    cohorts = (distinct_rows(subs).groupBy("account_id")
               .agg(month_start(F.min("start_date")).alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_accounts"))
    active = snapshot.select("account_id", F.col("month_start_date").alias("month")).distinct()
    retained = (active.join(cohorts, "account_id")
                .groupBy("cohort_month", "month").agg(F.count("*").alias("retained_accounts")))
    grid = sizes.select("cohort_month", "cohort_accounts", F.explode(
        month_sequence(F.col("cohort_month"), month_start(date_lit(through)))).alias("month"))
    out = grid.join(retained, ["cohort_month", "month"], "left")
    kept = F.coalesce("retained_accounts", F.lit(0)).cast("long")
    return out.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        F.col("cohort_accounts").cast("long").alias("cohort_accounts"),
        kept.alias("retained_accounts"),
        ratio(kept, "cohort_accounts").alias("retention"))


def revenue_retention_by_start_cohort(subs: DataFrame, snapshot: DataFrame,
                                      through: dt.date | str) -> DataFrame:
    """Revenue retention curves: each start-month cohort's summed MRR at every
    later month end against its MRR at the end of its start month.

    The cohort is the month of an account's first subscription start.  MRR is
    summed per account and month first, then per cohort and month, so the
    window that reads the starting amount holds one row per month of a cohort,
    not per account.  Retention is NULL when the cohort had no MRR at the end
    of its start month.
    """
    cohorts = (distinct_rows(subs).groupBy("account_id")
               .agg(month_start(F.min("start_date")).alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_accounts"))
    mrr = (account_month_mrr(snapshot).join(cohorts, "account_id")
           .groupBy("cohort_month", month_start("month_end_date").alias("month"))
           .agg(F.sum("mrr").alias("mrr")))
    grid = sizes.select("cohort_month", "cohort_accounts", F.explode(
        month_sequence(F.col("cohort_month"), month_start(date_lit(through)))).alias("month"))
    out = grid.join(mrr, ["cohort_month", "month"], "left")
    zero = F.lit(0).cast("decimal(30,6)")
    m = F.coalesce("mrr", zero)
    start = F.sum(F.when(F.col("month") == F.col("cohort_month"), m)) \
        .over(Window.partitionBy("cohort_month"))
    return out.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        F.col("cohort_accounts").cast("long").alias("cohort_accounts"),
        to_double(F.coalesce(start, zero)).alias("starting_mrr"), to_double(m).alias("mrr"),
        ratio(m, start).alias("revenue_retention"))


# ---------------------------------------------------------------- point in time

def _active_on(subs: DataFrame, as_of: dt.date | str) -> DataFrame:
    d = date_lit(as_of)
    return distinct_rows(subs).where(
        (F.col("start_date") <= d) & (F.col("cancel_date").isNull() | (F.col("cancel_date") > d)))


def mrr_point_in_time(subs: DataFrame, as_of: dt.date | str) -> DataFrame:
    """MRR, active rows and distinct accounts on one date; no row when nothing is active."""
    return (_active_on(subs, as_of).groupBy(date_lit(as_of).alias("as_of_date"))
            .agg(F.count("*").alias("active_rows"),
                 F.countDistinct("account_id").alias("distinct_accounts"),
                 F.sum(money("estimated_monthly_mrr_usd")).alias("total_mrr"))
            .select("as_of_date", "active_rows", "distinct_accounts",
                    to_double("total_mrr").alias("total_mrr")))


def mrr_by_plan_on_date(subs: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Point-in-time MRR by plan, with the average MRR per active row that has an amount."""
    amt = money("estimated_monthly_mrr_usd")
    return (_active_on(subs, as_of).groupBy("plan_id")
            .agg(F.count("*").alias("active_rows_per_plan"),
                 F.countDistinct("account_id").alias("distinct_accounts_per_plan"),
                 F.sum(amt).alias("total"), F.count(amt).alias("n_amounts"))
            .select("plan_id", "active_rows_per_plan", "distinct_accounts_per_plan",
                    to_double("total").alias("total_mrr_per_plan"),
                    ratio("total", "n_amounts").alias("avg_mrr_per_active_account_per_plan")))


# ---------------------------------------------------------------- movement rollups

def _bridge_aggs() -> list[Column]:
    twelve = F.lit(12)
    pairs = [("starting_arr", "previous_month_mrr"), ("ending_arr", "current_month_mrr"),
             ("est_new_arr", "new_mrr"), ("est_exp_arr", "expansion_mrr"),
             ("est_contr_arr", "contraction_mrr"), ("est_churned_arr", "churned_mrr")]
    return [F.round(F.sum(_m(src) * twelve), 2).alias(name) for name, src in pairs]


def _bridge_finish(df: DataFrame, keys: list[str]) -> DataFrame:
    net = F.col("est_new_arr") + F.col("est_exp_arr") - F.col("est_contr_arr") \
        - F.col("est_churned_arr")
    df = df.withColumn("net_new_arr", net)
    df = df.withColumn("recon_diff",
                       F.col("ending_arr") - (F.col("starting_arr") + F.col("net_new_arr")))
    return df.select(*keys, *[to_double(c).alias(c) for c in BRIDGE_COLUMNS])


def arr_bridge(movements: DataFrame) -> DataFrame:
    """Monthly ARR bridge, each sum of 12 x MRR rounded to cents, with a reconciliation."""
    g = movements.groupBy("month_end_date").agg(*_bridge_aggs())
    return _bridge_finish(g, ["month_end_date"])


def arr_bridge_by_slice(movements: DataFrame, accounts: DataFrame,
                        by: str = "segment") -> DataFrame:
    """The ARR bridge per account segment (or region); slices add up to the company row."""
    g = with_slices(movements, accounts).groupBy("month_end_date", by).agg(*_bridge_aggs())
    return _bridge_finish(g, ["month_end_date", by])


def nrr_monthly(movements: DataFrame) -> DataFrame:
    """NRR percent: (sum current - sum new) / sum previous x 100, 2 decimals; NULL on a zero base."""
    g = movements.groupBy("month_end_date").agg(
        F.sum(_m("current_month_mrr")).alias("cur"), F.sum(_m("new_mrr")).alias("new"),
        F.sum(_m("previous_month_mrr")).alias("prev"))
    return g.select("month_end_date", round_ratio((F.col("cur") - F.col("new")) * F.lit(100),
                                                  F.col("prev"), 2).alias("current_month_nrr"))


def _retained(movements: DataFrame, keys: list[str]) -> DataFrame:
    return (movements.where(_m("previous_month_mrr") > 0).groupBy(*keys)
            .agg(F.sum(_m("previous_month_mrr")).alias("start"),
                 F.sum(_m("expansion_mrr")).alias("exp"),
                 F.sum(_m("contraction_mrr")).alias("contr"),
                 F.sum(_m("churned_mrr")).alias("churn")))


def grr_monthly(movements: DataFrame) -> DataFrame:
    """Gross revenue retention over accounts that paid last month, 4 decimals."""
    g = _retained(movements, ["month_end_date"])
    kept = F.col("start") - F.col("churn") - F.col("contr")
    return g.select("month_end_date", to_double("start").alias("starting_mrr"),
                    to_double("churn").alias("churned_mrr"),
                    to_double("contr").alias("contraction_mrr"),
                    round_ratio(kept, F.col("start"), 4).alias("grr"))


def retention_by_slice(movements: DataFrame, accounts: DataFrame,
                       by: str = "segment") -> DataFrame:
    """Unrounded NRR and GRR per slice, from summed amounts rather than averaged ratios."""
    g = _retained(with_slices(movements, accounts), ["month_end_date", by])
    nrr = F.col("start") + F.col("exp") - F.col("contr") - F.col("churn")
    grr = F.col("start") - F.col("contr") - F.col("churn")
    return g.select("month_end_date", by, to_double("start").alias("starting_mrr"),
                    ratio(nrr, "start").alias("nrr"), ratio(grr, "start").alias("grr"))


def revenue_kpis_monthly(movements: DataFrame) -> DataFrame:
    """One row of board figures per month end: MRR, ARR, paying accounts, movements, NRR, GRR."""
    prev = _m("previous_month_mrr")
    paid = prev > 0
    g = movements.groupBy("month_end_date").agg(
        F.sum(_m("current_month_mrr")).alias("mrr"),
        F.count_if(_m("current_month_mrr") > 0).alias("paying_accounts"),
        F.sum(_m("new_mrr")).alias("new"), F.sum(_m("expansion_mrr")).alias("exp"),
        F.sum(_m("contraction_mrr")).alias("contr"), F.sum(_m("churned_mrr")).alias("churn"),
        F.sum(prev).alias("prev"),
        F.sum(F.when(paid, prev)).alias("start"),
        F.sum(F.when(paid, _m("churned_mrr"))).alias("start_churn"),
        F.sum(F.when(paid, _m("contraction_mrr"))).alias("start_contr"))
    return g.select(
        "month_end_date", to_double("mrr").alias("mrr"),
        to_double(F.col("mrr") * F.lit(12)).alias("arr"),
        F.col("paying_accounts").cast("long").alias("paying_accounts"),
        to_double("new").alias("new_mrr"), to_double("exp").alias("expansion_mrr"),
        to_double("contr").alias("contraction_mrr"), to_double("churn").alias("churned_mrr"),
        ratio(F.col("mrr") - F.col("new"), "prev").alias("nrr"),
        ratio(F.col("start") - F.col("start_churn") - F.col("start_contr"), "start").alias("grr"))


def plan_mix(movements: DataFrame, plans: DataFrame) -> DataFrame:
    """Month-end MRR by plan name from movement rows; unknown plan ids drop out.

    The join strategy for the catalogue is left to the planner: it is
    broadcast while its measured size is under the broadcast threshold and
    shuffled beyond it.
    """
    names = plans.select("plan_id", "plan_name")
    return (movements.join(names, "plan_id", "inner")
            .groupBy("month_end_date", "plan_name")
            .agg(F.sum(_m("current_month_mrr")).alias("total_mrr"))
            .select("month_end_date", "plan_name", to_double("total_mrr").alias("total_mrr")))


# ---------------------------------------------------------------- older (mart) rollups

def mrr_movement_totals(summed: DataFrame) -> DataFrame:
    """Monthly sums of the four movement buckets and the ending MRR, unrounded."""
    g = summed.groupBy("month_start_date").agg(
        F.sum(_m("new_revenue")).alias("new_revenue"),
        F.sum(_m("expansion_revenue")).alias("expansion_revenue"),
        F.sum(_m("contraction_revenue")).alias("contraction_revenue"),
        F.sum(_m("churned_revenue")).alias("churned_revenue"),
        F.sum(_m("current_monthly_revenue")).alias("ending_mrr"))
    return g


def mrr_movement_totals_out(summed: DataFrame) -> DataFrame:
    g = mrr_movement_totals(summed)
    cols = ["new_revenue", "expansion_revenue", "contraction_revenue", "churned_revenue",
            "ending_mrr"]
    return g.select("month_start_date", *[to_double(c).alias(c) for c in cols])


def arr_bridge_components(totals: DataFrame) -> DataFrame:
    """The movement totals annualized (x 12) without rounding."""
    pairs = [("new_arr", "new_revenue"), ("expansion_arr", "expansion_revenue"),
             ("contraction_arr", "contraction_revenue"), ("churned_arr", "churned_revenue"),
             ("ending_arr", "ending_mrr")]
    return totals.select("month_start_date",
                         *[to_double(money(src) * F.lit(12)).alias(name) for name, src in pairs])


def nrr_components(summed: DataFrame) -> DataFrame:
    """Older NRR as a ratio (4 decimals) over accounts that paid in the prior month."""
    g = (summed.where(_m("previous_monthly_revenue") > 0).groupBy("month_start_date")
         .agg(F.sum(_m("previous_monthly_revenue")).alias("start"),
              F.sum(_m("expansion_revenue")).alias("exp"),
              F.sum(_m("contraction_revenue")).alias("contr"),
              F.sum(_m("churned_revenue")).alias("churn")))
    kept = F.col("start") - F.col("contr") - F.col("churn") + F.col("exp")
    return g.select("month_start_date", to_double("start").alias("starting_mrr"),
                    to_double("exp").alias("expansion_revenue"),
                    to_double("contr").alias("contraction_revenue"),
                    to_double("churn").alias("churned_revenue"),
                    round_ratio(kept, F.col("start"), 4).alias("nrr"))


# ---------------------------------------------------------------- retention over a year

def trailing_retention(snapshot: DataFrame, through: dt.date | str, months: int = 12) -> DataFrame:
    """Net and gross revenue retention of the accounts that paid ``months`` earlier.

    Only the two month ends count, so an account that left and came back is
    retained.  Each snapshot row serves its own month and the one ``months``
    later, so one aggregation brings both amounts of an account together.
    """
    rows = snapshot.select(
        "account_id", money0("monthly_recurring_revenue").alias("mrr"), F.inline(F.array(
            F.struct(F.col("month_start_date").alias("month"), F.lit(True).alias("is_now")),
            F.struct(F.add_months("month_start_date", months).alias("month"), F.lit(False).alias("is_now")))))
    zero = F.lit(0).cast("decimal(30,6)")
    both = (rows.where(F.col("month") <= date_lit(through)).groupBy("account_id", "month").agg(
        F.coalesce(F.sum(F.when(F.col("is_now"), F.col("mrr"))), zero).alias("now"),
        F.coalesce(F.sum(F.when(~F.col("is_now"), F.col("mrr"))), zero).alias("then")).where("then > 0"))
    g = both.groupBy("month").agg(F.count("*").alias("base_accounts"), F.sum("then").alias("then"),
                                  F.sum("now").alias("now"), F.sum(F.least("then", "now")).alias("kept"))
    return g.select(F.last_day("month").alias("month_end_date"), "base_accounts",
                    to_double("then").alias("starting_mrr"), to_double("now").alias("ending_mrr"),
                    ratio("now", "then").alias("nrr"), ratio("kept", "then").alias("grr"))


# ---------------------------------------------------------------- every slice in one table

def revenue_slices(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """ARR bridge, NRR and GRR by plan, segment, region and contract-value band.

    Each movement row counts once in every kind of slice, so slices of a kind
    add up to the company.  The band is that of the starting amount, or of the
    ending one where the account starts from nothing.
    """
    start = _m("previous_month_mrr")
    annual = F.when(start == 0, _m("current_month_mrr")).otherwise(start) * F.lit(12)
    kinds = {"plan": F.col("plan_id"), "segment": F.col("segment"), "region": F.col("region"),
             "acv_band": acv_band(annual)}
    sliced = with_slices(movements, accounts).select("*", F.inline(F.array(*(
        F.struct(F.lit(kind).alias("slice_type"), value.alias("slice_value")) for kind, value in kinds.items()))))
    paid = {name: F.sum(F.when(start > 0, _m(source))).alias(name) for name, source in (
        ("base", "previous_month_mrr"), ("exp", "expansion_mrr"), ("contr", "contraction_mrr"),
        ("churn", "churned_mrr"))}
    g = sliced.groupBy("month_end_date", "slice_type", "slice_value").agg(*_bridge_aggs(), *paid.values())
    kept = F.col("base") - F.col("contr") - F.col("churn")
    return g.select("month_end_date", "slice_type", "slice_value",
                    *(to_double(c).alias(c) for c in BRIDGE_COLUMNS[:6]),
                    ratio(kept + F.col("exp"), "base").alias("nrr"), ratio(kept, "base").alias("grr"))


def revenue_with_quarantine(months: DataFrame, movements: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per month: MRR and its movements, beside the rejected rows active at its end and their MRR.

    ``rejected`` is a month-end snapshot of the rejected subscriptions.
    """
    names = {"mrr": "current_month_mrr", **{c: c for c in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")}}
    sums = movements.groupBy("month_end_date").agg(*(F.sum(_m(c)).alias(name) for name, c in names.items()))
    left_out = rejected.groupBy("month_end_date").agg(
        F.count("*").alias("quarantined_rows"), F.sum(money0("monthly_recurring_revenue")).alias("quarantined_mrr"))
    amount = lambda c: to_double(F.coalesce(c, F.lit(0).cast("decimal(30,6)"))).alias(c)
    return (months.select("month_end_date").join(sums, "month_end_date", "left")
            .join(left_out, "month_end_date", "left")
            .select("month_end_date", *(amount(name) for name in names),
                    F.coalesce("quarantined_rows", F.lit(0).cast("long")).alias("quarantined_rows"),
                    amount("quarantined_mrr")))

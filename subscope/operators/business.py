"""Billing, usage, sales and support reports.

Every report reduces its fact table to one row per grouping key before any
join (invoices per account-month, usage per account-month, tickets per
account-month), so joins are equi-joins on bounded keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import (date_lit, money, money0, month_sequence, month_start,
                                norm_or_unknown, ratio, to_double)
from subscope.operators.revenue import account_month_mrr
from subscope.operators.snapshot import distinct_rows


def _norm_unknown(c: str) -> Column:
    """Trimmed, lower-cased value with NULL as 'unknown'."""
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown"))


# ---------------------------------------------------------------- billing

def invoice_credit_rate_monthly(invoices: DataFrame) -> DataFrame:
    """Per month: distinct invoice rows, invoiced and credited totals, and the credit rate."""
    g = (distinct_rows(invoices).groupBy(month_start("invoice_month").alias("month_start_date"))
         .agg(F.count("*").alias("invoices"),
              F.sum(money("invoice_amount_usd")).alias("inv"),
              F.sum(money0("credit_amount_usd")).alias("cred")))
    return g.select("month_start_date", "invoices", to_double("inv").alias("invoiced_usd"),
                    to_double("cred").alias("credited_usd"),
                    ratio("cred", "inv").alias("credit_rate"))


def invoice_vs_mrr_variance(invoices: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per account and invoiced month: invoiced and credited amounts against month-end MRR."""
    inv = (distinct_rows(invoices)
           .groupBy("account_id", month_start("invoice_month").alias("month_start_date"))
           .agg(F.sum(money("invoice_amount_usd")).alias("inv"),
                F.sum(money0("credit_amount_usd")).alias("cred")))
    mrr = account_month_mrr(snapshot).select(
        "account_id", month_start("month_end_date").alias("month_start_date"), "mrr")
    j = inv.join(mrr, ["account_id", "month_start_date"], "left")
    m = F.coalesce(F.col("mrr"), F.lit(0).cast("decimal(30,6)"))
    return j.select("account_id", "month_start_date", to_double("inv").alias("invoiced_usd"),
                    to_double("cred").alias("credited_usd"), to_double(m).alias("mrr"),
                    to_double(F.col("inv") - m).alias("variance_usd"))


def invoice_variance_by_plan(invoices: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per plan and month: invoiced and credited amounts against month-end MRR.

    Rows exist where the plan was invoiced or had MRR at the month end, so
    plans with revenue but no invoices show their whole MRR as a shortfall.
    The variance share is the variance over MRR (NULL without MRR).  Both
    sides are reduced to plans x months before the join.
    """
    zero = F.lit(0).cast("decimal(30,6)")
    inv = (distinct_rows(invoices)
           .groupBy("plan_id", month_start("invoice_month").alias("month_start_date"))
           .agg(F.count("*").alias("invoices"), F.sum(money("invoice_amount_usd")).alias("inv"),
                F.sum(money0("credit_amount_usd")).alias("cred")))
    mrr = (snapshot.groupBy("plan_id", "month_start_date")
           .agg(F.sum(money0("monthly_recurring_revenue")).alias("mrr")))
    j = inv.join(mrr, ["plan_id", "month_start_date"], "full")
    i, m = F.coalesce("inv", zero), F.coalesce("mrr", zero)
    return j.select("plan_id", "month_start_date",
                    F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
                    to_double(i).alias("invoiced_usd"),
                    to_double(F.coalesce("cred", zero)).alias("credited_usd"),
                    to_double(m).alias("mrr"), to_double(i - m).alias("variance_usd"),
                    F.when(m != 0, to_double(i - m) / to_double(m)).alias("variance_share"))


def committed_by_month(subs: DataFrame, plan_ids: DataFrame, column: str,
                       first_month: dt.date | str, last_month: dt.date | str) -> DataFrame:
    """Per account and month start: the sum of ``column`` over distinct rows on the
    given plans active at the month end (exclusive rule), where positive.

    Each row is expanded to its own active months with ``explode(sequence)``
    (no range join), clipped to ``[first_month, last_month]``.
    """
    lo, hi = month_start(date_lit(first_month)), month_start(date_lit(last_month))
    last = F.when(F.col("cancel_date").isNull(), hi) \
        .otherwise(F.least(F.add_months(month_start("cancel_date"), -1), hi))
    first = F.greatest(month_start("start_date"), lo)
    return (distinct_rows(subs).join(plan_ids, "plan_id", "left_semi")
            .select("account_id", column,
                    F.explode(month_sequence(first, last)).alias("month_start_date"))
            .groupBy("account_id", "month_start_date")
            .agg(F.sum(column).alias("committed"))
            .where(F.col("committed") > 0))


def usage_vs_commit_monthly(subs: DataFrame, usage: DataFrame, plans: DataFrame,
                            first_month: dt.date | str, last_month: dt.date | str) -> DataFrame:
    """For usage-priced plans: billed units per account-month against committed units.

    Committed units come from distinct usage-plan rows active at the month end
    (exclusive rule), expanded per row; billed units from distinct usage rows
    on usage plans.  Only account-months with a positive commitment are kept.
    """
    usage_plans = plans.where(F.col("pricing_model") == "usage").select("plan_id")
    committed = committed_by_month(subs, usage_plans, "monthly_commit_units", first_month,
                                   last_month).withColumnRenamed("committed", "committed_units")
    billed = (distinct_rows(usage).join(usage_plans, "plan_id", "left_semi")
              .groupBy("account_id", month_start("usage_date").alias("month_start_date"))
              .agg(F.sum("billable_units").alias("billed_units")))
    j = committed.join(billed, ["account_id", "month_start_date"], "left")
    b = F.coalesce("billed_units", F.lit(0)).cast("long")
    return j.select("account_id", "month_start_date",
                    F.col("committed_units").cast("long").alias("committed_units"),
                    b.alias("billed_units"), ratio(b, "committed_units").alias("utilization"))


def seat_utilization_monthly(subs: DataFrame, events: DataFrame, plans: DataFrame,
                             first_month: dt.date | str, last_month: dt.date | str) -> DataFrame:
    """For seat-priced plans: distinct active users per account-month against committed seats.

    Seats come from distinct seat-plan rows active at the month end; active
    users are the distinct users with any product event of that account in
    the calendar month.  The users reduce to (account, month, user) on the map
    side before the shuffle, so a busy account costs at most one row per user
    and month.  Only account-months with committed seats are kept.
    """
    seat_plans = plans.where(F.col("pricing_model") == "seat").select("plan_id")
    seats = committed_by_month(subs, seat_plans, "seats_committed", first_month, last_month)
    users = (events.where(F.col("account_id").isNotNull() & F.col("user_id").isNotNull())
             .select("account_id", F.trunc(F.to_date("event_timestamp"), "month")
                     .alias("month_start_date"), "user_id").distinct()
             .groupBy("account_id", "month_start_date").agg(F.count("*").alias("users")))
    j = seats.join(users, ["account_id", "month_start_date"], "left")
    u = F.coalesce("users", F.lit(0)).cast("long")
    return j.select("account_id", "month_start_date",
                    F.col("committed").cast("long").alias("committed_seats"),
                    u.alias("active_users"), ratio(u, "committed").alias("seat_utilization"))


def api_error_rate_monthly(usage: DataFrame) -> DataFrame:
    """Per plan (trimmed, lower-cased) and month: usage rows, error rows, rate, billable units."""
    g = (distinct_rows(usage)
         .groupBy(F.lower(F.trim("plan_id")).alias("plan_id"),
                  month_start("usage_date").alias("month_start_date"))
         .agg(F.count("*").alias("usage_rows"), F.count_if("api_error_flag").alias("error_rows"),
              F.sum("billable_units").alias("billable_units")))
    return g.select("plan_id", "month_start_date", "usage_rows",
                    F.col("error_rows").cast("long"), ratio("error_rows", "usage_rows")
                    .alias("error_rate"), F.col("billable_units").cast("long"))


def account_health_monthly(snapshot: DataFrame, usage: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per paying account and month end: MRR with usage, error, ticket and CSAT signals."""
    acct = account_month_mrr(snapshot).select(
        "account_id", "month_end_date", month_start("month_end_date").alias("m"), "mrr")
    u = (distinct_rows(usage).groupBy("account_id", month_start("usage_date").alias("m"))
         .agg(F.count_distinct("usage_date").alias("usage_days"),
              F.sum("feature_events").alias("feature_events"),
              F.count_distinct(F.when(F.col("api_error_flag"), F.col("usage_date")))
              .alias("error_days")))
    t = distinct_rows(tickets)
    opened = (t.groupBy("account_id", month_start("opened_date").alias("m"))
              .agg(F.count("*").alias("tickets_opened")))
    score = F.col("csat_score_1_5")
    csat = (t.where(F.col("resolved_date").isNotNull())
            .groupBy("account_id", month_start("resolved_date").alias("m"))
            .agg(F.avg(F.when(score.between(1, 5), score)).alias("avg_csat")))
    j = (acct.join(u, ["account_id", "m"], "left").join(opened, ["account_id", "m"], "left")
         .join(csat, ["account_id", "m"], "left"))
    zero = F.lit(0).cast("long")
    return j.select("account_id", "month_end_date", to_double("mrr").alias("mrr"),
                    F.coalesce("usage_days", zero).alias("usage_days"),
                    F.coalesce("feature_events", zero).alias("feature_events"),
                    F.coalesce("error_days", zero).alias("error_days"),
                    F.coalesce("tickets_opened", zero).alias("tickets_opened"),
                    F.col("avg_csat").cast("double").alias("avg_csat"))


# ---------------------------------------------------------------- sales

def latest_opportunities(opps: DataFrame) -> DataFrame:
    """One version per opportunity: a closed version first, then the latest close
    date, then the greatest stage, amount, source, created date and account (as
    stored); source and stage then trimmed, lower-cased, NULL as 'unknown'."""
    rank = F.struct(F.col("closed_date").isNotNull().alias("closed"), "closed_date", "stage",
                    "amount_usd", "source", "created_date", "account_id")
    best = (distinct_rows(opps).groupBy("opportunity_id").agg(F.max(rank).alias("r"))
            .select("opportunity_id", "r.*"))
    return best.select("opportunity_id", "account_id", _norm_unknown("source").alias("source"),
                       _norm_unknown("stage").alias("stage"), "amount_usd", "created_date",
                       "closed_date")


def opportunities_by_source_stage(opps: DataFrame) -> DataFrame:
    """Kept opportunities and their summed amount per source and stage."""
    g = (latest_opportunities(opps).groupBy("source", "stage")
         .agg(F.count("*").alias("opportunities"), F.sum(money("amount_usd")).alias("amt")))
    return g.select("source", "stage", "opportunities", to_double("amt").alias("amount_usd"))


def win_rate_by_source(opps: DataFrame) -> DataFrame:
    """Won and lost opportunities, win rate and won amount per source."""
    stage = F.col("stage")
    g = (latest_opportunities(opps).groupBy("source")
         .agg(F.count_if(stage == "won").alias("won"), F.count_if(stage == "lost").alias("lost"),
              F.sum(F.when(stage == "won", money("amount_usd"))).alias("won_amt")))
    return g.select("source", F.col("won").cast("long"), F.col("lost").cast("long"),
                    ratio("won", F.col("won") + F.col("lost")).alias("win_rate"),
                    to_double(F.coalesce("won_amt", F.lit(0).cast("decimal(30,6)")))
                    .alias("won_amount_usd"))


def pipeline_by_created_month(opps: DataFrame) -> DataFrame:
    """Pipeline generation and sales cycle per created month and source.

    Over one version per opportunity: opportunities created, still open (any
    stage but won or lost), won and lost; the created pipeline and won
    amounts; and the average days from creation to a win, over won deals
    closed on or after their creation date.
    """
    stage = F.col("stage")
    won = stage == "won"
    open_ = ~stage.isin("won", "lost")
    days = F.when(won & (F.col("closed_date") >= F.col("created_date")),
                  F.datediff("closed_date", "created_date"))
    zero = F.lit(0).cast("decimal(30,6)")
    g = (latest_opportunities(opps)
         .groupBy(month_start("created_date").alias("created_month"), "source")
         .agg(F.count("*").alias("opportunities"), F.count_if(open_).alias("open"),
              F.count_if(won).alias("won"), F.count_if(stage == "lost").alias("lost"),
              F.sum(money("amount_usd")).alias("pipeline"),
              F.sum(F.when(won, money("amount_usd"))).alias("won_amt"),
              F.avg(days).alias("avg_days_to_win")))
    return g.select("created_month", "source", "opportunities", F.col("open").cast("long"),
                    F.col("won").cast("long"), F.col("lost").cast("long"),
                    to_double(F.coalesce("pipeline", zero)).alias("pipeline_usd"),
                    to_double(F.coalesce("won_amt", zero)).alias("won_usd"),
                    F.col("avg_days_to_win").cast("double"))


# ---------------------------------------------------------------- support

def ticket_resolution_by_category(tickets: DataFrame) -> DataFrame:
    """Volume, resolution, days to resolve and satisfaction per ticket category."""
    t = distinct_rows(tickets)
    resolved = F.col("resolved_date") >= F.col("opened_date")
    score = F.col("csat_score_1_5")
    scored = score.between(1, 5)
    g = (t.groupBy(_norm_unknown("category").alias("category"))
         .agg(F.count("*").alias("tickets"), F.count_if(resolved).alias("resolved"),
              F.avg(F.when(resolved, F.datediff("resolved_date", "opened_date")))
              .alias("avg_days_to_resolve"),
              F.count_if(scored).alias("scored"), F.avg(F.when(scored, score)).alias("avg_csat"),
              F.count_if(scored & (score <= 2)).alias("low")))
    return g.select("category", "tickets", F.col("resolved").cast("long"),
                    F.col("avg_days_to_resolve").cast("double"), F.col("scored").cast("long"),
                    F.col("avg_csat").cast("double"),
                    ratio("low", "scored").alias("low_csat_share"))


def ticket_backlog_daily(tickets: DataFrame, through: dt.date | str) -> DataFrame:
    """Per ticket category and day up to ``through``: tickets opened and resolved
    that day and tickets still open at the end of it.

    A ticket is open at the end of day ``d`` when opened on or before ``d``
    and not resolved by ``d``; as in the resolution report, only a resolution
    dated on or after the opening counts.  Each ticket emits a +1 on its
    opening day and a -1 on its resolution day; the changes are summed per
    category and day (partial sums before the shuffle) and a running sum over
    each category's days gives the backlog, so the window holds days, not
    tickets.  Days run from a category's first opening to ``through``.
    """
    end = date_lit(through)
    t = distinct_rows(tickets).select(
        _norm_unknown("category").alias("category"), "opened_date",
        F.when(F.col("resolved_date") >= F.col("opened_date"), F.col("resolved_date"))
        .alias("resolved_on"))
    changes = F.array(
        F.struct(F.col("opened_date").alias("day"), F.lit(1).alias("o"), F.lit(0).alias("r")),
        F.struct(F.col("resolved_on").alias("day"), F.lit(0).alias("o"), F.lit(1).alias("r")))
    daily = (t.select("category", F.inline(changes))
             .where(F.col("day").isNotNull() & (F.col("day") <= end))
             .groupBy("category", "day")
             .agg(F.sum("o").alias("opened"), F.sum("r").alias("resolved")))
    days = (daily.groupBy("category").agg(F.min("day").alias("first"))
            .select("category", F.explode(F.sequence("first", end)).alias("day")))
    w = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    j = days.join(daily, ["category", "day"], "left").fillna(0, subset=["opened", "resolved"])
    return j.select("category", "day", F.col("opened").cast("long"),
                    F.col("resolved").cast("long"),
                    F.sum(F.col("opened") - F.col("resolved")).over(w).cast("long")
                    .alias("open_tickets"))


# ---------------------------------------------------------------- MRR against billing and spend

def revenue_tie_out_monthly(invoices: DataFrame, snapshot: DataFrame, through: dt.date | str) -> DataFrame:
    """Per month, the steps from MRR to net billed revenue.

    Invoices and snapshot rows are stacked and summed per account, plan and
    month; which of the two an account-plan has decides where its gap belongs.
    """
    billed = distinct_rows(invoices).select(
        "account_id", "plan_id", month_start("invoice_month").alias("month_start_date"),
        money0("invoice_amount_usd").alias("billed"), money0("credit_amount_usd").alias("credit"))
    recurring = snapshot.select("account_id", "plan_id", "month_start_date",
                                money0("monthly_recurring_revenue").alias("mrr"))
    pairs = (billed.unionByName(recurring, allowMissingColumns=True)
             .where(F.col("month_start_date") <= date_lit(through))
             .groupBy("account_id", "plan_id", "month_start_date")
             .agg(F.sum("mrr").alias("mrr"), F.sum("billed").alias("billed"), F.sum("credit").alias("credit")))
    zero = F.lit(0).cast("decimal(30,6)")
    total = lambda amount, where=F.lit(True): F.coalesce(F.sum(F.when(where, F.col(amount))), zero)
    has_mrr, has_bill = F.col("mrr").isNotNull(), F.col("billed").isNotNull()
    g = pairs.groupBy("month_start_date").agg(
        total("mrr").alias("mrr"), total("mrr", ~has_bill).alias("unbilled_mrr"),
        total("billed", ~has_mrr).alias("billed_without_mrr_usd"),
        (total("billed", has_mrr) - total("mrr", has_bill)).alias("amount_difference_usd"),
        total("credit").alias("credits_usd"), (total("billed") - total("credit")).alias("net_billed_usd"))
    return g.select("month_start_date", *(to_double(c).alias(c) for c in g.columns[1:]))


def cac_payback_by_channel(spend: DataFrame, snapshot: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Marketing spend per month and channel against the accounts and MRR it won.

    An account is won once, at the first month end with positive MRR, by the source of
    its earliest opportunity if that existed by then, else by 'self_serve'.
    """
    won = (account_month_mrr(snapshot).where("mrr > 0").groupBy("account_id")
           .agg(F.min(F.struct("month_end_date", "mrr")).alias("first")))
    source = F.lower(F.trim("source"))
    sources = (opportunities.where(source != "").groupBy("account_id")
               .agg(F.min(F.struct("created_date", source.alias("source"))).alias("lead")))
    gained = won.join(sources, "account_id", "left").select(
        month_start("first.month_end_date").alias("month_start_date"),
        F.when(F.col("lead.created_date") <= F.col("first.month_end_date"), F.col("lead.source"))
        .otherwise("self_serve").alias("channel"),
        F.lit(1).alias("won"), F.col("first.mrr").alias("mrr"))
    spent = distinct_rows(spend).select(month_start("spend_month").alias("month_start_date"),
                                        norm_or_unknown("channel").alias("channel"),
                                        money0("spend_usd").alias("spend"))
    zero = F.lit(0).cast("decimal(30,6)")
    g = (spent.unionByName(gained, allowMissingColumns=True).groupBy("month_start_date", "channel")
         .agg(F.coalesce(F.sum("spend"), zero).alias("spend"), F.count("won").alias("new_accounts"),
              F.coalesce(F.sum("mrr"), zero).alias("mrr")))
    return g.select("month_start_date", "channel", to_double("spend").alias("spend_usd"), "new_accounts",
                    to_double("mrr").alias("new_mrr"), ratio("spend", "new_accounts").alias("cac_usd"),
                    ratio("spend", "mrr").alias("payback_months"))

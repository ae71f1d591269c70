"""Product metrics from the event log: signup, activation, PQL, funnel, activity.

The event log is the largest table and a few accounts produce a large share
of it, so no operator here partitions raw events by account or user:

* anchors (first signup) are computed with partial aggregation;
* "did something happen within N days of the anchor" is answered from a
  pre-aggregate holding the earliest and latest timestamp per key, name and
  day, which is bounded by the number of days however hot a key is;
* exact windowed counts join raw events to the anchors, and adaptive
  execution splits a hot account;
* ranking keeps only the top rows per group, which Spark applies as a
  partial limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import (date_lit, month_sequence, month_start, month_start_ts, ratio,
                                round_ratio)
from subscope.sources.schemas import (ACCOUNT_ACTIVATION_ACTIONS, FIRST_SEEN_ACTIVATION_ACTIONS,
                                      USER_ACTIVATION_ACTIONS)

EVENT_COLUMNS = ["event_timestamp", "account_id", "user_id", "event_name", "ingested_at"]


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} DAYS")


# ---------------------------------------------------------------- anchors

def account_signup(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Signup date per account: date of the first event named exactly 'signup'
    (case and spaces matter), else the account's ``first_seen_date``."""
    first = (events.where((F.col("event_name") == "signup") & F.col("account_id").isNotNull())
             .groupBy("account_id").agg(F.min("event_timestamp").alias("first_signup")))
    accts = accounts.groupBy("account_id").agg(F.min("first_seen_date").alias("first_seen_date"))
    return (accts.join(first, "account_id", "left")
            .select("account_id", F.coalesce(F.to_date("first_signup"), F.col("first_seen_date"))
                    .alias("signup_date")))


def first_signup(events: DataFrame, key: str, name: Column) -> DataFrame:
    """Earliest signup timestamp per ``key`` among events where ``name`` is 'signup'."""
    return (events.where((name == "signup") & F.col(key).isNotNull())
            .groupBy(key).agg(F.min("event_timestamp").alias("signup_ts")))


def daily_extent(events: DataFrame, key: str, name: Column, names: list[str]) -> DataFrame:
    """Per key, event name and day: earliest and latest timestamp.

    Its size is bounded by keys x names x days, so a hot key cannot skew the
    joins that use it.
    """
    return (events.where(name.isin(names) & F.col(key).isNotNull())
            .groupBy(key, name.alias("name"), F.to_date("event_timestamp").alias("day"))
            .agg(F.min("event_timestamp").alias("lo"), F.max("event_timestamp").alias("hi")))


def reached_within(anchors: DataFrame, extent: DataFrame, key: str, days: int) -> DataFrame:
    """Distinct (key, name) with an event in the closed window ``[signup_ts, signup_ts + days]``.

    A day strictly inside the window qualifies whenever it has events; the
    first day needs its latest event at or after the anchor, the last day its
    earliest event at or before the end.  Valid for windows of a day or more.
    """
    end = F.col("signup_ts") + _days(days)
    j = anchors.join(extent, key).where(
        (F.col("day") >= F.to_date("signup_ts")) & (F.col("day") <= F.to_date(end))
        & (F.col("hi") >= F.col("signup_ts")) & (F.col("lo") <= end))
    return j.select(key, "name").distinct()


# ---------------------------------------------------------------- activation

def account_activation_flags(accounts: DataFrame, events: DataFrame, days: int = 7,
                             actions: list[str] = ACCOUNT_ACTIVATION_ACTIONS) -> DataFrame:
    """Per account: whether a core action (exact name) happened on a date in
    ``[signup_date, signup_date + days)``.  Never NULL."""
    signup = account_signup(accounts, events)
    action_days = (events.where(F.col("event_name").isin(actions) & F.col("account_id").isNotNull())
                   .select("account_id", F.to_date("event_timestamp").alias("day")).distinct())
    hit = (signup.join(action_days, "account_id")
           .where((F.col("day") >= F.col("signup_date"))
                  & (F.col("day") < F.date_add("signup_date", days)))
           .select("account_id").distinct().withColumn("hit", F.lit(True)))
    return (signup.join(hit, "account_id", "left")
            .select("account_id", "signup_date",
                    F.coalesce("hit", F.lit(False)).alias("activated_7d_flag")))


def activation_cohorts(flags: DataFrame, digits: int = 2) -> DataFrame:
    """Signups, activated accounts and rate per signup month."""
    return (flags.groupBy(month_start_ts("signup_date").alias("signup_month"))
            .agg(F.count("*").alias("signups"),
                 F.count_if("activated_7d_flag").alias("activated_7d"))
            .select("signup_month", "signups", F.col("activated_7d").cast("long"),
                    round_ratio("activated_7d", "signups", digits).alias("activation_rate_7d")))


def activation_7d_account(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Seven-day account activation by signup-month cohort (rate to 2 decimals)."""
    return activation_cohorts(account_activation_flags(accounts, events), 2)


def days_to_first_action(accounts: DataFrame, events: DataFrame, max_days: int = 28,
                         actions: list[str] = ACCOUNT_ACTIVATION_ACTIONS) -> DataFrame:
    """Per account: signup date and the days from it to the first core action
    (exact name) dated in ``[signup_date, signup_date + max_days)``; NULL when
    there is none.

    Action days are distinct per account before the join, so a very active
    account contributes at most one row per day.
    """
    signup = account_signup(accounts, events)
    action_days = (events.where(F.col("event_name").isin(actions) & F.col("account_id").isNotNull())
                   .select("account_id", F.to_date("event_timestamp").alias("day")).distinct())
    first = (signup.join(action_days, "account_id")
             .where((F.col("day") >= F.col("signup_date"))
                    & (F.col("day") < F.date_add("signup_date", max_days)))
             .groupBy("account_id").agg(F.min("day").alias("first_day")))
    return (signup.join(first, "account_id", "left")
            .select("account_id", "signup_date",
                    F.datediff("first_day", "signup_date").alias("days_to_activate")))


def activation_curve(accounts: DataFrame, events: DataFrame, max_days: int = 28,
                     actions: list[str] = ACCOUNT_ACTIVATION_ACTIONS) -> DataFrame:
    """Share of each signup-month cohort activated within its first ``n`` days,
    for ``n`` from 1 to ``max_days``.

    Activated within ``n`` days means a core action dated before
    ``signup_date + n``, so ``n = 7`` is the seven-day activation flag.  All
    ``max_days`` counts come from one aggregation per cohort (partial sums
    before the shuffle), then are unpivoted to one row per cohort and day.
    """
    k = days_to_first_action(accounts, events, max_days, actions)
    counts = [F.count_if(F.col("days_to_activate") < n).alias(f"a{n}")
              for n in range(1, max_days + 1)]
    g = k.groupBy(month_start_ts("signup_date").alias("signup_month")).agg(
        F.count("*").alias("signups"), *counts)
    rows = F.array(*[F.struct(F.lit(n).alias("day_n"), F.col(f"a{n}").alias("activated"))
                     for n in range(1, max_days + 1)])
    return (g.select("signup_month", "signups", F.inline(rows))
            .select("signup_month", "day_n", "signups", F.col("activated").cast("long"),
                    (F.col("activated") / F.col("signups")).alias("activation_rate")))


def activation_7d_user(events: DataFrame, days: int = 7,
                       actions: list[str] = USER_ACTIVATION_ACTIONS) -> DataFrame:
    """Older user-grain activation: names lower-cased (not trimmed), anchored on
    the first signup timestamp, actions within ``[signup_ts, signup_ts + days]``;
    rate to 4 decimals."""
    name = F.lower("event_name")
    anchors = first_signup(events, "user_id", name)
    reached = reached_within(anchors, daily_extent(events, "user_id", name, actions),
                             "user_id", days)
    activated = reached.select("user_id").distinct().withColumn("hit", F.lit(True))
    return (anchors.join(activated, "user_id", "left")
            .groupBy(month_start_ts("signup_ts").alias("signup_month"))
            .agg(F.count("*").alias("signups"), F.count("hit").alias("activated_7d"))
            .select("signup_month", "signups", "activated_7d",
                    round_ratio("activated_7d", "signups", 4).alias("activation_rate_7d")))


def activation_by_slice(accounts: DataFrame, events: DataFrame, subs: DataFrame) -> DataFrame:
    """Seven-day activation by segment, region and first plan, unrounded.

    The first plan is the ``plan_id`` of the account's earliest-starting
    subscription row, ties to the greatest id; 'none' without subscriptions.
    """
    from subscope.operators.revenue import account_slices
    flags = account_activation_flags(accounts, events)
    first_plan = _first_plan(subs)
    slices = account_slices(accounts).dropDuplicates(["account_id"])
    j = (flags.join(slices, "account_id", "left").join(first_plan, "account_id", "left")
         .select("activated_7d_flag",
                 F.coalesce("segment", F.lit("unknown")).alias("segment"),
                 F.coalesce("region", F.lit("unknown")).alias("region"),
                 F.coalesce("first_plan", F.lit("none")).alias("plan")))
    stacked = j.select("activated_7d_flag", F.inline(F.array(
        F.struct(F.lit("segment").alias("slice_type"), F.col("segment").alias("slice_value")),
        F.struct(F.lit("region").alias("slice_type"), F.col("region").alias("slice_value")),
        F.struct(F.lit("plan").alias("slice_type"), F.col("plan").alias("slice_value")))))
    return (stacked.groupBy("slice_type", "slice_value")
            .agg(F.count("*").alias("signups"),
                 F.count_if("activated_7d_flag").alias("activated_7d"))
            .select("slice_type", "slice_value", "signups",
                    F.col("activated_7d").cast("long"),
                    (F.col("activated_7d") / F.col("signups")).alias("activation_rate_7d")))


def _first_plan(subs: DataFrame) -> DataFrame:
    """Plan of each account's earliest-starting row; ties go to the greatest plan id."""
    days = F.datediff("start_date", F.lit("1970-01-01").cast("date"))
    return subs.groupBy("account_id").agg(
        F.max_by("plan_id", F.struct(-days, F.col("plan_id"))).alias("first_plan"))


# ---------------------------------------------------------------- PQL

# The exact names that decide the rule.
PQL_NAMES = ["subscribe_click", "job_run", "api_call"]

def pql_windowed_events(events: DataFrame, days: int = 28,
                        names: list[str] | None = None) -> DataFrame:
    """Distinct events of each account within ``[first signup, first signup + days]``.

    The first signup matches the lower-cased name.  Events are joined to the
    per-account anchor by a plain join: the planner broadcasts the anchors only
    while they are small, else adaptive execution splits a very active account; repeated rows are removed after the window filter.
    """
    anchors = first_signup(events, "account_id", F.lower("event_name"))
    ev = events.where(F.col("account_id").isNotNull()).select(*EVENT_COLUMNS)
    if names is not None:
        ev = ev.where(F.col("event_name").isin(names))
    j = ev.join(anchors, "account_id")
    inside = j.where((F.col("event_timestamp") >= F.col("signup_ts"))
                     & (F.col("event_timestamp") <= F.col("signup_ts") + _days(days)))
    return inside.dropDuplicates(EVENT_COLUMNS)


def pql_window_counts(events: DataFrame, days: int = 28) -> DataFrame:
    """Per account and event name (as stored): events in the window after first signup."""
    return (pql_windowed_events(events, days).groupBy("account_id", "event_name")
            .agg(F.count("*").alias("event_count")))


def pql_accounts(events: DataFrame, days: int = 28, threshold: int = 3) -> DataFrame:
    """Accounts with a subscribe click, or ``threshold`` job runs, or ``threshold``
    API calls in the window (names exact, counts not added); dated by the month
    of the first signup."""
    w = pql_windowed_events(events, days, PQL_NAMES)
    name = F.col("event_name")
    g = w.groupBy("account_id", "signup_ts").agg(
        F.count_if(name == "subscribe_click").alias("clicks"),
        F.count_if(name == "job_run").alias("jobs"),
        F.count_if(name == "api_call").alias("calls"))
    return (g.where((F.col("clicks") >= 1) | (F.col("jobs") >= threshold)
                    | (F.col("calls") >= threshold))
            .select("account_id", month_start_ts("signup_ts").alias("pql_month")))


def pql_accounts_from_counts(counts: DataFrame, anchors: DataFrame,
                             threshold: int = 3) -> DataFrame:
    """PQL accounts from already computed window counts and first signups."""
    name = F.col("event_name")
    g = counts.groupBy("account_id").agg(
        F.sum(F.when(name == "subscribe_click", F.col("event_count")).otherwise(0)).alias("c"),
        F.sum(F.when(name == "job_run", F.col("event_count")).otherwise(0)).alias("j"),
        F.sum(F.when(name == "api_call", F.col("event_count")).otherwise(0)).alias("a"))
    q = g.where((F.col("c") >= 1) | (F.col("j") >= threshold) | (F.col("a") >= threshold))
    return (q.join(anchors, "account_id")
            .select("account_id", month_start_ts("signup_ts").alias("pql_month")))


def pql_qualified(events: DataFrame, days: int = 28, threshold: int = 3) -> DataFrame:
    """Documented PQL rule with its qualifying instant.

    Qualifies on an exact 'subscribe_click', or ``threshold`` exact 'job_run'
    and 'api_call' events together, within the window.  The instant is the
    first click or the ``threshold``-th job/API event in time order, whichever
    is earlier.  One pass over the windowed events: a ranking per account and
    kind (click or usage) keeps at most ``threshold`` rows of each, which
    Spark applies as a partial limit before the shuffle, then one aggregation
    per account reads both instants.
    """
    w = pql_windowed_events(events, days, PQL_NAMES)
    kind = F.when(F.col("event_name") == "subscribe_click", "click").otherwise("usage")
    order = Window.partitionBy("account_id", "kind").orderBy(
        "event_timestamp", "user_id", "ingested_at", "event_name")
    firsts = (w.withColumn("kind", kind).withColumn("rn", F.row_number().over(order))
              .where(F.col("rn") <= threshold))
    is_usage = F.col("kind") == "usage"
    g = firsts.groupBy("account_id").agg(
        F.min(F.when(~is_usage, F.col("event_timestamp"))).alias("click_ts"),
        F.count_if(is_usage).alias("n_usage"),
        F.max(F.when(is_usage, F.col("event_timestamp"))).alias("nth_ts"))
    nth = F.when(F.col("n_usage") >= threshold, F.col("nth_ts"))
    return (g.select("account_id", F.least("click_ts", nth).alias("qualified_at"))
            .where(F.col("qualified_at").isNotNull()))


def pql_accounts_combined(events: DataFrame, days: int = 28, threshold: int = 3) -> DataFrame:
    """Documented PQL accounts dated by the month the rule was first met."""
    q = pql_qualified(events, days, threshold)
    return q.select("account_id", month_start_ts("qualified_at").alias("pql_month"))


# ---------------------------------------------------------------- funnel and activity

FUNNEL_STEPS = [("created_project", "project_create"), ("sent_invite", "invite_sent"),
                ("clicked_subscribe", "subscribe_click")]


def product_funnel_monthly(events: DataFrame, days: int = 28) -> DataFrame:
    """Users per signup month who reached each step within ``days`` of their
    first exact 'signup' (steps counted independently)."""
    name = F.col("event_name")
    anchors = first_signup(events, "user_id", name)
    steps = [n for _, n in FUNNEL_STEPS]
    reached = reached_within(anchors, daily_extent(events, "user_id", name, steps),
                             "user_id", days)
    flags = reached.groupBy("user_id").agg(
        *[F.max(F.col("name") == n).alias(label) for label, n in FUNNEL_STEPS])
    j = anchors.join(flags, "user_id", "left")
    return (j.groupBy(month_start_ts("signup_ts").alias("signup_month"))
            .agg(F.count("*").alias("users"),
                 *[F.count_if(F.coalesce(label, F.lit(False))).alias(label)
                   for label, _ in FUNNEL_STEPS])
            .select("signup_month", "users",
                    *[F.col(label).cast("long") for label, _ in FUNNEL_STEPS]))


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct events, users and accounts per calendar month of the event.

    Each count is its own two-step aggregation: users and accounts reduce to
    (month, id) pairs on the map side before any shuffle, and only the row
    count needs the full-row de-duplication.  The three monthly results are a
    few rows each and are joined on the month.
    """
    month = F.trunc(F.to_date("event_timestamp"), "month").alias("month_start_date")
    rows = (events.select(month, *EVENT_COLUMNS).distinct()
            .groupBy("month_start_date").agg(F.count("*").alias("events")))
    users = (events.where(F.col("user_id").isNotNull()).select(month, "user_id").distinct()
             .groupBy("month_start_date").agg(F.count("*").alias("active_users")))
    accts = (events.where(F.col("account_id").isNotNull()).select(month, "account_id").distinct()
             .groupBy("month_start_date").agg(F.count("*").alias("active_accounts")))
    zero = F.lit(0).cast("long")
    return (rows.join(users, "month_start_date", "left").join(accts, "month_start_date", "left")
            .select("month_start_date", "events",
                    F.coalesce("active_users", zero).alias("active_users"),
                    F.coalesce("active_accounts", zero).alias("active_accounts")))


def approx_monthly_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of monthly active users and accounts.

    The sketches merge map-side, so each month costs a fixed amount of memory
    whatever its volume; ``rsd`` is the relative standard deviation.
    """
    month = F.trunc(F.to_date("event_timestamp"), "month")
    return (events.groupBy(month.alias("month_start_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_active_users"),
                 F.approx_count_distinct("account_id", rsd).cast("double")
                 .alias("approx_active_accounts")))


def top_accounts_by_events(events: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` accounts with most distinct events (ties by account id)."""
    month = F.trunc(F.to_date("event_timestamp"), "month")
    counts = (events.where(F.col("account_id").isNotNull()).dropDuplicates(EVENT_COLUMNS)
              .groupBy(month.alias("month_start_date"), "account_id")
              .agg(F.count("*").alias("events")))
    order = Window.partitionBy("month_start_date").orderBy(F.desc("events"), "account_id")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("month_start_date", F.col("rank").cast("int"), "account_id", "events"))


def user_retention_by_signup_cohort(events: DataFrame, through: dt.date | str) -> DataFrame:
    """Share of each signup month's users who are active in every later month.

    A user signs up with their earliest event named 'signup' in any case, and is
    retained in a month with any event at or after that.  Events are reduced to the
    latest one per user and month before the join, so a busy user weighs no more
    than the calendar.
    """
    anchors = first_signup(events, "user_id", F.lower("event_name")).withColumn(
        "cohort_month", month_start("signup_ts"))
    sizes = anchors.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    latest = (events.where(F.col("user_id").isNotNull())
              .groupBy("user_id", month_start("event_timestamp").alias("month"))
              .agg(F.max("event_timestamp").alias("latest")))
    retained = (latest.join(anchors, "user_id").where(F.col("latest") >= F.col("signup_ts"))
                .groupBy("cohort_month", "month").agg(F.count("*").alias("retained_users")))
    grid = sizes.select("*", F.explode(
        month_sequence(F.col("cohort_month"), month_start(date_lit(through)))).alias("month"))
    kept = F.coalesce("retained_users", F.lit(0).cast("long"))
    return grid.join(retained, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_users", kept.alias("retained_users"), ratio(kept, "cohort_users").alias("retention"))


# ---------------------------------------------------------------- activation from the first-seen date

def first_seen_activation_flags(accounts: DataFrame, events: DataFrame, days: int = 7,
                                actions: list[str] = FIRST_SEEN_ACTIVATION_ACTIONS) -> DataFrame:
    """Per account: whether a core action (exact name) happened from midnight of its
    ``first_seen_date`` to midnight ``days`` later, both included."""
    seen = (accounts.groupBy("account_id").agg(F.min("first_seen_date").alias("first_seen_date"))
            .withColumn("signup_ts", F.col("first_seen_date").cast("timestamp_ntz")))
    extent = daily_extent(events, "account_id", F.col("event_name"), actions)
    hit = (reached_within(seen, extent, "account_id", days).select("account_id").distinct()
           .withColumn("hit", F.lit(True)))
    return seen.join(hit, "account_id", "left").select(
        "account_id", "first_seen_date", F.coalesce("hit", F.lit(False)).alias("activated_7d_flag"))


def first_seen_activation_cohorts(flags: DataFrame) -> DataFrame:
    """Accounts, activated accounts and unrounded rate per month of the first-seen date."""
    return (flags.groupBy(month_start_ts("first_seen_date").alias("signup_month"))
            .agg(F.count("*").alias("signups"), F.count_if("activated_7d_flag").alias("activated_7d"))
            .select("*", ratio("activated_7d", "signups").alias("activation_rate_7d")))


# ---------------------------------------------------------------- leads: how soon, and do they pay

def _micros_between(start: str, end: str) -> Column:
    """Microseconds from one wall-clock time to another, whatever the session's time zone."""
    gap = F.col(end) - F.col(start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    hours = part("DAY").cast("long") * 24 + part("HOUR")
    return ((hours * 60 + part("MINUTE")) * 60_000_000 + part("SECOND") * 1_000_000).cast("long")


def days_to_pql_by_cohort(events: DataFrame) -> DataFrame:
    """Median and 90th percentile of the days from first signup to qualifying as a
    lead, per signup month.  Both are observed values.

    Exact ranks need no sort of a whole cohort: accounts are counted per hour
    since signup, running sums over those few hours tell which one holds the wanted
    rank, and only the distinct times within that hour are ranked.
    """
    anchors = first_signup(events, "account_id", F.lower("event_name"))
    leads = anchors.join(pql_qualified(events), "account_id", "left").select(
        month_start_ts("signup_ts").alias("signup_month"),
        _micros_between("signup_ts", "qualified_at").alias("micros"))
    # One row per distinct time: repeated times are counted before the shuffle.
    times = (leads.groupBy("signup_month", "micros").agg(F.count("*").alias("n"))
             .withColumn("hour", F.floor(F.col("micros") / 3_600_000_000)))
    totals = times.groupBy("signup_month").agg(
        F.sum("n").alias("signups"),
        F.coalesce(F.sum(F.when(F.col("micros").isNotNull(), F.col("n"))), F.lit(0)).alias("pql_accounts"))
    by_hour = Window.partitionBy("signup_month").orderBy("hour")
    hours = (times.where("micros is not null").groupBy("signup_month", "hour").agg(F.sum("n").alias("n"))
             .withColumn("upto", F.sum("n").over(by_hour)))
    wanted = (hours.join(totals, "signup_month")
              .withColumn("percent", F.explode(F.array(F.lit(50), F.lit(90))))
              .withColumn("before", F.col("upto") - F.col("n"))
              .where("100 * before < percent * pql_accounts and 100 * upto >= percent * pql_accounts")
              .select("signup_month", "hour", "percent", "before", "pql_accounts"))
    in_hour = Window.partitionBy("signup_month", "hour", "percent").orderBy("micros")
    found = (times.join(wanted, ["signup_month", "hour"])
             .withColumn("rank", F.col("before") + F.sum("n").over(in_hour))
             .where("100 * rank >= percent * pql_accounts")
             .groupBy("signup_month").agg(
                 *(F.min(F.when(F.col("percent") == p, F.col("micros"))).alias(f"p{p}") for p in (50, 90))))
    return totals.join(found, "signup_month", "left").select(
        "signup_month", "signups", "pql_accounts",
        (F.col("p50") / 86_400_000_000).alias("median_days"), (F.col("p90") / 86_400_000_000).alias("p90_days"))


def pql_paid_conversion(events: DataFrame, subs: DataFrame, days: int = 90) -> DataFrame:
    """Share of each month's leads that start to pay within ``days`` of qualifying.

    An account pays from the earliest start of a subscription with a positive
    amount that lasted at least a day.  Leads that paid by then are not in the divisor.
    """
    lasted = F.col("cancel_date").isNull() | (F.col("cancel_date") > F.col("start_date"))
    paid = (subs.where((F.col("estimated_monthly_mrr_usd") > 0) & lasted)
            .groupBy("account_id").agg(F.min("start_date").alias("first_paid")))
    after = F.datediff("first_paid", F.to_date("qualified_at"))
    g = (pql_qualified(events).join(paid, "account_id", "left")
         .groupBy(month_start_ts("qualified_at").alias("pql_month"))
         .agg(F.count("*").alias("pql_accounts"), F.count_if(after <= 0).alias("already_paying"),
              F.count_if(after.between(1, days)).alias(f"converted_{days}d")))
    return g.select("*", ratio(f"converted_{days}d", F.col("pql_accounts") - F.col("already_paying"))
                    .alias("conversion_rate"))

"""Churn warning signals and a learned churn-risk score.

Usage windows relative to a month end or cutoff are computed by letting each
usage day emit the few reference dates whose window contains it
(``explode``), then aggregating per account and reference date, instead of
range-joining days to dates.  Everything else is per-account aggregation
with partial sums, so the features scale with the usage table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import date_lit, money0, norm_or_unknown, to_double
from subscope.operators.revenue import account_month_mrr
from subscope.operators.snapshot import distinct_rows

RECENT_DAYS = 30
BASELINE_DAYS = 60


def _usage_days(usage: DataFrame) -> DataFrame:
    """One row per account and day with summed units, events and an error flag."""
    return (distinct_rows(usage)
            .groupBy("account_id", F.col("usage_date").alias("day"))
            .agg(F.sum("billable_units").alias("units"),
                 F.sum("feature_events").alias("events"),
                 F.bool_or("api_error_flag").alias("error")))


def usage_windows_at_month_ends(usage: DataFrame, recent: int = RECENT_DAYS,
                                baseline: int = BASELINE_DAYS) -> DataFrame:
    """Per account and month end ``e``: units in ``[e - recent + 1, e]`` and in the
    ``baseline`` days before that, from distinct usage rows."""
    span = recent + baseline
    days = _usage_days(usage)
    # Month ends e with day <= e <= day + span - 1: at most a few per day.
    first = F.last_day("day")
    last = F.date_add("day", span - 1)
    ends = F.transform(F.sequence(F.lit(0), F.lit(span // 28 + 2)),
                       lambda i: F.last_day(F.add_months(first, i)))
    ends = F.filter(ends, lambda e: e <= last)
    rows = days.select("account_id", "day", "units", "error",
                       F.explode(ends).alias("month_end_date"))
    is_recent = F.col("day") > F.date_sub("month_end_date", recent)
    return (rows.groupBy("account_id", "month_end_date")
            .agg(F.sum(F.when(is_recent, F.col("units")).otherwise(0)).alias("recent_units"),
                 F.sum(F.when(~is_recent, F.col("units")).otherwise(0)).alias("baseline_units"),
                 F.count_if(is_recent).alias("recent_days"),
                 F.count_if(is_recent & F.col("error")).alias("recent_error_days")))


def pre_churn_usage_drop(snapshot: DataFrame, usage: DataFrame, drop: float = 0.5,
                         recent: int = RECENT_DAYS, baseline: int = BASELINE_DAYS) -> DataFrame:
    """Per paying account and month end: recent daily usage against the preceding
    baseline, flagged when it fell by ``drop`` or more.

    Paying means positive summed MRR at the month end.  Rates are billable
    units per calendar day of each window; the baseline window begins no earlier
    than the account's first usage, so a young account's baseline isn't thinned out.
    The change is ``recent / baseline - 1`` and is NULL without baseline usage
    (nothing to fall from).
    """
    paying = account_month_mrr(snapshot).where(F.col("mrr") > 0)
    win = usage_windows_at_month_ends(usage, recent, baseline)
    first = usage.groupBy("account_id").agg(F.min("usage_date").alias("first_use"))
    j = paying.join(win, ["account_id", "month_end_date"], "left").join(first, "account_id", "left")
    seen = F.datediff(F.date_sub("month_end_date", recent), "first_use") + 1
    days = F.when(seen.between(1, baseline), seen).otherwise(baseline)
    r = F.coalesce("recent_units", F.lit(0)) / F.lit(float(recent))
    b = F.coalesce("baseline_units", F.lit(0)) / days
    change = F.when(b > 0, r / b - 1)
    return j.select("account_id", "month_end_date", to_double("mrr").alias("mrr"),
                    r.alias("recent_units_per_day"), b.alias("baseline_units_per_day"),
                    change.alias("usage_change"),
                    F.coalesce(change <= -drop, F.lit(False)).alias("usage_drop_flag"))


# ---------------------------------------------------------------- learned risk

def active_accounts_at(subs: DataFrame, day: dt.date | str) -> DataFrame:
    """Accounts with a distinct subscription row active on ``day`` and their summed MRR."""
    d = date_lit(day)
    rows = distinct_rows(subs).where((F.col("start_date") <= d)
                                     & (F.col("cancel_date").isNull() | (F.col("cancel_date") > d)))
    return rows.groupBy("account_id").agg(
        F.sum(money0("estimated_monthly_mrr_usd")).alias("mrr"), F.count("*").alias("rows"))


def churn_labels(subs: DataFrame, cutoff: dt.date | str, horizon_end: dt.date | str) -> DataFrame:
    """Population active at ``cutoff`` with label 1 when nothing is active at ``horizon_end``."""
    pop = active_accounts_at(subs, cutoff).select("account_id")
    later = active_accounts_at(subs, horizon_end).select("account_id").withColumn("_kept",
                                                                                  F.lit(True))
    return (pop.join(later, "account_id", "left")
            .select("account_id", F.when(F.col("_kept").isNull(), 1.0).otherwise(0.0).alias("label")))


FEATURES = ["mrr", "active_rows", "tenure_days", "usage_plan", "recent_units", "baseline_units",
            "usage_change", "recent_days", "recent_error_share", "tickets_90d", "low_csat_90d",
            "avg_csat_90d", "events_30d", "events_prev_60d", "users_30d", "segment_enterprise",
            "segment_mid", "region_us", "region_eu"]


def _cutoffs_covering(day: Column, cutoffs: list[dt.date], days: int) -> Column:
    """The cutoffs ``c`` with ``c - days < day <= c``: the windows a dated row falls in."""
    arr = F.array(*[date_lit(c) for c in cutoffs])
    return F.filter(arr, lambda c: (day <= c) & (day > F.date_sub(c, days)))


def _in_span(day: Column, cutoffs: list[dt.date], days: int) -> Column:
    """Row filter on the whole span of the windows, so the scan can skip the rest."""
    return (day > date_lit(min(cutoffs) - dt.timedelta(days=days))) & (day <= date_lit(max(cutoffs)))


def churn_features(subs: DataFrame, usage: DataFrame, tickets: DataFrame, events: DataFrame,
                   accounts: DataFrame, cutoffs: list[dt.date | str]) -> DataFrame:
    """Features of the accounts active at each cutoff, using only what was known by then.

    One row per ``(account_id, cutoff_date)``.  Subscription rows count only
    if started by the cutoff and are judged without their later cancellation
    date; usage, tickets and events are limited to dates on or before the
    cutoff.  ``usage_plan`` marks an account holding an active row with
    committed units (the usage-priced form of a subscription), read from the
    rows themselves.  Every input is read once for all cutoffs: a dated row emits the
    few cutoffs whose 90-day window holds it, and the features are
    aggregated per account and cutoff.
    """
    cs = sorted({dt.date.fromisoformat(c) if isinstance(c, str) else c for c in cutoffs})
    arr = F.array(*[date_lit(c) for c in cs])
    key = ["account_id", "cutoff_date"]

    known = (distinct_rows(subs).where(F.col("start_date") <= date_lit(cs[-1]))
             .select("*", F.explode(F.filter(arr, lambda c: F.col("start_date") <= c))
                     .alias("cutoff_date")))
    is_active = F.col("cancel_date").isNull() | (F.col("cancel_date") > F.col("cutoff_date"))
    base = (known.where(is_active)
            .groupBy(*key)
            .agg(to_double(F.sum(money0("estimated_monthly_mrr_usd"))).alias("mrr"),
                 F.count("*").cast("double").alias("active_rows"),
                 F.max(F.col("monthly_commit_units").isNotNull().cast("double"))
                 .alias("usage_plan")))
    tenure = known.groupBy(*key).agg(
        F.datediff("cutoff_date", F.min("start_date")).cast("double").alias("tenure_days"))

    window = RECENT_DAYS + BASELINE_DAYS
    days = _usage_days(usage.where(_in_span(F.col("usage_date"), cs, window)))
    days = days.select("*", F.explode(_cutoffs_covering(F.col("day"), cs, window))
                       .alias("cutoff_date"))
    recent = F.col("day") > F.date_sub("cutoff_date", RECENT_DAYS)
    u = days.groupBy(*key).agg(
        F.sum(F.when(recent, F.col("units")).otherwise(0)).cast("double").alias("recent_units"),
        F.sum(F.when(~recent, F.col("units")).otherwise(0)).cast("double").alias("baseline_units"),
        F.count_if(recent).cast("double").alias("recent_days"),
        F.count_if(recent & F.col("error")).cast("double").alias("recent_errors"))

    t = (distinct_rows(tickets).where(_in_span(F.col("opened_date"), cs, 90))
         .select("*", F.explode(_cutoffs_covering(F.col("opened_date"), cs, 90))
                 .alias("cutoff_date")))
    score = F.when((F.col("resolved_date") <= F.col("cutoff_date"))
                   & F.col("csat_score_1_5").between(1, 5), F.col("csat_score_1_5"))
    tk = t.groupBy(*key).agg(F.count("*").cast("double").alias("tickets_90d"),
                             F.count_if(score <= 2).cast("double").alias("low_csat_90d"),
                             F.avg(score).alias("avg_csat_90d"))

    # The span filter is on the raw timestamp so the Parquet scan can use it.
    first_ts = F.lit(min(cs) - dt.timedelta(days=89)).cast("timestamp_ntz")
    end_ts = F.lit(max(cs) + dt.timedelta(days=1)).cast("timestamp_ntz")
    ev_day = F.to_date("event_timestamp")
    ev = (events.where(F.col("account_id").isNotNull() & (F.col("event_timestamp") >= first_ts)
                       & (F.col("event_timestamp") < end_ts))
          .select("account_id", "user_id", ev_day.alias("day"),
                  F.explode(_cutoffs_covering(ev_day, cs, 90)).alias("cutoff_date")))
    last30 = F.col("day") > F.date_sub("cutoff_date", 30)
    ev = ev.groupBy(*key).agg(
        F.count_if(last30).cast("double").alias("events_30d"),
        F.count_if(~last30).cast("double").alias("events_prev_60d"),
        F.count_distinct(F.when(last30, F.col("user_id"))).cast("double").alias("users_30d"))

    acc = (accounts.dropDuplicates(["account_id"])
           .select("account_id", norm_or_unknown("segment").alias("seg"),
                   norm_or_unknown("region").alias("reg")))
    j = (base.join(tenure, key, "left").join(u, key, "left")
         .join(tk, key, "left").join(ev, key, "left")
         .join(acc, "account_id", "left"))
    rate_r = F.coalesce("recent_units", F.lit(0.0)) / RECENT_DAYS
    rate_b = F.coalesce("baseline_units", F.lit(0.0)) / BASELINE_DAYS
    out = j.select(
        "account_id", "cutoff_date", "mrr", "active_rows",
        F.coalesce("tenure_days", F.lit(0.0)).alias("tenure_days"), "usage_plan",
        F.coalesce("recent_units", F.lit(0.0)).alias("recent_units"),
        F.coalesce("baseline_units", F.lit(0.0)).alias("baseline_units"),
        F.when(rate_b > 0, rate_r / rate_b - 1).otherwise(0.0).alias("usage_change"),
        F.coalesce("recent_days", F.lit(0.0)).alias("recent_days"),
        F.coalesce(F.try_divide("recent_errors", "recent_days"), F.lit(0.0))
        .alias("recent_error_share"),
        F.coalesce("tickets_90d", F.lit(0.0)).alias("tickets_90d"),
        F.coalesce("low_csat_90d", F.lit(0.0)).alias("low_csat_90d"),
        F.coalesce("avg_csat_90d", F.lit(3.0)).alias("avg_csat_90d"),
        F.coalesce("events_30d", F.lit(0.0)).alias("events_30d"),
        F.coalesce("events_prev_60d", F.lit(0.0)).alias("events_prev_60d"),
        F.coalesce("users_30d", F.lit(0.0)).alias("users_30d"),
        (F.col("seg") == "enterprise").cast("double").alias("segment_enterprise"),
        (F.col("seg") == "mid").cast("double").alias("segment_mid"),
        (F.col("reg") == "us").cast("double").alias("region_us"),
        (F.col("reg") == "eu").cast("double").alias("region_eu"))
    return out.fillna(0.0, subset=["segment_enterprise", "segment_mid", "region_us", "region_eu"])


def training_labels(subs: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Per cutoff, accounts active then, labelled 1 when nothing is active a quarter later.

    Each distinct subscription row emits, for every cutoff, whether it is
    active at the cutoff and at the quarter-later month end; one aggregation
    per account and cutoff then gives population and label together.
    """
    pairs = F.array(*[F.struct(date_lit(c).alias("c"), date_lit(_quarter_later(c)).alias("h"))
                      for c in cutoffs])
    rows = distinct_rows(subs).select("account_id", "start_date", "cancel_date",
                                      F.explode(pairs).alias("p"))

    def active(d: Column) -> Column:
        return (F.col("start_date") <= d) & (F.col("cancel_date").isNull()
                                              | (F.col("cancel_date") > d))

    g = rows.groupBy("account_id", F.col("p.c").alias("cutoff_date")).agg(
        F.bool_or(active(F.col("p.c"))).alias("_pop"), F.bool_or(active(F.col("p.h"))).alias("_kept"))
    return g.where("_pop").select("account_id", "cutoff_date",
                                  F.when(F.col("_kept"), 0.0).otherwise(1.0).alias("label"))


def _add_months(first: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after the month starting at ``first``."""
    k = first.month - 1 + n
    return dt.date(first.year + k // 12, k % 12 + 1, 1)


def _quarter_later(day: dt.date) -> dt.date:
    """The month end three months after the month of ``day``."""
    return _add_months(day.replace(day=1), 4) - dt.timedelta(days=1)


def _month_end_back(day: dt.date, months: int) -> dt.date:
    """The month end ``months`` months before the month end of ``day``."""
    return _add_months(day.replace(day=1), 1 - months) - dt.timedelta(days=1)


def churn_risk_scores(subs: DataFrame, usage: DataFrame, tickets: DataFrame, events: DataFrame,
                      accounts: DataFrame, cutoff: dt.date | str,
                      training_cutoffs: int = 4) -> DataFrame:
    """Probability that an account paying at ``cutoff`` has nothing active a quarter later.

    A logistic regression is trained on the ``training_cutoffs`` quarter ends
    before ``cutoff`` whose quarter-later labels are known by ``cutoff``, then
    applied to the features at ``cutoff``.  Training and scoring run as Spark
    ML jobs over the per-account feature rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from subscope.session import checkpoint_dir

    if isinstance(cutoff, str):
        cutoff = dt.date.fromisoformat(cutoff)
    train_dates, d = [], cutoff
    for _ in range(training_cutoffs):
        d = _month_end_back(d, 3)
        train_dates.append(d)
    # Features for every cutoff in one pass, written to the session's
    # checkpoint folder so the fitting passes and the scoring reread them.
    checkpoint_dir(subs.sparkSession)
    feats = churn_features(subs, usage, tickets, events, accounts,
                           [*train_dates, cutoff]).checkpoint(eager=True)
    train = feats.join(training_labels(subs, train_dates), ["account_id", "cutoff_date"])
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(feats.where(F.col("cutoff_date") == date_lit(cutoff)))
    from pyspark.ml.functions import vector_to_array
    return scored.select("account_id",
                         vector_to_array("probability")[1].alias("churn_probability"))

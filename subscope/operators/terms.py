"""Subscription terms over time: overlaps, how long accounts last, and an audit sample."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions import MONEY, date_lit, keyed_int, money0, month_sequence, month_start, to_double
from subscope.operators.revenue import with_slices
from subscope.operators.snapshot import distinct_rows, month_spine


def double_counted_mrr(subs: DataFrame) -> DataFrame:
    """Stretches of days in which an account has several active terms on one plan.

    A sweep over the days on which terms start or end: between two such days the
    active terms are the same, and running sums of what starts and ends give
    their number and MRR.  No term is expanded to its days.  Only the largest amount of
    a stretch needs its terms again; they are joined to the stretches that have several.
    """
    term = ["account_id", "plan_id"]
    terms = distinct_rows(subs).where("cancel_date is null or cancel_date > start_date").select(
        *term, "start_date", "cancel_date", money0("estimated_monthly_mrr_usd").alias("mrr"))
    changes = terms.select(*term, F.inline(F.array(*(
        F.struct(F.col(day).alias("day"), F.lit(sign).alias("terms"), (sign * F.col("mrr")).cast(MONEY).alias("amount"))
        for day, sign in (("start_date", 1), ("cancel_date", -1))))))
    order = Window.partitionBy(*term).orderBy("day")
    stretches = (changes.where("day is not null").groupBy(*term, "day")
                 .agg(F.sum("terms").alias("terms"), F.sum("amount").alias("amount"))
                 .select(*term, F.col("day").alias("overlap_start"), F.lead("day").over(order).alias("overlap_end"),
                         F.sum("terms").over(order).alias("active_terms"), F.sum("amount").over(order).alias("total"))
                 .where("active_terms > 1"))
    keys = [*term, "overlap_start", "overlap_end", "active_terms", "total"]
    return (stretches.join(terms, term)
            .where("start_date <= overlap_start and (cancel_date is null or cancel_date > overlap_start)")
            .groupBy(*keys).agg(F.max("mrr").alias("largest"))
            .select(*keys[:-1], to_double("total").alias("total_mrr"),
                    to_double(F.col("total") - F.col("largest")).alias("double_counted_mrr")))


def account_survival_by_segment(snapshot: DataFrame, accounts: DataFrame, through: dt.date | str) -> DataFrame:
    """Share of accounts still paying after each month since their first payment, per segment.

    Product-limit estimate: accounts that still pay at the end of the data count as at
    risk for as long as they were seen, and never as lost.  An account is lost at the
    first month end without MRR; what it does later changes nothing.
    """
    number = F.year("month_start_date") * 12 + F.month("month_start_date")
    paid = (snapshot.groupBy("account_id", number.alias("month"))
            .agg(F.sum(money0("monthly_recurring_revenue")).alias("mrr")).where("mrr > 0"))
    # Months in a row keep the same distance from their position in the account's months.
    order = Window.partitionBy("account_id").orderBy("month")
    runs = (paid.select("account_id", "month", (F.col("month") - F.row_number().over(order)).alias("run"))
            .groupBy("account_id").agg(F.min("month").alias("entry"), F.min("run").alias("first_run"),
                                       F.count("*").alias("n"), F.collect_list("run").alias("runs")))
    last = F.year(date_lit(through)) * 12 + F.month(date_lit(through))
    lasted = F.expr("size(filter(runs, r -> r = first_run))")
    seen = runs.select("account_id", F.least(lasted, last - F.col("entry")).alias("age"),
                       (F.col("entry") + lasted <= last).cast("long").alias("lost")).where("age > 0")
    ends = with_slices(seen, accounts).groupBy("segment", "age").agg(F.count("*").alias("n"), F.sum("lost").alias("lost"))
    # From here on there are at most as many rows as segments times months.
    ages = (ends.select("segment", "n", "age", "lost", F.explode(F.sequence(F.lit(1), F.col("age"))).alias("age_months"))
            .groupBy("segment", "age_months")
            .agg(F.sum("n").alias("at_risk"), F.sum(F.when(F.col("age") == F.col("age_months"), F.col("lost")).otherwise(0)).alias("lost")))
    until = Window.partitionBy("segment").orderBy("age_months")
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(until)
    spread = F.sum(F.try_divide(to_double("lost"), F.col("at_risk") * (F.col("at_risk") - F.col("lost")))).over(until)
    return ages.select("segment", "age_months", "at_risk", "lost", survival.alias("survival"),
                       F.when(survival > 0, survival * F.sqrt(spread)).alias("std_error"))


def revenue_audit_sample(snapshot: DataFrame, as_of: dt.date | str, size: int = 100, salt: str = "audit") -> DataFrame:
    """A sample of ``size`` paying accounts, larger ones likelier, each with the MRR it stands for.

    Each account's priority is its MRR over a keyed uniform number; the highest are
    taken, so the sample depends on neither order nor partitioning, and parts of a
    table can be sampled apart and merged.  With the first priority left out as
    threshold, summed ``represented_mrr`` estimates any group's MRR without bias.
    """
    paying = (snapshot.where(F.col("month_start_date") == month_start(date_lit(as_of))).groupBy("account_id")
              .agg(to_double(F.sum(money0("monthly_recurring_revenue"))).alias("mrr")).where("mrr > 0"))
    uniform = (keyed_int("account_id", salt) + 1) / F.lit(float(16 ** 15))
    first = paying.withColumn("priority", F.col("mrr") / uniform).orderBy(F.desc("priority"), "account_id").limit(size + 1)
    # The window sees size + 1 rows.
    place = Window.orderBy(F.desc("priority"), "account_id")
    ranked = first.select("*", F.row_number().over(place).alias("place"))
    left_out = F.max(F.when(F.col("place") > size, F.col("priority"))).over(Window.partitionBy())
    return (ranked.withColumn("threshold", F.coalesce(left_out, F.lit(0.0))).where(F.col("place") <= size)
            .select("account_id", "mrr", F.greatest("mrr", "threshold").alias("represented_mrr")))


def earned_revenue_bridge(subs: DataFrame, invoices: DataFrame, through: dt.date | str) -> DataFrame:
    """From month-end MRR to the revenue earned in each month.

    A term earns its MRR evenly over the days of a month on which it is active.  Terms
    active at the month end lack the days before their start; those that ended in the
    month earned something but are in no month-end MRR.  Credits are taken off.  Terms
    become one row per month, and amounts are summed exactly before the division by days.
    """
    open_until = F.coalesce(F.least(month_start("cancel_date"), month_start(date_lit(through))), month_start(date_lit(through)))
    terms = distinct_rows(subs).where("cancel_date is null or cancel_date > start_date").select(
        "start_date", "cancel_date", money0("estimated_monthly_mrr_usd").alias("mrr"),
        F.explode(month_sequence(month_start("start_date"), open_until)).alias("month_start_date"))
    after = F.add_months("month_start_date", 1)
    active = F.coalesce(F.col("cancel_date") >= after, F.lit(True))
    missed = F.greatest(F.datediff("start_date", "month_start_date"), F.lit(0))
    earned = F.datediff("cancel_date", F.greatest("start_date", "month_start_date"))
    monthly = terms.groupBy("month_start_date").agg(
        F.sum(F.when(active, F.col("mrr"))).alias("mrr"),
        F.sum(F.when(active, F.col("mrr") * missed)).alias("missed"),
        F.sum(F.when(~active, F.col("mrr") * earned)).alias("left"))
    credits = (distinct_rows(invoices).groupBy(month_start("invoice_month").alias("month_start_date"))
               .agg(F.sum(money0("credit_amount_usd")).alias("credits")))
    days = F.dayofmonth("month_end_date")
    bridge = (month_spine(subs, through).join(monthly, "month_start_date", "left").join(credits, "month_start_date", "left")
              .na.fill(0, ["mrr", "missed", "left", "credits"])
              .select("month_start_date", to_double("mrr").alias("mrr"),
                      (to_double("missed") / days).alias("not_yet_earned_usd"),
                      (to_double("left") / days).alias("earned_by_leavers_usd"), to_double("credits").alias("credits_usd")))
    return bridge.withColumn("recognized_usd", F.expr("mrr - not_yet_earned_usd + earned_by_leavers_usd - credits_usd"))

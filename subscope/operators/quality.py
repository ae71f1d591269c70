"""Data-quality checks.  Each returns its counts or differences as a DataFrame.

Reference checks against large fact tables first collapse the child column to
one row per distinct value with its row count (partial aggregation), so the
anti-join that finds orphans never sees a hot key more than once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import money, month_sequence, month_start, to_double
from subscope.operators.snapshot import distinct_rows, mrr_month_end_account
from subscope.sources.schemas import (EVENT_NAMES, OPPORTUNITY_SOURCES, OPPORTUNITY_STAGES,
                                      PRICING_MODELS, REGIONS, ROLES, SEGMENTS, TICKET_CATEGORIES)


def check_non_negative(df: DataFrame, column: str = "estimated_monthly_mrr_usd",
                       distinct: bool = True) -> DataFrame:
    """``num_negative_rows``: rows (distinct by default) with ``column`` below 0; NULL is not negative."""
    rows = distinct_rows(df) if distinct else df
    return rows.agg(F.count_if(money(column) < 0).alias("num_negative_rows"))


def check_plan_totals(snapshot: DataFrame) -> DataFrame:
    """Per month end: company MRR, the sum of per-plan sums, and their difference to the cent."""
    mrr = money("monthly_recurring_revenue")
    company = snapshot.groupBy("month_end_date").agg(F.sum(mrr).alias("company"))
    plans = (snapshot.groupBy("month_end_date", "plan_id").agg(F.sum(mrr).alias("plan"))
             .groupBy("month_end_date").agg(F.sum("plan").alias("plans")))
    j = company.join(plans, "month_end_date")
    return j.select("month_end_date", to_double("company").alias("company_total_mrr"),
                    to_double("plans").alias("plan_total_mrr"),
                    to_double(F.round(F.col("company") - F.col("plans"), 2)).alias("difference_mrr"))


def _covered_keys(subs: DataFrame, through: dt.date | str) -> DataFrame:
    """(account, plan, month end) covered by some distinct row under the exclusive rule."""
    return (mrr_month_end_account(subs, through)
            .select("account_id", "plan_id", "month_end_date").distinct())


def invalid_active_rows(snapshot: DataFrame, subs: DataFrame, through: dt.date | str) -> DataFrame:
    """Snapshot rows that no subscription of the same account and plan covers
    under the exclusive rule.  Written as an equi anti-join on the expanded
    coverage instead of a range condition, so it partitions on all three keys."""
    return snapshot.join(_covered_keys(subs, through),
                         ["account_id", "plan_id", "month_end_date"], "left_anti")


def check_active_rule(snapshot: DataFrame, subs: DataFrame, through: dt.date | str) -> DataFrame:
    """``invalid_active_rows`` of a snapshot (repeats kept as rows)."""
    return invalid_active_rows(snapshot, subs, through).agg(
        F.count("*").alias("invalid_active_rows"))


def mrr_assertions(snapshot: DataFrame, subs: DataFrame, through: dt.date | str) -> DataFrame:
    """The three month-end checks in one row."""
    neg = snapshot.agg(F.count_if(money("monthly_recurring_revenue") < 0)
                       .alias("negative_mrr_rows"))
    diff = check_plan_totals(snapshot).agg(
        F.count_if(F.col("difference_mrr") != 0).alias("months_with_plan_difference"))
    bad = check_active_rule(snapshot, subs, through)
    return _one_row(neg, diff, bad)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates side by side (each has exactly one row).

    The rows are stacked (each frame fills only its own columns) and one
    global aggregation takes the single non-NULL value of every column, so
    no join is needed.
    """
    columns = [c for f in frames for c in f.columns]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def check_movement_identity(movements: DataFrame) -> DataFrame:
    """Per month: ending - (starting + new + expansion - contraction - churn), to the cent."""
    s = {c: F.sum(money(c)) for c in ["current_month_mrr", "previous_month_mrr", "new_mrr",
                                      "expansion_mrr", "contraction_mrr", "churned_mrr"]}
    resid = s["current_month_mrr"] - (s["previous_month_mrr"] + s["new_mrr"] + s["expansion_mrr"]
                                      - s["contraction_mrr"] - s["churned_mrr"])
    return (movements.groupBy("month_end_date")
            .agg(to_double(F.round(resid, 2)).alias("residual")))


REFERENCES = [
    ("dim_user", "account_id", "dim_account", "account_id"),
    ("fact_subscriptions", "account_id", "dim_account", "account_id"),
    ("fact_usage_daily", "account_id", "dim_account", "account_id"),
    ("fact_product_events", "account_id", "dim_account", "account_id"),
    ("fact_invoices", "account_id", "dim_account", "account_id"),
    ("fact_opportunities", "account_id", "dim_account", "account_id"),
    ("fact_tickets", "account_id", "dim_account", "account_id"),
    ("fact_subscriptions", "plan_id", "dim_plan", "plan_id"),
    ("fact_usage_daily", "plan_id", "dim_plan", "plan_id"),
    ("fact_invoices", "plan_id", "dim_plan", "plan_id"),
    ("fact_product_events", "user_id", "dim_user", "user_id"),
]


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One-row count of child rows whose non-NULL ``column`` is absent from the parent."""
    values = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v"))
              .agg(F.count("*").alias("n")))
    keys = parent.select(F.col(parent_column).alias("v")).distinct()
    return (values.join(keys, "v", "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows")))


def check_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Orphan counts for each (child table, column) reference, zero counts included."""
    parts = [orphan_rows(tables[ct], cc, tables[pt], pc)
             .select(F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"), "orphan_rows")
             for ct, cc, pt, pc in references]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expected_price(seats: Column, units: Column, model: Column, list_price: Column,
                   unit_rate: Column) -> Column:
    """Catalogue price: seats x list price on seat plans, committed units x unit rate on
    usage plans; a zero-price plan without a unit rate is 0 even with NULL seats."""
    return (F.when((money(list_price) == 0) & unit_rate.isNull(), F.lit(0).cast("decimal(20,6)"))
            .when(model == "seat", seats.cast("decimal(20,0)") * money(list_price))
            .when(model == "usage", units.cast("decimal(20,0)") * money(unit_rate)))


def check_pricing(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Per catalogue plan: checked rows and rows whose stored MRR differs from the formula
    (compared in cents; a NULL on either side is a mismatch)."""
    p = plans.select("plan_id", "pricing_model", "list_price_month", "unit_rate_usd")
    rows = distinct_rows(subs).join(p, "plan_id")
    exp = F.round(expected_price(F.col("seats_committed"), F.col("monthly_commit_units"),
                                 F.col("pricing_model"), F.col("list_price_month"),
                                 F.col("unit_rate_usd")), 2)
    got = F.round(money("estimated_monthly_mrr_usd"), 2)
    bad = exp.isNull() | got.isNull() | (exp != got)
    counts = rows.groupBy("plan_id").agg(F.count("*").alias("checked_rows"),
                                         F.count_if(bad).alias("mismatched_rows"))
    return (plans.select("plan_id").join(counts, "plan_id", "left")
            .select("plan_id", F.coalesce("checked_rows", F.lit(0)).cast("long").alias("checked_rows"),
                    F.coalesce("mismatched_rows", F.lit(0)).cast("long").alias("mismatched_rows")))


UNIQUE_KEYS = [("dim_account", "account_id"), ("dim_user", "user_id"),
               ("fact_opportunities", "opportunity_id"), ("fact_tickets", "ticket_id"),
               ("dim_plan", "plan_id")]


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values stored more than once, with their row count and distinct whole rows."""
    return (df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count("*").alias("row_count"),
                 F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
            .where(F.col("row_count") > 1))


def check_unique_grain(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """Duplicate key values across the tables whose first column should be unique."""
    parts = [duplicate_keys(tables[t], k).select(F.lit(t).alias("table_name"),
                                                 F.col("key_value").cast("string"),
                                                 "row_count", "distinct_rows")
             for t, k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_nrr_bounds(nrr: DataFrame, lo: float = 0.0, hi: float = 200.0) -> DataFrame:
    """Months whose NRR percent lies outside ``[lo, hi]``; NULL months are not flagged."""
    v = F.col("current_month_nrr")
    return nrr.where((v < lo) | (v > hi)).select("month_end_date", "current_month_nrr")


SLICE_MEASURES = ["starting_arr", "ending_arr", "est_new_arr", "est_exp_arr", "est_contr_arr",
                  "est_churned_arr"]


def _unpivot(df: DataFrame, keys: list[str], measures: list[str], value: str) -> DataFrame:
    return df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), money(m).alias(value)) for m in measures])))


def check_slice_totals(sliced: DataFrame, total: DataFrame,
                       measures: list[str] = SLICE_MEASURES) -> DataFrame:
    """Per month of the company bridge and measure: sum over slices minus the company value."""
    s = (_unpivot(sliced, ["month_end_date"], measures, "v")
         .groupBy("month_end_date", "measure").agg(F.sum("v").alias("slice_sum")))
    t = _unpivot(total, ["month_end_date"], measures, "company_total")
    j = t.join(s, ["month_end_date", "measure"], "left") \
        .withColumn("slice_sum", F.coalesce("slice_sum", F.lit(0).cast("decimal(30,6)")))
    return j.select("month_end_date", "measure", to_double("slice_sum").alias("slice_sum"),
                    to_double("company_total").alias("company_total"),
                    to_double(F.round(F.col("slice_sum") - F.col("company_total"), 2))
                    .alias("difference"))


@dataclass(frozen=True)
class ColumnRule:
    """A documented column rule: 'required' counts NULLs, 'allowed' counts non-NULL
    values outside ``values``, 'range' counts non-NULL values outside ``[lo, hi]``."""
    table: str
    column: str
    rule: str
    values: tuple = ()
    lo: float | None = None
    hi: float | None = None

    def violation(self) -> Column:
        c = F.col(self.column)
        if self.rule == "required":
            return c.isNull()
        if self.rule == "allowed":
            return c.isNotNull() & ~c.isin(list(self.values))
        out = F.lit(False)
        if self.lo is not None:
            out = out | (c < self.lo)
        if self.hi is not None:
            out = out | (c > self.hi)
        return c.isNotNull() & out


COLUMN_RULES = [
    ColumnRule("dim_account", "segment", "allowed", tuple(SEGMENTS)),
    ColumnRule("dim_account", "segment", "required"),
    ColumnRule("dim_account", "region", "allowed", tuple(REGIONS)),
    ColumnRule("dim_account", "region", "required"),
    ColumnRule("dim_user", "role", "allowed", tuple(ROLES)),
    ColumnRule("dim_user", "role", "required"),
    ColumnRule("dim_plan", "pricing_model", "allowed", tuple(PRICING_MODELS)),
    ColumnRule("fact_subscriptions", "estimated_monthly_mrr_usd", "required"),
    ColumnRule("fact_subscriptions", "estimated_monthly_mrr_usd", "range", lo=0),
    ColumnRule("fact_product_events", "event_name", "allowed", tuple(EVENT_NAMES)),
    ColumnRule("fact_product_events", "user_id", "required"),
    ColumnRule("fact_product_events", "account_id", "required"),
    ColumnRule("fact_opportunities", "stage", "allowed", tuple(OPPORTUNITY_STAGES)),
    ColumnRule("fact_opportunities", "source", "allowed", tuple(OPPORTUNITY_SOURCES)),
    ColumnRule("fact_tickets", "category", "allowed", tuple(TICKET_CATEGORIES)),
    ColumnRule("fact_tickets", "csat_score_1_5", "range", lo=1, hi=5),
]


def check_columns(tables: dict[str, DataFrame], rules=COLUMN_RULES) -> DataFrame:
    """Violation counts per rule, zero counts included: one scan and one aggregate per table."""
    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        mine = [r for r in rules if r.table == table]
        agg = tables[table].agg(*[F.count_if(r.violation()).alias(f"v{i}")
                                  for i, r in enumerate(mine)])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                     F.lit(r.rule).alias("rule"), F.col(f"v{i}").cast("long").alias("violations"))
            for i, r in enumerate(mine)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_contiguous_months(invoices: DataFrame) -> DataFrame:
    """Months missing inside each account's run of invoice months (dates read as their month)."""
    months = invoices.select("account_id", month_start("invoice_month").alias("m")).distinct()
    spans = months.groupBy("account_id").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    grid = spans.select("account_id", F.explode(month_sequence(F.col("lo"), F.col("hi"))).alias("m"))
    return (grid.join(months, ["account_id", "m"], "left_anti")
            .select("account_id", F.col("m").alias("month_start_date")))


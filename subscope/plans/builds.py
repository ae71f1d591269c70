"""End-to-end jobs that write tables: loads with quarantine and the metric builds.

Outputs go under ``<out_dir>/<job>/<table>``; ``out_dir`` defaults to the
session's output folder (``spark.subscope.outputDir``, else the warehouse).
Every output is replaced on each run (the mart calendar only when absent),
so a rerun after a failure part-way leaves the same tables as one clean run.
Each stage reads back the table it depends on, which cuts the lineage at a
durable boundary instead of recomputing it.
"""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.operators import movements as mv
from subscope.operators import product as pr
from subscope.operators import quality as qa
from subscope.operators import revenue as rv
from subscope.operators import snapshot as sn
from subscope.plans.revenue import MART_AS_OF, MART_DAYS, THROUGH
from subscope.session import output_dir
from subscope.sources import Tables
from subscope.sources.loaders import (load_accounts, load_events, load_subscriptions,
                                      write_table)


def _out(spark: SparkSession, out_dir: str | None, job: str, base_dir: str | None = None) -> str:
    """Output folder of ``job``.  Under the default location it is keyed by the
    input folder, so runs over different inputs never share tables or
    streaming checkpoints."""
    if out_dir:
        return os.path.join(out_dir, job)
    root = os.path.join(output_dir(spark), job)
    if base_dir is None:
        return root
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base_dir)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = hashlib.sha1(system.makeQualified(folder).toString().encode()).hexdigest()[:12]
    return os.path.join(root, f"{os.path.basename(base_dir.rstrip('/'))}-{key}")


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- loads

def accounts_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalize and validate accounts; returns the written clean table."""
    out = _out(spark, out_dir, "accounts_load", base_dir)
    load_accounts(Tables(spark, base_dir).dim_account, f"{out}/dim_account",
                  f"{out}/dim_account_quarantine")
    return spark.read.parquet(f"{out}/dim_account")


def subscriptions_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate subscriptions against accounts, plans and amount rules; returns the clean table."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "subscriptions_load", base_dir)
    load_subscriptions(t.fact_subscriptions, t.dim_account, t.dim_plan,
                       f"{out}/fact_subscriptions", f"{out}/fact_subscriptions_quarantine")
    return spark.read.parquet(f"{out}/fact_subscriptions")


def events_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                start: str | None = None, end: str | None = None) -> DataFrame:
    """Normalize and validate the event log into a date-partitioned table.

    With ``start``/``end`` only those event dates are reprocessed and replaced.
    """
    out = _out(spark, out_dir, "events_load", base_dir)
    load_events(Tables(spark, base_dir).fact_product_events, f"{out}/fact_product_events",
                f"{out}/fact_product_events_quarantine", start, end)
    return read_events_table(spark, f"{out}/fact_product_events")


def read_events_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean, date-partitioned event table with its columns in table order."""
    df = spark.read.parquet(path)
    return df.select("event_timestamp", "account_id", "user_id", "event_name", "ingested_at",
                     "event_date")


# ---------------------------------------------------------------- revenue builds

def revenue_metrics_build(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          through: str = THROUGH) -> DataFrame:
    """Snapshot, movements, NRR, plan mix and ARR bridge tables; returns the bridge."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "revenue_metrics", base_dir)
    snap = _write_read(spark, sn.mrr_month_end_account(t.fact_subscriptions, through),
                       f"{out}/mrr_month_end_account")
    moves = _write_read(spark, mv.mrr_movements(snap, through), f"{out}/mrr_movements")
    write_table(rv.nrr_monthly(moves), f"{out}/nrr_monthly")
    write_table(rv.plan_mix(moves, t.dim_plan), f"{out}/plan_mix")
    return _write_read(spark, rv.arr_bridge(moves), f"{out}/arr_bridge")


def revenue_mart_build(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       as_of: str = MART_AS_OF, days: int = MART_DAYS) -> DataFrame:
    """Older chain: calendar (created only when absent), inclusive snapshot, summed
    movements, movement totals, NRR components and ARR bridge components."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "revenue_mart", base_dir)
    write_table(sn.date_spine(spark, as_of, days), f"{out}/dim_calendar_day", mode="ignore")
    months = sn.month_calendar(spark.read.parquet(f"{out}/dim_calendar_day"), as_of)
    bounds = months.agg(F.min("month_start_date").alias("lo"),
                        F.max("month_start_date").alias("hi")).first()
    snap = _write_read(spark, sn.mrr_month_end_inclusive(t.fact_subscriptions, bounds["lo"],
                                                         bounds["hi"]),
                       f"{out}/mrr_month_end_inclusive")
    summed = _write_read(spark, mv.mrr_movements_summed(snap), f"{out}/mrr_movements_summed")
    totals = _write_read(spark, rv.mrr_movement_totals_out(summed), f"{out}/mrr_movement_totals")
    write_table(rv.nrr_components(summed), f"{out}/nrr_components")
    return _write_read(spark, rv.arr_bridge_components(totals), f"{out}/arr_bridge_components")


# ---------------------------------------------------------------- product builds

def product_metrics_build(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Account activation flags and the seven-day cohort table; returns the cohorts."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "product_metrics", base_dir)
    flags = _write_read(spark, pr.account_activation_flags(t.dim_account, t.fact_product_events),
                        f"{out}/account_activation_flags")
    return _write_read(spark, pr.activation_cohorts(flags, 2), f"{out}/activation_7d_account")


def product_mart_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Older chain: user activation cohorts, PQL window counts and PQL accounts."""
    events = Tables(spark, base_dir).fact_product_events
    out = _out(spark, out_dir, "product_mart", base_dir)
    write_table(pr.activation_7d_user(events), f"{out}/activation_7d_user")
    counts = _write_read(spark, pr.pql_window_counts(events), f"{out}/pql_window_counts")
    anchors = pr.first_signup(events, "account_id", F.lower("event_name"))
    return _write_read(spark, pr.pql_accounts_from_counts(counts, anchors),
                       f"{out}/pql_accounts")


def activation_7d_first_seen(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activation from the first-seen date: a table of every account's flag; returns the cohorts."""
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "activation_first_seen", base_dir)
    flags = _write_read(spark, pr.first_seen_activation_flags(t.dim_account, t.fact_product_events),
                        f"{out}/account_activation_flags")
    return pr.first_seen_activation_cohorts(flags)


# ---------------------------------------------------------------- checked revenue tables

def revenue_slices_build(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         through: str = THROUGH) -> DataFrame:
    """ARR bridge, NRR and GRR by every standard slice, in one table.

    Raises ``ValueError`` if the slices of a kind don't add up to the company's
    bridge, but for the rounding of each slice to cents.  The table is replaced only
    after this check, so a failure leaves the last good one in place.
    """
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "revenue_slices", base_dir)
    moves = _write_read(spark, mv.mrr_movements_exact(sn.mrr_month_end_account(t.fact_subscriptions, through),
                                                      through), f"{out}/mrr_movements")
    slices = _write_read(spark, rv.revenue_slices(moves, t.dim_account), f"{out}/revenue_slices_unchecked")
    amounts = rv.BRIDGE_COLUMNS[:6]
    company = rv.arr_bridge(moves).select("month_end_date", *(F.col(c).alias(f"company_{c}") for c in amounts))
    sums = slices.groupBy("month_end_date", "slice_type").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(c) for c in amounts))
    gap = F.greatest(*(F.abs(F.col(c) - F.col(f"company_{c}")) for c in amounts))
    wrong = sums.join(company, "month_end_date").where(gap > 0.005 * (F.col("n") + 2)).count()
    if wrong:
        raise ValueError(f"slices differ from the company's ARR bridge in {wrong} months and kinds of slice")
    return _write_read(spark, slices, f"{out}/revenue_slices")


def certified_revenue_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              through: str = THROUGH) -> DataFrame:
    """Revenue tables from valid subscriptions only, published together if all checks pass.

    Each run writes its tables to a folder of its own.  Publishing adds that
    folder's path to the table ``published`` in a single commit, so readers, who
    take the newest path (:func:`published_revenue`), never see a mixture.  If a
    check fails, ``ValueError`` is raised and the last published tables stay.
    Returns monthly MRR and movements beside what was quarantined.
    """
    t = Tables(spark, base_dir)
    out = _out(spark, out_dir, "certified_revenue", base_dir)
    run = f"{out}/runs/{uuid4().hex}"
    load_subscriptions(t.fact_subscriptions, t.dim_account, t.dim_plan, f"{run}/fact_subscriptions",
                       f"{run}/fact_subscriptions_quarantine")
    accepted = spark.read.parquet(f"{run}/fact_subscriptions")
    rejected = spark.read.parquet(f"{run}/fact_subscriptions_quarantine")
    snap = _write_read(spark, sn.mrr_month_end_account(accepted, through), f"{run}/mrr_month_end_account")
    moves = _write_read(spark, mv.mrr_movements(snap, through), f"{run}/mrr_movements")
    write_table(rv.nrr_monthly(moves), f"{run}/nrr_monthly")
    write_table(rv.arr_bridge(moves), f"{run}/arr_bridge")
    report = _write_read(spark, rv.revenue_with_quarantine(
        sn.month_spine(t.fact_subscriptions, through), moves, sn.mrr_month_end_account(rejected, through)),
        f"{run}/revenue_monthly")

    found = qa.mrr_assertions(snap, accepted, through).first().asDict()
    found["months_with_movement_residual"] = qa.check_movement_identity(moves).where("residual <> 0").count()
    failed = {check: n for check, n in found.items() if n}
    if failed:
        raise ValueError(f"revenue tables not published, failed checks: {failed}")
    stamp = spark.range(1).select(F.lit(run).alias("path"), F.current_timestamp().alias("published_at"))
    write_table(stamp, f"{out}/published", mode="append")
    return report


def published_revenue(spark: SparkSession, out: str) -> str:
    """The folder of the newest tables that :func:`certified_revenue_refresh` published under ``out``."""
    return spark.read.parquet(f"{out}/published").agg(F.max_by("path", "published_at")).first()[0]

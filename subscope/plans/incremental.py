"""Published revenue tables that follow a changed subscription load by what changed.

Under one folder lie the month-end snapshot and the movements, both partitioned by
month, and a log of the subscription rows that each load added and removed.  A
refresh compares the new load with the log, derives which accounts change in which
months, and replaces only those months.  It writes the log last: a refresh that fails
part-way finds the same differences when it runs again and repeats its work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions import date_lit, money0, month_sequence, month_start, to_double
from subscope.operators.movements import mrr_movements
from subscope.operators.snapshot import distinct_rows, mrr_month_end_account
from subscope.plans.builds import _out
from subscope.plans.revenue import THROUGH
from subscope.session import checkpoint_dir
from subscope.sources import Tables
from subscope.sources.loaders import SUBSCRIPTION_COLUMNS, write_table

MONTH = "month_start_date"


def _monthly(movements: DataFrame) -> DataFrame:
    return movements.withColumn(MONTH, F.trunc("month_end_date", "month"))


def publish_revenue(subs: DataFrame, out: str, through: str = THROUGH) -> None:
    """Write snapshot and movements of a load in full, replacing what is under ``out``."""
    snapshot = mrr_month_end_account(subs, through)
    write_table(snapshot.hint("rebalance", MONTH), f"{out}/mrr_month_end_account", partition_by=[MONTH])
    write_table(_monthly(mrr_movements(snapshot, through)).hint("rebalance", MONTH), f"{out}/mrr_movements", partition_by=[MONTH])
    write_table(distinct_rows(subs.select(*SUBSCRIPTION_COLUMNS)).withColumn("change", F.lit(1)), f"{out}/load_changes")


def _load_changes(subs: DataFrame, log: DataFrame) -> DataFrame:
    """Rows that the load adds (change 1) or no longer has (-1) against the logged ones, in one aggregation."""
    new = distinct_rows(subs.select(*SUBSCRIPTION_COLUMNS)).withColumn("change", F.lit(1))
    old = log.select(*SUBSCRIPTION_COLUMNS, (-F.col("change")).alias("change"))
    return (new.unionByName(old).groupBy(*SUBSCRIPTION_COLUMNS).agg(F.sum("change").cast("int").alias("change"))
            .where("change <> 0"))


def _replace_months(rows: DataFrame, path: str, months: list) -> None:
    """Replace whole months of a table; those without rows are left empty."""
    spark = rows.sparkSession
    rows = rows.checkpoint(eager=True)  # it reads the table that it replaces
    write_table(rows.hint("rebalance", MONTH), path, partition_by=[MONTH], dynamic=True)
    filled = {r[0] for r in rows.select(MONTH).distinct().collect()}
    none = spark.createDataFrame([], rows.drop(MONTH).schema)
    for month in sorted(set(months) - filled):
        write_table(none, f"{path}/{MONTH}={month}")


def refresh_revenue(subs: DataFrame, out: str, through: str = THROUGH) -> DataFrame:
    """Bring the tables under ``out`` up to date with a new load.

    Returns, per month with rows before or after, the MRR before and after and the
    accounts whose MRR changed by more than half a cent.  Only months in which a changed
    row is or was active are written, and nothing at all if no row changed.
    """
    spark = subs.sparkSession
    checkpoint_dir(spark)
    snapshots, movements = f"{out}/mrr_month_end_account", f"{out}/mrr_movements"
    stored = spark.read.parquet(snapshots)
    totals = (stored.groupBy(MONTH).agg(F.sum(money0("monthly_recurring_revenue")).alias("published")))
    changes = _load_changes(subs, spark.read.parquet(f"{out}/load_changes")).checkpoint(eager=True)
    # The account-months of changed rows, from the same expansion as the snapshot itself.
    touched = (mrr_month_end_account(changes.drop("change"), through).select("account_id", MONTH).distinct()
               .checkpoint(eager=True))
    # At most one row per month of the calendar.
    months = [r[0] for r in touched.select(MONTH).distinct().orderBy(MONTH).collect()]
    if not months:
        if not changes.isEmpty():  # rows that are never active at a month end
            write_table(changes, f"{out}/load_changes", mode="append")
        same = to_double("published")
        return totals.select(F.last_day(MONTH).alias("month_end_date"), same.alias("published_mrr"),
                             same.alias("restated_mrr"), F.lit(0).cast("long").alias("restated_accounts"))

    accounts = touched.select("account_id").distinct()
    before = stored.where(F.col(MONTH).isin(months))
    after = (mrr_month_end_account(subs.join(accounts, "account_id", "left_semi"), through)
             .join(touched, ["account_id", MONTH], "left_semi").select(before.columns))
    report = _restatement(totals, before.join(touched, ["account_id", MONTH], "left_semi"), after).checkpoint(eager=True)
    _replace_months(before.join(touched, ["account_id", MONTH], "left_anti").unionByName(after), snapshots, months)

    # A month's movements also depend on the month before.
    last = month_start(date_lit(through))
    moved = (touched.select("account_id", F.explode(month_sequence(F.col(MONTH), F.least(F.add_months(MONTH, 1), last))).alias(MONTH))
             .distinct().checkpoint(eager=True))
    moved_months = [r[0] for r in moved.select(MONTH).distinct().orderBy(MONTH).collect()]
    needed = sorted({*moved_months, *(r[0] for r in moved.select(F.add_months(MONTH, -1)).distinct().collect())})
    current = (spark.read.parquet(snapshots).where(F.col(MONTH).isin(needed)).join(accounts, "account_id", "left_semi"))
    kept = spark.read.parquet(movements).where(F.col(MONTH).isin(moved_months)).join(moved, ["account_id", MONTH], "left_anti")
    redone = _monthly(mrr_movements(current, through)).join(moved, ["account_id", MONTH], "left_semi")
    _replace_months(kept.unionByName(redone), movements, moved_months)
    write_table(changes, f"{out}/load_changes", mode="append")
    return report


def _restatement(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month: MRR before and after, from the totals before and the account-months that changed."""
    mrr = money0("monthly_recurring_revenue")
    both = before.select("account_id", MONTH, (-mrr).alias("amount")).unionByName(
        after.select("account_id", MONTH, mrr.alias("amount")))
    changed = (both.groupBy("account_id", MONTH).agg(F.sum("amount").alias("amount"))
               .groupBy(MONTH).agg(F.sum("amount").alias("amount"), F.count_if(F.abs("amount") > 0.005).alias("accounts")))
    none = F.lit(0).cast("decimal(30,6)")
    published = F.coalesce("published", none)
    return totals.join(changed, MONTH, "full").select(
        F.last_day(MONTH).alias("month_end_date"), to_double(published).alias("published_mrr"),
        to_double(published + F.coalesce("amount", none)).alias("restated_mrr"),
        F.coalesce("accounts", F.lit(0)).cast("long").alias("restated_accounts"))


def refresh_published_revenue(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              through: str = THROUGH) -> DataFrame:
    """Publish month-end MRR and movements, or bring them up to date; returns what was restated."""
    subs, out = Tables(spark, base_dir).fact_subscriptions, _out(spark, out_dir, "published_revenue", base_dir)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/load_changes")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        publish_revenue(subs, out, through)
    return refresh_revenue(subs, out, through)

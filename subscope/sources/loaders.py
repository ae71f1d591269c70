"""Table loaders: declared schema, exact-duplicate removal, quarantine and clean writes.

Each loader flags every distinct input row with the reasons it breaks the
table's rules.  Rows without a reason are the clean table, the others go to
quarantine with their reasons, so accepted and rejected rows together are
exactly the distinct input rows.  Each output is written from a scan of its
own, so no input, however large, is held on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions import date_lit, norm_text
from subscope.sources.schemas import EVENT_NAMES, REGIONS, SEGMENTS

REASON = "reject_reason"


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Comma-separated names of the failed checks; empty when the row is clean."""
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for cond, name in checks])


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write Parquet at ``path``.  ``overwrite`` replaces the table; with ``dynamic``
    only the partitions present in ``df`` are replaced; ``ignore`` keeps an
    existing table untouched."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def _split(flagged: DataFrame, clean_path: str, quarantine_path: str, columns: list[str],
           partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    clean = flagged.where(F.col(REASON) == "").select(*columns)
    rejected = flagged.where(F.col(REASON) != "")
    if partition_by:
        # Adaptive execution sizes the write tasks from the measured data:
        # a busy partition value is split over several files, quiet ones are
        # packed together, so file counts follow the volume of each value.
        clean = clean.hint("rebalance", *partition_by)
        rejected = rejected.hint("rebalance", *partition_by)
    write_table(clean, clean_path, partition_by=partition_by, dynamic=dynamic)
    write_table(rejected, quarantine_path, partition_by=partition_by, dynamic=dynamic)


# ---------------------------------------------------------------- accounts

ACCOUNT_COLUMNS = ["account_id", "segment", "region", "first_seen_date"]


def flag_accounts(raw: DataFrame) -> DataFrame:
    """Distinct accounts with segment and region trimmed and lower-cased, plus reasons."""
    d = raw.dropDuplicates().select("account_id", norm_text("segment").alias("segment"),
                                    norm_text("region").alias("region"), "first_seen_date")
    seg, reg = F.col("segment"), F.col("region")
    reason = _reasons((seg.isNull() | ~seg.isin(SEGMENTS), "unknown_segment"),
                      (reg.isNull() | ~reg.isin(REGIONS), "unknown_region"))
    return d.withColumn(REASON, reason)


def load_accounts(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean accounts table (replacing it) and its quarantine."""
    _split(flag_accounts(raw), clean_path, quarantine_path, ACCOUNT_COLUMNS)


# ---------------------------------------------------------------- subscriptions

SUBSCRIPTION_COLUMNS = ["account_id", "plan_id", "start_date", "cancel_date", "seats_committed",
                        "monthly_commit_units", "estimated_monthly_mrr_usd"]


def flag_subscriptions(raw: DataFrame, accounts: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct subscription rows with the reasons they break the table's rules.

    Accounts and plans are joined without hints: the planner broadcasts a
    side only while its measured size is under the broadcast threshold.
    """
    known_accounts = accounts.select("account_id").distinct().withColumn("_acct", F.lit(True))
    known_plans = plans.select("plan_id").distinct().withColumn("_plan", F.lit(True))
    d = (raw.dropDuplicates().join(known_accounts, "account_id", "left")
         .join(known_plans, "plan_id", "left"))
    mrr = F.col("estimated_monthly_mrr_usd")
    reason = _reasons((F.col("_acct").isNull(), "unknown_account"),
                      (F.col("_plan").isNull(), "unknown_plan"),
                      (mrr.isNull(), "missing_mrr"), (mrr < 0, "negative_mrr"),
                      (F.col("cancel_date") < F.col("start_date"), "cancel_before_start"))
    return d.select(*SUBSCRIPTION_COLUMNS, reason.alias(REASON))


def load_subscriptions(raw: DataFrame, accounts: DataFrame, plans: DataFrame, clean_path: str,
                       quarantine_path: str) -> None:
    """Write the clean subscriptions table (replacing it) and its quarantine."""
    _split(flag_subscriptions(raw, accounts, plans), clean_path, quarantine_path,
           SUBSCRIPTION_COLUMNS)


# ---------------------------------------------------------------- events

EVENT_COLUMNS = ["event_timestamp", "account_id", "user_id", "event_name", "ingested_at",
                 "event_date"]
RAW_EVENT_COLUMNS = ["event_timestamp", "account_id", "user_id", "event_name", "ingested_at"]


def normalize_events(raw: DataFrame) -> DataFrame:
    """Raw events with the normalized name, event date and reasons (no deduplication)."""
    name = norm_text("event_name")
    reason = _reasons((name.isNull() | ~name.isin(EVENT_NAMES), "unknown_event_name"),
                      (F.col("account_id").isNull(), "missing_account_id"),
                      (F.col("user_id").isNull(), "missing_user_id"))
    return raw.select("event_timestamp", "account_id", "user_id", name.alias("event_name"),
                      "ingested_at", F.to_date("event_timestamp").alias("event_date"),
                      reason.alias(REASON), F.col("event_name").alias("raw_event_name"))


def flag_events(raw: DataFrame) -> DataFrame:
    """Distinct raw events, normalized and flagged.

    The exact-duplicate removal hashes on the whole row with map-side partial
    aggregation, so a busy date or account does not land in one task.
    """
    return normalize_events(raw.select(*RAW_EVENT_COLUMNS).dropDuplicates())


def load_events(raw: DataFrame, clean_path: str, quarantine_path: str,
                start: dt.date | str | None = None, end: dt.date | str | None = None) -> None:
    """Write clean events partitioned by ``event_date`` and their quarantine.

    With ``start``/``end`` only events dated in that range are processed, and
    only the matching date partitions are replaced; those that no longer have
    rows are left empty.
    """
    ranged = start is not None or end is not None
    if start is not None:
        raw = raw.where(F.to_date("event_timestamp") >= date_lit(start))
    if end is not None:
        raw = raw.where(F.to_date("event_timestamp") <= date_lit(end))
    flagged = flag_events(raw)
    before = {path: _dates(flagged, path, start, end) if ranged else set()
              for path in (clean_path, quarantine_path)}
    _split(flagged, clean_path, quarantine_path, EVENT_COLUMNS, partition_by=["event_date"],
           dynamic=ranged)
    for path, clean in ((clean_path, True), (quarantine_path, False)):
        if before[path]:
            rows = flagged.where((F.col(REASON) == "") == F.lit(clean))
            now = {r.event_date for r in rows.select("event_date").distinct().collect()}
            stored = flagged.sparkSession.read.parquet(path).drop("event_date").limit(0).coalesce(1)
            for date in sorted(before[path] - now):
                write_table(stored, f"{path}/event_date={date}")


def _dates(frame: DataFrame, path: str, start: dt.date | str | None,
           end: dt.date | str | None) -> set[dt.date]:
    """The stored dates of a range; at most one per day of the calendar."""
    spark = frame.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return set()
    dates = spark.read.parquet(path).select(F.col("event_date").cast("date").alias("event_date"))
    if start is not None:
        dates = dates.where(F.col("event_date") >= date_lit(start))
    if end is not None:
        dates = dates.where(F.col("event_date") <= date_lit(end))
    return {r.event_date for r in dates.distinct().collect()}

"""Structured Streaming jobs over the product event log.

Files may arrive in any order and rows any time after their event, so nothing
is dropped for being behind.  Every micro-batch first stores the rows that no
earlier batch had, and then adds to the results what these rows change.  It writes
only folders named for the batch, so a replay after a failure replaces its own part and
nothing else, and stored results are never rewritten.

Equal rows were received at the same instant.  A batch is therefore compared only with
stored rows received within its own span, and Parquet's statistics skip the others:
the work of a batch follows its own size, not that of the history.

* ``stream_clean_events`` appends to the clean, date-partitioned event table and
  its quarantine.
* ``stream_hourly_counts`` appends the changes in hourly counts.
* ``stream_pql_alerts`` stores what the documented PQL rule needs and alerts once
  per account, when the caller declares the input complete.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions import month_start_ts, norm_text
from subscope.operators.product import EVENT_COLUMNS, PQL_NAMES, pql_qualified
from subscope.sources.loaders import EVENT_COLUMNS as CLEAN_COLUMNS
from subscope.sources.loaders import RAW_EVENT_COLUMNS, REASON, normalize_events, write_table
from subscope.sources.schemas import EVENT_NAMES, SCHEMAS

# Bytes read per micro-batch unless the caller limits the number of files.
BATCH_BYTES = 64 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_event_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet event table (a folder of files, or a single file) with its schema."""
    reader = spark.readStream.schema(SCHEMAS["fact_product_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _add(rows: DataFrame, path: str, tag: str, along: str, keys: list[str]) -> DataFrame:
    """Store the distinct rows that no other batch has, and return them as stored.

    Rows are compared by ``keys``, with stored ones in the range of the column ``along`` only.
    """
    spark, new = rows.sparkSession, rows.dropDuplicates(keys)
    if _exists(spark, path):
        low, high = rows.agg(F.min(along), F.max(along)).first()
        stored = (spark.read.parquet(path).where((F.col("batch_id") != tag) & F.col(along).between(low, high))
                  .select(*(F.col(k).alias(f"stored_{k}") for k in keys)))
        same = [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in keys]
        new = new.join(stored, same, "left_anti")
    own = f"{path}/batch_id={tag}"
    write_table(new, own)
    return spark.read.schema(new.schema).parquet(own)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _each_batch(events: DataFrame, step: Callable[[DataFrame, str], None], checkpoint: str) -> None:
    """Run ``step`` on every micro-batch of the available input, then stop."""
    _run(events.writeStream.foreachBatch(lambda batch, batch_id: step(batch, _tag(batch_id)))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------- clean load

def stream_clean_events(spark: SparkSession, source: str, clean_path: str,
                        quarantine_path: str, rows_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process everything available into the clean and quarantine tables, then stop.

    Both are partitioned by ``event_date`` and batch.  A batch appends only its new rows, so
    the tables' rows don't depend on how the log was split or ordered.
    """

    def step(batch: DataFrame, tag: str) -> None:
        new = _add(batch.select(*RAW_EVENT_COLUMNS), rows_path, tag, "ingested_at", RAW_EVENT_COLUMNS)
        flagged = normalize_events(new).withColumn("batch_id", F.lit(tag))
        for rows, path in ((flagged.where(F.col(REASON) == "").select(*CLEAN_COLUMNS, "batch_id"), clean_path),
                           (flagged.where(F.col(REASON) != ""), quarantine_path)):
            write_table(rows.hint("rebalance", "event_date"), path, partition_by=["event_date", "batch_id"], dynamic=True)

    _each_batch(read_event_stream(spark, source, max_files_per_trigger), step, checkpoint)


# ---------------------------------------------------------------- hourly counts

HOURLY = ["event_hour", "event_name"]


def stream_hourly_counts(spark: SparkSession, source: str, state_path: str, counts_path: str,
                         checkpoint: str, max_delay_days: int = 7,
                         max_files_per_trigger: int | None = None) -> None:
    """Keep hourly counts per event name current, leaving out rows ingested more than
    ``max_delay_days`` after their event; stops when the available input is processed.

    A batch adds its new events and the users that the hour hadn't seen yet
    (:func:`read_hourly_counts` adds them up).  For that, the distinct users of each
    hour are stored beside the rows.
    """

    def step(batch: DataFrame, tag: str) -> None:
        on_time = batch.where(F.col("ingested_at")
                              <= F.col("event_timestamp") + F.expr(f"INTERVAL {max_delay_days} DAYS"))
        new = _add(on_time.select(*RAW_EVENT_COLUMNS), f"{state_path}/rows", tag, "ingested_at", RAW_EVENT_COLUMNS)
        name = norm_text("event_name")
        hourly = new.select(F.date_trunc("hour", "event_timestamp").cast("timestamp_ntz").alias("event_hour"),
                            F.when(name.isin(EVENT_NAMES), name).otherwise("other").alias("event_name"), "user_id")
        users = _add(hourly.where("user_id is not null"), f"{state_path}/users", tag, "event_hour", [*HOURLY, "user_id"])
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        added = (hourly.select(*HOURLY, one.alias("events"), none.alias("users"))
                 .unionByName(users.select(*HOURLY, none.alias("events"), one.alias("users"))))
        write_table(_sums(added), f"{counts_path}/batch_id={tag}")

    _each_batch(read_event_stream(spark, source, max_files_per_trigger), step, checkpoint)


def _sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HOURLY).agg(F.sum("events").alias("events"), F.sum("users").alias("users"))


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Events and distinct users per hour and name, over all batches."""
    return _sums(spark.read.parquet(counts_path))


# ---------------------------------------------------------------- PQL alerts

def stream_pql_alerts(spark: SparkSession, source: str, rows_path: str, alerts_path: str,
                      checkpoint: str, *, input_complete: bool, window_days: int = 28,
                      max_files_per_trigger: int | None = None) -> None:
    """Emit one alert per account when the documented PQL rule is first met.

    A batch only stores its signups and qualifying events.  A row still to come can
    move an account's instant, so alerts go out only when the caller says that the
    input is complete, at the end of the run.  An account that has an alert never gets
    another one, and its alert doesn't change if rows arrive after all.
    """

    def step(batch: DataFrame, tag: str) -> None:
        name = F.col("event_name")
        relevant = batch.where(F.col("account_id").isNotNull() & ((F.lower(name) == "signup") | name.isin(PQL_NAMES)))
        _add(relevant.select(*EVENT_COLUMNS), rows_path, tag, "ingested_at", EVENT_COLUMNS)

    _each_batch(read_event_stream(spark, source, max_files_per_trigger), step, checkpoint)
    if input_complete and _exists(spark, rows_path):
        new = spark.read.parquet(rows_path)
        if _exists(spark, alerts_path):
            new = new.join(spark.read.parquet(alerts_path).select("account_id"), "account_id", "left_anti")
        (pql_qualified(new.select(*EVENT_COLUMNS), window_days)
         .select("account_id", month_start_ts("qualified_at").alias("pql_month"), "qualified_at")
         .write.mode("append").parquet(alerts_path))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.parquet(alerts_path).select("account_id", "pql_month", "qualified_at")

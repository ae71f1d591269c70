"""Streaming jobs over the event table under a folder.

Each job runs its stream until the available input is processed (restartable
from its checkpoint) and returns the resulting table.  State, checkpoints
and outputs live under ``<out_dir>/<job>``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from subscope.plans.builds import _out, read_events_table
from subscope.sources import table_path
from subscope.streaming import events as st


def events_stream_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean event table kept current by a stream; returns the clean table."""
    out = _out(spark, out_dir, "events_stream_load", base_dir)
    clean = os.path.join(out, "fact_product_events")
    st.stream_clean_events(spark, table_path(base_dir, "fact_product_events"), clean,
                           os.path.join(out, "fact_product_events_quarantine"),
                           os.path.join(out, "_rows"), os.path.join(out, "_checkpoint"),
                           max_files_per_trigger)
    return read_events_table(spark, clean)


def streaming_event_counts_hourly(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly event counts per name, accepting rows up to seven days late."""
    out = _out(spark, out_dir, "streaming_event_counts_hourly", base_dir)
    counts = os.path.join(out, "event_counts_hourly")
    st.stream_hourly_counts(spark, table_path(base_dir, "fact_product_events"),
                            os.path.join(out, "_state"), counts,
                            os.path.join(out, "_checkpoint"),
                            max_files_per_trigger=max_files_per_trigger)
    return st.read_hourly_counts(spark, counts)


def streaming_pql_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         input_complete: bool = True) -> DataFrame:
    """One alert per account when the documented PQL rule is first met.

    Pass ``input_complete=False`` while files are still to come: candidates are
    kept, and alerts follow with the run that completes the input.
    """
    out = _out(spark, out_dir, "streaming_pql_alerts", base_dir)
    alerts = os.path.join(out, "pql_alerts")
    st.stream_pql_alerts(spark, table_path(base_dir, "fact_product_events"),
                         os.path.join(out, "_rows"), alerts, os.path.join(out, "_checkpoint"),
                         input_complete=input_complete, max_files_per_trigger=max_files_per_trigger)
    if not st._exists(spark, alerts):
        return spark.createDataFrame([], "account_id string, pql_month timestamp_ntz, qualified_at timestamp_ntz")
    return st.read_alerts(spark, alerts)

"""Loads, builds and streams: returned tables, quarantine, reruns and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from subscope.plans import builds, builds_sql, streams, streams_sql
from tests.compare import assert_same, duck
from tests.conftest import small_dirs

CASES = {
    "accounts_load": (builds.accounts_load, builds_sql.ACCOUNTS_LOAD),
    "subscriptions_load": (builds.subscriptions_load, builds_sql.SUBSCRIPTIONS_LOAD),
    "events_load": (builds.events_load, builds_sql.EVENTS_LOAD),
    "revenue_metrics_build": (builds.revenue_metrics_build, builds_sql.REVENUE_METRICS_BUILD),
    "revenue_mart_build": (builds.revenue_mart_build, builds_sql.REVENUE_MART_BUILD),
    "product_metrics_build": (builds.product_metrics_build, builds_sql.PRODUCT_METRICS_BUILD),
    "product_mart_build": (builds.product_mart_build, builds_sql.PRODUCT_MART_BUILD),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_build_returns_reference_rows_and_reruns(spark, name):
    job, query = CASES[name]
    for base in small_dirs():
        out = tempfile.mkdtemp(prefix="subscope-out-")
        want = duck(base, query)
        assert_same(job(spark, base, out), want)
        # A second run replaces every output and returns the same rows.
        assert_same(job(spark, base, out), want)


def test_quarantine_and_clean_partition_the_distinct_rows(spark):
    for base in small_dirs():
        out = tempfile.mkdtemp(prefix="subscope-out-")
        clean = builds.subscriptions_load(spark, base, out)
        rejected = spark.read.parquet(f"{out}/subscriptions_load/fact_subscriptions_quarantine")
        distinct = spark.read.parquet(f"{base}/fact_subscriptions.parquet").distinct()
        assert clean.count() + rejected.count() == distinct.count()
        assert rejected.where("reject_reason = ''").count() == 0
        assert clean.unionByName(rejected.drop("reject_reason")).distinct().count() \
            == distinct.count()


def test_event_load_date_range_rerun_replaces_only_those_partitions(spark):
    base = small_dirs()[0]
    out = tempfile.mkdtemp(prefix="subscope-out-")
    full = builds.events_load(spark, base, out)
    before = full.groupBy("event_date").count().collect()
    path = f"{out}/events_load/fact_product_events"
    builds.events_load(spark, base, out, start="2024-03-01", end="2024-03-31")
    after = builds.read_events_table(spark, path).groupBy("event_date").count().collect()
    assert sorted(before) == sorted(after)


def test_event_load_date_range_rerun_empties_withdrawn_dates(spark):
    base = small_dirs()[0]
    table = pq.read_table(os.path.join(base, "fact_product_events.parquet"))
    src, out = tempfile.mkdtemp(prefix="subscope-src-"), tempfile.mkdtemp(prefix="subscope-out-")
    file = os.path.join(src, "fact_product_events.parquet")
    pq.write_table(table, file)
    full = builds.events_load(spark, src, out).groupBy("event_date").count().collect()
    day = max(full, key=lambda r: r["count"])["event_date"]
    pq.write_table(table.filter(pc.not_equal(pc.cast(table["event_timestamp"], "date32"), day)), file)
    spark.catalog.clearCache()
    after = builds.events_load(spark, src, out, start=str(day), end=str(day))
    assert sorted(after.groupBy("event_date").count().collect()) == sorted(r for r in full if r["event_date"] != day)
    rejected = spark.read.parquet(f"{out}/events_load/fact_product_events_quarantine")
    assert rejected.where(rejected.event_date == day).count() == 0


def _split_by_ingestion(base: str, parts: int) -> list[str]:
    """Copies of the event table cut into files in ingestion order, the files then
    handed over out of order (made for the test)."""
    table = pq.read_table(os.path.join(base, "fact_product_events.parquet"))
    table = table.take(pc.sort_indices(table, [("ingested_at", "ascending")]))
    folder = tempfile.mkdtemp(prefix="subscope-stream-src-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


@pytest.mark.parametrize("job,query", [
    (streams.events_stream_load, streams_sql.EVENTS_STREAM_LOAD),
    (streams.streaming_event_counts_hourly, streams_sql.STREAMING_EVENT_COUNTS_HOURLY),
    (streams.streaming_pql_alerts, streams_sql.STREAMING_PQL_ALERTS),
])
def test_stream_matches_batch_across_batches_and_restarts(spark, job, query):
    base = small_dirs()[0]
    files = _split_by_ingestion(base, 6)
    folder = os.path.dirname(files[0])
    staging = tempfile.mkdtemp(prefix="subscope-stream-hold-")
    # Hold back the later files, run, then release them and restart from the checkpoint.
    held = files[::2]
    for f in held:
        os.rename(f, os.path.join(staging, os.path.basename(f)))
    src = tempfile.mkdtemp(prefix="subscope-stream-base-")
    os.symlink(folder, os.path.join(src, "fact_product_events.parquet"))
    out = tempfile.mkdtemp(prefix="subscope-out-")
    partial = {"input_complete": False} if job is streams.streaming_pql_alerts else {}
    job(spark, src, out, max_files_per_trigger=1, **partial)
    for f in held:
        os.rename(os.path.join(staging, os.path.basename(f)), f)
    result = job(spark, src, out, max_files_per_trigger=1)
    assert_same(result, duck(base, query))
    # A run with nothing new leaves the result unchanged.
    assert_same(job(spark, src, out, max_files_per_trigger=1), duck(base, query))


def _files(folder: str) -> set[str]:
    return {os.path.join(path, f) for path, _, names in os.walk(folder) for f in names if f.startswith("part-")}


@pytest.mark.parametrize("job,query", [
    (streams.events_stream_load, streams_sql.EVENTS_STREAM_LOAD),
    (streams.streaming_event_counts_hourly, streams_sql.STREAMING_EVENT_COUNTS_HOURLY),
])
def test_a_batch_leaves_stored_files_alone_and_default_settings_run(spark, job, query):
    base = small_dirs()[0]
    files = _split_by_ingestion(base, 5)
    last = os.path.join(tempfile.mkdtemp(prefix="subscope-stream-hold-"), "last.parquet")
    os.rename(files[-1], last)
    src, out = tempfile.mkdtemp(prefix="subscope-stream-base-"), tempfile.mkdtemp(prefix="subscope-out-")
    os.symlink(os.path.dirname(files[0]), os.path.join(src, "fact_product_events.parquet"))
    job(spark, src, out)
    before = {f: os.path.getmtime(f) for f in _files(out)}
    os.rename(last, files[-1])
    assert_same(job(spark, src, out), duck(base, query))
    assert before.items() <= {f: os.path.getmtime(f) for f in _files(out)}.items()

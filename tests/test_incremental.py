"""Incremental, streaming and resumable jobs must end with exactly the rows
of the corresponding batch job, whatever the arrival order, batch split or
restarts."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulsegrid.plans import incremental, reference_sql
from pulsegrid.schemas import STORED_WEIGHT_LOG
from pulsegrid.sources import TableSource
from pulsegrid.sources.sinks import newest_rows, write_batch, write_table
from pulsegrid.sources.tables import load_table
from pulsegrid.sources.versions import current_rows, write_version
from pulsegrid.streaming import exports, minutes as stream_minutes, sleep, weight as stream_weight
from tests.compare import assert_matches_sql

TABLES = ["heart_rate_seconds", "minute_calories", "minute_intensities", "minute_mets",
          "minute_steps", "minute_sleep", "daily_activity", "weight_log_info", "export_lines"]


def split_tables(src_dir: str, parts: int, seed: int) -> tuple[str, dict]:
    """Copy the tables into a new folder as shuffled row chunks, one file per
    chunk, returning the folder and the chunks not yet written per table."""
    target = tempfile.mkdtemp(prefix="pulsegrid-split-")
    rng = random.Random(seed)
    pending = {}
    for name in TABLES:
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        order = list(range(table.num_rows))
        rng.shuffle(order)
        chunks = [table.take(order[i::parts]) for i in range(parts)]
        os.makedirs(os.path.join(target, f"{name}.parquet"))
        pending[name] = chunks
    return target, pending


def land(target: str, pending: dict, count: int) -> None:
    """Write the next ``count`` chunks of every table as new files."""
    for name, chunks in pending.items():
        folder = os.path.join(target, f"{name}.parquet")
        for _ in range(min(count, len(chunks))):
            index = len(os.listdir(folder))
            pq.write_table(chunks.pop(0), os.path.join(folder, f"part-{index:04d}.parquet"))


STREAMS = [
    ("heart_rate_minute_stream", stream_minutes.heart_rate_minute_stream,
     "heart_rate_per_minute_24h"),
    ("minute_calories_daily_stream", stream_minutes.minute_calories_daily_stream,
     "minute_calories_daily_stream"),
    ("all_minute_data_stream", stream_minutes.all_minute_data_stream, "all_minute_data_corrected"),
    ("weight_log_change_stream", stream_weight.weight_log_change_stream, "weight_log_enriched"),
    ("export_lines_stream_ingest", exports.export_lines_stream_ingest,
     "export_lines_stream_ingest"),
    ("sleep_reports_stream", sleep.sleep_reports_stream, "sleep_reports_stream"),
]


def test_daily_runs_in_any_order_and_repeated(spark, small_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="pulsegrid-daily-"), "table")
    days = incremental.calorie_days(spark, small_dir)
    order = days[:]
    random.Random(3).shuffle(order)
    for day in order + order[:2]:
        incremental.build_minute_day(spark, small_dir, day, table)
    assert_matches_sql(spark.read.parquet(table), reference_sql("all_minute_data_daily_increment"),
                       small_dir, "daily increment")


def test_a_build_of_all_days_reads_each_feed_once(spark, small_dir, monkeypatch):
    read = Counter()

    def counted(spark, tables_dir, name):
        read[name] += 1
        return load_table(spark, tables_dir, name)

    monkeypatch.setattr(incremental, "load_table", counted)
    result = incremental.all_minute_data_daily_increment(spark, small_dir)
    assert len(read) == 6 and set(read.values()) == {1}
    assert_matches_sql(result, reference_sql("all_minute_data_daily_increment"), small_dir, "daily build")


def test_rerun_of_one_day_replaces_only_that_day(spark, small_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="pulsegrid-day-"), "table")
    days = incremental.calorie_days(spark, small_dir)
    for day in days[:3]:
        incremental.build_minute_day(spark, small_dir, day, table)
    before = {r["day"]: r["n"] for r in
              spark.read.parquet(table).groupBy("day").agg(F.count("*").alias("n")).collect()}
    incremental.build_minute_day(spark, small_dir, days[1], table)
    after = {r["day"]: r["n"] for r in
             spark.read.parquet(table).groupBy("day").agg(F.count("*").alias("n")).collect()}
    assert before == after


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_late_merge_equals_corrected_merge(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    result = incremental.all_minute_data_late_merge(spark, tables_dir)
    assert_matches_sql(result, reference_sql("all_minute_data_corrected"), tables_dir,
                       "late merge")


def test_late_batches_and_a_repeated_one(spark, small_dir):
    """Late readings in two batches, one of them merged twice, give the full table;
    until then sleep and heart rate are empty."""
    src = TableSource(spark, small_dir)
    out = tempfile.mkdtemp(prefix="pulsegrid-late-")
    incremental.store_minute_feeds(src.minute_calories, src.minute_intensities, src.minute_mets,
                                   src.minute_steps, out)
    first = incremental.stored_minutes(spark, out)
    assert first.where("sleep_score is not null or heart_rate is not null").isEmpty()
    sleep, hr = src.minute_sleep, src.heart_rate_seconds
    # Seconds of one minute arrive in different batches.
    early = F.second("ts") % 2 == 0
    for batch_id, part in ((1, early), (2, ~early), (1, early)):
        incremental.merge_late_readings(sleep.where(part), hr.where(part), out, batch_id)
    assert_matches_sql(incremental.stored_minutes(spark, out),
                       reference_sql("all_minute_data_corrected"), small_dir, "late batches")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weight_log_merge_equals_full_enrichment(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    log = TableSource(spark, tables_dir).weight_log_info
    # The test's own arrival split: odd days first, even days later.
    later = F.dayofmonth("ts") % 2 == 0
    result = incremental.weight_log_upsert_of(spark, log.where(~later), log.where(later))
    assert_matches_sql(result, reference_sql("weight_log_enriched"), tables_dir, "weight merge")


def test_weight_log_merge_leaves_other_users_alone(spark, small_dir):
    """A neighbour in the same bucket keeps its stored rows, even wrong ones."""
    log = TableSource(spark, small_dir).weight_log_info.where(F.col("id").isNotNull())
    out = tempfile.mkdtemp(prefix="pulsegrid-wl-")
    incremental.store_weight_log(log, out, buckets=1)
    stored = current_rows(spark, f"{out}/enriched", STORED_WEIGHT_LOG)
    write_version(stored.withColumn("bmi", F.lit(-1.0).cast("float")), f"{out}/enriched", "bucket")
    user = log.select("id").first()["id"]
    incremental.merge_weight_log(log.where(F.col("id") == user).limit(1), out, batch_id=1, buckets=1)
    after = incremental.enriched_weight_log(spark, out)
    assert after.where((F.col("id") == user) & (F.col("bmi") == -1)).isEmpty()
    assert after.where((F.col("id") != user) & ~F.col("bmi").eqNullSafe(-1.0)).isEmpty()


def test_weight_log_jobs_can_run_again(spark, small_dir):
    """A second run into the same folder, and a repeated batch, change nothing."""
    log = TableSource(spark, small_dir).weight_log_info
    later = F.dayofmonth("ts") % 2 == 0
    out = tempfile.mkdtemp(prefix="pulsegrid-wl-")
    for _ in range(2):
        incremental.weight_log_upsert_of(spark, log.where(~later), log.where(later), out)
    incremental.merge_weight_log(log.where(later), out, batch_id=1)
    assert_matches_sql(incremental.enriched_weight_log(spark, out), reference_sql("weight_log_enriched"),
                       small_dir, "weight log after reruns")


class Stopped(Exception):
    """Stands for a job that ends in the middle of a merge."""


@pytest.mark.parametrize("moment", ["before the new version is written", "before it takes over"])
def test_a_stopped_merge_loses_nothing_and_can_be_repeated(spark, small_dir, monkeypatch, moment):
    src = TableSource(spark, small_dir)
    log, later = src.weight_log_info, F.dayofmonth("ts") % 2 == 0
    weights, minutes = (tempfile.mkdtemp(prefix="pulsegrid-stop-") for _ in range(2))
    incremental.store_weight_log(log.where(~later), weights, buckets=2)
    incremental.store_minute_feeds(src.minute_calories, src.minute_intensities, src.minute_mets, src.minute_steps, minutes)

    def merge():
        incremental.merge_weight_log(log.where(later), weights, batch_id=1, buckets=2)

    def merge_minutes():
        incremental.merge_late_readings(src.minute_sleep, src.heart_rate_seconds, minutes, batch_id=1)

    def stop(rows, path, partition_by):
        if moment == "before it takes over":
            rows.write.partitionBy(partition_by).parquet(f"{path}/_staging-of-a-stopped-merge")
        raise Stopped

    states = [sorted(incremental.enriched_weight_log(spark, weights).collect(), key=str), incremental.stored_minutes(spark, minutes).count()]
    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_version", stop)
        for job in (merge, merge_minutes):
            with pytest.raises(Stopped):
                job()
    assert states == [sorted(incremental.enriched_weight_log(spark, weights).collect(), key=str), incremental.stored_minutes(spark, minutes).count()]
    merge()
    merge_minutes()
    assert_matches_sql(incremental.enriched_weight_log(spark, weights), reference_sql("weight_log_enriched"), small_dir, moment)
    assert_matches_sql(incremental.stored_minutes(spark, minutes), reference_sql("all_minute_data_corrected"), small_dir, moment)


def test_full_rewrite_drops_old_partitions(spark):
    out = tempfile.mkdtemp(prefix="pulsegrid-days-")
    for day in ("2031-03-02", "2031-03-03"):
        table = write_table(spark.createDataFrame([(1, day)], "id int, day string"), f"{out}/t", ["day"])
    assert [r["id"] for r in table.collect()] == [1]


def test_half_written_stream_batch_is_replaced(spark):
    """What a stopped batch left behind is gone once the batch has run again."""
    table = f"{tempfile.mkdtemp(prefix='pulsegrid-batch-')}/t"
    rows = spark.createDataFrame([(1, 10), (2, 20)], "id int, v int")
    write_batch(rows, table, 0)
    write_batch(rows.where("id = 1").withColumn("v", F.lit(99)), table, 1)
    write_batch(rows.where("id = 1").withColumn("v", F.lit(11)), table, 1)
    assert sorted(map(tuple, newest_rows(spark, table, ["id"]).collect())) == [(1, 11), (2, 20)]

"""Streams equal their batch results and survive a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import as_rows
from tidemark.plans import changes, logs, traffic
from tidemark.streaming import jobs as sj


def _parts(spark, base, table, key, n, folder):
    """Split a table into ``n`` files by arrival order, written into ``folder``."""
    df = spark.read.parquet(f"{base}/{table}.parquet")
    bounds = df.agg(F.min(key), F.max(key)).first()
    step = (bounds[1] - bounds[0]) // n + 1
    paths = []
    for i in range(n):
        lo = bounds[0] + i * step
        part = df.where((F.col(key) >= lo) & (F.col(key) < lo + step))
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(target, os.path.basename(p) + "-" + f))


def test_device_totals_resume_after_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-totals-")
    parts = _parts(spark, odd, "log_lines", "msg_id", 3, os.path.join(work, "staged"))
    source, out, ck = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ck")
    _move_in(parts[:2], source)
    sj.device_view_totals_stream(spark, source, out, ck, max_files=1).awaitTermination()
    _move_in(parts[2:], source)
    sj.device_view_totals_stream(spark, source, out, ck, max_files=1).awaitTermination()
    got = as_rows(sj.current_device_totals(spark, out))
    expected = as_rows(sj.page_totals_batch(spark.read.parquet(f"{odd}/log_lines.parquet")))
    assert got == expected


def test_change_parse_stream_quarantines_and_restarts(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-changes-")
    parts = _parts(spark, odd, "db_changes", "seq", 3, os.path.join(work, "staged"))
    source, out, ck = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ck")
    _move_in(parts[:1], source)
    sj.change_parse_stream(spark, source, out, ck).awaitTermination()
    _move_in(parts[1:], source)
    sj.change_parse_stream(spark, source, out, ck, max_files=1).awaitTermination()
    raw = spark.read.parquet(f"{odd}/db_changes.parquet")
    clean = spark.read.parquet(os.path.join(out, "clean")).drop("batch")
    dirty = spark.read.parquet(os.path.join(out, "quarantine")).drop("batch")
    assert as_rows(clean.select("seq")) == as_rows(changes.parse_changes(raw).where("status = 'clean'").select("seq"))
    assert as_rows(dirty) == as_rows(changes.dirty_changes(raw))
    assert clean.count() + dirty.count() == raw.select("seq").distinct().count()


def test_log_parse_stream_matches_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-logs-")
    parts = _parts(spark, odd, "log_lines", "msg_id", 2, os.path.join(work, "staged"))
    source, out, ck = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ck")
    _move_in(parts, source)
    sj.log_parse_stream(spark, source, out, ck, max_files=1).awaitTermination()
    raw = spark.read.parquet(f"{odd}/log_lines.parquet")
    got = spark.read.parquet(os.path.join(out, "clean")).drop("batch")
    expected = logs.parse_quarantine(raw).where("status = 'clean'")
    assert as_rows(got) == as_rows(expected)
    assert as_rows(spark.read.parquet(os.path.join(out, "quarantine")).drop("batch")) == as_rows(logs.dirty_messages(raw))


def test_archive_keeps_every_message_once(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-archive-")
    parts = _parts(spark, odd, "log_lines", "msg_id", 2, os.path.join(work, "staged"))
    source, out, ck = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ck")
    _move_in(parts[:1], source)
    sj.log_archive_stream(spark, source, out, ck, max_records_per_file=500).awaitTermination()
    _move_in(parts[1:], source)
    sj.log_archive_stream(spark, source, out, ck, max_records_per_file=500).awaitTermination()
    got = sj.read_archive(spark, out)
    raw = spark.read.parquet(f"{odd}/log_lines.parquet").dropDuplicates(["msg_id"])
    expected = raw.select(F.date_format("received_at", "yyyy-MM-dd--HH").alias("bucket"), "msg_id", "line")
    assert as_rows(got.select("bucket", "msg_id", "line")) == as_rows(expected)


def test_log_split_stream_outputs(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-split-")
    parts = _parts(spark, odd, "log_lines", "msg_id", 3, os.path.join(work, "staged"))
    source, out, ck = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ck")
    _move_in(parts[:1], source)
    sj.log_split_stream(spark, source, out, ck).awaitTermination()
    _move_in(parts[1:], source)
    sj.log_split_stream(spark, source, out, ck, max_files=1).awaitTermination()
    raw = spark.read.parquet(f"{odd}/log_lines.parquet")

    def output(name):
        return spark.read.parquet(os.path.join(out, name)).drop("batch")

    assert as_rows(output("quarantine")) == as_rows(logs.dirty_messages(raw))
    assert as_rows(output("display")) == as_rows(logs.display_rows(raw))
    assert as_rows(output("action")) == as_rows(logs.action_rows(raw))
    assert as_rows(output("error")) == as_rows(logs.error_rows(raw))
    pages = output("page")
    batch_pages = logs.page_rows(raw)
    assert as_rows(pages.drop("is_new")) == as_rows(batch_pages.drop("is_new"))
    # the first-visit day is fixed by the first arriving batch; where that batch holds the
    # device's earliest row, the stream agrees with the batch job
    clean = logs.clean_messages(raw).select("mid", "msg_id", "ts")
    bounds = [spark.read.parquet(p).agg(F.min("msg_id"), F.max("msg_id")).first() for p in parts]

    def part(col):
        expr = F.lit(None)
        for i, (lo, hi) in enumerate(bounds):
            expr = F.when((col >= lo) & (col <= hi), F.lit(i)).otherwise(expr)
        return expr

    per_dev = clean.groupBy("mid").agg(F.min("msg_id").alias("first_arrival"),
                                       F.min(F.struct("ts", "msg_id")).alias("first"))
    agree = per_dev.where(part(F.col("first_arrival")) == part(F.col("first.msg_id"))).select("mid")
    got = pages.join(agree, "mid").select("msg_id", "is_new")
    exp = batch_pages.join(agree, "mid").select("msg_id", "is_new")
    assert agree.count() > 0
    assert as_rows(got) == as_rows(exp)


def test_late_rows_have_an_output_of_their_own(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-late-rows-")
    parts = _parts(spark, odd, "log_lines", "msg_id", 3, os.path.join(work, "staged"))
    source, out, ck = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ck")
    _move_in(parts[:1], source)
    sj.late_rows_stream(spark, source, out, ck).awaitTermination()
    _move_in(parts[1:], source)
    sj.late_rows_stream(spark, source, out, ck, max_files=1).awaitTermination()
    expected = traffic.late_log_rows(logs.page_rows_with_arrival(spark.read.parquet(f"{odd}/log_lines.parquet")))
    late = expected.where("status <> 'on_time'")
    assert late.count() > 0
    assert as_rows(spark.read.parquet(os.path.join(out, "late")).drop("batch")) == as_rows(late)
    assert as_rows(spark.read.parquet(os.path.join(out, "on_time")).drop("batch")) == as_rows(expected.where("status = 'on_time'"))


def test_messages_hours_behind_are_kept(spark):
    # made-up messages; the second file arrives after the first but is hours older
    work = tempfile.mkdtemp(prefix="stream-late-")
    source, out, ck = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ck")
    for hour in ("12", "03"):
        rows = spark.range(4).selectExpr(f"id + {int(hour)} * 10 seq", f"timestamp'2024-03-05 {hour}:00:00' received_at", "'{}' line")
        rows.union(rows).coalesce(1).write.mode("append").parquet(source)
        sj.change_parse_stream(spark, source, out, ck).awaitTermination()
    assert spark.read.parquet(os.path.join(out, "quarantine")).select("seq").count() == 8


def test_kafka_ids_differ_between_partitions(spark):
    from tidemark.streaming.runner import kafka_message_id
    ids = spark.range(3).crossJoin(spark.range(4).toDF("offset")).select(kafka_message_id(F.col("id"), F.col("offset")))
    assert ids.distinct().count() == 12

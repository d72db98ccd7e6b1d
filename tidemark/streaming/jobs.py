"""Streaming warehouse jobs.

Messages can arrive at any time after newer ones, so de-duplication has no
watermark: it keeps every id in the stream's state and never drops a first delivery.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import changes, logs, traffic
from tidemark.streaming.runner import (CHANGE_SCHEMA, LOG_SCHEMA, read_messages, read_output, run_batches,
                                       write_batch_output)

def _once_per_id(stream: DataFrame, id_col: str) -> DataFrame:
    return stream.dropDuplicates([id_col])


def change_parse_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None):
    """Parse the change feed; clean records and the unchanged dirty lines go to two outputs."""
    stream = _once_per_id(read_messages(spark, source, CHANGE_SCHEMA, max_files), "seq")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = changes.change_records(batch).persist()
        write_batch_output(parsed.where(F.col("status") == "clean").drop("raw"), out, "clean", batch_id)
        write_batch_output(parsed.where(F.col("status") == "dirty").select("seq", "received_at", F.col("raw").alias("line")),
                           out, "quarantine", batch_id)
        parsed.unpersist()

    return run_batches(stream, handle, checkpoint, name="change_parse")


def log_parse_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None):
    """Parse log messages; typed clean rows and unchanged dirty lines go to two outputs."""
    stream = _once_per_id(read_messages(spark, source, LOG_SCHEMA, max_files), "msg_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = logs.log_messages(batch).persist()
        write_batch_output(parsed.where(F.col("status") == "clean").select(
            "msg_id", "received_at", "status", *logs.COMMON_FIELDS, F.timestamp_millis("ts").alias("event_time"),
            "kind", "has_err", "raw"), out, "clean", batch_id)
        write_batch_output(parsed.where(F.col("status") == "dirty").select("msg_id", "received_at", F.col("raw").alias("line")),
                           out, "quarantine", batch_id)
        parsed.unpersist()

    return run_batches(stream, handle, checkpoint, name="log_parse")


def device_view_totals_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files: int | None = None):
    """Running page-view totals per device; state and source position live in the checkpoint.

    Updated totals of each batch are written under its batch id; the current
    total of a device is its row from the latest batch that touched it.
    """
    stream = _once_per_id(read_messages(spark, source, LOG_SCHEMA, max_files), "msg_id")
    pages = logs.page_columns(logs.clean_messages(stream))
    totals = pages.groupBy("mid").agg(F.count(F.lit(1)).alias("page_views"),
                                      F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("total_during"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, out, "totals", batch_id)

    return run_batches(totals, handle, checkpoint, output_mode="update", name="device_view_totals")


def current_device_totals(spark: SparkSession, out: str) -> DataFrame:
    t = read_output(spark, out, "totals")
    return (t.groupBy("mid").agg(F.max_by(F.struct("page_views", "total_during"), "batch").alias("t"))
            .select("mid", "t.page_views", "t.total_during"))


def log_archive_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None,
                       max_records_per_file: int = 100_000):
    """Archive raw lines as text in one folder per UTC arrival hour, once per msg_id."""
    stream = _once_per_id(read_messages(spark, source, LOG_SCHEMA, max_files), "msg_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, os.path.join(out, f"batch={batch_id}"), max_records_per_file)

    return run_batches(stream, handle, checkpoint, name="log_archive")


def archive_batch(raw: DataFrame, path: str, max_records_per_file: int = 100_000) -> None:
    """Write JSON lines of ``{msg_id, line}`` under ``bucket=yyyy-MM-dd--HH`` folders."""
    bucket = F.date_format("received_at", "yyyy-MM-dd--HH")
    rows = raw.select(bucket.alias("bucket"), F.to_json(F.struct("msg_id", "line")).alias("value"))
    (rows.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("bucket").text(path))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive's content: one row per archived message."""
    # inline gives both fields of one parse; reading them from the parsed struct would parse each record for each field
    return spark.read.text(root).select("bucket", F.inline(F.array(F.from_json("value", "msg_id bigint, line string"))))


def page_totals_batch(raw: DataFrame) -> DataFrame:
    """The batch form of the device totals, for comparing a stream with its batch result."""
    return traffic.device_view_totals(logs.page_rows(raw))


def log_split_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None):
    """The raw-log job as a stream: quarantine, repair new-visitor flags, five outputs.

    A device's first-visit day is fixed by its first arriving row and never
    expires. Each batch writes the devices it saw first under its own batch id
    in ``devices``; a batch reads only the devices of earlier batches, so a
    replayed batch recomputes exactly what it wrote before.
    """
    stream = _once_per_id(read_messages(spark, source, LOG_SCHEMA, max_files), "msg_id")
    devices_root = os.path.join(out, "devices")

    def known_devices(batch_id: int) -> DataFrame | None:
        try:
            seen = spark.read.parquet(devices_root)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return seen.where(F.col("batch") < batch_id).select("mid", "first_day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = logs.log_messages(batch).persist()
        write_batch_output(msgs.where(F.col("status") == "dirty").select("msg_id", "received_at", F.col("raw").alias("line")),
                           out, "quarantine", batch_id)
        clean = msgs.where(F.col("status") == "clean")
        firsts = logs.first_visit_days(clean)
        known = known_devices(batch_id)
        new = firsts if known is None else firsts.join(known, "mid", "left_anti")
        write_batch_output(new, out, "devices", batch_id)
        days = new if known is None else known.unionByName(new)
        repaired = logs.apply_first_visit_days(clean, days)
        repaired = repaired.withColumn("is_new", F.col("is_new_fixed")).drop("is_new_fixed").persist()
        write_batch_output(logs.page_columns(repaired), out, "page", batch_id)
        write_batch_output(logs.start_columns(repaired), out, "start", batch_id)
        write_batch_output(logs.display_columns(clean), out, "display", batch_id)
        write_batch_output(logs.action_columns(clean), out, "action", batch_id)
        write_batch_output(logs.error_columns(clean), out, "error", batch_id)
        repaired.unpersist()
        msgs.unpersist()

    return run_batches(stream, handle, checkpoint, name="log_split")


def late_rows_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None):
    """Page rows that a watermarked window would count, and those it would drop as late or from the future, in two outputs.

    How far event time has got outlives a restart: each batch writes it under its own number, and
    the next one starts from there, so a replayed batch judges its rows as before.
    """
    stream = _once_per_id(read_messages(spark, source, LOG_SCHEMA, max_files), "msg_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema("ts bigint").parquet(os.path.join(out, "reached", f"batch={batch_id - 1}")).first() if batch_id else None
        reached = before["ts"] if before else None
        rows = traffic.late_log_rows(logs.page_rows_with_arrival(batch), reached=reached).persist()
        write_batch_output(rows.where("status = 'on_time'"), out, "on_time", batch_id)
        write_batch_output(rows.where("status <> 'on_time'"), out, "late", batch_id)
        latest = rows.where("status <> 'future'").agg(F.max("ts").alias("ts"))
        write_batch_output(latest.select(F.greatest("ts", F.lit(reached).cast("bigint")).alias("ts")), out, "reached", batch_id)
        rows.unpersist()

    return run_batches(stream, handle, checkpoint, name="late_rows")

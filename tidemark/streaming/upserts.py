"""Keyed tables that streams keep up to date, and the fact outputs built on them.

Each batch writes only the rows it changes, under its own number, so a replayed batch overwrites what it
wrote and changes nothing. A batch reads the state that the batches before it left, and
recomputes only the keys it touches: a new order version updates the lines of that order, and a late
message that moves a device's first day updates that device's flags.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.operators.joins import code_names
from tidemark.plans import changes, dims, facts, logs
from tidemark.session import job_folder, use_utc
from tidemark.sources.tables import Tables, written
from tidemark.streaming.runner import CHANGE_SCHEMA, LOG_SCHEMA, read_messages, run_batches

#: After so many batches a table's current rows are written together, which bounds what a batch reads.
SNAPSHOT_BATCHES = 20

RECORD = "output string, record_key string, source_id bigint, value string"


class UpsertTable:
    """Of a key's rows the one of the greatest ``rank`` counts, and of equal ranks the latest batch's."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str, keys: Sequence[str], rank: str):
        self.spark, self.schema, self.keys, self.rank = spark, schema, list(keys), rank
        self.changes, self.snapshots = os.path.join(root, name), os.path.join(root, f"{name}_snapshots")
        self.columns = spark.createDataFrame([], schema).columns

    def _read(self, root: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(root)

    def _latest(self, rows: DataFrame) -> DataFrame:
        last = F.max_by(F.struct(*self.columns), F.struct(self.rank, "batch"))
        return rows.groupBy(*self.keys).agg(last.alias("_last")).select("_last.*")

    def _history(self, batch: int) -> DataFrame:
        """What the batches before this one wrote, from the last snapshot on."""
        start = (batch - 1) // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES
        rows = self._read(self.changes).where(F.col("batch").between(start, batch - 1))
        return rows.unionByName(self._read(self.snapshots).where(F.col("batch") == start)) if start else rows

    def before(self, batch: int, touched: DataFrame | None = None) -> DataFrame:
        """The current rows as the batches before this one left them.

        With ``touched``, only the rows that share its columns' values. These must be key columns or never change for a key.
        """
        if not batch:
            return self.spark.createDataFrame([], self.schema)
        rows = self._history(batch)
        return self._latest(rows if touched is None else rows.join(touched.distinct(), touched.columns, "left_semi"))

    def written(self, batch: int) -> DataFrame:
        return self._read(self.changes).where(F.col("batch") == batch).drop("batch")

    def compared(self, batch: int, rows: DataFrame) -> DataFrame:
        """For each key of the rows: ``new``, its row among them, ``old``, its row before this batch, and whether the new one counts."""
        new = self._latest(rows.dropna(subset=self.keys).withColumn("batch", F.lit(batch))).select(*self.keys, F.struct(*self.columns).alias("new"))
        if not batch:
            return new.select(*self.keys, "new", F.lit(None).cast(new.schema["new"].dataType).alias("old"), F.lit(True).alias("changes"))
        # the rows meet their keys' history as it is, so that both sides are shuffled and sorted once; a broadcast would pass it through the driver
        old = self._history(batch).select(*self.keys, F.struct(*self.columns).alias("old"), "batch").hint("merge")
        both = (new.join(old, self.keys, "left").groupBy(*self.keys)
                .agg(F.first("new").alias("new"), F.max_by("old", F.struct(f"old.{self.rank}", "batch")).alias("old")))
        later = F.col(f"new.{self.rank}") > F.col(f"old.{self.rank}")
        other = (F.col(f"new.{self.rank}") == F.col(f"old.{self.rank}")) & ~F.col("new").eqNullSafe(F.col("old"))
        return both.withColumn("changes", F.coalesce(F.col("old").isNull() | later | other, F.lit(False)))

    def append(self, batch: int, rows: DataFrame) -> None:
        """Writes rows without a comparison, so `written` then has those too that change nothing. Rows without a key are left out."""
        if batch and batch % SNAPSHOT_BATCHES == 0:
            self.before(batch).write.mode("overwrite").parquet(os.path.join(self.snapshots, f"batch={batch}"))
        rows.dropna(subset=self.keys).select(*self.columns).write.mode("overwrite").parquet(os.path.join(self.changes, f"batch={batch}"))

    def upsert(self, batch: int, rows: DataFrame) -> DataFrame:
        """Writes those rows that change the table, and returns them. Rows without a key are left out."""
        self.append(batch, self.compared(batch, rows).where("changes").select("new.*"))
        return self.written(batch)

    def current(self) -> DataFrame:
        return self._latest(self._read(self.changes))


def _records(rows: DataFrame, output: str, key: str, source: str, value: str | None = None) -> DataFrame:
    return rows.select(F.lit(output).alias("output"), F.col(key).cast("string").alias("record_key"), F.col(source).alias("source_id"),
                       (F.col(value) if value else F.lit(None)).cast("string").alias("value"))


class LogOutputs:
    """Quarantined lines and page records of the behaviour log. A page record is written again when its new-visitor flag changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.records = UpsertTable(spark, root, "log_records", RECORD, ["output", "record_key"], "source_id")
        # a device's earliest row fixes its first day
        self.devices = UpsertTable(spark, root, "devices", "mid string, rank struct<ts:bigint,msg_id:bigint>, first_day date", ["mid"], "rank")
        self.claims = UpsertTable(spark, root, "claims", "msg_id bigint, mid string, day date", ["msg_id"], "msg_id")

    @staticmethod
    def parse(raw: DataFrame) -> DataFrame:
        """What the outputs need of each message; the line itself only if it is dirty."""
        return logs.log_messages(raw).select("msg_id", "received_at", "status", "mid", "ts", "is_new", F.coalesce(logs.is_page_row(), F.lit(False)).alias("is_page"),
                                             F.when(F.col("status") == "dirty", F.col("raw")).alias("raw"))

    def apply(self, raw: DataFrame, batch: int) -> DataFrame:
        messages = self.parse(raw).persist()
        changed = self.update(messages, batch)
        messages.unpersist()
        return changed

    def update(self, messages: DataFrame, batch: int) -> DataFrame:
        """Applies a batch of parsed messages, and returns the records that it changes."""
        clean = messages.where("status = 'clean'")
        rank = F.struct((-F.col("first.ts")).alias("ts"), (-F.col("first.msg_id")).alias("msg_id"))
        firsts = clean.groupBy("mid").agg(F.min(F.struct("ts", "msg_id", "is_new")).alias("first")).select(
            "mid", rank.alias("rank"), logs.first_visit_day(F.col("first")).alias("first_day"))
        devices = self.devices.compared(batch, firsts).persist()
        self.devices.append(batch, devices.where("changes").select("new.*"))
        days = devices.select("mid", F.col("old.first_day").alias("known_day"), F.when(F.col("changes"), F.col("new.first_day")).otherwise(F.col("old.first_day")).alias("first_day"))

        pages = clean.where("is_page").select("msg_id", "mid", "is_new", utc_day(F.col("ts")).alias("day"))
        on_first_day = F.when(F.col("day") == F.col("first_day"), "1").otherwise("0")
        flags = pages.join(days, "mid").select("msg_id", F.when(F.col("is_new") == "1", on_first_day).otherwise(F.col("is_new")).alias("flag"))
        if batch:  # flags claimed on the old first day or on the new one turn
            moved = days.where("known_day <> first_day")
            turned = self.claims.before(batch, moved.select("mid")).join(moved, "mid").where("day = known_day or day = first_day")
            flags = flags.unionByName(turned.select("msg_id", on_first_day.alias("flag")))
        changed = self.records.upsert(batch, _records(flags, "page_topic_records", "msg_id", "msg_id", "flag").unionByName(
            _records(messages.where("status = 'dirty'"), "log_parse_quarantine", "msg_id", "msg_id", "raw")))
        self.claims.append(batch, pages.where("is_new = '1'"))
        devices.unpersist()
        return changed


class ChangeOutputs:
    """The facts of the change feed as upsert streams, each key's last write winning."""

    #: The source tables that the facts are made of.
    TABLES = ("order_detail", "order_info", "order_refund_info", "comment_info", "favor_info", "coupon_use", "user_info")

    def __init__(self, spark: SparkSession, root: str, codes: DataFrame):
        self.codes = codes
        self.records = UpsertTable(spark, root, "fact_records", RECORD, ["output", "record_key"], "source_id")
        self.lines = UpsertTable(spark, root, "order_lines", "order_detail_id bigint, order_id bigint, seq bigint", ["order_detail_id", "order_id"], "seq")
        self.orders = UpsertTable(spark, root, "orders", "order_id bigint, seq bigint, order_status string", ["order_id"], "seq")
        self.refunds = UpsertTable(spark, root, "refunds", "id bigint, seq bigint, order_id bigint", ["id"], "seq")
        self.provinces = UpsertTable(spark, root, "refund_provinces", "order_id bigint, seq bigint, province_id bigint", ["order_id"], "seq")

    def parse(self, raw: DataFrame) -> DataFrame:
        return changes.clean_changes(raw).where(F.col("table_name").isin(*self.TABLES))

    def apply(self, raw: DataFrame, batch: int) -> DataFrame:
        parsed = self.parse(raw).persist()
        changed = self.update(parsed, batch)
        parsed.unpersist()
        return changed

    def update(self, parsed: DataFrame, batch: int) -> DataFrame:
        """Applies a batch of parsed changes, and returns the records that it changes."""
        known_types = code_names(self.codes, "source_type", "source_type_name").select("source_type")
        lines = facts.order_lines(parsed).join(known_types, "source_type").select("order_detail_id", "order_id", F.col("line_seq").alias("seq"))
        orders = facts.order_versions(parsed).select("order_id", F.col("version_seq").alias("seq"), "order_status")
        latest = self._joined(batch, self.lines, lines, self.orders, orders)
        refunds = facts.order_refund_facts(parsed, self.codes).select("id", "seq", "order_id")
        asked = self._joined(batch, self.refunds, refunds, self.provinces, facts.refund_provinces(parsed))

        records = _records(latest.where("right.seq is not null").select("left.order_detail_id", "right.*"),
                           "order_detail_latest", "order_detail_id", "seq", "order_status")
        records = records.unionByName(_records(asked.select("left.*", "right.province_id"), "order_refund_facts", "id", "seq", "province_id"))
        single = {"comment_facts": facts.comment_facts(parsed, self.codes), "favorite_add_facts": facts.favorite_add_facts(parsed),
                  "coupon_get_facts": facts.coupon_get_facts(parsed), "coupon_order_facts": facts.coupon_order_facts(parsed),
                  "coupon_pay_facts": facts.coupon_pay_facts(parsed)}
        for name, rows in single.items():
            records = records.unionByName(_records(rows, name, "id", "seq"))
        records = records.unionByName(_records(facts.user_register_facts(parsed), "user_register_facts", "user_id", "seq"))
        return self.records.upsert(batch, records)

    @staticmethod
    def _joined(batch: int, left: UpsertTable, new_left: DataFrame, right: UpsertTable, new_right: DataFrame) -> DataFrame:
        """The current left rows of all orders that the batch has left or right rows of, each with its order's current right row."""
        left.append(batch, new_left)
        right.append(batch, new_right)
        orders = left.written(batch).select("order_id").union(right.written(batch).select("order_id")).distinct()
        if "order_id" in left.keys:
            rows = left.before(batch + 1, orders)
        else:  # a row's order can change or be missing
            rows = left.before(batch + 1).alias("l").join(orders.alias("o"), F.col("l.order_id").eqNullSafe(F.col("o.order_id")), "left_semi")
        return (rows.select("order_id", F.struct(*left.columns).alias("left"))
                .join(right.before(batch + 1, orders).select("order_id", F.struct(*right.columns).alias("right")), "order_id", "left"))


def log_outputs_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None):
    """Keeps the outputs of `LogOutputs` in ``out`` up to date with the message files in ``source``."""
    outputs = LogOutputs(spark, out)
    return run_batches(read_messages(spark, source, LOG_SCHEMA, max_files), lambda rows, batch: outputs.apply(rows, batch) and None,
                       checkpoint, name="log_outputs")


def change_outputs_stream(spark: SparkSession, source: str, codes: DataFrame, out: str, checkpoint: str, max_files: int | None = None):
    """Keeps the outputs of `ChangeOutputs` in ``out`` up to date with the change files in ``source``."""
    outputs = ChangeOutputs(spark, out, codes)
    return run_batches(read_messages(spark, source, CHANGE_SCHEMA, max_files), lambda rows, batch: outputs.apply(rows, batch) and None,
                       checkpoint, name="change_outputs")


class RoutedOutputs:
    """Fact changes in a folder for each target table and batch, and dimension tables kept cell by cell, the latest change winning.

    ``read_config`` returns all versions of the routing config (see `routed_by_version`) and is called for every batch,
    so an edit takes effect without a restart.
    """

    def __init__(self, spark: SparkSession, root: str, read_config: Callable[[], DataFrame]):
        self.facts, self.read_config = os.path.join(root, "facts"), read_config
        self.cells = UpsertTable(spark, root, "dimension_cells", "sink_table string, row_key string, column string, seq bigint, value string",
                                 ["sink_table", "row_key", "column"], "seq")

    def apply(self, raw: DataFrame, batch: int) -> None:
        routed = dims.routed_by_version(raw, self.read_config()).persist()
        (routed.where("sink_kind = 'fact'").drop("row_key", "sink_kind").withColumns({"target": F.col("sink_table"), "batch": F.lit(batch)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("target", "batch").parquet(self.facts))
        self.cells.upsert(batch, routed.where("sink_kind = 'dim'").select("sink_table", "row_key", "seq", F.explode("data").alias("column", "value")))
        routed.unpersist()

    def dimension_rows(self) -> DataFrame:
        """The current rows of all dimension tables."""
        return self.cells.current().groupBy("sink_table", "row_key").agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("row"))


def routing_stream(spark: SparkSession, source: str, read_config: Callable[[], DataFrame], out: str, checkpoint: str, max_files: int | None = None):
    """Routes the change files in ``source`` to the outputs of `RoutedOutputs` in ``out``."""
    outputs = RoutedOutputs(spark, out, read_config)
    return run_batches(read_messages(spark, source, CHANGE_SCHEMA, max_files), outputs.apply, checkpoint, name="routing")


def daily_output_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each day of arrivals writes to every output: (cut, output, record_key, source_id, value).

    Both feeds are applied day by day, as the streams do it with one batch a day. A feed is parsed once and kept by day, and
    messages by status and changes by table too, so that each step of a batch reads only its own rows and all cores share the parse.
    """
    use_utc(spark)
    tables, root = Tables(spark, base), job_folder(spark, f"daily-outputs-{uuid.uuid4().hex}")
    day = F.to_date("received_at")
    days = sorted(r[0] for r in tables.log_lines.select(day).union(tables.db_changes.select(day)).distinct().collect())

    def run(outputs: LogOutputs | ChangeOutputs, feed: DataFrame, *parts: str) -> list[DataFrame]:
        parsed = written(outputs.parse(feed).withColumn("cut", day), "cut", *parts)
        return [outputs.update(parsed.where(F.col("cut") == F.lit(cut)).drop("cut"), batch).select(F.lit(cut).cast("date").alias("cut"), *outputs.records.columns)
                for batch, cut in enumerate(days)]
    with ThreadPoolExecutor(2) as pool:
        runs = (pool.submit(run, LogOutputs(spark, root), tables.log_lines, "status"),
                pool.submit(run, ChangeOutputs(spark, root, tables.base_dic), tables.db_changes, "table_name"))
        changed = [rows for r in runs for rows in r.result()]
    return functools.reduce(DataFrame.unionByName, changed, spark.createDataFrame([], f"cut date, {RECORD}"))

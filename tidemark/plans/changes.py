"""The database change feed: parse, quarantine and per-record columns.

Change records arrive as JSON text. ``data`` and ``old`` become string maps
whose values keep the text as written (see ``tidemark.functions.json``);
typed columns are cast from that text where a job needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import exact_number_text, integer_text, is_text, money, only_object, parse_change, parse_number_texts


def change_records(raw: DataFrame) -> DataFrame:
    """Every raw change with its parse; redelivered copies are not yet removed.

    Clean when the line is a JSON object with string ``table`` and ``type``
    and an object ``data``.
    """
    # the one-element explodes keep the parses and the test in plan nodes of their own (once per record)
    parses = F.struct(parse_change(F.col("line")).alias("plain"), parse_number_texts(F.col("line")).alias("exact"))
    parsed = raw.select("seq", "received_at", F.col("line").alias("raw"), F.explode(F.array(parses)).alias("p"))
    j = only_object(F.col("p.plain"))
    clean = (is_text(j["table"], F.col("raw"), "$.table") & is_text(j["type"], F.col("raw"), "$.type")
             & j["data"].isNotNull())
    tested = parsed.select("seq", "received_at", "raw", F.explode(F.array(F.when(clean, F.struct(j.alias("plain"), F.col("p.exact").alias("exact"))))).alias("p"))
    j, exact = F.col("p.plain"), F.col("p.exact")
    return tested.select(
        "seq", "received_at",
        F.when(F.col("p").isNotNull(), "clean").otherwise("dirty").alias("status"),
        j["database"].alias("database"),
        j["table"].alias("table_name"),
        j["type"].alias("change_type"),
        integer_text(j["ts"]).alias("commit_ts"),
        exact_number_text(j["data"], exact["data"]).alias("data"),
        exact_number_text(j["old"], exact["old"]).alias("old"),
        "raw",
    )


def parse_changes(raw: DataFrame) -> DataFrame:
    """Typed change records, clean and dirty, one per ``seq``."""
    return change_records(raw).dropDuplicates(["seq"])


def clean_changes(raw: DataFrame) -> DataFrame:
    """Clean change records, copies not yet removed (consumers project, then de-duplicate).

    Records parsed before pass unchanged, so jobs that read several tables can parse the feed once.
    """
    if "change_type" in raw.columns:
        return raw
    return change_records(raw).where(F.col("status") == "clean").drop("raw", "status")


def dirty_changes(raw: DataFrame) -> DataFrame:
    return (change_records(raw).where(F.col("status") == "dirty")
            .select("seq", "received_at", F.col("raw").alias("line")).dropDuplicates(["seq"]))


def table_changes(raw: DataFrame, table: str, *types: str) -> DataFrame:
    """Clean changes of one source table, optionally of some change types."""
    df = clean_changes(raw).where(F.col("table_name") == table)
    if types:
        df = df.where(F.col("change_type").isin(*types))
    return df


def data_int(key: str) -> F.Column:
    return integer_text(F.col("data")[key])


def data_money(key: str) -> F.Column:
    return money(F.col("data")[key])


def order_info_current(raw: DataFrame) -> DataFrame:
    """Current rows of ``order_info``: the greatest ``seq`` per order decides.

    A grouped ``max_by`` (partial aggregation, no sort) replaces a window, and
    an order whose last change is a delete is removed.
    """
    versions = (table_changes(raw, "order_info")
                .select("seq", "change_type", data_int("id").alias("order_id"), "data")
                .where(F.col("order_id").isNotNull()))
    last = (versions.groupBy("order_id")
            .agg(F.max_by(F.struct("seq", "change_type", "data"), "seq").alias("last"),
                 F.count_distinct("seq").alias("versions")))
    d = F.col("last.data")
    return (last.where(F.col("last.change_type") != "delete")
            .select("order_id",
                    integer_text(d["user_id"]).alias("user_id"),
                    integer_text(d["province_id"]).alias("province_id"),
                    d["order_status"].alias("order_status"),
                    money(d["total_amount"]).alias("total_amount"),
                    d["create_time"].alias("create_time"), d["operate_time"].alias("operate_time"),
                    F.col("last.seq").alias("last_seq"), "versions"))


def change_map_columns(raw: DataFrame) -> DataFrame:
    old = F.coalesce(F.col("old"), F.create_map().cast("map<string,string>"))
    changed = F.array_sort(F.map_keys(old))
    return (clean_changes(raw)
            .select("seq", "table_name",
                    F.size("data").alias("data_size"),
                    changed.alias("changed"), F.size(changed).alias("changed_count"),
                    F.map_contains_key("data", "order_status").alias("has_status"),
                    F.size(F.filter(F.map_values(old), lambda v: v.isNull())).alias("old_values_null"),
                    F.col("data")["id"].alias("id_text"))
            .dropDuplicates(["seq"]))


def change_old_ranked(raw: DataFrame) -> DataFrame:
    """Prior values as rows, ordered by column name (binary order)."""
    updates = (clean_changes(raw).where((F.col("change_type") == "update") & F.col("old").isNotNull())
               .select("seq", "data", "old").dropDuplicates(["seq"]))
    e = F.col("e")
    return (updates.select("seq", "data", F.posexplode(F.array_sort(F.map_entries("old"))).alias("p", "e"))
            .select("seq", (F.col("p") + 1).cast("int").alias("pos"), e["key"].alias("column_name"),
                    e["value"].alias("old_value"), F.col("data")[e["key"]].alias("new_value")))


def order_line_amount_columns(raw: DataFrame) -> DataFrame:
    lines = (table_changes(raw, "order_detail", "insert")
             .select("seq", data_int("id").alias("order_detail_id"), data_int("sku_num").alias("sku_num"),
                     data_int("sku_id").alias("sku_id"), data_money("order_price").alias("order_price"),
                     data_money("split_activity_amount").alias("act"), data_money("split_coupon_amount").alias("cpn"))
             .dropDuplicates(["seq"]))
    original = (F.col("sku_num") * F.col("order_price")).cast("decimal(16,2)")
    discount = (F.coalesce("act", F.lit(0)) + F.coalesce("cpn", F.lit(0))).cast("decimal(16,2)")
    return lines.select(
        "seq", "order_detail_id", original.alias("original_amount"), discount.alias("discount"),
        F.when(original != 0, discount.cast("double") / original.cast("double")).alias("discount_share"),
        F.pmod("sku_id", F.lit(10)).cast("int").alias("sku_bucket"),
        (F.col("sku_num") > 1).alias("multi_unit"),
        (original >= 1000).alias("big_line"),
    )


def comment_word_count(raw: DataFrame) -> DataFrame:
    """Occurrences of each white-space separated token over review texts."""
    texts = (table_changes(raw, "comment_info", "insert")
             .select("seq", F.col("data")["comment_txt"].alias("txt")).dropDuplicates(["seq"])
             .where(F.col("txt").isNotNull()))
    words = texts.select(F.explode(F.split("txt", r"\s+")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))

"""Warehouse facts from database changes.

Each fact is a filter and projection of one table's clean changes, plus
joins to the code dictionary or to other change streams on their ids. Every version is kept where the facts need
versions; latest views use a grouped ``max_by`` instead of a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import integer_text, money
from tidemark.functions.time import text_date_id
from tidemark.operators.joins import code_names
from tidemark.plans.changes import data_int, data_money, table_changes


def _facts(raw: DataFrame, table: str, *types: str) -> DataFrame:
    return table_changes(raw, table, *types)


def coupon_get_facts(raw: DataFrame) -> DataFrame:
    return (_facts(raw, "coupon_use", "insert")
            .select("seq", data_int("id").alias("id"), data_int("coupon_id").alias("coupon_id"),
                    data_int("user_id").alias("user_id"), text_date_id(F.col("data")["get_time"]).alias("date_id"),
                    F.col("data")["get_time"].alias("get_time"), F.col("commit_ts").alias("ts"))
            .dropDuplicates(["seq"]))


def _coupon_update_facts(raw: DataFrame, changed: str, out: str) -> DataFrame:
    return (_facts(raw, "coupon_use", "update").where(F.map_contains_key(F.col("old"), changed))
            .select("seq", data_int("id").alias("id"), data_int("coupon_id").alias("coupon_id"),
                    data_int("user_id").alias("user_id"), data_int("order_id").alias("order_id"),
                    text_date_id(F.col("data")[changed]).alias("date_id"), F.col("data")[changed].alias(out),
                    F.col("commit_ts").alias("ts"))
            .dropDuplicates(["seq"]))


def coupon_order_facts(raw: DataFrame) -> DataFrame:
    """Coupon updates whose ``old`` has ``using_time`` (key present, whatever its value)."""
    return _coupon_update_facts(raw, "using_time", "order_time")


def coupon_pay_facts(raw: DataFrame) -> DataFrame:
    return _coupon_update_facts(raw, "used_time", "payment_time")


def favorite_add_facts(raw: DataFrame) -> DataFrame:
    """Favourite inserts and restores (is_cancel 1 -> 0); the table test covers both."""
    restored = (F.col("change_type") == "update") & (F.col("old")["is_cancel"] == "1") & (F.col("data")["is_cancel"] == "0")
    return (_facts(raw, "favor_info").where((F.col("change_type") == "insert") | restored)
            .select("seq", data_int("id").alias("id"), data_int("user_id").alias("user_id"),
                    data_int("sku_id").alias("sku_id"), text_date_id(F.col("data")["create_time"]).alias("date_id"),
                    F.col("data")["create_time"].alias("create_time"), F.col("commit_ts").alias("ts"))
            .dropDuplicates(["seq"]))


def comment_facts(raw: DataFrame, dic: DataFrame) -> DataFrame:
    c = (_facts(raw, "comment_info", "insert")
         .select("seq", data_int("id").alias("id"), data_int("user_id").alias("user_id"),
                 data_int("sku_id").alias("sku_id"), data_int("order_id").alias("order_id"),
                 text_date_id(F.col("data")["create_time"]).alias("date_id"), F.col("data")["create_time"].alias("create_time"),
                 F.col("data")["appraise"].alias("appraise_code"), F.col("commit_ts").alias("ts"))
         .dropDuplicates(["seq"]))
    return (c.join(code_names(dic, "appraise_code", "appraise_name"), "appraise_code", "left")
            .select("seq", "id", "user_id", "sku_id", "order_id", "date_id", "create_time",
                    "appraise_code", "appraise_name", "ts"))


def user_register_facts(raw: DataFrame) -> DataFrame:
    return (_facts(raw, "user_info", "insert")
            .select("seq", data_int("id").alias("user_id"), text_date_id(F.col("data")["create_time"]).alias("date_id"),
                    F.col("data")["create_time"].alias("create_time"), F.col("commit_ts").alias("ts"))
            .dropDuplicates(["seq"]))


def cart_add_facts(raw: DataFrame, dic: DataFrame) -> DataFrame:
    """Cart inserts and quantity increases (new minus old), with a known source type."""
    new_num, old_num = integer_text(F.col("data")["sku_num"]), integer_text(F.col("old")["sku_num"])
    raised = (F.col("change_type") == "update") & old_num.isNotNull() & (new_num > old_num)
    kept = _facts(raw, "cart_info").where((F.col("change_type") == "insert") | raised)
    num = F.when(F.col("change_type") == "insert", new_num).otherwise(new_num - old_num)
    c = (kept.select("seq", data_int("id").alias("id"), data_int("user_id").alias("user_id"),
                     data_int("sku_id").alias("sku_id"), data_money("cart_price").alias("cart_price"),
                     num.try_cast("int").alias("sku_num"), F.col("data")["source_type"].alias("source_type"),
                     data_int("source_id").alias("source_id"), F.col("commit_ts").alias("ts"))
         .dropDuplicates(["seq"]))
    return (c.join(code_names(dic, "source_type", "source_type_name"), "source_type")
            .select("seq", "id", "user_id", "sku_id", "cart_price", "sku_num", "source_type",
                    "source_type_name", "source_id", "ts"))


# ---------------------------------------------------------------------------
# The wide order-line table: each line joined to every version of its order.
# ---------------------------------------------------------------------------

def order_lines(raw: DataFrame) -> DataFrame:
    return (_facts(raw, "order_detail", "insert")
            .select(F.col("seq").alias("line_seq"), F.col("received_at").alias("line_received_at"),
                    data_int("id").alias("order_detail_id"), data_int("order_id").alias("order_id"),
                    data_int("sku_id").alias("sku_id"), data_int("sku_num").try_cast("int").alias("sku_num"),
                    data_money("order_price").alias("order_price"),
                    data_money("split_activity_amount").alias("split_activity_amount"),
                    data_money("split_coupon_amount").alias("split_coupon_amount"),
                    data_money("split_total_amount").alias("split_total_amount"),
                    F.col("data")["source_type"].alias("source_type"))
            .dropDuplicates(["line_seq"]))


def order_versions(raw: DataFrame) -> DataFrame:
    return (_facts(raw, "order_info", "insert", "update")
            .select(F.col("seq").alias("version_seq"), F.col("received_at").alias("version_received_at"),
                    F.col("commit_ts").alias("version_ts"),
                    data_int("id").alias("order_id"), F.col("data")["create_time"].alias("order_create_time"),
                    data_int("user_id").alias("user_id"), data_int("province_id").alias("province_id"),
                    F.col("data")["order_status"].alias("order_status"), F.col("data")["operate_time"].alias("operate_time"),
                    F.col("change_type").alias("version_type"), F.col("old")["order_status"].alias("old_status"))
            .dropDuplicates(["version_seq"]))


def _latest_link(raw: DataFrame, table: str, cols: dict[str, str]) -> DataFrame:
    rows = (_facts(raw, table, "insert")
            .select("seq", data_int("order_detail_id").alias("order_detail_id"),
                    *[data_int(src).alias(dst) for src, dst in cols.items()]))
    pick = F.max_by(F.struct(*cols.values()), "seq")
    return (rows.where(F.col("order_detail_id").isNotNull()).groupBy("order_detail_id").agg(pick.alias("l"))
            .select("order_detail_id", *[F.col(f"l.{c}") for c in cols.values()]))


def order_detail_versions(raw: DataFrame, dic: DataFrame) -> DataFrame:
    """Wide rows with arrival and version times, for the wide table and its consumers."""
    lines = order_lines(raw).join(code_names(dic, "source_type", "source_type_name"), "source_type")
    activity = _latest_link(raw, "order_detail_activity", {"activity_id": "activity_id",
                                                           "activity_rule_id": "activity_rule_id"})
    coupon = _latest_link(raw, "order_detail_coupon", {"coupon_id": "coupon_id", "coupon_use_id": "coupon_use_id"})
    return (lines.join(order_versions(raw), "order_id")
            .join(activity, "order_detail_id", "left").join(coupon, "order_detail_id", "left")
            .withColumn("split_original_amount", (F.col("sku_num") * F.col("order_price")).cast("decimal(16,2)")))


WIDE_COLUMNS = ["order_detail_id", "version_seq", "order_id", "sku_id", "sku_num", "order_price",
                "split_original_amount", "split_activity_amount", "split_coupon_amount", "split_total_amount",
                "source_type", "source_type_name", "order_create_time", "user_id", "province_id", "order_status",
                "version_type", "old_status", "activity_id", "activity_rule_id", "coupon_id", "coupon_use_id"]


def order_detail_wide(raw: DataFrame, dic: DataFrame) -> DataFrame:
    return order_detail_versions(raw, dic).select(*WIDE_COLUMNS)


def order_detail_latest(wide: DataFrame) -> DataFrame:
    """Last write per order line wins: grouped ``max_by`` on ``version_seq``."""
    cols = ["version_seq", "order_id", "sku_id", "sku_num", "split_total_amount", "user_id", "province_id",
            "order_status", "version_type"]
    return (wide.groupBy("order_detail_id").agg(F.max_by(F.struct(*cols), "version_seq").alias("l"))
            .select("order_detail_id", *[F.col(f"l.{c}") for c in cols]))


def order_add_facts(wide: DataFrame) -> DataFrame:
    return (wide.where(F.col("version_type") == "insert")
            .select("order_detail_id", "version_seq", "order_id", "user_id", "sku_id", "province_id",
                    text_date_id(F.col("order_create_time")).alias("date_id"), "order_create_time",
                    "source_type_name", "sku_num", "split_original_amount", "split_activity_amount",
                    "split_coupon_amount", "split_total_amount", "activity_id", "coupon_id"))


def order_cancel_facts(versions: DataFrame) -> DataFrame:
    return (versions.where((F.col("version_type") == "update") & F.col("old_status").isNotNull()
                           & (F.col("order_status") == "1003"))
            .select("order_detail_id", "version_seq", "order_id", "user_id", "sku_id", "province_id",
                    F.col("operate_time").alias("cancel_time"), "sku_num", "split_original_amount",
                    "split_total_amount"))


def order_wide_dedup(versions: DataFrame, hold_ms: int = 2_000) -> DataFrame:
    """Per line, the newest version among those arriving within ``hold_ms`` of the first.

    A line has only as many rows as its order has versions, so the grouping
    is bounded by the domain; the first arrival is a grouped min joined back.
    """
    v = versions.select("order_detail_id", "version_seq", "order_id", "order_status", "split_total_amount",
                        F.greatest("line_received_at", "version_received_at").alias("_arr"), "version_ts")
    first = v.groupBy("order_detail_id").agg(F.min("_arr").alias("_first"))
    held = v.join(first, "order_detail_id").where(
        F.col("_arr") <= F.col("_first") + F.expr(f"INTERVAL {hold_ms} MILLISECONDS"))
    pick = F.max_by(F.struct("version_seq", "order_id", "order_status", "split_total_amount"),
                    F.struct("version_ts", "_arr", "version_seq"))
    return (held.groupBy("order_detail_id").agg(pick.alias("p"))
            .select("order_detail_id", "p.version_seq", "p.order_id", "p.order_status", "p.split_total_amount"))


def payment_success_facts(raw: DataFrame, wide: DataFrame, dic: DataFrame) -> DataFrame:
    """Successful payments joined once to each line of the order (the insert version)."""
    pays = (_facts(raw, "payment_info", "update")
            .where((F.col("data")["payment_status"] == "1602") & F.col("old")["payment_status"].isNotNull())
            .select(F.col("seq").alias("payment_seq"), data_int("order_id").alias("order_id"),
                    F.col("data")["payment_type"].alias("payment_type_code"), F.col("data")["callback_time"].alias("callback_time"))
            .dropDuplicates(["payment_seq"])
            .join(code_names(dic, "payment_type_code", "payment_type_name"), "payment_type_code"))
    lines = wide.where(F.col("version_type") == "insert").select(
        "order_detail_id", "order_id", "user_id", "sku_id", "province_id", "sku_num", "split_original_amount",
        F.col("split_total_amount").alias("split_payment_amount"))
    return pays.join(lines, "order_id").select(
        "payment_seq", "order_detail_id", "order_id", "user_id", "sku_id", "province_id", "payment_type_code",
        "payment_type_name", "callback_time", "sku_num", "split_original_amount", "split_payment_amount")


def refund_provinces(raw: DataFrame) -> DataFrame:
    """The province of each order version that asks for a refund."""
    return (_facts(raw, "order_info", "update")
            .where((F.col("data")["order_status"] == "1005") & F.map_contains_key(F.col("old"), "order_status"))
            .select("seq", data_int("id").alias("order_id"), data_int("province_id").alias("province_id")))


def order_refund_facts(raw: DataFrame, dic: DataFrame) -> DataFrame:
    refunds = (_facts(raw, "order_refund_info", "insert")
               .select("seq", data_int("id").alias("id"), data_int("user_id").alias("user_id"),
                       data_int("order_id").alias("order_id"), data_int("sku_id").alias("sku_id"),
                       text_date_id(F.col("data")["create_time"]).alias("date_id"), F.col("data")["create_time"].alias("create_time"),
                       F.col("data")["refund_type"].alias("refund_type_code"),
                       F.col("data")["refund_reason_type"].alias("refund_reason_type_code"),
                       F.col("data")["refund_reason_txt"].alias("refund_reason_txt"),
                       data_int("refund_num").try_cast("int").alias("refund_num"),
                       data_money("refund_amount").alias("refund_amount"))
               .dropDuplicates(["seq"]))
    requested = refund_provinces(raw).groupBy("order_id").agg(F.max_by("province_id", "seq").alias("province_id"))
    return (refunds.join(requested, "order_id", "left")
            .join(code_names(dic, "refund_type_code", "refund_type_name"), "refund_type_code", "left")
            .join(code_names(dic, "refund_reason_type_code", "refund_reason_name"), "refund_reason_type_code", "left")
            .select("seq", "id", "user_id", "order_id", "sku_id", "province_id", "date_id", "create_time",
                    "refund_type_code", "refund_type_name", "refund_reason_type_code", "refund_reason_name",
                    "refund_reason_txt", "refund_num", "refund_amount"))

"""Batch jobs over a folder of input tables, one function per warehouse output.

Each job takes a session and the folder holding the tables and returns the
job's result as a DataFrame; nothing is collected. Streaming forms of the
same jobs live in ``tidemark.streaming``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import interval_join, session_join, window_join
from tidemark.operators.topn import top_n
from tidemark.operators.windows import sliding_aggregate, with_tumbling
from tidemark.plans import changes, dims, facts, journeys, logs, reconciliation, sensors, summaries, traffic
from tidemark.session import use_utc
from tidemark.sources.tables import Tables, written


def _t(spark: SparkSession, base: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base)


# --- change feed -----------------------------------------------------------

def change_events_parse(spark: SparkSession, base: str) -> DataFrame:
    return changes.parse_changes(_t(spark, base).db_changes)


def order_info_current(spark: SparkSession, base: str) -> DataFrame:
    return changes.order_info_current(_t(spark, base).db_changes)


def order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each order's total against its lines, payments and refunds."""
    return reconciliation.order_reconciliation(_t(spark, base).db_changes)


def change_map_columns(spark: SparkSession, base: str) -> DataFrame:
    return changes.change_map_columns(_t(spark, base).db_changes)


def change_old_ranked(spark: SparkSession, base: str) -> DataFrame:
    return changes.change_old_ranked(_t(spark, base).db_changes)


def order_line_amount_columns(spark: SparkSession, base: str) -> DataFrame:
    return changes.order_line_amount_columns(_t(spark, base).db_changes)


def comment_word_count(spark: SparkSession, base: str) -> DataFrame:
    return changes.comment_word_count(_t(spark, base).db_changes)


def fact_routing_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return dims.routed_facts(t.db_changes, t.route_config)


def _snapshots(tables: Tables) -> dict[str, DataFrame]:
    return {n: getattr(tables, n) for n in ("sku_info", "spu_info", "base_trademark", "base_category3", "base_province")}


def dim_routing_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return dims.dimension_rows(t.db_changes, t.route_config, _snapshots(t))


def dimension_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every dimension row, so that facts can be read with the attributes of their day."""
    t = _t(spark, base)
    return dims.dimension_history(t.db_changes, t.route_config, _snapshots(t))


def sku_enriched_dim(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return dims.sku_enriched_dim(t.sku_info, t.spu_info, t.base_category3, t.base_trademark)


def sku_sorted_listing(spark: SparkSession, base: str) -> DataFrame:
    return dims.sorted_listing(_t(spark, base).sku_info)


# --- change facts ------------------------------------------------------------

def coupon_get_facts(spark, base):
    return facts.coupon_get_facts(_t(spark, base).db_changes)


def coupon_order_facts(spark, base):
    return facts.coupon_order_facts(_t(spark, base).db_changes)


def coupon_pay_facts(spark, base):
    return facts.coupon_pay_facts(_t(spark, base).db_changes)


def favorite_add_facts(spark, base):
    return facts.favorite_add_facts(_t(spark, base).db_changes)


def comment_facts(spark, base):
    t = _t(spark, base)
    return facts.comment_facts(t.db_changes, t.base_dic)


def user_register_facts(spark, base):
    return facts.user_register_facts(_t(spark, base).db_changes)


def cart_add_facts(spark, base):
    t = _t(spark, base)
    return facts.cart_add_facts(t.db_changes, t.base_dic)


def _versions(spark, base):
    t = _t(spark, base)
    return facts.order_detail_versions(t.db_changes, t.base_dic)


def order_detail_wide(spark, base):
    return _versions(spark, base).select(*facts.WIDE_COLUMNS)


def order_detail_latest(spark, base):
    return facts.order_detail_latest(order_detail_wide(spark, base))


def order_add_facts(spark, base):
    return facts.order_add_facts(order_detail_wide(spark, base))


def order_cancel_facts(spark, base):
    return facts.order_cancel_facts(_versions(spark, base))


def order_wide_dedup(spark, base):
    return facts.order_wide_dedup(_versions(spark, base))


def payment_success_facts(spark, base):
    t = _t(spark, base)
    return facts.payment_success_facts(t.db_changes, order_detail_wide(spark, base), t.base_dic)


def order_refund_facts(spark, base):
    t = _t(spark, base)
    return facts.order_refund_facts(t.db_changes, t.base_dic)


def running_order_amount_by_province_user(spark, base):
    from tidemark.operators.ordering import running_totals
    from tidemark.plans.changes import data_int, data_money, table_changes
    orders = (table_changes(_t(spark, base).db_changes, "order_info", "insert")
              .select("seq", "commit_ts", data_int("id").alias("order_id"), data_int("province_id").alias("province_id"),
                      data_int("user_id").alias("user_id"), data_money("total_amount").alias("total_amount"))
              .dropDuplicates(["seq"]))
    r = running_totals(orders, ["province_id", "user_id"], ["commit_ts", "seq"],
                       {"running_amount": F.col("total_amount")}, 86_400, "running_orders")
    return r.select("seq", "order_id", "province_id", "user_id", "total_amount",
                    F.col("running_amount").cast("decimal(18,2)"), "running_orders")


def top_spenders_sliding(spark, base):
    from tidemark.functions.time import text_millis
    from tidemark.plans.changes import data_int, data_money, table_changes
    orders = (table_changes(_t(spark, base).db_changes, "order_info", "insert")
              .select("seq", data_int("user_id").alias("user_id"), data_money("total_amount").alias("amt"),
                      text_millis(F.col("data")["create_time"]).alias("t"))
              .dropDuplicates(["seq"]).where(F.col("user_id").isNotNull() & F.col("t").isNotNull()))
    w = sliding_aggregate(orders, ["user_id"], "t", 600_000, 20_000, {"s": F.sum("amt")},
                          {"spend": F.sum("s").cast("decimal(18,2)")})
    ranked = top_n(w, ["window_start"], [F.col("spend").desc_nulls_last(), F.col("user_id")], 10)
    return ranked.select(F.timestamp_millis("window_start").alias("window_start"),
                         F.timestamp_millis("window_end").alias("window_end"), "rank", "user_id", "spend")


# --- raw log -----------------------------------------------------------------

def log_parse_quarantine(spark, base):
    return logs.parse_quarantine(_t(spark, base).log_lines)


def repair_new_visitor(spark, base):
    return logs.repair_new_visitor(_t(spark, base).log_lines)


def repair_new_visitor_once(spark, base):
    return logs.repair_new_visitor_once(_t(spark, base).log_lines)


def _pages(spark, base):
    return logs.page_rows(_t(spark, base).log_lines)


def log_split_pages(spark, base):
    return _pages(spark, base)


def page_topic_records(spark, base):
    return logs.page_topic_records(_t(spark, base).log_lines)


def log_split_basic_pages(spark, base):
    return logs.split_basic_pages(_t(spark, base).log_lines)


def log_start_rows(spark, base):
    return logs.start_rows(_t(spark, base).log_lines)


def log_display_rows(spark, base):
    return logs.display_rows(_t(spark, base).log_lines)


def log_action_rows(spark, base):
    return logs.action_rows(_t(spark, base).log_lines)


def log_error_rows(spark, base):
    return logs.error_rows(_t(spark, base).log_lines)


def error_code_parity_split(spark, base):
    return traffic.error_code_parity_split(logs.error_rows(_t(spark, base).log_lines))["main"]


def log_raw_archive(spark, base):
    """Writes the archive under the checkpoint root and returns its content read back."""
    import uuid

    from tidemark.session import job_folder
    from tidemark.streaming.jobs import archive_batch, read_archive
    root = job_folder(spark, "log_raw_archive", uuid.uuid4().hex)
    raw = _t(spark, base).log_lines.dropDuplicates(["msg_id"])
    archive_batch(raw, os.path.join(root, "batch=0"))
    return read_archive(spark, root).select("bucket", "msg_id", "line")


def log_json_flatten(spark, base):
    from tidemark.operators.flatten import flatten_json
    raw = _t(spark, base).log_lines.dropDuplicates(["msg_id"])
    return flatten_json(raw, "msg_id", "line")


def log_time_columns(spark, base):
    return traffic.log_time_columns(_pages(spark, base))


def keyword_string_columns(spark, base):
    return traffic.keyword_string_columns(_pages(spark, base))


def daily_unique_visitors(spark, base):
    return traffic.daily_unique_visitors(_pages(spark, base))


def bounce_visits(spark, base):
    return traffic.bounce_visits(_pages(spark, base))


def detail_to_cart_match(spark, base):
    return traffic.detail_to_cart_match(_pages(spark, base))


def device_running_page_count(spark, base):
    return traffic.device_running_page_count(_pages(spark, base))


def device_page_trail(spark, base):
    return traffic.device_page_trail(_pages(spark, base))


def channel_view_changelog(spark, base):
    return traffic.channel_view_changelog(_pages(spark, base))


def page_views_by_page(spark, base):
    return traffic.page_views_by_page(_pages(spark, base))


def device_session_during(spark, base):
    return traffic.device_session_during(written(_pages(spark, base).select("mid", "ts", "during_time")))


def device_event_counts_sliding(spark, base):
    return traffic.device_event_counts_sliding(_pages(spark, base))


def page_rows_by_window(spark, base):
    return traffic.page_rows_by_window(_pages(spark, base))


def device_view_totals_resumable(spark, base):
    return traffic.device_view_totals(_pages(spark, base))


def late_log_rows(spark, base):
    return traffic.late_log_rows(logs.page_rows_with_arrival(_t(spark, base).log_lines))


def arrival_counts_sliding(spark, base):
    return traffic.arrival_counts_sliding(logs.parse_quarantine(_t(spark, base).log_lines))


def url_view_counts(spark, base):
    w = sliding_aggregate(_pages(spark, base), ["page_id"], "ts", 10_000, 5_000,
                          {"n": F.count(F.lit(1))}, {"view_count": F.sum("n")})
    return w.select("page_id", "view_count", "window_start", "window_end")


def top_pages_sliding(spark, base):
    r = top_n(url_view_counts(spark, base), ["window_start"], [F.col("view_count").desc(), F.col("page_id")], 5)
    return r.select("window_start", "window_end", "rank", "page_id", "view_count")


def top_pages_with_ties(spark, base):
    r = top_n(url_view_counts(spark, base), ["window_start"], [F.col("view_count").desc()], 2, ties=True)
    return r.select("window_start", "window_end", "page_id", "view_count", "rank")


def top_pages_tumbling(spark, base):
    counts = (with_tumbling(_pages(spark, base), "ts", 10_000)
              .groupBy("window_start", "window_end", "page_id").agg(F.count(F.lit(1)).alias("view_count")))
    r = top_n(counts, ["window_start"], [F.col("view_count").desc(), F.col("page_id")], 5)
    return r.select("window_start", "window_end", "rank", "page_id", "view_count")


def top_pages_with_total(spark, base):
    from pyspark.sql import Window
    counts = sliding_aggregate(_pages(spark, base), ["page_id"], "ts", 120_000, 60_000,
                               {"n": F.count(F.lit(1))}, {"view_count": F.sum("n")})
    counts = counts.withColumn("window_total", F.sum("view_count").over(Window.partitionBy("window_start")))
    r = top_n(counts, ["window_start"], [F.col("view_count").desc(), F.col("page_id")], 3)
    return r.select("window_start", "window_end", "rank", "page_id", "view_count",
                    F.col("window_total").cast("bigint"))


def top_channels_per_minute(spark, base):
    msgs = (logs.clean_messages(_t(spark, base).log_lines).select("msg_id", "ch", "ts")
            .dropDuplicates(["msg_id"]).where(F.col("ch").isNotNull()))
    counts = (with_tumbling(msgs, "ts", 60_000).groupBy("window_start", "window_end", "ch")
              .agg(F.count(F.lit(1)).alias("messages")))
    r = top_n(counts, ["window_start"], [F.col("messages").desc(), F.col("ch")], 3)
    return r.select(F.timestamp_millis("window_start").alias("window_start"),
                    F.timestamp_millis("window_end").alias("window_end"), "rank", "ch", "messages")


# --- display / click joins -----------------------------------------------------

def _join_inputs(spark, base):
    return traffic.page_and_clicks(_t(spark, base).log_lines)


JOIN_COLUMNS = ["window_start", "mid", "item", "left_msg_id", "left_pos", "left_ts", "right_msg_id", "right_ts"]


def _window_join(spark, base, slide=None, how="inner", size=5_000):
    left, right = _join_inputs(spark, base)
    return window_join(left, right, ["mid", "item"], "ts", 10_000 if slide else size, slide, how).select(*JOIN_COLUMNS)


def display_click_tumbling_join(spark, base):
    return _window_join(spark, base)


def display_click_tumbling_left_join(spark, base):
    return _window_join(spark, base, how="left")


def display_click_tumbling_right_join(spark, base):
    return _window_join(spark, base, how="right")


def display_click_sliding_join(spark, base):
    return _window_join(spark, base, slide=5_000)


def display_click_interval_join(spark, base):
    left, right = _join_inputs(spark, base)
    return interval_join(left, right, ["mid", "item"], "ts", -1_000, 1_000).select(*JOIN_COLUMNS[1:])


def display_click_session_join(spark, base):
    left, right = _join_inputs(spark, base)
    return session_join(written(left), written(right), ["mid", "item"], "ts", 5_000, traffic.DEVICE_BUCKET_MS).select(
        "session_start", *JOIN_COLUMNS[1:])


# --- summaries -----------------------------------------------------------------

def _visitor_measures(pages):
    return summaries.visitor_measure_rows(pages, traffic.daily_unique_visitors(pages), traffic.bounce_visits(pages))


def visitor_stats(spark, base):
    return summaries.visitor_stats(_visitor_measures(written(_pages(spark, base))))


def visitor_stats_on_time(spark, base):
    pages = written(logs.page_rows_with_arrival(_t(spark, base).log_lines))
    status = traffic.late_log_rows(pages).select("msg_id", "status")
    measures = _visitor_measures(pages).join(status.where(F.col("status") == "on_time"), "msg_id", "left_semi")
    return summaries.visitor_stats(measures)


def page_uv_stats(spark, base):
    return summaries.page_uv_stats(_pages(spark, base))


def login_stats(spark, base):
    return summaries.login_stats(_pages(spark, base))


def register_stats(spark, base):
    return summaries.register_stats(user_register_facts(spark, base))


def province_stats(spark, base):
    return summaries.province_stats(order_add_facts(spark, base), _t(spark, base).base_province)


def spu_order_stats(spark, base):
    t = _t(spark, base)
    return summaries.spu_order_stats(order_add_facts(spark, base), t.sku_info, t.base_category3)


def refund_stats(spark, base):
    t = _t(spark, base)
    return summaries.refund_stats(order_refund_facts(spark, base), t.sku_info, t.base_category3)


def product_stats(spark, base):
    t = _t(spark, base)
    raw_logs, dic = t.log_lines, t.base_dic
    feed = written(changes.clean_changes(t.db_changes))
    pages = logs.page_rows(raw_logs)
    clicks = pages.where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")) \
        .select(F.col("item").try_cast("bigint").alias("sku_id"), "ts")
    displays = logs.display_rows(raw_logs).where(F.col("item_type") == "sku_id") \
        .select(F.col("item").try_cast("bigint").alias("sku_id"), "ts")
    wide = written(facts.order_detail_wide(feed, dic))
    measures = summaries.product_measure_rows(
        clicks, displays, facts.favorite_add_facts(feed), facts.cart_add_facts(feed, dic),
        facts.order_add_facts(wide), facts.payment_success_facts(feed, wide, dic),
        facts.order_refund_facts(feed, dic), facts.comment_facts(feed, dic))
    return summaries.product_stats(measures, sku_enriched_dim(spark, base))


# --- sensors -----------------------------------------------------------------

def _readings(spark, base):
    return sensors.clean_readings(_t(spark, base).sensor_lines)


def sensor_readings_parse(spark, base):
    return sensors.parse_readings(_t(spark, base).sensor_lines)


def sensor_high_low_split(spark, base):
    return sensors.split_by_threshold(_readings(spark, base))["all"]


def sensor_sum_tumbling(spark, base):
    return sensors.sum_tumbling(_readings(spark, base))


def sensor_cumulative_window_sum(spark, base):
    return sensors.cumulative_window_sum(_readings(spark, base))


def sensor_top3_per_minute(spark, base):
    return sensors.top3_per_minute(_readings(spark, base))


def sensor_running_average(spark, base):
    return sensors.running_average(_readings(spark, base))


def sensor_count_window_sum(spark, base):
    return sensors.count_window_sum(_readings(spark, base))


def sensor_timer_notices(spark, base):
    return sensors.timer_notices(_readings(spark, base))


def sensor_rising_alerts(spark, base):
    return sensors.rising_alerts(_readings(spark, base))


# --- what led to an order, and who came back ------------------------------------------------------

def order_geo_enrich(spark: SparkSession, base: str) -> DataFrame:
    """New orders with the province and city of the place they were ordered from."""
    t = _t(spark, base)
    return journeys.orders_with_region(t.db_changes, t.order_places, t.geo_regions)


def order_attribution(spark: SparkSession, base: str) -> DataFrame:
    """New orders, each credited to the channel its buyer last came through."""
    t = _t(spark, base)
    return journeys.order_attribution(t.db_changes, logs.page_rows(t.log_lines))


def purchase_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Users per day who got from a visit to a payment, step by step."""
    t = _t(spark, base)
    feed = written(changes.clean_changes(t.db_changes))
    payments = facts.payment_success_facts(feed, facts.order_detail_wide(feed, t.base_dic), t.base_dic)
    return journeys.purchase_funnel(logs.page_rows(t.log_lines), facts.cart_add_facts(feed, t.base_dic), journeys.new_orders(feed), payments)


def new_visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of each day's new devices came back, by days since."""
    return journeys.new_visitor_retention(logs.clean_messages(_t(spark, base).log_lines))

"""Traffic facts and page-row analytics built on the split's page rows.

Per-device ordering (next page, running totals, sessions, recent trails) goes
through ``tidemark.operators.ordering``, which buckets each device's
timeline so a kiosk sending a tenth of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to, utc_day
from tidemark.operators.ordering import running_totals, with_next_row, with_recent_history, with_sessions
from tidemark.operators.windows import sliding_aggregate, with_tumbling
from tidemark.plans import logs

#: Bucket of a device's timeline for ordered per-device work (ms).
DEVICE_BUCKET_MS = 60_000
#: Bucket of the arrival sequence for the global watermark scan (messages).
ARRIVAL_BUCKET = 100_000



def daily_unique_visitors(pages: DataFrame) -> DataFrame:
    """Each device's first entry page per UTC day (grouped ``min_by``, no window)."""
    first = F.min_by(F.struct("msg_id", "ts", "page_id", "ar", "ch", "is_new", "vc"), F.struct("ts", "msg_id"))
    return (pages.where(F.col("last_page_id").isNull()).withColumn("date_id", utc_day(F.col("ts")))
            .groupBy("mid", "date_id").agg(first.alias("f"))
            .select("mid", "date_id", "f.msg_id", "f.ts", "f.page_id", "f.ar", "f.ch", "f.is_new", "f.vc"))


def _with_next(pages: DataFrame, carry=("page_id", "last_page_id")) -> DataFrame:
    return with_next_row(pages, ["mid"], ["ts", "msg_id"], list(carry), DEVICE_BUCKET_MS)


def bounce_visits(pages: DataFrame, within: int = 10_000) -> DataFrame:
    """Entries followed by another entry, or by nothing within ``within`` ms."""
    n = _with_next(pages.select("msg_id", "mid", "ts", "page_id", "last_page_id", "ar", "ch", "is_new", "vc"))
    bounce = (F.col("next_ts").isNull() | (F.col("next_ts") >= F.col("ts") + within)
              | (F.col("next_msg_id").isNotNull() & F.col("next_last_page_id").isNull()))
    return n.where(F.col("last_page_id").isNull() & bounce).select("msg_id", "mid", "ts", "page_id", "ar", "ch", "is_new", "vc")


def detail_to_cart_match(pages: DataFrame, within: int = 10_000) -> DataFrame:
    """Detail views whose next page is the cart within ``within`` ms, and those that timed out."""
    n = _with_next(pages.select("msg_id", "mid", "ts", "page_id", "last_page_id"))
    matched = (F.col("next_msg_id").isNotNull() & (F.col("next_page_id") == "cart")
               & (F.col("next_ts") < F.col("ts") + within))
    timed_out = F.col("next_msg_id").isNull() | (F.col("next_ts") >= F.col("ts") + within)
    outcome = F.when(matched, "matched").when(timed_out, "timed_out")
    return (n.where(F.col("page_id") == "good_detail").withColumn("outcome", outcome)
            .where(F.col("outcome").isNotNull())
            .select("msg_id", "mid", "ts", "outcome",
                    F.when(F.col("outcome") == "matched", F.col("next_msg_id")).alias("next_msg_id")))


def device_running_page_count(pages: DataFrame) -> DataFrame:
    r = running_totals(pages.select("msg_id", "mid", "ts", "during_time"), ["mid"], ["ts", "msg_id"],
                       {"running_during": F.coalesce("during_time", F.lit(0))}, DEVICE_BUCKET_MS)
    return r.select("msg_id", "mid", "ts", "running_count", F.col("running_during").cast("bigint"))


def device_page_trail(pages: DataFrame, horizon: int = 4_000) -> DataFrame:
    """Page ids of the device seen in the last ``horizon`` ms, oldest first."""
    h = with_recent_history(pages.select("msg_id", "mid", "ts", "page_id"), ["mid"], "ts", "msg_id",
                            horizon, ["page_id"], DEVICE_BUCKET_MS, "_h")
    ids = F.transform("_h", lambda e: e["page_id"])
    return h.select("msg_id", "mid", "ts", F.array_join(ids, ",").alias("trail"),
                    F.size("_h").cast("int").alias("trail_len"))


def channel_view_changelog(pages: DataFrame) -> DataFrame:
    """Per-channel view counts as +I / -U / +U changes in msg_id order."""
    r = running_totals(pages.select("msg_id", "ch"), ["ch"], ["msg_id"], {}, ARRIVAL_BUCKET, "n")
    changes = F.when(F.col("n") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("n").alias("page_views")))) \
        .otherwise(F.array(F.struct(F.lit("-U").alias("op"), (F.col("n") - 1).alias("page_views")),
                           F.struct(F.lit("+U").alias("op"), F.col("n").alias("page_views"))))
    return r.select("msg_id", "ch", F.explode(changes).alias("c")).select("msg_id", "c.op", "ch", "c.page_views")


def page_views_by_page(pages: DataFrame) -> DataFrame:
    return (pages.where(F.col("page_id").isNotNull()).groupBy("ch", "page_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count("item").alias("rows_with_item"),
                 F.sum("during_time").alias("during_sum")))


def device_session_during(pages: DataFrame, gap: int = 5_000) -> DataFrame:
    s = with_sessions(pages.select("mid", "ts", "during_time"), ["mid"], "ts", gap, DEVICE_BUCKET_MS)
    return (s.groupBy("mid", "session_start")
            .agg((F.max("ts") + gap).alias("session_end"), F.count(F.lit(1)).alias("page_count"),
                 F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("during_sum")))


def device_event_counts_sliding(pages: DataFrame, size: int = 30_000, slide: int = 10_000) -> DataFrame:
    w = sliding_aggregate(
        pages, ["mid"], "ts", size, slide,
        {"n": F.count(F.lit(1)), "dn": F.count("during_time"), "ds": F.sum("during_time"), "dm": F.max("during_time")},
        {"page_count": F.sum("n"), "_dn": F.sum("dn"), "_ds": F.sum("ds"), "max_during": F.max("dm")})
    return w.select("mid", "window_start", "window_end", "page_count",
                    F.when(F.col("_dn") > 0, F.col("_ds") / F.col("_dn")).alias("avg_during"), "max_during")


def page_rows_by_window(pages: DataFrame, size: int = 5_000) -> DataFrame:
    """Every page row tagged with its device's 5 s window and that window's row count."""
    w = with_tumbling(pages.select("msg_id", "mid", "page_id", "ts"), "ts", size)
    counts = w.groupBy("mid", "window_start").agg(F.count(F.lit(1)).alias("window_rows"))
    return w.join(counts, ["mid", "window_start"]).select(
        "msg_id", "mid", "page_id", "ts", "window_start", "window_end", "window_rows")


def late_log_rows(pages_with_arrival: DataFrame, size: int = 10_000, delay: int = 11_000,
                  future_ms: int = 3_600_000, reached: int | None = None) -> DataFrame:
    """Classify page rows as on time, late or from the future for a watermarked window.

    The watermark before a row is the greatest ts of earlier-arrived,
    non-future rows: an exclusive running max over msg_id, bucketed so it is
    not a single-task scan. ``reached`` is the greatest ts of rows that arrived before all of these.
    """
    p = pages_with_arrival.select("msg_id", "mid", "ts", "received_at")
    future = (F.col("ts") - F.unix_millis("received_at")) > future_ms
    p = p.withColumn("_future", future)
    r = running_totals(p, [], ["msg_id"], {}, ARRIVAL_BUCKET, None,
                       maxes={"watermark_before": F.when(~F.col("_future"), F.col("ts"))}, exclusive_max=True)
    r = r.withColumn("watermark_before", F.greatest("watermark_before", F.lit(reached).cast("bigint")))
    window_end = floor_to(F.col("ts"), size) + size
    status = (F.when(F.col("_future"), "future")
              .when(F.col("watermark_before").isNotNull() & (window_end <= F.col("watermark_before") - delay), "late")
              .otherwise("on_time"))
    return r.select("msg_id", "mid", "ts", "received_at", status.alias("status"), "watermark_before")


def log_time_columns(pages: DataFrame) -> DataFrame:
    t = F.timestamp_millis("ts")
    return pages.select(
        "msg_id", t.alias("event_time"), utc_day(F.col("ts")).alias("date_id"),
        F.date_sub(utc_day(F.col("ts")), 1).alias("prev_date_id"),
        (F.pmod(F.floor(F.col("ts") / 3_600_000), F.lit(24))).cast("int").alias("hour"),
        F.timestamp_millis(floor_to(F.col("ts"), 10_000)).alias("bucket_10s"),
        F.date_format(t, "yyyy-MM-dd HH:mm:ss").alias("ts_text"))


def keyword_string_columns(pages: DataFrame) -> DataFrame:
    kw = pages.where((F.col("page_id") == "good_list") & (F.col("item_type") == "keyword"))
    trimmed = F.trim(F.col("item"))
    return kw.select("msg_id", F.col("item").alias("keyword"), trimmed.alias("trimmed"),
                     F.upper(trimmed).alias("upper_kw"), F.lower(trimmed).alias("lower_kw"),
                     F.length(trimmed).cast("int").alias("length"), trimmed.startswith("ph").alias("starts_ph"))


def error_code_parity_split(errors: DataFrame) -> dict[str, DataFrame]:
    """Error rows routed by code parity; ``main`` keeps all, the others partition them."""
    route = (F.when(F.col("error_code").isNull(), "not_a_number")
             .when(F.pmod("error_code", F.lit(2)) == 1, "odd").otherwise("even"))
    main = errors.select("msg_id", "error_code", route.alias("route"))
    return {"main": main, **{r: main.where(F.col("route") == r) for r in ("odd", "even", "not_a_number")}}


def device_view_totals(pages: DataFrame) -> DataFrame:
    return pages.groupBy("mid").agg(F.count(F.lit(1)).alias("page_views"),
                                    F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("total_during"))


def arrival_counts_sliding(parsed: DataFrame, size: int = 30_000, slide: int = 10_000) -> DataFrame:
    """Messages per arrival-time window; ``parsed`` is one row per message with its status."""
    p = parsed.select(F.unix_millis("received_at").alias("_arr"), "status")
    w = sliding_aggregate(p, [], "_arr", size, slide,
                          {"n": F.count(F.lit(1)), "d": F.count_if(F.col("status") == "dirty")},
                          {"messages": F.sum("n"), "dirty": F.sum("d")})
    return w.select(F.timestamp_millis("window_start").alias("window_start"),
                    F.timestamp_millis("window_end").alias("window_end"), "messages", "dirty")


def page_and_clicks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Left and right inputs of the display/click joins: SKU displays and SKU detail views."""
    displays = (logs.display_rows(raw).where(F.col("item_type") == "sku_id")
                .select("mid", "item", F.col("msg_id"), F.col("pos"), "ts"))
    clicks = (logs.page_rows(raw).where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"))
              .select("mid", "item", "msg_id", "ts"))
    return displays, clicks

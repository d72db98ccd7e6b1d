"""The raw behaviour-log job: parse, quarantine, repair and split.

Redelivered copies share a ``msg_id`` and are identical, so every output is
projected to its own columns first and de-duplicated on ``msg_id`` last: the
shuffle then moves only the columns the output needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import integer_text, is_text, object_elements, object_members, only_object, parse_log
from tidemark.functions.time import floor_to, utc_day

#: The last millisecond of the year 9999.
MAX_MILLIS = 253_402_300_799_999

COMMON_FIELDS = ("mid", "uid", "is_new", "ar", "ch", "vc")


def log_messages(raw: DataFrame) -> DataFrame:
    """Every raw message with its parse; copies are not yet removed.

    A message is clean when it is a JSON object whose ``common`` is an object
    with a non-empty ``mid`` and whose ``ts`` is an integer that names a time up to the year 9999.
    """
    # exploding a one-element array keeps the parse and the test in plan nodes of their own, so
    # the optimizer cannot copy them into every field that reads them
    parsed = F.explode(F.array(parse_log(F.col("line"))))
    df = (raw.select("msg_id", "received_at", F.col("line").alias("raw"), parsed.alias("parsed"))
          .withColumn("j", only_object(F.col("parsed"))))
    mid = F.col("j.common")["mid"]
    clean = ((F.length(mid) > 0) & is_text(mid, F.col("raw"), "$.common.mid") & F.col("j.ts").between(-MAX_MILLIS, MAX_MILLIS))
    df = df.select("msg_id", "received_at", "raw", F.explode(F.array(F.when(clean, F.col("j")))).alias("j"))
    is_clean = F.col("j").isNotNull()
    kind = (F.when(F.col("j.start").isNotNull(), "start")
            .when(F.col("j.page").isNotNull(), "page").otherwise("other"))
    return df.select(
        "msg_id", "received_at",
        F.when(is_clean, "clean").otherwise("dirty").alias("status"),
        *[F.col("j.common")[name].alias(name) for name in COMMON_FIELDS],
        F.col("j.ts").alias("ts"),
        F.when(is_clean, kind).alias("kind"),
        F.when(is_clean, F.col("j.err").isNotNull()).alias("has_err"),
        object_members(F.col("j.start")).alias("start"),
        F.col("j.page").alias("page"),
        object_members(F.col("j.err")).alias("err"),
        object_elements(F.col("j.displays")).alias("displays"),
        object_elements(F.col("j.actions")).alias("actions"),
        "raw",
    )


def clean_messages(raw: DataFrame) -> DataFrame:
    return log_messages(raw).where(F.col("status") == "clean")


def parse_quarantine(raw: DataFrame) -> DataFrame:
    """Typed message rows, clean and dirty, one per ``msg_id``."""
    return (log_messages(raw)
            .select("msg_id", "received_at", "status", *COMMON_FIELDS,
                    F.timestamp_millis("ts").alias("event_time"), "kind", "has_err", "raw")
            .dropDuplicates(["msg_id"]))


def dirty_messages(raw: DataFrame) -> DataFrame:
    """The quarantine output: unparsable messages, unchanged."""
    return (log_messages(raw).where(F.col("status") == "dirty")
            .select("msg_id", "received_at", F.col("raw").alias("line"))
            .dropDuplicates(["msg_id"]))


# ---------------------------------------------------------------------------
# New-visitor repair. Both rules need a device's first row. Message rows are
# never joined on the device alone, as one busy device would then fill a task:
# they meet their device's answer per minute of its timeline, or row by row.
# ---------------------------------------------------------------------------

#: Length of one part of a device's timeline (ms).
PART_MS = 60_000


def _with_part(clean: DataFrame) -> DataFrame:
    return clean.withColumn("_part", floor_to(F.col("ts"), PART_MS))


def first_visit_day(first: F.Column) -> F.Column:
    """The first-visit day that a device's first row fixes: its own day if it claims to be new, else the day before."""
    return F.when(first["is_new"] == "1", utc_day(first["ts"])).otherwise(F.date_sub(utc_day(first["ts"]), 1))


def first_visit_days(clean: DataFrame) -> DataFrame:
    """Per device, the first-visit day fixed by its first row in (ts, msg_id) order."""
    first = F.min(F.struct("ts", "msg_id", "is_new")).alias("first")
    return clean.groupBy("mid").agg(first).select("mid", first_visit_day(F.col("first")).alias("first_day"))


def _repair_by_part(clean: DataFrame, parts: DataFrame, how: str = "inner") -> DataFrame:
    """Adds ``is_new_fixed`` from the first-visit day of each (device, part): '1' only on that day."""
    fixed = (F.when(F.col("is_new") == "1",
                    F.when(utc_day(F.col("ts")) == F.col("first_day"), "1").otherwise("0"))
             .otherwise(F.col("is_new")))
    return _with_part(clean).join(parts, ["mid", "_part"], how).withColumn("is_new_fixed", fixed).drop("first_day", "_part")


def apply_first_visit_days(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Adds ``is_new_fixed``, given each device's first-visit day."""
    return _repair_by_part(clean, _with_part(clean).select("mid", "_part").distinct().join(days, "mid"))


def with_repaired_new_flag(clean: DataFrame) -> DataFrame:
    """Adds ``is_new_fixed``: '1' only on the first-visit day that the device's first row fixes."""
    parts = _with_part(clean).groupBy("mid", "_part").agg(F.min(F.struct("ts", "msg_id", "is_new")).alias("first"))
    first = F.min("first").over(Window.partitionBy("mid"))
    days = parts.withColumn("first", first).select("mid", "_part", first_visit_day(F.col("first")).alias("first_day"))
    # every part has its one day, so a left join gives the same rows, and Spark leaves it out for readers without the flag
    return _repair_by_part(clean, days, "left")


def with_repaired_new_flag_once(clean: DataFrame) -> DataFrame:
    """Adds ``is_new_fixed``: only the device's first row claiming '1' keeps it."""
    claims = (clean.where(F.col("is_new") == "1").groupBy("mid")
              .agg(F.min(F.struct("ts", "msg_id")).alias("c"))
              .select("mid", "c.ts", "c.msg_id", F.lit(True).alias("_first_claim")))
    fixed = (F.when(F.col("is_new") == "1", F.when(F.col("_first_claim"), "1").otherwise("0"))
             .otherwise(F.col("is_new")))
    return (clean.join(claims, ["mid", "ts", "msg_id"], "left").withColumn("is_new_fixed", fixed).drop("_first_claim"))


def repair_new_visitor(raw: DataFrame) -> DataFrame:
    clean = clean_messages(raw).select("msg_id", "mid", "ts", "is_new")
    return (with_repaired_new_flag(clean)
            .select("msg_id", "mid", "ts", "is_new", "is_new_fixed").dropDuplicates(["msg_id"]))


def repair_new_visitor_once(raw: DataFrame) -> DataFrame:
    clean = clean_messages(raw).select("msg_id", "mid", "ts", "is_new")
    return (with_repaired_new_flag_once(clean)
            .select("msg_id", "mid", "ts", "is_new", "is_new_fixed").dropDuplicates(["msg_id"]))


# ---------------------------------------------------------------------------
# The split. Page rows are messages without a start whose page has a
# non-empty page_id; errors are reported from start and page rows alike.
# ---------------------------------------------------------------------------

def is_page_row() -> F.Column:
    return (F.col("kind") != "start") & F.col("page").isNotNull() & (F.length(F.col("page")["page_id"]) > 0)


def repaired_messages(raw: DataFrame) -> DataFrame:
    """Clean messages with the repaired new-visitor flag replacing ``is_new``."""
    clean = clean_messages(raw)
    return with_repaired_new_flag(clean).withColumn("is_new", F.col("is_new_fixed")).drop("is_new_fixed")


def page_columns(msgs: DataFrame, *extra: str) -> DataFrame:
    page = F.col("page")
    return msgs.where(is_page_row()).select(*extra,
        "msg_id", "mid", "uid", "ar", "ch", "vc", "is_new",
        page["page_id"].alias("page_id"), page["last_page_id"].alias("last_page_id"),
        page["item"].alias("item"), page["item_type"].alias("item_type"),
        page["source_type"].alias("source_type"),
        integer_text(page["during_time"]).alias("during_time"), "ts",
    )


def page_rows(raw: DataFrame) -> DataFrame:
    """The page output of the split, one row per message."""
    return page_columns(repaired_messages(raw)).dropDuplicates(["msg_id"])


def page_rows_with_arrival(raw: DataFrame) -> DataFrame:
    """Page rows plus their arrival time, for jobs that replay arrival order."""
    return page_columns(repaired_messages(raw), "received_at").dropDuplicates(["msg_id"])


def start_columns(msgs: DataFrame) -> DataFrame:
    s = F.col("start")
    return (msgs.where(F.col("start").isNotNull() & (F.size("start") > 0))
            .select("msg_id", "mid", "uid", "ar", "ch", "vc", "is_new",
                    s["entry"].alias("entry"),
                    *[integer_text(s[c]).alias(c) for c in ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")],
                    "ts"))


def start_rows(raw: DataFrame) -> DataFrame:
    return start_columns(repaired_messages(raw)).dropDuplicates(["msg_id"])


def display_columns(clean: DataFrame) -> DataFrame:
    d = F.col("d")
    return (clean.where(is_page_row())
            .select("msg_id", "mid", F.col("page")["page_id"].alias("page_id"), "ts",
                    F.posexplode("displays").alias("p", "d"))
            .where(d.isNotNull())
            .select("msg_id", (F.col("p") + 1).cast("int").alias("pos"), "mid", "page_id", "ts",
                    d["item"].alias("item"), d["item_type"].alias("item_type"),
                    d["display_type"].alias("display_type"),
                    integer_text(d["order"]).alias("display_order"), integer_text(d["pos_id"]).alias("pos_id")))


def display_rows(raw: DataFrame) -> DataFrame:
    """One row per display of a page row, with its 1-based array position."""
    return display_columns(clean_messages(raw)).dropDuplicates(["msg_id", "pos"])


def action_columns(clean: DataFrame) -> DataFrame:
    a = F.col("a")
    return (clean.where(is_page_row())
            .select("msg_id", "mid", F.col("page")["page_id"].alias("page_id"), "ts",
                    F.posexplode("actions").alias("p", "a"))
            .where(a.isNotNull())
            .select("msg_id", (F.col("p") + 1).cast("int").alias("pos"), "mid", "page_id",
                    a["action_id"].alias("action_id"), a["item"].alias("item"),
                    a["item_type"].alias("item_type"), "ts"))


def action_rows(raw: DataFrame) -> DataFrame:
    """One row per action of a page row; the page's ts replaces the action's own."""
    return action_columns(clean_messages(raw)).dropDuplicates(["msg_id", "pos"])


def error_columns(clean: DataFrame) -> DataFrame:
    e = F.col("err")
    return (clean.where(F.col("has_err"))
            .select("msg_id", "kind", "mid", integer_text(e["error_code"]).alias("error_code"),
                    e["msg"].alias("msg"), "ts"))


def error_rows(raw: DataFrame) -> DataFrame:
    return error_columns(clean_messages(raw)).dropDuplicates(["msg_id"])


def page_topic_records(raw: DataFrame) -> DataFrame:
    """Page records as written to the page topic.

    The original object loses its ``displays`` and ``actions`` members and gets
    the repaired ``common.is_new``; every other member keeps its JSON value.
    """
    pages = page_rows(raw).select("msg_id", "mid", "is_new")
    originals = raw.select("msg_id", "line").dropDuplicates(["msg_id"])
    members = F.explode(F.array(F.from_json(F.col("line"), "map<string,variant>")))  # parsed once, and for page rows only
    common = F.try_variant_get(F.col("m")["common"], "$", "map<string,variant>")
    new_common = F.when(
        F.col("is_new").isNull(), F.col("m")["common"]
    ).otherwise(F.parse_json(F.to_json(F.map_concat(
        F.map_filter(common, lambda k, v: k != "is_new"),
        F.create_map(F.lit("is_new"), F.col("is_new").cast("variant"))))))
    record = F.to_json(F.map_concat(
        F.map_filter("m", lambda k, v: ~k.isin("displays", "actions", "common")),
        F.create_map(F.lit("common"), new_common)))
    return pages.join(originals, "msg_id").select("msg_id", "mid", "is_new", members.alias("m")).select("msg_id", "mid", record.alias("record"))


def split_basic_pages(raw: DataFrame) -> DataFrame:
    """The three-output split's page rows: arrays kept, ``is_new`` as sent."""
    msgs = clean_messages(raw)
    no_start = F.col("start").isNull() | (F.size("start") == 0)
    has_page = F.col("page").isNotNull() & (F.length(F.col("page")["page_id"]) > 0)
    items = F.transform(F.filter(F.coalesce("displays", F.array()), lambda e: e.isNotNull()), lambda e: e["item"])
    actions = F.transform(F.filter(F.coalesce("actions", F.array()), lambda e: e.isNotNull()), lambda e: e["action_id"])
    return (msgs.where(no_start & has_page)
            .select("msg_id", "mid", "is_new", F.col("page")["page_id"].alias("page_id"),
                    F.col("page")["item"].alias("item"), F.col("page")["item_type"].alias("item_type"),
                    items.cast("array<string>").alias("display_items"),
                    actions.cast("array<string>").alias("action_ids"), "ts")
            .dropDuplicates(["msg_id"]))


def split_logs(raw: DataFrame) -> dict[str, DataFrame]:
    """All outputs of the raw-log job, by name."""
    return {
        "page": page_rows(raw),
        "start": start_rows(raw),
        "display": display_rows(raw),
        "action": action_rows(raw),
        "error": error_rows(raw),
        "dirty": dirty_messages(raw),
    }

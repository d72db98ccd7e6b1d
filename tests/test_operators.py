"""Operators on small rows built here, compared with direct computations.

Bucket sizes are tiny so that sessions, next rows, running totals and
recent-history windows cross many bucket boundaries.
"""

from __future__ import annotations

import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import as_rows, expect_rows
from tidemark.operators.flatten import flatten_json
from tidemark.operators.joins import interval_join, session_join, window_join
from tidemark.operators.ordering import running_totals, with_next_row, with_recent_history, with_sessions
from tidemark.operators.patterns import rising_value_alerts
from tidemark.plans import sensors


def _events(spark, n=400, keys=("a", "b", None), seed=7):
    rnd = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        t += rnd.choice([0, 1, 2, 3, 7, 15, 40])
        rows.append((rnd.choice(keys), t, i, rnd.choice([None, 1, 2, 5])))
    return rows, spark.createDataFrame(rows, "k string, ts bigint, id bigint, x bigint")


def _grouped(rows):
    g = defaultdict(list)
    for r in rows:
        g[r[0]].append(r)
    for v in g.values():
        v.sort(key=lambda r: (r[1], r[2]))
    return g


def test_next_row_across_buckets(spark):
    rows, df = _events(spark)
    got = as_rows(with_next_row(df, ["k"], ["ts", "id"], ["x"], bucket_size=10).select("id", "next_id", "next_x"))
    exp = []
    for v in _grouped(rows).values():
        for i, r in enumerate(v):
            n = v[i + 1] if i + 1 < len(v) else None
            exp.append((r[2], n[2] if n else None, n[3] if n else None))
    assert got == expect_rows(exp)


def test_running_totals_across_buckets(spark):
    rows, df = _events(spark)
    r = running_totals(df, ["k"], ["ts", "id"], {"s": F.coalesce("x", F.lit(0))}, bucket_size=10,
                       maxes={"m": F.col("x")}, exclusive_max=True)
    got = as_rows(r.select("id", "running_count", "s", "m"))
    exp = []
    for v in _grouped(rows).values():
        s, m = 0, None
        for i, row in enumerate(v, 1):
            s += row[3] or 0
            exp.append((row[2], i, s, m))
            if row[3] is not None:
                m = row[3] if m is None else max(m, row[3])
    assert got == expect_rows(exp)


def test_sessions_across_buckets(spark):
    rows, df = _events(spark, n=600)
    got = as_rows(with_sessions(df, ["k"], "ts", gap=5, bucket_size=8).select("id", "session_start"))
    exp = []
    for v in _grouped(rows).values():
        start = prev = None
        for r in v:
            if prev is None or r[1] - prev > 5:
                start = r[1]
            exp.append((r[2], start))
            prev = r[1]
    assert got == expect_rows(exp)


def test_recent_history_across_buckets(spark):
    rows, df = _events(spark)
    h = with_recent_history(df, ["k"], "ts", "id", horizon=6, values=["x"], bucket_size=10, name="h")
    got = as_rows(h.select("id", F.transform("h", lambda e: e["tb"]).alias("ids")))
    exp = []
    for v in _grouped(rows).values():
        for i, r in enumerate(v):
            exp.append((r[2], [q[2] for q in v[: i + 1] if q[1] > r[1] - 6]))
    assert got == expect_rows(exp)


def test_interval_join_bounds(spark):
    left = spark.createDataFrame([("m", "1", 1, 10_000)], "mid string, item string, msg_id bigint, ts bigint")
    right = spark.createDataFrame([("m", "1", 10, 9_000), ("m", "1", 11, 10_999), ("m", "1", 12, 11_000),
                                   ("m", "1", 13, 8_999), ("m", "2", 14, 10_000)],
                                  "mid string, item string, msg_id bigint, ts bigint")
    got = as_rows(interval_join(left, right, ["mid", "item"], "ts", -1000, 1000).select("right_msg_id"))
    assert got == [(10,), (11,)]


def test_rising_alert_example(spark):
    df = spark.createDataFrame([("s", 0, 1, 20.0), ("s", 4000, 2, 20.0), ("s", 8000, 3, 21.0), ("s", 12000, 4, 19.0)],
                               "sensor_id string, ts bigint, line_no bigint, temperature double")
    got = as_rows(rising_value_alerts(df, "sensor_id", "ts", "line_no", "temperature", 10_000, 3_000))
    assert got == [("s", 0, 10_000)]


def test_rising_alert_fall_at_due_time_cancels(spark):
    df = spark.createDataFrame([("s", 0, 1, 5.0), ("s", 10_000, 2, 4.0), ("s", 20_000, 3, 6.0)],
                               "sensor_id string, ts bigint, line_no bigint, temperature double")
    got = as_rows(rising_value_alerts(df, "sensor_id", "ts", "line_no", "temperature", 10_000, 7_000))
    assert got == [("s", 20_000, 30_000)]


def test_flatten_round_trip(spark):
    # made-up documents for the test, including an unparsable one
    docs = [(1, '{"a":{"b":[1,{"c":"x"}]},"d":null,"e":[]}'), (2, "not json"), (3, '{"a":{"b":{}}}')]
    df = spark.createDataFrame(docs, "id bigint, doc string")
    got = as_rows(flatten_json(df, "id", "doc"))
    assert got == expect_rows([
        (1, "$.a.b[0]", "b", "1"), (1, "$.a.b[1].c", "c", '"x"'), (1, "$.d", "d", "null"), (1, "$.e", "e", "[]"),
        (3, "$.a.b", "b", "{}"),
    ])
    assert json.loads('{"a":{"b":[1,{"c":"x"}]},"d":null,"e":[]}')["a"]["b"][1]["c"] == "x"


def test_upsert_stream_read_back(spark):
    from tidemark.sources.sinks import read_upsert, upsert_records
    rows = spark.createDataFrame([(1, "a", 1, False), (1, "b", 2, False), (2, "c", 3, False), (2, "c", 4, True)],
                                 "id bigint, v string, seq bigint, gone boolean")
    rec = upsert_records(rows, ["id"], "seq", deleted="gone")
    got = as_rows(read_upsert(rec, "id bigint, v string, seq bigint, gone boolean").select("id", "v"))
    assert got == [(1, "b")]


def test_flatten_reaches_every_depth(spark):
    # made-up document, 20 levels deep, with brackets inside a text
    doc = '{"a":' * 20 + '"[{\\"[["' + "}" * 20
    rows = flatten_json(spark.createDataFrame([(1, doc)], "id long, doc string"), "id", "doc").collect()
    assert [(r["path"], r["leaf"]) for r in rows] == [("$" + ".a" * 20, "a")]


def test_log_messages_with_unexpected_values(spark):
    # made-up log lines
    from tidemark.plans import logs
    head = '{"common":{"mid":"m"},"ts":%s'
    lines = [head % "1,\"page\":{\"page_id\":\"p\"},\"displays\":[5,{\"item\":\"7\"}]}", head % "1,\"err\":\"text\"}", head % "1,\"start\":\"text\"}",
             head % "9000000000000000000}", "{'common':{'mid':'m'},'ts':1}"]
    raw = spark.createDataFrame(list(enumerate(lines)), "msg_id long, line string").selectExpr("msg_id", "current_timestamp() received_at", "line")
    rows = {r["msg_id"]: r for r in logs.parse_quarantine(raw).collect()}
    assert [rows[i]["status"] for i in range(5)] == ["clean", "clean", "clean", "dirty", "dirty"]
    assert rows[1]["has_err"] and rows[2]["kind"] == "start"
    assert [r["item"] for r in logs.display_columns(logs.clean_messages(raw)).collect()] == ["7"]


def test_missing_join_keys_have_no_partner(spark):
    left = spark.createDataFrame([("a", None, 1_000), ("a", "x", 1_000)], "mid string, item string, ts long")
    assert [r["item"] for r in window_join(left, left, ["mid", "item"], "ts", 5_000).collect()] == ["x"]
    assert [r["item"] for r in interval_join(left, left, ["mid", "item"], "ts", -1_000, 1_000).collect()] == ["x"]
    assert window_join(left, left, ["mid", "item"], "ts", 5_000, how="left").count() == 2


def test_cumulative_window_sum(spark):
    readings = [("s", at * 300_000, float(at)) for at in range(9)] + [("t", 1_000, 2.0), ("t", 1_001, 3.0)]
    rows = sensors.cumulative_window_sum(spark.createDataFrame(readings, "sensor_id string, ts long, temperature double")).collect()
    got = {(r["sensor_id"], r["window_start"]): r["cumulative_sum"] for r in rows}
    assert got == {("s", at * 300_000): at * (at + 1) / 2 for at in range(9)} | {("t", 0): 5.0}


def test_long_sessions_are_paired_block_by_block(spark):
    rng = random.Random(5)
    sides = [[(rng.choice(["a", "b", None]), rng.randrange(200), i) for i in range(80)] for _ in range(2)]
    left, right = (spark.createDataFrame(rows, "k string, ts long, id long") for rows in sides)
    session = {}
    for key in "ab":
        times = sorted({t for rows in sides for k, t, _ in rows if k == key})
        for before, t in zip([None, *times], times):
            session[key, t] = session[key, before] if before is not None and t - before <= 5 else t
    expected = [(session[k, t], k, t, i, u, j) for k, t, i in sides[0] for m, u, j in sides[1]
                if k and k == m and session[k, t] == session[k, u]]
    assert any(u - t > 20 for _, _, t, _, u, _ in expected)
    for bucket in (7, 1000):
        assert as_rows(session_join(left, right, ["k"], "ts", 5, bucket)) == expect_rows(expected)

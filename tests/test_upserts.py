"""Upsert streams hold, after each day of arrivals, what plain Python computes from all messages so far."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.test_streaming import _move_in, _parts
from tidemark.streaming import upserts


def _expected(base: str) -> dict:
    """(output, key) to source and value, the greatest source counting."""
    rows = [("log_parse_quarantine", r[0], r[0], r[-1]) for r in brute.log_parse_quarantine(base) if r[2] == "dirty"]
    rows += [("page_topic_records", r["msg_id"], r["msg_id"], r["is_new"]) for r in brute.page_rows(base)]
    rows += [("order_detail_latest", r[0], r[1], r[8]) for r in brute.order_detail_latest(base)]
    rows += [("order_refund_facts", r[1], r[0], r[5]) for r in brute.order_refund_facts(base)]

    def single(output, table, change, wanted=lambda d, o: True):
        return [(output, brute.integer(m["data"].get("id")), m["seq"], None) for m in brute.clean_changes(base, table, change) if wanted(m["data"], m["old"] or {})]
    rows += single("comment_facts", "comment_info", "insert") + single("coupon_get_facts", "coupon_use", "insert")
    rows += single("coupon_order_facts", "coupon_use", "update", lambda d, o: "using_time" in o)
    rows += single("coupon_pay_facts", "coupon_use", "update", lambda d, o: "used_time" in o)
    rows += single("favorite_add_facts", "favor_info", "insert") + single("user_register_facts", "user_info", "insert")
    rows += single("favorite_add_facts", "favor_info", "update", lambda d, o: o.get("is_cancel") == "1" and d.get("is_cancel") == "0")
    found = {}
    for output, key, source, value in rows:
        if key is not None and source >= found.get((output, str(key)), (-1,))[0]:
            found[output, str(key)] = (source, None if value is None else str(value))
    return found


def test_every_day_equals_the_batch_result(spark, odd):
    changes = upserts.daily_output_changes(spark, odd).collect()
    state, cuts = {}, sorted({r["cut"] for r in changes})
    for cut in cuts:
        for r in changes:
            if r["cut"] == cut:
                new = (r["source_id"], r["value"])
                assert state.get((r["output"], r["record_key"])) != new  # only what differs is written
                state[r["output"], r["record_key"]] = new
        if cut in cuts[1::3]:
            folder = tempfile.mkdtemp(prefix="cut-")
            end = dt.datetime.combine(cut + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
            for name in ("log_lines", "db_changes", "base_dic"):
                table = pq.read_table(f"{odd}/{name}.parquet")
                if name != "base_dic":
                    table = table.filter(pc.less(table["received_at"], pa.scalar(end, table["received_at"].type)))
                pq.write_table(table, f"{folder}/{name}.parquet")
            assert state == _expected(folder)
    assert state == _expected(odd)


def test_days_share_one_parse_of_each_feed(spark, monkeypatch):
    """Messages made up for the test: a late one moves a device's first day, and an order changes its status."""
    days = [dt.datetime(2024, 3, d, 12, tzinfo=dt.timezone.utc) for d in (4, 5, 6)]

    def page(day):
        return json.dumps({"common": {"mid": "m", "is_new": "1"}, "page": {"page_id": "home"}, "ts": int(day.timestamp() * 1000)})

    def change(table, kind, **data):
        return json.dumps({"table": table, "type": kind, "data": data, "old": {"order_status": "1001"} if kind == "update" else None})
    paid = change("order_info", "update", id=7, order_status="1002")
    folder = tempfile.mkdtemp(prefix="days-")
    tables = {"log_lines": ("msg_id", [(1, days[0], page(days[0])), (2, days[1], "{"), (3, days[2], page(days[0] - dt.timedelta(days=1)))]),
              "db_changes": ("seq", [(1, days[0], change("order_detail", "insert", id=5, order_id=7, source_type="2401")),
                                     (2, days[0], change("order_info", "insert", id=7, order_status="1001")), (3, days[1], paid), (3, days[2], paid)])}
    for name, (id_col, rows) in tables.items():
        spark.createDataFrame(rows, f"{id_col} bigint, received_at timestamp, line string").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("2401", "search")], "dic_code string, dic_name string").write.parquet(f"{folder}/base_dic.parquet")
    parses = []
    for module, name in ((upserts.logs, "log_messages"), (upserts.changes, "change_records")):
        monkeypatch.setattr(module, name, lambda raw, name=name, parse=getattr(module, name): parses.append(name) or parse(raw))
    update, dirty_scans = upserts.LogOutputs.update, []

    def watched(outputs, messages, batch):
        dirty_scans.append(messages.where("status = 'dirty'")._jdf.queryExecution().executedPlan().toString())
        return update(outputs, messages, batch)
    monkeypatch.setattr(upserts.LogOutputs, "update", watched)

    found = {(r["cut"].day, *r[1:]) for r in upserts.daily_output_changes(spark, folder).collect()}
    assert found == {(4, "page_topic_records", "1", 1, "1"), (5, "log_parse_quarantine", "2", 2, "{"),
                     (6, "page_topic_records", "3", 3, "1"), (6, "page_topic_records", "1", 1, "0"),
                     (4, "order_detail_latest", "5", 2, "1001"), (5, "order_detail_latest", "5", 3, "1002")}
    assert sorted(parses) == ["change_records", "log_messages"]
    assert len(dirty_scans) == 3 and all(re.search(r"PartitionFilters: \[[^\]]*status", s) for s in dirty_scans)  # clean rows aren't read for the quarantine


def test_stream_restarts_and_replays_without_change(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-upserts-")
    parts = _parts(spark, odd, "db_changes", "seq", 3, os.path.join(work, "staged"))
    source, out, ck = (os.path.join(work, n) for n in ("in", "out", "ck"))
    codes = spark.read.parquet(f"{odd}/base_dic.parquet")
    _move_in(parts[:2], source)
    upserts.change_outputs_stream(spark, source, codes, out, ck, max_files=1).awaitTermination()
    _move_in(parts[2:], source)
    upserts.change_outputs_stream(spark, source, codes, out, ck, max_files=1).awaitTermination()
    outputs = upserts.ChangeOutputs(spark, out, codes)

    def held():
        rows = outputs.records.current().collect()
        return {(r["output"], r["record_key"]): (r["source_id"], r["value"]) for r in rows}
    first = held()
    assert first == {k: v for k, v in _expected(odd).items() if k[0] not in ("log_parse_quarantine", "page_topic_records")}
    outputs.apply(spark.read.parquet(parts[2]), 2)
    assert held() == first


@pytest.mark.parametrize("every", [2, 3])
def test_snapshots_keep_the_current_rows(spark, monkeypatch, every):
    monkeypatch.setattr(upserts, "SNAPSHOT_BATCHES", every)
    table = upserts.UpsertTable(spark, tempfile.mkdtemp(prefix="upserts-"), "t", "k bigint, seq bigint, v string", ["k"], "seq")
    state = {}
    for batch in range(8):
        rows = [(k, batch - (k == 2) * 5, f"{batch}") for k in range(batch % 3, 4)] + [(None, 1, "x")]
        table.upsert(batch, spark.createDataFrame(rows, table.schema))
        for k, seq, v in rows[:-1]:
            if seq >= state.get(k, (-99,))[0]:
                state[k] = (seq, v)
        assert {r["k"]: (r["seq"], r["v"]) for r in table.current().collect()} == state
        assert {r["k"]: (r["seq"], r["v"]) for r in table.before(batch + 1).collect()} == state

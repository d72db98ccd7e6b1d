"""Values that a JSON reader would rewrite or take for text; the messages are made up for these tests."""

from __future__ import annotations

import datetime as dt

from tidemark.plans import changes, logs

NOW = dt.datetime(2024, 3, 4)


def _changes(spark, *lines):
    rows = [(i, NOW, line) for i, line in enumerate(lines)]
    return {r["seq"]: r for r in changes.parse_changes(spark.createDataFrame(rows, "seq long, received_at timestamp, line string")).collect()}


def test_numbers_keep_their_text(spark):
    line = (r'{"database":"shop","table":"t","type":"update","ts":1,"data":{"a":1.50,"b":1.5E3,"c":"x\": 2.50, \\","d":-7,'
            r'"e":": 3.50,","f":12345678.90,"g":null,"h":{"i":1}},"old":{"a":2.00}}')
    row = _changes(spark, line)[0]
    assert row["data"] == {"a": "1.50", "b": "1.5E3", "c": 'x": 2.50, \\', "d": "-7", "e": ": 3.50,", "f": "12345678.90",
                           "g": None, "h": '{"i":1}'}
    assert row["old"] == {"a": "2.00"}


def test_change_needs_text_names_and_nothing_after_the_object(spark):
    good = '{"table":"5","type":"insert","data":{"id":1}}'
    found = _changes(spark, good, good.replace('"5"', "5"), good.replace('"insert"', "true"), good + " more", good + " \n",
                     good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]", "")
    assert [found[i]["status"] for i in range(10)] == ["clean", "dirty", "dirty", "dirty", "clean", *["dirty"] * 5]


def test_log_message_needs_a_text_device_id(spark):
    good = '{"common":{"mid":"7"},"ts":1,"page":{"page_id":"home"}}'
    rows = [(i, NOW, line) for i, line in enumerate([good, good.replace('"7"', "7"), good + "x", good + good])]
    found = logs.parse_quarantine(spark.createDataFrame(rows, "msg_id long, received_at timestamp, line string")).collect()
    assert {r["msg_id"]: r["status"] for r in found} == {0: "clean", 1: "dirty", 2: "dirty", 3: "dirty"}

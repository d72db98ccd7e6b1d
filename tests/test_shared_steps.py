"""Steps that several parts of a job read are done once, and steps that nobody reads are left out."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.flatten import flatten_json
from tidemark.plans import jobs, logs
from tidemark.streaming.jobs import archive_batch, read_archive


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _messages(spark):
    return spark.createDataFrame([(1, dt.datetime(2024, 3, 4), '{"common":{"mid":"7"},"ts":1,"page":{"page_id":"home"}}')],
                                 "msg_id long, received_at timestamp, line string")  # made up for these tests


@pytest.mark.parametrize("job, feed", [
    ("display_click_session_join", "log_lines"),
    ("product_stats", "db_changes"),
    ("visitor_stats_on_time", "log_lines"),
    ("purchase_funnel_daily", "db_changes"),
    ("device_session_during", "log_lines"),
])
def test_feed_is_parsed_before_its_readers(spark, sf001, job, feed):
    assert not [f for f in getattr(jobs, job)(spark, sf001).inputFiles() if feed in f]


def test_readers_without_the_flag_skip_its_repair(spark):
    pages = logs.page_rows(_messages(spark))
    assert "Join" in _plan(pages) and "Join" not in _plan(pages.select("mid", "ts"))


def test_long_texts_are_flattened(spark):
    text = "x" * 200_000
    rows = flatten_json(spark.createDataFrame([(1, '{"a":["%s"]}' % text)], "id long, doc string"), "id", "doc").collect()
    assert [(r["path"], r["value"]) for r in rows] == [("$.a[0]", f'"{text}"')]


def test_page_records_are_parsed_after_the_join(spark):
    plan = _plan(logs.page_topic_records(_messages(spark)))
    assert plan.rindex("from_json(MapType(StringType,VariantType") < plan.index("Join")


def test_archived_records_are_parsed_once(spark, tmp_path):
    at = dt.datetime(2024, 3, 4, 5, tzinfo=dt.timezone.utc)
    lines = [(1, at, '{"a":"x\\ny"}'), (2, at, 'two\nlines "quoted"\r'), (3, at, ""), (4, at, None), (None, at, "{"), (5, at, "again"), (5, at, "again")]  # made up for the test
    archive_batch(spark.createDataFrame(lines, "msg_id long, received_at timestamp, line string"), f"{tmp_path}/batch=0")
    records = read_archive(spark, str(tmp_path))
    assert sorted(map(tuple, records.collect()), key=repr) == sorted((("2024-03-04--05", m, line) for m, _, line in lines), key=repr)
    assert _plan(records).count("from_json(") == 1

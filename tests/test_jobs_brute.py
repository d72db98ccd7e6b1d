"""Each job equals its plain-Python version on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from tests import brute
from tests.conftest import as_rows, close, expect_rows
from tidemark.plans import jobs

CHECKED = [
    "log_parse_quarantine", "repair_new_visitor", "repair_new_visitor_once", "log_split_pages",
    "log_display_rows", "log_action_rows", "log_error_rows", "log_start_rows", "daily_unique_visitors",
    "bounce_visits", "detail_to_cart_match", "device_running_page_count", "device_page_trail",
    "device_session_during", "channel_view_changelog", "late_log_rows", "url_view_counts", "top_pages_sliding",
    "top_pages_with_ties", "display_click_tumbling_join", "display_click_sliding_join",
    "display_click_interval_join", "display_click_session_join", "visitor_stats", "visitor_stats_on_time",
    "change_events_parse", "cart_add_facts", "order_detail_wide", "order_detail_latest", "order_wide_dedup",
    "payment_success_facts", "order_refund_facts", "order_info_current", "fact_routing_job", "dim_routing_job",
    "sensor_readings_parse", "sensor_count_window_sum", "sensor_running_average", "sensor_rising_alerts",
    "sensor_top3_per_minute",
]

VARIANTS = {
    "display_click_tumbling_left_join": ("display_click_tumbling_join", {"how": "left"}),
    "display_click_tumbling_right_join": ("display_click_tumbling_join", {"how": "right"}),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", CHECKED + list(VARIANTS))
def test_job_matches_plain_python(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    fn_name, kwargs = VARIANTS.get(name, (name, {}))
    expected = expect_rows(getattr(brute, fn_name)(base, **kwargs))
    got = as_rows(getattr(jobs, name)(spark, base))
    assert len(got) == len(expected)
    got_set, expected_set = set(got), set(expected)
    missing = sorted((r for r in expected if r not in got_set), key=repr)
    extra = sorted((r for r in got if r not in expected_set), key=repr)
    assert len(missing) == len(extra)
    assert all(close(a, b) for a, b in zip(missing, extra)), f"missing={missing[:3]} extra={extra[:3]}"

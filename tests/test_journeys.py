"""Places, channels and steps before an order, against searches of all rows in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests import brute
from tests.conftest import as_rows, expect_rows
from tidemark.plans import jobs


def _orders(base):
    for m in brute.clean_changes(base, "order_info", "insert"):
        d = m["data"]
        yield m["seq"], brute.integer(d.get("id")), brute.integer(d.get("user_id")), brute.money(d.get("total_amount")), brute.text_ms(d.get("create_time"))


def _region(regions, lon, lat):
    if lon is None or lat is None or lon == lat == 0:
        return None, None, None
    found = [((r["max_longitude"] - r["min_longitude"]) * (r["max_latitude"] - r["min_latitude"]), r["region_id"], r["province"], r["city"])
             for r in regions if None not in r.values() or r["city"] is None
             if (r["min_longitude"] or 0) <= lon <= (r["max_longitude"] or 0) and (r["min_latitude"] or 0) <= lat <= (r["max_latitude"] or 0)]
    return min(found, key=lambda f: f[:2])[1:] if found else (None, None, None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_places_equal_testing_every_region(spark, request, folder):
    base = request.getfixturevalue(folder)
    regions, places = brute.rows(base, "geo_regions"), defaultdict(list)
    for p in brute.rows(base, "order_places"):
        places[p["order_id"]].append((p["longitude"], p["latitude"]))
    expected = [(seq, order, user, amount, lon, lat, *_region(regions, lon, lat))
                for seq, order, user, amount, _ in _orders(base) for lon, lat in places.get(order, [(None, None)])]
    assert as_rows(jobs.order_geo_enrich(spark, base)) == expect_rows(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_attribution_equals_a_search(spark, request, folder):
    base = request.getfixturevalue(folder)
    views = defaultdict(list)
    for p in brute.page_rows(base):
        views[p["uid"]].append((p["ts"], p["msg_id"], p["mid"], p["ch"], p["page_id"]))
    expected = []
    for seq, order, user, amount, at in _orders(base):
        before = [v for v in views.get(str(user), []) if at is not None and v[0] <= at]
        ts, *view = max(before, key=lambda v: v[:2]) if before else [None] * 5
        expected.append((seq, order, user, amount, *view, ts, at - ts if before else None))
    assert as_rows(jobs.order_attribution(spark, base)) == expect_rows(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retention_equals_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    devices, cohorts = defaultdict(list), defaultdict(lambda: defaultdict(int))
    for m in brute.clean_logs(base):
        devices[m["mid"]].append((m["ts"], m["msg_id"], m["is_new"]))
    for sent in devices.values():
        ts, _, is_new = min(sent, key=lambda m: m[:2])
        if is_new == "1":
            for day in {t // 86_400_000 for t, _, _ in sent}:
                cohorts[ts // 86_400_000][day - ts // 86_400_000] += 1
    expected = [(dt.date(1970, 1, 1) + dt.timedelta(day), later, found[0], n, n / found[0]) for day, found in cohorts.items() for later, n in found.items()]
    assert any(row[1] > 0 for row in expected)
    assert as_rows(jobs.new_visitor_retention(spark, base)) == expect_rows(expected)

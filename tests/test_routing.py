"""Dimension histories and routing under a config that changes, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests import brute
from tests.conftest import as_rows, expect_rows
from tidemark.plans import jobs

SNAPSHOTS = ("sku_info", "spu_info", "base_trademark", "base_category3", "base_province")


def _text(value) -> str | None:
    return value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, dt.datetime) else None if value is None else str(value)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_equals_a_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    routes = {r["source_table"]: r for r in brute.rows(base, "route_config") if r["sink_kind"] == "dim"}
    events = [(name, (0, 0), None, {k: _text(v) for k, v in row.items()}) for name in SNAPSHOTS if name in routes for row in brute.rows(base, name)]
    for m in brute.clean_changes(base):
        r = routes.get(m["table"])
        if r and m["database"] == "shop" and m["type"] != "delete" and m["type"] in [t.strip() for t in r["change_types"].split(",")] and m["ts"] is not None:
            events.append((m["table"], (1, m["ts"], m["seq"]), m, m["data"]))
    versions = {}
    for table, _, change, data in sorted(events, key=lambda e: e[1]):
        r = routes[table]
        if data.get(r["sink_key"]) is None:
            continue
        history = versions.setdefault((r["sink_table"], data[r["sink_key"]]), [])
        row = {**(history[-1][2] if history else {}), **{k: brute.text(v) for k, v in data.items() if k in r["sink_columns"]}}
        at = change and dt.datetime.fromtimestamp(change["ts"], dt.timezone.utc)
        history.append((change and change["seq"], at, row))
    expected = [(*key, i + 1, seq, at, history[i + 1][1] if i + 1 < len(history) else None, row)
                for key, history in versions.items() for i, (seq, at, row) in enumerate(history)]
    assert as_rows(jobs.dimension_history(spark, base)) == expect_rows(expected)

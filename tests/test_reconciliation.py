"""Order totals against lines, payments and refunds, compared with plain Python."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import pytest

from tests import brute
from tests.conftest import as_rows, expect_rows
from tidemark.plans import jobs, reconciliation


def _expected(messages):
    latest = {}
    for m in messages:
        key = m["table"], brute.integer(m["data"].get("id"))
        if key[1] is not None and (key not in latest or latest[key]["seq"] < m["seq"]):
            latest[key] = m
    orders = defaultdict(lambda: defaultdict(list))
    for (table, row), m in latest.items():
        order = row if table == "order_info" else brute.integer(m["data"].get("order_id"))
        if m["type"] != "delete" and order is not None:
            orders[order][table].append(m["data"])
    for order, found in orders.items():
        def total(table, column, rows=None):
            return sum((brute.money(d.get(column)) or Decimal(0) for d in (found[table] if rows is None else rows)), Decimal(0))
        own = found["order_info"][0] if found["order_info"] else {}
        amount, lines = brute.money(own.get("total_amount")), total("order_detail", "split_total_amount")
        paid = total("payment_info", "total_amount", [d for d in found["payment_info"] if brute.text(d.get("payment_status")) == "1602"])
        gap = None if amount is None else amount - lines - total("order_info", "feight_fee") + total("order_info", "feight_fee_reduce")
        yield (order, brute.text(own.get("order_status")), amount, len(found["order_detail"]), lines, paid, total("order_refund_info", "refund_amount"),
               gap, gap == 0 and paid in (0, amount))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_orders_equal_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    tables = ("order_info", "order_detail", "payment_info", "order_refund_info")
    expected = expect_rows(_expected(m for m in brute.clean_changes(base) if m["table"] in tables))
    assert {row[-1] for row in expected} == {True, False}
    assert as_rows(jobs.order_reconciliation(spark, base)) == expected


def test_lost_lines_and_deleted_orders(spark):
    # made-up changes: order 1 lacks a line, order 2 agrees, order 3 was deleted but still has a line
    changes = [("order_info", "insert", {"id": 1, "total_amount": 30.5}), ("order_detail", "insert", {"id": 1, "order_id": 1, "split_total_amount": 10.5}),
               ("order_info", "insert", {"id": 2, "total_amount": 12, "feight_fee": 3, "feight_fee_reduce": 1}),
               ("order_detail", "insert", {"id": 2, "order_id": 2, "split_total_amount": 10}),
               ("payment_info", "update", {"id": 1, "order_id": 2, "total_amount": 12, "payment_status": "1602"}),
               ("order_info", "insert", {"id": 3, "total_amount": 5}), ("order_info", "delete", {"id": 3, "total_amount": 5}),
               ("order_detail", "insert", {"id": 3, "order_id": 3, "split_total_amount": 5}), ("order_detail", "insert", {"id": None, "order_id": 2})]
    lines = [(i, json.dumps({"database": "shop", "table": t, "type": k, "ts": 1, "data": d})) for i, (t, k, d) in enumerate(changes)]
    raw = spark.createDataFrame(lines, "seq long, line string").selectExpr("seq", "timestamp'2024-03-05 00:00:00' received_at", "line")
    found = {r["order_id"]: (r["lines_gap"], r["balanced"]) for r in reconciliation.order_reconciliation(raw).collect()}
    assert found == {1: (Decimal("20.00"), False), 2: (Decimal("0.00"), True), 3: (None, False)}

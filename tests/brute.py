"""Plain-Python versions of the jobs, written from their definitions, for tests.

They read the same Parquet tables with pyarrow and compute each result row by
row, with no Spark, so the Spark jobs can be compared with them exactly.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from functools import lru_cache
from decimal import Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc


class Num(str):
    """A JSON number kept as the text it was written with."""


def _loads(line):
    return json.loads(line, parse_float=Num, parse_int=Num)


def text(v):
    """A JSON value as the jobs read it as text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return json.dumps(_plain(v), separators=(",", ":"))


def _plain(v):
    if isinstance(v, Num):
        return json.loads(v)
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def integer(v):
    t = text(v)
    if t is not None and re.fullmatch(r"-?[0-9]+", t):
        return int(t)
    return None


def money(v):
    t = text(v)
    try:
        d = Decimal(t)
    except Exception:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.01"))


def rows(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def day(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()


def text_time(s):
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except Exception:
        return None


def text_ms(s):
    t = text_time(s) if s is not None else None
    return None if t is None else int(t.timestamp() * 1000)


def ms_text(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).strftime("%Y-%m-%d %H:%M:%S")


# ------------------------------------------------------------------ logs

@lru_cache(maxsize=4)
def log_messages(base):
    seen = {}
    for r in rows(base, "log_lines"):
        seen.setdefault(r["msg_id"], r)
    out = []
    for mid_, r in sorted(seen.items()):
        try:
            o = _loads(r["line"])
        except Exception:
            o = None
        clean = (isinstance(o, dict) and isinstance(o.get("common"), dict)
                 and isinstance(o["common"].get("mid"), str) and o["common"]["mid"] != ""
                 and isinstance(o.get("ts"), Num) and re.fullmatch(r"-?[0-9]+", o["ts"]) is not None)
        m = {"msg_id": r["msg_id"], "received_at": r["received_at"], "raw": r["line"], "clean": clean, "o": o}
        if clean:
            c = o["common"]
            for k in ("mid", "uid", "is_new", "ar", "ch", "vc"):
                m[k] = text(c.get(k))
            m["ts"] = int(o["ts"])
            m["kind"] = ("start" if o.get("start") is not None else
                         "page" if isinstance(o.get("page"), dict) else "other")
            m["has_err"] = o.get("err") is not None
        out.append(m)
    return out


@lru_cache(maxsize=4)
def clean_logs(base):
    return [m for m in log_messages(base) if m["clean"]]


def log_parse_quarantine(base):
    out = []
    for m in log_messages(base):
        if m["clean"]:
            out.append((m["msg_id"], m["received_at"], "clean", m["mid"], m["uid"], m["is_new"], m["ar"], m["ch"],
                        m["vc"], dt.datetime.fromtimestamp(m["ts"] / 1000, UTC), m["kind"], m["has_err"], m["raw"]))
        else:
            out.append((m["msg_id"], m["received_at"], "dirty") + (None,) * 9 + (m["raw"],))
    return out


def _fixed_flags(msgs):
    by_dev = defaultdict(list)
    for m in msgs:
        by_dev[m["mid"]].append(m)
    fixed = {}
    for dev, ms in by_dev.items():
        ms.sort(key=lambda m: (m["ts"], m["msg_id"]))
        f = ms[0]
        first_day = day(f["ts"]) if f["is_new"] == "1" else day(f["ts"]) - dt.timedelta(days=1)
        for m in ms:
            if m["is_new"] == "1":
                fixed[m["msg_id"]] = "1" if day(m["ts"]) == first_day else "0"
            else:
                fixed[m["msg_id"]] = m["is_new"]
    return fixed


def repair_new_visitor(base):
    msgs = clean_logs(base)
    fixed = _fixed_flags(msgs)
    return [(m["msg_id"], m["mid"], m["ts"], m["is_new"], fixed[m["msg_id"]]) for m in msgs]


def repair_new_visitor_once(base):
    msgs = clean_logs(base)
    by_dev = defaultdict(list)
    for m in msgs:
        by_dev[m["mid"]].append(m)
    out = []
    for dev, ms in by_dev.items():
        ms.sort(key=lambda m: (m["ts"], m["msg_id"]))
        claimed = False
        for m in ms:
            f = m["is_new"]
            if f == "1":
                f = "0" if claimed else "1"
                claimed = True
            out.append((m["msg_id"], m["mid"], m["ts"], m["is_new"], f))
    return out


def _is_page(m):
    o = m["o"]
    p = o.get("page")
    return o.get("start") is None and isinstance(p, dict) and isinstance(p.get("page_id"), str) and p["page_id"] != ""


@lru_cache(maxsize=4)
def page_rows(base, with_arrival=False):
    msgs = clean_logs(base)
    fixed = _fixed_flags(msgs)
    out = []
    for m in msgs:
        if not _is_page(m):
            continue
        p = m["o"]["page"]
        d = p.get("during_time")
        during = int(d) if (isinstance(d, Num) and re.fullmatch(r"-?[0-9]+", d)) or (
            isinstance(d, str) and not isinstance(d, Num) and re.fullmatch(r"[0-9]+", d)) else None
        row = dict(msg_id=m["msg_id"], mid=m["mid"], uid=m["uid"], ar=m["ar"], ch=m["ch"], vc=m["vc"],
                   is_new=fixed[m["msg_id"]], page_id=text(p.get("page_id")), last_page_id=text(p.get("last_page_id")),
                   item=text(p.get("item")), item_type=text(p.get("item_type")),
                   source_type=text(p.get("source_type")), during_time=during, ts=m["ts"],
                   received_at=m["received_at"], o=m["o"])
        out.append(row)
    return out


PAGE_COLS = ["msg_id", "mid", "uid", "ar", "ch", "vc", "is_new", "page_id", "last_page_id", "item", "item_type",
             "source_type", "during_time", "ts"]


def log_split_pages(base):
    return [tuple(p[c] for c in PAGE_COLS) for p in page_rows(base)]


def log_display_rows(base):
    out = []
    for p in page_rows(base):
        for i, d in enumerate(p["o"].get("displays") or [], 1):
            if isinstance(d, dict):
                out.append((p["msg_id"], i, p["mid"], p["page_id"], p["ts"], text(d.get("item")),
                            text(d.get("item_type")), text(d.get("display_type")), integer(d.get("order")),
                            integer(d.get("pos_id"))))
    return out


def log_action_rows(base):
    out = []
    for p in page_rows(base):
        for i, a in enumerate(p["o"].get("actions") or [], 1):
            if isinstance(a, dict):
                out.append((p["msg_id"], i, p["mid"], p["page_id"], text(a.get("action_id")), text(a.get("item")),
                            text(a.get("item_type")), p["ts"]))
    return out


def log_error_rows(base):
    out = []
    for m in clean_logs(base):
        e = m["o"].get("err")
        if e is not None:
            out.append((m["msg_id"], m["kind"], m["mid"], integer(e.get("error_code")), text(e.get("msg")), m["ts"]))
    return out


def log_start_rows(base):
    msgs = clean_logs(base)
    fixed = _fixed_flags(msgs)
    out = []
    for m in msgs:
        s = m["o"].get("start")
        if isinstance(s, dict) and s:
            out.append((m["msg_id"], m["mid"], m["uid"], m["ar"], m["ch"], m["vc"], fixed[m["msg_id"]],
                        text(s.get("entry")), integer(s.get("loading_time")), integer(s.get("open_ad_id")),
                        integer(s.get("open_ad_ms")), integer(s.get("open_ad_skip_ms")), m["ts"]))
    return out


def _by_device(pages):
    d = defaultdict(list)
    for p in pages:
        d[p["mid"]].append(p)
    for v in d.values():
        v.sort(key=lambda p: (p["ts"], p["msg_id"]))
    return d


def daily_unique_visitors(base):
    best = {}
    for p in page_rows(base):
        if p["last_page_id"] is None:
            k = (p["mid"], day(p["ts"]))
            if k not in best or (p["ts"], p["msg_id"]) < (best[k]["ts"], best[k]["msg_id"]):
                best[k] = p
    return [(k[0], k[1], p["msg_id"], p["ts"], p["page_id"], p["ar"], p["ch"], p["is_new"], p["vc"])
            for k, p in best.items()]


def bounce_visits(base):
    out = []
    for dev, ps in _by_device(page_rows(base)).items():
        for i, p in enumerate(ps):
            if p["last_page_id"] is not None:
                continue
            n = ps[i + 1] if i + 1 < len(ps) else None
            if n is None or n["ts"] >= p["ts"] + 10000 or n["last_page_id"] is None:
                out.append((p["msg_id"], p["mid"], p["ts"], p["page_id"], p["ar"], p["ch"], p["is_new"], p["vc"]))
    return out


def detail_to_cart_match(base):
    out = []
    for dev, ps in _by_device(page_rows(base)).items():
        for i, p in enumerate(ps):
            if p["page_id"] != "good_detail":
                continue
            n = ps[i + 1] if i + 1 < len(ps) else None
            if n is not None and n["page_id"] == "cart" and n["ts"] < p["ts"] + 10000:
                out.append((p["msg_id"], p["mid"], p["ts"], "matched", n["msg_id"]))
            elif n is None or n["ts"] >= p["ts"] + 10000:
                out.append((p["msg_id"], p["mid"], p["ts"], "timed_out", None))
    return out


def device_running_page_count(base):
    out = []
    for dev, ps in _by_device(page_rows(base)).items():
        s = 0
        for i, p in enumerate(ps, 1):
            s += p["during_time"] or 0
            out.append((p["msg_id"], p["mid"], p["ts"], i, s))
    return out


def device_page_trail(base):
    out = []
    for dev, ps in _by_device(page_rows(base)).items():
        for i, p in enumerate(ps):
            trail = [q["page_id"] for q in ps[: i + 1] if q["ts"] > p["ts"] - 4000]
            out.append((p["msg_id"], p["mid"], p["ts"], ",".join(trail), len(trail)))
    return out


def device_session_during(base):
    out = []
    for dev, ps in _by_device(page_rows(base)).items():
        cur = None
        for p in ps:
            if cur is None or p["ts"] - cur["last"] > 5000:
                if cur:
                    out.append(cur)
                cur = {"start": p["ts"], "last": p["ts"], "n": 0, "d": 0}
            cur["last"] = p["ts"]
            cur["n"] += 1
            cur["d"] += p["during_time"] or 0
        if cur:
            out.append(cur)
        for c in out:
            c.setdefault("mid", dev)
    return [(c["mid"], c["start"], c["last"] + 5000, c["n"], c["d"]) for c in out]


def channel_view_changelog(base):
    out, counts = [], defaultdict(int)
    for p in sorted(page_rows(base), key=lambda p: p["msg_id"]):
        counts[p["ch"]] += 1
        n = counts[p["ch"]]
        if n == 1:
            out.append((p["msg_id"], "+I", p["ch"], 1))
        else:
            out += [(p["msg_id"], "-U", p["ch"], n - 1), (p["msg_id"], "+U", p["ch"], n)]
    return out


def late_log_rows(base):
    out, w = [], None
    for p in sorted(page_rows(base), key=lambda p: p["msg_id"]):
        recv_ms = int(p["received_at"].timestamp() * 1000)
        if p["ts"] - recv_ms > 3600000:
            out.append((p["msg_id"], p["mid"], p["ts"], p["received_at"], "future", w))
            continue
        end = (p["ts"] // 10000) * 10000 + 10000
        status = "late" if w is not None and end <= w - 11000 else "on_time"
        out.append((p["msg_id"], p["mid"], p["ts"], p["received_at"], status, w))
        w = p["ts"] if w is None else max(w, p["ts"])
    return out


def url_view_counts(base):
    c = defaultdict(int)
    for p in page_rows(base):
        s = (p["ts"] // 5000) * 5000
        for st in (s - 5000, s):
            c[(p["page_id"], st)] += 1
    return [(k[0], v, k[1], k[1] + 10000) for k, v in c.items()]


def _rank(groups, n, ties=False):
    out = []
    for w, items in groups.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        for i, (item, cnt) in enumerate(items, 1):
            r = 1 + sum(1 for _, c in items if c > cnt) if ties else i
            if r <= n:
                out.append((w, r, item, cnt))
    return out


def top_pages_sliding(base):
    g = defaultdict(list)
    for page, cnt, ws, we in url_view_counts(base):
        g[ws].append((page, cnt))
    return [(w, w + 10000, r, i, c) for w, r, i, c in _rank(g, 5)]


def top_pages_with_ties(base):
    g = defaultdict(list)
    for page, cnt, ws, we in url_view_counts(base):
        g[ws].append((page, cnt))
    return [(w, w + 10000, i, c, r) for w, r, i, c in _rank(g, 2, ties=True)]


def _join_sides(base):
    left = [(d[2], d[5], d[0], d[1], d[4]) for d in log_display_rows(base) if d[6] == "sku_id"]
    right = [(p["mid"], p["item"], p["msg_id"], p["ts"]) for p in page_rows(base)
             if p["page_id"] == "good_detail" and p["item_type"] == "sku_id"]
    return left, right


def display_click_tumbling_join(base, how="inner"):
    left, right = _join_sides(base)
    rk = defaultdict(list)
    for r in right:
        rk[(r[0], r[1], r[3] // 5000)].append(r)
    out, matched_r = [], set()
    for l in left:
        ms = rk.get((l[0], l[1], l[4] // 5000), [])
        for r in ms:
            out.append(((l[4] // 5000) * 5000, l[0], l[1], l[2], l[3], l[4], r[2], r[3]))
            matched_r.add(r[2])
        if not ms and how == "left":
            out.append(((l[4] // 5000) * 5000, l[0], l[1], l[2], l[3], l[4], None, None))
    if how == "right":
        for r in right:
            if r[2] not in matched_r:
                out.append(((r[3] // 5000) * 5000, r[0], r[1], None, None, None, r[2], r[3]))
    return out


def display_click_sliding_join(base):
    left, right = _join_sides(base)
    out = []
    rk = defaultdict(list)
    for r in right:
        rk[(r[0], r[1])].append(r)
    for l in left:
        for r in rk.get((l[0], l[1]), []):
            for ws in range((l[4] // 5000) * 5000 - 5000, (l[4] // 5000) * 5000 + 1, 5000):
                if ws <= r[3] < ws + 10000:
                    out.append((ws, l[0], l[1], l[2], l[3], l[4], r[2], r[3]))
    return out


def display_click_interval_join(base):
    left, right = _join_sides(base)
    rk = defaultdict(list)
    for r in right:
        rk[(r[0], r[1])].append(r)
    return [(l[0], l[1], l[2], l[3], l[4], r[2], r[3]) for l in left for r in rk.get((l[0], l[1]), [])
            if l[4] - 1000 <= r[3] < l[4] + 1000]


def display_click_session_join(base):
    left, right = _join_sides(base)
    pts = defaultdict(set)
    for l in left:
        pts[(l[0], l[1])].add(l[4])
    for r in right:
        pts[(r[0], r[1])].add(r[3])
    start_of = {}
    for k, ts in pts.items():
        s = prev = None
        for t in sorted(ts):
            if prev is None or t - prev > 5000:
                s = t
            start_of[(k, t)] = s
            prev = t
    rk = defaultdict(list)
    for r in right:
        rk[(r[0], r[1], start_of[((r[0], r[1]), r[3])])].append(r)
    return [(start_of[((l[0], l[1]), l[4])], l[0], l[1], l[2], l[3], l[4], r[2], r[3]) for l in left
            for r in rk.get((l[0], l[1], start_of[((l[0], l[1]), l[4])]), [])]


def visitor_stats(base, only=None):
    pages = page_rows(base)
    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    byid = {p["msg_id"]: p for p in pages}

    def add(p, i, v):
        if only is not None and p["msg_id"] not in only:
            return
        k = ((p["ts"] // 10000) * 10000, p["ar"], p["ch"], p["is_new"], p["vc"])
        acc[k][i] += v

    for p in pages:
        add(p, 1, 1)
        add(p, 2, 1 if p["last_page_id"] in (None, "") else 0)
        add(p, 4, p["during_time"] or 0)
    for u in daily_unique_visitors(base):
        add(byid[u[2]], 0, 1)
    for b in bounce_visits(base):
        add(byid[b[0]], 3, 1)
    return [(ms_text(k[0]), ms_text(k[0] + 10000), k[1], k[2], k[3], k[4], *v) for k, v in acc.items()]


def visitor_stats_on_time(base):
    ok = {r[0] for r in late_log_rows(base) if r[4] == "on_time"}
    return visitor_stats(base, ok)


# ------------------------------------------------------------------ changes

@lru_cache(maxsize=4)
def change_messages(base):
    seen = {}
    for r in rows(base, "db_changes"):
        seen.setdefault(r["seq"], r)
    out = []
    for seq, r in sorted(seen.items()):
        try:
            o = _loads(r["line"])
        except Exception:
            o = None
        clean = (isinstance(o, dict) and isinstance(o.get("table"), str) and isinstance(o.get("type"), str)
                 and isinstance(o.get("data"), dict))
        m = {"seq": seq, "received_at": r["received_at"], "raw": r["line"], "clean": clean}
        if clean:
            m.update(database=text(o.get("database")), table=o["table"], type=o["type"],
                     ts=integer(o.get("ts")) if isinstance(o.get("ts"), Num) else None,
                     data={k: text(v) for k, v in o["data"].items()},
                     old={k: text(v) for k, v in o["old"].items()} if isinstance(o.get("old"), dict) else None)
        out.append(m)
    return out


def clean_changes(base, table=None, *types):
    return [m for m in change_messages(base) if m["clean"] and (table is None or m["table"] == table)
            and (not types or m["type"] in types)]


def change_events_parse(base):
    out = []
    for m in change_messages(base):
        if m["clean"]:
            out.append((m["seq"], m["received_at"], "clean", m["database"], m["table"], m["type"], m["ts"],
                        m["data"], m["old"], m["raw"]))
        else:
            out.append((m["seq"], m["received_at"], "dirty") + (None,) * 6 + (m["raw"],))
    return out


def dic(base):
    return {r["dic_code"]: r["dic_name"] for r in rows(base, "base_dic")}


def cart_add_facts(base):
    names = dic(base)
    out = []
    for m in clean_changes(base, "cart_info"):
        d, o = m["data"], m["old"]
        new = integer(d.get("sku_num"))
        if m["type"] == "insert":
            num = new
        elif m["type"] == "update" and o is not None and integer(o.get("sku_num")) is not None \
                and new is not None and new > integer(o["sku_num"]):
            num = new - integer(o["sku_num"])
        else:
            continue
        st = d.get("source_type")
        if st not in names:
            continue
        out.append((m["seq"], integer(d.get("id")), integer(d.get("user_id")), integer(d.get("sku_id")),
                    money(d.get("cart_price")), num, st, names[st], integer(d.get("source_id")), m["ts"]))
    return out


@lru_cache(maxsize=8)
def order_detail_wide(base, internal=False):
    names = dic(base)
    versions = defaultdict(list)
    for m in clean_changes(base, "order_info", "insert", "update"):
        versions[integer(m["data"].get("id"))].append(m)
    links = {}
    for table, cols in (("order_detail_activity", ("activity_id", "activity_rule_id")),
                        ("order_detail_coupon", ("coupon_id", "coupon_use_id"))):
        best = {}
        for m in clean_changes(base, table, "insert"):
            k = integer(m["data"].get("order_detail_id"))
            if k is not None and (k not in best or m["seq"] > best[k]["seq"]):
                best[k] = m
        links[table] = {k: tuple(integer(m["data"].get(c)) for c in cols) for k, m in best.items()}
    out = []
    for m in clean_changes(base, "order_detail", "insert"):
        d = m["data"]
        if d.get("source_type") not in names:
            continue
        oid = integer(d.get("order_id"))
        did = integer(d.get("id"))
        num = integer(d.get("sku_num"))
        price = money(d.get("order_price"))
        orig = None if num is None or price is None else (num * price).quantize(Decimal("0.01"))
        for v in versions.get(oid, []) if oid is not None else []:
            vd = v["data"]
            act = links["order_detail_activity"].get(did, (None, None))
            cpn = links["order_detail_coupon"].get(did, (None, None))
            row = (did, v["seq"], oid, integer(d.get("sku_id")), num, price, orig,
                   money(d.get("split_activity_amount")), money(d.get("split_coupon_amount")),
                   money(d.get("split_total_amount")), d.get("source_type"), names[d.get("source_type")],
                   vd.get("create_time"), integer(vd.get("user_id")), integer(vd.get("province_id")),
                   vd.get("order_status"), v["type"], (v["old"] or {}).get("order_status"), *act, *cpn)
            if internal:
                row = row + (max(m["received_at"], v["received_at"]), v["ts"], vd.get("operate_time"))
            out.append(row)
    return out


def order_detail_latest(base):
    best = {}
    for r in order_detail_wide(base):
        if r[0] not in best or r[1] > best[r[0]][1]:
            best[r[0]] = r
    return [(r[0], r[1], r[2], r[3], r[4], r[9], r[13], r[14], r[15], r[16]) for r in best.values()]


def order_wide_dedup(base):
    by = defaultdict(list)
    for r in order_detail_wide(base, internal=True):
        by[r[0]].append(r)
    out = []
    for k, rs in by.items():
        first = min(r[22] for r in rs)
        held = [r for r in rs if r[22] <= first + dt.timedelta(seconds=2)]
        b = max(held, key=lambda r: (r[23], r[22], r[1]))
        out.append((k, b[1], b[2], b[15], b[9]))
    return out


def payment_success_facts(base):
    names = dic(base)
    lines = defaultdict(list)
    for r in order_detail_wide(base):
        if r[16] == "insert":
            lines[r[2]].append(r)
    out = []
    for m in clean_changes(base, "payment_info", "update"):
        d, o = m["data"], m["old"] or {}
        if d.get("payment_status") != "1602" or o.get("payment_status") is None:
            continue
        if d.get("payment_type") not in names:
            continue
        for r in lines.get(integer(d.get("order_id")), []):
            out.append((m["seq"], r[0], r[2], r[13], r[3], r[14], d.get("payment_type"), names[d["payment_type"]],
                        d.get("callback_time"), r[4], r[6], r[9]))
    return out


def order_refund_facts(base):
    names = dic(base)
    prov = {}
    for m in clean_changes(base, "order_info", "update"):
        if m["data"].get("order_status") == "1005" and m["old"] is not None and "order_status" in m["old"]:
            k = integer(m["data"].get("id"))
            if k not in prov or m["seq"] > prov[k][0]:
                prov[k] = (m["seq"], integer(m["data"].get("province_id")))
    out = []
    for m in clean_changes(base, "order_refund_info", "insert"):
        d = m["data"]
        t = text_time(d.get("create_time")) if d.get("create_time") else None
        out.append((m["seq"], integer(d.get("id")), integer(d.get("user_id")), integer(d.get("order_id")),
                    integer(d.get("sku_id")), prov.get(integer(d.get("order_id")), (None, None))[1],
                    t.strftime("%Y-%m-%d") if t else None, d.get("create_time"), d.get("refund_type"),
                    names.get(d.get("refund_type")), d.get("refund_reason_type"), names.get(d.get("refund_reason_type")),
                    d.get("refund_reason_txt"), integer(d.get("refund_num")), money(d.get("refund_amount"))))
    return out


def order_info_current(base):
    by = defaultdict(list)
    for m in clean_changes(base, "order_info"):
        k = integer(m["data"].get("id"))
        if k is not None:
            by[k].append(m)
    out = []
    for k, ms in by.items():
        last = max(ms, key=lambda m: m["seq"])
        if last["type"] == "delete":
            continue
        d = last["data"]
        out.append((k, integer(d.get("user_id")), integer(d.get("province_id")), d.get("order_status"),
                    money(d.get("total_amount")), d.get("create_time"), d.get("operate_time"), last["seq"], len(ms)))
    return out


def fact_routing_job(base):
    routes = {r["source_table"]: r for r in rows(base, "route_config") if r["sink_kind"] == "fact"}
    out = []
    for m in clean_changes(base):
        r = routes.get(m["table"])
        if m["database"] == "shop" and r and m["type"] != "delete" and m["type"] in [t.strip() for t in r["change_types"].split(",")]:
            out.append((m["seq"], r["sink_table"], m["table"], m["type"], m["ts"], m["data"], m["old"]))
    return out


def dim_routing_job(base):
    routes = {r["source_table"]: r for r in rows(base, "route_config") if r["sink_kind"] == "dim"}
    table = {}
    for name in ("sku_info", "spu_info", "base_trademark", "base_category3", "base_province"):
        r = routes.get(name)
        if not r:
            continue
        for row in rows(base, name):
            def fmt(v):
                if v is None:
                    return None
                if isinstance(v, Decimal):
                    return str(v.quantize(Decimal("0.01")))
                if isinstance(v, dt.datetime):
                    return v.strftime("%Y-%m-%d %H:%M:%S")
                return str(v)
            key = fmt(row[r["sink_key"]])
            if key is None:
                continue
            table[(r["sink_table"], key)] = {c: fmt(row[c]) for c in r["sink_columns"] if c in row}
    for m in clean_changes(base):
        r = routes.get(m["table"])
        if m["database"] != "shop" or not r or m["type"] == "delete" or m["type"] not in [t.strip() for t in r["change_types"].split(",")]:
            continue
        key = m["data"].get(r["sink_key"])
        if key is None:
            continue
        cur = table.setdefault((r["sink_table"], key), {})
        for c in r["sink_columns"]:
            if c in m["data"]:
                cur[c] = m["data"][c]
    return [(k[0], k[1], v) for k, v in table.items() if v]


# ------------------------------------------------------------------ sensors

def sensor_readings_parse(base):
    out = []
    for r in rows(base, "sensor_lines"):
        f = [x.strip(" ") for x in r["line"].split(",")]
        ok = len(f) == 3 and f[0] != "" and re.fullmatch(r"[-+]?[0-9]+", f[1] or "x") is not None \
            and re.fullmatch(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f[2] or "x") is not None
        if ok:
            t = float(f[2])
            ok = math.isfinite(t) and -2**63 <= int(f[1]) < 2**63
        if ok:
            out.append((r["line_no"], r["received_at"], "clean", f[0], int(f[1]), float(f[2]), r["line"]))
        else:
            out.append((r["line_no"], r["received_at"], "dirty", None, None, None, r["line"]))
    return out


@lru_cache(maxsize=4)
def readings(base):
    return [dict(line_no=r[0], sensor_id=r[3], ts=r[4], temperature=r[5]) for r in sensor_readings_parse(base)
            if r[2] == "clean"]


def sensor_count_window_sum(base):
    by = defaultdict(list)
    for r in readings(base):
        by[r["sensor_id"]].append(r)
    out = []
    for s, rs in by.items():
        rs.sort(key=lambda r: r["line_no"])
        for g in range(len(rs) // 5):
            grp = rs[g * 5:(g + 1) * 5]
            out.append((s, g + 1, grp[0]["line_no"], grp[-1]["line_no"], sum(r["temperature"] for r in grp)))
    return out


def sensor_running_average(base):
    by = defaultdict(list)
    for r in readings(base):
        by[r["sensor_id"]].append(r)
    out = []
    for s, rs in by.items():
        rs.sort(key=lambda r: (r["ts"], r["line_no"]))
        tot = 0.0
        for i, r in enumerate(rs, 1):
            tot += r["temperature"]
            out.append((r["line_no"], s, r["ts"], i, tot / i))
    return out


def sensor_rising_alerts(base):
    by = defaultdict(list)
    for r in readings(base):
        by[r["sensor_id"]].append(r)
    out = []
    for s, rs in by.items():
        rs.sort(key=lambda r: (r["ts"], r["line_no"]))
        prev, due = 5e-324, None
        for r in rs:
            if due is not None and r["ts"] > due:
                out.append((s, due - 10000, due))
                due = None
            v = r["temperature"]
            if v > prev and due is None:
                due = r["ts"] + 10000
            elif v < prev:
                due = None
            prev = v
        if due is not None:
            out.append((s, due - 10000, due))
    return out


def sensor_top3_per_minute(base):
    by = defaultdict(list)
    for r in readings(base):
        by[(r["sensor_id"], (r["ts"] // 60000) * 60000)].append(r["temperature"])
    return [(k[0], k[1], k[1] + 60000, sorted(v, reverse=True)[:3]) for k, v in by.items()]

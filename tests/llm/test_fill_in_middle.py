"""Rearranged texts against a plain version, and the round trip back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import fill_in_middle as fim


def plain_version(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_plain_version_and_come_back(spark, odd_docs, no_docs):
    rng = random.Random(4)
    parts = ["a", "Bc", " ", "\n", "é", "\U0001f600", "<", "P>", "<S", ">", "<M", "[", "@", "`", "{", "\0", " ", "1"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))) for i in range(600)]
    rows += [(1000, "word " * 50_000 + "x" * 100_000 + ". " * 5000), (None, "no id here"), (5, "twice"), (5, "twice")]
    docs = spark.createDataFrame([(*r, "own", 0) for r in rows], "doc_id long, text string, output string, n int")
    found = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("form"), F.col("output"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_version(r["doc_id"], r["text"])
        assert r["back"] == r["text"]
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert {r["doc_id"]: r["output"] for r in fim.fill_in_middle(odd_docs).collect()}[1] == ""
    assert fim.fill_in_middle(no_docs).collect() == []


def test_index_returns_every_offset():
    rng = np.random.default_rng(2)
    for steps in ([1] * 5000, rng.integers(1, 4, 5000), rng.choice([1, 2, 100_000], 5000), [7], [10**12, 1, 10**12]):
        offsets = np.cumsum(steps)
        index = fim.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()

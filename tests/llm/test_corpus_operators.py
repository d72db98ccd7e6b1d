"""Operators that compare texts: copies, near copies, repeated passages, fingerprints, perspectives."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.llm import conftest
from tidemark.llm import exact_copies, fingerprints, near_copies, perspectives, repeats


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_copies_equal_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet')")
    assert sorted(map(tuple, exact_copies.document_copies(spark, base).collect())) == sorted(con.execute(exact_copies.DOCUMENT_COPIES_SQL).fetchall())


def test_dropping_copies_keeps_rows_as_they_came(odd_docs, no_docs):
    left = exact_copies.drop_copies(odd_docs)
    assert left.schema == odd_docs.schema
    assert {r["doc_id"] for r in left.collect()} == {2, 3, 5, 6, 7, 8}  # null and empty are equal
    assert exact_copies.drop_copies(no_docs).collect() == []


def test_copies_under_one_id_leave_one_row(spark):
    rows = [(1, "twice"), (1, "twice"), (None, "no id"), (None, "no id"), (2, "mixed"), (3, "mixed"), (3, "mixed"), (4, "once"), (4, "other")]
    left = exact_copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "twice"), (3, "mixed"), (4, "once"), (4, "other"), (None, "no id")]


def near_groups(rows: list[tuple]) -> list[tuple]:
    """Each document's number of 5-word shingles and smallest linked id, by comparing all that share a shingle."""
    sets = {}
    for i, text in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if x]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    having, root = defaultdict(list), {i: i for i in sets}
    for i, s in sets.items():
        for g in s:
            having[g].append(i)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, s in sets.items():
        for j, common in Counter(j for g in s for j in having[g] if j < i).items():
            if 100 * common >= 80 * (len(s) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return sorted((i, len(s), top(i)) for i, s in sets.items())


@pytest.mark.parametrize("frequent_docs, part_docs", [(64, 2048), (8, 60)])
def test_near_copies_equal_brute_force(spark, frequent_docs, part_docs):
    rng = random.Random(3)
    bases = [[rng.choice("abcdefghijkl") * rng.randint(1, 2) for _ in range(n)] for n in (60, 45, 7, 12)]
    rows = [(1000, None), (1001, ""), (1002, " \t"), (1003, "A b"), (1004, "a B")]
    for i in range(250):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice([f"x{rng.randint(0, 9999)}", "q"])
        rows.append((i, " ".join(words[:rng.randint(0, len(words))] if rng.random() < 0.2 else words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.near_copy_components(docs, frequent_docs=frequent_docs, part_docs=part_docs)
    assert sorted(map(tuple, found.collect())) == near_groups(rows)


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    assert {r["doc_id"] for r in near_copies.drop_near_copies(odd_docs).collect()} == {1, 2, 3, 4, 6, 7, 8}
    assert near_copies.near_copy_components(no_docs).collect() == []


def test_suffix_array_is_sorted():
    rng = random.Random(5)
    for _ in range(200):
        text = [rng.choice([2, 3, 4, 9][:rng.randint(1, 4)]) for _ in range(rng.randint(1, 60))]
        assert repeats.suffix_array(repeats.np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_of_some_places():
    rng = random.Random(7)
    text = [rng.choice([2, 3, 4]) for _ in range(300)]
    places = sorted(rng.sample(range(300), 40))
    found = repeats.suffix_array(repeats.np.array(text), places=repeats.np.array(places))
    assert found.tolist() == sorted(places, key=lambda i: text[i:])


def test_repeats_equal_brute_force(spark, no_docs):
    rng, size = random.Random(6), 40
    passage = "".join(rng.choice("abcdé ") for _ in range(90))
    texts = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 60))) + passage[rng.randint(0, 60):] for _ in range(25)]
    texts += [None, "", "x" * 200, "ab" * 99, texts[0], passage + passage]
    docs = {i: (t or "").encode() for i, t in enumerate(texts)}
    windows = Counter(t[i:i + size] for t in docs.values() for i in range(len(t) - size + 1))
    expected = {}
    for doc, text in docs.items():
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if windows[text[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        expected[doc] = (bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone), len(re.findall(b"\1+", gone)))
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=size).collect()
    assert {r[0]: (bytes(r[1]), *r[2:]) for r in rows} == expected
    assert repeats.remove_repeats(no_docs).collect() == []


def test_fingerprints_follow_descending_ids(odd_docs, no_docs, spark):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(odd_docs).collect()}
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"] and rows[1]["fingerprint"] == rows[2]["fingerprint"]
    assert rows[5]["near_next"] == 1.0 and rows[6]["near_next"] == 0.0
    assert len({r["fingerprint"] for r in rows.values()}) == 6
    assert rows[2]["edited_sections"] == [] and rows[8]["edited_sections"] == [0]
    size, section = len(conftest.LONG), fingerprints.LEAF_CHARS * fingerprints.SECTION_LEAVES
    assert rows[6]["edited_sections"] == list(range(size // 2 // section, -(-size // section)))  # its second half was replaced by a short text
    many = spark.createDataFrame([(i * i, f"text {i}") for i in range(3000)], "doc_id long, text string")
    following = {r["doc_id"]: r["next"]["text"] for r in fingerprints.with_next(many, "doc_id", ["text"]).collect()}
    assert following == {i * i: f"text {(i - 1) % 3000}" for i in range(3000)}
    assert fingerprints.fingerprint_edits(no_docs).collect() == []


def test_long_dialogues_are_rendered_whole(spark):
    # made-up chat turns: ann speaks only at the start, cy only at the end
    who = ["system", "ann", *["bob"] * 126, *[None] * 64, "cy"]
    turns = [(1, i, w, f"line {i}") for i, w in enumerate(who)]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = {r["participant"]: r for r in rows.collect()}
    assert set(rows) == {"ann", "bob", "cy"}
    for participant, r in rows.items():
        heads = {participant: "assistant", "system": "system", None: "user"}
        assert r["rendered"] == "".join(f"<|{heads.get(w, f'user {w}')}|>\nline {i}<|end|>\n" for i, w in enumerate(who))
        assert [r["rendered"][s:e] for s, e in r["masks"]] == [f"line {i}<|end|>\n" for i, w in enumerate(who) if w == participant]
    assert perspectives.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_every_participant_gets_a_view(spark):
    # made-up chat turns
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, "cy", "yo"), (1, 3, "cy", "yo"), (1, None, "ann", "late"), (2, 0, "system", "alone")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    views = {(r["participant"], r["part"] >= 0): r for r in rows}
    assert set(views) == {("ann", True), ("bob", True), ("cy", True), ("ann", False)}
    ann = views["ann", True]
    assert ann["rendered"] == "<|system|>\nbe kind<|end|>\n<|assistant|>\nhi<|end|>\n<|user bob|>\n<|end|>\n<|user cy|>\nyo<|end|>\n"
    assert [ann["rendered"][s:e] for s, e in ann["masks"]] == ["hi<|end|>\n"]

"""Finds personal data: by fixed patterns, and by a classifier trained without labels.

E-mail addresses, IP addresses, card and phone numbers have patterns of their own. Other long
numbers and keys are candidates: labelers that know shapes, telling words nearby (a gazetteer)
and the surrounding marks vote on each. Expectation-maximisation estimates from all votes how
reliable each labeler is, and the resulting probabilities train the classifier that decides.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents

Span = tuple[int, int]

#: The order in which kinds are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
OTHER_KINDS = ("account", "secret")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_RUN = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
KEY = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_-])")
WORD_BEFORE = re.compile(r"[^\W\d_]+")

#: Words that tell what a number or key near them is.
PERSONAL_WORDS = frozenset("""account acct bank card cliente compte cuenta customer iban id konto kunde license member passport
passwort password policy secret ssn steuer tax token key apikey bearer credential auth""".split())
OTHER_WORDS = frozenset("""article build chapter isbn issn page pages part row seite section serial table total
version vol volume year""".split())
CONTEXT_CHARS = 40


def emails(text: str) -> list[Span]:
    """Each `@` with what can stand before it and a domain after it. Looking from the `@` keeps long runs of letters linear."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        if found := DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at:
                end = found.end()
                out.append((start, end))
        at = text.find("@", max(at + 1, end))
    return out


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def base_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each base kind: leftmost matches that don't overlap, without those that fail their kind's test."""
    out: dict[str, list[Span]] = {k: [] for k in BASE_KINDS}
    if "@" in text:
        out["email"] = emails(text)
    if DIGIT.search(text):
        out["ip"] = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in DIGIT_RUN.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
                out["card"].append(m.span())
        if "+" in text:
            out["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[str, int, int]]:
    """Numbers of 7 digits or more, and keys that mix letters and digits, outside the spans taken."""
    if not DIGIT.search(text):
        return
    taken = sorted(taken)
    ends, last = np.maximum.accumulate([0, *(e for _, e in taken)]), [s for s, _ in taken]
    for kind, pattern in (("secret", KEY), ("account", DIGIT_RUN)):
        own = []
        for m in pattern.finditer(text):
            start, end = m.span()
            if end - start < 7 or ends[np.searchsorted(last, end)] > start:
                continue
            if kind == "account" and (len(_digits(m[0])) < 7 or text[start - 1:start].isalnum() or text[end:end + 1].isalnum()):
                continue
            if kind == "secret" and (not DIGIT.search(m[0]) or m[0].replace("-", "").isdigit()):
                continue
            own.append((kind, start, end))
        yield from own


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    """What each labeler says of a candidate: 1 for personal, 0 for not, -1 for no opinion. Last comes its length class."""
    found = text[start:end]
    symbols = found.replace(" ", "").replace("-", "")
    if kind == "account":
        shape = 1 if len(symbols) in (9, 10, 16) else 0 if len(symbols) > 22 else -1
    else:
        shape = 1 if len(symbols) in (32, 40, 64) else -1
    distinct = len(set(symbols))
    variety = 1 if distinct >= 6 else 0 if distinct <= 3 else -1
    before = text[max(0, start - CONTEXT_CHARS):start]
    words = {w.lower() for w in WORD_BEFORE.findall(before)}
    gazetteer = 1 if words & PERSONAL_WORDS else 0 if words & OTHER_WORDS else -1
    mark = before.rstrip(" ")[-1:]
    context = 1 if mark and mark in "=:\"'#" else 0 if mark and mark in "/$€£.<" else -1
    steps = symbols.isdigit() and len({(int(b) - int(a)) % 10 for a, b in zip(symbols, symbols[1:])}) == 1
    return (shape, variety, gazetteer, context, 0 if steps else -1, min(len(symbols) // 8, 7))


LABELERS = 5


@dataclass
class SpanClassifier:
    """Logistic regression over the labelers' votes and the candidate's kind and length."""

    weights: np.ndarray

    @staticmethod
    def features(kind: str, found: tuple[int, ...]) -> np.ndarray:
        x = np.zeros(1 + 3 * LABELERS + 8 + 1)
        x[0] = 1
        for i, vote in enumerate(found[:LABELERS]):
            x[1 + 3 * i + vote + 1] = 1
        x[1 + 3 * LABELERS + found[LABELERS]] = 1
        x[-1] = kind == "secret"
        return x

    def accepts(self, kind: str, found: tuple[int, ...]) -> bool:
        return float(self.features(kind, found) @ self.weights) > 0


def estimate(patterns: list[tuple[int, ...]], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation over vote patterns: the probability that candidates with each are personal.

    Labelers vote independently given the truth. Estimates start from the share of votes for it.
    """
    table = np.array([p[:LABELERS] for p in patterns]) + 1
    said = np.maximum((table > 0).sum(axis=1), 1)
    chance = ((table == 2).sum(axis=1) + 0.5) / (said + 1)
    for _ in range(rounds):
        log = []
        for truth in (chance, 1 - chance):
            weight = counts * truth
            total = np.log(weight.sum() + 1)
            for i in range(LABELERS):
                heard = table[:, i] > 0  # silence says nothing
                each = np.bincount(table[:, i], weight, 3)[1:] + 1
                total = total + np.where(heard, np.log(each[table[:, i] - 1] / each.sum()), 0)
            log.append(total)
        chance = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return chance


def fit_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier | None:
    """Trains on the votes for every candidate in all texts; they arrive as counts of each possible pattern."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py()
                taken = [s for spans in base_spans(text).values() for s in spans]
                seen.update((kind, *votes(text, kind, start, end)) for kind, start, end in candidates(text, taken))
        yield pa.RecordBatch.from_pydict({"pattern": [",".join(map(str, p)) for p in seen], "n": pa.array(seen.values(), pa.int64())},
                                         pa.schema([("pattern", pa.string()), ("n", pa.int64())]))

    some = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9]"))
    rows = some.mapInArrow(count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    if not rows:
        return None
    keys = [r["pattern"].split(",") for r in rows]
    patterns, counts = [tuple(map(int, k[1:])) for k in keys], np.array([r["n"] for r in rows], float)
    chance = estimate(patterns, counts)
    x = np.array([SpanClassifier.features(k[0], p) for k, p in zip(keys, patterns)])
    share, weights = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(2000):
        weights -= 0.5 * (x.T @ (share * (1 / (1 + np.exp(-np.clip(x @ weights, -50, 50))) - chance)) + 1e-4 * weights)
    return SpanClassifier(weights)


def find_spans(text: str, model: SpanClassifier | None) -> dict[str, list[Span]]:
    """All spans by kind: the base ones, and the candidates that the classifier accepts."""
    out = base_spans(text) | {k: [] for k in OTHER_KINDS}
    if model:
        taken = [s for spans in out.values() for s in spans]
        for kind, start, end in candidates(text, taken):
            if model.accepts(kind, votes(text, kind, start, end)):
                out[kind].append((start, end))
    return out


def written(spans: dict[str, list[Span]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k in kinds for s, e in spans[k])


def redact(text: str, spans: dict[str, list[Span]]) -> str:
    """The text with each span replaced by its kind, as in <EMAIL>. Of overlapping spans, the first gives the name."""
    out, at = [], 0
    for start, end, kind in sorted((s, -e, k) for k, found in spans.items() for s, e in found):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, -end)
    return "".join([*out, text[at:]])


def tag_personal_data(docs: DataFrame, model: SpanClassifier | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: how many spans of each base kind, a digest of the base spans, and all spans.

    Spans are written kind:start:end in characters, the end exclusive. A null text is empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [[] for _ in BASE_KINDS], [], []
            for value in batch.column(1):
                found = find_spans(value.as_py() or "", model)
                for column, k in zip(counts, BASE_KINDS):
                    column.append(len(found[k]))
                digests.append(hashlib.sha256(written(found, BASE_KINDS).encode()).hexdigest())
                spans.append(written(found, BASE_KINDS + OTHER_KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["key", *[f"n_{k}" for k in BASE_KINDS], "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
            .mapInArrow(tag, f"key {kind}, {counts}, base_sha256 string, spans string").withColumnRenamed("key", id_col))


def redact_personal_data(docs: DataFrame, model: SpanClassifier | None, text_col: str = "text") -> DataFrame:
    """The rows with every span replaced by its kind. Texts without digits or `@`, and nulls, stay as they are."""

    @F.udf("string", useArrow=True)
    def clean(text):
        return redact(text, find_spans(text, model)) if text else text
    text = F.col(text_col)
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@]"), clean(F.when(text.rlike("[0-9@]"), text))).otherwise(text))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """The personal data in every document."""
    docs = documents(spark, base)
    return tag_personal_data(docs, fit_classifier(docs))

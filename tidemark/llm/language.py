"""Language identification with a small byte convolutional network.

Filters of several widths slide over the bytes of fixed-length windows; each filter's largest
response in a window feeds a softmax over the languages. The network is trained in numpy on a
bounded sample of labelled texts and then applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents

WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 16

#: Labelled texts used for training: about this many of each language.
TRAINING_TEXTS = 1000

#: Windows computed together.
BATCH_WINDOWS = 256

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; one that is null has none."""
    @F.udf("boolean", useArrow=True)
    def found(value):
        return LETTER.search(value or "") is not None
    return found(text)


def _byte_classes() -> np.ndarray:
    """Letters of either case share a class, all other ASCII is one, and each other byte has its own; 0 pads."""
    classes = np.ones(256, np.uint8)
    classes[65:91] = classes[97:123] = np.arange(2, 28)
    classes[128:] = np.arange(28, 156)
    return classes


CLASSES = _byte_classes()
CLASS_COUNT = 156


def windows(text: bytes) -> np.ndarray:
    """A text's byte classes in rows of one window each, the last one padded."""
    rows = max(1, -(-len(text) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[:len(text)] = CLASSES[np.frombuffer(text, np.uint8)]
    return out.reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Weights: for each width, filters of shape (width, byte class, filter); then the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    layer: np.ndarray
    bias: np.ndarray

    def tables(self) -> list[list[tuple[int, np.ndarray]]]:
        """Responses to pairs of neighbouring bytes, so that a filter costs one look-up for every two of them."""
        out = []
        for f in self.filters:
            parts = []
            for at in range(0, len(f), 2):
                pair = f[at][:, None] + (f[at + 1][None] if at + 1 < len(f) else np.zeros((1, CLASS_COUNT, 1), np.float32))
                parts.append((at, np.ascontiguousarray(pair.reshape(-1, f.shape[2]), np.float32)))
            out.append(parts)
        return out

    def predict(self, rows: np.ndarray, tables: list) -> np.ndarray:
        """Probabilities of each language for each window."""
        rows = rows.astype(np.int64)
        pairs = np.zeros_like(rows)
        pairs[:, :-1] = rows[:, :-1] * CLASS_COUNT + rows[:, 1:]
        pairs[:, -1] = rows[:, -1] * CLASS_COUNT
        pooled = []
        for width, parts in zip(WIDTHS, tables):
            steps = WINDOW - width + 1
            total = sum(table[pairs[:, at:at + steps]] for at, table in parts)
            pooled.append(total.max(axis=1))
        return _softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.layer + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, batch: int = 64,
          rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fits the network to labelled windows by gradient descent with Adam."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(languages, [rng.normal(0, 0.1, (w, CLASS_COUNT, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.layer, net.bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    each = np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for part in np.array_split(order, max(1, len(order) // batch)):
            x, n = rows[part], len(part)
            best, pooled = [], []
            for width, f in zip(WIDTHS, net.filters):
                steps = WINDOW - width + 1
                total = sum(f[k][x[:, k:k + steps]] for k in range(width))
                best.append(total.argmax(axis=1))
                pooled.append(np.take_along_axis(total, best[-1][:, None], axis=1)[:, 0])
            seen = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = _softmax(seen @ net.layer + net.bias)
            error[np.arange(n), labels[part]] -= 1
            error /= n
            back = (error @ net.layer.T) * (seen > 0)
            grads = []
            for i, (width, f) in enumerate(zip(WIDTHS, net.filters)):
                grad, own = np.zeros_like(f), back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):
                    np.add.at(grad[k], (np.take_along_axis(x, best[i] + k, axis=1), each[None]), own)
                grads.append(grad)
            step += 1
            for w, g, m, v in zip(weights, [*grads, seen.T @ error, error.sum(axis=0)], first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                  texts: int = TRAINING_TEXTS, seed: int = 0) -> ByteNetwork | None:
    """Trains on about `texts` labelled texts of each language.

    The sample goes by the texts' hashes, and each text gives one window from its middle. Rows
    without a text or label are not used, nor are those labelled `und`, which is no language; without
    any other row there is no network.
    """
    rows = labelled.where((F.col(label_col) != UNKNOWN) & (F.length(text_col) > 0))
    counts = rows.groupBy(label_col).count().collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, texts / r["count"]))])
    place = F.pmod(F.xxhash64(text_col, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    middle = F.greatest(F.lit(1), F.expr(f"cast(length(`{text_col}`) div 2 as int)") - WINDOW // 2)
    # repeated texts share a hash, so the limit keeps a large group of copies from filling the sample
    sample = (rows.select(F.col(label_col).alias("label"), place.alias("place"), F.substring(text_col, middle, F.lit(WINDOW)).alias("part"),
                          share[F.col(label_col)].alias("share"))
              .where("place < share").select("label", "place", "part").distinct()
              .orderBy("place", "label", "part").limit(2 * texts * len(counts)).collect())
    languages = sorted({r["label"] for r in sample})
    if not languages:
        return None
    parts = np.concatenate([windows(r["part"].encode()[:WINDOW]) for r in sample])
    return train(parts, np.array([languages.index(r["label"]) for r in sample]), languages, seed=seed)


def _classify(batches: Iterator[pa.RecordBatch], net: ByteNetwork | None) -> Iterator[pa.RecordBatch]:
    tables = net.tables() if net else []

    def judge(texts: list[str]) -> tuple[list[str], list[float]]:
        found, parts = [LETTER.search(t) is not None for t in texts], []
        for text, letters in zip(texts, found):
            if letters:
                parts.append(windows(text.encode()))
        if not parts or net is None:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows = np.concatenate(parts)
        odds = np.concatenate([net.predict(rows[i:i + BATCH_WINDOWS], tables) for i in range(0, len(rows), BATCH_WINDOWS)])
        odds *= (rows > 1).sum(axis=1, keepdims=True) + 1e-3  # windows count by their letters
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        by_text = iter(_normal(np.add.reduceat(odds, starts)))
        labels, scores = [], []
        for letters in found:
            chances = next(by_text) if letters else None
            labels.append(net.languages[chances.argmax()] if letters else UNKNOWN)
            scores.append(float(chances.max()) if letters else 0.0)
        return labels, scores

    for batch in batches:
        labels, scores, group, size = [], [], [], 0
        for text in batch.column(batch.num_columns - 1):
            group.append(text.as_py() or "")
            size += len(group[-1])
            if size >= WINDOW * BATCH_WINDOWS:
                for out, more in zip((labels, scores), judge(group)):
                    out += more
                group, size = [], 0
        for out, more in zip((labels, scores), judge(group)):
            out += more
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
                                         [*batch.schema.names[:-1], "lang_pred", "score"])


def _normal(odds: np.ndarray) -> np.ndarray:
    return np.minimum(odds / odds.sum(axis=1, keepdims=True), 1)


def predict_languages(docs: DataFrame, net: ByteNetwork | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns in `keep` (all others by default), with lang_pred and its score from 0 to 1.

    A text that is null or has no letter is `und` with a score of 0, and so is every text without a network.
    """
    names = keep if keep is not None else [c for c in docs.columns if c != text_col]
    kept = docs.select(*[F.col(c).alias(f"in_{i}") for i, c in enumerate(names)], F.col(text_col).alias("text"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    out = kept.mapInArrow(lambda batches: _classify(batches, net), f"{fields}{', ' if fields else ''}lang_pred string, score double")
    return out.select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(names)], "lang_pred", "score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled ones; `held_out` marks the rest."""
    docs = documents(spark, base).select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    net = fit_languages(docs.where(~F.col("held_out")))
    return predict_languages(docs, net, keep=["doc_id", "held_out"])

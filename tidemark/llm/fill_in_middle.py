"""Fill-in-the-middle training texts, cut with a learned index of token boundaries.

A text's tokens are runs of letters and single other characters; it is cut after a given number of
them. The boundaries' offsets rise with their rank, so straight segments predict them: each segment is
fitted to stay within ERROR characters of all its boundaries, and one byte per boundary stores what is
left. A cut is then found by predicting its offset from its rank and adding the stored
residual, which is exact, with an eighth of the memory of the offsets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Of 100 documents, so many are rearranged, and of 100 rearranged ones so many begin with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20

#: Boundaries that a segment begins with, and its largest error: residuals fit into one byte.
SEGMENT = 1024
ERROR = 127

#: Characters of text that are indexed together.
GROUP_CHARS = 2_000_000

ADDED = ["n", "form", "prefix_chars", "middle_chars", "output"]
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


class RankIndex:
    """Offsets by rank: error-bounded straight segments and the residual of every offset."""

    def __init__(self, offsets: np.ndarray, segment: int = SEGMENT):
        starts = np.arange(0, len(offsets), segment)
        while True:
            # each segment is a line from its first offset to its last
            ends = np.append(starts[1:], len(offsets)) - 1
            slopes = (offsets[ends] - offsets[starts]) / np.maximum(ends - starts, 1)
            self.starts, self.base, self.slopes = starts, offsets[starts], slopes
            sizes = np.diff(starts, append=len(offsets))
            residuals = offsets - self._predict(np.arange(len(offsets)), np.repeat(np.arange(len(starts)), sizes))
            wide = np.maximum.reduceat(np.abs(residuals), starts) > ERROR if len(starts) else np.zeros(0, bool)
            if not wide.any():
                self.residuals = residuals.astype(np.int8)
                return
            starts = np.sort(np.concatenate([starts, starts[wide] + sizes[wide] // 2]))

    def _predict(self, ranks: np.ndarray, segments: np.ndarray) -> np.ndarray:
        return self.base[segments] + np.rint((ranks - self.starts[segments]) * self.slopes[segments]).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks, np.searchsorted(self.starts, ranks, "right") - 1) + self.residuals[ranks]


def boundaries(text: str) -> np.ndarray:
    """Where the text begins and where each of its tokens ends, in characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122) & (codes < 128)
    ends = np.ones(len(codes), bool)
    ends[:-1] = ~(letter[:-1] & letter[1:])
    return np.concatenate([[0], np.flatnonzero(ends) + 1])


def _rearrange(texts: list[str], draws: np.ndarray) -> Iterator[tuple]:
    """The columns of RESULT for each text; `draws` has its four random numbers."""
    # texts lie one after another, one character apart, so that the boundaries of all of them rise
    found = [boundaries(t) for t in texts]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    first = np.cumsum(sizes) - sizes
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    index = RankIndex(np.concatenate(found) + np.repeat(begins, sizes))
    cuts = np.sort(draws[:, :2] % sizes[:, None], axis=1)
    cuts = index[(first[:, None] + cuts).ravel()].reshape(-1, 2) - begins[:, None]
    for text, size, (start, end), (_, _, third, fourth) in zip(texts, sizes.tolist(), cuts.tolist(), draws.tolist()):
        if not text or third % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            yield size - 1, "plain", None, None, text
            continue
        prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
        if fourth % 100 < SUFFIX_FIRST:
            yield size - 1, "spm", start, end - start, suffix + prefix + middle
        else:
            yield size - 1, "psm", start, end - start, prefix + suffix + middle


def _groups(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= GROUP_CHARS:
            yield slice(start, at + 1)
            start, size = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _draws(key: Column, seed: int) -> Column:
    """Four numbers of 32 bits from the digest of the seed and a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Adds the rearranged text as `output`, with its number of tokens `n`, its `form`, prefix_chars and middle_chars.

    Nine of ten texts are cut into prefix, middle and suffix at two random token boundaries, and become
    `psm` (prefix, suffix, middle) or `spm` (suffix, prefix, middle), each part after its mark. The others,
    empty ones, and those that contain a mark stay `plain`, with null lengths. A null text is empty. The
    id alone decides the cuts, so a second run gives the same; rows repeated under one id get equal
    results, and null ids share theirs. Columns named like the added ones are replaced.
    """
    @F.arrow_udf(RESULT)
    def rearranged(texts: pa.Array, draws: pa.Array) -> pa.Array:
        whole, numbers = texts.to_pylist(), draws.flatten().to_numpy().reshape(-1, 4)
        rows = [row for part in _groups(whole) for row in _rearrange(whole[part], numbers[part])]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], ADDED)

    result = rearranged(F.coalesce(F.col(text_col), F.lit("")), _draws(F.col(id_col), seed))
    taken = "_" + "_".join(docs.columns)  # a name that no column has
    return docs.withColumn(taken, result).withColumns({c: F.col(taken)[c] for c in ADDED}).drop(taken)


def restored(form: Column, output: Column) -> Column:
    """The original text, from a rearranged one and its form alone."""
    def between(start: str, end: str) -> Column:
        after = F.substring(output, F.lit(len(start) + 1), F.length(output))
        return F.substring_index(after, end, 1)

    def behind(mark: str) -> Column:
        return F.substring(output, F.instr(output, mark) + len(mark), F.length(output))
    middle = behind(MIDDLE)
    psm = F.concat(between(PREFIX, SUFFIX), middle, F.substring_index(behind(SUFFIX), MIDDLE, 1))
    spm = F.concat(F.substring_index(behind(PREFIX), MIDDLE, 1), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_fill_in_middle(spark: SparkSession, base: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    return fill_in_middle(documents(spark, base).select("doc_id", "text")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))

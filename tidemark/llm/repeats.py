"""Removes long passages that occur more than once, found with suffix arrays.

Every window of 400 bytes has an anchor, its 32 bytes with the smallest hash, so equal windows
share their anchor and its place in them. The text around anchors that occur more than once is gathered by
anchor. There one suffix array orders the texts from their anchors on, and another one orders what stands before the
anchors, read backwards. Two windows are equal if the common prefixes in both orders are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import bit_filter, documents, durable, filter_blocks, look_up, with_bits

REPEAT_BYTES = 400
ANCHOR_BYTES = 32

#: Bytes of text sorted in one task, on average.
BUCKET_BYTES = 4_000_000

#: Low bits of an anchor's order that hold its place, so that the first of equal ones wins.
PLACE_BITS = np.uint64(28)


def _hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the 32 bytes from each place on, by doubling."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < ANCHOR_BYTES:
        h = (h[:-width] ^ h[:-width] >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + h[width:]
        width *= 2
    return (h ^ h >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def anchors(data: np.ndarray, size: int = REPEAT_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: the anchor's hash, the first and last start, and the anchor's place."""
    if len(data) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    h, span = _hashes(data), size - ANCHOR_BYTES + 1
    order = h >> PLACE_BITS << PLACE_BITS | np.arange(len(h), dtype=np.uint64)
    padded = np.full(-(-len(order) // span) * span, np.iinfo(np.uint64).max)
    padded[:len(order)] = order
    blocks = padded.reshape(-1, span)  # a window's least is that of a block's end and of the next one's start
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - size + 1
    least = np.minimum(behind[:starts], ahead[span - 1:span - 1 + starts]) & np.uint64((1 << 28) - 1)
    first = np.flatnonzero(np.diff(least, prepend=least[0] + np.uint64(1)))
    places = least[first].astype(np.int64)
    return h[places], first, np.append(first[1:], starts) - 1, places


#: Symbols in one number that compares like them.
STEP = 8


def suffix_array(symbols: np.ndarray, depth: int = REPEAT_BYTES, places: np.ndarray | None = None) -> np.ndarray:
    """Places, all or the given ones, in the order of their suffixes' first `depth` symbols, which are from 1 to 255.

    Each round compares eight more symbols of those suffixes that are equal so far.
    """
    ahead = np.lib.stride_tricks.sliding_window_view(np.concatenate([symbols, np.zeros(depth + STEP, np.uint8)]).astype(np.uint8), STEP)
    places = np.arange(len(symbols)) if places is None else places.copy()
    group, todo = np.zeros(len(places), np.int64), np.arange(len(places))  # those with a common start so far form a group
    for at in range(0, depth, STEP):
        if not len(todo):
            break
        part = places[todo]
        key = ahead[np.minimum(part + at, len(ahead) - 1)].view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((key, group[todo]))
        places[todo], key, groups = part[order], key[order], group[todo]  # groups are in order already
        new = np.append(True, (key[1:] != key[:-1]) | (groups[1:] != groups[:-1]))
        group[todo] = todo[np.maximum.accumulate(np.where(new, np.arange(len(todo)), 0))]
        tied = ~new
        tied[:-1] |= ~new[1:]
        todo = todo[tied]
    return places


def common_prefixes(symbols: np.ndarray, order: np.ndarray, depth: int = REPEAT_BYTES) -> np.ndarray:
    """How many symbols, up to `depth`, each suffix of a suffix array shares with the one before it."""
    padded = np.concatenate([symbols, np.zeros(depth, np.uint8)]).astype(np.uint8)
    shared, same = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for at in range(depth):
        same = same[padded[order[same] + at] == padded[order[same - 1] + at]]
        shared[same] += 1
    return shared


def repeated_starts(regions: list[bytes], places: np.ndarray, size: int = REPEAT_BYTES) -> list[np.ndarray]:
    """For each region, with its anchor's place, whether the `size` bytes from each start on occur in another region too.

    Equal windows have their anchor at the same place, so they agree in the bytes before and from the anchor on.
    Bytes of UTF-8 are below 245, which leaves symbols for the ends.
    """
    symbols = np.frombuffer(b"\xff".join([b"", *regions, b""]), np.uint8) + np.uint8(2)  # ends become 1
    lengths = np.array([len(r) for r in regions])
    at = np.cumsum(lengths + 1) - lengths + places

    def ordered(text: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each region's rank in a suffix array of the places where they begin, and the common prefixes."""
        order = suffix_array(text, size, begins)
        rank = np.empty(len(text) + 1, np.int64)
        rank[order] = np.arange(len(order))
        return rank[begins], common_prefixes(text, order, size)

    after, shared_after = ordered(symbols, at)
    before, shared_before = ordered(symbols[::-1], len(symbols) - at)
    starts = lengths - size + 1
    out = np.zeros(starts.sum(), bool)
    base = np.cumsum(starts) - starts
    for ahead in range(size - ANCHOR_BYTES + 1):  # bytes of a window before its anchor
        some = np.flatnonzero((places >= ahead) & (places - ahead < starts))
        key = np.cumsum(shared_before < ahead)[before[some]] * len(regions) + np.cumsum(shared_after < size - ahead)[after[some]]
        order = np.argsort(key)
        same = np.flatnonzero(np.diff(key[order]) == 0)
        found = some[order[np.concatenate([same, same + 1])]]
        out[base[found] + places[found] - ahead] = True
    return np.split(out, base[1:])


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of the runs of true values, and the places after them."""
    edge = np.diff(marked.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = REPEAT_BYTES) -> DataFrame:
    """Per row: `kept`, the text's bytes outside repeated passages, and how many bytes and runs were removed.

    A byte goes if a string of `size` bytes that covers it starts anywhere else too, in the same
    text or another one; strings are judged on the input. A null text is empty. Ids must not repeat. An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1)):
                found.append(anchors(np.frombuffer(text.as_py(), np.uint8), size))
                rows += [i] * len(found[-1][0])
            parts = [np.concatenate(p) for p in zip(*found)] if found else [np.empty(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(p.astype(np.uint64).view(np.int64)) for p in parts]],
                                             ["doc", "anchor", "first", "last", "place"])

    spans = docs.mapInArrow(find, f"doc {kind}, anchor long, first long, last long, place long")
    spans = durable(spans)
    total = spans.count()
    placed = with_bits(spans, F.xxhash64("anchor"), filter_blocks(total))
    again = look_up(placed, bit_filter(placed, least=2)).where("_found").drop("_found")
    wanted = again.groupBy("doc").agg(F.collect_list(F.struct("anchor", "first", "last", "place")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(batch.column(0), batch.column(1), batch.column(2)):
                data, found = text.as_py(), spans.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc.as_py()] * len(found), batch.column(0).type), pa.array([s["anchor"] for s in found], pa.int64()),
                    pa.array([s["first"] for s in found], pa.int64()), pa.array([s["place"] - s["first"] for s in found], pa.int64()),
                    pa.array([data[s["first"]:s["last"] + size] for s in found], pa.binary())], ["doc", "anchor", "first", "place", "region"])

    regions = docs.join(wanted, "doc").mapInArrow(cut, f"doc {kind}, anchor long, first long, place long, region binary")
    buckets = max(1, total * size // BUCKET_BYTES)

    def sort(table: pa.Table) -> pa.Table:
        """Repeated starts of each region. Equal regions are sorted once: all their windows are repeats."""
        texts = table["region"].to_pylist()
        place = {t: i for i, t in enumerate(dict.fromkeys(texts))}
        count = np.bincount([place[t] for t in texts])
        marked = repeated_starts(list(place), table["place"].to_numpy()[np.unique([place[t] for t in texts], return_index=True)[1]], size)
        docs_, firsts, lasts = [], [], []
        for i, (text, first) in enumerate(zip(texts, table["first"].to_pylist())):
            at = place[text]
            s, e = ([0], [len(text) - size + 1]) if count[at] > 1 else _runs(marked[at])
            docs_ += [i] * len(s)
            firsts += [first + int(x) for x in s]
            lasts += [first + int(x) - 1 + size for x in e]
        return pa.table([table["doc"].take(pa.array(docs_, pa.int64())), pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64())], ["doc", "begin", "end"])

    cuts = (regions.withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets))).groupBy("bucket")
            .applyInArrow(sort, f"doc {kind}, begin long, end long")
            .groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("cuts")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch.column(1), batch.column(2)):
                data, out, at, runs, end = text.as_py(), [], 0, 0, -1
                for begin, stop in sorted((c["begin"], c["end"]) for c in cuts.as_py() or []):
                    runs += begin > end
                    end = max(end, stop)
                    if begin > at:
                        out.append(data[at:begin])
                    at = max(at, stop)
                kept = b"".join([*out, data[at:]])
                rows.append((kept, len(data), len(data) - len(kept), runs))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [()] * 4, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]], ["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.join(cuts, "doc", "left").mapInArrow(remove, f"doc {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("doc", id_col))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document without the passages of 400 bytes that occur more than once."""
    return remove_repeats(documents(spark, base)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Packs tokenised documents into training sequences of a fixed length.

Documents are dealt into random groups. In each group, first-fit decreasing puts the documents'
remainders into sequences; a tournament tree of the room left finds the first sequence that
fits. What room then stays is filled by cutting documents of the emptiest sequences.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import WordMemory, default_vocabulary, encoder
from tidemark.llm.common import documents

SEQUENCE_TOKENS = 2048

#: The id that ends each document.
END_ID = 1

#: Characters of text in a group, on average.
GROUP_CHARS = 8_000_000

Piece = tuple[int, int, int]  # document, first token, tokens


class RoomTree:
    """A tournament tree over the room left in each sequence: every node has the most room below it."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """The first sequence with room for so many tokens, from which they are taken."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            node += most[node] < size
        most[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return found


def pack(sizes: list[int], length: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents of these sizes once.

    Every sequence is full, or has a power of two of tokens: those need no padding.
    """
    full = [[(doc, start, length)] for doc, size in enumerate(sizes) for start in range(0, size - length + 1, length)]
    rest = sorted(((size % length, doc) for doc, size in enumerate(sizes) if size % length), key=lambda x: (-x[0], x[1]))
    if not rest:
        return full
    tree, packed = RoomTree(len(rest), length), {}
    for size, doc in rest:
        packed.setdefault(tree.take(size), []).append((doc, sizes[doc] - size, size))

    # the emptiest sequences fill the room in the fullest
    ordered = sorted(packed.values(), key=lambda s: -sum(p[2] for p in s))
    room = [length - sum(p[2] for p in s) for s in ordered]
    to, last = 0, len(ordered) - 1
    while to < last:
        if not room[to]:
            to += 1
        elif not ordered[last]:
            last -= 1
        else:
            doc, start, size = ordered[last].pop()
            moved = min(size, room[to])
            ordered[to].append((doc, start, moved))
            room[to] -= moved
            room[last] += moved
            if moved < size:
                ordered[last].append((doc, start + moved, size - moved))
    ordered = [s for s in ordered if s]
    return [*full, *ordered[:-1], *_in_powers(ordered[-1], length)]


def _in_powers(pieces: list[Piece], length: int) -> Iterator[list[Piece]]:
    """Cuts the last sequence into such that have a power of two of tokens."""
    left = sum(p[2] for p in pieces)
    if left == length:
        yield pieces
        return
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out = []
        while room:
            doc, start, size = pieces.pop()
            out.append((doc, start, min(size, room)))
            if size > room:
                pieces.append((doc, start + room, size - room))
            room -= out[-1][2]
        yield out


@functools.cache
def _packed_ids(path: str) -> WordMemory:
    return WordMemory(encoder(path), lambda ids: ids.astype("<u4").tobytes())


def _pack_group(table: pa.Table, path: str, length: int) -> pa.Table:
    """The pieces of one group's documents. Rows are put in an order of their own, so that a second run gives the same."""
    table = table.sort_by([("key", "ascending"), ("text", "ascending")])
    end = np.array([END_ID], "<u4").tobytes()
    ids = [b"".join(found) + end for found in _packed_ids(path).read(t.as_py() for t in table["text"])]
    sizes = [len(i) // 4 for i in ids]
    group = table["group"][0].as_py() if len(table) else 0
    rows = []
    for number, sequence in enumerate(pack(sizes, length)):
        offset = 0
        for doc, start, size in sequence:
            rows.append((doc, start, size, zlib.crc32(ids[doc][4 * start:4 * (start + size)]), sizes[doc], group << 32 | number, offset))
            offset += size
    doc, *numbers = zip(*rows)
    tokens = np.frombuffer(b"".join(ids[d][4 * start:4 * (start + size)] for d, start, size, *_ in rows), "<i4")
    ends = np.cumsum([0, *numbers[1]])
    pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))
    return pa.table([table["key"].take(pa.array(doc)), *[pa.array(n, pa.int64()) for n in numbers], pieces],
                    ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_TOKENS,
               vocabulary: str | None = None) -> DataFrame:
    """One row for each piece of a document: where it begins there, its place in a sequence, and its token ids.

    The `ids` of a sequence's pieces, joined in the order of their `offset`, are the sequence to train on.
    A null text is empty: its end id is packed alone. Rows repeated under one id are packed each for
    itself. An empty table gives no sequences.
    """
    path = vocabulary or default_vocabulary()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("key"), text.alias("text"))
    chars = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = chars // GROUP_CHARS + 1
    kind = docs.schema[id_col].dataType.simpleString()
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("key", F.substring("text", 1, 64)), F.lit(groups)))
    return (dealt.groupBy("group").applyInArrow(
        lambda table: _pack_group(table, path, length),
        f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")
        .withColumnRenamed("key", id_col))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's pieces are in sequences of 2048 tokens, with a checksum in place of their ids."""
    return pack_texts(documents(spark, base)).drop("ids")

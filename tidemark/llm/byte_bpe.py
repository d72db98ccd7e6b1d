"""Byte-level BPE encoding and decoding with recursive SQL in each partition.

Each Python worker holds the vocabulary in an embedded DuckDB. New words become rows, one for each
token and its position. A recursive query joins neighbouring tokens with the table of merges and contracts
the leftmost pair of the smallest rank in every word at once, until no word has a pair left.
Decoding joins ids with the vocabulary and aggregates their bytes in order of position.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents

#: What is encoded separately: contractions, then letters, digits or marks with the space before them, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A space before other text always begins a match of PATTERN, so texts can be cut there.
CERTAIN_CUT = re.compile(r"(?= \S)")

#: Longer matches are encoded in blocks of so many bytes.
BLOCK = 64

#: Rows that one recursive query may make.
QUERY_ROWS = 10_000_000

#: Stretches of text, and matches of the pattern, that a worker remembers; and the longest stretch worth it.
REMEMBERED = 400_000
REMEMBERED_CHARS = 64

#: Characters of text whose new words are encoded together.
GROUP_CHARS = 4_000_000

TABLES = """
CREATE TABLE vocabulary AS SELECT id, code, (length(code) // 2)::INT AS size FROM tokens;
CREATE TABLE merges AS
WITH cuts AS (SELECT id, code, size, unnest(range(1, size)) AS cut FROM vocabulary)
SELECT a.id AS first, b.id AS second, (c.id::BIGINT << 8 | c.size) << 32 AS rank
FROM cuts c JOIN vocabulary a ON a.code = left(c.code, 2 * cut) JOIN vocabulary b ON b.code = substring(c.code, 2 * cut + 1);
"""

#: words(word, start, code) has each word's bytes as hexadecimal text; no two words touch. A merge's rank holds
#: the new token's id and size, and leaves room for the position, so the smallest sum is the leftmost pair of the smallest rank.
ENCODE = """
WITH RECURSIVE parts(word, place, after, id, done) AS (
    SELECT word, start + nth, start + nth + 1, v.id, false
    FROM (SELECT *, unnest(range(length(code) // 2))::INT AS nth FROM words) w JOIN vocabulary v ON v.code = substring(w.code, 2 * nth + 1, 2)
  UNION ALL
    SELECT word, p.place, CASE WHEN p.place = b.place THEN b.place + b.size ELSE p.after END,
           CASE WHEN p.place = b.place THEN b.merged ELSE p.id END, b.merged IS NULL
    FROM parts p LEFT JOIN (
        SELECT word, (best & 4294967295)::INT AS place, (best >> 32 & 255)::INT AS size, (best >> 40)::INT AS merged
        FROM (SELECT a.word, min(m.rank + a.place) AS best
              FROM parts a JOIN parts b ON b.place = a.after JOIN merges m ON m.first = a.id AND m.second = b.id
              WHERE NOT a.done GROUP BY a.word)) b USING (word)
    WHERE NOT p.done AND (b.merged IS NULL OR p.place <= b.place OR p.place >= b.place + b.size)
)
SELECT list(id ORDER BY place) AS ids FROM parts WHERE done GROUP BY word ORDER BY word
"""

DECODE = """
SELECT unhex(string_agg(code, '' ORDER BY place)) AS bytes
FROM (SELECT word, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM encoded) JOIN vocabulary USING (id)
GROUP BY word ORDER BY word
"""


#: A piece of text's ids, as little-endian numbers of 32 bits, and the bytes decoded from them.
Coded = tuple[bytes, bytes]


def _slices(lists: pa.ListArray) -> Iterator[bytes]:
    """Each list of ids as little-endian numbers of 32 bits."""
    data = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
    ends = (4 * np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))).tolist()
    return (data[start:end] for start, end in zip([0, *ends], ends))


class RecursiveEncoder:
    """Encodes as the tiktoken library does with a file of ranks and PATTERN, without special tokens."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.db = duckdb.connect(config={"threads": 1})
        self.db.register("tokens", pa.table({"id": pa.array(ranks.values(), pa.int32()), "code": [t.hex() for t in ranks]}))
        self.db.execute(TABLES)
        self.db.unregister("tokens")
        self.ranks, self.bytes_of = ranks, {rank: token for token, rank in ranks.items()}
        self.words: dict[str, Coded] = {}
        self.stretches: dict[str, Coded] = {}

    def _contract(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of each word. A word of n bytes takes up to n steps of as many rows, so few long ones share a query."""
        start = 0
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        costs = np.append(0, np.cumsum(sizes**2 // 2 + 1))
        while start < len(words):
            end = max(start + 1, int(np.searchsorted(costs, costs[start] + QUERY_ROWS, "right")) - 1)
            places = np.append(0, np.cumsum(sizes[start:end - 1] + 1)).astype(np.int32)
            self.db.register("words", pa.table({"word": np.arange(end - start, dtype=np.int32), "start": places,
                                                "code": [w.hex() for w in words[start:end]]}))
            yield from _slices(self.db.sql(ENCODE).to_arrow_table()["ids"].combine_chunks())
            start = end

    def _contract_long(self, word: bytes) -> bytes:
        """Ids of a long word, from blocks encoded apart.

        Tokens are a word's encoding if every two neighbours, encoded together, give themselves again. Where two
        blocks meet and this fails, the tokens around are encoded anew as one block, further each time.
        """
        def contract(words: list[bytes]) -> list[list[int]]:
            return [np.frombuffer(ids, "<u4").tolist() for ids in self._contract(words)]
        runs, reach = contract([word[i:i + BLOCK] for i in range(0, len(word), BLOCK)]), 4
        while True:
            seams = list({(a[-1], b[0]) for a, b in zip(runs, runs[1:])})
            found = contract([self.bytes_of[a] + self.bytes_of[b] for a, b in seams])
            right = {s for s, ids in zip(seams, found) if ids == list(s)}
            if len(right) == len(seams):
                return np.array([i for run in runs for i in run], "<u4").tobytes()
            joined, anew = runs[:1], []
            for run in runs[1:]:
                last = joined[-1]
                if (last[-1], run[0]) in right or anew and anew[-1] == len(joined) - 1:
                    joined.append(run)
                    continue
                joined[-1:] = [r for r in (last[:-reach], last[-reach:] + run[:reach]) if r]
                anew.append(len(joined) - 1)
                if run[reach:]:
                    joined.append(run[reach:])
            for at, ids in zip(anew, contract([b"".join(map(self.bytes_of.__getitem__, joined[at])) for at in anew])):
                joined[at] = ids
            runs, reach = joined, 2 * reach

    def _learn(self, words: set[str]) -> None:
        """Encodes new matches of PATTERN, and decodes them again. A word that is a token needs no merges."""
        coded = {w: w.encode() for w in words}
        ids = {w: np.array([self.ranks[b]], "<u4").tobytes() for w, b in coded.items() if b in self.ranks}
        short = [w for w, b in coded.items() if len(b) <= BLOCK and w not in ids]
        ids.update(zip(short, self._contract([coded[w] for w in short])))
        ids.update((w, self._contract_long(b)) for w, b in coded.items() if w not in ids)
        self.words.update(zip(ids, zip(ids.values(), self.decode(list(ids.values())))))

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes of each list of ids, which are little-endian numbers of 32 bits. Not every list is valid UTF-8."""
        offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
        self.db.register("encoded", pa.table({"word": np.arange(len(encoded), dtype=np.int32), "ids": ids}))
        filled = np.flatnonzero(np.diff(offsets)).tolist()
        decoded = [b""] * len(encoded)
        for at, text in zip(filled, self.db.sql(DECODE).to_arrow_table()["bytes"].to_pylist()):
            decoded[at] = text
        return decoded

    def read(self, texts: Iterable[str]) -> Iterator[Coded]:
        """Encodes and decodes each text."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._read(group)
                group, size = [], 0
        yield from self._read(group)

    def _read(self, texts: list[str]) -> Iterator[Coded]:
        for memory in (self.stretches, self.words):
            if len(memory) > REMEMBERED:
                memory.clear()
        split = [CERTAIN_CUT.split(t) for t in texts]
        begins = {s[0] for s in split}.difference(self.stretches)
        others = list(set(itertools.chain.from_iterable(s[1:] for s in split)).difference(self.stretches))
        # all but what a text begins with start at a certain cut, so they are matched together
        found = regex.findall(PATTERN, "".join(others))
        for text in begins:
            found += regex.findall(PATTERN, text)
        if new := set(found).difference(self.words):
            self._learn(new)
        words = iter(found)
        for stretch in [*others, *begins]:
            left, parts = len(stretch), []
            while left:
                word = next(words)
                parts.append(self.words[word])
                left -= len(word)
            self.stretches[stretch] = parts[0] if len(parts) == 1 else tuple(map(b"".join, zip(*parts))) or (b"", b"")
        for stretches in split:
            yield tuple(map(b"".join, zip(*map(self.stretches.__getitem__, stretches))))
        for stretch in [*others, *begins]:
            if len(stretch) > REMEMBERED_CHARS:
                del self.stretches[stretch]


@functools.cache
def encoder(path: str) -> RecursiveEncoder:
    """The worker's encoder for a file of ranks."""
    return RecursiveEncoder(path)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """The rows with a column `ids`: each text's token ids. A null text has none; an input column `ids` is replaced."""
    path = ranks or default_ranks()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = [e for e, _ in encoder(path).read(t.as_py() or "" for t in texts)]
        ends = np.cumsum([0, *(len(e) // 4 for e in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
    return docs.withColumn("ids", ids(F.col(text_col)))


def decode_ids(rows: DataFrame, ids_col: str = "ids", ranks: str | None = None) -> DataFrame:
    """The rows with a column `decoded`: the bytes of the tokens of `ids_col`. Null ids give null."""
    path = ranks or default_ranks()

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        lists = [np.array(i.as_py() or [], "<u4").tobytes() for i in ids]
        return pa.array([d if i.is_valid else None for i, d in zip(ids, encoder(path).decode(lists))], pa.binary())
    return rows.withColumn("decoded", decoded(F.col(ids_col)))


def round_trip_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """Per row: the number of tokens, and digests of the ids and of the bytes decoded from them.

    A null text is empty and has no tokens. Rows are independent: repeated ones give repeated results.
    """
    path = ranks or default_ranks()

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
                for ids, decoded in encoder(path).read(t.as_py() or "" for t in texts)]
        n, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select(F.col(id_col), digests(F.col(text_col)).alias("found")).select(id_col, "found.*")


def document_byte_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document, encoded to byte-level tokens and decoded again."""
    return round_trip_digests(documents(spark, base))

"""BPE encoding with forced boundaries, and decoding.

A merge can only join two neighbouring bytes if some token of the vocabulary holds them side by
side. Byte pairs that no token holds are therefore certain cuts: words are split there, the
fragments are encoded independently, and their ids are concatenated. As no fragment depends on
another, numpy merges those of many words at once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import documents

#: Words that a Python worker remembers, and the longest one worth it.
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARS = 40

#: Characters of text whose new words are encoded together.
GROUP_CHARS = 1_000_000

#: Characters below this are their own normal form, so words of them need no normaliser.
LATIN_END = 0x250

NO_MERGE = np.int32(2**31 - 1)


def _latin_pieces() -> re.Pattern:
    """How the pre-tokenizer splits lower-cased Latin text: contractions, letters, single digits, marks; a line feed ends a word."""
    of = {kind: "".join(re.escape(chr(c)) for c in range(LATIN_END) if unicodedata.category(chr(c))[0] == kind) for kind in "LN"}
    space = r"\t-\r \x85\xa0"
    return re.compile(f"\n|'s|'t|'re|'ve|'m|'ll|'d|[{of['L']}]+|[{of['N']}]|[^{space}{of['L']}{of['N']}]+")


def _byte_alphabet() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others as characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _PairTable:
    """Looks up many pairs of ids at once: hash tables, each holding what did not fit into the one before."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        shift = 44
        while len(keys):
            slots = self._slot(keys, shift)
            table = np.full(1 << (64 - shift), -1, np.int64)
            found = np.full(1 << (64 - shift), NO_MERGE, np.int32)
            table[slots], found[slots] = keys, values
            rest = table[slots] != keys
            self.levels.append((shift, table, found))
            keys, values, shift = keys[rest], values[rest], min(shift + 2, 56)

    @staticmethod
    def _slot(keys: np.ndarray, shift: int) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * shift) >> np.uint64(shift)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        out = np.full(len(keys), NO_MERGE, np.int32)
        for shift, table, found in self.levels:
            slots = self._slot(keys, shift)
            hit = table[slots] == keys
            out[hit] = found[slots[hit]]
        return out


class ForcedBoundaryEncoder:
    """Encodes and decodes with a byte-level BPE vocabulary that marks word ends.

    `path` names a tokenizers file whose normaliser treats words apart (white space separates
    them), without truncation, padding or post-processing. Results equal that library's.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix, vocab, byte_of = model["end_of_word_suffix"], model["vocab"], _byte_alphabet()
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.slow = re.compile(f"[^\\x00-{chr(LATIN_END - 1)}]|" + self.specials.pattern)
        self.latin, self.byte_of = _latin_pieces(), byte_of

        self.first = np.array([vocab[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])], np.int32)
        self.last = np.array([vocab[c + suffix] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])], np.int32)
        self.joined = np.zeros((256, 256), bool)
        for token in vocab.keys() - self.special.keys():
            held = [byte_of[c] for c in token.removesuffix(suffix)]
            self.joined[held[:-1], held[1:]] = True
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.rank = _PairTable(keys, np.arange(len(merges), dtype=np.int32))

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each piece's ids end."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ids = self.first[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        cut = np.ones(len(data), bool)  # whether a fragment begins here
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        cut[ends[:-1]] = True

        done = np.full(len(data), -1, np.int32)
        at, final = np.arange(len(data)), np.empty(len(data), bool)
        ranks = np.full(len(data), NO_MERGE, np.int32)  # of each symbol with the next one of its fragment
        open_ = np.flatnonzero(~cut[1:])
        ranks[open_] = self.rank(ids[open_], ids[open_ + 1])
        while len(ids):
            starts = np.flatnonzero(cut)
            sizes = np.diff(starts, append=len(ids))
            best = np.minimum.reduceat(ranks, starts)
            final = np.repeat(best == NO_MERGE, sizes)
            if final.any():
                done[at[final]] = ids[final]
                keep = ~final
                ids, at, cut, ranks = ids[keep], at[keep], cut[keep], ranks[keep]
                sizes, best = sizes[best != NO_MERGE], best[best != NO_MERGE]
                if not len(ids):
                    break
            merge = np.flatnonzero(ranks == np.repeat(best, sizes))
            touching = np.diff(merge, prepend=-2) == 1
            if touching.any():  # of "aaa", the first two are joined
                run = np.maximum.accumulate(np.where(touching, 0, np.arange(len(merge))))
                merge = merge[(np.arange(len(merge)) - run) % 2 == 0]
            ids[merge] = self.merged[ranks[merge]]
            keep = np.ones(len(ids), bool)
            keep[merge + 1] = False
            moved = merge - np.arange(len(merge))
            ids, at, cut, ranks = ids[keep], at[keep], cut[keep], ranks[keep]
            changed = np.concatenate([moved, moved[~cut[moved]] - 1])
            more = np.append(~cut[1:], False)[changed]
            ranks[changed[~more]] = NO_MERGE
            changed = changed[more]
            ranks[changed] = self.rank(ids[changed], ids[changed + 1])
        return done[done >= 0], np.cumsum(done >= 0)[ends - 1]

    def _other_pieces(self, word: str) -> list[bytes]:
        """Pieces of a word in any script."""
        pieces = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(word))
        return [bytes(map(self.byte_of.__getitem__, p)) for p, _ in pieces]

    def encode_words(self, words: list[str]) -> Iterator[np.ndarray]:
        """Ids of each word: text that begins and ends at white space or at the text's ends, without line feeds."""
        text = "\n".join(words)
        if self.slow.search(text):
            plain = [w for w in words if not self.slow.search(w)]
            quick = dict(zip(plain, self.encode_words(plain))) if plain else {}
            for w in words:
                yield quick[w] if w in quick else self._encode_other(w)
            return
        found = [p.encode() for p in self.latin.findall(text.lower())]
        found.append(b"\n")
        breaks = np.flatnonzero(np.fromiter((p == b"\n" for p in found), bool, len(found)))
        pieces = [p for p in found if p != b"\n"]
        if not pieces:
            yield from (np.empty(0, np.int32) for _ in words)
            return
        ids, ends = self._encode_pieces(pieces)
        bounds = np.append(0, ends)[breaks - np.arange(len(breaks))]
        start = 0
        for end in bounds.tolist():
            yield ids[start:end]
            start = end

    def _encode_other(self, word: str) -> np.ndarray:
        ids = [np.empty(0, np.int32)]
        for part in self.specials.split(word):
            if part in self.special:
                ids.append(np.array([self.special[part]], np.int32))
            elif pieces := self._other_pieces(part) if part else []:
                ids.append(self._encode_pieces(pieces)[0])
        return np.concatenate(ids)

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.empty(0, np.int32), *self.encode_words(split_words(text))])

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by spaces, as a vocabulary without a decoder is read back."""
        return " ".join(map(self.tokens.__getitem__, ids))


def split_words(text: str) -> list[str]:
    """Splits at spaces and line feeds; other white space stays within words for the encoder."""
    return text.replace("\n", " ").split(" ")


class WordMemory:
    """What `render` makes of the ids of words, for texts that share many of them."""

    def __init__(self, encoder: ForcedBoundaryEncoder, render: Callable):
        self.encoder, self.render, self.known = encoder, render, {"": None}

    def read(self, texts: Iterable[str]) -> Iterator[list]:
        """For each text, the rendered ids of its words; words without ids are left out."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._read(group)
                group, size = [], 0
        yield from self._read(group)

    def _read(self, texts: list[str]) -> Iterator[list]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": None}
        split = [split_words(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            self.known.update(zip(new, (self.render(ids) if len(ids) else None for ids in self.encoder.encode_words(new))))
        for words in split:
            yield list(filter(None, map(self.known.__getitem__, words)))
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del self.known[word]


@functools.cache
def encoder(path: str) -> ForcedBoundaryEncoder:
    """The worker's encoder for a vocabulary file."""
    return ForcedBoundaryEncoder(path)


@functools.cache
def _written(path: str) -> WordMemory:
    enc = encoder(path)
    number = {i: str(i) for i in enc.tokens}

    def render(ids: np.ndarray) -> tuple[str, str]:
        ids = ids.tolist()
        return " ".join([number[i] for i in ids]), " ".join([enc.tokens[i] for i in ids])
    return WordMemory(enc, render)


def _round_trip(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests = [], ([], [])
        for found in _written(path).read(t.as_py() or "" for t in batch.column(1)):
            ids, decoded = map(" ".join, zip(*found)) if found else ("", "")
            counts.append(ids.count(" ") + 1 if ids else 0)
            for out, text in zip(digests, (ids, decoded)):
                out.append(hashlib.sha256(text.encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), *[pa.array(d, pa.string()) for d in digests]],
            ["key", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_texts(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """The rows with a column `ids`: each text's token ids. A null text has none; an input column `ids` is replaced."""
    path = vocabulary or default_vocabulary()

    @F.udf("array<int>", useArrow=True)
    def ids(text):
        return encoder(path).encode(text or "").tolist()
    return docs.withColumn("ids", ids(F.col(text_col)))


def decode_ids(rows: DataFrame, ids_col: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """The rows with a column `decoded`: the tokens of `ids_col`, joined by spaces. Null ids give null."""
    path = vocabulary or default_vocabulary()

    @F.udf("string", useArrow=True)
    def decoded(ids):
        return None if ids is None else encoder(path).decode(ids)
    return rows.withColumn("decoded", decoded(F.col(ids_col)))


def round_trip_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Per row: the number of tokens, and digests of the ids and of the text decoded from them.

    A null text is empty and has no tokens. Rows are independent: repeated ones give repeated results.
    """
    path = vocabulary or default_vocabulary()
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _round_trip(batches, path),
        f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("key", id_col)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document, encoded and decoded again."""
    return round_trip_digests(documents(spark, base))

"""Byte-level encoding against the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.conftest import ROWS
from tidemark.llm import byte_bpe


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    with open(byte_bpe.default_ranks(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library(library):
    rng = random.Random(8)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "'s", "'LL", "9", "½", "é", "é", "日本", "\U0001f600", "<|endoftext|>", "==", ".", "\0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(4000)]
    texts += ["", " ", " a", "a ", "a" * 5000, "=" * 777, "".join(rng.choice("etaoinshr") for _ in range(20_000)), "日本語" * 900, " " * 3000 + "x", "ab" * 1500]
    encoder = byte_bpe.encoder(byte_bpe.default_ranks())
    for text, (ids, decoded) in zip(texts, encoder.read(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:99]
        assert decoded == text.encode()


def test_odd_rows_come_back(library, odd_docs, no_docs):
    found = {r["doc_id"]: r for r in byte_bpe.round_trip_digests(odd_docs).collect()}
    for i, text, _ in ROWS:
        ids = library.encode_ordinary(text or "")
        assert tuple(found[i])[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs)).collect()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)
    assert byte_bpe.round_trip_digests(no_docs).collect() == []

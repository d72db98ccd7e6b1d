"""Operators on single texts: encoding, packing, language, personal data."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import ROWS
from tidemark.llm import bpe, language, packing, personal_data, url_filter


def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_equals_the_library(spark, odd_docs, no_docs, sf001):
    tokenizer, encoder = library_tokenizer(), bpe.encoder(bpe.default_vocabulary())
    texts = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(200).collect()]
    for text in [*texts, "a\x1cb c\x85d Σς É x<|endoftext|>y I'LL 12½", "aaaaaaa", "ha" * 500, "İstanbul ﬁ ǅ", "--==" * 99]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)
    got = {r["doc_id"]: r["n_tokens"] for r in bpe.round_trip_digests(odd_docs).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, _ in ROWS}
    assert bpe.round_trip_digests(no_docs).collect() == []
    rows = bpe.decode_ids(bpe.encode_texts(odd_docs)).collect()
    assert all(r["decoded"] == encoder.decode(r["ids"]) for r in rows)


def test_packing_places_every_token_once(odd_docs, no_docs):
    tokenizer = library_tokenizer()
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t, _ in ROWS}
    seen, sequences = {i: 0 for i in ids}, {}
    for r in packing.pack_texts(odd_docs).orderBy("doc_id", "start").collect():
        own = ids[r["doc_id"]]
        assert r["start"] == seen[r["doc_id"]] and r["doc_tokens"] == len(own)
        seen[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:seen[r["doc_id"]]].tobytes())
        assert r["ids"] == own[r["start"]:seen[r["doc_id"]]].tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert seen == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 2048 or end < 2048 and end & (end - 1) == 0
    assert packing.pack_texts(no_docs).collect() == []


def test_language_on_held_out_documents(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    net = language.fit_languages(docs.where(~held_out))
    rows = language.predict_languages(docs.where(held_out), net).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
    odd = {r["doc_id"]: r for r in language.predict_languages(odd_docs, net).collect()}
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} == {1, 2, 3, 8}
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.fit_languages(no_docs) is None
    assert {r["lang_pred"] for r in language.predict_languages(odd_docs, None).collect()} == {"und"}


def test_documents_with_letters_stay_whatever_their_label(spark, odd_docs):
    some = F.when(F.col("doc_id") < 6, "und").otherwise("en")
    for label in (F.lit(None).cast("string"), F.lit("und"), some):
        left = corpus_pipeline.known_language(spark, odd_docs.withColumn("lang", label), "")
        assert {r["doc_id"] for r in left.collect()} == {4, 5, 6, 7}
    assert language.fit_languages(odd_docs.withColumn("lang", some)).languages == ["en"]
    labelled = corpus_pipeline.known_language(spark, odd_docs.withColumn("lang", F.when(F.col("doc_id") == 6, "en")), "")
    assert {r["doc_id"]: r["lang"] for r in labelled.collect()} == {4: "en", 5: "en", 6: "en", 7: "en"}  # the label it learned


def test_every_label_is_learned(spark):
    rows = [(f"{chr(97 + i % 26)}{chr(97 + i // 26)} " * 5, f"l{i}") for i in range(250)]
    net = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), texts=1)
    assert len(net.languages) == 250


def plain_spans(text: str) -> dict:
    """The base kinds by their plain patterns."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def luhn(number):
        each = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(x - 9 if x > 9 else x for x in each) % 10 == 0
    return {
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
        "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]}


def test_base_spans_equal_plain_patterns():
    # made-up fragments of addresses and numbers
    parts = ["1", "4", "25", "a", "@", "@b.c", ".", "-", " ", "+1", "(", "4111111111111111", "5500-0000-0000-0004", "x@y.zz", "1.2.3.4", "é"]
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_personal_data_is_tagged_and_redacted(spark, odd_docs, no_docs):
    # made-up credentials and numbers
    text = 'my account 123 4567 8912 and token = "0123456789abcdef0123456789abcdef01234567", mail a.b@example.com'
    docs = spark.createDataFrame([(i, text) for i in range(20)] + [(99, "nothing to see, page 7")], "doc_id long, text string")
    model = personal_data.fit_classifier(docs)
    found = {r["doc_id"]: r["spans"] for r in personal_data.tag_personal_data(docs, model).collect()}
    assert found[99] == "" and "email:" in found[0] and "secret:" in found[0]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(docs, model).collect()}
    assert "<EMAIL>" in clean[0] and "example" not in clean[0] and clean[99] == "nothing to see, page 7"
    assert personal_data.tag_personal_data(odd_docs, personal_data.fit_classifier(odd_docs)).count() == len(ROWS)
    assert personal_data.fit_classifier(no_docs) is None


def test_keys_of_any_length_are_candidates():
    for size in (20, 200, 201, 5000):
        key = ("a1B2c3D4e5" * size)[:size]  # a made-up key
        assert list(personal_data.candidates(f"token = {key}.", [])) == [("secret", 8, 8 + size)]


def test_url_rules_and_words(spark):
    urls = ["https://A.Example.com/en/x?q#f", "http://www.example.com/en/1", "http://b.net/fr/2", "http://x.org", None, "no-address", "http://com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("html", F.lit("<p>example words</p>"))
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge_urls(pages).collect()}
    assert rows == {0: ("a.example.com", "/en/x", "example.com/en/"), 1: ("www.example.com", "/en/1", "www.example.com/en/"),
                    2: ("b.net", "/fr/2", "net/fr/"), 3: ("x.org", "", None), 4: ("", "", None), 5: ("", "", None), 6: ("com", "", None)}
    assert url_filter.judge_urls(pages.where("false")).collect() == []
    long = "pneumonoultramicroscopicsilicovolcanoconiosis"
    assert url_filter.Segmenter({long: 1, "sky": 3}).split("q" * 300 + long + "sky") == ("q" * 300, long, "sky")
    assert url_filter.Segmenter({"blue": 5, "sky": 5, "bluesk": 1}).split("bluesky") == ("blue", "sky")


def test_long_words_are_found_in_long_names(spark):
    long = "abcdefghijklmnopqrstuvwxyzab"
    names = spark.createDataFrame([("zz" * 150 + long + "sky",), ("abcdefghijklmnopqrstu",)], "name string")
    counts = spark.createDataFrame([(long, 1), ("sky", 9), (long + "x", 5)], "word string, count long")
    found = {r["name"]: r["words"] for r in url_filter.split_names(names, counts).collect()}
    assert found == {"zz" * 150 + long + "sky": ["zz" * 150, long, "sky"], "abcdefghijklmnopqrstu": ["abcdefghijklmnopqrstu"]}


def test_rare_words_split_names(spark):
    common = " ".join(map("".join, itertools.product("abcdefghijklmnop", repeat=4)))
    urls = ["http://zuzu.bad.com/", "http://zyzy.good.com/", "http://zuzuzuzu.org/", "http://zyzyzyzy.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn(
        "html", F.when(F.col("page_id") == 0, F.lit(f"{common} zuzu zyzy")))
    rows = url_filter.judge_urls(pages, [("bad.com", "/", "block"), ("good.com", "/", "allow")]).collect()
    assert {r["page_id"]: r["verdict"] for r in rows} == {0: "block", 1: "allow", 2: "block", 3: "allow"}

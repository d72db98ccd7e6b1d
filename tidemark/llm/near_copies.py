"""Near-duplicate documents: an exact Jaccard join on word n-grams with token-combination prefixes.

Tokens are hashed n-grams, ordered from rare to frequent. Two sets that are alike must share
one of their first tokens, so only those are indexed, rarest first. A document made mostly of
frequent tokens is indexed by pairs of neighbouring frequent tokens instead, from a longer
prefix: far fewer documents share a pair than a token. Documents that meet in the index are then
verified on their whole sets.

Why pairs suffice: let two sets differ in d tokens. Among the first 2d + 2 tokens of their union, some
two neighbours are common to both, and these are neighbours in both sets too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import bit_filter, components, documents, durable, filter_blocks, join_groups, look_up, text_slices, with_bits

NGRAM_WORDS = 5

#: Tokens in one bucket of the index, on average.
BUCKET_TOKENS = 2_000_000

#: A token is frequent if at least so many documents, and this share of them, have it.
FREQUENT_DOCS = 64
FREQUENT_SHARE = 0.01

#: Documents of one cluster that a task compares with each other, and the pivots compared with all of them.
PART_DOCS = 2048
PIVOTS = 8

REMEMBERED_WORDS = 200_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(32)


def ngrams(text: str | None, words: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams; a shorter text is one n-gram, an empty one has none.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(WORDS.__getitem__, found), np.uint64, len(found))
    size = min(words, len(found))
    h = np.full(len(found) - size + 1, size, np.uint64)
    for at in range(size):
        h = h * MIX + each[at:len(found) - size + 1 + at]
    return np.unique(_mixed(h))


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(tokens.tobytes()), "big", signed=True)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its set's size and id. Besides, rows with a null size: tokens that are frequent in a batch, and in how many of its sets."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            sets = [ngrams(t.as_py(), words) for t in batch.column(1)]
            ids = [_set_id(s) for s in sets]
            tokens, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *dict(zip(ids, sets)).values()]), return_counts=True)
            often = counts >= max(2, FREQUENT_SHARE * len(sets))
            n, m = len(sets), int(often.sum())
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column(0), pa.nulls(m, batch.column(0).type)]),
                pa.array([*map(len, sets), *[None] * m], pa.int64()),
                pa.array([*ids, *tokens[often].view(np.int64).tolist()], pa.int64()),
                pa.array([1] * n + counts[often].tolist(), pa.int64())], ["doc", "n", "id", "docs"])

    return docs.mapInArrow(describe, f"doc {docs.schema['doc'].dataType.simpleString()}, n long, id long, docs long")


def _index(docs: DataFrame, words: int, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Per set and token that another set has too: the number of sets that share it; 0 marks a pair of frequent tokens.

    Tokens travel packed, 48 bits each with 16 for the set's place in its batch, and are counted
    bucket by bucket. `rare` is how many of a set's tokens aren't frequent.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            sets = {_set_id(s): s for s in (ngrams(t.as_py(), words) for t in batch.column(1)) if len(s)}
            heads, singles, pairs = [], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for at, (key, tokens) in enumerate(sets.items()):
                often = np.isin(tokens, frequent, assume_unique=True)
                rare, known = tokens[~often], tokens[often]
                heads.append((key, len(tokens), len(rare)))
                singles.append(rare >> np.uint64(16) << np.uint64(16) | np.uint64(at))
                if len(rare) <= len(tokens) // 5:
                    known = known[:2 * (len(tokens) // 4 + 1)]
                    both = _mixed(known[:-1] * MIX + known[1:])
                    pairs.append(both >> np.uint64(16) << np.uint64(16) | np.uint64(at))
            if not heads:
                continue
            head, packed = np.array(heads, np.int64).tobytes(), np.concatenate(singles)
            place = ((packed >> np.uint64(16)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            packed, bounds = packed[order], np.searchsorted(place[order], np.arange(buckets + 1))
            rows = [(b, head, packed[s:e].tobytes()) for b, (s, e) in enumerate(zip(bounds, bounds[1:])) if e > s]
            if len(both := np.concatenate(pairs)):
                rows.append((-1 - abs(heads[0][0]), head, both.tobytes()))  # not counted, so each batch's stay apart
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                             ["bucket", "sets", "tokens"])

    def count(table: pa.Table) -> pa.Table:
        heads = [np.frombuffer(h.as_py(), np.int64).reshape(-1, 3) for h in table["sets"]]
        packed = [np.frombuffer(t.as_py(), np.uint64) for t in table["tokens"]]
        starts = np.cumsum([0, *map(len, heads)])[:-1]
        of = np.concatenate([(p & np.uint64(0xFFFF)).astype(np.int64) + s for p, s in zip(packed, starts)])
        head, tokens = np.concatenate(heads), np.concatenate(packed) >> np.uint64(16)
        shared = np.zeros(len(tokens), np.int64)
        if table["bucket"][0].as_py() >= 0:
            order = np.lexsort((head[of, 0], tokens))
            of, tokens = of[order], tokens[order]
            first = np.diff(tokens, prepend=tokens[0] + np.uint64(1)) != 0
            new = first | (np.diff(head[of, 0], prepend=0) != 0)  # copies in other batches count once
            of, tokens, first = of[new], tokens[new], first[new]
            starts = np.flatnonzero(first)
            sizes = np.diff(starts, append=len(tokens))
            shared = np.repeat(sizes, sizes)
            keep = shared > 1
            of, tokens, shared = of[keep], tokens[keep], shared[keep]
        key, n, rare = head[of].T
        return pa.table([pa.array(c) for c in (key, n, rare, tokens.astype(np.int64), shared)], ["id", "n", "rare", "token", "shared"])

    return (docs.mapInArrow(pack, "bucket long, sets binary, tokens binary").groupBy("bucket")
            .applyInArrow(count, "id long, n long, rare long, token long, shared long"))


class _Overlaps:
    """Counts common tokens of one set with many others at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        of, tokens = np.repeat(np.arange(len(sets)), self.sizes), np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.of, self.tokens = of[order], tokens[order]

    def alike(self, one: np.ndarray) -> np.ndarray:
        """Places of the sets with a similarity of 0.8 or more."""
        starts, ends = np.searchsorted(self.tokens, one), np.searchsorted(self.tokens, one, "right")
        sizes = ends - starts
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        common = np.bincount(self.of[at], minlength=len(self.sizes))
        return np.flatnonzero(5 * common >= 4 * (len(one) + self.sizes - common))


def _verify(table: pa.Table) -> pa.Table:
    """Links within one part of a cluster: enough of them to connect all that are alike, not every pair.

    Members are compared with each other. In the second round, members are compared with the
    `visitor` rows only, and a link to each component they are alike to is enough.
    """
    docs, labels = table["doc"].to_pylist(), table["label"].to_pylist()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["tokens"]]
    visitors = [i for i, v in enumerate(table["visitor"].to_pylist()) if v]
    found, links = _Overlaps(sets), []
    if visitors:
        for i in visitors:
            near = {labels[j]: docs[j] for j in found.alike(sets[i]).tolist() if labels[j] != labels[i]}
            links += [(docs[i], other) for other in near.values()]
    else:
        root = list(range(len(docs)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i
        for i, one in enumerate(sets):
            for j in found.alike(one).tolist():
                if (a := top(i)) != (b := top(j)):
                    root[a] = b
                    links.append((docs[i], docs[j]))
    a, b = zip(*links) if links else ((), ())
    return pa.table([pa.array(a, table.schema.field("doc").type), pa.array(b, table.schema.field("doc").type)], ["a", "b"])


def near_copy_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = NGRAM_WORDS,
                         frequent_docs: int = FREQUENT_DOCS, part_docs: int = PART_DOCS) -> DataFrame:
    """Per row: doc_id, the number of its n-grams, and the smallest id among all documents reachable by links.

    Two documents are linked when their n-gram sets have a Jaccard similarity of 0.8 or more. A
    document without words, or with a null text, has no n-grams and is linked with nothing. Repeated
    rows share a result. Rows with a null id are their own component, which is null. An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    described = durable(_describe(docs, words))
    members = described.where("n is not null").select("doc", "n", F.col("id").alias("set"))
    total, tokens = members.agg(F.count("*"), F.sum("n")).first()
    if not tokens:
        return members.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("doc").alias("component_id"))
    # at most n-grams per document / FREQUENT_SHARE tokens reach this count
    often = (described.where("n is null").groupBy("id").agg(F.sum("docs").alias("docs"))
             .where(F.col("docs") >= max(frequent_docs, FREQUENT_SHARE * total)).select("id").toArrow()["id"])
    frequent = np.sort(often.to_numpy().astype(np.int64).view(np.uint64))

    # one document stands for all with the same set
    sets = durable(members.where("n > 0 and doc is not null").groupBy("set", "n").agg(F.min("doc").alias("doc"), F.count("*").alias("copies")))

    known = _index(docs, words, frequent, max(1, tokens // BUCKET_TOKENS)).groupBy("id", "n", "rare").agg(
        F.sort_array(F.collect_list(F.when(F.col("shared") > 0, F.struct("shared", "token")))).alias("singles"),
        F.collect_list(F.when(F.col("shared") == 0, F.col("token"))).alias("pairs"))
    # tokens that no other set has come first in the prefix; a set with more of them than may differ has no partner
    own = F.col("rare") - F.size("singles")
    left = F.expr("cast(n div 5 as int)") + 1 - own
    entries = known.withColumns({"own": own, "left": left.cast("int")}).where("left > 0").select(
        F.col("id").alias("set"), "n", "own", F.explode(F.concat(F.slice("singles.token", F.lit(1), F.col("left")), F.transform("pairs", lambda p: -p - 1))).alias("token"))
    entries = durable(entries.join(sets, ["set", "n"]).select("token", "own", "doc"))
    leaders = durable(entries.groupBy("token").agg(F.min(F.struct("own", "doc")).alias("first"), F.count("*").alias("size")).where("size > 1"))
    met = (join_groups(entries.select("token", "doc"), leaders, "token", "size", entries.count())
           .select(F.col("doc").alias("a"), F.col("first.doc").alias("b")).where("a <> b").distinct())
    clusters = components(met).withColumnsRenamed({"node": "doc", "component": "cluster"})

    sizes, met_docs = durable(clusters.groupBy("cluster").agg(F.count("*").alias("size"))), clusters.count()
    parts = F.ceil(F.col("size") / part_docs)
    placed = durable(join_groups(clusters, sizes, "cluster", "size", met_docs).select(
        "doc", "cluster", parts.alias("parts"), F.pmod(F.xxhash64("doc"), parts).alias("part")))
    wanted = with_bits(placed.select("doc"), F.xxhash64("doc"), filter_blocks(met_docs))
    candidates = look_up(with_bits(docs, F.xxhash64("doc"), filter_blocks(met_docs)), bit_filter(wanted, least=1)).where("_found")

    @F.udf("binary", useArrow=True)
    def tokens_of(text):
        return ngrams(text, words).tobytes()

    whole = durable(candidates.join(placed, "doc").dropDuplicates(["doc"]).select("doc", "cluster", "parts", "part", tokens_of("text").alias("tokens")))
    plain = whole.withColumns({"visitor": F.lit(False), "label": F.col("doc")})
    large = whole.where("parts > 1")
    own_tokens = entries.groupBy("doc").agg(F.min("own").alias("own"))
    pivots = (large.select("doc", "cluster").join(own_tokens, "doc")
              .groupBy("cluster", F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(PIVOTS)).alias("seat")).agg(F.min(F.struct("own", "doc")).alias("first"))
              .select(F.col("first.doc").alias("doc")))

    def everywhere(rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def linked(rows: DataFrame) -> DataFrame:
        return (rows.select("cluster", "part", "doc", "label", "visitor", "tokens").groupBy("cluster", "part")
                .applyInArrow(_verify, f"a {kind}, b {kind}"))

    guests = everywhere(plain.join(pivots, "doc"))
    links = durable(linked(plain.unionByName(guests)))
    found = components(links)
    if not large.isEmpty():
        # what is not in its cluster's largest component is compared with the whole cluster
        labelled = durable(large.join(found.withColumnRenamed("node", "doc"), "doc", "left").withColumn("label", F.coalesce("component", "doc")).drop("component"))
        main = (labelled.groupBy("cluster", "label").count().groupBy("cluster")
                .agg(F.max(F.struct("count", "label"))["label"].alias("main"), F.sum("count").alias("size")))
        apart = (join_groups(labelled, main, "cluster", "size", labelled.count()).where("label <> main")
                 .drop("main", "size").withColumn("visitor", F.lit(True)))
        found = components(links.union(linked(labelled.withColumn("visitor", F.lit(False)).unionByName(everywhere(apart)))))

    in_class = durable(sets.join(found.withColumnRenamed("node", "doc"), "doc", "left").select(
        F.struct("set", "n").alias("key"), "copies", F.coalesce("component", "doc").alias("component")))
    rows = members.withColumn("key", F.struct("set", "n"))
    own_row = rows.where("n = 0 or doc is null").withColumn("component", F.col("doc"))
    return (join_groups(rows.where("n > 0 and doc is not null"), in_class, "key", "copies", total).drop("copies").unionByName(own_row)
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows without near copies: of each group the one with the smallest id stays. Rows with a null id stay."""
    groups = near_copy_components(docs, id_col, text_col)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_copy_components(documents(spark, base))

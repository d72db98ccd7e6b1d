"""Document fingerprints: a Merkle tree over paragraphs and sections.

Leaves are paragraphs, long ones cut into pieces; eight leaves make a section, and the sections make the
root. Equal roots mean equal texts. Where roots differ, differing sections and leaves show
which part was edited, and the share of common leaves says how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents

#: A leaf is a paragraph with its line end; one longer than this is cut every so many characters.
LEAF_CHARS = 64
LEAVES = rf"[^\n]{{1,{LEAF_CHARS}}}\n?|\n"
SECTION_LEAVES = 8

#: Rows that one task puts in order, and the most such ranges.
RANGE_ROWS = 512
MAX_RANGES = 65536


def leaf_hashes(text: Column) -> Column:
    """64-bit hashes of a text's leaves, in order; none for an empty text."""
    return F.transform(F.regexp_extract_all(text, F.lit(LEAVES), F.lit(0)), lambda leaf: F.xxhash64(leaf))


def section_hashes(leaves: Column) -> Column:
    starts = F.when(F.size(leaves) > 0, F.sequence(F.lit(1), F.size(leaves), F.lit(SECTION_LEAVES)))
    return F.coalesce(F.transform(starts, lambda at: F.xxhash64(F.slice(leaves, at, F.lit(SECTION_LEAVES)))),
                      F.array().cast("array<bigint>"))


def fingerprint(leaves: Column) -> Column:
    """The root, a colon, and 8 hex digits for each leaf."""
    root = F.substring(F.sha2(F.array_join(section_hashes(leaves).cast("array<string>"), ","), 256), 1, 32)
    short = F.transform(leaves, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.concat(root, F.lit(":"), F.lower(F.array_join(short, "")))


def likeness(a: Column, b: Column) -> Column:
    """Twice the common leaves over the leaves of both, repeated ones counted once; 1 for two empty texts."""
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def edited_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections in which two texts' trees differ."""
    differ = F.zip_with(section_hashes(a), section_hashes(b), lambda x, y: ~x.eqNullSafe(y))
    return F.filter(F.transform(differ, lambda d, i: F.when(d, i)), lambda i: i.isNotNull())


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are not above a value, by binary search."""
    if not bounds:
        return F.lit(0)
    array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])

    def step(at: Column, width: Column) -> Column:
        inside = at + width <= len(bounds)
        return F.when(inside & (F.get(array, at + width - 1) <= value), at + width).otherwise(at)
    return F.aggregate(steps, F.lit(0), step)


def with_next(df: DataFrame, order_col: str, carried: list[str]) -> DataFrame:
    """Adds `next`, a struct of the carried columns of the row that follows in descending order; the first follows the last.

    Rows are dealt into ranges of the order column, so each is shuffled once and no task sees more
    than one range. The largest row of each range is also sent to the range above it. Rows that tie
    on the order column follow each other by the hash of what they carry. A null counts as the smallest value.
    """
    lowest = -(1 << 63)
    keyed = df.withColumn("_order", F.coalesce(F.col(order_col).cast("long"), F.lit(lowest)))
    ranges = min(MAX_RANGES, df.count() // RANGE_ROWS)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted({int(x) for x in keyed.approxQuantile("_order", shares, 1 / (4 * ranges))}) if shares else []
    ranged = keyed.withColumn("_range", _range_of(F.col("_order"), bounds))
    ties = F.xxhash64(*carried)
    # one row a range, at most MAX_RANGES
    tops = ranged.groupBy("_range").agg(F.max(F.struct("_order", ties.alias("_tie"))).alias("top")).orderBy("_range").collect()
    if not tops:
        return df.withColumn("next", F.struct(*carried))
    sent = [(t["_range"], t["top"]["_order"], t["top"]["_tie"], tops[(i + 1) % len(tops)]["_range"]) for i, t in enumerate(tops)]
    sent = df.sparkSession.createDataFrame(sent, "_range int, _order long, _tie long, _to int")
    guests = (ranged.withColumn("_tie", ties).join(F.broadcast(sent), ["_range", "_order", "_tie"])
              .drop("_tie", "_range").withColumnRenamed("_to", "_range").withColumn("_guest", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc("_order"), F.desc(ties))
    return (ranged.withColumn("_guest", F.lit(False)).unionByName(guests)
            .withColumn("next", F.lead(F.struct(*carried)).over(order))
            .where(~F.col("_guest")).drop("_guest", "_order", "_range"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints each text and an edited version of it, and compares it with that and with the next text.

    The edited text has its last half, rounded down, replaced by as much of the start of the next
    text in descending order of ids; the first text follows the last. `edited_sections` has the numbers of the
    sections that the edit touched, found by comparing the trees. A null text is empty. An
    empty table gives an empty result; a table of one row follows itself.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    leaves = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("leaves", leaf_hashes(F.col("text")))
    paired = with_next(leaves, "doc_id", ["text", "leaves"])
    half = F.expr("cast(n_chars div 2 as int)")
    edited = paired.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                           F.substring("next.text", F.lit(1), half)))
    hashed = edited.withColumn("edited_leaves", leaf_hashes(F.col("edited")))
    return hashed.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("leaves")).alias("fingerprint"), fingerprint(F.col("edited_leaves")).alias("edited_fingerprint"),
        likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("leaves"), F.col("next.leaves")).alias("near_next"),
        edited_sections(F.col("leaves"), F.col("edited_leaves")).alias("edited_sections"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to an edited version and to another document."""
    return fingerprint_edits(documents(spark, base))

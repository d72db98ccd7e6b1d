"""Exact de-duplication in two passes over a Bloom filter.

The first pass hashes every text into a filter that remembers the bits set more than once.
The second pass looks each text up: a text whose bits were all set more than once may be
repeated and is compared by its SHA-256; every other text is known to be unique and passes
straight through, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import HOT_SHARE, bit_filter, documents, durable, filter_blocks, look_up, with_bits

ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds keep_id, group_size, kept and text_sha256 to every row.

    Texts are equal when they are identical; a null text counts as empty. Of equal texts, the row
    with the largest id is kept. Rows repeated under one id share its decision, and a null id is
    smaller than any other. Input columns named like an added one are replaced. An empty table
    gives an empty result.
    """
    columns = [c for c in docs.columns if c not in ADDED]
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = docs.count()
    placed = with_bits(docs.select(*columns), F.xxhash64(text), filter_blocks(total))
    digested = look_up(placed, bit_filter(placed, least=2)).withColumn("text_sha256", F.sha2(text, 256))

    groups = durable(digested.where("_found").groupBy(F.col("text_sha256").alias("_digest"))
                     .agg(F.max(id_col).alias("_keep"), F.count("*").alias("_size")).where("_size > 1"))
    hot = F.col("_size") >= max(2, total // HOT_SHARE)
    same = F.col("text_sha256") == F.col("_digest")
    beside_hot = digested.join(F.broadcast(groups.where(hot)), same, "left")
    straight = beside_hot.where(~F.col("_found") | F.col("_digest").isNotNull())
    compared = (beside_hot.where(F.col("_found") & F.col("_digest").isNull()).drop("_digest", "_keep", "_size")
                .join(groups.where(~hot), same, "left"))
    keep = F.when(F.col("_digest").isNull(), F.col(id_col)).otherwise(F.col("_keep"))
    return straight.unionByName(compared).select(
        *columns, keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_col).eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each text, with the columns it came with.

    Rows that repeat a text under its largest id, or under no id, are reduced to any one of them.
    """
    plain = docs.select(*[F.col(c).alias(f"in_{c}") for c in docs.columns])
    kept = mark_copies(plain, f"in_{id_col}", f"in_{text_col}").where("kept")
    # only repeated texts are shuffled
    left = kept.where("group_size = 1").unionByName(kept.where("group_size > 1").dropDuplicates(["text_sha256"]))
    return left.select(*[F.col(f"in_{c}").alias(c) for c in docs.columns])


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return mark_copies(documents(spark, base).select("doc_id", "text")).drop("text")


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

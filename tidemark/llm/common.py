"""Helpers shared by the corpus operators: checkpoints, bit filters, joins with hot keys, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import job_folder
from tidemark.sources.tables import read_table, written

#: Bits in one bitmap of bitmap_construct_agg.
BLOCK_BITS = 32768

#: A bit filter's largest size: 16384 bitmaps of 4 KB, 64 MB. A fuller filter lets more rows pass, never fewer.
MAX_BLOCKS = 16384

#: A key with at least one row in so many is joined by broadcast; there are at most as many such keys.
HOT_SHARE = 4096

#: Bytes and rows of text that a Python worker works on at once.
SLICE_BYTES = 4_000_000
SLICE_ROWS = 50_000

#: Edges that one task takes in a round of `components`.
ROUND_ROWS = 1_000_000


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def durable(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder.

    A lost executor then costs a read, not a recomputation. A session without a checkpoint
    folder gets one of its own.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(job_folder(df.sparkSession, "operators"))
    return df.checkpoint()


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches into parts with a bounded size of text, one longer text aside. Spark bounds a batch's rows only."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = done = 0
        while start < len(batch):
            end = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, done + SLICE_BYTES, "right"))))
            yield batch.slice(start, end - start)
            start, done = end, ends[end - 1]


def filter_blocks(keys: int, bits_per_key: int = 16) -> int:
    return min(MAX_BLOCKS, max(1, -(-keys * bits_per_key // BLOCK_BITS)))


def with_bits(rows: DataFrame, key_hash: Column, blocks: int) -> DataFrame:
    """Adds a key's place in a bit filter: the block, and two bits of it."""
    return rows.withColumn("_hash", key_hash).withColumns({
        "_block": F.expr(f"cast(pmod(_hash, {blocks}) as int)"),
        "_bit1": F.expr(f"shiftrightunsigned(_hash, 20) & {BLOCK_BITS - 1}"),
        "_bit2": F.expr(f"shiftrightunsigned(_hash, 42) & {BLOCK_BITS - 1}")}).drop("_hash")


def bit_filter(placed: DataFrame, least: int) -> DataFrame:
    """Bitmaps of the bits that at least so many rows of `with_bits` have."""
    bits = placed.select("_block", F.explode(F.array("_bit1", "_bit2")).alias("_bit"))
    return durable(bits.groupBy("_block", "_bit").count().where(F.col("count") >= least)
                   .groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits")))


def look_up(placed: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Adds `_found`, whether a filter has both bits of a row, in place of the columns of `with_bits`."""
    def has(bit: str) -> Column:
        byte = F.expr(f"cast(conv(hex(substring(_bits, cast({bit} div 8 as int) + 1, 1)), 16, 10) as bigint)")
        return F.getbit(byte, F.expr(f"cast({bit} % 8 as int)")) == 1
    found = F.coalesce(has("_bit1") & has("_bit2"), F.lit(False))
    return placed.join(F.broadcast(bitmaps), "_block", "left").withColumn("_found", found).drop("_block", "_bit1", "_bit2", "_bits")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of rows with one row for each key, where a few keys may have most of the rows.

    `size` is the group column that counts a key's rows, and `total` the number of all rows. Hot
    keys are joined by broadcast, so their rows stay where they are.
    """
    hot = F.col(size) >= max(2, total // HOT_SHARE)
    marked = rows.join(F.broadcast(groups.where(hot).select(key, F.lit(True).alias("_hot"))), key, "left")
    return (rows.join(F.broadcast(groups.where(hot)), key)
            .unionByName(marked.where("_hot is null").drop("_hot").join(groups.where(~hot), key)))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): one row (node, component) for each node, with the component's smallest node.

    In each round every node takes the smallest label among its neighbours and then that label's own label,
    so long chains shorten quickly. It ends when no label changes. A round has as many tasks as its rows
    need, not one for each shuffle partition, since there are many rounds and the driver keeps a record of every task.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    tasks = -(-both.count() // ROUND_ROWS) or 1
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")).coalesce(tasks))
    while True:
        # merged, not broadcast: every round's labels would pass through the driver
        near = (both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").coalesce(tasks).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        jump = labels.select(F.col("node").alias("closer"), F.col("component").alias("further"))
        closer = labels.join(near.hint("merge"), "node").withColumn("closer", F.least("component", "near")).coalesce(tasks)
        new = written(closer.join(jump.hint("merge"), "closer").select(
            "node", F.least("closer", "further").alias("component"), F.col("component").alias("before")).coalesce(tasks))
        labels = new.select("node", "component")
        if new.where("component <> before").isEmpty():
            return labels

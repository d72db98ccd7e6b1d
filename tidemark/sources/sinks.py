"""Sinks: topic records, upsert streams, JDBC tables and bucketed files.

Topic records are shaped as ``key``/``value`` (and optionally ``topic``)
columns, which is what Spark's Kafka sink writes; the sink itself needs the
Kafka connector on the cluster. Spark's Kafka sink is at-least-once, so
upsert records carry a stable key and readers keep the last write per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_records(df: DataFrame, key: Sequence[str] = (), topic_col: str | None = None) -> DataFrame:
    """Rows as Kafka records: JSON value, JSON key of the key columns (or none)."""
    cols = [F.to_json(F.struct(*[c for c in df.columns if c != topic_col])).alias("value")]
    cols.insert(0, F.to_json(F.struct(*key)).alias("key") if key else F.lit(None).cast("string").alias("key"))
    if topic_col:
        cols.append(F.col(topic_col).alias("topic"))
    return df.select(*cols)


def upsert_records(df: DataFrame, key: Sequence[str], order: str, deleted: str | None = None) -> DataFrame:
    """Keyed records of an upsert stream; a null value is a delete (tombstone)."""
    value = F.to_json(F.struct(*df.columns))
    if deleted:
        value = F.when(~F.col(deleted), value)
    return df.select(F.to_json(F.struct(*key)).alias("key"), value.alias("value"), F.col(order).alias("order"))


def read_upsert(records: DataFrame, schema: str) -> DataFrame:
    """The table an upsert stream describes: the last write per key, tombstones removed."""
    last = records.groupBy("key").agg(F.max_by("value", "order").alias("value"))
    parsed = last.where(F.col("value").isNotNull()).select(F.from_json("value", schema).alias("r"))
    return parsed.select("r.*")


def write_kafka(df: DataFrame, servers: str, topic: str | None = None, checkpoint: str | None = None):
    """Append records to a topic (a fixed one, or each record's ``topic`` column)."""
    opts = {"kafka.bootstrap.servers": servers}
    if topic:
        opts["topic"] = topic
    if df.isStreaming:
        return df.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    df.write.format("kafka").options(**opts).save()
    return None


def write_jdbc(df: DataFrame, url: str, table: str, exclude: Sequence[str] = (), batch_size: int = 1000,
               properties: dict | None = None) -> None:
    """Append rows to a database table in batched inserts, leaving out ``exclude`` columns."""
    (df.drop(*exclude).write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def write_bucketed_files(df: DataFrame, path: str, bucket_col: str, fmt: str = "json",
                         max_records_per_file: int = 100_000) -> None:
    """Files in one folder per bucket value, rolled by row count."""
    (df.write.mode("append").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(bucket_col).format(fmt).save(path))


def write_routed(df: DataFrame, path: str, table_col: str, fmt: str = "parquet") -> None:
    """Each row to the folder of its target table."""
    df.write.mode("append").partitionBy(table_col).format(fmt).save(path)


def preview(df: DataFrame, label: str, rows: int = 20) -> None:
    """A labelled preview of a table, or a console sink for a stream."""
    if df.isStreaming:
        df.writeStream.format("console").queryName(label).start()
    else:
        print(f"== {label}")
        df.show(rows, truncate=False)

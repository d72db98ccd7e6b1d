"""Stream sources, idempotent batch sinks and the run loop."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "msg_id bigint, received_at timestamp, line string"
CHANGE_SCHEMA = "seq bigint, received_at timestamp, line string"
SENSOR_SCHEMA = "line_no bigint, received_at timestamp, line string"


def read_messages(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Message files as a stream, from the earliest file on."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def kafka_message_id(partition: Column, offset: Column) -> Column:
    """Offsets repeat in every partition of a topic; the id's top 16 bits hold the partition."""
    return F.shiftleft(partition.cast("bigint"), 47).bitwiseOR(offset)


def read_kafka_messages(spark: SparkSession, servers: str, topic: str, id_col: str) -> DataFrame:
    """Topic values as message rows: partition and offset as id, the broker time as arrival.

    Needs the Kafka connector on the cluster; a null value becomes ''.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(kafka_message_id(F.col("partition"), F.col("offset")).alias(id_col), F.col("timestamp").alias("received_at"),
                      F.coalesce(F.col("value").cast("string"), F.lit("")).alias("line"))


def write_batch_output(df: DataFrame, root: str, name: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one output of one micro-batch; a replay overwrites the same folder."""
    df.write.mode("overwrite").format(fmt).save(os.path.join(root, name, f"batch={batch_id}"))


def read_output(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(os.path.join(root, name))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", available_now: bool = True, name: str | None = None):
    """Run ``handler`` on each micro-batch with a checkpoint; returns the query.

    With ``available_now`` the query processes what is there and stops.
    """
    w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handler))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()

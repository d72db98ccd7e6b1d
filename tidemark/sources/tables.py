"""Loading the warehouse's input tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` under a base folder. Raw message tables
(``log_lines``, ``db_changes``, ``sensor_lines``) keep the message text in a
``line`` column next to its id and arrival time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import job_folder

RAW_TABLES = ("log_lines", "db_changes", "sensor_lines")
DIMENSION_TABLES = ("sku_info", "spu_info", "base_trademark", "base_category3",
                    "base_province", "base_dic", "route_config")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(base, name))


def written(df: DataFrame, *parts: str) -> DataFrame:
    """The rows, computed once and kept as a table in the shared checkpoint folder, for steps that several others read.

    Unlike a checkpoint, which keeps the size that Spark estimated for it, a table read again has its true size. A join's
    estimate is the product of its sides', so over some rounds of joins the estimate of checkpoints becomes a number of
    millions of digits, which fills the driver's memory. Readers of some values of the ``parts`` columns read only those rows' files.
    """
    path = job_folder(df.sparkSession, f"rounds-{uuid.uuid4().hex}")
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Lazy accessor for the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

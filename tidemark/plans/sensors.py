"""Temperature readings: parse, route, window, run and alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ingest import DECIMAL, INTEGER, parse_delimited
from tidemark.operators.ordering import running_totals
from tidemark.operators.patterns import rising_value_alerts
from tidemark.operators.topn import largest_values
from tidemark.operators.windows import with_tumbling

#: Bucket of a sensor's timeline (ms) and of the line sequence (lines).
SENSOR_BUCKET_MS = 600_000
LINE_BUCKET = 100_000

READING_FIELDS = [("sensor_id", "string", ""), ("ts", "bigint", INTEGER), ("temperature", "double", DECIMAL)]


def parse_readings(raw: DataFrame) -> DataFrame:
    """``sensor_id,epoch_ms,temperature`` lines as typed rows; bad lines are ``dirty``."""
    return (parse_delimited(raw, "line", READING_FIELDS, ",", keep=("line_no", "received_at"))
            .select("line_no", "received_at", "status", "sensor_id", "ts", "temperature", "raw"))


def clean_readings(raw: DataFrame) -> DataFrame:
    return parse_readings(raw).where(F.col("status") == "clean").drop("status", "raw")


def split_by_threshold(readings: DataFrame, threshold: float = 30.0) -> dict[str, DataFrame]:
    """``high`` above the threshold, ``low`` the rest (the threshold itself is low)."""
    tagged = readings.select("line_no", "sensor_id", "ts", "temperature",
                             F.when(F.col("temperature") > threshold, "high").otherwise("low").alias("side"))
    return {"all": tagged, "high": tagged.where(F.col("side") == "high"), "low": tagged.where(F.col("side") == "low")}


def sum_tumbling(readings: DataFrame, size: int = 5_000) -> DataFrame:
    return (with_tumbling(readings, "ts", size).groupBy("sensor_id", "window_start", "window_end")
            .agg(F.sum("temperature").alias("temperature_sum"), F.count(F.lit(1)).alias("readings")))


def cumulative_window_sum(readings: DataFrame, size: int = 5_000) -> DataFrame:
    """Window sums, then a running total over the sensor's windows (one row per window)."""
    w = (with_tumbling(readings, "ts", size).groupBy("sensor_id", "window_start", "window_end")
         .agg(F.sum("temperature").alias("window_sum")))
    return running_totals(w, ["sensor_id"], ["window_start"], {"cumulative_sum": F.col("window_sum")}, SENSOR_BUCKET_MS, None)


def top3_per_minute(readings: DataFrame) -> DataFrame:
    w = with_tumbling(readings, "ts", 60_000)
    return (largest_values(w, ["sensor_id", "window_start", "window_end"], "temperature", 3, "top_values")
            .select("sensor_id", "window_start", "window_end", "top_values"))


def running_average(readings: DataFrame) -> DataFrame:
    r = running_totals(readings.select("line_no", "sensor_id", "ts", "temperature"), ["sensor_id"],
                       ["ts", "line_no"], {"_sum": F.col("temperature")}, SENSOR_BUCKET_MS)
    return r.select("line_no", "sensor_id", "ts", "running_count",
                    (F.col("_sum") / F.col("running_count")).alias("running_avg"))


def count_window_sum(readings: DataFrame, n: int = 5) -> DataFrame:
    """Sum of each consecutive group of ``n`` readings per sensor in line order; partial groups dropped."""
    r = running_totals(readings.select("line_no", "sensor_id", "temperature"), ["sensor_id"], ["line_no"],
                       {}, LINE_BUCKET, "_pos")
    g = r.withColumn("group_no", F.floor((F.col("_pos") - 1) / n).cast("bigint") + 1)
    return (g.groupBy("sensor_id", "group_no")
            .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
                 F.sum("temperature").alias("temperature_sum"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == n).drop("_n"))


def timer_notices(readings: DataFrame, delay: int = 5_000) -> DataFrame:
    return (readings.groupBy("sensor_id", (F.col("ts") + delay).alias("fire_ts"))
            .agg(F.count(F.lit(1)).alias("readings")))


def rising_alerts(readings: DataFrame, duration: int = 10_000) -> DataFrame:
    return rising_value_alerts(readings, "sensor_id", "ts", "line_no", "temperature", duration, SENSOR_BUCKET_MS)

"""Timer-driven patterns evaluated in batch.

The rising-value alert is a small state machine per key. Rows are first
reduced to the candidate rises of each run between falls (Spark window
expressions, bucketed per key), and only those candidates reach Python,
one run at a time through ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import running_totals, with_next_row

# Python workers need not have this package installed: the per-group
# functions of this module travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The previous value a key starts from: the smallest positive double, so a
# first positive reading counts as a rise.
START_VALUE = 4.9e-324


#: Runs handled per Python call; runs are independent, this only batches calls.
RUNS_PER_CALL = 4096


def _alert_schedule(pdf: pd.DataFrame) -> pd.DataFrame:
    """Alerts of a batch of runs: one pass over the rises sorted by (run, ts, tiebreak)."""
    pdf = pdf.sort_values(["run", "ts", "tb"])
    runs, times = pdf["run"].to_numpy(), pdf["ts"].to_numpy()
    ends = pdf["run_end"].to_numpy(dtype="float64")
    duration = int(pdf["duration"].iloc[0]) if len(pdf) else 0
    alerts = []
    due = None
    for i in range(len(pdf)):
        ts = int(times[i])
        if due is not None and ts > due:
            alerts.append(due)
            due = None
        if due is None:
            due = ts + duration
        last_of_run = i + 1 == len(pdf) or runs[i + 1] != runs[i]
        if last_of_run:
            end = ends[i]
            if np.isnan(end) or end > due:
                alerts.append(due)
            due = None
    key = pdf["key"].iloc[0] if len(pdf) else None
    return pd.DataFrame({"key": [key] * len(alerts),
                         "start_ts": np.array([a - duration for a in alerts], dtype="int64"),
                         "alert_ts": np.array(alerts, dtype="int64")})


def rising_value_alerts(df: DataFrame, key: str, ts: str, tiebreak: str, value: str, duration: int,
                        bucket_size: int) -> DataFrame:
    """Alerts when a value rises and does not fall for ``duration``.

    Semantics per key in (ts, tiebreak) order: a rise starts a timer due at
    ts + duration unless one runs; a fall cancels it (a fall exactly at the
    due time is handled first); an equal value does nothing; a timer that is
    not cancelled fires once and the key waits for the next rise; timers
    still running at the end of the input fire.
    """
    base = df.select(F.col(key).alias("key"), F.col(ts).alias("ts"), F.col(tiebreak).alias("tb"),
                     F.col(value).alias("v"))
    # previous value: the row before in order, or the start value
    prev = with_next_row(base.select("key", F.col("ts").alias("nts"), F.col("tb").alias("ntb"),
                                     F.col("v").alias("nv")),
                         ["key"], ["nts", "ntb"], ["nv"], bucket_size, prefix="after_")
    # with_next_row gives the following row; turn it around into "previous of the following"
    pairs = prev.where(F.col("after_nts").isNotNull()).select(
        "key", F.col("after_nts").alias("ts"), F.col("after_ntb").alias("tb"), F.col("nv").alias("pv"))
    rows = base.join(pairs, ["key", "ts", "tb"], "left").withColumn("pv", F.coalesce("pv", F.lit(START_VALUE)))
    rows = rows.withColumn("fall", (F.col("v") < F.col("pv")).cast("int")) \
               .withColumn("rise", F.col("v") > F.col("pv"))
    # run id = number of falls up to and including the row; a run starts at a fall
    runs = running_totals(rows, ["key"], ["ts", "tb"], {"run": F.col("fall")}, bucket_size, None)
    run_end = (runs.where(F.col("fall") == 1)
               .select("key", (F.col("run") - 1).alias("run"), F.col("ts").alias("run_end")))
    rises = (runs.where("rise").select("key", "run", "ts", "tb")
             .join(run_end, ["key", "run"], "left")
             .withColumn("duration", F.lit(duration)))
    schema = "key string, start_ts bigint, alert_ts bigint"
    calls = F.floor(F.col("run") / RUNS_PER_CALL).alias("_call")
    alerts = rises.groupBy("key", calls).applyInPandas(_alert_schedule, schema)
    return alerts.select(F.col("key").alias(key), "start_ts", "alert_ts")

"""Event-time windows over epoch-millisecond columns.

Windows are epoch-aligned and half-open (``start <= ts < end``). Sliding
windows whose size is a multiple of the slide are computed by aggregating
once per slide-sized pane and then adding panes into windows, so a row is
never copied ``size / slide`` times before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to


def tumbling_start(ts: Column, size: int) -> Column:
    return floor_to(ts, size)


def with_tumbling(df: DataFrame, ts: str, size: int, start: str = "window_start",
                  end: str = "window_end") -> DataFrame:
    return (df.withColumn(start, tumbling_start(F.col(ts), size))
            .withColumn(end, F.col(start) + F.lit(size)))


def with_sliding(df: DataFrame, ts: str, size: int, slide: int, start: str = "window_start",
                 end: str = "window_end") -> DataFrame:
    """One row per (row, window containing it)."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    last = floor_to(F.col(ts), slide)
    starts = F.sequence(last - F.lit(size - slide), last, F.lit(slide).cast("bigint"))
    return (df.withColumn(start, F.explode(starts))
            .withColumn(end, F.col(start) + F.lit(size)))


def sliding_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int,
                      pane_aggs: dict[str, Column], merge: dict[str, Column],
                      start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Sliding-window aggregation by panes.

    ``pane_aggs`` aggregates rows per (keys, pane); ``merge`` combines the pane
    columns of one window (e.g. ``sum`` of counts, ``max`` of maxima).
    """
    keys = list(keys)
    panes = (df.withColumn("_pane", floor_to(F.col(ts), slide))
             .groupBy(*keys, "_pane").agg(*[c.alias(n) for n, c in pane_aggs.items()]))
    windows = with_sliding(panes, "_pane", size, slide, start, end)
    return windows.groupBy(*keys, start, end).agg(*[c.alias(n) for n, c in merge.items()])

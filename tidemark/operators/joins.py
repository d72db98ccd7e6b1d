"""Stream-style joins expressed as equi-joins Spark can hash-partition.

Every join here has an equality key. Time conditions are turned into an
extra equality on a window start or time bucket, so pairs are found inside
``(key, window)`` partitions instead of one partition per key. A missing key
equals nothing, so such rows have no partner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to
from tidemark.operators.ordering import with_sessions
from tidemark.operators.windows import with_sliding, with_tumbling


def _prefixed(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(prefix + c) for c in df.columns if c not in keys])


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, size: int,
                slide: int | None = None, how: str = "inner") -> DataFrame:
    """Pairs with equal keys in the same window; sliding windows give a pair once per shared window.

    Output: ``window_start``, the keys, then ``left_*`` and ``right_*`` columns.
    For a right join the key columns come from the right row when the left is missing.
    """
    keys = list(keys)

    def windowed(df: DataFrame) -> DataFrame:
        w = with_sliding(df, ts, size, slide) if slide else with_tumbling(df, ts, size)
        return w.drop("window_end")

    lw = _prefixed(windowed(left), "left_", keys + ["window_start"])
    rw = _prefixed(windowed(right), "right_", keys + ["window_start"])
    cond = [lw[k] == rw[k] for k in keys + ["window_start"]]
    j = lw.join(rw, cond, how)
    pick = (lambda c: F.coalesce(lw[c], rw[c])) if how in ("right", "full") else (lambda c: lw[c])
    return j.select(pick("window_start").alias("window_start"), *[pick(k).alias(k) for k in keys],
                    *[lw[c] for c in lw.columns if c.startswith("left_")],
                    *[rw[c] for c in rw.columns if c.startswith("right_")])


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str,
                  lower: int, upper: int) -> DataFrame:
    """Pairs with equal keys and ``left.ts + lower <= right.ts < left.ts + upper``.

    Right rows are bucketed by ``upper - lower``; each left row probes the
    (at most two) buckets its interval touches, so the join is an equi-join on
    (keys, bucket) followed by the exact range test.
    """
    keys = list(keys)
    width = upper - lower
    rb = _prefixed(right, "right_", keys).withColumn("_b", floor_to(F.col("right_" + ts), width))
    lb = _prefixed(left, "left_", keys)
    lo = F.col("left_" + ts) + F.lit(lower)
    hi = F.col("left_" + ts) + F.lit(upper - 1)
    lb = lb.withColumn("_b", F.explode(F.array_distinct(F.array(floor_to(lo, width), floor_to(hi, width)))))
    cond = [lb[k] == rb[k] for k in keys] + [lb["_b"] == rb["_b"]]
    j = lb.join(rb, cond).where(
        (rb["right_" + ts] >= lb["left_" + ts] + lower) & (rb["right_" + ts] < lb["left_" + ts] + upper))
    return j.select(*[lb[k] for k in keys], *[lb[c] for c in lb.columns if c.startswith("left_")],
                    *[rb[c] for c in rb.columns if c.startswith("right_")])


def session_join(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, gap: int,
                 bucket_size: int) -> DataFrame:
    """Pairs of left and right rows in one gap session formed over both inputs together.

    A session can go on for days. Its rows are paired block by block, a block being the rows of one time
    bucket, so no task holds more of a session than two blocks.
    """
    keys = list(keys)
    session = keys + ["session_start"]
    both = (left.select(*keys, F.col(ts).alias("_ts"), F.lit(True).alias("_is_left"))
            .unionByName(right.select(*keys, F.col(ts).alias("_ts"), F.lit(False).alias("_is_left"))))
    # one row per distinct (key, ts) is enough to place every row in its session
    points = both.groupBy(*keys, "_ts").agg(F.bool_or("_is_left").alias("_has_left"), F.bool_or(~F.col("_is_left")).alias("_has_right"))
    sessions = with_sessions(points, keys, "_ts", gap, bucket_size)

    def blocks(side: str) -> DataFrame:
        return sessions.where(f"_has_{side}").select(*session, floor_to(F.col("_ts"), bucket_size).alias(f"_{side}_block")).distinct()

    met = blocks("left").join(blocks("right"), session)

    def spread(rows: DataFrame, side: str) -> DataFrame:
        """Each row once for every block that its own block meets."""
        time = f"{side}_{ts}"
        placed = _prefixed(rows, f"{side}_", keys).join(sessions.select(*session, F.col("_ts").alias(time)), keys + [time])
        return placed.withColumn(f"_{side}_block", floor_to(F.col(time), bucket_size)).join(met, session + [f"_{side}_block"])

    ls, rs = spread(left, "left"), spread(right, "right")
    return ls.join(rs, session + ["_left_block", "_right_block"]).select(
        "session_start", *keys, *[c for c in ls.columns if c.startswith("left_")], *[c for c in rs.columns if c.startswith("right_")])


def lookup(df: DataFrame, dim: DataFrame, on: Column | str | Sequence[str], how: str = "left") -> DataFrame:
    """Join to a dimension or code table. Spark broadcasts the dimension when its
    measured size is under the broadcast threshold and shuffles otherwise."""
    return df.join(dim, on, how)


def code_names(dic: DataFrame, code: str, name: str) -> DataFrame:
    """The code dictionary as (code, name)."""
    return dic.select(F.col("dic_code").alias(code), F.col("dic_name").alias(name))

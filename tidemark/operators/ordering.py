"""Per-key ordered computations that stay parallel when one key is hot.

A window partitioned by the key alone sorts all of a key's rows in one task;
when one device sends a tenth of all traffic that task holds a tenth of the
data. These operators cut each key's timeline into buckets of the ordering
column, do the work inside ``(key, bucket)`` partitions, and stitch the
buckets together through a per-bucket summary that is tiny compared with the
rows (one or two rows per key and bucket). Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _bucket(order_col: str, bucket_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(bucket_size)).cast("bigint")


def _keys_equal(keys: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def with_next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  bucket_size: int, prefix: str = "next_") -> DataFrame:
    """Adds ``next_<c>`` for each carried column: the row that follows in ``order`` per key.

    ``order[0]`` is numeric and defines the buckets; the remaining order
    columns break ties. Null keys form their own group.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = df.withColumn(_B, _bucket(order[0], bucket_size))
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    packed = F.struct(*[F.col(c).alias(c) for c in dict.fromkeys(order + carry)])
    b = b.withColumn("_next", F.lead(packed).over(w))
    # first row of every (key, bucket), then the first row of the following non-empty bucket
    firsts = b.groupBy(*keys, _B).agg(F.min(packed).alias("_first"))
    wk = Window.partitionBy(*keys).orderBy(_B)
    follow = (firsts.withColumn("_follow", F.lead("_first").over(wk))
              .select(*keys, _B, "_follow").where(F.col("_follow").isNotNull()))
    j = (b.alias("r").join(follow.alias("f"), _keys_equal(keys, "r", "f") & (F.col(f"r.{_B}") == F.col(f"f.{_B}")), "left")
         .select("r.*", F.col("f._follow").alias("_follow")))
    nxt = F.coalesce(F.col("_next"), F.col("_follow"))
    return j.select(*[F.col(c) for c in df.columns],
                    *[nxt[c].alias(prefix + c) for c in dict.fromkeys(order + carry)])


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: dict[str, Column],
                   bucket_size: int, count_name: str | None = "running_count",
                   maxes: dict[str, Column] | None = None, exclusive_max: bool = False) -> DataFrame:
    """Cumulative count, sums and maxima per key in ``order``.

    Each value in ``sums`` is a column expression; the running sum over the
    row and all earlier rows of its key is added under the dict key. With
    ``exclusive_max`` the maxima cover earlier rows only (null for the first).
    """
    keys, order = list(keys), list(order)
    maxes = maxes or {}
    b = df.withColumn(_B, _bucket(order[0], bucket_size))
    for name, expr in {**sums, **maxes}.items():
        b = b.withColumn(f"_v_{name}", expr)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = b
    if count_name:
        local = local.withColumn("_lc", F.row_number().over(w).cast("bigint"))
    for name in sums:
        local = local.withColumn(f"_ls_{name}", F.sum(f"_v_{name}").over(upto))
    for name in maxes:
        local = local.withColumn(f"_lm_{name}", F.max(f"_v_{name}").over(before if exclusive_max else upto))
    # per-bucket totals, then an exclusive prefix over the key's buckets
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias("_bc"))
    aggs += [F.sum(f"_v_{n}").alias(f"_bs_{n}") for n in sums]
    aggs += [F.max(f"_v_{n}").alias(f"_bm_{n}") for n in maxes]
    per_bucket = b.groupBy(*keys, _B).agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offs = per_bucket
    if count_name:
        offs = offs.withColumn("_oc", F.coalesce(F.sum("_bc").over(wk), F.lit(0)))
    for n in sums:
        offs = offs.withColumn(f"_os_{n}", F.sum(f"_bs_{n}").over(wk))
    for n in maxes:
        offs = offs.withColumn(f"_om_{n}", F.max(f"_bm_{n}").over(wk))
    keep = [c for c in offs.columns if c.startswith("_o")]
    j = (local.alias("r").join(offs.select(*keys, _B, *keep).alias("o"),
                               _keys_equal(keys, "r", "o") & (F.col(f"r.{_B}") == F.col(f"o.{_B}")))
         .select("r.*", *[F.col(f"o.{c}") for c in keep]))
    out = [F.col(c) for c in df.columns]
    if count_name:
        out.append((F.col("_lc") + F.col("_oc")).alias(count_name))
    for n in sums:
        ls, os_ = F.col(f"_ls_{n}"), F.col(f"_os_{n}")
        out.append(F.when(os_.isNull(), ls).when(ls.isNull(), os_).otherwise(ls + os_).alias(n))
    for n in maxes:
        out.append(F.greatest(F.col(f"_lm_{n}"), F.col(f"_om_{n}")).alias(n))
    return j.select(*out)


def with_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: int, bucket_size: int,
                  name: str = "session_start") -> DataFrame:
    """Adds the start of each row's gap session per key.

    A row joins the previous row's session when it is at most ``gap`` later.
    Sessions are cut inside ``(key, bucket)`` partitions, and the first and
    last session of each bucket are linked to neighbouring buckets through a
    per-bucket summary of at most two rows.
    """
    keys = list(keys)
    b = df.withColumn(_B, _bucket(ts, bucket_size))
    w = Window.partitionBy(*keys, _B).orderBy(ts)
    prev = F.lag(ts).over(w)
    b = b.withColumn("_new", (prev.isNull() | (F.col(ts) - prev > gap)).cast("int"))
    b = b.withColumn("_li", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    b = b.withColumn("_ls", F.last(F.when(F.col("_new") == 1, F.col(ts)), ignorenulls=True)
                     .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = b.groupBy(*keys, _B).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                       F.max("_li").alias("_n"), F.max("_ls").alias("_last_start"))
    wk = Window.partitionBy(*keys).orderBy(_B)
    summary = summary.withColumn("_connects", (F.col("_first") - F.lag("_last").over(wk)) <= gap)
    # events: the bucket's first session (ev 0) and, when distinct, its last (ev 1)
    events = summary.select(*keys, _B, F.explode(F.array(
        F.struct(F.lit(0).alias("ev"), F.when(~F.coalesce("_connects", F.lit(False)), F.col("_first")).alias("chain")),
        F.struct(F.lit(1).alias("ev"), F.when(F.col("_n") > 1, F.col("_last_start")).alias("chain")),
    )).alias("e"), "_n").select(*keys, _B, "_n", "e.ev", "e.chain")
    we = Window.partitionBy(*keys).orderBy(_B, "ev").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("root", F.last("chain", ignorenulls=True).over(we))
    roots = (events.groupBy(*keys, _B)
             .agg(F.max(F.when(F.col("ev") == 0, F.col("root"))).alias("_root_first"),
                  F.max(F.when(F.col("ev") == 1, F.col("root"))).alias("_root_last"),
                  F.max("_n").alias("_n")))
    j = (b.alias("r").join(roots.alias("o"), _keys_equal(keys, "r", "o") & (F.col(f"r.{_B}") == F.col(f"o.{_B}")))
         .select("r.*", "o._root_first", "o._root_last", F.col("o._n").alias("_nb")))
    start = (F.when(F.col("_li") == 1, F.col("_root_first"))
             .when(F.col("_li") == F.col("_nb"), F.coalesce("_root_last", "_root_first"))
             .otherwise(F.col("_ls")))
    return j.withColumn(name, start).select(*[F.col(c) for c in df.columns], name)


def with_recent_history(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, horizon: int,
                        values: Sequence[str], bucket_size: int, name: str = "history") -> DataFrame:
    """Adds, per row, the earlier-or-same rows of its key with ``ts > row.ts - horizon``.

    The history is an array of structs ``(ts, tiebreak, *values)`` in order.
    Rows in the last ``horizon`` of a bucket are copied into the next bucket as
    history only, so each bucket is complete on its own.
    """
    keys, values = list(keys), list(values)
    if horizon > bucket_size:
        raise ValueError("bucket_size must be at least the horizon")
    b = df.withColumn(_B, _bucket(ts, bucket_size)).withColumn("_own", F.lit(True))
    halo = (b.where(F.col(ts) - F.col(_B) * bucket_size >= bucket_size - horizon)
            .withColumn(_B, F.col(_B) + 1).withColumn("_own", F.lit(False)))
    both = b.unionByName(halo)
    w = (Window.partitionBy(*keys, _B).orderBy(ts).rangeBetween(-(horizon - 1), 0))
    entry = F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("tb"), *[F.col(v).alias(v) for v in values])
    hist = F.collect_list(entry).over(w)
    out = both.withColumn("_h", hist).where("_own")
    me = F.struct(F.col(ts), F.col(tiebreak))
    kept = F.filter(F.col("_h"), lambda e: F.struct(e["ts"], e["tb"]) <= me)
    return out.withColumn(name, F.array_sort(kept)).select(*[F.col(c) for c in df.columns], name)

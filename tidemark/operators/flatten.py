"""Flattening JSON documents into leaf paths and values.

Each level replaces every container by its members (objects) or elements
(arrays) with one ``explode`` on the variant form, and passes leaves through
unchanged, so the plan is a single chain of narrow steps: rows never leave
their partition. Leaves keep their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: JSON strings, and everything else that isn't a bracket.
NOT_BRACKETS = r'"(?:[^"\\]++|\\.)*+"|[^\[\]{}"]++|"'


def nesting_depth(text: Column) -> Column:
    """How deep a document's objects and arrays are nested."""
    brackets = F.split(F.regexp_replace(text, NOT_BRACKETS, ""), "")
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(acc: Column, bracket: Column) -> Column:
        now = acc["now"] + F.when(bracket.isin("{", "["), 1).when(bracket.isin("}", "]"), -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(acc["most"], now).alias("most"))
    return F.aggregate(brackets, start, step, lambda acc: acc["most"])


def flatten_json(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per leaf: (id, path, leaf, value) with ``$.a.b[0].c`` style paths.

    ``leaf`` is the last member name on the path (array positions skipped), so
    the same leaf name may occur on several paths. Unparsable documents give
    no rows; an empty object or array is a leaf with its JSON text.
    """
    node = "struct<path:string,leaf:string,v:variant>"
    cur = df.select(F.col(id_col), F.struct(F.lit("$").alias("path"), F.lit(None).cast("string").alias("leaf"),
                                            F.try_parse_json(F.col(text_col)).alias("v")).alias("n"))
    cur = cur.where(F.col("n.v").isNotNull())
    for _ in range(df.agg(F.max(nesting_depth(F.col(text_col)))).first()[0] or 0):
        v, path, leaf = F.col("n.v"), F.col("n.path"), F.col("n.leaf")
        obj = F.try_variant_get(v, "$", "map<string,variant>")
        arr = F.try_variant_get(v, "$", "array<variant>")
        members = F.transform(F.map_entries(obj), lambda e: F.struct(
            F.concat(path, F.lit("."), e["key"]).alias("path"), e["key"].alias("leaf"), e["value"].alias("v")))
        elements = F.transform(arr, lambda e, i: F.struct(
            F.concat(path, F.lit("["), i.cast("string"), F.lit("]")).alias("path"), leaf.alias("leaf"), e.alias("v")))
        children = (F.when((F.size(obj) > 0), members)
                    .when(obj.isNull() & (F.size(arr) > 0), elements)
                    .otherwise(F.array(F.col("n")))).cast(f"array<{node}>")
        cur = cur.select(id_col, F.explode(children).alias("n"))
    return cur.select(id_col, F.col("n.path").alias("path"), F.col("n.leaf").alias("leaf"),
                      F.to_json(F.col("n.v")).alias("value"))

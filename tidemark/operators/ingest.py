"""Delimited-text ingestion with quarantine instead of failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER = r"^[-+]?[0-9]+$"
DECIMAL = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def split_fields(line: Column, sep: str = ",") -> Column:
    """Fields of a delimited line, each trimmed of surrounding spaces."""
    return F.transform(F.split(line, sep, -1), lambda f: F.trim(f))


def parse_delimited(df: DataFrame, line: str, fields: Sequence[tuple[str, str, str]], sep: str = ",",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows from delimited text; bad lines become ``dirty`` with null fields.

    ``fields`` is a list of (name, Spark type, validation regex or '' for
    non-empty text). A line is clean when it has exactly ``len(fields)``
    fields and every field passes its test and cast.
    """
    parts = split_fields(F.col(line), sep)
    typed, checks = [], [F.size(parts) == len(fields)]
    for i, (name, dtype, pattern) in enumerate(fields):
        raw = F.get(parts, i)
        ok = (F.length(raw) > 0) if not pattern else raw.rlike(pattern)
        value = raw.try_cast(dtype)
        if dtype in ("double", "float"):
            ok = ok & value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        elif dtype != "string":
            ok = ok & value.isNotNull()
        typed.append((name, value))
        checks.append(F.coalesce(ok, F.lit(False)))
    clean = checks[0]
    for c in checks[1:]:
        clean = clean & c
    return df.select(*keep, F.when(clean, "clean").otherwise("dirty").alias("status"),
                     *[F.when(clean, v).alias(n) for n, v in typed], F.col(line).alias("raw"))

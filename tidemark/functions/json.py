"""JSON message parsing as column expressions.

All parsing goes through ``from_json`` with declared schemas, never schema
inference. Nested members that the jobs read as text are parsed into
``map<string,string>``: a JSON string gives its text without quotes, a number
or boolean its JSON text, a nested object or array its JSON text, and JSON null
a null value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Behaviour-log message: only the members the jobs read are declared; unknown
# members are ignored by the parser and survive in the raw line. Members whose
# mere presence counts, and array elements, are read as text first: a value of
# another type then neither looks absent nor takes its whole array with it.
LOG_SCHEMA = (
    "common map<string,string>, ts bigint, start string, "
    "page map<string,string>, err string, displays array<string>, actions array<string>"
)

# Database change record. ``ts`` is read as text so a non-integral value never
# fails the whole record; it is cast where it is used.
CHANGE_SCHEMA = (
    "database string, table string, type string, ts string, "
    "data map<string,string>, old map<string,string>"
)

# The JSON reader rewrites numbers that it prints through a double: 1.50 becomes
# 1.5, and large and small decimals get an exponent. Only lines that may hold such numbers are read again.
_REWRITTEN = r"\.[0-9]*0\s*[,}\]]|[0-9][eE]|[0-9]{8}\.|\b0\.00"

# Everything up to the next number outside a string, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _parse_as_list(line: Column, schema: str) -> Column:
    """The line between brackets, read as a list: it then has one element only if nothing follows its first object."""
    return F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{schema}>>", {"allowSingleQuotes": "false"})


def only_object(parsed: Column) -> Column:
    """The object of a parsed line that holds exactly one, else null."""
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def parse_log(line: Column) -> Column:
    return _parse_as_list(line, LOG_SCHEMA)


def object_members(text: Column) -> Column:
    """A JSON object's members as texts; null for any other value."""
    return F.from_json(text, "map<string,string>")


def object_elements(elements: Column) -> Column:
    """The objects among an array's elements."""
    return F.filter(F.transform(elements, object_members), lambda e: e.isNotNull())


def parse_change(line: Column) -> Column:
    return _parse_as_list(line, CHANGE_SCHEMA)


def parse_number_texts(line: Column) -> Column:
    """A change's maps with all numbers as the line writes them, read with the numbers in quotes; null where the plain parse keeps them."""
    quoted = F.regexp_replace(line, _NEXT_NUMBER, '$1"$2"')
    return F.from_json(F.when(line.rlike(_REWRITTEN), quoted), "data map<string,string>, old map<string,string>")


def exact_number_text(values: Column, exact: Column) -> Column:
    """One change map, its numbers replaced by those of `parse_number_texts`."""
    fixed = F.transform_values(
        values,
        lambda k, v: F.when(v.rlike("^-?[0-9]"), F.coalesce(F.element_at(exact, k), v)).otherwise(v),
    )
    return F.when(exact.isNotNull(), fixed).otherwise(values)


def is_text(value: Column, line: Column, path: str) -> Column:
    """Whether a member read as text is a JSON string; the line is read again only if it could be something else."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(line), path, "variant"))
    return F.when(value.rlike(r"^(-?[0-9]|true$|false$|[{\[])"), kind == "STRING").otherwise(value.isNotNull())


def integer_text(text: Column) -> Column:
    """An integral JSON value or a string of digits as bigint, else null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def money(text: Column) -> Column:
    """Money text as decimal(16,2), exactly as written; null when unparsable."""
    return text.try_cast("decimal(16,2)")

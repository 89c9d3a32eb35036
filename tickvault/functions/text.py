"""Text forms of lists and flags as the stored audit files write them.

Lists are written like ``[3, 4, 5]`` and ``["missing_hours", "bad_values"]``, with
a comma and a space between items; flags as ``True``/``False``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_list_text(c: str | Column) -> Column:
    v = _col(c)
    return F.when(v.isNotNull(), F.concat(F.lit("["), F.array_join(v.cast("array<string>"), ", "), F.lit("]")))


def string_list_text(c: str | Column) -> Column:
    v = _col(c)
    quoted = F.transform(v, lambda s: F.concat(F.lit('"'), s, F.lit('"')))
    return F.when(v.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


def bool_text(c: str | Column) -> Column:
    v = _col(c)
    return F.when(v, F.lit("True")).when(~v, F.lit("False"))


def parse_bool_text(c: str | Column) -> Column:
    v = _col(c)
    return F.when(v == "True", F.lit(True)).when(v == "False", F.lit(False))


def parse_count_text(c: str | Column) -> Column:
    """A plain decimal integer, else null (``n/a``, ``12e3x``, blanks)."""
    v = _col(c)
    return F.when(v.rlike(r"^-?[0-9]+$"), v.try_cast("long"))


def parse_int_list_text(c: str | Column) -> Column:
    """``[1, 2]`` or ``[1,2]`` or ``[]`` to array<int>; anything else to null."""
    v = F.trim(_col(c))
    inner = F.regexp_extract(v, r"^\[(.*)\]$", 1)
    items = F.split(inner, ",")
    parsed = F.transform(items, lambda s: F.trim(s).try_cast("int"))
    ok = v.rlike(r"^\[\s*\]$")
    well_formed = v.rlike(r"^\[\s*[+-]?[0-9]+(\s*,\s*[+-]?[0-9]+)*\s*\]$")
    return F.when(ok, F.array().cast("array<int>")).when(well_formed, parsed)


def parse_string_list_text(c: str | Column) -> Column:
    """``["a", "b"]`` (JSON string array, any spacing) to array<string>."""
    v = F.trim(_col(c))
    return F.from_json(v, "array<string>")

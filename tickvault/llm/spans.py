"""Positions of pattern matches in text, as plain column expressions.

A span is ``{start, end, value}`` in code points, end exclusive. Positions come
from the lengths of the pieces between matches, so each pattern costs two regex
passes and the text never leaves the JVM. Repeated groups in patterns must be
possessive: Java's matcher recurses on others and overflows on very long runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int,value:string>>"


def with_spans(df: DataFrame, text_col: str, patterns: dict[str, tuple[Column | str, Column]]) -> DataFrame:
    """``df`` plus one span array per entry {column: (pattern, needed)}.

    Rows where the cheap test ``needed`` is not true skip the pattern. Null text has no spans.
    """
    text = F.col(text_col)
    found, pieces = {}, {}
    for name, (pattern, needed) in patterns.items():
        pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
        found[f"_m_{name}"] = F.when(needed, F.regexp_extract_all(text, pattern, F.lit(0)))
    df = df.withColumns(found)
    for name, (pattern, _) in patterns.items():
        pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
        pieces[f"_p_{name}"] = F.when(F.size(f"_m_{name}") > 0, F.transform(F.split(text, pattern), F.length))
    df = df.withColumns(pieces)
    spans = {name: _placed(F.col(f"_m_{name}"), F.col(f"_p_{name}")) for name in patterns}
    return df.withColumns(spans).drop(*found, *pieces)


def _placed(matches: Column, pieces: Column) -> Column:
    nothing = F.array().cast(_SPANS)

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.get(pieces, i)
        value = F.get(matches, i)
        end = start + F.length(value)
        return F.struct(
            end.alias("at"),
            F.concat(state["out"], F.array(F.struct(start.alias("start"), end.alias("end"), value.alias("value")))).alias("out"),
        )

    placed = F.aggregate(
        F.sequence(F.lit(0), F.size(matches) - 1),
        F.struct(F.lit(0).alias("at"), nothing.alias("out")),
        step,
        lambda state: state["out"],
    )
    return F.when(F.size(matches) > 0, placed).otherwise(nothing)


def labelled(spans_by_kind: dict[str, Column]) -> Column:
    """All spans as one array of {start, order, end, kind, value}, by start, then in the order of the kinds."""

    def named(order: int, kind: str):
        return lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(order).alias("order"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            s["value"].alias("value"),
        )

    arrays = [F.transform(spans, named(order, kind)) for order, (kind, spans) in enumerate(spans_by_kind.items())]
    return F.array_sort(F.concat(*arrays))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of labelled spans, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def replace_spans(text: Column, spans: Column, replacement) -> Column:
    """``text`` with every labelled span replaced; where spans overlap, the earlier one wins and
    the later one only extends what is cut."""

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        between = F.when(fresh, F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), replacement(s)))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.concat(state["out"], F.coalesce(between, F.lit(""))).alias("out"),
        )

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)

"""Faults of stored dialogues, and the cheapest edits that give them a legal shape.

A legal dialogue is empty, or an optional system turn followed by user and assistant
in turns, the assistant last. Each row can be kept, given another role or deleted, and
empty turns can be inserted anywhere. All readings of a dialogue are followed at once
on a graph-structured stack: readings that end in the same role share that stack top,
and only the cheapest of them (of equal ones, the first edits in the alphabet) lives on.

Dialogues are read in segments of bounded length, in parallel, from every stack top
that may be reached before them. Joining the segments then takes a few steps each.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordinal import number_rows
from ..workers import ship_with_job
from .tables import stage

ship_with_job(__name__)

#: Rows that one task reads at a time.
SEGMENT_ROWS = 1 << 10

#: Cost of an edit. An inserted turn is empty; a truncated row that stays costs 1 more.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}

#: Stack tops: nothing yet, system, user, assistant. The role that may follow each one
#: by reroling or inserting; a system turn can only be kept, and only at the start.
START = "-"
FOLLOWS = {START: "u", "s": "u", "u": "a", "a": "u"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
ROLE_NAMES = {"u": "user", "a": "assistant"}

_WAYS = "illegal int, first string, last string, ways array<struct<top:string,end:string,cost:int,audit:string>>"
_CHOICE = "cost long, illegal long, parts array<struct<segment:long,top:string,audit:string>>"


def _better(tops: dict, top: str, reading: tuple[int, str]) -> None:
    if top not in tops or reading < tops[top]:
        tops[top] = reading


def _with_inserts(tops: dict) -> dict:
    tops = dict(tops)
    for _ in range(2):  # two empty turns lead from any top to every top
        for top, (cost, audit) in list(tops.items()):
            _better(tops, FOLLOWS[top], (cost + COSTS["I"], audit + "I"))
    return tops


@lru_cache(1 << 14)
def _readings(roles: str, faults: str, top: str) -> dict[str, tuple[int, str]]:
    """The best (cost, edits) from ``top`` to each stack top after the last row."""
    tops = {top: (0, "")}
    for role, fault in zip(roles, faults):
        after = {}
        stays = 1 if fault == "t" else 0
        for top, (cost, audit) in _with_inserts(tops).items():
            _better(after, top, (cost + COSTS["D"], audit + "D"))
            if fault in "bd":
                continue
            if role == FOLLOWS[top] or (role == "s" and top == START):
                _better(after, role, (cost + COSTS["K"] + stays, audit + "K"))
            _better(after, FOLLOWS[top], (cost + COSTS["R"] + stays, audit + "R"))
        tops = after
    return tops


def _read_segment(segment: int, roles: str, faults: str):
    ways = [
        (top, end, cost, audit)
        for top in (FOLLOWS if segment else START)
        for end, (cost, audit) in _readings(roles, faults, top).items()
    ]
    illegal = sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(roles, roles[1:]))
    return illegal, roles[0], roles[-1], ways


def _join_segments(segments):
    """The cheapest way through all segments.

    Edits of different readings of the same rows never begin one another, so their order
    is settled where they first differ: a rank per stack top stands for all edits so far.
    """
    tops, steps = {START: (0, 0)}, []
    for segment in segments:
        best = {}
        for way in segment["ways"]:
            if way["top"] in tops:
                cost, rank = tops[way["top"]]
                _better(best, way["end"], (cost + way["cost"], rank, way["audit"], way["top"]))
        order = {end: i for i, end in enumerate(sorted(best, key=lambda end: best[end][1:3]))}
        tops = {end: (best[end][0], order[end]) for end in best}
        steps.append(best)
    missing = {START: 0, "a": 0, "u": 1, "s": 2}
    cost, _, end = min((cost + COSTS["I"] * missing[end], rank, end) for end, (cost, rank) in tops.items())
    parts, closing = [], "I" * missing[end]
    for segment, best in zip(reversed(segments), reversed(steps)):
        _, _, audit, top = best[end]
        parts.append((segment["segment"], top, audit + closing))
        end, closing = top, ""
    borders = sum(a["last"] + b["first"] not in LEGAL_NEIGHBOURS for a, b in zip(segments, segments[1:]))
    return cost, borders + sum(s["illegal"] for s in segments), parts[::-1]


def _edits_by_row(roles: str, top: str, audit: str) -> list[tuple[str, str]]:
    """For each row its edits, with inserts before it (after it, at the very end), and the role each one gives."""
    rows = []
    for role, edits in zip(roles, re.findall(r"I*[KRD](?:I+$)?", audit)):
        given = ""
        for edit in edits:
            if edit != "D":
                top = role if edit == "K" else FOLLOWS[top]
            given += START if edit == "D" else top
        rows.append((edits, given))
    return rows


def _nothing_said(text: Column) -> Column:
    return ~text.rlike(r"[^\x20\x09-\x0D]")


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The repaired dialogues and what was wrong with them.

    Returns (rows, findings). ``rows`` holds ``conv_id``, ``position``, ``step``, ``role``,
    ``text`` and ``edit`` (K kept, R given another role, I inserted), ordered within a
    dialogue by position and step. ``findings`` has one row per dialogue: ``gaps`` in its
    turn numbers, counts of ``blank``, ``duplicate`` and ``truncated`` rows (each row counts
    for the first that holds), ``illegal`` neighbours, and ``cost`` and ``audit`` of the
    edits. Blank rows and repeats of an earlier role and text are always deleted.

    Rows are read by turn, null turns first, then by role and text. Null roles and texts
    count as one space: no known role, and a blank text. A null ``conv_id`` is a dialogue
    like others. Equal rows are repeats; an empty table gives two empty results; other
    columns don't matter.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(" "))
    turns = turns.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text")
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = stage(number_rows(turns, ["conv_id"], order), "turns")
    same_row = lambda a, b: F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id")) & (F.col(f"{a}.position") == F.col(f"{b}.position"))

    # Joined by position, so that one text said a million times doesn't meet in one task.
    said_first = rows.groupBy("conv_id", "role", "text").agg(F.min("position").alias("position"))
    fault = (
        F.when(_nothing_said(F.col("text")), "b")
        .when(F.col("b.position").isNull(), "d")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t")
        .otherwise("-")
    )
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?")
    marks = rows.select("conv_id", "position", "turn", initial.alias("initial"), "text").alias("a")
    marks = marks.join(said_first.select("conv_id", "position").alias("b"), same_row("a", "b"), "left")
    marks = marks.select("a.conv_id", "a.position", "turn", "initial", fault.alias("fault"))
    segment = F.floor(F.col("position") / SEGMENT_ROWS)
    spelled = lambda name: F.array_join(F.col(f"_rows.{name}"), "")
    read = F.udf(_read_segment, _WAYS, useArrow=True)
    segments = (
        marks.groupBy("conv_id", segment.alias("segment"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "initial", "fault"))).alias("_rows"))
        .select("conv_id", "segment", spelled("initial").alias("roles"), spelled("fault").alias("faults"))
        .withColumn("read", read("segment", "roles", "faults"))
    )
    segments = stage(segments, "segments")

    join = F.udf(_join_segments, _CHOICE, useArrow=True)
    per_segment = F.sort_array(F.collect_list(F.struct("segment", "read.*")))
    chosen = stage(segments.groupBy("conv_id").agg(per_segment.alias("_")).select("conv_id", join("_").alias("_")).select("conv_id", "_.*"), "edits")

    counted = lambda letter: F.sum(F.length(F.regexp_replace("faults", f"[^{letter}]", ""))).cast("long")
    faults = segments.groupBy("conv_id").agg(
        counted("b").alias("blank"), counted("d").alias("duplicate"), counted("t").alias("truncated")
    )
    spread = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    same = lambda a, b: F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id"))
    findings = chosen.alias("a").join(faults.alias("b"), same("a", "b")).join(spread.alias("c"), same("a", "c"))
    findings = findings.select(
        "a.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("parts.audit", "").alias("audit")
    )

    by_row = F.udf(_edits_by_row, "array<struct<edits:string,roles:string>>", useArrow=True)
    parts = chosen.select("conv_id", F.explode("parts").alias("part")).alias("a")
    parts = parts.join(segments.alias("b"), same("a", "b") & (F.col("part.segment") == F.col("b.segment")))
    edits = parts.select("a.conv_id", "b.segment", F.posexplode(by_row("roles", "part.top", "part.audit")))
    edits = edits.select("conv_id", (F.col("segment") * SEGMENT_ROWS + F.col("pos")).alias("position"), "col.*").alias("b")
    letter = lambda name: F.substring(name, F.col("step") + 1, F.lit(1))
    repaired = rows.alias("a").join(edits, same_row("a", "b")).select("a.*", "edits", "roles")
    repaired = repaired.withColumn("step", F.explode(F.sequence(F.lit(0), F.length("edits") - 1)))
    repaired = repaired.withColumns({"edit": letter("edits"), "_given": letter("roles")}).where(F.col("edit") != "D")
    given = F.when(F.col("_given") == "u", ROLE_NAMES["u"]).otherwise(ROLE_NAMES["a"])
    return (
        repaired.select(
            "conv_id",
            "position",
            "step",
            F.when(F.col("edit") == "K", F.col("role")).otherwise(given).alias("role"),
            F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
            "edit",
        ),
        findings,
    )


def _digest_lines(batches):
    def result():
        columns = [pa.array([last], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "sha256"])

    last, digest = None, None
    for batch in batches:
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if digest is None or conv_id != last:
                if digest is not None:
                    yield result()
                last, digest = conv_id, hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
    if digest is not None:
        yield result()


def dialogue_digests(rows: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each dialogue's ``role:text`` lines, newline-joined, to tell whether a repair changed it.

    ``rows`` as returned by ``repair_conversations``. The lines stream through the digest,
    so a dialogue of any length takes no more memory than its longest line.
    """
    line = F.concat(F.col("role"), F.lit(":"), F.col("text")).cast("binary")
    ordered = rows.select("conv_id", "position", "step", line.alias("line")).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "position", "step").select("conv_id", "line")
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_digest_lines, f"conv_id {id_type}, sha256 string")

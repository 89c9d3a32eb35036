"""Chat transcripts seen from every participant's side.

A dialogue of several parties gives one training example per participant: that
speaker's turns become the assistant's, all others become named users, and the loss
mask covers exactly what the speaker says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stage

#: Characters per example. A dialogue that is longer continues in further parts.
PART_CHARS = 1_000_000
#: Turns before a further part that open it as context.
CONTEXT_TURNS = 16
#: Turn numbers that always stay in one part.
STRETCH_TURNS = 16
INSTRUCTIONS = "system"
END = "<|im_end|>"


def _plain(text: str) -> Column:
    """Text that cannot be read as a marker of the template."""
    return F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |"))


def _stretch() -> Column:
    """Neighbouring turns, in dialogue order; turns without a number come first, spread by what they say."""
    unnumbered = F.pmod(F.xxhash64("role", "text"), F.lit(1024))
    n = F.when(F.col("turn").isNull(), unnumbered).otherwise(F.floor(F.col("turn") / F.lit(STRETCH_TURNS)))
    return F.struct(F.col("turn").isNotNull().alias("numbered"), n.alias("n"))


def _places(turns: DataFrame, part_chars: int) -> DataFrame:
    """The part of every stretch of the dialogues that need more than one; only sizes are put in order."""
    sizes = turns.groupBy("conv_id", "stretch").agg(F.sum(F.length("words") + F.length("as_user")).alias("size"))
    dialogue = Window.partitionBy("conv_id")
    before = F.sum("size").over(dialogue.orderBy("stretch")) - F.col("size")
    parts = sizes.withColumn("part", F.floor(before / F.lit(part_chars)))
    return parts.withColumn("last", F.max("part").over(dialogue)).where("last > 0").select("conv_id", "stretch", "part")


def _grouped(turns: DataFrame) -> DataFrame:
    """One row per part with its different ``turns`` in order."""
    said = F.collect_set(F.struct("turn", "role", "text", "as_user", "words"))
    return turns.groupBy("conv_id", "part").agg(F.array_sort(said).alias("turns"))


def _openings(parts: DataFrame) -> DataFrame:
    """Per further part, the latest instructions before it and the last turns of the part before."""
    order = Window.partitionBy("conv_id").orderBy("part")
    instructs = lambda turn: turn["role"].eqNullSafe(INSTRUCTIONS)
    talk = F.filter("turns", lambda turn: ~instructs(turn))
    ends = parts.select(
        "conv_id",
        "part",
        F.array_max(F.filter("turns", instructs)).alias("told"),
        F.slice(talk, F.greatest(F.lit(1), F.size(talk) - CONTEXT_TURNS + 1), CONTEXT_TURNS).alias("recent"),
    )
    told = F.array_compact(F.array(F.last("told", ignorenulls=True).over(order)))
    return ends.select("conv_id", F.lead("part").over(order).alias("part"), F.concat(told, "recent").alias("opening"))


def _rendered(turns: Column, speaker: Column) -> Column:
    own = F.lit("<|im_start|>assistant\n")
    line = lambda turn: F.concat(F.when(turn["role"] == speaker, own).otherwise(turn["as_user"]), turn["words"], F.lit("\n"))
    return F.array_join(F.transform(turns, line), "")


def _mask(turns: Column, speaker: Column, at: Column) -> Column:
    """Spans (code points, end exclusive) of the speaker's words with their end marker, in ``turns`` rendered from ``at`` on."""

    def add(state: Column, turn: Column) -> Column:
        mine = turn["role"].eqNullSafe(speaker)
        head = F.when(mine, len("<|im_start|>assistant\n")).otherwise(F.length(turn["as_user"]))
        start = state["at"] + head
        end = start + F.length(turn["words"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(mine, F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(at.alias("at"), nothing.alias("mask")), add, lambda state: state["mask"])


def rotate_perspectives(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """One row per dialogue and speaker: ``text``, loss ``mask`` spans, ``n_turns``, ``n_own``; ``part`` is 0.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` (the speaker; ``system`` gives
    instructions and has no side) and ``text``. Turns without a number come first; turns
    with one number are ordered by role and text. Rows that repeat a turn exactly count
    once. Null text is an empty turn; a null role speaks as an unnamed user and has no
    side; a conversation without sides gives no row, and neither do turns without a
    ``conv_id``, which belong to no dialogue. Other columns are not read.

    A dialogue of more than about ``part_chars`` characters continues in further parts, so
    that none outgrows a task. Each part has a row for every speaker who talks in it.
    Further parts open with the latest instructions and the last ``CONTEXT_TURNS`` turns
    before them, which are neither masked nor counted.
    """
    name = F.regexp_replace(_plain("role"), r"\s+", "_")
    role = F.when(F.col("role") == INSTRUCTIONS, INSTRUCTIONS).otherwise(F.concat(F.lit("user name="), name))
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.concat(F.lit("<|im_start|>"), role, F.lit("\n")).alias("as_user"),
        F.concat(_plain("text"), F.lit(END)).alias("words"),
        _stretch().alias("stretch"),
    )
    places = stage(_places(turns, part_chars), "dialogue-parts")
    placed = turns.join(places, ["conv_id", "stretch"], "left").withColumn("part", F.coalesce("part", F.lit(0).cast("long")))
    openings = _openings(_grouped(turns.join(places, ["conv_id", "stretch"])))
    parts = _grouped(placed).join(openings, ["conv_id", "part"], "left")
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["role"]), lambda r: r != INSTRUCTIONS))
    sides = parts.withColumn("opening", F.coalesce("opening", F.slice("turns", 1, 0))).withColumn("speaker", F.explode(speakers))
    seen = sides.withColumn("_before", _rendered(F.col("opening"), F.col("speaker")))
    return seen.select(
        "conv_id",
        "part",
        "speaker",
        F.concat("_before", _rendered(F.col("turns"), F.col("speaker"))).alias("text"),
        _mask(F.col("turns"), F.col("speaker"), F.length("_before")).alias("mask"),
        F.size("turns").alias("n_turns"),
    ).withColumn("n_own", F.size("mask"))

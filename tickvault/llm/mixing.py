"""Mixing sources to target weights by cube-method balanced sampling.

Each source's target is a share of its own size, so every document of the source
gets the same expected number of copies: a whole part, taken as it is, and a
fractional part, which is an inclusion probability. The cube method moves these
probabilities to 0 or 1 along the null space of the constraints, so the source's
word and document totals stay what they were.

Blocks of a source move independently and leave at most two documents undecided
each. Those meet in fewer blocks until one block per source is left; its last two
documents are the landing problem.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordinal import number_rows
from ..workers import ship_with_job
from .tables import stage

ship_with_job(__name__)

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2
#: Documents that one task moves at once.
BLOCK_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]++"


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``sources`` (source, source_size) plus ``target``.

    The targets share ``share`` of all sizes by weight. Weights repeat over the
    sources in code-point order, null last. No target exceeds ``max_repeats`` times
    its source; what exceeds it is shared again among the others.
    """
    ranked = stage(number_rows(sources, [], [F.col("source").asc_nulls_last()], "_rank"), "mix-sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    ranked = ranked.withColumns({"_weight": weight, "_cap": cap})
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        at_cap = F.col("_cap") <= F.col("_weight") * F.lit(level)
        filled, free, n = ranked.agg(
            F.coalesce(F.sum(F.when(at_cap, F.col("_cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_cap, F.col("_weight"))), F.lit(0.0)),
            F.count(F.when(at_cap, 1)),
        ).first()
        if n == full or not free:
            break
        level, full = (total - filled) / free, n
    return ranked.withColumn("target", F.least("_cap", F.col("_weight") * F.lit(level))).drop("_rank", "_weight", "_cap")


def _flight(size: np.ndarray, p: np.ndarray, rng: np.random.Generator) -> list[int]:
    """Move ``p`` to 0 or 1 in place, keeping sum(p) and sum(size * p); returns the rows left undecided."""
    waiting = iter(np.flatnonzero((p > 0) & (p < 1)).tolist())
    active: list[int] = []
    draws = rng.random(len(p) + 1)
    step = 0
    while True:
        while len(active) < 3 and (i := next(waiting, None)) is not None:
            active.append(i)
        if len(active) < 3:
            return active
        a, b, c = (float(size[i]) for i in active)
        way = (b - c, c - a, a - b)
        if way == (0.0, 0.0, 0.0):
            way = (1.0, -1.0, 0.0)
        on = min(((1 - p[i]) / w if w > 0 else -p[i] / w) for i, w in zip(active, way) if w)
        back = min((p[i] / w if w > 0 else (p[i] - 1) / w) for i, w in zip(active, way) if w)
        move = on if draws[step] * (on + back) < back else -back
        step += 1
        for i, w in zip(active, way):
            x = p[i] + move * w
            p[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        active = [i for i in active if 0 < p[i] < 1]


def _land(size: np.ndarray, p: np.ndarray, left: list[int]) -> None:
    """Decide the last documents so that the word total misses its target least."""
    want = sum(size[i] * p[i] for i in left)
    choices = [[]]
    for i in left:
        choices = [c + [x] for c in choices for x in (0.0, 1.0)]
    best = min(choices, key=lambda c: (abs(sum(size[i] * x for i, x in zip(left, c)) - want), c))
    for i, x in zip(left, best):
        p[i] = x


def _move_block(table: pa.Table) -> pa.Table:
    # Large documents first: those left undecided at the end are then small.
    table = table.sort_by([("_size", "descending"), ("_id", "ascending")])
    size = table.column("_size").to_numpy()
    p = table.column("_p").to_numpy().copy()
    left = _flight(size, p, np.random.default_rng(abs(table.column("_seed")[0].as_py())))
    if table.column("_blocks")[0].as_py() == 1:
        _land(size, p, left)
    return table.set_column(table.schema.get_field_index("_p"), "_p", pa.array(p))


def _blocked(units: DataFrame, rows, seed: int) -> DataFrame:
    """Deal each source's units into blocks; ``rows`` is how many units its source has."""
    blocks = F.ceil(rows / F.lit(BLOCK_ROWS)).cast("long")
    block = F.pmod(F.xxhash64(F.lit(seed), "_id", "_size"), F.greatest(blocks, F.lit(1)))
    return units.withColumns({"_blocks": F.greatest(blocks, F.lit(1)), "_block": block}).withColumn(
        "_seed", F.xxhash64(F.lit(seed), "source", "_block")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
) -> DataFrame:
    """One row per document: id, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` words.

    Null and empty texts have size 0 and are taken 0 words; a null source is a
    source of its own; repeated rows are separate documents. An empty table gives
    an empty result. The same rows and seed give the same mix, whatever their
    order or partitions. Other columns are not read.
    """
    sizes = stage(
        docs.select(
            F.col(id_col).alias("_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        ),
        "mix-sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = stage(source_targets(sources, weights, share, max_repeats), "mix-targets").withColumnRenamed("source", "_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Rounding may leave a full source a hair below or above its whole number of copies.
    whole = F.floor(expected + F.lit(1e-9))
    units = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    units = units.withColumns({"_whole": whole, "_p": F.greatest(expected - whole, F.lit(0.0))})
    units = _blocked(units, F.col("_rows"), seed).drop("_rows")
    decided = []
    while True:
        moved = stage(units.groupBy("source", "_block").applyInArrow(_move_block, units.schema), "mix-moves")
        open_ = (F.col("_p") > 0) & (F.col("_p") < 1)
        decided.append(moved.where(~open_))
        units = moved.where(open_)
        if units.isEmpty():
            break
        seed += 1
        units = _blocked(units, 2 * F.col("_blocks"), seed)
    mixed = decided[0]
    for more in decided[1:]:
        mixed = mixed.unionByName(more)
    copies = F.col("_whole") + F.col("_p").cast("long")
    return mixed.select(
        F.col("_id").alias(id_col),
        F.col("_size").alias("size"),
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("_size")).alias("taken"),
    )

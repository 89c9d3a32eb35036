"""Near-duplicate documents by SimHash, with links found through pivot distance tables.

1. Every document becomes a 64-bit fingerprint of its word shingles (one Arrow
   pass; texts are never shuffled).
2. Equal fingerprints collapse to one row, so groups of copies cost nothing later.
3. Fingerprints that may link meet in buckets: split into ``max_bits + agree``
   blocks, two fingerprints that differ in at most ``max_bits`` bits have at least
   ``agree`` equal blocks, whichever bits differ.
4. In a bucket, a table of Hamming distances to reference fingerprints discards
   pairs: by the triangle inequality no coordinate of a linked pair differs by
   more than ``max_bits``. Survivors are verified bit by bit.
5. Buckets return spanning links rather than all pairs; star contractions join them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workers import ship_with_job
from .components import connected_components
from .tables import stage, target_partitions, text_bytes

ship_with_job(__name__)

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Blocks that must agree for two fingerprints to meet: more blocks give smaller
#: buckets but more copies of each fingerprint.
AGREE = 2
#: Reference fingerprints: the multiples of the golden-ratio constant modulo 2^64.
PIVOTS = np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
#: Buckets up to this size are compared row against shifted row, all at once.
SMALL_BUCKET = 16
HASH_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 text; 0 for a text without words."""
    import xxhash

    # bytes.lower and bytes.split touch ASCII letters and ASCII white space only.
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    total = len(words) - k + 1
    digest = xxhash.xxh64_intdigest
    hashes = (digest(s, 42) for s in map(b" ".join, zip(*(words[i:] for i in range(k)))))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, HASH_BLOCK):
        block = np.fromiter(hashes, dtype="<u8", count=min(HASH_BLOCK, total - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    packed = np.packbits(ones * 2 > total, bitorder="little")
    return int(packed.view("<u8")[0])


def _fingerprint_batches(shingle_words: int):
    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("_text")]
            column = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), column], names=["_id", "print"])

    return run


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(_id, print) of every row."""
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), text_bytes(text_col).alias("_text"))
    return rows.mapInArrow(_fingerprint_batches(shingle_words), "_id long, print long")


def block_masks(max_bits: int, agree: int) -> list[int]:
    """One mask for every choice of ``agree`` of ``max_bits + agree`` blocks of the 64 bits."""
    n = max_bits + agree
    edges = [round(64 * i / n) for i in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agree)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _pivot_table(prints: np.ndarray) -> np.ndarray:
    return np.stack([np.bitwise_count(prints ^ p) for p in PIVOTS], axis=1).astype(np.int8)


def _near(prints, table, i, others, max_bits):
    """Which of ``others`` (indices) are within ``max_bits`` of ``i``: pivot test, then exact."""
    others = others[(np.abs(table[others] - table[i]) <= max_bits).all(axis=1)]
    return others[np.bitwise_count(prints[others] ^ prints[i]) <= max_bits]


def _bucket_links(prints: np.ndarray, max_bits: int):
    """Spanning links of one large bucket: each fingerprint is reached once, then leaves the search."""
    table = _pivot_table(prints)
    left, found = np.arange(len(prints)), []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            i = frontier.pop()
            hit = _near(prints, table, i, left, max_bits)
            if len(hit):
                found.append((np.full(len(hit), prints[i]), prints[hit]))
                frontier.extend(hit)
                left = left[~np.isin(left, hit, assume_unique=True)]
    return found


def _links_of_runs(starts: np.ndarray, prints: np.ndarray, max_bits: int):
    """Links within runs of rows; ``starts`` marks the first row of each run."""
    run = np.cumsum(starts) - 1
    sizes = np.bincount(run)
    found = []
    small = sizes[run] <= SMALL_BUCKET
    if small.any():
        p, r = prints[small], run[small]
        table = _pivot_table(p)
        for shift in range(1, min(SMALL_BUCKET, len(p))):
            pairs = np.flatnonzero(r[shift:] == r[:-shift])
            if not len(pairs):
                break
            pairs = pairs[(np.abs(table[pairs] - table[pairs + shift]) <= max_bits).all(axis=1)]
            pairs = pairs[np.bitwise_count(p[pairs] ^ p[pairs + shift]) <= max_bits]
            found.append((p[pairs], p[pairs + shift]))
    first = np.flatnonzero(starts)
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        found += _bucket_links(prints[first[k] : first[k] + sizes[k]], max_bits)
    return found


def _link_batches(max_bits: int):
    def run(batches):
        keys = np.empty((0, 2), dtype=np.int64)
        prints = np.empty(0, dtype=np.uint64)

        def emit(keys, prints):
            if len(prints) < 2:
                return
            starts = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
            found = _links_of_runs(starts, prints, max_bits)
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            band = batch.column("band").to_numpy().astype(np.int64)
            keys = np.r_[keys, np.stack([band, batch.column("key").to_numpy()], axis=1)]
            prints = np.r_[prints, batch.column("print").to_numpy().view(np.uint64)]
            if not len(keys):
                continue
            # The last bucket may go on in the next batch.
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            yield from emit(keys[:cut], prints[:cut])
            keys, prints = keys[cut:], prints[cut:]
        yield from emit(keys, prints)

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, agree: int = AGREE) -> DataFrame:
    """(a, b) links that connect all fingerprints (column ``print``, distinct) at most ``max_bits`` apart."""
    keys = [
        F.struct(F.lit(i).cast("short").alias("band"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(block_masks(max_bits, agree))
    ]
    rows = distinct.select("print", F.explode(F.array(*keys)).alias("_k")).select("_k.band", "_k.key", "print")
    buckets = rows.repartition(target_partitions(distinct.sparkSession), "band", "key").sortWithinPartitions("band", "key", "print")
    return buckets.mapInArrow(_link_batches(max_bits), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    agree: int = AGREE,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable through links. A null or wordless
    text has fingerprint zero and links like any other; a text shorter than a
    shingle is one shingle; a null id joins its group but never names it. Repeated
    rows return repeated rows, an empty table an empty result. Columns other than
    the id and the text are not read.
    """
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stage(prints.groupBy("print").agg(F.min("_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct, max_bits, agree))
    labelled = distinct.join(components, distinct["print"] == components["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    lowest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    group_of = stage(labelled.join(lowest, "root").select("print", "component_id"), "fingerprint-groups")
    return prints.join(group_of, "print").select(
        F.col("_id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )

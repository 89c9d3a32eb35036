"""How far the sources of each language differ in the words they use.

Every source of a language gives each common term a smoothed share of its words, in
whole billionths, so that all results are exact. Two sources are compared over all
terms of the language, those that only one of them or neither uses included.

Terms are numbered within blocks of bounded size, and each source keeps one sorted
array of (term number, count) per block. A comparison of two sources is one small
task per block: it looks up the shorter array in the longer one, which prices the
shared terms; the rest of both arrays is one-sided, and terms that neither has cost
the same each, so counting them is enough.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workers import ship_with_job
from .tables import stage, target_partitions, text_bytes

ship_with_job(__name__)

#: Shares are whole billionths, plus one.
SHARE_UNIT = 10**9
#: Terms per block, on average.
BLOCK_TERMS = 1 << 15
#: Distinct (source, term) counts that a task holds before it passes them on.
HELD_COUNTS = 400_000

#: Bytes of terms stay, A-Z in lower case; all others part them. Bytes from 0x80 on
#: belong to letters outside ASCII.
_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)

_COUNTS = "lang string, source string, term string, n long, n_docs long"


def _count_terms(batches):
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def passed_on():
        for (lang, source), terms in counts.items():
            n = len(terms)
            term = pa.array(terms.keys(), pa.binary()).cast(pa.string())
            n_docs = pa.array(docs[lang, source].values(), pa.int64())  # same terms in the same order
            keys = [pa.array([value] * n, pa.string()) for value in (lang, source)]
            yield pa.RecordBatch.from_arrays(
                [*keys, term, pa.array(terms.values(), pa.int64()), n_docs], names=["lang", "source", "term", "n", "n_docs"]
            )

    for batch in batches:
        for text, lang, source in zip(*(column.to_pylist() for column in batch.columns)):
            found = Counter(text.translate(_TERM_BYTES).split())
            terms = counts[lang, source]
            held -= len(terms)
            terms.update(found)
            docs[lang, source].update(found.keys())
            held += len(terms)
            if held > HELD_COUNTS:
                yield from passed_on()
                counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from passed_on()


def _kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, n, n_lang, first): terms in at least ``min_docs`` documents of a language.

    ``first`` marks one row of each term. Counts reach the shuffle once per task, so a
    common term brings few rows however many documents hold it.
    """
    found = docs.mapInArrow(_count_terms, _COUNTS).repartition(target_partitions(docs.sparkSession), "lang", "term")
    found = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    everywhere = Window.partitionBy("lang", "term")
    found = found.withColumns(
        {
            "_docs": F.sum("n_docs").over(everywhere),
            "n_lang": F.sum("n").over(everywhere),
            "first": F.min("source").over(everywhere) == F.col("source"),
        }
    )
    return found.where(F.col("_docs") >= min_docs).drop("_docs", "n_docs")


def _div(a: Column, b: Column) -> Column:
    """Exact division of whole numbers that aren't negative; ``/`` would divide as double."""
    return F.call_function("div", a, b)


def _share(count: Column, words: Column) -> Column:
    """1 + floor(10^9 (count + 1) / words), a thousandfold at a time: no product overflows below 9 * 10^15 words."""
    whole, rest = F.lit(0).cast("long"), count + 1
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + _div(rest, words), rest % words
    return whole + 1


def _shares(counts: np.ndarray, words: int) -> np.ndarray:
    whole, rest = np.zeros(len(counts), np.int64), counts + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, words)
        whole = whole * 1000 + more
    return whole + 1


def _surprise(p, q):
    return (p - q) ** 2 // q


def _number_terms(key, block):
    """One packed array of (term number, count) for each source that has terms in a block of terms."""
    terms, sources = (block.column(name).combine_chunks().dictionary_encode() for name in ("term", "source"))
    order = np.lexsort((terms.indices.to_numpy(), sources.indices.to_numpy()))
    numbers, counts = terms.indices.to_numpy()[order].astype(np.int64), block.column("n").to_numpy()[order]
    borders = np.flatnonzero(np.diff(sources.indices.to_numpy()[order])) + 1
    packed = [_pack(n, c) for n, c in zip(np.split(numbers, borders), np.split(counts, borders))]
    return pa.table(
        {
            "lang": pa.array([key[0].as_py()] * len(packed), pa.string()),
            "source": sources.dictionary,
            "block": pa.array([key[1].as_py()] * len(packed), pa.int32()),
            "terms": pa.array(packed, pa.binary()),
        }
    )


def _pack(numbers: np.ndarray, counts: np.ndarray) -> bytes:
    return zlib.compress(np.concatenate([np.diff(numbers, prepend=0), counts]).tobytes(), 1)


def _unpack(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    if not side.num_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps, counts = np.split(np.frombuffer(zlib.decompress(side.column("terms")[0].as_py()), np.int64), 2)
    return np.cumsum(steps), counts


def _compare(left, right):
    """What the terms of one block add to the difference of two sources, both ways."""
    pair = (left if left.num_rows else right).slice(0, 1)
    words = [pair.column(name)[0].as_py() for name in ("words_a", "words_b")]
    sides = [_unpack(left), _unpack(right)]
    short, long = sorted((0, 1), key=lambda i: len(sides[i][0]))
    places = np.searchsorted(sides[long][0], sides[short][0])
    places_in = np.minimum(places, len(sides[long][0]) - 1)
    shared = sides[long][0][places_in] == sides[short][0] if len(sides[long][0]) else np.zeros(0, bool)
    only_long = np.ones(len(sides[long][0]), bool)
    only_long[places_in[shared]] = False

    # Shared terms, then those of the shorter array alone, then those of the longer one.
    zeros = lambda n: np.zeros(n, np.int64)
    counts = {
        short: np.concatenate([sides[short][1][shared], sides[short][1][~shared], zeros(only_long.sum())]),
        long: np.concatenate([sides[long][1][places_in[shared]], zeros((~shared).sum()), sides[long][1][only_long]]),
    }
    a, b = (_shares(counts[i], words[i]) for i in (0, 1))
    return pair.select(["lang", "a", "b"]).append_column("n_terms", pa.array([len(a)], pa.int64())).append_column(
        "a_from_b", pa.array([int(_surprise(a, b).sum())], pa.int64())
    ).append_column("b_from_a", pa.array([int(_surprise(b, a).sum())], pa.int64()))


def _pair_differences(kept: DataFrame, sizes: DataFrame, n_blocks: int) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language."""
    block = F.pmod(F.xxhash64("term"), F.lit(n_blocks)).cast("int")
    terms = stage(
        kept.select("lang", block.alias("block"), "source", "term", "n")
        .groupBy("lang", "block")
        .applyInArrow(_number_terms, "lang string, source string, block int, terms binary"),
        "source-terms",
    )
    side = lambda name: sizes.select("lang", F.col("source").alias(name), F.col("words").alias(f"words_{name}"), "n_terms_lang")
    pairs = side("a").join(side("b").drop("n_terms_lang"), "lang").where(F.col("a") < F.col("b"))
    columns = ["lang", "a", "b", "block", "words_a", "words_b", "terms"]
    of = lambda name: pairs.join(terms.withColumnRenamed("source", name), ["lang", name]).select(columns).toDF(*columns)
    key = ["lang", "a", "b", "block"]
    added = (
        of("a").groupBy(*key).cogroup(of("b").groupBy(*key))
        .applyInArrow(_compare, "lang string, a string, b string, n_terms long, a_from_b long, b_from_a long")
        .groupBy("lang", "a", "b").agg(*(F.sum(c).alias(c) for c in ("n_terms", "a_from_b", "b_from_a")))
    )
    zero = F.lit(0).cast("long")
    absent = F.col("n_terms_lang") - F.coalesce("n_terms", zero)
    none_a, none_b = (_share(zero, F.col(f"words_{name}")) for name in ("a", "b"))

    def value(column: str, p: Column, q: Column) -> Column:
        rest = F.when(absent > 0, absent * _div((p - q) * (p - q), q)).otherwise(zero)
        return F.coalesce(column, zero) + rest

    both = F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item"), value("a_from_b", none_a, none_b).alias("value")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"), value("b_from_a", none_b, none_a).alias("value")),
    )
    return pairs.join(added, ["lang", "a", "b"], "left").select("lang", F.explode(both).alias("_")).select("lang", "_.*")


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = 3,
    top_terms: int = 200,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks all other sources of the language by how much their use of terms
    differs from that of ``source``; part ``term`` ranks the ``top_terms`` terms that the
    source uses more than the language as a whole. A term is a run of letters, A-Z in
    lower case, and counts if at least ``min_docs`` documents of the language hold it.

    Null texts, languages and sources count as empty ones. Repeated rows are documents of
    their own. Sources without terms are compared like others; a language without terms
    has differences of 0. Equal values rank by item. An empty table gives an empty result,
    and other columns don't matter.
    """
    named = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    docs = docs.select(text_bytes(text_col).alias("text"), named(lang_col).alias("lang"), named(source_col).alias("source"))
    kept = stage(_kept_terms(docs, min_docs), "kept-terms")

    of_sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    of_langs = kept.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.count_if("first").alias("n_terms_lang"))
    sizes = docs.select("lang", "source").distinct().join(of_sources, ["lang", "source"], "left").join(of_langs, "lang", "left")
    sizes = sizes.na.fill(0, ["n", "n_lang", "n_terms_lang"])
    sizes = stage(
        sizes.select(
            "lang",
            "source",
            # At least 1, so that languages without terms divide by something.
            F.greatest(F.col("n") + F.col("n_terms_lang"), F.lit(1)).alias("words"),
            F.greatest(F.col("n_lang") + F.col("n_terms_lang"), F.lit(1)).alias("words_lang"),
            "n_terms_lang",
        ),
        "source-sizes",
    )
    largest = sizes.agg(F.max("n_terms_lang")).first()[0] or 0
    pairs = _pair_differences(kept, sizes, -(-largest // BLOCK_TERMS) or 1)

    p, q = _share(F.col("n"), F.col("words")), _share(F.col("n_lang"), F.col("words_lang"))
    terms = kept.select("lang", "source", "term", "n", "n_lang").join(sizes, ["lang", "source"])
    terms = terms.withColumns({"p": p, "q": q}).where(F.col("p") > F.col("q"))
    more = F.col("p") - F.col("q")
    terms = terms.select("lang", "source", F.col("term").alias("item"), _div(more * more, F.col("q")).alias("value"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.withColumn("rank", F.row_number().over(by_value)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank"
    )
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))

"""Benchmark decontamination with a suffix automaton over all test items.

The automaton holds every word sequence of every item. Training words stream
through it, so at each word the longest item passage that ends there is known;
where that passage is as long as a window, the window's words are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workers import ship_with_job
from .tables import numbered_columns, text_bytes

ship_with_job(__name__)

WINDOW_WORDS = 10
#: Items are matched in groups of at most this many bytes of text, which bounds
#: the automaton in a task and what is sent to it; further groups are further scans.
GROUP_BYTES = 16_000_000

#: ASCII letters fold to lower case, other ASCII but digits separates words,
#: all bytes of longer UTF-8 characters belong to words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton of the items' words, with the items behind each window."""

    def __init__(self, items: list[tuple[int, bytes]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        worded = [(item, words_of(text)) for item, text in items]
        worded = [(item, words) for item, words in worded if words]
        for _, words in worded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: State -> {window length: items}; a state holds one passage of each length.
        self.items: dict[int, dict[int, set[int]]] = {}
        for item, words in worded:
            size = min(window, len(words))
            for state, length in self._walk(words):
                if length >= size:
                    self.items.setdefault(self._holding(state, size), {}).setdefault(size, set()).add(item)
        self.vocabulary = {word for _, words in worded for word in words}
        self.shortest = min((min(window, len(words)) for _, words in worded), default=0)
        self.above = self._nearest_windows()

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            exact = self.length[target] == self.length[at] + 1
            self.link[new] = target if exact else self._split(at, word, target)
        return new

    def _state(self, edges: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, target: int) -> int:
        """The part of ``target`` that is as short as the passage at ``at`` plus the word, as its own state."""
        part = self._state(dict(self.next[target]), self.length[at] + 1, self.link[target])
        self.link[target] = part
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def _walk(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Per word: the state and length of the longest item passage ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of the passage at ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _nearest_windows(self) -> list[int]:
        """Per state, the nearest state on its suffix path (itself included) that holds a window, or -1."""
        above = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above[state] = state if state in self.items else above[self.link[state]]
        return above

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit word ranges (end exclusive, ascending, merged) and the items whose windows occur."""
        spans: list[list[int]] = []
        hit: set[int] = set()
        if not self.shortest:
            return [], hit
        known = bytes(map(self.vocabulary.__contains__, words))
        run = b"\x01" * self.shortest
        at = known.find(run)
        while at >= 0:  # a stretch without this many item words in a row holds no window
            end = known.find(b"\x00", at)
            end = len(words) if end < 0 else end
            for i, (state, length) in enumerate(self._walk(words[at:end]), at + 1):
                holder = self.above[state]
                longest = 0
                while holder > 0:
                    for size, items in self.items[holder].items():
                        if size <= length:
                            hit |= items
                            longest = max(longest, size)
                    holder = self.above[self.link[holder]]
                if longest:
                    start = i - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, i])
            at = known.find(run, end)
        return [tuple(s) for s in spans], hit


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(s) for s in out]


def _item_groups(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """Items in groups of bounded text size, fetched a partition at a time."""
    group, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("i"), text_bytes(text_col).alias("t"))
    for row in rows.distinct().toLocalIterator():
        if group and size + len(row.t) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append((row.i, bytes(row.t)))
        size += len(row.t)
    yield group


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _scan_batches(items, window: int, columns: list[str]):
    """Scan batches with one group of items (a broadcast variable), adding to what earlier groups found."""

    def run(batches):
        automaton = ItemAutomaton(items.value, window)
        for batch in batches:
            n_words, all_spans, all_items = [], [], []
            for text, spans, hit in zip(
                batch.column("_text"), batch.column("_spans").to_pylist(), batch.column("_items").to_pylist()
            ):
                words = words_of(text.as_py())
                found, names = automaton.scan(words)
                merged = _merged(found + [(s["start"], s["end"]) for s in spans]) if spans else found
                n_words.append(len(words))
                all_spans.append([{"start": a, "end": b} for a, b in merged])
                all_items.append(sorted(names.union(hit)))
            new = {
                "_n_words": pa.array(n_words, pa.int64()),
                "_spans": pa.array(all_spans, _SPANS),
                "_items": pa.array(all_items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in columns], names=columns)

    return run


def _scanned(rows: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str, window: int, keep_text: bool) -> DataFrame:
    """``rows`` (with ``_text``) plus ``_n_words``, ``_spans`` (hit word ranges) and ``_items``."""
    sc = rows.sparkSession.sparkContext
    rows = rows.withColumns(
        {
            "_n_words": F.lit(0).cast("long"),
            "_spans": F.array().cast("array<struct<start:int,end:int>>"),
            "_items": F.array().cast("array<string>"),
        }
    )
    groups = _item_groups(benchmark, item_col, item_text_col)
    group = next(groups)
    while group is not None:
        following = next(groups, None)
        columns = [c for c in rows.columns if c != "_text" or keep_text or following is not None]
        schema = rows.select(columns).schema
        rows = rows.mapInArrow(_scan_batches(sc.broadcast(group), window, columns), schema)
        group = following
    return rows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``items`` (ids, sorted as text) and hit word ``spans``.

    A word is hit when it lies in any occurrence of a window: ``window`` consecutive
    words of an item, or the whole of a shorter item. Null and empty texts have no
    words; items without words match nothing, so an empty benchmark leaves every
    document clean. A null item id is named by the empty string, repeated items
    count once, repeated documents return repeated rows. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("_id"), text_bytes(text_col).alias("_text"))
    n_hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return _scanned(rows, benchmark, item_col, item_text_col, window, keep_text=False).select(
        F.col("_id").alias(id_col),
        F.col("_n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.col("_items").alias("items"),
        F.col("_spans").alias("spans"),
    )


def _cut_batches(text_col: str, columns: list[str], min_words: int, max_share: float):
    def run(batches):
        for batch in batches:
            kept, texts = [], []
            originals = batch.column(text_col)
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                original = originals[i].as_py()
                total = batch.column("_n_words")[i].as_py()
                if sum(s["end"] - s["start"] for s in spans) > max_share * total:
                    continue
                spans = [s for s in spans if s["end"] - s["start"] >= min_words]
                if spans:
                    raw = original.encode()
                    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_FOLD))]
                    parts, at = [], 0
                    for s in spans:
                        parts.append(raw[at : words[s["start"]][0]])
                        at = words[s["end"] - 1][1]
                    original = b"".join([*parts, raw[at:]]).decode()
                kept.append(i)
                texts.append(original)
            out = batch.select(columns).take(pa.array(kept, pa.int64()))
            yield out.set_column(columns.index(text_col), text_col, pa.array(texts, out.schema.field(text_col).type))

    return run


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    min_words: int = 1,
    max_share: float = 0.5,
) -> DataFrame:
    """``docs`` without benchmark passages: hit spans of ``min_words`` or more are cut from the text.

    Documents of which more than ``max_share`` of all words are hit are dropped;
    all others keep their row and every other column.
    """
    plain, text = numbered_columns(docs, text_col)
    rows = plain.withColumn("_text", text_bytes(text))
    found = _scanned(rows, benchmark, item_col, item_text_col, window, keep_text=False)
    return found.mapInArrow(_cut_batches(text, plain.columns, min_words, max_share), plain.schema).toDF(*docs.columns)

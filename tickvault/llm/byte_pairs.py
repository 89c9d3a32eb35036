"""Byte-level BPE: texts to token ids and back, for any vocabulary of ranked byte strings.

A token sequence is the merge result of its bytes exactly when every two neighbours
are what merging them alone would leave. So a piece of text is read from left to
right: take the longest vocabulary entry that starts here, if it gets on with the
token before it; else the next shorter one; else give up this position for good and
go back one token. Every position is given up at most once, which keeps the time
linear in the text, however long a piece without spaces is. The entries that start
at each byte come from one Aho-Corasick pass over the bytes, read as Latin-1.
"""

from __future__ import annotations

import base64
from array import array
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..workers import ship_with_job
from .tables import numbered_columns

ship_with_job(__name__)

#: How byte-level vocabularies commonly split text before merging: contractions, then
#: words, numbers and signs with the space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Results remembered per Python worker. They only save time; words longer than
#: MEMORISED_LENGTH are encoded anew each time, which bounds the memory.
MEMORISED_WORDS = 1 << 18
MEMORISED_PAIRS = 1 << 19
MEMORISED_LENGTH = 48


class BytePairEncoder:
    """Encodes and decodes with one vocabulary: ``ranks`` maps byte strings to ids.

    Ids are also merge priorities: among all neighbours whose union is an entry, the
    one with the smallest id is merged first. Every single byte must be an entry.
    """

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        absent = [b for b in range(256) if bytes([b]) not in ranks]
        if absent:
            raise ValueError(f"the vocabulary lacks {len(absent)} of the 256 single bytes")
        self.ranks = ranks
        self.split_pattern = split_pattern

    def __getstate__(self):
        # What is derived from the vocabulary is built anew in each worker, once.
        return {"ranks": self.ranks, "split_pattern": self.split_pattern}

    @cached_property
    def _bytes(self) -> dict[int, bytes]:
        return {token: entry for entry, token in self.ranks.items()}

    @cached_property
    def _length(self) -> dict[int, int]:
        return {token: len(entry) for entry, token in self.ranks.items()}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, token in self.ranks.items():
            automaton.add_word(entry.decode("latin-1"), token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[int, int]:
        """Each entry's longest proper beginning that is an entry too; single bytes have none."""
        shorter = {}
        for entry, token in self.ranks.items():
            beginnings = (self.ranks.get(entry[:n]) for n in range(len(entry) - 1, 0, -1))
            shorter[token] = next((t for t in beginnings if t is not None), -1)
        return shorter

    @cached_property
    def _split(self):
        return regex.compile(self.split_pattern).findall

    def _merge(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """The merges written out, until ``down_to`` parts are left; quadratic, so only for single entries."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            unions = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [u for u in unions if u is not None]
            if not known:
                break
            at = unions.index(min(known))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    @cached_property
    def _edge(self):
        entry = self._bytes

        @lru_cache(None)  # two short lists per entry
        def edge(token: int, side: int) -> list[tuple[int, bytes]]:
            """The parts that touch one end of an entry while it is merged: (when, part), byte first.

            Empty for an entry that merging never produces.
            """
            halves = self._merge(entry[token], down_to=2)
            if len(halves) == 1:
                return [(-1, entry[token])]
            if len(halves) > 2 or halves[0] + halves[1] != entry[token]:
                return []
            inner = edge(self.ranks[halves[side]], side)
            if inner and inner[-1][0] >= token:
                raise ValueError("ids are no merge priorities: an entry comes before one of its parts")
            return inner and [*inner, (token, entry[token])]

        return edge

    @cached_property
    def _get_on(self):
        edge, ranks = self._edge, self.ranks
        never = len(ranks) + max(ranks.values())

        @lru_cache(MEMORISED_PAIRS)
        def get_on(left: int, right: int) -> bool:
            """Whether both entries are complete before any merge across their border is due."""
            before, after = edge(left, 1), edge(right, 0)
            if not before or not after:
                return False
            i = j = 0
            while True:
                across = ranks.get(before[i][1] + after[j][1], never)
                due_before = before[i + 1][0] if i + 1 < len(before) else never
                due_after = after[j + 1][0] if j + 1 < len(after) else never
                # Of equal merges the leftmost comes first.
                if across < due_before and across <= due_after and across != never:
                    return False
                if due_before == due_after == never:
                    return True
                if due_before <= due_after:
                    i += 1
                else:
                    j += 1

        return get_on

    def _encode_piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "replace")
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        letters = data.decode("latin-1")
        # Many words need no way back: their longest matches, end to end, get on already.
        tokens = [token for _, token in self._automaton.iter_long(letters)]
        if all(map(self._get_on, tokens, tokens[1:])):
            return tokens
        return self._backtrack(letters)

    def _backtrack(self, letters: str) -> list[int]:
        length, shorter, get_on = self._length, self._shorter, self._get_on
        size = len(letters)
        longest = [-1] * (size + 1)
        for end, token in self._automaton.iter(letters):
            longest[end + 1 - length[token]] = token  # later matches from one start are longer
        given_up = bytearray(size + 1)
        tokens = []
        last, at, token = -1, 0, longest[0]
        while at < size:
            end = at + length[token]
            if not given_up[end] and (last < 0 or get_on(last, token)):
                tokens.append(token)
                last, at, token = token, end, longest[end]
                continue
            token = shorter[token]
            if token < 0:
                given_up[at] = 1
                token = tokens.pop()
                at -= length[token]
                last = tokens[-1] if tokens else -1
        return tokens

    @cached_property
    def _remembered(self):
        return lru_cache(MEMORISED_WORDS)(self._encode_piece)

    def encode(self, text: str) -> list[int]:
        pieces = self._split(text)
        if max(map(len, pieces), default=0) <= MEMORISED_LENGTH:
            return list(chain.from_iterable(map(self._remembered, pieces)))
        short = lambda piece: len(piece) <= MEMORISED_LENGTH
        return [t for p in pieces for t in (self._remembered(p) if short(p) else self._encode_piece(p))]

    def decode(self, tokens) -> bytes:
        return b"".join(map(self._bytes.__getitem__, tokens))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one entry per line: the bytes in base64, a space, the id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(token) for entry, token in map(bytes.split, lines)}


class _TravelsWithClass:
    """Unpickles to ``content`` in workers that don't have this module."""

    def __init__(self, content):
        self.content = content

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.content),)


def share_encoder(spark: SparkSession, ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> Broadcast:
    """The encoder of one vocabulary file for all tasks; the file is read here only.

    A vocabulary has a fixed size (about a megabyte for 50,000 entries). Workers keep
    the broadcast object between tasks, and with it what was derived from the vocabulary.
    """
    return spark.sparkContext.broadcast(_TravelsWithClass(BytePairEncoder(read_ranks(ranks_path), split_pattern)))


def _added(df: DataFrame, column: str, out_col: str, out_type: T.DataType, function) -> DataFrame:
    """``df`` plus ``out_col``: ``function`` of a few values of ``column`` at a time; a column of that name is replaced."""
    kept = [name for name in df.columns if name != out_col]
    numbered, key = numbered_columns(df, column)
    names = [numbered.columns[df.columns.index(name)] for name in kept]
    source = numbered.select(*names, *([] if key in names else [key]))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                results = function(part.column(key))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), results], names=[*names, "_out"])

    schema = T.StructType([*(source.schema[n] for n in names), T.StructField("_out", out_type)])
    return source.mapInArrow(run, schema).toDF(*kept, out_col)


def encode_texts(df: DataFrame, encoder: Broadcast, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """``df`` plus ``token_ids``, the ids of each whole text.

    Null and empty texts have no tokens. Strings that name special tokens are ordinary
    text. Rows are independent of each other, so repeated rows stay repeated, and an
    empty table gives an empty one. An existing column ``token_ids`` is replaced.
    """

    def ids(texts: pa.Array) -> pa.Array:
        flat, ends = array("i"), [0]
        for text in texts.to_pylist():
            flat.extend(encoder.value.encode(text or ""))
            ends.append(len(flat))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))

    return _added(df, text_col, out_col, T.ArrayType(T.IntegerType(), False), ids)


def decode_tokens(df: DataFrame, encoder: Broadcast, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``df`` plus ``decoded``, the bytes of each id sequence; null ids give no bytes, unknown ones an error."""

    def texts(sequences: pa.Array) -> pa.Array:
        flat, ends = sequences.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(sequences), 0))
        return pa.array([encoder.value.decode(ids.tolist()) for ids in np.split(flat, ends[:-1])], pa.binary())

    return _added(df, ids_col, out_col, T.BinaryType(), texts)

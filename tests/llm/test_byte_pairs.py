"""Byte-level BPE against the merges written out and against tiktoken, on texts made up for these tests."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tickvault.llm import byte_pairs, jobs

ODD_TEXTS = [
    None, "", " ", "\n\n  x", "don't", "DON'T 12,5 %", "<|endoftext|>", "naïve  Ünderwear\t !", "東京都庁は新宿に", "🙂🙂 👩‍👩‍👧",
    "a" * 70_000, " " * 5_000 + "b", "abab" * 3_000, "\x00\x1c\x85", "é" * 50,
]


def merged(ranks, data):
    parts = [data[i : i + 1] for i in range(len(data))]
    while True:
        unions = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not unions:
            return [ranks[p] for p in parts]
        at = min(unions)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def test_small_vocabularies_against_written_out_merges():
    rng = random.Random(2)
    for _ in range(30):
        ranks = {bytes([b]): b for b in range(256)}
        while len(ranks) < 290:  # any two entries may merge, so that overlaps and repeats abound
            pair = rng.choice([b"a", b"b", b"c", *list(ranks)[256:]]) + rng.choice([b"a", b"b", b"c", *list(ranks)[256:]])
            if len(pair) < 12 and pair not in ranks and len(merged(ranks, pair)) == 2:
                ranks[pair] = len(ranks)
        encoder = byte_pairs.BytePairEncoder(ranks)
        for _ in range(150):
            piece = "".join(rng.choices("abc", k=rng.randint(1, 40)))
            expected = [ranks[piece.encode()]] if piece.encode() in ranks else merged(ranks, piece.encode())
            assert encoder.encode(piece) == expected


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError, match="lacks 255"):
        byte_pairs.BytePairEncoder({b"a": 0})


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_texts_against_tiktoken_and_back(spark, vocabulary):
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(e): int(t) for e, t in map(bytes.split, lines)}
    reference = tiktoken.Encoding("x", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    mixed = ["".join(rng.choices("ab éüß東\n 1'st.", k=rng.randint(1, 300))) for _ in range(100)]
    rows = [(i, t, "kept") for i, t in enumerate([*ODD_TEXTS, *mixed, *mixed[:5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    encoder = byte_pairs.share_encoder(spark, vocabulary)
    encoded = byte_pairs.encode_texts(docs, encoder)
    assert encoded.columns == ["doc_id", "text", "decoded", "token_ids"]
    found = {r.doc_id: r for r in byte_pairs.decode_tokens(encoded, encoder, out_col="back").collect()}
    for doc_id, text, _ in rows:
        assert found[doc_id].token_ids == reference.encode_ordinary(text or ""), text
        assert bytes(found[doc_id].back) == (text or "").encode()
        assert found[doc_id].decoded == "kept"
    assert byte_pairs.encode_texts(docs.where(F.lit(False)), encoder).count() == 0


def test_digests(spark, vocabulary, tmp_path):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(1, "Hello  world"), (2, None)], "doc_id long, text string").write.parquet(path)
    found = {r.doc_id: r for r in jobs.document_tokens(spark, str(tmp_path), vocabulary).collect()}
    ids = byte_pairs.BytePairEncoder(byte_pairs.read_ranks(vocabulary)).encode("Hello  world")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert tuple(found[1]) == (1, len(ids), digest(",".join(map(str, ids)).encode()), digest(b"Hello  world"))
    assert tuple(found[2]) == (2, 0, digest(b""), digest(b""))

"""Differences between sources against plain Python, on small documents made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickvault.llm import divergence

SCHEMA = "id long, text string, lang string, source string, term string, n long"


def expected(rows, min_docs=3, top=200):
    counts, n_docs, found = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        n_docs[lang].update(set(terms))
        found.add((lang, source))
    for lang, source in found:
        kept = {t for t, n in n_docs[lang].items() if n >= min_docs}

        def shares(group):
            total = sum(counts[group][t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[group][t] + 1) // total for t in kept}

        p, everywhere = shares((lang, source)), shares(lang)
        pairs = []
        for other in (s for other_lang, s in found if other_lang == lang and s != source):
            q = shares((lang, other))
            pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other))
        terms = [
            (-((p[t] - everywhere[t]) ** 2 // everywhere[t]), t.encode(), t)
            for t in kept
            if counts[lang, source][t] and p[t] > everywhere[t]
        ]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            yield from ((lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["Alpha", "beta", "it's", "über", "ÜBER", "東京", "x1y", "gamma", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))]
    rows = [
        (i, " ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "de"]), rng.choice("abcdü"), "clash", 7)
        for i in range(150)
    ]
    odd = [(None, None), ("", "en"), ("beta " * 20_000, "en"), ("alone", "fr"), ("", "xx"), ("only here", None)]
    rows += [(i, text, lang, source, None, None) for i, (text, lang) in enumerate(odd) for source in ("a", None)]
    return rows + rows[:10]


@pytest.mark.parametrize("block_terms", [divergence.BLOCK_TERMS, 7])
def test_against_plain_python(spark, rows, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in divergence.source_divergence(docs, top_terms=20).collect()]
    assert sorted(found) == sorted(expected(rows, top=20))
    assert any(value and part == "pair" for _, _, part, _, value, _ in found)


def test_empty_table(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).where(F.lit(False))
    assert divergence.source_divergence(docs).count() == 0


def test_shares_of_very_large_counts():
    import numpy as np

    words = 8 * 10**15
    counts = np.array([0, 10**15, words - 1])
    assert divergence._shares(counts, words).tolist() == [1 + 10**9 * (int(c) + 1) // words for c in counts]

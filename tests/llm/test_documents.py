"""Document operators against brute force, on small rows made up for these tests."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tickvault.llm import decontamination, mixing, personal_data, secret_scan, simhash, toxicity
from tickvault.llm.components import connected_components
from tickvault.llm.spans import as_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def docs(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else f"s{i}", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "Ünder", "delta", "eps", "zeta", "é", "theta", "iota"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    near = [t + " tail" for t in base[:10] if len(t) > 200]
    return [None, "", " \t\n", "one", "one", "two words", " ", "x " * 70_000, *base, *base[:5], *near]


def test_simhash_groups(spark, texts):
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        k = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(len(words) - k + 1)] if words else []
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs(spark, texts)).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_simhash_links_in_a_large_bucket():
    import numpy as np

    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(1 << int(b)) for c in centre for b in rng.integers(0, 60, 30)])
    links = [(int(a), int(b)) for x, y in simhash._bucket_links(prints, 4) for a, b in zip(x, y)]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert len(links) == len(prints) - len(centre)  # a spanning tree of each cluster


def test_components_of_chain_and_empty(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 60), (60, 60), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(31)}, 50: 50, 60: 50}
    assert connected_components(chain.limit(0)).count() == 0


def test_benchmark_overlap(spark):
    long_item = " ".join(f"w{i}" for i in range(14))
    items = spark.createDataFrame([(1, long_item), (2, "Short item"), (3, None), (4, "!!"), (2, "Short item")], "item_id long, text string")
    texts = [
        None,
        "",
        "clean text about a short story",
        "say: SHORT, item! then " + " ".join(f"w{i}" for i in range(2, 13)) + " end",
        " ".join(f"w{i}" for i in range(9)),
        long_item,
    ]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_contamination(docs(spark, texts), items).collect()}
    assert found == {0: (0, 0, []), 1: (0, 0, []), 2: (6, 0, []), 3: (16, 13, ["1", "2"]), 4: (9, 0, []), 5: (14, 14, ["1"])}
    kept = {r.doc_id: r.text for r in decontamination.remove_contamination(docs(spark, texts), items, max_share=0.9).collect()}
    assert kept[2] == texts[2] and kept[0] is None and 5 not in kept
    assert kept[3] == "say: ! then  end"


def test_items_in_several_groups_give_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"item number {i} of the set") for i in range(6)], "item_id long, text string")
    rows = docs(spark, ["item number 3 of the set, item number 5 of the set", "nothing"])
    whole = sorted(map(str, decontamination.find_contamination(rows, items).collect()))
    monkeypatch.setattr(decontamination, "GROUP_BYTES", 40)
    assert sorted(map(str, decontamination.find_contamination(rows, items).collect())) == whole


def spans(df, column):
    return {r[0]: r[1] for r in df.select("doc_id", as_text(F.col(column))).collect()}


def test_personal_data_spans_and_redaction(spark):
    # Invented addresses and numbers.
    texts = [
        "é😀 mail a.b@c.example, or x@y; +1 (988) 555-2485 and 10.0.0.256 or 10.0.0.25",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        None,
        "",
        "1 " * 60_000,
    ]
    rows = docs(spark, texts)
    found = spans(personal_data.find_personal_data(rows), "personal")
    assert found == {0: "email:8:21,phone:31:48,ip:67:76", 1: "card:5:24", 2: "", 3: "", 4: ""}
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(rows).collect()}
    assert clean[0] == "é😀 mail [email], or x@y; [phone] and 10.0.0.256 or [ip]"
    assert clean[2] is None and clean[4] == texts[4]


def test_terms_that_disclose_a_value_are_removed(spark):
    # An invented person whose name keeps standing next to one invented address.
    around = ["monday lunch", "tuesday dinner", "friday breakfast", "sunday supper"]
    texts = [f"{a} with Zorblax via zor@blax.example {a[::-1]}" for a in around]
    texts += [f"plain text {i} with words via mail" for i in range(60)] + ["later Zorblax left"]
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs(spark, texts)).collect()}
    assert clean[0].startswith("monday lunch with  via [email]")
    assert clean[len(texts) - 1] == "later  left"
    assert clean[10] == texts[10]


def test_terms_are_judged_by_documents(spark):
    # Invented people and addresses.
    signed = "with the very best regards from Zorblax zor@blax.example open on all days until late"
    texts = [f"server m{i}a m{i}b ops@blax.example" for i in range(40)]
    texts = [" ".join(texts)] + [f"the server of room {i} is up with all days open until late" for i in range(40)]
    texts += [f"mail number {i}, {signed}" for i in range(5)]
    texts += ["ask Quimbly at qui@mbly.example", "room of Quimbly, qui@mbly.example, is open"]
    texts += ["copied Vexnar vex@nar.example"] * 4
    clean = [r.text for r in personal_data.redact_personal_data(docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean[1:41] == texts[1:41]
    assert all("Zorblax" not in t for t in clean[41:46])
    assert all("Quimbly" not in t for t in clean[46:48])
    assert clean[48:] == ["copied Vexnar [email]"] * 4


def test_secrets_by_ownership(spark):
    # Invented credentials.
    shared, own = "0123456789abcdef0123", "q1w2e3r4t5y6u7"
    texts = [f"key {shared}", f"copy {shared}", f"again {shared}", f'api_key = "{own}"', f"bare {own}. AKIASHORT", None, "token:secret:abcdefghijkl"]
    found = secret_scan.find_secrets(docs(spark, texts))
    assert spans(found, "secrets") == {
        0: "hex:4:24", 1: "hex:5:25", 2: "hex:6:26", 3: f"assign:0:{11 + len(own)}", 4: f"repeat:5:{6 + len(own)}", 5: "", 6: ""
    }
    status = {r.doc_id: [s.status for s in r.secrets] for r in found.collect()}
    assert status[0] == ["example"] and status[3] == ["live"]


def test_bare_mentions_count_as_holders_and_repeats(spark):
    # Invented credentials.
    example, own, wordy = "x9y8z7w6v5u4t3", "q1w2e3r4t5y6u7==", "correcthorsebattery"
    texts = [f"token = {example}", *(f"{i} says {example} too" for i in range(3))]
    texts += [f"secret: {own}", f"export DB_KEY={own}", f"password={wordy}", f"it was {wordy}."]
    found = secret_scan.find_secrets(docs(spark, texts, ["a", "b", "c", "d", "e", "e", "f", "f"]))
    status = {r.doc_id: [(s.kind, s.status, s.n_owners) for s in r.secrets] for r in found.collect()}
    assert status == {
        0: [("assign", "example", 4)], 1: [], 2: [], 3: [],
        4: [("assign", "live", 1)], 5: [("repeat", "live", 1)], 6: [("assign", "live", 1)], 7: [("repeat", "live", 1)],
    }


def test_toxicity_chain_on_held_out_rows(spark):
    # Nonsense words stand in for insults.
    rng = random.Random(1)
    plain = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(400):
        mild, strong = i % 4 == 0, i % 8 == 0
        words = rng.choices(plain, k=rng.randint(3, 40)) + ["grobnik"] * mild + [rng.choice(["vlurpish", "vlurping"])] * strong
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(mild), int(strong)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, mild int, strong int")
    chain = toxicity.train_chain(labelled.where("doc_id < 300"), ["mild", "strong"])
    scored = toxicity.with_toxicity(labelled.where("doc_id >= 300"), chain).collect()
    right = sum((r.toxicity.strong >= 0.5) == bool(r.strong) and (r.toxicity.mild >= 0.5) == bool(r.mild) for r in scored)
    assert right >= 0.95 * len(scored)
    odd = toxicity.with_toxicity(docs(spark, [None, "", "x " * 50_000]), chain).collect()
    assert len(odd) == 3 and all(r.toxicity.strong < 0.5 for r in odd)
    with pytest.raises(ValueError):
        toxicity.train_chain(labelled.limit(0), ["mild"])


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    rng = random.Random(2)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)]
    texts = ["w " * rng.randint(0, 40) for _ in sources]
    texts[0] = None
    rows = docs(spark, texts, sources)
    mix = mixing.mix_sources(rows).collect()
    sizes = {s: sum(len((t or "").split()) for t, x in zip(texts, sources) if x == s) for s in set(sources)}
    order, weights = ["a", "b", "c", None], [3, 1, 2, 3]
    level, total = 0.0, 1.5 * sum(sizes.values())
    for _ in order:  # fill the sources that reach twice their size, share the rest again
        full = [i for i, s in enumerate(order) if 2 * sizes[s] <= weights[i] * level]
        level = (total - sum(2 * sizes[order[i]] for i in full)) / sum(w for i, w in enumerate(weights) if i not in full)
    for i, s in enumerate(order):
        own = [r for r in mix if sources[r.doc_id] == s]
        target = min(2 * sizes[s], weights[i] * level)
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 40
        assert all(r.taken <= 2 * r.size for r in own)
    again = mixing.mix_sources(rows.repartition(7)).collect()
    assert sorted(again) == sorted(mix)
    assert mixing.mix_sources(rows.limit(0)).count() == 0

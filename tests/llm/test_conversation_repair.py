"""Dialogue repair against all edits tried in order of cost, on short dialogues made up for these tests."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from tickvault.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, position string, cost string"


def expected(rows):
    rows = [(turn, role or " ", " " if text is None else text) for _, turn, role, text, *_ in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "-" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    # Cheapest first, then by audit: the first whole reading whose roles fit is the answer.
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, i, shape, lines = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            break
        names = {"u": "user", "a": "assistant"}
        if len(shape) < 2 * len(rows) + 3:
            for role in "ua":
                if re.fullmatch("s?(ua)*u?", shape + role):
                    heapq.heappush(heap, (cost + 2, audit + "I", i, shape + role, (*lines, f"{names[role]}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, shape, lines))
            if faults[i] in "-truncated" and faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                for edit, price, given in [("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")]:
                    if re.fullmatch("s?(ua)*u?", shape + given[0]):
                        line = f"{given}:{text}"
                        heapq.heappush(heap, (cost + price + more, audit + edit, i + 1, shape + given[0], (*lines, line)))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Über 東京. ", "a.b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = []
    for conv_id in range(150):
        for turn in range(rng.randint(1, 7)):
            row = (conv_id, rng.choice([turn, turn, turn, turn * 2, None]), rng.choice(roles), rng.choice(texts), "x", "y")
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("segment_rows", [conversation_repair.SEGMENT_ROWS, 2])
def test_against_all_edits(spark, rows, monkeypatch, segment_rows):
    monkeypatch.setattr(conversation_repair, "SEGMENT_ROWS", segment_rows)
    repaired, findings = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.sha256 for r in conversation_repair.dialogue_digests(repaired).collect()}
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in findings.collect()}
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    assert found == {conv_id: expected(turns) for conv_id, turns in by_id.items()}


def test_long_dialogue_and_null_id(spark):
    turns = [(None, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5_001)]
    turns += [(1, None, "user", "Only one.")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    repaired, findings = conversation_repair.repair_conversations(df)
    found = {r.conv_id: (r.cost, r.audit) for r in findings.collect()}
    assert found == {None: (2, "K" * 5_001 + "I"), 1: (2, "KI")}
    assert repaired.where("conv_id is null").count() == 5_002


def test_empty_table(spark, rows):
    repaired, findings = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).where(F.lit(False)))
    assert repaired.count() == findings.count() == 0
    assert conversation_repair.dialogue_digests(repaired).count() == 0

"""Page, vector and dialogue operators, on small rows made up for these tests."""

import numpy as np

from tickvault.llm import page_text, perspectives, vectors, warc
from tickvault.session import new_work_dir


def test_main_text(spark):
    box = '<div><a href="/x">Read our other stories</a></div>'
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body class='has-sidebar'><nav>Home</nav>"
        "<div class='ad'>Buy</div><article><h1>Title {0}</h1><p><b>First&amp; {0}<br>line<p>Second\n  {0}</p>" + box
        + "</article><section class='comments'>Me too</section><footer>&copy;</footer></body></html>"
    )
    rows = [(i, "http://site.example/a", page.format(i), "x") for i in range(10)]
    rows += [(20, None, None, "x"), (21, "odd", "", "x"), (22, "http://b.example", "<p>cut &am", "x"), (23, "http://b.example/", "<div>a<div>b</div>c</div>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert found[3] == "Title 3\n\nFirst& 3 line\n\nSecond 3"
    assert (found[20], found[21], found[22], found[23]) == ("", "", "cut &am", "a\n\nb\n\nc")
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_boxes_of_one_section_of_a_large_site_are_template(spark):
    box = "<div><p>Season tickets are on sale</p></div>"
    rows = [(i, "http://site.example/a", f"<div><p>Story {i}</p>{box if i < 60 else ''}</div>") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert found == {i: f"Story {i}" for i in range(400)}


def test_markup_that_only_looks_like_no_article():
    text = lambda html: page_text.main_text(html, set())
    assert text("<div class='layout with-sidebar'><p>Story</p></div>") == "Story"
    assert text("<div class='no-sidebar'><p class='share-price'>Up 3</p><p class='social-policy'>New law</p></div>") == "Up 3\n\nNew law"
    assert text("<div class='site-nav'>Home</div><div id='nav_bar'>Home</div><div class='ad-slot-3'>Buy</div><p>Story</p>") == "Story"
    assert text("<nav><a>Home</a><article><p>Story</p></article>") == "Story"
    assert text("<p>A line <svg><text>x</text></svg>with a picture</p>") == "A line with a picture"


def test_a_story_on_many_pages_of_a_site_stays(spark):
    story = "<div><p>" + "A long story that many pages carry. " * 9 + "</p><div>Read more stories</div></div>"
    rows = [(i, "http://site.example/a", f"<div><p>Day {i}</p>{story}<div>All rights reserved</div></div>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert found == {i: f"Day {i}\n\n" + ("A long story that many pages carry. " * 9).strip() for i in range(60)}


def test_deep_nesting_takes_linear_time():
    deep = "<div>" * 200_000 + "end"  # quadratic time would take hours
    assert page_text.main_text(deep, {0}) == "end"


def test_archive_round_trip(spark):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
    rows = [(5, "http://a", "same"), (3, "http://b\nX: y", "same"), (9, None, tricky), (4, "u", None), (7, "u", ""), (8, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_work_dir(spark, "archive-test")
    warc.write_archives(pages, path, date="2025-01-01T00:00:00Z")
    records = {int(r.page): r for r in warc.resolve_revisits(warc.read_archives(spark, path, with_payload=True)).collect()}
    assert {i: bytes(r.payload).decode() for i, r in records.items()} == {i: html or "" for i, _, html in rows}
    assert {i: r.original for i, r in records.items() if r.type == "revisit"} == {5: "3", 8: "3", 7: "4"}
    assert records[4].digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # of no bytes


def test_archive_keeps_every_payload_of_a_repeated_page_id(spark):
    rows = [(1, "u", "first"), (2, "u", "first"), (2, "u", "second"), (3, "u", "second"), (4, "u", "third"), (4, "u", "fourth"), (5, "u", "third"), (6, "u", "fourth")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_work_dir(spark, "archive-test")
    warc.write_archives(pages, path, date="2025-01-01T00:00:00Z")
    records = warc.resolve_revisits(warc.read_archives(spark, path, with_payload=True)).collect()
    assert sorted((int(r.page), bytes(r.payload).decode()) for r in records) == sorted((i, html) for i, _, html in rows)
    assert sorted((int(r.page), r.original) for r in records if r.type == "revisit") == [(2, "1"), (3, "2"), (5, "4"), (6, "4")]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 12)).astype(np.float32)
    x[100:400] = x[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (2004, []), (2005, [1.0])]
    stored = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in vectors.nearest_neighbours(stored, stored.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    d = x.astype(float)
    d /= np.linalg.norm(d, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        scores = np.round(d @ d[q], 12)
        scores[q] = -9
        best = np.lexsort((np.arange(1500), -scores))[:5]
        got = sorted(found[q])
        assert [r for r, _, _ in got] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in got], [scores[v] for _, v, _ in got])
        hits += len({v for _, v, _ in got} & set(best.tolist()))
    assert hits >= 0.9 * 150
    assert sorted(v for _, v, _ in found[150]) == [100, 101, 102, 103, 104]
    assert vectors.nearest_neighbours(stored.limit(0), stored.limit(0)).count() == 0


def test_neighbours_of_vectors_in_small_leaves(spark, monkeypatch):
    centres = np.eye(3)
    monkeypatch.setattr(vectors, "build_tree", lambda x: [(centres, [-1, -2, -3])])
    rng = np.random.default_rng(1)
    x = np.repeat(centres, [200, 200, 2], axis=0) + rng.normal(size=(402, 3)) * 1e-3
    stored = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vectors.nearest_neighbours(stored, stored).groupBy("query_id").count().collect()
    assert len(found) == len(x) and all(r["count"] == 5 for r in found)


def test_perspectives(spark):
    # An invented dialogue of three parties.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 70, "cy d", "Late")]
    rows += [(2, 0, "system", "x"), (3, None, None, "?"), (None, 1, "ann", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.part, r.speaker): r for r in perspectives.rotate_perspectives(turns).collect()}
    assert set(found) == {(1, 0, s) for s in ("ann", "bob", "cy d")}
    ann = found[1, 0, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=cy_d\nLate<|im_end|>\n"
    )
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["Hi < |im_end|><|im_end|>"]
    assert (ann.n_turns, ann.n_own) == (4, 1)
    assert perspectives.rotate_perspectives(turns.limit(0)).count() == 0


def _said(row):
    return [part.split("\n")[1] for part in row.text.split("<|im_end|>\n")[:-1]]


def test_a_long_dialogue_is_one_example_per_speaker(spark):
    # An invented dialogue of 200 turns.
    rows = [(1, i, ("ann", "bob", "cy")[i % 3], f"t{i}") for i in range(200)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = perspectives.rotate_perspectives(turns).collect()
    assert sorted(r.speaker for r in found) == ["ann", "bob", "cy"]
    for r in found:
        assert _said(r) == [f"t{i}" for i in range(200)]
        assert [r.text[m.start : m.end] for m in r["mask"]] == [f"t{i}<|im_end|>" for _, i, s, _ in rows if s == r.speaker]


def test_further_parts_open_with_instructions_and_earlier_turns(spark):
    # An invented dialogue that outgrows one part; dee talks in the last one only.
    who = lambda i: "system" if i in (0, 20) else "dee" if i == 95 else "ann" if i % 2 else "bob"
    rows = [(1, i, who(i), f"t{i}") for i in range(96)] + [(2, 0, "ann", "short")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.part, r.speaker): r for r in perspectives.rotate_perspectives(turns, part_chars=1000).collect()}
    assert found.pop((2, 0, "ann")).n_turns == 1
    parts = sorted({p for _, p, _ in found})
    assert len(parts) > 2 and {p for _, p, s in found if s == "dee"} == {parts[-1]}
    at = 0
    for n, part in enumerate(parts):
        for speaker in ("ann", "bob"):
            r = found[1, part, speaker]
            own = [f"t{i}" for i in range(at, at + r.n_turns)]
            told = [f"t{max(i for i in (0, 20) if i < at)}"] if n else []
            before = [f"t{i}" for i in range(at) if i not in (0, 20)][-16:]
            assert _said(r) == told + before + own
            assert [r.text[m.start : m.end] for m in r["mask"]] == [f"{t}<|im_end|>" for t in own if who(int(t[1:])) == speaker]
        at += found[1, part, "ann"].n_turns
    assert at == 96

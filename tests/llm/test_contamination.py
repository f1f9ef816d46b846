"""Planted benchmark passages are found with their edits; other texts stay clean."""

from __future__ import annotations

import random

from sensorlens.llm import contamination as c


def _prose(rng, n):
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    out = ""
    while len(out) < n:
        out += rng.choice(words) + " "
    return out[:n]


def _edit(rng, text, edits):
    """The text with made-up insertions, deletions and changes."""
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at] = rng.choice(["", chars[at] + "x", "y"])
    return "".join(chars)


def test_planted_passages():
    rng = random.Random(11)
    items = [(n, _prose(rng, rng.randint(45, 400))) for n in range(60)]
    index = c.PassageIndex(items)
    texts, want = [], set()
    for n, (item, text) in enumerate(items):
        budget = int(index.budget[list(index.owner).index(n)])
        for copy in (text, text.upper().replace(" ", "\n"), _edit(rng, text, budget)):
            want.add((len(texts), item))
            texts.append(_prose(rng, rng.choice([0, 5, 900])) + copy + _prose(rng, rng.choice([0, 5, 900])))
    clean = len(texts)
    texts += [_prose(rng, 5000) for _ in range(100)] + ["", None, "short"]
    found = c._rows_found(index, texts)
    assert {(row, item) for row, item, *_ in found} == want
    assert all(row < clean for row, *_ in found)
    for row, item, start, end, _, edits in found:
        if row % 3 == 0:
            assert edits == 0 and texts[row][start:end].strip() == items[item][1].strip() or end - start >= 45


def test_long_text_is_read_whole(monkeypatch):
    rng = random.Random(2)
    item = _prose(rng, 150)
    monkeypatch.setattr(c, "PART", 1000)
    index = c.PassageIndex([("x", item)])
    for place in range(700, 1300, 37):
        text = _prose(rng, place) + item + _prose(rng, 2500)
        (row,) = c._rows_found(index, [text])
        assert row[2] <= place and row[3] >= place + 150


def test_rows(spark):
    text = "A made-up benchmark question about the colour of seven lighthouses at night."
    docs = spark.createDataFrame([(1, "x " + text), (1, "x " + text), (None, text), (2, "clean"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(9, text), (9, text), (8, None), (None, "tiny")], "item_id long, text string")
    got = c.shared_passages(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 9), (None, 9)} and len(got) == 6
    assert sorted(r.doc_id or 0 for r in c.without_benchmark(docs, bench).collect()) == [0, 2, 3]
    assert c.shared_passages(docs, bench.limit(0)).count() == 0


def test_quotes_and_short_items():
    rng = random.Random(7)
    item, short = _prose(rng, 300), "Who lit the lamps?"
    index = c.PassageIndex([("long", item), ("short", short)])
    for start in range(0, 300 - c.QUOTE + 1):
        text = _prose(rng, 200) + item[start:start + c.QUOTE] + _prose(rng, 200)
        assert [row[1] for row in c._rows_found(index, [text])] == ["long"], start
    assert [row[1] for row in c._rows_found(index, ["He asked: who lit the lamps? Nobody knew.", "Who lit the lamp"])] == ["short"]


def test_short_items_take_part(spark):
    docs = spark.createDataFrame([(1, "He asked: who lit the lamps? Nobody knew.")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, "Who lit the lamps?")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in c.shared_passages(docs, bench).collect()] == [(1, 9)]


def test_item_ids_of_any_kind_and_null(spark):
    text = "The harbour master wrote down every ship that passed the old lighthouse before noon."
    docs = spark.createDataFrame([(1, f"Before. {text} After.")], "doc_id int, text string")
    for kind, ids in (("int", [None, 7]), ("string", [None, "a"])):
        bench = spark.createDataFrame([(i, text) for i in ids], f"item_id {kind}, text string").coalesce(1)
        got = c.shared_passages(docs, bench)
        assert got.schema["item_id"].dataType == bench.schema["item_id"].dataType
        assert {r.item_id for r in got.collect()} == set(ids)

"""Components equal those of comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

from sensorlens.llm import minhash
from sensorlens.llm.components import connected_components
from sensorlens.llm.minhash import near_duplicates, without_near_duplicates


def _set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def _components(rows, width):
    sets = {i: _set(t, width) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return sets, label


def test_against_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeinst") for _ in range(rng.randint(1, 6)))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(1, 120))]
        for _ in range(rng.randint(1, 8)):  # copies with made-up edits
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["", None, " \n ", "One", "one", "ONE two", "É é", "é é", "x " * 30_000]
    texts += [texts[0], texts[0].upper(), texts[5]]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 10))
    for width in (2, 5):
        sets, label = _components(rows, width)
        got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width).collect()}
        assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
        assert {i: r.component_id for i, r in got.items()} == label
        assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_many_copies_near_the_threshold_in_small_blocks(spark, monkeypatch):
    """Edited copies of one text, many of them just too different to be linked."""
    monkeypatch.setattr(minhash, "BLOCK_SETS", 20)
    rng = random.Random(8)
    base = [f"w{n}" for n in range(80)]
    rows = []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(80), rng.randint(1, 5)):  # made-up edits
            copy[at] = f"v{rng.randrange(400)}"
        rows.append((i, " ".join(copy)))
    _, label = _components(rows, 2)
    assert 5 < len(set(label.values())) < 145
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == label


def test_odd_rows(spark):
    text = "these eight words stand in both of them"
    rows = [(None, text, "a"), (4, text, "b"), (4, text, "b"), (2, text, "c"), (7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_key string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, None, True), (2, 2, True), (4, 2, False), (4, 2, False), (7, 7, True)]
    assert sorted(r.set_key or "" for r in without_near_duplicates(docs).collect()) == ["", "a", "c"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_of_links(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (5, 5), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}

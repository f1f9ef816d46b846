"""The best documents of each item equal those of scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sensorlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def scored(docs, items, k):
    """Rank all documents for every item, one by one."""
    found = {d: Counter(TERM.findall(text.translate(LOWER))) for d, text in docs if text}
    found = {d: terms for d, terms in found.items() if terms}
    total = sum(sum(terms.values()) for terms in found.values())
    holding = Counter(t for terms in found.values() for t in terms)
    rows = []
    for item, text in items:
        scores = []
        for d, terms in found.items():
            length = 75 + 25 * sum(terms.values()) * len(found) // total
            score = sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * holding[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 12 * length)) for t in TERM.findall(text.translate(LOWER)))
            if score > 0:
                scores.append((-score, d))
        rows += [(item, n + 1, d, -score) for n, (score, d) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.fixture(autouse=True)
def small_nodes(monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF", 3)
    monkeypatch.setattr(ranked_search, "TREE_ENTRIES", 900)


def test_equals_scoring_all(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(40)] + ["Été", "ÉTÉ", "naïve", "汉字", "x_y", "A1"]
    text = lambda most: rng.choice([" ", "-", "\n"]).join(words[int(len(words) * rng.random() ** 2)] for _ in range(rng.randint(0, most)))
    docs = [(n, text(60)) for n in range(300)]
    docs += [(300 + n, docs[5][1]) for n in range(30)] + [(400, None), (401, ""), (402, "..."), (403, "w1 " * 20_000)]
    items = [(n, text(12)) for n in range(25)] + [(30, "w3 w3 W3"), (31, "unknown")]
    got = ranked_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                         spark.createDataFrame(items, "item_id int, text string"), k=7)
    assert sorted(tuple(r) for r in got.collect()) == scored(docs, items, 7)


def test_blocks_of_items_change_nothing(spark, monkeypatch):
    docs = [(n, f"a{n % 7} b{n % 5} c{n % 3} d") for n in range(60)]
    items = [(f"i{n}", f"a{n} b{n} c{n}") for n in range(7)]
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 20)
    got = ranked_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(tuple(r) for r in got.collect()) == scored(docs, items, 20)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "red fox", "z"), (1, "red fox", "z"), (2, None, None), (3, "blue", "z")], "doc_id long, text string, score string")
    items = spark.createDataFrame([(None, "red"), (5, None), (6, "?!"), (7, "fox"), (7, "fox"), (7, "red")], "item_id long, text string")
    got = ranked_search.ranked_documents(docs, items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in got) == [(0, 1, 1), (0, 2, 1), (7, 1, 1), (7, 2, 1)]
    assert len({r.score for r in got if r.item_id == 7}) == 1 and all(r.score > 0 for r in got)
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.ranked_documents(docs.where("doc_id = 2"), items).count() == 0

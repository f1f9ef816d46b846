"""Held-out accuracy on made-up documents, and how far site evidence reaches."""

from __future__ import annotations

import random

from sensorlens.llm import quality


def _corpus(rng, n):
    """Made-up documents: plain prose, shouted junk, and prose with an invented insult."""
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(20, 150))]
        kind = rng.choice(["good", "good", "good", "junk", "rude"])
        if kind == "junk":
            text = [w.upper() + "!!" for w in text]
        if kind == "rude":
            text += ["glorpface"] * 2
        docs.append((i, " ".join(text), rng.choice(["a", "b", None]), "en", "extra"))
        labels.append((i, int(kind != "junk"), int(kind == "rude")))
    return docs, labels


def test_held_out_documents_and_odd_rows(spark):
    docs, labels = _corpus(random.Random(4), 900)
    good = {i for i, q, t in labels if q and not t}
    docs += [(900, None, None, None, None), (900, None, None, None, None), (None, "", "a", "en", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, upper string")
    marks = spark.createDataFrame(labels + [(3000, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality.train_classifier(table, marks.where("doc_id < 600 OR doc_id IS NULL"))
    rows = quality.judged(table, model).collect()
    assert len(rows) == len(docs)
    held = [r for r in rows if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert sum(r.kept == (r.doc_id in good) for r in held) >= 0.97 * len(held)
    assert all(0 < r.site_share < 1 and 0 <= r.quality <= 1 for r in rows)
    assert quality.judged(table.limit(0), model).count() == 0

"""What is removed equals a comparison of all windows of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorlens.llm import passages


def expected(docs, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    rows = []
    for (doc_id, _), w in zip(docs, words):
        gone = {n for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for n in range(i, i + width)}
        rows.append((doc_id, len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)))
    return sorted(rows)


def found(df, width):
    return sorted((r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in passages.without_repeats(df, width).collect())


@pytest.mark.parametrize("width", [2, 5, 8, 35])
def test_equals_comparing_all_windows(spark, monkeypatch, width):
    monkeypatch.setattr(passages, "SLICE_CHARS", 3_000)
    monkeypatch.setattr(passages, "PART_CHARS", 9_000)
    rng = random.Random(width)
    fresh = lambda n: [f"{rng.choice('abcÉ')}{rng.randint(0, 40 if width < 9 else 4000)}" for _ in range(n)]
    shared = [fresh(width + extra) for extra in (-1, 0, 1, 20)]
    docs = []
    for n in range(120):
        parts = [fresh(rng.randint(0, 30)) for _ in range(3)]
        parts.insert(1, rng.choice(shared))
        docs.append((n, rng.choice([" ", "\n", "\t "]).join(w for part in parts for w in part)))
    docs += [(200 + n, docs[3][1]) for n in range(20)]  # copies
    docs += [(300, None), (301, ""), (302, " \n "), (303, "same " * 200), (304, "Same " * width), (305, "non\u00a0breaking " * 3)]
    assert found(spark.createDataFrame(docs, "doc_id long, text string"), width) == expected(docs, width)


def test_windows_are_told_by_their_words():
    hasher = passages.WindowHasher()
    words = hasher.words("a b c a b c A b c")
    for width in range(1, 8):
        hashes = hasher.windows(words, width)
        assert len(hashes) == 10 - width
        for i in range(len(hashes)):
            for j in range(len(hashes)):
                assert (hashes[i] == hashes[j]) == np.array_equal(words[i:i + width], words[j:j + width])


def test_repeated_rows_other_columns_and_empty_tables(spark):
    text = " ".join(map(str, range(12)))
    df = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, None, 0), (2, text + " end", 0)], "doc_id long, text string, slice int")
    assert sorted((r.doc_id or 0, r.kept) for r in passages.without_repeats(df, 10).collect()) == [(0, ""), (1, ""), (1, ""), (2, "end")]
    assert passages.without_repeats(df.limit(0), 10).count() == 0

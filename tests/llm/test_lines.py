"""The edit join equals comparing all pairs of lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sensorlens.llm import lines


def _changed(rng, text, edits):
    """The text with made-up edits."""
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out) + 1)
        if rng.random() < 0.5:
            out.insert(at, rng.choice("aé🙂"))
        elif out:
            out[min(at, len(out) - 1)] = rng.choice(["", "b", "é"])
    return "".join(out)


def test_verification_equals_edit_distance(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("abc é🙂") for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    pairs = spark.createDataFrame([(t, _changed(rng, t, rng.randint(0, 4))) for t in texts], "a string, b string")
    for k in (1, 2, 3):
        wrong = pairs.where((F.levenshtein("a", "b") <= k) != lines.within_edits(F.col("a"), F.col("b"), k))
        assert wrong.count() == 0


def test_short_and_long_lines_are_verified_alike(spark, monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abc é🙂") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    pairs = spark.createDataFrame([(t, _changed(rng, t, rng.randint(0, 6)), rng.randint(1, 4)) for t in texts], "a string, b string, k int")
    expected = pairs.where(F.levenshtein("a", "b") <= F.col("k")).count()
    for long in (0, 30, 2000):
        monkeypatch.setattr(lines, "LONG", long)
        linked = lines._linked(F.col("a"), F.col("b"), F.col("k"), {1, 2, 3, 4})
        assert pairs.where(linked & (F.levenshtein("a", "b") <= F.col("k"))).count() == pairs.where(linked).count() == expected > 100


def test_links_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(60):
        base = "".join(rng.choice("abcde ") for _ in range(rng.randint(5, 40)))
        texts += [_changed(rng, base, rng.randint(0, 3)) for _ in range(4)]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    long = docs.where(F.length("text") >= 8).select("text").distinct()
    for k in (1, 2):
        got = lines.linked_lines(docs, k, shortest=8).distinct().count()
        pairs = long.alias("a").join(long.alias("b"), F.col("a.text") < F.col("b.text"))
        assert got == pairs.where(F.levenshtein("a.text", "b.text") <= k).count() > 20


def test_lines_removed_from_documents(spark):
    notice = "All rights to this made-up text are reserved."
    rows = [(3, f"first own line of three\n{notice}\nshort\nshort", 0, "a"), (1, f"{notice}\nthe only other line in one", 0, "b"),
            (2, notice.replace("text", "tent"), 0, "c"), (2, notice.replace("text", "tent"), 0, "c"), (None, notice, 7, "d"), (5, None, None, "e"), (6, "", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, line string")
    got = {r.doc_id: (r.text, r.n_chars) for r in lines.without_repeated_lines(docs).collect()}
    assert got == {1: (f"{notice}\nthe only other line in one", 0), 3: ("first own line of three\nshort\nshort", 35),
                   None: (notice, 7), 5: (None, None), 6: ("", 0)}
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_longer_lines_may_differ_by_a_word(spark):
    notice = "This made-up notice says that every copy of the text must name the people who wrote it."
    rows = [(1, notice), (2, notice.replace("name", "list")), (3, "A short made-up line, no. 1"), (4, "A short made-up line, no. 23")]
    rng = random.Random(4)
    for n in range(40):
        base = "".join(rng.choice("abcde ") for _ in range(rng.randint(20, 140)))
        rows += [(10 * n + m + 10, _changed(rng, base, m)) for m in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = docs.where(F.length("text") >= 20).select("text").distinct()
    edits = F.least(F.floor(F.least(F.length("a.text"), F.length("b.text")) / 20), F.lit(4))
    pairs = text.alias("a").join(text.alias("b"), F.col("a.text") < F.col("b.text")).where(F.levenshtein("a.text", "b.text") <= edits)
    assert lines.linked_lines(docs).distinct().count() == pairs.count() > 100
    assert {r.doc_id for r in lines.repeated_lines(docs).where("doc_id < 5 AND kept").collect()} == {1, 3, 4}


def test_short_repeats_are_reported(spark):
    docs = spark.createDataFrame([(1, "Contents\n\nx"), (2, "Contents"), (3, "Content")], "doc_id long, text string")
    got = {(r.doc_id, r.line_no): (r.copies, r.links, r.first_doc_id, r.kept) for r in lines.repeated_lines(docs).collect()}
    assert got == {(1, 0): (2, 0, 1, True), (1, 2): (1, 0, 1, True), (2, 0): (2, 0, 1, True), (3, 0): (1, 0, 3, True)}


def test_repetitive_and_long_lines_are_linked(spark):
    long = "".join(random.Random(8).choice("abcdefgh é") for _ in range(5000))
    texts = ["ab" * n for n in range(10, 50)] + ["a" * n for n in range(20, 60, 3)] + [long, "x" + long[1:-1] + "🙂", long[::-1], long[3:-3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    edits = F.least(F.floor(F.least(F.length("a.text"), F.length("b.text")) / 20), F.lit(4))
    pairs = docs.alias("a").join(docs.alias("b"), F.col("a.text") < F.col("b.text")).where(F.levenshtein("a.text", "b.text") <= edits) \
        .select(F.xxhash64("a.text").alias("a"), F.xxhash64("b.text").alias("b"))
    expected = {frozenset(pair) for pair in pairs.collect()}
    assert {frozenset(pair) for pair in lines.linked_lines(docs).collect()} == expected
    assert frozenset(r[0] for r in docs.where("doc_id IN (54, 55)").select(F.xxhash64("text")).collect()) in expected


def test_rows_without_a_partner_are_left_out_before_texts_move(spark):
    table = spark.range(50000).select((F.col("id") * 8589934593).alias("id"), F.lit("text").alias("line"))
    wanted = table.where("id % 100 = 0").select("id")
    left = lines._perhaps_among(table, wanted)
    assert left.columns == table.columns
    assert wanted.join(left, "id", "left_anti").count() == 0
    assert wanted.count() <= left.count() < wanted.count() + 50
    assert lines._perhaps_among(table, wanted.limit(0)).count() == 0

"""Repeated and nearly repeated lines across documents, by a segment-partition edit join.

Two lines are linked when few single-character edits lie between them: as many as ``EDITS`` allows
for the shorter one. The front of a line, rounded down to one of a few sizes, is cut into one
segment more than that, so a linked line holds at least one segment unchanged, and only at places
that the edits on either side of it allow. Those substrings are looked up in an index of segments;
letter counts rule out most chance hits, and the rest is verified by edit distance. For long lines it
is walked in a band of ``2 * edits + 1`` diagonals, each column of which is one integer.

Of equal and linked lines the first stays (smallest doc_id, then line number): a line goes if it
repeats an earlier line or is linked to a text that occurs earlier. Lines shorter than
``SHORTEST`` characters are compared for equality only, and always stay: headings and closing
brackets recur without being copied. Rows without an id take no part and stay as they are; null
and empty texts have no lines to compare, nor do empty lines. Repeated rows of one document count
once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.storage import written

SHORTEST = 20
#: From so many characters on, so many edits link two lines.
EDITS = ((20, 1), (40, 2), (60, 3), (80, 4))
#: Up to so many characters Spark's own edit distance is faster; its time grows with their square.
LONG = 2000
#: Characters whose counts are compared before lines are.
_COUNTED = "abcdefghijklmnopqrstuvwxyz ,."


def _front(size: Column, max_edits: int) -> Column:
    """How many characters of a line are cut into segments: at least four fifths of a long one.
    Lines whose sizes differ by up to ``max_edits`` have at most two different fronts."""
    step = F.greatest(F.lit(float(1 << (max_edits - 1).bit_length())), F.pow(F.lit(2.0), F.length(F.bin(size)) - 3)).cast("int")
    return size - size % step


def _places(max_edits: int, moved: bool) -> Column:
    """The segments of a line, each (number, shift); if ``moved``, all shifts at which a linked line
    of equal or smaller size may hold it."""
    return F.array(*(F.struct(F.lit(n).alias("segment"), F.lit(shift).alias("shift")) for n in range(max_edits + 1)
                     for shift in (range(-min(n, max_edits - n), n + 1) if moved else [0])))


def _entries(cuts: DataFrame, steps: tuple[tuple[int, int], ...], moved: bool) -> DataFrame:
    """``entry`` (the hash of a substring and its place) and ``id`` for lines with their ``cut``
    (edits, front). Rows are made one by one, so that each costs one substring and one hash, of which
    48 bits are kept: there are dozens of rows to a line, and chance hits are verified anyway."""
    places = reduce(lambda rest, edits: F.when(F.col("cut.edits") == edits, _places(edits, moved)).otherwise(rest),
                    sorted({edits for _, edits in steps}), F.lit(None))
    return cuts.select("id", "line", "size", "cut.edits", "cut.front", F.explode(places).alias("place")) \
        .selectExpr("id", "line", "size", "edits", "front", "place.segment", "front * place.segment div (edits + 1) + place.shift AS start",
                    "front * (place.segment + 1) div (edits + 1) + place.shift AS stop") \
        .where("start >= 0 AND stop <= size") \
        .selectExpr("xxhash64(edits, segment, front, substring(line, int(start + 1), int(stop - start))) & -65536L AS entry", "id")


def _letter_counts(line: Column) -> Column:
    return F.array(*(F.length(line) - F.length(F.replace(line, F.lit(c), F.lit(""))) for c in _COUNTED))


def _counts_apart(a: Column, b: Column) -> Column:
    """The difference that the letter counts of two lines have in all."""
    return reduce(Column.__add__, [F.abs(F.get(a, F.lit(n)) - F.get(b, F.lit(n))) for n in range(len(_COUNTED))])


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether at most ``max_edits`` edits turn ``a`` into ``b``.

    The columns of the edit table are walked along ``b``. Only the band of cells around the
    diagonal counts, and a column is held as two bit sets: where a cell is one more, and one
    less, than the cell above it. Bit 0 is the topmost cell of the band.
    """
    k = max_edits
    whole = lambda x: F.lit(x).cast("long")
    ones, bottom = whole((1 << 2 * k + 1) - 1), 2 * k
    inverse = lambda bits: bits.bitwiseXOR(ones)
    bit = lambda bits, at: F.shiftright(bits, at).bitwiseAND(whole(1))

    def equal_cells(pair: Column, j: Column) -> Column:
        return _with(F.get(pair["y"], j - 1), lambda char: reduce(
            Column.bitwiseOR, [F.when(F.get(pair["x"], j - 1 - k + t) == char, whole(1 << t)).otherwise(whole(0)) for t in range(2 * k + 1)]))

    def next_column(s: Column, flat: Column) -> Column:
        """``flat``: the cells that are no more than the cell diagonally above them."""
        right_up = s["down"].bitwiseOR(inverse(flat.bitwiseOR(s["up"])))
        moved = F.shiftright(flat, 1)  # the band goes down by one row
        return F.struct(flat.bitwiseAND(s["up"]).bitwiseOR(inverse(moved.bitwiseOR(right_up))).alias("up"),
                        moved.bitwiseAND(right_up).alias("down"), (s["edits"] + 1 - bit(flat, bottom)).alias("edits"))

    def step(pair: Column, s: Column, j: Column) -> Column:
        flat = lambda same: (same.bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"]).bitwiseOR(same).bitwiseOR(s["down"]).bitwiseAND(ones)
        return _with(_with(equal_cells(pair, j), flat), lambda cells: next_column(s, cells))

    def distance(pair: Column) -> Column:
        start = F.struct(whole((1 << 2 * k + 1) - (1 << k)).alias("up"), whole(0).alias("down"), whole(k).alias("edits"))
        above = F.size(pair["y"]) + k - F.size(pair["x"])  # the last cell stands so far above the bottom
        climb = lambda s: reduce(lambda edits, t: edits - F.when(above > t, bit(s["up"], bottom - 1 - t) - bit(s["down"], bottom - 1 - t))
                                 .otherwise(whole(0)), range(2 * k), s["edits"])
        return F.aggregate(F.sequence(F.lit(1), F.size(pair["y"])), start, lambda s, j: step(pair, s, j), climb)

    letters = F.struct(F.split(a, "").alias("x"), F.split(b, "").alias("y"))
    return F.when(F.abs(F.length(a) - F.length(b)) > k, F.lit(False)) \
        .when((F.length(a) == 0) | (F.length(b) == 0), F.lit(True)).otherwise(_with(letters, distance) <= k)


def _numbered_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """The lines of at least ``shortest`` characters: doc_id, text_key, line_no (from 0), line and
    its two keys."""
    cut = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return cut.where(F.length("line") >= shortest).withColumns({"line_key": F.xxhash64("line"), "second_key": F.xxhash64(F.lit("second"), "line")})


def _alike(a: Column, b: Column) -> Column:
    """How many characters two texts have in common at their start, by halving steps."""
    shorter = F.least(F.length(a), F.length(b))
    steps = F.transform(F.sequence(F.length(F.bin(shorter)) - 1, F.lit(0), F.lit(-1)), lambda bit: F.pow(F.lit(2.0), bit).cast("int"))
    same = lambda at, step: (at + step <= shorter) & (F.substring(a, at + 1, step) == F.substring(b, at + 1, step))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(same(at, step), at + step).otherwise(at))


def _middles(a: Column, b: Column) -> Column:
    """Two texts (x, y) without the start and the end they share; their edit distance stays the same."""
    rest = lambda text, at: F.reverse(F.substring(text, at + 1, F.length(text)))
    cut = lambda pair: _with(_alike(pair["x"], pair["y"]), lambda at: F.struct(rest(pair["x"], at).alias("x"), rest(pair["y"], at).alias("y")))
    return _with(_with(F.struct(a.alias("x"), b.alias("y")), cut), cut)


def _linked(a: Column, b: Column, allowed: Column, limits: set[int]) -> Column:
    """Whether at most ``allowed`` edits, one of ``limits``, turn ``a`` into ``b``."""
    walked = lambda pair: reduce(lambda rest, edits: F.when(allowed == edits, within_edits(pair["x"], pair["y"], edits)).otherwise(rest),
                                 sorted(limits), F.lit(False))
    return F.when(F.greatest(F.length(a), F.length(b)) <= LONG, F.call_function("levenshtein", a, b, allowed) >= 0) \
        .otherwise(_with(_middles(a, b), walked))


def _perhaps_among(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``id`` is in ``ids``, and a few others: a bitmap of a fixed 8 MB
    tells most of the rest apart before their texts are shuffled."""
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 26)) + 1
    bitmap = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, int(at div 8) + 1, 1)")), 16, 10).cast("int")
    return table.withColumns({"part": F.bitmap_bucket_number(place), "at": F.bitmap_bit_position(place)}).join(F.broadcast(bitmap), "part") \
        .where(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1) \
        .select(table.columns)


def linked_lines(docs: DataFrame, max_edits: int | None = None, shortest: int = SHORTEST) -> DataFrame:
    """Pairs of keys of different line texts within ``max_edits`` edits, or as many as ``EDITS``
    allows for the shorter one: line_key < other_key."""
    steps = EDITS if max_edits is None else ((shortest, max_edits),)
    ends = [*(least for least, _ in steps[1:]), 1 << 30]
    lines = _numbered_lines(docs, shortest).select("line_key", "line").dropDuplicates(["line_key"])
    lines = written(lines.withColumns({"size": F.length("line"), "id": F.monotonically_increasing_id()}), "lines")
    size = F.col("size")
    cut = lambda edits, of: F.struct(F.lit(edits).alias("edits"), _front(of, edits).alias("front"))
    own = F.coalesce(*(F.when(size.between(least, end - 1), cut(edits, size)) for (least, edits), end in zip(steps, ends)))
    reached = [F.when(size.between(least, end - 1 + edits), cut(edits, of)) for (least, edits), end in zip(steps, ends) for of in (size, size - edits)]
    index = _entries(lines.select("id", "line", "size", own.alias("cut")), steps, False)
    probes = _entries(lines.select("id", "line", "size", F.explode(F.array_distinct(F.array_compact(F.array(*reached)))).alias("cut")), steps, True)
    found = probes.join(index.withColumnRenamed("id", "other_id"), "entry").where("id <> other_id")
    pairs = written(found.select(F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id")).distinct(), "line-pairs")
    paired = pairs.select("id").union(pairs.select("other_id")).distinct()
    texts = written(_perhaps_among(lines, paired).join(paired, "id")
                    .withColumn("counts", _letter_counts(F.col("line"))), "line-texts")
    sketches = texts.select("id", "line_key", "size", "counts")
    others = lambda table: table.select(*(F.col(c).alias(f"other_{c}") for c in table.columns))
    shorter = F.least("size", "other_size")
    allowed = reduce(lambda rest, step: F.when(shorter >= step[0], F.lit(step[1])).otherwise(rest), steps, F.lit(None))
    close = pairs.join(sketches, "id").join(others(sketches), "other_id").withColumn("allowed", allowed) \
        .where((F.abs(size - F.col("other_size")) <= F.col("allowed")) & (_counts_apart(F.col("counts"), F.col("other_counts")) <= 2 * F.col("allowed")))
    both = close.select("id", "other_id", "allowed").join(texts.select("id", "line_key", "line"), "id") \
        .join(texts.select(F.col("id").alias("other_id"), F.col("line_key").alias("other_key"), F.col("line").alias("other")), "other_id")
    linked = _linked(F.col("line"), F.col("other"), F.col("allowed"), {edits for _, edits in steps})
    return both.where(linked).select(F.least("line_key", "other_key").alias("line_key"), F.greatest("line_key", "other_key").alias("other_key"))


def repeated_lines(docs: DataFrame, max_edits: int | None = None, shortest: int = SHORTEST) -> DataFrame:
    """Every line once, empty ones excepted: doc_id, text_key, line_no, line_key (the class of
    equal lines), copies (lines in the class), links (other classes within the edits),
    first_doc_id (where the first of them stands) and kept."""
    links = written(linked_lines(docs, max_edits, shortest), "line-links")
    places = _numbered_lines(docs, 1).select("doc_id", "text_key", "line_no", "line_key", "second_key", (F.length("line") < shortest).alias("short")).distinct()
    places = written(places, "line-places")
    keys = ["line_key", "second_key"]
    classes = places.groupBy(*keys).agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"))
    both = links.union(links.select("other_key", "line_key"))
    linked = both.join(classes.select(F.col("line_key").alias("other_key"), "first"), "other_key") \
        .groupBy("line_key").agg(F.min("first").alias("linked_first"), F.countDistinct("other_key").alias("links"))
    judged = classes.join(linked, "line_key", "left").select(*keys, "copies", F.coalesce("links", F.lit(0)).alias("links"),
                                                              F.least("first", "linked_first").alias("stays"))
    return places.join(judged, keys).select("doc_id", "text_key", "line_no", "line_key", "copies", "links", F.col("stays.doc_id").alias("first_doc_id"),
                                            (F.col("short") | (F.struct("doc_id", "line_no") == F.col("stays"))).alias("kept"))


def without_repeated_lines(docs: DataFrame, max_edits: int | None = None, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones; ``n_chars``, where there is such a
    column, follows the text. A document that has lost every line is left out."""
    gone = repeated_lines(docs, max_edits, shortest).where("NOT kept").groupBy("doc_id", "text_key") \
        .agg(F.collect_set("line_no").alias("_gone"))
    marked = docs.withColumn("_key", F.xxhash64("text")).join(gone.withColumnRenamed("text_key", "_key"), ["doc_id", "_key"], "left")
    lines = F.filter(F.split("text", "\n"), lambda line, n: ~F.array_contains("_gone", n))
    left = marked.withColumn("_lines", F.when(F.col("_gone").isNotNull(), lines)).where("_lines IS NULL OR size(_lines) > 0") \
        .withColumn("text", F.coalesce(F.array_join("_lines", "\n"), "text"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return left.select(docs.columns)

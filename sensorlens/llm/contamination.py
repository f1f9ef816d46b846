"""Benchmark passages in documents, found by counting shared character q-grams.

Benchmark items are cut into overlapping passages: long ones, and short ones so close together that
every quote of ``QUOTE`` characters holds a whole one. Items shorter than a passage are looked for as
a whole. If a stretch of a document is within the edit
budget of a passage, the two share a minimum number of q-grams whose position differences lie
close together. So the q-grams that every document shares with the passages are counted in
overlapping bands of that difference, and only bands that reach the minimum are aligned.

Letter case and the kind of white space don't count as differences. Texts of any length are
read whole, in overlapping parts. Null and empty texts contain nothing; benchmark items that are
null or shorter than ``Q`` characters prove nothing and are left out. Repeated documents
are each reported, repeated items too, and an empty table on either side gives an empty result.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
PASSAGE = 100
#: Size of the passages of an item, and how far apart they begin.
PASSAGES = ((PASSAGE, 50), (50, 11))
#: Verbatim quotes of so many characters are always found.
QUOTE = 60
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.06

#: Benchmark characters that one pass over the documents looks for; more take further passes.
BLOCK_CHARS = 500_000
#: Document characters scanned at a time.
PART = 1_000_000
_OVERLAP = 2 * PASSAGE


@cache
def _fold_table() -> np.ndarray:
    """Code points below 65,536 in lower case, any white space as a space."""
    folded = (chr(c) for c in range(65_536))
    return np.array([32 if c.isspace() else ord(low) if len(low := c.lower()) == 1 else ord(c) for c in folded], np.uint32)


def _folded(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = _fold_table()
    if len(codes) and codes.max() >= len(table):
        return np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], codes)
    return table[codes]


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the Q characters from each position on."""
    a, a2, a4 = (np.uint32(pow(0x9E3779B1, n, 2**32)) for n in (1, 2, 4))
    two = codes[:-1] * a + codes[1:]
    four = two[:-2] * a2 + two[2:]
    eight = four[:-4] * a4 + four[4:]
    return (eight[:-4] * a4 + four[8:]) * np.uint32(0x85EBCA6B)


class PassageIndex:
    """The q-grams of a set of benchmark items, and where they stand."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = [item for item, _ in items]
        self.passages: list[np.ndarray] = []
        owner, grams, passage_of, offsets = [], [], [], []
        for n, (_, text) in enumerate(items):
            codes = _folded(text)
            places = {(min(size, len(codes)), start) for size, step in PASSAGES
                      for start in (*range(0, len(codes) - size + 1, step), max(len(codes) - size, 0))}
            for size, start in sorted(places, key=lambda place: (-place[0], place[1])):
                found = _grams(codes[start:start + size])
                grams.append(found)
                passage_of.append(np.full(len(found), len(self.passages)))
                offsets.append(np.arange(len(found)))
                self.passages.append(codes[start:start + size])
                owner.append(n)
        self.owner = np.array(owner)
        sizes = np.array([len(p) for p in self.passages])
        # At most so many edits that a shared q-gram is still certain.
        self.budget = np.minimum((EDIT_RATE * sizes).astype(int), (sizes - Q) // Q)
        self.least = sizes + 1 - Q * (self.budget + 1)
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.passage_of, self.offsets = np.concatenate(passage_of)[order], np.concatenate(offsets)[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.grams >> np.uint32(10)] = True

    def search(self, codes: np.ndarray) -> np.ndarray:
        """Rows of (passage, start, end, edits) for each stretch within a passage's budget."""
        none = np.empty((0, 4), dtype=np.int64)
        if len(codes) < Q:
            return none
        grams = _grams(codes)
        at = np.flatnonzero(self.seen[grams >> np.uint32(10)])
        place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[place] == grams[at]
        at, place = at[same], place[same]
        counts = self.count[place]
        if not len(counts):
            return none
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        entry = np.repeat(self.first[place], counts) + within
        passage = self.passage_of[entry]
        width = self.budget[passage] + 1
        band = (np.repeat(at, counts) - self.offsets[entry]) // width + 2  # from 0 on, also before the text
        keys = np.concatenate([passage << 32 | band, passage << 32 | band - 1]) if len(band) else band
        keys, shared = np.unique(keys, return_counts=True)
        passage, band = keys >> 32, (keys & 0xFFFFFFFF) - 2
        enough = shared >= self.least[passage]
        return self._aligned(codes, passage[enough], band[enough])

    def _aligned(self, codes: np.ndarray, passage: np.ndarray, band: np.ndarray) -> np.ndarray:
        out = [np.empty((0, 4), dtype=np.int64)]
        sizes = np.array([len(self.passages[p]) for p in passage])
        for size in np.unique(sizes):
            for part in np.array_split(np.flatnonzero(sizes == size), 1 + (sizes == size).sum() // 2000):
                out.append(self._align(codes, passage[part], band[part], int(size)))
        return np.concatenate(out)

    def _align(self, codes: np.ndarray, passage: np.ndarray, band: np.ndarray, size: int) -> np.ndarray:
        """Align passages of one size with the text near their bands, all at once. A cell holds
        edits * 1024 + the difference of positions at which the alignment began."""
        budget = int(self.budget[passage[0]])
        low = band * (budget + 1) - budget
        width = 4 * budget + 3
        across = np.arange(width)
        pattern = np.stack([self.passages[p] for p in passage])
        cells = np.broadcast_to(across, (len(passage), width)).copy()
        for row in range(size):
            where = low[:, None] + row + across
            inside = (where >= 0) & (where < len(codes))
            text = np.where(inside, codes[np.clip(where, 0, len(codes) - 1)], 0)
            step = cells + 1024 * (text != pattern[:, row, None])
            step[:, :-1] = np.minimum(step[:, :-1], cells[:, 1:] + 1024)
            cells = np.minimum.accumulate(step - 1024 * across, axis=1) + 1024 * across
        best = cells.argmin(axis=1)
        value = cells[np.arange(len(passage)), best]
        found = np.stack([passage, low + value % 1024, low + size + best, value // 1024], axis=1)
        return found[found[:, 3] <= budget]


def _parts(texts):
    """Lists of (row, offset, part of its text) with up to about ``PART`` characters in all."""
    group, size = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(len(text or "") - _OVERLAP, 1), PART):
            part = (text or "")[offset:offset + PART + _OVERLAP]
            group.append((row, offset, part))
            size += len(part)
            if size >= PART:
                yield group
                group, size = [], 0
    yield group


def _rows_found(index: PassageIndex, texts: list[str | None]) -> list[tuple]:
    """(row, item, start, end, passages, edits) for each text and item that share passages."""
    merged: dict[tuple[int, int], list[int]] = {}
    for group in _parts(texts):
        starts = np.cumsum([0, *(len(part) + 1 for _, _, part in group)])
        for passage, start, end, edits in index.search(_folded("\0".join(part for _, _, part in group))).tolist():
            n = int(np.searchsorted(starts, (start + end) // 2, side="right")) - 1
            row, offset, _ = group[n]
            shift = offset - int(starts[n])
            seen = merged.setdefault((row, int(index.owner[passage])), [start + shift, end + shift, set(), edits])
            seen[0], seen[1], seen[3] = min(seen[0], start + shift), max(seen[1], end + shift), min(seen[3], edits)
            seen[2].add(passage)
    return [(row, index.items[item], max(start, 0), end, len(passages), edits)
            for (row, item), (start, end, passages, edits) in merged.items()]


def shared_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that share a passage: doc_id, item_id,
    start_char and end_char (the stretch that holds all shared passages), passages, least_edits."""
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where(F.length("text") >= Q)
    doc_type, item_type = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = (f"doc_id {doc_type.simpleString()}, item_id {item_type.simpleString()}, start_char long, end_char long, "
              "passages long, least_edits long")
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    result = spark.createDataFrame([], schema)
    id_type = benchmark.select("item_id").limit(0).toArrow().schema.types[0]
    for block in range(blocks):
        part = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        if part:
            result = result.union(_search(docs, spark.sparkContext.broadcast(part), id_type, schema))
    return result


def _search(docs: DataFrame, items, id_type: pa.DataType, schema: str) -> DataFrame:
    def work(batches):
        index = PassageIndex(items.value)
        for batch in batches:
            found = _rows_found(index, batch.column(1).to_pylist())
            columns = list(zip(*found)) or [()] * 6
            ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(columns[1], id_type), *(pa.array(c, pa.int64()) for c in columns[2:])],
                names=["doc_id", "item_id", "start_char", "end_char", "passages", "least_edits"])

    return docs.select("doc_id", "text").mapInArrow(work, schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark (rows without an id stay)."""
    return docs.join(shared_passages(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)

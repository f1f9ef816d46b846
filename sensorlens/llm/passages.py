"""Passages that documents repeat word for word, found by fixed blocks as anchors.

Every document is cut into reference blocks that don't overlap, of such a size that each window of
``width`` words holds exactly one whole block. All blocks are indexed by their hash and probed with the
window of the same size from every single word. A block that is hit may belong to a longer
repeat: the windows of ``width`` words around it are compared in turn, and those that stand
elsewhere too join up to the longest repeats.

Hashes travel packed, one list for each slice of documents and part of the hash space, and each slice
sends a hash once. So however often a passage is copied, no pairs of copies arise, and no task gets more than
its share. Slices and parts are of fixed size; their number grows with the texts.

Words are what stands between white space (ASCII), unchanged. Null and empty texts have no words, and texts
shorter than a window keep all of theirs. Every copy of a repeat goes, the first one too, also within one
document. Repeated rows are documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.shingles import WordHasher, mixed

#: Characters of documents in a slice, and for each part of the hash space, on average.
SLICE_CHARS = 2_000_000
PART_CHARS = 40_000_000

_BASE = np.uint64(0xD6E8FEB86659FD93)


class WindowHasher(WordHasher):
    """Hashes the windows of a text from every word on; letter case counts."""

    def __init__(self):
        super().__init__()
        self.fold = bytes(32 if 9 <= b <= 13 else b for b in range(256))

    def windows(self, words: np.ndarray, width: int) -> np.ndarray:
        """A hash of the ``width`` words from each word on that has so many."""
        count = len(words) - width + 1
        if count <= 0:
            return words[:0]
        out, done, power, size = None, 0, words, 1
        while True:  # windows of 1, 2, 4... words, put together as the bits of ``width`` ask for
            if width & size:
                part = power[done:done + count]
                out = part if out is None else mixed(out * _BASE + part)
                done += size
            if done == width:
                return mixed(out + np.uint64(width))
            power = mixed(power[:-size] * _BASE + power[size:])
            size *= 2


class Slice:
    """The words of some documents one after another, as hashes, and the windows within each document."""

    def __init__(self, texts: list[str | None], width: int):
        self.hasher, self.width, self.block = WindowHasher(), width, (width + 1) // 2
        words = [self.hasher.words(text) for text in texts]
        self.ends = np.cumsum([len(w) for w in words])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.words = np.concatenate(words)
        place = np.arange(len(self.words))
        self.within = place - np.repeat(self.starts, self.ends - self.starts)
        self.left = np.repeat(self.ends, self.ends - self.starts) - place

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows of ``size`` words begin, and their hashes."""
        hashes = self.hasher.windows(self.words, size)
        at = np.flatnonzero(self.left[:len(hashes)] >= size)
        return at, hashes[at]


def _messages(number: int, part: np.ndarray, keys: np.ndarray, wanted: np.ndarray | None) -> pa.Table:
    """The keys of a slice, once each, by part of the hash space. An answer is asked for ``wanted``
    ones, or for all."""
    order = np.lexsort((keys, part))
    part, keys = part[order], keys[order]
    new = np.append(True, (part[1:] != part[:-1]) | (keys[1:] != keys[:-1]))[:len(keys)]
    first = np.flatnonzero(new)
    twice = np.diff(np.append(first, len(keys))) > 1
    ask = None if wanted is None or not len(first) else np.logical_or.reduceat(wanted[order], first)
    part, keys = part[first], keys[first]
    parts, begins = np.unique(part, return_index=True)
    spans = [slice(a, b) for a, b in zip(begins, [*begins[1:], len(keys)])]
    return pa.table({
        "slice": pa.array([number] * len(parts), pa.int32()), "part": pa.array(parts.astype(np.int32)),
        "keys": pa.array([keys[s].tobytes() for s in spans], pa.binary()),
        "twice": pa.array([keys[s][twice[s]].tobytes() for s in spans], pa.binary()),
        "asked": pa.array([None if ask is None else keys[s][ask[s]].tobytes() for s in spans], pa.binary())})


_MESSAGE = "slice int, part int, keys binary, twice binary, asked binary"
_ANSWER = "slice int, part int, keys binary"


def _found_elsewhere(messages: DataFrame, kind: str) -> DataFrame:
    """For each slice, those of its asked keys that stand in a second place."""
    def work(table: pa.Table) -> pa.Table:
        read = lambda name: [np.frombuffer(value or b"", kind) for value in table[name].to_pylist()]
        keys = read("keys")
        asked = read("asked") if table["asked"].null_count == 0 else keys
        index = np.unique(np.concatenate(asked))
        places = np.zeros(len(index) + 1, dtype=np.int64)
        for probes in (*keys, *read("twice")):
            at = np.searchsorted(index, probes)
            places[at[index[np.minimum(at, len(index) - 1)] == probes] if len(index) else []] += 1
        found = [wanted[places[np.searchsorted(index, wanted)] > 1] for wanted in asked]
        some = [n for n, hits in enumerate(found) if len(hits)]
        return pa.table({"slice": table["slice"].take(some), "part": table["part"].take(some),
                         "keys": pa.array([found[n].tobytes() for n in some], pa.binary())})

    return messages.groupBy("part").applyInArrow(work, _ANSWER)


def _answers(table: pa.Table, kind: str) -> Iterator[tuple[int, np.ndarray]]:
    for part, keys in zip(table["part"].to_pylist(), table["keys"].to_pylist()):
        yield part, np.frombuffer(keys, kind)


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove every word within a sequence of ``width`` words (2 or more) that also begins anywhere else.

    Returns doc_id, n_words, removed (spans of words, end exclusive) and kept (the words that are
    left, joined by single spaces).
    """
    chars = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    slices, parts = chars // SLICE_CHARS + 1, np.uint64(chars // PART_CHARS + 1)
    rows = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).cast("int").alias("slice"))
    part_of = lambda hashes: (hashes >> np.uint64(32)) % parts

    def probe(table: pa.Table) -> pa.Table:
        """Every window of a block's size, asking after those that are blocks."""
        texts = Slice(table["text"].to_pylist(), width)
        at, hashes = texts.windows(texts.block)
        return _messages(table["slice"][0].as_py(), part_of(hashes), hashes.astype(np.uint32), texts.within[at] % texts.block == 0)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        """The full windows around each block that was hit."""
        texts = Slice(table["text"].to_pylist(), width)
        at, hashes = texts.windows(texts.block)
        block = texts.within[at] % texts.block == 0
        names = part_of(hashes[block]) << np.uint64(32) | hashes[block].astype(np.uint32)
        known = [np.uint64(part << 32) | keys for part, keys in _answers(hits, "<u4")]
        anchors = at[block][np.isin(names, np.concatenate(known))] if known else at[:0]
        near = np.zeros(len(texts.words) + 1, dtype=np.int64)
        np.add.at(near, np.maximum(anchors - (width - texts.block), 0), 1)
        near[anchors + 1] -= 1
        begins = np.zeros(len(texts.words), dtype=np.uint64)  # how each window begins tells its part
        begins[at] = hashes
        at, hashes = texts.windows(width)
        near = np.cumsum(near)[at] > 0
        return _messages(table["slice"][0].as_py(), part_of(begins[at[near]]), hashes[near], None)

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        texts = Slice(table["text"].to_pylist(), width)
        at, hashes = texts.windows(width)
        known = [keys for _, keys in _answers(repeats, "<u8")]
        at = at[np.isin(hashes, np.concatenate(known))] if known else at[:0]
        cover = np.zeros(len(texts.words) + 1, dtype=np.int64)
        cover[at] += 1
        cover[at + width] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        spans, kept = [], []
        for text, start, end in zip(table["text"].to_pylist(), texts.starts.tolist(), texts.ends.tolist()):
            words = (text or "").encode().split()
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[start:end], [False]]).astype(np.int8))).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(b" ".join([w for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)]) for w in words[a:b]]).decode())
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(texts.ends - texts.starts, pa.int64()),
                         "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         "kept": pa.array(kept, pa.string())})

    by_slice = rows.groupBy("slice")
    hits = _found_elsewhere(by_slice.applyInArrow(probe, _MESSAGE), "<u4")
    windows = by_slice.cogroup(hits.groupBy("slice")).applyInArrow(extend, _MESSAGE)
    repeats = _found_elsewhere(windows, "<u8")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_slice.cogroup(repeats.groupBy("slice")).applyInArrow(
        remove, f"doc_id {kind}, n_words long, removed array<struct<start: long, end: long>>, kept string")

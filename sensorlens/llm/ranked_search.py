"""Ranked search of whole documents for the terms of given items, with a document tree.

Of each document only the terms that some item asks for are kept, the most frequent ones first.
Sorted like this, documents with the same leading terms stand side by side and share a path of a
prefix tree. A node knows the highest frequency of each term below it and the least length factor,
which together bound the score of every document there. Each item walks the tree depth first,
best bound first, and leaves out what can't reach its best documents so far.

Trees are built and searched where the documents are; only each tree's best documents per item are
brought together. Items are looked for in blocks, so what is sent to every worker is bounded
however many items there are.

A term is a longest run of letters and digits (any character above ASCII counts as a letter), with
A-Z in lower case. Null texts and texts without terms match nothing, items without terms find
nothing. Repeated item rows count once; different texts under one id count as one item with the
terms of all. Repeated documents are each ranked. An empty table on either side gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.llm.storage import written

#: Every byte that separates terms becomes a space, A-Z become lower case.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Characters of items that one pass over the documents looks for; more take further passes.
BLOCK_CHARS = 200_000
#: Entries of restricted term vectors in one tree; this bounds a worker's memory only.
TREE_ENTRIES = 2_000_000
#: A node of so many documents or fewer is scored as a whole.
LEAF = 64


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def saturation(tf, length):
    """What a term's weight counts for: grows with its frequency, falls with the document's length factor."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * length)


class DocumentTree:
    """Prefix tree of documents with a term vector each, given as entries (row, term, tf).

    Terms are numbers, smaller ones more frequent. Entries come by row, then by term. Equal scores
    rank by row.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, tf: np.ndarray, length: np.ndarray, n_terms: int):
        size = len(length)
        ends = np.cumsum(np.bincount(row, minlength=size)).tolist()
        paths = [term[start:end].astype(">u4").tobytes() for start, end in zip([0, *ends], ends)]
        self.order = np.array(sorted(range(size), key=paths.__getitem__), dtype=np.int64)
        self.paths = [np.frombuffer(paths[n], ">u4") for n in self.order]
        self.length = length[self.order]
        place = np.empty(size, dtype=np.int64)
        place[self.order] = np.arange(size)
        entry = np.argsort(place[row], kind="stable")
        self.term, tf = term[entry], tf[entry].astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum([len(path) for path in self.paths])]).astype(np.int64)
        self.counts = saturation(tf, np.repeat(self.length, np.diff(self.first)))
        self.spans: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow()
        self.least = np.array([self.length[start:end].min() for start, end in self.spans], dtype=np.int64)
        self.most = np.zeros((len(self.spans), n_terms), dtype=np.uint32)
        for node in reversed(range(len(self.spans))):
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(axis=0)
            else:
                inside = slice(*self.first[list(self.spans[node])])
                np.maximum.at(self.most[node], self.term[inside], tf[inside].astype(np.uint32))

    def _grow(self) -> None:
        """Find the nodes: ranges of documents with a common path. Parents come before children."""
        waiting = [(0, len(self.paths), None)] if self.paths else []
        while waiting:
            start, end, parent = waiting.pop()
            if parent is not None:
                self.children[parent].append(len(self.spans))
            node = len(self.spans)
            self.spans.append((start, end))
            self.children.append([])
            if end - start <= LEAF:
                continue
            first, last = self.paths[start], self.paths[end - 1]
            shared = min(len(first), len(last))
            apart = np.flatnonzero(first[:shared] != last[:shared])
            depth = int(apart[0]) if len(apart) else shared
            if depth == len(last):
                continue  # equal documents
            step = np.array([path[depth] if len(path) > depth else -1 for path in self.paths[start:end]], dtype=np.int64)
            cuts = (np.flatnonzero(step[1:] != step[:-1]) + start + 1).tolist()
            below: list[tuple[int, int]] = []
            for a, b in zip([start, *cuts], [*cuts, end]):  # small neighbours share a leaf
                if below and b - below[-1][0] <= LEAF:
                    a = below.pop()[0]
                below.append((a, b))
            waiting.extend((a, b, node) for a, b in below)

    def best(self, asked: dict[int, int], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, row) for an item, given as what each of its terms is worth."""
        columns, worth = np.array(list(asked), dtype=np.int64), np.array(list(asked.values()), dtype=np.int64)
        worth_of = np.zeros(self.most.shape[1], dtype=np.int64)
        worth_of[columns] = worth

        def bounded(nodes: list[int]) -> list[tuple[int, int]]:
            most = self.most[np.ix_(nodes, columns)].astype(np.int64)
            return sorted(zip((saturation(most, self.least[nodes][:, None]) @ worth).tolist(), nodes))

        found: list[tuple[int, int]] = []  # a heap with the worst on top: (score, -row)
        waiting = bounded([0]) if self.spans else []
        while waiting:
            bound, node = waiting.pop()
            if bound < (found[0][0] if len(found) == k else 1):
                continue
            if self.children[node]:
                waiting.extend(bounded(self.children[node]))
                continue
            start, end = self.spans[node]
            inside = slice(self.first[start], self.first[end])
            scores = np.add.reduceat(worth_of[self.term[inside]] * self.counts[inside], self.first[start:end] - self.first[start])
            for at in np.flatnonzero(scores >= (found[0][0] if len(found) == k else 1)).tolist():
                entry = (int(scores[at]), -int(self.order[start + at]))
                if len(found) < k:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)
        return [(score, -row) for score, row in sorted(found, reverse=True)]


def _restricted(docs: DataFrame, vocabulary) -> DataFrame:
    """Each document's number of terms, and which asked terms it holds how often."""
    def work(batches):
        number = {term: n for n, term in enumerate(vocabulary.value)}
        for batch in batches:
            sizes, ids, tfs = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                held = Counter(filter(number.__contains__, found))
                sizes.append(len(found))
                ids.append([number[t] for t in held])
                tfs.append(list(held.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                                              pa.array(tfs, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "tfs"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(work, "doc_id long, n long, terms array<int>, tfs array<int>")


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices with at most about ``TREE_ENTRIES`` entries, one row at least."""
    ends = np.cumsum(np.asarray(batch.column(2).value_lengths()))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + TREE_ENTRIES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _search(vectors: DataFrame, items, weights: list[int], documents: int, total: int, k: int) -> DataFrame:
    """The best documents of each tree: item, doc_id, score."""
    by_frequency = np.argsort(weights, kind="stable")
    rank = np.empty(len(weights), dtype=np.int64)
    rank[by_frequency] = np.arange(len(weights))

    def work(batches):
        asked = [{int(rank[t]): weights[t] * times for t, times in held if weights[t]} for held in items.value]
        for batch in batches:
            for part in _parts(batch.take(pa.compute.sort_indices(batch.column(0)))):
                rows = np.repeat(np.arange(part.num_rows), np.asarray(part.column(2).value_lengths()))
                term, tf = rank[np.asarray(part.column(2).flatten())], np.asarray(part.column(3).flatten())
                order = np.lexsort((term, rows))
                length = 75 + 25 * np.asarray(part.column(1)) * documents // total
                tree = DocumentTree(rows, term[order], tf[order], length, len(weights))
                found = [(item, row, score) for item, held in enumerate(asked) if held for score, row in tree.best(held, k)]
                item, row, score = (np.array(c, dtype=np.int64) for c in (zip(*found) if found else ((),) * 3))
                yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), part.column(0).take(pa.array(row)), pa.array(score)],
                                                 names=["item", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(work, "item int, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for every item (item_id, text), without scores of
    zero: item_id, rank (from 1), doc_id, score; equal scores rank by doc_id."""
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    result = spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id long, score long")
    for block in range(blocks):
        texts: dict[object, Counter] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts.setdefault(item_id, Counter()).update(terms(text))
        vocabulary = sorted(set().union(*texts.values()))
        if not vocabulary:
            continue
        vectors = written(_restricted(docs, spark.sparkContext.broadcast(vocabulary)), "term-vectors")
        documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not documents:
            return result
        holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [weight(documents, holding.get(n, 0)) for n in range(len(vocabulary))]
        number = {term: n for n, term in enumerate(vocabulary)}
        asked = spark.sparkContext.broadcast([[(number[t], times) for t, times in held.items()] for held in texts.values()])
        found = _search(vectors, asked, weights, documents, total, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame(list(enumerate(texts)), f"item int, item_id {id_type.simpleString()}")
        result = result.union(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                              .join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return result

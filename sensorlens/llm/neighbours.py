"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors get one more component, which makes the nearest by distance the one with the largest
inner product. Centroids fitted on a bounded sample stand for posting lists of similar size; a
vector near the boundary of several lists is stored in each of them. A query finds its centroids
by walking a graph that links each centroid to its nearest ones, and scans the lists whose
centroids are not much farther away than the nearest, and more until they hold enough vectors for
an answer; where the nearest lists hold too few, it scans all. Lists are scanned in blocks, and so are the
queries of a list, so no task holds more than one block of either however popular a place is.

Every usable vector is indexed. Of exactly equal vectors only as many as can appear in an answer
are stored: those with the smallest ids. Repeated rows count once. Vectors that are null or zero, hold null or non-finite
components, or have another length than most take no part, nor do rows without an id. With fewer
candidates than asked for, all of them are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.llm.storage import written


@dataclass(frozen=True)
class IndexSettings:
    """How the index is built and searched."""

    sample: int = 20_000  # vectors that the centroids are fitted on at most
    list_size: int = 250  # vectors to a list, as long as there are fewer than most_lists
    most_lists: int = 4_096
    replicas: int = 4  # lists that a vector is stored in at most
    boundary: float = 1.05  # it is stored where the centroid is at most so many times as far as the nearest
    probes: int = 64  # lists that a query scans at most, if they hold enough vectors
    scan_ratio: float = 1.25  # and how much farther than the nearest their centroids may be
    block: int = 4_096  # vectors, and queries, that a task compares at a time


class CentroidGraph:
    """Centroids, each linked to its nearest ones and searched by walking the links."""

    LINKS = 24

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        links = min(self.LINKS + 1, len(centroids))
        apart = (centroids**2).sum(1) - 2 * centroids @ centroids.T
        self.links = np.argsort(apart, axis=1)[:, :links]
        self.entries = np.linspace(0, len(centroids) - 1, min(64, len(centroids))).astype(int)

    def _distances(self, vectors: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.centroids[at] - vectors[:, None, :], axis=2)

    def nearest(self, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` nearest centroids found for each vector, and their distances, in order."""
        n = min(n, len(self.centroids))
        at = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        far = self._distances(vectors, at)
        width = min(2 * n, len(self.centroids))
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            at, far = np.take_along_axis(at, order, 1), np.take_along_axis(far, order, 1)
            seen = np.sort(at, axis=1)
            beyond = self.links[at[:, :max(8, width // 4)]].reshape(len(vectors), -1)
            both = np.sort(np.concatenate([at, beyond], axis=1), axis=1)
            distances = self._distances(vectors, both)
            distances[:, 1:][both[:, 1:] == both[:, :-1]] = np.inf
            order = np.argsort(distances, axis=1, kind="stable")[:, :width]
            at, far = np.take_along_axis(both, order, 1), np.take_along_axis(distances, order, 1)
            if seen.shape == at.shape and (np.sort(at, axis=1) == seen).all():
                return at[:, :n], far[:, :n]


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means whose crowded centroids seem farther away, so that lists stay alike in size."""
    rng = np.random.default_rng(17)
    lists = max(1, min(lists, len(sample)))
    centroids = sample[rng.choice(len(sample), lists, replace=False)].copy()
    weight = np.ones(lists)
    for _ in range(rounds):
        apart = np.maximum((sample**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * sample @ centroids.T, 0)
        owner = (apart * weight).argmin(axis=1)
        sizes = np.bincount(owner, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        weight *= np.clip(sizes * lists / len(sample), 0.5, 2) ** 0.1
    return centroids


def _usable(vectors: DataFrame) -> DataFrame:
    """Id and double components of the vectors that take part."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")) \
        .where("vec_id IS NOT NULL AND vector IS NOT NULL").where(F.forall("vector", fits) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _blocks(lists: DataFrame, name: str, size: int) -> DataFrame:
    return lists.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))


def _one_of(blocks: str, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, settings: IndexSettings = IndexSettings()) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``queries`` holds for,
    its own excepted: query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id."""
    spark = vectors.sparkSession
    rows = _usable(vectors)
    same = Window.partitionBy("vector").orderBy("vec_id")
    firsts = rows.withColumn("n", F.dense_rank().over(same)).where(F.col("n") <= k + 1)
    stored = written(firsts.withColumn("n", F.lag("vec_id").over(same)).where("n IS NULL OR n <> vec_id").drop("n"), "vectors")  # each row once
    asked = rows.where(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = stored.agg(F.count("*"), F.max(norm)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest = longest * (1 + 1e-12)
    sample = np.array([r[0] for r in stored.select("vector").orderBy(F.xxhash64("vec_id")).limit(settings.sample).collect()])
    lifted = lambda v: np.column_stack([v, np.sqrt(np.maximum(longest**2 - (v**2).sum(1), 0))])
    graph = spark.sparkContext.broadcast(CentroidGraph(fit_centroids(lifted(sample), min(settings.most_lists, -(-count // settings.list_size)))))

    def placed(most: int, ratio: float, owned: np.ndarray | None = None):
        """Lists of each vector, or of each query if ``owned`` tells how many vectors have each
        list as their nearest; counted like this, no vector counts twice."""
        query = owned is not None

        def work(frames):
            for frame in frames:
                for start in range(0, len(frame), 512):
                    part = frame.iloc[start:start + 512]
                    v = np.stack(part["vector"].to_numpy())
                    v = np.column_stack([v / np.linalg.norm(v, axis=1, keepdims=True) * longest, np.zeros(len(v))]) if query else lifted(v)
                    lists, far = graph.value.nearest(v, most)
                    taken = far <= ratio * far[:, :1] + 1e-12
                    if query:
                        held = np.where(np.isfinite(far), owned[lists], 0)
                        total = held.cumsum(axis=1)
                        taken |= np.isfinite(far) & (total - held <= k)
                        few = np.flatnonzero(total[:, -1] <= k)
                        taken[few] = False
                    row, place = np.nonzero(taken)
                    chosen = lists[row, place]
                    if query and len(few):
                        row = np.concatenate([row, np.repeat(few, len(owned))])
                        chosen = np.concatenate([chosen, np.tile(np.arange(len(owned)), len(few))])
                    yield pd.DataFrame({"vec_id": part["vec_id"].to_numpy()[row], "vector": part["vector"].to_numpy()[row], "list": chosen,
                                        "nearest": np.concatenate([place == 0, np.zeros(len(row) - len(place), bool)])})
        return work

    schema = "vec_id long, vector array<double>, list int, nearest boolean"
    postings = written(stored.mapInPandas(placed(settings.replicas, settings.boundary), schema), "postings")
    owned = np.zeros(len(graph.value.centroids), dtype=np.int64)
    for r in postings.where("nearest").groupBy("list").count().collect():
        owned[r["list"]] = r["count"]
    scans = written(asked.mapInPandas(placed(settings.probes, settings.scan_ratio, owned), schema), "scans")
    blocks = written(_blocks(postings, "blocks", settings.block).join(_blocks(scans, "query_blocks", settings.block), "list"), "blocks")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = postings.join(blocks, "list").withColumn("block", _one_of("blocks", "vec_id")).withColumn("query_block", each("query_blocks"))
    again = blocks.select(*(F.col(c).alias(c) for c in blocks.columns))  # both sides of the cogroup need columns of their own
    asking = scans.join(again, "list").withColumn("query_block", _one_of("query_blocks", "vec_id")).withColumn("block", each("blocks"))

    def compare(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(ask) and len(have):
            have = have.sort_values("vec_id")
            ids, v = have["vec_id"].to_numpy(), np.stack(have["vector"].to_numpy())
            for query, q in zip(ask["vec_id"], ask["vector"]):
                rough = np.where(ids == query, -np.inf, v @ q)
                least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                best = np.flatnonzero((rough >= least - 1e-9 * abs(least)) & (rough > -np.inf))
                score = (v[best] * q).sum(axis=1)  # equal vectors get equal scores
                order = np.argsort(-score, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best][order], "score": score[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "block", "query_block"]
    found = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

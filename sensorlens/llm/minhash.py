"""Near-duplicate documents by min-max hashing.

Every document becomes its set of distinct word shingles. Under each random permutation both
the smallest and the largest shingle are kept, so one evaluation gives two signature values.
Documents that agree in a whole band of values become candidates, and a link needs the exact
similarity of the full sets. One bit of every value is kept as well: pairs that differ in far
more bits than any similar pair would are left out before the exact comparison.

Pairs within a group are never listed. Documents with equal sets count as one. In a bucket, all
members are first compared with one leader only, and the links found are closed into components.
Where members of a bucket are still apart, their sets are brought together in blocks of bounded
size, and a task compares two blocks. It passes over pairs that are already connected and returns
only the links that connect something, so at most one for each set.

Texts without words (null and empty ones included) have no shingles and no links. Rows without
an id take no part: their ``component_id`` is null and they are kept. Rows that share an id and
a text are one document; results have one row per input row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.components import connected_components
from sensorlens.llm.shingles import WordHasher, mixed
from sensorlens.llm.storage import written

PERMUTATIONS = 64
BAND_VALUES = 5
BANDS = 2 * PERMUTATIONS // BAND_VALUES
#: Of the 128 signature bits, a pair of similarity 0.8 differs in 13 on average; over 36 is
#: seven standard deviations away.
MOST_BITS_APART = 36
#: Sets, and shingles in them, that a block holds on average at most.
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 1_000_000

_SEEDS = np.random.default_rng(7_151).integers(0, 2**63, (2, PERMUTATIONS), dtype=np.uint64)
_SCALE, _SHIFT = _SEEDS[0] * np.uint64(2) + np.uint64(1), _SEEDS[1]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under each permutation, one after the other."""
    low = np.full(PERMUTATIONS, 2**64 - 1, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        values = shingles[start:start + 2048, None] * _SCALE + _SHIFT
        values ^= values >> np.uint64(32)
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    return np.concatenate([low, high])


def _bands(values: np.ndarray) -> np.ndarray:
    """One hash for each band of signature values."""
    rows = values[:BANDS * BAND_VALUES].reshape(BAND_VALUES, BANDS)
    out = np.arange(BANDS, dtype=np.uint64)
    for row in rows:
        out = mixed(out * np.uint64(31) + row)
    return out.view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


_SKETCH = "doc_id {id}, n_shingles long, set_key binary, bits_a long, bits_b long, bands array<long>"


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set key, signature bits and band hashes of every row's text."""
    def work(batches):
        hasher = WordHasher()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = hasher.shingles(text.as_py(), width)
                if not len(found):
                    rows.append((0, None, None, None, None))
                    continue
                values = signature(found)
                bits = np.packbits((mixed(values) & np.uint64(1)).astype(np.uint8)).view(np.int64)
                rows.append((len(found), set_key(found), int(bits[0]), int(bits[1]), _bands(values)))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            made = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["doc_id", "n_shingles", "set_key", "bits_a", "bits_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(work, _SKETCH.format(id=docs.schema["doc_id"].dataType.simpleString()))


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """The full shingle set of each row's text: set_key, shingles (packed)."""
    def work(batches):
        hasher = WordHasher()
        for batch in batches:
            sets = [hasher.shingles(text.as_py(), width) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["set_key", "shingles"])

    return docs.select("text").mapInArrow(work, "set_key binary, shingles binary")


def _may_link(percent: int, one: str, other: str) -> Column:
    """Whether set sizes and signature bits of two sets allow the similarity."""
    n, m = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    apart = sum((F.bit_count(F.col(f"{one}.{bits}").bitwiseXOR(F.col(f"{other}.{bits}"))) for bits in ("bits_a", "bits_b")), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (apart <= MOST_BITS_APART)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a")), "a") \
        .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b")), "b").select("a", "b", "of_a", "of_b")

    def work(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[place] == x).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(work, "a binary, b binary")


def _differences(sizes: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How each set differs from what most of the sets hold: the number of differences, where each
    set's list of them ends, and the lists (without differences that only one set has)."""
    code = np.unique(shingles, return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    core = np.flatnonzero(2 * np.bincount(code) > len(sizes))
    place = np.full(code.max() + 1, -1)
    place[core] = np.arange(len(core))
    usual = place[code] >= 0
    missing = np.ones((len(sizes), len(core)), dtype=bool)  # at most two cells for each shingle
    missing[owner[usual], place[code[usual]]] = False
    who, what = np.nonzero(missing)
    owner, code = np.concatenate([owner[~usual], who]), np.concatenate([code[~usual], core[what]])
    number = np.bincount(owner, minlength=len(sizes))
    several = np.bincount(code, minlength=1)[code] > 1
    owner, code = owner[several], code[several]
    order = np.argsort(owner, kind="stable")
    return number, np.cumsum(np.bincount(owner, minlength=len(sizes))), code[order]


def _connecting(group: pa.Table, percent: int) -> pa.Table:
    """Links between sets of two blocks (or within one) that connect different components."""
    group = group.sort_by("block")
    column = lambda name: group[name].to_numpy()
    sizes, second = column("n_shingles"), column("block") == column("high")
    bits_a, bits_b = column("bits_a").view(np.uint64), column("bits_b").view(np.uint64)
    part = group["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    number, ends, listed = _differences(sizes, np.frombuffer(b"".join(group["shingles"].to_pylist()), np.uint64))
    held, found = np.zeros(listed.max(initial=0) + 1, dtype=np.int32), []
    for n in range(len(sizes) - 1):
        size, later = sizes[n], slice(n + 1, None)
        apart = np.bitwise_count(bits_a[later] ^ bits_a[n]) + np.bitwise_count(bits_b[later] ^ bits_b[n])
        able = second[later] & (part[later] != part[n]) & (apart <= MOST_BITS_APART) \
            & (100 * np.minimum(sizes[later], size) >= percent * np.maximum(sizes[later], size))
        if not able.any():
            continue
        own = listed[ends[n - 1] if n else 0:ends[n]]
        held[own] = 1
        both = np.diff(np.append(0, np.cumsum(held[listed[ends[n]:]]))[ends[n:] - ends[n]])
        held[own] = 0
        different = number[later] + number[n] - 2 * both
        union = (sizes[later] + size + different) // 2
        linked = n + 1 + np.flatnonzero(able & (100 * (union - different) >= percent * union))
        for other, at in zip(*np.unique(part[linked], return_index=True)):
            found.append((n, linked[at]))
            part[part == other] = part[n]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": group["set_key"].take(pa.array(pairs[:, 0])), "b": group["set_key"].take(pa.array(pairs[:, 1]))})


def _links_within_buckets(buckets: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that are still missing between members of a bucket which ``links`` leave apart."""
    others = buckets.where("member.set_key <> leader.set_key").select("bucket", "member.*") \
        .join(connected_components(links).withColumnRenamed("node", "set_key"), "set_key", "left") \
        .withColumn("component", F.coalesce("component", "set_key"))
    blocks = F.ceil(F.count("*") / BLOCK_SETS + F.sum("n_shingles") / BLOCK_SHINGLES).cast("int")
    divided = others.groupBy("bucket").agg(blocks.alias("blocks"), F.min("component").alias("one"), F.max("component").alias("other")) \
        .where("one <> other").select("bucket", "blocks")
    placed = others.join(divided, "bucket").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    paired = placed.join(sets, "set_key").withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("bucket", F.least("block", "facing").alias("low"), F.greatest("block", "facing").alias("high"),
                "block", "set_key", "component", "n_shingles", "bits_a", "bits_b", "shingles")
    # Comparing takes far longer than the size of the blocks suggests, so a given number of partitions
    # keeps adaptive execution from putting them all into a few tasks.
    dealt = paired.repartition(int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket", "low", "high")
    return dealt.groupBy("bucket", "low", "high").applyInArrow(lambda group: _connecting(group, percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles share at least ``percent`` % of
    their union; return doc_id, n_shingles, component_id (smallest doc_id reachable) and kept
    (true for that document) for every row."""
    rows = written(sketches(docs, width), "sketches")
    known = rows.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    sets = known.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "bits_a", "bits_b", "bands")).alias("s")) \
        .select("set_key", "s.*")
    member = F.struct("set_key", "n_shingles", "bits_a", "bits_b", "doc_id")
    entries = sets.select(F.explode("bands").alias("bucket"), member.alias("member"))
    leaders = entries.groupBy("bucket").agg(F.min("member").alias("leader"), F.count("*").alias("members")).where("members > 1")
    buckets = written(entries.join(leaders.drop("members"), "bucket"), "buckets")

    ends = lambda one, other: (F.least(f"{one}.set_key", f"{other}.set_key").alias("a"), F.greatest(f"{one}.set_key", f"{other}.set_key").alias("b"))
    first = written(buckets.where("member.set_key <> leader.set_key").where(_may_link(percent, "member", "leader"))
                    .select(*ends("member", "leader")).distinct(), "pairs")
    wanted = buckets.select("member.doc_id").distinct()
    full = written(_shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), width).dropDuplicates(["set_key"]), "sets")
    links = written(_confirmed(first, full, percent), "links")
    more = _links_within_buckets(buckets, links, full, percent)

    found = written(connected_components(links.union(more)), "components")
    named = sets.select("set_key", "doc_id").join(found.withColumnRenamed("node", "set_key"), "set_key", "left") \
        .select("set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(smallest, "component").select("set_key", "component_id")
    return rows.join(labels, "set_key", "left") \
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))) \
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that remain when one document of each group of near copies stays."""
    dropped = near_duplicates(docs, width, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

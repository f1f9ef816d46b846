"""Document quality from a text classifier and the standing of the site a document comes from.

A logistic regression on the words and the look of a text gives its evidence. Site evidence is
hierarchical: a host's share of good documents is shrunk towards the share in the whole corpus,
a path's share towards that of its host. How strongly is estimated from how much hosts, and
paths within hosts, really differ (empirical Bayes), so a site with few documents says little.
A document's own score is left out of the shares it is judged by.

Null and empty texts have no words and are judged by their look and site. A null host or path
counts as an empty name. Repeated rows are judged alike. An empty table gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.shingles import WordHasher, mixed
from sensorlens.llm.storage import written

#: Labelled documents that the classifier is fitted on at most (those with the smallest id hash).
TRAINING_DOCUMENTS = 12_000
#: Terms are told apart by so many hash values.
TERMS = 1 << 18
#: Letters of a word's start that count as a term of their own, so inflected forms are known.
PREFIX = 4
#: Standard deviations that lie between a term's frequencies in good and bad documents at least.
LEAST_DEVIATIONS = 5.0
#: Size of the first step that a weight takes in training.
STEP = 0.2
#: Documents with at least this probability of being good are kept.
KEEP_FROM = 0.5

_BREAKS = b".,;:!?()|\"'"
_UPPER, _MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!$%&*#|<>{}[]=+_^~@/\\"


class TextFeatures:
    """The hashed terms of a text, and how it looks: shares of upper case, of marks and of
    repeated words, mean word length, and a constant."""

    def __init__(self):
        self.hasher = WordHasher(_BREAKS)

    def __call__(self, text: str | None) -> tuple[np.ndarray, list[float]]:
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = self.hasher.words(text)
        distinct = np.unique(words)
        starts = np.unique(mixed(self.hasher.words(text, PREFIX) + np.uint64(1)))
        size, count = max(len(raw), 1), max(len(words), 1)
        look = [1 - len(raw.translate(None, _UPPER)) / size, 1 - len(raw.translate(None, _MARKS)) / size,
                1 - len(distinct) / count, min(size / count, 50) / 10, 1.0]
        return (np.concatenate([distinct, starts]) % np.uint64(TERMS)).astype(np.int64), look


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on terms and looks."""

    terms: np.ndarray
    look: np.ndarray

    def log_odds(self, hashed: np.ndarray, look: list[float]) -> float:
        return float(self.terms[hashed].sum() + self.look @ look)


def fit(rows: list[tuple[np.ndarray, list[float]]], labels: np.ndarray, epochs: int = 20) -> Classifier:
    """Fit by gradient steps over small batches, with terms that are clearly more common in good or
    in bad documents only. Every weight's step shrinks with the gradients it has seen, so rare but
    telling terms learn as fast as common ones."""
    good, bad = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    held = [np.bincount(np.concatenate([np.empty(0, np.int64), *(h for (h, _), y in zip(rows, labels) if y == label)]), minlength=TERMS) for label in (0, 1)]
    share = (held[0] + held[1] + 1) / (good + bad + 2)
    telling = np.abs(held[1] / good - held[0] / bad) > LEAST_DEVIATIONS * np.sqrt(share * (1 - share) * (1 / good + 1 / bad))
    rows = [(h[telling[h]], look) for h, look in rows]
    terms, look = np.zeros(TERMS), np.zeros(5)
    seen_terms, seen_look = np.full(TERMS, 1e-6), np.full(5, 1e-6)
    looks, rng = np.array([look for _, look in rows]).reshape(-1, 5), np.random.default_rng(5)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 128)):
            if not len(batch):
                continue
            hashed = [rows[i][0] for i in batch]
            sizes = np.array([len(h) for h in hashed])
            at = np.concatenate(hashed)
            owner = np.repeat(np.arange(len(batch)), sizes)
            odds = np.bincount(owner, terms[at], len(batch)) + looks[batch] @ look
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[batch]) / len(batch)
            slope = np.bincount(at, error[owner], TERMS)
            seen_terms += slope**2
            terms -= STEP * slope / np.sqrt(seen_terms)
            slope = error @ looks[batch]
            seen_look += slope**2
            look = look - STEP * slope / np.sqrt(seen_look)
    return Classifier(terms, look)


def train_classifier(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Classifier:
    """Fit the classifier on at most ``most`` labelled documents. Good documents have quality 1
    and aren't toxic; a null toxic mark counts as 0, and rows with a null quality are left out."""
    marks = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL") \
        .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def work(batches):
        features = TextFeatures()
        for batch in batches:
            found = [features(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([h.astype("<i4").tobytes() for h, _ in found], pa.binary()), pa.array([look for _, look in found], pa.list_(pa.float64()))],
                names=["label", "terms", "look"])

    rows = docs.join(marks, "doc_id").select("text", "label").mapInArrow(work, "label double, terms binary, look array<double>").toArrow().to_pydict()
    return fit([(np.frombuffer(h, "<i4"), look) for h, look in zip(rows["terms"], rows["look"])], np.array(rows["label"]))


@dataclass(frozen=True)
class SiteColumns:
    host: str = "source"
    path: str = "lang"


def _spread(sites: DataFrame, good: Column, n: str, prior: Column) -> Column:
    """How many documents the prior weighs as much as, by the method of moments."""
    expected = F.sum(prior * (1 - prior))
    noise = prior * (1 - prior) / F.col(n)
    between = F.greatest(F.sum((good / F.col(n) - prior) ** 2 - noise), F.lit(1e-4) * F.count("*"))
    return F.greatest(expected / between - 1, F.lit(1.0))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def judged(docs: DataFrame, model: Classifier, site: SiteColumns = SiteColumns(), keep_from: float = KEEP_FROM) -> DataFrame:
    """Judge every document: doc_id, host, path, text_log_odds, site_share (of good documents,
    as shrunk), quality (the probability of being good) and kept."""
    name = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        features = TextFeatures()
        for batch in batches:
            odds = pa.array([shared.value.log_odds(*features(text.as_py())) for text in batch.column(3)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], odds], names=["doc_id", "host", "path", "text_log_odds"])

    texts = docs.select("doc_id", name(site.host).alias("host"), name(site.path).alias("path"), "text")
    scored = texts.mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, host string, path string, text_log_odds double")
    rows = written(scored.withColumn("p", 1 / (1 + F.exp(-F.col("text_log_odds")))), "scores")
    paths = rows.groupBy("host", "path").agg(F.sum("p").alias("path_good"), F.count("*").alias("path_n"))
    hosts = paths.groupBy("host").agg(F.sum("path_good").alias("host_good"), F.sum("path_n").alias("host_n"))
    total = hosts.agg(F.sum("host_good") / F.sum("host_n")).first()[0]
    if total is None:
        total = 0.5
    overall = F.lit(float(total))
    sites = written(paths.join(hosts, "host"), "sites")
    host_weight = hosts.agg(_spread(hosts, F.col("host_good"), "host_n", overall)).first()[0] or 1.0
    of_host = F.col("host_good") / F.col("host_n")
    path_weight = sites.agg(_spread(sites, F.col("path_good"), "path_n", of_host)).first()[0] or 1.0

    others = lambda level, weight, prior: (F.col(f"{level}_good") - F.col("p") + weight * prior) / (F.col(f"{level}_n") - 1 + weight)
    share = others("path", path_weight, others("host", host_weight, overall))
    odds = F.col("text_log_odds") + _log_odds(F.col("site_share")) - _log_odds(overall)
    return rows.join(sites, ["host", "path"]).withColumn("site_share", share) \
        .withColumn("quality", 1 / (1 + F.exp(-odds))) \
        .select("doc_id", "host", "path", "text_log_odds", "site_share", "quality", (F.col("quality") >= keep_from).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the judgement keeps (rows without an id stay)."""
    rejected = judged(docs, train_classifier(docs, labels)).where("NOT kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)

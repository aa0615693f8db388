"""Toxicity grades by cumulative-link ordinal regression on word beginnings.

One set of feature weights is shared by all thresholds between the ordered
grades: P(grade <= k) = logistic(threshold_k - weights . features).  The
expected severity is the sum of P(grade > k).  Beginnings of words catch
inflected and joined forms in any language.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.common import cut, map_batches

LETTERS = re.compile(r"\w+")
LENGTHS = (4, 5, 8)


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def at_least(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        score = sum(self.weights[f] * np.log1p(n) for f, n in beginnings(text, self.weights).items())
        return 1 / (1 + np.exp(np.array(self.thresholds) - score))


def beginnings(text: str | None, known: dict | None = None) -> Counter:
    """How often each (known) word beginning stands in a text; short words count whole."""
    words = LETTERS.findall((text or "").lower())
    if known is None:
        return Counter(f for w in words for f in {w[:n] for n in LENGTHS})
    return Counter(f for w in words for f in {w[:n] for n in LENGTHS} if f in known)


@dataclass(frozen=True)
class Entries:
    """The entries other than zero of a matrix."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def by_row(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])

    def by_column(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * weights[self.rows], self.shape[1])


def fit_thresholds(features: np.ndarray | Entries, grades: np.ndarray, penalty: float = 1e-4, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient steps on the cumulative-link likelihood."""
    if isinstance(features, np.ndarray):
        rows, columns = np.nonzero(features)
        features = Entries(rows, columns, features[rows, columns], features.shape)
    top = int(grades.max()) if len(grades) else 0
    share = np.array([(grades <= k).mean() for k in range(top)])
    weights, cuts = np.zeros(features.shape[1]), np.log(share / (1 - share))
    speeds = [np.zeros_like(weights), np.zeros_like(cuts)]
    # Rare features take longer steps; those that stand together in a text share one, which keeps the steps stable.
    sizes = Entries(features.rows, features.columns, np.abs(features.values), features.shape)
    reach = np.maximum(sizes.by_column(sizes.by_row(np.ones(features.shape[1]))) / len(grades) / 8, 1e-4)
    bounds = lambda c: np.concatenate([[-np.inf], c, [np.inf]])
    for _ in range(steps):
        score = features.by_row(weights)
        upper, lower = (1 / (1 + np.exp(np.clip(score - bounds(cuts)[grades + k], -40, 40))) for k in (1, 0))
        upper, lower = np.where(grades == top, 1, upper), np.where(grades == 0, 0, lower)
        inside = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / inside, lower * (1 - lower) / inside
        slope = features.by_column(down - up) / len(grades) - penalty * weights
        shift = np.array([up[grades == k].sum() - down[grades == k + 1].sum() for k in range(top)]) / len(grades)
        for speed, gradient, value in zip(speeds, (slope / reach, shift), (weights, cuts)):
            speed *= 0.9
            speed += gradient
            value += 0.5 * speed
        cuts.sort()
    return weights, cuts


def fit_severity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SeverityModel:
    """Fit on at most ``most_labelled`` labelled documents, chosen by a hash of their ids.

    Labels above 0 are toxic.  Features are all word beginnings that clearly set
    toxic documents apart.  Where labels only say toxic or not, a toxic
    text's grade follows how often beginnings that stand mostly in toxic texts
    occur in it: up to 2, 5, or more times.  Without toxic examples the model has no features and finds
    nothing toxic.
    """
    ids = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    sample = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))  # two numbers for each of a bounded number of rows
    # A bounded number of texts, kept so that each step below reads them and not all documents.
    texts = cut(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(sample, "doc_id").select("label", "text"))

    def list_features(batch) -> list:
        import pyarrow as pa

        found = [list(beginnings(x)) for x in batch.column("text").to_pylist()]
        return [batch.column("label"), pa.array(found, pa.list_(pa.string()))]

    totals = F.sum((F.col("label") > 0).cast("long")).alias("toxic"), F.count("*").alias("all")
    toxic, every = texts.agg(*totals).first()
    if not toxic or toxic == every:
        return SeverityModel({}, (20.0,))
    spread = map_batches(texts, list_features, "label int, features array<string>").select("label", F.explode("features").alias("feature"))
    counted = spread.groupBy("feature").agg(*totals).where(F.col("toxic") >= max(3, toxic // 500))
    # Log odds with half a document added, in units of their standard error.
    clean, odds = F.col("all") - F.col("toxic"), lambda n, of: F.log((n + 0.5) / (of - n + 0.5))
    lead = (odds(F.col("toxic"), toxic) - odds(clean, every - toxic)) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (clean + 0.5))
    chosen = counted.withColumn("lead", lead).where("lead > 3").orderBy("feature").collect()
    known = {r["feature"]: i for i, r in enumerate(chosen)}

    def count_known(batch) -> list:
        import pyarrow as pa

        found = [beginnings(x, known) for x in batch.column("text").to_pylist()]
        return [batch.column("label"), pa.array([[known[f] for f in x] for x in found], pa.list_(pa.int32())), pa.array([[*x.values()] for x in found], pa.list_(pa.int32()))]

    rows = map_batches(texts, count_known, "label int, features array<int>, counts array<int>").collect()
    owners = np.repeat(np.arange(len(rows)), [len(r["features"]) for r in rows])
    columns, counts = (np.fromiter((x for r in rows for x in r[name]), np.int64, len(owners)) for name in ("features", "counts"))
    matrix = Entries(owners, columns, np.log1p(counts), (len(rows), len(known)))
    grades = np.array([r["label"] for r in rows])
    if grades.max() == 1:
        telling = np.array([2 * r["toxic"] > r["all"] for r in chosen], float)
        hits = np.bincount(owners, counts * telling[columns], len(rows))
        grades = np.where(grades > 0, 1 + (hits > 2 * len(LENGTHS)) + (hits > 5 * len(LENGTHS)), 0)
    weights, cuts = fit_thresholds(matrix, np.unique(grades, return_inverse=True)[1])
    return SeverityModel({f: float(weights[i]) for f, i in known.items()}, tuple(map(float, cuts)))


def grade_toxicity(docs: DataFrame, model: SeverityModel, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, severity (expected grade), grade (most likely one passed), toxic.

    ``toxic`` holds when any grade above 0 has at least the ``threshold``
    probability.  Null and empty texts have no features and count as clean.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def grade(batch) -> list:
        above = np.array([model.at_least(x) for x in batch.column("text").to_pylist()])
        return [batch.column("doc_id"), above.sum(1), (above >= threshold).sum(1).astype(np.int32), above[:, 0] >= threshold]

    return map_batches(texts, grade, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, severity double, grade int, toxic boolean")

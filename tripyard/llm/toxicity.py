"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram that is present counts with its naive Bayes log-count ratio, and a logistic
regression weighs these scaled features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.ngrams import hashed_ngrams, labelled_sample
from tripyard.llm.words import distinct, slices

SIZES = (4, 5, 6)
BITS = 18


@dataclass
class ToxicityModel:
    """Feature number by bucket (0: none), the weight of each feature, and the bias."""
    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, features = present_features(texts, self.feature)
        total = np.bincount(rows, self.weight[features], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def present_features(texts: pa.Array, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` pairs, each once however often the text has the n-gram."""
    starts, buckets = hashed_ngrams(pc.utf8_lower(texts), SIZES, BITS)
    keys = []
    for found in buckets:
        number = feature[found]
        at = np.flatnonzero(number)
        keys.append((np.searchsorted(starts, at, side="right") - 1) * len(feature) + number[at])
    keys = distinct(np.concatenate(keys))
    return keys // len(feature), keys % len(feature)


def count_ratios(sample: DataFrame, most_features: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets that tell the labels apart best, and their log-count ratios."""
    def counts(batches):
        total = np.zeros((2, 1 << BITS), np.int64)
        for part in slices(batches, "text"):
            starts, buckets = hashed_ngrams(pc.utf8_lower(part.column("text")), SIZES, BITS)
            for i, label in enumerate(part.column("label").to_pylist()):
                seen = np.concatenate([b[starts[i]:starts[i + 1]] for b in buckets])
                total[label][distinct(seen)] += 1
        at = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch([pa.array(at), pa.array(total[0][at]), pa.array(total[1][at])], ["bucket", "clean", "toxic"])

    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    summed = sample.mapInArrow(counts, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        (F.sum("clean") + 1).alias("clean"), (F.sum("toxic") + 1).alias("toxic"))
    ratio = F.log(F.col("toxic") / (size.get(1, 0) + 2)) - F.log(F.col("clean") / (size.get(0, 0) + 2))
    certain = F.abs(ratio) / F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    best = summed.select("bucket", ratio.alias("ratio"), certain.alias("certain")).orderBy(F.desc("certain"), "bucket").limit(most_features).collect()
    return np.array([r.bucket for r in best], np.int64), np.array([r.ratio for r in best])


def logistic_regression(rows: np.ndarray, features: np.ndarray, scale: np.ndarray, labels: np.ndarray,
                        penalty: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias fitted by accelerated gradient steps on sparse rows whose present
    features have the values ``scale``."""
    values, count = scale[features], len(labels)
    energy = np.bincount(rows, values**2, count).max(initial=1.0) + 1
    rate = 1 / (0.25 * energy + penalty / count)
    weight, bias = np.zeros(len(scale)), 0.0
    ahead, ahead_bias = weight, bias
    for step in range(steps):
        total = np.bincount(rows, values * ahead[features], count) + ahead_bias
        wrong = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels) / count
        new = ahead - rate * (np.bincount(features, values * wrong[rows], len(scale)) + penalty / count * ahead)
        new_bias = ahead_bias - rate * wrong.sum()
        pull = step / (step + 3)
        ahead, ahead_bias = new + pull * (new - weight), new_bias + pull * (new_bias - bias)
        weight, bias = new, new_bias
    return weight, bias


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 10_000, most_features: int = 2_000,
          doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit on at most ``most_documents`` documents that ``labels`` (``doc_id, label`` of 0 or 1)
    covers.  Without any, every text scores 0.5."""
    sample = labelled_sample(docs, labels.where("label in (0, 1)"), most_documents, doc_id, text)
    buckets, ratios = count_ratios(sample, most_features)
    feature = np.zeros(1 << BITS, np.int32)
    feature[buckets] = np.arange(1, len(buckets) + 1)

    def rows(batches):
        for part in slices(batches, "text"):
            row, found = present_features(part.column("text"), feature)
            ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([part.column("label").cast(pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(found, pa.int32()))], ["label", "features"])

    table = sample.mapInArrow(rows, "label int, features array<int>").toArrow()
    if not table.num_rows:
        return ToxicityModel(feature, np.zeros(1), 0.0)
    features = table["features"].combine_chunks()
    row = np.repeat(np.arange(table.num_rows), pc.list_value_length(features).to_numpy(zero_copy_only=False))
    scale = np.concatenate([[0.0], ratios])
    weight, bias = logistic_regression(row, features.flatten().to_numpy(), scale, table["label"].to_numpy())
    return ToxicityModel(feature, weight * scale, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from the
    threshold on) to every row.  The whole text counts; a null text scores like an empty one.
    Columns of these names are replaced."""
    columns = [c for c in docs.columns if c.lower() not in ("score", "predicted")]

    def scored(batches):
        for part in slices(batches, text):
            score = model.score(part.column(text))
            yield pa.record_batch([*part.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))], [*columns, "score", "predicted"])

    kept = docs.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(scored, f"{schema}, score double, predicted int")

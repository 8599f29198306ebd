"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed character n-grams.  Each language has a few
cluster centres, and a text takes the language of the centre with the highest cosine.  A text
farther from it than the texts of that language are at the same length is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.ngrams import hashed_ngrams
from tripyard.llm.words import slices

SIZES = (2, 3)
BITS = 12
ROWS_AT_ONCE = 256
UNKNOWN = "und"
#: Lengths of the text beginnings whose cosines tell how far prose of a language may be.
LENGTHS = np.array([12, 25, 50, 100, 200, 400, 800, 1600, 3200])


@dataclass
class LanguageModel:
    """Inverse document frequency by bucket; unit centroids, and the language of each and its
    least cosines by text length."""
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(centroid, cosine, whether that is near enough, whether the text has a letter)`` of
        every text."""
        words = letters_only(texts)
        cosine = normalised(term_counts(words) * self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        cosine = np.clip(cosine[np.arange(len(best)), best], 0, 1)
        length = np.searchsorted(LENGTHS, pc.utf8_length(words).to_numpy(zero_copy_only=False), side="right")
        return best, cosine, cosine >= self.least[best, length], pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def letters_only(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with a space for everything between their words."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+", " "), " ")


def term_counts(words: pa.Array) -> np.ndarray:
    """N-gram counts of every text by bucket."""
    starts, buckets = hashed_ngrams(words, SIZES, BITS)
    counts = np.zeros((len(words), 1 << BITS), np.float32)
    for i in range(len(words)):
        for found in buckets:
            counts[i] += np.bincount(found[starts[i]:starts[i + 1]], minlength=1 << BITS)
    return counts


def cluster(vectors: np.ndarray, centres: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors by k-means on the cosine, started far apart."""
    chosen = [normalised(vectors.mean(axis=0, keepdims=True))[0]]
    while len(chosen) < min(centres, len(vectors)):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    centroids = np.array(chosen)
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = normalised(np.array([vectors[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def least_cosines(words: pa.Array, idf: np.ndarray, centroids: np.ndarray, share: float) -> np.ndarray:
    """Cosine that all but ``share`` of the texts reach with their beginning of each length.

    A tenth is taken off, as the centroids fit these texts better than others.  The first value
    is for texts under the smallest length, which are too short to reject.
    """
    least, size = np.zeros(len(LENGTHS) + 1), pc.utf8_length(words)
    for i, length in enumerate(LENGTHS.tolist(), 1):
        long = words.filter(pc.greater_equal(size, length))
        least[i] = least[i - 1]
        if len(long):
            cosine = normalised(term_counts(pc.utf8_slice_codeunits(long, 0, length)) * idf) @ centroids.T
            least[i] = 0.9 * np.quantile(cosine.max(axis=1), share)
    return least


def train(docs: DataFrame, per_language: int = 300, centres: int = 4, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang", share: float = 0.01) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language, chosen by a hash of the id.
    Rows with a null id, text or language don't count.  ``share`` of the beginnings of these
    documents may be farther from the centroids than what is accepted later.  If none
    is left, the model finds every text to be ``und`` with score 0, and rejects it."""
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("doc_id is not null and text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = named.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id", "lang")
    sample = named.join(F.broadcast(chosen), ["doc_id", "lang"]).repartition("lang").checkpoint()

    def frequencies(table: pa.Table) -> pa.Table:
        seen = np.zeros(1 << BITS, np.int64)
        for part in slices(table.to_batches(), "text", max_rows=ROWS_AT_ONCE):
            seen += (term_counts(letters_only(part.column("text"))) > 0).sum(axis=0)
        return pa.table({"rows": [table.num_rows], "seen": [seen.tolist()]})

    found = sample.groupBy("lang").applyInArrow(frequencies, "rows long, seen array<long>").collect()
    if not found:
        return LanguageModel(np.ones(1 << BITS, np.float32), np.zeros((1, 1 << BITS), np.float32), [UNKNOWN], np.full((1, len(LENGTHS) + 1), np.inf))
    idf = (np.log((1 + sum(r.rows for r in found)) / (1 + np.sum([r.seen for r in found], axis=0))) + 1).astype(np.float32)

    def centroids(table: pa.Table) -> pa.Table:
        words = [letters_only(part.column("text")) for part in slices(table.to_batches(), "text", max_rows=ROWS_AT_ONCE)]
        centre = cluster(np.concatenate([normalised(term_counts(w) * idf) for w in words]), centres)
        beginnings = pa.concat_arrays([pc.utf8_slice_codeunits(w, 0, int(LENGTHS[-1])) for w in words])
        least = least_cosines(beginnings, idf, centre, share)
        return pa.table({"lang": [table["lang"][0].as_py()] * len(centre), "centroid": pa.array(list(centre.astype(np.float32)), pa.list_(pa.float32())),
                         "least": [least.tolist()] * len(centre)})

    rows = sample.groupBy("lang").applyInArrow(centroids, "lang string, centroid array<float>, least array<double>").orderBy("lang").collect()
    return LanguageModel(idf, np.array([r.centroid for r in rows], np.float32), [r.lang for r in rows], np.array([r.least for r in rows]))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row.

    ``score`` is the cosine to the nearest centroid.  ``rejected`` marks texts farther from it
    than prose of its language is, such as gibberish and languages not learned, and texts that
    are null or have no letter; the latter have the language ``und`` and score 0.  Columns of
    these names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    names = pa.array([*model.languages, UNKNOWN])

    def identified(batches):
        for part in slices(batches, text, max_rows=ROWS_AT_ONCE):
            best, cosine, near, letters = model.nearest(part.column(text))
            pred = names.take(pa.array(np.where(letters, best, len(names) - 1)))
            score = np.where(letters, cosine, 0).astype(np.float64)
            yield pa.record_batch([*part.columns, pred, pa.array(score), pa.array(~(near & letters))], [*columns, "lang_pred", "score", "rejected"])

    kept = docs.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(identified, f"{schema}, lang_pred string, score double, rejected boolean")

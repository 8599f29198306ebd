"""Quality rules: document statistics judged by boosted trees."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm import boosting
from tripyard.llm.words import distinct, slices, split_words, sums

SYMBOLS = r"[#*$%&|<>]"
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)

#: What each counted number is called, all longs.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals", "n_distinct_words")

#: Features of the trees, as SQL over the counts, and whether quality may only fall (-1) or rise (1) with them.
FEATURES = {
    "n_words": 0,
    "word_chars / greatest(n_words, 1)": 0,
    "n_symbols / greatest(word_chars, 1)": -1,
    "n_dup_lines / greatest(n_lines, 1)": -1,
    "n_repeat_words / greatest(n_words, 1)": -1,
    "n_words / greatest(n_lines, 1)": 0,
    "n_marks / greatest(word_chars, 1)": -1,
    "n_capitals / greatest(word_chars, 1)": -1,
    "n_distinct_words / greatest(n_words, 1)": 0,
}


def _repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word of every text, and how many of them equal an earlier one."""
    lines = pc.split_pattern(texts, "\n")
    flat, ends = lines.flatten(), lines.offsets.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    filled = pc.match_substring_regex(flat, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = flat.dictionary_encode()
    keys = distinct((owner * (len(codes.dictionary) + 1) + codes.indices.to_numpy())[filled])
    total = np.bincount(owner[filled], minlength=len(texts))
    return total, total - np.bincount(keys // (len(codes.dictionary) + 1), minlength=len(texts))


def _repeated_words(starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Words of every text inside a window of three words that the text holds twice or more."""
    count = np.diff(starts)
    owner = np.repeat(np.arange(len(count)), count)
    inside = np.zeros(len(codes), bool)
    at = np.flatnonzero(owner[2:] == owner[:-2])
    parts = (owner[at], codes[at], codes[at + 1], codes[at + 2])
    keys = sum(p.astype(np.uint64) * f for p, f in zip(parts, FACTORS))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = at[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(at) else at
    for step in range(3):
        inside[found + step] = True
    return sums(inside, starts)


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The numbers of :data:`COUNTS` for every text; a null text has zeros."""
    texts = pc.fill_null(texts, "")
    starts, words = split_words(texts)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    lines, repeated = _repeated_lines(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(starts))
    different = np.bincount(distinct(owner * (len(coded.dictionary) + 1) + codes) // (len(coded.dictionary) + 1), minlength=len(texts))
    by_pattern = [pc.count_substring_regex(texts, p).to_numpy(zero_copy_only=False) for p in (SYMBOLS, r"[!?|]", r"\p{Lu}")]
    return [np.diff(starts), sums(pc.utf8_length(words).to_numpy(zero_copy_only=False), starts), by_pattern[0], repeated,
            _repeated_words(starts, codes), lines, by_pattern[1], by_pattern[2], different]


def count_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by the numbers of :data:`COUNTS`.  Columns of these names go."""
    columns = [c for c in docs.columns if c != text and c.lower() not in COUNTS]

    def counted(batches):
        for part in slices(batches, text):
            numbers = [pa.array(np.asarray(x, np.int64)) for x in text_counts(part.column(text))]
            yield pa.record_batch([*(part.column(c) for c in columns), *numbers], [*columns, *COUNTS])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns] + [f"{c} long" for c in COUNTS]
    return docs.select(*columns, text).mapInArrow(counted, ", ".join(fields))


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000, doc_id: str = "doc_id", text: str = "text") -> boosting.BoostedTrees:
    """Fit trees on at most ``most_documents`` documents that ``labels`` (``doc_id, label``, 1
    for good) covers, chosen by a hash of the id.  Without labels, every text counts as good."""
    chosen = labels.where("doc_id is not null and label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_documents)
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    table = count_texts(sample.select("label", "text")).selectExpr("label", *[f"double({f}) AS f{i}" for i, f in enumerate(FEATURES)]).toArrow()
    if not table.num_rows:
        return boosting.BoostedTrees(np.zeros((1, 0), np.int64), np.zeros((1, 0)), np.zeros((1, 1)), 50.0)
    rows = np.stack([table[f"f{i}"].to_numpy() for i in range(len(FEATURES))], axis=1)
    return boosting.fit(rows, table["label"].to_numpy().astype(np.float64), np.array(list(FEATURES.values())))


def judge(docs: DataFrame, model: boosting.BoostedTrees, least: float = 0.5, text: str = "text") -> DataFrame:
    """Replace the text by its counts and add ``base_failed``, ``probability`` and ``kept``.

    ``base_failed`` marks texts under 50 words and those with over half their words in
    repeated windows; null and blank texts are among them.  A text that passes is kept if the
    trees give it a ``probability`` of good quality of at least ``least``.
    """
    @F.pandas_udf("double")
    def probability(features: pd.DataFrame) -> pd.Series:
        return pd.Series(model.probability(features.to_numpy(np.float64)))

    counted = count_texts(docs, text)
    columns = [c for c in counted.columns if c.lower() not in ("base_failed", "probability", "kept")]
    features = F.struct(*[F.expr(f"double({f})").alias(f"f{i}") for i, f in enumerate(FEATURES)])
    judged = counted.select(*columns, F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words").alias("base_failed"), probability(features).alias("probability"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= least))

"""Turn the documents table into packed training sequences, stage by stage.

Every stage takes what its predecessor kept.  :data:`STAGES` lists them in order.  An empty table
passes through all of them, and columns other than those of documents are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import bpe, language, lines, packing, repeats, simhash
from tripyard.llm.words import prepare
from tripyard.session import fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _measured(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are no prose of any language the corpus names.

    Null, blank and letterless texts go.  A corpus that names no language stays whole, as there is
    nothing to learn from.
    """
    if docs.where("lang IS NOT NULL AND text IS NOT NULL").isEmpty():
        return docs.select(*COLUMNS)
    return language.identify(docs, language.train(docs)).where("not rejected").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of every group of similar lines.

    Documents without an id, and rows that share one with other texts, stay in place; no document is dropped.
    """
    return _measured(lines.dedupe_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: the one with the smallest id.

    Rows are told apart by all their columns.  A repeated row stays once, a row without an id
    counts after those with one, and texts without a word are copies of each other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.xxhash64(*COLUMNS).alias("content"))
    named = docs.select(*COLUMNS, row.alias("row"))
    groups = simhash.near_duplicates(named, doc_id="row", shingle_words=3, max_bits=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return named.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document holds.

    Documents without an id keep their text; a null text stays null.
    """
    return _measured(repeats.remove_repeats(docs, window=50))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 4,096 tokens.

    A null text counts as empty, so its piece is the end token alone.
    """
    return packing.pack(packing.token_pieces(docs, bpe.read_tokenizer(), 4096, end_id=1), 4096)


STAGES = [
    ("language", drop_unknown_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs = prepare(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            path = fresh_dir(spark, "corpus", f"stage-{number}")
            docs.write.mode("overwrite").parquet(path)
            docs = spark.read.parquet(path)
    return docs

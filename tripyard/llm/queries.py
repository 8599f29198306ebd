"""Jobs that apply the text and vector operators to whole tables.

Each takes a session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import bpe, language, lines, near_vectors, neighbours, packing, quality, repeats, simhash, toxicity
from tripyard.llm.ngrams import in_fold
from tripyard.llm.words import prepare


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def dedupe_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one occurrence of every group of similar lines; digest of what is left."""
    left = lines.dedupe_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", in_fold("doc_id", 3, 1).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether quality rules and trees keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.judge(docs, quality.train(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", in_fold("doc_id", 4, 2).alias("held_out"))
    labels = _table(spark, data_dir, "labels").where(~in_fold("doc_id", 4, 2)).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels)).select("doc_id", "held_out", "score", "predicted")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, each document ended by id 1."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), bpe.read_tokenizer(), 4096, end_id=1)
    return packing.pack(pieces, 4096)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.93, linked and grouped."""
    return near_vectors.near_copies(_table(spark, data_dir, "embeddings"), least_cosine=0.93)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document holds; digest of what is left."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: fingerprints of 3-word shingles linked at two or fewer bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    definition = bpe.read_tokenizer()

    def digests(doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        data, ends = memoryview(ids.astype("<u4").tobytes()), (starts * 4).tolist()
        of_ids = [hashlib.sha256(data[i:j]).hexdigest() for i, j in zip(ends, ends[1:])]
        of_text = [hashlib.sha256(x.as_buffer()).hexdigest() for x in bpe.decode_texts(definition, ids, starts)]
        return pa.record_batch([doc_ids, pa.array(np.diff(starts)), pa.array(of_ids), pa.array(of_text)],
                               ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = _table(spark, data_dir, "documents")
    return bpe.encode_corpus(docs, definition, digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

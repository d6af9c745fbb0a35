"""Runnable jobs over the raw text tables: each reads whole tables and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (byte_bpe, byte_convnet, decontamination, minhash, ngram_jaccard, personal_data,
                          repeated_passages, rule_ensemble, source_divergence, text_outliers, token_counts,
                          training_order, whitening)

GOOD_SCORE = 0.3
CONTEXT_TOKENS = 4096


def read_text_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``, one file or a folder of part files."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def id_remainder(modulus: int) -> Column:
    """Splits documents for training and testing by the CRC-32 of their id's text."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, from rules learned on four fifths of the labels."""
    docs, labels = (read_text_table(spark, source_dir, name) for name in ("documents", "labels"))
    ensemble = rule_ensemble.learn_quality(docs, labels.where(id_remainder(5) != 0))
    return rule_ensemble.score_quality(docs, ensemble).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 percent alike."""
    return ngram_jaccard.similar_groups(read_text_table(spark, source_dir, "documents"), words=3, percent=90)


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept among those of its kind."""
    return text_outliers.judge_texts(read_text_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned on three quarters of them."""
    docs = read_text_table(spark, source_dir, "documents")
    net = byte_convnet.learn_languages(docs.where(id_remainder(4) != 2))
    return byte_convnet.identify_languages(docs, net).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a model's context."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    counts = token_counts.count_tokens(read_text_table(spark, source_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the standard spans, and all spans."""
    docs = read_text_table(spark, source_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))
    base = F.filter("spans", lambda span: span["kind"].isin(*personal_data.BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs, items = (read_text_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    hits = decontamination.benchmark_hits(docs, items)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 20 words or more are cut."""
    cut = repeated_passages.remove_repeated_passages(read_text_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_encodings(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).read_text()
    encoded = byte_bpe.encode_texts(read_text_table(spark, source_dir, "documents"), tokenizer, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def training_shards(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's tokens in training order; return where each document begins."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).read_text()
    return training_order.write_training_order(read_text_table(spark, source_dir, "documents"), tokenizer)


def distinct_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies by sketches of four-word shingles, and the one document of each to keep."""
    groups = minhash.near_copy_groups(read_text_table(spark, source_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight strongest components of every embedding, uncorrelated and of unit variance."""
    return whitening.whiten_embeddings(read_text_table(spark, source_dir, "embeddings"))


def source_wording(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which terms mark each."""
    return source_divergence.audit_sources(read_text_table(spark, source_dir, "documents"))

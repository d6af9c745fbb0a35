"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept, with the columns of the documents
table; the last one returns token ids. Between stages the rows are written as Parquet, so a failed
run loses one stage at most and no stage repeats the work of another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm import byte_bpe, decontamination, jobs, ngram_jaccard, personal_data, rule_ensemble
from lodestar.session import fresh_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rules learned from the quality labels reject."""
    ensemble = rule_ensemble.learn_quality(docs, jobs.read_text_table(spark, sf_dir, "labels"))
    return rule_ensemble.keep_good_texts(docs, ensemble, jobs.GOOD_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    return ngram_jaccard.keep_one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.read_text_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.redact_documents(docs, personal_data.learn_spans(docs), length_column="n_chars")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id and the array of token ids."""
    return byte_bpe.encode_texts(docs, jobs.tokenizer_file("byte_bpe_50k.json").read_text())


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the stored result of the last one."""
    docs = jobs.read_text_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = fresh_path(spark, f"corpus_stage_{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

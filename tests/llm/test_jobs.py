"""Columns that the text jobs return, against plain versions and the tokenizer libraries."""

import hashlib
import os
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm import jobs
from tests.llm import brute_force
from tests.llm.test_operators import ODD_TEXTS, made_up_texts

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
# Made-up texts: one beyond the token limit, one with invented personal data.
TEXTS = [*ODD_TEXTS, "q9 w " * 3000, "mail a.b@example.org, call +1 (555) 010-0199, host 10.0.0.7", *made_up_texts(40, seed=5)]
ROWS = list(enumerate([*TEXTS, *TEXTS[-4:]]))
ITEMS = [("b", " ".join(TEXTS[-1].split()[:12])), ("a", "two WORDS"), ("none", None)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    """Tables whose extra columns carry names that the operators use themselves."""
    folder = str(tmp_path_factory.mktemp("texts"))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    docs.select("*", *[F.lit(name).alias(name) for name in ("id", "key", "size", "n_tokens", "n_words", "spans")]) \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_token_counts(spark, source_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=str(TOKENIZERS / "piece_bpe_32k.model"))
    counts = {number: len(library.encode(text or "")) for number, text in ROWS}
    found = jobs.document_token_counts(spark, source_dir, str(TOKENIZERS))
    assert sorted(map(tuple, found.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect())) == [
        (number, len((text or "").encode()), counts[number], counts[number] > 4096) for number, text in ROWS]


def test_encodings(spark, source_dir):
    library = Tokenizer.from_file(str(TOKENIZERS / "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text in ROWS]
    found = jobs.document_encodings(spark, source_dir, str(TOKENIZERS))
    assert sorted(map(tuple, found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect())) == [
        (number, len(own), sha(",".join(map(str, own))), sha(library.decode(own, skip_special_tokens=False)))
        for number, own in enumerate(ids)]


def test_contamination(spark, source_dir):
    expected = brute_force.benchmark_hits(ROWS, ITEMS, 10)
    found = jobs.document_contamination(spark, source_dir)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, found.select(columns).collect())) == [
        (number, words, hit, len(items), sha(",".join(items)), hit > 0)
        for number, (words, hit, items) in sorted(expected.items())]


def test_repeats(spark, source_dir):
    expected = brute_force.without_repeats(ROWS, 20)
    found = jobs.documents_without_repeats(spark, source_dir)
    assert sorted(map(tuple, found.select("doc_id", "n_words", "n_removed", "kept_sha256").collect())) == [
        (number, words, gone, sha(kept)) for number, (words, gone, kept) in sorted(expected.items())]


def test_near_copies(spark, source_dir):
    expected = brute_force.similar_groups(ROWS, 3, 90)
    found = jobs.near_copies(spark, source_dir).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == [(number, *own) for number, own in sorted(expected.items())]

"""Sketches, whitening and the wording audit against plain versions, on rows made up for these tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import minhash, set_links, source_divergence, text_batches, whitening
from tests.llm import brute_force
from tests.llm.test_operators import ODD_TEXTS, made_up_texts


@pytest.mark.parametrize("block_rows", [512, 3])
def test_near_copy_groups(spark, monkeypatch, block_rows):
    monkeypatch.setattr(set_links, "BLOCK_ROWS", block_rows)
    rows = list(enumerate([*ODD_TEXTS, *made_up_texts(120, seed=3)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("id", F.lit(1))
    got = {r[0]: (r[1], r[2]) for r in minhash.near_copy_groups(docs).collect()}
    assert got == brute_force.similar_groups(rows, 4, 80)
    assert minhash.near_copy_groups(docs.where("false")).count() == 0


def test_sketches_are_filled_and_estimate_similarity():
    rng = np.random.default_rng(2)
    sets = [np.unique(text_batches.mix(rng.choice(10**6, size).astype(np.uint64))) for size in (1, 2, 9, 100, 3000)]
    sets.append(np.unique(np.append(sets[4][:2500], text_batches.mix(np.arange(2 * 10**6, 2 * 10**6 + 500, dtype=np.uint64)))))
    sketches = minhash.sketch_sets([*sets, np.zeros(0, np.uint64)], bins=512)
    assert (sketches[:-1] != np.iinfo(np.uint64).max).all() and (sketches[-1] == np.iinfo(np.uint64).max).all()
    true = len(np.intersect1d(sets[4], sets[5])) / len(np.union1d(sets[4], sets[5]))
    assert abs((sketches[4] == sketches[5]).mean() - true) < 0.1


def test_long_alternating_words_have_different_hashes():
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer(f"{word} {word.translate(str.maketrans('ab', 'ba'))}".encode(), dtype=np.uint8)
    assert len(set(text_batches.hash_words(data, np.array([0, len(data)])).hashes)) == 2


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(c) for c in v], 7) for i, v in enumerate(rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)))]
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0], 1), (902, [math.nan] * 5, 1), (903, [math.inf] * 5, 1), (904, [], 1),
           (905, [1.0], 1), (3, rows[3][1], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(3)
    got = whitening.whiten_embeddings(vectors, components=3).collect()
    x = np.floor(1024 * np.array([r[1] for r in [*rows, odd[-1]]])).astype(int) + 100000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 3 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    for k in range(3):
        want = centred @ directions[:, -1 - k] / math.sqrt(values[-1 - k])
        own = {r.vec_id: r for r in got if r.component == k + 1}
        sign = np.sign(own[0].whitened * want[0])
        for i in range(400):
            assert abs(sign * own[i].whitened - want[i]) < 1e-9
            assert own[i].deviation == ((n * x[i] - total) ** 2).sum()
            assert own[i].explained == pytest.approx(values[-1 - k] / values.sum())
    assert whitening.whiten_embeddings(vectors.where("false")).count() == 0
    assert whitening.whiten_embeddings(vectors.where("vec_id = 5")).count() == 0


def test_source_audit(spark):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *made_up_texts(150, seed=9), "b" * 100 + " " + "b" * 99 + "c", "b" * 100]
    rows = [(text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None, "\U0001f600"])) for text in texts]
    rows += [(None, "xx", "only"), ("!!", "yy", "a"), ("one", "yy", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4).withColumn("count", F.lit(1))
    got = [tuple(r) for r in source_divergence.audit_sources(docs, least_docs=12, top_terms=7).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force.source_audit(rows, 12, 7)
    assert source_divergence.audit_sources(docs.where("false")).count() == 0


def test_pointers_are_sorted_by_their_words():
    rng = random.Random(1)
    words = ["".join(rng.choices("ab", k=rng.choice([1, 2, 7, 8, 9, 16, 17, 64, 65, 130]))) for _ in range(500)] + ["a" * 200] * 2
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    starts, ends = text_batches.run_bounds(data != 32, np.array([0, len(data)]))
    order, new = source_divergence.sort_pointers(np.append(data, np.zeros(80, np.uint8)), starts, ends - starts)
    found = [words[i] for i in order]
    assert found == sorted(words) and list(new) == [True, *(a != b for a, b in zip(found, found[1:]))]

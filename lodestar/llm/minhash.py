"""Near copies by fast similarity sketching.

A sketch has a number of bins. In each round every element of a set is hashed to one bin and leaves
its value there if that is the smallest so far; values of later rounds are always larger. After as
many rounds as there are bins, one element is put into each bin still empty, so every bin is filled.
The share of bins in which two sketches agree estimates the Jaccard similarity of the sets with the
concentration of independent samples, while large sets need one round instead of one per bin.

Bins are read in bands; texts that agree in a whole band are candidates and are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.id_sets import broadcast_if_small
from lodestar.llm.set_links import linked_groups
from lodestar.llm.text_batches import chunks, mix, ngram_sets
from lodestar.operators.relational import materialize

BINS = 128
BAND_BINS = 4
_VALUE_BITS = 48
_CLASS = ("size", "digest_a", "digest_b")


def sketch_sets(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """A row of ``bins`` values for each set of 64-bit hashes; an empty set stays unfilled."""
    unfilled = np.iinfo(np.uint64).max
    values = np.full(len(sets) * bins, unfilled, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    for turn in range(2 * bins):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = (drawn >> np.uint64(_VALUE_BITS)) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        value = (np.uint64(turn) << np.uint64(_VALUE_BITS)) | (drawn & np.uint64((1 << _VALUE_BITS) - 1))
        np.minimum.at(values, owner * bins + np.asarray(place, dtype=np.int64), value)
        open_ = (values.reshape(-1, bins) == unfilled).any(axis=1)
        if not open_.all():
            still = open_[owner]
            owner, elements = owner[still], elements[still]
    return values.reshape(-1, bins)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A key for each band of each sketch; equal keys mean equal bins of the same band."""
    bands = sketches.reshape(len(sketches), -1, BAND_BINS)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for place in range(BAND_BINS):
        keys = mix(keys * np.uint64(0xD1342543DE82EF95) + bands[:, :, place])
    return keys


def _summaries(rows: DataFrame, words: int, lower: bool) -> DataFrame:
    """(id, size, digests, keys) of each text's set of n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = list(ngram_sets(batch, words, lower))
            keys = band_keys(sketch_sets(sets)).view(np.int64)
            columns = [[len(s) for s in sets], [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                       [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]]
            bounds = np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(column, pa.int64()) for column in columns],
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel()))], ["id", *_CLASS, "keys"])

    return rows.mapInArrow(run, "id long, size long, digest_a long, digest_b long, keys array<long>")


def _candidates(firsts: DataFrame) -> DataFrame:
    """(id, key): the bands that several texts agree in.

    Most bands are found in one text only. They are counted where they are aggregated; only texts that
    share one send their bands again.
    """
    shared = (firsts.select("id", F.explode("keys").alias("key")).groupBy("key")
              .agg(F.count("*").alias("holders"), F.min("id").alias("id")).where("holders > 1").select("key"))
    shared = broadcast_if_small(materialize(shared))
    return firsts.select("id", F.explode("keys").alias("key")).join(shared, "key")


def near_copy_groups(docs: DataFrame, words: int = 4, percent: int = 80, lower: bool = True,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, n_shingles, component_id) for every document.

    Two documents link when their sets of distinct ``words``-word n-grams have a Jaccard similarity
    of at least ``percent`` / 100; candidates are found by sketches and confirmed on the whole sets. A
    pair of similarity 0.8 is missed with a probability of 5e-8, a more similar one less often.
    ``component_id`` is the smallest id that links reach, the document's own included. A text with
    fewer words is one n-gram; one without words, or a null text, has none and no links. Ids must be
    whole numbers. Rows that share an id come back once each and count as one document; a row without
    an id comes back unlinked. With ``lower``, A-Z are lower-cased first.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    summaries = materialize(_summaries(rows, words, lower))
    filled = summaries.where(F.col("id").isNotNull() & (F.col("size") > 0))
    # Texts with equal sets are one class; its first text stands for all.
    classes = materialize(filled.groupBy(*_CLASS).agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    later = broadcast_if_small(materialize(
        filled.join(classes.where("copies > 1"), list(_CLASS)).where(F.col("id") > F.col("first")).select("id").distinct()))
    firsts = filled.join(later, "id", "left_anti").dropDuplicates(["id", *_CLASS])
    groups = linked_groups(rows, _candidates(firsts), words, percent, lower)
    named = (classes.join(groups, F.col("first") == F.col("node"), "left")
             .select(*_CLASS, F.coalesce("component", "first").alias("component_id"))
             .where((F.col("copies") > 1) | F.col("component").isNotNull()))
    result = summaries.select("id", *_CLASS).join(named, list(_CLASS), "left")
    return result.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                         F.when(F.col("size") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id"))
                         .alias("component_id")).withColumn(
        "component_id", F.when(F.col(id_column).isNotNull(), F.col("component_id")))

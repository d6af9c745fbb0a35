"""Similarity join on word n-grams by a blocked sparse matrix product.

The incidence matrix has a row per document and a column per n-gram; its product with its own
transpose counts the n-grams that two documents share. Two size-derived bounds keep the work to
pairs that can pass:

* Two sets similar enough to link differ in few n-grams. If the columns are cut into more ranges
  than that, such a pair agrees wholly in several ranges. Only rows with an equal range form a
  block of the product; a document with too few such ranges is left out, and each of the others can
  do without some of its most common ones.
* Inside a block, overlap counts are accumulated by columns, and a pair is dropped unless its
  count reaches the least overlap that two sets of these sizes need (:mod:`lodestar.llm.set_links`).

Documents with equal sets form one class first, and a block returns labels instead of pairs, so
neither copies nor large groups of near copies are ever expanded into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestar.llm.id_sets import broadcast_if_small
from lodestar.llm.set_links import linked_groups
from lodestar.llm.text_batches import HASHED_BYTES, chunks, mix, ngram_sets
from lodestar.operators.relational import materialize

LEVEL_GROWTH = 1.5
_CLASS = ("size", "digest_a", "digest_b")


class SizeBounds:
    """What a Jaccard similarity of at least ``percent`` / 100 asks of two set sizes."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("percent must be from 50 to 100")
        self.percent = percent
        self._edges = [1]

    def levels(self, size: int) -> list[tuple[int, int, int]]:
        """(level, ranges, spare) at which a set of ``size`` meets sets as large or larger.

        A pair meets at the level of its larger set. There are more ranges than two sets of that
        level can differ in, and ``spare`` more, so that many of them agree.
        """
        while self._edges[-1] <= 100 * size // self.percent:
            self._edges.append(max(self._edges[-1] + 1, int(self._edges[-1] * LEVEL_GROWTH)))
        found = []
        for level in range(len(self._edges) - 1):
            low, high = self._edges[level], self._edges[level + 1] - 1
            if high >= size and low <= 100 * size // self.percent:
                differ = 2 * high * (100 - self.percent) // (100 + self.percent)
                spare = 2 + differ // 4
                if differ:
                    found.append((level, differ + spare, spare))
        return found


def range_keys(hashes: np.ndarray, bounds: SizeBounds) -> list[tuple[int, np.ndarray]]:
    """Keys of the column ranges of one set, given as sorted hashes, for each of its levels.

    Equal keys mean equal content of the same range. With them comes the least number of keys that
    the set shares with any partner. Empty ranges say little and are left out unless the set has
    so many that the ranges it shares with a partner might all be empty.
    """
    found = []
    mixed = mix(hashes)
    for level, ranges, spare in bounds.levels(len(hashes)):
        part = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums, filled = np.add.reduceat(mixed, starts), part[starts]
        least = spare - (ranges - len(filled))
        if least < 1:
            every = np.zeros(ranges, dtype=np.uint64)
            every[filled.astype(np.int64)] = sums
            sums, filled, least = every, np.arange(ranges, dtype=np.uint64), 1
        found.append((least, mix(sums + mix(filled + np.uint64((level + 1) << 32)))))
    return found


def _summaries(rows: DataFrame, words: int, percent: int, lower: bool) -> DataFrame:
    """For each text and each of its levels: size and digest of its set, and its range keys.

    A text always has a row with level 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = SizeBounds(percent)
        for batch in chunks(batches, limit=HASHED_BYTES):
            found, places = [], []
            for place, own in enumerate(ngram_sets(batch, words, lower)):
                digests = own.sum(dtype=np.uint64).view(np.int64), mix(own).sum(dtype=np.uint64).view(np.int64)
                levels = range_keys(own, bounds) if len(own) else []
                for level, (least, keys) in enumerate(levels or [(1, np.zeros(0, np.uint64))]):
                    places.append(place)
                    found.append((len(own), *digests, level, least, keys.view(np.int64)))
            *numbers, keys = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(places)), *[pa.array(column, pa.int64()) for column in numbers],
                 pa.array(keys, pa.list_(pa.int64()))], ["id", *_CLASS, "level", "least", "keys"])

    return rows.mapInArrow(run, "id long, size long, digest_a long, digest_b long, level long, least long, "
                                "keys array<long>")


def _candidates(rows: DataFrame, summaries: DataFrame, classes: DataFrame, words: int, percent: int,
                lower: bool) -> DataFrame:
    """(id, key): the range keys that texts share with enough others to link to one.

    Most range keys are found in one document only. All keys together take more room than the texts,
    so they go straight from the texts to where they are counted; only those of documents that
    share enough of them are stored and move again.
    """
    copied = broadcast_if_small(materialize(
        summaries.join(classes.where("copies > 1"), list(_CLASS)).where(F.col("id") > F.col("first")).select("id")))
    texts = rows.where("id is not null").join(copied, "id", "left_anti")
    alone = (_summaries(texts, words, percent, lower).select("id", "level", F.explode("keys").alias("key"))
             .groupBy("key").agg(F.count("*").alias("count"), F.min("id").alias("id"), F.min("level").alias("level"))
             .where("count = 1").groupBy("id", "level").agg(F.count("*").alias("alone")))
    open_levels = broadcast_if_small(materialize(
        summaries.join(copied, "id", "left_anti").join(alone, ["id", "level"], "left")
        .where(F.col("n_keys") - F.coalesce("alone", F.lit(0)) >= F.col("least")).select("id", "level").distinct()))
    shared = materialize(_summaries(texts.join(open_levels, "id", "left_semi"), words, percent, lower)
                         .join(open_levels, ["id", "level"]).select("id", "level", "least", "keys"))
    entries = shared.select("id", "level", "least", F.explode("keys").alias("key"))
    counts = entries.groupBy("key").agg(F.count("*").alias("count")).where("count > 1")
    # A pair shares at least ``least`` keys. In one order for all, the rarest first, the first of these
    # has ``least - 1`` others behind it in both documents, so both can leave out as many.
    own = Window.partitionBy("id", "level")
    members = materialize(
        entries.join(counts, "key")
        .select("id", "key", "least", F.count("*").over(own).alias("shared"),
                F.row_number().over(own.orderBy("count", "key")).alias("rank"))
        .where(F.col("rank") <= F.col("shared") - F.col("least") + 1)
        .select("id", "key"))
    return members.join(members.groupBy("key").count().where("count > 1").select("key"), "key")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, lower: bool = True,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, n_shingles, component_id) for every document.

    Two documents link when their sets of distinct ``words``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id that links reach,
    the document's own included. A text with fewer words is one n-gram; one without words, or a
    null text, has no n-gram and no links. Ids must be whole numbers. Rows that share an id come
    back once each and count as one document; a row without an id comes back unlinked. With
    ``lower``, A-Z are lower-cased first.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).cast("string").alias("text"))
    summaries = materialize(_summaries(rows, words, percent, lower).select(
        "id", *_CLASS, "level", "least", F.size("keys").alias("n_keys")))
    filled = summaries.where(F.col("id").isNotNull() & (F.col("size") > 0))
    classes = materialize(filled.where("level = 0").groupBy(*_CLASS).agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    groups = linked_groups(rows, _candidates(rows, filled, classes, words, percent, lower), words, percent, lower)
    # Every class of copies, and every document that links reach, gets its component's smallest id.
    named = (classes.join(groups, F.col("first") == F.col("node"), "left")
             .select(*_CLASS, F.coalesce("component", "first").alias("component_id"))
             .where((F.col("copies") > 1) | F.col("component").isNotNull()))
    result = summaries.where("level = 0").select("id", *_CLASS).join(named, list(_CLASS), "left")
    return result.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                         F.when(F.col("id").isNotNull() & (F.col("size") > 0),
                                F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, without those that reach a smaller id by links.

    Of rows that agree in id and text, one stays. Otherwise, rows without words all stay, and so do
    all rows without an id.
    """
    groups = materialize(similar_groups(docs, words, percent, id_column=id_column, text_column=text_column))
    later = materialize(groups.where(F.col("component_id") < F.col(id_column))
                        .select(F.col(id_column).alias("_later_id")).distinct())
    kept = docs.join(broadcast_if_small(later), docs[id_column] == later["_later_id"], "left_anti")
    repeated = materialize(groups.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("_repeated_id"))
                           .count().where("count > 1").select("_repeated_id"))
    if repeated.isEmpty():
        return kept
    # Only rows whose id repeats are shuffled.
    again = kept[id_column] == repeated["_repeated_id"]
    return (kept.join(broadcast_if_small(repeated), again, "left_anti")
            .unionByName(kept.join(broadcast_if_small(repeated), again, "left_semi")
                         .dropDuplicates([id_column, text_column])))

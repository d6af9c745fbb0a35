"""Exact groups of similar sets among candidates that share a key.

Candidate keys may be held by very many sets, so comparing all holders of a key is the last resort.
First each key's holders are compared with one of them, the one whose keys are the most common:
near copies of one text mostly hang together by it. What is linked so far needs no comparison. Only
where a key still joins sets of different groups are these multiplied with each other, in tiles of
bounded size. No link between two groups is lost, since every two holders of a key are either in one
group already or compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.id_sets import broadcast_if_small
from lodestar.llm.text_batches import HASHED_BYTES, chunks, ngram_sets
from lodestar.operators.relational import materialize

BLOCK_ROWS = 512
LIGHT_COLUMN = 24


def least_overlap(total: np.ndarray, percent: int) -> np.ndarray:
    """The least intersection of two sets with ``total`` elements together and this similarity."""
    return -(-percent * total // (100 + percent))


def hashed_sets(rows: DataFrame, words: int, lower: bool) -> DataFrame:
    """(id, ngrams): the sorted n-gram hashes of each text as 64-bit numbers in one binary value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=HASHED_BYTES):
            sets = [s.tobytes() for s in ngram_sets(batch, words, lower)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())],
                                             ["id", "ngrams"])

    return rows.mapInArrow(run, "id long, ngrams binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets: the block's incidence matrix times itself.

    Columns with few rows add their pairs one by one; the others are multiplied in dense slices.
    """
    count = len(sets)
    total = np.zeros((count, count))
    rows = np.repeat(np.arange(count), [len(s) for s in sets])
    columns = np.concatenate(sets)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    starts = np.flatnonzero(np.append(True, columns[1:] != columns[:-1]))
    heights = np.diff(np.append(starts, len(columns)))
    height = np.repeat(heights, heights)
    light = (height > 1) & (height <= LIGHT_COLUMN)
    own, column = rows[light], columns[light]
    for step in range(1, LIGHT_COLUMN):
        same = np.flatnonzero(column[step:] == column[:-step])
        if not len(same):
            break
        total += np.bincount(own[same] * count + own[same + step],
                             minlength=count * count).reshape(count, count)
    heavy = np.flatnonzero(heights > LIGHT_COLUMN)
    for at in range(0, len(heavy), 2048):
        part = heavy[at:at + 2048]
        dense = np.zeros((count, len(part)), dtype=np.float32)
        index = np.concatenate([np.arange(starts[c], starts[c] + heights[c]) for c in part])
        dense[rows[index], np.repeat(np.arange(len(part)), heights[part])] = 1
        total += np.triu(dense @ dense.T, 1)
    return total + total.T


def link_labels(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of a block's documents the smallest id that its links inside the block reach."""
    sizes = np.array([len(s) for s in sets])
    linked = overlaps(sets) >= least_overlap(sizes[:, None] + sizes[None, :], percent)
    np.fill_diagonal(linked, True)
    labels = ids
    while True:
        lower = np.where(linked, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def _rows_of_blocks(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and sets of each block; the rows of a block follow each other."""
    block, ids, sets = None, [], []
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in names]
        for place, number, ngrams in zip(zip(*columns, strict=True), batch.column("id").to_pylist(),
                                         batch.column("ngrams"), strict=True):
            if place != block:
                if len(ids) > 1:
                    yield np.array(ids), sets
                block, ids, sets = place, [], []
            ids.append(number)
            sets.append(np.frombuffer(ngrams.as_py(), dtype=np.uint64))
    if len(ids) > 1:
        yield np.array(ids), sets


def _link_batch(ids: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low)], ["id", "low"])


def _links_to_centres(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, low) links between the holders of each key and its most connected one."""
    counts = members.groupBy("key").agg(F.count("*").alias("holders"))
    common = members.join(counts, "key").groupBy("id").agg(F.sum("holders").alias("common"))
    centres = (members.join(common, "id").groupBy("key")
               .agg(F.max_by("id", F.struct("common", -F.col("id"))).alias("centre")))
    pairs = materialize(members.join(centres, "key").where(F.col("id") != F.col("centre"))
                        .select("id", "centre").distinct())
    # A centre with many partners is sent to several tasks, with some of the partners each.
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    rows = pairs.join(parts, "centre").select(
        "centre", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(1).alias("place"), "id")
    rows = rows.union(rows.select("centre", "part", F.lit(0), "centre").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own in _rows_of_blocks(batches, ["centre", "part"]):
            sizes = np.array([len(s) for s in own])
            shared = np.isin(np.concatenate(own[1:]), own[0], assume_unique=False)
            overlap = np.add.reduceat(shared.astype(np.int64), np.append(0, np.cumsum(sizes[1:-1])))
            linked = ids[1:][overlap >= least_overlap(sizes[1:] + sizes[0], percent)]
            yield _link_batch(linked, np.full(len(linked), ids[0]))

    return (rows.join(sets, "id").repartition("centre", "part").sortWithinPartitions("centre", "part", "place")
            .select("centre", "part", "id", "ngrams").mapInArrow(run, "id long, low long"))


def _open_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, block, settled, n_settled, n_open) where keys still join different groups.

    Holders that hang together by such keys form a block, so that a pair that shares several keys is
    compared once; but if that is more work than a block for each key, each key is a block. The
    largest group of a block is settled: its members needn't be compared with each other.
    """
    named = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "key", F.coalesce("component", "id").alias("group"))
    mixed = named.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                     F.count("*").alias("holders")).where("low < high")
    named = materialize(named.join(mixed.select("key", "holders"), "key"))
    hung = connected_components(named.join(named.groupBy("key").agg(F.min("id").alias("low")), "key").select("id", "low"))
    tiles = F.ceil(F.col("holders") / BLOCK_ROWS) * F.col("holders")
    work = (named.groupBy("key").agg(F.min("id").alias("node"), F.max("holders").alias("holders")).join(hung, "node")
            .groupBy("component").agg(F.sum(tiles).alias("apart")))
    sizes = hung.groupBy("component").agg(F.count("*").alias("holders")).join(work, "component")
    hung = hung.join(sizes.select("component", (tiles <= F.col("apart")).alias("together")), "component")
    rows = materialize(named.join(hung, F.col("id") == F.col("node")).select(
        "id", "group", "together", F.when(F.col("together"), F.col("component")).otherwise(F.col("key")).alias("block"))
        .distinct())
    names = ["together", "block"]
    shares = rows.groupBy(*names, "group").agg(F.count("*").alias("size"))
    largest = shares.groupBy(*names).agg(F.max_by("group", F.struct("size", "group")).alias("largest"),
                                         F.max("size").alias("n_settled"), F.sum("size").alias("all"))
    return rows.join(largest, names).select(
        "id", *names, (F.col("group") == F.col("largest")).alias("settled"), "n_settled",
        (F.col("all") - F.col("n_settled")).alias("n_open"))


def _links_in_tiles(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, low) links of the sets that aren't settled, with each other and with the settled ones."""
    open_parts = F.ceil(F.col("n_open") / BLOCK_ROWS).cast("int")
    settled_parts = F.ceil(F.col("n_settled") / BLOCK_ROWS).cast("int")
    own = F.when(F.col("settled"), open_parts + F.pmod(F.xxhash64("id"), settled_parts)).otherwise(
        F.pmod(F.xxhash64("id"), open_parts)).cast("int")
    last = F.when(F.col("settled"), open_parts).otherwise(open_parts + settled_parts) - 1
    names = ["together", "block", "row", "column"]
    tiles = (blocks.select("id", "together", "block", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
             .select("id", "together", "block", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own_sets in _rows_of_blocks(batches, names):
            labels = link_labels(ids, own_sets, percent)
            yield _link_batch(ids[labels != ids], labels[labels != ids])

    return (tiles.join(sets, "id").repartition(*names).sortWithinPartitions(*names)
            .select(*names, "id", "ngrams").mapInArrow(run, "id long, low long"))


def linked_groups(rows: DataFrame, members: DataFrame, words: int, percent: int, lower: bool = True) -> DataFrame:
    """Return (node, component) for every text that links to another one that shares a key with it.

    ``rows`` (id, text) has the texts, ``members`` (id, key) the candidate keys; both ids are whole
    numbers. Two texts link when their sets of ``words``-word n-grams have a Jaccard similarity of at
    least ``percent`` / 100. ``component`` is the smallest id that links reach.
    """
    members = materialize(members)
    wanted = broadcast_if_small(materialize(members.select("id").distinct()))
    sets = hashed_sets(rows.join(wanted, "id", "left_semi"), words, lower).dropDuplicates(["id"])
    links = materialize(_links_to_centres(members, sets, percent))
    blocks = materialize(_open_blocks(members, connected_components(links)))
    if blocks.isEmpty():
        return connected_components(links)
    needed = broadcast_if_small(materialize(blocks.select("id").distinct()))
    sets = hashed_sets(rows.join(needed, "id", "left_semi"), words, lower).dropDuplicates(["id"])
    return connected_components(links.union(_links_in_tiles(blocks, sets, percent)))

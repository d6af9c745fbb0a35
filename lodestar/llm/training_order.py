"""Token sequences in a shuffled training order, as binary shards for sequential reads.

The token ids of all documents form one stream, in the order of document ids, with an end token
behind each document; the stream is cut into sequences of equal length. A keyed Feistel permutation,
walked along its cycles until it lands inside the range, gives every sequence its slot in the
training order. Slots are stored in ranges: shard k holds the slots from ``k * per_shard`` on.

Each record of a shard is ``length`` little-endian unsigned 16-bit ids and a newline, so slot s of
its shard begins at byte ``(s % per_shard) * (2 * length + 1)``, and a reader can resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestar.llm.byte_bpe import shared_vocabulary
from lodestar.llm.id_sets import MOST_BROADCAST, broadcast_if_small
from lodestar.llm.text_batches import chunks, mix
from lodestar.operators.relational import materialize
from lodestar.session import fresh_path

ROUNDS = 4


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slots of the given numbers: a permutation of 0 .. count - 1 chosen by ``key``."""
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(ROUNDS + 1))
    slots = numbers.astype(np.uint64)
    outside = np.arange(len(slots))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        slots[outside] = (left << half) | right
        outside = outside[slots[outside] >= np.uint64(count)]
    return slots.astype(np.int64)


def slot_column(numbers: Column, count: int, key: int) -> Column:
    """:func:`permute` for a column of sequence numbers."""
    @F.pandas_udf("long")
    def slots(values: pd.Series) -> pd.Series:
        return pd.Series(permute(values.to_numpy(), count, key))

    return slots(numbers)


def stream_offsets(counts: DataFrame, parts: int) -> DataFrame:
    """(id, key, size, offset, copy): where each document begins in the stream ordered by id and key.

    ``copy`` numbers the rows that agree in both. Sums are taken inside ranges of ids and then over the few ranges, never over all rows at once.
    """
    ranged = materialize(counts.repartitionByRange(parts, "id", "key").withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("part").agg(F.sum("size").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("id", "key").rowsBetween(Window.unboundedPreceding, -1)
    copies = Window.partitionBy("part", "id", "key").orderBy("size")
    return (ranged.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .withColumn("copy", F.row_number().over(copies)).join(F.broadcast(totals), "part")
            .select("id", "key", "size", (F.col("base") + F.col("inside")).alias("offset"), "copy"))


def _token_counts(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_vocabulary(tokenizer_json)
        for batch in chunks(batches):
            counts = bpe.count(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(counts + 1, pa.int64())], ["id", "key", "size"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, key long, size long")


def _one_of_each(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows, with one for all copies of a repeated row; only texts of repeated rows are shuffled."""
    if repeated.isEmpty():
        return rows
    repeated = broadcast_if_small(repeated)
    return (rows.join(repeated, ["id", "key"], "left_anti")
            .unionByName(rows.join(repeated, ["id", "key"], "left_semi").dropDuplicates(["id", "key"])))


def _pieces(rows: DataFrame, tokenizer_json: str, end_id: int, length: int, count: int, key: int,
            per_shard: int) -> DataFrame:
    """Each document's ids, cut where sequences begin: (shard, slot, at, ids as bytes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_vocabulary(tokenizer_json)
        for batch in chunks(batches):
            ids, bounds = bpe.encode(batch.column("text"))
            offsets = batch.column("offset").to_numpy()
            sequences, places, found = [], [], []
            for first, last, offset in zip(bounds[:-1], bounds[1:], offsets, strict=True):
                own = np.append(ids[first:last], end_id).astype("<u2")
                cuts = np.arange(-(offset % length), len(own), length)
                starts = np.maximum(cuts, 0)
                sequences.append((offset + starts) // length)
                places.append((offset + starts) % length)
                found += [own[max(a, 0):a + length].tobytes() for a in cuts.tolist()]
            slots = permute(np.concatenate(sequences), count, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array((slots // per_shard).astype(np.int32)), pa.array(slots),
                 pa.array(np.concatenate(places).astype(np.int32)), pa.array(found, pa.binary())],
                ["shard", "slot", "at", "ids"])

    return rows.mapInArrow(run, "shard int, slot long, at int, ids binary")


def _records(pieces: DataFrame, end_id: int, length: int) -> DataFrame:
    """Join the sorted pieces of each slot; end tokens fill up the stream's last sequence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = np.full(length, end_id, dtype="<u2").tobytes()
        slot, parts = None, []
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("slot").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own != slot and parts:
                    done.append((b"".join(parts) + filler)[:2 * length])
                    parts = []
                slot = own
                parts.append(ids)
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["record"])
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([(b"".join(parts) + filler)[:2 * length]], pa.binary())],
                                             ["record"])

    return pieces.select("slot", "ids").mapInArrow(run, "record binary")


def write_training_order(docs: DataFrame, tokenizer_json: str, end_token: str = "<|endoftext|>", key: int = 0,
                         length: int = 1024, per_shard: int = 16_384, path: str | None = None,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write all sequences as shards to ``path`` and return where each document begins.

    Returns (id, n_tokens, sequence, slot, shard, byte, path): the document's tokens with its end
    token, the number of its first sequence, that sequence's slot and shard, and the byte in the
    shard's file where the document begins. The files are named ``part-<shard>-...``. The key alone
    sets the order, so a rerun writes the same bytes. Ids must be whole numbers or strings. Rows that
    share an id are documents of their own, in the order of a hash of their texts; repeated rows are
    written and come back once each. Rows without an id are left out, as they have no place in the
    stream, and a null text gives its end token only. Without documents no record is written. By default ``path`` is a new folder
    under the shared checkpoint folder.
    """
    spark = docs.sparkSession
    path = path or fresh_path(spark, "training_order")
    vocabulary = shared_vocabulary(tokenizer_json)
    end_id = vocabulary.special_id(end_token)
    if vocabulary.size > 1 << 16:
        raise ValueError("ids of this vocabulary don't fit into 16 bits")
    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored first, because splitting rows into ranges reads them twice.
    counts = materialize(_token_counts(rows, tokenizer_json))
    offsets = materialize(stream_offsets(counts, parts))
    documents, total = offsets.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    count = -(-total // length)
    shards = max(1, -(-count // per_shard))
    places = offsets.select("id", "key", "offset")
    texts = _one_of_each(rows, offsets.where("copy = 2").select("id", "key"))
    pieces = _pieces(texts.join(F.broadcast(places) if documents <= MOST_BROADCAST else places, ["id", "key"]),
                     tokenizer_json, end_id, length, count, key, per_shard)
    ordered = pieces.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot", "at")
    _records(ordered, end_id, length).select(F.col("record").cast("string")).write.text(path)
    sequence = F.floor(F.col("offset") / length)
    slot = slot_column(F.col("sequence"), count, key)
    return (offsets.select("id", "size", "offset", sequence.alias("sequence")).withColumn("slot", slot)
            .select(F.col("id").alias(id_column), F.col("size").alias("n_tokens"), "sequence", "slot",
                    F.floor(F.col("slot") / per_shard).alias("shard"),
                    (F.col("slot") % per_shard * (2 * length + 1) + F.col("offset") % length * 2).alias("byte"),
                    F.lit(path).alias("path")))

"""Removal of passages that repeat, within one text or across texts.

Rabin-Karp hashes of every window of ``length`` words are counted in Spark. Every occurrence of a
repeated window but the first is cut out, and overlapping windows merge into maximal intervals.

To move less data, a window's hash is only sent out if the window can have a twin: each window is
marked by the smallest hash among its short sub-windows, equal windows have equal marks, and
neighbouring windows mostly share theirs. A mark found in a single document proves that no other
document has any of its windows. Both rounds report back to the documents by aggregates, so a
passage found in very many documents never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.id_sets import broadcast_if_small
from lodestar.llm.text_batches import RangeHasher, Words, chunks, hash_words, long_lists, text_bytes
from lodestar.operators.relational import materialize

MARK_WORDS = 6
_RESULT = ("id {id}, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string")


def window_marks(words: Words, length: int) -> list[np.ndarray]:
    """For each text the mark of every window: the smallest hash of its sub-windows."""
    part = min(MARK_WORDS, length)
    hashes = words.hashes
    marks = np.zeros(0, dtype=np.uint64)
    if len(hashes) >= length:
        starts = np.arange(len(hashes) - part + 1)
        marks = RangeHasher(hashes, "word")(starts, starts + part)
        span = length - part + 1
        width = 1
        while width < span:
            step = min(width, span - width)
            marks = np.minimum(marks[:-step], marks[step:])
            width += step
    return [marks[first:max(first, last - length + 1)]
            for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def _chunk_words(batch: pa.RecordBatch) -> Words:
    return hash_words(*text_bytes(batch.column("text")))


def _marks(rows: DataFrame, length: int) -> DataFrame:
    """Each text's distinct marks, and how many must be its own for it to be free of repeats.

    That number can't be reached if a window repeats inside the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = _chunk_words(batch)
            marks = [np.unique(own) for own in window_marks(words, length)]
            hashes, ends = words.windows(length)
            needed = [len(own) + (len(np.unique(hashes[a:b])) < b - a)
                      for own, a, b in zip(marks, ends[:-1], ends[1:], strict=True)]
            bounds = np.append(0, np.cumsum([len(own) for own in marks]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(needed, pa.int64()), long_lists(np.concatenate(marks), bounds)],
                ["id", "needed", "marks"])

    return rows.mapInArrow(run, f"id {_id_type(rows)}, needed long, marks array<long>")


def _id_type(rows: DataFrame) -> str:
    return rows.schema["id"].dataType.simpleString()


def _unsure(words: Words, batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashes of its windows, and which of them may have twins elsewhere."""
    hashes, bounds = words.windows(length)
    flat = batch.column("alone").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    sizes = batch.column("alone").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    for i, marks in enumerate(window_marks(words, length)):
        alone = flat[ends[i] - sizes[i]:ends[i]]
        yield hashes[bounds[i]:bounds[i + 1]], ~np.isin(marks, alone)


def _window_hashes(rows: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = [np.unique(hashes[unsure])
                     for hashes, unsure in _unsure(_chunk_words(batch), batch, length)]
            bounds = np.append(0, np.cumsum([len(own) for own in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), long_lists(np.concatenate(found), bounds)], ["id", "windows"])

    return rows.mapInArrow(run, f"id {_id_type(rows)}, windows array<long>")


def intervals(repeated: np.ndarray, length: int) -> np.ndarray:
    """Merge windows, given by a flag for each start, into maximal [start, end) intervals."""
    starts = np.flatnonzero(repeated)
    if not len(starts):
        return np.zeros((0, 2), dtype=np.int64)
    gap = np.flatnonzero(np.diff(starts) > length)
    return np.column_stack([starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + length])


def _cut(rows: DataFrame, length: int) -> DataFrame:
    """Cut each text; ``firsts`` holds the unsure windows whose first occurrence is in this text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            firsts = batch.column("firsts").to_pylist()
            texts, spans, counts = batch.column("text").to_pylist(), [], []
            for i, (hashes, unsure) in enumerate(_unsure(_chunk_words(batch), batch, length)):
                repeated = np.ones(len(hashes), dtype=bool)
                repeated[np.unique(hashes, return_index=True)[1]] = False
                own = np.array(firsts[i] or [], dtype=np.int64).view(np.uint64)
                repeated |= unsure & ~np.isin(hashes, own)
                spans.append(intervals(repeated, length))
                words = (texts[i] or "").encode().split()
                keep = []
                at = 0
                for start, end in spans[-1].tolist():
                    keep += words[at:start]
                    at = end
                keep += words[at:]
                texts[i] = b" ".join(keep).decode()
                counts.append((len(words), len(words) - len(keep)))
            yield _result(batch.column("id"), counts, spans, texts)

    return rows.mapInArrow(run, _RESULT.format(id=_id_type(rows)))


def _untouched(rows: DataFrame) -> DataFrame:
    """Texts without a repeated window, in the form of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            none = np.zeros((0, 2), dtype=np.int64)
            yield _result(batch.column("id"), [(len(own), 0) for own in words], [none] * len(words),
                          [b" ".join(own).decode() for own in words])

    return rows.mapInArrow(run, _RESULT.format(id=_id_type(rows)))


def _result(ids: pa.Array, counts: list[tuple[int, int]], spans: list[np.ndarray],
            texts: list[str]) -> pa.RecordBatch:
    flat = np.concatenate(spans).astype(np.int32)
    bounds = np.append(0, np.cumsum([len(own) for own in spans])).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["start", "end"])
    n_words, n_removed = zip(*counts, strict=True)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
         pa.ListArray.from_arrays(pa.array(bounds), pairs), pa.array(texts, pa.string())],
        ["id", "n_words", "n_removed", "removed", "text"])


def remove_repeated_passages(docs: DataFrame, length: int = 20, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Return (id, n_words, n_removed, removed, text): each text without repeated passages.

    A word goes if a window of ``length`` words over it also starts earlier: in a document with a
    smaller id, or further ahead in the same one. Windows are judged on the input. ``removed`` has
    the cut word ranges; ``text`` has the other words, joined by single spaces. A null text counts
    as empty. Ids should be unique: rows that share one all come back, and what they share with
    each other stays. Rows without an id come back uncut.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    known = rows.where(F.col("id").isNotNull())
    marks = _marks(known, length).select("id", "needed", F.explode("marks").alias("mark"))
    alone = (marks.groupBy("mark").agg(F.min("id").alias("id"), F.max("id").alias("last"),
                                       F.max("needed").alias("needed"))
             .where(F.col("id") == F.col("last"))
             .groupBy("id").agg(F.max("needed").alias("needed"), F.collect_list("mark").alias("alone")))
    clean = F.size("alone") == F.col("needed")
    alone = materialize(alone.select("id", clean.alias("clean"), F.when(~clean, F.col("alone")).alias("alone")))
    settled = broadcast_if_small(alone.where("clean").select("id"))
    open_rows = (known.join(settled, "id", "left_anti")
                 .join(alone.where("not clean").select("id", "alone"), "id", "left"))
    # Not stored: within one plan, Spark shuffles the texts once for this step and the last.
    firsts = (_window_hashes(open_rows, length).select("id", F.explode("windows").alias("window"))
              .groupBy("window").agg(F.min("id").alias("id"))
              .groupBy("id").agg(F.collect_list("window").alias("firsts")))
    result = (_cut(open_rows.join(firsts, "id", "left"), length)
              .union(_untouched(known.join(settled, "id", "left_semi")))
              .union(_untouched(rows.where(F.col("id").isNull()))))
    return result.withColumnsRenamed({"id": id_column, "text": text_column})

"""How much the wording of each source differs from the others in its language.

Words are counted through sorted pointers. A slice of texts lies in one Arrow buffer; every word
start in it is a pointer, and the pointers are put in the order of the words that they point at by
a multikey quicksort that takes eight bytes at a time: only runs that agree so far are looked at
further. Equal words then form runs, whose length is the word's count and whose changes of text are
its document frequency. Spark adds up the counts of all slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.text_batches import LOWER_ASCII, chunks, run_bounds, text_bytes
from lodestar.operators.relational import materialize

SLICE_BYTES = 4 << 20
SCALE = 1_000_000_000
SMOOTHING = 5
MOST_GROUPS = 100_000
_DEEPEST = 64
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_KEEP = np.array([0, *(((1 << 8 * n) - 1) << 8 * (8 - n) for n in range(1, 9))], dtype=np.uint64)


def _next_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes of each word from ``depth`` on as a number; zeros follow the word's end."""
    whole = data[(starts + depth)[:, None] + np.arange(8)].view(">u8").ravel().astype(np.uint64)
    return whole & _KEEP[np.clip(lengths - depth, 0, 8)]


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pointers by the words they point at, and a flag where another word begins.

    Equal words keep their order. ``data`` needs 8 bytes beyond the last word. What still agrees
    after ``_DEEPEST`` bytes is compared whole.
    """
    keys = _next_bytes(data, starts, lengths, 0)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    for depth in range(8, _DEEPEST + 1, 8):
        run = np.cumsum(new)
        size = np.bincount(run)
        longer = np.bincount(run, weights=lengths[order] > depth) > 0
        open_ = np.flatnonzero((longer & (size > 1))[run])
        if not len(open_):
            break
        own, words = run[open_], order[open_]
        if depth < _DEEPEST:
            keys = _next_bytes(data, starts[words], lengths[words], depth)
        else:
            rest = np.array([data[a:a + n].tobytes() for a, n in zip(starts[words], lengths[words], strict=True)],
                            dtype=object)
            keys = np.unique(rest, return_inverse=True)[1]
        inner = np.lexsort((keys, own))
        order[open_] = words[inner]
        keys = keys[inner]
        new[open_[1:]] |= (keys[1:] != keys[:-1]) & (own[1:] == own[:-1])
    return order, new


def _count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, source, term, docs, count) of a slice; each group also has a row without a term."""
    table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    names = [table[name].combine_chunks() for name in ("lang", "source")]
    changes = [pc.not_equal(name[1:], name[:-1]).to_numpy(zero_copy_only=False) for name in names]
    first_row = np.flatnonzero(np.append(True, changes[0] | changes[1]))
    data, offsets = text_bytes(table["text"].combine_chunks())
    data = LOWER_ASCII[data]
    starts, ends = run_bounds(_IS_LETTER[data], offsets)
    lengths = ends - starts
    doc = np.searchsorted(offsets, starts, side="right") - 1
    order, new_term = sort_pointers(np.append(data, np.zeros(_DEEPEST + 8, np.uint8)), starts, lengths)
    doc = doc[order]
    group = np.searchsorted(first_row, doc, side="right") - 1
    # Texts are sorted by group, so the groups of a term follow each other, and so do its texts.
    cell = np.flatnonzero(new_term | np.append(True, group[1:] != group[:-1])[:len(group)])
    new_doc = new_term | np.append(True, doc[1:] != doc[:-1])[:len(doc)]
    counts = np.diff(np.append(cell, len(order)))
    docs = np.add.reduceat(new_doc.astype(np.int64), cell) if len(cell) else np.zeros(0, np.int64)
    words = order[cell]
    bounds = np.append(0, np.cumsum(lengths[words]))
    place = np.arange(bounds[-1]) + np.repeat(starts[words] - bounds[:-1], lengths[words])
    terms = pa.Array.from_buffers(pa.large_string(), len(words), [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[place])]).cast(pa.string())
    zeros = np.zeros(len(first_row), np.int64)
    place = pa.array(np.append(first_row[group[cell]], first_row))
    return pa.RecordBatch.from_arrays(
        [*(name.take(place) for name in names), pa.concat_arrays([terms, pa.nulls(len(first_row), pa.string())]),
         pa.array(np.append(docs, zeros)), pa.array(np.append(counts, zeros))],
        ["lang", "source", "term", "docs", "count"])


def term_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                source_column: str = "source") -> DataFrame:
    """Return (lang, source, term, docs, count) over all texts.

    A term is a run of letters (A-Z lower-cased) and characters beyond ASCII. Each group of language
    and source has one more row with a null term, so groups without terms are there too. Null
    texts, languages and sources count as ''.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=SLICE_BYTES):
            yield _count_slice(batch)

    rows = docs.select(*[F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for name, column in
                         (("lang", lang_column), ("source", source_column), ("text", text_column))])
    cells = rows.mapInArrow(run, "lang string, source string, term string, docs long, count long")
    return cells.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))


def _share(count: Column, total: Column) -> Column:
    """Smoothed share of a term in ``total`` words, scaled and rounded down: exact, from 1 up."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", part, (total + SMOOTHING * F.col("terms")).cast("decimal(20,0)")) + 1


def _pair_sums(rows: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed differences of every two places of the ``shares`` arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        names: dict[str, list[str]] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                place = np.flatnonzero(langs == lang)
                own = batch.take(pa.array(place))
                names.setdefault(lang, own.column("sources")[0].as_py())
                shares = own.column("shares").flatten().to_numpy().reshape(len(place), -1)
                total = np.array([np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(shares.shape[1])])
                sums[lang] = sums[lang] + total if lang in sums else total
        for lang, total in sums.items():
            for i, source in enumerate(names[lang]):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(total), "source": [source] * len(total),
                                                  "item": names[lang], "value": total[i]})

    parts = rows.mapInArrow(run, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Return (lang, source, part, item, value, rank): how sources differ in their words.

    A language's vocabulary is its terms in at least ``least_docs`` of its documents. Every group
    of language and source gives each of these terms a smoothed share of its words, in billionths.
    Part ``pair`` compares a source with each other source of the language by the sum of the
    differences over the vocabulary, 0 if that is empty. Part ``term`` lists the ``top_terms`` terms
    that a source uses more than its language does, with the difference. Ranks count from 1 by
    falling value, then rising item. A null language or source counts as '', a null text as empty;
    an empty table gives no rows. Repeated rows count as often as they are there.
    """
    cells = materialize(term_counts(docs, text_column, lang_column, source_column))
    groups = materialize(cells.where("term is null").select("lang", "source"))
    # What is known of the groups goes to every task while they are few, so that no language is one task.
    everywhere = F.broadcast if groups.count() <= MOST_GROUPS else lambda table: table
    vocabulary = (cells.where("term is not null").groupBy("lang", "term")
                  .agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
                  .where(F.col("docs") >= least_docs).drop("docs"))
    kept = materialize(cells.join(vocabulary, ["lang", "term"]).select("lang", "source", "term", "count", "lang_count"))
    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    # The groups of a language, in order, with their word totals: a row per language.
    known = (groups.join(totals, ["lang", "source"], "left")
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct(
                 "source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups"))
             .join(everywhere(sizes), "lang"))
    by_term = (kept.groupBy("lang", "term")
               .agg(F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts")).join(everywhere(known), "lang"))
    shares = by_term.select("lang", F.col("groups.source").alias("sources"), F.transform(
        "groups", lambda g: _share(F.coalesce(F.col("counts")[g["source"]], F.lit(0)), g["total"])).alias("shares"))
    pairs = (groups.join(groups.withColumnRenamed("source", "item"), "lang").where(F.col("source") != F.col("item"))
             .join(_pair_sums(shares), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    terms = (kept.join(everywhere(totals), ["lang", "source"]).join(everywhere(sizes), "lang")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (_share(F.col("count"), F.col("total")) - _share(F.col("lang_count"), F.col("lang_total"))).alias("value"))
             .where("value > 0"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))

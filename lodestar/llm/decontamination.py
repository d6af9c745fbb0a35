"""Removal of benchmark passages from training text, with DataFrame functions only.

Windows of ``length`` normalised words of all test items form a hash set that is broadcast to the
executors; every window of every document is looked up in it where the text is read. A hash hit
counts only if the words are equal too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.id_sets import broadcast_if_small
from lodestar.operators.relational import materialize

MOST_BROADCAST = 1_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised_words(text: Column) -> Column:
    """Words of a text after lower-casing A-Z: runs of digits, a-z and characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _window_count(words: Column, length: int | Column) -> Column:
    return F.greatest(F.size(words) - length + 1, F.lit(0))


def _window_hashes(words: Column, width: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(_window_count(words, width), F.lit(1)))
    return (F.when(F.size(words) >= width, F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, width))))
            .otherwise(F.array().cast("array<bigint>")))


def item_windows(items: DataFrame, length: int, item_column: str = "item_id",
                 text_column: str = "text") -> DataFrame:
    """(hash, words, items): every distinct window and the ids of the items that hold it.

    An item with fewer words is one window; one without words has none.
    """
    words = items.select(F.col(item_column).cast("string").alias("item"),
                         normalised_words(F.col(text_column)).alias("all")).where(F.size("all") > 0)
    width = F.least(F.size("all"), F.lit(length))
    return (words.select("item", "all", width.alias("width"),
                         F.explode(F.sequence(F.lit(1), F.size("all") - width + 1)).alias("at"))
            .select("item", F.slice("all", F.col("at"), F.col("width")).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .select(F.xxhash64("words").alias("hash"), "words", "items"))


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id",
                   item_text_column: str = "text", most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Return (id, n_words, n_hit, spans, items) for every document.

    ``spans`` holds the word ranges [start, end) where a window of an item occurs, ``n_hit`` the
    number of words in them, ``items`` the sorted ids (as strings) of those items. A null text has
    no words. Rows that share an id come back as one row with the hits of all and the largest word
    count. Windows beyond ``most_broadcast`` are looked up in several passes over the documents,
    so that the broadcast set stays bounded.
    """
    windows = materialize(item_windows(items, length, item_column, item_text_column))
    widths = sorted(r[0] for r in windows.select(F.size("words")).distinct().collect())
    passes = max(1, -(-windows.count() // most_broadcast))
    words = docs.select(F.col(id_column).alias("id"), normalised_words(F.col(text_column)).alias("all"))
    # Element 0 stands for the document itself and always finds its partner, so that a document
    # without hits keeps its row through the inner join.
    itself_hash = F.array(F.lit(0).cast("long"))
    hashes = F.concat(itself_hash, *[_window_hashes(F.col("all"), width) for width in widths])
    exploded = words.select("id", "all", F.posexplode(hashes).alias("place", "hash"))
    itself = windows.sparkSession.createDataFrame(
        [(0, None, None)], "hash long, words array<string>, items array<string>")
    found = None
    for number in range(passes):
        part = windows.where(F.pmod(F.col("hash"), F.lit(passes)) == number).union(itself)
        hits = exploded.join(F.broadcast(part), "hash").select(
            "id", F.size("all").alias("n_words"), *_place_of_hit(widths), "all", "words", "items")
        hits = hits.where((F.col("start") < 0) & F.col("words").isNull()
                          | (F.col("words") == F.slice("all", F.greatest("start", F.lit(0)) + 1,
                                                       F.greatest("width", F.lit(1)))))
        hits = hits.select("id", "n_words", "items", F.when(
            F.col("start") >= 0, F.struct("start", (F.col("start") + F.col("width")).alias("end"))).alias("span"))
        found = hits if found is None else found.union(hits)
    spans = F.sort_array(F.collect_set("span"))
    return (found.groupBy("id").agg(F.max("n_words").cast("long").alias("n_words"), spans.alias("spans"),
                                    F.collect_set("items").alias("items"))
            .select(F.col("id").alias(id_column), "n_words", _covered(F.col("spans")).alias("n_hit"), "spans",
                    F.sort_array(F.array_distinct(F.flatten("items"))).alias("items")))


def _place_of_hit(widths: list[int]) -> list[Column]:
    """Start and width of a window, from its place among the joined hashes of all widths."""
    start, width = F.lit(-1), F.lit(0)
    before = F.lit(1)
    for size in widths:
        inside = F.col("place") >= before
        start = F.when(inside, F.col("place") - before).otherwise(start)
        width = F.when(inside, F.lit(size)).otherwise(width)
        before = before + _window_count(F.col("all"), size)
    return [start.alias("start"), width.alias("width")]


def _covered(spans: Column) -> Column:
    """Number of words inside sorted, possibly overlapping [start, end) spans."""
    zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans, zero,
        lambda have, span: F.struct(
            (have["words"] + F.greatest(span["end"] - F.greatest(span["start"], have["upto"]), F.lit(0)))
            .cast("long").alias("words"),
            F.greatest(have["upto"], span["end"]).alias("upto")),
        lambda have: have["words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, length: int = 10, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no window of a benchmark item.

    Rows that share an id, or have none, can't be told apart: they all go if one of them is hit.
    """
    hits = benchmark_hits(docs, items, length, id_column, text_column)
    hit = materialize(hits.where("n_hit > 0").select(F.col(id_column).alias("_hit_id")))
    return docs.join(broadcast_if_small(hit), docs[id_column].eqNullSafe(hit["_hit_id"]), "left_anti")

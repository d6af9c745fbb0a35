"""Generic relational building blocks used by the reports and loads.

These are the few patterns that need more than one Spark call; single calls
(``where``, ``join``, ``groupBy().agg``) are used directly where they are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import work_root


def dedupe_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows of ``df`` where rows sharing ``keys`` are whole-row copies (reloads).

    Copies are collapsed map-side by a partial aggregate before the single
    shuffle on ``keys``, so even one row copied into a third of all rows
    crosses the network once per task. The result stays hash-partitioned on
    ``keys``, so a following join or aggregate on the same keys needs no
    second shuffle.
    """
    return df.dropDuplicates(list(keys))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and read it from there.

    Used when a result feeds two differently keyed aggregations: each reads
    the stored rows instead of recomputing the expensive input (a parse or a
    join), and the lineage is cut so a lost executor does not replay it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the row whose ``rank`` struct is largest.

    ``rank`` fields compare left to right with NULL lowest. Implemented as a
    ``max_by`` aggregate, which combines partially before the shuffle, so a hot
    key costs one row per map task instead of a whole sorted window partition.
    """
    value_cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*rank))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols]))


def numbered_in_order(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      spread: Column, name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order``.

    A plain ``row_number`` window sends a whole group to one task, so one hot
    group (a third of all rows) would stall the job. Here ``spread`` is a
    coarse bucket that is monotone in ``order`` (e.g. the hour of a timestamp;
    NULL is a bucket of its own that sorts last): rows are numbered inside
    ``(group, bucket)``, and each bucket is shifted by the row count of the
    group's earlier buckets, taken from a small per-bucket count table.

    The input is checkpointed to the shared checkpoint folder first (this runs
    a job): both the numbering and the counting read it, instead of each
    recomputing the input's own shuffles and joins, and the lineage is cut.
    Group keys must not be NULL.
    """
    bucket = F.struct(spread.isNull().alias("missing"), spread.alias("value"))
    base = materialize(df.withColumn("_bucket", bucket))
    ranked = base.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
    earlier = (Window.partitionBy(*group).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (base.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
               .withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
               .drop("_size"))
    return (ranked.join(offsets, [*group, "_bucket"], "inner")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def ordered_list(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: Column,
                 spread: Column, name: str) -> DataFrame:
    """One row per group with ``name``: the ``value`` of its rows as an array in ``order``.

    Rows are first gathered per ``(group, spread)`` bucket and sorted there, so no
    single task sorts a hot group; the sorted pieces are then concatenated in
    bucket order. ``spread`` must be monotone in ``order`` with NULL sorting last.
    """
    pieces = (df.groupBy(*group, spread.alias("_bucket"))
              .agg(F.array_sort(F.collect_list(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)],
                                                        value.alias("_v")))).alias("_items")))
    return (pieces.groupBy(*group)
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("_bucket").isNull().alias("_last"), F.col("_bucket").alias("_b"),
                F.col("_items").alias("_items")))).alias("_pieces"))
            .select(*group, F.flatten(F.transform("_pieces", lambda p: F.transform(p["_items"], lambda i: i["_v"])))
                    .alias(name)))


def score_thresholds(df: DataFrame, column: str, scores: int = 5) -> list:
    """The smallest value of ``column`` for each score from 2 to ``scores``, or None for those not given.

    A value scores ``1 + floor(scores * b / n)``, where ``b`` of the ``n`` rows have a smaller one, so
    equal values score alike. Rows are counted per value, values are sorted by range partitions, and
    only the partitions' totals are added up in one place. Values must not be NULL.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    counts = materialize(counts.repartitionByRange("value")).withColumn("part", F.spark_partition_id())
    parts = counts.groupBy("part").agg(F.sum("rows").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"),
                         F.sum("total").over(everything).alias("all"))
    below = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("before") + F.coalesce(F.sum("rows").over(below), F.lit(0))
    scored = counts.join(parts, "part").select("value", F.call_function("div", smaller * scores, F.col("all")).alias("step"))
    return list(scored.agg(*[F.min(F.when(F.col("step") >= step, F.col("value"))) for step in range(1, scores)]).first())

"""Copying operational tables into the warehouse.

``replicate_table`` is a full snapshot through a CSV staging area (extract,
then empty-and-load). ``incremental_copy`` appends only keys above a recorded
mark, batch by batch, so a stopped run resumes where the last complete batch
ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans.publish import split_name, qualified
from lodestar.session import fresh_path
from lodestar.sources.csv_files import bulk_load_csv, export_csv


def replicate_table(spark: SparkSession, source: DataFrame, staging_path: str, schema: str,
                    target: str) -> DataFrame:
    """Full-snapshot copy of ``source`` into ``target`` through CSV files at ``staging_path``.

    The previous extract is replaced, the target is emptied and the new
    extract bulk-loaded; rerunning on the same source leaves the same rows.
    """
    export_csv(source, staging_path)
    return bulk_load_csv(spark, staging_path, schema, target, truncate=True)


MARK_PROPERTY = "copied_up_to"
MOST_BATCHES = 200


def high_mark(spark: SparkSession, table: str) -> int | None:
    """The key up to which ``table`` is known to be complete; None before the first batch."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == MARK_PROPERTY).collect()
    return int(rows[0]["value"]) if rows else None


def incremental_copy(spark: SparkSession, source: DataFrame, table: str, key: str = "id",
                     batch_rows: int = 50_000_000, max_batches: int | None = None) -> DataFrame:
    """Append rows of ``source`` whose whole-number ``key`` exceeds the recorded high mark.

    New rows are cut into batches of about ``batch_rows``, ``MOST_BATCHES`` at most, by the keys that
    are there, so gaps between keys cost nothing. If there are several, one scan of the source stages
    all of them in the work folder; each is then appended from there and its mark recorded on the
    table. So the source is read equally often however much is new, and a stopped run loses one batch
    at most. What a killed run left behind lies above the mark; the next run leaves out the keys that
    have arrived already. Repeated source rows (a repeated key repeats the whole row) are copied once.
    ``max_batches`` stops early; the next call goes on from there.
    """
    database, name = split_name(table)
    target = qualified(database, name)
    if not spark.catalog.tableExists(target):
        source.limit(0).write.saveAsTable(target)
    mark = high_mark(spark, target)

    def above(rows: DataFrame, low: int | None) -> DataFrame:
        return rows if low is None else rows.where(F.col(key) > low)

    count, top = above(source, mark).agg(F.count(key), F.max(key)).first()
    batches = min(-(-count // batch_rows), MOST_BATCHES)
    inner = [i / batches for i in range(1, batches)]
    bounds = above(source, mark).agg(F.percentile_approx(key, inner)).first()[0] if inner else []
    ends = sorted({*bounds, top} if count else ())[:max_batches]
    staged = above(source, mark).where(F.col(key) <= ends[-1]).dropDuplicates([key]) if ends else source
    if len(ends) > 1:
        number = F.size(F.filter(F.lit(ends), lambda end: end < F.col(key)))
        path = fresh_path(spark, "copied_rows")
        staged.withColumn("copied_batch", number).hint("rebalance", "copied_batch").write.partitionBy("copied_batch").parquet(path)
        staged = spark.read.schema(f"{source.schema.toDDL()}, copied_batch INT").parquet(path)
    for number, high in enumerate(ends):
        batch = staged.where(F.col("copied_batch") == number) if len(ends) > 1 else staged
        left_behind = above(spark.table(target), mark).select(key)
        batch.join(left_behind, key, "left_anti").select(source.columns).write.mode("append").saveAsTable(target)
        spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{MARK_PROPERTY}' = '{high}')")
        mark = high
    return spark.table(target)

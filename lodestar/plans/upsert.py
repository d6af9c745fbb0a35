"""Newest-row-wins upsert into a table kept by period.

The rows of each period (a month, say) are immutable files of one version. A run merges the incoming
rows with the stored ones of the same periods only, writes those periods anew beside the old ones,
and then repoints the view that readers use, in one catalog operation. Every other period keeps its
files. Which version of each period counts is recorded with the view itself, so a run that fails
before the switch leaves nothing but unused files behind, and applying the same rows twice yields
the same table. Files of earlier versions stay; ``unused_versions`` lists them for a cleaning job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.relational import materialize
from lodestar.plans.publish import qualified, split_name
from lodestar.session import unique_suffix

ROWS_MARK = "__rows"
NO_PERIOD = "none"
_PERIOD, _VERSION = "stored_period", "stored_version"
_PART, _MARK = "period.", "mark."

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def _target(table: str) -> str:
    return qualified(*split_name(table))


def _properties(spark: SparkSession, table: str, prefix: str) -> dict[str, str]:
    if not spark.catalog.tableExists(table):
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key").startswith(prefix)).collect()
    return {row["key"].removeprefix(prefix): row["value"] for row in rows}


def read_marks(spark: SparkSession, table: str) -> dict[str, str]:
    """What earlier upserts recorded with the table (see ``marks``)."""
    return _properties(spark, _target(table), _MARK)


def _chosen(parts: dict[str, str]) -> str:
    """A filter on the stored rows that keeps each period's version; it prunes folders."""
    by_version: dict[str, list[str]] = {}
    for period, version in sorted(parts.items()):
        by_version.setdefault(version, []).append(f"'{period}'")
    return " OR ".join(f"({_VERSION} = '{version}' AND {_PERIOD} IN ({', '.join(periods)}))"
                       for version, periods in by_version.items()) or "false"


def incremental_upsert(incoming: DataFrame, table: str, merge: Merge, period: Column,
                       marks: dict[str, str] | None = None) -> DataFrame:
    """Merge ``incoming`` into ``table`` with ``merge(current, incoming)``, period by period.

    ``period`` labels a row by columns that ``merge`` keeps and that are part of its key, such as the
    month of a date; a calendar bounds how many labels there are. Keys absent from ``incoming`` keep
    their row; nothing is deleted. ``marks`` are recorded in the same step as the rows. A table that
    was published whole is taken over by its first upsert.
    """
    spark, target = incoming.sparkSession, _target(table)
    rows_table = target + ROWS_MARK
    label = F.regexp_replace(F.coalesce(period.cast("string"), F.lit(NO_PERIOD)), "[^A-Za-z0-9_-]", "_")
    incoming = materialize(incoming)
    parts = _properties(spark, target, _PART)
    touched = {row[0] for row in incoming.select(label).distinct().collect()}
    current = None
    if parts:
        current = spark.table(rows_table).where(_chosen({p: v for p, v in parts.items() if p in touched}))
        current = current.drop(_PERIOD, _VERSION)
    elif spark.catalog.tableExists(target):
        current = spark.table(target)
        touched |= {row[0] for row in current.select(label).distinct().collect()}
    merged = merge(current, incoming)
    version = unique_suffix()
    if touched or not parts:
        (merged.withColumns({_PERIOD: label, _VERSION: F.lit(version)}).hint("rebalance", _PERIOD)
         .write.mode("append").partitionBy(_PERIOD, _VERSION).saveAsTable(rows_table))
    parts |= dict.fromkeys(touched, version)
    recorded = ({_PART + p: v for p, v in parts.items()}
                | {_MARK + k: v for k, v in (read_marks(spark, target) | (marks or {})).items()}) or {_MARK + "empty": "true"}
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in sorted(recorded.items()))
    columns = ", ".join(f"`{column}`" for column in merged.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {target} TBLPROPERTIES ({listed}) AS "
              f"SELECT {columns} FROM {rows_table} WHERE {_chosen(parts)}")
    return spark.table(target)


def fill_by_period(rows: DataFrame, table: str, period: Column) -> DataFrame:
    """Create ``table``, kept by period, from its first rows."""
    return incremental_upsert(rows, table, lambda _, new: new, period)


def unused_versions(spark: SparkSession, table: str) -> DataFrame:
    """(stored_period, stored_version) of the folders that the table no longer reads."""
    target = _target(table)
    return (spark.table(target + ROWS_MARK).where(f"NOT ({_chosen(_properties(spark, target, _PART))})")
            .select(_PERIOD, _VERSION).distinct())

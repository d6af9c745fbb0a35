"""Failure-safe table replacement.

Spark's file tables have no multi-statement transactions, and an ``INSERT
OVERWRITE`` that fails midway leaves the table empty. So a published table is
a view over an immutable *version* table ``<name>__v<suffix>``: a load writes a
new version, validates it, and only then repoints the view in one catalog
operation. Readers see either the old rows or the new ones, never a mix, and a
failed load leaves the previous version untouched. The version before the
current one is kept for readers still scanning it; older ones are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import safe_name, unique_suffix

VERSION_MARK = "__v"


def split_name(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return None, safe_name(parts[0])
    if len(parts) == 2:
        return safe_name(parts[0]), safe_name(parts[1])
    raise ValueError(f"expected [database.]table, got {table!r}")


def qualified(database: str | None, name: str) -> str:
    return f"{database}.{name}" if database else name


def require_rows(df: DataFrame, name: str, min_rows: int = 1) -> None:
    """Raise ``ValueError`` unless ``df`` has at least ``min_rows`` rows.

    ``limit`` lets Spark stop scanning as soon as enough rows are found.
    """
    found = df.limit(min_rows).count()
    if found < min_rows:
        raise ValueError(f"{name} has no rows" if min_rows == 1
                         else f"{name} has {found} rows, fewer than {min_rows}")


def create_table_as(df: DataFrame, table: str) -> DataFrame:
    """Materialize ``df`` as a new table; fails without writing if it already exists."""
    database, name = split_name(table)
    target = qualified(database, name)
    df.write.mode("errorifexists").saveAsTable(target)
    return df.sparkSession.table(target)


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to ``table`` (created on first use), keeping rows and duplicates already there."""
    database, name = split_name(table)
    target = qualified(database, name)
    df.write.mode("append").saveAsTable(target)
    return df.sparkSession.table(target)


def versions(spark: SparkSession, table: str) -> list[str]:
    """Version tables of ``table``, oldest first (suffixes sort by creation time)."""
    database, name = split_name(table)
    prefix = name + VERSION_MARK
    names = [t.name for t in spark.catalog.listTables(database) if t.name.startswith(prefix)
             and not t.isTemporary]
    return [qualified(database, n) for n in sorted(names)]


def publish(df: DataFrame, table: str, min_rows: int = 0, keep: int = 2) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and switch readers to it in one step.

    With ``min_rows`` > 0 the staged version must hold that many rows, else
    ``ValueError`` is raised and the published table is unchanged. The first
    run creates the table. ``keep`` versions (current and previous) survive.
    """
    spark = df.sparkSession
    database, name = split_name(table)
    target = qualified(database, name)
    if spark.catalog.tableExists(target):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").where("col_name = 'Type'").first()
        if kind is not None and kind[1].strip().upper() != "VIEW":
            raise ValueError(f"{target} exists and is not a published view")
    version = qualified(database, f"{name}{VERSION_MARK}{unique_suffix()}")
    try:
        df.write.mode("errorifexists").saveAsTable(version)
        if min_rows:
            require_rows(spark.table(version), target, min_rows)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {version}")
        raise
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM {version}")
    for stale in versions(spark, table)[:-keep] if keep else []:
        if stale != version:
            spark.sql(f"DROP TABLE IF EXISTS {stale}")
    return spark.table(target)


def full_refresh(df: DataFrame, table: str) -> DataFrame:
    """Replace all rows of ``table`` with ``df``, or none if the load fails.

    An empty ``df`` empties the table, as a delete-then-insert would.
    """
    return publish(df, table, min_rows=0)


def build_summary_table(spark: SparkSession, query: DataFrame | str, table: str) -> DataFrame:
    """Stage a query's result, require at least one row, then swap it in.

    ``query`` is a DataFrame or SQL text. Stale staging versions are removed;
    on any failure the previously published summary stays readable.
    """
    df = spark.sql(query) if isinstance(query, str) else query
    return publish(df, table, min_rows=1)


def drop_table(spark: SparkSession, table: str, if_exists: bool = True) -> None:
    database, name = split_name(table)
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{qualified(database, name)}")


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove all rows and keep the schema."""
    database, name = split_name(table)
    spark.sql(f"TRUNCATE TABLE {qualified(database, name)}")


def create_table_like(spark: SparkSession, new: str, existing: str) -> None:
    """Create an empty table ``new`` with the schema (and column defaults) of ``existing``."""
    nd, nn = split_name(new)
    ed, en = split_name(existing)
    spark.sql(f"CREATE TABLE {qualified(nd, nn)} LIKE {qualified(ed, en)}")


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` matching columns by name; omitted columns take the table's defaults."""
    spark = df.sparkSession
    database, name = split_name(table)
    view = f"_insert_{unique_suffix()}"
    df.createOrReplaceTempView(view)
    try:
        cols = ", ".join(safe_name(c) for c in df.columns)
        spark.sql(f"INSERT INTO {qualified(database, name)} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    """Give a staged table its final name."""
    od, on = split_name(old)
    nd, nn = split_name(new)
    spark.sql(f"ALTER TABLE {qualified(od, on)} RENAME TO {qualified(nd, nn)}")

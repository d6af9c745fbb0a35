"""CSV extracts: lossless export, schema-bound import and bulk load into a table.

Defaults of the CSV writer lose information (microseconds, empty strings versus
nulls, embedded newlines), so both directions pin the same options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Written and read identically on both sides of an extract. The writer makes a NULL an empty field
# and an empty text "", so every text survives; an extract of one column would lose NULL rows.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# What the reader puts in place of an empty field before it turns it into NULL. Without it, ""
# would become NULL too.
_READ_NULL = "\x00NULL\x00"


def export_csv(df: DataFrame, path: str) -> None:
    """Replace the extract at ``path`` with a fresh snapshot of ``df`` as CSV part files.

    The overwrite removes the previous extract first, so a rerun never mixes
    two snapshots. Each partition writes its own part file in parallel.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_extract(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an extract written by :func:`export_csv` back with its declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", _READ_NULL)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def read_headed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read landed CSV files that start with a header line; a ragged line fails the read.

    Fields are kept exactly as written (no trimming). Such files have no NULL
    marker, so an empty text field is the empty string, not NULL.
    """
    df = (spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST")
          .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false").csv(path))
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna("", subset=text) if text else df


def bulk_load_csv(spark: SparkSession, path: str, schema: str, table: str,
                  truncate: bool = True) -> DataFrame:
    """Empty ``table`` (when ``truncate``) and load the staged extract into it.

    The table is created from the schema on a first run. The truncate and the
    load are one ``INSERT OVERWRITE``; a reader may fail or see no rows while it
    runs.
    """
    staged = read_csv_extract(spark, path, schema)
    if not spark.catalog.tableExists(table):
        staged.limit(0).write.saveAsTable(table)
    staged.write.insertInto(table, overwrite=truncate)
    return spark.table(table)

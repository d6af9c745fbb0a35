"""Declared schemas of the raw tables and their readers.

Every source is read with a declared schema so that a drifting file fails loudly
instead of silently changing types, and so that Spark never samples data to infer
one. Columns not used by a query are pruned at the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "user_session_channel": "sessionid STRING, userid BIGINT, channel STRING",
    "session_timestamp": "sessionid STRING, ts TIMESTAMP_NTZ",
    "session_transaction": "sessionid STRING, refunded BOOLEAN, amount BIGINT",
    "nps": "id BIGINT, created_at TIMESTAMP_NTZ, score INT",
    "name_gender_lines": "file_name STRING, line_no BIGINT, line STRING",
    "forecast_payloads": "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING",
    "weather_forecast": ("location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, "
                         "max_temp DOUBLE, created_date TIMESTAMP_NTZ"),
    "weather_observations": ("observation_id BIGINT, location_id BIGINT, date DATE, temp DOUBLE, "
                             "reported_at TIMESTAMP_NTZ"),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_table_stream(spark: SparkSession, landing_dir: str, name: str,
                      file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of one raw table as they land in ``landing_dir``.

    ``file_glob`` selects the table: by default ``<name>.parquet``, which may be one file or a
    folder of part files, and files named ``<name>-*.parquet``. New files are picked up by later
    triggers.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{file_glob or name + '{,-*}.parquet'}")

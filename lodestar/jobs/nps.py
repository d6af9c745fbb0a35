"""Net Promoter Score jobs over the survey responses table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import nps
from lodestar.plans.publish import build_summary_table
from lodestar.plans.replication import incremental_copy, replicate_table
from lodestar.session import fresh_database, fresh_path
from lodestar.sources.csv_files import export_csv, read_csv_extract
from lodestar.sources.tables import SCHEMAS, read_table


def _responses(spark, d):
    return read_table(spark, d, "nps")


def daily_nps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily Net Promoter Score as a fraction in [-1, 1]."""
    return nps.daily_nps(_responses(spark, source_dir))


def nps_daily_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: responses by promoter, passive, detractor, NULL and out-of-range score."""
    return nps.daily_breakdown(_responses(spark, source_dir))


def nps_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly Net Promoter Score with the number of scored responses."""
    return nps.monthly_nps(_responses(spark, source_dir))


def nps_by_response_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net Promoter Score per hour of day of the response, over all days."""
    return nps.hourly_nps(_responses(spark, source_dir))


def nps_rolling_7_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net Promoter Score over the seven days ending on each day with responses."""
    return nps.rolling_nps(_responses(spark, source_dir), 7)


def sampled_daily_nps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily Net Promoter Score estimated from a 10% sample of responses."""
    return nps.sampled_daily_nps(_responses(spark, source_dir), fraction=0.1, seed=17)


def nps_csv_round_trip(spark: SparkSession, source_dir: str, extract_path: str | None = None) -> DataFrame:
    """Export every response to headerless CSV files and read them back with the schema."""
    path = extract_path or fresh_path(spark, "nps_extract")
    export_csv(_responses(spark, source_dir), path)
    return read_csv_extract(spark, path, SCHEMAS["nps"])


def nps_replication(spark: SparkSession, source_dir: str, database: str | None = None,
                    staging_path: str | None = None) -> DataFrame:
    """Full-snapshot copy of the responses into ``<database>.nps`` through a CSV extract."""
    database = database or fresh_database(spark, "warehouse")
    staging_path = staging_path or fresh_path(spark, "nps_staging")
    return replicate_table(spark, _responses(spark, source_dir), staging_path, SCHEMAS["nps"],
                           f"{database}.nps")


def publish_nps_summary(spark: SparkSession, responses: DataFrame, database: str,
                        staging_path: str) -> DataFrame:
    """The daily NPS job over any responses source (a JDBC extract, a table, files).

    Replaces the CSV extract at ``staging_path`` with a full snapshot, empties
    ``<database>.nps`` and bulk-loads the extract, then stages the daily
    summary and swaps it into ``<database>.nps_summary`` only if it has rows.
    """
    replica = replicate_table(spark, responses, staging_path, SCHEMAS["nps"], f"{database}.nps")
    return build_summary_table(spark, nps.daily_nps(replica), f"{database}.nps_summary")


def nps_summary_publish(spark: SparkSession, source_dir: str, database: str | None = None,
                        staging_path: str | None = None) -> DataFrame:
    """Daily job: replicate responses, then publish the guarded ``nps_summary`` table."""
    return publish_nps_summary(spark, _responses(spark, source_dir),
                               database or fresh_database(spark, "warehouse"),
                               staging_path or fresh_path(spark, "nps_staging"))


def nps_incremental_replication(spark: SparkSession, source_dir: str, database: str | None = None,
                                batch_rows: int = 50_000_000) -> DataFrame:
    """Copy responses with ids above the replica's high mark, in id batches."""
    database = database or fresh_database(spark, "warehouse")
    return incremental_copy(spark, _responses(spark, source_dir), f"{database}.nps_replica",
                            key="id", batch_rows=batch_rows)

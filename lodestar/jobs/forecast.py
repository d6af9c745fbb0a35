"""Weather forecast jobs over landed API payloads and the forecast history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import month_label
from lodestar.operators import forecast, verification
from lodestar.plans.publish import full_refresh
from lodestar.plans.upsert import fill_by_period, incremental_upsert
from lodestar.session import fresh_database
from lodestar.sources.jdbc import read_jdbc, write_jdbc
from lodestar.sources.json_files import read_packed_payloads, read_payload_files
from lodestar.sources.tables import read_table


def _payloads(spark, d):
    return read_table(spark, d, "forecast_payloads")


def _history(spark, d):
    return read_table(spark, d, "weather_forecast")


def _observations(spark, d):
    return read_table(spark, d, "weather_observations")


def forecast_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per valid payload and forecast day (first seven days), with the payload's identity."""
    return forecast.flatten_forecast(_payloads(spark, source_dir))


def forecast_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payloads that cannot be loaded, with the first reason that applies."""
    return forecast.payload_quarantine(_payloads(spark, source_dir))


def forecast_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid payload's seven forecast days as 'date,temp,min,max' text lines."""
    return forecast.forecast_csv_lines(_payloads(spark, source_dir))


def forecast_local_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC and local (payload offset) calendar dates of each valid payload's forecast days."""
    return forecast.forecast_local_dates(_payloads(spark, source_dir))


def forecast_history_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored forecast history collapsed to its newest row per location and day."""
    return forecast.history_latest(_history(spark, source_dir))


def forecast_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location and day: how many fetches forecast it and how its temperature moved."""
    return forecast.revision_history(_payloads(spark, source_dir))


def forecast_location_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location: days with a usable fetch and days missed between the first and last."""
    return forecast.location_coverage(_payloads(spark, source_dir))


def forecast_refresh_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known and new forecast dates per location after each daily run, replayed in order."""
    return forecast.refresh_replay(_payloads(spark, source_dir))


def forecast_revision_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change between earlier forecasts and the final one, per location and days ahead."""
    return forecast.revision_error_by_horizon(_payloads(spark, source_dir))


def forecast_full_refresh(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Replace ``current_forecast`` with each location's current seven-day forecast."""
    database = database or fresh_database(spark, "warehouse")
    return full_refresh(forecast.current_forecast(_payloads(spark, source_dir)),
                        f"{database}.current_forecast")


def forecast_incremental_upsert(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Merge every valid payload's rows into ``weather_forecast``; newest version per key wins.

    The history table is first filled from the stored history, then the
    payloads are upserted into the months that they forecast.
    """
    database = database or fresh_database(spark, "warehouse")
    table = f"{database}.weather_forecast"
    if not spark.catalog.tableExists(table):
        fill_by_period(forecast.merge_forecasts(_history(spark, source_dir), None), table, month_label("date"))
    merged = incremental_upsert(forecast.incoming_rows(_payloads(spark, source_dir)), table,
                                forecast.merge_forecasts, month_label("date"))
    return merged.select(*forecast.HISTORY_COLUMNS)


def forecast_monthly_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profile per location of the history merged with every valid payload."""
    merged = forecast.merge_forecasts(_history(spark, source_dir),
                                      forecast.incoming_rows(_payloads(spark, source_dir)))
    return forecast.monthly_temperature(merged)


def forecast_jdbc_write(spark: SparkSession, source_dir: str, url: str,
                        table: str = "WEATHER_FORECAST_ROWS", batch_size: int = 10000,
                        connections: int = 8) -> DataFrame:
    """Replace a database table with the flattened forecast rows and read it back.

    Rows are inserted ``batch_size`` at a time over at most ``connections``
    parallel connections.
    """
    rows = forecast.flatten_forecast(_payloads(spark, source_dir)).select(
        "payload_id", "location_id", "date", "temp", "min_temp", "max_temp")
    write_jdbc(rows, url, table, mode="overwrite", batch_size=batch_size, num_partitions=connections)
    return read_jdbc(spark, url, table, partition_column="payload_id", num_partitions=connections)


def load_forecast_run(payloads: DataFrame, table: str, incremental: bool = True) -> DataFrame:
    """One scheduled load of the payloads fetched in a run.

    Any payload that cannot be loaded fails the whole run with ``ValueError``
    before the table is touched. Otherwise the run either replaces the forecast
    of each location it fetched (``incremental=False``: only that location's
    current seven days remain; other locations keep their rows) or upserts its
    rows into the history (newest version per day wins).
    """
    bad = forecast.payload_quarantine(payloads).limit(5).collect()
    if bad:
        reasons = ", ".join(f"payload {r['payload_id']}: {r['reason']}" for r in bad)
        raise ValueError(f"forecast run rejected ({reasons})")
    if incremental:
        merged = incremental_upsert(forecast.incoming_rows(payloads), table, forecast.merge_forecasts,
                                    month_label("date"))
        return merged.select(*forecast.HISTORY_COLUMNS)
    fresh = forecast.current_forecast(payloads)
    spark = payloads.sparkSession
    if spark.catalog.tableExists(table):
        others = spark.table(table).join(fresh.select("location_id").distinct(), "location_id", "left_anti")
        fresh = others.unionByName(fresh)
    return full_refresh(fresh, table)


def load_forecast_files(spark: SparkSession, path: str, location_id: int, table: str,
                        incremental: bool = True) -> DataFrame:
    """:func:`load_forecast_run` over a folder of landed JSON responses for one location."""
    return load_forecast_run(read_payload_files(spark, path, location_id), table, incremental)


def load_packed_forecasts(spark: SparkSession, path: str, database: str | None = None) -> DataFrame:
    """Replace ``forecast_by_day`` with the newest forecasts in a folder of packed responses.

    Responses that can't be loaded are listed in ``forecast_set_aside`` with
    their file and the reason, ``no_header`` if it isn't even known which response it is. Both tables
    are replaced in one step each, the list first; a failed run leaves the forecasts as they were.
    """
    database = database or fresh_database(spark, "warehouse")
    records = read_packed_payloads(spark, path)
    headed = records.where(F.col("payload_id").isNotNull())
    aside = (forecast.payload_quarantine(headed).join(
        headed.groupBy("payload_id").agg(F.min("file_path").alias("file_path")), "payload_id")
        .unionByName(records.where(F.col("payload_id").isNull()).select(
            "payload_id", "location_id", "fetched_at", F.lit("no_header").alias("reason"), "file_path")))
    full_refresh(aside, f"{database}.forecast_set_aside")
    return full_refresh(forecast.newest_forecasts(headed), f"{database}.forecast_by_day")


def forecast_version_timeline(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write ``forecast_versions``: every forecast version with the time span in which it was current."""
    database = database or fresh_database(spark, "warehouse")
    return full_refresh(forecast.version_timeline(_history(spark, source_dir), _payloads(spark, source_dir)),
                        f"{database}.forecast_versions")


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far forecasts were from observed temperatures, per location and days ahead."""
    return verification.forecast_accuracy(_payloads(spark, source_dir), _observations(spark, source_dir))


def forecast_bias_correction(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write ``forecast_corrected``: every forecast, less the mean error known when it was fetched."""
    database = database or fresh_database(spark, "warehouse")
    return full_refresh(verification.forecast_bias_correction(_payloads(spark, source_dir), _observations(spark, source_dir)),
                        f"{database}.forecast_corrected")

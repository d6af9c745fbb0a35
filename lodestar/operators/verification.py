"""Forecasts against observed temperatures: how far off they were, and corrected by past errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.forecast import FORECAST_DAYS, forecast_days
from lodestar.operators.relational import latest_per_key, materialize


def observed_temperatures(observations: DataFrame) -> DataFrame:
    """``location_id, date, observed``: the last reported temperature; reports without one don't count."""
    reports = observations.where(F.col("temp").isNotNull()).select(
        "location_id", "date", "reported_at", "observation_id", F.col("temp").alias("observed"))
    return latest_per_key(reports, ["location_id", "date"], [F.col("reported_at"), F.col("observation_id")]).select(
        "location_id", "date", "observed")


def forecast_accuracy(payloads: DataFrame, observations: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """``location_id, days_ahead, forecasts, bias, mean_absolute_error, rmse``.

    ``days_ahead`` is a day's position in its payload. Errors are forecast minus observed temperatures;
    days without an observation are left out.
    """
    error = F.col("temp") - F.col("observed")
    scores = (forecast_days(payloads, days).join(observed_temperatures(observations), ["location_id", "date"])
              .groupBy("location_id", F.col("position").alias("days_ahead"))
              .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("bias"),
                   F.avg(F.abs(error)).alias("mean_absolute_error"), F.sqrt(F.avg(error * error)).alias("rmse")))
    # Equal errors can put the root a rounding step below the mean.
    return scores.withColumn("rmse", F.greatest("rmse", "mean_absolute_error"))


def forecast_bias_correction(payloads: DataFrame, observations: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """``payload_id, position, location_id, date, temp, past_errors, corrected_temp``.

    Each forecast is corrected by the mean error of all forecasts of its location and position for dates
    before the day of its fetch, so a correction uses nothing that was not yet known. Errors are added up
    per date first; running totals then pass over dates, never over single forecasts.
    """
    rows = materialize(forecast_days(payloads, days).select(
        "payload_id", "position", "location_id", "date", "temp", F.to_date("fetched_at").alias("fetch_day")))
    key = ["location_id", "position"]
    errors = (rows.join(observed_temperatures(observations), ["location_id", "date"]).groupBy(*key, "date")
              .agg(F.count(F.lit(1)).alias("errors"), F.sum(F.col("temp") - F.col("observed")).alias("total")))
    fetches = rows.select(*key, F.col("fetch_day").alias("date")).distinct().select(
        "*", F.lit(0).cast("long").alias("errors"), F.lit(0.0).alias("total"))
    earlier = Window.partitionBy(*key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = (errors.unionByName(fetches).groupBy(*key, "date")
             .agg(F.sum("errors").alias("errors"), F.sum("total").alias("total"))
             .select(*key, F.col("date").alias("fetch_day"),
                     F.coalesce(F.sum("errors").over(earlier), F.lit(0)).alias("past_errors"),
                     F.sum("total").over(earlier).alias("total")))
    mean = F.when(F.col("past_errors") > 0, F.col("total") / F.col("past_errors")).otherwise(0.0)
    return rows.join(known, [*key, "fetch_day"]).select(
        "payload_id", "position", "location_id", "date", "temp", "past_errors",
        (F.col("temp") - mean).alias("corrected_temp"))

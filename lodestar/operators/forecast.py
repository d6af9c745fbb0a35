"""Daily weather forecasts: parse landed API payloads, validate, flatten and merge.

A payload is the JSON text of one forecast fetch. It is parsed once with a
declared schema that names only the fields we use, so the (sometimes long)
rest of the document is skipped by the parser instead of materialized. A
payload is *valid* when its ``daily`` array has at least seven elements and the
first seven each carry a numeric ``dt`` (epoch seconds), ``temp.day``,
``temp.min`` and ``temp.max``; only valid payloads are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import epoch_date, month_label, plain_double_text
from lodestar.operators.relational import dedupe_on, latest_per_key, materialize

FORECAST_DAYS = 7

# Only the fields read below; numbers are doubles so 11 and 11.0 parse alike. The days stay text
# until the needed ones are parsed, so a faulty later day does not matter.
PAYLOAD_SCHEMA = "timezone_offset DOUBLE, daily ARRAY<STRING>, _end LONG"
DAY_SCHEMA = "dt DOUBLE, temp STRUCT<day: DOUBLE, min: DOUBLE, max: DOUBLE>"
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# Reasons a payload cannot be loaded, in the order they are checked.
REJECT_REASONS = ("null_body", "invalid_json", "short_daily", "missing_value")

HISTORY_COLUMNS = ("location_id", "date", "temp", "min_temp", "max_temp", "created_date")


def _marked_object(body: Column) -> Column:
    """The JSON object with a last field ``_end`` added, or NULL if the text has no outer braces.

    The parser ignores what follows a value. Only if the text is one object does the added field
    end up in it; its value is a hash of the text, so that the text can't hold it already.
    """
    text = F.btrim(body, F.lit(" \t\r\n"))
    opened = F.substring(text, F.lit(1), F.length(text) - 1)
    comma = F.when(F.btrim(opened, F.lit(" \t\r\n")) == "{", "").otherwise(",")
    return F.when(text.startswith("{") & text.endswith("}"),
                  F.concat(opened, comma, F.lit('"_end":'), F.xxhash64(body).cast("string"), F.lit("}")))


def parse_payloads(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Distinct payloads with ``head`` (first ``days`` forecast elements, NULL
    unless the payload is valid), ``timezone_offset`` and ``reason`` (NULL when
    valid, else the first failing check).

    The JSON text is parsed where it is read, and only the small parsed head
    travels through the shuffle that drops redelivered copies, never the
    (possibly long) body itself.
    """
    parsed = payloads.select("payload_id", "location_id", "fetched_at", F.col("body").isNull().alias("_no_body"),
                             F.xxhash64("body").alias("_mark"),
                             F.from_json(_marked_object(F.col("body")), PAYLOAD_SCHEMA, JSON_OPTIONS).alias("_doc"))
    parsed = parsed.withColumn("_head", F.transform(
        F.slice("_doc.daily", 1, days), lambda day: F.from_json(day, DAY_SCHEMA, JSON_OPTIONS)))
    head = F.col("_head")
    incomplete = F.exists(head, lambda e: e["dt"].isNull() | e["temp"]["day"].isNull()
                          | e["temp"]["min"].isNull() | e["temp"]["max"].isNull())
    reason = (F.when(F.col("_no_body"), "null_body")
              .when(~F.col("_mark").eqNullSafe(F.col("_doc._end")), "invalid_json")
              .when(F.coalesce(F.size("_doc.daily"), F.lit(-1)) < days, "short_daily")
              .when(incomplete, "missing_value"))
    checked = parsed.select("payload_id", "location_id", "fetched_at",
                            F.col("_doc.timezone_offset").alias("timezone_offset"),
                            F.when(reason.isNull(), head).alias("head"), reason.alias("reason"))
    return dedupe_on(checked, ["payload_id"])


def payload_quarantine(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """``payload_id, location_id, fetched_at, reason`` of every payload that cannot be loaded."""
    checked = parse_payloads(payloads, days)
    # A filter on ``reason`` would be pushed below the parse and parse every body
    # twice; filtering the output of an outer generator stays where it is.
    rejected = checked.select("payload_id", "location_id", "fetched_at",
                              F.explode_outer(F.array("reason")).alias("reason"))
    return rejected.where(F.col("reason").isNotNull())


def forecast_days(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """One row per valid payload and forecast day position ``0..days-1``.

    Columns: payload identity, ``position``, ``dt``, the UTC ``date`` of ``dt``,
    ``temp`` (= temp.day), ``min_temp``, ``max_temp`` and the payload's
    ``timezone_offset``.
    """
    # Invalid payloads have a NULL head. The outer generator plus a filter on its
    # output keeps the optimizer from inferring a filter that it would push
    # below the parse (which would parse every body twice).
    exploded = (parse_payloads(payloads, days)
                .select("payload_id", "location_id", "fetched_at", "timezone_offset",
                        F.posexplode_outer("head").alias("position", "e"))
                .where(F.col("position").isNotNull()))
    return exploded.select(
        "payload_id", "location_id", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("e.dt").alias("dt"), epoch_date(F.col("e.dt")).alias("date"),
        F.col("e.temp.day").alias("temp"), F.col("e.temp.min").alias("min_temp"),
        F.col("e.temp.max").alias("max_temp"), "timezone_offset")


def flatten_forecast(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """``payload_id, location_id, fetched_at, date, temp, min_temp, max_temp``."""
    return forecast_days(payloads, days).select(
        "payload_id", "location_id", "fetched_at", "date", "temp", "min_temp", "max_temp")


def forecast_local_dates(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """``payload_id, position, utc_date, local_date``; local uses the payload's UTC offset."""
    rows = forecast_days(payloads, days)
    return rows.select("payload_id", "position", F.col("date").alias("utc_date"),
                       epoch_date(F.col("dt"), F.col("timezone_offset")).alias("local_date"))


def forecast_csv_lines(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """``payload_id, position, line``: 'yyyy-MM-dd,temp,min,max' with shortest number text."""
    rows = forecast_days(payloads, days)
    line = F.concat_ws(",", F.date_format("date", "yyyy-MM-dd"), plain_double_text("temp"),
                       plain_double_text("min_temp"), plain_double_text("max_temp"))
    return rows.select("payload_id", "position", line.alias("line"))


def incoming_rows(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Flattened rows of valid payloads versioned by their fetch time (never the clock)."""
    return flatten_forecast(payloads, days).select(
        "location_id", "date", "temp", "min_temp", "max_temp",
        F.col("fetched_at").alias("created_date"), "payload_id")


def merge_forecasts(history: DataFrame | None, incoming: DataFrame | None) -> DataFrame:
    """Newest row per (location_id, date) over history and incoming rows.

    The latest ``created_date`` wins (NULL lowest); on a tie a row that came
    from a payload beats a stored history row and the larger ``payload_id``
    beats the smaller; remaining ties go to the larger temp, then min_temp,
    then max_temp. Keys absent from the incoming rows keep their history row;
    nothing is deleted.

    The result keeps ``payload_id`` (NULL for rows of the original history), so
    the order is a property of the rows themselves: merging batches one at a
    time, in any order or more than once, gives the same table as merging them
    all at once.
    """
    parts = []
    for df in (history, incoming):
        if df is None:
            continue
        pid = F.col("payload_id") if "payload_id" in df.columns else F.lit(None).cast("long")
        parts.append(df.select(*HISTORY_COLUMNS, pid.alias("payload_id")))
    if not parts:
        raise ValueError("nothing to merge")
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    rank = [F.col("created_date"), F.col("payload_id").isNotNull(), F.col("payload_id"),
            F.col("temp"), F.col("min_temp"), F.col("max_temp")]
    return latest_per_key(both, ["location_id", "date"], rank).select(*HISTORY_COLUMNS, "payload_id")


def history_latest(history: DataFrame) -> DataFrame:
    """The newest whole row per (location_id, date) of a forecast history table."""
    return merge_forecasts(history, None).select(*HISTORY_COLUMNS)


def current_forecast(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Each location's latest valid payload (largest fetched_at, then payload_id), flattened.

    This is the end state of loading every payload in fetch order with a full
    refresh per location: invalid payloads fail their run and change nothing.
    One aggregate picks the winner per location, ranking invalid payloads
    below every valid one; it combines map-side, so a location fetched very
    often costs one candidate per task, and the payloads are parsed once.
    """
    checked = parse_payloads(payloads, days)
    rank = F.struct(F.col("head").isNotNull(), F.col("fetched_at"), F.col("payload_id"))
    best = (checked.groupBy("location_id")
            .agg(F.max_by(F.struct("payload_id", "head"), rank).alias("best"))
            .where(F.col("best.head").isNotNull()))
    days_ = best.select("location_id", F.explode("best.head").alias("e"))
    return days_.select("location_id", epoch_date(F.col("e.dt")).alias("date"),
                        F.col("e.temp.day").alias("temp"), F.col("e.temp.min").alias("min_temp"),
                        F.col("e.temp.max").alias("max_temp"))


def revision_history(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Per (location_id, date): versions, first/last fetch time, first/last temp and change."""
    rows = flatten_forecast(payloads, days)
    order = F.struct("fetched_at", "payload_id")
    return (rows.groupBy("location_id", "date")
            .agg(F.count_distinct("payload_id").alias("versions"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.min_by("temp", order).alias("first_temp"),
                 F.max_by("temp", order).alias("last_temp"))
            .withColumn("temp_change", F.col("last_temp") - F.col("first_temp")))


def location_coverage(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Per location: days with a valid fetch, first and last such day, days missed between."""
    fetch_days = (forecast_days(payloads, days)
                  .select("location_id", F.to_date("fetched_at").alias("day")).distinct())
    return (fetch_days.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("fetch_days"), F.min("day").alias("first_fetch_day"),
                 F.max("day").alias("last_fetch_day"))
            .withColumn("missed_days", (F.datediff("last_fetch_day", "first_fetch_day") + 1
                                        - F.col("fetch_days")).cast("long")))


def refresh_replay(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Growth of an incrementally loaded table when each fetch day is one run.

    A date is known after run ``r`` once any valid payload fetched on or
    before ``r`` forecasts it, so each date is counted at the first run that
    brings it; runs add up those counts in order. Runs and first appearances
    both read one stored distinct (location, run, date) table, so the payloads
    are parsed once (materializing it runs a job).
    """
    seen = materialize(flatten_forecast(payloads, days)
                       .select("location_id", F.to_date("fetched_at").alias("run_date"), "date")
                       .distinct())
    runs = seen.groupBy("location_id", "run_date").agg(F.count(F.lit(1)).alias("_dates"))
    firsts = (seen.groupBy("location_id", "date").agg(F.min("run_date").alias("run_date"))
              .groupBy("location_id", "run_date").agg(F.count(F.lit(1)).alias("new_dates")))
    per_run = (runs.join(firsts, ["location_id", "run_date"], "left").fillna(0, ["new_dates"])
               .drop("_dates"))
    running = Window.partitionBy("location_id").orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_run.select("location_id", "run_date",
                          F.sum("new_dates").over(running).cast("long").alias("known_dates"),
                          F.col("new_dates").cast("long").alias("new_dates"))


def monthly_temperature(history: DataFrame) -> DataFrame:
    """Per location and 'yyyy-MM': days, mean temp, lowest min and highest max."""
    return (history.groupBy("location_id", month_label("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("temp").alias("avg_temp"),
                 F.min("min_temp").alias("lowest_min"), F.max("max_temp").alias("highest_max")))



def revision_error_by_horizon(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """How far earlier forecasts were from the final one, by days ahead.

    For each forecast row of a valid payload, ``horizon`` is its date minus the
    UTC fetch date, and its error is the absolute difference between its temp
    and the temp of the latest payload (by fetched_at, then payload_id) for the
    same location and day. Per (location_id, horizon): ``forecasts``,
    ``mean_abs_change`` and ``max_abs_change``. The flattened rows are stored
    once; the final temps are an aggregate over them, joined back, so a location
    fetched very often is not gathered in one task.
    """
    rows = materialize(flatten_forecast(payloads, days))
    # Keys may be NULL, which a plain join would lose.
    finals = (rows.groupBy("location_id", "date")
              .agg(F.max_by("temp", F.struct("fetched_at", "payload_id")).alias("final"))
              .withColumnsRenamed({"location_id": "_location", "date": "_date"}))
    same_day = F.col("location_id").eqNullSafe(F.col("_location")) & F.col("date").eqNullSafe(F.col("_date"))
    diffs = rows.join(finals, same_day).select(
        "location_id", F.datediff("date", F.to_date("fetched_at")).alias("horizon"),
        F.abs(F.col("temp") - F.col("final")).alias("change"))
    return (diffs.groupBy("location_id", "horizon")
            .agg(F.count(F.lit(1)).alias("forecasts"), F.avg("change").alias("mean_abs_change"),
                 F.max("change").alias("max_abs_change")))


def newest_forecasts(payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """The newest forecast row per location and day from payloads alone.

    Ties go to the larger ``payload_id``, then to the later position in the payload.
    """
    rows = forecast_days(payloads, days).select(
        "location_id", "date", "temp", "min_temp", "max_temp", F.col("fetched_at").alias("created_date"),
        "payload_id", "position")
    rank = [F.col("created_date"), F.col("payload_id"), F.col("position")]
    return latest_per_key(rows, ["location_id", "date"], rank).select(*HISTORY_COLUMNS)


def version_timeline(history: DataFrame, payloads: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """``location_id, date, valid_from, valid_to, is_current, temp, min_temp, max_temp``: what was known when.

    Every stored forecast is a version from its ``created_date`` on (NULL is the earliest), every
    payload row from its fetch time on. Where several share a time, payloads come before history, then
    the larger ``payload_id`` and the later position, in history the larger temperatures. Versions that
    follow each other with equal temperatures are one span; ``valid_to`` is NULL for the last.

    Neighbours are compared within a day of versions; only each day's first and last values are then
    looked at together, so a location that is fetched very often is spread over many tasks. Forecasts
    without a date are left out.
    """
    values = ["temp", "min_temp", "max_temp"]
    known = history.select("location_id", "date", F.col("created_date").alias("version"), *values,
                           F.lit(None).cast("long").alias("payload_id"), F.lit(None).cast("int").alias("position"))
    fetched = forecast_days(payloads, days).select(
        "location_id", "date", F.col("fetched_at").alias("version"), *values, "payload_id", "position")
    rank = [F.col("payload_id").isNotNull(), F.col("payload_id"), F.col("position"), *map(F.col, values)]
    versions = latest_per_key(known.union(fetched).where(F.col("date").isNotNull()),
                              ["location_id", "date", "version"], rank)
    key = ["location_id", "date", "version_day"]
    versions = versions.withColumn("version_day", F.coalesce(F.date_format("version", "yyyy-MM-dd"), F.lit("")))
    in_day = Window.partitionBy(*key).orderBy("version")
    value = F.struct(*values)
    changes = materialize(
        versions.withColumn("before", F.lag(F.struct(value.alias("value"))).over(in_day))
        .where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(value)).drop("before")
        .withColumn("place", F.row_number().over(in_day)))
    first, second = F.col("place") == 1, F.col("place") == 2
    ends = changes.groupBy(*key).agg(
        F.max_by(F.struct(value.alias("value")), "place").alias("last"),
        F.min_by(F.struct(value.alias("value")), "place").alias("first"),
        F.max(F.when(first, F.col("version"))).alias("first_version"),
        F.max(F.when(second, F.col("version"))).alias("second_version"))
    over_days = Window.partitionBy("location_id", "date").orderBy("version_day")
    ends = (ends.withColumn("before", F.lag("last").over(over_days))
            .withColumn("goes_on", F.coalesce(F.col("before.value").eqNullSafe(F.col("first.value"))
                                              & F.col("before").isNotNull(), F.lit(False)))
            .withColumn("start", F.when(F.col("goes_on"), F.col("second_version")).otherwise(F.col("first_version")))
            .withColumn("next_start", F.first("start", ignorenulls=True).over(
                over_days.rowsBetween(1, Window.unboundedFollowing)))
            .select(*key, "goes_on", "next_start"))
    spans = (changes.join(ends, key)
             .withColumn("valid_to", F.coalesce(F.lead("version").over(in_day), "next_start"))
             .where(~(first & F.col("goes_on"))))
    return spans.select("location_id", "date", F.col("version").alias("valid_from"), "valid_to",
                        F.col("valid_to").isNull().alias("is_current"), *values)

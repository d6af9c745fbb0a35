"""Loads that touch part of a table, or that were stopped halfway. All rows are made up for the tests."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodestar.functions import month_label, plain_double_text
from lodestar.jobs.forecast import load_packed_forecasts
from lodestar.operators import forecast
from lodestar.operators.relational import score_thresholds
from lodestar.plans.replication import incremental_copy
from lodestar.plans.upsert import fill_by_period, incremental_upsert, unused_versions
from lodestar.session import fresh_database, fresh_path
from lodestar.sources.json_files import pack_payloads

HISTORY = "location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, created_date TIMESTAMP_NTZ"
DAY = '{"dt": %s, "temp": {"day": %s, "min": 0, "max": 30}}'


def body(temp, first_day=19000, days=7, gap=", "):
    return '{"daily": [%s]}' % gap.join(DAY % ((first_day + i) * 86400 + 43200, temp) for i in range(days))


def files(spark, table):
    return {Path(urlparse(f).path) for f in spark.table(table).inputFiles()}


def test_upsert_of_one_day_leaves_other_months_alone(spark):
    table = f"{fresh_database(spark, 't')}.history"
    start = dt.date(2021, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), float(i), 0.0, 1.0, dt.datetime(2021, 1, 1)) for i in range(730)]
    fill_by_period(spark.createDataFrame(rows, HISTORY), table, month_label("date"))
    before = files(spark, table)
    day = spark.createDataFrame([(1, dt.date(2022, 3, 5), -5.0, 0.0, 1.0, dt.datetime(2023, 1, 1))], HISTORY)
    for _ in range(2):
        out = incremental_upsert(day, table, lambda old, new: forecast.merge_forecasts(old, new).select(*old.columns),
                                 month_label("date"), {"source": "test"})
        changed = before ^ files(spark, table)
        assert changed and all("stored_period=2022-03" in str(path) for path in changed)
        assert out.count() == 730 and out.where("temp = -5").count() == 1
    assert {r[0] for r in unused_versions(spark, table).collect()} == {"2022-03"}


def test_failed_upsert_leaves_the_table_readable(spark):
    table = f"{fresh_database(spark, 't')}.history"
    row = spark.createDataFrame([(1, dt.date(2022, 3, 5), 1.0, 0.0, 1.0, None)], HISTORY)
    fill_by_period(row, table, month_label("date"))
    with pytest.raises(Exception, match="made up"):
        incremental_upsert(row, table, lambda old, new: new.withColumn("temp", F.raise_error(F.lit("made up")).cast("double")),
                           month_label("date"))
    assert spark.table(table).count() == 1


def test_copy_in_many_batches_reads_the_source_as_often_as_in_few(spark):
    scans = spark.sparkContext.accumulator(0)

    def counted(batches):
        scans.add(1)
        yield from batches

    source = spark.range(0, 500, 1, 1).mapInArrow(counted, "id long")
    reads = []
    for rows in (250, 20):
        before = scans.value
        copied = incremental_copy(spark, source, f"{fresh_database(spark, 't')}.copy", batch_rows=rows)
        assert copied.count() == copied.distinct().count() == 500
        reads.append(scans.value - before)
    assert reads[0] == reads[1]


def test_packed_responses(spark):
    good, other = body(5, gap=",\r\n"), body(6)
    bodies = {1: good, 2: other[:-4], 3: good + "\x1e", 4: None, 5: f"{other} {{}}", 6: f"{other}] [{other}", 7: f"{other}}} {{{other}",
              8: body(7).replace('"', "'"), 9: body(8, days=6), 10: body(9, first_day=10**12), 11: "", 12: f'{other}, "b": {{}}'}
    rows = [(i, 1, dt.datetime(2022, 1, i, 1, 2, 3, 45), text) for i, text in bodies.items()]
    payloads = spark.createDataFrame(rows, "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING")
    path, db = fresh_path(spark, "landed"), fresh_database(spark, "t")
    pack_payloads(payloads, path)
    spark.createDataFrame([("no header",)], "value STRING").write.mode("append").text(path)
    out = load_packed_forecasts(spark, path, db)
    assert {(r.temp, r.created_date) for r in out.where("date IS NOT NULL").collect()} == {(5.0, rows[0][2])}
    assert out.where("date IS NOT NULL").count() == 7
    aside = {r.payload_id: r.reason for r in spark.table(f"{db}.forecast_set_aside").where("payload_id IS NOT NULL").collect()}
    assert aside == dict.fromkeys((2, 3, 5, 6, 7, 8, 11, 12), "invalid_json") | {9: "short_daily"}
    assert spark.table(f"{db}.forecast_set_aside").where("reason = 'no_header'").count() == 1


def test_version_spans_go_on_over_days(spark):
    history = [(1, dt.date(2022, 1, 9), temp, 0.0, 1.0, None if day is None else dt.datetime(2022, 1, day, hour))
               for day, hour, temp in [(None, 0, 1.0), (1, 1, 1.0), (1, 5, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 2, None),
                                       (4, 1, None), (5, 1, None), (5, 2, 3.0), (6, 1, 3.0)]]
    none = spark.createDataFrame([], "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING")
    spans = forecast.version_timeline(spark.createDataFrame(history, HISTORY), none).collect()
    at = lambda day, hour: dt.datetime(2022, 1, day, hour)
    assert {(r.valid_from, r.valid_to, r.is_current, r.temp) for r in spans} == {
        (None, at(3, 1), False, 1.0), (at(3, 1), at(3, 2), False, 2.0), (at(3, 2), at(5, 2), False, None),
        (at(5, 2), None, True, 3.0)}


def test_equal_values_score_alike(spark):
    values = [1] * 7 + [2, 3, 3, 9]
    least = score_thresholds(spark.createDataFrame([(v,) for v in values], "x BIGINT").repartition(3), "x")
    for value in values:
        smaller = sum(v < value for v in values)
        assert 1 + sum(t is not None and value >= t for t in least) == 1 + 5 * smaller // len(values)


def test_text_of_huge_numbers(spark):
    values = [1e23, -1.5e300, 1e16, 2.0**60, 1.7976931348623157e308, 12345678901234568.0, 9007199254740993.0]
    rows = spark.createDataFrame([(v,) for v in values], "x DOUBLE").select("x", plain_double_text("x").alias("t")).collect()
    for row in rows:
        digits = repr(row.x).split("e")[0].replace(".", "").strip("-").strip("0")
        assert float(row.t) == row.x and row.t.endswith(".0") and row.t[:-2].strip("-").rstrip("0") == digits

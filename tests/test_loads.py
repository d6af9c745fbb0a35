"""Load patterns: failure safety, idempotent reruns, replication and JDBC round trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestar.jobs.forecast import load_forecast_run
from lodestar.plans.publish import (
    build_summary_table, create_table_as, create_table_like, insert_by_name, publish, rename_table, versions,
)
from lodestar.operators import forecast
from lodestar.plans.replication import incremental_copy, replicate_table
from lodestar.session import fresh_database, fresh_path
from lodestar.sources.csv_files import export_csv, read_csv_extract
from tests.test_edge_cases import CSV_LINES, T, payload, payload_frame

NPS_SCHEMA = "id BIGINT, created_at TIMESTAMP_NTZ, score INT"


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_publish_swaps_and_keeps_old_on_failure(spark):
    db = fresh_database(spark, "t")
    first = publish(spark.range(3), f"{db}.nums")
    assert first.count() == 3
    failing = spark.range(5).select(
        F.when(F.col("id") > 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish(failing, f"{db}.nums")
    assert spark.table(f"{db}.nums").count() == 3
    publish(spark.range(7), f"{db}.nums")
    publish(spark.range(9), f"{db}.nums")
    assert spark.table(f"{db}.nums").count() == 9
    assert len(versions(spark, f"{db}.nums")) == 2


def test_summary_guard_rejects_empty_result(spark):
    db = fresh_database(spark, "t")
    with pytest.raises(ValueError):
        build_summary_table(spark, spark.range(0), f"{db}.summary")
    assert not spark.catalog.tableExists(f"{db}.summary")
    build_summary_table(spark, "SELECT 1 AS a", f"{db}.summary")
    with pytest.raises(ValueError):
        build_summary_table(spark, "SELECT 1 AS a WHERE false", f"{db}.summary")
    assert bag(spark.table(f"{db}.summary")) == [(1,)]


def test_create_table_as_fails_when_present(spark):
    db = fresh_database(spark, "t")
    create_table_as(spark.range(2), f"{db}.once")
    with pytest.raises(Exception):
        create_table_as(spark.range(5), f"{db}.once")
    assert spark.table(f"{db}.once").count() == 2


def test_identifiers_are_checked(spark):
    with pytest.raises(ValueError):
        publish(spark.range(1), "x; DROP TABLE y")


def test_forecast_refresh_and_incremental_sequences(spark):
    db = fresh_database(spark, "t")
    refresh, history = f"{db}.current_forecast", f"{db}.weather_forecast"
    runs = [payload_frame(spark, [(d, 1, T(2022, 3, 9 + d - 1, 3), payload(T(2022, 3, 9 + d - 1, 3), 10.0 * d))])
            for d in (1, 2, 3)]
    expected_incremental = [7, 8, 9]
    for run, n in zip(runs, expected_incremental):
        assert load_forecast_run(run, refresh, incremental=False).count() == 7
        assert load_forecast_run(run, history).count() == n
    days = {r["date"].day: r["temp"] for r in spark.table(history).collect()}
    assert days[9] == 10.0 and days[10] == 20.0 and days[11] == 30.0 and days[17] == 36.0
    assert min(r["date"] for r in spark.table(refresh).collect()) == dt.date(2022, 3, 11)
    assert load_forecast_run(runs[-1], history).count() == 9
    short = payload_frame(spark, [(9, 1, T(2022, 3, 12, 3), payload(T(2022, 3, 12, 3), 1.0, 6))])
    before = bag(spark.table(history))
    with pytest.raises(ValueError):
        load_forecast_run(short, history)
    with pytest.raises(ValueError):
        load_forecast_run(short, refresh, incremental=False)
    assert bag(spark.table(history)) == before and spark.table(refresh).count() == 7


def odd_responses(spark):
    rows = [(1, T(2022, 1, 1, 0, 0, 0, 123456), 10), (1, T(2022, 1, 1, 0, 0, 0, 123456), 10),
            (2, None, None), (3, T(2022, 1, 2, 23, 59, 59, 999999), -1), (4, T(2022, 1, 3), 10000)]
    return spark.createDataFrame(rows, NPS_SCHEMA)


def test_csv_round_trip_is_lossless(spark):
    src = odd_responses(spark)
    path = fresh_path(spark, "extract")
    export_csv(spark.range(50).select(F.col("id"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
                                      F.lit(1).alias("score")), path)
    export_csv(src, path)
    assert bag(read_csv_extract(spark, path, NPS_SCHEMA)) == bag(src)


def test_replication_is_a_snapshot(spark):
    db = fresh_database(spark, "t")
    src = odd_responses(spark)
    staging = fresh_path(spark, "staging")
    replicate_table(spark, src, staging, NPS_SCHEMA, f"{db}.nps")
    again = replicate_table(spark, src, staging, NPS_SCHEMA, f"{db}.nps")
    assert bag(again) == bag(src)


def test_incremental_copy_resumes(spark):
    db = fresh_database(spark, "t")
    rows = [(i, T(2022, 1, 1) + dt.timedelta(minutes=i), i % 11) for i in range(1, 101)]
    src = spark.createDataFrame(rows + rows[:10], NPS_SCHEMA)
    incremental_copy(spark, src, f"{db}.replica", batch_rows=30, max_batches=2)
    first = sorted(r.id for r in spark.table(f"{db}.replica").collect())
    assert first == list(range(1, len(first) + 1)) and 30 <= len(first) <= 60
    out = incremental_copy(spark, src, f"{db}.replica", batch_rows=30)
    assert bag(out) == sorted(rows, key=repr)
    assert incremental_copy(spark, src, f"{db}.replica", batch_rows=30).count() == 100


def test_table_statements(spark):
    db = fresh_database(spark, "t")
    spark.sql(f"CREATE TABLE {db}.forecast (d DATE, temp DOUBLE, created_date TIMESTAMP_NTZ "
              f"DEFAULT TIMESTAMP_NTZ '2022-03-09 01:00:00') USING parquet")
    create_table_like(spark, f"{db}.staging", f"{db}.forecast")
    insert_by_name(spark.createDataFrame([(dt.date(2022, 3, 9), 11.0)], "d DATE, temp DOUBLE"), f"{db}.staging")
    rename_table(spark, f"{db}.staging", f"{db}.forecast_next")
    assert bag(spark.table(f"{db}.forecast_next")) == [(dt.date(2022, 3, 9), 11.0, T(2022, 3, 9, 1))]


def test_headed_csv_files(spark, tmp_path):
    from lodestar.sources.csv_files import read_headed_csv
    (tmp_path / "good").mkdir()
    (tmp_path / "good" / "a.csv").write_text("\n".join(CSV_LINES) + "\n")
    got = read_headed_csv(spark, str(tmp_path / "good"), "name STRING, gender STRING")
    assert bag(got) == sorted([("Ada", "F"), ("O'Neil", "M"), ("Lee, J", "M"), ("", "F"), ("Ada", "F")], key=repr)
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "b.csv").write_text("name,gender\nAda,F\nx,y,z\n")
    with pytest.raises(Exception):
        read_headed_csv(spark, str(tmp_path / "bad"), "name STRING, gender STRING").collect()


def test_forecast_refresh_replaces_only_fetched_locations(spark):
    db = fresh_database(spark, "t")
    table = f"{db}.current_forecast"
    both = payload_frame(spark, [(1, 1, T(2022, 3, 9, 3), payload(T(2022, 3, 9, 3), 1.0)),
                                 (2, 2, T(2022, 3, 9, 3), payload(T(2022, 3, 9, 3), 2.0))])
    load_forecast_run(both, table, incremental=False)
    one = payload_frame(spark, [(3, 1, T(2022, 3, 10, 3), payload(T(2022, 3, 10, 3), 5.0))])
    out = load_forecast_run(one, table, incremental=False).collect()
    firsts = {r["location_id"]: min(x["date"] for x in out if x["location_id"] == r["location_id"]) for r in out}
    assert firsts == {1: dt.date(2022, 3, 10), 2: dt.date(2022, 3, 9)}
    assert len(out) == 14


def test_incremental_copy_passes_gaps_and_half_written_batches(spark):
    db = fresh_database(spark, "s")
    source = spark.createDataFrame([(i, i % 11) for i in [1, 2, 2, 3, 10**9, 10**9 + 5]], "id BIGINT, score INT")
    incremental_copy(spark, source, f"{db}.replica", batch_rows=2, max_batches=1)
    # A killed run has left a row above the mark.
    spark.createDataFrame([(10**9, 10**9 % 11)], "id BIGINT, score INT").write.mode("append").saveAsTable(f"{db}.replica")
    out = incremental_copy(spark, source, f"{db}.replica", batch_rows=2)
    assert sorted(r[0] for r in out.collect()) == [1, 2, 3, 10**9, 10**9 + 5]


def test_csv_extract_keeps_every_text(spark):
    # Made-up texts that resemble markers of empty and missing values.
    texts = ["", None, "\\N", '"', '""', "a,b", "line\nbreak", " x ", "null"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")
    path = fresh_path(spark, "extract")
    export_csv(rows, path)
    assert dict(map(tuple, read_csv_extract(spark, path, "id INT, text STRING").collect())) == dict(enumerate(texts))


def test_payloads_are_judged_exactly(spark):
    day = '{"dt": 1, "temp": {"day": 1, "min": 0, "max": 2}}'
    nan = day.replace('"day": 1', '"day": "NaN"')
    # Made-up payloads: text behind the object, a NaN, and a faulty eighth day.
    bodies = {1: f'{{"daily": [{",".join([day] * 7)}]}} x', 2: f'{{"daily": [{",".join([nan] * 7)}]}}',
              3: f'{{"daily": [{",".join([day] * 7)}, 5]}}', 4: f'{{"daily": [{",".join([day] * 7)}]}}'}
    rows = spark.createDataFrame(list(bodies.items()), "payload_id BIGINT, body STRING").selectExpr(
        "payload_id", "1L AS location_id", "TIMESTAMP_NTZ '2022-01-01' AS fetched_at", "body")
    assert {r["payload_id"]: r["reason"] for r in forecast.parse_payloads(rows).collect()} == {
        1: "invalid_json", 2: "missing_value", 3: None, 4: None}


def test_only_one_whole_object_is_a_payload(spark):
    day = '{"dt": 1, "temp": {"day": 1, "min": 0, "max": 2}}'
    good = f'{{"daily": [{",".join([day] * 7)}]}}'
    # Made-up bodies, most of them deliberately corrupted.
    reasons = {
        good: None, f" \n{good}\t": None, good[:-1] + ', "timezone_offset": "x"}': None,
        "{}": "short_daily", " { } ": "short_daily", '{"daily": 5}': "short_daily",
        good + " {}": "invalid_json", good + " }": "invalid_json", good + " x}": "invalid_json",
        good + ", " + good: "invalid_json", good + "] [" + good: "invalid_json", f"[{good}]": "invalid_json",
        good + ', "a": {}': "invalid_json", good[:-1]: "invalid_json", good[:-1] + ",}": "invalid_json",
        good[:-1] + ', "a": "}': "invalid_json", good[:-1] + ', "a": {"b": 1}': "invalid_json",
        good.replace('"daily"', "'daily'"): "invalid_json", "": "invalid_json", "null": "invalid_json", "{": "invalid_json"}
    rows = spark.createDataFrame(list(enumerate(reasons)), "payload_id BIGINT, body STRING").selectExpr(
        "payload_id", "1L AS location_id", "TIMESTAMP_NTZ '2022-01-01' AS fetched_at", "body")
    found = {r["payload_id"]: r["reason"] for r in forecast.parse_payloads(rows).collect()}
    assert {body: found[number] for number, body in enumerate(reasons)} == reasons

"""Hand-built rows that exercise NULLs, ties, repeats and boundaries of each report."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lodestar.operators import forecast, nps, reports

T = dt.datetime
CHANNEL_SCHEMA = "sessionid STRING, userid BIGINT, channel STRING"
STAMP_SCHEMA = "sessionid STRING, ts TIMESTAMP_NTZ"
TXN_SCHEMA = "sessionid STRING, refunded BOOLEAN, amount BIGINT"

BASE_SESSIONS = [
    ("s1", 1, "search", T(2022, 1, 5, 10)),
    ("s2", 1, "social", T(2022, 1, 31, 23, 59, 59)),
    ("s3", 1, "social", T(2022, 2, 1)),
    ("s4", 2, "search", T(2022, 1, 10, 9)),
    ("s5", 2, "email", T(2022, 1, 10, 9)),
    ("s6", 3, "search", T(2022, 1, 20, 12)),
    ("s7", 4, "search", None),  # no timestamp row at all
]
BASE_TXNS = [("s1", False, 100), ("s1", True, 40), ("s3", None, 70), ("s4", False, None), ("s7", False, 500)]


def frames(spark, sessions=BASE_SESSIONS, txns=BASE_TXNS, extra_stamps=()):
    channels = spark.createDataFrame([(s, u, c) for s, u, c, _ in sessions], CHANNEL_SCHEMA)
    stamp_rows = [(s, ts) for s, u, c, ts in sessions if s != "s7"] + list(extra_stamps)
    stamps = spark.createDataFrame(stamp_rows, STAMP_SCHEMA)
    return channels, stamps, spark.createDataFrame(txns, TXN_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_monthly_active_users(spark):
    c, s, _ = frames(spark)
    assert rows(reports.monthly_active_users(c, s)) == [("2022-01", 3), ("2022-02", 1)]


def test_first_last_channel_breaks_ties_by_sessionid(spark):
    c, s, _ = frames(spark)
    assert rows(reports.first_last_channel(c, s)) == [
        (1, "search", "social"), (2, "search", "email"), (3, "search", "search")]


def test_top_users_by_gross_revenue(spark):
    c, _, t = frames(spark)
    out = [tuple(r) for r in reports.top_users_by_gross_revenue(c, t).collect()]
    assert out == [(4, 500), (1, 140), (2, 0), (3, 0)]


def test_monthly_channel_summary(spark):
    c, s, t = frames(spark)
    out = rows(reports.monthly_channel_summary(c, s, t))
    assert out == [("2022-01", "search", 3, 2, pytest.approx(2 / 3), 140, 100),
                   ("2022-02", "social", 1, 1, 1.0, 0, 0)]
    everything = rows(reports.monthly_channel_summary(c, s, t, include_unpaid=True))
    assert ("2022-01", "social", 1, 0, 0.0, 0, 0) in everything
    assert ("2022-01", "email", 1, 0, 0.0, 0, 0) in everything
    assert len(everything) == 4


def test_null_timestamp_session_is_last(spark):
    sessions = BASE_SESSIONS + [("s8", 3, "email", None)]
    c, s, t = frames(spark, sessions, extra_stamps=[("s8", None)])
    # s8 has a timestamp row holding NULL: it forms a NULL month and sorts last.
    assert (None, 1) in rows(reports.monthly_active_users(c, s))
    assert (3, "search", "email") in rows(reports.first_last_channel(c, s))
    assert rows(reports.monthly_channel_summary(c, s, t)) == rows(
        reports.monthly_channel_summary(*frames(spark)))


def test_anonymous_session(spark):
    sessions = BASE_SESSIONS + [("s9", None, "email", T(2022, 3, 2))]
    c, s, t = frames(spark, sessions, BASE_TXNS + [("s9", False, 9)])
    assert ("2022-03", 0) in rows(reports.monthly_active_users(c, s))
    assert rows(reports.first_last_channel(c, s)) == rows(reports.first_last_channel(*frames(spark)[:2]))
    assert (None, 9) in rows(reports.top_users_by_gross_revenue(c, t))
    assert ("2022-03", "email", 0, 0, None, 9, 9) in rows(reports.monthly_channel_summary(c, s, t))


def test_null_channel_session(spark):
    sessions = BASE_SESSIONS + [("s10", 3, None, T(2022, 1, 25))]
    c, s, t = frames(spark, sessions, BASE_TXNS + [("s10", False, 5)])
    assert (3, "search", None) in rows(reports.first_last_channel(c, s))
    assert (3, 5) in rows(reports.top_users_by_gross_revenue(c, t))
    assert rows(reports.monthly_channel_summary(c, s, t)) == rows(
        reports.monthly_channel_summary(*frames(spark)))


def test_reloaded_copies_count_once(spark):
    c, s, t = frames(spark)
    c2, s2 = c.unionByName(c), s.unionByName(s)
    assert rows(reports.monthly_channel_summary(c2, s2, t)) == rows(reports.monthly_channel_summary(c, s, t))
    assert rows(reports.user_session_sequence(c2, s2)) == rows(reports.user_session_sequence(c, s))


def test_session_sequence_and_path(spark):
    sessions = BASE_SESSIONS + [("s8", 3, "email", None)]
    c, s, _ = frames(spark, sessions, extra_stamps=[("s8", None)])
    seq = {r["sessionid"]: r["session_seq"] for r in reports.user_session_sequence(c, s).collect()}
    assert seq == {"s1": 1, "s2": 2, "s3": 3, "s4": 1, "s5": 2, "s6": 1, "s8": 2}
    path = {r["userid"]: list(r["channels"]) for r in reports.user_channel_path(c, s).collect()}
    assert path == {1: ["search", "social", "social"], 2: ["search", "email"], 3: ["search", "email"]}


def test_cohort_retention_counts_calendar_months(spark):
    sessions = [("a", 1, "x", T(2021, 12, 31)), ("b", 1, "x", T(2022, 1, 1)), ("c", 2, "x", T(2022, 1, 5))]
    c, s, _ = frames(spark, sessions, [])
    assert rows(reports.monthly_cohort_retention(c, s)) == [
        ("2021-12", 0, 1, 1), ("2021-12", 1, 1, 1), ("2022-01", 0, 1, 1)]


NPS_ROWS = ([(T(2022, 3, 16), x) for x in (10, 9, 8, 0)] + [(T(2022, 3, 17), x) for x in (7, 8)]
            + [(T(2022, 3, 18), x) for x in (6, 0, None)] + [(T(2022, 3, 19), x) for x in (10, 11, -1)]
            + [(T(2022, 3, 20), 9)] + [(T(2022, 3, 20), 7)] * 7 + [(T(2022, 3, 21), None), (None, 10)])


def nps_frame(spark):
    data = [(i + 1, ts, score) for i, (ts, score) in enumerate(NPS_ROWS)]
    return spark.createDataFrame(data, "id BIGINT, created_at TIMESTAMP_NTZ, score INT")


def test_daily_nps(spark):
    df = nps_frame(spark)
    out = dict((r["date"], r["nps_score"]) for r in nps.daily_nps(df.unionByName(df)).collect())
    assert out == {"2022-03-16": 0.25, "2022-03-17": 0.0, "2022-03-18": -1.0, "2022-03-19": 0.33,
                   "2022-03-20": 0.13, "2022-03-21": None, None: 0.0}


def test_exact_halves_round_away_from_zero(spark):
    # 29/200 = 0.145 exactly, which a double division would round down.
    data = [(i, T(2022, 1, 1), 10) for i in range(29)] + [(100 + i, T(2022, 1, 1), 8) for i in range(171)]
    df = spark.createDataFrame(data, "id BIGINT, created_at TIMESTAMP_NTZ, score INT")
    assert nps.daily_nps(df).first()["nps_score"] == 0.15
    neg = [(i, T(2022, 1, 1), 0) for i in range(29)] + [(100 + i, T(2022, 1, 1), 8) for i in range(171)]
    df = spark.createDataFrame(neg, "id BIGINT, created_at TIMESTAMP_NTZ, score INT")
    assert nps.daily_nps(df).first()["nps_score"] == -0.15


def test_nps_breakdown_law(spark):
    for r in nps.daily_breakdown(nps_frame(spark)).collect():
        assert r["promoters"] + r["passives"] + r["detractors"] + r["null_scores"] + r["out_of_range"] == r["responses"]


def test_rolling_nps_window(spark):
    data = [(1, T(2022, 1, 1), 10), (2, T(2022, 1, 7), 0), (3, T(2022, 1, 8), 9), (4, None, 0)]
    df = spark.createDataFrame(data, "id BIGINT, created_at TIMESTAMP_NTZ, score INT")
    out = {r["day"]: (r["responses"], r["nps_score"]) for r in nps.rolling_nps(df).collect()}
    assert out == {dt.date(2022, 1, 1): (1, 1.0), dt.date(2022, 1, 7): (2, 0.0), dt.date(2022, 1, 8): (2, 0.0)}


# Made-up landed CSV lines for the test.
CSV_LINES = ["name,gender", "Ada,F", "", "O'Neil,M", '"Lee, J",M', ",F", "Ada,F"]


def lines_frame(spark, files):
    data = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name STRING, line_no BIGINT, line STRING")


def payload(day0: dt.datetime, temps, elements=8, **extra):
    daily = [{"dt": int(day0.replace(tzinfo=dt.timezone.utc).timestamp()) + 86400 * i,
              "temp": {"day": temps + i, "min": temps - 5, "max": temps + 5}} for i in range(elements)]
    return json.dumps({"daily": daily, **extra})


def payload_frame(spark, rows_):
    return spark.createDataFrame(rows_, "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING")


def test_forecast_quarantine_reasons(spark):
    good = payload(T(2022, 3, 9, 3), 11.0)
    missing = json.loads(good)
    missing["daily"][3]["temp"].pop("day")
    text_value = json.loads(good)
    text_value["daily"][0]["dt"] = "soon"
    df = payload_frame(spark, [
        (1, 1, T(2022, 3, 9), good), (2, 1, T(2022, 3, 9), None), (3, 1, T(2022, 3, 9), good[:40]),
        (4, 1, T(2022, 3, 9), "[1, 2]"), (5, 1, T(2022, 3, 9), payload(T(2022, 3, 9, 3), 1.0, 6)),
        (6, 1, T(2022, 3, 9), json.dumps(missing)), (7, 1, T(2022, 3, 9), json.dumps(text_value)),
        (8, 1, T(2022, 3, 9), json.dumps({"lat": 1}))])
    out = dict((r["payload_id"], r["reason"]) for r in forecast.payload_quarantine(df).collect())
    assert out == {2: "null_body", 3: "invalid_json", 4: "invalid_json", 5: "short_daily",
                   6: "missing_value", 7: "missing_value", 8: "short_daily"}
    flat = forecast.flatten_forecast(df).orderBy("date").collect()
    assert [r["date"] for r in flat] == [dt.date(2022, 3, 9 + i) for i in range(7)]
    assert flat[0]["temp"] == 11.0 and flat[0]["min_temp"] == 6.0


def test_forecast_local_dates_and_lines(spark):
    body = json.dumps({"timezone_offset": 32400, "daily": [
        {"dt": 1646838000 + 86400 * i, "temp": {"day": 11, "min": -0.0, "max": 0.1 + 0.2}} for i in range(7)]})
    df = payload_frame(spark, [(1, 1, T(2022, 3, 9), body)])
    first = forecast.forecast_local_dates(df).where("position = 0").first()
    assert (first["utc_date"], first["local_date"]) == (dt.date(2022, 3, 9), dt.date(2022, 3, 10))
    line = forecast.forecast_csv_lines(df).where("position = 0").first()["line"]
    assert line == "2022-03-09,11.0,-0.0,0.30000000000000004"


def test_merge_prefers_newest_then_incoming(spark):
    hist = spark.createDataFrame(
        [(1, dt.date(2022, 3, 9), 1.0, 0.0, 2.0, T(2022, 3, 8)),
         (1, dt.date(2022, 3, 9), 3.0, 0.0, 2.0, T(2022, 3, 8)),
         (1, dt.date(2022, 3, 10), 5.0, 0.0, 2.0, None),
         (2, dt.date(2022, 3, 9), 7.0, 0.0, 2.0, T(2022, 3, 9))],
        "location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, created_date TIMESTAMP_NTZ")
    inc = spark.createDataFrame(
        [(1, dt.date(2022, 3, 10), 9.0, 0.0, 2.0, T(2021, 1, 1), 10),
         (2, dt.date(2022, 3, 9), 8.0, 0.0, 2.0, T(2022, 3, 9), 11)],
        "location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, created_date TIMESTAMP_NTZ, payload_id BIGINT")
    out = {(r["location_id"], r["date"].day): r["temp"] for r in forecast.merge_forecasts(hist, inc).collect()}
    assert out == {(1, 9): 3.0, (1, 10): 9.0, (2, 9): 8.0}


def test_plain_double_text_round_trips(spark):
    from lodestar.functions import plain_double_text
    values = [11.0, -0.0, 18.45, 0.1 + 0.2, 1e-7, 1.2345678901234567e-10, 1.2345678901234567e-20,
              -2.5e-300, 5e-324, 1e16, 123456789.125, -40.0]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = {r["x"]: r["t"] for r in df.select("x", plain_double_text("x").alias("t")).collect()}
    assert got[11.0] == "11.0" and got[18.45] == "18.45" and got[1e-7] == "0.0000001"
    assert got[1e16] == "10000000000000000.0" and got[-40.0] == "-40.0"
    for x, text in got.items():
        assert float(text) == x and "E" not in text and "." in text


def test_epoch_dates_in_named_zones(spark):
    from lodestar.functions import epoch_date, epoch_zone_date
    # 2022-03-09 15:00 UTC; 2022-03-13 06:30 UTC (just after the US spring change); 2022-11-06 04:30 UTC.
    rows = [(1646838000, "Asia/Seoul"), (1647153000, "America/New_York"), (1667709000, "America/New_York")]
    df = spark.createDataFrame(rows, "dt BIGINT, zone STRING")
    out = [(r["utc"], r["local"]) for r in df.select(
        epoch_date("dt").alias("utc"), epoch_zone_date("dt", F.col("zone")).alias("local")).collect()]
    assert out == [(dt.date(2022, 3, 9), dt.date(2022, 3, 10)), (dt.date(2022, 3, 13), dt.date(2022, 3, 13)),
                   (dt.date(2022, 11, 6), dt.date(2022, 11, 6))]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        again = [r[0] for r in df.select(epoch_zone_date("dt", "Asia/Seoul")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again[0] == dt.date(2022, 3, 10)


def test_a_heavily_copied_session_counts_once(spark):
    c, s, t = frames(spark)
    hot_c = spark.createDataFrame([("s1", 1, "search")] * 3000, CHANNEL_SCHEMA)
    hot_s = spark.createDataFrame([("s1", T(2022, 1, 5, 10))] * 3000, STAMP_SCHEMA)
    heavy = reports.monthly_channel_summary(c.unionByName(hot_c), s.unionByName(hot_s), t)
    assert rows(heavy) == rows(reports.monthly_channel_summary(c, s, t))


def test_revision_error_by_horizon(spark):
    fetches = [(1, 1, T(2022, 3, 9, 3), payload(T(2022, 3, 9, 3), 10.0)), (2, 1, T(2022, 3, 10, 3), payload(T(2022, 3, 10, 3), 13.0)),
               (3, None, T(2022, 3, 9, 3), payload(T(2022, 3, 9, 3), 1.0))]
    out = {(r["location_id"], r["horizon"]): (r["forecasts"], r["mean_abs_change"], r["max_abs_change"])
           for r in forecast.revision_error_by_horizon(payload_frame(spark, fetches)).collect()}
    # The first fetch said 11 for the 10th, the second 13; only its own day 0 was never revised.
    assert out[(1, 0)] == (2, 0.0, 0.0) and out[(1, 1)] == (2, 1.0, 2.0) and out[(None, 3)] == (1, 0.0, 0.0)


def test_row_counts_tell_null_from_empty_text(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("", 1), (None, 1), (None, 1), ("a", None)], "t STRING, n INT")
    assert rows(reports.row_counts({"x": df})) == [("x", 6, 4)]


def test_landed_json_files_load(spark, tmp_path):
    from lodestar.jobs.forecast import load_forecast_files
    from lodestar.session import fresh_database
    table = f"{fresh_database(spark, 's')}.history"
    (tmp_path / "a.json").write_text(payload(T(2022, 3, 9, 3), 11.0).replace(", ", ",\n"))
    assert load_forecast_files(spark, str(tmp_path), 5, table).count() == 7
    (tmp_path / "b.json").write_text('{"daily": [')
    with pytest.raises(ValueError, match="invalid_json"):
        load_forecast_files(spark, str(tmp_path), 5, table)
    assert {r["location_id"] for r in spark.table(table).collect()} == {5}

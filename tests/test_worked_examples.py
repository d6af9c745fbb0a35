"""Reports over a few rows whose results were worked out by hand: NULLs, ties and repeated rows included."""

import datetime as dt

from lodestar.operators import forecast, nps, reports
from tests.test_edge_cases import T, frames, payload, payload_frame, rows

D = dt.date
# User 1 comes by search and leaves by email; user 2's two sessions start together, so the smaller id is first.
SESSIONS = [
    ("a", 1, "search", T(2022, 1, 3, 8)),
    ("b", 1, "email", T(2022, 2, 7, 8)),
    ("c", 2, "social", T(2022, 1, 9, 9)),
    ("d", 2, "search", T(2022, 1, 9, 9)),
    ("e", None, "search", T(2022, 1, 4)),
    ("f", 3, None, T(2022, 1, 31, 23)),
    ("f", 3, None, T(2022, 1, 31, 23)),  # a reloaded copy
]
# A purchase of unknown refund state counts as neither gross nor net; "z" belongs to no session.
TXNS = [("a", False, 10), ("b", True, 5), ("c", False, 7), ("c", False, 7), ("d", None, 9), ("e", False, 2), ("z", False, 4),
        ("z", None, None)]


def data(spark):
    return frames(spark, SESSIONS, TXNS)


def test_touch_attribution(spark):
    assert rows(reports.touch_attribution(*data(spark), "first")) == [
        ("search", 1, 15, 10), ("social", 1, 14, 14), (None, 1, 0, 0)]
    assert rows(reports.touch_attribution(*data(spark), "last")) == [
        ("email", 1, 15, 10), ("search", 1, 14, 14), (None, 1, 0, 0)]


def test_active_users_by_day_and_week(spark):
    c, s, _ = data(spark)
    assert {str(day): n for day, n in rows(reports.daily_active_users(c, s))} == {
        "2022-01-03": 1, "2022-01-04": 0, "2022-01-09": 1, "2022-01-31": 1, "2022-02-07": 1}
    # 3 January 2022 is a Monday and the 9th the Sunday of the same week.
    assert {str(week): n for week, n in rows(reports.weekly_active_users(c, s))} == {
        "2022-01-03": 2, "2022-01-31": 1, "2022-02-07": 1}


def test_users_and_their_first_sessions(spark):
    c, s, _ = data(spark)
    assert rows(reports.new_users_by_first_channel(c, s)) == [
        ("2022-01", "search", 1), ("2022-01", "social", 1), ("2022-01", None, 1)]
    assert rows(reports.user_activity_span(c, s)) == [
        (1, 2, T(2022, 1, 3, 8), T(2022, 2, 7, 8), 2), (2, 2, T(2022, 1, 9, 9), T(2022, 1, 9, 9), 1),
        (3, 1, T(2022, 1, 31, 23), T(2022, 1, 31, 23), 1)]
    assert rows(reports.distinct_user_channels(c)) == sorted(
        [(1, "search", 1), (1, "email", 1), (2, "social", 1), (2, "search", 1), (None, "search", 1), (3, None, 1)], key=repr)
    assert rows(reports.channel_cohort_retention(c, s)) == [
        ("search", "2022-01", 0, 1, 1), ("search", "2022-01", 1, 1, 1), ("social", "2022-01", 0, 1, 1),
        (None, "2022-01", 0, 1, 1)]


def test_revenue_of_users_and_sessions(spark):
    c, s, t = data(spark)
    assert rows(reports.user_revenue_summary(c, t)) == [
        (1, 2, 2, 15, 10, 5), (2, 2, 2, 14, 14, 0), (3, 1, 0, 0, 0, 0), (None, 1, 1, 2, 2, 0)]
    facts = {r[0]: tuple(r[4:]) for r in reports.session_revenue_facts(c, s, t).collect()}
    assert facts == {"a": (1, 10, 10, 0), "b": (1, 5, 0, 5), "c": (2, 14, 14, 0), "d": (1, 0, 0, 0),
                     "e": (1, 2, 2, 0), "f": (0, 0, 0, 0)}
    assert {r[0]: r[3] for r in reports.paying_sessions(c, t).collect()} == {"a": 1, "b": 1, "c": 2, "d": 1, "e": 1}
    assert rows(reports.orphan_transactions(c, t)) == [("z", 2, 4)]


def test_cells(spark):
    top = reports.top_users_per_channel_month(*data(spark), k=1)
    assert rows(top) == [("2022-01", "search", 1, 1, 10), ("2022-01", "social", 1, 2, 14), ("2022-02", "email", 1, 1, 0)]
    weeks = {(str(r[0]), r[1]): tuple(r[2:]) for r in reports.weekly_channel_summary(*data(spark)).collect()}
    assert weeks == {("2022-01-03", "search"): (2, 2, 1.0, 12, 12), ("2022-01-03", "social"): (1, 1, 1.0, 14, 14),
                     ("2022-02-07", "email"): (1, 1, 1.0, 5, 0)}
    refunds = {(r[0], r[1]): tuple(r[2:]) for r in reports.channel_refund_rate(*data(spark)).collect()}
    assert refunds == {("2022-01", "search"): (12, 0, 0.0), ("2022-01", "social"): (14, 0, 0.0),
                       ("2022-02", "email"): (5, 5, 1.0)}


def test_sessions_known_to_one_table(spark):
    c, s, _ = frames(spark, SESSIONS[:2], [], extra_stamps=[("y", None)])
    c = c.where("sessionid = 'a'").union(spark.createDataFrame([("x", 9, "email")], c.schema))
    assert rows(reports.sessions_unmatched(c, s)) == [("b", "no_channel"), ("x", "no_timestamp"), ("y", "no_channel")]
    assert rows(reports.session_snapshot(c, s)) == sorted([
        ("a", 1, "search", T(2022, 1, 3, 8), True, True), ("b", None, None, T(2022, 2, 7, 8), False, True),
        ("x", 9, "email", None, True, False), ("y", None, None, None, False, True)], key=repr)


def test_forecast_revisions(spark):
    fetches = [(1, 1, T(2022, 3, 9, 3), payload(T(2022, 3, 9, 3), 10.0)),
               (2, 1, T(2022, 3, 11, 3), payload(T(2022, 3, 11, 3), 20.0)),
               (2, 1, T(2022, 3, 11, 3), payload(T(2022, 3, 11, 3), 20.0)),  # delivered twice
               (3, 1, T(2022, 3, 12, 3), None)]
    landed = payload_frame(spark, fetches)
    history = {r["date"]: (r["versions"], r["first_temp"], r["last_temp"], r["temp_change"])
               for r in forecast.revision_history(landed).collect()}
    assert len(history) == 9
    assert history[D(2022, 3, 10)] == (1, 11.0, 11.0, 0.0) and history[D(2022, 3, 11)] == (2, 12.0, 20.0, 8.0)
    assert rows(forecast.location_coverage(landed)) == [(1, 2, D(2022, 3, 9), D(2022, 3, 11), 1)]
    assert set(rows(forecast.refresh_replay(landed))) == {(1, D(2022, 3, 9), 7, 7), (1, D(2022, 3, 11), 9, 2)}


def test_monthly_temperature(spark):
    history = spark.createDataFrame(
        [(1, D(2022, 1, 1), 2.0, -1.0, 5.0), (1, D(2022, 1, 2), 4.0, None, 9.0), (1, None, 7.0, 7.0, 7.0)],
        "location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE")
    assert rows(forecast.monthly_temperature(history)) == [(1, "2022-01", 2, 3.0, -1.0, 9.0), (1, None, 1, 7.0, 7.0, 7.0)]


def test_nps_by_month_and_hour(spark):
    answers = [(1, T(2022, 1, 1, 9), 10), (1, T(2022, 1, 1, 9), 10), (2, T(2022, 1, 31, 9), 3), (3, T(2022, 2, 1, 9), 9),
               (4, T(2022, 2, 1, 17), None), (5, None, 8)]
    df = spark.createDataFrame(answers, "id BIGINT, created_at TIMESTAMP_NTZ, score INT")
    assert rows(nps.monthly_nps(df)) == [("2022-01", 2, 0.0), ("2022-02", 1, 1.0), (None, 1, 0.0)]
    assert rows(nps.hourly_nps(df)) == [(17, 0, None), (9, 3, 0.33), (None, 1, 0.0)]

"""Laws that hold for any input: checked on generated session, purchase and survey tables."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodestar.operators import nps, reports

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

session_rows = st.lists(
    st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(1, 6)),
              st.sampled_from(["search", "social", "Search", " social", None]),
              st.one_of(st.none(), st.datetimes(dt.datetime(2021, 12, 1), dt.datetime(2022, 2, 28))),
              st.booleans()),
    max_size=25)
txn_rows = st.lists(st.tuples(st.integers(0, 35), st.sampled_from([True, False, None]),
                              st.one_of(st.none(), st.integers(0, 1000))), max_size=25)


def frames(spark, sessions, txns):
    by_id = {}
    for sid, user, channel, ts, stamped in sessions:
        by_id.setdefault(f"s{sid}", (user, channel, ts, stamped))
    channels = [(k, u, c) for k, (u, c, _, _) in by_id.items()]
    stamps = [(k, ts) for k, (_, _, ts, stamped) in by_id.items() if stamped]
    c = spark.createDataFrame(channels + channels[:2], "sessionid STRING, userid BIGINT, channel STRING")
    s = spark.createDataFrame(stamps, "sessionid STRING, ts TIMESTAMP_NTZ")
    t = spark.createDataFrame([(f"s{i}", r, a) for i, r, a in txns],
                              "sessionid STRING, refunded BOOLEAN, amount BIGINT")
    return by_id, c, s, t


def brute_summary(by_id, txns):
    """Per cell, straight from the definitions, one session at a time."""
    per_session = defaultdict(list)
    for i, refunded, amount in txns:
        per_session[f"s{i}"].append((refunded, amount or 0))
    cells = defaultdict(lambda: {"users": set(), "paid": set(), "any": False, "gross": 0, "net": 0})
    for sid, (user, channel, ts, stamped) in by_id.items():
        if not stamped or ts is None or channel is None:
            continue
        cell = cells[(ts.strftime("%Y-%m"), channel)]
        bought = per_session.get(sid, [])
        if user is not None:
            cell["users"].add(user)
            if bought:
                cell["paid"].add(user)
        cell["any"] |= bool(bought)
        cell["gross"] += sum(a for r, a in bought if r is not None)
        cell["net"] += sum(a for r, a in bought if r is False)
    return {k: (len(v["users"]), len(v["paid"]), v["gross"], v["net"]) for k, v in cells.items() if v["any"]}


@SETTINGS
@given(sessions=session_rows, txns=txn_rows)
def test_summary_matches_brute_force_and_laws(spark, sessions, txns):
    by_id, c, s, t = frames(spark, sessions, txns)
    got = {(r["year_month"], r["channel"]): r for r in reports.monthly_channel_summary(c, s, t).collect()}
    expected = brute_summary(by_id, txns)
    assert {k: (r["unique_users"], r["paid_users"], r["gross_revenue"], r["net_revenue"])
            for k, r in got.items()} == expected
    for r in got.values():
        assert r["paid_users"] <= r["unique_users"]
        assert r["net_revenue"] <= r["gross_revenue"]
    repartitioned = reports.monthly_channel_summary(c.repartition(3), s.repartition(2), t.repartition(4))
    assert sorted(map(tuple, repartitioned.collect()), key=repr) == sorted(map(tuple, got.values()), key=repr)


@SETTINGS
@given(sessions=session_rows)
def test_sequence_numbers_each_user_from_one(spark, sessions):
    _, c, s, _ = frames(spark, sessions, [])
    seqs = defaultdict(list)
    for r in reports.user_session_sequence(c, s).collect():
        seqs[r["userid"]].append(r["session_seq"])
    for values in seqs.values():
        assert sorted(values) == list(range(1, len(values) + 1))


@SETTINGS
@given(scores=st.lists(st.tuples(st.one_of(st.none(), st.dates(dt.date(2022, 1, 1), dt.date(2022, 1, 5))),
                                 st.one_of(st.none(), st.integers(-2, 12))), max_size=40))
def test_nps_stays_within_bounds(spark, scores):
    rows = [(i, None if d is None else dt.datetime.combine(d, dt.time(12)), sc) for i, (d, sc) in enumerate(scores)]
    df = spark.createDataFrame(rows, "id BIGINT, created_at TIMESTAMP_NTZ, score INT")
    for r in nps.daily_nps(df).collect():
        assert r["nps_score"] is None or -1.0 <= r["nps_score"] <= 1.0
    for r in nps.daily_breakdown(df).collect():
        assert r["promoters"] + r["passives"] + r["detractors"] + r["null_scores"] + r["out_of_range"] == r["responses"]


history_rows = st.lists(
    st.tuples(st.integers(1, 2), st.integers(0, 4), st.one_of(st.none(), st.integers(-5, 5)),
              st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 9)),
    max_size=20)


def forecast_frame(spark, rows, incoming: bool):
    base = dt.date(2022, 3, 1)
    data = [(loc, base + dt.timedelta(days=d), None if t is None else float(t), 0.0, 1.0,
             None if v is None else dt.datetime(2022, 3, 1, v), pid) for loc, d, t, v, pid in rows]
    schema = ("location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, "
              "created_date TIMESTAMP_NTZ, payload_id BIGINT")
    df = spark.createDataFrame(data, schema)
    return df if incoming else df.drop("payload_id")


@SETTINGS
@given(history=history_rows, first=history_rows, second=history_rows)
def test_forecast_merge_is_order_free_and_idempotent(spark, history, first, second):
    from lodestar.operators.forecast import merge_forecasts
    h = forecast_frame(spark, history, False)
    a, b = forecast_frame(spark, first, True), forecast_frame(spark, second, True)
    at_once = merge_forecasts(h, a.unionByName(b))
    in_steps = merge_forecasts(merge_forecasts(h, a), b)
    replayed = merge_forecasts(merge_forecasts(in_steps, b), a)
    rows = sorted(map(tuple, at_once.collect()), key=repr)
    assert rows == sorted(map(tuple, in_steps.collect()), key=repr)
    assert rows == sorted(map(tuple, replayed.collect()), key=repr)
    keys = [(r[0], r[1]) for r in rows]
    assert len(keys) == len(set(keys))

"""Approximate reports stay within their stated error against exact brute-force counts."""

import pytest
from pyspark.sql import functions as F

from lodestar.jobs import nps as nps_jobs
from lodestar.jobs import sessions
from lodestar.operators.sessions import distinct_sessions
from lodestar.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_monthly_active_users(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = dict(tuple(r) for r in sessions.monthly_active_users(spark, d).collect())
    approx = dict(tuple(r) for r in sessions.approx_monthly_active_users(spark, d).collect())
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_channel_unique_users(spark, request, folder):
    d = request.getfixturevalue(folder)
    c = distinct_sessions(read_table(spark, d, "user_session_channel"))
    exact = {r[0]: (r[1], r[2]) for r in c.groupBy("channel").agg(
        F.count_distinct("userid"), F.count(F.lit(1))).collect()}
    approx = {r[0]: (r[1], r[2]) for r in sessions.approx_channel_unique_users(spark, d).collect()}
    assert set(approx) == set(exact)
    for ch, (users, n) in exact.items():
        assert approx[ch][1] == n
        assert abs(approx[ch][0] - users) <= 0.05 * users


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_amount_quantiles_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    c = distinct_sessions(read_table(spark, d, "user_session_channel")).select("sessionid", "channel")
    t = read_table(spark, d, "session_transaction").where("amount IS NOT NULL")
    amounts = {}
    for r in t.join(c, "sessionid").select("channel", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    out = {r["channel"]: r for r in sessions.transaction_amount_quantiles(spark, d).collect()}
    assert set(out) == set(amounts)
    for ch, values in amounts.items():
        values.sort()
        n = len(values)
        assert out[ch]["transactions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[ch][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (ch, col)


def test_sampled_daily_nps_is_a_sample(spark, sf001):
    full = {r["date"]: r for r in nps_jobs.nps_daily_breakdown(spark, sf001).collect()}
    sample = nps_jobs.sampled_daily_nps(spark, sf001).collect()
    assert sample
    total = sum(r["sampled_responses"] for r in sample)
    scored = sum(r["responses"] - r["null_scores"] for r in full.values())
    assert 0.05 * scored < total < 0.15 * scored
    for r in sample:
        assert r["date"] in full
        assert r["nps_score"] is None or -1.0 <= r["nps_score"] <= 1.0


def test_approx_counts_are_zero_without_known_users(spark):
    from lodestar.operators import reports
    channels = spark.createDataFrame([("a", None, "email"), ("b", None, "email"), ("c", 5, "search")],
                                     "sessionid STRING, userid BIGINT, channel STRING")
    stamps = spark.createDataFrame([("a", None), ("b", None), ("c", None)], "sessionid STRING, ts TIMESTAMP_NTZ")
    out = {r["channel"]: (r["unique_users"], r["sessions"])
           for r in reports.approx_channel_unique_users(channels).collect()}
    assert out == {"email": (0, 2), "search": (1, 1)}
    only_anonymous = channels.where("userid IS NULL")
    assert [tuple(r) for r in reports.approx_monthly_active_users(only_anonymous, stamps).collect()] == [(None, 0)]

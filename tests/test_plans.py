"""Physical plans stay JVM-side, avoid Cartesian products, prune columns and share shuffles."""

import contextlib
import importlib
import io
import re

import pytest


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))


def test_reports_read_only_needed_columns(spark, sf001):
    sessions = importlib.import_module("lodestar.jobs.sessions")
    text = plan_text(sessions.monthly_active_users(spark, sf001))
    assert "ReadSchema: struct<sessionid:string,userid:bigint>" in text
    assert "channel:string" not in text


def test_summary_shuffles_each_input_once(spark, sf001, no_broadcast):
    sessions = importlib.import_module("lodestar.jobs.sessions")
    text = plan_text(sessions.monthly_channel_summary_report(spark, sf001))
    assert text.count("FileScan parquet") == 3
    assert len(re.findall(r"Exchange hashpartitioning\(sessionid", text)) == 3
    assert "SortMergeJoin" in text


def test_forecast_body_parsed_once(spark, sf001):
    forecast = importlib.import_module("lodestar.jobs.forecast")
    for name in ("forecast_flatten", "forecast_payload_quarantine", "forecast_csv_lines"):
        plan = plan_text(getattr(forecast, name)(spark, sf001))
        # One parse of the whole body, and one of the days taken from it.
        assert plan.count("from_json(StructField(timezone") == plan.count("from_json(StructField(dt") == 1, name


def test_top_k_per_cell_limits_before_shuffle(spark, sf001):
    sessions = importlib.import_module("lodestar.jobs.sessions")
    assert plan_text(sessions.top_users_per_channel_month(spark, sf001)).count("WindowGroupLimit") >= 1


def test_reload_copies_collapse_before_the_shuffle(spark, sf001, no_broadcast):
    sessions = importlib.import_module("lodestar.jobs.sessions")
    text = plan_text(sessions.monthly_channel_summary_report(spark, sf001))
    # The dedupe of each session table starts with a map-side partial aggregate.
    assert text.count("partial_first(") >= 2

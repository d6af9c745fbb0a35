"""Web-analytics report jobs over the session tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import growth, journeys, reports, spellings
from lodestar.plans.publish import build_summary_table, create_table_as, full_refresh
from lodestar.session import fresh_database
from lodestar.sources.tables import read_table

#: The tables that arrive in whole reloads, whose copies the row counts show.
RELOADED_TABLES = ("user_session_channel", "session_timestamp", "session_transaction", "nps", "name_gender_lines",
                   "forecast_payloads", "weather_forecast")


def _channels(spark, d):
    return read_table(spark, d, "user_session_channel")


def _stamps(spark, d):
    return read_table(spark, d, "session_timestamp")


def _txns(spark, d):
    return read_table(spark, d, "session_transaction")


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per calendar month of session start."""
    return reports.monthly_active_users(_channels(spark, source_dir), _stamps(spark, source_dir))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per calendar day of session start."""
    return reports.daily_active_users(_channels(spark, source_dir), _stamps(spark, source_dir))


def weekly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per Monday-based week of session start."""
    return reports.weekly_active_users(_channels(spark, source_dir), _stamps(spark, source_dir))


def approx_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users per month (HyperLogLog), for fast dashboards."""
    return reports.approx_monthly_active_users(_channels(spark, source_dir), _stamps(spark, source_dir))


def approx_channel_unique_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users and exact sessions per channel over all time."""
    return reports.approx_channel_unique_users(_channels(spark, source_dir))


def first_last_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's channel of their earliest and of their latest session."""
    return reports.first_last_channel(_channels(spark, source_dir), _stamps(spark, source_dir))


def first_last_channel_first10(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last channel of the ten users with the smallest ids."""
    return reports.first_last_channel(_channels(spark, source_dir), _stamps(spark, source_dir), limit=10)


def first_touch_revenue_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and revenue credited to the channel of each user's first session."""
    return reports.touch_attribution(_channels(spark, source_dir), _stamps(spark, source_dir),
                                     _txns(spark, source_dir), "first")


def last_touch_revenue_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and revenue credited to the channel of each user's last session."""
    return reports.touch_attribution(_channels(spark, source_dir), _stamps(spark, source_dir),
                                     _txns(spark, source_dir), "last")


def new_users_by_first_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """New users per month and channel of their first session."""
    return reports.new_users_by_first_channel(_channels(spark, source_dir), _stamps(spark, source_dir))


def top_users_by_gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten users with the largest gross revenue, refunded purchases included."""
    return reports.top_users_by_gross_revenue(_channels(spark, source_dir), _txns(spark, source_dir))


def user_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: sessions, paying sessions, gross, net and refunded revenue."""
    return reports.user_revenue_summary(_channels(spark, source_dir), _txns(spark, source_dir))


def session_revenue_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per session: who, channel, when and what it earned."""
    return reports.session_revenue_facts(_channels(spark, source_dir), _stamps(spark, source_dir),
                                         _txns(spark, source_dir))


def paying_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions with at least one purchase row, with the number of such rows."""
    return reports.paying_sessions(_channels(spark, source_dir), _txns(spark, source_dir))


def transaction_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile purchase amount per channel."""
    return reports.transaction_amount_quantiles(_channels(spark, source_dir), _txns(spark, source_dir))


def channel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and channel with a purchase: visitors, payers and conversion rate."""
    return reports.channel_conversion(_channels(spark, source_dir), _stamps(spark, source_dir),
                                      _txns(spark, source_dir))


def channel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and channel: gross revenue including refunds and net revenue excluding them."""
    return reports.channel_revenue(_channels(spark, source_dir), _stamps(spark, source_dir),
                                   _txns(spark, source_dir))


def channel_refund_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and channel: gross revenue, refunded amount and refunded share."""
    return reports.channel_refund_rate(_channels(spark, source_dir), _stamps(spark, source_dir),
                                       _txns(spark, source_dir))


def monthly_channel_summary_all_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly channel summary keeping every cell, with zeros where nobody paid."""
    return reports.monthly_channel_summary(_channels(spark, source_dir), _stamps(spark, source_dir),
                                           _txns(spark, source_dir), include_unpaid=True)


def monthly_channel_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary as a DataFrame, without storing it."""
    return reports.monthly_channel_summary(_channels(spark, source_dir), _stamps(spark, source_dir),
                                           _txns(spark, source_dir))


def monthly_channel_summary(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Store the monthly channel summary as a new table ``monthly_channel_summary``.

    Creating it fails, writing nothing, when the table already exists in
    ``database`` (a fresh database by default).
    """
    database = database or fresh_database(spark, "channel_summary")
    return create_table_as(monthly_channel_summary_report(spark, source_dir),
                           f"{database}.monthly_channel_summary")


def channel_summary_publish(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild the published summary; it is swapped in only when the new result has rows."""
    database = database or fresh_database(spark, "channel_summary")
    return build_summary_table(spark, monthly_channel_summary_report(spark, source_dir),
                               f"{database}.monthly_channel_summary")


def weekly_channel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly counterpart of the monthly channel summary, keeping every cell."""
    return reports.weekly_channel_summary(_channels(spark, source_dir), _stamps(spark, source_dir),
                                          _txns(spark, source_dir))


def top_users_per_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three users with the largest net revenue in each month and channel."""
    return reports.top_users_per_channel_month(_channels(spark, source_dir), _stamps(spark, source_dir),
                                               _txns(spark, source_dir))


def user_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: sessions, first and last session time and active months."""
    return reports.user_activity_span(_channels(spark, source_dir), _stamps(spark, source_dir))


def user_session_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's sessions numbered in time order."""
    return reports.user_session_sequence(_channels(spark, source_dir), _stamps(spark, source_dir))


def user_channel_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's channels in session order."""
    return reports.user_channel_path(_channels(spark, source_dir), _stamps(spark, source_dir))


def channel_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often users move from one channel to the next between successive sessions."""
    return journeys.channel_transitions(_channels(spark, source_dir), _stamps(spark, source_dir))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per first-seen month and how many return each later month."""
    return reports.monthly_cohort_retention(_channels(spark, source_dir), _stamps(spark, source_dir))


def channel_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention per first-session channel."""
    return reports.channel_cohort_retention(_channels(spark, source_dir), _stamps(spark, source_dir))


def distinct_user_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct user and channel pairs with their session counts."""
    return reports.distinct_user_channels(_channels(spark, source_dir))


def session_snapshot(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the clean session table ``sessions`` and return it as stored.

    Each run replaces the table in one step, so a daily rebuild never leaves
    readers with a partial snapshot.
    """
    database = database or fresh_database(spark, "sessions")
    snapshot = reports.session_snapshot(_channels(spark, source_dir), _stamps(spark, source_dir))
    return full_refresh(snapshot, f"{database}.sessions")


def sessions_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions present in only one of the channel and timestamp tables."""
    return reports.sessions_unmatched(_channels(spark, source_dir), _stamps(spark, source_dir))


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase rows whose session is unknown to the channel table."""
    return reports.orphan_transactions(_channels(spark, source_dir), _txns(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and distinct-row counts of every reloaded table."""
    return reports.row_counts({name: read_table(spark, source_dir, name) for name in RELOADED_TABLES})


def channel_summary_by_first_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly channel summary by the channel that first brought each user."""
    return reports.channel_summary_by_first_channel(_channels(spark, source_dir), _stamps(spark, source_dir),
                                                    _txns(spark, source_dir))


def cohort_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running payers and revenue of monthly user cohorts, month by month."""
    return reports.cohort_lifetime_value(_channels(spark, source_dir), _stamps(spark, source_dir),
                                         _txns(spark, source_dir))


def user_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of every paying user."""
    return reports.user_rfm_scores(_channels(spark, source_dir), _stamps(spark, source_dir),
                                   _txns(spark, source_dir))


def monthly_user_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users each month are new, stayed, came back or were lost."""
    return growth.monthly_user_growth(_channels(spark, source_dir), _stamps(spark, source_dir))


def time_to_first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long new users take to buy, by the channel that brought them."""
    return growth.time_to_first_purchase(_channels(spark, source_dir), _stamps(spark, source_dir),
                                         _txns(spark, source_dir))


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions credited to each channel by what would be lost without it."""
    return journeys.markov_channel_attribution(_channels(spark, source_dir), _stamps(spark, source_dir),
                                               _txns(spark, source_dir))


def channel_spelling_map(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write the lookup table ``channel_spellings``: one clean spelling for every channel as written."""
    database = database or fresh_database(spark, "sessions")
    return full_refresh(spellings.channel_spelling_map(_channels(spark, source_dir)), f"{database}.channel_spellings")

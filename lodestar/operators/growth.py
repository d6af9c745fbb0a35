"""User growth: who is new, stays, comes back or leaves, and how long new users take to buy.

Only sessions with a known user and time count. Each user is reduced to one small row first, bounded by
the calendar however many sessions they have, so that a very active user costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import month_index, month_text
from lodestar.operators.relational import materialize
from lodestar.operators.sessions import session_order_key, timed_sessions


def known_sessions(channels: DataFrame, stamps: DataFrame,
                   columns: tuple[str, ...] = ("sessionid", "userid", "channel")) -> DataFrame:
    """Sessions whose user and time are both known."""
    return timed_sessions(channels, stamps, columns).where(F.col("userid").isNotNull() & F.col("ts").isNotNull())


def paid_marks(txns: DataFrame) -> DataFrame:
    """``sessionid, paid``: the sessions with a purchase row, whatever became of the purchase."""
    return txns.select("sessionid").distinct().withColumn("paid", F.lit(True))


def monthly_user_growth(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """``year_month, active_users, new_users, retained_users, returning_users, lost_users``.

    One row per month from the first to the last with a session, quiet ones too. An active user is new,
    or retained if also active in the month before, else returning; a lost one was active in the month
    before only.
    """
    users = (known_sessions(channels, stamps, ("sessionid", "userid")).groupBy("userid")
             .agg(F.array_sort(F.collect_set(month_index("ts"))).alias("months")))

    def change(month, kind):
        return F.struct(month.alias("month"), kind.alias("kind"))

    joined = F.transform("months", lambda m, i: change(m, F.when(i == 0, "new").when(
        F.get("months", i - 1) == m - 1, "retained").otherwise("returning")))
    left = F.transform(F.filter("months", lambda m: ~F.array_contains("months", m + 1)),
                       lambda m: change(m + 1, F.lit("lost")))
    counts = materialize(users.select(F.inline(F.concat(joined, left))).groupBy("month").agg(
        *[F.count(F.when(F.col("kind") == kind, True)).alias(f"{kind}_users")
          for kind in ("new", "retained", "returning", "lost")])
        .withColumn("active_users", F.col("new_users") + F.col("retained_users") + F.col("returning_users")))
    calendar = counts.where("active_users > 0").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    names = ["active_users", "new_users", "retained_users", "returning_users", "lost_users"]
    return (calendar.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("month"))
            .join(counts, "month", "left").fillna(0, names)
            .select(month_text(F.col("month")).alias("year_month"), *names))


def time_to_first_purchase(channels: DataFrame, stamps: DataFrame, txns: DataFrame) -> DataFrame:
    """``first_channel, days, at_risk, buyers, share_without_purchase`` (a Kaplan-Meier estimate).

    One row per channel of users' first sessions and number of days after which some of them bought
    first. Users without a purchase are followed up to the date of the latest session of all, so
    recent ones count only for the days that have passed.
    """
    sessions = known_sessions(channels, stamps).join(paid_marks(txns), "sessionid", "left")
    users = sessions.groupBy("userid").agg(
        F.min_by("channel", session_order_key()).alias("first_channel"), F.to_date(F.min("ts")).alias("start"),
        F.to_date(F.min(F.when(F.col("paid"), F.col("ts")))).alias("bought"), F.to_date(F.max("ts")).alias("last"))
    # From here on, a row per channel and pair of dates.
    groups = materialize(users.groupBy("first_channel", "start", "bought").agg(
        F.count(F.lit(1)).alias("users"), F.max("last").alias("last")))
    latest = groups.agg(F.max("last")).first()[0]
    followed = F.datediff(F.coalesce("bought", F.lit(latest).cast("date")), "start")
    per_day = groups.groupBy("first_channel", followed.alias("days")).agg(
        F.sum("users").alias("users"),
        F.coalesce(F.sum(F.when(F.col("bought").isNotNull(), F.col("users"))), F.lit(0)).alias("buyers"))
    channel = Window.partitionBy("first_channel")
    at_risk = F.sum("users").over(channel.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0))
    survived = F.product(1 - F.col("buyers") / F.col("at_risk")).over(
        channel.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return (per_day.withColumn("at_risk", at_risk).where("buyers > 0")
            .select("first_channel", "days", "at_risk", "buyers", survived.alias("share_without_purchase")))

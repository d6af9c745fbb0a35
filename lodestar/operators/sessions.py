"""Session-level inputs shared by every web-analytics report.

A *session* is one row of the channel table (who came, through which channel);
its start time lives in the timestamp table and its purchases in the
transaction table. Reload copies are collapsed on ``sessionid`` (a repeated
``sessionid`` always repeats the whole row), which also leaves both session
tables hash-partitioned on ``sessionid`` so their join adds no extra shuffle.
Purchases are reduced to one row per session *before* any join, so a session
with many purchases never multiplies session rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions import month_label
from lodestar.operators.relational import dedupe_on


def distinct_sessions(channels: DataFrame,
                      columns: tuple[str, ...] = ("sessionid", "userid", "channel")) -> DataFrame:
    """One row per session of the channel table, keeping ``columns`` (``sessionid`` first).

    Since rows sharing a ``sessionid`` are copies, distinct rows over any
    projection that keeps ``sessionid`` are still one per session; a report that
    needs no channel does not read it.
    """
    return dedupe_on(channels.select(*columns), ["sessionid"])


def distinct_stamps(stamps: DataFrame) -> DataFrame:
    """One row per session of the timestamp table: ``sessionid, ts``."""
    return dedupe_on(stamps.select("sessionid", "ts"), ["sessionid"])


def timed_sessions(channels: DataFrame, stamps: DataFrame,
                   columns: tuple[str, ...] = ("sessionid", "userid", "channel")) -> DataFrame:
    """Sessions that have a timestamp row: ``columns`` of the channel table plus ``ts``.

    Sessions without a timestamp row are dropped (inner join); a stored NULL
    ``ts`` is kept.
    """
    return distinct_sessions(channels, columns).join(distinct_stamps(stamps), "sessionid", "inner")


def session_revenue(txns: DataFrame) -> DataFrame:
    """Purchases reduced to one row per ``sessionid``.

    ``transactions`` counts rows (repeats are real purchases); ``gross_revenue``
    sums amounts whose ``refunded`` is known (true or false), ``net_revenue``
    those not refunded, ``refunded_amount`` those refunded. A NULL amount adds 0.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0))
    refunded = F.col("refunded")
    return txns.groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(refunded.isNotNull(), amount).otherwise(0)).alias("gross_revenue"),
        F.sum(F.when(refunded == F.lit(False), amount).otherwise(0)).alias("net_revenue"),
        F.sum(F.when(refunded == F.lit(True), amount).otherwise(0)).alias("refunded_amount"),
    )


REVENUE_COLUMNS = ("transactions", "gross_revenue", "net_revenue", "refunded_amount")


def with_revenue(sessions: DataFrame, txns: DataFrame) -> DataFrame:
    """Left-join per-session revenue onto sessions; sessions without purchases get zeros."""
    joined = sessions.join(session_revenue(txns), "sessionid", "left")
    return joined.fillna(0, subset=list(REVENUE_COLUMNS))


def session_order_key(ts: str = "ts", sessionid: str = "sessionid") -> Column:
    """Sort key of a user's sessions: ``ts`` ascending with NULL last, then ``sessionid``."""
    return F.struct(F.col(ts).isNull().alias("ts_missing"), F.col(ts).alias("ts"),
                    F.col(sessionid).alias("sessionid"))


def session_order(ts: str = "ts", sessionid: str = "sessionid") -> list[Column]:
    """The same order as :func:`session_order_key`, as window sort expressions."""
    return [F.col(ts).asc_nulls_last(), F.col(sessionid).asc()]


def time_bucket() -> Column:
    """The hour of a session, as text; sessions without a time follow, by the start of their id."""
    return F.coalesce(F.date_format("ts", "yyyy-MM-dd HH"), F.concat(F.lit("~"), F.substring("sessionid", 1, 3)))


def cell_sessions(channels: DataFrame, stamps: DataFrame, txns: DataFrame,
                  period: Column | None = None, period_name: str = "year_month") -> DataFrame:
    """Timed sessions that belong to a (period, channel) cell, with their revenue.

    The period is the 'yyyy-MM' month by default. Cells need a known time and
    channel, so sessions with a NULL ``ts`` or ``channel`` are left out.
    """
    label = month_label("ts") if period is None else period
    sessions = (timed_sessions(channels, stamps)
                .where(F.col("ts").isNotNull() & F.col("channel").isNotNull())
                .withColumn(period_name, label))
    return with_revenue(sessions, txns)

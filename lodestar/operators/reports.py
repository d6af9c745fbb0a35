"""Web-analytics reports over sessions, timestamps and purchases.

Inputs are the raw tables: ``channels`` (sessionid, userid, channel), ``stamps``
(sessionid, ts) and ``txns`` (sessionid, refunded, amount). Channels are compared
exactly as stored; nothing is normalised. Per-user work is written as aggregates
(``min_by``/``max_by``, sums) rather than per-user windows, because aggregates
combine partially before the shuffle and so tolerate one user owning a large
share of all sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import day_label, month_index, month_label, month_text, safe_ratio, week_start
from lodestar.operators.relational import materialize, numbered_in_order, ordered_list, score_thresholds
from lodestar.operators.sessions import (
    cell_sessions, distinct_sessions, distinct_stamps, session_order, session_order_key,
    session_revenue, time_bucket, timed_sessions, with_revenue,
)


# Reports that need only who and when read no channel.
USER_ONLY = ("sessionid", "userid")

# ---------------------------------------------------------------- active users

def active_users_by(channels: DataFrame, stamps: DataFrame, label, name: str) -> DataFrame:
    """Distinct non-NULL users per ``label`` of the session time (NULL label kept)."""
    sessions = timed_sessions(channels, stamps, USER_ONLY)
    return (sessions.groupBy(label.alias(name))
            .agg(F.count_distinct("userid").alias("active_users")))


def monthly_active_users(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """``year_month, active_users``: distinct users per 'yyyy-MM' of session start."""
    return active_users_by(channels, stamps, month_label("ts"), "year_month")


def daily_active_users(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """``date, active_users``: distinct users per 'yyyy-MM-dd' of session start."""
    return active_users_by(channels, stamps, day_label("ts"), "date")


def weekly_active_users(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """``week_start, active_users``: distinct users per Monday-based week."""
    return active_users_by(channels, stamps, week_start("ts"), "week_start")


def approx_distinct(col: str, lg_config_k: int = 14):
    """Estimated distinct non-NULL values of ``col`` from a HyperLogLog sketch.

    ``lg_config_k`` 14 gives a relative standard error of about 0.8%, so an
    estimate stays within 5% of the exact count with a wide margin. Sketches
    are small binary buffers that merge map-side, so only fixed-size sketches
    per group cross the shuffle, never the distinct values themselves.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_monthly_active_users(channels: DataFrame, stamps: DataFrame,
                                lg_config_k: int = 14) -> DataFrame:
    """Monthly active users estimated with HyperLogLog sketches, for fast dashboards."""
    sessions = timed_sessions(channels, stamps, USER_ONLY)
    return (sessions.groupBy(month_label("ts").alias("year_month"))
            .agg(approx_distinct("userid", lg_config_k).alias("active_users")))


def approx_channel_unique_users(channels: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``channel, unique_users, sessions``: estimated distinct users and exact sessions per channel."""
    return (distinct_sessions(channels).groupBy("channel")
            .agg(approx_distinct("userid", lg_config_k).alias("unique_users"),
                 F.count(F.lit(1)).alias("sessions")))


# ------------------------------------------------------- first and last touch

def _first_last(sessions: DataFrame) -> DataFrame:
    key = session_order_key()
    return (sessions.where(F.col("userid").isNotNull()).groupBy("userid")
            .agg(F.min_by("channel", key).alias("first_channel"),
                 F.max_by("channel", key).alias("last_channel")))


def first_last_channel(channels: DataFrame, stamps: DataFrame, limit: int | None = None) -> DataFrame:
    """``userid, first_channel, last_channel`` of every known user.

    Sessions order by ``ts`` (NULL last) then ``sessionid``. With ``limit`` only
    the users with the smallest ids are returned.
    """
    result = _first_last(timed_sessions(channels, stamps))
    if limit is not None:
        result = result.orderBy("userid").limit(limit)
    return result


def touch_attribution(channels: DataFrame, stamps: DataFrame, txns: DataFrame,
                      touch: str = "first") -> DataFrame:
    """``channel, users, gross_revenue, net_revenue`` credited by first or last touch.

    Each known user is credited, with all the revenue of their timed sessions,
    to the channel of their first (or last) session.
    """
    if touch not in ("first", "last"):
        raise ValueError("touch must be 'first' or 'last'")
    pick = F.min_by if touch == "first" else F.max_by
    sessions = with_revenue(timed_sessions(channels, stamps), txns)
    per_user = (sessions.where(F.col("userid").isNotNull()).groupBy("userid")
                .agg(pick("channel", session_order_key()).alias("channel"),
                     F.sum("gross_revenue").alias("gross_revenue"),
                     F.sum("net_revenue").alias("net_revenue")))
    return per_user.groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("gross_revenue").cast("long").alias("gross_revenue"),
        F.sum("net_revenue").cast("long").alias("net_revenue"))


def new_users_by_first_channel(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """``year_month, channel, new_users``: users counted at the month and channel of their first session."""
    first = (timed_sessions(channels, stamps).where(F.col("userid").isNotNull())
             .groupBy("userid")
             .agg(F.min_by(F.struct(month_label("ts").alias("year_month"), F.col("channel")),
                           session_order_key()).alias("first")))
    return (first.groupBy(F.col("first.year_month").alias("year_month"),
                          F.col("first.channel").alias("channel"))
            .agg(F.count(F.lit(1)).alias("new_users")))


# ------------------------------------------------------------------ revenue

def top_users_by_gross_revenue(channels: DataFrame, txns: DataFrame, k: int = 10) -> DataFrame:
    """``userid, sum_amount``: the ``k`` users with the largest gross revenue.

    Gross counts refunded purchases too but not those whose refund state is
    unknown. No timestamp is needed. Anonymous sessions form one NULL user.
    Ties go to the smaller user id, NULL last.
    """
    per_user = (with_revenue(distinct_sessions(channels), txns).groupBy("userid")
                .agg(F.sum("gross_revenue").cast("long").alias("sum_amount")))
    return per_user.orderBy(F.col("sum_amount").desc(), F.col("userid").asc_nulls_last()).limit(k)


def user_revenue_summary(channels: DataFrame, txns: DataFrame) -> DataFrame:
    """Per user (anonymous sessions as one NULL user): sessions, paying sessions and revenue."""
    sessions = with_revenue(distinct_sessions(channels), txns)
    return sessions.groupBy("userid").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("transactions") > 0, True)).alias("paid_sessions"),
        F.sum("gross_revenue").cast("long").alias("gross_revenue"),
        F.sum("net_revenue").cast("long").alias("net_revenue"),
        F.sum("refunded_amount").cast("long").alias("refunded_amount"))


def session_revenue_facts(channels: DataFrame, stamps: DataFrame, txns: DataFrame) -> DataFrame:
    """One wide row per session: who, channel, when (NULL if unknown) and its revenue."""
    sessions = distinct_sessions(channels).join(distinct_stamps(stamps), "sessionid", "left")
    return with_revenue(sessions, txns).select(
        "sessionid", "userid", "channel", "ts", "transactions", "gross_revenue",
        "net_revenue", "refunded_amount")


def paying_sessions(channels: DataFrame, txns: DataFrame) -> DataFrame:
    """Sessions with at least one purchase row, with the number of such rows."""
    return (distinct_sessions(channels).join(session_revenue(txns), "sessionid", "inner")
            .select("sessionid", "userid", "channel", "transactions"))


def transaction_amount_quantiles(channels: DataFrame, txns: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 purchase amount per channel.

    ``percentile_approx`` keeps a mergeable quantile summary per channel; with
    ``accuracy`` 10000 the rank error is at most 0.01% of the channel's rows.
    """
    rows = (txns.where(F.col("amount").isNotNull()).select("sessionid", "amount")
            .join(distinct_sessions(channels).select("sessionid", "channel"), "sessionid", "inner"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
            .select("channel", "transactions",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# -------------------------------------------------------- month-channel cells

def _cell_users(channels: DataFrame, stamps: DataFrame, txns: DataFrame,
                period=None, period_name: str = "year_month") -> DataFrame:
    """Per (cell, user): paid flag and revenue; anonymous sessions form a NULL user."""
    return (cell_sessions(channels, stamps, txns, period, period_name)
            .groupBy(period_name, "channel", "userid")
            .agg(F.max(F.col("transactions") > 0).alias("paid"),
                 F.sum("gross_revenue").alias("gross_revenue"),
                 F.sum("net_revenue").alias("net_revenue"),
                 F.sum("refunded_amount").alias("refunded_amount")))


def channel_cells(channels: DataFrame, stamps: DataFrame, txns: DataFrame,
                  period=None, period_name: str = "year_month") -> DataFrame:
    """Every (period, channel) cell with users, payers, purchase flag and revenue.

    Two aggregates in one pass: first per (cell, user), then per cell, so a user
    with many sessions or purchases is counted once and revenue is summed once.
    """
    known = F.col("userid").isNotNull()
    return (_cell_users(channels, stamps, txns, period, period_name)
            .groupBy(period_name, "channel")
            .agg(F.count("userid").alias("unique_users"),
                 F.count(F.when(known & F.col("paid"), True)).alias("paid_users"),
                 F.max("paid").alias("has_purchase"),
                 F.sum("gross_revenue").cast("long").alias("gross_revenue"),
                 F.sum("net_revenue").cast("long").alias("net_revenue"),
                 F.sum("refunded_amount").cast("long").alias("refunded_amount"))
            .withColumn("conversion_rate", safe_ratio("paid_users", "unique_users")))


def weekly_channel_summary(channels: DataFrame, stamps: DataFrame, txns: DataFrame) -> DataFrame:
    """Visitors, payers, conversion and revenue per Monday-based week and channel, every cell."""
    cells = channel_cells(channels, stamps, txns, week_start("ts"), "week_start")
    return cells.select("week_start", *SUMMARY_COLUMNS[1:])


SUMMARY_COLUMNS = ("year_month", "channel", "unique_users", "paid_users", "conversion_rate",
                   "gross_revenue", "net_revenue")


def monthly_channel_summary(channels: DataFrame, stamps: DataFrame, txns: DataFrame,
                            include_unpaid: bool = False) -> DataFrame:
    """Visitors, payers, conversion rate, gross and net revenue per month and channel.

    By default only cells where some session (anonymous ones too) has a
    purchase row are kept; ``include_unpaid`` keeps every cell, with zeros.
    """
    cells = channel_cells(channels, stamps, txns)
    if not include_unpaid:
        cells = cells.where("has_purchase")
    return cells.select(*SUMMARY_COLUMNS)


def channel_summary_by_first_channel(channels: DataFrame, stamps: DataFrame, txns: DataFrame) -> DataFrame:
    """The monthly summary by the channel of each user's first session instead of each session's own.

    ``year_month, first_channel, unique_users, paid_users, conversion_rate, gross_revenue, net_revenue``
    of the cells with a purchase. First sessions order by time, an unknown one last, then by id. A
    user's months are gathered in one small list, bounded by the calendar, beside the first channel.
    """
    sessions = with_revenue(timed_sessions(channels, stamps).where(F.col("userid").isNotNull()), txns)
    order = session_order_key()
    months = sessions.groupBy("userid", month_label("ts").alias("year_month")).agg(
        F.min(order).alias("first"), F.min_by("channel", order).alias("channel"),
        F.max(F.col("transactions") > 0).alias("paid"), F.sum("gross_revenue").alias("gross"), F.sum("net_revenue").alias("net"))
    users = months.groupBy("userid").agg(
        F.min_by("channel", "first").alias("first_channel"),
        F.collect_list(F.struct("year_month", "paid", "gross", "net")).alias("months"))
    cells = (users.where(F.col("first_channel").isNotNull()).select("first_channel", F.inline("months"))
             .where(F.col("year_month").isNotNull()).groupBy("year_month", "first_channel").agg(
                 F.count(F.lit(1)).alias("unique_users"), F.count(F.when(F.col("paid"), True)).alias("paid_users"),
                 F.sum("gross").cast("long").alias("gross_revenue"), F.sum("net").cast("long").alias("net_revenue")))
    return cells.where("paid_users > 0").select(
        "year_month", "first_channel", "unique_users", "paid_users",
        safe_ratio("paid_users", "unique_users").alias("conversion_rate"), "gross_revenue", "net_revenue")


def channel_conversion(channels: DataFrame, stamps: DataFrame, txns: DataFrame,
                       include_unpaid: bool = False) -> DataFrame:
    """``year_month, channel, unique_users, paid_users, conversion_rate``."""
    return monthly_channel_summary(channels, stamps, txns, include_unpaid).select(*SUMMARY_COLUMNS[:5])


def channel_revenue(channels: DataFrame, stamps: DataFrame, txns: DataFrame) -> DataFrame:
    """``year_month, channel, gross_revenue, net_revenue`` for every cell."""
    return (cell_sessions(channels, stamps, txns).groupBy("year_month", "channel")
            .agg(F.sum("gross_revenue").cast("long").alias("gross_revenue"),
                 F.sum("net_revenue").cast("long").alias("net_revenue")))


def channel_refund_rate(channels: DataFrame, stamps: DataFrame, txns: DataFrame) -> DataFrame:
    """``year_month, channel, gross_revenue, refunded_amount, refund_rate`` for every cell."""
    return (cell_sessions(channels, stamps, txns).groupBy("year_month", "channel")
            .agg(F.sum("gross_revenue").cast("long").alias("gross_revenue"),
                 F.sum("refunded_amount").cast("long").alias("refunded_amount"))
            .withColumn("refund_rate", safe_ratio("refunded_amount", "gross_revenue")))


def top_users_per_channel_month(channels: DataFrame, stamps: DataFrame, txns: DataFrame,
                                k: int = 3) -> DataFrame:
    """The ``k`` users with the largest net revenue in each cell (ties by smaller id).

    The ``rank <= k`` filter over a row-number window lets Spark keep only the
    top ``k`` rows per cell on each map task before the shuffle.
    """
    per_user = (cell_sessions(channels, stamps, txns).where(F.col("userid").isNotNull())
                .groupBy("year_month", "channel", "userid")
                .agg(F.sum("net_revenue").cast("long").alias("net_revenue")))
    w = Window.partitionBy("year_month", "channel").orderBy(F.col("net_revenue").desc(),
                                                           F.col("userid").asc())
    return (per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year_month", "channel", F.col("rank").cast("int").alias("rank"),
                    "userid", "net_revenue"))


# ------------------------------------------------------------- user journeys

def user_activity_span(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """Per user: sessions, first and last session time, distinct active months."""
    return (timed_sessions(channels, stamps, USER_ONLY).where(F.col("userid").isNotNull())
            .groupBy("userid")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count_distinct(month_label("ts")).alias("active_months")))


def user_session_sequence(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """``userid, sessionid, ts, session_seq``: each user's sessions numbered in time order.

    Numbering is spread over (user, hour) buckets so a very active user is not
    sorted by a single task.
    """
    sessions = (timed_sessions(channels, stamps, USER_ONLY).where(F.col("userid").isNotNull())
                .select("userid", "sessionid", "ts"))
    return numbered_in_order(sessions, ["userid"], session_order(), time_bucket(),
                             name="session_seq").select("userid", "sessionid", "ts", "session_seq")


def user_channel_path(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """``userid, channels, sessions``: the channel of each session in time order."""
    sessions = timed_sessions(channels, stamps).where(F.col("userid").isNotNull())
    path = ordered_list(sessions, ["userid"],
                        [F.col("ts").isNull(), F.col("ts"), F.col("sessionid")],
                        F.col("channel"), time_bucket(), "channels")
    return path.withColumn("sessions", F.size("channels").cast("long"))


def _cohorts(users: DataFrame, extra: list[str]) -> DataFrame:
    """Counts per (``extra``, cohort, months_since) from per-user ``months`` arrays."""
    active = users.select(*extra, F.array_min("months").alias("cohort"),
                          F.explode("months").alias("m"))
    counts = (active.groupBy(*extra, "cohort",
                             (F.col("m") - F.col("cohort")).cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Every cohort is active in its own month, so its size is the months_since = 0 count.
    cohort = Window.partitionBy(*extra, "cohort")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(cohort)
    label = F.format_string("%04d-%02d", (F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1)
    return counts.select(*extra, label.alias("cohort_month"), "months_since",
                         size.alias("cohort_users"), "active_users")


def monthly_cohort_retention(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """Users per first-seen month and how many are active 0, 1, 2, ... months later.

    One aggregate per user gathers the set of months they were active in
    (bounded by the calendar, however many sessions the user has); the cohort
    is its smallest month.
    """
    users = (timed_sessions(channels, stamps, USER_ONLY)
             .where(F.col("ts").isNotNull() & F.col("userid").isNotNull())
             .groupBy("userid").agg(F.collect_set(month_index("ts")).alias("months")))
    return _cohorts(users, [])


def channel_cohort_retention(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """Monthly cohort retention split by the channel of each user's first session.

    ``first_channel, cohort_month, months_since, cohort_users, active_users``.
    Only sessions with a known user and time count; the first session orders
    by ``ts`` then ``sessionid``. One aggregate per user yields both the first
    channel and the calendar-bounded set of active months.
    """
    users = (timed_sessions(channels, stamps)
             .where(F.col("ts").isNotNull() & F.col("userid").isNotNull())
             .groupBy("userid")
             .agg(F.min_by("channel", session_order_key()).alias("first_channel"),
                  F.collect_set(month_index("ts")).alias("months")))
    return _cohorts(users, ["first_channel"])


def distinct_user_channels(channels: DataFrame) -> DataFrame:
    """``userid, channel, sessions`` for every distinct pair (NULLs as values)."""
    return (distinct_sessions(channels).groupBy("userid", "channel")
            .agg(F.count(F.lit(1)).alias("sessions")))


def cohort_lifetime_value(channels: DataFrame, stamps: DataFrame, txns: DataFrame) -> DataFrame:
    """Running payers and net revenue per monthly cohort and month since its users' first session.

    ``cohort_month, months_since, cohort_users, paid_users, net_revenue, revenue_per_user``, for every
    month up to the latest one of any session, quiet ones too. Only sessions with a known user and time
    count. A user's months are gathered in one small map, bounded by the calendar; a payer is counted
    in the month of the first purchase, so that the counts of the months add up.
    """
    sessions = with_revenue(timed_sessions(channels, stamps, USER_ONLY)
                            .where(F.col("ts").isNotNull() & F.col("userid").isNotNull()), txns)
    months = sessions.groupBy("userid", month_index("ts").alias("month")).agg(
        F.max(F.col("transactions") > 0).alias("paid"), F.sum("net_revenue").alias("net"))
    users = months.groupBy("userid").agg(
        F.min("month").alias("cohort"), F.min(F.when(F.col("paid"), F.col("month"))).alias("first_paid"),
        F.max("month").alias("last"), F.collect_list(F.struct("month", "net")).alias("months"))
    cells = materialize(
        users.select("cohort", "last", F.explode(F.transform("months", lambda m: F.struct(
            m["month"].alias("month"), m["net"].alias("net"), (m["month"] == F.col("cohort")).cast("int").alias("first"),
            F.coalesce(m["month"] == F.col("first_paid"), F.lit(False)).cast("int").alias("payer")))).alias("m"))
        .groupBy("cohort", F.col("m.month").alias("month")).agg(
            F.sum("m.first").alias("users"), F.sum("m.payer").alias("payers"), F.sum("m.net").alias("net"),
            F.max("last").alias("last")))
    latest = cells.agg(F.max("last")).first()[0]
    grid = cells.select("cohort").distinct().select(
        "cohort", F.explode(F.sequence("cohort", F.lit(latest).cast("int"))).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long") for name in ("users", "payers", "net")}
    return (grid.join(cells, ["cohort", "month"], "left")
            .select(month_text(F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
                    total["users"].alias("cohort_users"), total["payers"].alias("paid_users"), total["net"].alias("net_revenue"))
            .withColumn("revenue_per_user", safe_ratio("net_revenue", "cohort_users")))


def user_rfm_scores(channels: DataFrame, stamps: DataFrame, txns: DataFrame, scores: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to ``scores`` (the best) of every paying user.

    ``userid, last_paid_ts, paid_sessions, net_revenue`` and a score for each of the three: users with
    equal values score alike. Only sessions with a known user and time count.
    """
    paid = (timed_sessions(channels, stamps, USER_ONLY).where(F.col("ts").isNotNull() & F.col("userid").isNotNull())
            .join(session_revenue(txns), "sessionid"))
    users = materialize(paid.groupBy("userid").agg(
        F.max("ts").alias("last_paid_ts"), F.count(F.lit(1)).alias("paid_sessions"),
        F.sum("net_revenue").cast("long").alias("net_revenue")))

    def score(column: str) -> Column:
        kind = users.schema[column].dataType
        reached = [F.coalesce(F.col(column) >= F.lit(least).cast(kind), F.lit(False)).cast("int")
                   for least in score_thresholds(users, column, scores)]
        return sum(reached, F.lit(1)).cast("int")

    return users.select("*", score("last_paid_ts").alias("recency_score"), score("paid_sessions").alias("frequency_score"),
                        score("net_revenue").alias("monetary_score"))


# ---------------------------------------------------------- data reconciliation

def session_snapshot(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """One row per session known to either table, with both halves and presence flags."""
    c = distinct_sessions(channels).withColumn("_in_c", F.lit(True))
    s = distinct_stamps(stamps).withColumn("_in_t", F.lit(True))
    return (c.join(s, "sessionid", "full_outer")
            .select("sessionid", "userid", "channel", "ts",
                    F.coalesce("_in_c", F.lit(False)).alias("in_channel_table"),
                    F.coalesce("_in_t", F.lit(False)).alias("in_timestamp_table")))


def sessions_unmatched(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """Sessions found in only one table; ``side`` says which half is missing."""
    c = channels.select("sessionid").distinct().withColumn("_c", F.lit(True))
    s = stamps.select("sessionid").distinct().withColumn("_t", F.lit(True))
    both = c.join(s, "sessionid", "full_outer")
    return (both.where(F.col("_c").isNull() | F.col("_t").isNull())
            .select("sessionid", F.when(F.col("_t").isNull(), "no_timestamp")
                    .otherwise("no_channel").alias("side")))


def orphan_transactions(channels: DataFrame, txns: DataFrame) -> DataFrame:
    """Purchase rows whose session is unknown: count and amount per session id."""
    per_session = txns.groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast("long").alias("amount_sum"))
    known = channels.select("sessionid").distinct()
    return per_session.join(known, "sessionid", "left_anti")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, distinct_rows`` for each named table (NULLs equal NULLs).

    One aggregate per table: rows are grouped on all columns (partial counts
    before the shuffle), then the groups and their sizes are summed. Texts are
    grouped by their SHA-256 digest, so long ones never cross the network.
    """
    parts = []
    for name, df in tables.items():
        keys = [F.unhex(F.sha2(c, 256)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes]
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

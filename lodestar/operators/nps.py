"""Net Promoter Score from survey responses.

Promoters score 9 or 10, passives 7 or 8, detractors 0 to 6. The score is
``(promoters - detractors) / n`` as a fraction in [-1, 1], rounded to two
decimals with exact halves away from zero, where ``n`` counts non-NULL scores
(out-of-range scores included, as the source system stores them). Responses
replicated twice share an ``id`` and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions import day_label, month_label, net_share_score
from lodestar.operators.relational import dedupe_on

PROMOTER = (9, 10)
PASSIVE = (7, 8)
DETRACTOR_RANGE = (0, 6)


def distinct_responses(responses: DataFrame) -> DataFrame:
    return dedupe_on(responses, ["id"])


def is_promoter(score: Column) -> Column:
    return score.isin(*PROMOTER)


def is_detractor(score: Column) -> Column:
    return score.between(*DETRACTOR_RANGE)


def score_counts(responses: DataFrame, label: Column, name: str) -> DataFrame:
    """Per label: ``responses``, ``n`` (non-NULL scores), ``promoters``, ``detractors``."""
    score = F.col("score")
    return (responses.groupBy(label.alias(name))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count(score).alias("n"),
                 F.count(F.when(is_promoter(score), True)).alias("promoters"),
                 F.count(F.when(is_detractor(score), True)).alias("detractors")))


def daily_nps(responses: DataFrame) -> DataFrame:
    """``date, nps_score`` per 'yyyy-MM-dd' of ``created_at``.

    Responses without a date form a NULL date whose score is 0.0 when it has
    any scored response (it matches no day's promoter or detractor counts), so
    the published table keeps the shape of the original summary job.
    """
    counts = score_counts(distinct_responses(responses), day_label("created_at"), "date")
    return daily_score_from_counts(counts)


def daily_score_from_counts(counts: DataFrame) -> DataFrame:
    """``date, nps_score`` from per-date ``n, promoters, detractors`` counts."""
    score = F.when(F.col("date").isNull(), F.when(F.col("n") > 0, F.lit(0.0))).otherwise(
        net_share_score("promoters", "detractors", "n"))
    return counts.select("date", score.alias("nps_score"))


def monthly_nps(responses: DataFrame) -> DataFrame:
    """``year_month, responses, nps_score`` (responses = scored responses)."""
    counts = score_counts(distinct_responses(responses), month_label("created_at"), "year_month")
    return counts.select("year_month", F.col("n").alias("responses"),
                         net_share_score("promoters", "detractors", "n").alias("nps_score"))


def hourly_nps(responses: DataFrame) -> DataFrame:
    """``hour, responses, nps_score`` per hour of day (0-23) of ``created_at`` over all days.

    Shows when promoters and detractors answer; responses without a time form
    a NULL hour. ``responses`` counts scored responses.
    """
    counts = score_counts(distinct_responses(responses), F.hour("created_at"), "hour")
    return counts.select("hour", F.col("n").alias("responses"),
                         net_share_score("promoters", "detractors", "n").alias("nps_score"))


def daily_breakdown(responses: DataFrame) -> DataFrame:
    """Per date label: responses by promoter, passive, detractor, NULL and out of range."""
    score = F.col("score")
    return (distinct_responses(responses).groupBy(day_label("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count(F.when(is_promoter(score), True)).alias("promoters"),
                 F.count(F.when(score.isin(*PASSIVE), True)).alias("passives"),
                 F.count(F.when(is_detractor(score), True)).alias("detractors"),
                 F.count(F.when(score.isNull(), True)).alias("null_scores"),
                 F.count(F.when(~score.between(0, 10), True)).alias("out_of_range")))


def rolling_nps(responses: DataFrame, window_days: int = 7) -> DataFrame:
    """``day, responses, nps_score`` over the ``window_days`` days ending on each day.

    Each day's counts are sent to the days whose window covers it (a small
    fan-out of the per-day aggregate) and summed there, which avoids a global
    window that would run in a single task.
    """
    daily = score_counts(distinct_responses(responses).where(F.col("created_at").isNotNull()),
                         F.to_date("created_at"), "day")
    fanned = (daily.withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
              .withColumn("_target", F.date_add("day", F.col("_shift"))))
    summed = (fanned.groupBy(F.col("_target").alias("day"))
              .agg(F.max(F.col("_shift") == 0).alias("_has_day"),
                   F.sum("n").alias("n"), F.sum("promoters").alias("promoters"),
                   F.sum("detractors").alias("detractors")))
    return (summed.where("_has_day")
            .select("day", F.col("n").cast("long").alias("responses"),
                    net_share_score("promoters", "detractors", "n").alias("nps_score")))


def sampled_daily_nps(responses: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Daily NPS estimated from a random sample of distinct responses.

    Returns ``date, sampled_responses, nps_score``. A hash of the id and ``seed`` chooses the
    responses before copies are removed, so only the sample is shuffled and a rerun takes the same
    responses whatever the file layout.
    """
    parts = 1_000_000
    chosen = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)) < round(fraction * parts)
    sample = distinct_responses(responses.where(chosen))
    counts = score_counts(sample, day_label("created_at"), "date")
    return counts.select("date", F.col("n").alias("sampled_responses"),
                         F.when(F.col("date").isNull(), F.when(F.col("n") > 0, F.lit(0.0)))
                         .otherwise(net_share_score("promoters", "detractors", "n")).alias("nps_score"))

"""User journeys: moves from one session to the next, and the credit that channels earn by them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.growth import known_sessions, paid_marks
from lodestar.operators.relational import materialize
from lodestar.operators.sessions import session_order_key, time_bucket, timed_sessions

#: Channels with a smaller share of the sessions are judged together; so there are at most 100 others.
LEAST_PERCENT = 1


def neighbours(df: DataFrame, group: Sequence[str], order: Column, spread: Column, value: Column) -> DataFrame:
    """``group`` columns, ``before``, ``after``: the ``value`` structs of every two successive rows.

    The first row of a group has a NULL before it and the last one a NULL after it. ``spread`` is a
    coarse bucket that is monotone in ``order``: rows are compared within (group, bucket), and only each
    bucket's first and last values are looked at together, so a hot group is spread over many tasks.
    ``df`` is read twice and should be stored; ``spread`` and group keys must not be NULL.
    """
    rows = df.select(*group, order.alias("_order"), spread.alias("_bucket"), value.alias("_value"))
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy("_order")
    inner = (rows.withColumn("after", F.lead("_value").over(in_bucket)).where(F.col("after").isNotNull())
             .select(*group, F.col("_value").alias("before"), "after"))
    ends = rows.groupBy(*group, "_bucket").agg(F.min_by("_value", "_order").alias("first"),
                                               F.max_by("_value", "_order").alias("last"))
    over = Window.partitionBy(*group).orderBy("_bucket")
    ends = ends.select(*group, "first", "last", F.lag("last").over(over).alias("before"),
                       F.lead("first").over(over).alias("next"))
    nothing = F.lit(None).cast(ends.schema["first"].dataType)
    pairs = F.array_compact(F.array(
        F.struct("before", F.col("first").alias("after")),
        F.when(F.col("next").isNull(), F.struct(F.col("last").alias("before"), nothing.alias("after")))))
    return inner.unionByName(ends.select(*group, F.inline(pairs)))


def channel_transitions(channels: DataFrame, stamps: DataFrame) -> DataFrame:
    """``from_channel, to_channel, transitions, users``: moves between successive sessions of a user."""
    sessions = materialize(timed_sessions(channels, stamps).where(F.col("userid").isNotNull()))
    moves = neighbours(sessions, ["userid"], session_order_key(), time_bucket(), F.struct("channel"))
    return (moves.where(F.col("before").isNotNull() & F.col("after").isNotNull())
            .groupBy(F.col("before.channel").alias("from_channel"), F.col("after.channel").alias("to_channel"), "userid")
            .agg(F.count(F.lit(1)).alias("moves"))
            .groupBy("from_channel", "to_channel")
            .agg(F.sum("moves").alias("transitions"), F.count(F.lit(1)).alias("users")))


def _reach(steps: np.ndarray, start: np.ndarray, converts: np.ndarray) -> float:
    """Chance to reach conversion from the start, by the chances of steps between channels."""
    return float(start @ np.linalg.solve(np.eye(len(steps)) - steps, converts))


def removal_effects(moves: list[tuple]) -> list[tuple]:
    """``(channel, removal_effect, conversions)`` from counted steps ``(from, to, count)``.

    Channels are 1-tuples; "start", "conversion" and "loss" are the other states. A channel's effect is
    the share of conversions that would be lost if every step into it led to loss.
    """
    counts = defaultdict(int)
    for origin, target, count in moves:
        counts[origin, target] += count
    names = sorted({s for pair in counts for s in pair if isinstance(s, tuple)}, key=repr)
    table = np.array([[counts[a, b] for b in [*names, "conversion", "loss"]] for a in ["start", *names]], dtype=float)
    converted = float(table[:, -2].sum())
    if not converted:
        return [(name, 0.0, 0.0) for name, in names]
    table /= table.sum(axis=1, keepdims=True)
    start, steps, converts = table[0, :-2], table[1:, :-2], table[1:, -2]
    whole = _reach(steps, start, converts)
    effects = []
    for i in range(len(names)):
        open_ = np.arange(len(names)) != i
        effects.append(max(0.0, 1 - _reach(steps * open_, start * open_, converts) / whole))
    return [(name, effect, converted * effect / sum(effects)) for (name,), effect in zip(names, effects, strict=True)]


def markov_channel_attribution(channels: DataFrame, stamps: DataFrame, txns: DataFrame) -> DataFrame:
    """``channel, removal_effect, conversions``: credit by what would be lost without a channel.

    A user's sessions are cut into journeys after each paid one; the steps of all journeys form a Markov
    chain. Unknown channels and those with under one percent of the sessions are one, NULL. Spark counts
    the steps; only their table, of at most 101 channels squared, reaches the driver.
    """
    spark = channels.sparkSession
    sessions = materialize(known_sessions(channels, stamps).join(paid_marks(txns), "sessionid", "left")
                           .withColumn("paid", F.coalesce("paid", F.lit(False))))
    sizes = sessions.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"))
    frequent = [r["channel"] for r in sizes.where(F.col("channel").isNotNull()).where(
        F.col("sessions") * 100 >= F.lit(sessions.count()) * LEAST_PERCENT).collect()]
    state = F.struct(F.when(F.col("channel").isin(frequent), F.col("channel")).alias("channel"), "paid")
    pairs = neighbours(sessions, ["userid"], session_order_key(), time_bucket(), state)
    moves = []
    for before, after, count in pairs.groupBy("before", "after").agg(F.count(F.lit(1))).collect():
        origin = before and (before["channel"],)
        target = after and (after["channel"],)
        if origin and (before["paid"] or not target):
            moves.append((origin, "conversion" if before["paid"] else "loss", count))
        if target:
            moves.append((origin if origin and not before["paid"] else "start", target, count))
    return spark.createDataFrame(removal_effects(moves), "channel STRING, removal_effect DOUBLE, conversions DOUBLE")

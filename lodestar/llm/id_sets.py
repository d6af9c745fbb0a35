"""Sets of row ids that are sent to every executor only while they are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST = 1_000_000


def broadcast_if_small(ids: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """Mark ``ids``, a small-rowed stored table, for broadcast if it has at most ``most`` rows.

    A join with it then needs no shuffle of the wide side; a larger set is joined by a shuffle.
    """
    return F.broadcast(ids) if ids.count() <= most else ids

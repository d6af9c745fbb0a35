"""One spelling for channels that are written in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodestar.operators.relational import materialize
from lodestar.operators.sessions import distinct_sessions


def plain_spelling(text: str) -> str:
    """``text`` in Unicode's NFKC form and lower case, with letters, marks and numbers only."""
    folded = unicodedata.normalize("NFKC", text).lower()
    return "".join(c for c in folded if unicodedata.category(c)[0] in "LMN")


@F.pandas_udf(StringType())
def _plain_spellings(texts: pd.Series) -> pd.Series:
    return texts.map(plain_spelling)


def channel_spelling_map(channels: DataFrame) -> DataFrame:
    """``channel, sessions, clean_channel`` of every channel as written, NULL left out.

    Channels with the same plain spelling share the clean one: that with the most sessions, then the
    smallest. A channel without any letter or number stands for itself. Only distinct channels are
    folded, after the sessions are counted.
    """
    counts = (distinct_sessions(channels, ("sessionid", "channel")).where(F.col("channel").isNotNull())
              .groupBy("channel").agg(F.count(F.lit(1)).alias("sessions")))
    plain = materialize(materialize(counts).withColumn("plain", _plain_spellings("channel")))
    written = plain.withColumn("own", F.when(F.col("plain") == "", F.col("channel")).otherwise(""))
    clean = written.groupBy("plain", "own").agg(
        F.min_by("channel", F.struct(-F.col("sessions"), "channel")).alias("clean_channel"))
    return written.join(clean, ["plain", "own"]).select("channel", "sessions", "clean_channel")

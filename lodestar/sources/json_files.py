"""Landed JSON responses of the forecast service.

Many responses are packed into one file, since a file for each would soon be millions. A record is a
header line of JSON that says which response it is, then the response as received, and ends with the
ASCII record separator. That character can't stand in valid JSON, whereas line breaks can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = "\x1e"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_HEADER = "payload_id BIGINT, location_id BIGINT, fetched_at STRING, characters BIGINT"


def pack_payloads(payloads: DataFrame, path: str) -> None:
    """Write the responses with a body (``payload_id, location_id, fetched_at, body``) to a new folder."""
    header = F.to_json(F.struct("payload_id", "location_id",
                                F.date_format("fetched_at", TIME_FORMAT).alias("fetched_at"),
                                F.char_length("body").alias("characters")))
    (payloads.where(F.col("body").isNotNull()).select(F.concat(header, F.lit("\n"), "body").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


def read_packed_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, payload_id, location_id, fetched_at, body`` of every record at ``path``.

    Large files are read in parts. Bodies aren't judged here, but one that isn't as long as its header
    says, since it was cut or holds a separator, keeps a separator at its end, so that no parser takes
    it for whole. A record without a readable header has a NULL ``payload_id``.
    """
    record = spark.read.option("lineSep", SEPARATOR).text(path).where("value != ''").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.from_json(F.substring_index("value", "\n", 1), _HEADER).alias("header"),
        F.when(F.contains("value", F.lit("\n")), F.expr("substring(value, instr(value, '\n') + 1)")).alias("body"))
    whole = F.char_length("body") == F.col("header.characters")
    return record.select(
        "file_path", F.when(F.col("header.fetched_at").isNotNull(), F.col("header.payload_id")).alias("payload_id"),
        "header.location_id", F.expr("try_cast(header.fetched_at AS TIMESTAMP_NTZ)").alias("fetched_at"),
        F.when(whole, F.col("body")).otherwise(F.concat(F.coalesce("body", F.lit("")), F.lit(SEPARATOR))).alias("body"))


def read_payload_files(spark: SparkSession, path: str, location_id: int) -> DataFrame:
    """``payload_id, location_id, fetched_at, body`` of files that hold one response each.

    ``path`` is a folder, a file or a pattern that holds the responses for one location. The id is
    a hash of the file's path, so a file that is read again is the same payload; the fetch time is
    the file's modification time in UTC. Bodies are not judged here: a broken file is a payload
    with a broken body.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    files = spark.read.text(path, wholetext=True).select("value", "_metadata.file_path",
                                                         "_metadata.file_modification_time")
    return files.select(
        F.xxhash64("file_path").alias("payload_id"), F.lit(location_id).cast("long").alias("location_id"),
        F.timestamp_add("MICROSECOND", F.unix_micros("file_modification_time"), epoch).alias("fetched_at"),
        F.col("value").alias("body"))

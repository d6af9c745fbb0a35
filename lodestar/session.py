"""Session factory and shared work areas.

Jobs that write tables or streaming checkpoints need a folder every executor can
reach. The cluster names it in ``spark.checkpoint.dir``. Only a session on one
machine may leave it unset; it then uses a folder under its warehouse directory.
"""

from __future__ import annotations

import itertools
import re
import time
import uuid

from pyspark.sql import SparkSession

_counter = itertools.count()

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Exact streaming dedup and session joins keep large state; RocksDB keeps it off-heap,
    # and changelog checkpointing uploads only each batch's changes instead of snapshots.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "lodestar", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE, skew-join handling and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(_DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged tables and checkpoints of this session.

    Raises ValueError on a cluster that names none: executors can't see the driver's own folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def unique_suffix() -> str:
    """Sortable, collision-free suffix: milliseconds, a process counter and a random tail."""
    return f"{int(time.time() * 1000):013d}{next(_counter) % 1000:03d}_{uuid.uuid4().hex[:8]}"


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, never used folder under the shared work root."""
    return f"{work_root(spark)}/{safe_name(label)}-{unique_suffix()}"


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def safe_name(name: str) -> str:
    """Validate an identifier before it is placed in SQL text."""
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a new database located in the shared work root and return its name."""
    name = safe_name(f"{label}_{unique_suffix()}")
    location = f"{work_root(spark)}/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name

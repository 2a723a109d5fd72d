"""Session settings and shared locations for jobs that store tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime coalescing, skew-join
# splitting, runtime broadcast of small shuffle outputs), UTC timestamps and
# no UI server.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "rallyline", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for running the jobs on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    It is ``spark.checkpoint.dir`` when the session names one. Otherwise the
    checkpoint folder is set to a ``_checkpoints`` folder under the SQL
    warehouse, which is also a shared location on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_timestamp() -> dt.datetime:
    """One load time for a whole run, so every row a run writes carries the same value."""
    return dt.datetime.now(dt.timezone.utc)

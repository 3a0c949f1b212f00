"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for.  AQE re-plans joins at runtime
# (broadcasting a side only once its real size is known) and splits skewed
# shuffle partitions; the session time zone keeps landing days in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # No broadcast from plan estimates: row counts grow by orders of magnitude
    # through the explodes of flattening, which estimates do not see, so a
    # large rate table could be chosen for broadcast.  AQE broadcasts a side
    # only once its shuffle output has been measured below this size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16MB",
    "spark.sql.session.timeZone": "UTC",
    # A key that an element repeats doesn't make it invalid; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows with long texts or lists reach Python in batches of bounded size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "32MB",
    # Streaming state (seen element keys, latest fetch per location) can grow
    # large; RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs assume, where they can be changed."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables or exports without an explicit
    destination put them under this folder, which every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/pricelens/{name}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark a table of short rows, such as file names, for broadcast if it proves to have few.

    The rows are counted first, up to ``most_rows``.  A longer table is returned as it is, so
    that Spark picks the join.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df

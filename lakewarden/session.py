"""Session settings and the shared working folder.

Every job in this library is a plain Spark DataFrame plan, so the settings
that matter are the ones that keep those plans cheap at scale: adaptive
execution (coalesces small shuffle partitions, splits skewed ones, and picks
broadcast joins from measured sizes), a UTC session zone (all feed times are
UTC), and skew-join handling for the hot keys a change feed always has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings applied by :func:`build_session`; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A broadcast must have a proven bound; adaptive execution measures the
    # real build side before it switches a sort-merge join to a hash join.
    "spark.sql.autoBroadcastJoinThreshold": str(16 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(16 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.numRecentProgressUpdates": "10000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lakewarden",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``). Jobs write their outputs, stream
    checkpoints and lineage-cutting tables below it, so every executor can
    read them back after a task or executor is lost.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for the cluster")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below :func:`shared_folder` for one run of ``job``."""
    return f"{shared_folder(spark)}/lakewarden/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder as Parquet and read it back.

    Used where one intermediate result feeds several branches of a plan that
    the optimizer prunes differently (so the shuffle cannot be reused): the
    expensive input is computed once, each branch reads only its columns, and
    the written copy survives the loss of an executor. A join of two written
    tables also lets adaptive execution split a hot key, which it can't do
    beside an aggregate.
    """
    path = run_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; all are plain Spark options.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streaming state on local disk instead of executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "fwlens", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the library's defaults.  On a cluster leave ``master``
    and ``checkpoint_dir`` unset so that the launcher and the cluster's own
    ``spark.checkpoint.dir`` decide."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs write what several executors must read there.  A session on one machine
    that names none gets a fresh local folder; on a cluster that would lose files, so
    the missing setting is an error."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="fwlens-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the outputs of one run of job ``name`` under
    the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fwlens/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read
    back, so that later steps neither recompute it nor lose it with an executor."""
    path = job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_by_size(df: DataFrame, limit: int = 8 << 20) -> DataFrame:
    """``df``, after having its session send Python tasks batches of about ``limit`` bytes at most.
    Spark counts the rows of a batch otherwise, and 10,000 whole files are more than a task can hold."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = re.fullmatch(r"(-?\d+)b?", df.sparkSession.conf.get(setting))
    if now and not 0 < int(now[1]) <= limit:
        df.sparkSession.conf.set(setting, str(limit))
    return df

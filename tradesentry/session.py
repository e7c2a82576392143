"""Spark session settings and the shared working folder.

The engine needs no special session, but these settings suit it: adaptive
execution re-plans joins and coalesces small shuffle partitions at run time
and splits skewed join partitions, and the shuffle partition count scales
with the cluster instead of Spark's fixed default.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Stream state lies on the executors' disks, without reserving room ahead, and its changes in
#: the shared checkpoint. All stores of an executor share a bounded memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}

RECOMMENDED_CONF = STATE_CONF | {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tradesentry",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the recommended settings.

    On a cluster leave ``master`` unset and pass ``shuffle_partitions`` sized
    so that one shuffle partition holds roughly 128 to 256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Lineage cuts and the scratch tables of the example jobs live there. On a
    local master without the setting a fresh temporary folder is made and
    registered; on a cluster the setting is required, because a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    made = tempfile.mkdtemp(prefix="tradesentry-")
    spark.sparkContext.setCheckpointDir(made)
    spark.conf.set("spark.checkpoint.dir", made)
    return made


def streaming_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams keep their state as ``STATE_CONF`` says.

    Spark's default keeps all state in the executors' memory, where it grows with every key ever seen.
    """
    streaming = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    for name, value in {**STATE_CONF, partitions: spark.conf.get(partitions)}.items():
        streaming.conf.set(name, value)
    return streaming


def scratch_table(spark: SparkSession, name: str) -> str:
    """A new, unused table location under the shared folder."""
    return f"{shared_dir(spark)}/tradesentry-tables/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame under the shared folder and read it back.

    For results that several branches of a query read: they are computed once, and a lost
    executor costs only its own tasks.
    """
    path = scratch_table(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point Spark at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "rdd"))

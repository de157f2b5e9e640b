"""Session helpers and the shared work folder used by write jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every session of this library is expected to run with.  AQE
# re-plans joins and coalesces shuffle partitions at runtime from measured
# sizes; UTC keeps wall-clock invoice times stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (running sums, seen line contents) lives in RocksDB on
    # local disk, so it can outgrow executor memory; changelog checkpointing
    # uploads only what changed in each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerframe", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs, also used as the checkpoint folder.

    It is the cluster's ``spark.checkpoint.dir``.  When the session names none
    (a local run), a folder under ``spark.sql.warehouse.dir`` is used, so that
    checkpoints and job tables land in the same managed place.  Either way the
    context's checkpoint folder is set, so ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerframe_work"
        if not sc.master.startswith("local") and root.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def sizing_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Shuffle and scan settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    Scans split files into 256 MiB partitions.  Shuffles start with roughly
    one partition per GiB of input (at least three per core):
    the line reports shuffle far less than they read, because aggregates
    combine on the map side, and AQE coalesces partitions that turn out small
    and splits skewed ones in joins.  Broadcasts stay behind AQE's measured
    size threshold.
    """
    gib = 1 << 30
    shuffle_partitions = max(3 * total_cores, -(-input_bytes // gib))
    return {
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 << 30),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    }

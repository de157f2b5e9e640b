"""The line store read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.schema import DOCUMENT_SCHEMA

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_document_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Documents arriving as files in ``folder``, read with the fixed document schema.

    New files are picked up in arrival order; ``max_files_per_trigger`` bounds
    the size of each micro-batch.  The source records which files each batch
    read in the query's checkpoint, so a restarted query neither rereads nor
    skips a file.
    """
    reader = spark.readStream.format(format).schema(DOCUMENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def start_with_state_partitions(spark: SparkSession, state_partitions: int | None, start):
    """Run ``start()`` (which starts a streaming query) with a chosen number of state partitions.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when its checkpoint is created, and keeps
    it for the checkpoint's life.  The setting is applied only while the query
    starts (the query runs on its own copy of the session settings) and then
    restored.  The default is the cluster's default parallelism: one state
    partition per core.

    The state is kept in RocksDB on local disk, within a fixed part of each
    executor's memory, whatever the session says: it grows with the data.
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(n), **STATE_ON_DISK}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

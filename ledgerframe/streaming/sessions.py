"""Visits to the web shop, followed over the arriving events.

A visit ends with a pause of more than 30 minutes.  It is reported once an
event of any user shows that so much time has passed.  State holds only the
open visits, so it stays bounded however long the stream runs, and it survives
restarts with the checkpoint.  The file sink commits each batch through its own
log, so every visit is reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.streaming.sources import start_with_state_partitions

EVENT_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"
VISIT_SCHEMA = "user_id bigint, visit_start timestamp, visit_end timestamp, Events bigint, Purchases bigint"


def user_visits(events: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Visits that are over: their user, first and last event, and the distinct events and purchases in them.

    Events must arrive in order of time, in batches of any size.  Those without
    a user or a time don't count, and repeated ones count once.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withWatermark("ts", "0 seconds")
    bought = F.when(F.col("event_type") == "purchase", F.col("event_id"))
    visits = known.groupBy("user_id", F.session_window("ts", pause).alias("visit")).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"),
        F.collect_set("event_id").alias("events"), F.collect_set(bought).alias("purchases"),
    )
    return visits.select(
        "user_id", "visit_start", "visit_end",
        F.size("events").cast("bigint").alias("Events"), F.size("purchases").cast("bigint").alias("Purchases"),
    )


def run_to_end(spark: SparkSession, events: DataFrame, root: str, state_partitions: int | None = None) -> DataFrame:
    """Process all events that have arrived and return the visits reported so far."""
    writer = (
        user_visits(events)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/result")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
    )
    start_with_state_partitions(spark, state_partitions, writer.start).awaitTermination()
    return spark.read.schema(VISIT_SCHEMA).parquet(f"{root}/result")

"""Hourly money totals by invoice time over the arriving stream, with a lateness allowance.

Event time is the parsed invoice time.  The watermark trails the newest
invoice time seen by ``allowed_lateness``; an hour is closed and emitted once
the watermark passes its end, and lines arriving for a closed hour are
dropped.  Lines without a readable time cannot be placed and are dropped.
State holds only the open hours, so it stays bounded however long the stream
runs.  The file sink commits each batch through its own log, exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerframe.functions.dates import invoice_time
from ledgerframe.functions.money import line_amount
from ledgerframe.streaming.sources import start_with_state_partitions


HOURLY_SCHEMA = "hour_start timestamp, hour_end timestamp, Total double, Lines bigint"


def hourly_totals(documents: DataFrame, allowed_lateness: str = "2 days") -> DataFrame:
    timed = documents.withColumn("event_time", invoice_time().cast("timestamp")).where(F.col("event_time").isNotNull())
    hours = (
        timed.withWatermark("event_time", allowed_lateness)
        .groupBy(F.window("event_time", "1 hour").alias("hour"))
        .agg(F.try_sum(line_amount()).cast(DecimalType(38, 6)).alias("amount"), F.count(F.lit(1)).alias("Lines"))
    )
    return hours.select(
        F.col("hour.start").alias("hour_start"),
        F.col("hour.end").alias("hour_end"),
        F.col("amount").cast("double").alias("Total"),
        "Lines",
    )


def run_to_end(
    spark: SparkSession,
    documents: DataFrame,
    root: str,
    allowed_lateness: str = "2 days",
    state_partitions: int | None = None,
) -> DataFrame:
    """Process everything that has arrived and return the closed hours written so far."""
    writer = (
        hourly_totals(documents, allowed_lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/result")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
    )
    start_with_state_partitions(spark, state_partitions, writer.start).awaitTermination()
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{root}/result")

"""Running reports over the arriving line stream: invoice totals, product quantities,
customer spend and country counts.

Each is a stateful streaming aggregation in ``update`` mode: the state store
keeps one running value per key (exact decimal sums, so the outcome does not
depend on how the stream is batched), checkpointed with the source offsets,
and every micro-batch hands the changed keys to a :class:`ChangelogTable`.
A query stopped at any point restarts from its checkpoint: batches whose
state was committed are not re-counted, and a half-finished batch is redone
with the same input and overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from ledgerframe.functions.money import line_amount
from ledgerframe.streaming.sinks import ChangelogTable
from ledgerframe.streaming.sources import start_with_state_partitions

MONEY = DecimalType(38, 6)


@dataclass(frozen=True)
class RunningReport:
    """How one report is kept: its key, its running aggregates and how to present them.

    Columns are built by functions so that defining a report needs no session.
    """

    key: str
    aggregates: Callable[[], list[Column]]
    present: Callable[[], list[Column]]
    state_schema: StructType


INVOICE_TOTALS = RunningReport(
    "InvoiceNo",
    lambda: [F.try_sum(line_amount()).cast(MONEY).alias("amount")],
    lambda: [F.col("amount").cast("double").alias("Total")],
    StructType([StructField("InvoiceNo", StringType()), StructField("amount", MONEY)]),
)

PRODUCT_QUANTITIES = RunningReport(
    "StockCode",
    lambda: [F.sum("Quantity").alias("Quantities")],
    lambda: [F.col("Quantities")],
    StructType([StructField("StockCode", StringType()), StructField("Quantities", LongType())]),
)

CUSTOMER_SPEND = RunningReport(
    "CustomerID",
    lambda: [F.try_sum(line_amount()).cast(MONEY).alias("amount")],
    lambda: [F.round(F.col("amount"), 4).cast("double").alias("Total")],
    StructType([StructField("CustomerID", StringType()), StructField("amount", MONEY)]),
)

COUNTRY_COUNTS = RunningReport(
    "Country",
    lambda: [F.count("Country").alias("Lines")],
    lambda: [F.col("Lines")],
    StructType([StructField("Country", StringType()), StructField("Lines", LongType())]),
)


def start_running_report(
    documents: DataFrame, report: RunningReport, result: ChangelogTable, checkpoint: str, available_now: bool = True
):
    """Start the streaming query that keeps ``report`` in ``result``; returns the query handle."""
    running = documents.groupBy(report.key).agg(*report.aggregates())
    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(result.write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_running_report(spark: SparkSession, report: RunningReport, result: ChangelogTable) -> DataFrame:
    """The current result: one row per key seen so far, presented as the batch report is."""
    current = result.read(report.state_schema)
    return current.select(report.key, *report.present())


def run_to_end(
    spark: SparkSession, documents: DataFrame, report: RunningReport, root: str, state_partitions: int | None = None
) -> DataFrame:
    """Process everything that has arrived (resuming from ``root``'s checkpoint) and return the result."""
    result = ChangelogTable(spark, f"{root}/result", [report.key])
    query = start_with_state_partitions(
        spark, state_partitions, lambda: start_running_report(documents, report, result, f"{root}/checkpoint")
    )
    query.awaitTermination()
    return read_running_report(spark, report, result)

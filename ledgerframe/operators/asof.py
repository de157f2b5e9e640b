"""As-of join: what was in force for a key at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asked: DataFrame, events: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Each row of ``asked`` with the latest event of its ``key`` at or before its ``time``, as the struct ``found``.

    Both tables have ``key`` and ``time``; ``order`` names the event columns to
    return, the first of which decides between events of one time (the greatest
    wins).  ``found`` is null without such an event, a key or a time.

    One key may hold a large part of all rows, so keys are dealt by day.  Each
    day with rows of ``asked`` begins with the last event of the days before,
    found from one row per key and day.  Events that have a ``day`` should be
    dealt by key and day already: they stay where they are, and only the other
    rows travel to them.
    """
    if "day" not in events.columns:
        events = events.withColumn("day", F.to_date("time")).repartition(key, "day")
    event = F.struct("time", *order)
    kind = events.select(event.alias("event")).schema["event"].dataType
    row = F.struct(*(F.col(f"`{c}`") for c in asked.columns))
    placed = F.col(key).isNotNull() & F.col("time").isNotNull()
    asked = asked.withColumn("row", row).select(F.col(key).alias("key"), "time", "row", placed.alias("placed"))
    no_row = F.lit(None).cast(asked.schema["row"].dataType).alias("row")
    no_event = F.lit(None).cast(kind).alias("event")
    asking = asked.where("placed").select("key", F.to_date("time").alias("day"), "time", F.lit(2).alias("turn"), "row", no_event)
    happened = events.where(placed).select(F.col(key).alias("key"), "day", "time", F.lit(1).alias("turn"), no_row, event.alias("event"))
    moves = happened.unionByName(asking.repartition("key", "day"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moves.groupBy("key", "day").agg(F.max("event").alias("event"), (F.max("turn") == 2).alias("awaited"))
    days = days.withColumn("event", F.last("event", True).over(earlier)).where("awaited")
    carried = days.where(F.col("event").isNotNull()).select("key", "day", F.col("event.time").alias("time"), F.lit(0).alias("turn"), no_row, "event")
    so_far = Window.partitionBy("key", "day").orderBy("time", "turn", "event").rowsBetween(Window.unboundedPreceding, 0)
    found = moves.unionByName(carried.repartition("key", "day")).withColumn("found", F.last("event", True).over(so_far)).where(F.col("turn") == 2)
    unplaced = asked.where(~F.col("placed")).select("row", F.lit(None).cast(kind).alias("found"))
    return found.select("row", "found").unionByName(unplaced).select("row.*", "found")

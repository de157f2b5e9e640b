"""Rows at the top of a measure, with ties kept, without funnelling rows into one task.

``keep_max`` keeps the rows whose measure equals the largest non-null value.
The maximum is a scalar subquery: a partial and a final aggregate over the
input, then a filter, so no row is sorted or gathered.  Per group, the maxima
are aggregated by key and joined back on (key, measure); that join is spread
by both columns and AQE turns it into a broadcast when the maxima are small.

``top_k_with_ties`` keeps every row whose rank (1 + rows strictly larger) is
at most k.  Spark's bounded top-k finds the k-th largest value v; every row
with measure >= v has rank <= k and no other row does.  Ranks are then
computed on the at most k distinct kept values and joined back, a join whose
small side is proven to hold at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_max(df: DataFrame, measure: str, by: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose ``measure`` equals the largest non-null value (per ``by`` group)."""
    if not by:
        top = df.agg(F.max(measure)).scalar()
        return df.where(F.col(measure) == top)
    renamed = {c: f"__by_{i}" for i, c in enumerate(by)}
    maxima = df.groupBy(*by).agg(F.max(measure).alias("__max"))
    maxima = maxima.select(*[F.col(c).alias(renamed[c]) for c in by], "__max")
    cond = F.col(measure) == F.col("__max")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(renamed[c]))
    joined = df.join(maxima, cond, "inner")
    return joined.select(*df.columns)


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by descending ``measure`` is at most ``k``; nulls are dropped.

    The rank of a row is 1 + the number of rows with a strictly larger measure,
    so ties at the cut are all kept.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    valued = df.where(F.col(measure).isNotNull())
    cut = valued.orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure)).scalar()
    kept = valued.where(F.col(measure) >= cut)
    # At most k distinct values survive the cut; rank them on that tiny set.
    counts = kept.groupBy(measure).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        F.col(measure).alias("__v"),
        (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("bigint").alias(rank_col),
    )
    return kept.join(ranks, kept[measure] == ranks["__v"], "inner").drop("__v")

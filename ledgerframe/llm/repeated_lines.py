"""Drop lines that many documents share, such as menus, notices and boilerplate.

Lines are compared by a normalised key: without the white space around them,
with A-Z in lower case.  Only 128-bit hashes of the keys and the positions of
dropped lines are shuffled; every text is put together again from its own
remaining lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import work_root

_SPACE = " \t\n\x0b\x0c\r"
_LINES, _DROPPED = "lines", "dropped"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _marked(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with the positions of the lines it loses as ``dropped``."""
    text = F.translate(F.col("text"), string.ascii_uppercase, string.ascii_lowercase)
    # Rows that repeat a doc_id with another text have their own positions.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _lines(text).alias("all_lines"))
    lines = rows.select("doc_id", "text_hash", F.posexplode("all_lines").alias("position", "line"))
    keys = lines.withColumn("key", F.btrim("line", F.lit(_SPACE))).where(F.char_length("key") >= min_chars)
    hashed = keys.select("doc_id", "text_hash", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    found = hashed.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first_id"))
    # Stored apart, so that the join reads two plain shuffles and can split a line that very many documents share.
    work_root(docs.sparkSession)
    repeated = found.where(F.col("documents") >= min_documents).drop("documents").checkpoint()
    losses = hashed.join(repeated, ["h1", "h2"]).where(F.col("doc_id") != F.col("first_id"))
    losses = losses.groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias(_DROPPED))
    losses = losses.withColumnsRenamed({"doc_id": "lost_id", "text_hash": "lost_hash"})
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    same = (F.col("doc.doc_id") == F.col("lost_id")) & (F.xxhash64("doc.text") == F.col("lost_hash"))
    return rows.join(losses, same, "left").select("doc", _DROPPED)


def _kept_text() -> Column:
    """The document's lines at positions that are not dropped, joined again."""
    def rest(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(_DROPPED))
        return F.array_join(F.transform(positions, lambda i: F.get(lines, i)), "\n")

    # Passing the lines in as an element splits the text once, not once for every kept line.
    kept = F.get(F.transform(F.array(_lines(F.col("doc.text"))), rest), 0)
    return F.when(F.col(_DROPPED).isNull(), F.col("doc.text")).otherwise(kept)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Remove lines found in ``min_documents`` or more documents, except from the smallest ``doc_id`` holding them.

    Keys shorter than ``min_chars`` characters are never removed.  Returns the
    columns of ``docs`` with ``text`` replaced.  A document that loses nothing
    keeps its text as it is, null included; one that loses all lines is left
    with an empty text.  Rows without a ``doc_id`` don't count and lose nothing.
    """
    others = {c: F.col(f"doc.`{c}`") for c in docs.columns if c != "text"}
    marked = _marked(docs, min_chars, min_documents)
    return marked.select(*(others[c].alias(c) if c in others else _kept_text().alias(c) for c in docs.columns))


def repeated_line_report(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """What :func:`drop_repeated_lines` does to each document.

    Returns ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and
    ``kept_sha256`` (of the remaining text; a null text counts as one empty line).
    """
    marked = _marked(docs.select("doc_id", "text"), min_chars, min_documents)
    return marked.select(
        F.col("doc.doc_id").alias("doc_id"),
        F.size(_lines(F.col("doc.text"))).cast("bigint").alias("n_lines"),
        F.coalesce(F.size(_DROPPED), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.sha2(F.coalesce(_kept_text(), F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )

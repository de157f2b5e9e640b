"""Token counts of whole documents through two tiers of pre-token lengths.

Counting needs no ids, only how many tokens each pre-token has.  One pass finds
the frequent pre-tokens: those of each batch, with their counts there, are
shuffled once to choose the table.  Their lengths go to every worker as a small
table of fixed size.  The rest is encoded where it turns up and kept in a cache
in each worker, so no other pre-tokens cross the network.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.texts import load_tokenizer, most_frequent, text_bytes, word_hashes
from ledgerframe.session import new_work_dir

FREQUENT = 1 << 16
_SHARE = 1 / 50_000
_TAIL = re.compile(rb"[\t-\r ]+\Z")


class CachedLengths(dict):
    """Number of tokens of text runs, encoded when first met; emptied at ``limit`` runs."""

    def __init__(self, path: str, limit: int = 800_000):
        super().__init__()
        self.tokenizer, self.limit = load_tokenizer(path), limit

    def __missing__(self, run: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[run] = len(self.tokenizer.encode(run.decode(), add_special_tokens=False).ids)
        return count


@cache
def cached_lengths(path: str) -> CachedLengths:
    """One cache for each Python worker, shared by its tasks."""
    return CachedLengths(path)


def _frequent_runs(docs: DataFrame) -> DataFrame:
    """Runs (white space with the word after it) that make up a fixed share of some batch, with their counts there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch)
            found = [word_hashes(t, with_gap=True) for t in texts]
            if not sum(len(f[0]) for f in found):
                continue
            hashes = np.concatenate([f[0] for f in found])
            order = np.argsort(hashes)
            first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
            counts = np.diff(np.append(first, len(hashes)))
            often = counts >= max(2, _SHARE * len(hashes))
            begins = np.cumsum([0, *(len(f[0]) for f in found)])
            runs = []
            for i in order[first[often]].tolist():
                text = int(np.searchsorted(begins, i, "right")) - 1
                _, starts, ends = found[text]
                runs.append(texts[text][starts[i - begins[text]] : ends[i - begins[text]]])
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.binary()), pa.array(counts[often], pa.int64())], ["run", "n"])

    return docs.select("text").mapInArrow(count, "run binary, n bigint").groupBy("run").agg(F.sum("n").alias("n"))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Count the tokens of every whole text, as the tokenizer gives them without added special tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  A null text counts as empty: zero bytes, zero
    tokens.  ``tokenizer`` is a byte-level BPE file whose pre-tokens may begin
    with white space but never run on into it, so the tokens of a text are those
    of its runs between words.  The table of frequent runs holds 65,536 rows at
    most, whatever the size of the corpus.
    """
    path = new_work_dir(docs.sparkSession, "frequent-runs")
    _frequent_runs(docs).where(F.length("run") < 64).write.parquet(path)
    frequent = most_frequent(docs.sparkSession.read.schema("run binary, n bigint").parquet(path), FREQUENT)
    lengths = CachedLengths(tokenizer)
    table = sorted((int(word_hashes(bytes(r["run"]), with_gap=True)[0][0]), lengths[bytes(r["run"])]) for r in frequent)
    keys = np.array([k for k, _ in table] or [0], np.uint64)
    values = np.array([v for _, v in table] or [0], np.int64)
    # Slots by the leading bits of the hash, so that a lookup is one read and one comparison.
    slot_of = np.zeros(1 << 20, np.int32)
    slot_of[(keys >> np.uint64(44)).astype(np.int64)] = np.arange(len(keys))
    shared = docs.sparkSession.sparkContext.broadcast((slot_of, keys, values, bool(table)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_of, keys, values, filled = shared.value
        cached = cached_lengths(tokenizer)
        for batch in batches:
            texts, tokens = text_bytes(batch), []
            for text in texts:
                hashes, starts, ends = word_hashes(text, with_gap=True)
                slots = slot_of[(hashes >> np.uint64(44)).astype(np.int64)]
                known = (keys[slots] == hashes) & filled
                rest = np.flatnonzero(~known)
                total = int(values[slots[known]].sum())
                total += sum(cached[text[a:b]] for a, b in zip(starts[rest].tolist(), ends[rest].tolist(), strict=True))
                tail = _TAIL.search(text, ends[-1] if len(ends) else 0)
                tokens.append(total + (cached[tail.group()] if tail else 0))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                pa.array(tokens, pa.int64()), pa.array([t > limit for t in tokens], pa.bool_()),
            ], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")

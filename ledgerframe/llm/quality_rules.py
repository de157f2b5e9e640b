"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Each rule compares one measure of a text with a cutoff.  Cutoffs are chosen per
stratum (texts of similar length) on labelled documents: going from the mildest
cutoff to the strictest, a cutoff is taken while an exact binomial test shows
that it rejects fewer good documents than allowed.  Stopping at the first
failure keeps the error of all cutoffs of a rule together at one test's level;
that level is divided by the number of rules and strata.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.texts import shingle_hashes, text_bytes, word_hashes

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_marks bigint, n_capitals bigint, n_distinct_words bigint"
_NAMES = [m.split()[0] for m in MEASURES.split(", ")]
_IS_SYMBOL, _IS_MARK, _IS_CAPITAL = (np.isin(np.arange(256), list(chars)) for chars in (b"#*$%&|<>", b"!?", range(65, 91)))
#: Upper bounds of the strata in words; the last takes all longer texts.
STRATA = [200, 600]
FALSE_REJECTION = 0.02
ERROR = 0.05
#: Measures that reject above a cutoff, with their cutoffs from mild to strict.
RULES = {
    "symbols_per_word": [2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05],
    "marks_per_word": [2.0, 1.0, 0.5, 0.3, 0.2, 0.1],
    "repeated_words": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
    "chars_per_word": [40.0, 25.0, 18.0, 14.0, 12.0, 10.0, 9.0],
}


def measure(text: bytes) -> tuple[int, ...]:
    """The measures of a whole text, in the order of ``MEASURES``; all zero without words."""
    words, starts, ends = word_hashes(text)
    data = np.frombuffer(text, np.uint8)
    of_byte = np.bincount(data, minlength=256)
    symbols, marks, capitals = (int(of_byte[kind].sum()) for kind in (_IS_SYMBOL, _IS_MARK, _IS_CAPITAL))
    if not len(words):
        return 0, 0, symbols, 0, 0, marks, capitals, 0
    characters = int(of_byte[33:128].sum() + of_byte[192:].sum() + of_byte[:9].sum() + of_byte[14:32].sum())
    repeats = 0
    if len(words) > 3:
        windows = shingle_hashes(words, 3)
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        often = np.append(same, False) | np.append(False, same)
        inside = np.zeros(len(words), np.bool_)
        for i in range(3):
            inside[order[often] + i] = True
        repeats = int(inside.sum())
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(words), characters, symbols, len(lines) - len(set(lines)), repeats, marks, capitals, len(np.unique(words))


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every whole text; a null text has no words.

    ``n_words``: runs without ASCII white space.  ``word_chars``: characters in
    words.  ``n_symbols``: characters of ``#*$%&|<>``.  ``n_dup_lines``: lines
    with a word that equal an earlier line.  ``n_repeat_words``: words inside
    three-word windows that occur twice or more.  ``n_marks``: exclamation and
    question marks.  ``n_capitals``: A-Z.  ``n_distinct_words``.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(t) for t in text_bytes(batch)], np.int64).reshape(-1, len(_NAMES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in found.T)], ["doc_id", *_NAMES])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(measured, f"doc_id bigint, {MEASURES}")


def _values() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
    }


def _stratum() -> Column:
    return sum((F.col("n_words") > bound).cast("int") for bound in STRATA)


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """Probability of ``hits`` or fewer in ``trials`` draws that each hit with probability ``rate``; 1 from the mean up."""
    if hits >= trials * rate:
        return 1.0
    log = math.lgamma(trials + 1) - math.lgamma(hits + 1) - math.lgamma(trials - hits + 1)
    term = total = math.exp(log + hits * math.log(rate) + (trials - hits) * math.log1p(-rate))
    for k in range(hits, 0, -1):  # terms shrink at least geometrically below the mean
        term *= k * (1 - rate) / ((trials - k + 1) * rate)
        total += term
        if term < total * 1e-12:
            break
    return total


def select_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> dict[tuple[int, str], float]:
    """Cutoffs by (stratum, rule) that together reject at most ``false_rejection`` of a stratum's good documents.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  The guarantee holds
    for all strata at once with probability ``1 - error``.  A rule without
    enough labels to prove its mildest cutoff has none in that stratum.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    values = _values()
    rejected = [F.count_if(values[rule] > cutoff).alias(f"{rule}_{i}") for rule, cutoffs in RULES.items() for i, cutoff in enumerate(cutoffs)]
    judged = measured.where(~base_failed()).join(good, "doc_id").groupBy(_stratum().alias("stratum")).agg(F.count("*").alias("trials"), *rejected)
    allowed, level = false_rejection / len(RULES), error / len(RULES) / (len(STRATA) + 1)
    chosen = {}
    for row in judged.collect():
        for rule, cutoffs in RULES.items():
            for i, cutoff in enumerate(cutoffs):
                if binomial_tail(row[f"{rule}_{i}"], row["trials"], allowed) > level:
                    break
                chosen[row["stratum"], rule] = cutoff
    return chosen


def apply_rules(measured: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """Add ``base_failed`` and ``kept``: neither a base rule nor a chosen cutoff rejects the document."""
    values, fails = _values(), base_failed()
    for (stratum, rule), cutoff in sorted(cutoffs.items()):
        fails = fails | ((_stratum() == stratum) & (values[rule] > cutoff))
    return measured.withColumns({"base_failed": base_failed(), "kept": ~fails})

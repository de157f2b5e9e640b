"""Identify the language of texts: first its family, then the language within the family.

Both steps use linear support vector machines over letter n-grams.  Families
are told apart one against the rest; languages of a family are compared in
pairs, where each machine sees only what separates two close relatives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.texts import text_bytes

#: Language codes by family; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa si ur",
    "turkic": "az kk ky tr tt tk ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
UNDETERMINED = "und"
SAMPLE_ROWS = 2000
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_SIZE = 1 << 13
_NOT_LETTERS = (string.punctuation + string.digits + string.whitespace).encode()
_TO_SPACE = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def letter_features(text: bytes) -> np.ndarray | None:
    """Hashed frequencies of two- and three-byte runs of a whole text's letters, of length 1; None without letters."""
    text = text.decode()
    if not any(map(str.isalpha, text)):
        return None
    letters = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_TO_SPACE).split()) + b"  ", np.uint8)
    counts = np.zeros(_SIZE, np.int64)
    for i in range(0, len(letters) - 2, 1 << 20):
        part = letters[i : i + (1 << 20) + 2].astype(np.uint32)
        two = part[:-2] << np.uint32(8) | part[1:-1]
        for runs in (two, two << np.uint32(8) | part[2:] | np.uint32(1 << 24)):
            counts += np.bincount(runs * np.uint32(0x9E3779B1) >> np.uint32(19), minlength=_SIZE)
    found = np.sqrt(counts.astype(np.float32))
    return found / np.linalg.norm(found)


def linear_svm(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a linear machine under squared hinge loss, by accelerated gradient steps; both classes weigh the same."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    at = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        moved = ahead + 0.5 * ((weight * sign * slack) @ rows - penalty * ahead)
        at, ahead = moved, moved + step / (step + 3) * (moved - at)
    return at


@dataclass
class LanguageModel:
    """Languages by family and the weights of all machines, one column each."""

    families: list[list[str]]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, langs: np.ndarray) -> LanguageModel:
        groups: dict[str, list[str]] = {}
        for lang in sorted(set(langs.tolist())):
            groups.setdefault(_FAMILY_OF.get(lang, lang), []).append(lang)
        families = list(groups.values())
        machines = [linear_svm(rows, np.isin(langs, f)) for f in families] if len(families) > 1 else []
        for family in families:
            for a, b in combinations(family, 2):
                two = np.isin(langs, (a, b))
                machines.append(linear_svm(rows[two], langs[two] == a))
        return cls(families, np.array(machines, np.float32).reshape(-1, _SIZE).T.copy())

    def predict(self, features: np.ndarray | None) -> tuple[str, float]:
        """The language and a score from 0 to 1: how clearly the closest decision on the way to it was made."""
        if features is None or not self.families:
            return UNDETERMINED, 0.0
        margins = (features @ self.weights).tolist()
        sure, chosen, at = 9.0, 0, 0
        if len(self.families) > 1:
            at = len(self.families)
            ranked = sorted(range(at), key=lambda i: -margins[i])
            chosen, sure = ranked[0], margins[ranked[0]] - margins[ranked[1]]
        at += sum(len(f) * (len(f) - 1) // 2 for f in self.families[:chosen])
        family = self.families[chosen]
        won, least = dict.fromkeys(family, 0), dict.fromkeys(family, 9.0)
        for (a, b), margin in zip(combinations(family, 2), margins[at:], strict=False):
            won[a if margin > 0 else b] += 1
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = max(family, key=lambda x: (won[x], least[x]))
        return best, 1 / (1 + float(np.exp(-4 * min(sure, 2 * least[best]))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``sample_rows`` labelled documents that are not held out, as many of each language."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((_SIZE, 0), np.float32))
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, sample_rows / len(counts) / n)))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [letter_features(t) for t in text_bytes(batch)]
            rows = [None if f is None else f.astype("<f2").tobytes() for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])

    chosen = labelled.where(chance < shares[F.col("lang")]).select("lang", "text")
    rows = [r for r in chosen.mapInArrow(features, "lang string, features binary").collect() if r.features is not None]
    if not rows:
        return LanguageModel([], np.zeros((_SIZE, 0), np.float32))
    return LanguageModel.fit(np.array([np.frombuffer(r.features, "<f2") for r in rows]).astype(np.float32), np.array([r.lang for r in rows]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.  Texts that
    are null or have no letter are ``und`` with score 0, as are all texts if the
    model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = zip(*(shared.value.predict(letter_features(t)) for t in text_bytes(batch))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    read = docs.select(F.col("doc_id").cast("bigint"), held_out(F.col("doc_id")).alias("held_out"), F.col("text"))
    return read.mapInArrow(predict, "doc_id bigint, held_out boolean, lang_pred string, score double")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop the documents without a language: those whose text is null or has no letter.

    The languages are learned from the documents' own ``lang`` labels; without
    any label no language can be told, and every document goes.  Returns the
    columns of ``docs``.  Repeated rows are judged each by their own text but go
    together; rows without a ``doc_id`` are kept.  An empty table stays empty.
    """
    found = identify_languages(docs, fit_languages(docs))
    rejected = found.where(F.col("lang_pred") == UNDETERMINED)
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)

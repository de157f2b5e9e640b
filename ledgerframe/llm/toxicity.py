"""Score texts for toxicity with two letter-level language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models over runs of six bytes within words.  They share the
lower-order counts that they back off to, so a run that neither has seen says
nothing, and inflected or rare expressions are judged by the letters they
begin with.  A word's evidence is the difference of its log-likelihoods.  A
toxic text is ordinary text with some toxic words in it, so its likelihood is
that of a mixture; the difference is divided by the number of words.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.texts import most_frequent, text_bytes
from ledgerframe.session import new_work_dir

ORDER = 6
DISCOUNT = 0.8
#: Part of a toxic text's words that are toxic themselves.
TOXIC_WORDS = 0.01
THRESHOLD = 0.7
#: Words whose weights every worker holds.
FREQUENT = 1 << 16
CALIBRATION_ROWS = 20_000
_PIECE = 1 << 18
_NOT_LETTERS = (string.punctuation + string.digits + string.whitespace).encode()
_TO_SPACE = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(ORDER + 1)], np.uint64)
_CONTEXT = 1 << 8 * ORDER  # marks the key of a context, which stands for all runs not seen after it


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training: one in three, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def letter_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of each word and its end, the last six bytes of the word as a number; and where words begin.

    Case, digits and ASCII punctuation don't count.  Long texts come in pieces.
    """
    text, at = text.decode().lower().encode().translate(_TO_SPACE) + b" ", 0
    while at < len(text):
        end = text.find(b" ", min(at + _PIECE, len(text) - 1)) + 1
        data = np.frombuffer(b" " * ORDER + text[at:end], np.uint8)
        at = end
        solid = data != 32
        before = np.append(False, solid[:-1])
        begins = solid & ~before
        place = np.arange(len(data))
        length = np.minimum(place - np.maximum.accumulate(place * begins) + 1, ORDER)
        used = np.flatnonzero(solid | before)
        wide, runs = data.astype(np.uint64), np.zeros(len(used), np.uint64)
        for k in range(ORDER):
            runs |= wide[used - k] << np.uint64(8 * k)
        yield runs & _MASKS[length[used]], np.flatnonzero(begins[used])


def count_runs(labelled: DataFrame) -> DataFrame:
    """How often each letter run occurs in toxic and in ordinary texts: ``run``, ``toxic``, ``ordinary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("toxic").to_pylist()
            found: tuple[list, list] = ([], [])
            for kind, text in zip(kinds, text_bytes(batch), strict=True):
                found[kind].extend(np.unique(runs, return_counts=True) for runs, _ in letter_runs(text))
            for kind, parts in enumerate(found):
                if parts:
                    runs, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                    counts = np.bincount(which, np.concatenate([p[1] for p in parts])).astype(np.int64)
                    none = np.zeros(len(runs), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts if kind else none), pa.array(none if kind else counts)], ["run", "toxic", "ordinary"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "run bigint, toxic bigint, ordinary bigint")
    return counted.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def run_evidence(counts: DataFrame) -> DataFrame:
    """The log-likelihood difference of each run, and of unseen runs after each context: ``run``, ``evidence``.

    No window holds more than 65,536 runs: they differ in two bytes at most.
    """
    run, toxic, ordinary = F.col("run"), F.col("toxic"), F.col("ordinary")
    context = Window.partitionBy(F.shiftright(run, 8))
    shorter = run.bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1))
    shared = counts.withColumns({
        "ways": F.count("*").over(Window.partitionBy(shorter)),
        "toxic_all": F.sum(toxic).over(context), "ordinary_all": F.sum(ordinary).over(context),
        "toxic_kinds": F.count_if(toxic > 0).over(context), "ordinary_kinds": F.count_if(ordinary > 0).over(context),
    }).withColumn("ways_all", F.count("*").over(Window.partitionBy(F.shiftright(shorter, 8))))
    backoff = (F.col("ways") + 0.02) / (F.col("ways_all") + 5)

    def left(kind: str) -> Column:
        """What discounting leaves to the shared counts; two more keep short contexts from deciding much."""
        return DISCOUNT * F.col(f"{kind}_kinds") + 2

    def likelihood(kind: str) -> Column:
        return (F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) + left(kind) * backoff) / (F.col(f"{kind}_all") + 2)

    unseen = F.log(left("toxic") / (F.col("toxic_all") + 2)) - F.log(left("ordinary") / (F.col("ordinary_all") + 2))
    judged = shared.select(
        run, F.log(likelihood("toxic") / likelihood("ordinary")).alias("evidence"),
        (F.shiftright(run, 8) + _CONTEXT).alias("context"), unseen.alias("unseen"),
    )
    contexts = judged.groupBy(F.col("context").alias("run")).agg(F.first("unseen").alias("evidence"))
    return judged.select("run", "evidence").union(contexts)


def words_of(text: bytes) -> Counter[bytes]:
    """How often each word of a text occurs, split and lower-cased as for its letter runs."""
    text, at, found = text.decode().lower().encode().translate(_TO_SPACE) + b" ", 0, Counter()
    while at < len(text):
        end = text.find(b" ", min(at + _PIECE, len(text) - 1)) + 1
        found.update(text[at:end].split())
        at = end
    return found


def count_words(texts: DataFrame) -> DataFrame:
    """The distinct words of all texts and how often they occur: ``word``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in text_bytes(batch):
                found.update(words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def word_evidence(words: DataFrame, evidence: DataFrame) -> DataFrame:
    """The summed evidence of each word's runs: ``id``, ``evidence``.

    ``words`` has ``id`` and ``word``.  A run without an entry counts as its
    context does, and as 0 if that has none either.  All tables grow with the
    texts, so they meet by shuffles at every size.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column("id").to_numpy(), 0
            for runs, begins in letter_runs(b" ".join(text_bytes(batch, "word"))):
                sizes = np.diff(np.append(begins, len(runs)))
                own = np.repeat(ids[at : at + len(begins)], sizes) if len(begins) else ids[:0]
                at += len(begins)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(runs.view(np.int64))], ["id", "run"])

    spelled = words.select("id", "word").mapInArrow(spell, "id bigint, run bigint")
    contexts = evidence.select(F.col("run").alias("context"), F.col("evidence").alias("unseen"))
    runs = spelled.select("run").distinct().join(evidence.hint("merge"), "run", "left")
    runs = runs.withColumn("context", F.shiftright("run", 8) + _CONTEXT).join(contexts.hint("merge"), "context", "left")
    judged = runs.select("run", F.coalesce("evidence", "unseen", F.lit(0.0)).alias("evidence"))
    return spelled.join(judged.hint("merge"), "run").groupBy("id").agg(F.sum("evidence").alias("evidence"))


def toxicity_ratios(texts: DataFrame, evidence: DataFrame) -> DataFrame:
    """Log-likelihood of each text as toxic less that as ordinary, per word; 0 without words: ``doc_id``, ``ratio``.

    All distinct words are judged by joins with the evidence.  The most
    frequent ones go to every worker; the others are joined to their texts.
    """
    spark = texts.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    evidence = stored(evidence, "toxicity-evidence")
    words = stored(count_words(texts).withColumn("id", F.monotonically_increasing_id()), "toxicity-words")
    weight = F.log1p(TOXIC_WORDS * F.expm1(F.least("evidence", F.lit(30.0))))
    judged = stored(words.join(word_evidence(words, evidence).hint("merge"), "id").select("word", "n", weight.alias("weight")), "toxicity-word-weights")
    frequent = most_frequent(judged.where(F.length("word") < 64), FREQUENT)
    shared = spark.sparkContext.broadcast({bytes(r["word"]): r["weight"] for r in frequent})

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            totals, sizes, others = [], [], []
            for text in text_bytes(batch):
                found = words_of(text)
                totals.append(sum(known[w] * n for w, n in found.items() if w in known))
                sizes.append(found.total())
                others.append([{"word": w, "n": n} for w, n in found.items() if w not in known])
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), pa.array(totals, pa.float64()), pa.array(sizes, pa.int64()),
                pa.array(others, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))),
            ], ["row", "doc_id", "total", "words", "others"])

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    tallies = stored(numbered.mapInArrow(tally, "row bigint, doc_id bigint, total double, words bigint, others array<struct<word: binary, n: bigint>>"), "toxicity-tallies")
    others = tallies.select("row", F.explode("others").alias("other")).select("row", "other.*")
    rest = others.join(judged.select("word", "weight").hint("merge"), "word").groupBy("row").agg(F.sum(F.col("n") * F.col("weight")).alias("rest"))
    total = F.col("total") + F.coalesce("rest", F.lit(0.0))
    return stored(tallies.drop("others").join(rest.hint("merge"), "row", "left").select("doc_id", (total / F.greatest("words", F.lit(1))).alias("ratio")), "toxicity-ratios")


def _curve(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the ratios' scale; both classes weigh the same."""
    x = np.column_stack([_scaled(ratios), np.ones(len(ratios))])
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        slope = x.T @ (weight * (p - toxic)) + 1e-4 * at
        at = at - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def _scaled(ratio):
    return np.log(np.maximum(ratio, 0) + 0.01)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text from 0 (ordinary) to 1 (toxic).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); labels of held-out
    documents are not used.  The models count all other labelled texts; the
    curve that turns ratios into scores is fitted to about 20,000 of them.
    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of 0.7).  Null and empty texts are scored as texts without evidence.
    Without labels of both kinds every score is 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    # The labels grow with the texts, so they meet by a shuffle at every size.
    labelled = texts.join(known.hint("merge"), "doc_id")
    ratios = toxicity_ratios(texts, run_evidence(count_runs(labelled)))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    part = F.when(F.col("toxic") == 1, CALIBRATION_ROWS / 2 / max(1, counts.get(1, 0))).otherwise(CALIBRATION_ROWS / 2 / max(1, counts.get(0, 0)))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < part)
    rows = np.array(ratios.join(chosen, "doc_id").select("ratio", "toxic").collect(), float).reshape(-1, 2)
    toxic = rows[:, 1] == 1
    score = F.lit(0.0)
    if toxic.any() and not toxic.all():
        slope, offset = _curve(rows[:, 0], toxic)
        score = 1 / (1 + F.exp(-(slope * F.log(F.greatest(F.col("ratio"), F.lit(0.0)) + 0.01) + offset)))
    scored = ratios.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

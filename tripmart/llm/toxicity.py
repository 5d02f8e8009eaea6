"""Toxicity scores from character n-grams: a linear model on naive Bayes log-count ratios.

A feature is a character n-gram that a lower-cased text holds at least once. Its value is the log
ratio of its frequency in toxic and in other texts, so the logistic model starts from what each
n-gram says by itself and learns how far to trust it. Models of one half of the training texts score
the other half, which shows how margins on unseen texts translate into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.shared import checkpointed, read_table
from tripmart.llm.words import sorted_distinct

GRAM_SIZES = (4, 6, 8)
BUCKETS = 1 << 20
# Labelled texts to learn from, the ones with the smallest hash of their id.
TRAINING_TEXTS = 20_000
# Tasks that read them; each sends its own table of counts, so more tasks mean more to shuffle.
TRAINING_TASKS = 8
# An n-gram counts when enough training texts hold it; the most telling ones are kept.
LEAST_TEXTS = 4
FEATURES = 1 << 15
LEAST_RATIO = 1.0
CHARS_AT_A_TIME = 1 << 17


def _grams(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of texts with the distinct buckets that each text holds, as owner and bucket.

    ``wanted`` marks the buckets to look for.
    """
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    # Longer than any n-gram, so that none spans two texts.
    gap = "\0" * max(GRAM_SIZES)
    low = 0
    while low < len(lowered):
        high, size = low, 0
        while high < len(lowered) and (high == low or size + len(lowered[high]) <= CHARS_AT_A_TIME):
            size += len(lowered[high]) + len(gap)
            high += 1
        joined = gap.join(lowered[low:high]) + gap
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([0] + [len(t) + len(gap) for t in lowered[low:high]])
        keys = []
        total = np.zeros(len(codes), np.uint32)
        for n in range(1, max(GRAM_SIZES) + 1):
            # Each n-gram's hash continues that of the n-gram one shorter.
            total = total[: len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1 :]
            if n in GRAM_SIZES:
                bucket = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(12)
                at = np.flatnonzero(codes[: len(total)] if wanted is None else wanted[bucket])
                keys.append((np.searchsorted(starts, at, "right") - 1) * BUCKETS + bucket[at].astype(np.int64))
        found = sorted_distinct(np.concatenate(keys))
        yield low, high, found // BUCKETS, found % BUCKETS
        low = high


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    intercept: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Log odds that each text is toxic."""
        margins = np.empty(len(texts))
        for low, high, owner, bucket in _grams(texts, self.weights != 0):
            margins[low:high] = self.intercept + np.bincount(owner, self.weights[bucket], high - low)[: high - low]
        return margins

    def score(self, texts: pa.Array) -> np.ndarray:
        return _chance(self.margins(texts))


def _chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a ridge penalty by accelerated gradient steps over sparse rows."""
    n, data = len(labels), values[features]
    size = np.bincount(rows, data**2, n)
    rate = 4.0 / (np.mean(size) + 1.0)
    weights, intercept = np.zeros(len(values)), float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    past, past_intercept = weights.copy(), intercept
    for step in range(150):
        ahead = weights + step / (step + 3) * (weights - past)
        ahead_intercept = intercept + step / (step + 3) * (intercept - past_intercept)
        margin = np.clip(np.bincount(rows, ahead[features] * data, n) + ahead_intercept, -30, 30)
        error = 1 / (1 + np.exp(-margin)) - labels
        slope = np.bincount(features, error[rows] * data, len(values)) / n + 1e-5 * ahead
        past, past_intercept = weights, intercept
        weights, intercept = ahead - rate * slope, ahead_intercept - rate * float(error.mean())
    return weights, intercept


def _calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins on unseen texts into log odds, by damped Newton steps.

    The labels are drawn slightly towards each other, so that a clean separation has a finite slope.
    """
    toxic = labels.sum()
    goal = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
    columns = np.stack([margins, np.ones(len(margins))])

    def loss(line: np.ndarray) -> float:
        odds = line @ columns
        return float(np.sum(np.logaddexp(0, odds) - goal * odds))

    line = np.array([1.0, 0.0])
    for _ in range(50):
        chance = _chance(line @ columns)
        curve = (columns * (chance * (1 - chance))) @ columns.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, columns @ (chance - goal))
        while np.abs(step).max() > 1e-6 and loss(line - step) > loss(line):
            step /= 2
        line = line - step
        if np.abs(step).max() <= 1e-6:
            break
    return float(line[0]), float(line[1])


def train_toxicity(texts: DataFrame) -> ToxicityModel:
    """Learn from ``texts`` (text, label 0 or 1); rows without a label are left out.

    The training texts are bounded by the caller. If all labels are equal, every text scores that
    label. Copies of a text are in the same half, so none is scored by a model that has seen it.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    texts = texts.where(F.col("label").isNotNull()).select("text", F.col("label").cast("int").alias("label"), half.alias("half"))
    totals = {(row.half, row.label): row["count"] for row in texts.groupBy("half", "label").count().collect()}
    clean, toxic = (sum(n for (_, label), n in totals.items() if label == wanted) for wanted in (0, 1))
    if not toxic or not clean:
        return ToxicityModel(np.zeros(BUCKETS), 30.0 if toxic else -30.0)
    counts = _gram_counts(texts)
    model = _train(texts, counts, (0, 1), clean, toxic)
    if len(totals) < 4:  # a half has only one label and teaches nothing
        return model

    unseen = []
    for seen in (0, 1):
        learned = texts.sparkSession.sparkContext.broadcast(
            _train(texts.where(F.col("half") == seen), counts, (seen,), totals[seen, 0], totals[seen, 1]))

        def weigh(batches: Iterator[pa.RecordBatch], learned=learned) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(learned.value.margins(batch.column(0))), batch.column(1)], ["margin", "label"])

        unseen.append(texts.where(F.col("half") != seen).mapInArrow(weigh, "margin double, label int").toPandas())
    margins, labels = (np.concatenate([part[name].to_numpy(float) for part in unseen]) for name in ("margin", "label"))
    slope, shift = _calibration(margins, labels)
    # A slope below zero would mean that the halves taught nothing that holds in the other one.
    return ToxicityModel(model.weights * slope, model.intercept * slope + shift) if slope > 0 else model


def _gram_counts(texts: DataFrame) -> DataFrame:
    """Per n-gram: the clean and toxic texts of each half that hold it, counted once for all models."""
    columns = ["clean_0", "toxic_0", "clean_1", "toxic_1"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((len(columns), BUCKETS), np.int64)
        for batch in batches:
            half, label = batch.column(2).to_numpy(), batch.column(1).to_numpy()
            group = np.where((label == 0) | (label == 1), 2 * half + label, -1)
            for low, _, owner, bucket in _grams(batch.column(0)):
                for k in range(len(columns)):
                    n[k] += np.bincount(bucket[group[low + owner] == k], minlength=BUCKETS)
        used = np.flatnonzero(n.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used]) for row in n)], ["bucket", *columns])

    counted = texts.mapInArrow(count, ", ".join(f"{name} long" for name in ["bucket", *columns]))
    return checkpointed(counted.groupBy("bucket").agg(*(F.sum(name).alias(name) for name in columns)))


def _train(texts: DataFrame, counts: DataFrame, halves: tuple[int, ...], clean: int, toxic: int) -> ToxicityModel:
    """The model of ``texts`` (text, label), which are the given halves of the texts that ``counts`` cover.

    Of these texts, ``clean`` have label 0 and ``toxic`` label 1.
    """

    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    counted = counts.select("bucket", *(sum(F.col(f"{name}_{half}") for half in halves).alias(name) for name in ("clean", "toxic")))
    telling = (
        counted.where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS).select("bucket", ratio.alias("ratio"), (F.col("clean") + F.col("toxic")).alias("n"))
        .where(F.abs("ratio") >= LEAST_RATIO).orderBy(F.desc(F.abs("ratio") * F.sqrt("n")), "bucket").limit(FEATURES).toPandas()
    )
    index = np.full(BUCKETS, -1)
    index[telling.bucket] = np.arange(len(telling))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, owner, bucket in _grams(batch.column(0), index >= 0):
                ends = np.searchsorted(owner, np.arange(high - low + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(low, high - low), pa.ListArray.from_arrays(pa.array(ends), pa.array(index[bucket].astype(np.int32)))], ["label", "features"])

    held = texts.mapInArrow(extract, "label int, features array<int>").toPandas()
    rows = np.repeat(np.arange(len(held)), held.features.map(len))
    features = np.concatenate([np.empty(0, np.int64), *held.features]).astype(np.int64)
    learned, intercept = _fit(rows, features, telling.ratio.to_numpy(), held.label.to_numpy(float))
    weights = np.zeros(BUCKETS)
    weights[telling.bucket] = learned * telling.ratio
    return ToxicityModel(weights, intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` (doc_id, toxic) marks some documents; those that are ``held_out`` are not learned
    from. Scores lie between 0 and 1 and depend on the text alone. Null texts count as empty.
    Repeated rows each have a row with equal scores, other columns are ignored, and an empty table gives
    an empty result.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    sample = (
        labels.select("doc_id", F.col("toxic").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
        .withColumn("held_out", F.coalesce(held_out, F.lit(False))).where("NOT held_out").select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_TEXTS).dropDuplicates(["doc_id"])
    )
    training = checkpointed(docs.join(F.broadcast(sample), "doc_id").select("text", "label")).coalesce(TRAINING_TASKS)
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity(training))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(model.value.score(batch.column(1)))], ["doc_id", "held_out", "score"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {doc_type}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from about three quarters of the labelled ones."""
    return score_toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2)

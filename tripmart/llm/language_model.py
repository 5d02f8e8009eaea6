"""Score texts with an n-gram model whose counts live in a log-frequency Bloom filter.

Counts of words and word pairs are taken over all training texts. The filter stores a count as a
level on a logarithmic scale: an n-gram of level q is entered q times, once per level, and a lookup
probes level after level until one is missing. Each level stands for the mean count of its n-grams,
so that counts add up to their totals. A word pair that never occurred is found by chance at a known
rate; a word's total allows for these false hits, so that the chances of all words after it add up to
one, but for the rounding of counts to levels. The filter grows with its entries, so that it is equally full for any number of texts. It
is broadcast in blocks of bounded size, and texts are looked up in one block after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import checkpointed, read_table, shuffle_partitions
from tripmart.llm.words import mix, sequence_hashes, word_hashes

# Bytes of the filter that a task holds at a time.
BLOCK_BYTES = 1 << 25
BITS_PER_ENTRY = 10
HASHES = 5
LEVEL_BASE = 1.5
# Words whose exact counts are broadcast; the counts of all others are joined.
FREQUENT_WORDS = 1 << 18
# Weight of a pair's estimate: PAIR_WEIGHT * n / (n + PAIR_DOUBT + false hits) after a first word seen n times.
PAIR_WEIGHT = 0.5
PAIR_DOUBT = 200.0
TEXTS_AT_A_TIME = 1000
PAIRS_AT_A_TIME = 1 << 22
# N-grams probed at a time; bounds the temporary arrays of a lookup.
PROBED_AT_A_TIME = 1 << 18
# Words to gather before each pass over the blocks, when there are several.
WORDS_A_PASS = 1 << 20

PACKED = "segment int, hashes binary, n binary"
START, END = (np.uint64(x) for x in mix(np.array([1, 2], np.uint64)))
_SALT = np.uint64(0xD6E8FEB86659FD93)


def _sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of ``texts`` as one run of word hashes with a start and an end mark around each text."""
    for low in range(0, len(texts), TEXTS_AT_A_TIME):
        words, offsets = word_hashes(texts.slice(low, TEXTS_AT_A_TIME))
        n = len(offsets) - 1
        marks = np.tile(np.array([START, END]), n)
        tokens = np.insert(words, np.stack([offsets[:-1], offsets[1:]], 1).ravel(), marks)
        yield low, tokens, offsets + 2 * np.arange(n + 1)


def _pairs(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it, for all tokens but the start marks."""
    inner = np.ones(len(tokens), bool)
    inner[starts[:-1]] = False
    return sequence_hashes(tokens, 2)[inner[1:]]


def _packed(hashes: np.ndarray, n: np.ndarray, segments: int) -> pa.RecordBatch:
    """Sorted hashes and their counts, one row per segment."""
    cuts = np.searchsorted(_segment(hashes, segments), np.arange(segments + 1))
    used = [i for i in range(segments) if cuts[i] < cuts[i + 1]]
    return pa.RecordBatch.from_arrays([
        pa.array(used, pa.int32()), pa.array([hashes[cuts[i] : cuts[i + 1]].tobytes() for i in used], pa.binary()),
        pa.array([n[cuts[i] : cuts[i + 1]].astype("<i8").tobytes() for i in used], pa.binary())], ["segment", "hashes", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts; an end mark counts as one word of each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in _sequences(batch.column(0)):
                words, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, segments: int) -> DataFrame:
    """Counts of all pairs as packed arrays, by segment of hashes; a pair may be in several rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, tokens, starts in _sequences(batch.column(0)):
                held.append(_pairs(tokens, starts))
                if sum(map(len, held)) > PAIRS_AT_A_TIME:
                    yield _packed(*np.unique(np.concatenate(held), return_counts=True), segments)
                    held = []
        if held:
            yield _packed(*np.unique(np.concatenate(held), return_counts=True), segments)

    return texts.mapInArrow(count, PACKED)


def _level(n: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(n) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


class FrequencyFilter(NamedTuple):
    """Bit arrays for words and pairs, one per segment of hashes, and the blocks that hold them."""

    blocks: list[Broadcast]
    # Of each segment: its block (-1 if it has no entries), its first bit there, and its bits.
    block: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    # Mean count of the n-grams of each level, from 0; and how often an absent n-gram is found.
    level_count: np.ndarray
    false_rate: float

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Estimated counts; 0 for n-grams that are not found."""
        return self.level_count[np.minimum(self.levels(hashes), len(self.level_count) - 1)]

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), np.uint8)
        owner = self.block.astype(np.int16)[_segment(hashes, len(self.block))]
        for number, block in enumerate(self.blocks):
            here = np.flatnonzero(owner == number)
            if not len(here):
                continue
            bits = block.value
            for low in range(0, len(here), PROBED_AT_A_TIME):
                self._probe(bits, hashes, here[low : low + PROBED_AT_A_TIME], found)
            if len(self.blocks) > 1:
                # A broadcast keeps its value once it is read; without this, all blocks would add up.
                del bits
                vars(block).pop("_value", None)
        return found

    def _probe(self, bits: np.ndarray, hashes: np.ndarray, alive: np.ndarray, found: np.ndarray) -> None:
        level = 1
        while len(alive):
            at = _segment(hashes[alive], len(self.block))
            seed, step = _seeds(hashes[alive], level)
            begin, size = self.begin[at], self.size[at]
            for i in range(HASHES):
                place = begin + _bit_place(seed, step, i, size)
                there = np.flatnonzero((bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
                # Most absent entries are found out by the first bits.
                alive, seed, step, begin, size = (x[there] for x in (alive, seed, step, begin, size))
            found[alive] = level
            level += 1


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    """The top bits of each hash; ``segments`` is a power of two."""
    return (hashes >> np.uint64(64 - (segments.bit_length() - 1))).astype(np.int64)


def _seeds(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    seed = mix(hashes ^ (np.asarray(level).astype(np.uint64) * _SALT))
    return seed, (seed << np.uint64(32)) | np.uint64(1)


def _bit_place(seed: np.ndarray, step: np.ndarray, i: int, size: np.ndarray | np.uint64) -> np.ndarray:
    """The ``i``-th bit of an entry among ``size``, at most 2^32; scaled, as a division takes longer."""
    return (((seed + np.uint64(i) * step) >> np.uint64(32)) * size) >> np.uint64(32)


def build_filter(words: DataFrame, pairs: DataFrame, segments: int) -> FrequencyFilter:
    """Enter all words and pairs at their levels; each segment of the filter is built by one task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            order = np.argsort(hashes)
            yield _packed(hashes[order], n[order], segments)

    def fill(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        hashes, n = np.frombuffer(b"".join(rows.hashes), np.uint64), np.frombuffer(b"".join(rows.n), np.int64)
        order = np.argsort(hashes, kind="stable")
        hashes, n = hashes[order], n[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        n = np.add.reduceat(n, first)
        hashes, level = hashes[first], _level(n)
        seen, total = np.bincount(level), np.bincount(level, n)
        size = -(-int(level.sum()) * BITS_PER_ENTRY // 64) * 64
        bits = np.zeros(size, bool)
        for q in range(1, int(level.max()) + 1):
            hashes, level = hashes[level >= q], level[level >= q]
            seed, step = _seeds(hashes, q)
            for i in range(HASHES):
                bits[_bit_place(seed, step, i, np.uint64(size))] = True
        return pd.DataFrame({
            "segment": [int(key[0])], "bits": [np.packbits(bits, bitorder="little").tobytes()], "ones": [int(bits.sum())],
            "seen": [seen.tolist()], "total": [total.astype(np.int64).tolist()]})

    parts = checkpointed(
        words.select("word", "n").mapInArrow(pack, PACKED).union(pairs).groupBy("segment").applyInPandas(
            fill, "segment int, bits binary, ones long, seen array<long>, total array<long>"))
    sums = parts.select(F.posexplode(F.arrays_zip("seen", "total"))).groupBy("pos").agg(
        F.sum("col.seen").alias("seen"), F.sum("col.total").alias("total")).orderBy("pos").collect()
    level_count = np.zeros(max((row.pos for row in sums), default=0) + 1)
    for pos, seen, total in sums:
        # A level without n-grams has the count of the one below, plus one.
        level_count[pos] = total / seen if seen else level_count[pos - 1] + 1 if pos else 0
    filled = parts.agg(F.sum("ones") / (8 * F.sum(F.octet_length("bits")))).first()[0] or 0.0
    context = words.sparkSession.sparkContext
    blocks: list[Broadcast] = []
    block, begin, size = np.full(segments, -1), np.zeros(segments, np.uint64), np.ones(segments, np.uint64)
    held: list[bytes] = []
    for segment, bits in parts.select("segment", "bits").toLocalIterator():
        if held and sum(map(len, held)) + len(bits) > BLOCK_BYTES:
            blocks.append(context.broadcast(np.frombuffer(b"".join(held), np.uint8)))
            held = []
        block[segment], begin[segment], size[segment] = len(blocks), 8 * sum(map(len, held)), 8 * len(bits)
        held.append(bytes(bits))
    if held:
        blocks.append(context.broadcast(np.frombuffer(b"".join(held), np.uint8)))
    return FrequencyFilter(blocks, block, begin, size, level_count, filled**HASHES)


class PairModel(NamedTuple):
    """Chances of words after words: exact counts of frequent words, and the filter for all else."""

    table: FrequencyFilter
    # Hashes and counts of the most frequent words, sorted by hash; all words if there are few.
    frequent: Broadcast
    n_tokens: int
    n_words: int
    n_texts: int
    # Chance that the next word is new: the share of words seen once, as Good and Turing estimate it.
    unseen: float

    def frequent_counts(self, words: np.ndarray) -> np.ndarray:
        """Exact counts of frequent words, 0 for all others."""
        common, n = self.frequent.value
        if not len(common):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(common, words.view(np.int64)), len(common) - 1)
        return np.where(common[at] == words.view(np.int64), n[at], 0)

    def word_counts(self, words: np.ndarray, exact: np.ndarray, estimated: np.ndarray) -> np.ndarray:
        counts = exact if self.n_words <= FREQUENT_WORDS else np.where(exact > 0, exact, estimated)
        return np.where(words == START, self.n_texts, counts)

    def chances(self, before: np.ndarray, after: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Chance of each word, from the counts of the word before, of itself and of both together."""
        single = np.where(after > 0, (1 - self.unseen) * after / max(self.n_tokens, 1), self.unseen)
        # Any word of the vocabulary may be found after ``before`` by chance.
        total = before + self.table.false_rate * self.n_words
        weight = PAIR_WEIGHT * before / (total + PAIR_DOUBT)
        return weight * np.minimum(1, pairs / np.maximum(total, 1)) + (1 - weight) * single


def fit_pairs(training: DataFrame) -> tuple[PairModel, DataFrame]:
    """The model of the texts in ``training`` (one column), and the exact counts of all their words."""
    spark = training.sparkSession
    segments = 1 << (4 * shuffle_partitions(spark) - 1).bit_length()
    words = checkpointed(count_words(training))
    is_start = F.col("word") == F.lit(int(START.astype(np.int64)))
    n_texts, n_tokens, n_words, n_once = words.agg(
        F.coalesce(F.sum(F.when(is_start, F.col("n"))), F.lit(0)), F.coalesce(F.sum(F.when(~is_start, F.col("n"))), F.lit(0)),
        F.count_if(~is_start), F.count_if(~is_start & (F.col("n") == 1))).first()
    table = build_filter(words, count_pairs(training, segments), segments)
    frequent = words.where(~is_start).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    exact = spark.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["n"].to_numpy()))
    unseen = min(max(n_once, 1) / n_tokens, 0.5) if n_tokens else 1.0
    return PairModel(table, exact, n_tokens, n_words, n_texts, unseen), words


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not ``held_out``.

    Returns one row per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score (single words with add-one smoothing, exact counts) and score (the pair model).
    Unknown words form one class. Null texts are empty and have only their end. Without training
    texts every token is unknown. Repeated rows get equal scores; other columns are ignored, and an
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, words = fit_pairs(docs.where("NOT held_out").select("text"))
    n_tokens, denominator = model.n_tokens, model.n_tokens + model.n_words + 1

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]]:
        """Texts to look up together: as few as possible, unless each pass has to read several blocks."""
        held, n = [], 0
        for batch in batches:
            for low, tokens, starts in _sequences(batch.column(1)):
                held.append((batch.slice(low, TEXTS_AT_A_TIME), tokens, starts))
                n += len(tokens)
                if len(model.table.blocks) < 2 or n > WORDS_A_PASS:
                    yield held
                    held, n = [], 0
        if held:
            yield held

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in passes(batches):
            coded = [(codes.astype(np.int32), distinct) for codes, distinct in (pd.factorize(tokens) for _, tokens, _ in held)]
            wanted = [x for (_, distinct), (_, tokens, starts) in zip(coded, held) for x in (distinct, _pairs(tokens, starts))]
            counts = np.split(model.table.counts(np.concatenate(wanted)), np.cumsum([len(x) for x in wanted])[:-1])
            for (part, tokens, starts), (codes, distinct), seen, joint in zip(held, coded, counts[::2], counts[1::2]):
                inner = np.ones(len(tokens), bool)
                inner[starts[:-1]] = False
                before, after = codes[:-1][inner[1:]], codes[inner]
                exact = model.frequent_counts(distinct)
                seen = model.word_counts(distinct, exact, seen)
                chance = model.chances(seen[before], seen[after], joint)
                log_n, known = np.log10(exact + 1.0)[after], (exact > 0)[after]
                ends = starts - np.arange(len(starts))
                rest = distinct.view(np.int64)[after][~known]
                rest_ends = np.r_[0, np.cumsum(~known)][ends]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), part.column(3), pa.array(np.diff(ends)),
                    pa.array(np.add.reduceat(known, ends[:-1]).astype(np.int64)),
                    pa.array(np.add.reduceat(log_n, ends[:-1])), pa.array(np.add.reduceat(np.log10(chance), ends[:-1])),
                    pa.ListArray.from_arrays(pa.array(rest_ends.astype(np.int32)), pa.array(rest)),
                ], ["doc_id", "held_out", "identity", "n_tokens", "n_frequent", "log_n", "score", "rare"])

    identified = docs.withColumn("identity", F.xxhash64("doc_id", "text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    scored = checkpointed(identified.select("doc_id", "text", "held_out", "identity").mapInArrow(
        score, f"doc_id {doc_type}, held_out boolean, identity long, n_tokens long, n_frequent long, log_n double, score double, rare array<long>"))
    rare = (
        scored.select("identity", F.explode("rare").alias("word")).groupBy("identity", "word").agg(F.count(F.lit(1)).alias("times"))
        .join(words, "word").groupBy("identity")
        .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    # Equal rows have counted together, so each takes its part.
    equal = F.count(F.lit(1)).over(Window.partitionBy("identity"))
    return scored.drop("rare").withColumn("equal", equal).join(rare, "identity", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce(F.col("rare_known") / F.col("equal"), F.lit(0))).cast("long").alias("n_known"),
        F.lit(int(n_tokens)).cast("long").alias("train_tokens"),
        (F.col("log_n") + F.coalesce(F.col("rare_log") / F.col("equal"), F.lit(0.0)) - F.col("n_tokens") * float(np.log10(denominator))).alias("base_score"),
        "score")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of about six sevenths of them, chosen by a checksum of the id."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)

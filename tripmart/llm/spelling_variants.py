"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Two such words share their beginning or their end up to half of the longer one, so only words that
agree there need comparing. Words with the same half meet in a tile: their code points form one
padded matrix, and all pairs of its rows are compared at once. The lengths of the common prefix and
the common suffix together reach the longer word's length minus one exactly for single edits.
A half that very many words share is cut into blocks, and each pair of blocks is a tile of its own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.shared import checkpointed, read_table

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
# A word's form occurs at least so many times as often as the word.
FORM_RATIO = 10
# Words that share one half and are compared in one tile; small groups are put together up to SMALL_TILE.
BLOCK_WORDS = 1024
SMALL_TILE = 128
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
# One word in so many loses a letter when slips are simulated.
SLIP_EVERY = 31

# In Latin-1 each of these letters is one byte; lower-casing bytes changes A to Z only.
_LETTERS = re.compile(rb"[a-z\xc0-\xff]{%d,}" % LEAST_LETTERS)


def count_words(docs: DataFrame, slips: bool = False) -> DataFrame:
    """``word, n``: how often each run of at least seven letters (A-Z and U+00C0 to U+00FF) occurs.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, null texts have no words. A to
    Z count as lower case. With ``slips``, a checksum of document and word chooses one word in 31,
    which loses the letter that the checksum points to.
    """

    def slipped(word: bytes, start: int) -> bytes:
        check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if check % SLIP_EVERY:
            return word
        at = check % len(word)
        return word[:at] + word[at + 1 :]

    def packed(counts: Counter) -> pa.RecordBatch:
        kept = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= LEAST_LETTERS]
        return pa.RecordBatch.from_arrays([
            pa.array([word for word, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = Counter(_LETTERS.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if slips:
                    start = zlib.crc32(f"{doc_id.as_py()}:".encode())
                    for word, n in found.items():
                        counts[slipped(word, start)] += n
                else:
                    counts.update(found)
                if len(counts) > COUNTED_WORDS:
                    yield packed(counts)
                    counts = Counter()
        yield packed(counts)

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under its first and last half, taken for words of its own length and of one more."""
    length = F.length("word")
    return (
        words.withColumn("longer", F.explode(F.array(length, length + 1)))
        .withColumn("at_end", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("half", F.floor(F.col("longer") / 2).cast("int"))
        .withColumn("part", F.xxhash64(F.when(F.col("at_end"), F.expr("right(word, half)")).otherwise(F.expr("left(word, half)"))))
        .select("longer", "at_end", "part", "word", "n")
    )


def _tiles(halves: DataFrame, block_words: int) -> DataFrame:
    """``halves`` with the two blocks that a tile compares, and the block of each word."""
    key = ["longer", "at_end", "part"]
    crowded = halves.groupBy(*key).agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > block_words)
    blocks = crowded.select(*key, F.ceil(F.col("words") / block_words).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    return (
        halves.join(blocks, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n")
    )


def _single_edits(words: np.ndarray, longer: np.ndarray, at_end: np.ndarray, group: np.ndarray,
                  across: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``words`` of one tile that are a single edit apart."""
    count, width = len(words), words.dtype.itemsize // 4
    letters = words.view(np.uint32).reshape(count, width)
    letters = letters.astype(np.uint8 if letters.max() < 256 else np.uint32)
    lengths = np.char.str_len(words)
    from_end = lengths[:, None] - 1 - np.arange(width)
    reverse = np.where(from_end >= 0, np.take_along_axis(letters, np.maximum(from_end, 0), 1), 0)
    found = []
    for low in range(0, count, SMALL_TILE):
        rows = slice(low, min(low + SMALL_TILE, count))
        # Words of one group only; of two different blocks, only pairs across them.
        meet = group[rows, None] == group[None, low:]
        if across[rows].any():
            meet &= ~across[rows, None] | (block[rows, None] != block[None, low:])
        meet &= np.maximum(lengths[rows, None], lengths[None, low:]) == longer[rows, None]
        shared = []
        for matrix in (letters, reverse):
            same, common = meet.copy(), np.zeros(meet.shape, np.uint16 if width < 2**15 else np.int64)
            for column in range(width):
                same &= matrix[rows, column, None] == matrix[None, low:, column]
                if not same.any():
                    break
                common += same
            shared.append(common)
        prefix, suffix = shared
        half = (longer[rows] // 2)[:, None]
        # A pair with both halves in common is found under its first one.
        near = meet & (prefix + suffix >= longer[rows, None] - 1) & np.where(at_end[rows, None], prefix < half, prefix >= half)
        a, b = np.nonzero(near)
        later = b > a
        found.append((a[later] + low, b[later] + low))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, other, other_n`` for every two words a single edit apart, in both directions.

    ``words`` has distinct values of ``word``, without null characters, and their counts ``n``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            borders = _borders(table)
            # The last group may go on in the next batch.
            held = table.slice(borders[-2])
            yield from _compared(table, borders[:-1])
        if held is not None:
            yield from _compared(held, _borders(held))

    def _borders(table: pa.Table) -> np.ndarray:
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("longer", "at_end", "part", "low", "high")])
        return np.r_[0, 1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)), len(table)]

    def _compared(table: pa.Table, borders: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = 0
        while first < len(borders) - 1:
            last = max(first + 1, int(np.searchsorted(borders, borders[first] + SMALL_TILE, "right")) - 1)
            part = table.slice(borders[first], borders[last] - borders[first])
            group = np.repeat(np.arange(last - first), np.diff(borders[first : last + 1]))
            first = last
            if len(part) < 2:
                continue
            words, n = part["word"].to_numpy().astype("U"), part["n"].to_numpy()
            longer, at_end, low, high, block = (
                part[c].to_numpy() for c in ("longer", "at_end", "low", "high", "block"))
            a, b = _single_edits(words, longer, at_end, group, low != high, block)
            if len(a):
                a, b = np.r_[a, b], np.r_[b, a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[a].tolist()), pa.array(words[b].tolist()), pa.array(n[b])], ["word", "other", "other_n"])

    tile = ["longer", "at_end", "part", "low", "high"]
    return (
        _tiles(_halves(words), block_words).repartition(*tile).sortWithinPartitions(*tile)
        .mapInArrow(compare, "word string, other string, other_n long")
    )


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per word its number of near words, its more common form, and the root that forms lead to.

    ``words`` needs ``word`` and ``n`` (occurrences); other columns are ignored. A word's form is its
    most frequent near word (of equally frequent ones the first in code-point order), if that
    occurs at least ``ratio`` times as often, else null. The root is reached by going from form to
    form; a word without form is its own root. Rows that repeat a word count together, null words
    have no row, and an empty table gives an empty result.
    """
    words = checkpointed(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")))
    near = near_words(words, block_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    accepted = -F.col("best.n") >= ratio * F.col("n")
    formed = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(accepted, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(accepted, -F.col("best.n")).alias("form_n")))
    # Each step multiplies the count, so ways are short; each round doubles the steps taken.
    most = formed.agg(F.max("form_n")).first()[0] or 0
    roots, steps = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while ratio**steps <= most:
        further = roots.toDF("root", "next")
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of the documents, with simulated slips of one letter."""
    words = count_words(read_table(spark, folder, "documents"), slips=True)
    return spelling_variants(words.where(F.col("n") >= LEAST_OCCURRENCES))

"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a key that starts with a hash of their text, so equal texts stay next to
each other and the order is otherwise random. Rounds of counting find the keys that cut this order
into equal bytes: each round counts exact bytes and rows below candidate keys in all partitions, and
the next round looks between the two candidates around each target. Documents move only once, after
the cuts are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import checkpointed, place_among, read_table, set_aside, shuffle_partitions

PROBES = 16
# Allowed distance of a cut from its target, as a share of a shard and of a part of a shard.
SHARD_TOLERANCE = 0.0005
PART_TOLERANCE = 0.1
# Equal texts stay in one shard unless that moves a cut by more than this share of a shard.
GROUP_TOLERANCE = 0.003
# The low bits of a key tell rows with equal texts apart.
ROW_BITS = 24


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows whose key is less than each probe."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            np.add.at(size, at, batch.column(1).to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(rows[used])], ["at", "bytes", "n_rows"])

    counted = keys.mapInArrow(count, "at long, bytes long, n_rows long").groupBy("at").agg(F.sum("bytes"), F.sum("n_rows")).collect()
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for at, n_bytes, n_rows in counted:
        size[at], rows[at] = n_bytes, n_rows
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_cuts(keys: DataFrame, shards: int, parts: int) -> tuple[list[int], list[int]]:
    """Keys that cut the order into ``shards * parts`` parts, and the rows below each.

    ``keys`` has a long key and a size. Every ``parts``-th cut separates two shards and lies within
    the tighter tolerance, or as near to its target as single documents allow.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    count = shards * parts
    targets = total * np.arange(1, count) / count
    allowed = np.where(np.arange(1, count) % parts == 0, SHARD_TOLERANCE * total / shards, PART_TOLERANCE * total / count)
    low, high = np.full(count - 1, -(2**63), object), np.full(count - 1, 2**63 - 1, object)
    rows_low, rows_high = np.zeros(count - 1), np.full(count - 1, np.inf)
    best, distance, rows_below = low.copy(), targets.copy(), np.zeros(count - 1, np.int64)
    while True:
        unsettled = np.flatnonzero((distance > allowed) & (rows_high - rows_low > 1) & (high - low > 1))
        if not len(unsettled):
            return [int(k) for k in best], rows_below.tolist()
        # The first round guesses near the uniform order; later ones spread over what is left.
        probes = np.unique(np.array([
            int(low[i]) + (int(high[i]) - int(low[i])) * k // (PROBES + 1) for i in unsettled for k in range(1, PROBES + 1)], np.int64))
        size, rows = _below(keys, probes)
        for i in unsettled:
            near = int(np.searchsorted(size, targets[i]))
            for k in (near - 1, near):
                if 0 <= k < len(probes) and abs(size[k] - targets[i]) < distance[i]:
                    best[i], distance[i], rows_below[i] = int(probes[k]), abs(size[k] - targets[i]), rows[k]
            if near > 0 and probes[near - 1] > low[i]:
                low[i], rows_low[i] = int(probes[near - 1]), rows[near - 1]
            if near < len(probes) and probes[near] < high[i]:
                high[i], rows_high[i] = int(probes[near]), rows[near]


def keep_groups(keys: DataFrame, cuts: list[int], rows_below: list[int], shards: int, parts: int) -> tuple[list[int], list[int]]:
    """Move cuts between shards to the nearer border of the group of equal texts that they fall into."""
    at = [i for i in range(parts - 1, len(cuts), parts)]
    begins = {i: cuts[i] >> ROW_BITS << ROW_BITS for i in at}
    borders = {i: [x for x in (begins[i], begins[i] + (1 << ROW_BITS)) if x < 2**63] for i in at}
    probes = np.unique(np.array([x for i in at for x in (cuts[i], *borders[i])], np.int64))
    if not len(probes):
        return cuts, rows_below
    size, rows = (dict(zip(probes.tolist(), x.tolist())) for x in _below(keys, probes))
    total = keys.agg(F.sum("size")).first()[0] or 0
    cuts, rows_below = list(cuts), list(rows_below)
    for i in at:
        nearest = min(borders[i], key=lambda x: abs(size[x] - size[cuts[i]]))
        if abs(size[nearest] - size[cuts[i]]) <= GROUP_TOLERANCE * total / shards:
            cuts[i], rows_below[i] = nearest, rows[nearest]
    return cuts, rows_below


def shard_by_bytes(docs: DataFrame, shards: int = 8, parts: int | None = None) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot``.

    Shards are numbered from 0 and have nearly equal bytes; slots number the documents of a shard
    from 0 without gaps. Equal texts share a shard, unless there are so many that the shards would
    become uneven. ``parts`` tasks write each shard. Null texts have size 1. An empty table gives an
    empty result; existing columns with these names are replaced.
    """
    docs, back = set_aside(docs, "_part", "_key")
    parts = parts or max(1, 8 * shuffle_partitions(docs.sparkSession) // shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    by_text = F.xxhash64(text).bitwiseAND(F.lit(-(1 << ROW_BITS)))
    key = by_text.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    size = F.octet_length(text).cast("long") + 1
    keys = checkpointed(docs.select(key.alias("key"), size.alias("size")))
    cuts, rows_below = keep_groups(keys, *find_cuts(keys, shards, parts), shards, parts)
    # A cut between parts that a moved one has passed goes along; parts between equal cuts are empty.
    for i in range(parts - 1, len(cuts), parts):
        for j in range(i - parts + 1, min(i + parts, len(cuts))):
            if (cuts[j] > cuts[i]) if j < i else (cuts[j] < cuts[i]):
                cuts[j], rows_below[j] = cuts[i], rows_below[i]
    cuts, offsets = zip(*sorted(zip(cuts, rows_below))) if cuts else ((), ())
    bounds = [-(2**63), *cuts]
    first_rows = [0, *offsets]
    starts = [first_rows[i - i % parts] for i in range(len(bounds))]
    placed = docs.withColumns({"size": size, "_key": key}).withColumn("_part", place_among(bounds, F.col("_key")) - 1)
    number = F.row_number().over(Window.partitionBy("_part").orderBy("_key", "doc_id"))
    before = F.lit([f - s for f, s in zip(first_rows, starts)])[F.col("_part")]
    return placed.withColumns({
        "shard": F.floor(F.col("_part") / parts).cast("int"), "slot": (before + number - 1).cast("long")}
    ).drop("_key", "_part").withColumnsRenamed(back)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with 8 shards of nearly equal bytes."""
    docs = shard_by_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders the shingles of a document, and its sketch keeps the smallest values.

1. Documents with equal shingle sets form a class; only one of each class goes on.
2. Inverted lists of retained values generate pairs with enough overlap. A long list does not
   emit its pairs: its members are compared with a central member, the hub.
3. The sketch of a pair's union estimates its similarity; clearly dissimilar pairs go.
4. The full shingle sets confirm each remaining pair.
5. Members of long lists that are still in different components are compared in blocks on their
   full sets, so that a long list loses no link either.

A pair at the threshold is missed only when its sketches share less than half of their values, about
once in 100,000 pairs with the default sketch size. No step has a limit on partners or candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.shared import checkpointed, read_table
from tripmart.llm.words import mix, shingle_sets, text_slices

SKETCH_SIZE = 32
# Share of sketch values that a pair must have in common to be looked at; five deviations below
# what a pair at a similarity of 0.8 or more shows.
LEAST_OVERLAP = 0.5
# Lists up to this length emit their pairs.
SHORT_LIST = 32
# Shingles of all documents in a compared block; bounds the memory of a comparison.
BLOCK_SHINGLES = 250_000


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: set size, a 128-bit identity of the shingle set, and the sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            sets = shingle_sets(batch.column(1), shingle_words)
            with np.errstate(over="ignore"):
                sums = [np.array([s.sum(), mix(s).sum()], np.uint64).view(np.int64) for s in sets]
            kept = [s[:SKETCH_SIZE].view(np.int64) for s in sets]
            ends = np.cumsum([0] + [len(s) for s in kept]).astype(np.int32)
            values = np.concatenate(kept) if kept else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s[0]) for s in sums], pa.int64()),
                pa.array([int(s[1]) for s in sums], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def _full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(collect, "doc_id long, shingles binary")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _estimated(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs whose union sketch has enough values that both documents retain."""
    left, right = sketches.toDF("a", "sketch_a"), sketches.toDF("b", "sketch_b")

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (v.values.to_numpy().view(np.uint64) for v in (x, y))
                union = np.union1d(x, y)[:SKETCH_SIZE]
                both = len(np.intersect1d(np.intersect1d(x, y, True), union, True))
                keep.append(both >= LEAST_OVERLAP * len(union))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(
        estimate, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                _similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                for x, y in zip(batch.column(2), batch.column(3))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        verify, "a long, b long")


def _between_components(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs whose documents no chain of links joins yet."""
    a, b = components.toDF("a", "component_a"), components.toDF("b", "component_b")
    return (
        pairs.join(a, "a", "left").join(b, "b", "left")
        .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b")
    )


def _block_links(crowded: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside long lists between documents of different components.

    ``crowded`` (value, doc_id, n_shingles) names the long lists to look through. In each list the
    documents outside its largest component are compared with all others, block by block.
    """
    rows = crowded.join(components.toDF("doc_id", "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    # A document that fills a block by itself is a block of its own.
    parts = rows.groupBy("value", "component").agg(F.sum("n_shingles").alias("n"))
    lists = (
        parts.groupBy("value")
        .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("main"))
        .where("n > most")
        .select("value", "main", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("blocks"),
                F.ceil((F.col("n") - F.col("most")) / BLOCK_SHINGLES).cast("int").alias("query_blocks"))
    )
    rows = rows.join(lists, "value").join(sets, "doc_id")
    place = F.xxhash64("doc_id")
    stored = rows.select(
        "value", F.pmod(place, "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block"),
        "doc_id", "component", "shingles")
    asked = rows.where("component != main").select(
        "value", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(place, "query_blocks").cast("int").alias("query_block"),
        "doc_id", "component", "shingles").toDF("value", "block", "query_block", "doc_id", "component", "shingles")

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        if len(queries) and len(block):
            members = [np.frombuffer(s, np.uint64) for s in block.shingles]
            sizes = np.array([len(s) for s in members])
            values, inverse = np.unique(np.concatenate(members), return_inverse=True)
            owner = np.repeat(np.arange(len(members)), sizes)[np.argsort(inverse, kind="stable")]
            ends = np.cumsum(np.bincount(inverse, minlength=len(values)))
            begins = np.concatenate([[0], ends[:-1]])
            other = block.component.to_numpy()
            for doc, component, shingles in zip(queries.doc_id, queries.component, queries.shingles):
                own = np.frombuffer(shingles, np.uint64)
                at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                at = at[values[at] == own]
                hits = [owner[begins[i] : ends[i]] for i in at]
                shared = np.bincount(np.concatenate(hits), minlength=len(members)) if hits else np.zeros(len(members), int)
                linked = (100 * shared >= percent * (len(own) + sizes - shared)) & (other != component)
                where = np.flatnonzero(linked)
                # One link to each other component is enough to join the two.
                _, first = np.unique(other[where], return_index=True)
                found += [(doc, int(block.doc_id.iloc[i])) for i in where[first]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    keys = ("value", "block", "query_block")
    return asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one row
    per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that a chain of
    links reaches) and kept (true for that document alone).

    A null, empty or blank text has no shingles and is linked with nothing. Rows that repeat a
    doc_id count as one document. A row without doc_id is linked with nothing, has a null
    component_id and is kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = checkpointed(_signatures(docs, shingle_words))
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = checkpointed(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")))
    sketches = signed.join(classes.select("first_id", *same_set).withColumnRenamed("first_id", "doc_id"),
                           ["doc_id", *same_set], "left_semi").select("doc_id", "sketch").dropDuplicates(["doc_id"])

    retained = sketches.select("doc_id", F.size("sketch").alias("kept_values"), F.explode("sketch").alias("value"))
    lengths = retained.groupBy("value").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    shared = checkpointed(retained.join(lengths, "value"))
    least = F.ceil(F.col("kept_values") * LEAST_OVERLAP)
    crowding = shared.groupBy("doc_id").agg(
        F.first("kept_values").alias("kept_values"), F.sum("length").alias("centrality"),
        F.count_if(F.col("length") > SHORT_LIST).alias("crowded"))

    # Short lists: every pair, with the overlap that long lists cannot account for.
    short = shared.where(F.col("length") <= SHORT_LIST).select("value", "doc_id").join(
        crowding.select("doc_id", "kept_values", "crowded"), "doc_id")
    overlaps = (
        short.toDF("a", "value", "kept_a", "crowded_a").join(short.toDF("b", "value", "kept_b", "crowded_b"), "value")
        .where("a < b").groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("overlap"), F.first(F.least("kept_a", "kept_b")).alias("kept_values"),
             F.first(F.least("crowded_a", "crowded_b")).alias("crowded"))
        .where(F.col("overlap") + F.col("crowded") >= least).select("a", "b")
    )
    # Long lists: documents that could share nothing else meet the hub of each list.
    # Two documents with ``least`` values in common share one of the first that remain after leaving out one less.
    dense = crowding.where(F.col("crowded") >= least).select(
        "doc_id", "centrality", (F.col("crowded") - least + 1).alias("looked_up"))
    crowded = checkpointed(shared.where(F.col("length") > SHORT_LIST).select("value", "doc_id").join(dense, "doc_id"))
    hubs = crowded.groupBy("value").agg(
        F.max_by("doc_id", F.struct("centrality", -F.col("doc_id"))).alias("hub"))
    to_hubs = crowded.join(hubs, "value").where("doc_id != hub").select(
        F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    pairs = checkpointed(_estimated(overlaps.union(to_hubs).distinct(), sketches))

    needed = pairs.select("a").union(pairs.select("b")).union(crowded.select("doc_id")).distinct().toDF("doc_id")
    sets = checkpointed(_full_sets(docs.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]), shingle_words))

    # One partner for each document joins most groups; only pairs across groups remain to confirm.
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = checkpointed(_confirmed(first, sets, percent))
    components = connected_components(links)
    # Stored links need no second Python process per task, which Spark would keep, with its memory, for later tasks.
    across = checkpointed(_confirmed(_between_components(pairs, components), sets, percent))
    components = connected_components(links.union(across))
    by_value = Window.partitionBy("doc_id").orderBy("value")
    looked_up = crowded.withColumn("place", F.row_number().over(by_value)).where("place <= looked_up")
    sizes = sets.select("doc_id", (F.octet_length("shingles") / 8).cast("long").alias("n_shingles"))
    more = checkpointed(_block_links(looked_up.select("value", "doc_id").join(sizes, "doc_id"), components, sets, percent))
    components = connected_components(components.toDF("a", "b").union(more))

    members = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id"))
    own = F.coalesce("component_id", "doc_id")
    return signed.drop("sketch").join(members, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"),
        F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word shingles agree to 85 percent or more, as components."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)

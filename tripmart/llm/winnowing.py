"""Document fingerprints by winnowing, in Spark expressions alone.

Every run of ``GRAM_WORDS`` words becomes a hash. Of each window of ``WINDOW_GRAMS`` hashes in a row
the smallest is chosen, the rightmost one on ties, and kept with its place. Two texts that share
``GRAM_WORDS + WINDOW_GRAMS - 1`` words in a row are therefore certain to share a chosen hash, and
its places say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.quality_rules import BLANK_RUN, BLANKS
from tripmart.llm.shared import place_among, read_table, set_aside, shuffle_partitions

WORKING = ("_text", "_words", "_grams", "_mask", "_ranked", "_chosen", "_places")
GRAM_WORDS = 5
WINDOW_GRAMS = 5


def winnow(docs: DataFrame, text_col: str, to: str) -> DataFrame:
    """Add the fingerprint of ``text_col``: columns ``<to>_places`` and ``<to>_hashes``.

    Both are arrays in text order; a place is the index of the first word of a chosen run. A text
    with fewer words than a run has one hash over all of them; a null or blank text has none. Columns
    with the names of the two results are replaced, all others stay; equal texts have equal
    fingerprints, and an empty table gives an empty result.
    """
    docs, back = set_aside(docs.drop(f"{to}_places", f"{to}_hashes"), *WORKING)
    text_col = next((free for free, name in back.items() if name == text_col), text_col)
    text = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(BLANKS))
    words, grams, ranked, chosen, places = (F.col(f"_{x}") for x in ("words", "grams", "ranked", "chosen", "places"))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(grams)))) - 1
    none = F.expr("CAST(array() AS array<bigint>)")
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - GRAM_WORDS),
        lambda i: F.xxhash64(*[words[i + k] for k in range(GRAM_WORDS)]))
    least_of_windows = F.transform(
        F.sequence(F.lit(0), F.size(ranked) - WINDOW_GRAMS),
        lambda i: F.least(*[ranked[i + k] for k in range(WINDOW_GRAMS)]))
    return (
        docs.withColumn("_text", text)
        .withColumn("_words", F.when(F.col("_text") == "", none).otherwise(
            F.transform(F.split("_text", BLANK_RUN), lambda word: F.xxhash64(word))))
        .withColumn("_grams", F.when(F.size(words) >= GRAM_WORDS, runs).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(none))
        .withColumn("_mask", mask)
        # The low bits give way to the distance from the end, so equal hashes rank rightmost first.
        .withColumn("_ranked", F.transform(grams, lambda h, i: h.bitwiseAND(F.bitwise_not(F.col("_mask"))).bitwiseOR(F.col("_mask") - i)))
        .withColumn("_chosen", F.when(F.size(ranked) >= WINDOW_GRAMS, F.array_distinct(least_of_windows))
                    .when(F.size(ranked) > 0, F.array(F.array_min(ranked))).otherwise(none))
        .withColumn("_places", F.transform(chosen, lambda x: (F.col("_mask") - x.bitwiseAND(F.col("_mask"))).cast("int")))
        .withColumn(f"{to}_hashes", F.transform(places, lambda place: grams[place]))
        .withColumnRenamed("_places", f"{to}_places")
        .drop(*WORKING).withColumnsRenamed(back)
    )


def as_text(name: str) -> Column:
    """A fingerprint as one string: ``place:hash`` for each chosen run."""
    return F.array_join(F.zip_with(
        f"{name}_places", f"{name}_hashes", lambda place, h: F.concat(place.cast("string"), F.lit(":"), F.hex(h))), " ")


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two columns of hashes; 1 where both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def with_next(docs: DataFrame, parts_per_task: int = 8) -> tuple[DataFrame, Window]:
    """Place each document in one part with the document that follows it by ``doc_id``.

    Parts are ranges of doc_id with about equally many rows. The first document of a part is also
    put at the end of the part before, marked ``guest``, so that every document finds its successor
    in its own part; the successor of the last document is the first. Returns the rows and the
    window that orders a part. Rows without doc_id come first; rows with equal doc_id follow each
    other in order of a hash of their text.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    count = parts_per_task * shuffle_partitions(docs.sparkSession)
    found = docs.select(key.alias("key")).agg(
        F.min("key"), F.percentile_approx("key", [i / count for i in range(1, count)], max(10_000, 20 * count))).first()
    bounds = sorted({found[0], *(found[1] or [])} - {None}) or [0]
    part = F.col("_part")
    first = part == 1
    own = F.struct(part.alias("part"), F.lit(0).alias("lap"), F.lit(False).alias("guest"))
    guest = F.struct(
        F.when(first, len(bounds)).otherwise(part - 1).alias("part"), F.when(first, 1).otherwise(0).alias("lap"), F.lit(True).alias("guest"))
    rows = docs.select("doc_id", "text", key.alias("key"), place_among(bounds, key).alias("_part")).select(
        "doc_id", "text", "key",
        F.explode(F.when(F.array_contains(F.lit(bounds), F.col("key")), F.array(own, guest)).otherwise(F.array(own))).alias("at"),
    ).select("doc_id", "text", "key", "at.*", F.xxhash64("text").alias("text_order"))
    return rows, Window.partitionBy("part").orderBy("lap", "key", "text_order")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with how alike they are.

    The edited text has its second half replaced by the beginning of the next document, so its
    fingerprint should agree with the original's on about half of the passages.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, in_order = with_next(docs)
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = rows.withColumn("next_text", F.lead("text").over(in_order)).withColumn("edited", edited)
    rows = rows.withColumns({"n_chars": n_chars.cast("long"), "edited_sha256": F.sha2("edited", 256)})
    rows = winnow(winnow(rows, "text", "own"), "edited", "edited").drop("text", "next_text", "edited")
    rows = rows.withColumn("next_hashes", F.lead("own_hashes").over(in_order)).where("NOT guest")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("own_hashes", "edited_hashes").alias("near_edited"), likeness("own_hashes", "next_hashes").alias("near_next"))

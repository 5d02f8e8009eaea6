"""Quality rules for documents: a threshold table compiled into one Spark projection.

A rule bounds one measure of a text, such as its symbols per word. All measures and the verdict are
Spark expressions; no user function runs. Words are runs of characters other than space, tab,
newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.shared import read_table, set_aside

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORKING = ("_text", "_words", "_lines", "_hashes", "_windows", "_bits", "_packed", "_places", "_upper", "_stop_words")
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Frequent function words of English, French, German and Spanish. Running text holds some of them.
STOP_WORDS = (
    "a", "and", "as", "at", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "dans", "de", "des", "du", "en", "et", "la", "le", "les", "qui", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "ist", "mit", "nicht", "und", "von", "zu",
    "con", "del", "el", "los", "no", "por", "que", "se", "y",
)


class Rule(NamedTuple):
    """Keep a document whose ``measure`` lies between the bounds; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 10, None),
    Rule("repeated_word_share", None, 0.2),
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", None, 0.1),
    Rule("duplicate_line_share", None, 0.5),
    Rule("upper_case_share", None, 0.4),
    Rule("stop_word_share", 0.025, None),
)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a five-word window that the text holds more than once.

    Each window becomes a hash. Only where hashes repeat are they sorted next to their places, to
    find the places of the repeated ones.
    """
    words, windows, packed, places = (F.col(c) for c in ("_words", "_windows", "_packed", "_places"))
    none = F.expr("CAST(array() AS array<bigint>)")
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.col("_hashes")[i + k] for k in range(WINDOW_WORDS)]))
    bits = F.length(F.bin(F.size(windows)))

    def window_of(value: Column) -> Column:
        return F.call_function("shiftrightunsigned", value, F.col("_bits"))

    repeated = F.filter(packed, lambda x, j: (
        F.coalesce(window_of(x) == window_of(F.get(packed, j - 1)), F.lit(False))
        | F.coalesce(window_of(x) == window_of(F.get(packed, j + 1)), F.lit(False))))
    return (
        docs.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("_windows", F.when(F.size(words) >= WINDOW_WORDS, hashes).otherwise(none))
        .withColumn("_bits", bits)
        .withColumn("_packed", F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long"))))
        ).otherwise(none))
        .withColumn("_places", F.sort_array(F.transform(
            repeated, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1))))
        .withColumn("n_repeat_words", F.aggregate(
            F.transform(places, lambda s, j: F.least(F.lit(WINDOW_WORDS).cast("long"), F.coalesce(F.get(places, j + 1) - s, F.lit(WINDOW_WORDS).cast("long")))),
            F.lit(0).cast("long"), lambda total, x: total + x))
    )


def measure_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures that rules can bound; a null text counts as empty.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the derived shares. Columns
    of ``docs`` with these names are replaced, all others stay. Repeated rows get equal measures, an
    empty table gives an empty result.

    ``stop_word_share`` counts one stop word more than there are, so that short texts without any,
    such as headlines, are not judged by them.
    """
    docs, back = set_aside(docs, *WORKING)
    text_col = next((free for free, name in back.items() if name == text_col), text_col)
    trimmed = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(BLANKS))
    text, words, lines = F.col("_text"), F.col("_words"), F.col("_lines")
    no_words = F.expr("CAST(array() AS array<string>)")
    counted = (
        docs.withColumn("_text", trimmed)
        .withColumn("_words", F.when(text == "", no_words).otherwise(F.split(text, BLANK_RUN)))
        .withColumn("_lines", F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""))
    )
    counted = _repeated_words(counted)
    counted = counted.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "_stop_words": F.regexp_count(text, F.lit(rf"(?iu)(?<!\S)(?:{'|'.join(STOP_WORDS)})(?!\S)")),
    })
    counted = counted.withColumns({
        "repeated_word_share": _share(F.col("n_repeat_words"), F.col("n_words")),
        "mean_word_chars": _share(F.col("word_chars"), F.col("n_words")),
        "symbols_per_word": _share(F.col("n_symbols"), F.col("n_words")),
        "duplicate_line_share": _share(F.col("n_dup_lines"), F.col("n_lines")),
        "upper_case_share": _share(F.col("_upper"), F.col("word_chars")),
        "stop_word_share": _share(F.col("_stop_words") + 1, F.col("n_words")),
    })
    return counted.drop(*WORKING).withColumnsRenamed(back)


def passes(rules: Sequence[Rule] = RULES) -> Column:
    """The rule table as one predicate over the measures."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict &= F.col(rule.measure) >= rule.least
        if rule.most is not None:
            verdict &= F.col(rule.measure) <= rule.most
    return verdict


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Rows of ``docs`` whose text passes every rule, with the columns of ``docs`` unchanged.

    Null, empty and blank texts fail the least number of words. Repeated rows are judged alike.
    """
    held = docs.select(F.struct("*").alias("row"), F.col("text"))
    # Spark pushes a filter below the expressions it reads and repeats them there, which for these
    # nested ones never ends. It does not push one below a row number.
    judged = measure_quality(held).select("row", passes(rules).alias("good"), F.monotonically_increasing_id().alias("number"))
    return judged.where(F.col("good") & (F.col("number") >= 0)).select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether the rules keep it."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (n_words < 10) | (100 * repeated > 20 * n_words)
    return measure_quality(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & passes()).alias("kept"))

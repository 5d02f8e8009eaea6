"""Find credentials in texts and tell them from look-alikes with a random forest.

Patterns propose long runs of letters and digits, and any value of four or more characters that is
assigned to the name of a credential. The forest judges each by its length, how its characters follow
each other, how much of it dictionary words cover, the path it comes from and the words next to it.
It learns from labelled findings. The dictionary holds the frequent words of the corpus itself, so it
speaks the languages and the jargon of the texts.
"""

from __future__ import annotations

import math
import random
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Set

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.shared import checkpointed, read_table

# An equals sign only ends a run, as padding; before a value it assigns.
LONG_RUN = re.compile(r"""[A-Za-z0-9][A-Za-z0-9+/_.\-]{13,}(?:={1,2}(?![A-Za-z0-9+/_.\-="'])|(?<=[A-Za-z0-9]))""")
LEAST_RUN = 16
NEIGHBOUR_CHARS = 48
REDACTED = "[secret]"
# Places of credentials that are broadcast to the texts, 16 bytes each.
BROADCAST_PLACES = 2_000_000

# A dictionary word makes up at least this share of all words, so there are at most 200,000 of them.
LEAST_WORD_SHARE = 1 / 200_000
LEAST_WORD_COUNT = 3
WORD_LETTERS = (4, 16)
# Whole words of letters; parts of identifiers and of credentials don't count.
PLAIN_WORD = rf"""(?<![^\s"'(])\p{{L}}{{{WORD_LETTERS[0]},{WORD_LETTERS[1]}}}+(?=[.,;:!?)"']*(?:\s|$))"""

# Words beside a credential, words beside other identifiers, and words of code, which prose may lack.
SECRET_WORDS = ("api", "auth", "authorization", "bearer", "credential", "key", "pass", "passwd", "password", "private", "pwd", "secret", "token")
HARMLESS_WORDS = ("blob", "build", "checksum", "commit", "digest", "etag", "hash", "id", "integrity", "md5", "revision", "sha", "sha1", "sha256", "tree", "uuid", "version")
CODE_WORDS = frozenset((
    "account", "api", "app", "cache", "changeme", "client", "config", "com", "data", "default", "dummy", "example", "file", "fixture", "handler",
    "here", "http", "image", "index", "insert", "item", "key", "list", "mail", "manager", "net", "page", "password", "placeholder", "process", "query",
    "request", "response", "sample", "secret", "server", "service", "test", "the", "token", "user", "value", "version", "www", "your"))
TEST_PATHS = ("doc", "example", "fixture", "mock", "sample", "test")

# Parts of names count as words: apiKey, API_KEY and api-key all end in "key".
_WORD = re.compile(r"[a-z0-9]+|[A-Z][a-z0-9]+|[A-Z0-9]+")
# A credential's name, a sign, and the value: up to the closing quote, or to white space or a separator.
_ASSIGNED = re.compile(
    rf"""(?:{"|".join(SECRET_WORDS)})[a-z0-9_\-]{{0,40}}["']?\s{{0,4}}(?:=>|:=|[=:])\s{{0,4}}(?:(?:bearer|basic)\s{{1,4}})?"""
    r"""(?:"([^"\n]{4,}+)"|'([^'\n]{4,}+)'|([^\s"',;&<>]{4,}))""", re.IGNORECASE)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def frequent_words(docs: DataFrame) -> frozenset[str]:
    """Lower-case words of letters that make up at least ``LEAST_WORD_SHARE`` of all such words in ``text``.

    Rarer than ``LEAST_WORD_COUNT`` times, a word does not count either. Null texts and empty tables have none.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(PLAIN_WORD), F.lit(0))).alias("word"))
    counts = checkpointed(words.groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    least = max(LEAST_WORD_COUNT, total * LEAST_WORD_SHARE)
    return frozenset(row.word for row in counts.where(F.col("count") >= least).select("word").toLocalIterator())


def covered_share(value: str, words: Set[str]) -> float:
    """Share of ``value`` that lies in words of the dictionary or of code, taking the longest from the left."""
    at = covered = 0
    while at < len(value):
        longest = min(WORD_LETTERS[1], len(value) - at)
        size = next((n for n in range(longest, 2, -1) if (part := value[at : at + n]) in words or part in CODE_WORDS), 0)
        covered += size
        at += size or 1
    return covered / len(value)


def describe(candidate: str, before: str, after: str, path: str, words: Set[str] = frozenset()) -> list[float]:
    """The forest's features of one candidate in its surroundings; ``words`` is the dictionary."""
    n, lower = len(candidate), candidate.lower()
    counts = Counter(lower)
    kinds = [_kind(c) for c in candidate]
    letters = [c for c in lower if c.isalpha()]
    pairs = list(zip(lower, lower[1:]))
    spoken = sum((a in "aeiou") != (b in "aeiou") for a, b in pairs if a.isalpha() and b.isalpha())
    near = [w.lower() for w in _WORD.findall(before)[-3:] + _WORD.findall(after)[:1]]
    return [
        float(n), -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, n - 1), spoken / max(1, len(pairs)),
        kinds.count(0) / n, len(letters) / n, kinds.count(3) / n, float(all(c in "0123456789abcdef" for c in lower)),
        covered_share(lower, words),
        float(any(w in SECRET_WORDS for w in near)), float(any(w in HARMLESS_WORDS for w in near)),
        float(before.rstrip("\"' ").endswith(("=", ":"))), float(any(c in "()[]{}" for c in candidate)), float(any(w in path.lower() for w in TEST_PATHS)),
    ]


def _proposed(text: str) -> list[tuple[int, int]]:
    """Spans of all candidates in order; an assigned value may contain a long run."""
    spans = {m.span(m.lastindex) for m in _ASSIGNED.finditer(text)}
    for match in LONG_RUN.finditer(text):
        value = match.group()
        if len(value) >= LEAST_RUN and any(map(str.isdigit, value)) and any(map(str.isalpha, value)):
            spans.add(match.span())
    return sorted(spans)


def find_candidates(docs: DataFrame, path_col: str | None = None, words: Broadcast[Set[str]] | None = None) -> DataFrame:
    """Candidates in each text: doc_id, start (in characters), candidate and features.

    Long runs count if they have a digit and a letter, assigned values always. Null texts have none.
    ``path_col`` names where a text comes from, if that is known; ``words`` is the dictionary.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = words.value if words else frozenset()
        for batch in batches:
            found = []
            for row, text, path in zip(range(len(batch)), batch.column(1), batch.column(2)):
                text = text.as_py() or ""
                for at, end in _proposed(text):
                    value = text[at:end]
                    found.append((row, at, value, describe(
                        value, text[max(0, at - NEIGHBOUR_CHARS) : at], text[end : end + NEIGHBOUR_CHARS], path.as_py() or "", dictionary)))
            rows, starts, values, features = zip(*found) if found else ((), (), (), ())
            owner = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(owner), batch.column(3).take(owner), pa.array(starts, pa.int64()),
                pa.array(values, pa.string()), pa.array(features, pa.list_(pa.float64()))], ["doc_id", "identity", "start", "candidate", "features"])

    path = F.col(path_col).cast("string") if path_col else F.lit("")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.coalesce(path, F.lit("")).alias("path"), F.xxhash64("doc_id", "text").alias("identity")).mapInArrow(
        scan, f"doc_id {doc_type}, identity long, start long, candidate string, features array<double>")


def train_forest(findings: DataFrame) -> RandomForestClassificationModel:
    """Learn from reviewed ``findings``: features and label (1 for a credential)."""
    rows = findings.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=40, maxDepth=10, seed=7, featureSubsetStrategy="sqrt").fit(checkpointed(rows))


def example_findings(spark: SparkSession, count: int = 6000, words: Set[str] = frozenset()) -> DataFrame:
    """Labelled findings to start from, until a team has reviewed its own.

    Readable names consist of ``words``, the dictionary, and of invented words that it lacks.

    Everything here is made up: random values in the forms that credentials, checksums,
    identifiers, addresses and placeholders take, with the words that usually stand beside them.
    """
    pick, known = random.Random(11), sorted(words | CODE_WORDS)
    hexadecimal, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def draw(letters: str, n: int) -> str:
        return "".join(pick.choice(letters) for _ in range(n))

    def word() -> str:
        if pick.random() < 0.7:
            return pick.choice(known)
        return "".join(pick.choice("bcdfghlmnprstvw") + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))

    def secret() -> tuple[str, str]:
        value = pick.choice([
            lambda: draw(hexadecimal, pick.choice((32, 40, 64))), lambda: draw(mixed, pick.randint(20, 48)),
            lambda: draw(mixed + "+/", 40), lambda: draw(mixed + "!#$%*@^", pick.randint(8, 20)), lambda: draw(mixed[:52], pick.randint(12, 32)),
            lambda: word().title() + draw("0123456789", pick.randint(2, 4)) + draw("!#$%*@^", pick.randint(1, 2)), lambda: draw(mixed, 4).lower() + "_" + draw(mixed, 36)])()
        name = pick.choice(SECRET_WORDS)
        return f"{pick.choice(['', word() + '_'])}{name}{pick.choice([' = ', '=', ': ', ' '])}{pick.choice(['', chr(34), chr(39)])}", value

    def harmless() -> tuple[str, str]:
        name = pick.choice(HARMLESS_WORDS)
        return pick.choice([
            lambda: (f"{pick.choice(['', '', pick.choice(SECRET_WORDS) + '_'])}{name}{pick.choice([' ', ': ', ' = ', '-'])}", draw(hexadecimal, pick.choice((32, 40, 64)))),
            lambda: (f"{word()} {pick.choice(['id', 'uuid', word()])}: ", str(uuid.UUID(int=pick.getrandbits(128)))),
            lambda: (f"{word()} ", f"{word()}.{word()}{pick.randint(1, 99)}.example.com"),
            lambda: (f"{word()} ", f"{word()}/{word()}/{word()}{pick.randint(1, 99)}/{word()}.{word()}"),
            lambda: (f"{pick.choice(SECRET_WORDS)} = ", f"your_{pick.choice(known)}_{pick.choice(SECRET_WORDS)}_here_{pick.randint(1, 999)}"),
            lambda: (f"{pick.choice(SECRET_WORDS)}{pick.choice([': ', ' = ', '='])}", pick.choice([
                word() + word(), word().title() + word(), f"{word()}.{word()}", f"{word()}_{word()}", f"{word()} {word()} {word()}", "None", "null", "true", "false", "string", draw("0123456789", 4), "*" * pick.randint(4, 12)])),
            lambda: (f"{pick.choice(SECRET_WORDS)}{pick.choice([': ', ' = ', '='])}", pick.choice([
                f"${{{word().upper()}_{word().upper()}}}", f"{word()}({word()})", f"{word()}.{word()}()", f"{word()}.{word()}["])),
            lambda: (f"{word()} ", f"{word()}{word().title()}{word().title()}{word().title()}{pick.randint(1, 99)}"),
            lambda: (f"{word()} ", "-".join(word() + word() for _ in range(4)) + str(pick.randint(1, 9)))])()

    rows = []
    for number in range(count):
        label = number % 2
        before, value = secret() if label else harmless()
        if pick.random() < 0.15:
            before, value = before.upper(), value.upper()
        before = f"{word()} {word()} {before}"
        rows.append((describe(value, before, f" {word()} {word()}", pick.choice(["", "src/app", "test/unit"]), words), label))
    # The forest samples rows per partition; with one it is the same on any cluster.
    return spark.createDataFrame(pd.DataFrame(rows, columns=["features", "label"]), "features array<double>, label int").coalesce(1)


def judge(candidates: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """Add ``probability`` that a candidate is a credential, and ``is_secret`` from one half on."""
    judged = forest.transform(candidates.withColumn("features", array_to_vector("features")))
    chance = vector_to_array("probability")[1]
    return judged.select(*[c for c in candidates.columns if c != "features"], chance.alias("probability"), (chance >= 0.5).alias("is_secret"))


def _without(text: Column, places: Column) -> Column:
    """``text`` with a marker for each of the sorted ``places`` (start, end); overlapping ones share a marker."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def cut(so_far: Column, place: Column) -> Column:
        start, end, at = place["start"], place["end"], so_far["at"]
        between = F.substring(text, at.cast("int") + 1, (start - at).cast("int"))
        return F.struct(
            F.when(start < at, so_far["done"]).otherwise(F.concat(so_far["done"], between, F.lit(REDACTED))).alias("done"),
            F.greatest(at, end).alias("at"))

    return F.aggregate(places, begin, cut, lambda x: F.concat(
        x["done"], F.substring(text, x["at"].cast("int") + 1, F.length(text))))


def redact_secrets(
    docs: DataFrame, forest: RandomForestClassificationModel, path_col: str | None = None, words: Set[str] = frozenset(),
) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by a marker where it was found; all rows and columns stay.

    ``path_col`` names where a text comes from, if that is known; ``words`` is the dictionary that the
    forest learned with. Repeated rows are changed alike. An
    empty table gives an empty result.
    """
    place = F.struct("start", (F.col("start") + F.length("candidate")).alias("end"))
    found = checkpointed(
        judge(find_candidates(docs, path_col, docs.sparkSession.sparkContext.broadcast(words)), forest).where("is_secret").groupBy("identity").agg(F.sort_array(F.collect_set(place)).alias("places")))
    total = found.agg(F.sum(F.size("places") + 1)).first()[0] or 0
    if total <= BROADCAST_PLACES:  # else texts and findings are shuffled on the identity
        found = F.broadcast(found)
    # Rows travel whole, so that their columns cannot meet those of the findings.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("identity")).join(found, "identity", "left")
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("places")))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in the documents with its place and the forest's verdict; the value stays out."""
    docs = read_table(spark, folder, "documents")
    words = frequent_words(docs)
    found = find_candidates(docs, "source", spark.sparkContext.broadcast(words))
    return judge(found, train_forest(example_findings(spark, words=words))).select(
        "doc_id", "start", F.length("candidate").alias("length"), "probability", "is_secret")

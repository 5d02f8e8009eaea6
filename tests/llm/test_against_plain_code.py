"""Operators compared with plain code that works on one small table at a time."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tripmart.llm import mixing, winnowing


def _texts(count: int, seed: int) -> list[str | None]:
    """Texts of few different words, so that passages repeat and hashes tie; odd ones come last."""
    pick = random.Random(seed)
    texts = [" ".join(pick.choice("ab") for _ in range(pick.randint(1, 60))) for _ in range(count)]
    return [*texts, texts[0], "x " * 40, "\U0001F600é\t\nü  z", " \n", "", None]


def _winnowed(spark, texts: list[str]) -> list[list[tuple[int, int]]]:
    """Places and hashes of the least run in every window, the rightmost of equal ones."""
    runs = []
    for row, text in enumerate(texts):
        words, size = text.split(), winnowing.GRAM_WORDS
        runs += [(row, i, words[i : i + size]) for i in range(len(words) - size + 1)]
    of_run = F.xxhash64(*[F.xxhash64(F.col("words")[i]) for i in range(winnowing.GRAM_WORDS)])
    hashes: dict[int, list[int]] = {}
    for r in spark.createDataFrame(runs, "row int, at int, words array<string>").select("row", "at", of_run.alias("h")).orderBy("row", "at").collect():
        hashes.setdefault(r.row, []).append(r.h)
    result = []
    for row in range(len(texts)):
        own = hashes.get(row, [])
        # As many low bits as number the runs don't take part in the order.
        order = [(h >> len(own).bit_length(), -i) for i, h in enumerate(own)]
        width = min(winnowing.WINDOW_GRAMS, len(own))
        places = {-min(order[i : i + width])[1] for i in range(len(own) - width + 1)} if own else set()
        result.append([(i, own[i]) for i in sorted(places)])
    return result


def test_fingerprints_match_plain_winnowing(spark):
    texts = [t for t in _texts(60, 1) if t and len(t.split()) >= winnowing.GRAM_WORDS]
    found = winnowing.winnow(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "text", "own").orderBy("doc_id").collect()
    assert [list(zip(r.own_places, r.own_hashes)) for r in found] == _winnowed(spark, texts)


def test_edited_texts_end_like_the_next_document(spark, scratch):
    texts = _texts(50, 2)
    ids = random.Random(3).sample(range(-50, 1000), len(texts))
    folder = os.path.join(scratch, "edited")
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    rows = [(i, t or "") for i, t in sorted(zip(ids, texts))]
    expected = {}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        expected[doc_id] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    found = winnowing.edited_fingerprints(spark, folder).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected
    prints = {r.doc_id: {part.split(":")[1] for part in r.fingerprint.split()} for r in found}
    near = {r.doc_id: r.near_next for r in found}
    for (doc_id, _), (after, _) in zip(rows, rows[1:] + rows[:1]):
        either = prints[doc_id] | prints[after]
        assert near[doc_id] == pytest.approx(len(prints[doc_id] & prints[after]) / len(either) if either else 1.0)


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0, 1.7, 9.0])
def test_a_source_gives_whole_epochs_and_the_shortest_prefix(spark, share):
    texts = _texts(80, 4)
    rows = [(i if i % 9 else None, text, None, "kept") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, identity string")
    total = sum(len((t or "").split()) for t in texts)
    budget, most = share * total, 3
    epochs = min(most, int(share))
    place = mixing._order(5, F.lit(epochs), F.xxhash64("doc_id", "text"))
    reached = epochs * total
    ordered = docs.select("doc_id", "text", place.alias("place")).orderBy("place").collect()
    prefix = []
    for r in ordered:
        if epochs < most and reached < budget:
            prefix.append((r.doc_id, r.text))
            reached += len((r.text or "").split())
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, {}, budget, most, seed=5)
    assert mixed.columns == [*docs.columns, "epoch"]
    found = [(r.doc_id, r.text) for r in mixed.collect()]
    everything = [(i, t) for i, t, _, _ in rows]
    assert sorted(found, key=repr) == sorted(everything * epochs + prefix, key=repr)

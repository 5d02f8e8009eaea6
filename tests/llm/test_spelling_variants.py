"""Spelling variants against a plain comparison of all pairs."""

import re
import zlib
from collections import Counter

import pytest

from tripmart.llm.spelling_variants import count_words, near_words, spelling_variants


def _single_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {a: [b for b in counts if _single_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    result = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        result[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return result


# Made-up words: repeated letters, edits at both ends and in the middle, letters beyond ASCII, ties, chains.
WORDS = {
    "banana-like": 1, "aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 900, "baaaaaaa": 2, "aaaabaaa": 2, "letters": 10_000,
    "lettters": 1000, "letterss": 100, "letterssx": 9, "xletters": 3, "etters": 7, "ltters": 7, "garçons": 400,
    "garcons": 3, "garçon": 400, "garçonz": 400, "garçonss": 2, "日本語の単語です": 30, "日本語の単話です": 3, "𝒳etters": 1, "lonely-word": 4,
}


@pytest.mark.parametrize("block_words", [3, 1024])
def test_forms_and_roots_equal_a_comparison_of_all_pairs(spark, block_words):
    rows = spark.createDataFrame(list(WORDS.items()), "word string, n long")
    found = spelling_variants(rows, block_words=block_words).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _expected(WORDS)
    assert len(found) == len(WORDS)


def test_many_random_words_in_small_blocks(spark):
    import random

    draw = random.Random(5)
    counts = {"".join(draw.choices("abc", k=draw.randint(7, 9))): draw.randint(1, 200) for _ in range(700)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = near_words(rows, block_words=20).collect()
    assert len(pairs) == len({(p.word, p.other) for p in pairs})
    assert {(p.word, p.other) for p in pairs} == {(a, b) for a in counts for b in counts if _single_edit(a, b)}


def test_words_are_counted_with_their_slips(spark):
    texts = [(1, "Elephants, elephants ÉLÉPHANTS\nÀtables x1234567y short"), (2, None), (3, ""), (4, "elephantselephants " * 3000), (4, "日本語 Straßenbahn")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    expected: Counter = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{doc_id}:{run}".encode())
            if check % 31 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            if len(run) >= 7:
                expected[run] += 1
    assert {r.word: r.n for r in count_words(docs, slips=True).collect()} == dict(expected)
    assert {r.word for r in count_words(docs).collect()} >= {"elephants", "straßenbahn", "ÉlÉphants"}


def test_odd_tables(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    rows = spark.createDataFrame([("letters", 3, 1), ("letters", 4, 2), (None, 9, 3)], "word string, n long, form int")
    assert [tuple(r) for r in spelling_variants(rows).collect()] == [("letters", None, "letters", 7, 0, None)]

"""Rearrange texts for fill-in-the-middle training by rotating blocks in place.

A text is cut at two places into prefix, middle and suffix. Marks go in front of the three parts in a
byte array, and neighbouring blocks then change places by a rotation: each block is reversed, then
both together. The same rotations undo the exchange, so a text comes back exactly as it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.shared import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
SEED = 7
# Of 100 texts, how many are rearranged, and how many of those begin with the suffix.
REARRANGED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50


def _exchange(text: bytearray, first: int, second: int, end: int) -> None:
    """Swap the neighbouring blocks [first, second) and [second, end) by three reversals."""
    view = np.frombuffer(text, np.uint8)
    for low, high in ((first, second), (second, end), (first, end)):
        half = (high - low) // 2
        front, back = view[low : low + half], view[high - half : high][::-1]
        kept = front.copy()
        front[:] = back
        back[:] = kept


def _choices(doc_id: object, seed: int) -> list[int]:
    """Four numbers of 32 bits that seed and document decide."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def _code_points(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def _rearranged(doc_id: object, text: bytes, seed: int, percent: int, suffix_first: int) -> tuple:
    """n, form, prefix_chars, middle_chars and output of one text."""
    letters = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(letters == 0x0A) + 1
    if text and not text.endswith(b"\n"):
        ends = np.r_[ends, len(text)]
    n = len(ends)
    one, other, chance, order = _choices(doc_id, seed)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or chance % 100 >= percent:
        return n, "plain", None, None, text
    cuts = np.r_[0, ends]
    first, second = (int(cuts[unit]) for unit in sorted((one % (n + 1), other % (n + 1))))
    sizes = _code_points(letters[:first]), _code_points(letters[first:second])
    marked = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        marked[at:at] = mark
    middle, suffix = first + MARK, second + 2 * MARK
    if order % 100 < suffix_first:
        _exchange(marked, 0, suffix, len(marked))
        return n, "spm", *sizes, bytes(marked)
    _exchange(marked, middle, suffix, len(marked))
    return n, "psm", *sizes, bytes(marked)


def _restored(output: bytes, form: str) -> bytes:
    """The text that ``output`` was made from."""
    if form == "plain":
        return output
    text = bytearray(output)
    if form == "spm":
        _exchange(text, 0, text.index(PREFIX), len(text))
    else:
        _exchange(text, text.index(SUFFIX), text.index(MIDDLE), len(text))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = text.index(mark)
        del text[at : at + MARK]
    return bytes(text)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_buffer().to_pybytes() if value.is_valid else b"" for value in column)


def fill_in_middle(docs: DataFrame, seed: int = SEED, percent: int = REARRANGED_PERCENT,
                   suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Cut each text between lines at two places and put its middle last.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per row:
    doc_id, n (lines), form, prefix_chars, middle_chars and output, where form is

    - psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    - spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle,
    - plain: the text as it is, without sizes. Empty and null texts and those that contain a mark stay
      plain, so that every output can be undone.

    Seed and doc_id decide cuts and form, so repeated rows get equal outputs. A null doc_id counts as
    an id of no digits. An empty table gives an empty result.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _rearranged(doc_id, text, seed, percent, suffix_first)
                for doc_id, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1)))
            ]
            n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rearrange, f"doc_id {doc_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with a column ``restored``: the exact text that each output was made from.

    Needs ``output`` and ``form`` as :func:`fill_in_middle` returns them; null outputs are empty texts.
    A column ``restored`` that exists is replaced.
    """
    kept = rearranged.drop("restored")
    at, form_at = kept.columns.index("output"), kept.columns.index("form")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_restored(output, form) for output, form in zip(_texts(batch.column(at)), batch.column(form_at).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*batch.schema.names, "restored"])

    return kept.mapInArrow(restore, kept.withColumn("restored", F.lit("")).schema)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all documents rearranged for fill-in-the-middle training, and of their restored texts."""
    return restore_texts(fill_in_middle(read_table(spark, folder, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))

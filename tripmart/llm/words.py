"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without a Python loop per word.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return; A to Z count as lower case. Two words have equal hashes exactly when they are equal, up to
collisions of a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time; bounds the temporary arrays, not the text length.
CHUNK_BYTES = 1 << 20

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts have at most ``most_bytes``, or one text; bounds what a task holds."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, first = np.cumsum(sizes), 0
    while first < len(batch):
        before = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last


def _byte_values() -> np.ndarray:
    values = np.arange(1, 257, dtype=np.uint64)
    for upper in range(ord("A"), ord("Z") + 1):
        values[upper] = values[upper + 32]
    values[list(_SPACES)] = 0
    return values


_VALUES = _byte_values()
_coefficients = mix(np.arange(1, 1025, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _position_coefficients(length: int) -> np.ndarray:
    """One random odd-or-even multiplier per byte position of a word."""
    global _coefficients
    if length > len(_coefficients):
        steps = np.arange(1, 2 * length + 1, dtype=np.uint64)
        _coefficients = mix(steps * np.uint64(0x9E3779B97F4A7C15))
    return _coefficients


def _text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type)
    kind = np.int64 if large else np.int32
    if len(texts) == 0 or texts.buffers()[1] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the index of its first word (one more at the end)."""
    raw, offsets = _text_buffer(texts)
    if len(raw) == 0:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    hashes: list[np.ndarray] = []
    starts: list[np.ndarray] = []
    begin, size = 0, len(raw)
    while begin < size:
        end = _cut(raw, offsets, min(begin + CHUNK_BYTES, size))
        values = _VALUES[raw[begin:end]]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first[borders] = inside[borders]
        at = np.flatnonzero(first)
        if len(at):
            lengths = np.diff(at, append=end - begin)
            position = np.arange(at[0], end - begin) - np.repeat(at, lengths)
            weights = _position_coefficients(int(lengths.max()))[position]
            hashes.append(mix(np.add.reduceat(values[at[0] :] * weights, at - at[0])))
            starts.append(at + begin)
        begin = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _cut(raw: np.ndarray, offsets: np.ndarray, end: int) -> int:
    """The first place from ``end`` on that is not inside a word."""
    size = len(raw)
    border = int(offsets[np.searchsorted(offsets, end)]) if end < size else size
    while end < border:
        window = _VALUES[raw[end : min(end + 4096, border)]]
        spaces = np.flatnonzero(window == 0)
        if len(spaces):
            return end + int(spaces[0])
        end += len(window)
    return border


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; sorting is faster here than a hash table."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` adjacent words; runs may cross texts."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    last = len(words) - length + 1
    total = np.zeros(last, np.uint64)
    for i in range(length):
        total = mix(total + words[i : i + last] + np.uint64(0x9E3779B97F4A7C15))
    return total


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``length``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle; one without words has
    an empty set.
    """
    words, offsets = word_hashes(texts)
    runs = sequence_hashes(words, length)
    sets = []
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        n = end - begin
        if n >= length:
            sets.append(sorted_distinct(runs[begin : end - length + 1]))
        elif n:
            short = sequence_hashes(words[begin:end], n)
            sets.append(mix(short + np.uint64(n)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets

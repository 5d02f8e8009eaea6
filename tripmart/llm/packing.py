"""Pack tokenised documents into sequences of fixed length by hierarchical best fit.

Groups of pieces are packed independently, longest first, each piece into the fullest sequence with
room. A group emits its nearly full sequences; its emptiest ones go on as items and are merged with
those of other groups, group by group up a tree. After best fit at most one sequence of a group is
half empty, so a few open sequences per group are all that can still be merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.shared import checkpointed, read_table, set_aside

SEQUENCE_TOKENS = 2048
# The id that closes a document is 0.
GROUP_PIECES = 20_000
OPEN_SEQUENCES = 64
MERGED_GROUPS = 16
# Words whose ids a task remembers. Spark keeps its Python processes for later tasks, so this memory,
# about 200 bytes a word, is missing there. Beyond it only the first words stay, as frequent ones come early.
CACHED_WORDS = 150_000
KEPT_WORDS = 100_000


_word_ids: dict[tuple[str, int], WordIds] = {}


def _letters_of_bytes() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: byte for byte in visible} | {byte: 256 + i for i, byte in enumerate(hidden)}


class WordIds(dict):
    """Token ids of words, each word encoded when it is first asked for.

    The tokenizer must take white space as a border and drop it, so that the ids of a text are those
    of its words in order. Names of special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str, id_bytes: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        self.id_bytes = {i: i.to_bytes(id_bytes, "little") for i in self.tokenizer.get_vocab().values()}
        self.letters = _letters_of_bytes()
        # Runs of letters skip the tokenizer's other steps if it has the usual ones for byte-level words.
        self.plain = all(self._merged(probe.encode()) == self._encoded(probe) for probe in ("cafe", "caf\u00e9"))
        # Marks at a word's end and digits are looked up by themselves if the tokenizer parts them from the rest.
        self.marks_apart = all(
            self._encoded("cafe" + marks) == self._encoded("cafe") + self._encoded(marks)
            for marks in (*".,;:!?", ".!", ",!!"))
        self.single_digits = self._encoded("0123456789") == b"".join(map(self._encoded, "0123456789"))

    def _merged(self, word: bytes) -> bytes:
        letters = word.decode("latin-1")
        if not word.isascii():
            letters = letters.translate(self.letters)
        return b"".join([self.id_bytes[token.id] for token in self.tokenize(letters)])

    def _encoded(self, text: str) -> bytes:
        return b"".join([self.id_bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def __missing__(self, word: bytes) -> bytes:
        """``word`` is in lower case as far as it is ASCII."""
        if self.plain and word.isalpha():
            ids = self._merged(word)
        elif self.single_digits and len(word) > 1 and word.isdigit():
            ids = b"".join([self[word[i : i + 1]] for i in range(len(word))])
        elif self.marks_apart and (bare := word.rstrip(b".,;:!?")) != word and bare.decode().isalpha():
            ids = self[bare] + self[word[len(bare) :]]
        elif self.plain and (text := word.decode()).isalpha() and max(text) <= "\u00ff":
            ids = self._merged(text.lower().encode())
        else:
            ids = self._encoded(word.decode())
        self[word] = ids
        return ids


def _encode(texts: list[bytes], tokenizer_file: str, id_bytes: int) -> list[bytes]:
    """Little-endian ids of each text; words are remembered for later texts and tasks."""
    key = tokenizer_file, id_bytes
    if key not in _word_ids:
        _word_ids[key] = WordIds(*key)
    known = _word_ids[key]
    if len(known) > CACHED_WORDS:
        for word in list(known)[KEPT_WORDS:]:
            del known[word]
    return [b"".join(map(known.__getitem__, text.lower().split())) for text in texts]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, most_tokens: int = SEQUENCE_TOKENS, id_bytes: int = 4
) -> DataFrame:
    """Token ids of each text, closed by the id 0 and cut into pieces of ``most_tokens``.

    Returns doc_id, piece (from 0), start, length and ids (little-endian, unsigned, ``id_bytes``
    each). Only texts longer than a sequence are cut. Null and empty texts are one piece with the end id.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        end, most_bytes = bytes(id_bytes), id_bytes * most_tokens
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part.column(1)]
                rows = [
                    (row, at // most_bytes, at // id_bytes, ids[at : at + most_bytes])
                    for row, ids in enumerate(x + end for x in _encode(texts, tokenizer_file, id_bytes))
                    for at in range(0, len(ids), most_bytes)
                ]
                owner, piece, start, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array([len(x) // id_bytes for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                ], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split, "doc_id long, piece int, start long, length long, ids binary")


def _best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the fill of each bin; longest items first."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    with_room = 0  # bit r is set while some bin has exactly r tokens left
    bins, offsets, fills = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = with_room >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            place = room[left].pop()
            if not room[left]:
                with_room ^= 1 << left
        else:
            left, place = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = place, fills[place]
        fills[place] += length
        left -= length
        if left:
            room[left].append(place)
            with_room |= 1 << left
    return bins, offsets, np.array(fills, np.int64)


def pack(pieces: DataFrame, most_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place ``pieces`` in as few sequences of ``most_tokens`` as best fit finds.

    ``pieces`` needs ``length``, from 1 to ``most_tokens``; all its columns return with sequence_id
    and offset, which replace columns of these names. Offsets of a sequence are gapless from 0. Equal
    rows are placed one by one; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    pieces, back = set_aside(pieces, "_group", "_fill", "_open")
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)

    def place(key: tuple[int], items: pd.DataFrame) -> pd.DataFrame:
        bins, offsets, fills = _best_fit(items["length"].to_numpy(), most_tokens)
        emptiest = np.zeros(len(fills), bool)
        emptiest[np.argsort(fills, kind="stable")[:OPEN_SEQUENCES]] = True
        first = int(key[0]) << 32
        return items.drop(columns="_group").assign(
            sequence_id=bins + first, offset=offsets, _fill=fills[bins], _open=(emptiest & (fills < most_tokens))[bins])

    def merge(key: tuple[int], items: pd.DataFrame) -> pd.DataFrame:
        bins, offsets, fills = _best_fit(items["fill"].to_numpy(), most_tokens)
        ids = items["bin"].to_numpy()
        emptiest = np.zeros(len(fills), bool)
        emptiest[np.argsort(fills, kind="stable")[:OPEN_SEQUENCES]] = True
        # A merged sequence keeps the id of the one at its start.
        names = np.empty(len(fills), np.int64)
        names[bins[offsets == 0]] = ids[offsets == 0]
        return pd.DataFrame({"bin": ids, "to_bin": names[bins], "shift": offsets, "fill": fills[bins], "open": emptiest[bins], "group": int(key[0])})

    identity = F.xxhash64(*[c for c in columns if c != "ids"])
    placed = checkpointed(
        pieces.select(*columns).withColumn("_group", F.pmod(identity, F.lit(groups))).groupBy("_group")
        .applyInPandas(place, f"{fields}, sequence_id long, offset long, _fill long, _open boolean"))
    left = placed.where("_open AND offset = 0").select(
        F.col("sequence_id").alias("bin"), F.col("_fill").alias("fill"), F.shiftright("sequence_id", 32).alias("group"))
    moves = spark.createDataFrame([], "from_bin long, final_bin long, moved long")
    while groups > 1:
        groups = -(-groups // MERGED_GROUPS)
        merged = checkpointed(
            left.withColumn("group", F.floor(F.col("group") / MERGED_GROUPS)).groupBy("group")
            .applyInPandas(merge, "bin long, to_bin long, shift long, fill long, open boolean, group long"))
        step = merged.select("bin", "to_bin", "shift")
        moves = checkpointed(
            moves.join(step, F.col("final_bin") == F.col("bin"), "left").select(
                "from_bin", F.coalesce("to_bin", "final_bin").alias("final_bin"), (F.col("moved") + F.coalesce("shift", F.lit(0))).alias("moved"))
            .union(step.where("bin != to_bin").join(moves, F.col("from_bin") == F.col("bin"), "left_anti")))
        left = merged.where("open AND shift = 0").select("bin", "fill", "group")
    return placed.join(moves, F.col("sequence_id") == F.col("from_bin"), "left").select(
        *columns, F.coalesce("final_bin", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("moved", F.lit(0))).alias("offset")).withColumnsRenamed(back)


def _widened(pieces: DataFrame) -> DataFrame:
    """``pieces`` with 32 instead of 16 bits per id."""
    at = pieces.columns.index("ids")

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), "<u2").astype("<u4").tobytes() for x in batch.column(at)]
            yield batch.set_column(at, "ids", pa.array(ids, pa.binary()))

    return pieces.mapInArrow(widen, pieces.schema)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The pieces of all documents with their token ids, each with its sequence and its offset there.

    Returns doc_id, piece, start, length, ids (little-endian, unsigned, 32 bits), sequence_id and offset;
    other columns of ``docs`` are ignored. The ids of a sequence are those of its pieces in the order of
    their offsets. Repeated rows are packed one by one; an empty table gives an empty result.
    """
    from tokenizers import Tokenizer

    # Ids of small vocabularies are stored and shuffled in half the space.
    narrow = Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16
    # The number of a row is final once it is stored. Only lengths are packed; the ids are joined to their places.
    pieces = checkpointed(
        token_pieces(docs, tokenizer_file, id_bytes=2 if narrow else 4).withColumn("row", F.monotonically_increasing_id()))
    places = pack(pieces.select("row", "length")).select("row", "sequence_id", "offset")
    packed = pieces.join(places.hint("shuffle_hash"), "row").drop("row")
    return _widened(packed) if narrow else packed


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens, with a checksum of each piece's ids.

    ``TOKENIZER_DIR`` names the tokenizers' folder.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

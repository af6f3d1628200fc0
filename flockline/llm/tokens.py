"""Token ids of text columns, by a tokenizer that is applied to distinct pieces only.

Byte-pair tokenizers never merge over white space that follows other characters, nor over
punctuation that follows a letter. A text cut there gives pieces that are encoded one by one
with the same result as the whole text, and most pieces come again and again: each task
encodes a piece and remembers its ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flockline.llm import arrays

Encode = Callable[[list[str]], list[list[int]]]

#: Places for pieces that a Python worker remembers, and the most ids of such a piece.
PLACES, MOST_IDS = 1 << 20, 8
#: Pieces that the tokenizers library gets in one call: what it returns takes much more memory than the ids.
CALL = 4096

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_POINT = np.zeros(256, bool)
_POINT[list(b".,;:!?")] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_cuts(texts: arrays.Texts) -> np.ndarray:
    """Where pieces begin: at each text, at white space after a character that is surely none, and at points after a letter."""
    data = texts.data
    solid = (data > 0x20) & (data < 0x7F)
    solid[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)  # ends a two-byte character; U+0085 and U+00A0 begin with C2
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (arrays.WHITE[data[1:]] & solid[:-1]) | (_POINT[data[1:]] & _LETTER[data[:-1]])
    cut[texts.offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes columns of texts and remembers the ids of pieces between them.

    Memory is a table of fixed size. A piece has one place in it, by its 64-bit hash, and
    takes it from the piece that was there before.
    """

    def __init__(self, encode: Encode):
        self.encode = encode
        self.hashes = np.zeros(PLACES, np.uint64)
        self.lengths = np.zeros(PLACES, np.uint8)
        self.ids = np.zeros((PLACES, MOST_IDS), np.int32)

    def pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where those of each of these different pieces begin and how many they are."""
        data, offsets = arrays.text_bytes(pieces)
        hashes = arrays.segment_hashes(data, offsets[:-1], offsets[1:])
        place = (hashes % np.uint64(PLACES)).astype(np.int64)
        new = np.flatnonzero(self.hashes[place] != hashes)
        known = self.ids[place].ravel()
        start, length = np.arange(len(place)) * MOST_IDS, self.lengths[place].astype(np.int64)

        found = self.encode(pieces.take(pa.array(new)).cast(pa.large_string()).to_pylist())
        length[new] = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(length[new].sum()))
        first = np.cumsum(length[new]) - length[new]
        start[new] = len(known) + first

        short = length[new] <= MOST_IDS
        new, first = new[short], first[short]
        at = np.minimum(first[:, None] + np.arange(MOST_IDS), max(0, len(ids) - 1))
        self.hashes[place[new]], self.lengths[place[new]] = hashes[new], length[new]
        self.ids[place[new]] = ids[at] if len(ids) else 0
        return np.concatenate([known, ids]), start, length

    def part(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = arrays.text_bytes(column)
        if not len(texts.data):
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
        cuts = piece_cuts(texts)
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(texts.data)]).dictionary_encode()
        ids, start, length = self.pieces(coded.dictionary)
        piece = coded.indices.to_numpy()
        total = np.concatenate(([0], np.cumsum(length[piece])))
        return arrays.gathered(ids, start[piece], length[piece]), np.diff(total[np.searchsorted(cuts, texts.offsets)])

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the number of ids of each text."""
        parts = [self.part(column[a:b]) for a, b in arrays.slices(column)]
        if not parts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        return np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts])


@lru_cache(maxsize=4)
def library_encoder(definition: str) -> PieceEncoder:
    """An encoder by the tokenizers library, kept for the tasks that one Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> list[list[int]]:
        calls = (pieces[a : a + CALL] for a in range(0, len(pieces), CALL))
        return [x.ids for call in calls for x in tokenizer.encode_batch_fast(call, add_special_tokens=False)]

    return PieceEncoder(encode)


def shared_file(spark: SparkSession, path: str):
    """A broadcast of a tokenizer file (a few MB), which the executors need not have."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(ids, pa.int32()))


def encoding(spark: SparkSession, text: Column, path: str, make: Callable[[str], PieceEncoder] = library_encoder) -> Column:
    """The token ids of a text column as an array; empty for a null or empty text."""
    shared = shared_file(spark, path)

    @F.arrow_udf("array<int>")
    def encoded(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = make(shared.value)
        for x in column:
            yield id_lists(*encoder(x))

    return encoded(text)


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of an array of token ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checked(column: pa.Array) -> pa.Array:
        import zlib

        values = column.values.to_numpy(zero_copy_only=False).astype("<u4")
        ends = column.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())

    return checked(ids)

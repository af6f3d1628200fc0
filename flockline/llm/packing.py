"""Packing of documents into training sequences by online best fit with a bounded number of open bins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flockline.llm import arrays
from flockline.llm.tokens import library_encoder, shared_file

#: A partition's sequences are numbered from a multiple of this.
SEQUENCES_EACH = 1 << 33
#: Bytes of text that are encoded and placed at once.
PACKED_BYTES = 1 << 20


class OpenBins:
    """Open sequences by free space, with a bit for each amount of free space that one of them has."""

    def __init__(self, size: int, most: int, first: int):
        self.size, self.most, self.next, self.open = size, most, first, 0
        self.bits = 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def take(self, space: int) -> int:
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.bits ^= 1 << space
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that has the least room for this length to fit, and the place in it."""
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self.take(space)
        else:
            space, number = self.size, self.next
            self.next += 1
        left = space - length
        if left:
            if self.open == self.most:
                self.take((self.bits & -self.bits).bit_length() - 1)  # the fullest closes
            self.by_space[left].append(number)
            self.bits |= 1 << left
            self.open += 1
        return number, self.size - space


def piece_lengths(total: int, size: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences after a first piece with what is over."""
    first = total % size
    return [first] * (first > 0) + [size] * (total // size)


def pack(documents: DataFrame, tokenizer: str, end_id: int, size: int = 1024, open_bins: int = 4096) -> DataFrame:
    """Packs the tokens of every ``text``, each ended by ``end_id``, into sequences of at most ``size`` tokens.

    Returns a row for each piece: doc_id, piece (from 0), start (ids of its document before
    it), length, sequence_id, offset (place in the sequence, without gaps from 0) and
    token_ids. Only documents that are longer than a sequence are cut. Every partition of
    ``documents`` packs its own rows as they come and keeps at most ``open_bins`` sequences
    open, so nothing is shuffled and memory has a fixed bound. A null or empty text is a
    document of the end id alone, repeated rows are packed each, an empty table gives no rows,
    and other columns are left out.
    """
    shared = shared_file(documents.sparkSession, tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        bins = OpenBins(size, open_bins, TaskContext.get().partitionId() * SEQUENCES_EACH)
        for batch in batches:
            for one, end in arrays.slices(batch["text"], PACKED_BYTES):
                ids, counts = encoder(batch["text"][one:end])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                lengths = [piece_lengths(n, size) for n in (counts + 1).tolist()]
                number = np.fromiter(map(len, lengths), np.int64, len(lengths))
                length = np.array([n for x in lengths for n in x], np.int64)
                first = np.cumsum(number) - number  # of each document's pieces
                before = np.cumsum(length) - length
                where = np.zeros((len(length), 2), np.int64)
                for k in np.argsort(-length, kind="stable").tolist():  # long pieces first: short ones fill up what they leave
                    where[k] = bins.place(int(length[k]))
                ends = np.concatenate(([0], np.cumsum(length, dtype=np.int64)))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][one:end].take(pa.array(np.repeat(np.arange(len(number)), number))),
                        "piece": pa.array(np.arange(len(length)) - np.repeat(first, number), pa.int32()),
                        "start": pa.array(before - np.repeat(before[first], number), pa.int64()),
                        "length": pa.array(length),
                        "sequence_id": pa.array(where[:, 0]),
                        "offset": pa.array(where[:, 1]),
                        "token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        packed, f"doc_id {kind}, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, token_ids array<int>"
    )

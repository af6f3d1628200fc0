"""Byte-level byte-pair encoding in linear time, and decoding.

Encoding finds the longest token at every byte with an Aho-Corasick automaton and goes along
the text with these tokens. Two neighbours are right only if the merges would have left that
border alone; whether they do is looked up in a table of token pairs that fills as pairs are
met. Where no token fits, the last one is replaced by a shorter one. The outcome equals that
of applying all merges in their order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockline.llm import arrays
from flockline.llm.tokens import PieceEncoder, encoding, id_lists, shared_file

#: Bytes of text that are encoded and decoded at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 20

#: How byte-level tokenizers split a text before any merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary file: printable Latin-1 for itself, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(other)}


class Vocabulary:
    """The tokens of a byte-level tokenizer definition, with the pair that each was merged from."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        letters, ids = byte_letters(), parts["model"]["vocab"]
        self.bytes = {i: bytes(map(letters.__getitem__, x)) for x, i in ids.items() if all(c in letters for c in x)}
        pairs = [x if isinstance(x, list) else x.split(" ") for x in parts["model"]["merges"]]
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {ids[a + b]: (ids[a], ids[b], rank) for rank, (a, b) in enumerate(pairs)}
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self.bytes |= {i: x.encode() for x, i in self.special.items()}


class Backtracker:
    """Encodes words by longest matches that are checked against their neighbours."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick
        import regex

        self.vocabulary = vocabulary
        plain = {x.decode("latin-1"): i for i, x in vocabulary.bytes.items() if i not in vocabulary.special.values()}
        self.automaton = ahocorasick.Automaton()
        for text, token in plain.items():
            self.automaton.add_word(text, (len(text), token))
        self.automaton.make_automaton()
        self.length = {i: len(x) for x, i in plain.items()}
        self.shorter = {i: next((plain[x[:n]] for n in range(len(x) - 1, 0, -1) if x[:n] in plain), None) for x, i in plain.items()}
        self.fits = lru_cache(maxsize=1 << 18)(self.fits)
        self.split = regex.compile(SPLIT)
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave the border between two tokens alone.

        The later merge of the two tokens is undone again and again. At each step the tokens
        at the border must not have had a merge that came before the one undone last; of
        equal merges the one further left comes first.
        """
        rank, parts = self.vocabulary.rank, self.vocabulary.parts
        before = len(rank)
        while True:
            if rank.get((left, right), before) < before:
                return False
            left_made = parts[left][2] if left in parts else -1
            right_made = parts[right][2] if right in parts else -1
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                before, left = left_made, parts[left][1]
            else:
                before, right = right_made + 1, parts[right][0]

    def word(self, word: str) -> list[int]:
        """Tokens of a word that is given as one letter for each byte."""
        longest = [0] * len(word)
        for end, (length, token) in self.automaton.iter(word):
            if not longest[end + 1 - length] or length > self.length[longest[end + 1 - length]]:
                longest[end + 1 - length] = token
        tokens: list[int] = []
        place, dead, token = 0, set(), longest[0]
        while True:
            end = place + self.length[token]
            if end not in dead and (not tokens or self.fits(tokens[-1], token)):
                tokens.append(token)
                if end == len(word):
                    return tokens
                place, token = end, longest[end]
            elif self.shorter[token] is not None:
                token = self.shorter[token]
            else:
                dead.add(place)
                token = tokens.pop()
                place -= self.length[token]

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        found = []
        for piece in pieces:
            ids: list[int] = []
            for part in self.special.split(piece) if self.special else [piece]:
                if part in self.vocabulary.special:
                    ids.append(self.vocabulary.special[part])
                else:
                    for word in self.split.findall(part):
                        ids += self.word(word.encode().decode("latin-1"))
            found.append(ids)
        return found


@lru_cache(maxsize=2)
def backtracking_encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(Backtracker(Vocabulary(definition)))


@lru_cache(maxsize=2)
def offset_table(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens one after the other, where each token begins, and its length."""
    tokens = Vocabulary(definition).bytes
    texts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(length) - length, length


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``token_ids``, the ids of each whole ``text`` by a byte-level tokenizer file.

    A null or empty text has no ids. Strings of special tokens get their ids. A column of the
    same name is replaced.
    """
    return documents.withColumn("token_ids", encoding(documents.sparkSession, F.col("text"), tokenizer, backtracking_encoder))


def decoded_texts(ids: np.ndarray, lengths: np.ndarray, definition: str) -> pa.Array:
    """The texts of lists of token ids that lie one after the other."""
    data, start, length = offset_table(definition)
    ends = np.concatenate(([0], np.cumsum(lengths)))
    texts = []
    for first in range(0, len(lengths), 500):
        some = ends[first : first + 501]
        part = ids[some[0] : some[-1]]
        text = arrays.gathered(data, start[part], length[part]).tobytes()
        at = np.concatenate(([0], np.cumsum(length[part])))[some - some[0]]
        texts += [text[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]
    return pa.array(texts, pa.string())


def decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded``, the text of ``token_ids``; bytes that are no UTF-8 become U+FFFD.

    Null or no ids give an empty text. A column of the same name is replaced.
    """
    shared = shared_file(documents.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decoded(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in column:
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            yield decoded_texts(lists.flatten().to_numpy(zero_copy_only=False), lengths, shared.value)

    return documents.withColumn("decoded", decoded(F.col("token_ids")))


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``token_ids`` and ``decoded``, as ``encode`` and then ``decode`` do, in one pass.

    A task has one Python worker and holds the ids and texts of one slice at a time. Repeated
    rows are encoded each, and an empty table gives an empty result.
    """
    shared = shared_file(documents.sparkSession, tokenizer)
    rows = documents.drop("token_ids", "decoded")
    schema = T.StructType([*rows.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = backtracking_encoder(shared.value)
        for batch in batches:
            for a, b in arrays.slices(batch["text"], SLICE_BYTES):
                part = batch.slice(a, b - a)
                ids, lengths = encoder(part["text"])
                yield pa.record_batch([*part.columns, id_lists(ids, lengths), decoded_texts(ids, lengths, shared.value)], schema.names)

    return rows.mapInArrow(both, schema)

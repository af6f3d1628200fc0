"""Token operators against the tokenizers library on whole texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flockline.llm import bpe, packing, token_files
from flockline.llm.tokens import ids_crc32, tokenizer_path

END = 2
# Made-up texts with odd spaces, special tokens, combined letters and very long words.
TEXTS = [
    None, "", " ", "one", "  a  b \n\n c", "é è x \u0085y　z", "<|endoftext|> hi<|endoftext|>there", "á ́b 'S it's I'LL",
    "ΑΣ ΣΑΣ Σ.", "\x1c a\x1db \x7f c", "中文 字 x", "tab\t\tx\r\ny ", "aaaaaaaaaaa aaa aaaa", "x" * 5000 + "   ", "🙂 🙂🙂", "word " * 3000, "one",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, x, f"s{i}") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string").repartition(3)


def expected(name: str) -> tuple[Tokenizer, list[list[int]]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer, [tokenizer.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_backtracking_gives_the_merges_and_decodes(documents):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer, ids = expected("byte_bpe_50k.json")
    rows = sorted(bpe.decode(bpe.encode(documents, path), path).select("doc_id", "token_ids", "decoded").collect())
    assert [x.token_ids for x in rows] == ids
    assert [x.decoded for x in rows] == [tokenizer.decode(x, skip_special_tokens=False) for x in ids]
    assert sorted(bpe.round_trip(documents, path).select("doc_id", "token_ids", "decoded").collect()) == rows
    twice = documents.where("doc_id = 3")
    assert len({tuple(x.token_ids) for x in bpe.round_trip(twice.union(twice), path).collect()}) == 1
    assert bpe.round_trip(documents.where("false"), path).count() == 0


def test_files_hold_all_ids_in_document_order(spark, documents, scratch):
    token_files.write_token_files(documents, f"{scratch}/ids", tokenizer_path("word_bpe_49k.json"), END)
    ids = [[*x, END] for x in expected("word_bpe_49k.json")[1]]
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").withColumn("crc", ids_crc32(F.col("token_ids"))).collect())
    assert [x.token_ids for x in rows] == ids
    assert [x.start for x in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    assert [x.crc for x in rows] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]


def test_packing_keeps_every_token_and_leaves_no_gap(documents):
    ids = [[*x, END] for x in expected("byte_bpe_50k.json")[1]]
    rows = packing.pack(documents, tokenizer_path("byte_bpe_50k.json"), END, size=64, open_bins=4).collect()
    for number, tokens in enumerate(ids):
        pieces = sorted((x.piece, x.start, x.token_ids) for x in rows if x.doc_id == number)
        assert [i for *_, part in pieces for i in part] == tokens
        assert len(pieces) == -(-len(tokens) // 64)
    for sequence in {x.sequence_id for x in rows}:
        end = 0
        for x in sorted((x for x in rows if x.sequence_id == sequence), key=lambda x: x.offset):
            assert x.offset == end and x.length == len(x.token_ids)
            end += x.length
        assert end <= 64


def test_empty_table(spark, documents, scratch):
    none = documents.where("false")
    token_files.write_token_files(none, f"{scratch}/none", tokenizer_path("word_bpe_49k.json"), END)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    assert packing.pack(none, tokenizer_path("byte_bpe_50k.json"), END).count() == 0

"""Phrase mining against counts in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flockline.llm import phrases


def expected(rows, least: int, longest: int, top: int):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    found = {}
    candidates = [x for x, f in counts.items() if len(x[1]) > 1 and f >= least]
    for lang, words in candidates:
        a = counts[lang, words]
        inside = any(
            100 * counts[lang, y] >= 50 * a and any(y[i : i + len(words)] == words for i in range(len(y) - len(words) + 1))
            for other, y in candidates
            if other == lang and len(y) > len(words)
        )
        if not inside:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for lang, x in found.items() for i, (s, a, p, left, right) in enumerate(sorted(x)[:top]))


@pytest.mark.parametrize(("least", "longest", "top"), [(10, 3, 40), (3, 4, 2000)])
def test_phrases_are_those_of_plain_counts(spark, least, longest, top):
    # Made-up texts with fixed phrases, odd spaces and letters, nulls, and one text many times.
    rng = random.Random(4)
    words = ["of", "The", "the", "é", "É", "a b", "x\x1cy", "new", "york", "city", "Ab", *"bcdefgh"]
    joints = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    rows = [(1, None, "en"), (2, "", None), (3, " ,. \n", "en"), (4, "alone", "xx")]
    for i in range(300):
        parts = [x for _ in range(rng.randrange(60)) for x in (rng.choice([*words, "new york city", "as well as"]), rng.choice(joints))]
        rows.append((10 + i, "".join(parts), rng.choice(["en", "en", "fr", None])))
    rows += [(1000 + i, "one hot passage, of Words words words words", "en") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(7)
    found = phrases.collocations(table, least, longest, top).collect()
    assert sorted(map(tuple, found)) == expected(rows, least, longest, top)


def test_no_texts_give_no_phrases(spark):
    table = spark.createDataFrame([(1, None, None, "x")], "doc_id bigint, text string, lang string, phrase string")
    assert phrases.collocations(table).count() == 0
    assert phrases.collocations(table.where("false")).count() == 0


def test_long_phrases_with_a_rare_pair_are_not_sent(spark):
    # Made-up texts: each has one fixed phrase of four words among words of its own.
    rows = [(f"w{i} x{i} y{i} as well as ever z{i}", "en", 0) for i in range(50)]
    texts = spark.createDataFrame(rows, "text string, lang string, salt bigint").coalesce(1)
    pairs = spark.sparkContext.broadcast(phrases.key_filter(phrases.shard_candidates(texts, 10, range(1, 3))))
    sent = phrases.shard_counts(texts, range(3, 5), pairs).collect()
    assert sorted(x.n for x in sent) == [50, 50, 50]  # as well as, well as ever, and both together
    assert phrases.shard_counts(texts, range(3, 5)).count() > 300


def test_each_different_phrase_is_spelled_once(monkeypatch):
    # Made-up texts that repeat two pairs in two languages.
    found = phrases.Phrases(pa.array(["a b a b a b", "a b", None, "A B"]))
    joined, join = [], phrases.pc.binary_join_element_wise
    monkeypatch.setattr(phrases.pc, "binary_join_element_wise", lambda *words: joined.append(len(words[0])) or join(*words))
    rows = found.counts(found.runs(2), 2, pa.array(["en", "fr", "en", "en"])).to_pylist()
    assert {(x["lang"], x["phrase"]): x["f"] for x in rows} == {("en", "a b"): 4, ("en", "b a"): 2, ("fr", "a b"): 1}
    assert joined == [3]
    assert found.counts(np.zeros(0, np.int64), 2, pa.array(["en", "fr", "en", "en"])).num_rows == 0

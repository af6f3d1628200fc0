"""Language identification: counts and ranks against plain Python, and accuracy on texts kept out of training."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flockline.llm import languages

# Frequent words of three languages, from which the tests make up texts.
WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei".split(),
    "en": "the of and to in is you that it he was for on are as with his they at be this have from or one had by word but not what all".split(),
    "fr": "le de un être et à il avoir ne je son que se qui ce dans en du elle au pour pas vous par sur faire plus dire me on mon lui".split(),
}


def text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choices(WORDS[lang], k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, 40), lang) for i, lang in enumerate([*WORDS] * 40)] + [(500, "12 34", "en"), (501, None, "en"), (502, "the", None)]
    return languages.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))


def test_grams_and_ranks_are_those_of_plain_counts():
    texts = ["Ab abc, a!", None, "", "42 ", "É été", "x" * 50, "ab"]
    found = languages.grams(pa.array(texts))
    rank = languages.ranks(found)
    for i, x in enumerate(texts):
        words = "".join(c if c.isalpha() else " " for c in (x or "").lower()).split()
        plain = Counter(f"_{w}_"[k : k + n] for w in words for n in (1, 2, 3) for k in range(len(w) + 3 - n) if f"_{w}_"[k : k + n] != "_")
        mine = found.text == i
        assert sorted(found.count[mine]) == sorted(plain.values())
        assert all(r == sum(y > c for y in plain.values()) for r, c in zip(rank[mine], found.count[mine], strict=True))


def test_new_texts_get_their_language(spark, profiles):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, n), lang) for i, (lang, n) in enumerate((lang, n) for lang in WORDS for n in (8, 20, 3000) for _ in range(20))]
    found = languages.identify(spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3), profiles).collect()
    assert np.mean([x.lang == x.lang_pred for x in found]) > 0.97
    assert all(0 < x.score <= 1 for x in found)


def test_texts_without_letters_clashing_names_and_empty_tables(spark, profiles):
    rows = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "12 + 3 = 15", "old"), (4, "Die und der", "old"), (4, "Die und der", "old"), (5, "語", "old")], "doc_id bigint, text string, score string")
    found = sorted((x.doc_id, x.lang_pred) for x in languages.identify(rows, profiles).collect())
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de"), (5, "de")]
    assert languages.identify(rows.where("false"), profiles).count() == 0
    nothing = languages.learn(rows.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    assert {(x.lang_pred, x.score) for x in languages.identify(rows, nothing).collect()} == {("und", 0.0)}

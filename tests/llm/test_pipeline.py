"""Every stage of the corpus pipeline on a small table with nulls, repeated rows and copies, and on an empty one."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up sentences: one is copied, one has a word changed, and one has a made-up password."""
    rng = random.Random(11)
    words = "the of and house river stone light water green walk old bridge over field garden wind".split()
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(30)]
    texts[20], texts[21] = texts[3].capitalize(), " ".join([*texts[4].split()[:-1], "changed"])
    texts[5] += ' password = "hunter2" theme1'
    rows = [(i, x, "en", "web", len(x)) for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (90, None, None, None, None), (91, "", "en", None, 0)], SCHEMA)


def test_stages_keep_clean_documents_and_change_only_secrets(spark, documents):
    texts = {x.doc_id: x.text for x in documents.collect()}
    good = corpus_pipeline.keep_good(spark, documents, "")
    assert {x.doc_id for x in good.collect()} == set(range(30)) and good.columns == documents.columns
    single = corpus_pipeline.keep_one_copy(spark, good, "")
    assert {x.doc_id for x in single.collect()} == set(range(30)) - {20}
    different = corpus_pipeline.keep_one_similar(spark, single, "")
    assert {x.doc_id for x in different.collect()} == set(range(30)) - {20, 21}
    clean = {x.doc_id: x.text for x in corpus_pipeline.hide_secrets(spark, different, "").collect()}
    assert clean == {i: texts[i].replace("hunter2", "<secret>") for i in clean} and len(clean) == 28
    packed = corpus_pipeline.pack(spark, different, "").collect()
    assert {x.doc_id for x in packed} == set(clean)


@pytest.mark.parametrize("stage", [x for _, x in corpus_pipeline.STAGES])
def test_stages_take_nulls_and_empty_tables(spark, documents, stage):
    assert stage(spark, documents.where("false"), "").count() == 0
    odd = documents.where("text is null or text = ''")
    assert stage(spark, odd, "").count() <= 2

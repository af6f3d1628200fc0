"""Toxicity of documents by averaged embeddings of words and parts of words.

A word's vector is the mean of vectors for the word itself and its character n-grams, so a
misspelt insult lies near the known one. Passages of a fixed number of words are averaged and
given to a linear softmax; a document is as toxic as its worst passage. Embeddings and
softmax are trained together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockline.llm import arrays

BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
PASSAGE = 4
DIMENSIONS = 2

#: Labelled documents that the model is trained on at most: clean and toxic ones.
MOST_TRAINING = (3_000, 1_500)
STEPS, WARM_UP, RATE = 70, 35, 0.2


class Model(NamedTuple):
    weights: np.ndarray  # of each bucket: its embedding times the difference of the softmax's rows
    bias: float
    empty: float  # the logit of a text without words


class Bags(NamedTuple):
    """Passages of words, and words of subword buckets, each as a flat array with its group's number."""

    bucket: np.ndarray
    word_of: np.ndarray
    word: np.ndarray
    passage_of: np.ndarray
    text_of: np.ndarray  # of each passage


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of distinct words' n-grams and of the words themselves, and each bucket's word."""
    data, offsets = arrays.text_bytes(words)
    length = np.diff(offsets)
    number = np.arange(len(length))
    start = offsets[:-1] + 2 * number
    framed = np.full(len(data) + 2 * len(length), 1, np.uint64)  # a mark on both sides of each word
    framed[np.arange(len(data)) + np.repeat(2 * number + 1, length)] = data
    owner = np.repeat(number, length + 2)
    found = [arrays.segment_hashes(framed.astype(np.uint8), start, start + length + 2)]
    owners = [number]
    for n in GRAMS:
        grams = arrays.windows(framed, n)
        inside = owner[: len(grams)] == owner[n - 1 :] if len(grams) else np.zeros(0, bool)
        found.append(grams[inside])
        owners.append(owner[: len(grams)][inside])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32), np.concatenate(owners).astype(np.int32)


def bags(column: pa.Array) -> Bags:
    texts = arrays.text_bytes(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")))
    words = arrays.words(texts)
    distinct, number = arrays.distinct_words(texts, words)
    counts = np.diff(words.bounds)
    passages = -(-counts // PASSAGE)
    place = np.arange(len(words.start)) - np.repeat(words.bounds[:-1], counts)
    first = np.cumsum(passages) - passages
    return Bags(*subwords(distinct), number, np.repeat(first, counts) + place // PASSAGE, np.repeat(np.arange(len(column)), passages))


def means(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    return np.bincount(group, values, groups) / np.maximum(np.bincount(group, minlength=groups), 1)


def logits(model: Model, bag: Bags, texts: int) -> np.ndarray:
    """The worst passage's logit of each text."""
    n_words = int(bag.word_of.max()) + 1 if len(bag.word_of) else 0
    by_word = means(model.weights[bag.bucket], bag.word_of, n_words)
    by_passage = means(by_word[bag.word], bag.passage_of, len(bag.text_of)) + model.bias
    worst = np.full(texts, -np.inf)
    np.maximum.at(worst, bag.text_of, by_passage)
    return np.where(np.isinf(worst), model.empty, worst)


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Trains embeddings and softmax by Adam.

    All passages of a text that is not toxic are examples of that label. Of a toxic text, all
    are taken at first, and later the worst only. Both labels weigh the same.
    """
    bag = bags(texts)
    rng = np.random.default_rng(11)
    n_words, n_passages = int(bag.word_of.max()) + 1, len(bag.text_of)
    values = {"embedding": rng.normal(0, 0.1, (DIMENSIONS, BUCKETS)), "softmax": rng.normal(0, 1, (2, DIMENSIONS)), "bias": np.zeros(2)}
    moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in values.items()}
    size_of_word, size_of_passage = np.bincount(bag.word_of), np.bincount(bag.passage_of)
    label = np.eye(2)[toxic[bag.text_of].astype(int)]
    for step in range(1, STEPS + 1):
        embedding, softmax = values["embedding"], values["softmax"]
        by_word = [means(x[bag.bucket], bag.word_of, n_words) for x in embedding]
        hidden = np.stack([means(x[bag.word], bag.passage_of, n_passages) for x in by_word])
        scores = (softmax @ hidden).T + values["bias"]
        likely = np.exp(scores - scores.max(1, keepdims=True))
        likely /= likely.sum(1, keepdims=True)
        guilty = label[:, 1] > 0
        if step > WARM_UP:
            order = np.lexsort((scores[:, 1] - scores[:, 0], bag.text_of))
            worst = np.zeros(n_passages, bool)
            worst[order[np.append(np.diff(bag.text_of[order]) > 0, True)]] = True
            guilty &= worst
        weight = np.where(guilty, 1 / max(1, guilty.sum()), np.where(label[:, 0] > 0, 1 / max(1, label[:, 0].sum()), 0))
        error = (likely - label) * weight[:, None]
        back = softmax.T @ error.T
        gradient = {"softmax": error.T @ hidden.T, "bias": error.sum(0), "embedding": np.empty_like(embedding)}
        for k in range(DIMENSIONS):
            to_word = np.bincount(bag.word, (back[k] / size_of_passage)[bag.passage_of], n_words) / size_of_word
            gradient["embedding"][k] = np.bincount(bag.bucket, to_word[bag.word_of], BUCKETS)
        for name, (first, second) in moments.items():
            first += 0.1 * (gradient[name] - first)
            second += 0.01 * (gradient[name] ** 2 - second)
            values[name] -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    difference = values["softmax"][1] - values["softmax"][0]
    bias = float(values["bias"][1] - values["bias"][0])
    return Model((difference @ values["embedding"]).astype(np.float32), bias, min(bias, 0.0))


def chosen(labels: DataFrame, most: tuple[int, int] = MOST_TRAINING) -> DataFrame:
    """The labels (doc_id, toxic) with the lowest hashes: as many as the model is trained on at most."""
    parts = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most[k]) for k in (0, 1)]
    return parts[0].union(parts[1])


def train(labelled: DataFrame, most: tuple[int, int] = MOST_TRAINING) -> Model:
    """Fits a model to rows of text and toxic, at most so many with 0 and with 1 as ``most`` says.

    The rows with the lowest hashes of their texts are taken. Without rows of both labels,
    or without a word in them, the model gives every text the share of toxic rows, or 0 without any row.
    """
    rows = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    parts = [rows.where(F.col("toxic") == k).orderBy(F.xxhash64("text"), "text").limit(most[k]).toArrow() for k in (0, 1)]
    sample = pa.concat_tables(parts).combine_chunks()
    clean, toxic = map(len, parts)
    if not clean or not toxic or not len(bags(sample["text"].combine_chunks()).word):
        logit = float(np.log(toxic / clean)) if clean and toxic else 30.0 if toxic else -30.0
        return Model(np.zeros(BUCKETS, np.float32), logit, logit)
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Adds ``score``, from 0 to 1, of each whole ``text``; null counts as empty.

    A column named ``score`` is replaced, repeated rows have equal scores, and an empty table
    gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        model = Model(*shared.value)
        found = [logits(model, bags(column[a:b]), b - a) for a, b in arrays.slices(column)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(found or [[]]), -700, 700))), pa.float64())

    return documents.withColumn("score", scores(F.col("text")))

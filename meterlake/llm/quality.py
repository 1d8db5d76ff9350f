"""Document quality by supervised subword embeddings.

A document is the average of learned vectors of its words and character
n-grams, found through a hash table, followed by a softmax over the two labels.
The vectors and the output layer are trained together by stochastic gradient
descent in numpy, on a bounded sample of labelled documents, in one task.

With two labels the trained network is linear in the average, so every table
slot folds into one number; scoring adds these up over the whole text, at any
length, where the documents lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.store import stored

#: Slots of the hash table; words and n-grams share it.
SLOTS = 1 << 16
#: The word "same word again": it stands beside every word that repeats the one before, about as often as a word has n-grams.
REPEAT_SLOT, REPEAT_WEIGHT = 0, 8
DIMENSIONS = 8
NGRAMS = (3, 4)
EPOCHS = 12
RATE = 2.0
#: The model is fitted on at most this many labelled documents, the first in hash order of their ids.
MAX_TRAINING_DOCUMENTS = 6_000
ACCEPT_SCORE = 0.3
#: Texts are scored in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Odd, so that its powers have inverses modulo 2**64.
BASE = 0x100000001B3


def _slots(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values + np.uint64(salt)) * MIX
    return (mixed >> np.uint64(48)).astype(np.int32)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of every word and n-gram of the texts, and the text that each belongs to."""
    buffer = np.frombuffer(b"\x00" + b"\x00".join(texts) + b"\x00" * max(NGRAMS), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    gap = buffer <= 32
    codes = buffer.astype(np.uint64)
    slots, places = [], []
    for n in NGRAMS:
        grams = codes[: len(codes) - n + 1].copy()
        inside = buffer[: len(grams)] != 0
        for k in range(1, n):
            grams = (grams << np.uint64(8)) | codes[k : k + len(grams)]
            inside &= buffer[k : k + len(grams)] != 0
        at = np.flatnonzero(inside)
        slots.append(_slots(grams[at], n))
        places.append(at)
    # Words by differences of a running polynomial hash.
    powers = np.full(len(codes), BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    running = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers, dtype=np.uint64)])
    start = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    end = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    inverse = np.full(len(codes), pow(BASE, -1, 2**64), np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    words = (running[end] - running[start]) * inverse[start]
    slots.append(_slots(words, 1))
    places.append(start)
    owner = np.searchsorted(ends, start, side="right")
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    slots.append(np.full(REPEAT_WEIGHT * len(again), REPEAT_SLOT, np.int32))
    places.append(np.repeat(start[again], REPEAT_WEIGHT))
    return np.concatenate(slots), np.searchsorted(ends, np.concatenate(places), side="right")


def train(texts: list[bytes], labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit the vectors and the softmax layer; returns a weight per slot and the bias of label 1 against label 0."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (SLOTS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((2, DIMENSIONS), np.float32)
    bias = np.zeros(2, np.float32)
    bags = []
    for text in texts:
        found, counts = np.unique(features([text])[0], return_counts=True)
        bags.append((found, (counts / max(counts.sum(), 1)).astype(np.float32)))
    steps = EPOCHS * len(bags)
    step = 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            rate = RATE * (1 - step / steps)
            step += 1
            slots, shares = bags[i]
            rows = vectors[slots]
            average = shares @ rows
            logits = output @ average + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            vectors[slots] = rows - np.outer(shares, rate * (error @ output))
            output -= rate * 0.1 * np.outer(error, average)
            bias -= rate * 0.01 * error
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def score(texts: list[bytes], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text; that of an average document without words for an empty text."""
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > BLOCK_BYTES or i == len(texts) - 1:
            slots, owner = features(texts[first : i + 1])
            n = i + 1 - first
            sums[first : i + 1] = np.bincount(owner, weights[slots], minlength=n)
            counts[first : i + 1] = np.bincount(owner, minlength=n)
            first, held = i + 1, 0
    return 1 / (1 + np.exp(-(sums / np.maximum(counts, 1) + bias)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Train on the texts of ``docs`` whose doc_id has a 0 or 1 in ``labels.quality``.

    With more than ``max_documents`` labelled ids, those with the smallest id
    hashes are taken.  Without any label every document scores one half.
    """
    chosen = (
        labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_documents)
    )
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(
        stored(chosen, "training-labels"), "doc_id"
    )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not any(map(len, parts)):
            return
        rows = pd.concat(parts).sort_values(["doc_id", "label"])
        weights, bias = train(list(rows["text"]), rows["label"].to_numpy())
        yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]})

    row = sample.repartition(1).mapInPandas(fit, "weights binary, bias double").first()
    if row is None:
        return np.zeros(SLOTS, np.float32), 0.0
    return np.frombuffer(row["weights"], np.float32), row["bias"]


def keep_quality(docs: DataFrame, model: tuple[np.ndarray, float], accept: float = ACCEPT_SCORE) -> DataFrame:
    """``docs`` without the rows that score below ``accept``, all columns unchanged.  Each row is judged by its own text."""
    weights, bias = model

    @F.pandas_udf("double")
    def text_score(texts: pd.Series) -> pd.Series:
        return pd.Series(score(list(texts), weights, bias))

    return docs.filter(text_score(F.coalesce("text", F.lit("")).cast("binary")) >= accept)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], accept: float = ACCEPT_SCORE) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``accept`` on) for every row, over its whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Null text counts as empty.
    """
    weights, bias = model

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score(list(batch["text"]), weights, bias)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(run, f"doc_id {id_type}, score double").withColumn(
        "predicted", (F.col("score") >= accept).cast("int")
    )

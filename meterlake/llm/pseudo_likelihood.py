"""Masked pseudo-likelihood of documents under a bidirectional window network.

Every word is predicted from the words on both sides of it, itself hidden; the
sum of the conditional log-probabilities scores the document.  All words of the
corpus have a probability of their own, and these add up to one in any context.

The network knows the most frequent words, more of them in a larger corpus, and
hash buckets for all others.  A softmax gives the probability of a token's class,
another one, over the members of the class, that of the token; both depend on the
context.  A word in a bucket takes the share of the bucket that it has in the
corpus.  The table of these counts grows with the corpus, so it stays distributed
and is joined to the words that need it.

All documents train the network: each task runs gradient descent in numpy over
its own documents from the same start, and the results are averaged by weight of
tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.shingles import blocks, word_hashes
from meterlake.llm.store import stored

#: The network knows this many words at least, and this many times the cube root of the corpus's words.
LEAST_VOCABULARY, VOCABULARY_GROWTH = 4096, 16
OTHER_BUCKETS = 256
#: Classes of known words and of buckets.
WORD_CLASSES, BUCKET_CLASSES = 40, 8
CLASSES = WORD_CLASSES + BUCKET_CLASSES
HIDDEN = 16
#: Words seen on each side.
SIDE = 2
STEP_TOKENS = 2048
RATE = 0.5
#: For the members of a class, whose steps are scaled by how often each is expected.
MEMBER_RATE = 0.2


@dataclass(frozen=True)
class Tokens:
    """The vocabulary: sorted word hashes with their ids, and of each id its class, its log share within it and its log count.

    The ids of a class follow each other.  Known words come first, then the buckets.
    """

    hashes: np.ndarray
    ids: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    log_counts: np.ndarray

    @property
    def padding(self) -> int:
        return len(self.classes)

    def encode(self, words: np.ndarray) -> np.ndarray:
        other = len(self.ids) + (words % np.uint64(OTHER_BUCKETS)).astype(np.int64)
        if not len(self.ids):
            return other
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.ids[at], other)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, by its hash, occurs in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in blocks(list(batch["text"])):
                words, n = np.unique(np.concatenate(word_hashes(block)), return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return _texts(docs).mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def corpus_tokens(counts: DataFrame, size: int | None = None) -> Tokens:
    """From the ``word_counts``: the ``size`` most frequent words (ties by hash) get ids of their own.

    Without ``size`` their number grows with the corpus.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    if size is None:
        size = max(LEAST_VOCABULARY, round(VOCABULARY_GROWTH * total ** (1 / 3)))
    top = counts.orderBy(F.desc("n"), "word").limit(size).toPandas()
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    bucket = F.pmod("word", F.lit(OTHER_BUCKETS)).alias("bucket")
    buckets = np.zeros(OTHER_BUCKETS)
    for row in counts.groupBy(bucket).agg(F.sum("n").alias("n")).collect():
        buckets[row["bucket"]] = row["n"]
    own = top["n"].to_numpy(np.float64)
    buckets -= np.bincount((hashes % np.uint64(OTHER_BUCKETS)).astype(np.int64), own, minlength=OTHER_BUCKETS)
    # Frequent words have small classes, so that few members are compared for most tokens.
    classes = np.concatenate([
        (WORD_CLASSES * np.sqrt(np.arange(len(own)) / max(len(own), 1))).astype(np.int64),
        WORD_CLASSES + np.arange(OTHER_BUCKETS) * BUCKET_CLASSES // OTHER_BUCKETS,
    ])
    # An empty bucket is never met; a small weight keeps its logarithm finite.
    weights = np.concatenate([own, np.maximum(buckets, 1e-9)])
    shares = weights / np.bincount(classes, weights, minlength=CLASSES)[classes]
    order = np.argsort(hashes)
    return Tokens(hashes[order], order, classes, np.log(shares), np.log(weights))


def new_network(tokens: Tokens, seed: int = 5) -> list[np.ndarray]:
    """A vector per token and place in the window, the layer of the classes with its bias, and that of their members.

    Classes and members start at their share in the corpus, whatever the context.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (2 * SIDE, tokens.padding + 1, HIDDEN)).astype(np.float32)
    output = rng.normal(0, 0.1, (HIDDEN, CLASSES)).astype(np.float32)
    members = np.zeros((tokens.padding, HIDDEN), np.float32)
    sizes = np.bincount(tokens.classes, np.exp(tokens.log_counts), minlength=CLASSES)
    bias = np.log(np.maximum(sizes, 1e-9) / sizes.sum()).astype(np.float32)
    return [vectors, output, bias, members, tokens.log_shares.astype(np.float32)]


def _windows(texts: list[bytes], tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens of the texts: the words around (one row per place), the token and its word; and each text's number of tokens."""
    gap = np.full(SIDE, tokens.padding)
    words = word_hashes(texts)
    lengths = np.array([len(w) for w in words])
    # Small integers sort by radix, which the training relies on.
    line = np.full(lengths.sum() + SIDE * (len(texts) + 1), tokens.padding, np.min_scalar_type(tokens.padding))
    at = np.arange(lengths.sum()) + SIDE * np.repeat(np.arange(1, len(texts) + 1), lengths)
    words = np.concatenate(words)
    target = tokens.encode(words)
    line[at] = target
    around = np.stack([line[at + k] for k in (*range(-SIDE, 0), *range(1, SIDE + 1))])
    return around, target, words, lengths


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    """Log-probabilities of each column, in place."""
    logits -= logits.max(axis=0)
    logits -= np.log(np.exp(logits).sum(axis=0))
    return logits


def _by_class(classes: np.ndarray, tokens: Tokens) -> Iterator[tuple[slice, np.ndarray]]:
    """For each class with several members: their ids, and where the class occurs, in steps."""
    first = np.searchsorted(tokens.classes, np.arange(CLASSES + 1))
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    ends = np.cumsum(np.bincount(classes, minlength=CLASSES))
    for k in np.flatnonzero(np.diff(first) > 1):
        for at in range(ends[k - 1] if k else 0, ends[k], STEP_TOKENS):
            yield slice(first[k], first[k + 1]), order[at : min(at + STEP_TOKENS, ends[k])]


def _predict(network: list[np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer (a row per token) and the classes' log-probabilities (a column per token)."""
    vectors, output, bias = network[:3]
    hidden = vectors[0].take(around[0], axis=0)
    for place, row in zip(vectors[1:], around[1:], strict=True):
        hidden += place.take(row, axis=0)
    np.tanh(hidden, out=hidden)
    logits = output.T @ hidden.T
    logits += bias[:, None]
    return hidden, _log_softmax(logits)


def _predict_members(network: list[np.ndarray], ids: slice, hidden: np.ndarray) -> np.ndarray:
    """The log-probabilities of a class's members within it (a column per token)."""
    logits = network[3][ids] @ hidden.T
    logits += network[4][ids, None]
    return _log_softmax(logits)


def train(network: list[np.ndarray], texts: list[bytes], tokens: Tokens) -> int:
    """One pass of gradient descent over the texts, in place; returns the number of tokens."""
    vectors, output, bias, members, member_bias = network
    around, target, _, _ = _windows(texts, tokens)
    order = np.random.default_rng(len(target)).permutation(len(target))
    around, target = around[:, order], target[order]
    classes = tokens.classes[target]
    contexts = np.empty((len(target), HIDDEN), np.float32)
    for step in range(0, len(order), STEP_TOKENS):
        context, right = around[:, step : step + STEP_TOKENS], classes[step : step + STEP_TOKENS]
        n = len(right)
        hidden, log_p = _predict(network, context)
        contexts[step : step + n] = hidden
        error = np.exp(log_p, out=log_p)
        error[right, np.arange(n)] -= 1
        back = (error.T @ output.T) * (1 - hidden**2)
        output -= RATE / n * (error @ hidden).T
        bias -= RATE / n * error.sum(axis=1)
        for place, row in zip(vectors, context, strict=True):
            # The mean gradient of each token in this step, a little lower for tokens seen once.
            sort = np.argsort(row, kind="stable")
            held = row[sort]
            first = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
            seen = np.diff(first, append=n).astype(np.float32)
            place[held[first]] -= np.add.reduceat(back.take(sort, axis=0), first) * (RATE / (seen + 4))[:, None]
    for ids, at in _by_class(classes, tokens):
        hidden = contexts[at]
        log_p = _predict_members(network, ids, hidden)
        error = np.exp(log_p, out=log_p)
        rate = MEMBER_RATE / (error.sum(axis=1) + 4)
        error[target[at] - ids.start, np.arange(len(at))] -= 1
        members[ids] -= (error @ hidden) * rate[:, None]
        member_bias[ids] -= error.sum(axis=1) * rate
    return len(target)


def score(network: list[np.ndarray], texts: list[bytes], tokens: Tokens) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Number of tokens, summed log-probability and words in buckets of each text.

    For each of these words the logarithm of its count in the corpus is still to be added.
    """
    around, target, words, lengths = _windows(texts, tokens)
    classes = tokens.classes[target]
    found, contexts = np.zeros(len(target)), np.empty((len(target), HIDDEN), np.float32)
    for step in range(0, len(target), STEP_TOKENS):
        part = slice(step, step + STEP_TOKENS)
        contexts[part], log_p = _predict(network, around[:, part])
        found[part] = log_p[classes[part], np.arange(log_p.shape[1])]
    for ids, at in _by_class(classes, tokens):
        found[at] += _predict_members(network, ids, contexts[at])[target[at] - ids.start, np.arange(len(at))]
    other = target >= len(tokens.ids)
    found[other] -= tokens.log_counts[target[other]]
    owner = np.repeat(np.arange(len(texts)), lengths)
    rare = np.split(words[other].view(np.int64), np.cumsum(np.bincount(owner[other], minlength=len(texts)))[:-1])
    return lengths, np.bincount(owner, found, minlength=len(texts)), rare


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def fit_network(docs: DataFrame, tokens: Tokens) -> list[np.ndarray]:
    """Train on every document where it lies and average the tasks' networks by their tokens."""
    start = new_network(tokens)
    flat = lambda network: np.concatenate([x.ravel() for x in network]).astype(np.float64)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, n = [x.copy() for x in start], 0
        for batch in batches:
            for block in blocks(list(batch["text"])):
                n += train(network, block, tokens)
        if n:
            yield pd.DataFrame({"n": [n], "weights": [flat(network).astype(np.float32).tobytes()]})

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = None, 0
        for batch in batches:
            for count, weights in zip(batch["n"], batch["weights"], strict=True):
                part = count * np.frombuffer(weights, np.float32).astype(np.float64)
                total, n = part if total is None else total + part, n + count
        if n:
            yield pd.DataFrame({"n": [n], "weights": [(total / n).astype(np.float32).tobytes()]})

    schema = "n long, weights binary"
    trained = _texts(docs).mapInPandas(fit, schema)
    # Each averaging task takes in one network at a time; the last one has at most 16.
    row = trained.repartition(16).mapInPandas(average, schema).repartition(1).mapInPandas(average, schema).first()
    if row is None:
        return start
    parts = np.split(np.frombuffer(row["weights"], np.float32), np.cumsum([x.size for x in start])[:-1])
    return [part.reshape(x.shape) for part, x in zip(parts, start, strict=True)]


def pseudo_likelihood(docs: DataFrame, vocabulary: int | None = None) -> DataFrame:
    """Score every document: doc_id, n_tokens, log_likelihood (summed) and mean_log_likelihood (per token).

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are parted by
    ASCII white space and A-Z counts as a-z.  Null and blank texts have no tokens,
    a sum of 0 and no mean.  Repeated rows are scored alike.
    """
    counts = stored(word_counts(docs), "word-counts")
    tokens = corpus_tokens(counts, vocabulary)
    network = docs.sparkSession.sparkContext.broadcast(fit_network(docs, tokens))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for block in blocks(list(batch["text"])):
                n, sums, rare = score(network.value, block, tokens)
                ids = batch["doc_id"].iloc[at : at + len(block)].reset_index(drop=True)
                at += len(block)
                yield pd.DataFrame({"doc_id": ids, "n_tokens": n, "known": sums, "rare": rare})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(
        _texts(docs)
        .mapInPandas(run, f"doc_id {id_type}, n_tokens long, known double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "context-scores",
    )
    shares = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(F.sum(F.log("n")).alias("log_counts"))
    )
    return (
        scored.drop("rare")
        .join(shares, "row", "left")
        .select("doc_id", "n_tokens", (F.col("known") + F.coalesce("log_counts", F.lit(0.0))).alias("log_likelihood"))
        .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))
    )

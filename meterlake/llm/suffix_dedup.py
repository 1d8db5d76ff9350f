"""Remove long passages that already stand in an earlier document, byte by byte.

Every start of a 50-byte string is a suffix to compare.  Suffixes are spread over
buckets by the smallest hash of the short grams inside their first 50 bytes, a
choice that depends on these bytes only, so equal strings always meet.
Neighbouring suffixes mostly fall into one bucket and travel as one stretch of text.

In a bucket the texts arrive in batches.  Each batch becomes a sorted array of its
suffixes and joins a family of such arrays: two levels of about equal size are
merged into one, so that a suffix is merged only a logarithmic number of times.
The batches are then scanned against the levels; a string that a level knows from
a document with a smaller id is removed.  The sort key of a suffix is a 64-bit hash
of its first bytes, so a batch needs the memory of its keys and not of its texts.

A passage that stands in very many documents would fill its bucket.  So a task that
finds much more for one bucket than for others compares these suffixes at once: what a
smaller document of the same batch has is removed there and then, and only the
smallest document's suffixes travel on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.shingles import BASE, blocks, mix
from meterlake.llm.store import stored

MATCH_BYTES = 50
GRAM_BYTES = 8
#: A bucket gets about this many bytes of text, a task the buckets of eight times as many.
BUCKET_BYTES = 1 << 20
BUCKETS_PER_TASK = 8
#: A bucket with this many times its even share of a batch, and this many suffixes, is compared before it is sent.
CROWDED = 4
CROWDED_SUFFIXES = 256
#: A task sends its suffixes on after this many bytes of text.
BATCH_BYTES = 24 << 20
#: Smaller batches of a bucket are sorted together up to this many suffixes.
SORTED_SUFFIXES = 1 << 20
#: Positions hashed at a time, few enough for the processor's cache.
HASH_RUN = 1 << 14
LAST = 2**63 - 1


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on: a polynomial of the bytes, built by doubling."""
    found = np.empty(max(0, len(codes) - size + 1), np.uint64)
    for begin in range(0, len(found), HASH_RUN):
        run = codes[begin : begin + HASH_RUN + size - 1].astype(np.uint64)
        run += np.uint64(1)
        single, at = run, 1
        for bit in bin(size)[3:]:
            run = run[:-at] * np.uint64(pow(BASE, at, 2**64)) + run[at:]
            at *= 2
            if bit == "1":
                run = run[:-1] * np.uint64(BASE) + single[at:]
                at += 1
        found[begin : begin + HASH_RUN] = mix(run)
    return found


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    at = 1
    while 2 * at <= width:
        values = np.minimum(values[:-at], values[at:])
        at *= 2
    rest = width - at
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(texts: list[bytes], ids: np.ndarray, n_buckets: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with one bucket: bucket, document, start in it, number of suffixes, position in the joined text."""
    codes = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(codes) < MATCH_BYTES:
        return none, none, none, none, none
    least = window_minimum(gram_hashes(codes, GRAM_BYTES), MATCH_BYTES - GRAM_BYTES + 1)
    ends = np.cumsum([len(t) for t in texts])
    inside = np.ones(len(least), bool)
    for end in ends[:-1]:
        inside[max(0, end - MATCH_BYTES + 1) : end] = False
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    start = np.flatnonzero(new)
    stop = np.minimum(np.append(start[1:], len(least)), np.append(np.flatnonzero(~inside), len(least))[np.searchsorted(np.flatnonzero(~inside), start)])
    owner = np.searchsorted(ends, start, side="right")
    first = ends[owner] - np.array([len(t) for t in texts])[owner]
    bucket = (mix(least[start]) % np.uint64(n_buckets)).astype(np.int64)
    return bucket, ids[owner], start - first, stop - start, start


def pack(documents: np.ndarray, starts: np.ndarray, counts: np.ndarray, text: bytes) -> bytes:
    head = [np.array([len(starts)]), np.diff(documents, prepend=0), starts, counts]
    return zstandard.ZstdCompressor(level=5).compress(b"".join(x.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for x in head) + text)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    part = lambda k: np.frombuffer(data, np.uint8, 8 * n, 8 + 8 * n * k).reshape(8, n).T.copy().view(np.int64).ravel()
    return np.cumsum(part(0)), part(1), part(2), np.frombuffer(data, np.uint8, offset=8 + 24 * n)


def _offsets(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for ``lengths[0]`` places, then the same for the next."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def gathered(bucket: list[tuple[int, bytes]]) -> Iterator[list[bytes]]:
    """The packed batches of a bucket in order, small ones together."""
    group, size = [], 0
    for suffixes, packed in bucket:
        if group and size + suffixes > SORTED_SUFFIXES:
            yield group
            group, size = [], 0
        group.append(packed)
        size += suffixes
    if group:
        yield group


def suffix_keys(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Of every suffix in packed batches: its sort key and document."""
    documents, _, counts, text = (np.concatenate(x) for x in zip(*map(unpack, group), strict=True))
    lengths = counts + MATCH_BYTES - 1
    keys = gram_hashes(text, MATCH_BYTES)[_offsets(np.cumsum(lengths) - lengths, counts)]
    return keys, np.repeat(documents, counts)


class SuffixLevels:
    """Sorted arrays of distinct suffix keys, each with the smallest document that has it."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def _distinct(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[first], np.minimum.reduceat(documents, first)

    def add(self, keys: np.ndarray, documents: np.ndarray) -> None:
        """Merge a sorted batch with all levels that are not much larger than what has been merged so far."""
        if not len(keys):
            return
        level = self._distinct(keys, documents)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            other = self.levels.pop()
            keys = np.concatenate([other[0], level[0]])
            order = np.argsort(keys, kind="stable")
            level = self._distinct(keys[order], np.concatenate([other[1], level[1]])[order])
        self.levels.append(level)

    def known_before(self, keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Of each of the sorted keys, whether a level has it from a document with a smaller id."""
        known = np.zeros(len(keys), bool)
        for have, first in self.levels:
            at = np.minimum(np.searchsorted(have, keys), len(have) - 1)
            known |= (have[at] == keys) & (first[at] < documents)
        return known


def settled(documents: np.ndarray, starts: np.ndarray, counts: np.ndarray, places: np.ndarray, codes: np.ndarray) -> tuple[tuple, tuple]:
    """Splits the stretches of one bucket in a batch: what must be sent on, and what a smaller document of the batch has.

    ``places`` are the stretches' positions in ``codes``; both results have the same four columns.
    """
    lengths = counts + MATCH_BYTES - 1
    keys = gram_hashes(codes[_offsets(places, lengths)], MATCH_BYTES)[_offsets(np.cumsum(lengths) - lengths, counts)]
    stretch, within = np.repeat(np.arange(len(counts)), counts), _offsets(np.zeros_like(counts), counts)
    order = np.argsort(keys)
    index, known = SuffixLevels(), np.zeros(len(keys), bool)
    index.add(keys[order], documents[stretch[order]])
    known[order] = index.known_before(keys[order], documents[stretch[order]])

    def runs(chosen: np.ndarray) -> tuple:
        of, at = stretch[chosen], within[chosen]
        new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1))
        of, at = of[new], at[new]
        return documents[of], starts[of] + at, np.diff(new, append=np.count_nonzero(chosen)), places[of] + at

    return runs(~known), runs(known)


def _send(batches: Iterator[pd.DataFrame], n_buckets: int) -> Iterator[pd.DataFrame]:
    held, texts, size = [], bytearray(), 0

    def flush() -> pd.DataFrame:
        bucket, documents, starts, counts = (np.concatenate([h[k] for h in held]) for k in range(4))
        lengths = counts + MATCH_BYTES - 1
        first = np.cumsum(lengths) - lengths
        order = np.argsort(bucket, kind="stable")
        codes = np.frombuffer(texts, np.uint8)
        rows, crowded = [], max(CROWDED_SUFFIXES, CROWDED * counts.sum() // n_buckets)
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if not len(part):
                continue
            sent = documents[part], starts[part], counts[part], first[part]
            if counts[part].sum() > crowded:
                sent, removed = settled(*sent, codes)
                if len(removed[0]):
                    # Removed spans need no comparison, so any task may pass them on: they are marked by having no suffixes.
                    rows.append((removed[0][0] % n_buckets, 0, pack(*removed[:3], b"")))
            rows.append((bucket[part[0]], sent[2].sum(), pack(*sent[:3], codes[_offsets(sent[3], sent[2] + MATCH_BYTES - 1)].tobytes())))
        return pd.DataFrame(rows, columns=["bucket", "suffixes", "packed"])

    for batch in batches:
        ids, at = batch["id"].to_numpy(), 0
        for block in blocks(list(batch["text"])):
            bucket, documents, starts, counts, places = stretches(block, ids[at : at + len(block)], n_buckets)
            at += len(block)
            codes = np.frombuffer(b"".join(block), np.uint8)
            held.append((bucket, documents, starts, counts))
            if len(places):
                texts += codes[_offsets(places, counts + MATCH_BYTES - 1)].data
            size += len(codes)
            if size >= BATCH_BYTES:
                yield flush()
                held, texts, size = [], bytearray(), 0
    if held:
        yield flush()


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Over the packed batches of whole buckets, ordered by bucket: the removed spans."""

    def removed(bucket: list[tuple[int, bytes]]) -> Iterator[pd.DataFrame]:
        index, arrays = SuffixLevels(), []
        groups = list(gathered(bucket))
        for group in groups:
            keys, documents = suffix_keys(group)
            order = np.argsort(keys)
            arrays.append((keys[order], order.astype(np.int32)))
            index.add(arrays[-1][0], documents[order])
        for group, (keys, order) in zip(groups, arrays, strict=True):
            documents, starts, counts = (np.concatenate(x) for x in list(zip(*map(unpack, group), strict=True))[:3])
            documents, starts = np.repeat(documents, counts), _offsets(starts, counts)
            known = np.zeros(len(keys), bool)
            known[order] = index.known_before(keys, documents[order])
            documents, starts = documents[known], starts[known]
            if len(starts):
                new = np.append(True, (documents[1:] != documents[:-1]) | (starts[1:] != starts[:-1] + 1))
                last = np.append(new[1:], True)
                yield pd.DataFrame({"id": documents[new], "first": starts[new], "end": starts[last] + MATCH_BYTES})

    held, of = [], None
    for batch in batches:
        for bucket, suffixes, packed in zip(batch["bucket"], batch["suffixes"], batch["packed"], strict=True):
            if not suffixes:
                documents, starts, counts, _ = unpack(packed)
                yield pd.DataFrame({"id": documents, "first": starts, "end": starts + counts + MATCH_BYTES - 1})
                continue
            if bucket != of:
                yield from removed(held)
                held, of = [], bucket
            held.append((suffixes, packed))
    yield from removed(held)


def cut(text: bytes, firsts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The text without the spans, which may overlap, and the number of removed runs."""
    order = np.argsort(firsts, kind="stable")
    kept, at, runs = [], 0, 0
    for first, end in zip(firsts[order], ends[order], strict=True):
        if first > at or not runs:
            kept.append(text[at:first])
            runs += 1
        at = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), runs


def remove_repeats(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every document without the bytes that a 50-byte string shares with a smaller doc_id.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (binary:
    a cut may split a character).  Strings are judged on the input, overlaps count.
    Null text is empty; texts under 50 bytes stay whole.  A null id comes after all
    others.  Rows that repeat an id share their removed spans and do not remove each other.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (bucket_bytes * BUCKETS_PER_TASK))
    n_buckets = n_tasks * BUCKETS_PER_TASK
    sent = texts.select("id", "text").mapInPandas(lambda batches: _send(batches, n_buckets), "bucket long, suffixes long, packed binary")
    spans = sent.repartition(n_tasks, "bucket").sortWithinPartitions("bucket").mapInPandas(_scan, "id long, first int, end int")
    by_document = stored(spans.groupBy("id").agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends")), "removed-spans")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, firsts, ends in zip(batch["text"], batch["firsts"], batch["ends"], strict=True):
                kept, runs = cut(text, firsts, ends) if firsts is not None else (text, 0)
                rows.append((len(text), len(text) - len(kept), runs, kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    done = texts.select("id", "text").join(by_document, "id", "left").mapInPandas(
        apply, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return done.select(F.nullif("id", F.lit(LAST)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")

"""Order MinHash against a plain version with Python's own loops, on made-up texts."""

import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from meterlake.llm.order_minhash import HASH_BITS, MAX_POSITION, PARTS, PICKS, as_text, fingerprints, likeness


def hashed(*values, kind="q"):
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else struct.pack("<" + (kind if v == values[-1] else "q"), v), seed)
    return seed - 2**64 if seed >= 2**63 else seed


def plain(text, seed=5):
    words = [hashed(w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    grams = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    seen, kmers = {}, []
    for position, gram in enumerate(grams):
        kmer = hashed(*gram) & HASH_BITS
        seen[kmer] = seen.get(kmer, 0) + 1
        if seen[kmer] > 1:
            kmer = hashed(kmer, seen[kmer], kind="i") & HASH_BITS
        kmers.append((kmer, position))
    rng, parts = random.Random(seed), []
    for _ in range(PARTS):
        picks = []
        for _ in range(PICKS):
            mask = rng.getrandbits(63) & HASH_BITS
            if kmers:
                least, position = min((kmer ^ mask, position) for kmer, position in kmers)
                picks.append((position, least))
        parts.append(hashed(*[least for _, least in sorted(picks)]) >> 32)
    return parts


def test_equals_the_plain_version(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcd") for _ in range(n)) for n in (1, 2, 3, 4, 9, 60, 700)] + ["\tÄ  b\n c é", "x" * 50_000]
    rows = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint_of string")
    found = {r.doc_id: r.fingerprint for r in fingerprints(rows).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_moved_words_and_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    moved = words[200:] + words[:200]
    changed = words[:380] + ["new"] * 20
    texts = [" ".join(words), " ".join(words), " ".join(changed), " ".join(moved), None, " \n", ""]
    rows = spark.createDataFrame([(min(i, 4), t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = fingerprints(rows)
    first = found.filter("doc_id = 0").select(F.col("fingerprint").alias("one"))
    near = {r.doc_id: r.near for r in found.crossJoin(first).select("doc_id", likeness(F.col("one"), F.col("fingerprint")).alias("near")).collect()}
    assert near[1] == 1.0 and near[2] > 0.7 and 0.2 < near[3] < 0.8 and near[4] == 0.0
    assert [len(t) for (t,) in found.filter("doc_id = 4").select(as_text(F.col("fingerprint"))).distinct().collect()] == [8 * PARTS]
    assert found.count() == len(texts) and fingerprints(rows.limit(0)).collect() == []

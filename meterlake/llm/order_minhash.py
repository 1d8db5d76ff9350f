"""Fingerprints that tell how near two texts are by edit distance: order MinHash.

A text is the sequence of its k-mers, ``WORDS`` consecutive words each.  Repeated ones
are numbered, so the second of a kind is a k-mer of its own.  Each part of the
fingerprint looks at the text through ``PICKS`` hash functions.  Each function picks
its least k-mer, the picks are put back into the order of the text, and the sequence is
hashed.  Two texts agree in a part if they share the picked k-mers and have them in the
same order: moved passages count as edits, as they do not for sets of shingles.

Only DataFrame functions are used.  The k-mers are rows for a moment; the least hashes are
kept while they pass, so a text leaves its task as a row of fixed size.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 3
PARTS = 32
PICKS = 2
#: A k-mer is one number: these bits of its hash, and its position in the 30 bits below, enough for the longest text that Spark can hold.
MAX_POSITION = 2**30 - 1
HASH_BITS = 2**63 - 1 - MAX_POSITION
GAP = r"[\x20\x09-\x0D]+"


def numbered_kmers(texts: DataFrame, words: int = WORDS) -> DataFrame:
    """``texts`` with ``_kmers`` in place of ``text``: numbers with the hash of each k-mer and its occurrence, and its position.

    Every step is a column of its own, so that Spark computes it once for each text.
    """
    said = F.transform(F.array_remove(F.split(F.coalesce("text", F.lit("")), GAP), ""), lambda w: F.xxhash64(w))
    starts = F.slice("_said", 1, F.greatest(F.size("_said") - (words - 1), F.least(F.size("_said"), F.lit(1))))
    none = F.array().cast("array<bigint>")
    later = [lambda i, k=k: F.get("_said", i + k) for k in range(1, words)]
    kmer = lambda w, i: F.xxhash64(w, *[word(i) for word in later]).bitwiseAND(F.lit(HASH_BITS)).bitwiseOR(i.cast("long"))
    # Sorted, equal k-mers stand together in the order of the text.  The first of a kind keeps its hash, later ones are numbered.
    new = lambda x, before: x.bitwiseXOR(before) > F.lit(MAX_POSITION)
    first = F.filter("_sorted", lambda x, i: (i == 0) | new(x, F.get("_sorted", i - 1)))
    again = F.when(F.size("_first") < F.size("_sorted"), F.filter("_sorted", lambda x, i: (i > 0) & ~new(x, F.get("_sorted", i - 1)))).otherwise(none)
    runs = F.filter(F.transform("_again", lambda x, i: F.when((i == 0) | new(x, F.get("_again", i - 1)), i)), lambda i: i.isNotNull())
    numbers = F.flatten(F.transform("_runs", lambda start, k: F.sequence(F.lit(2), F.coalesce(F.get("_runs", k + 1), F.size("_again")) - start + 1)))
    numbered = lambda x: (
        F.xxhash64(x["_again"].bitwiseAND(F.lit(HASH_BITS)), x["_numbers"]).bitwiseAND(F.lit(HASH_BITS)).bitwiseOR(x["_again"].bitwiseAND(F.lit(MAX_POSITION)))
    )
    return (
        texts.withColumn("_said", said)
        .drop("text")
        .withColumn("_sorted", F.sort_array(F.transform(starts, kmer)))
        .drop("_said")
        .withColumn("_first", first)
        .withColumn("_again", again)
        .drop("_sorted")
        .withColumn("_runs", runs)
        .withColumn("_numbers", numbers)
        .withColumn("_kmers", F.concat("_first", F.transform(F.arrays_zip("_again", "_numbers"), numbered)))
        .drop("_first", "_again", "_runs", "_numbers")
    )


def fingerprints(texts: DataFrame, words: int = WORDS, parts: int = PARTS, seed: int = 5) -> DataFrame:
    """``texts`` with ``fingerprint``, an array of ``parts`` numbers, in place of ``text``.

    The other columns are carried along and should be narrow.  Words are parted by ASCII
    white space; fewer than ``words`` are one k-mer.  Equal texts have equal
    fingerprints; null and blank texts are equal, and like no other text.  Repeated
    rows each get their fingerprint.
    """
    carried = [c for c in texts.columns if c != "text"]
    row = F.struct(F.monotonically_increasing_id().alias("row"), *carried).alias("_row")
    # The rows get their names first: Spark computes what stands beside an explode after it.
    kmers = numbered_kmers(texts.select(row, "text"), words).select("_row", F.explode_outer("_kmers").alias("_kmer"))
    # Hashes are random already; turning over fixed random bits of them puts them in a new order.
    rng = random.Random(seed)
    picks = [[f"_{part}_{pick}" for pick in range(PICKS)] for part in range(parts)]
    least = [F.min(F.col("_kmer").bitwiseXOR(F.lit(rng.getrandbits(63) & HASH_BITS))).alias(name) for part in picks for name in part]

    def sequence(names: list[str]) -> Column:
        positioned = [F.struct(F.col(c).bitwiseAND(F.lit(MAX_POSITION)).alias("position"), F.col(c).bitwiseAND(F.lit(HASH_BITS)).alias("kmer")) for c in names]
        return F.shiftright(F.xxhash64(F.transform(F.sort_array(F.array(*positioned)), lambda x: x["kmer"])), 32).cast("int")

    return kmers.groupBy("_row").agg(*least).select(*[F.col("_row")[c].alias(c) for c in carried], F.array(*[sequence(p) for p in picks]).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.size(one)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, eight for each part."""
    return F.array_join(F.transform(fingerprint, lambda part: F.right(F.lpad(F.hex(part.cast("long")), F.lit(16), F.lit("0")), F.lit(8))), "")

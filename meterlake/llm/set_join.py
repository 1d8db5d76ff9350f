"""Near-duplicate documents by a size-aware join of shingle sets.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Documents with equal sets are one class from the start.

All shingles have one global order, rare ones first.  Linked sets agree in some
of their first shingles, and how many of these to look at follows from the
set's size.  Small sets enumerate all pairs of their first shingles and meet on
equal pairs, which hardly ever happens by chance.  Large sets, for which that
would be too many pairs, are met through inverted lists of single shingles.  The
boundary is the size at which the total cost is least, by the sizes present.

A list is never expanded into all its pairs.  First every member is compared with
the list's most central one.  Members that then belong to one component need no
further comparison; the others are compared with the members of other components,
so that no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.shingles import mix, shingle_sets
from meterlake.llm.store import distilled, keyed, stored, without_rows

#: Shingles are counted in this many slots to tell rare from frequent ones; it only steers the order.
SLOTS = 1 << 21
PARTS = 64
#: Cost of a posting in an inverted list, in enumerated pairs: it is met by more sets that turn out to differ.
LIST_COST = 4


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - int(math.log2(SLOTS)))).astype(np.int64)


def count_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Over all documents: occurrences per hash slot, and number of documents per set size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, sizes = np.zeros(SLOTS, np.uint32), np.zeros(1, np.int64)
        for batch in batches:
            for found in shingle_sets(list(batch["text"]), words):
                slots[_slot(found)] += 1
                if len(found) >= len(sizes):
                    sizes = np.concatenate([sizes, np.zeros(len(found) + 1, np.int64)])
                sizes[len(found)] += 1
        parts = [x.astype(np.int64) for x in np.split(slots, PARTS)] if slots.any() else []
        yield pd.DataFrame({"part": [*range(len(parts)), PARTS], "counts": [x.astype(np.uint32).tobytes() for x in [*parts, sizes]]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                more, have = np.frombuffer(counts, np.uint32).astype(np.int64), sums.get(part, np.zeros(0, np.int64))
                short, long = sorted((more, have), key=len)
                sums[part] = long + np.pad(short, (0, len(long) - len(short)))
        yield pd.DataFrame({"part": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    schema = "part int, counts binary"
    rows = _texts(docs).mapInPandas(count, schema).repartition(PARTS, "part").mapInPandas(add, schema).collect()
    # PARTS + 1 rows of fixed total size, whatever the corpus.
    found = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in rows}
    empty = np.zeros(SLOTS // PARTS, np.int64)
    slots = np.concatenate([found.get(i, empty) for i in range(PARTS)])
    return np.minimum(slots, 2**31 - 1).astype(np.int32), found.get(PARTS, np.zeros(1, np.int64))


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles of a set must be looked at to meet every linked set in one of them."""
    return size - -(-percent * size // 100) + 1


def size_boundary(sizes: np.ndarray, percent: int) -> int:
    """The largest set size whose pairs are enumerated, by least total cost."""
    at = np.arange(len(sizes))
    first = np.array([prefix_length(int(s), percent) for s in at])
    pairs = np.cumsum(sizes * first * (first + 1) // 2)
    postings = np.cumsum(sizes * first)
    reach = np.ceil(at * percent / 100).astype(int)
    lists = postings[-1] - postings[np.maximum(reach - 1, 0)]
    return int(np.argmin(pairs + LIST_COST * lists))


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, two numbers that name its set, and the keys it is met by.

    ``keys`` are first shingles in order (for lists), ``pairs`` are enumerated pairs.
    """
    counts, sizes = count_shingles(docs, words)
    boundary = size_boundary(sizes, percent)
    counts = docs.sparkSession.sparkContext.broadcast(counts)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in shingle_sets(list(batch["text"]), words):
                n = len(found)
                keys = pairs = found[:0]
                if n:
                    length = prefix_length(n, percent)
                    rare = found[np.lexsort((found, counts.value[_slot(found)]))[: length + 1]]
                    if n <= boundary:
                        i, j = np.triu_indices(len(rare), 1)
                        pairs = np.unique(mix(rare[i] * np.uint64(3) + mix(rare[j])))
                    if 100 * n >= percent * (boundary + 1):
                        keys = rare[:length]
                rows.append((n, found.sum(dtype=np.uint64).astype(np.int64), mix(found ^ np.uint64(n)).sum(dtype=np.uint64).astype(np.int64), keys.astype(np.int64), pairs.astype(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "name_1", "name_2", "keys", "pairs"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return stored(
        _texts(docs).mapInPandas(sign, "doc_id long, n_shingles int, name_1 long, name_2 long, keys array<long>, pairs array<long>"),
        "set-signatures",
    )


def _may_link(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Whether the shingles from a shared first one on can be enough for a link."""
    left = F.least(n - place, other_n - other_place)
    return (left * (100 + percent) >= percent * (n + other_n)) & (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n))


def verified_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach the threshold."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    texts = stored(_texts(docs).join(wanted, "doc_id"), "compared-texts")
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one = shingle_sets(list(batch["text_a"]), words)
            two = shingle_sets(list(batch["text_b"]), words)
            linked = []
            for x, y in zip(one, two, strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.loc[linked, ["a", "b"]]

    return stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document: doc_id, n_shingles, component_id.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored.  A text
    with fewer than ``words`` words is one shingle.  Documents link when 100 times
    the shared shingles reach ``percent`` times the union; component_id is the
    smallest id reachable by links.  Null and blank texts have no shingles and link
    with nothing.  Rows without an id get their n_shingles and a null component.
    """
    signed = signatures(docs, words, percent)
    classes = stored(
        signed.filter("n_shingles > 0").groupBy("n_shingles", "name_1", "name_2").agg(F.min("doc_id").alias("class_id")), "set-classes"
    )
    names = ["n_shingles", "name_1", "name_2"]
    first = signed.join(classes, [*names], "inner").filter("doc_id = class_id").dropDuplicates(["doc_id"])
    listed = first.select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("keys").alias("place", "key")).union(
        first.select("doc_id", F.col("n_shingles").alias("n"), F.lit(0), F.explode("pairs"))
    )
    central = F.min(F.struct("place", "n", "doc_id"))
    shared = stored(
        listed.groupBy("key").agg(F.count("*").alias("members"), F.min("n").alias("least"), central.alias("central")).filter("members > 1"),
        "shared-keys",
    )
    # A member that cannot link even with the list's smallest set is no candidate there.
    hopeful = (F.col("n") - F.col("place")) * (100 + percent) >= percent * (F.col("n") + F.greatest("least", F.ceil(F.col("n") * percent / 100)))
    lists = stored(listed.join(shared, "key").filter(hopeful), "inverted-lists")
    ends = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    star = lists.filter(
        (F.col("doc_id") != F.col("central.doc_id"))
        & _may_link(F.col("n"), F.col("place"), F.col("central.n"), F.col("central.place"), percent)
    )
    compared = stored(star.select(*ends("doc_id", "central.doc_id")).distinct(), "central-pairs")
    links = verified_links(docs, compared, words, percent)
    grouped = connected_components(links).withColumnRenamed("node", "doc_id")
    # Of two members in different components, one lies outside the component that holds the list's centre.
    labelled = stored(
        lists.join(grouped, "doc_id", "left").select("key", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("component"), F.col("central.doc_id").alias("centre")), "labelled-lists"
    )
    centres = grouped.select(F.col("doc_id").alias("centre"), F.col("component").alias("centre_component"))
    outside = labelled.join(centres, "centre", "left").filter(F.col("component") != F.coalesce("centre_component", "centre"))
    x, y = outside.alias("x"), labelled.alias("y")
    across = (
        x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & _may_link(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"), percent))
        .select(*ends("x.doc_id", "y.doc_id"))
        .distinct()
        .join(compared, ["a", "b"], "left_anti")
    )
    more = verified_links(docs, stored(across, "cross-pairs"), words, percent)
    final = connected_components(links.union(more))
    named = stored(
        classes.join(final, F.col("class_id") == F.col("node"), "left").select(*names, F.coalesce("component", "class_id").alias("component_id")),
        "class-components",
    )
    return signed.select("doc_id", *names).join(named, names, "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, key: str | None = None, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component, all columns unchanged but for ``key``: the smallest id, a null id last.

    ``key`` names a column that numbers the rows and goes; without one, the table is
    copied with a key.  Ids may be null or repeated.
    """
    rows, key = (docs, key) if key else keyed(docs)

    def copies() -> DataFrame:
        found = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), words, percent)
        # Rows alone in their component stay anyway.
        grouped = found.select(F.col("doc_id").alias("row"), "component_id").filter("component_id <> row")
        heads = grouped.select("component_id").distinct().select(F.col("component_id").alias("row"), "component_id")
        components = stored(grouped.union(heads), "row-components")
        ids = components.join(rows.select(F.col(key).alias("row"), "doc_id"), "row")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
        kept = ids.groupBy("component_id").agg(first).select("first.row")
        return components.select("row").join(kept, "row", "left_anti").withColumnRenamed("row", key)

    return without_rows(rows, distilled(copies, "near-copies"), key)

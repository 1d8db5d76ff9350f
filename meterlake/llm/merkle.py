"""A Merkle manifest of a document table: one digest for all of it, and a proof for every row.

The rows of each language are the leaves of a binary hash tree, in the order of their
ids; the languages' roots are the leaves of a last tree.  Every two consecutive nodes
become the hash of their digests, until one node is left.

The trees are kept as records from a node's digest to the nodes ``DEPTH`` levels below
it, so billions of rows need four or five tables.  Proofs are found from the root
down: the digits of a leaf's rank select a child in each record, the siblings of the
path are collected on the way, and the path is reversed at the end.  Leaves that share
the upper part of their path descend it together, as one row.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.llm.ranks import ranked
from meterlake.llm.store import stored

#: Levels of the tree in one record.
DEPTH = 8
SPAN = 2**DEPTH
STEP = T.StructType().add("left", "string").add("right", "string")
_STEPS = pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))


def record_digest(*columns: Column) -> Column:
    """SHA-256 of the fields, each as its number of UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _levels(nodes: list[str], alone: bool) -> list[list[str]]:
    """The nodes and all levels above them in their record; a tree's only record ends with its root."""
    levels = [nodes]
    while len(levels) <= DEPTH and not (alone and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


@F.arrow_udf(T.StringType())
def _top(children: pa.Array, alone: pa.Array) -> pa.Array:
    return pa.array([_levels(c, a)[-1][0] for c, a in zip(children.to_pylist(), alone.to_pylist(), strict=True)], pa.string())


@F.arrow_udf(T.ArrayType(T.ArrayType(STEP)))
def _steps(children: pa.Array, alone: pa.Array) -> pa.Array:
    """For every child, its siblings from the record's top down."""
    found = []
    for nodes, only in zip(children.to_pylist(), alone.to_pylist(), strict=True):
        levels = _levels(nodes, only)
        paths = []
        for place in range(len(nodes)):
            path = []
            for level in levels[:-1]:
                sibling = level[place ^ 1] if place ^ 1 < len(level) else None
                path.append({"left": sibling, "right": None} if place & 1 else {"left": None, "right": sibling})
                place >>= 1
            paths.append(path[::-1])
        found.append(paths)
    return pa.array(found, _STEPS)


@dataclass(frozen=True)
class Manifest:
    """``root`` has one row with the root's digest (none for an empty table).

    ``rows`` holds the leaf records with the rows themselves, ``trees`` the records
    above them and ``top`` those over the languages, both from the lowest level up.
    """

    root: DataFrame
    rows: DataFrame
    trees: list[DataFrame]
    top: list[DataFrame]


def _records(nodes: DataFrame) -> DataFrame:
    """Records over nodes (tree, rank, n, digest), where n is the number of the tree's nodes on this level."""
    members = F.array_sort(F.collect_list(F.struct("rank", *[c for c in nodes.columns if c not in ("tree", "rank", "n")])))
    return (
        nodes.withColumn("block", F.floor(F.col("rank") / SPAN))
        .groupBy("tree", "block", "n")
        .agg(members.alias("members"))
        .withColumn("alone", F.col("n") <= SPAN)
        .withColumn("top", _top(F.col("members.digest"), "alone"))
        .select("tree", F.col("block").alias("rank"), F.ceil(F.col("n") / SPAN).alias("n"), F.col("top").alias("digest"), "alone", "members")
    )


def _grow(records: DataFrame) -> list[DataFrame]:
    """The given records and all levels above them, up to one node for each tree."""
    levels = [stored(records, "manifest-records")]
    while levels[-1].filter("n > 1").limit(1).count():
        levels.append(stored(_records(levels[-1].select("tree", "rank", "n", "digest")), "manifest-records"))
    return levels


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``: lang, doc_id, digest and any further columns, which are carried along.

    Trees are ordered by lang, bytewise, null first; leaves by doc_id, null first,
    then by digest, so repeated rows are leaves of their own.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("digest")]
    trees = _grow(_records(ranked(leaves, "lang", order)))
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("rank"), F.count("*").over(Window.partitionBy()).alias("n"), "digest")
    top = _grow(_records(subroots))
    return Manifest(top[-1].select(F.col("digest").alias("root")), trees[0], trees[1:], top)


def _descend(paths: DataFrame, records: DataFrame) -> DataFrame:
    """Paths to the nodes one record below; equal digests have equal records, so one of each is enough."""
    found = records.select("digest", F.col("members.digest").alias("children"), "alone").dropDuplicates(["digest"])
    kept = [c for c in paths.columns if c not in ("digest", "rank", "path")]
    return (
        paths.join(found, "digest")
        .select(*kept, "rank", "path", F.posexplode(F.arrays_zip("children", _steps("children", "alone").alias("steps"))).alias("digit", "child"))
        .select(*kept, (F.col("rank") * SPAN + F.col("digit")).alias("rank"), F.col("child.children").alias("digest"), F.concat("path", "child.steps").alias("path"))
    )


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every row with its proof: the carried columns, digest, subroot, root and siblings.

    ``siblings`` goes from the leaf up to the root; a step has the digest to its left or
    right, or neither where a node is hashed alone.
    """
    paths = manifest.root.select("root", F.col("root").alias("digest"), F.lit(0).cast("long").alias("rank"), F.array().cast(T.ArrayType(STEP)).alias("path"))
    for records in reversed(manifest.top):
        paths = _descend(paths, records)
    paths = paths.select("root", F.col("rank").alias("tree"), F.col("digest").alias("subroot"), "digest", F.lit(0).cast("long").alias("rank"), "path")
    for records in reversed(manifest.trees):
        paths = _descend(paths, records)
    paths = stored(paths, "manifest-paths")
    rows = manifest.rows.withColumnRenamed("digest", "block_digest")
    return (
        rows.join(paths.drop("digest"), ["tree", "rank"])
        .withColumn("steps", _steps(F.col("members.digest"), "alone"))
        .select("root", "subroot", "path", F.inline(F.arrays_zip("members", "steps")))
        .select("members.*", "subroot", "root", F.reverse(F.concat("path", "steps")).alias("siblings"))
        .drop("rank")
    )


def folded_root(digest: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    none = F.lit("")
    return F.aggregate(siblings, digest, lambda node, at: F.sha2(F.concat(F.coalesce(at["left"], none), node, F.coalesce(at["right"], none)), 256))

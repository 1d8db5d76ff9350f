"""The manifest on small tables with repeated and null keys."""

import hashlib

import pytest
from pyspark.sql import functions as F

from meterlake.llm.merkle import build_manifest, folded_root, prove_rows, record_digest

ROWS = "lang string, doc_id long, text string, rank long, tree string"


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [hashlib.sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    return nodes[0]


def manifest(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], ROWS)
    return build_manifest(docs.select("lang", "doc_id", record_digest(F.col("doc_id"), F.col("text")).alias("digest"), "text"))


@pytest.mark.parametrize("n", [1, 2, 3, 256, 257, 700])
def test_every_row_leads_to_the_root(spark, n):
    rows = [("xx", i, f"té {i}") for i in range(n)] + [(None, 1, None), (None, 1, None), (None, None, "a"), ("é", 5, "")]
    digests = {}
    for lang, doc_id, text in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)]
        digests.setdefault(lang, []).append((doc_id is not None, doc_id or 0, hashlib.sha256("".join(fields).encode()).hexdigest()))
    want = root_of([root_of([d for *_, d in sorted(digests[lang])]) for lang in (None, "xx", "é")])
    found = prove_rows(manifest(spark, rows)).select("text", "root", folded_root(F.col("digest"), F.col("siblings")).alias("folded")).collect()
    assert sorted(str(r.text) for r in found) == sorted(str(text) for *_, text in rows)
    assert {(r.root, r.folded) for r in found} == {(want, want)}


def test_empty_table(spark):
    empty = manifest(spark, [])
    assert empty.root.collect() == [] and prove_rows(empty).collect() == []

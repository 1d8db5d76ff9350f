"""A passage that stands in very many documents is removed from all but one, without filling one bucket."""

import random

import numpy as np
import pandas as pd

from meterlake.llm import suffix_dedup


def texts_with_passage(n):
    """Made-up texts of random letters; every third holds the same passage, some twice."""
    draw = random.Random(5)
    word = lambda size: "".join(draw.choice("abcdefghij ") for _ in range(size))
    passage = word(150)
    return [word(200) + (passage + word(9) + passage * (i % 4 == 0) if i % 3 == 0 else "") + word(100) for i in range(n)]


def brute_force(texts):
    """Each text, in order of its id, without the bytes of strings that an earlier one holds."""
    seen, kept = set(), []
    for text in texts:
        starts = range(len(text) - suffix_dedup.MATCH_BYTES + 1)
        strings = [text[i : i + suffix_dedup.MATCH_BYTES] for i in starts]
        gone = {i + k for i in starts if strings[i] in seen for k in range(suffix_dedup.MATCH_BYTES)}
        kept.append("".join(c for i, c in enumerate(text) if i not in gone))
        seen.update(strings)
    return kept


def test_same_bytes_as_brute_force(spark):
    texts = texts_with_passage(900)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.remove_repeats(docs, bucket_bytes=2000).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_a_batch_sends_a_common_passage_once():
    texts = texts_with_passage(3000)
    batch = pd.DataFrame({"id": np.arange(len(texts)), "text": [t.encode() for t in texts]})
    sent = pd.concat(suffix_dedup._send(iter([batch]), 200))
    sent = sent[sent["suffixes"] > 0]
    largest = sent.loc[sent["bucket"] == sent.groupby("bucket")["suffixes"].sum().idxmax(), "packed"]
    keys, documents = suffix_dedup.suffix_keys(list(largest))
    # Only strings that cross the passage's border, which differ, are left of other documents.
    assert pd.DataFrame({"key": keys, "document": documents}).groupby("key")["document"].nunique().max() == 1

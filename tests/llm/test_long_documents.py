"""Very long documents and items without id in the search for benchmark passages; texts are made up."""

import random
import time

from meterlake.llm.contamination import find_contamination


def test_a_document_made_of_benchmark_items(spark):
    rng = random.Random(1)
    items = [" ".join(f"w{rng.randrange(5000)}" for _ in range(30)) for _ in range(200)]
    long = " ".join(rng.choice(items) for _ in range(10_000))
    docs = spark.createDataFrame([(1, long), (2, "clean words " * 50), (3, f"before {items[0]} after")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None if i == 0 else i, t) for i, t in enumerate(items)], "item_id long, text string")
    start = time.time()
    found = {r.doc_id: r for r in find_contamination(docs, benchmark).collect()}
    assert time.time() - start < 120
    assert found[1].n_words == found[1].n_hit == 300_000 and found[1].n_items == 199
    assert not found[2].contaminated
    # The item without id is found; only the list of ids leaves it out.
    assert (found[3].n_hit, found[3].n_items, found[3].contaminated) == (30, 0, True)

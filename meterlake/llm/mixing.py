"""Mix sources to target weights by a random order and prefix sums.

Every document gets a hash-random key.  Within a source the documents are put
in key order over many range buckets; bucket totals and running sums inside the
buckets give each document its place on the source's word axis, and the mix
takes exactly the source's budget of words from the start of that axis.  A
budget above the source's size repeats whole epochs first.

A bucket holds about the square root of its source's documents, so neither a
task nor the table of bucket totals grows with the largest source alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.store import distilled, keyed, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source: source, source_size, n_docs, target.

    Sources in code-point order, null last, take the weights in turn.  The
    targets share the total size by weight; a target stops at ``max_epochs``
    times its source's size and the excess is shared again by weight.  That
    fixed point is one level per unit of weight, the largest of the levels met
    when the sources are capped in order of their cap per weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turns = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("weight", F.element_at(turns, ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "n_docs", "target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17
) -> DataFrame:
    """One row per document with the words that the mix takes from it.

    Reads ``doc_id``, ``source`` and ``text``.  Returns doc_id, source, size
    (words), source_size, target and taken.  The taken words of a source add up
    to its target, rounded; the document at the cut gives a part of its words.

    Null and blank texts have size 0 and give nothing.  A null source is a
    source of its own.  Documents with equal keys are ordered by id and size; the
    same documents and seed always give the same mix.
    """
    return _mix(docs.select("doc_id", "source", "text", F.lit(0).alias("row")), weights, max_epochs, seed).select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _random_key(seed: int) -> Column:
    """A number from the id; without an id the text decides, so that such documents spread over the buckets too."""
    named = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    return named.bitwiseAND(F.lit(2**63 - 1))


def _mix(docs: DataFrame, weights: tuple[float, ...], max_epochs: int, seed: int) -> DataFrame:
    """``mix_sources`` with each document's place (key, doc_id, size, row) and its source's full epochs; ``row`` orders repeated rows."""
    sizes = stored(docs.select("doc_id", "source", _size().alias("size"), _random_key(seed).alias("key"), "row"), "document-sizes")
    targets = stored(source_targets(sizes, weights, max_epochs), "source-targets")
    budget = F.round("target").cast("long")
    keyed = (
        sizes.withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("bucket", F.floor(F.col("key") / F.lit(2.0**63) * F.ceil(F.sqrt("n_docs"))))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    )
    buckets = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        keyed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select(
            F.col("source").alias("start_source"),
            F.col("bucket").alias("start_bucket"),
            F.coalesce(F.sum("bucket_size").over(buckets), F.lit(0)).alias("bucket_start"),
        ),
        "bucket-starts",
    )
    order = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size", "row")
    earlier = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        keyed.withColumn("earlier", earlier)
        .join(starts, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("bucket") == F.col("start_bucket")))
        .withColumn(
            "taken",
            F.col("epochs") * F.col("size")
            + F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("bucket_start") - F.col("earlier"))),
        )
        .select("doc_id", "source", "size", "source_size", "target", "taken", "epochs", "key", "row")
    )


def mixed_documents(
    docs: DataFrame, key: str | None = None, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17
) -> DataFrame:
    """The mixed corpus: each taken document once per epoch, with the columns of ``docs`` but ``key``, and ``epoch`` (from 1).

    The document at a source's cut comes whole.  Documents without words are left out.
    ``key`` names a column that numbers the rows; without one, the table is copied with
    a key.  Ids may be null or repeated: each row counts for itself.

    Only each source's last place is passed on: whether a document comes before it is
    decided where the document lies, so texts are not moved.
    """
    rows, key = (docs, key) if key else keyed(docs)

    def last_places() -> DataFrame:
        mix = _mix(rows.select("doc_id", "source", "text", F.col(key).alias("row")), weights, max_epochs, seed)
        in_part = F.col("taken") > F.col("epochs") * F.col("size")
        place = F.when(in_part, F.struct("key", "doc_id", "size", "row"))
        return mix.groupBy(F.col("source").alias("of")).agg(F.max("epochs").cast("int").alias("epochs"), F.max(place).alias("last"))

    kept = [c for c in rows.columns if c not in (key, "epoch")]
    place = F.struct(_random_key(seed).alias("key"), "doc_id", _size().alias("size"), F.col(key).alias("row"))
    placed = rows.select(F.struct(*kept).alias("document"), F.col("source").alias("source"), place.alias("place"))
    times = F.col("epochs") + F.coalesce((F.col("place") <= F.col("last")).cast("int"), F.lit(0))
    return (
        placed.join(distilled(last_places, "source-cuts"), F.col("source").eqNullSafe(F.col("of")))
        .select("document", F.when(F.col("place.size") > 0, times).otherwise(0).alias("times"))
        .filter("times > 0")
        .select("document.*", F.explode(F.sequence(F.lit(1), "times")).alias("epoch"))
    )

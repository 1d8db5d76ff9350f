"""Benchmark passages in training documents, found through a positional inverted index.

The terms of the benchmark are counted over all documents.  Each window of
consecutive benchmark words is looked up by its two rarest terms only: for these
the index stores a posting (term, document, position) of every occurrence.
Postings shifted by the term's place in the benchmark item fall on one start
position where the document follows the item, so the intersection of the shifted
lists names the places to compare.  There the words themselves decide.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.store import distilled, keyed, stored, without_rows

WINDOW_WORDS = 10
ANCHORS = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Digits, ASCII letters and everything beyond ASCII make words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), "")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items with words: item (a key), item_id as string, item_words.  Items without words are left out."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("item_words"))
    items = items.filter("size(item_words) > 0").distinct()
    return items.withColumn("item", F.xxhash64("item_id", "item_words"))


def rarest_terms(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The places by which the windows of the items are looked up: item, place, term.

    Every window has its ``ANCHORS`` rarest places (all, if it is shorter) among them.
    """
    terms = stored(items.select(F.explode("item_words").alias("term")).distinct(), "benchmark-terms")
    counts = (
        docs.select(F.explode(words(F.col("text"))).alias("term")).join(terms, "term").groupBy("term").agg(F.count("*").alias("n"))
    )
    placed = (
        items.select("item", F.size("item_words").alias("n_words"), F.posexplode("item_words").alias("place", "term"))
        .join(counts, "term", "left")
        .fillna(0, ["n"])
        .withColumn("window", F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - (window - 1)), F.greatest(F.lit(0), F.least("place", F.col("n_words") - window)))))
    )
    rank = F.row_number().over(Window.partitionBy("item", "window").orderBy("n", "place"))
    return placed.withColumn("rank", rank).filter(F.col("rank") <= ANCHORS).select("item", "place", "term").distinct()


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of ``terms`` over ``docs``: term, doc_id, position (from 0)."""
    placed = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))
    return stored(placed.join(terms.select("term").distinct(), "term").select("term", "doc_id", "position"), "postings")


def phrase_places(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """Where documents may follow an item: doc_id, item, shift (position of the item's first word).

    The postings of an item's terms, moved back by the term's place in the item,
    meet on one shift where the document has at least two of them (one, for an
    item with a single lookup place) in the item's order and distance.
    """
    needed = anchors.groupBy("item").agg(F.least(F.lit(ANCHORS), F.count("*")).alias("needed"))
    return (
        index.join(anchors, "term")
        .groupBy("doc_id", "item", (F.col("position") - F.col("place")).alias("shift"))
        .agg(F.count("*").alias("met"))
        .join(needed, "item")
        .filter("met >= needed")
        .select("doc_id", "item", "shift")
    )


def proximity_matches(index: DataFrame, anchors: DataFrame, within: int = WINDOW_WORDS) -> DataFrame:
    """Pairs (doc_id, item) where two different lookup terms of the item stand at most ``within`` words apart, in any order."""
    line = Window.partitionBy("doc_id", "item").orderBy("position", "term")
    found = index.join(anchors.select("item", "term").distinct(), "term")
    near = (F.lag("term").over(line) != F.col("term")) & (F.col("position") - F.lag("position").over(line) <= within)
    return found.withColumn("near", near).filter("near").select("doc_id", "item").distinct()


def phrase_matches(docs: DataFrame, items: DataFrame, places: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Document words that lie in a full window of an item: doc_id, item_id, position."""
    skip, start = F.greatest(-F.col("shift"), F.lit(0)), F.greatest("shift", F.lit(0))
    lengths = items.select("item", F.size("item_words").alias("n_words"))
    place = F.struct("item", start.alias("start"), skip.alias("skip"), (F.col("n_words") - skip).alias("n"))
    by_document = stored(places.join(lengths, "item").groupBy("doc_id").agg(F.collect_list(place).alias("places")), "phrase-places")
    # A document's words are parted once, and each place takes only the few that stand beside its item.
    parts = F.flatten(
        F.transform(
            F.array(words(F.col("text"))),
            lambda said: F.transform(
                "places", lambda at: F.struct(at["item"].alias("item"), at["start"].alias("start"), at["skip"].alias("skip"), F.slice(said, at["start"] + 1, at["n"]).alias("said"))
            ),
        )
    )
    # The ids alone are narrow: the texts of all other documents go before any is moved.
    compared = (
        docs.select("doc_id", "text")
        .join(stored(by_document.select("doc_id"), "phrase-documents"), "doc_id", "left_semi")
        .join(by_document, "doc_id")
        .select("doc_id", F.inline_outer(parts))
        .join(items, "item")
        .withColumn("n", F.size("said"))
        .withColumn(
            "same",
            F.zip_with(
                "said",
                F.slice("item_words", F.col("skip") + 1, F.col("n")),
                lambda a, b: a == b,
            ),
        )
        .withColumn("length", F.least(F.lit(window), F.size("item_words")))
        .filter("n >= length")
    )
    full = F.filter(
        F.sequence(F.lit(0), F.col("n") - F.col("length")),
        lambda i: F.forall(F.slice("same", i + 1, F.col("length")), lambda hit: hit),
    )
    covered = F.array_distinct(F.flatten(F.transform(full, lambda i: F.sequence(i, i + F.col("length") - 1))))
    return compared.select("doc_id", "item_id", "start", F.explode(covered).alias("offset")).select(
        "doc_id", "item_id", (F.col("start") + F.col("offset")).alias("position")
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document stands in the benchmark.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``.  A window is ``window`` consecutive words of an item, or all
    words of a shorter one.  Returns doc_id, n_words, n_hit (words inside any
    occurrence of a window), n_items (items with such windows), items_sha256 (of
    the sorted ids, joined by commas) and contaminated.

    Null texts have no words; items without words match nothing, and items without
    id count as hit words only.  Rows
    that repeat a doc_id share their hits.  An empty benchmark leaves all
    documents clean.
    """
    items = stored(benchmark_items(benchmark), "benchmark-items")
    anchors = stored(rarest_terms(docs, items, window), "rarest-terms")
    places = phrase_places(postings(docs, anchors), anchors)
    hits = (
        phrase_matches(docs, items, places, window)
        .groupBy("doc_id", "position")
        .agg(F.collect_set("item_id").alias("ids"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("ids"))
    )
    none = F.array().cast("array<string>")
    return (
        docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
        .join(stored(hits, "phrase-hits"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(F.coalesce("ids", none)).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.coalesce("ids", none), ","), 256).alias("items_sha256"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str | None = None, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a full benchmark window, all columns unchanged but for ``key``.

    ``key`` names a column that numbers the rows and goes; without one, the table is
    copied with a key.  Ids may be null or repeated.
    """
    rows, key = (docs, key) if key else keyed(docs)

    def hit() -> DataFrame:
        found = find_contamination(rows.select(F.col(key).alias("doc_id"), "text"), benchmark, window)
        return found.filter("contaminated").select(F.col("doc_id").alias(key))

    return without_rows(rows, distilled(hit, "contaminated"), key)

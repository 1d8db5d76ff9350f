"""Exact deduplication with a heavy-hitter split.

Texts are equal when they agree after all white space is deleted.  A digest
table (one narrow row per document) is written first.  Misra-Gries counting
(Spark's ``freqItems``) names at most ``1 / heavy_share`` digests that may be
frequent; an exact count verifies them, and the verified winners are broadcast,
so that the documents of a huge group of copies are settled where they are read
and never meet in one task.  The remaining digests, each rarer than
``heavy_share``, are counted in a table of their own, which is joined back: no task
holds the rows of a group.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.store import distilled, keyed, stored, without_rows

HEAVY_SHARE = 0.001


def without_whitespace(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _first_choice() -> Column:
    """Orders the rows of a group: most code points first, then the smallest id, a null id last."""
    return F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("doc_id"))


def exact_duplicates(docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per row of ``docs`` with its group of equal texts.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    keep_id (the longest original text of the group, then the smallest id),
    group_size, kept and text_sha256 (of the text without white space).

    Null and blank texts are equal to the empty text.  Rows that repeat an id
    and a text count in ``group_size`` and share one ``kept``.  A null id stays
    only if no other row of its group is as long.  An empty table gives an
    empty result.
    """
    digests = stored(
        docs.select(
            "doc_id",
            F.sha2(without_whitespace(F.col("text")), 256).alias("text_sha256"),
            F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        ),
        "digests",
    )
    candidates = digests.stat.freqItems(["text_sha256"], heavy_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    rows = digests.agg(F.count("*").alias("n_rows"))
    winners = stored(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), F.min(_first_choice()).alias("first"))
        .join(F.broadcast(rows), F.col("group_size") >= F.col("n_rows") * heavy_share)
        .select("text_sha256", "group_size", F.col("first.doc_id").alias("keep_id")),
        "frequent-digests",
    )
    # At most 1 / heavy_share rows, whatever the size of the corpus.
    heavy = digests.join(F.broadcast(winners), "text_sha256")
    others = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    groups = others.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.min(_first_choice())["doc_id"].alias("keep_id"))
    rest = others.join(stored(groups, "rare-digests"), "text_sha256")
    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    ]
    return heavy.select(columns).unionByName(rest.select(columns))


def drop_exact_duplicates(docs: DataFrame, key: str | None = None, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged but for ``key``.

    ``key`` names a column that numbers the rows and goes; without one, the table is
    copied with a key.  Ids may be null or repeated.
    """
    rows, key = (docs, key) if key else keyed(docs)
    # Ordered like the ids, a null id last, and different for every row.
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("row")).alias("doc_id")

    def copies() -> DataFrame:
        return exact_duplicates(rows.select(name, "text"), heavy_share).filter(~F.col("kept")).select(F.col("doc_id.row").alias(key))

    return without_rows(rows, distilled(copies, "copies"), key)

"""The corpus jobs with their production parameters: each takes a session and the folder of the corpus tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import contamination, exact_dedup, html_text, mixing, pseudo_likelihood, quality, set_join, suffix_dedup, url_trust, warc

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by rule, else by the link trust of its host."""
    return url_trust.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by their checksum, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model of the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document is predicted, word by word, from its own context."""
    return pseudo_likelihood.pseudo_likelihood(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    return contamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by four-word shingles at a similarity of 0.85."""
    return set_join.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=85)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes from each document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages of earlier documents."""
    cut = suffix_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed archives, read them back and list their records."""
    records = warc.read_archives(warc.write_archives(_table(spark, data_dir, "pages")), payloads=False)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document and the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))

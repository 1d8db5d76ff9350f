"""The corpus pipeline: documents in, a mixed training corpus out.

Each stage reads what the one before kept, as a table of Parquet files: rows are told
apart by their place there, whatever their ids.  ``run`` writes every stage's result as
Parquet to the shared folder and reads it back, so a lost executor costs a re-read.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import contamination, exact_dedup, mixing, quality, set_join
from meterlake.llm.store import numbered_table, stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels, accepts."""
    return quality.keep_quality(docs, quality.fit_quality(docs, _table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(*numbered_table(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8."""
    return set_join.drop_near_duplicates(*numbered_table(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    rows, key = numbered_table(docs)
    return contamination.drop_contaminated(rows, _table(spark, data_dir, "benchmark"), key)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed to their target weights, a row for each epoch of a document."""
    return mixing.mixed_documents(*numbered_table(docs))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = _table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

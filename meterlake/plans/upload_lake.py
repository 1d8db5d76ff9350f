"""A lake that grows by upload files: bronze, silver and gold follow new files only.

Each run takes in the files that the lake lacks as one batch.  Its rows are added to
bronze and to silver's months as partitions of their own, and its addable measures to
the gold base.  Then a record of the batch and its files is written: only recorded
batches are ever read.  A run that breaks off before leaves parts that nobody reads,
and the next run takes its files again, so nothing is lost or doubled.

The gold tables follow from the small gold base.  They are written to a new folder each
time and the catalog is pointed to it when they are whole, so readers never see a
half-written table.  Older folders stay; their owner may delete them.
"""

from __future__ import annotations

import posixpath
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import base, cleaning
from meterlake.plans.concurrent import raise_first, run_all
from meterlake.plans.lake import Lake
from meterlake.plans.medallion import BRONZE, GOLD, SILVER, gold_frames
from meterlake.schema import READING_SCHEMA
from meterlake.sources import catalog, csv_uploads, sinks

LEDGER_SCHEMA = "file_name string, batch string"
#: Partitions of each layer beside the batch.
MONTHS = {BRONZE: (), SILVER: ("year", "month"), GOLD: ()}


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _ledger_path(lake: Lake) -> str:
    return lake.path(BRONZE, "upload_ledger")


def ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """The files taken in, each with its batch."""
    path = _ledger_path(lake)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if _exists(spark, path) else _empty(spark, LEDGER_SCHEMA)


def _layer_rows(spark: SparkSession, layer: str) -> DataFrame:
    """An empty frame with the layer's columns."""
    rows = _empty(spark, READING_SCHEMA)
    return rows if layer == BRONZE else cleaning.silver_clean(rows) if layer == SILVER else base.gold_base(cleaning.silver_clean(rows))


def read_layer(spark: SparkSession, lake: Lake, layer: str) -> DataFrame:
    """All recorded batches of bronze, silver or the gold base."""
    rows = _layer_rows(spark, layer).withColumn("batch", F.lit(""))
    path = lake.path(layer, "uploads")
    if not _exists(spark, path):
        return rows.drop("batch")
    batches = ledger(spark, lake).select("batch").distinct()
    return spark.read.schema(rows.schema).parquet(path).join(F.broadcast(batches), "batch", "left_semi").drop("batch")


def _add(rows: DataFrame, lake: Lake, layer: str, batch: str) -> None:
    by = (*MONTHS[layer], "batch")
    writer = rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(lake.path(layer, "uploads"))


def _batch(spark: SparkSession, lake: Lake, layer: str, batch: str) -> DataFrame:
    schema = _layer_rows(spark, layer).withColumn("batch", F.lit("")).schema
    return spark.read.schema(schema).parquet(lake.path(layer, "uploads")).where(F.col("batch") == batch).drop("batch")


def publish_gold_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The monthly, daily and hourly gold tables from the gold base, written anew and then put in place of the old ones."""
    frames = gold_frames(read_layer(spark, lake, GOLD))
    version = uuid.uuid4().hex[:12]
    paths = {table: posixpath.join(lake.path(GOLD, table), version) for table in frames}
    raise_first(run_all({table: partial(sinks.parquet_sink, df, paths[table]) for table, df in frames.items()}))
    catalog.create_databases(spark, [lake.database(GOLD)], lake.root)
    for table, df in frames.items():
        catalog.register_table(spark, lake.table(GOLD, table), paths[table], df)
    # Written last: the gold tables show all batches recorded so far.
    sinks.parquet_sink(ledger(spark, lake).select("batch").distinct().coalesce(1), posixpath.join(lake.path(GOLD, "published"), version))
    return {table: spark.table(lake.table(GOLD, table)) for table in frames}


def _is_published(spark: SparkSession, lake: Lake) -> bool:
    path = lake.path(GOLD, "published")
    if not _exists(spark, path):
        return False
    shown = spark.read.schema("batch string").option("recursiveFileLookup", "true").parquet(path)
    return ledger(spark, lake).join(shown, "batch", "left_anti").isEmpty()


def refresh_from_uploads(spark: SparkSession, uploads: DataFrame, lake: Lake) -> DataFrame:
    """Takes in the upload files that the lake lacks; returns the monthly gold table.

    The result does not depend on how files were spread over runs.  Without new files no
    table changes.  One run at a time may write to a lake.
    """
    taken = ledger(spark, lake).select("file_name")
    new = uploads.join(taken, "file_name", "left_anti")
    files = new.select("file_name").distinct()
    if not files.isEmpty():
        batch = uuid.uuid4().hex[:12]
        _add(csv_uploads.csv_scan_typed(new), lake, BRONZE, batch)
        _add(cleaning.silver_clean(_batch(spark, lake, BRONZE, batch)), lake, SILVER, batch)
        _add(base.gold_base(_batch(spark, lake, SILVER, batch)), lake, GOLD, batch)
        # One file, which appears whole or not at all.
        files.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").parquet(_ledger_path(lake))
    if not _is_published(spark, lake):
        publish_gold_tables(spark, lake)
    return spark.table(lake.table(GOLD, "monthly_consumption"))


def republish_layer(spark: SparkSession, lake: Lake, layer: str) -> None:
    """Makes silver anew from bronze, or the gold base and tables from silver, batch by batch."""
    below = {SILVER: BRONZE, GOLD: SILVER}[layer]
    make = cleaning.silver_clean if layer == SILVER else base.gold_base
    for (batch,) in ledger(spark, lake).select("batch").distinct().collect():
        _add(make(_batch(spark, lake, below, batch)), lake, layer, batch)
    if layer == GOLD:
        publish_gold_tables(spark, lake)

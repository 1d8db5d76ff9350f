"""Stream of CSV upload files into the bronze table, each file exactly once.

Files land as CSV text under a landing root and are scanned line by line in
splits, so a large file is spread over many tasks.  Each micro-batch holds
whole files: its lines are numbered, parsed exactly as the batch bronze ingest
parses them, and written to the batch's own folder, replacing it, so a
replayed batch rewrites the same rows.  The file source records finished files
in the checkpoint, so a restart skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.schema import READING_COLUMNS
from meterlake.sources import sinks
from meterlake.sources.csv_uploads import csv_scan_typed, number_lines, raw_lines
from meterlake.streaming.upsert import read_table


def upload_files_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of CSV files as they land: (file_name relative to the root, split start, line)."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return raw_lines(reader.text(landing_root), landing_root)


def staged_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """The same lines of files that ``sinks.text_files_sink`` stages in folders named after them."""
    staged = spark.readStream.schema("value string, file_name string").text(root)
    return staged.select("file_name", F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line"))


def start_bronze_stream(
    lines: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parses each micro-batch of upload lines into bronze rows (with their file name)."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        bronze = csv_scan_typed(number_lines(batch), with_file_name=True)
        sinks.parquet_sink(bronze, f"{bronze_path.rstrip('/')}/batch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze rows of every ingested file with their file name (empty before the first file)."""
    empty = csv_scan_typed(spark.createDataFrame([], "file_name string, line_no bigint, line string"), with_file_name=True)
    table = read_table(empty, bronze_path)
    return (empty if table is None else table).select(*READING_COLUMNS, "file_name")

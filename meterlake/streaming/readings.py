"""Streams over landed readings: continuous silver, the daily gold table and meter state.

The source is any streaming DataFrame with the landed reading columns, for
example ``spark.readStream.schema(LANDED_SCHEMA).parquet(landing)``.  No
watermark is set: late readings are kept however late, and the daily state is
bounded by regions times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators import cleaning, gold
from meterlake.schema import LANDED_COLUMNS, LANDED_SCHEMA
from meterlake.streaming.upsert import read_table, upsert_partitions


def landed_readings_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of Parquet reading files as they land under ``landing``."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_silver_stream(
    stream: DataFrame, silver_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Cleans readings as they land and appends them to silver, partitioned by year and month.

    The file sink commits each micro-batch in its metadata log together with
    the source offsets in ``checkpoint``: after a restart, a batch is either
    fully visible or redone, never duplicated.
    """
    silver = cleaning.silver_clean(stream)
    writer = (
        silver.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month")
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(silver_path)


def start_daily_stream(
    stream: DataFrame, daily_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintains the daily gold table per region and date from the reading stream.

    A stateful aggregation emits the full values of each (region, date) changed
    by a micro-batch; those rows are upserted into the daily table, which is
    partitioned by month so a batch rewrites only the months it touched.
    Late readings revise their day whenever they arrive.
    """
    daily = gold.daily_consumption(cleaning.silver_clean(stream))

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("month", F.date_format("date", "yyyy-MM"))
        upsert_partitions(changed, daily_path, ["region", "date"], "month")

    writer = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    return _trigger(writer, available_now).start()


def _read_or_empty(path: str, empty: DataFrame) -> DataFrame:
    """The table at ``path``, or ``empty`` when no batch has written it yet."""
    table = read_table(empty, path, schema=empty.schema)
    return empty if table is None else table


def _no_readings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LANDED_SCHEMA)


def read_daily_table(spark: SparkSession, daily_path: str) -> DataFrame:
    """The daily table as maintained by ``start_daily_stream``, without its partition column."""
    empty = gold.daily_consumption(cleaning.silver_clean(_no_readings(spark)))
    return _read_or_empty(daily_path, empty).select(*empty.columns)


STATE_BUCKETS = 64


def start_meter_state_stream(
    stream: DataFrame, state_path: str, checkpoint: str, available_now: bool = True, buckets: int = STATE_BUCKETS
) -> StreamingQuery:
    """Keeps each meter's most recent reading, upserted by meter from the stream.

    The newest reading is the greatest timestamp, then the latest arrival, then
    the largest row; a late row with an older timestamp never replaces a newer
    one.  The state table is bucketed by a hash of the meter id so a batch
    rewrites only the buckets it touched.
    """
    cols = LANDED_COLUMNS
    keyed = stream.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
    row = F.struct(*[F.col(c) for c in cols])
    latest = keyed.groupBy("meter_id").agg(
        F.max_by(row, F.struct(F.col("timestamp"), F.col("received_at"), row)).alias("_row")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*[F.col(f"_row.{c}").alias(c) for c in cols]).withColumn(
            "bucket", F.pmod(F.xxhash64("meter_id"), F.lit(buckets)).cast("int")
        )
        upsert_partitions(changed, state_path, ["meter_id"], "bucket")

    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    return _trigger(writer, available_now).start()


def read_meter_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Each meter's newest reading as kept by ``start_meter_state_stream``."""
    return _read_or_empty(state_path, _no_readings(spark)).select(*LANDED_COLUMNS)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver as committed by ``start_silver_stream``: the 18 columns, calendar keys, year, month."""
    empty = cleaning.silver_clean(_no_readings(spark))
    return _read_or_empty(silver_path, empty).select(*empty.columns)

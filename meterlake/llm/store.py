"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation, and Spark plans later joins from the table's real size.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.plans.lake import fresh_run_dir

#: Folders written since the innermost ``distilled`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = fresh_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    if _written.get() is not None:
        _written.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distilled(compute: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The stored result of ``compute``; all tables that it stored on the way are deleted.

    Shuffle files go when Java's garbage collector finds their plans unused, so it is called once.
    """
    outer = _written.set([])
    try:
        result = compute()
        made = _written.get()
    finally:
        _written.reset(outer)
    spark = result.sparkSession
    final = stored(result, purpose)
    del result
    jvm = spark.sparkContext._jvm
    for folder in made:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    jvm.System.gc()
    return final


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and that column's name; written, so that every later read finds the same numbers."""
    key = _free_name(docs, "_row")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


def numbered_table(table: DataFrame) -> tuple[DataFrame, str]:
    """The same for a table just as it is read from Parquet files: rows are named by file and place, and nothing is copied.

    Files get numbers through a broadcast table of 16 bytes for each, a part of the file list that Spark's driver holds anyway.
    """
    key, file, place = (_free_name(table, name) for name in ("_row", "_file", "_place"))
    hashed = F.xxhash64("_metadata.file_path").alias(file)
    files = stored(
        table.select(hashed).distinct().select(file, F.row_number().over(Window.orderBy(file)).cast("long").alias("_number")), "table-files"
    ).withColumnRenamed("_number", key)
    return (
        table.select("*", hashed, F.col("_metadata.row_index").alias(place))
        .join(F.broadcast(files), file)
        .select(*table.columns, (F.shiftleft(key, 40) + F.col(place)).alias(key))
    ), key


def without_rows(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` whose key is not in ``dropped``, without their key."""
    return rows.join(dropped, key, "left_anti").drop(key)

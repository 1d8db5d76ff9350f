"""Keyed upserts of micro-batch results into a partitioned Parquet table.

A micro-batch carries the full current values of the keys it changed.  The
partitions those keys live in are read, the changed keys replaced, and only
those partitions are rewritten (dynamic partition overwrite).  Replaying a
batch rewrites the same values, so a retried batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.tables import is_missing_path_error


def read_table(df_for_session: DataFrame, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path`` (with ``schema`` if given), or None when it does not exist."""
    reader = df_for_session.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if is_missing_path_error(err):
            return None
        raise


def upsert_partitions(changed: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Replaces the rows of ``changed``'s keys in the table at ``path``.

    ``changed`` must carry ``partition_col``; the partitions it touches are a
    small list (months or hash buckets) used to prune the read.  ``changed`` is
    kept for the duration of the call only; the merged rows are checkpointed
    because they are written over the files they were read from.  They are
    brought together by partition first: each partition gets one file, not one
    from every task, which the next upsert would have to read again.
    """
    changed = changed.persist()
    try:
        touched = [r[0] for r in changed.select(partition_col).distinct().collect()]
        if not touched:
            return
        current = read_table(changed, path)
        if current is None:
            merged = changed.repartition(partition_col)
        else:
            kept = current.where(F.col(partition_col).isin(touched)).join(
                changed.select(*keys), keys, "left_anti"
            )
            # Cut the dependency on the files about to be overwritten.
            merged = kept.unionByName(changed).repartition(partition_col).checkpoint(eager=True)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    finally:
        changed.unpersist()

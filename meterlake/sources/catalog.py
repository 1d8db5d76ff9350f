"""Catalog namespaces, external tables over lake locations, partition sync and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    """Backtick-quotes each part of a dotted identifier."""
    return ".".join(f"`{p}`" for p in name.split("."))


def create_databases(spark: SparkSession, names: list[str], location_root: str | None = None) -> DataFrame:
    """Idempotently creates the namespaces and returns the catalog's namespace list."""
    for name in names:
        loc = f" LOCATION '{location_root.rstrip('/')}/{name}.db'" if location_root else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{loc}")
    return spark.sql("SHOW DATABASES")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    df: DataFrame,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Declares (or re-declares) an external Parquet table over ``path``.

    Column types are taken from ``df``'s schema, so counts written as 64-bit
    integers are declared ``bigint``.  Partition columns go last, as stored.
    """
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    parts = [f for name_ in partition_by for f in df.schema.fields if f.name == name_]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields + parts)
    part_clause = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(
        f"CREATE TABLE {quote(name)} ({cols}) USING PARQUET{part_clause} LOCATION '{path}'"
    )


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Adds new partition directories to the catalog and drops vanished ones."""
    spark.sql(f"MSCK REPAIR TABLE {quote(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Creates or replaces a persistent view from SQL text."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {query}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)

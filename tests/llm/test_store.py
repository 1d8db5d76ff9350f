"""Row keys of tables read from files, and the tables that a stage leaves behind."""

import os

from pyspark.sql import functions as F

from meterlake.llm import exact_dedup, mixing
from meterlake.llm.store import distilled, numbered_table, stored


def test_rows_of_a_table_keep_their_number_whatever_is_read(spark, scratch):
    # Column names that the keys would take, and equal rows.
    rows = spark.range(0, 2000, 1, 7).selectExpr("NULL AS doc_id", "id % 3 AS _row", "'a b' AS text", "'s' AS source", "id AS _file", "1 AS epoch")
    rows.write.parquet(f"{scratch}/table")
    table, key = numbered_table(spark.read.parquet(f"{scratch}/table"))
    numbers = {r[key]: r["_file"] for r in table.collect()}
    assert len(numbers) == 2000 and table.columns == [*rows.columns, key]
    assert {r[key]: r["_file"] for r in table.where(F.col("_file") > 1500).select(key, "_file").collect()} == {k: v for k, v in numbers.items() if v > 1500}
    kept = exact_dedup.drop_exact_duplicates(table, key)
    assert kept.columns == rows.columns and kept.count() == 1
    assert mixing.mixed_documents(table, key).count() == 2000


def test_only_the_result_stays(spark):
    paths = []

    def compute():
        first = stored(spark.range(10), "first")
        paths.extend(first.inputFiles())
        return first.where("id > 6")

    left = distilled(compute, "left")
    assert left.count() == 3
    assert paths and not any(os.path.exists(p.removeprefix("file://")) for p in paths)

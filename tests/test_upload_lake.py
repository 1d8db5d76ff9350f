"""The upload lake: any split of the files over runs, with broken runs between, gives the same tables."""

import os

import pytest

from meterlake import jobs
from meterlake.plans import upload_lake
from meterlake.plans.lake import Lake
from meterlake.plans.medallion import BRONZE, GOLD, SILVER
from meterlake.sources import csv_uploads, tables
from meterlake.operators import cleaning, gold
from tests.support import assert_same_rows


def months(root):
    """Every data file of silver with its time of change."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(os.path.join(root, SILVER)) for f in files if f.endswith(".parquet")}


def test_files_over_several_runs_with_one_broken_off(spark, sf0001, scratch, monkeypatch):
    uploads = tables.read_uploads(spark, sf0001)
    want = [tuple(r) for r in gold.monthly_consumption(cleaning.silver_clean(csv_uploads.csv_scan_typed(uploads))).collect()]
    lake = Lake(scratch, "upload_lake_test")
    names = sorted(r[0] for r in uploads.select("file_name").distinct().collect())
    some = uploads.where(uploads.file_name.isin(names[: len(names) // 2]))
    upload_lake.refresh_from_uploads(spark, some, lake)
    before = months(scratch)

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(upload_lake.base, "gold_base", fail)
        with pytest.raises(RuntimeError):
            upload_lake.refresh_from_uploads(spark, uploads, lake)
    with monkeypatch.context() as broken:
        broken.setattr(upload_lake, "publish_gold_tables", fail)
        with pytest.raises(RuntimeError):
            upload_lake.refresh_from_uploads(spark, uploads, lake)
    found = upload_lake.refresh_from_uploads(spark, uploads, lake)
    assert_same_rows([tuple(r) for r in found.collect()], want)
    after = months(scratch)
    assert before.items() <= after.items()

    upload_lake.refresh_from_uploads(spark, uploads, lake)
    assert months(scratch) == after
    assert upload_lake.read_layer(spark, lake, BRONZE).count() == csv_uploads.csv_scan_typed(uploads).count()

    for layer in (SILVER, GOLD):
        upload_lake.republish_layer(spark, lake, layer)
    assert_same_rows([tuple(r) for r in spark.table(lake.table(GOLD, "monthly_consumption")).collect()], want)


def test_no_uploads_at_all(spark, sf0001, scratch):
    none = tables.read_uploads(spark, sf0001).limit(0)
    assert upload_lake.refresh_from_uploads(spark, none, Lake(scratch, "upload_lake_empty")).collect() == []

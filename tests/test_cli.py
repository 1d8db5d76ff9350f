"""The command line runs jobs and a full refresh from CSV files on disk."""

import os

import pytest

from meterlake.__main__ import job_names, main
from meterlake.schema import CSV_HEADER


def test_lists_jobs():
    names = job_names()
    assert "regional_performance" in names and "full_refresh" in names


def test_run_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "perf")
    assert main(["run", "peak_hours", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 24


def test_refresh_from_csv_files(spark, scratch):
    root = os.path.join(scratch, "uploads")
    os.makedirs(root)
    # A made-up upload file for the test.
    with open(os.path.join(root, "r1.csv"), "w", encoding="utf-8") as fh:
        fh.write(CSV_HEADER + "\n")
        fh.write("2025-01-01 00:00:00,M1,Aceh,220,1,1.5,0.9,False,30,80,0,clear,3,100,urban,5,services,3\n")
        fh.write("2025-01-01 01:00:00,M1,Aceh,220,1,-1,0.9,False,30,80,0,clear,3,100,urban,5,services,3\n")
    lake = os.path.join(scratch, "lake")
    assert main(["refresh", "--uploads", root, "--lake", lake, "--prefix", "cli_test"]) == 0
    assert spark.table("cli_test_bronze.raw_data").count() == 2
    assert spark.table("cli_test_silver.cleaned_data").count() == 1
    assert spark.table("cli_test_gold.regional_performance").count() == 1


def test_publishing_again_replaces_the_lake_table(spark, sf0001, scratch):
    lake = os.path.join(scratch, "lake")
    command = ["run", "silver_clean", "--data", sf0001, "--lake", lake, "--prefix", "cli_again"]
    assert main(command) == 0
    first = spark.table("cli_again_silver.cleaned_data").count()
    assert main(command) == 0
    assert spark.table("cli_again_silver.cleaned_data").count() == first > 0
    with pytest.raises(SystemExit):
        main(["run", "peak_hours", "--data", sf0001, "--lake", lake])

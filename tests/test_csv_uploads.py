"""CSV upload parsing and audits against a plain-Python reading of the same lines."""

import csv
import datetime as dt
import math
import os
import re

import pytest

from meterlake.operators import quality
from meterlake.schema import CSV_HEADER, READING_FIELDS
from meterlake.sources import csv_uploads, tables
from tests.support import assert_same_rows

DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
STAMP = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$")


def py_value(text, dtype):
    if text is None or text == "":
        return None
    kind = dtype.simpleString()
    if kind == "timestamp_ntz":
        if not STAMP.match(text):
            return None
        try:
            return dt.datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    if kind == "double":
        if text == "NaN":
            return math.nan
        return float(text) if DECIMAL.match(text) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    return text


def py_bronze(lines):
    """Bronze rows by the documented rules, computed line by line in Python."""
    out = []
    for file_name, line_no, line in lines:
        if line_no == 1 or line == "":
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True))
        fields += [None] * (len(READING_FIELDS) - len(fields))
        out.append(tuple(py_value(f, t) for f, (_, t) in zip(fields, READING_FIELDS)))
    return out


# Made-up upload lines for the test: header, quoted comma, short, long, bad values, empty.
ODD_LINES = [
    ("a.csv", 1, CSV_HEADER),
    ("a.csv", 2, '2025-01-01 01:00:00,MTR1,"Kota Baru, Hilir",220.5,1.5,0.5,0.9,True,30,80,0,clear,3,100,urban,5,services,3'),
    ("a.csv", 3, "2025-01-01T02:00:00,MTR2,Aceh,NaN,abc,1e1,,1,30"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "not-a-time,MTR3, Aceh ,220,1,1,1,FALSE,1,1,1,x,1,1,r,1,e,1,extra,fields"),
    ("a.csv", 6, "2025-13-01 00:00:00,MTR4,Aceh,1.5d,0,0,0,0,0,0,0,c,0,0,u,0,e,0"),
    ("b.csv", 1, "2025-01-01 03:00:00,MTR5,Aceh,220,1,1,1,true,1,1,1,c,1,1,u,1,e,1"),
    ("b.csv", 2, "2025-01-01 04:00:00,MTR6,Aceh,220,1,1,1,true,1,1,1,c,1,1,u,1,e,1"),
]


def test_bronze_parse_of_odd_lines(spark):
    uploads = spark.createDataFrame(ODD_LINES, "file_name string, line_no bigint, line string")
    got = [tuple(r) for r in csv_uploads.csv_scan_typed(uploads).collect()]
    assert_same_rows(got, py_bronze(ODD_LINES))
    regions = sorted(r[2] for r in got)
    assert regions == [" Aceh ", "Aceh", "Aceh", "Aceh", "Kota Baru, Hilir"]


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
def test_bronze_parse_matches_python(spark, request, data):
    data_dir = request.getfixturevalue(data)
    uploads = tables.read_uploads(spark, data_dir)
    lines = [tuple(r) for r in uploads.collect()]
    got = [tuple(r) for r in csv_uploads.csv_scan_typed(uploads).collect()]
    assert_same_rows(got, py_bronze(lines))


def py_audit(lines):
    files = {}
    for file_name, line_no, line in lines:
        files.setdefault(file_name, []).append((line_no, line))
    out = []
    for name, rows in files.items():
        data = [(n, l) for n, l in rows if n != 1 and l != ""]
        counts = [len(next(csv.reader([l]))) for _, l in data]
        firsts = [next(csv.reader([l]))[0] for _, l in data]
        bad = 0
        for f in firsts:
            ok = re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", f or "")
            if ok:
                try:
                    dt.datetime.strptime(f, "%Y-%m-%d %H:%M:%S")
                except ValueError:
                    ok = None
            bad += 0 if ok else 1
        out.append(
            (
                name,
                len(rows),
                any(n == 1 and l == CSV_HEADER for n, l in rows),
                sum(1 for _, l in rows if l == ""),
                len(data),
                sum(1 for c in counts if c < 18),
                sum(1 for c in counts if c > 18),
                bad,
            )
        )
    return out


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
def test_upload_audit_matches_python(spark, request, data):
    uploads = tables.read_uploads(spark, request.getfixturevalue(data))
    got = [tuple(r) for r in quality.upload_file_audit(uploads).collect()]
    assert_same_rows(got, py_audit([tuple(r) for r in uploads.collect()]))


def test_upload_audit_of_odd_lines(spark):
    uploads = spark.createDataFrame(ODD_LINES, "file_name string, line_no bigint, line string")
    got = {r.file_name: r for r in quality.upload_file_audit(uploads).collect()}
    a, b = got["a.csv"], got["b.csv"]
    assert (a.lines, a.has_header, a.empty_lines, a.data_lines) == (6, True, 1, 4)
    assert (a.short_lines, a.long_lines, a.bad_timestamps) == (1, 1, 3)
    assert (b.has_header, b.data_lines, b.bad_timestamps) == (False, 1, 0)


def test_inferred_scan_types(spark):
    # A made-up headed file for the test.
    lines = [
        ("f.csv", 1, "n,x,flag,when,name"),
        ("f.csv", 2, "1,1.5,True,2025-01-01 00:00:00,a"),
        ("f.csv", 3, "2,NaN,false,2025-01-02 00:00:00,b"),
        ("f.csv", 4, "3,,,,"),
    ]
    uploads = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    df = csv_uploads.csv_scan_inferred(uploads, timestamp_cols=["when"])
    assert df.dtypes == [("n", "bigint"), ("x", "double"), ("flag", "boolean"), ("when", "timestamp_ntz"), ("name", "string")]
    rows = df.orderBy("n").collect()
    assert rows[0].x == 1.5 and math.isnan(rows[1].x) and rows[2].x is None
    assert rows[1].flag is False and rows[2].when is None


def test_inferred_scan_of_uploads(spark, sf001):
    df = csv_uploads.csv_scan_inferred(tables.read_uploads(spark, sf001), timestamp_cols=["timestamp"])
    types = dict(df.dtypes)
    assert types["timestamp"] == "timestamp_ntz"
    assert types["meter_id"] == "string"
    assert types["voltage"] in ("double", "string")
    assert df.count() == csv_uploads.csv_scan_typed(tables.read_uploads(spark, sf001)).count()


def test_table_or_csv_scan_falls_back_only_when_missing(spark, sf001, scratch):
    missing = os.path.join(scratch, "no_such_table.parquet")
    fallback = tables.table_or_csv_scan(spark, missing, lambda: tables.read_uploads(spark, sf001))
    assert fallback.count() == csv_uploads.csv_scan_typed(tables.read_uploads(spark, sf001)).count()
    present = tables.table_or_csv_scan(
        spark, tables.table_path(sf001, tables.READINGS), lambda: pytest.fail("fallback used")
    )
    assert present.count() == tables.read_readings(spark, sf001).count()


def test_upload_files_on_disk_read_like_the_line_table(spark, scratch):
    root = os.path.join(scratch, "uploads")
    os.makedirs(os.path.join(root, "landing"))
    by_file = {}
    for name, no, line in ODD_LINES:
        by_file.setdefault(name, []).append((no, line))
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        end = "\r\n" if i % 2 else "\n"
        with open(os.path.join(root, "landing", name), "w", encoding="utf-8", newline="") as fh:
            fh.write(end.join(line for _, line in sorted(rows)) + end)
    lines = csv_uploads.read_upload_files(spark, root)
    assert {r.file_name for r in lines.select("file_name").distinct().collect()} == {"landing/a.csv", "landing/b.csv"}
    got = [tuple(r) for r in csv_uploads.csv_scan_typed(lines).collect()]
    assert_same_rows(got, py_bronze(ODD_LINES))


def test_large_files_are_numbered_exactly_across_splits(spark, scratch):
    root = os.path.join(scratch, "big")
    os.makedirs(root)
    # Made-up files: one of many lines, one short, lines of varying length.
    contents = {
        "big.csv": [CSV_HEADER] + [f"2025-01-01 00:00:00,M{i},{'R' * (i % 17)},{i}" for i in range(1, 1200)],
        "small.csv": [CSV_HEADER, "2025-01-01 00:00:00,M1,Aceh,1"],
    }
    for name, lines in contents.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        scan = spark.read.text(root)
        assert scan.rdd.getNumPartitions() > 10
        got = sorted((r.file_name, r.line_no, r.line) for r in csv_uploads.read_upload_files(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted((name, i + 1, line) for name, lines in contents.items() for i, line in enumerate(lines))
    assert got == want


@pytest.mark.parametrize("root", ["plain", "with space", "100% + more", "day-*", "day-{1,2}"])
def test_names_are_relative_to_any_root(spark, tmp_path, root):
    folder = tmp_path / root.replace("*", "1").replace("{1,2}", "2") / "north"
    folder.mkdir(parents=True)
    names = ["a b.csv", "a%20b.csv", "a+b.csv", "é.csv"]
    for name in names:
        (folder / name).write_text("\nfirst line is empty\n", encoding="utf-8")
    lines = csv_uploads.read_upload_files(spark, str(tmp_path / root)).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in lines) == sorted(
        row for name in names for row in [(f"north/{name}", 1, ""), (f"north/{name}", 2, "first line is empty")]
    )

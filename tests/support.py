"""Comparison helpers for tests: Spark results against DuckDB and hand-written rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SPARK_TO_DUCK = {
    "double": "DOUBLE",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}

TABLES = ["meter_readings", "reading_uploads", "meter_inspections"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return names, types, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return float(f"{float(v):.{digits}g}")
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalize_rows(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _sorted_exact(rows, digits: int):
    keyed = [(tuple(_norm(v, digits) for v in r), tuple(_norm(v, 15) for v in r)) for r in rows]
    keyed.sort(key=lambda kr: tuple((x is None, repr(x)) for x in kr[0]))
    return [exact for _, exact in keyed]


def assert_same_rows(spark_rows, other_rows, rel: float = 1e-6, digits: int = 5):
    """Order-insensitive comparison with a relative tolerance on doubles.

    Rows are sorted on values rounded to ``digits`` significant digits and then
    compared unrounded, within ``rel``.
    """
    a = _sorted_exact(spark_rows, digits)
    b = _sorted_exact(other_rows, digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            assert close(x, y, rel), f"row {i} differs:\n  spark {ra}\n  other {rb}"


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-6, check_types: bool = True):
    names, types, rows = run_sql(data_dir, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    if check_types:
        spark_types = [SPARK_TO_DUCK.get(t, t) for _, t in df.dtypes]
        assert spark_types == types, f"types differ: {spark_types} vs {types}"
    assert_same_rows([tuple(r) for r in df.collect()], rows, rel)

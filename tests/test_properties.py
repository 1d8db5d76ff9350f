"""Properties that hold for any input: partition of rows, idempotence, partitioning independence."""

import csv

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterlake.functions.csv_fields import field_count, split_line
from meterlake.operators import cleaning, gold
from meterlake.schema import READING_COLUMNS
from meterlake.sources import tables
from tests.support import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rejects_and_clean_rows_partition_the_input(spark, odd):
    readings = tables.read_readings(spark, odd)
    n = readings.count()
    assert cleaning.silver_rejects(readings).count() + cleaning.clean_rows(readings).count() == n


def test_cleaning_is_idempotent(spark, odd):
    readings = tables.read_readings(spark, odd)
    once = cleaning.silver_basic(readings)
    assert_same_rows(rows(cleaning.silver_basic(once)), rows(once))
    clean = cleaning.clean_readings(readings)
    assert_same_rows(rows(cleaning.clean_readings(clean)), rows(clean))


def test_gold_counts_add_up_to_silver(spark, sf001):
    silver = cleaning.silver_clean(tables.read_readings(spark, sf001))
    n = silver.count()
    for df, col in [
        (gold.monthly_consumption(silver), "total_readings"),
        (gold.daily_consumption(silver), "daily_total_readings"),
        (gold.hourly_patterns(silver), "hourly_readings"),
    ]:
        assert df.agg({col: "sum"}).first()[0] == n


def test_results_do_not_depend_on_partitioning(spark, sf001):
    readings = tables.read_readings(spark, sf001)
    a = gold.monthly_variability(cleaning.silver_analysis(readings.repartition(1)))
    b = gold.monthly_variability(cleaning.silver_analysis(readings.repartition(13)))
    assert_same_rows(rows(a), rows(b), rel=1e-9)


# Made-up CSV fragments: plain text, commas inside quotes, doubled quotes, empty fields.
FIELD = st.one_of(
    st.text(alphabet="abcXYZ019 .-", max_size=6),
    st.builds(lambda t: '"' + t + '"', st.text(alphabet="ab, 9", max_size=6)),
    st.builds(lambda t: '"' + t.replace('"', '""') + '"', st.text(alphabet='a"b,', max_size=5)),
    st.just(""),
)
# Empty lines are skipped before any split, so every line here has some text.
LINE = st.lists(FIELD, min_size=1, max_size=22).map(",".join).filter(bool)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=40))
def test_field_split_and_count_match_python_csv(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(field_count("line").alias("n"), split_line("line", READING_COLUMNS).alias("f")).collect()
    for line, row in zip(lines, got):
        fields = next(csv.reader([line]))
        assert row.n == len(fields), line
        want = [(f if f != "" else None) for f in fields[: len(READING_COLUMNS)]]
        want += [None] * (len(READING_COLUMNS) - len(want))
        have = [row.f[c] for c in READING_COLUMNS]
        # The raw split keeps a quoted empty field as ""; typed parsing makes it null.
        have = [None if h == "" else h for h in have]
        assert have == want, line


def test_quoted_empty_fields_parse_as_null(spark):
    from meterlake.sources import csv_uploads

    # A made-up upload line for the test.
    lines = spark.createDataFrame([("f", 2, '2025-01-01 00:00:00,"",Aceh,""')], "file_name string, line_no bigint, line string")
    row = csv_uploads.csv_scan_typed(lines).first()
    assert row.meter_id is None and row.region == "Aceh" and row.voltage is None

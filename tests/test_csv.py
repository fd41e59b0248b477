"""CSV exports: exact round trips, missing tokens and file-order positions.

The rows are made up for the test and include quoted commas, quotes,
spaces, empty fields and missing-value tokens.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tokomart.operators.lines import staged_lines
from tokomart.plans.store import conform_records
from tokomart.plans.store_reports import chart_series, city_totals
from tokomart.schema import EXPORT_SCHEMA, STAGED_COLUMNS
from tokomart.sources.csv import read_csv_export, with_row_positions, write_csv
from tokomart.sources.export import read_export

ROWS = [
    (1, 10, "2024-01-05", 100.5, "KasPay", "Kurir, Toko", "2-3 days", None, ' Bukit "Mulia" ', 3, 1.0, dt.date(2024, 1, 6), 1),
    (2, None, "NA", None, "NA", "JNE", "", "", "nan", None, None, dt.date(2024, 1, 6), 2),
    (3, 12, "2024-1-7", -5.0, "-", "Tiki", "1 minggu", "SALE20", "Sawah\u00a0Lega", 14, 2.0, dt.date(2024, 1, 8), 3),
]


def test_round_trip_of_export_rows(spark, scratch):
    df = spark.createDataFrame(ROWS, EXPORT_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    back = read_csv_export(spark, f"{scratch}/csv").select(*STAGED_COLUMNS)
    got = sorted(map(tuple, back.collect()), key=lambda r: r[-1])
    # numbers and dates come back typed; missing-value tokens and empty text become null
    assert got == [
        (1, 10, "2024-01-05", 100.5, "KasPay", "Kurir, Toko", "2-3 days", None, ' Bukit "Mulia" ', 3, 1.0,
         dt.date(2024, 1, 6), 1),
        (2, None, None, None, None, "JNE", None, None, None, None, None, dt.date(2024, 1, 6), 2),
        (3, 12, "2024-1-7", -5.0, "-", "Tiki", "1 minggu", "SALE20", "Sawah\u00a0Lega", 14, 2.0, dt.date(2024, 1, 8), 3),
    ]


def test_positions_follow_file_order_over_many_splits(spark, small_dir, scratch):
    raw = read_export(spark, small_dir).orderBy("line_no")
    write_csv(raw.coalesce(1), f"{scratch}/one")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        back = read_csv_export(spark, f"{scratch}/one", with_position=True)
        assert back.rdd.getNumPartitions() > 4
        rows = back.select("row_pos", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ordered = sorted(rows, key=lambda r: r[0])
    assert [r[0] for r in ordered] == list(range(1, len(rows) + 1))
    assert [r[1] for r in ordered] == sorted(r[1] for r in rows)


def test_positions_across_files(spark, scratch):
    for i in range(3):
        write_csv(spark.createDataFrame([(i * 10 + j,) for j in range(4)], "v long").coalesce(1), f"{scratch}/m/f{i}")
    df = spark.read.option("header", True).csv(f"{scratch}/m/*")
    got = sorted((r[1], int(r[0])) for r in with_row_positions(df).collect())
    assert got == [(k + 1, v) for k, v in enumerate([0, 1, 2, 3, 10, 11, 12, 13, 20, 21, 22, 23])]


def test_conform_records_fails_on_bad_input(spark):
    df = staged_lines(spark.createDataFrame(ROWS, EXPORT_SCHEMA), keep_raw_date=True)
    good = conform_records(df.where(F.col("line_no") != 2)).collect()
    assert [r["coupon_code"] for r in sorted(good, key=lambda r: r["id"])] == ["", "SALE20"]
    with pytest.raises(Exception):
        conform_records(df).collect()


def test_chart_series_is_ordered(spark):
    records = spark.createDataFrame(
        [("b", 1.0), ("a", 2.0), ("b", 3.0)], "city string, total_amount double"
    )
    assert [tuple(r) for r in chart_series(city_totals(records), "city", "total_amount").collect()] == [
        ("a", 2.0),
        ("b", 4.0),
    ]

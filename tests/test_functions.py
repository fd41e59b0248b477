"""Scalar rules: delivery text, dates, rounding, labels and missing text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tokomart.functions import (
    date_key,
    delivery_category,
    delivery_days,
    is_blank,
    magnitude_bucket,
    normalize_variant,
    null_missing,
    record_label,
    round_half_even,
    strict_date,
)

DELIVERY_CASES = [
    ("1 day", "Cepat", 1.0),
    ("10 days", "Cepat", 10.0),
    ("1 minggu", "Cepat", 1.0),
    ("2-3 days", "Sedang", 2.0),
    ("3-5 days", "Sedang", 3.0),
    ("2 minggu", "Sedang", 2.0),
    ("4 days", "Lambat", 4.0),
    ("Seminggu", "Lambat", None),
    ("7 days", "Tidak Diketahui", 7.0),
    ("same day", "Tidak Diketahui", None),
    (None, "Tidak Diketahui", None),
]


def test_delivery_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DELIVERY_CASES], "t string")
    got = df.select(delivery_category("t"), delivery_days("t")).collect()
    assert [(r[0], r[1]) for r in got] == [(c, d) for _, c, d in DELIVERY_CASES]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-1-5", dt.date(2024, 1, 5)),
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2024-02-30", None),
        ("2023-02-29", None),
        ("31/12/2024", None),
        ("2024-03-05 10:00", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_date(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(strict_date("t").alias("d"), date_key(strict_date("t"))).first()
    assert row[0] == expected
    if expected:
        assert row[1] == expected.year * 10000 + expected.month * 100 + expected.day


def test_round_half_even(spark):
    values = [2.125, 2.675, 1.015, 0.575, 75.125]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(round_half_even("x")).collect()]
    assert got == [2.12, 2.68, 1.01, 0.57, 75.12]


def test_magnitude_bucket(spark):
    values = [0.5, 1.0, 9.99, 10.0, 999.9999, 1000.0, -5.0, None, 1e15]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(magnitude_bucket("x")).collect()]
    assert got == [0.0, 1.0, 1.0, 10.0, 100.0, 1000.0, 0.0, None, 1e15]


def test_record_label_has_plain_digits(spark):
    df = spark.createDataFrame([("Bukit Mulia", dt.date(2024, 3, 5), 15000000.0)], "c string, d date, a double")
    assert df.select(record_label("c", "d", "a")).first()[0] == "Bukit Mulia - 2024-03-05 - Rp15000000.00"


def test_missing_tokens_and_blanks(spark):
    values = ["", "NA", "N/A", "null", "NULL", "nan", "None", "n/a", "-", " NA", "x", None, " ", " "]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(null_missing("t")).collect()]
    assert got == [None] * 8 + ["-", " NA", "x", None, " ", " "]
    blanks = [r[0] for r in df.select(is_blank("t")).collect()]
    assert blanks[-2:] == [True, True] and blanks[10] is False and blanks[11] is None


def test_normalize_variant(spark):
    df = spark.createDataFrame([("  bukit mulia ",), ("BUKIT MULIA",)], "t string")
    assert [r[0] for r in df.select(normalize_variant("t")).collect()] == ["BUKIT MULIA", "BUKIT MULIA"]


def test_strict_date_is_whole_text(spark):
    df = spark.createDataFrame([("x2024-01-05",), ("2024-01-05x",)], "t string")
    assert df.where(strict_date("t").isNotNull()).count() == 0
    assert df.select(F.count("t")).first()[0] == 2

"""Versions of transactions and restated monthly sales.  The rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from tokomart.operators.history import monthly_restatements, valid_on, version_intervals
from tokomart.operators.lines import type_lines
from tokomart.operators.versions import latest_versions
from tokomart.plans import history
from tokomart.schema import EXPORT_SCHEMA, SOURCE_COLUMNS
from tokomart.sources.export import read_export


def day(month, d):
    return dt.date(2024, month, d)


def line(transaction, date, amount, exported, line_no, city="Kota Baru"):
    return (transaction, 5, date, amount, "KasPay", "JNE", "2 days", None, city, 3, 1.0, exported, line_no)


ROWS = [
    line(1, "2024-01-05", 10.0, day(1, 6), 1),
    line(1, "2024-01-05", 10.0, day(1, 9), 5),  # unchanged re-send
    line(1, "2024-01-05", 99.0, day(2, 3), 7),  # replaced by a later line of the same file
    line(1, "2024-01-05", 12.5, day(2, 3), 8),
    line(1, "2024-01-05", 10.0, day(4, 1), 12),  # earlier values again
    line(2, "2024-01-20", 0.1, day(1, 21), 2),
    line(2, "2024-02-01", 0.1, day(3, 2), 9),  # moves to another month
    line(3, "2024-01-31", None, day(1, 31), 3),
    line(4, "unknown", 7.0, day(5, 2), 13),
]


@pytest.fixture(scope="module")
def versions(spark):
    return version_intervals(type_lines(spark.createDataFrame(ROWS + ROWS[:2], EXPORT_SCHEMA))).cache()


def test_versions_begin_with_changed_values(versions):
    got = sorted(tuple(r) for r in versions.select("transaction_id", "version", "valid_from", "valid_to", "total_amount").collect())
    assert got == [
        (1, 1, day(1, 6), day(2, 2), 10.0),
        (1, 2, day(2, 3), day(3, 31), 12.5),
        (1, 3, day(4, 1), None, 10.0),
        (2, 1, day(1, 21), day(3, 1), 0.1),
        (2, 2, day(3, 2), None, 0.1),
        (3, 1, day(1, 31), None, None),
    ]


def test_restated_months(versions):
    got = sorted(tuple(r) for r in monthly_restatements(versions, F.lit(day(5, 2))).collect())
    assert got == [
        ("2024-01", day(1, 31), 3, 10.1, None),
        ("2024-01", day(2, 29), 3, 12.6, 2.5),
        ("2024-01", day(3, 31), 2, 12.5, -0.1),
        ("2024-01", day(4, 30), 2, 10.0, -2.5),
        ("2024-01", day(5, 31), 2, 10.0, 0.0),
        ("2024-02", day(3, 31), 1, 0.1, None),
        ("2024-02", day(4, 30), 1, 0.1, 0.0),
        ("2024-02", day(5, 31), 1, 0.1, 0.0),
    ]


@pytest.mark.parametrize("share", [0.2, 0.6, 0.95])
def test_versions_of_a_day_are_the_purchases_known_then(spark, small_dir, share):
    lines = type_lines(read_export(spark, small_dir))
    days = sorted(r[0] for r in lines.select("export_date").distinct().collect())
    chosen = days[int(len(days) * share)]
    then = latest_versions(lines.where(F.col("export_date") <= chosen)).select(*SOURCE_COLUMNS)
    now = valid_on(version_intervals(lines), F.lit(chosen)).select(*SOURCE_COLUMNS)
    assert then.count() == now.count() and then.exceptAll(now).isEmpty()


@pytest.mark.parametrize(
    "query, sql",
    [
        (history.purchase_version_history, history.PURCHASE_VERSION_HISTORY_SQL),
        (history.monthly_sales_restatements, history.MONTHLY_SALES_RESTATEMENTS_SQL),
    ],
)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_queries_match_their_statements(spark, data_root, tables, query, sql):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    assert_same(query(spark, folder).toPandas(), duck(folder, sql))

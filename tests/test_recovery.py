"""Withdrawn exports and repaired dates, against SQL and against tables computed without them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from tokomart.operators.lines import staged_lines, type_lines
from tokomart.operators.versions import latest_versions
from tokomart.plans import recovery
from tokomart.plans.current import latest_purchase_version
from tokomart.sources.export import read_export
from tokomart.sources.publish import read_published

FOLDERS = ["sf0.001", "odd"]


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollback_equals_a_table_without_the_exports(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    changes = recovery.export_rollback(spark, data_dir, table_root=scratch)
    assert_same(changes.toPandas(), duck(data_dir, recovery.EXPORT_ROLLBACK_SQL))
    lines = type_lines(read_export(spark, data_dir))
    faulty = F.col("export_date").between(F.lit(recovery.WITHDRAWN_FROM), F.lit(recovery.WITHDRAWN_TO))
    stored = read_published(spark, scratch, "current_purchases")
    assert sorted_rows(stored) == sorted_rows(latest_versions(lines.where(~faulty)))
    assert sorted_rows(recovery.apply_rollback(stored, changes)) == sorted_rows(stored)


def test_rollback_restores_removes_and_leaves_later_lines(spark):
    day = dt.date(2025, 4, 1)
    made = [  # transaction, export day, line
        (1, 0, 1), (1, 2, 4),  # restored to line 1
        (2, 2, 5),  # removed
        (3, 2, 6), (3, 4, 8),  # sent again later: left alone
        (4, 0, 2),  # never in a faulty export
    ]
    columns = "transaction_id long, customer_id long, transaction_date date, total_amount double, payment_method string, shipping_method string, delivery_time string, coupon_code string, city string, product_id long, sales_factor double, export_date date, line_no long"
    lines = spark.createDataFrame([(t, 7, day, 1.0, *[None] * 5, 1, 1.0, day + dt.timedelta(d), n) for t, d, n in made], columns)
    changes = recovery.rollback_changes(lines, day + dt.timedelta(1), day + dt.timedelta(3)).collect()
    assert {(r.transaction_id, r.action, r.withdrawn_line, r.line_no, r.customer_id) for r in changes} == {
        (1, "restored", 4, 1, 7), (2, "removed", 5, None, None)
    }


def test_repaired_date_forms(spark):
    cases = {
        "2024-3-5 10:00:59": dt.date(2024, 3, 5),
        "2024-03-05 24:00:00": None,
        "2024-03-05  10:00:00": None,
        "2024-02-30 10:00:00": None,
        "31/12/2024": dt.date(2024, 12, 31),
        "31/11/2024": None,
        "1/12/2024": None,
        "20240229": dt.date(2024, 2, 29),
        "20230229": None,
        "20240229\n": None,
        " 20240229": None,
        "unknown": None,
        "": None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", recovery.repaired_date("t").alias("d"))
    assert {r.t: r.d for r in df.collect()} == cases


@pytest.mark.parametrize("folder", FOLDERS)
def test_recovered_lines_are_loaded_once(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    first = recovery.quarantine_recovery(spark, data_dir, root=scratch)
    assert_same(first.toPandas(), duck(data_dir, recovery.QUARANTINE_RECOVERY_SQL))
    lines = recovery.with_repaired_dates(staged_lines(read_export(spark, data_dir), keep_raw_date=True))
    stored = sorted_rows(read_published(spark, scratch, "current_purchases"))
    assert stored == sorted_rows(latest_versions(lines))
    second = recovery.quarantine_recovery(spark, data_dir, root=scratch)
    assert {r.outcome for r in second.collect()} <= {"unreadable"}
    assert sorted_rows(read_published(spark, scratch, "current_purchases")) == stored


def test_stored_table_is_kept_by_a_failed_rollback(spark, small_dir, scratch, monkeypatch):
    latest_purchase_version(spark, small_dir, scratch)
    before = sorted_rows(read_published(spark, scratch, "current_purchases"))

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(recovery, "apply_rollback", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        recovery.export_rollback(spark, small_dir, table_root=scratch)
    assert sorted_rows(read_published(spark, scratch, "current_purchases")) == before

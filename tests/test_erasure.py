"""Erased customers leave every stored table, and no figure changes."""

from pyspark.sql import functions as F

from tokomart.plans import erasure
from tokomart.operators.lines import staged_lines
from tokomart.sources.export import read_export
from tokomart.sources.publish import committed_versions
from tokomart.sources.records import read_records
from tokomart.sources.retention import Versions


def test_customers_stay_erased(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    staged = staged_lines(read_export(spark, data_dir))
    records = read_records(spark, data_dir)
    versions = Versions(spark, f"{scratch}/store")
    before = {r.table_name: r for r in erasure.customer_figures(erasure.publish_store(versions, staged, records)).collect()}
    asked = staged.select("customer_id").where("customer_id % 3 = 0").distinct()  # made-up requests, for the test only
    asked = spark.createDataFrame(asked.collect(), "customer_id long")
    assert asked.count() > 1

    erased = erasure.erase_published(versions, asked)
    after = {r.table_name: r for r in erasure.customer_figures(erased).collect()}
    for name in erasure.CUSTOMER_TABLES:
        left = erased[name].join(asked.where("customer_id <> 0"), "customer_id", "left_semi")
        assert left.isEmpty(), name
        if name != "dim_customer":
            assert after[name].rows == before[name].rows
            assert abs(after[name].total_amount - before[name].total_amount) < 1e-6 * abs(before[name].total_amount)
    assert after["dim_customer"].erased_rows == 1
    assert len(committed_versions(spark, versions.root)) == 1

    again = erasure.customer_figures(erasure.erase_published(versions, asked)).drop("total_amount")
    rebuilt = erasure.customer_figures(erasure.publish_store(versions, staged, records)).drop("total_amount")
    expected = {tuple(r)[:4] for r in after.values()}
    assert {tuple(r) for r in again.collect()} == expected
    assert {tuple(r) for r in rebuilt.collect()} == expected


def test_null_and_unknown_customers_stay(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "d")], "customer_id long, city string")
    asked = spark.createDataFrame([(2,), (None,), (9,), (2,)], "customer_id long")
    got = erasure.erase_customers(rows, asked).orderBy(F.col("city")).collect()
    assert [tuple(r) for r in got] == [(1, "a"), (None, "b"), (0, "c"), (0, "d")]
